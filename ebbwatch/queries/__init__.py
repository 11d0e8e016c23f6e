"""Predefined queries over a directory of Parquet tables.

Each query is a function that takes ``(spark, data_dir)`` and returns a DataFrame. A query that wraps
a job runs the actual job, writing to a new workspace under ``spark.checkpoint.dir``, and returns the
job's stored output.

Where a query can be expressed in SQL, a DuckDB reference statement is defined next to the function.
It is written for readability rather than scale, and the tests check that the two results match.
"""
