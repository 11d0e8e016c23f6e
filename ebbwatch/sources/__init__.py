"""Readers and writers for the lake, registry, runs, tables and models on any Hadoop file system.

Stored data is never overwritten, moved or deleted. Each write goes to a new directory and is
committed by its ``_SUCCESS`` marker. If a job fails at any point, readers still see the last
committed state, even on an object store without atomic renames.
"""
