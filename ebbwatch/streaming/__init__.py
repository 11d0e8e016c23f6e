"""Structured Streaming jobs that incrementally update a table as Parquet files arrive.

These jobs do not use event-time watermarks. Device clocks can be years ahead, and a single
future-dated event would advance the watermark past all correctly timestamped events.
"""
