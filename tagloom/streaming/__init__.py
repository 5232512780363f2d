"""Structured Streaming jobs that incrementally update a table from incoming Parquet files."""
