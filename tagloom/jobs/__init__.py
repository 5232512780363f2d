"""End-to-end jobs. Each takes paths and settings, writes its outputs and returns the main one.

Input paths ending in ``.parquet`` are read as tables; all others are read as text or CSV files.
"""
