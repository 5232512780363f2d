"""Predefined queries over a data directory, each a function of ``(spark, data_dir)``.

The data directory holds one ``<name>.parquet`` for each table in :mod:`tagloom.sources.tables` that
a query reads. Queries that write tables, files or models use a new directory under
``spark.checkpoint.dir``; call the functions in :mod:`tagloom.jobs` to choose paths and settings.

Each ``*_sql`` module has portable SQL equivalents of its sibling module's queries, which the tests
run on DuckDB.
"""
