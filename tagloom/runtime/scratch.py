"""Intermediate tables in the cluster's shared checkpoint directory.

Results that are read more than once are materialized there as Parquet. This truncates their
lineage, protects them from executor loss and allows column pruning on later reads.
"""

from __future__ import annotations

import tempfile
import threading
import uuid
import weakref
from collections.abc import Iterator, Mapping, Sequence
from contextlib import AbstractContextManager, contextmanager
from contextvars import ContextVar

from pyspark.sql import DataFrame, SparkSession

from tagloom.runtime import files

_CHECKPOINT_DIR_SETTING = "spark.checkpoint.dir"
_SHUFFLE_CLEANUP_SETTING = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"

# Keep row groups small: readers decode thousands of rows at once, and each may be a long sequence.
_ROW_GROUP_BYTES = 16 << 20

# Predicate pushdown skips whole pages, so selective reads benefit from small pages.
PAGE_ROW_LIMIT_OPTION = "parquet.page.row.count.limit"
# For rows of packed numeric data, which gain nothing from dictionary encoding or compression.
PACKED_PARQUET_OPTIONS = {
    PAGE_ROW_LIMIT_OPTION: 1,
    "compression": "none",
    "parquet.enable.dictionary": False,
    "parquet.statistics.truncate.length": 64,
}

_scratch_root_lock = threading.Lock()
_materialized_paths: weakref.WeakKeyDictionary[DataFrame, str] = (
    weakref.WeakKeyDictionary()
)
_temp_table_scopes: ContextVar[tuple[list[str], ...]] = ContextVar(
    "short_lived", default=()
)


def _get_scratch_root(spark: SparkSession) -> str:
    configured_dir = spark.conf.get(_CHECKPOINT_DIR_SETTING, None)
    if configured_dir:
        return configured_dir
    sc = spark.sparkContext
    with _scratch_root_lock:
        if sc.getCheckpointDir() is None:
            if not sc.master.startswith("local"):
                raise RuntimeError(
                    f"set {_CHECKPOINT_DIR_SETTING} to a folder that every executor can reach"
                )
            sc.setCheckpointDir(tempfile.mkdtemp(prefix="tagloom-"))
        return sc.getCheckpointDir()


def scratch_dir(spark: SparkSession, label: str) -> str:
    """Return a unique path under this application's shared scratch directory."""
    app_id = spark.sparkContext.applicationId
    return f"{_get_scratch_root(spark).rstrip('/')}/tagloom-{app_id}/{label}-{uuid.uuid4().hex}"


def materialize(
    df: DataFrame,
    label: str,
    partition_by: Sequence[str] = (),
    lasting: bool = False,
    options: Mapping[str, object] | None = None,
) -> DataFrame:
    """Write ``df`` to Parquet with the given ``options`` and return a DataFrame that reads it back.

    If ``lasting`` is true, the table outlives the innermost :func:`short_lived_tables` scope.
    """
    spark = df.sparkSession
    path = scratch_dir(spark, label)
    if scopes := _temp_table_scopes.get()[lasting:]:
        scopes[0].append(path)
    writer = df.write.option("parquet.block.size", _ROW_GROUP_BYTES).options(
        **options or {}
    )
    writer.parquet(path, partitionBy=list(partition_by) or None)
    materialized_df = spark.read.schema(df.schema).parquet(path)
    _materialized_paths[materialized_df] = path
    return materialized_df


def read_materialized(dfs: Sequence[DataFrame]) -> DataFrame:
    """Read tables returned by :func:`materialize` in one scan, using the first table's schema."""
    reader = dfs[0].sparkSession.read.schema(dfs[0].schema)
    return reader.parquet(*(_materialized_paths[df] for df in dfs))


def _remove(spark: SparkSession, scratch_path: str) -> None:
    fs, hadoop_path = files.resolve(spark, scratch_path)
    fs.delete(hadoop_path, True)


def drop_materialized(df: DataFrame) -> None:
    """Delete a table returned by :func:`materialize`. It must not be read afterwards."""
    _remove(df.sparkSession, _materialized_paths.pop(df))


@contextmanager
def unless_set(spark: SparkSession, setting: str, value: str) -> Iterator[None]:
    """Temporarily set the session's ``setting`` to ``value``, unless it is already set."""
    previous_value = spark.conf.get(setting, None)
    spark.conf.set(setting, previous_value or value)
    try:
        yield
    finally:
        if previous_value is None:
            spark.conf.unset(setting)


def eager_shuffle_cleanup(spark: SparkSession) -> AbstractContextManager[None]:
    """Have Spark delete shuffle files after each query instead of at garbage collection."""
    return unless_set(spark, _SHUFFLE_CLEANUP_SETTING, "true")


@contextmanager
def short_lived_tables(spark: SparkSession) -> Iterator[None]:
    """On exit, delete the tables that :func:`materialize` created inside the block."""
    temp_paths: list[str] = []
    token = _temp_table_scopes.set((temp_paths, *_temp_table_scopes.get()))
    try:
        yield
    finally:
        _temp_table_scopes.reset(token)
        for path in temp_paths:
            _remove(spark, path)
