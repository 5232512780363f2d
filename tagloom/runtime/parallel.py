"""Improve cluster utilization by repartitioning small inputs and running actions concurrently."""

from __future__ import annotations

from collections.abc import Callable
from concurrent.futures import Executor, Future, ThreadPoolExecutor
from contextvars import copy_context

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession

# Spark already splits larger files across all cores.
MIN_SPLIT_BYTES = 4 << 20

_SPLIT_BYTES = 128 << 20
_MIN_BYTES_PER_CORE = 1 << 20
# Spark's default size estimate for a source without statistics.
_UNKNOWN_BYTES = (1 << 63) - 1


def core_count(spark: SparkSession) -> int:
    """Return the number of tasks that can run concurrently (the default parallelism)."""
    return spark.sparkContext.defaultParallelism


def _input_bytes(df: DataFrame) -> int:
    leaves = df._jdf.queryExecution().analyzed().collectLeaves()
    sources = (leaves.apply(i) for i in range(leaves.size()))
    return sum(int(str(source.computeStats().sizeInBytes())) for source in sources)


def estimate_scan_tasks(df: DataFrame) -> int:
    """Estimate the scan task count for ``df``, using the core count if its size is unknown."""
    cores = core_count(df.sparkSession)
    n_bytes = _input_bytes(df)
    if n_bytes >= _UNKNOWN_BYTES:
        return cores
    split_bytes = (
        df.sparkSession._jsparkSession.sessionState().conf().filesMaxPartitionBytes()
    )
    return max(n_bytes // split_bytes, min(cores, 1 + n_bytes // _MIN_BYTES_PER_CORE))


def spread(df: DataFrame, split_bytes: int = _SPLIT_BYTES) -> DataFrame:
    """Repartition a small input across all cores before expensive per-row processing.

    An input of at least ``split_bytes`` per core already has enough partitions and is not shuffled.
    """
    cores = core_count(df.sparkSession)
    return df.repartition(cores) if _input_bytes(df) < cores * split_bytes else df


def submit(pool: Executor, spark: SparkSession, action: Callable[[], object]) -> Future:
    """Submit an action to a thread pool, propagating the caller's job group and context."""
    return pool.submit(copy_context().run, inheritable_thread_target(spark)(action))


def run_concurrently(spark: SparkSession, *actions: Callable[[], object]) -> list:
    """Run independent Spark actions concurrently and return their results in order."""
    with ThreadPoolExecutor(len(actions)) as pool:
        futures = [submit(pool, spark, action) for action in actions]
        return [future.result() for future in futures]
