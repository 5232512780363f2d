"""Test helpers for building inputs and comparing results."""

import math
import threading
import uuid
from contextlib import contextmanager, suppress
from pathlib import Path
from types import SimpleNamespace

import duckdb
import pyarrow.parquet as pq
from py4j.protocol import Py4JJavaError
from pyspark.sql.types import StructType

from tagloom.sources.tables import create_small_df


def table(spark, schema, rows):
    """Create a DataFrame from tuples and a DDL schema."""
    column_names = StructType.fromDDL(schema).names
    return create_small_df(
        spark, (dict(zip(column_names, row)) for row in rows), schema
    )


def records(df):
    """Collect a DataFrame's rows as dictionaries."""
    return df.toArrow().to_pylist()


def collect_sorted(df):
    """Collect a DataFrame's rows as tuples in a canonical order."""
    return sorted((tuple(row.values()) for row in records(df)), key=_sort_key)


def read_input_rows(data_dir, table_name):
    """Read the rows of an input table without Spark."""
    return pq.read_table(f"{data_dir}/{table_name}.parquet").to_pylist()


def run_sql(data_dir, sql):
    """Run a SQL statement on DuckDB, with each table in ``data_dir`` registered as a view."""
    connection = duckdb.connect()
    for path in Path(data_dir).glob("*.parquet"):
        connection.read_parquet(str(path)).create_view(path.stem)
    result = connection.sql(sql)
    return result.columns, result.fetchall()


def latest_output(spark, label):
    """Return the most recent side-output directory written by a built-in query."""
    output_dirs = Path(spark.conf.get("spark.checkpoint.dir")).glob(f"*/{label}-*")
    return max(output_dirs, key=lambda path: path.stat().st_mtime)


def physical_plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


@contextmanager
def stage_total(spark, metric):
    """Sum a task metric over the block's stages and set the yielded object's ``value`` on exit."""
    sc = spark.sparkContext
    tag = uuid.uuid4().hex
    total = SimpleNamespace()
    sc.addJobTag(tag)
    try:
        yield total
    finally:
        sc.removeJobTag(tag)
    jvm_sc = spark._jsc.sc()
    jvm_sc.listenerBus().waitUntilEmpty()
    jobs = map(
        sc.statusTracker().getJobInfo, jvm_sc.statusTracker().getJobIdsForTag(tag)
    )
    stages = map(
        jvm_sc.statusStore().lastStageAttempt,
        {stage_id for job in jobs for stage_id in job.stageIds},
    )
    total.value = sum(getattr(stage, metric)() for stage in stages)


@contextmanager
def losing_shuffle_output(spark):
    """Simulate executor loss by unregistering one map output per shuffle completed in the block.

    Yields the set of shuffle IDs affected so far.
    """
    spark_env = spark._jvm.org.apache.spark.SparkEnv.get()
    tracker = spark_env.mapOutputTracker()
    server_id = spark_env.blockManager().shuffleServerId()
    baseline_id = spark._jsc.sc().newShuffleId()
    affected_ids = set()
    stop_event = threading.Event()

    def drop_map_outputs():
        while not stop_event.wait(0.01):
            registered_ids = set(
                map(int, tracker.shuffleStatuses().keys().mkString(" ").split())
            )
            for shuffle_id in (
                sid for sid in registered_ids - affected_ids if sid > baseline_id
            ):
                # Spark may clean up a shuffle at any time.
                with suppress(Py4JJavaError):
                    missing = tracker.findMissingPartitions(shuffle_id)
                    n_outputs = tracker.getNumAvailableOutputs(shuffle_id)
                    if n_outputs and missing.isDefined() and missing.get().isEmpty():
                        tracker.unregisterMapOutput(
                            shuffle_id, shuffle_id % n_outputs, server_id
                        )
                        affected_ids.add(shuffle_id)

    thread = threading.Thread(target=drop_map_outputs)
    thread.start()
    try:
        yield affected_ids
    finally:
        stop_event.set()
        thread.join()


def _sort_key(value):
    if isinstance(value, (list, tuple)):
        return 3, [_sort_key(item) for item in value]
    if value is None or value != value:
        return (0 if value is None else 2), 0
    return 1, value


def _values_match(actual, expected, tolerance):
    if isinstance(expected, (list, tuple)) and actual is not None:
        pairs = zip(actual, expected)
        return len(actual) == len(expected) and all(
            _values_match(*pair, tolerance) for pair in pairs
        )
    if isinstance(expected, float) and isinstance(actual, float):
        both_nan = math.isnan(actual) and math.isnan(expected)
        return both_nan or math.isclose(
            actual, expected, rel_tol=tolerance, abs_tol=1e-12
        )
    return actual == expected


def assert_rows(df, expected, tolerance=1e-9):
    """Assert that ``df`` has the expected rows in any order, using a relative float tolerance."""
    actual = collect_sorted(df)
    expected = sorted(expected, key=_sort_key)
    for actual_row, expected_row in zip(actual, expected):
        assert _values_match(
            actual_row, expected_row, tolerance
        ), f"{actual_row} != {expected_row}"
    assert len(actual) == len(
        expected
    ), f"{len(actual)} rows instead of {len(expected)}"
