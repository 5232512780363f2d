"""Base class and shared helpers for streaming jobs."""

from __future__ import annotations

from abc import ABC, abstractmethod
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import expr
from pyspark.sql.streaming import StreamingQuery

from tagloom.runtime.scratch import materialize, short_lived_tables
from tagloom.sources.keyed_table import KeyedTable
from tagloom.sources.outputs import OutputFolder
from tagloom.sources.tables import SCHEMAS

MAX_BATCH_BYTES_SETTING = "spark.tagloom.stream.maxBatchBytes"
_DEFAULT_BATCH_BYTES = 1 << 30


def max_batch_bytes(spark: SparkSession) -> int:
    """Return the input byte limit per micro-batch. A single large file may exceed it."""
    return int(spark.conf.get(MAX_BATCH_BYTES_SETTING, str(_DEFAULT_BATCH_BYTES)))


def max_with_order_check(order_col: str, is_existing: str) -> Column:
    """Aggregate to ``max(order_col)``; fail unless new rows follow those of earlier batches."""
    min_new = f"min({order_col}) FILTER (WHERE NOT {is_existing})"
    max_seen = f"max({order_col}) FILTER (WHERE {is_existing})"
    error_expr = (
        f"raise_error('rows out of order: ' || {min_new} || ' after ' || {max_seen})"
    )
    return expr(
        f"IF({min_new} <= {max_seen}, {error_expr}, max({order_col})) AS {order_col}"
    )


class StreamJob(ABC):
    """Base class for jobs that merge the micro-batches of a file stream into ``table``.

    Spark replays an uncommitted micro-batch from its checkpoint with the same ID, and keyed table
    merges are idempotent per batch ID, so a job is safe to stop at any time.

    No job sets a watermark, because input may arrive arbitrarily late. If state outgrows executor
    memory, configure Spark's RocksDB state store.

    Attributes:
        input_layout: The name of the input files' schema in ``SCHEMAS``.
        arrival_order: A column that must increase across micro-batches, if order matters.
    """

    input_layout: str
    arrival_order: str | None = None
    table: KeyedTable

    def __init__(self, spark: SparkSession, output_dir: str):
        self.spark = spark
        self.output = OutputFolder(output_dir)
        self._tables: list[KeyedTable] = []

    def keyed_table(self, name: str, schema: str, key: Sequence[str]) -> KeyedTable:
        """Register and return a keyed table in the job's output directory."""
        self._tables.append(KeyedTable(self.spark, self.output.path(name), schema, key))
        return self._tables[-1]

    def transform(self, stream: DataFrame) -> DataFrame:
        """Apply the transformations that run in the streaming query, such as stateful operators."""
        return stream

    @abstractmethod
    def merge(self, batch: DataFrame, batch_id: int) -> None:
        """Apply one micro-batch of transformed rows to the job's tables."""

    def _apply(self, batch: DataFrame, batch_id: int) -> None:
        with short_lived_tables(self.spark):
            if any(batch_id < table.next_batch_id() for table in self._tables):
                # A table will skip this replay, but Spark commits state only if the batch runs.
                batch = materialize(batch, "replayed-batch")
            self.merge(batch, batch_id)

    def result(self) -> DataFrame:
        """Return the current snapshot of the job's table."""
        return self.table.read()

    def start(
        self, input_dir: str, interval: str | None = None, at_once: bool = False
    ) -> StreamingQuery:
        """Start the query, triggering every ``interval`` (e.g. '1 minute') or with availableNow.

        A backlog is processed oldest file first, in micro-batches of :func:`max_batch_bytes`.
        ``at_once`` disables the limit, for input that already fits but whose files are unordered.
        """
        rate_limit = (
            {} if at_once else {"maxBytesPerTrigger": max_batch_bytes(self.spark)}
        )
        reader = self.spark.readStream.schema(SCHEMAS[self.input_layout]).options(
            **rate_limit
        )
        stream = reader.parquet(input_dir)
        writer = (
            self.transform(stream)
            .writeStream.outputMode("update")
            .foreachBatch(self._apply)
        )
        writer_with_trigger = (
            writer.trigger(processingTime=interval)
            if interval
            else writer.trigger(availableNow=True)
        )
        return writer_with_trigger.start(
            checkpointLocation=self.output.path("progress")
        )

    def catch_up(self, input_dir: str, at_once: bool = False) -> None:
        """Process the files that have arrived since the last run, then stop."""
        self.start(input_dir, at_once=at_once).awaitTermination()
