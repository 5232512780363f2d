"""Merge-on-read upserts on plain Parquet."""

from __future__ import annotations

import uuid
from collections.abc import Sequence
from dataclasses import dataclass
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, desc, expr, lit, pmod, row_number

from tagloom.runtime import files
from tagloom.sources.tables import create_small_df

_DONE = "_DONE"
_N_BUCKETS = 1 << 16
_MAX_LOOKUP_BUCKETS = 1 << 12


class _Segment(NamedTuple):
    """A directory holding the changes from a contiguous range of batches."""

    first: int
    last: int
    folder: str


@dataclass(frozen=True)
class KeyedTable:
    """A table with one row per ``key``, updated in numbered batches.

    Each batch writes only its changes, and reads return the latest row per key. A batch is visible
    once its commit marker is written, and merging it again is a no-op, so a restarted job applies
    each change exactly once.

    Recent segments are compacted into one when their total size reaches ``growth`` times that of
    the oldest among them, which keeps write amplification logarithmic. Rows are sorted by a hash
    bucket of their first key column. In tables larger than ``prune_bytes``, a lookup of a few keys
    skips the Parquet pages of all other buckets.

    With an empty ``key`` the table is append-only: batches are never compacted, and reads need no
    shuffle.
    """

    spark: SparkSession
    path: str
    schema: str
    key: Sequence[str]
    growth: int = 8
    prune_bytes: int = 64 << 20

    def _runs(self, before: float = float("inf")) -> list[_Segment]:
        """Return the fewest committed segments covering batch IDs < ``before``, oldest first."""
        committed = []
        for marker in files.glob_paths(self.spark, f"{self.path}/batches-*/{_DONE}"):
            first_batch_id, last_batch_id = map(int, marker.split("-")[-3:-1])
            committed.append(
                _Segment(first_batch_id, last_batch_id, marker.removesuffix(_DONE))
            )
        selected = []
        for segment in sorted(
            committed, key=lambda segment: (segment.first, -segment.last)
        ):
            if segment.last < before and (
                not selected or segment.first > selected[-1].last
            ):
                selected.append(segment)
        return selected

    def _bucket(self) -> Column:
        return pmod(F.hash(self.key[0]), lit(_N_BUCKETS)) if self.key else lit(0)

    def _scan(self, segments: Sequence[_Segment]) -> DataFrame:
        schema = f"{self.schema}, _batch long, _deleted boolean, _bucket int"
        if not segments:
            return create_small_df(self.spark, [], schema)
        return self.spark.read.schema(schema).parquet(
            *(segment.folder for segment in segments)
        )

    def _write(
        self, df: DataFrame, first_batch_id: int, last_batch_id: int
    ) -> _Segment:
        segment_dir = (
            f"{self.path}/batches-{first_batch_id}-{last_batch_id}-{uuid.uuid4().hex}"
        )
        (df.sortWithinPartitions("_bucket") if self.key else df).write.parquet(
            segment_dir
        )
        files.write_bytes_atomically(self.spark, f"{segment_dir}/{_DONE}", b"")
        return _Segment(first_batch_id, last_batch_id, segment_dir)

    def _newest(self, df: DataFrame) -> DataFrame:
        window = Window.partitionBy("_bucket", *self.key).orderBy(
            desc("_batch"), "_deleted"
        )
        return (
            df.withColumn("_age", row_number().over(window))
            .filter("_age = 1")
            .drop("_age")
        )

    @staticmethod
    def _live(df: DataFrame) -> DataFrame:
        return df.filter("NOT _deleted").drop("_batch", "_deleted", "_bucket")

    def _sizes(self, segments: Sequence[_Segment]) -> list[int]:
        return [files.size(self.spark, segment.folder) for segment in segments]

    def _compact(self) -> None:
        segments = self._runs()
        sizes = self._sizes(segments)
        for start, size in enumerate(sizes[:-1]):
            if sum(sizes[start:]) >= self.growth * size:
                df = self._scan(segments[start:]).repartitionByRange(
                    "_bucket", *self.key
                )
                self._write(self._newest(df), segments[start].first, segments[-1].last)
                return

    def _pruned(self, df: DataFrame, among: DataFrame) -> DataFrame:
        """Filter to the buckets in ``among``, unless there are too many to help skip pages."""
        buckets = (
            among.select(self._bucket())
            .distinct()
            .limit(_MAX_LOOKUP_BUCKETS + 1)
            .collect()
        )
        if len(buckets) > _MAX_LOOKUP_BUCKETS:
            return df
        return df.filter(col("_bucket").isin([bucket for (bucket,) in buckets]))

    def next_batch_id(self) -> int:
        """Return the last committed batch ID plus one, or 0 if nothing is committed."""
        return max((segment.last for segment in self._runs()), default=-1) + 1

    def read(
        self, before: float = float("inf"), among: DataFrame | None = None
    ) -> DataFrame:
        """Read the snapshot prior to batch ``before``; ``among`` filters on leading key columns."""
        segments = self._runs(before)
        df = self._scan(segments)
        if among is not None:
            if sum(self._sizes(segments)) > self.prune_bytes:
                df = self._pruned(df, among)
            df = df.join(among, among.columns, "left_semi").select(df.columns)
        return self._live(self._newest(df) if self.key and len(segments) > 1 else df)

    def merge(
        self, batch_id: int, upserts: DataFrame, deletes: DataFrame | None = None
    ) -> DataFrame:
        """Delete the keys in ``deletes``, then upsert. Return a scan of the upserted rows."""
        marker_glob = f"{self.path}/batches-{batch_id}-{batch_id}-*/{_DONE}"
        if markers := files.glob_paths(self.spark, marker_glob):
            return self._live(
                self._scan(
                    [_Segment(batch_id, batch_id, markers[0].removesuffix(_DONE))]
                )
            )
        changes = upserts.withColumn("_deleted", lit(False))
        if deletes is not None:
            tombstones = deletes.select(*self.key, lit(True).alias("_deleted"))
            changes = changes.unionByName(tombstones, allowMissingColumns=True)
        changes = changes.withColumns(
            {"_batch": expr(f"{batch_id}L"), "_bucket": self._bucket()}
        )
        segment = self._write(changes, batch_id, batch_id)
        if self.key:
            self._compact()
        return self._live(self._scan([segment]))
