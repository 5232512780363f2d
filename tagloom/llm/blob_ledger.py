"""A persistent ledger of which rule versions have scanned each blob, and their findings.

A *blob* is content addressed by its SHA-256. The ledger is append-only: each scan adds one folder,
which becomes visible once its commit marker is written. An interrupted scan is simply rerun, and
concurrent scans at worst duplicate some work. The ledger stores offsets, never the text itself.

A *snapshot* is a folder that compacts all earlier ones into one entry per blob. Its marker lists
the superseded folders, which later reads skip. They are retained for scans still reading them.
"""

from __future__ import annotations

import uuid
from collections.abc import Sequence
from dataclasses import dataclass
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_except,
    col,
    collect_list,
    flatten,
    get,
    inline,
    sha2,
    sort_array,
    transform,
    unhex,
)
from pyspark.sql.types import LongType

from tagloom.functions.arrays import constant_array, or_empty
from tagloom.llm.columns import to_utf8
from tagloom.runtime import files
from tagloom.sources.tables import create_small_df

FINDINGS_FIELD = "findings array<struct<rule_version: long, start: long, stop: long>>"
ENTRIES_SCHEMA = f"blob_id binary, rule_versions array<long>, {FINDINGS_FIELD}"

_COMMIT_MARKER = "_RECORDED"
_SCAN, _SNAPSHOT = "scan-", "snapshot-"


def blob_id(text: Column | str) -> Column:
    """Return the SHA-256 digest of a text, treating null as an empty string."""
    return unhex(sha2(to_utf8(text), 256))


class LedgerFolders(NamedTuple):
    """Committed folder names, split into current ones and those superseded by a snapshot."""

    current: list[str]
    superseded: list[str]


@dataclass(frozen=True)
class BlobLedger:
    """A ledger stored under ``path``, which need not exist yet."""

    spark: SparkSession
    path: str

    def folders(self) -> LedgerFolders:
        """List the folders committed so far."""
        markers = files.glob_paths(self.spark, f"{self.path}/*/{_COMMIT_MARKER}")
        by_name = {marker.split("/")[-2]: marker for marker in markers}
        compacted = set()
        for name, marker in by_name.items():
            if name.startswith(_SNAPSHOT) and name not in compacted:
                compacted.update(files.read_bytes(self.spark, marker).decode().split())
        return LedgerFolders(
            sorted(by_name.keys() - compacted), sorted(by_name.keys() & compacted)
        )

    def _read(self, names: Sequence[str]) -> DataFrame:
        if not names:
            return create_small_df(self.spark, [], ENTRIES_SCHEMA)
        return self.spark.read.schema(ENTRIES_SCHEMA).parquet(
            *(f"{self.path}/{name}" for name in names)
        )

    def _add(
        self, prefix: str, entries: DataFrame, superseded: Sequence[str] = ()
    ) -> str:
        name = f"{prefix}{uuid.uuid4().hex}"
        entries.write.parquet(f"{self.path}/{name}")
        files.write_bytes_atomically(
            self.spark,
            f"{self.path}/{name}/{_COMMIT_MARKER}",
            "\n".join(superseded).encode(),
        )
        return name

    def entries(self) -> DataFrame:
        """Read the entries of all committed scans. A blob has at most one per current folder."""
        return self._read(self.folders().current)

    def record(self, entries: DataFrame) -> int:
        """Atomically append one scan's ``ENTRIES_SCHEMA`` rows and return the row count."""
        return self._read([self._add(_SCAN, entries)]).count()

    def compact(self, max_folders: int = 1) -> None:
        """Write a snapshot if more than ``max_folders`` folders are current. Nothing is deleted."""
        current, superseded = self.folders()
        if len(current) > max_folders:
            by_blob = self._read(current).groupBy("blob_id")
            merged = by_blob.agg(
                _merge_distinct("rule_versions"), _merge_distinct("findings")
            )
            self._add(_SNAPSHOT, merged, current + superseded)


def _merge_distinct(array_col: str) -> Column:
    # Sorting first keeps deduplication fast for blobs with many findings.
    sorted_items = sort_array(flatten(collect_list(array_col)))

    def deduplicate(items: Column) -> Column:
        return F.filter(items, lambda item, i: ~item.eqNullSafe(get(items, i - 1)))

    return transform(array(sorted_items), deduplicate)[0].alias(array_col)


def with_pending_versions(
    blobs: DataFrame, entries: DataFrame, versions: Sequence[int]
) -> DataFrame:
    """Add ``rule_versions`` to distinct blobs, listing the ``versions`` yet to scan each one."""
    seen = entries.groupBy("blob_id").agg(
        flatten(collect_list("rule_versions")).alias("seen")
    )
    pending = array_except(constant_array(list(versions), LongType()), or_empty("seen"))
    return (
        blobs.join(seen, "blob_id", "left")
        .withColumn("rule_versions", pending)
        .drop("seen")
    )


def findings(entries: DataFrame, versions: Sequence[int]) -> DataFrame:
    """Return ``(blob_id, rule_version, start, stop)`` for each finding from ``versions``.

    The result may contain duplicates.
    """
    exploded = entries.select("blob_id", inline("findings"))
    return exploded.filter(col("rule_version").isin(list(versions)))
