"""Incremental secret scanning of file history, scanning each blob once per rule version.

A history repeats the same content across many paths and revisions, and most of it is unchanged
since the previous run. File versions are therefore content-addressed, and a ledger tracks which
(blob, rule version) pairs have been scanned. Only new pairs are scanned, and the ledger's findings
are joined back to all file versions.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from functools import partial
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array_position,
    array_size,
    broadcast,
    col,
    collect_set,
    element_at,
    expr,
    lit,
    monotonically_increasing_id,
    pmod,
    sort_array,
    struct,
    transform,
    xxhash64,
)
from pyspark.sql.types import LongType, StringType

from tagloom.functions.arrays import constant_array, or_empty
from tagloom.llm.blob_ledger import (
    FINDINGS_FIELD,
    BlobLedger,
    blob_id,
    findings,
    with_pending_versions,
)
from tagloom.llm.columns import (
    apply_scalar_udf,
    ensure_parallelism,
    unique_column_name,
    to_utf8,
)
from tagloom.llm.joins import salted_left_join
from tagloom.llm.secret_rules import RULES, Rule
from tagloom.runtime.scratch import (
    drop_materialized,
    materialize,
    eager_shuffle_cleanup,
)

MAX_LEDGER_FOLDERS = 16

# Bloom filter size in 64-bit words. Each blob sets three bits in a single word.
_BLOOM_FILTER_WORDS = 1 << 20
_BLOOM_MASK_EXPR = " | ".join(
    f"shiftleft(1L, hash({seed}, blob_id))" for seed in range(3)
)


class ScanResult(NamedTuple):
    """All file versions with their detected secrets, plus counts of total and scanned work."""

    versions: DataFrame
    n_blobs: int
    n_scanned_blobs: int
    n_scanned_pairs: int


def _apply_bloom_filter(df: DataFrame, target_blobs: DataFrame) -> DataFrame:
    """Filter ``df`` to ``target_blobs`` without shuffling it, allowing a few false positives."""
    word_index = pmod(xxhash64("blob_id"), lit(_BLOOM_FILTER_WORDS)).alias("word_no")
    bloom_filter = target_blobs.groupBy(word_index).agg(
        expr(f"bit_or({_BLOOM_MASK_EXPR}) AS word")
    )
    joined = df.select("*", word_index).join(broadcast(bloom_filter), "word_no")
    return joined.filter(f"(word | {_BLOOM_MASK_EXPR}) = word").select(df.columns)


def _get_ledger_entries(ledger: BlobLedger, versions: DataFrame) -> DataFrame:
    """Return ledger entries covering the materialized ``versions``.

    A ledger much larger than ``versions`` is Bloom-filtered to reduce shuffle volume.
    """
    entries = ledger.entries()
    return (
        _apply_bloom_filter(entries, versions)
        if entries.count() > 2 * versions.count()
        else entries
    )


def _scan_blob(
    rules: Mapping[int, Rule], text: bytes, versions: Sequence[int]
) -> tuple[list]:
    content = text.decode(errors="replace")
    return (
        [
            (version, *span)
            for version in versions
            for span in rules[version].spans(content)
        ],
    )


def _build_ledger_entries(
    texts: DataFrame, pending_blobs: DataFrame, rules: Mapping[int, Rule]
) -> DataFrame:
    # Each task shuffles only one text per blob, so heavily duplicated content is not a hot key.
    blobs = texts.dropDuplicates(["blob_id"]).join(pending_blobs, "blob_id")
    scan_output = apply_scalar_udf(
        partial(_scan_blob, rules), FINDINGS_FIELD, col("text"), col("rule_versions")
    )
    return blobs.select(
        "blob_id", "rule_versions", scan_output["findings"].alias("findings")
    )


def _secrets_by_blob(entries: DataFrame, rules: Mapping[int, Rule]) -> DataFrame:
    versions = constant_array(list(rules), LongType())
    kinds = constant_array([rule.kind for rule in rules.values()], StringType())
    rule_position = (
        array_position(versions, col("rule_version")).cast("int").alias("place")
    )
    sorted_findings = sort_array(collect_set(struct("start", rule_position, "stop")))
    secrets = transform(
        sorted_findings,
        lambda finding: struct(
            element_at(kinds, finding["place"]).alias("kind"),
            finding["start"].alias("start"),
            finding["stop"].alias("stop"),
        ),
    )
    return (
        findings(entries, list(rules)).groupBy("blob_id").agg(secrets.alias("secrets"))
    )


def scan_history(
    history: DataFrame,
    ledger_path: str,
    rules: Sequence[Rule] = RULES,
    text_col: str = "text",
    max_ledger_folders: int = MAX_LEDGER_FOLDERS,
) -> ScanResult:
    """Update the ledger from ``history`` (one row per file version) and report each row's secrets.

    The result's ``versions`` contains every row of ``history``, with the text column replaced by
    ``blob_id`` and ``secrets``. ``secrets`` lists ``(kind, start, stop)`` with code point offsets,
    sorted by start and then by position in ``rules``; secrets of different kinds may overlap.
    Findings from other rule versions stay in the ledger but are not reported, so reverting to such
    a version needs no rescan. ``history`` may contain only the latest revisions. A ledger that
    exceeds ``max_ledger_folders`` is compacted first, which does not affect the results.

    Null text is treated as the empty blob, which has no secrets. Texts are never truncated. All
    other columns pass through, regardless of their names or null values. Duplicate rows are
    preserved, and empty input returns no rows. ``history`` is read twice; a blob missing from the
    second read raises an error so that it is never reported as clean.
    """
    rules_by_version = {rule.version: rule for rule in rules}
    if len(rules_by_version) < len(rules):
        raise ValueError("two rules have the same definition")
    spark = history.sparkSession
    salt_col = unique_column_name(history, "spread_by")
    ledger = BlobLedger(spark, ledger_path)
    history = ensure_parallelism(history)
    new_columns = {
        "blob_id": blob_id(text_col),
        salt_col: monotonically_increasing_id(),
    }
    versions = materialize(
        history.withColumns(new_columns).drop(text_col, "secrets"), "versions"
    )

    ledger.compact(max_ledger_folders)
    blob_ids = versions.select("blob_id").distinct()
    blobs = with_pending_versions(
        blob_ids, _get_ledger_entries(ledger, versions), list(rules_by_version)
    )
    blobs = materialize(
        blobs.withColumn("n_unseen", array_size("rule_versions")), "blobs"
    )
    stats = blobs.selectExpr(
        "count(*)", "count_if(n_unseen > 0)", "nvl(sum(n_unseen), 0)"
    )
    n_blobs, n_pending, n_pairs = stats.first()
    if n_pending:
        pending_blobs = blobs.filter("n_unseen > 0")
        texts = history.select(blob_id(text_col), to_utf8(text_col)).toDF(
            "blob_id", "text"
        )
        if 2 * n_pending < n_blobs:
            texts = _apply_bloom_filter(texts, pending_blobs)
        with eager_shuffle_cleanup(spark):
            if (
                ledger.record(
                    _build_ledger_entries(texts, pending_blobs, rules_by_version)
                )
                < n_pending
            ):
                raise RuntimeError(
                    "the history changed during the scan, which has to be repeated"
                )
    drop_materialized(blobs)

    secrets = _secrets_by_blob(_get_ledger_entries(ledger, versions), rules_by_version)
    annotated = salted_left_join(versions, secrets, "blob_id", salt_col)
    annotated = annotated.withColumn("secrets", or_empty("secrets")).drop(salt_col)
    return ScanResult(annotated, n_blobs, n_pending, n_pairs)
