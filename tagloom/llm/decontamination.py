"""Detect and remove test set contamination in training text.

Texts are normalised by lower-casing A-Z. Words are runs of digits, ASCII letters and non-ASCII
characters, so differences in case, spacing and punctuation do not prevent a match.
"""

from __future__ import annotations

import string
from collections.abc import Sequence
from functools import partial

import numpy as np
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    coalesce,
    col,
    collect_set,
    concat,
    concat_ws,
    length,
    lit,
    octet_length,
    sha2,
    try_divide,
    unhex,
    when,
    xxhash64,
    zip_with,
)

from tagloom.llm.arrays import sizes_to_offsets
from tagloom.llm.columns import (
    row_to_json,
    apply_scalar_udf,
    ensure_parallelism,
    unique_column_name,
    to_utf8,
    with_struct_fields,
)
from tagloom.llm.joins import salted_left_join
from tagloom.llm.suffix_automaton import SuffixAutomaton
from tagloom.operators.ordering import with_offset
from tagloom.runtime.scratch import drop_materialized, materialize, read_materialized

WINDOW_SIZE = 13
MAX_COVERAGE = 0.05
# An automaton needs about 80 times the size of its items in worker memory.
MAX_ITEM_BYTES = 4 << 20

_SEPARATORS = bytes(code for code in range(128) if not chr(code).isalnum())
_NORMALISATION_TABLE = bytes.maketrans(
    string.ascii_uppercase.encode() + _SEPARATORS,
    string.ascii_lowercase.encode() + b" " * len(_SEPARATORS),
)
_FINDINGS_SCHEMA = (
    "n_words long, n_hit long, longest_match long, item_ids array<string>,"
    " hit_spans array<struct<first_word: int, stop_word: int, start: int, stop: int>>"
)


def _merge_ranges(ranges: Sequence[tuple[int, int]]) -> list[list[int]]:
    merged: list[list[int]] = []
    for start, stop in sorted(ranges):
        if merged and start <= merged[-1][1]:
            merged[-1][1] = max(merged[-1][1], stop)
        else:
            merged.append([start, stop])
    return merged


def _add_char_offsets(
    normalised: bytes, ranges: Sequence[Sequence[int]]
) -> list[tuple]:
    """Extend each word range with its start and stop offsets in code points."""
    if not ranges:
        return []
    data = np.frombuffer(normalised, np.uint8)
    word_bounds = np.flatnonzero(np.diff(data != ord(" "), prepend=False, append=False))
    offsets = sizes_to_offsets(data >> 6 != 0b10)[word_bounds]
    return [
        (start, stop, offsets[2 * start], offsets[2 * stop - 1])
        for start, stop in ranges
    ]


def _scan(automaton: Broadcast, text: bytes, others: list[dict] | None = None) -> tuple:
    """Scan one text and merge the result with ``others``, the findings of other automata."""
    normalised = text.translate(_NORMALISATION_TABLE)
    words = normalised.split()
    longest, windows, item_ids = automaton.value.match(words)
    for other in others or ():
        longest = max(longest, other["longest_match"])
        windows += [
            (span["first_word"], span["stop_word"]) for span in other["hit_spans"]
        ]
        item_ids.update(other["item_ids"])
    ranges = _merge_ranges(windows)
    n_hit = sum(stop - start for start, stop in ranges)
    return (
        len(words),
        n_hit,
        longest,
        sorted(item_ids - {None}),
        _add_char_offsets(normalised, ranges),
    )


def _shard_items(items: DataFrame, max_item_bytes: int) -> list[DataFrame]:
    """Deduplicate and shard the items. A shard exceeds ``max_item_bytes`` by at most one item."""
    items = items.select(col("item_id").cast("string"), coalesce("text", lit("")))
    items = items.toDF("item_id", "text").distinct()
    size = octet_length(concat_ws(" ", "item_id", "text"))
    n_shards = (items.agg(F.sum(size)).first()[0] or 0) // max_item_bytes + 1
    if n_shards == 1:
        return [items]
    hashed = materialize(
        items.withColumn("place", xxhash64("item_id", "text")), "items"
    )
    items_with_offsets = materialize(
        with_offset(hashed, "offset", size, ["place"]), "item-shards"
    )
    return [
        items_with_offsets.filter(f"offset div {max_item_bytes} = {n}")
        for n in range(n_shards)
    ]


def _broadcast_automaton(shard: DataFrame, window: int) -> Broadcast:
    rows = shard.select("item_id", "text").collect()
    tokenized = [
        (item_id, text.encode().translate(_NORMALISATION_TABLE).split())
        for item_id, text in rows
    ]
    return shard.sparkSession.sparkContext.broadcast(SuffixAutomaton(tokenized, window))


def _with_findings_by_shard(
    docs: DataFrame,
    findings_col: str,
    shards: Sequence[DataFrame],
    text_col: str,
    window: int,
) -> DataFrame:
    """Add an array of per-shard findings. Each pass materializes its findings but not the text."""
    digest_col = unique_column_name(docs, "digest")
    salt_col = unique_column_name(docs, "spread_by")
    keys = {
        digest_col: unhex(sha2(to_utf8(text_col), 256)),
        salt_col: row_to_json(docs.drop(text_col)),
    }
    keyed, shard_results = docs.withColumns(keys), []
    for shard in shards:
        automaton = _broadcast_automaton(shard, window)
        findings = apply_scalar_udf(
            partial(_scan, automaton), _FINDINGS_SCHEMA, to_utf8(text_col)
        )
        shard_results.append(
            materialize(
                keyed.select(digest_col, findings.alias(findings_col)), "shard-findings"
            )
        )
        automaton.destroy()
    merged = (
        read_materialized(shard_results)
        .groupBy(digest_col)
        .agg(collect_set(findings_col).alias(findings_col))
    )
    merged = materialize(merged, "findings")
    for result in shard_results:
        drop_materialized(result)
    return salted_left_join(keyed, merged, digest_col, salt_col).drop(*keys)


def _with_findings(
    docs: DataFrame,
    findings_col: str,
    items: DataFrame,
    text_col: str,
    window: int,
    max_item_bytes: int,
) -> DataFrame:
    if window < 1:
        raise ValueError("a window has at least one word")
    docs = ensure_parallelism(docs)
    inputs = [to_utf8(text_col)]
    *other_shards, last_shard = _shard_items(items, max_item_bytes)
    if other_shards:
        docs = _with_findings_by_shard(
            docs, findings_col, other_shards, text_col, window
        )
        inputs.append(col(findings_col))
    scan = partial(_scan, _broadcast_automaton(last_shard, window))
    return docs.withColumn(
        findings_col, apply_scalar_udf(scan, _FINDINGS_SCHEMA, *inputs)
    )


def _is_contaminated(findings: Column, max_coverage: float) -> Column:
    coverage = try_divide(findings["n_hit"], findings["n_words"])
    return (findings["n_hit"] > 0) & (coverage >= max_coverage)


def _remove_spans(text: Column, spans: Column) -> Column:
    starts = concat(array(lit(0)), spans["stop"])
    stops = concat(spans["start"], array(length(text)))
    segments = zip_with(
        starts, stops, lambda start, stop: text.substr(start + 1, stop - start)
    )
    return when(F.size(spans) == 0, text).otherwise(array_join(segments, ""))


def find_contamination(
    docs: DataFrame,
    items: DataFrame,
    text_col: str = "text",
    window: int = WINDOW_SIZE,
    max_coverage: float = MAX_COVERAGE,
    max_item_bytes: int = MAX_ITEM_BYTES,
) -> DataFrame:
    """Match each document against a suffix automaton of the test ``items`` (item_id, text).

    A window is ``window`` consecutive words of an item, or the whole item if it is shorter. A hit
    is a document word covered by a matching window. Adds these columns to ``docs``:

    - ``n_words``, ``n_hit`` and ``longest_match``, the most consecutive words shared with an item;
    - ``item_ids``: the distinct ids of the items with a matching window, as sorted strings;
    - ``hit_spans``: the runs of consecutive hits, as word and code point ranges;
    - ``contaminated``: whether there are hits and they cover at least ``max_coverage`` of the words.

    Up to ``max_item_bytes`` of items need one pass and no shuffle. Larger sets are sharded across
    automata with the same results: each shard adds a pass, and a single join combines them.

    Null and empty texts have no words, and an empty ``items`` produces no hits. An item with a null
    id produces hits but is not listed. Duplicate items count once; duplicate documents are kept.
    """
    findings_col = unique_column_name(docs, "findings")
    scanned = _with_findings(
        docs, findings_col, items, text_col, window, max_item_bytes
    )
    contaminated = _is_contaminated(col(findings_col), max_coverage)
    return (
        with_struct_fields(scanned, col(findings_col))
        .withColumn("contaminated", contaminated)
        .drop(findings_col)
    )


def decontaminate(
    docs: DataFrame,
    items: DataFrame,
    text_col: str = "text",
    window: int = WINDOW_SIZE,
    max_coverage: float = MAX_COVERAGE,
    max_item_bytes: int = MAX_ITEM_BYTES,
) -> DataFrame:
    """Remove the matches found by :func:`find_contamination`, keeping the columns of ``docs``.

    Contaminated documents are dropped, and hit spans are removed from the rest. Texts without hits,
    including nulls, are unchanged. ``window`` is the minimum match length: a shorter match is only
    removed if it is an entire item.
    """
    findings_col = unique_column_name(docs, "findings")
    scanned = _with_findings(
        docs, findings_col, items, text_col, window, max_item_bytes
    )
    filtered = scanned.filter(~_is_contaminated(col(findings_col), max_coverage))
    return filtered.withColumn(
        text_col, _remove_spans(col(text_col), col(findings_col)["hit_spans"])
    ).drop(findings_col)
