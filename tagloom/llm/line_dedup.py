"""Deduplicate lines across documents.

Texts are split on line feeds; a null or empty text counts as one empty line. A line's dedup key is
the line with surrounding ASCII whitespace stripped and A-Z lowercased. For keys of at least
``min_chars`` code points, all occurrences are kept in the lowest-id document containing the key and
removed from every other document. Keys are compared by a 128-bit hash.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    array_max,
    array_prepend,
    asc_nulls_last,
    col,
    collect_set,
    flatten,
    size,
    sort_array,
    split,
    struct,
    transform,
    when,
    zip_with,
)

from tagloom.llm.arrays import run_ids, run_offsets
from tagloom.llm.columns import ensure_parallelism, unique_column_name, to_utf8
from tagloom.llm.joins import document_key
from tagloom.runtime.scratch import materialize

MIN_CHARS = 10

_SORT_COLUMNS = ("high", "low", "id", "position")
_LINES_SCHEMA = (
    "id long, text_hash long, position int, high long, low long, is_first boolean"
)
_NULL_ID = np.iinfo(np.int64).max


def _mark_first_occurrences(
    batches: Iterable[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Stream sorted lines and set ``is_first`` on those in the first document for each hash."""
    prev_hash = prev_first_id = None
    for batch in filter(len, batches):
        high = batch["high"].to_numpy()
        low = batch["low"].to_numpy()
        ids = batch["id"].fill_null(_NULL_ID).to_numpy()
        runs = run_offsets(high, low)
        first_ids = ids[runs[:-1]]
        if (high[0], low[0]) == prev_hash:
            first_ids[0] = prev_first_id
        prev_hash = (high[-1], low[-1])
        prev_first_id = first_ids[-1]
        yield batch.append_column(
            "is_first", pa.array(ids == np.repeat(first_ids, np.diff(runs)))
        )


def _hash_lines(
    min_chars: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Hash lines, flag first occurrences within each batch, and emit an end marker per document."""
    for batch in batches:
        digests = bytearray()
        positions = []
        n_keys = []
        n_lines = []
        for text in batch["text"]:
            lines = text.as_py().lower().split(b"\n")
            n_before = len(positions)
            for position, key in enumerate(map(bytes.strip, lines)):
                if (
                    len(key) >= 4 * min_chars
                    or len(key.decode(errors="replace")) >= min_chars
                ):
                    digests += xxhash.xxh3_128_digest(key)
                    positions.append(position)
            n_keys.append(len(positions) - n_before)
            n_lines.append(len(lines))
        documents = batch.select(["id", "text_hash"])
        high, low = np.frombuffer(digests, "<i8").reshape(-1, 2).T
        hashed = documents.take(run_ids(np.array(n_keys)))
        hashed = hashed.append_column("position", pa.array(positions, pa.int32()))
        hashed = hashed.append_column("high", pa.array(high)).append_column(
            "low", pa.array(low)
        )
        order = pc.sort_indices(
            hashed, [(column, "ascending") for column in _SORT_COLUMNS]
        )
        yield from _mark_first_occurrences([hashed.take(order)])

        null_hash = pa.nulls(len(batch), pa.int64())
        end_markers = documents.append_column("position", pa.array(n_lines, pa.int32()))
        end_markers = end_markers.append_column("high", null_hash).append_column(
            "low", null_hash
        )
        yield end_markers.append_column("is_first", pa.repeat(False, len(batch)))


def build_keep_bitmaps(
    docs: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
    min_chars: int = MIN_CHARS,
) -> DataFrame:
    """Build a bitmap of the lines to keep in each document, shuffling hashes instead of text.

    Hashes are range-partitioned and sorted by document and position, and each partition is scanned
    once. The same scan first runs within each input batch, so a line that appears in most
    documents contributes only one candidate document per batch.

    Returns one row per document: ``doc_id``, ``text_hash``, ``n_lines``, ``n_dropped`` and
    ``keep_bitmap``, which is run-length encoded as the (start, length) of each run of kept lines.

    Ids must be integers, and null ids sort last. Rows sharing an id count as one document for
    deduplication, but each distinct text gets its own bitmap. Other columns are ignored, and empty
    input returns no rows.
    """
    key = document_key(id_col, text_col)
    texts = docs.select(key["id"].cast("long"), key["text_hash"], to_utf8(text_col))
    texts = ensure_parallelism(texts.toDF("id", "text_hash", "text"))
    lines = materialize(
        texts.mapInArrow(partial(_hash_lines, min_chars), _LINES_SCHEMA), "line-hashes"
    )

    candidates = (
        lines.filter("is_first").drop("is_first").repartitionByRange("high", "low")
    )
    flagged = candidates.sortWithinPartitions(*map(asc_nulls_last, _SORT_COLUMNS))
    flagged = flagged.mapInArrow(_mark_first_occurrences, _LINES_SCHEMA)

    # Each run of kept lines ends at a dropped line or at the end of the document.
    run_ends = (
        lines.unionByName(flagged).filter("NOT is_first").groupBy("id", "text_hash")
    )
    run_ends = run_ends.agg(sort_array(collect_set("position")).alias("stops"))
    runs = zip_with(
        array_prepend("stops", -1),
        "stops",
        lambda prev, stop: struct(
            (prev + 1).alias("start"), (stop - prev - 1).alias("length")
        ),
    )
    return run_ends.select(
        col("id").alias("doc_id"),
        "text_hash",
        array_max("stops").cast("long").alias("n_lines"),
        (size("stops") - 1).cast("long").alias("n_dropped"),
        F.filter(runs, lambda run: run["length"] > 0).alias("keep_bitmap"),
    )


def apply_bitmaps(
    docs: DataFrame,
    bitmaps: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
    with_counts: bool = False,
) -> DataFrame:
    """Remove duplicate lines from ``docs`` using the output of :func:`build_keep_bitmaps`.

    All rows are returned. A text with every line dropped becomes empty. A text with no dropped
    lines or no bitmap is unchanged, even if null. ``with_counts`` adds ``n_lines`` and
    ``n_dropped``.
    """
    bitmap_col = unique_column_name(docs, "bitmap")
    bitmap = col(bitmap_col)
    join_key = struct(
        bitmap["doc_id"].alias("id"), bitmap["text_hash"].alias("text_hash")
    )
    bitmap_structs = bitmaps.select(struct("*").alias(bitmap_col)).hint("shuffle_hash")
    joined = docs.join(
        bitmap_structs, document_key(id_col, text_col) == join_key, "left"
    )

    def filter_lines(lines):
        return flatten(
            transform(
                bitmap["keep_bitmap"],
                lambda run: F.slice(lines, run["start"] + 1, run["length"]),
            )
        )

    # Wrap the lines in a one-element array so the text is split once, not once per run.
    deduped = array_join(transform(array(split(text_col, "\n")), filter_lines)[0], "\n")
    columns = {
        text_col: when(bitmap["n_dropped"] > 0, deduped).otherwise(col(text_col))
    }
    if with_counts:
        columns |= {name: bitmap[name] for name in ("n_lines", "n_dropped")}
    return joined.withColumns(columns).drop(bitmap_col)
