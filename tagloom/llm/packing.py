"""Pack documents into training sequences using best-two-fit (Friesen and Langston, 1991).

Pieces of equal length are interchangeable, so bin packing for the whole corpus is planned from a
histogram of piece lengths, which has at most ``capacity`` rows. The plan is a short list of bin
layouts with repeat counts. Each piece is then assigned to a bin by its rank among pieces of the
same length. The result is identical to packing the pieces sequentially on a single machine.
"""

from __future__ import annotations

import os
from bisect import bisect_right
from collections import Counter
from collections.abc import Iterator, Mapping, Sequence
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    aggregate,
    broadcast,
    col,
    collect_list,
    concat,
    expr,
    lit,
    make_valid_utf8,
    sort_array,
    struct,
    xxhash64,
)

from tagloom.llm.columns import ensure_parallelism, flatten_structs, to_utf8
from tagloom.llm.tokenizing import broadcast_encoder
from tagloom.operators.ordering import with_ordinal
from tagloom.runtime.scratch import materialize
from tagloom.sources.tables import create_small_df

MAX_SEQUENCE_LENGTH = 1024

_PIECES_PER_BATCH = 2048
_PIECE_TYPE = pa.struct(
    {
        "piece": pa.int32(),
        "start": pa.int64(),
        "length": pa.int64(),
        "token_ids": pa.binary(),
    }
)
_SLOTS_SCHEMA = "length long, first_rank long, stop_rank long, per_bin long, first_bin long, first_offset long"


def _encode_and_split(
    encoder: Broadcast, capacity: int, end_id: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        row_indices, pieces = [], []
        for row_idx, ids in enumerate(encoder.value.ids(batch["text"])):
            ids = np.append(ids, end_id).astype("<u4")
            start = 0
            for piece_idx, stop in enumerate(reversed(range(len(ids), 0, -capacity))):
                row_indices.append(row_idx)
                pieces.append(
                    (piece_idx, start, stop - start, ids[start:stop].tobytes())
                )
                start = stop
            if len(pieces) >= _PIECES_PER_BATCH or row_idx == len(batch) - 1:
                piece_batch = pa.RecordBatch.from_struct_array(
                    pa.array(pieces, _PIECE_TYPE)
                )
                yield piece_batch.add_column(
                    0, "doc_id", batch["doc_id"].take(row_indices)
                )
                row_indices, pieces = [], []


def split_documents(
    docs: DataFrame,
    end_id: int,
    capacity: int = MAX_SEQUENCE_LENGTH,
    id_col: str = "doc_id",
    text_col: str = "text",
    tokenizer_path: str | os.PathLike | None = None,
) -> DataFrame:
    """Tokenize each document, append ``end_id``, and split it only if it exceeds ``capacity``.

    Every piece after the first has exactly ``capacity`` tokens. Returns one row per piece:
    ``doc_id``, ``piece`` (zero-based index), ``start`` (token offset in the document), ``length``
    and ``token_ids`` (little-endian unsigned 32-bit integers). A null or empty text yields only
    ``end_id``. Null ids and duplicate rows are processed normally, and other columns are ignored.
    """
    if capacity < 1:
        raise ValueError("capacity must be positive")
    texts = docs.select(col(id_col), to_utf8(make_valid_utf8(text_col))).toDF(
        "doc_id", "text"
    )
    split_fn = partial(
        _encode_and_split,
        broadcast_encoder(docs.sparkSession, tokenizer_path),
        capacity,
        end_id,
    )
    schema = f"doc_id {texts.dtypes[0][1]}, piece int, start long, length long, token_ids binary"
    return ensure_parallelism(texts).mapInArrow(split_fn, schema)


def _find_best_fit_pair(available: np.ndarray, free_space: int) -> tuple[int, ...]:
    """Return the two available lengths with the largest sum that fits ``free_space``, or ``()``.

    Ties go to the most balanced pair, which saves the shortest pieces for small gaps.
    """
    lengths = np.flatnonzero(available[:free_space])
    indices = np.arange(len(lengths))
    pair_idx = np.searchsorted(lengths, free_space - lengths, "right") - 1
    valid = indices[
        (pair_idx > indices) | (pair_idx == indices) & (available[lengths] > 1)
    ][::-1]
    if not len(valid):
        return ()
    best = valid[np.argmax(lengths[valid] + lengths[pair_idx[valid]])]
    return int(lengths[pair_idx[best]]), int(lengths[best])


def plan_bins(
    histogram: Mapping[int, int], capacity: int
) -> Iterator[tuple[Counter, int]]:
    """Run best-two-fit on a length histogram, yielding each bin layout and its repeat count.

    A layout maps piece lengths to counts. Each bin is filled greedily with the longest pieces that
    fit. If it holds several, the shortest is swapped for the two unpacked pieces that best fill its
    space plus the free space, provided their combined length is greater. The layout is repeated
    while enough pieces remain.
    """
    available = np.zeros(capacity + 1, np.int64)
    for length, count in histogram.items():
        if length is None or not 0 < length <= capacity:
            raise ValueError(
                f"a piece of length {length} cannot be packed into {capacity}"
            )
        available[length] = count
    while lengths := np.flatnonzero(available).tolist():
        greedy, free_space, remaining, hi = (
            Counter(),
            capacity,
            available.copy(),
            len(lengths),
        )
        while hi := bisect_right(lengths, free_space, hi=hi):
            hi -= 1
            length = lengths[hi]
            greedy[length] = min(int(available[length]), free_space // length)
            remaining[length] -= greedy[length]
            free_space -= greedy[length] * length
        layout, shortest = greedy, min(greedy)
        if free_space and greedy.total() > 1:
            pair = _find_best_fit_pair(remaining, free_space + shortest)
            if sum(pair) > shortest:
                layout = greedy - Counter([shortest]) + Counter(pair)
        repeats = min(
            (int(available[length]) - max(count, greedy[length])) // count + 1
            for length, count in layout.items()
        )
        for length, count in layout.items():
            available[length] -= count * repeats
        yield layout, repeats


def _slots(histogram: Mapping[int, int], capacity: int) -> Iterator[dict]:
    """Yield one row per layout and piece length, mapping a range of ranks to bins and offsets."""
    next_rank, first_bin = Counter(), 0
    for layout, repeats in plan_bins(histogram, capacity):
        offset = 0
        for length, count in sorted(layout.items(), reverse=True):
            yield {
                "length": length,
                "first_rank": next_rank[length],
                "stop_rank": next_rank[length] + count * repeats,
                "per_bin": count,
                "first_bin": first_bin,
                "first_offset": offset,
            }
            next_rank[length] += count * repeats
            offset += count * length
        first_bin += repeats


def pack_pieces(
    pieces: DataFrame,
    capacity: int = MAX_SEQUENCE_LENGTH,
    identity: Sequence[str] | None = None,
) -> DataFrame:
    """Pack rows by ``length``, adding a zero-based ``sequence_id`` and a contiguous ``offset``.

    Rows of equal length are ordered by a hash of the ``identity`` columns (all by default), so the
    result is independent of partitioning. Duplicate rows each get their own slot, and empty input
    returns no rows. Raises ``ValueError`` if a length is null or outside 1 to ``capacity``.

    Each layout nearly exhausts one length, so the broadcast plan is bounded by ``capacity`` rather
    than corpus size. Ranks are computed over ranges, which tolerates heavily skewed lengths.
    """
    keyed = pieces.select(
        col("length").cast("long"),
        xxhash64(*identity or ["*"]).alias("place"),
        struct("*").alias("row"),
    )
    keyed = materialize(keyed, "pieces")
    histogram = dict(keyed.groupBy("length").count().collect())
    slots = create_small_df(
        pieces.sparkSession, _slots(histogram, capacity), _SLOTS_SCHEMA
    )
    ranked = with_ordinal(keyed, "rank", ["place"], by=["length"])
    assigned = ranked.join(broadcast(slots), "length")
    assigned = assigned.filter("first_rank <= rank AND rank < stop_rank")
    slot = struct(
        expr("first_bin + (rank - first_rank) div per_bin").alias("sequence_id"),
        expr("first_offset + (rank - first_rank) % per_bin * length").alias("offset"),
    )
    return flatten_structs(assigned, "row", slot)


def assemble_sequences(packed: DataFrame) -> DataFrame:
    """Combine packed :func:`split_documents` pieces into one row per sequence for a data loader.

    Columns: ``sequence_id``, the ``doc_ids`` and ``lengths`` of its pieces in order, and their
    concatenated ``token_ids``.
    """
    parts = sort_array(collect_list(struct("offset", "doc_id", "length", "token_ids")))
    return (
        packed.groupBy("sequence_id")
        .agg(parts.alias("parts"))
        .select(
            "sequence_id",
            col("parts.doc_id").alias("doc_ids"),
            col("parts.length").alias("lengths"),
            aggregate(
                "parts.token_ids", lit(b""), lambda acc, ids: concat(acc, ids)
            ).alias("token_ids"),
        )
    )
