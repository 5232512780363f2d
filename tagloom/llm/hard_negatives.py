"""Hard negative mining for contrastive training, using a secondary sort.

A hard negative has a different label from its anchor and scores within a window below one of the
anchor's positives: high enough to be informative, but not so high that it may be mislabeled.

Pair scores are packed into keys that sort bytewise by (anchor, descending score, id). The keys are
partitioned by anchor and sorted, then each partition is scanned once: a positive opens its window,
and a negative is emitted for every open window that contains it. Only open windows stay in memory.

Anchors are broadcast in batches, so rows are scored in place. To avoid shuffling every pair, a
first pass computes the window bounds, and each task in the second pass emits only its local top-k
pairs per window. No other pair can appear in the result.
"""

from __future__ import annotations

import itertools
import struct
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame, Row
from pyspark.sql.functions import array_size, col

from tagloom.llm import arrays
from tagloom.llm.columns import ensure_parallelism
from tagloom.llm.leaders import (
    CANDIDATES_SCHEMA,
    HIGHEST,
    LOWEST,
    TopKBuffer,
    merge_top_k,
)
from tagloom.llm.lots import map_query_batches
from tagloom.llm.quantised import Tile, inner_products, tiles
from tagloom.runtime.broadcasts import share
from tagloom.runtime.parallel import core_count, estimate_scan_tasks

MAX_ANCHOR_BYTES = 64 << 20
TRIPLETS_SCHEMA = (
    "anchor_id long, positive_id long, rank int, negative_id long,"
    " positive_score long, negative_score long"
)

# Key layout: anchor index, anchor id, score complement, is-negative flag and row id. All fields are
# big-endian and offset to be unsigned. Positives sort first on tied scores, because a window may
# include its positive's own score.
_KEY_STRUCT = struct.Struct(">IQQ?Q")
_KEY_DTYPE = np.dtype(">u4, >u8, >u8, ?, >u8")
_KEYS_PER_ROW = 4096
_TILE_ANCHORS = 512
_TILE_ROWS = 2048
_BYTES_PER_TOP_K_ENTRY = 24


@dataclass(frozen=True)
class MiningConfig:
    """Configuration for hard negative mining.

    Attributes:
        n_positives: Number of top-scoring same-label rows to select per anchor, excluding itself.
        n_negatives: Maximum number of negatives per (anchor, positive) pair.
        min_percent, max_percent: Inclusive window bounds, as percentages of the positive's score.
        scale: Each component x is quantized to floor(scale * x), which makes all scores exact.
    """

    n_positives: int = 5
    n_negatives: int = 10
    min_percent: int = 30
    max_percent: int = 90
    scale: int = 256

    def __post_init__(self) -> None:
        if min(self.n_positives, self.n_negatives, self.scale) < 1:
            raise ValueError("the counts and the scale must be positive")
        if not 0 <= self.min_percent < self.max_percent <= 100:
            raise ValueError("the window must lie between 0 and 100 percent")

    def window(self, positive_score: int) -> tuple[int, int]:
        """Return the (min, max) score range for a positive's negatives; min > max if empty."""
        min_score = -(-self.min_percent * positive_score // 100)
        return min_score, self.max_percent * positive_score // 100


class _AnchorBatch(NamedTuple):
    """A batch of anchors, indexed in tile order, and their distinct labels."""

    tiles: list[Tile]
    ids: np.ndarray
    labels: pa.Array

    @classmethod
    def of(cls, lot: pa.Table, scale: int) -> _AnchorBatch:
        labels = pc.unique(lot["label"])
        anchor_tiles = list(tiles(lot, labels, scale, itertools.repeat(_TILE_ANCHORS)))
        return cls(
            anchor_tiles,
            np.concatenate([np.empty(0, np.int64), *(t.ids for t in anchor_tiles)]),
            labels,
        )


class _ScoreBounds(NamedTuple):
    """The minimum score among each anchor's positives, and each positive's window bounds."""

    least_positive: np.ndarray
    lows: np.ndarray
    highs: np.ndarray


class _ScoreBlock(NamedTuple):
    """The score matrix of the anchors indexed by ``span`` against a tile of rows."""

    span: slice
    row_ids: np.ndarray
    anchor_ids: np.ndarray
    scores: np.ndarray
    is_same_label: np.ndarray

    def pairs(self, mask: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return anchor indices, scores and row ids where ``mask`` is set, excluding self-pairs."""
        anchors, rows = np.nonzero(mask)
        ids_differ = self.anchor_ids[anchors] != self.row_ids[rows]
        anchors = anchors[ids_differ]
        rows = rows[ids_differ]
        return self.span.start + anchors, self.scores[anchors, rows], self.row_ids[rows]


def _iter_score_blocks(
    anchors: _AnchorBatch, scale: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[_ScoreBlock]:
    # Start with small tiles to raise the top-k thresholds early, which prunes most later pairs.
    sizes = itertools.accumulate(
        itertools.repeat(64), lambda size, _: min(2 * size, _TILE_ROWS)
    )
    for batch in batches:
        for rows in tiles(batch, anchors.labels, scale, sizes):
            start = 0
            for tile in anchors.tiles:
                span = slice(start, start + len(tile.ids))
                is_same_label = tile.labels[:, None] == rows.labels
                yield _ScoreBlock(
                    span, rows.ids, tile.ids, inner_products(tile, rows), is_same_label
                )
                start = span.stop


def _offer_positives(block: _ScoreBlock, positives: TopKBuffer) -> None:
    meets_threshold = block.scores >= positives.floors[block.span, None]
    positives.offer(*block.pairs(block.is_same_label & meets_threshold))


def _offer_negatives(
    block: _ScoreBlock, negatives: TopKBuffer, upper_bounds: np.ndarray
) -> None:
    thresholds = negatives.floors.reshape(upper_bounds.shape)
    in_range = block.scores >= thresholds[block.span].min(axis=1, keepdims=True)
    in_range &= block.scores <= upper_bounds[block.span].max(axis=1, keepdims=True)
    anchor_indices, scores, ids = block.pairs(in_range & ~block.is_same_label)
    pairs, windows = np.nonzero(scores[:, None] <= upper_bounds[anchor_indices])
    negatives.offer(
        anchor_indices[pairs] * upper_bounds.shape[1] + windows,
        scores[pairs],
        ids[pairs],
    )


def _select_top_positives(
    anchors: Broadcast, mining: MiningConfig, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    positives = TopKBuffer(np.full(len(anchors.value.ids), LOWEST), mining.n_positives)
    for block in _iter_score_blocks(anchors.value, mining.scale, batches):
        _offer_positives(block, positives)
    yield pa.record_batch(list(positives.best()), ["slot", "score", "id"])


def _bounds(rows: DataFrame, anchors: Broadcast, mining: MiningConfig) -> _ScoreBounds:
    candidates = rows.mapInArrow(
        partial(_select_top_positives, anchors, mining), CANDIDATES_SCHEMA
    )
    top_positives = merge_top_k(
        candidates, mining.n_positives, estimate_scan_tasks(rows)
    ).toArrow()
    anchor_indices, ranks, scores = (
        top_positives[name].to_numpy() for name in ("slot", "rank", "score")
    )
    shape = len(anchors.value.ids), mining.n_positives
    bounds = _ScoreBounds(
        np.full(shape[0], HIGHEST), np.full(shape, HIGHEST), np.full(shape, LOWEST)
    )
    np.minimum.at(bounds.least_positive, anchor_indices, scores)
    windows = np.array(
        [mining.window(score) for score in scores.tolist()], np.int64
    ).reshape(-1, 2)
    bounds.lows[anchor_indices, ranks - 1], bounds.highs[anchor_indices, ranks - 1] = (
        windows.T
    )
    return bounds


def pack_keys(
    anchor_indices: np.ndarray,
    anchor_ids: np.ndarray,
    scores: np.ndarray,
    is_negative: bool | np.ndarray,
    ids: np.ndarray,
) -> np.ndarray:
    """Encode pairs as binary sort keys: anchor, descending score, positives first, ascending id."""
    keys = np.empty(len(ids), _KEY_DTYPE)
    fields = (
        anchor_indices,
        anchor_ids ^ LOWEST,
        ~scores ^ LOWEST,
        is_negative,
        ids ^ LOWEST,
    )
    for name, values in zip(_KEY_DTYPE.names, fields):
        keys[name] = values
    return keys.view(f"V{_KEY_STRUCT.size}")


def _generate_candidate_keys(
    anchors: Broadcast,
    bounds: Broadcast,
    mining: MiningConfig,
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    min_positive_scores, lower_bounds, upper_bounds = bounds.value
    positives = TopKBuffer(min_positive_scores, mining.n_positives)
    negatives = TopKBuffer(lower_bounds.ravel(), mining.n_negatives)
    for block in _iter_score_blocks(anchors.value, mining.scale, batches):
        _offer_positives(block, positives)
        _offer_negatives(block, negatives, upper_bounds)
    for top_k, slots_per_anchor in ((positives, 1), (negatives, mining.n_positives)):
        slots, scores, ids = top_k.best()
        anchor_indices = slots // slots_per_anchor
        keys = np.unique(
            pack_keys(
                anchor_indices,
                anchors.value.ids[anchor_indices],
                scores,
                top_k is negatives,
                ids,
            )
        )
        offsets = np.append(np.arange(0, len(keys), _KEYS_PER_ROW), len(keys))
        yield pa.record_batch(
            {
                "keys": arrays.to_binary_array(
                    keys.view(np.uint8), offsets * _KEY_STRUCT.size
                )
            }
        )


def _split_keys(row: Row) -> Iterator[tuple[bytes, None]]:
    keys = bytes(row[0])
    return (
        (keys[start : start + _KEY_STRUCT.size], None)
        for start in range(0, len(keys), _KEY_STRUCT.size)
    )


def _decode_anchor_index(key: bytes) -> int:
    return int.from_bytes(key[:4], "big")


@dataclass
class _WindowState:
    positive_id: int
    positive_score: int
    low: int
    high: int
    n_emitted: int = 0


def emit_negatives(
    mining: MiningConfig, pairs: Iterable[tuple[bytes, None]]
) -> Iterator[tuple]:
    """Yield ``TRIPLETS_SCHEMA`` rows in a single pass over sorted keys, skipping duplicates."""
    current_anchor, n_opened, windows = None, 0, []
    for (key, _), _ in itertools.groupby(pairs):
        anchor_index, anchor_id, complement, is_negative, row_id = _KEY_STRUCT.unpack(
            key
        )
        anchor_id, score, row_id = (
            anchor_id + LOWEST,
            HIGHEST - complement,
            row_id + LOWEST,
        )
        if anchor_index != current_anchor:
            current_anchor, n_opened, windows = anchor_index, 0, []
        if is_negative:
            windows = [
                w
                for w in windows
                if score >= w.low and w.n_emitted < mining.n_negatives
            ]
            for w in windows:
                if score <= w.high:
                    w.n_emitted += 1
                    yield anchor_id, w.positive_id, w.n_emitted, row_id, w.positive_score, score
        elif n_opened < mining.n_positives:
            windows.append(_WindowState(row_id, score, *mining.window(score)))
            n_opened += 1


def _mine_batch(rows: DataFrame, mining: MiningConfig, lot: pa.Table) -> DataFrame:
    spark = rows.sparkSession
    anchors = share(spark, _AnchorBatch.of(lot, mining.scale))
    bounds = share(spark, _bounds(rows, anchors, mining))
    packed_keys = rows.mapInArrow(
        partial(_generate_candidate_keys, anchors, bounds, mining), "keys binary"
    )
    n_partitions = max(
        1, min(len(lot), max(core_count(spark), estimate_scan_tasks(rows)))
    )
    pairs = packed_keys.rdd.flatMap(_split_keys)
    sorted_pairs = pairs.repartitionAndSortWithinPartitions(
        n_partitions, _decode_anchor_index
    )
    triplets = sorted_pairs.mapPartitions(partial(emit_negatives, mining))
    return spark.createDataFrame(triplets, TRIPLETS_SCHEMA, verifySchema=False)


def mine_hard_negatives(
    vectors: DataFrame,
    is_anchor: Column,
    mining: MiningConfig = MiningConfig(),
    id_col: str = "vec_id",
    vector_col: str = "embedding",
    label_col: str = "label",
    max_anchor_bytes: int = MAX_ANCHOR_BYTES,
) -> DataFrame:
    """Score each row matching ``is_anchor`` against all rows and return ``TRIPLETS_SCHEMA`` rows.

    The score is the integer inner product with the anchor. Rows are ordered by descending score,
    with ties broken by ascending integer id. For each of an anchor's positives, the top rows in its
    window that have a different label are ranked from 1. A positive scoring below 0 has an empty
    window. Anchors are split into batches by ``max_anchor_bytes``; each batch rescans the rows, but
    batching does not affect the result.

    Rows with a null id, label or vector, or a null or non-finite component, are dropped. Vectors
    may differ in length, and an empty vector scores 0. Scores are clamped to the int64 range.
    Duplicate rows count once, and an anchor is never paired with its own id. Empty input gives
    empty output. Other columns are ignored.
    """

    def select_valid_rows(df: DataFrame) -> DataFrame:
        projected = df.select(col(id_col).cast("long"), label_col, vector_col)
        return projected.toDF("id", "label", "vector").dropna()

    top_k_bytes = _BYTES_PER_TOP_K_ENTRY * mining.n_positives * (1 + mining.n_negatives)
    anchor_bytes = 8 * array_size("vector").cast("long") + top_k_bytes
    process_batch = partial(
        _mine_batch, ensure_parallelism(select_valid_rows(vectors)), mining
    )
    return map_query_batches(
        select_valid_rows(vectors.filter(is_anchor)),
        anchor_bytes,
        max_anchor_bytes,
        process_batch,
    )
