"""A distributed flat softmax for vocabularies too large to fit in one task.

The output layer is stored as a table and split into *shards* of consecutive words. The LSTM runs
first and materializes each token's features as a *point*. Each group of points is then paired with
each shard to form a fixed-size *tile*. Each tile computes the log-sum-exp of its own scores, and
these partial results are merged into the exact normaliser. A second pass over the tiles uses that
normaliser to compute the exact gradient.

Tiles run in waves to bound the amount of data shuffled at once. The cost is O(tokens * words).
A word tree avoids this cost, as does ``sharded_series`` when most rows are nearly equal.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    expr,
    monotonically_increasing_id,
    sort_array,
)

from tagloom.functions.scores import log_sum_exp
from tagloom.models import lstm, merging, softmax
from tagloom.models.arrow import (
    to_matrix,
    matrix_to_list_array,
    to_sequences,
    max_block_tokens,
    in_chunks,
)
from tagloom.models.execution import Task, run_with_model
from tagloom.models.flat_draws import bids
from tagloom.models.merging import WeightedRows
from tagloom.models.model import (
    OUT_BIAS,
    OUT_WEIGHT,
    SHARD,
    WEIGHT,
    Model,
    get_broadcast_budget,
)
from tagloom.operators.ordering import with_offset
from tagloom.runtime.parallel import core_count
from tagloom.runtime.scratch import drop_materialized, materialize, read_materialized
from tagloom.sources.tables import create_small_df

# The point number of an example's first token. Its other tokens follow consecutively.
FIRST_POINT = "first_point"

_TILE_BYTES = 32 << 20
_TILES_PER_CORE = 16
_SLOPES = "slopes"


class _Tile(NamedTuple):
    """A group of ``points``, their features ``x`` and the output shard starting at ``first_word``."""

    number: int
    points: pa.Table
    x: np.ndarray
    first_word: int
    weights: lstm.Tensors

    @classmethod
    def of(cls, points: pa.Table, rows: pa.Table) -> _Tile:
        points = points.sort_by("point_no")
        rows = rows.sort_by("row_no")
        is_bias = pc.equal(rows["tensor_name"], OUT_BIAS)
        hidden_dim = len(points["x"][0])
        weights = {
            OUT_WEIGHT: to_matrix(
                rows[WEIGHT].filter(pc.invert(is_bias)), hidden_dim
            ).astype(float),
            OUT_BIAS: to_matrix(rows[WEIGHT].filter(is_bias), 1).T.astype(float),
        }
        x = to_matrix(points["x"], hidden_dim)
        return cls(
            points["tile"][0].as_py(), points, x, rows["row_no"][0].as_py(), weights
        )

    def scores(self) -> Iterator[tuple[slice, np.ndarray]]:
        """Yield the row slice and the shard's scores for each batch of points."""
        for row_slice in softmax.iter_row_slices(len(self.x), self.weights):
            yield row_slice, softmax.class_scores(self.weights, self.x[row_slice])

    def labelled(self, row_slice: slice) -> tuple[np.ndarray, np.ndarray]:
        """Return the row and column indices of this shard's labels in the scores for ``row_slice``."""
        label_offsets = self.points["label"][row_slice].to_numpy() - self.first_word
        label_rows = np.flatnonzero(
            (label_offsets >= 0) & (label_offsets < len(self.weights[OUT_WEIGHT]))
        )
        return label_rows, label_offsets[label_rows]


_Compute = Callable[[_Tile], pa.Table]


def _compute_tile_waves(
    points_df: DataFrame, model: Model, compute: _Compute, schema: str
) -> Iterator[tuple[DataFrame, int]]:
    """Apply ``compute`` to every tile, yielding the results and tile count for each wave.

    ``points_df`` must be materialized and have nearly contiguous point numbers. Each point is
    paired with all shards within a single wave.
    """
    spark = points_df.sparkSession
    row_bytes = 8 * (model.shape.hidden_dim + 1)
    n_points = points_df.selectExpr("nvl(max(point_no) + 1, 0)").first()[0]
    shard_size = max(1, min(_TILE_BYTES, get_broadcast_budget(spark)) // row_bytes)
    n_shards = math.ceil(model.shape.n_words / shard_size)
    n_groups = max(
        n_points * row_bytes // _TILE_BYTES + 1, math.ceil(core_count(spark) / n_shards)
    )
    group_size = n_points // n_groups + 1
    wave_size = group_size * max(1, core_count(spark) * _TILES_PER_CORE // n_shards)

    layer_df = model.word_tables.rows.filter(
        col("tensor_name").isin(OUT_WEIGHT, OUT_BIAS)
    )
    for start in range(0, n_points, wave_size):
        n_tiles = n_shards * math.ceil(min(wave_size, n_points - start) / group_size)
        first_tile_expr = f"int((point_no - {start}) div {group_size}) * {n_shards}"
        wave_df = points_df.filter(
            col("point_no").between(start, start + wave_size - 1)
        )
        point_tiles_expr = f"explode(sequence({first_tile_expr}, {first_tile_expr} + {n_shards - 1})) tile"
        shard_tiles_expr = f"explode(sequence(int(row_no div {shard_size}), {n_tiles - 1}, {n_shards})) _tile"
        shards_df = layer_df.selectExpr(
            "tensor_name", "row_no", WEIGHT, shard_tiles_expr
        )
        tiles = (
            wave_df.selectExpr("*", point_tiles_expr)
            .repartitionById(n_tiles, "tile")
            .groupBy("tile")
        )
        tiles = tiles.cogroup(
            shards_df.repartitionById(n_tiles, "_tile").groupBy("_tile")
        )
        yield tiles.applyInArrow(
            lambda points, rows: compute(_Tile.of(points, rows)), schema
        ), n_tiles


def _log_sum_exp(scores: np.ndarray) -> np.ndarray:
    row_max = scores.max(axis=1)
    return row_max + np.log(np.exp(scores - row_max[:, None]).sum(axis=1))


def _merge_tile_results(
    points_df: DataFrame,
    model: Model,
    compute: _Compute,
    schema: str,
    *aggregates: Column,
) -> DataFrame:
    """Aggregate tile results per point, merging ``normaliser`` values in a deterministic order."""
    sorted_normalisers = sort_array(collect_list("normaliser"), asc=False).alias(
        "normaliser"
    )
    max_normaliser = col("normaliser")[0]

    def merge_partials(partials_df: DataFrame) -> DataFrame:
        merged_df = partials_df.groupBy("point_no").agg(sorted_normalisers, *aggregates)
        return merged_df.withColumn(
            "normaliser", max_normaliser + log_sum_exp("normaliser", max_normaliser)
        )

    wave_dfs = [
        materialize(merge_partials(wave_df), "wave")
        for wave_df, _ in _compute_tile_waves(points_df, model, compute, schema)
    ]
    return (
        read_materialized(wave_dfs)
        if wave_dfs
        else merge_partials(create_small_df(points_df.sparkSession, [], schema))
    )


def _tile_losses(tile: _Tile) -> pa.Table:
    normalisers, label_scores = np.full((2, len(tile.x)), -np.inf)
    for row_slice, scores in tile.scores():
        label_rows, label_offsets = tile.labelled(row_slice)
        normalisers[row_slice], label_scores[row_slice][label_rows] = (
            _log_sum_exp(scores),
            scores[label_rows, label_offsets],
        )
    key_columns = {name: tile.points[name] for name in ("point_no", FIRST_POINT)}
    return pa.table(key_columns | {"normaliser": normalisers, "of_label": label_scores})


def _tile_gradient(tile: _Tile) -> pa.Table:
    weights = tile.weights[OUT_WEIGHT]
    normalisers = tile.points["normaliser"].to_numpy()
    d_weights = np.zeros_like(weights)
    d_bias = np.zeros((len(weights), 1))
    d_x = np.empty_like(tile.x)
    for row_slice, scores in tile.scores():
        d_scores = np.exp(scores - normalisers[row_slice, None], out=scores)
        d_scores[tile.labelled(row_slice)] -= 1
        d_weights += d_scores.T @ tile.x[row_slice]
        d_bias[:, 0] += d_scores.sum(axis=0)
        d_x[row_slice] = d_scores @ weights
    word_ids = tile.first_word + np.arange(len(weights))
    gradients = {
        OUT_WEIGHT: WeightedRows.of(d_weights, row_nos=word_ids),
        OUT_BIAS: WeightedRows.of(d_bias, row_nos=word_ids),
        _SLOPES: WeightedRows.of(d_x, row_nos=tile.points["point_no"].to_numpy()),
    }
    blocks = (
        merging.to_blocks(tile.number, "gradient", *item) for item in gradients.items()
    )
    return pa.Table.from_batches(
        [block for tensor_blocks in blocks for block in tensor_blocks]
    )


def _tile_top_words(count: int, tile: _Tile) -> pa.Table:
    normalisers, word_ids, costs = [], [], []
    for _, scores in tile.scores():
        normalisers.append(_log_sum_exp(scores))
        top_indices, top_scores = softmax.top_k_classes(scores, count)
        word_ids.append(tile.first_word + top_indices)
        costs.append(-top_scores)
    candidate_columns = {
        "cost": matrix_to_list_array(np.vstack(costs)),
        "word_id": matrix_to_list_array(np.vstack(word_ids)),
    }
    point_columns = {
        "point_no": tile.points["point_no"],
        "normaliser": np.concatenate(normalisers),
    }
    return pa.table(point_columns | candidate_columns)


def likeliest_words(points_df: DataFrame, model: Model, count: int) -> DataFrame:
    """Return ``(point_no, word_ids, log_probs)``, best first, for materialized ``(point_no, x)``."""
    schema = "point_no long, normaliser double, cost array<double>, word_id array<long>"
    top_k_expr = f"slice(sort_array(flatten(collect_list(arrays_zip(cost, word_id)))), 1, {count})"
    top_k = expr(top_k_expr).alias("best")
    ranked_df = _merge_tile_results(
        points_df, model, partial(_tile_top_words, count), schema, top_k
    )
    log_probs_expr = "transform(best.cost, cost -> -cost - normaliser) AS log_probs"
    return ranked_df.selectExpr("point_no", "best.word_id AS word_ids", log_probs_expr)


def _tile_sample_candidates(head_words: int, count: int, tile: _Tile) -> pa.Table:
    word_ids = tile.first_word + np.arange(len(tile.weights[OUT_WEIGHT]))
    uniforms = tile.points["uniform"].to_numpy()
    normalisers = []
    candidate_ids = []
    candidate_keys = []
    for row_slice, scores in tile.scores():
        normalisers.append(_log_sum_exp(scores))
        sampling_keys = np.where(
            word_ids < head_words, -np.inf, bids(scores, word_ids, uniforms[row_slice])
        )
        top_indices = np.argpartition(-sampling_keys, min(count, len(word_ids)) - 1)[
            :, :count
        ]
        candidate_ids.append(np.where(word_ids < head_words, 0, word_ids)[top_indices])
        candidate_keys.append(np.take_along_axis(sampling_keys, top_indices, axis=1))
    candidate_columns = {
        "bid": matrix_to_list_array(np.vstack(candidate_keys)),
        "word_id": matrix_to_list_array(np.vstack(candidate_ids)),
    }
    point_columns = {
        "point_no": tile.points["point_no"],
        "normaliser": np.concatenate(normalisers),
    }
    return pa.table(point_columns | candidate_columns)


def top_sample_candidates(
    points_df: DataFrame, model: Model, head_words: int, count: int
) -> DataFrame:
    """Return ``(point_no, normaliser, best)`` for materialized ``(point_no, x, uniform)`` rows.

    ``best`` holds the top ``count`` ``(bid, word_id)`` pairs by descending sampling key (``bid``),
    excluding the first ``head_words`` words. If too few words remain, it is padded with word 0 and
    a key of negative infinity.
    """
    schema = "point_no long, normaliser double, bid array<double>, word_id array<long>"
    candidates_expr = (
        "sort_array(flatten(collect_list(arrays_zip(bid, word_id))), false)"
    )
    top_k = expr(f"slice({candidates_expr}, 1, {count}) AS best")
    compute = partial(_tile_sample_candidates, head_words, count)
    return _merge_tile_results(
        points_df.select("point_no", "x", "uniform"), model, compute, schema, top_k
    )


def point_numbers(batch: pa.RecordBatch, lengths: np.ndarray) -> np.ndarray:
    """Return the point number of each token in a batch of :class:`ShardedForwardPass` examples."""
    offsets = batch[FIRST_POINT].to_numpy() - (np.cumsum(lengths) - lengths)
    return np.repeat(offsets, lengths) + np.arange(lengths.sum())


def _compute_point_features(
    model: Model, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for chunk in in_chunks(model, batches):
        sequences = to_sequences(model, chunk)
        span = slice(0)
        point_nos = point_numbers(chunk, sequences.lengths)
        first_points = np.repeat(chunk[FIRST_POINT].to_numpy(), sequences.lengths)
        for block, forward_pass in lstm.forward_in_blocks(
            model.weights, sequences, max_block_tokens(model)
        ):
            span = slice(span.stop, span.stop + len(block.ids))
            columns = {
                "label": block.labels.astype(np.int64),
                "x": matrix_to_list_array(forward_pass.features),
            }
            yield pa.record_batch(
                {"point_no": point_nos[span], FIRST_POINT: first_points[span]} | columns
            )


class ShardedForwardPass:
    """A forward pass over labelled examples for a model with a sharded output layer.

    ``examples`` holds the input examples with ``FIRST_POINT`` added. ``losses`` holds each token's
    ``point_no``, ``normaliser`` and ``loss``, along with its example's ``FIRST_POINT``.
    """

    def __init__(self, examples_df: DataFrame, model: Model):
        self._model = model = model.without_moments().astype(np.float64)
        indexed_df = materialize(
            examples_df.withColumn("_row", monotonically_increasing_id()), "rows"
        )
        size = expr("nvl(array_size(tokens), 0) + 1")
        self.examples = materialize(
            with_offset(indexed_df, FIRST_POINT, size, ["_row"]), "examples"
        )
        drop_materialized(indexed_df)

        schema = f"point_no long, {FIRST_POINT} long"
        points_df = self.run(
            self.examples,
            _compute_point_features,
            f"{schema}, label long, x array<double>",
        )
        self._points = materialize(points_df, "points")
        aggregates = (F.max(name).alias(name) for name in (FIRST_POINT, "of_label"))
        schema = f"{schema}, normaliser double, of_label double"
        merged_df = _merge_tile_results(
            self._points, model, _tile_losses, schema, *aggregates
        )
        self.losses = merged_df.withColumn("loss", expr("normaliser - of_label"))

    def run(self, rows: DataFrame, task: Task, schema: str) -> DataFrame:
        """Run a task with the model over groups of examples sized to about one tile of points."""
        group_size = _TILE_BYTES // (8 * max(self._model.shape.hidden_dim, 64))
        sharded_df = rows.withColumn(SHARD, expr(f"{FIRST_POINT} div {group_size}"))
        return run_with_model(sharded_df, self._model, task, schema, n_shards=1)

    def output_gradient(self) -> tuple[DataFrame, DataFrame] | None:
        """Return the gradients of the total loss, or None if there are no tokens.

        The output layer gradient is returned as merged blocks, and the feature gradients as rows
        of ``point_no``, ``FIRST_POINT``, ``loss`` and ``slope``.
        """
        points_df = self._points.join(
            self.losses.select("point_no", "normaliser"), "point_no"
        )
        points_df = materialize(points_df, "points")
        is_feature_grad = col("tensor_name") == _SLOPES
        sums_df, feature_grad_dfs = None, []
        for blocks_df, n_tiles in _compute_tile_waves(
            points_df, self._model, _tile_gradient, merging.BLOCK_SCHEMA
        ):
            previous_df = sums_df
            blocks_df = (
                blocks_df
                if previous_df is None
                else blocks_df.union(previous_df.filter(~is_feature_grad))
            )
            sums_df = materialize(
                merging.merge_blocks(blocks_df, n_tiles), "output-gradient"
            )
            gradient_expr = "transform(vals, value -> value * mass) AS slope"
            feature_grad_df = merging.blocks_to_rows(
                sums_df.filter(is_feature_grad)
            ).selectExpr("row_no AS point_no", gradient_expr)
            feature_grad_dfs.append(materialize(feature_grad_df, "slopes"))
            if previous_df is not None:
                drop_materialized(previous_df)
        drop_materialized(points_df)
        if sums_df is None:
            return None
        losses_df = self.losses.select("point_no", FIRST_POINT, "loss")
        return sums_df.filter(~is_feature_grad), read_materialized(
            feature_grad_dfs
        ).join(losses_df, "point_no")
