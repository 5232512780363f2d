"""Compute the ``fixed_softmax`` normaliser for an output layer stored as a distributed table.

One pass over the table sums the series expansion of the rows close to the centre and collects the
outliers. If there are few outliers they are broadcast, and the only other rows a task needs are
those of its labels. After the tokens are processed, a second pass computes the gradient of every
close row. The cost is O(tokens + words).
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import replace

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, expr
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from tagloom.models import fixed_softmax, merging
from tagloom.models.arrow import to_matrix
from tagloom.models.fixed_softmax import CUBE_SUMS, ROW_SUMS, Normaliser, is_close
from tagloom.models.lstm import Tensors
from tagloom.models.merging import WeightedRows
from tagloom.models.model import (
    OUT_BIAS,
    OUT_WEIGHT,
    WEIGHT,
    Model,
    get_broadcast_budget,
)
from tagloom.runtime.broadcasts import share
from tagloom.runtime.scratch import drop_materialized, materialize
from tagloom.runtime.session import ship_package

# Maps a sender id, word ids and their rows to blocks for merging.
_Compute = Callable[[int, np.ndarray, np.ndarray], Iterator[pa.RecordBatch]]


def _get_output_layer_rows(model: Model) -> DataFrame:
    rows_df = model.word_tables.rows.select("tensor_name", "row_no", WEIGHT)
    return rows_df.where(col("tensor_name").isin(OUT_WEIGHT, OUT_BIAS))


def _stack_rows_by_word(
    table: pa.Table, hidden_dim: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the sorted word ids in ``table`` and a matrix of each word's weights, then its bias."""
    table = table.sort_by("row_no")
    is_bias = pc.equal(table["tensor_name"], OUT_BIAS)
    weights = table.filter(pc.invert(is_bias))
    biases = table.filter(is_bias)
    matrices = to_matrix(weights[WEIGHT], hidden_dim), to_matrix(biases[WEIGHT], 1)
    return biases["row_no"].to_numpy(), np.hstack(matrices, dtype=np.float64)


def _map_output_layer(model: Model, compute: _Compute) -> DataFrame:
    """Apply ``compute`` to each batch of consecutive words and return the resulting blocks."""
    layer_df = _get_output_layer_rows(model)
    hidden_dim = model.shape.hidden_dim
    schema = to_arrow_schema(StructType.fromDDL(merging.BLOCK_SCHEMA))
    ship_package(layer_df.sparkSession)

    def process_batch(key: tuple, table: pa.Table) -> pa.Table:
        return pa.Table.from_batches(
            compute(key[0].as_py(), *_stack_rows_by_word(table, hidden_dim)), schema
        )

    batched_df = layer_df.withColumn(
        "run_no", expr(f"row_no div {fixed_softmax.ROWS_PER_BATCH}")
    )
    return batched_df.groupBy("run_no").applyInArrow(
        process_batch, merging.BLOCK_SCHEMA
    )


def with_normaliser(model: Model) -> Model:
    """Return the model with its ``normaliser`` set, or unchanged if too many rows are outliers."""
    layer_df = _get_output_layer_rows(model)
    n_words = model.shape.n_words
    hidden_dim = model.shape.hidden_dim
    budget = min(
        fixed_softmax.MAX_ROW_BYTES, get_broadcast_budget(layer_df.sparkSession)
    )
    sample_df = layer_df.where(f"row_no % {fixed_softmax.sampling_stride(n_words)} = 0")
    _, sample = _stack_rows_by_word(sample_df.toArrow(), hidden_dim)
    centre = fixed_softmax.choose_centre(sample, n_words)
    if centre is None or sample[
        ~is_close(sample, centre)
    ].nbytes * n_words > budget * len(sample):
        return model

    def summarise_rows(
        sender_id: int, word_ids: np.ndarray, rows: np.ndarray
    ) -> Iterator[pa.RecordBatch]:
        close_mask = is_close(rows, centre)
        outliers = WeightedRows.of(rows[~close_mask], row_nos=word_ids[~close_mask])
        series = WeightedRows.of(fixed_softmax.compute_series(rows[close_mask], centre))
        yield from merging.to_blocks(sender_id, WEIGHT, "others", outliers)
        yield from merging.to_blocks(sender_id, WEIGHT, "series", series)

    n_senders = n_words // fixed_softmax.ROWS_PER_BATCH + 1
    summary_df = materialize(
        merging.merge_blocks(_map_output_layer(model, summarise_rows), n_senders),
        "series",
    )
    outlier_bytes = (
        summary_df.where("tensor_name = 'others'")
        .selectExpr("sum(length(vals))")
        .first()[0]
    )
    if (outlier_bytes or 0) <= budget:
        summary = merging.collect_blocks(summary_df)[WEIGHT]
        outliers = summary.get("others", WeightedRows.of(sample[:0]))
        normaliser = Normaliser(
            outliers.row_nos, outliers.vals, centre, summary["series"].totals
        )
        model = replace(model, normaliser=normaliser)
    drop_materialized(summary_df)
    return model


def _to_gradient_blocks(
    sender_id: int, word_ids: np.ndarray, rows: np.ndarray
) -> Iterator[pa.RecordBatch]:
    for name, vals in ((OUT_WEIGHT, rows[:, :-1]), (OUT_BIAS, rows[:, -1:])):
        yield from merging.to_blocks(
            sender_id, "gradient", name, WeightedRows.of(vals, 1, word_ids)
        )


def pop_normaliser_sums(
    sender_id: int, normaliser: Normaliser, gradient: Tensors
) -> Iterator[pa.RecordBatch]:
    """Remove the normaliser's sums from a task's gradient and yield them as blocks for merging."""
    word_ids = normaliser.word_ids
    cube_sums = WeightedRows.of(gradient.pop(CUBE_SUMS))
    yield from _to_gradient_blocks(
        sender_id, word_ids, gradient.pop(ROW_SUMS)[: len(word_ids)]
    )
    yield from merging.to_blocks(sender_id, CUBE_SUMS, CUBE_SUMS, cube_sums)


def with_close_row_gradients(
    blocks_df: DataFrame, model: Model, n_senders: int
) -> DataFrame:
    """Merge the blocks from all tasks and replace their moment sums with the close rows' gradients."""
    blocks_df = materialize(merging.merge_blocks(blocks_df, n_senders), "gradient")
    is_cube_sum = col("slot_name") == CUBE_SUMS
    centre = model.normaliser.centre
    if not (moments := merging.collect_blocks(blocks_df.where(is_cube_sum))):
        return blocks_df
    cube_sums = share(blocks_df.sparkSession, moments[CUBE_SUMS][CUBE_SUMS].totals)

    def compute_gradients(
        sender_id: int, word_ids: np.ndarray, rows: np.ndarray
    ) -> Iterator[pa.RecordBatch]:
        close_mask = is_close(rows, centre)
        gradients = fixed_softmax.close_gradient(
            rows[close_mask], centre, cube_sums.value
        )
        return _to_gradient_blocks(sender_id, word_ids[close_mask], gradients)

    return blocks_df.where(~is_cube_sum).union(
        _map_output_layer(model, compute_gradients)
    )
