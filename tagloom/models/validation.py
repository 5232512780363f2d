"""Validate stored models using aggregates, without collecting tensors to the driver."""

from __future__ import annotations

import re
from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import DataFrame, Row
from pyspark.sql.functions import col, count_if, expr, regexp_extract

from tagloom.functions.scores import all_finite
from tagloom.functions.text import UNK
from tagloom.models.model import EMBEDDING, MOMENTS, OUT_BIAS, WEIGHT, ModelError, Shape
from tagloom.models.word_tree import TREE
from tagloom.runtime.parallel import run_concurrently

ALL_SLOTS = (WEIGHT, *MOMENTS)

_CELL_PATTERN = r"^(l[0-9]+[.](?:fwd|bwd))[.]"


class InspectionResult(NamedTuple):
    """The inferred properties of a valid stored model."""

    shape: Shape
    slots: tuple[str, ...]
    is_tagger: bool
    text_bytes: int


def _summarise_tensors(tensors: DataFrame, group_col: str) -> DataFrame:
    return tensors.groupBy(group_col, "tensor_name").agg(
        expr("count(*) AS n_rows"),
        expr(
            "min(row_no) = 0 AND max(row_no) = count(*) - 1"
            " AND try_sum(row_no) <=> count(*) * (count(*) - 1) div 2 AS is_dense"
        ),
        expr("min(array_size(vals)) AS narrowest"),
        expr("max(array_size(vals)) AS widest"),
        (count_if(~all_finite("vals")) == 0).alias("is_finite"),
    )


def _summarise_lists(entries: DataFrame) -> DataFrame:
    return entries.groupBy("list_name").agg(
        expr("count(*) AS n_entries"),
        expr("min(entry_no) = 0 AND max(entry_no) = count(*) - 1 AS is_dense"),
        expr(f"count_if(entry_text = '{UNK}') = 1 AS has_unknown"),
        expr("sum(octet_length(entry_text) + 4) AS n_bytes"),
    )


def _find_tensor_error(stats: Row | None, n_rows: int, width: int) -> str | None:
    if stats is None:
        return "is missing"
    if stats.n_rows != n_rows or not stats.is_dense:
        return f"does not have exactly the rows 0 to {n_rows - 1}"
    if (stats.narrowest, stats.widest) != (width, width):
        return f"has rows that are not {width} wide"
    return None if stats.is_finite else "holds NaN or infinity"


def inspect_model(
    tensors: DataFrame, lists: DataFrame, slots: Sequence[str] = (WEIGHT,)
) -> InspectionResult:
    """Infer a model's shape and raise ``ModelError`` if any of its tables do not match it.

    Adam moments are validated only if they are both requested and stored.
    """
    summary = _summarise_tensors(
        tensors.filter(col("slot_name").isin(*slots)), "slot_name"
    )
    tensor_summaries, list_summaries = run_concurrently(
        tensors.sparkSession, summary.collect, _summarise_lists(lists).collect
    )
    tensor_stats = {(row.slot_name, row.tensor_name): row for row in tensor_summaries}
    list_stats = {row.list_name: row for row in list_summaries}
    if "word" not in list_stats or not list_stats["word"].has_unknown:
        raise ModelError(f"the model has no word list with one {UNK} in it")

    widths = {
        name: row.widest for (slot, name), row in tensor_stats.items() if slot == WEIGHT
    }
    cells = {match[1] for name in widths if (match := re.match(_CELL_PATTERN, name))}
    shape = Shape(
        n_words=list_stats["word"].n_entries,
        n_classes=list_stats.get("tag", list_stats["word"]).n_entries,
        embedding_dim=widths.get(EMBEDDING, 0),
        hidden_dim=widths.get("l0.fwd.w_hh", 0),
        n_layers=max(1, len({cell.split(".")[0] for cell in cells})),
        bidirectional=any(cell.endswith("bwd") for cell in cells),
        word_tree=TREE in widths,
        sharded_output="tag" not in list_stats and widths.get(OUT_BIAS) == 1,
    )
    stored_slots = (
        ALL_SLOTS if any(slot != WEIGHT for slot, _ in tensor_stats) else (WEIGHT,)
    )
    expected = {
        (slot, name): dims
        for slot in stored_slots
        for name, dims in shape.tensors().items()
    }
    errors = [
        f"list {row.list_name} has gaps" for row in list_summaries if not row.is_dense
    ]
    errors += [
        f"{slot} {name} is not expected"
        for slot, name in tensor_stats.keys() - expected.keys()
    ]
    errors += [
        f"{' '.join(key)} {error}"
        for key, dims in expected.items()
        if (error := _find_tensor_error(tensor_stats.get(key), *dims))
    ]
    if errors:
        raise ModelError(f"the stored model is damaged: {'; '.join(errors)}")
    return InspectionResult(
        shape,
        stored_slots,
        "tag" in list_stats,
        sum(row.n_bytes for row in list_summaries),
    )


def _expected_tensors(tensor_stats: DataFrame, entries: DataFrame) -> DataFrame:
    """Derive each model's expected tensor shapes from its vocabularies, widths and layers."""
    with_cell = tensor_stats.withColumn(
        "cell", regexp_extract("tensor_name", _CELL_PATTERN, 1)
    )
    widths = with_cell.groupBy("model_name").agg(
        expr("max(IF(tensor_name = 'embedding', widest, 0)) AS e"),
        expr("max(IF(tensor_name = 'l0.fwd.w_hh', widest, 0)) AS h"),
        expr("max(IF(cell LIKE '%bwd', 2, 1)) AS d"),
        expr("collect_set(nullif(cell, '')) AS cells"),
    )
    vocab_sizes = entries.groupBy("model_name").agg(
        expr("count_if(list_name = 'word') AS n_words"),
        expr("count_if(list_name = 'tag') AS n_tags"),
    )
    models = widths.join(vocab_sizes, "model_name", "left").selectExpr(
        "*", "nvl(n_words, 0) AS v", "coalesce(nullif(n_tags, 0), n_words, 0) AS c"
    )
    return models.selectExpr(
        "model_name",
        """inline(concat(
            array(
                ('embedding' AS name, v AS n, e AS width),
                ('out.weight' AS name, c AS n, d * h AS width),
                ('out.bias' AS name, 1L AS n, int(c) AS width)),
            flatten(transform(cells, cell -> array(
                (cell || '.w_ih' AS name, 4L * h AS n, IF(cell LIKE 'l0.%', e, d * h) AS width),
                (cell || '.w_hh' AS name, 4L * h AS n, h AS width),
                (cell || '.b_ih' AS name, 1L AS n, 4 * h AS width),
                (cell || '.b_hh' AS name, 1L AS n, 4 * h AS width))))
        )) AS (tensor_name, expected_rows, expected_width)""",
    )


def audit_catalog(tensors: DataFrame, entries: DataFrame) -> DataFrame:
    """Return a ``verdict`` for each model's weight tensors, without raising on invalid ones."""
    tensor_stats = _summarise_tensors(
        tensors.filter(col("slot_name") == WEIGHT), "model_name"
    )
    joined = _expected_tensors(tensor_stats, entries).join(
        tensor_stats, ["model_name", "tensor_name"], "left"
    )
    return joined.selectExpr(
        "model_name",
        "tensor_name",
        "nvl(n_rows, 0) AS n_rows",
        "expected_rows",
        "expected_width",
        """CASE
            WHEN is_dense IS NULL THEN 'missing'
            WHEN NOT is_dense OR n_rows != expected_rows THEN 'wrong_rows'
            WHEN narrowest != expected_width OR widest != expected_width THEN 'wrong_width'
            WHEN NOT is_finite THEN 'not_finite'
            ELSE 'ok'
        END AS verdict""",
    )


def count_parameters(tensors: DataFrame) -> DataFrame:
    """Count the weight tensors, trainable parameters and embedding parameters of each model."""
    weights = tensors.filter(col("slot_name") == WEIGHT)
    return weights.groupBy("model_name").agg(
        expr("int(count(DISTINCT tensor_name)) AS n_tensors"),
        expr("sum(array_size(vals)) AS n_parameters"),
        expr(
            f"sum(IF(tensor_name = '{EMBEDDING}', array_size(vals), 0)) AS n_embedding"
        ),
    )
