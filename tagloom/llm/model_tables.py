"""Serialize the quality and content classifiers as tables, to fit once and reuse on any corpus.

A model table has one row per array. A quality model's table also contains the sharded word vector
rows, which grow with the vocabulary and are never collected to the driver.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import fields

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from tagloom.llm.quality import Network, QualityModel
from tagloom.llm.random_indexing import SUMS_SCHEMA, CommonVectors, WordVectors
from tagloom.llm.tree_model import TreeModel
from tagloom.sources.tables import create_small_df

MODEL_SCHEMA = "name string, dtype string, shape array<long>, content binary"


def _serialize_arrays(
    spark: SparkSession, values: Mapping[str, np.ndarray | float]
) -> DataFrame:
    arrays = {name: np.asarray(value) for name, value in values.items()}
    rows = (
        {
            "name": name,
            "dtype": array.dtype.str,
            "shape": array.shape,
            "content": array.tobytes(),
        }
        for name, array in arrays.items()
    )
    return create_small_df(spark, rows, MODEL_SCHEMA)


def _deserialize_arrays(
    table: DataFrame, names: Sequence[str], model_type: str
) -> dict[str, np.ndarray]:
    rows = table.take(len(names) + 1) if "name" in table.columns else []
    if sorted(str(row.name) for row in rows) != sorted(names):
        raise ValueError(f"the table holds no {model_type} model")
    arrays = {
        row.name: np.frombuffer(row.content, row.dtype).reshape(row.shape)
        for row in rows
    }
    if non_finite := sorted(
        name for name, array in arrays.items() if not np.isfinite(array).all()
    ):
        raise ValueError(
            f"the {model_type} model has values that are not finite in {non_finite}"
        )
    return arrays


def serialize_quality_model(spark: SparkSession, model: QualityModel) -> DataFrame:
    """Serialize a quality model's word vectors, network and temperature to a DataFrame."""
    vectors = model.vectors
    values = {
        "n_shards": vectors.n_shards,
        **vectors.common._asdict(),
        **vars(model.network),
    }
    return _serialize_arrays(spark, values).unionByName(
        vectors.sums, allowMissingColumns=True
    )


def deserialize_quality_model(table: DataFrame) -> QualityModel:
    """Restore a model, bit for bit, from the output of :func:`serialize_quality_model`.

    Raises ``ValueError`` for any other table.
    """
    columns = StructType.fromDDL(SUMS_SCHEMA).names
    if not set(columns) <= set(table.columns):
        raise ValueError("the table holds no quality model")
    names = [
        "n_shards",
        *CommonVectors._fields,
        *(field.name for field in fields(Network)),
    ]
    arrays = _deserialize_arrays(table.filter("shard IS NULL"), names, "quality")
    common = CommonVectors(*map(arrays.pop, CommonVectors._fields))
    sums = table.filter("shard IS NOT NULL").select(*columns)
    vectors = WordVectors(sums, int(arrays.pop("n_shards")), common)
    temperature = float(arrays.pop("temperature"))
    return QualityModel(vectors, Network(**arrays, temperature=temperature))


def serialize_content_model(spark: SparkSession, model: TreeModel) -> DataFrame:
    """Serialize a main-content model's node and edge potentials to a DataFrame."""
    return _serialize_arrays(
        spark, {field.name: getattr(model, field.name) for field in fields(model)}
    )


def deserialize_content_model(table: DataFrame) -> TreeModel:
    """Restore a model, bit for bit, from the output of :func:`serialize_content_model`.

    Raises ``ValueError`` for any other table.
    """
    return TreeModel(
        **_deserialize_arrays(
            table, [field.name for field in fields(TreeModel)], "content"
        )
    )
