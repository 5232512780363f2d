"""Save and load models as versioned directories of Parquet tables.

Each save adds a new version to the model directory::

    v000003/tensors/        slot_name, tensor_name, row_no, vals
    v000003/lists/          list_name, entry_no, entry_text
    v000003/manifest.json   progress, settings and history

The manifest is written last and acts as the commit marker. Loading uses the latest version with a
manifest, so an interrupted save is never loaded, and saving never modifies an earlier version.
"""

from __future__ import annotations

import json
from collections.abc import Sequence
from dataclasses import dataclass, replace
from functools import partial
from urllib.parse import quote

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, expr, first, lit, posexplode

from tagloom.models import validation
from tagloom.models.arrow import to_matrix, matrix_to_list_array
from tagloom.models.model import OUT_BIAS, WEIGHT, Model, ModelError, Shape, WordTables
from tagloom.runtime import files
from tagloom.runtime.parallel import run_concurrently
from tagloom.runtime.scratch import materialize
from tagloom.sources.tables import read_table

_META = "meta"
_EXPORTS_AT_ONCE = 8
_MANIFEST = "manifest.json"
_VERSION_GLOB = "v" + "[0-9]" * 6
_LIST_SCHEMA = "list_name string, entry_no long, entry_text string"


@dataclass(frozen=True)
class ModelTables:
    """A model in its storage format. The DataFrames are read lazily."""

    tensors: DataFrame
    lists: DataFrame
    manifest: dict


def read_catalog_tables(
    spark: SparkSession, data_dir: str, model_name: str
) -> ModelTables:
    """Read one model from the ``checkpoint_rows`` and ``checkpoint_vocab`` tables."""
    tensors, lists = (
        read_table(spark, data_dir, table)
        .filter(col("model_name") == model_name)
        .drop("model_name")
        for table in ("checkpoint_rows", "checkpoint_vocab")
    )
    return ModelTables(tensors, lists, {})


def stage_tables(tables: ModelTables, model_dir: str) -> str:
    """Write the tables of a new, uncommitted version and return its path."""
    spark = tables.tensors.sparkSession
    versions = files.glob_paths(spark, f"{model_dir}/{_VERSION_GLOB}")
    version_dir = f"{model_dir}/v{int(versions[-1][-6:]) + 1 if versions else 1:06d}"
    # Disable dictionary encoding, since trained values rarely repeat.
    writer = tables.tensors.write.option(
        "parquet.enable.dictionary#vals.list.element", False
    )
    run_concurrently(
        spark,
        partial(writer.parquet, f"{version_dir}/tensors"),
        partial(tables.lists.write.parquet, f"{version_dir}/lists"),
    )
    return version_dir


def write_tables(tables: ModelTables, model_dir: str) -> None:
    """Write and commit a new version in the model directory."""
    version_dir = stage_tables(tables, model_dir)
    manifest = {**tables.manifest, "value_type": dict(tables.tensors.dtypes)["vals"]}
    content = json.dumps(manifest, indent=2).encode()
    files.write_bytes_atomically(
        tables.tensors.sparkSession, f"{version_dir}/{_MANIFEST}", content
    )


def export_catalog(spark: SparkSession, data_dir: str, output_dir: str) -> None:
    """Export each model in the checkpoint tables under its URL-quoted name, without validation.

    The tables do not record which models lowercase their input; bidirectional ones are assumed to.
    """
    weights = read_table(spark, data_dir, "checkpoint_rows").filter(
        col("slot_name") == WEIGHT
    )
    models = (
        weights.groupBy("model_name")
        .agg(expr("any(tensor_name LIKE '%.bwd.%')"))
        .collect()
    )

    def export_model(name: str, lowercase: bool) -> None:
        tables = replace(
            read_catalog_tables(spark, data_dir, name),
            manifest={"lowercase": lowercase},
        )
        write_tables(tables, f"{output_dir}/{quote(name, safe='')}")

    for start in range(0, len(models), _EXPORTS_AT_ONCE):
        batch = models[start : start + _EXPORTS_AT_ONCE]
        run_concurrently(spark, *(partial(export_model, *model) for model in batch))


def has_model(spark: SparkSession, model_dir: str) -> bool:
    """Return whether the directory contains a committed version."""
    return bool(files.glob_paths(spark, f"{model_dir}/{_VERSION_GLOB}/{_MANIFEST}"))


def read_tables(spark: SparkSession, model_dir: str) -> ModelTables:
    """Read the latest committed version in the model directory."""
    manifest_paths = files.glob_paths(spark, f"{model_dir}/{_VERSION_GLOB}/{_MANIFEST}")
    if not manifest_paths:
        raise ModelError(f"{model_dir} holds no completely saved model")
    manifest = json.loads(files.read_bytes(spark, manifest_paths[-1]))
    version_dir = manifest_paths[-1].removesuffix(_MANIFEST)
    schema = f"slot_name string, tensor_name string, row_no long, vals {manifest['value_type']}"
    return ModelTables(
        spark.read.schema(schema).parquet(f"{version_dir}tensors"),
        spark.read.schema(_LIST_SCHEMA).parquet(f"{version_dir}lists"),
        manifest,
    )


def _tensor_rows(slot: str, name: str, matrix: np.ndarray) -> pa.Table:
    n_rows = len(matrix)
    return pa.table(
        {
            "slot_name": pa.repeat(slot, n_rows),
            "tensor_name": pa.repeat(name, n_rows),
            "row_no": np.arange(n_rows),
            "vals": matrix_to_list_array(matrix),
        }
    )


def _list_rows(name: str, entries: pa.Array) -> pa.Table:
    indices = np.arange(len(entries))
    return pa.table(
        {
            "list_name": pa.repeat(name, len(entries)),
            "entry_no": indices,
            "entry_text": entries,
        }
    )


def _word_rows(model: Model, value_type: str) -> DataFrame:
    """Unpivot the word tables to one row per tensor row and slot."""
    slot_cols = [col(slot).cast(value_type).alias(slot) for slot in model.slots]
    return model.word_tables.rows.unpivot(
        ["tensor_name", "row_no"], slot_cols, "slot_name", "vals"
    )


def _pivot_slots(tensors: DataFrame, slots: Sequence[str]) -> DataFrame:
    """Pivot stored tensor rows to one column per slot."""
    if len(slots) == 1:
        return tensors.select("tensor_name", "row_no", col("vals").alias(WEIGHT))
    pivoted = tensors.groupBy("tensor_name", "row_no").pivot("slot_name", list(slots))
    return materialize(pivoted.agg(first("vals")), "words")


def to_tables(spark: SparkSession, model: Model) -> ModelTables:
    """Convert a model to its storage format, copying progress to the 'meta' slot for SQL access."""
    progress = {"epoch": model.epoch, "step": model.step, "loss": model.loss}
    meta = {
        k: np.array([[v]], model.dtype) for k, v in progress.items() if v is not None
    }
    tensor_tables = [
        _tensor_rows(slot, name, matrix)
        for slot, tensors in {**model.slots, _META: meta}.items()
        for name, matrix in tensors.items()
    ]
    tensors = spark.createDataFrame(pa.concat_tables(tensor_tables))
    local_lists = {"word": pa.array([], pa.string())} | model.lists
    lists = spark.createDataFrame(
        pa.concat_tables(_list_rows(*item) for item in local_lists.items())
    )
    lists = lists.coalesce(1)
    if model.word_tables is not None:
        tensors = tensors.unionByName(_word_rows(model, dict(tensors.dtypes)["vals"]))
        lists = lists.unionByName(
            model.word_tables.words.withColumn("list_name", lit("word"))
        )
    metadata = {
        "lowercase": model.lowercase,
        "settings": model.settings,
        "history": model.history,
    }
    return ModelTables(tensors, lists, {**progress, **metadata})


def convert_bias_layout(
    tensors: DataFrame, stored_shape: Shape, target_shape: Shape
) -> DataFrame:
    """Explode a flat softmax bias to one row per word if ``target_shape`` requires it."""
    if stored_shape.sharded_output or not target_shape.sharded_output:
        return tensors
    is_bias = col("tensor_name") == OUT_BIAS
    exploded = tensors.filter(is_bias).select(
        "slot_name", "tensor_name", posexplode("vals")
    )
    bias_rows = exploded.selectExpr(
        "slot_name", "tensor_name", "bigint(pos) row_no", "array(col) vals"
    )
    return tensors.filter(~is_bias).unionByName(bias_rows)


def _gather_slots(
    rows: pa.Table, slots: Sequence[str], stored_shape: Shape, target_shape: Shape
) -> dict:
    """Slice validated rows, sorted by slot, tensor and row, into matrices."""
    tensor_names = sorted(pc.unique(rows["tensor_name"]).to_pylist())
    tensors_by_slot = {slot: {} for slot in slots}
    offset = 0
    for slot in sorted(slots):
        for name in tensor_names:
            n_rows, width = stored_shape.tensors()[name]
            matrix = to_matrix(rows["vals"].slice(offset, n_rows), width)
            tensors_by_slot[slot][name] = matrix.reshape(target_shape.tensors()[name])
            offset += n_rows
    return tensors_by_slot


def _gather_lists(entries: pa.Table) -> dict[str, pa.Array]:
    sorted_entries = entries.sort_by("entry_no")
    names = sorted_entries["list_name"]
    texts = sorted_entries["entry_text"]
    return {
        name: texts.filter(pc.equal(names, name)).combine_chunks()
        for name in pc.unique(names).to_pylist()
    }


def restore_model(tables: ModelTables, with_moments: bool = False) -> Model:
    """Validate a stored model and collect it to the driver.

    Word tables that exceed the broadcast budget stay distributed. ``with_moments`` restores the
    model for training, where much smaller vocabularies also stay distributed.
    """
    spark = tables.tensors.sparkSession
    requested_slots = validation.ALL_SLOTS if with_moments else (WEIGHT,)
    inspection = validation.inspect_model(tables.tensors, tables.lists, requested_slots)
    tensors = tables.tensors.filter(col("slot_name").isin(*inspection.slots, _META))
    lists, word_tables = tables.lists, None
    # Scoring holds the weights in double precision; training holds all slots in their stored type.
    stored_bytes = 8 if dict(tensors.dtypes)["vals"] == "array<double>" else 4
    bytes_per_value = max(8, stored_bytes * len(requested_slots))
    shape = replace(
        inspection.shape,
        sharded_output=not (inspection.is_tagger or inspection.shape.word_tree),
    )
    if shape.words_fit(spark, bytes_per_value, inspection.text_bytes, with_moments):
        shape = replace(shape, sharded_output=False)
    else:
        tensors = convert_bias_layout(tensors, inspection.shape, shape)
        is_word_row = col("tensor_name").isin(*shape.word_tensors())
        is_word = col("list_name") == "word"
        word_rows = _pivot_slots(tensors.filter(is_word_row), inspection.slots)
        word_tables = WordTables(lists.filter(is_word).drop("list_name"), word_rows)
        tensors = tensors.filter(~is_word_row)
        lists = lists.filter(~is_word)

    rows, entries = run_concurrently(spark, tensors.toArrow, lists.toArrow)
    rows = rows.sort_by(
        [(key, "ascending") for key in ("slot_name", "tensor_name", "row_no")]
    )
    is_meta = pc.equal(rows["slot_name"], _META)
    progress = {
        row["tensor_name"]: row["vals"][0] for row in rows.filter(is_meta).to_pylist()
    }
    metadata = {**progress, **tables.manifest}
    return Model(
        shape=shape,
        slots=_gather_slots(
            rows.filter(pc.invert(is_meta)), inspection.slots, inspection.shape, shape
        ),
        lists=_gather_lists(entries),
        lowercase=metadata.get("lowercase", False),
        epoch=int(metadata.get("epoch", 0)),
        step=int(metadata.get("step", 0)),
        loss=metadata.get("loss"),
        settings=metadata.get("settings", {}),
        history=tuple(metadata.get("history", ())),
        word_tables=word_tables,
    )


def save_model(spark: SparkSession, model: Model, model_dir: str) -> None:
    """Save a model with its optimizer state, vocabularies and training progress."""
    write_tables(to_tables(spark, model), model_dir)


def load_model(
    spark: SparkSession, model_dir: str, with_moments: bool = False
) -> Model:
    """Load and validate the latest committed version."""
    return restore_model(read_tables(spark, model_dir), with_moments)


@dataclass(frozen=True)
class StoredModel:
    """A reference to a saved model.

    ``path`` is a directory written by :func:`save_model` or, if ``name`` is set, a data directory
    whose checkpoint tables contain that model. Those tables do not record whether a model expects
    lowercased words, so ``lowercase`` specifies it.
    """

    path: str
    name: str | None = None
    lowercase: bool = False

    def tables(self, spark: SparkSession) -> ModelTables:
        """Return the model's tables without validating them."""
        if self.name is None:
            return read_tables(spark, self.path)
        tables = read_catalog_tables(spark, self.path, self.name)
        return replace(tables, manifest={"lowercase": self.lowercase})

    def entries(self, spark: SparkSession, list_name: str) -> DataFrame:
        """Return one of the model's lists as ``(entry_no, entry_text)``."""
        return (
            self.tables(spark)
            .lists.filter(col("list_name") == list_name)
            .drop("list_name")
        )

    def load(self, spark: SparkSession, with_moments: bool = False) -> Model:
        """Load and validate the model."""
        return restore_model(self.tables(spark), with_moments)
