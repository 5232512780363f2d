"""Queries that export, validate and inspect model checkpoints."""

from __future__ import annotations

from functools import partial, reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from tagloom.models import store, validation
from tagloom.models.model import EMBEDDING, MOMENTS, WEIGHT
from tagloom.plans import inputs
from tagloom.runtime.parallel import run_concurrently
from tagloom.runtime.scratch import scratch_dir
from tagloom.sources.tables import read_table


def _save_and_reload(
    spark: SparkSession, model: store.StoredModel, root: str
) -> DataFrame:
    model_dir = f"{root}/{model.name}"
    store.write_tables(model.tables(spark), model_dir)
    loaded = store.read_tables(spark, model_dir)
    model_info = validation.inspect_model(
        loaded.tensors, loaded.lists, (WEIGHT, *MOMENTS)
    )
    vocab_by_tensor = {
        EMBEDDING: "word",
        "out.weight": "tag" if model_info.is_tagger else "word",
    }
    entries = (
        loaded.lists.filter(col("list_name") == vocab_name).selectExpr(
            f"'{tensor}' AS tensor_name", "entry_no AS row_no", "entry_text"
        )
        for tensor, vocab_name in vocab_by_tensor.items()
    )
    rows = loaded.tensors.join(
        reduce(DataFrame.union, entries), ["tensor_name", "row_no"], "left"
    )
    return rows.select(
        lit(model.name).alias("model_name"), *loaded.tensors.columns, "entry_text"
    )


def save_and_load_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export and reload the three stored models, and return their validated tensor rows.

    Embedding and output layer rows are labelled with their word or class.
    """
    models = (
        inputs.csv_tagger(data_dir),
        inputs.bi_tagger(data_dir),
        inputs.word_lm(data_dir),
    )
    root = scratch_dir(spark, "models")
    export_tasks = (partial(_save_and_reload, spark, model, root) for model in models)
    return reduce(DataFrame.union, run_concurrently(spark, *export_tasks))


def validate_checkpoints(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a validation result for every weight tensor of every stored model."""
    tensor_rows, vocab_entries = (
        read_table(spark, data_dir, t) for t in ("checkpoint_rows", "checkpoint_vocab")
    )
    return validation.audit_catalog(tensor_rows, vocab_entries)


def parameter_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the trainable parameters in each stored model."""
    return validation.count_parameters(read_table(spark, data_dir, "checkpoint_rows"))
