"""Schemas and readers for the Parquet input tables."""

from __future__ import annotations

from collections.abc import Iterable, Mapping

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

_LINES_SCHEMA = "line_id long, file_name string, split_name string, line_text string"

SCHEMAS = {
    "token_rows": (
        "row_id long, sentence_key string, word string, pos_tag string, entity_tag string"
    ),
    "csv_files": "delivery_id long, file_name string, exported_at timestamp, file_bytes binary",
    "treebank_lines": _LINES_SCHEMA,
    "corpus_lines": _LINES_SCHEMA,
    "vector_lines": "line_id long, line_text string",
    "documents": "doc_id long, text string",
    "tagged_sentences": (
        "sentence_id long, split_name string, tokens array<string>,"
        " ud_tags array<string>, ptb_tags array<string>"
    ),
    "tag_requests": (
        "request_id long, sent_at timestamp, source_name string, raw_text string,"
        " tokens array<string>"
    ),
    "prose_requests": "request_id long, raw_text string",
    "token_rules": "rule_kind string, rule_text string, pieces array<string>",
    "sample_requests": "sample_id long, draw_key long, n_words int",
    "scored_sentences": (
        "score_id long, eval_id long, batch_no int, word_nos array<long>, gold_nos array<long>,"
        " logits array<array<float>>"
    ),
    "batch_log": (
        "run_id long, model_kind string, epoch_no int, split_name string, batch_no int,"
        " n_tokens int, loss double, accuracy double, started_at timestamp, ended_at timestamp"
    ),
    "checkpoint_vocab": "model_name string, list_name string, entry_no long, entry_text string",
    "checkpoint_rows": (
        "model_name string, slot_name string, tensor_name string, row_no long, vals array<float>"
    ),
}


def table_path(data_dir: str, name: str) -> str:
    """Return the path of the table ``name`` under ``data_dir``."""
    return f"{str(data_dir).rstrip('/')}/{name}.parquet"


def is_table(path: object) -> bool:
    """Return whether an input path refers to a Parquet table rather than text files."""
    return isinstance(path, str) and path.rstrip("/").endswith(".parquet")


def read_parquet(spark: SparkSession, path: str, schema_name: str) -> DataFrame:
    """Read ``path`` with the schema registered as ``schema_name``."""
    return spark.read.schema(SCHEMAS[schema_name]).parquet(path)


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read the table ``name`` from ``data_dir``."""
    return read_parquet(spark, table_path(data_dir, name), name)


def create_small_df(
    spark: SparkSession, rows: Iterable[Mapping], schema: str
) -> DataFrame:
    """Create a DataFrame from a few rows, such as one per epoch. Missing fields are null."""
    spark_schema = StructType.fromDDL(schema)
    arrow_table = pa.Table.from_pylist(list(rows), to_arrow_schema(spark_schema))
    return spark.createDataFrame(arrow_table, spark_schema).coalesce(1)
