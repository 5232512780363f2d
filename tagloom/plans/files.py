"""Corpus import and export between tables and interchange file formats."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tagloom.jobs.treebank_corpus import import_treebank
from tagloom.runtime.scratch import scratch_dir
from tagloom.sources import text_files, token_csv, word_vectors
from tagloom.sources.outputs import OutputFolder
from tagloom.sources.tables import read_table, table_path


def read_token_csv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Land the delivered CSV files, read their records in order and quarantine invalid lines."""
    output = OutputFolder(scratch_dir(spark, "csv-deliveries"))
    token_csv.land_deliveries(
        read_table(spark, data_dir, "csv_files"), output.path("landed")
    )
    records = token_csv.read_landed_deliveries(spark, output.path("landed"))
    invalid = records.filter("NOT is_valid").select(
        "delivery_id", "line_no", "line_text"
    )
    output.quarantine("invalid_lines", invalid)
    return records.select(
        "delivery_id", "record_no", "is_valid", "sentence_key", "word", "pos_tag"
    )


def read_text_corpus(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the plain-text corpus and read it back, deriving line numbers from the files."""
    corpus_dir = scratch_dir(spark, "text-corpus")
    text_files.write_text_corpus(
        read_table(spark, data_dir, "corpus_lines"), corpus_dir
    )
    return text_files.read_lines(spark, corpus_dir).select(
        "file_name", "line_no", "line_text"
    )


def read_tagged_corpus(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the treebank lines to files by split and parse them into validated sentences."""
    output = OutputFolder(scratch_dir(spark, "tagged-corpus"))
    text_files.write_text_corpus(
        read_table(spark, data_dir, "treebank_lines"), output.path("files")
    )
    sentences = import_treebank(spark, output.path("files"), output.root)
    key_cols = ("file_name", "sentence_no", "split_name")
    return sentences.select(
        *key_cols, "n_lines", "is_valid", "tokens", "ud_tags", "ptb_tags"
    )


def read_word_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate and deduplicate word vectors, keeping the last valid line for each word."""
    source = table_path(data_dir, "vector_lines")
    return word_vectors.import_word_vectors(
        spark, source, scratch_dir(spark, "word-vectors")
    )
