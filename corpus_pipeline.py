"""Pipeline that turns raw documents into packed training sequences.

Each stage takes the Spark session, the previous stage's output, and the data directory containing
the labels and the benchmark. Every stage except the last preserves its input columns.
"""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, length, lit

from tagloom.llm import line_dedup, queries
from tagloom.llm.columns import unique_column_name
from tagloom.llm.decontamination import decontaminate
from tagloom.llm.packing import pack_pieces
from tagloom.llm.quality import score_quality
from tagloom.llm.simhash import drop_near_duplicates
from tagloom.runtime.scratch import drop_materialized, materialize, short_lived_tables

MIN_REMAINING_CHARS = 32

# All stages share the same executors, so default to small Arrow batches for the Python workers and
# delete a stage's shuffle files once its output is written, without waiting for garbage collection.
_SESSION_DEFAULTS = {
    "spark.sql.execution.arrow.maxBytesPerBatch": str(8 << 20),
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true",
}


def _apply_session_defaults(spark: SparkSession) -> None:
    for key, default in _SESSION_DEFAULTS.items():
        spark.conf.set(key, spark.conf.get(key, default))


@contextmanager
def _preserve_session_state(spark: SparkSession) -> Iterator[None]:
    unset_keys = [key for key in _SESSION_DEFAULTS if spark.conf.get(key, None) is None]
    try:
        yield
    finally:
        for key in unset_keys:
            spark.conf.unset(key)


def _update_char_counts(docs: DataFrame) -> DataFrame:
    return docs.withColumn("n_chars", coalesce(length("text").cast("long"), "n_chars"))


def keep_good_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents rejected by the quality classifier, including null and blank ones."""
    _apply_session_defaults(spark)
    score_col = unique_column_name(docs, "score")
    scored = score_quality(
        docs, queries.train_quality_model(docs, sf_dir), name=score_col
    )
    return scored.filter(col(score_col) >= queries.MIN_QUALITY).drop(score_col)


def drop_repeated_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove lines that appear in an earlier document, then drop documents reduced to stubs.

    A stub has lost over half of its characters and has fewer than ``MIN_REMAINING_CHARS`` left.
    Unchanged documents are always kept regardless of length, and duplicate rows are preserved.
    """
    chars_before_col = unique_column_name(docs, "chars_before")
    with_lengths = docs.withColumn(chars_before_col, coalesce(length("text"), lit(0)))
    deduplicated = line_dedup.apply_bitmaps(
        with_lengths, line_dedup.build_keep_bitmaps(docs)
    )
    chars_after = coalesce(length("text"), lit(0))
    is_stub = (chars_after < MIN_REMAINING_CHARS) & (
        chars_after < col(chars_before_col) / 2
    )
    return _update_char_counts(deduplicated.filter(~is_stub).drop(chars_before_col))


def keep_one_of_each_group(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the first document in each near-duplicate group; empty documents form one group."""
    return drop_near_duplicates(docs, shingle_words=3, max_distance=2)


def drop_benchmark_passages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop contaminated documents and remove benchmark passages from the rest.

    Null and empty texts are kept, and duplicate rows are processed identically.
    """
    return _update_char_counts(
        decontaminate(docs, queries.read(spark, sf_dir, "benchmark"))
    )


def pack_into_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return one row per document piece, with its token ids and position in a packed sequence.

    A null or empty text yields only the end token. Duplicate rows are each packed.
    """
    pieces = queries.build_checksummed_pieces(docs)
    packed = pack_pieces(pieces, identity=pieces.drop("token_ids").columns)
    return packed.select(*packed.drop("token_ids").columns, "token_ids")


STAGES = [
    ("quality_classifier", keep_good_documents),
    ("line_dedup", drop_repeated_lines),
    ("simhash_near_dedup", keep_one_of_each_group),
    ("benchmark_decontamination", drop_benchmark_passages),
    ("best_fit_packing", pack_into_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the documents in ``sf_dir``, materializing each output as Parquet.

    The session configuration is restored afterwards.
    """
    docs = queries.read(spark, sf_dir, "documents")
    previous_docs = None
    with _preserve_session_state(spark):
        for name, stage in STAGES:
            with short_lived_tables(spark):
                docs = materialize(stage(spark, docs, sf_dir), name, lasting=True)
            if previous_docs is not None:
                drop_materialized(previous_docs)
            previous_docs = docs
    return docs
