"""Approximate corpus statistics for sizing a model and its batches before training."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, explode, lit

from tagloom.functions.text import split_words
from tagloom.operators import sketches
from tagloom.operators.batching import with_lengths
from tagloom.sources.tables import read_table

LENGTH_PERCENTS = (25, 50, 75, 90, 99)


def approx_vocabulary_size(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count tokens and estimate case-sensitive and case-insensitive vocabulary size per corpus."""
    word_exprs = {
        "token_rows": col("word"),
        "tagged_sentences": explode("tokens"),
        "corpus_lines": explode(split_words("line_text")),
    }

    def estimate(name: str) -> DataFrame:
        words = read_table(spark, data_dir, name).select(word_exprs[name].alias("word"))
        return sketches.approx_vocabulary_size(words).select(
            lit(name).alias("corpus_name"), "*"
        )

    return reduce(DataFrame.union, map(estimate, word_exprs))


def approx_frequent_words(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return words that make up at least 0.1% of the token table, with approximate counts."""
    return sketches.approx_frequent_words(
        read_table(spark, data_dir, "token_rows").select("word")
    )


def approx_length_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate sentence length quantiles for each split."""
    lengths = with_lengths(read_table(spark, data_dir, "tagged_sentences"))
    quantiles = sketches.approx_quantiles(
        lengths, "n_tokens", ["split_name"], LENGTH_PERCENTS
    )
    return quantiles.toDF("split_name", "percent_no", "n_sentences", "approx_length")
