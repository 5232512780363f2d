"""Exact corpus statistics: size, tag distribution and vocabulary coverage.

Word statistics first aggregate the corpus to one row per split and word. The cost of later steps
is independent of word frequency, so frequent words cause no skew.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    explode,
    explode_outer,
    expr,
    isnotnull,
    lit,
)

from tagloom.functions.tags import tag_id
from tagloom.functions.text import PAD, UNK
from tagloom.operators.batching import BATCH_SIZE
from tagloom.operators.lanes import N_LANES, WINDOW_TOKENS
from tagloom.operators.vocabulary import MIN_FREQ, RESERVED_WORDS
from tagloom.runtime.scratch import materialize

_IS_RESERVED = f"word IN ('{UNK}', '{PAD}')"


def word_counts(sentences: DataFrame) -> DataFrame:
    """Return ``(split_name, word, n_seen, n_train)``; ``n_train`` is the word's count in 'train'.

    Empty sentences produce a null word with a count of 0, so that every split has a row.
    """
    words = sentences.select("split_name", explode_outer("tokens").alias("word"))
    counts = words.groupBy("split_name", "word").agg(count("word").alias("n_seen"))
    return counts.selectExpr(
        "*",
        "sum(IF(split_name = 'train', n_seen, 0)) OVER (PARTITION BY word) AS n_train",
    )


def with_token_share(counts: DataFrame, name: str, by: Sequence[str]) -> DataFrame:
    """Add ``name``: each row's share of its group's ``n_tokens``. Expects pre-aggregated rows."""
    total = F.sum("n_tokens").over(Window.partitionBy(*by))
    return counts.withColumn(name, col("n_tokens") / total)


def compute_oov_rates(
    sentences: DataFrame, cutoffs: Sequence[int] = (MIN_FREQ,)
) -> DataFrame:
    """Compute the vocabulary size and out-of-vocabulary rate per frequency cutoff and split."""
    words = word_counts(sentences).withColumn("min_freq", explode(lit(list(cutoffs))))
    is_unknown = f"word = '{UNK}' OR (n_train < min_freq AND word != '{PAD}')"
    is_vocab_entry = (
        f"split_name = 'train' AND n_train >= min_freq AND NOT {_IS_RESERVED}"
    )
    splits = words.groupBy("min_freq", "split_name").agg(
        expr(f"count_if({is_vocab_entry}) AS n_entries"),
        expr("sum(n_seen) AS n_tokens"),
        expr(f"sum(IF({is_unknown}, n_seen, 0)) AS n_unknown"),
    )
    return splits.selectExpr(
        "min_freq",
        "split_name",
        f"{len(RESERVED_WORDS)} + sum(n_entries) OVER (PARTITION BY min_freq) AS vocab_size",
        "n_tokens",
        "n_unknown",
        "try_divide(n_unknown, n_tokens) AS unknown_rate",
    )


def vector_coverage(
    sentences: DataFrame, vectors: DataFrame, min_freq: int = MIN_FREQ
) -> DataFrame:
    """Count each split's words and tokens by vocabulary membership and vector availability."""
    words = word_counts(sentences).filter("n_seen > 0")
    joined = words.join(vectors.selectExpr("word", "true AS found"), "word", "left")
    groups = joined.groupBy(
        "split_name",
        expr(f"n_train >= {min_freq} OR {_IS_RESERVED}").alias("in_vocab"),
        isnotnull("found").alias("has_vector"),
    ).agg(expr("count(*) AS n_words"), expr("sum(n_seen) AS n_tokens"))
    return with_token_share(groups, "token_share", ["split_name"])


def _tag_vocab_size(sentences: DataFrame, column: str) -> Column:
    tags = sentences.filter("split_name = 'train'").selectExpr(
        f"explode({column}) AS tag"
    )
    return (
        tags.filter(f"tag != '{PAD}'")
        .selectExpr("int(1 + count(DISTINCT tag))")
        .scalar()
    )


def corpus_stats(
    sentences: DataFrame,
    tag_columns: Sequence[str],
    batch_size: int = BATCH_SIZE,
    min_freq: int = MIN_FREQ,
) -> DataFrame:
    """Return sentence, token, word and batch counts per split, with training vocabulary sizes."""
    lengths = sentences.selectExpr(
        "split_name", "coalesce(array_size(tokens), 0) AS length"
    )
    sizes = lengths.groupBy("split_name").agg(
        expr("count(*) AS n_sentences"),
        expr("sum(length) AS n_tokens"),
        expr("max(length) AS max_length"),
    )
    is_vocab_entry = (
        f"split_name = 'train' AND n_seen >= {min_freq} AND NOT {_IS_RESERVED}"
    )
    words = word_counts(sentences).groupBy("split_name")
    words = words.agg(
        expr("count(word) AS n_words"), expr(f"count_if({is_vocab_entry}) AS n_entries")
    )
    words = materialize(words, "word-totals")
    return sizes.join(words, "split_name").select(
        *sizes.columns,
        "n_words",
        expr(f"(n_sentences + {batch_size - 1}) div {batch_size} AS n_batches"),
        words.selectExpr(f"{len(RESERVED_WORDS)} + sum(n_entries)")
        .scalar()
        .alias("vocab_size"),
        *(
            _tag_vocab_size(sentences, column).alias(f"n_{column}")
            for column in tag_columns
        ),
    )


def language_corpus_stats(
    lines: DataFrame, n_lanes: int = N_LANES, window_size: int = WINDOW_TOKENS
) -> DataFrame:
    """Return the size, unseen token count and lane dimensions of each split of tokenized lines."""
    sizes = lines.groupBy("split_name").agg(expr("count(*) AS n_lines"))
    words = word_counts(lines).groupBy("split_name")
    words = words.agg(
        expr("sum(n_seen) AS n_tokens"),
        expr("count(word) AS n_words"),
        expr("sum(IF(n_train = 0, n_seen, 0)) AS n_unseen"),
    )
    return sizes.join(words, "split_name").selectExpr(
        "*",
        f"n_tokens div {n_lanes} AS lane_length",
        f"int(n_tokens % {n_lanes}) AS n_dropped",
        f"greatest(n_tokens div {n_lanes} - 1, 0) div {window_size} AS n_windows",
    )


def tag_distribution(sentences: DataFrame, tagsets: Mapping[str, str]) -> DataFrame:
    """Return each tag's count and share per split. ``tagsets`` maps tagset names to columns."""
    tag_dfs = (
        sentences.select(
            "split_name", lit(name).alias("tagset"), explode(column).alias("tag")
        )
        for name, column in tagsets.items()
    )
    counts = reduce(DataFrame.union, tag_dfs).groupBy("split_name", "tagset", "tag")
    counts = counts.agg(expr("count(*) AS n_tokens"))
    return with_token_share(counts, "tag_share", ["split_name", "tagset"])


def distinct_tags(df: DataFrame) -> DataFrame:
    """Return each tag in cleaned token rows with its fixed tagset id, token and sentence counts."""
    counts = df.groupBy(col("pos_tag").alias("tag")).agg(
        expr("count(*) AS n_tokens"),
        expr("count(DISTINCT sentence_key) AS n_sentences"),
    )
    return counts.select(
        "tag", tag_id(col("tag")).alias("tag_id"), "n_tokens", "n_sentences"
    )
