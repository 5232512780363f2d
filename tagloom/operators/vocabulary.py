"""Vocabularies as tables of ``(word, word_id, n_seen)`` with dense ids.

Counting uses partial aggregation, so even the most frequent word shuffles only one row per task.
Ids are assigned by a range-partitioned scan, so a vocabulary never has to fit on one machine.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_position,
    col,
    count,
    count_if,
    explode,
    explode_outer,
    expr,
    lit,
    struct,
    when,
)

from tagloom.functions.text import PAD, UNK
from tagloom.operators.ordering import with_ordinal
from tagloom.runtime.scratch import materialize

MIN_FREQ = 2
RESERVED_WORDS = (UNK, PAD)
UNK_ID = 0
PAD_ID = 1
TAG_PAD_ID = 0


def _zero_count_words(df: DataFrame, words: Sequence[str]) -> DataFrame:
    one_row = df.sparkSession.range(1, numPartitions=1)
    word_array = lit(list(words)).cast("array<string>")
    return one_row.select(explode(word_array).alias("word"), expr("0L AS n_seen"))


def first_occurrences(
    tokens: DataFrame, order: Sequence[str], by: Sequence[str] = ()
) -> DataFrame:
    """Return each word's ``n_seen`` and its first occurrence by ``order`` as ``first_<column>``."""
    grouped = tokens.groupBy(*by, "word")
    n_seen = expr("count(*) AS n_seen")
    if len(order) == 1:
        return grouped.agg(n_seen, expr(f"min({order[0]}) AS first_{order[0]}"))
    earliest = grouped.agg(n_seen, F.min(struct(*order)).alias("_first"))
    return earliest.selectExpr(
        *by, "word", "n_seen", *(f"_first.{c} AS first_{c}" for c in order)
    )


def first_seen_vocab(tokens: DataFrame, order: Sequence[str]) -> DataFrame:
    """Assign zero-based word ids in order of first occurrence. No ids are reserved."""
    words = materialize(first_occurrences(tokens, order), "words")
    return with_ordinal(words, "word_id", [f"first_{c}" for c in order])


def with_unknown_word(vocab: DataFrame) -> DataFrame:
    """Return ``(word, word_id, n_seen)``, appending ``<unk>`` with the next id if it is missing."""
    summary = vocab.agg(
        count("*").alias("word_id"), count_if(col("word") == UNK).alias("n")
    )
    unk_entry = summary.filter("n = 0").select(lit(UNK), "word_id", expr("0L"))
    return vocab.select("word", "word_id", "n_seen").union(unk_entry)


def frequency_vocab(
    sentences: DataFrame,
    column: str = "tokens",
    min_freq: int = MIN_FREQ,
    reserved: Sequence[str] = RESERVED_WORDS,
) -> DataFrame:
    """Build a vocabulary of the reserved words and those seen at least ``min_freq`` times.

    Reserved words come first. The rest are ordered by descending frequency, then by word.
    """
    occurrences = sentences.select(
        explode_outer(column).alias("word"), expr("1L AS n_seen")
    )
    counts = (
        occurrences.filter("word IS NOT NULL")
        .union(_zero_count_words(sentences, reserved))
        .groupBy("word")
        .agg(F.sum("n_seen").alias("n_seen"))
    )
    reserved_pos = array_position(
        lit(list(reserved)).cast("array<string>"), col("word")
    )
    entries = counts.filter((reserved_pos > 0) | (col("n_seen") >= min_freq)).select(
        "word",
        when(reserved_pos > 0, reserved_pos).otherwise(len(reserved) + 1).alias("tier"),
        expr("-n_seen AS rarity"),
    )
    numbered = with_ordinal(
        materialize(entries, "words"), "word_id", ["tier", "rarity", "word"]
    )
    return numbered.selectExpr("word", "word_id", "-rarity AS n_seen")


def tag_vocab(sentences: DataFrame, column: str) -> DataFrame:
    """Return ``(tag, tag_id, n_seen)``: padding, then all tags by frequency, with no ``<unk>``."""
    vocab = frequency_vocab(sentences, column, min_freq=1, reserved=(PAD,))
    return vocab.toDF("tag", "tag_id", "n_seen")


def extend_vocab(
    vocab: DataFrame, tokens: DataFrame, order: Sequence[str]
) -> DataFrame:
    """Assign the next available ids to out-of-vocabulary words in ``tokens``, by first occurrence.

    Returns ``(word, word_id, is_new, n_seen)`` for existing and new words. ``n_seen`` counts
    occurrences in ``tokens`` only.
    """
    merged = vocab.select("word", "word_id").join(
        first_occurrences(tokens, order), "word", "full"
    )
    merged = materialize(merged, "merged-words")
    next_id = vocab.selectExpr("coalesce(max(word_id) + 1, 0)").scalar()
    new_words = with_ordinal(
        merged.filter("word_id IS NULL"), "place", [f"first_{c}" for c in order]
    )
    return (
        merged.filter("word_id IS NOT NULL")
        .selectExpr(
            "word", "word_id", "false AS is_new", "coalesce(n_seen, 0) AS n_seen"
        )
        .union(new_words.select("word", col("place") + next_id, lit(True), "n_seen"))
    )
