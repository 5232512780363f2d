"""Corpus cleaning, tokenization, splitting and summary statistics."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tagloom.functions.arrays import or_empty
from tagloom.functions.text import lower_each
from tagloom.functions.token_rules import TokenRules
from tagloom.operators import ordering, sentences, statistics, tokens
from tagloom.plans import inputs
from tagloom.runtime.parallel import spread
from tagloom.runtime.scratch import materialize
from tagloom.sources.tables import read_table


def forward_fill(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forward-fill empty fields of the token table in row order."""
    token_rows = read_table(spark, data_dir, "token_rows")
    return ordering.forward_fill(
        token_rows, ["sentence_key", "word", "pos_tag", "entity_tag"], "row_id"
    )


def collapse_tags(spark: SparkSession, data_dir: str) -> DataFrame:
    """Collapse the token table's punctuation tags into one tag, without forward-filling."""
    return sentences.collapse_tags(read_table(spark, data_dir, "token_rows"))


def assemble_sentences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group token rows into sentences with aligned arrays of words and collapsed tags."""
    return sentences.assemble_sentences(inputs.load_clean_rows(spark, data_dir)).drop(
        "last_row_id"
    )


def distinct_tags(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the token table's distinct tags; those outside the fixed tagset have a null id."""
    return statistics.distinct_tags(inputs.load_clean_rows(spark, data_dir))


def ordered_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Number sentences in key order, assign splits and flag the retained training subset."""
    lengths = materialize(
        sentences.sentence_lengths(inputs.load_clean_rows(spark, data_dir)), "lengths"
    )
    return sentences.ordered_split(lengths).selectExpr(
        "sentence_key",
        "sentence_no",
        "split_name",
        "is_kept",
        "int(n_tokens) AS n_tokens",
    )


def take_fraction(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the first 20% of the annotated training sentences for a cheaper trial run."""
    train = read_table(spark, data_dir, "tagged_sentences").filter(inputs.IS_TRAIN)
    return sentences.take_fraction(train.drop("split_name"), ["sentence_id"])


def take_sentences(
    spark: SparkSession, data_dir: str, count: int = 10, start: int = 0
) -> DataFrame:
    """Preview up to ``count`` annotated sentences per split, from offset ``start``."""
    annotated = read_table(spark, data_dir, "tagged_sentences")
    preview = sentences.take_sentences(
        annotated, ["sentence_id"], ["split_name"], count, start
    )
    return preview.select(
        "split_name", "sentence_no", "sentence_id", "tokens", "ptb_tags"
    )


def tokenize_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split each line of plain text into words and append the end-of-line token."""
    lines = inputs.load_tokenized_lines(spark, data_dir)
    return lines.selectExpr("line_id", "tokens", "array_size(tokens) AS n_tokens")


def tokenize_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tokenize each request into words and punctuation, in both original case and lowercase."""
    tokenized = tokens.tokenize_text(inputs.load_distinct_requests(spark, data_dir))
    return tokenized.select(
        "request_id", "tokens", lower_each("tokens").alias("lower_tokens")
    )


def linguistic_tokenize(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tokenize each request with linguistic rules for abbreviations, contractions and addresses."""
    rules = TokenRules.of(read_table(spark, data_dir, "token_rules"))
    tokenized = tokens.tokenize_text(
        inputs.load_distinct_requests(spark, data_dir), rules
    )
    return tokenized.select(
        "request_id", "tokens", lower_each("tokens").alias("lower_tokens")
    )


def tokenize_prose(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tokenize each prose request with linguistic rules; null text yields an empty array."""
    rules = TokenRules.of(read_table(spark, data_dir, "token_rules"))
    requests = spread(
        read_table(spark, data_dir, "prose_requests").dropDuplicates(["request_id"])
    )
    return requests.select("request_id", or_empty(rules("raw_text")).alias("tokens"))


def lowercase_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    """Lowercase the tokens of the annotated sentences, leaving their tags unchanged."""
    return inputs.load_lowercase_sentences(spark, data_dir)


def tag_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each tag's count and relative frequency per split and tagset."""
    annotated = read_table(spark, data_dir, "tagged_sentences")
    return statistics.tag_distribution(annotated, inputs.TAGSETS)


def corpus_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute sentence, token, batch and vocabulary counts for the annotated corpus."""
    lowercased = inputs.load_lowercase_sentences(spark, data_dir)
    return statistics.corpus_stats(lowercased, list(inputs.TAGSETS.values()))


def language_corpus_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute token, vocabulary, lane and window counts for the plain-text corpus."""
    return statistics.language_corpus_stats(
        inputs.load_tokenized_lines(spark, data_dir)
    )
