"""Input datasets and stored models shared across queries."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tagloom.models.store import StoredModel
from tagloom.operators.sentences import clean_token_rows, filter_labelled_sentences
from tagloom.operators.tokens import lowercase_tokens, tokenize_lines
from tagloom.operators.vocabulary import frequency_vocab
from tagloom.runtime.parallel import spread
from tagloom.sources.tables import read_table, table_path
from tagloom.sources.word_vectors import read_word_vectors

IS_TRAIN = "split_name = 'train'"
TAGSETS = {"ud": "ud_tags", "ptb": "ptb_tags"}


def csv_tagger(data_dir: str) -> StoredModel:
    """Return the stored left-to-right tagger, which is case-sensitive."""
    return StoredModel(data_dir, "csv_tagger")


def bi_tagger(data_dir: str) -> StoredModel:
    """Return the stored bidirectional tagger, which lowercases its input."""
    return StoredModel(data_dir, "bi_tagger", lowercase=True)


def word_lm(data_dir: str) -> StoredModel:
    """Return the stored word-level language model."""
    return StoredModel(data_dir, "word_lm")


def load_clean_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the token rows, forward-filling empty fields and collapsing punctuation tags."""
    return clean_token_rows(read_table(spark, data_dir, "token_rows"))


def load_tokenized_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load and tokenize the lines of the plain-text corpus."""
    return tokenize_lines(read_table(spark, data_dir, "corpus_lines"))


def load_lowercase_sentences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the annotated sentences and lowercase their tokens."""
    return lowercase_tokens(read_table(spark, data_dir, "tagged_sentences"))


def load_fine_tagged_examples(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load sentences that have one fine-grained (PTB) tag per token, using the tags as labels."""
    return filter_labelled_sentences(
        read_table(spark, data_dir, "tagged_sentences"), "ptb_tags"
    )


def word_vocab(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a frequency-ranked vocabulary from the lowercased training sentences."""
    train = read_table(spark, data_dir, "tagged_sentences").filter(IS_TRAIN)
    return frequency_vocab(lowercase_tokens(spread(train)))


def word_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load one pretrained vector per word."""
    return read_word_vectors(spark, table_path(data_dir, "vector_lines"))


def load_distinct_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the tagging requests, deduplicated by ``request_id``."""
    return read_table(spark, data_dir, "tag_requests").dropDuplicates(["request_id"])
