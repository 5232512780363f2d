"""Queries that build vocabularies, encode tokens and measure vocabulary coverage."""

from __future__ import annotations

from functools import partial, reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr, lit, lower

from tagloom.functions.text import split_words
from tagloom.jobs import language_corpus
from tagloom.operators import embeddings, encoding, sentences, statistics, vocabulary
from tagloom.operators.tokens import (
    lowercase_tokens,
    explode_tokens,
    tokenize_lines,
    tokenize_text,
)
from tagloom.plans import inputs
from tagloom.plans.inputs import IS_TRAIN
from tagloom.runtime.parallel import spread, run_concurrently
from tagloom.runtime.scratch import scratch_dir
from tagloom.sources.outputs import OutputFolder
from tagloom.sources.tables import read_table, table_path
from tagloom.sources.word_vectors import VECTOR_WIDTH

CUTOFFS = (1, 2, 3, 5, 10)

# 80/10/10 train/validation/test split by document ID.
_DOCUMENT_SPLIT = (
    "CASE pmod(doc_id, 10) WHEN 8 THEN 'valid' WHEN 9 THEN 'test' ELSE 'train' END"
)


def first_seen_vocab(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a vocabulary from the training text, assigning IDs in order of first occurrence."""
    lines_df = tokenize_lines(
        spread(read_table(spark, data_dir, "corpus_lines").filter(IS_TRAIN))
    )
    vocab_df = vocabulary.first_seen_vocab(
        explode_tokens(lines_df, ["line_id"], word="tokens"), ["line_id", "pos"]
    )
    return vocab_df.select("word", "word_id", "n_seen", "first_line_id")


def frequency_vocab(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the two reserved tokens, then training words seen at least twice, most frequent first."""
    return inputs.word_vocab(spark, data_dir)


def tag_vocab(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the UD and PTB tag vocabularies: padding first, then tags by training frequency."""
    train_df = read_table(spark, data_dir, "tagged_sentences").filter(IS_TRAIN)

    def build_vocab(tagset: str, column: str) -> DataFrame:
        return vocabulary.tag_vocab(train_df, column).select(
            lit(tagset).alias("tagset"), "*"
        )

    vocab_dfs = run_concurrently(
        spark, *(partial(build_vocab, *item) for item in inputs.TAGSETS.items())
    )
    return reduce(DataFrame.union, vocab_dfs)


def extend_vocabulary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extend the saved language model's vocabulary with words from the training text."""
    source_path = table_path(data_dir, "corpus_lines")
    output_dir = scratch_dir(spark, "extended-words")
    return language_corpus.extend_vocabulary(
        spark, source_path, inputs.word_lm(data_dir), output_dir
    )


def encode_strict(
    spark: SparkSession, data_dir: str, fail_on_unseen: bool = False
) -> DataFrame:
    """Encode sentences with the training vocabulary and quarantine those with unseen words."""
    tagged_df = read_table(spark, data_dir, "tagged_sentences")
    train_tokens = explode_tokens(
        spread(tagged_df.filter(IS_TRAIN)), ["sentence_id"], word="tokens"
    )
    vocab_df = vocabulary.first_seen_vocab(train_tokens, ["sentence_id", "pos"])
    output = OutputFolder(scratch_dir(spark, "strict-encoding"))
    encoded_df = encoding.encode_strict(
        spread(tagged_df), ["sentence_id"], vocab_df, fail_on_unseen
    )
    saved_df = output.table("sentences", encoded_df)
    rejected_df = (
        saved_df.filter("n_unseen > 0").drop("word_ids").join(tagged_df, "sentence_id")
    )
    output.quarantine("rejected_sentences", rejected_df)
    return saved_df


def encode_with_unknown(spark: SparkSession, data_dir: str) -> DataFrame:
    """Encode sentences with the frequency vocabulary and list out-of-vocabulary (OOV) words."""
    lowercased_df = lowercase_tokens(
        spread(read_table(spark, data_dir, "tagged_sentences"))
    )
    return encoding.encode_with_unknown(
        lowercased_df, ["sentence_id"], inputs.word_vocab(spark, data_dir)
    )


def encode_tags(spark: SparkSession, data_dir: str) -> DataFrame:
    """Encode each token's tag as its ID in the fixed tagset.

    Sentences with a tag outside the tagset are excluded and quarantined.
    """
    pieces_df = sentences.build_sentence_pieces(inputs.load_clean_rows(spark, data_dir))
    valid_df, rejected_df = sentences.split_by_tagset(pieces_df)
    OutputFolder(scratch_dir(spark, "tag-encoding")).quarantine(
        "rejected_sentences", rejected_df
    )
    encoded_df = encoding.encode_tags(valid_df, "labels")
    return sentences.explode_piece_tokens(
        encoded_df, ["sentence_key"], tag="labels", tag_id="tag_ids"
    )


def unknown_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    """List each tagging request's OOV words, using the annotated corpus's training vocabulary."""
    requests_df = lowercase_tokens(
        tokenize_text(inputs.load_distinct_requests(spark, data_dir))
    )
    return encoding.unknown_tokens(
        requests_df, ["request_id"], inputs.word_vocab(spark, data_dir)
    )


def decode_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decode logged word and tag IDs back to words and tags."""
    scored_df = read_table(spark, data_dir, "scored_sentences").dropDuplicates(
        ["score_id"]
    )
    ids_df = scored_df.selectExpr("score_id", "word_nos AS words", "gold_nos AS tags")
    model = inputs.bi_tagger(data_dir)
    vocabs = {
        "words": model.entries(spark, "word"),
        "tags": model.entries(spark, "ud_tag"),
    }
    return encoding.decode_ids(ids_df, ["score_id"], vocabs)


def align_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the initial embedding table, including the L2 norm of each pretrained vector."""
    vocab_df = inputs.word_vocab(spark, data_dir)
    vectors_df = inputs.word_vectors(spark, data_dir)
    norm_expr = "sqrt(aggregate(vector, 0D, (total, x) -> total + double(x) * x))"
    return embeddings.align_embeddings(vocab_df, vectors_df, VECTOR_WIDTH).selectExpr(
        "word_id",
        "word",
        "origin",
        f"IF(origin = 'pretrained', {norm_expr}, NULL) AS pretrained_norm",
        "vector",
    )


def unknown_rate_by_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the OOV rate of each document split against the training vocabulary."""
    documents_df = read_table(spark, data_dir, "documents").withColumn(
        "split_name", expr(_DOCUMENT_SPLIT)
    )
    counts_df = documents_df.groupBy("split_name").agg(expr("count(*) AS n_documents"))
    rates_df = statistics.compute_oov_rates(
        spread(documents_df).withColumn("tokens", split_words(lower("text")))
    )
    return counts_df.join(rates_df, "split_name").select(
        "split_name",
        "n_documents",
        "n_tokens",
        "n_unknown",
        "unknown_rate",
        "vocab_size",
    )


def vocabulary_cutoff_sweep(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute vocabulary size and OOV rate for each frequency cutoff, counting words only once."""
    return statistics.compute_oov_rates(
        inputs.load_lowercase_sentences(spark, data_dir), CUTOFFS
    )


def vector_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute pretrained vector coverage per split and the share lost to the frequency cutoff."""
    lowercased_df = inputs.load_lowercase_sentences(spark, data_dir)
    return statistics.vector_coverage(
        lowercased_df, inputs.word_vectors(spark, data_dir)
    )
