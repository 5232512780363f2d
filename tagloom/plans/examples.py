"""Training examples: encoded corpora, lanes, windows and batches."""

from __future__ import annotations

from functools import partial, reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from tagloom.functions.text import document_tokens
from tagloom.jobs import csv_corpus, language_corpus, treebank_corpus
from tagloom.operators import batching, encoding, lanes, vocabulary
from tagloom.operators.lookup import lookup
from tagloom.operators.sentences import filter_labelled_sentences
from tagloom.operators.tokens import lowercase_tokens
from tagloom.plans import inputs
from tagloom.plans.inputs import IS_TRAIN
from tagloom.runtime.parallel import MIN_SPLIT_BYTES, spread, run_concurrently
from tagloom.runtime.scratch import materialize, scratch_dir
from tagloom.sources.tables import read_table, table_path


def prepare_csv_corpus(spark: SparkSession, data_dir: str) -> DataFrame:
    """Encode the retained subset of the token table's training split as word and tag ids."""
    source = table_path(data_dir, "token_rows")
    return csv_corpus.prepare_csv_corpus(
        spark, source, scratch_dir(spark, "csv-corpus")
    )


def prepare_treebank_corpus(spark: SparkSession, data_dir: str) -> DataFrame:
    """Encode treebank sentences as word ids, universal tag ids and fine-grained tag ids."""
    source = table_path(data_dir, "treebank_lines")
    return treebank_corpus.prepare_treebank_corpus(
        spark, source, scratch_dir(spark, "treebank")
    )


def prepare_language_corpus(spark: SparkSession, data_dir: str) -> DataFrame:
    """Encode the plain-text corpus as next-word prediction windows over contiguous lanes."""
    source = table_path(data_dir, "corpus_lines")
    return language_corpus.prepare_language_corpus(
        spark, source, scratch_dir(spark, "windows")
    )


def token_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the tokens of the plain-text corpus, numbered sequentially within each split."""
    tokens = lanes.token_stream(
        lanes.place_lines(inputs.load_tokenized_lines(spark, data_dir))
    )
    return tokens.select("split_name", "token_no", "line_id", "pos", "word")


def _build_document_lanes(spark: SparkSession, data_dir: str) -> DataFrame:
    documents = read_table(spark, data_dir, "documents").filter("text IS NOT NULL")
    documents = spread(documents, MIN_SPLIT_BYTES)
    tokenized = documents.withColumns(
        {"split_name": lit("all"), "tokens": document_tokens("text")}
    )
    with_offsets = lanes.stored_places(tokenized, "doc_id")
    vocab, lane_tokens = run_concurrently(
        spark,
        lambda: vocabulary.first_seen_vocab(
            lanes.token_stream(with_offsets), ["token_no"]
        ),
        lambda: lanes.assign_lanes(with_offsets),
    )
    return lookup(lane_tokens, vocab.select("word", "word_id"), "word")


def assign_lanes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Concatenate all documents as word ids and split them into equal-length contiguous lanes."""
    return _build_document_lanes(spark, data_dir).select("lane", "step_no", "word_id")


def next_token_windows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split document lanes into full windows of input ids, with targets shifted by one token."""
    return lanes.next_token_windows(_build_document_lanes(spark, data_dir)).drop(
        "split_name"
    )


def bucket_training_batches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Shuffle the training sentences into length-bucketed batches for one epoch."""
    train = batching.with_lengths(
        read_table(spark, data_dir, "tagged_sentences").filter(IS_TRAIN)
    )
    return batching.bucket_batches(
        materialize(train.select("sentence_id", "n_tokens"), "lengths")
    )


def pad_evaluation_batches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Batch the held-out sentences by length and pad their word and tag ids."""
    annotated = read_table(spark, data_dir, "tagged_sentences")
    held_out = filter_labelled_sentences(
        annotated.filter(f"NOT {IS_TRAIN}"), "ptb_tags"
    )
    word_vocab, tag_vocab, batched = run_concurrently(
        spark,
        partial(inputs.word_vocab, spark, data_dir),
        partial(vocabulary.tag_vocab, annotated.filter(IS_TRAIN), "ptb_tags"),
        partial(batching.sorted_batches, batching.with_lengths(held_out)),
    )
    key_cols = ["sentence_id", "split_name", "batch_no", "n_tokens"]
    encoded = encoding.encode_tagged(
        lowercase_tokens(batched), key_cols, word_vocab, {"labels": tag_vocab}
    )
    pad_ids = {"word_ids": vocabulary.PAD_ID, "tag_ids": vocabulary.TAG_PAD_ID}
    return batching.pad_batches(encoded.withColumnRenamed("labels", "tag_ids"), pad_ids)


def padding_overhead(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the padding overhead of corpus-order and length-sorted batches."""
    sentences = batching.with_lengths(read_table(spark, data_dir, "tagged_sentences"))
    lengths = materialize(
        sentences.select("split_name", "sentence_id", "n_tokens"), "lengths"
    )

    def compute_overhead(order_name: str, order_cols: tuple[str, ...]) -> DataFrame:
        stats = batching.padding_overhead(batching.sorted_batches(lengths, order_cols))
        return stats.select(
            "split_name", lit(order_name).alias("order_name"), *stats.columns[1:]
        )

    sort_orders = {"corpus": batching.BY_CORPUS, "length": batching.BY_LENGTH}
    return reduce(
        DataFrame.union,
        run_concurrently(
            spark, *(partial(compute_overhead, *o) for o in sort_orders.items())
        ),
    )
