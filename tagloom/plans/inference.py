"""Batch inference with the stored models: tagging, scoring and text generation."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import exp

from tagloom.jobs import csv_tagger, language_model, tagging
from tagloom.models import scoring
from tagloom.operators.tokens import line_examples, explode_tokens
from tagloom.plans import inputs
from tagloom.runtime.parallel import spread
from tagloom.runtime.scratch import scratch_dir
from tagloom.sources.tables import read_table, table_path
from tagloom.sources.text_files import write_text_corpus


def restore_and_score_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score the token table, returning each token's predicted tag and log-probabilities."""
    source = table_path(data_dir, "token_rows")
    output_dir = scratch_dir(spark, "token-scores")
    scores = csv_tagger.score_csv_corpus(
        spark, source, inputs.csv_tagger(data_dir), output_dir
    )
    return scores.drop("log_probs")


def score_tags(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the bidirectional tagger's log-probabilities over all tags per annotated token."""
    annotated = spread(read_table(spark, data_dir, "tagged_sentences"))
    tagger = inputs.bi_tagger(data_dir).load(spark)
    scored = scoring.score(annotated, tagger, ["sentence_id", "tokens"], ["log_probs"])
    return explode_tokens(scored, ["sentence_id"], word="tokens", log_probs="log_probs")


def tag_sentences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tag each request, returning its tokens, predicted tags and out-of-vocabulary words."""
    source = table_path(data_dir, "tag_requests")
    output_dir = scratch_dir(spark, "tagged-requests")
    return tagging.tag_requests(spark, source, inputs.bi_tagger(data_dir), output_dir)


def tag_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tag each document, returning its per-tag and out-of-vocabulary token counts."""
    source = table_path(data_dir, "documents")
    output_dir = scratch_dir(spark, "tagged-documents")
    return tagging.tag_documents(spark, source, inputs.bi_tagger(data_dir), output_dir)


def tag_text_files_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the plain text to files, tokenize their lines with linguistic rules and tag them."""
    corpus_dir = scratch_dir(spark, "text-files")
    output_dir = scratch_dir(spark, "tagged-files")
    write_text_corpus(read_table(spark, data_dir, "corpus_lines"), corpus_dir)
    rules_path = table_path(data_dir, "token_rules")
    return tagging.tag_text_files(
        spark, corpus_dir, inputs.bi_tagger(data_dir), output_dir, rules_path
    )


def generate_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sample words from the language model for each request."""
    source = table_path(data_dir, "sample_requests")
    output_dir = scratch_dir(spark, "sampled-text")
    return language_model.sample_text(
        spark, source, inputs.word_lm(data_dir), output_dir
    )


def line_perplexity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute language model loss and perplexity for each line of plain text independently."""
    lines = line_examples(spread(read_table(spark, data_dir, "corpus_lines")))
    model = inputs.word_lm(data_dir).load(spark)
    losses = scoring.score(
        lines, model, ["line_id"], ["n_tokens", "loss_sum"]
    ).selectExpr("line_id", "int(n_tokens) AS n_targets", "loss_sum / n_tokens AS loss")
    return losses.withColumn("perplexity", exp("loss"))


def next_word_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict the five most likely next words for each line of plain text."""
    prompts = line_examples(spread(read_table(spark, data_dir, "corpus_lines"))).drop(
        "labels"
    )
    return scoring.predict_next_words(
        prompts, inputs.word_lm(data_dir).load(spark), ["line_id"]
    )
