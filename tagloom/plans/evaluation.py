"""Evaluation metrics and error analysis for the stored models."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import exp, expr, lower, url_decode

from tagloom.functions.draws import DEFAULT_SEED, uniform
from tagloom.jobs import tagging
from tagloom.jobs.csv_tagger import score_pieces
from tagloom.jobs.evaluation import evaluate_models
from tagloom.jobs.language_corpus import placed_corpus
from tagloom.jobs.language_model import measure_lanes
from tagloom.models import scoring, store
from tagloom.models.carry import with_entry_states
from tagloom.models.model import Model
from tagloom.operators import batching, lanes, metrics, sentences
from tagloom.operators.tokens import explode_tokens
from tagloom.plans import inputs
from tagloom.runtime.parallel import spread, run_concurrently
from tagloom.runtime.scratch import scratch_dir
from tagloom.sources.tables import read_table, table_path

SAMPLE_FRACTION = 0.1


def _compare_predicted_tags(spark: SparkSession, data_dir: str) -> DataFrame:
    examples = spread(inputs.load_fine_tagged_examples(spark, data_dir))
    return scoring.compare_tags(
        examples, inputs.bi_tagger(data_dir).load(spark), ["split_name"]
    )


def _load_sentences_and_tagger(
    spark: SparkSession, data_dir: str
) -> tuple[DataFrame, Model]:
    return run_concurrently(
        spark,
        lambda: sentences.build_sentence_pieces(
            inputs.load_clean_rows(spark, data_dir)
        ),
        partial(inputs.csv_tagger(data_dir).load, spark),
    )


def evaluate_tagger(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the bidirectional tagger's accuracy and loss per split.

    Gold tags outside the model's tagset count as errors.
    """
    examples = spread(inputs.load_fine_tagged_examples(spark, data_dir))
    split_metrics = scoring.evaluate(
        examples, inputs.bi_tagger(data_dir).load(spark), ["split_name"]
    )
    return split_metrics.selectExpr(
        "split_name",
        "n_examples AS n_sentences",
        "n_tokens",
        "n_tokens - n_labelled AS n_unlisted",
        "n_correct / n_tokens AS accuracy",
        "loss",
    )


def evaluate_tagger_by_batch(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute accuracy and loss on known tags as unweighted means over length-sorted batches.

    This matches what a batched training loop reports and gives short sentences more weight.
    """
    examples = inputs.load_fine_tagged_examples(spark, data_dir)
    batched = batching.sorted_batches(batching.with_lengths(examples))
    tagger = inputs.bi_tagger(data_dir).load(spark)
    batch_metrics = scoring.evaluate(
        batched, tagger, ["split_name", "batch_no"]
    ).filter("n_labelled > 0")
    return batch_metrics.groupBy("split_name").agg(
        expr("count(*) AS n_batches"),
        expr("avg(n_correct / n_labelled) AS accuracy"),
        expr("avg(loss) AS loss"),
    )


def sampled_accuracy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the bidirectional tagger's accuracy per split from a 10% sample of sentences."""
    examples = inputs.load_fine_tagged_examples(spark, data_dir)
    sample = spread(
        examples.filter(uniform(DEFAULT_SEED, "sentence_id") < SAMPLE_FRACTION)
    )
    sample_metrics = scoring.evaluate(
        sample, inputs.bi_tagger(data_dir).load(spark), ["split_name"]
    )
    split_sizes = examples.groupBy("split_name").agg(expr("count(*) AS n_sentences"))
    return split_sizes.join(sample_metrics, "split_name", "left").selectExpr(
        *split_sizes.columns,
        "nvl(n_examples, 0) AS n_sampled",
        "n_correct / n_tokens AS approx_accuracy",
    )


def compare_tags(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the bidirectional tagger's prediction and the gold tag for each annotated token."""
    source = table_path(data_dir, "tagged_sentences")
    output_dir = scratch_dir(spark, "compared-tags")
    return tagging.compare_tags(spark, source, inputs.bi_tagger(data_dir), output_dir)


def tag_confusion(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the bidirectional tagger's confusion matrix per split."""
    confusion = metrics.confusion(
        _compare_predicted_tags(spark, data_dir), ["split_name"]
    )
    return confusion.withColumnsRenamed(
        {"gold": "gold_tag", "predicted": "predicted_tag"}
    )


def accuracy_by_word_frequency(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the bidirectional tagger's accuracy on out-of-vocabulary, rare and common words."""
    train = inputs.load_lowercase_sentences(spark, data_dir).filter(inputs.IS_TRAIN)
    frequencies = (
        explode_tokens(train, [], word="tokens")
        .groupBy("word")
        .agg(expr("count(*) AS n_seen"))
    )
    tokens = _compare_predicted_tags(spark, data_dir)
    return metrics.accuracy_by_frequency(
        tokens, frequencies, ["split_name", "is_unknown"]
    )


def most_mistagged_words(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the left-to-right tagger's ten most frequently mistagged words per gold tag."""
    tokens = score_pieces(
        *_load_sentences_and_tagger(spark, data_dir), predicted="tags"
    )
    ranked = metrics.most_mistagged(tokens.withColumnRenamed("gold_tag", "gold"))
    return ranked.withColumnRenamed("gold", "gold_tag")


def context_effect(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the left-to-right tagger's accuracy and loss with and without sentence context.

    Without context a word's scores never vary, so each distinct (word, tag) pair is scored once
    per split and weighted by its count.
    """
    pieces, tagger = _load_sentences_and_tagger(spark, data_dir)
    with_splits = sentences.ordered_split(pieces)
    with_context = with_entry_states(with_splits, tagger, ["sentence_key"])
    pairs = explode_tokens(with_splits, ["split_name"], word="tokens", tag="labels")
    pair_counts = pairs.groupBy("split_name", "word", "tag").agg(
        expr("count(*) AS times")
    )
    examples = with_context.selectExpr(
        "*", "true AS with_context", "1L AS times"
    ).unionByName(
        pair_counts.selectExpr(
            "split_name",
            "times",
            "false AS with_context",
            "array(word) AS tokens",
            "array(tag) AS labels",
        ),
        allowMissingColumns=True,
    )
    group_cols = ["split_name", "with_context"]
    scored = scoring.score(
        spread(examples), tagger, [*group_cols, "times"], scoring.SUM_METRICS
    )
    totals = scored.groupBy(group_cols).agg(
        *(expr(f"sum(times * {c}) AS {c}") for c in scoring.SUM_METRICS)
    )
    return totals.selectExpr(
        *group_cols,
        "n_tokens",
        "n_correct / n_tokens AS accuracy",
        "try_divide(loss_sum, n_labelled) AS loss",
    )


def commonest_tag_baseline(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the most-frequent-tag baseline accuracy, which a trained tagger should exceed."""
    examples = inputs.load_fine_tagged_examples(spark, data_dir)
    tokens = explode_tokens(examples, ["split_name"], word="tokens", gold="labels")
    return metrics.most_frequent_tag_baseline(tokens.withColumn("word", lower("word")))


def evaluate_saved_models_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export all stored models to a directory and evaluate the valid ones on their test split."""
    models_dir = scratch_dir(spark, "models")
    store.export_catalog(spark, data_dir, models_dir)
    corpus_paths = (
        table_path(data_dir, t)
        for t in ("treebank_lines", "token_rows", "corpus_lines")
    )
    results = evaluate_models(
        spark, f"{models_dir}/*", scratch_dir(spark, "evaluation"), *corpus_paths
    )
    return results.withColumn("model_name", url_decode("model_name"))


def evaluate_language_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute language model loss and perplexity per split, carrying state within each lane."""
    corpus, model = run_concurrently(
        spark,
        partial(placed_corpus, read_table(spark, data_dir, "corpus_lines")),
        partial(inputs.word_lm(data_dir).load, spark),
    )
    split_metrics = measure_lanes(lanes.assign_lanes(corpus), model)
    all_splits = (
        corpus.select("split_name").distinct().join(split_metrics, "split_name", "left")
    )
    return all_splits.fillna(0, ["n_targets", "n_unknown"]).withColumn(
        "perplexity", exp("loss")
    )
