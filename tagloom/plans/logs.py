"""Reports built from evaluation and training logs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tagloom.operators import metrics, run_logs, scores, sketches
from tagloom.operators.lookup import lookup
from tagloom.plans import inputs
from tagloom.runtime.scratch import scratch_dir
from tagloom.sources.outputs import OutputFolder
from tagloom.sources.tables import read_table

# The logged taggers score padding and the 17 universal tags.
N_CLASSES = 18

LOSS_PERCENTS = (50, 90, 99)

_POSITION_KEY = ["score_id", "pos"]


def _load_scored_sentences(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "scored_sentences").dropDuplicates(["score_id"])


def _load_valid_positions(spark: SparkSession, data_dir: str) -> DataFrame:
    return scores.get_usable_positions(
        _load_scored_sentences(spark, data_dir), ["score_id"], N_CLASSES
    )


def _load_graded_positions(spark: SparkSession, data_dir: str) -> DataFrame:
    scored_df = _load_scored_sentences(spark, data_dir)
    return scores.evaluate_positions(scored_df, ["eval_id", "batch_no"], N_CLASSES)


def _with_tag(df: DataFrame, data_dir: str, class_column: str) -> DataFrame:
    entries = inputs.bi_tagger(data_dir).entries(df.sparkSession, "ud_tag")
    tag_lookup = entries.selectExpr(
        f"int(entry_no) AS {class_column}", "entry_text AS tag"
    )
    return lookup(df, tag_lookup, class_column)


def _load_distinct_batches(
    spark: SparkSession, data_dir: str, condition: str = "true"
) -> DataFrame:
    return run_logs.distinct_batches(
        read_table(spark, data_dir, "batch_log").filter(condition)
    )


def flatten_unpadded(spark: SparkSession, data_dir: str) -> DataFrame:
    """Explode model output to one row per non-padding token and quarantine malformed sentences."""
    scored_df = _load_scored_sentences(spark, data_dir)
    output = OutputFolder(scratch_dir(spark, "flattened-scores"))
    output.quarantine("malformed_sentences", scores.malformed_sentences(scored_df))
    tokens_df = scores.flatten_unpadded(scored_df, ["score_id", "eval_id", "batch_no"])
    return tokens_df.select(
        *_POSITION_KEY, "eval_id", "batch_no", "word_no", "gold_no", "logits"
    )


def log_softmax(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the log-probability of each class at each logged position."""
    return scores.log_softmax(_load_valid_positions(spark, data_dir), _POSITION_KEY)


def top_class(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each position's top-scoring class, its tag and its margin over the runner-up."""
    top_df = _with_tag(
        scores.top_class(_load_valid_positions(spark, data_dir)), data_dir, "class_no"
    )
    return top_df.select(*_POSITION_KEY, "class_no", "tag", "margin")


def sample_class(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sample one class per position from the predicted distribution."""
    return scores.sample_class(_load_valid_positions(spark, data_dir), _POSITION_KEY)


def token_accuracy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute token-level and batch-averaged accuracy per evaluation, excluding padding."""
    return metrics.token_accuracy(_load_graded_positions(spark, data_dir), ["eval_id"])


def cross_entropy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute cross-entropy loss per batch and per evaluation, excluding padding."""
    return metrics.cross_entropy(_load_graded_positions(spark, data_dir), ["eval_id"])


def tag_precision_recall(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute precision, recall and F1 per evaluation and tag."""
    metrics_df = metrics.precision_recall(
        _load_graded_positions(spark, data_dir), ["eval_id"]
    )
    return _with_tag(metrics_df, data_dir, "label").select(
        "eval_id", "tag", *metrics_df.columns[2:]
    )


def approx_loss_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the median and tail quantiles of token loss per evaluation."""
    quantiles_df = sketches.approx_quantiles(
        _load_graded_positions(spark, data_dir), "loss", ["eval_id"], LOSS_PERCENTS
    )
    return quantiles_df.toDF("eval_id", "percent_no", "n_tokens", "approx_loss")


def perplexity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute overall and last-step perplexity per language model run, epoch and split."""
    return run_logs.perplexity(
        _load_distinct_batches(spark, data_dir, "model_kind = 'language'")
    )


def epoch_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute loss, accuracy and elapsed time per run, epoch and split."""
    return run_logs.epoch_metrics(_load_distinct_batches(spark, data_dir))


def best_epoch(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the epoch with the lowest validation loss for each run."""
    return run_logs.best_epoch(_load_distinct_batches(spark, data_dir))
