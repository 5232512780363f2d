"""Evaluation metrics over token rows with ``gold`` and ``predicted`` tags, or a ``loss``."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import array_max, desc, expr, lit, row_number

from tagloom.operators.statistics import with_token_share
from tagloom.runtime.scratch import materialize

FREQUENCY_BANDS = (0, 1, 2, 10, 100, 1000)


def token_accuracy(tokens: DataFrame, group_cols: Sequence[str]) -> DataFrame:
    """Compute token-level ``accuracy`` and the unweighted mean ``batch_accuracy`` per group."""
    batch_counts = tokens.groupBy(*group_cols, "batch_no").agg(
        expr("count(*) AS n"), expr("count_if(predicted = gold) AS n_right")
    )
    return batch_counts.groupBy(*group_cols).agg(
        expr("sum(n) AS n_tokens"),
        expr("sum(n_right) AS n_correct"),
        expr("sum(n_right) / sum(n) AS accuracy"),
        expr("count(*) AS n_batches"),
        expr("avg(n_right / n) AS batch_accuracy"),
    )


def cross_entropy(tokens: DataFrame, group_cols: Sequence[str]) -> DataFrame:
    """Compute each batch's mean ``loss`` and its group's means over tokens and over batches."""
    batch_losses = tokens.groupBy(*group_cols, "batch_no").agg(
        expr("count(*) AS n_tokens"), expr("avg(loss) AS loss")
    )
    group_losses = batch_losses.groupBy(*group_cols).agg(
        expr("sum(loss * n_tokens) / sum(n_tokens) AS eval_loss"),
        expr("avg(loss) AS eval_batch_loss"),
    )
    return batch_losses.join(group_losses, list(group_cols))


def precision_recall(tokens: DataFrame, group_cols: Sequence[str]) -> DataFrame:
    """Compute precision, recall and F1 for each gold or predicted ``label`` in each group."""
    pair_counts = tokens.groupBy(*group_cols, "gold", "predicted").agg(
        expr("count(*) AS n")
    )
    unpivoted = pair_counts.selectExpr(
        *group_cols,
        "stack(2, gold, n, 0L, IF(gold = predicted, n, 0L), predicted, 0L, n, 0L)"
        " AS (label, n_gold, n_predicted, n_correct)",
    )
    label_counts = unpivoted.groupBy(*group_cols, "label").agg(
        *(
            F.sum(column).alias(column)
            for column in ("n_gold", "n_predicted", "n_correct")
        )
    )
    return label_counts.selectExpr(
        "*",
        "try_divide(n_correct, n_predicted) AS tag_precision",
        "try_divide(n_correct, n_gold) AS tag_recall",
        "2 * n_correct / (n_gold + n_predicted) AS f1",
    )


def confusion(tokens: DataFrame, group_cols: Sequence[str]) -> DataFrame:
    """Compute the confusion matrix: each tag pair's count and its share of the gold tag."""
    pair_counts = tokens.groupBy(*group_cols, "gold", "predicted").agg(
        expr("count(*) AS n_tokens")
    )
    return with_token_share(pair_counts, "gold_share", [*group_cols, "gold"])


def accuracy_by_frequency(
    tokens: DataFrame,
    frequencies: DataFrame,
    group_cols: Sequence[str],
    bands: Sequence[int] = FREQUENCY_BANDS,
) -> DataFrame:
    """Compute accuracy per group and word frequency band, given ``(word, n_seen)`` frequencies.

    Tokens are aggregated by word before the join to avoid skew from frequent words.
    """
    word_counts = tokens.groupBy(*group_cols, "word").agg(
        expr("count(*) AS n"), expr("count_if(predicted = gold) AS n_right")
    )
    frequency = expr("coalesce(n_seen, 0)")
    band = array_max(
        F.filter(lit(list(bands)), lambda lower_bound: lower_bound <= frequency)
    )
    banded = word_counts.join(frequencies, "word", "left").withColumn(
        "min_frequency", band
    )
    return banded.groupBy(*group_cols, "min_frequency").agg(
        expr("sum(n) AS n_tokens"),
        expr("sum(n_right) AS n_correct"),
        expr("sum(n_right) / sum(n) AS accuracy"),
    )


def most_mistagged(tokens: DataFrame, top_n: int = 10) -> DataFrame:
    """Return the ``top_n`` most mistagged words per gold tag, with their most common wrong tag."""
    prediction_counts = tokens.groupBy("gold", "word", "predicted").agg(
        expr("count(*) AS n")
    )
    error_filter = "FILTER (WHERE predicted != gold)"
    word_stats = prediction_counts.groupBy("gold", "word").agg(
        expr("sum(n) AS n_tokens"),
        expr(f"sum(n) {error_filter} AS n_wrong"),
        expr(
            f"min_by(predicted, struct(-n, predicted)) {error_filter} AS usual_mistake"
        ),
    )
    rank = row_number().over(
        Window.partitionBy("gold").orderBy(desc("n_wrong"), "word")
    )
    ranked = (
        word_stats.filter("n_wrong > 0")
        .withColumn("rank_no", rank)
        .filter(f"rank_no <= {top_n}")
    )
    return ranked.select(
        "gold", "rank_no", "word", "n_tokens", "n_wrong", "usual_mistake"
    )


def most_frequent_tag_baseline(tokens: DataFrame) -> DataFrame:
    """Compute per-split accuracy for two baselines that are fit on 'train' and ignore context.

    One always predicts the majority tag; the other predicts each word's most frequent tag. Ties
    are broken lexicographically. The result is empty if there are no training tokens.
    """
    counts = tokens.groupBy("split_name", "word", "gold").agg(expr("count(*) AS n"))
    counts = materialize(counts, "word-tags")
    train_counts = counts.filter("split_name = 'train'")
    most_frequent_tag = expr("min_by(gold, struct(-n, gold))")
    majority_tag_df = (
        train_counts.groupBy("gold").agg(expr("sum(n) AS n")).agg(most_frequent_tag)
    )
    predictions = (
        counts.join(
            train_counts.groupBy("word").agg(most_frequent_tag.alias("word_tag")),
            "word",
            "left",
        )
        .withColumn("commonest_tag", lit(majority_tag_df.first()[0]).cast("string"))
        .filter("commonest_tag IS NOT NULL")
    )
    split_metrics = predictions.groupBy("split_name", "commonest_tag").agg(
        expr("sum(n) AS n_tokens"),
        expr("sum(IF(gold = commonest_tag, n, 0)) / sum(n) AS majority_accuracy"),
        expr(
            "sum(IF(gold = nvl(word_tag, commonest_tag), n, 0)) / sum(n) AS word_accuracy"
        ),
    )
    return split_metrics.select(
        "split_name", "n_tokens", "commonest_tag", "majority_accuracy", "word_accuracy"
    )
