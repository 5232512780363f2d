"""Single-pass approximate aggregations that shuffle fixed-size sketches instead of raw values."""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import DataFrame, GroupedData
from pyspark.sql.functions import (
    arrays_zip,
    col,
    count,
    expr,
    inline,
    lit,
    percentile_approx,
    spark_partition_id,
)

# A large scan yields too many sketches for one task, so they are first merged in this many groups.
_MERGE_GROUPS = 512

# 2^14 registers give a standard error of about 0.8%.
_REGISTER_BITS = 14


def _group_for_merge(df: DataFrame, by: Sequence[str] = ()) -> GroupedData:
    return df.withColumn("_group", spark_partition_id() % _MERGE_GROUPS).groupBy(
        *by, "_group"
    )


def approx_vocabulary_size(words: DataFrame) -> DataFrame:
    """Count non-null ``word`` rows and estimate the distinct words, both cased and lowercased."""
    sketches = _group_for_merge(words.filter("word IS NOT NULL")).agg(
        expr("count(*) AS n"),
        expr(f"hll_sketch_agg(xxhash64(word), {_REGISTER_BITS}) AS cased"),
        expr(f"hll_sketch_agg(xxhash64(lower(word)), {_REGISTER_BITS}) AS uncased"),
    )
    return sketches.selectExpr(
        "coalesce(sum(n), 0) AS n_tokens",
        "hll_sketch_estimate(hll_union_agg(cased)) AS approx_words",
        "hll_sketch_estimate(hll_union_agg(uncased)) AS approx_lower_words",
    )


def approx_frequent_words(words: DataFrame, min_share: float = 0.001) -> DataFrame:
    """Return ``(word, approx_count, n_tokens)`` for words in at least ``min_share`` of the rows.

    Counts are never underestimated, and are overestimated by at most ``min_share / 4`` of the row
    count. Words within that margin of the threshold may also be returned.
    """
    capacity = math.ceil(12 / min_share)
    sketches = _group_for_merge(words.filter("word IS NOT NULL")).agg(
        expr("count(*) AS n"),
        expr(f"approx_top_k_accumulate(word, {capacity}) AS sketch"),
    )
    # Group by a single shared key, because Spark's ungrouped merge fails on an empty partition.
    merged = sketches.groupBy(expr(f"_group div {_MERGE_GROUPS}")).agg(
        expr("sum(n) AS n_tokens"),
        expr(f"approx_top_k_combine(sketch, {capacity}) AS sketch"),
    )
    top_k = f"approx_top_k_estimate(sketch, {math.ceil(2 / min_share)})"
    estimates = merged.selectExpr(
        f"inline({top_k}) AS (word, approx_count)", "n_tokens"
    )
    return estimates.filter(col("approx_count") / col("n_tokens") >= min_share)


def approx_quantiles(
    df: DataFrame,
    column: str,
    by: Sequence[str],
    percents: Sequence[int],
    accuracy: int = 2000,
) -> DataFrame:
    """Return ``(by, percent_no, n_values, quantile)``; relative rank error <= 1 / ``accuracy``."""
    probabilities = [percent / 100 for percent in percents]
    groups = df.groupBy(*by).agg(
        count(column).alias("n_values"),
        percentile_approx(column, probabilities, accuracy).alias("found"),
    )
    pairs = inline(arrays_zip(lit(list(percents)), "found")).alias(
        "percent_no", "quantile"
    )
    return groups.select(*by, "n_values", pairs).select(
        *by, "percent_no", "n_values", "quantile"
    )
