"""Many-to-one joins against lookup tables that grow with the corpus, such as vocabularies."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, count, expr, isnotnull, isnull, lit

from tagloom.runtime.scratch import materialize

BROADCAST_SETTING = "spark.tagloom.lookup.maxBroadcastBytes"
_DEFAULT_BROADCAST_BYTES = 64 << 20
_ROW_OVERHEAD_BYTES = 48


def _entry_bytes(df: DataFrame) -> Column:
    size_exprs = [
        f"coalesce(octet_length(`{name}`), 0)" if dtype == "string" else "8"
        for name, dtype in df.dtypes
    ]
    return expr(f"{_ROW_OVERHEAD_BYTES}L + {' + '.join(size_exprs)}")


def _get_broadcast_budget(df: DataFrame) -> int:
    return int(
        df.sparkSession.conf.get(BROADCAST_SETTING, str(_DEFAULT_BROADCAST_BYTES))
    )


def _fits_broadcast_budget(df: DataFrame) -> bool:
    return (df.agg(F.sum(_entry_bytes(df))).first()[0] or 0) <= _get_broadcast_budget(
        df
    )


def _find_frequent_entries(
    df: DataFrame, lookup_df: DataFrame, join_key: str, budget_bytes: int
) -> DataFrame:
    """Return entries whose key's share of ``df`` is at least their share of ``budget_bytes``.

    The key shares sum to one, so the selected entries always fit within the budget.
    """
    key_counts = materialize(
        df.groupBy(join_key).agg(count("*").alias("_count")), "key-counts"
    )
    key_share = col("_count") / key_counts.agg(F.sum("_count")).scalar()
    candidates = key_counts.filter(
        key_share * budget_bytes >= _ROW_OVERHEAD_BYTES
    ).join(lookup_df, join_key, "left")
    return candidates.filter(key_share * budget_bytes >= _entry_bytes(lookup_df)).drop(
        "_count"
    )


def lookup(df: DataFrame, lookup_df: DataFrame, join_key: str) -> DataFrame:
    """Left-join ``df`` to ``lookup_df``, which must have scalar columns and one row per key.

    The lookup table is broadcast if its estimated size fits the budget. Otherwise only the entries
    for hot keys are broadcast, so their rows are not shuffled and the shuffle join on the
    remaining keys avoids skew.
    """
    if _fits_broadcast_budget(lookup_df):
        return df.join(broadcast(lookup_df), join_key, "left")

    hot_entries = _find_frequent_entries(
        df, lookup_df, join_key, _get_broadcast_budget(lookup_df)
    ).withColumn("_frequent", lit(True))
    broadcast_joined = df.join(
        broadcast(materialize(hot_entries, "frequent-entries")), join_key, "left"
    )
    is_resolved = isnotnull("_frequent") | isnull(join_key)
    shuffle_joined = (
        broadcast_joined.filter(~is_resolved)
        .select(*df.columns)
        .join(lookup_df, join_key, "left")
    )
    return (
        broadcast_joined.filter(is_resolved)
        .drop("_frequent")
        .unionByName(shuffle_joined)
    )


def filter_by_keys(df: DataFrame, keys: DataFrame) -> DataFrame:
    """Semi-join ``df`` to ``keys``, broadcasting them to avoid a shuffle if they fit the budget."""
    return df.join(
        broadcast(keys) if _fits_broadcast_budget(keys) else keys,
        keys.columns,
        "left_semi",
    )
