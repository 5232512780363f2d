"""Join helpers that handle key skew and stay correct with null or duplicate ids."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, lit, pmod, struct, xxhash64

from tagloom.llm.columns import unique_column_name, to_utf8


def document_key(id_col: str, text_col: str) -> Column:
    """Build a non-null join key that distinguishes different texts with the same id."""
    return struct(
        col(id_col).alias("id"), xxhash64(to_utf8(text_col)).alias("text_hash")
    )


def salted_left_join(
    df: DataFrame, lookup: DataFrame, on: str, spread_by: str
) -> DataFrame:
    """Left-join ``df`` to ``lookup``, which has one row per key, without a broadcast.

    Rows are salted by hashing ``spread_by``, with as many salts as there are shuffle partitions.
    Each lookup row is replicated only for the salts that occur with its key, so rare keys add no
    extra copies. ``df`` is read twice and should be materialized.
    """
    n_salts = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    salt_col = unique_column_name(df, "salt")
    salted = df.withColumn(salt_col, pmod(xxhash64(spread_by), lit(n_salts)))
    salted_lookup = salted.select(on, salt_col).distinct().join(lookup, on)
    return salted.join(salted_lookup, [on, salt_col], "left").drop(salt_col)
