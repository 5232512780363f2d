"""Group sentences into batches of similar length and pad them.

Sentences need a unique ``sentence_id`` and their length in ``n_tokens``. Every window is
partitioned by pool or batch, so its size is bounded by configuration.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from functools import partial

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import array_size, expr, lit, row_number

from tagloom.functions.arrays import pad_right
from tagloom.functions.draws import DEFAULT_SEED, random_sort_key
from tagloom.operators.ordering import with_ordinal
from tagloom.runtime.parallel import run_concurrently

BATCH_SIZE = 128
BATCHES_PER_POOL = 100

BY_LENGTH = ("n_tokens", "sentence_id")
BY_CORPUS = ("sentence_id",)


def with_lengths(sentences: DataFrame) -> DataFrame:
    """Add the token count as ``n_tokens`` and drop sentences with no tokens."""
    return sentences.withColumn("n_tokens", array_size("tokens")).filter("n_tokens > 0")


def _with_shuffled_ordinal(df: DataFrame, name: str, key: str, seed: int) -> DataFrame:
    with_sort_key = df.withColumn("_draw", random_sort_key(seed, lit(key), key))
    return with_ordinal(with_sort_key, name, ["_draw", key]).drop("_draw")


def bucket_batches(
    sentences: DataFrame,
    batch_size: int = BATCH_SIZE,
    batches_per_pool: int = BATCHES_PER_POOL,
    seed: int = DEFAULT_SEED,
) -> DataFrame:
    """Add ``pool_no``, ``batch_no`` and ``slot_no`` for one epoch of training.

    Sentences are randomly assigned to pools, sorted by length within each pool and batched. The
    batch order is then randomized. Batches hold sentences of similar length but vary by seed.
    """
    spark = sentences.sparkSession
    batches = spark.range(-(-sentences.count() // batch_size)).toDF("_batch")
    shuffled, batch_numbers = run_concurrently(
        spark,
        partial(_with_shuffled_ordinal, sentences, "_place", "sentence_id", seed),
        partial(_with_shuffled_ordinal, batches, "batch_no", "_batch", seed),
    )
    pooled = shuffled.withColumn(
        "pool_no", expr(f"_place div {batch_size * batches_per_pool}")
    )
    rank = row_number().over(Window.partitionBy("pool_no").orderBy(*BY_LENGTH))
    batched = pooled.withColumn("_place", rank - 1).selectExpr(
        "*",
        f"pool_no * {batches_per_pool} + _place div {batch_size} AS _batch",
        f"_place % {batch_size} AS slot_no",
    )
    numbered = batched.join(batch_numbers, "_batch")
    return numbered.select(*sentences.columns, "pool_no", "batch_no", "slot_no")


def sorted_batches(
    sentences: DataFrame, order: Sequence[str] = BY_LENGTH, batch_size: int = BATCH_SIZE
) -> DataFrame:
    """Add ``batch_no`` by sorting each split by ``order`` and batching consecutive sentences."""
    numbered = with_ordinal(sentences, "batch_no", order, ["split_name"])
    return numbered.withColumn("batch_no", expr(f"batch_no div {batch_size}"))


def pad_batches(batched: DataFrame, pad_values: Mapping[str, int]) -> DataFrame:
    """Right-pad each array column in ``pad_values`` to the maximum sentence length in its batch."""
    max_length = F.max("n_tokens").over(Window.partitionBy("split_name", "batch_no"))
    return batched.withColumns(
        {c: pad_right(c, max_length, value) for c, value in pad_values.items()}
    )


def padding_overhead(batched: DataFrame) -> DataFrame:
    """Compute the batch, token and padding counts and the padding fraction for each split."""
    batch_stats = batched.groupBy("split_name", "batch_no").agg(
        expr("sum(n_tokens) AS n_real"), expr("count(*) * max(n_tokens) AS n_positions")
    )
    return batch_stats.groupBy("split_name").agg(
        expr("count(*) AS n_batches"),
        expr("sum(n_real) AS n_tokens"),
        expr("sum(n_positions - n_real) AS n_padding"),
        expr("sum(n_positions - n_real) / sum(n_positions) AS padding_share"),
    )
