"""Streaming deduplication."""

from __future__ import annotations

from collections.abc import Sequence

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql.functions import pandas_udf, struct, to_json


def deduplicate_within_batches(df: DataFrame, key_cols: Sequence[str]) -> DataFrame:
    """Deduplicate by ``key_cols`` within each Arrow batch, without a shuffle or any state."""

    @pandas_udf("boolean")
    def is_first_occurrence(keys: pd.Series) -> pd.Series:
        return ~keys.duplicated()

    return df.where(
        is_first_occurrence.asNondeterministic()(to_json(struct(*key_cols)))
    )


def deduplicate_stream(stream: DataFrame, key_cols: Sequence[str]) -> DataFrame:
    """Emit one row per key, in the first micro-batch that contains it.

    Rows with the same key are assumed to be identical. Spark's streaming deduplication has no
    map-side step, so Arrow batches are deduplicated first to avoid skew. Otherwise, all copies of
    a heavily duplicated row would be shuffled to one task.
    """
    return deduplicate_within_batches(stream, key_cols).dropDuplicates(list(key_cols))
