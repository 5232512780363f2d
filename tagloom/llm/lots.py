"""Process queries in batches that are small enough to broadcast."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, xxhash64

from tagloom.operators.ordering import with_offset
from tagloom.runtime.broadcasts import short_lived_broadcasts
from tagloom.runtime.scratch import drop_materialized, materialize, read_materialized


def _iter_query_batches(
    queries: DataFrame, size: Column, max_bytes: int
) -> Iterator[pa.Table]:
    if (queries.agg(F.sum(size)).first()[0] or 0) <= max_bytes:
        yield queries.distinct().toArrow()
        return
    sort_key = xxhash64(*queries.columns)
    deduped = materialize(queries.distinct().withColumn("_place", sort_key), "queries")
    with_offsets = materialize(
        with_offset(deduped, "_offset", size, ["_place"]), "lots"
    )
    drop_materialized(deduped)
    for start in range(0, with_offsets.agg(F.max("_offset")).first()[0] + 1, max_bytes):
        batch = with_offsets.filter(
            col("_offset").between(start, start + max_bytes - 1)
        )
        if len(collected := batch.select(queries.columns).toArrow()):
            yield collected
    drop_materialized(with_offsets)


def map_query_batches(
    queries: DataFrame,
    size: Column,
    max_bytes: int,
    batch_fn: Callable[[pa.Table], DataFrame],
) -> DataFrame:
    """Apply ``batch_fn`` to the distinct ``queries`` in batches and union the results.

    ``size`` is each query's size in bytes. A batch may exceed ``max_bytes`` by less than one query.
    Each batch's result is materialized and its broadcasts are destroyed before the next batch is
    collected.
    """
    results = []
    for batch in _iter_query_batches(queries, size, max_bytes):
        with short_lived_broadcasts():
            results.append(materialize(batch_fn(batch), "answers"))
    return read_materialized(results)
