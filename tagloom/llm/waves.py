"""Process a corpus in sequential batches (waves), keeping only one wave's shuffle files on disk."""

from __future__ import annotations

import math
from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import length, pmod, xxhash64

from tagloom.llm.columns import row_to_json
from tagloom.runtime.broadcasts import short_lived_broadcasts
from tagloom.runtime.parallel import core_count
from tagloom.runtime.scratch import (
    materialize,
    read_materialized,
    eager_shuffle_cleanup,
)

# Every wave scans the full corpus, so cap their number and keep each large enough to use all cores.
_MAX_WAVES = 8
_MIN_BYTES_PER_CORE = 48 << 20


def text_bytes(texts: DataFrame) -> int:
    """Return the total bytes in the binary column ``text``, plus one per row; at least 1."""
    return texts.agg(F.sum(length("text") + 1)).first()[0] or 1


def process_in_waves(
    texts: DataFrame, transform: Callable[[DataFrame, int], DataFrame]
) -> DataFrame:
    """Apply ``transform`` to each wave of ``texts`` and return the union of the materialized results.

    ``transform`` receives the wave and its estimated size in bytes. Each row is assigned to exactly
    one wave by a hash of all its columns.
    """
    spark = texts.sparkSession
    n_bytes = text_bytes(texts)
    results = []
    n_waves = min(
        _MAX_WAVES, math.ceil(n_bytes / (_MIN_BYTES_PER_CORE * core_count(spark)))
    )
    wave_id = pmod(xxhash64(row_to_json(texts.drop("text")), "text"), n_waves)
    for i in range(n_waves):
        wave = texts.filter(wave_id == i) if n_waves > 1 else texts
        with eager_shuffle_cleanup(spark), short_lived_broadcasts():
            results.append(
                materialize(transform(wave, math.ceil(n_bytes / n_waves)), "wave")
            )
    return read_materialized(results)
