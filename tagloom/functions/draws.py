"""Deterministic pseudorandom values derived from a seed and a row key.

Unlike ``rand()``, they are stable across task retries and repartitioning.
"""

from __future__ import annotations

import math

from pyspark.sql import Column
from pyspark.sql.functions import (
    cos,
    expr,
    lit,
    log,
    shiftrightunsigned,
    sqrt,
    transform,
    xxhash64,
)

DEFAULT_SEED = 1234


def random_sort_key(seed: int, *key: Column | str) -> Column:
    """Return a seeded 64-bit hash for sorting keys in pseudorandom order."""
    return xxhash64(lit(seed), *key)


def uniform(seed: int, *key: Column | str) -> Column:
    """Sample uniformly from the open interval (0, 1)."""
    return (shiftrightunsigned(random_sort_key(seed, *key), 12) + 0.5) / float(1 << 52)


def random_normal_vector(seed: int, key: Column | str, dim: int) -> Column:
    """Sample ``dim`` independent standard normal values (Box-Muller) as 32-bit floats."""

    def sample_normal(index: Column) -> Column:
        radius = sqrt(log(uniform(seed, key, index)) * -2.0)
        return radius * cos(uniform(seed, key, -index) * math.tau)

    return transform(expr(f"sequence(1, {dim})"), sample_normal).cast("array<float>")
