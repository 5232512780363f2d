"""Column expressions for per-token arrays of class scores."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_max,
    array_min,
    array_position,
    exp,
    get,
    lit,
    log,
    sort_array,
    transform,
)

from tagloom.functions.draws import uniform


def is_finite(value: Column | str) -> Column:
    """Check that a value is neither infinite nor NaN. Spark orders NaN above all other numbers."""
    return F.abs(value) < float("inf")


def all_finite(values: Column | str) -> Column:
    """Check that a non-empty array contains only finite numbers."""
    return is_finite(array_max(values)) & is_finite(array_min(values))


def argmax(scores: Column | str) -> Column:
    """Return the zero-based index of the highest score, using the first occurrence on ties."""
    return (array_position(scores, array_max(scores)) - 1).cast("int")


def top_two_margin(scores: Column | str) -> Column:
    """Return the difference between the two highest scores, or 0 on a tie."""
    ranked = sort_array(scores, asc=False)
    return get(ranked, 0).cast("double") - get(ranked, 1).cast("double")


def log_sum_exp(scores: Column | str, shift: Column) -> Column:
    """Compute ``log(sum(exp(score - shift)))``. Shifting by the maximum score prevents overflow."""
    return log(aggregate(scores, lit(0.0), lambda acc, score: acc + exp(score - shift)))


def with_gumbel_noise(
    scores: Column | str, shift: Column, seed: int, *key: Column | str
) -> Column:
    """Add Gumbel noise to the shifted scores so that their argmax samples from the softmax."""
    return transform(
        scores,
        lambda score, index: score - shift - log(-log(uniform(seed, *key, index))),
    )
