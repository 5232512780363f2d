"""Helpers for building and reshaping array columns."""

from __future__ import annotations

import json

from pyspark.sql import Column
from pyspark.sql.functions import (
    array,
    array_repeat,
    array_size,
    coalesce,
    concat,
    expr,
    from_json,
    lit,
)
from pyspark.sql.types import ArrayType, DataType


def or_empty(values: Column | str) -> Column:
    """Replace a null array with an empty array."""
    return coalesce(values, array())


def collect_in_order(sort_key: str, *columns: str) -> Column:
    """Aggregate rows into an array of structs sorted by ``sort_key``, skipping null keys."""
    return expr(
        f"sort_array(collect_list(struct({', '.join((sort_key, *columns))}))"
        f" FILTER (WHERE {sort_key} IS NOT NULL))"
    )


def pad_right(values: Column | str, length: Column, pad_value: int) -> Column:
    """Right-pad the array to ``length`` with ``pad_value``."""
    return concat(values, array_repeat(lit(pad_value), length - array_size(values)))


def are_aligned(tokens: str, labels: str) -> Column:
    """Check that two array columns are non-empty and of equal length. Never returns null."""
    return expr(f"(nullif(array_size({tokens}), 0) = array_size({labels})) IS TRUE")


def constant_array(values: list, element_type: DataType) -> Column:
    """Build a single constant-folded array; ``lit`` would create one expression per element."""
    return from_json(lit(json.dumps(values)), ArrayType(element_type))
