"""Tiles of integer-quantised vectors and their exact inner products."""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from tagloom.llm.leaders import HIGHEST, LOWEST

# If both norms are below this, every partial sum of an inner product is exact in float64.
_MAX_SAFE_NORM = 2.0**26


class Tile(NamedTuple):
    """Vectors of equal dimension. ``labels`` holds indices into a label list, or -1 if absent."""

    ids: np.ndarray
    labels: np.ndarray
    values: np.ndarray
    is_huge: np.ndarray


def tiles(
    rows: pa.RecordBatch | pa.Table, labels: pa.Array, scale: int, sizes: Iterator[int]
) -> Iterator[Tile]:
    """Split ``(id, label, vector)`` rows into tiles, taking each tile's size from ``sizes``.

    Components are quantised to floor(scale * x). Rows with a null or non-finite one are dropped.
    """
    dims = pc.list_value_length(rows["vector"])
    for dim in pc.unique(dims).to_pylist():
        group = rows.filter(pc.equal(dims, dim))
        flat = pc.list_flatten(group["vector"]).to_numpy(zero_copy_only=False)
        with np.errstate(over="ignore"):
            values = np.floor(scale * flat.astype(np.float64)).reshape(len(group), dim)
            exceeds_safe_norm = np.linalg.norm(values, axis=1) >= _MAX_SAFE_NORM
        label_indices = pc.index_in(group["label"], labels).fill_null(-1).to_numpy()
        full_tile = Tile(
            group["id"].to_numpy(), label_indices, values, exceeds_safe_norm
        )
        remaining = np.flatnonzero(np.isfinite(values).all(axis=1))
        while len(remaining):
            tile_indices, remaining = np.split(remaining, [next(sizes)])
            yield Tile(*(column[tile_indices] for column in full_tile))


def _saturating_inner_products(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    to_python_ints = np.frompyfunc(int, 1, 1)
    return np.clip(to_python_ints(left) @ to_python_ints(right).T, LOWEST, HIGHEST)


def inner_products(first: Tile, second: Tile) -> np.ndarray:
    """Compute pairwise inner products between two tiles, treating shorter vectors as zero-padded.

    Results are exact within the int64 range and saturate at its limits.
    """
    dim = min(first.values.shape[1], second.values.shape[1])
    left = first.values[:, :dim]
    right = second.values[:, :dim]
    with np.errstate(over="ignore", invalid="ignore"):
        products = (left @ right.T).astype(np.int64)
    if first.is_huge.any():
        products[first.is_huge] = _saturating_inner_products(left[first.is_huge], right)
    if second.is_huge.any():
        products[:, second.is_huge] = _saturating_inner_products(
            left, right[second.is_huge]
        )
    return products
