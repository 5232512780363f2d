"""Multiply one time step's small batch by a layer's weights without copying them on every call.

With AVX-512, NumPy's BLAS reads the operands of a small product in place. For a larger one
it first repacks them, which for a few dozen rows costs as much as the product. Each step is
therefore tiled to stay on the small-matrix path. Other processors use no tiling.
"""

from __future__ import annotations

import math
from collections.abc import Callable
from functools import cache, partial

import numpy as np

CACHE_LINE_BYTES = 64

_TERMS_PER_TILE = 100**3
# Chunk size along the inner dimension. BLAS accumulates long sums in similar chunks.
_TERMS_PER_RUN = 256
# With fewer rows, reading the weights once per tile costs more than repacking them.
_MIN_ROWS_PER_TILE = 24


def empty_aligned(shape: tuple[int, ...], dtype: np.dtype) -> np.ndarray:
    """Allocate an uninitialized, cache-line-aligned array, so no SIMD load spans two lines."""
    buffer = np.empty(math.prod(shape) * dtype.itemsize + CACHE_LINE_BYTES, np.uint8)
    return np.ndarray(shape, dtype, buffer, -buffer.ctypes.data % CACHE_LINE_BYTES)


@cache
def _has_avx512() -> bool:
    extensions = (
        np.show_config(mode="dicts").get("SIMD Extensions", {}).get("found", ())
    )
    return not {"AVX512_SKX", "X86_V4"}.isdisjoint(extensions)


def _tiled_matmul(
    n_rows: int, rows: np.ndarray, matrices: np.ndarray, out: np.ndarray
) -> None:
    for start in range(0, rows.shape[-1], _TERMS_PER_RUN):
        chunk = slice(start, start + _TERMS_PER_RUN)
        sums = np.empty_like(out) if start else out
        for row_start in range(0, rows.shape[-2], n_rows):
            tile = slice(row_start, row_start + n_rows)
            np.matmul(
                rows[..., tile, chunk], matrices[..., chunk, :], out=sums[..., tile, :]
            )
        if start:
            out += sums


def select_matmul(n_rows: int, matrices: np.ndarray) -> Callable:
    """Select the plain or tiled ``matmul(rows, matrices, out=...)`` for ``n_rows`` rows."""
    inner_dim, width = matrices.shape[-2:]
    if n_rows * inner_dim * width <= _TERMS_PER_TILE or not _has_avx512():
        return np.matmul
    max_tile_rows = _TERMS_PER_TILE // (min(inner_dim, _TERMS_PER_RUN) * width)
    if max_tile_rows < _MIN_ROWS_PER_TILE:
        return np.matmul
    return partial(_tiled_matmul, math.ceil(n_rows / math.ceil(n_rows / max_tile_rows)))
