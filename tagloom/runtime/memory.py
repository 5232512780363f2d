"""Allocator tuning that lets workers reuse freed memory across batches.

Workers free and allocate the same large arrays for every batch. By default glibc returns that
memory to the OS each time, and reallocating it accounts for about 20% of a training task's runtime.
"""

from __future__ import annotations

import ctypes
import sys
from functools import cache

MMAP_THRESHOLD_BYTES = 32 << 20
TRIM_THRESHOLD_BYTES = 256 << 20

# From malloc.h.
_M_TRIM_THRESHOLD = -1
_M_MMAP_THRESHOLD = -3


@cache
def keep_freed_memory() -> None:
    """Retain up to ``TRIM_THRESHOLD_BYTES`` of freed memory if ``mallopt`` is available."""
    if sys.platform == "linux" and (
        mallopt := getattr(ctypes.CDLL(None), "mallopt", None)
    ):
        mallopt(_M_MMAP_THRESHOLD, MMAP_THRESHOLD_BYTES)
        mallopt(_M_TRIM_THRESHOLD, TRIM_THRESHOLD_BYTES)
