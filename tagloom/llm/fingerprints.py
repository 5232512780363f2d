"""Order MinHash fingerprints (Marçais et al., 2019).

Standard MinHash treats a text as a set, so it ignores repetition and reordering. Order MinHash tags
each k-mer of code points with its occurrence number. Each signature slot selects the first few
k-mers under its own random permutation and hashes them in text order. Two texts match in a slot
only if they contain those k-mers in the same order, so the fraction of matching slots decreases
with edit distance.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array_size, length, lit, sequence, substring

from tagloom.llm.arrays import run_offsets, splitmix64
from tagloom.llm.columns import apply_scalar_udf, to_utf8

_SLOT_BYTES = 2
_BLOCK_KMERS = 1 << 19
_LOW_32_MASK = np.uint64(0xFFFFFFFF)
_HIGH_32_MASK = ~_LOW_32_MASK
# 2**64 divided by the golden ratio, the usual multiplier for Fibonacci hashing.
_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)


class _KmerCounter:
    """Counts k-mer occurrences across a text's blocks, using 8 bytes per distinct k-mer."""

    def __init__(self):
        # Sorted uint64s: the k-mer hash in the high 32 bits, its running count in the low 32.
        self._counted = np.empty(0, np.uint64)

    def _earlier(self, kmers: np.ndarray, counts: np.ndarray) -> np.ndarray:
        """Add ``counts`` for the sorted, distinct ``kmers`` and return their previous counts."""
        indices = np.searchsorted(self._counted, kmers)
        prior_counts = np.zeros_like(kmers)
        seen = np.flatnonzero(indices < len(self._counted))
        seen = seen[self._counted[indices[seen]] & _HIGH_32_MASK == kmers[seen]]
        prior_counts[seen] = self._counted[indices[seen]] & _LOW_32_MASK
        self._counted[indices[seen]] += counts[seen]
        self._counted = np.insert(
            self._counted,
            indices[prior_counts == 0],
            (kmers | counts)[prior_counts == 0],
        )
        return prior_counts

    def numbered(self, kmers: np.ndarray, first: int, is_alone: bool) -> np.ndarray:
        """Return keys packing hash(k-mer, occurrence) in the high 32 bits and position in the low.

        ``first`` is the block's offset in the text, and ``is_alone`` means it is the only block.
        """
        positions = np.arange(len(kmers), dtype=np.uint64)
        packed = np.sort(kmers & _HIGH_32_MASK | positions + np.uint64(first))
        hashes = packed & _HIGH_32_MASK
        run_start = positions.copy()
        run_start[1:] *= hashes[1:] != hashes[:-1]
        occurrence = positions - np.maximum.accumulate(run_start)
        if not is_alone:
            offsets = run_offsets(hashes)
            prior_counts = self._earlier(
                hashes[offsets[:-1]], np.diff(offsets).astype(np.uint64)
            )
            occurrence += np.repeat(prior_counts, np.diff(offsets))
        return splitmix64(hashes | occurrence) & _HIGH_32_MASK | packed & _LOW_32_MASK


@dataclass(frozen=True)
class OrderMinHash:
    """Computes signatures of ``n_slots`` tuples of ``tuple_size`` k-mers of ``k`` characters."""

    k: int = 8
    tuple_size: int = 2
    n_slots: int = 128
    seed: int = 0

    def __post_init__(self):
        if min(self.k, self.tuple_size, self.n_slots) < 1 or self.seed < 0:
            raise ValueError("sizes must be positive and the seed not negative")

    def kmers(self, text: str) -> np.ndarray:
        """Hash each k-mer of the text. A text shorter than ``k`` is treated as a single k-mer."""
        code_points = np.frombuffer(text.encode("utf-32-le"), "<u4").astype(np.uint64)
        hashes = np.full(
            max(len(code_points) - self.k + 1, 1), self.seed + 1, np.uint64
        )
        for offset in range(min(self.k, len(code_points))):
            hashes *= _MULTIPLIER
            hashes += code_points[offset : offset + len(hashes)]
        return splitmix64(hashes)

    def _homes(self, keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the slot assigned to each of the sorted ``keys``, and each slot's start offset."""
        slots = (keys >> 32) * np.uint64(self.n_slots) >> 32
        return slots, np.searchsorted(
            slots, np.arange(self.n_slots + 1, dtype=np.uint64)
        )

    def select(self, kmers: np.ndarray) -> np.ndarray:
        """Return the positions of each slot's lowest-ranked k-mer occurrences, in ascending order.

        The hash range is partitioned across the slots. Each slot ranks the k-mers in its own range
        first, so one sort serves all slots, then ranks the rest by a slot-specific hash.
        """
        keys = np.sort(_KmerCounter().numbered(kmers, 0, is_alone=True))
        size = min(self.tuple_size, len(keys))
        slots, offsets = self._homes(keys)
        selected = offsets[:-1, None] + np.arange(size)
        underfilled = np.flatnonzero(np.diff(offsets) < size).astype(np.uint64)
        if len(underfilled):
            ranks = splitmix64(keys & _HIGH_32_MASK | underfilled[:, None]) * (
                slots != underfilled[:, None]
            )
            for column in range(size):
                selected[underfilled, column] = min_indices = ranks.argmin(axis=1)
                ranks[np.arange(len(underfilled)), min_indices] = np.iinfo(
                    np.uint64
                ).max
        return np.sort(keys[selected] & _LOW_32_MASK, axis=1)

    def _select_by_blocks(self, text: str) -> np.ndarray | None:
        """Compute :meth:`select` block by block, retaining only each slot's smallest keys.

        Return None if any slot has fewer than ``tuple_size`` keys in its own hash range.
        """
        counter = _KmerCounter()
        min_keys = np.empty(0, np.uint64)
        for start in range(0, len(text) - self.k + 1, _BLOCK_KMERS):
            kmers = self.kmers(text[start : start + _BLOCK_KMERS + self.k - 1])
            keys = np.sort(np.append(min_keys, counter.numbered(kmers, start, False)))
            _, offsets = self._homes(keys)
            selected = offsets[:-1, None] + np.arange(self.tuple_size)
            min_keys = keys[selected[selected < offsets[1:, None]]]
        if len(min_keys) < self.n_slots * self.tuple_size:
            return None
        return np.sort((min_keys & _LOW_32_MASK).reshape(self.n_slots, -1), axis=1)

    def _selected_kmers(self, text: str) -> np.ndarray:
        if (
            len(text) > _BLOCK_KMERS
            and (positions := self._select_by_blocks(text)) is not None
        ):
            return np.block(
                [[self.kmers(text[i : i + self.k]) for i in row] for row in positions]
            )
        kmers = self.kmers(text)
        return kmers[self.select(kmers)]

    def signature(self, text: str) -> bytes:
        """Return the signature: a two-byte hash per slot of its selected k-mers in text order."""
        slot_hashes = np.arange(self.n_slots, dtype=np.uint64)
        for kmers in self._selected_kmers(text).T:
            slot_hashes = splitmix64(slot_hashes + kmers)
        return slot_hashes.astype(f">u{_SLOT_BYTES}").tobytes()


def with_fingerprint(
    docs: DataFrame,
    text_col: str = "text",
    name: str = "fingerprint",
    sketch: OrderMinHash = OrderMinHash(),
) -> DataFrame:
    """Add a binary column ``name`` with the Order MinHash of the full text, without a shuffle.

    Identical texts get identical fingerprints, and null is treated as the empty string. All rows
    are preserved, including duplicates, and empty input gives empty output. Long texts are
    processed in blocks, using about 16 bytes per distinct k-mer.
    """

    def compute_signature(text: bytes) -> tuple[bytes]:
        return (sketch.signature(text.decode(errors="replace")),)

    return docs.withColumn(
        name,
        apply_scalar_udf(compute_signature, "signature binary", to_utf8(text_col))[
            "signature"
        ],
    )


def fingerprint_similarity(left: Column | str, right: Column | str) -> Column:
    """Return the fraction of matching slots (0 to 1), or null if either fingerprint is null.

    Both fingerprints must use the same sketch parameters.
    """

    def slot_matches(start: Column) -> Column:
        return substring(left, start, _SLOT_BYTES) == substring(
            right, start, _SLOT_BYTES
        )

    slot_starts = sequence(lit(1), length(left), lit(_SLOT_BYTES))
    return array_size(F.filter(slot_starts, slot_matches)) * _SLOT_BYTES / length(right)
