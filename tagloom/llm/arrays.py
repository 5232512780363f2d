"""NumPy and Arrow helpers for the work inside tasks."""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import numpy as np
import pandas as pd
import pyarrow as pa
import xxhash

# Arrays of this many values stay in the processor's cache.
_CHUNK_SIZE = 1 << 14
_SHORT_SPAN_BYTES = 32
_LOW_BYTE_MASKS = np.array([(1 << 8 * count) - 1 for count in range(9)], np.uint64)


def hash_words(words: Sequence[bytes]) -> np.ndarray:
    """A 64-bit hash of each word."""
    return np.fromiter(map(xxhash.xxh3_64_intdigest, words), np.uint64, len(words))


def _iter_chunk_slices(n_values: int) -> Iterator[slice]:
    return (
        slice(first, first + _CHUNK_SIZE) for first in range(0, n_values, _CHUNK_SIZE)
    )


def splitmix64(values: np.ndarray) -> np.ndarray:
    """A one-to-one hash of unsigned 64-bit integers: the output function of SplitMix64."""
    hashes = values.copy()
    for step in _iter_chunk_slices(len(hashes)):
        some = hashes[step]
        some ^= some >> 30
        some *= np.uint64(0xBF58476D1CE4E5B9)
        some ^= some >> 27
        some *= np.uint64(0x94D049BB133111EB)
        some ^= some >> 31
    return hashes


def fast_divmod(values: np.ndarray, divisor: int) -> tuple[np.ndarray, np.ndarray]:
    """Quotients and remainders. NumPy finds the first several times faster than the second."""
    quotients = values // divisor
    return quotients, values - quotients * divisor


class HashIndex:
    """Finds 64-bit integers among ``keys``. Of equal keys, always the same one is found.

    Most keys have a slot to themselves, and whole arrays of slots are read much faster than a hash
    table is probed. Only the keys that lost their slot to another are kept in one.
    """

    def __init__(self, keys: np.ndarray):
        self._keys = keys
        self._n_bits = len(keys).bit_length() + 1
        slots = self._slots(keys)
        kind = np.min_scalar_type(len(keys))
        self._owners = np.zeros(1 << self._n_bits, kind)
        self._owners[slots[::-1]] = np.arange(len(keys), dtype=kind)[::-1]
        self._own = self._owners.take(slots)
        lost = np.flatnonzero(keys.take(self._own) != keys)
        self._is_shared = np.zeros(len(self._owners), bool)
        self._is_shared[slots[lost]] = True
        nos, others = pd.factorize(keys[lost])
        self._others = pd.Index(others)
        self._other_places = np.full(len(others) + 1, -1)
        self._other_places[nos] = lost
        self._own[lost] = self._other_places[nos]

    def _slots(self, keys: np.ndarray) -> np.ndarray:
        slots = keys.view(np.uint64) * np.uint64(0x9E3779B97F4A7C15)
        slots >>= 64 - self._n_bits
        return slots.view(np.int64)

    def of_own(self) -> np.ndarray:
        """The place at which each of the keys is found."""
        return self._own.astype(np.int64)

    def of(self, wanted: np.ndarray) -> np.ndarray:
        """The place of each of these among the keys, or -1."""
        places = np.full(len(wanted), -1)
        is_open = np.zeros(len(wanted), bool)
        for step in _iter_chunk_slices(len(wanted) if len(self._keys) else 0):
            some, found = wanted[step], places[step]
            found[:] = self._owners.take(slots := self._slots(some))
            missed = np.flatnonzero(self._keys.take(found) != some)
            found[missed], is_open[step][missed] = -1, self._is_shared.take(
                slots[missed]
            )
        if len(missed := np.flatnonzero(is_open)):
            places[missed] = self._other_places[
                self._others.get_indexer(wanted[missed])
            ]
        return places


def numbered(keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Each 64-bit key's place among the distinct ones, and those, rising."""
    is_rising = (keys[1:] >= keys[:-1]).all()
    rising = keys if is_rising else np.sort(keys)
    offsets = run_offsets(rising)
    distinct = rising[offsets[:-1]]
    return (
        run_ids(np.diff(offsets)) if is_rising else HashIndex(distinct).of(keys)
    ), distinct


def hash_spans(
    content: np.ndarray, starts: np.ndarray, lengths: np.ndarray
) -> np.ndarray:
    """A 64-bit hash of each span of bytes. Short spans are hashed together, eight bytes a time."""
    padded = np.append(content, np.zeros(8, np.uint8))
    eights = np.ndarray(len(content) + 1, "<u8", padded, strides=(1,))

    def mixed(hashes: np.ndarray, places: np.ndarray, n_left: np.ndarray) -> np.ndarray:
        return splitmix64(
            hashes ^ eights[places] & _LOW_BYTE_MASKS.take(n_left, mode="clip")
        )

    hashes = mixed(splitmix64(lengths.astype(np.uint64)), starts, lengths)
    at = np.flatnonzero(lengths > 8)
    for done in range(8, _SHORT_SPAN_BYTES, 8):
        hashes[at] = mixed(hashes[at], starts[at] + done, lengths[at] - done)
        at = at[lengths[at] > done + 8]
    spans = map(slice, starts[at].tolist(), (starts[at] + lengths[at]).tolist())
    hashes[at] = hash_words([content[span] for span in spans])
    return hashes


def stable_argsort(keys: np.ndarray) -> np.ndarray:
    """The stable order of non-negative integers. Sorting values is much faster than places."""
    n_bits = len(keys).bit_length()
    if int(keys.max(initial=0)).bit_length() + n_bits > 63:
        return np.argsort(keys, kind="stable")
    placed = keys.astype(np.int64, copy=False) << n_bits | np.arange(len(keys))
    placed.sort()
    return placed & (1 << n_bits) - 1


def unique_with_inverse(keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The distinct ones of non-negative integers, rising, and each key's place among them."""
    order = stable_argsort(keys)
    is_first = np.ones(len(keys), bool)
    keys = keys[order]
    is_first[1:] = keys[1:] != keys[:-1]
    keys, ranks = keys[is_first], np.empty(len(keys), np.int64)
    ranks[order] = np.cumsum(is_first, dtype=np.min_scalar_type(len(order))) - 1
    return keys, ranks


def sizes_to_offsets(sizes: Sequence[int]) -> np.ndarray:
    """Where consecutive runs of these sizes start, and where the last one ends."""
    offsets = np.zeros(len(sizes) + 1, np.int64)
    np.cumsum(sizes, dtype=np.int64, out=offsets[1:])
    return offsets


def run_offsets(*columns: np.ndarray) -> np.ndarray:
    """Where the runs of equal rows start, and where the last one ends."""
    is_edge = np.ones(len(columns[0]) + 1, bool)
    is_edge[1:-1] = np.logical_or.reduce(
        [column[1:] != column[:-1] for column in columns]
    )
    return np.flatnonzero(is_edge)


def run_ids(sizes: np.ndarray) -> np.ndarray:
    """For every element of consecutive runs of these sizes, the number of its run."""
    return np.repeat(np.arange(len(sizes)), sizes)


def positions_in_runs(sizes: np.ndarray) -> np.ndarray:
    """For every element of consecutive runs of these sizes, its place in its run."""
    offsets = sizes_to_offsets(sizes)
    return np.arange(offsets[-1]) - np.repeat(offsets[:-1], sizes)


def flatten_binary(values: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The bytes of a binary array without nulls, end to end, and the offsets of its values."""
    values = values.cast(pa.large_binary())
    _, offsets, content = values.buffers()
    offsets = np.frombuffer(offsets, np.int64, len(values) + 1, 8 * values.offset)
    return (
        np.frombuffer(content, np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def to_binary_array(content: np.ndarray, offsets: np.ndarray) -> pa.BinaryArray:
    """The bytes of ``content`` between consecutive offsets, which count its elements."""
    bounds = pa.array(offsets * content.itemsize).cast(pa.int32())
    buffers = [None, bounds.buffers()[1], pa.py_buffer(content)]
    return pa.BinaryArray.from_buffers(pa.binary(), len(offsets) - 1, buffers)


def slice_by_bytes(texts: pa.Array, max_bytes: int) -> Iterator[slice]:
    """Even runs of whole texts, each shorter than ``max_bytes`` apart from its last text."""
    _, offsets = flatten_binary(texts)
    n_portions = offsets[-1] // max_bytes + 1
    edges = run_offsets(offsets[:-1] * n_portions // (offsets[-1] + 1)).tolist()
    return map(slice, edges, edges[1:])


def _encode_short_varints(values: np.ndarray) -> np.ndarray:
    """The bytes of integers under 2^28, all four possible ones of a value made at once."""
    fours = values.astype(np.uint32)
    fours = fours & 0x3FFF | (fours & 0xFFFC000) << 2
    fours = fours & 0x7F007F | (fours & 0x3F803F80) << 1
    needed = fours + 0x7F7F7F7F & 0x80808080
    needed |= needed >> 8
    needed |= needed >> 16
    fours, kept = (
        part.astype("<u4") for part in (fours | needed >> 8, needed >> 7 | 1)
    )
    return fours.view(np.uint8).take(np.flatnonzero(kept.view(bool)))


def _decode_short_varints(content: np.ndarray, starts: np.ndarray) -> np.ndarray:
    """The inverse of :func:`_short_bytes`, given where each value starts."""
    padded = np.append(content, np.zeros(3, np.uint8))
    fours = np.ndarray(len(content), "<u4", padded, strides=(1,)).take(starts)
    last = ~fours & 0x80808080
    fours &= last ^ last - 1
    fours = fours & 0x7F007F | (fours & 0x7F007F00) >> 1
    return fours & 0x3FFF | (fours & 0x3FFF0000) >> 2


def encode_varints(values: np.ndarray, offsets: np.ndarray) -> pa.BinaryArray:
    """Runs of non-negative integers, written with seven bits to the byte (LEB128)."""
    if len(values) and values.max() < 1 << 28:
        packed = np.concatenate(
            [
                _encode_short_varints(values[step])
                for step in _iter_chunk_slices(len(values))
            ]
        )
        ends = np.flatnonzero(packed < 128)
        return to_binary_array(packed, np.where(offsets > 0, ends[offsets - 1] + 1, 0))
    widths = np.ones(len(values), np.uint8)
    for shift in range(7, int(values.max(initial=0)).bit_length(), 7):
        widths += values >= 1 << shift
    places = sizes_to_offsets(widths)
    packed = np.empty(places[-1], np.uint8)
    at = places[:-1]
    while len(at):
        goes_on = values > 127
        packed[at] = values.astype(np.uint8) & 127 | goes_on.view(np.uint8) << 7
        longer = np.flatnonzero(goes_on)
        at, values = at[longer] + 1, values[longer] >> 7
    return to_binary_array(packed, places[offsets])


def decode_varints(packed: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The values and offsets that were given to :func:`pack_integers`."""
    content, offsets = flatten_binary(packed)
    values = np.flatnonzero(content < 128)
    offsets = np.searchsorted(values, offsets)
    before = -1
    # Step by step, the place of each value's last byte gives way to the value.
    for step in _iter_chunk_slices(len(values)):
        ends = values[step]
        widths = ends - np.append(before, ends[:-1])
        if widths.max() <= 4:
            found = _decode_short_varints(
                content[before + 1 : ends[-1] + 1], ends - widths - before
            )
        else:
            found = content[ends].astype(np.int64)
            for back in range(1, widths.max()):
                longer = np.flatnonzero(widths > back)
                found[longer] = found[longer] << 7 | content[ends[longer] - back] & 127
        before, ends[:] = ends[-1], found
    return values, offsets


def delta_encode(values: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Each value less the one before it in its run. Runs are rising and not empty."""
    gaps = np.diff(values, prepend=0)
    gaps[offsets[:-1]] = values[offsets[:-1]]
    return gaps


def delta_decode(gaps: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """The values that were given to :func:`to_gaps`."""
    totals = sizes_to_offsets(gaps)
    return totals[1:] - np.repeat(totals[offsets[:-1]], np.diff(offsets))
