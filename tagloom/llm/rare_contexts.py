"""Sharded n-gram counts for contexts beyond the broadcast tree, which do not fit on one machine.

An n-gram consists of a token, the deepest broadcast node that is a suffix of its history, and the
earlier tokens that extend that node, one per level. N-grams are sharded by first-level context,
which co-locates all occurrences and extensions of a context. These contexts are rare, so they do
not cause skew. Within a shard, duplicate n-grams are merged and counted.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import cached_property
from typing import NamedTuple

import numpy as np
import pandas as pd
import pyarrow as pa

from tagloom.llm import arrays
from tagloom.llm.contexts import EOS_HASH, PAIRS_SCHEMA, TokenBlock, ContextTree

GRAMS_SCHEMA = f"{PAIRS_SCHEMA}, codes binary, counts binary"

# An n-gram uses more memory than a (context, word) pair, so n-grams get more shards.
_SHARDS_PER_WORD_SHARD = 3
_FILTER_BYTES_PER_SHARD = 32 << 10
_MAX_FILTER_BYTES = 64 << 20
_GRAMS_PER_BATCH = 1 << 15


class Grams(NamedTuple):
    """A columnar batch of n-grams.

    N-gram ``i`` occurs ``counts[i]`` times and extends its node's context with
    ``history[starts[i]:][:lengths[i]]``.
    """

    nodes: np.ndarray
    words: np.ndarray
    lengths: np.ndarray
    starts: np.ndarray
    counts: np.ndarray
    history: np.ndarray

    def take(self, indices: np.ndarray | slice) -> Grams:
        """Select the n-grams at the given indices."""
        return Grams(*(column[indices] for column in self[:-1]), self.history)

    def shortened(self, lengths: np.ndarray) -> Grams:
        """Truncate the n-grams to ``lengths`` levels, dropping those with length zero."""
        return self._replace(lengths=lengths).take(np.flatnonzero(lengths))

    def levels(self, tree: ContextTree) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield the indices and context keys of the n-grams that reach each level."""
        indices = np.arange(len(self.nodes))
        keys = tree.keys[self.nodes]
        for level in range(self.lengths.max(initial=0)):
            active = np.flatnonzero(self.lengths[indices] > level)
            indices = indices[active]
            keys = arrays.splitmix64(
                keys[active] ^ self.history[self.starts[indices] + level]
            )
            yield indices, keys

    def seen_at_least(self, min_count: int, tree: ContextTree) -> Grams:
        """Truncate n-grams to contexts seen at least ``min_count`` times and merge duplicates.

        Must be called on a complete shard.
        """
        lengths = np.zeros_like(self.lengths)
        deepest_keys = tree.keys[self.nodes]
        idx = np.arange(len(self.nodes))
        for level in range(self.lengths.max(initial=0)):
            idx = idx[self.lengths[idx] > level]
            keys = arrays.splitmix64(
                deepest_keys[idx] ^ self.history[self.starts[idx] + level]
            )
            context_ids = arrays.HashIndex(keys).of_own()
            is_frequent = np.bincount(context_ids, self.counts[idx]) >= min_count
            frequent = np.flatnonzero(is_frequent[context_ids])
            idx = idx[frequent]
            lengths[idx], deepest_keys[idx] = level + 1, keys[frequent]
        retained = np.flatnonzero(lengths)
        gram_ids, unique_keys = pd.factorize(
            deepest_keys[retained] ^ self.words[retained]
        )
        representatives = np.empty(len(unique_keys), np.int64)
        representatives[gram_ids] = retained
        counts = _summed(gram_ids, self.counts[retained])
        return (
            self._replace(lengths=lengths).take(representatives)._replace(counts=counts)
        )


def _summed(group_ids: np.ndarray, counts: np.ndarray) -> np.ndarray:
    return np.bincount(group_ids, counts).astype(np.int64)


class LevelCounts:
    """Next-word counts for the contexts at one level, aggregated over all their occurrences.

    The ID of a context or (context, word) pair is the index of one of its occurrences.
    """

    def __init__(self, keys: np.ndarray, words: np.ndarray, counts: np.ndarray):
        self._contexts = arrays.HashIndex(keys)
        self._pairs = arrays.HashIndex(keys ^ words)
        self.context_nos, self.pair_nos = self._contexts.of_own(), self._pairs.of_own()
        self.totals, self.counts = _summed(self.context_nos, counts), _summed(
            self.pair_nos, counts
        )
        self.distinct = np.bincount(self.context_nos[np.flatnonzero(self.counts > 0)])

    def look_up(
        self, keys: np.ndarray, words: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return matched indices and a (context total, distinct words, pair count) row for each."""
        context_ids = self._contexts.of(keys)
        matched = np.flatnonzero(context_ids >= 0)
        context_ids = context_ids[matched]
        pair_ids = self._pairs.of(keys[matched] ^ words[matched])
        counts = self.counts[pair_ids] * (pair_ids >= 0)
        stats = self.totals[context_ids], self.distinct[context_ids], counts
        return matched, np.column_stack(stats)


def count_levels(grams: Grams, tree: ContextTree) -> list[LevelCounts]:
    """Compute next-word counts for every level of a complete shard."""
    return [
        LevelCounts(keys, grams.words[idx], grams.counts[idx])
        for idx, keys in grams.levels(tree)
    ]


def find_longest_matches(
    level_counts: list[LevelCounts], queries: Grams, tree: ContextTree
) -> tuple[np.ndarray, ...]:
    """Return each query's number of matched levels and a ``LevelCounts.look_up`` row per match."""
    lengths = np.zeros_like(queries.lengths)
    by_level = []
    for level, (indices, keys) in zip(level_counts, queries.levels(tree)):
        matched, stats = level.look_up(keys, queries.words[indices])
        lengths[indices[matched]] += 1
        by_level.append((indices[matched], stats))
    offsets = arrays.sizes_to_offsets(lengths)
    matches = np.empty((offsets[-1], 3), np.int64)
    for level, (indices, stats) in enumerate(by_level):
        matches[offsets[indices] + level] = stats
    return lengths, matches


@dataclass(frozen=True)
class GramLayout:
    """Sharding and serialization of n-grams. Their shard IDs follow those of the word shards.

    A word is dictionary-encoded by its position in ``coded_words``, falling back to its full hash.
    ``screen`` is a Bloom filter of the retained first-level contexts, with one row of bytes per
    shard. Its size is capped, so as the shard count grows it skips fewer lookups, and eventually
    none.
    """

    tree: ContextTree
    max_depth: int
    coded_words: np.ndarray
    screen: np.ndarray | None = None

    @property
    def n_shards(self) -> int:
        """Number of n-gram shards."""
        return _SHARDS_PER_WORD_SHARD * self.tree.n_shards

    @property
    def screen_bytes(self) -> int:
        """Bloom filter size per shard, in bytes."""
        return min(_FILTER_BYTES_PER_SHARD, _MAX_FILTER_BYTES // self.n_shards)

    @cached_property
    def _codes(self) -> arrays.HashIndex:
        return arrays.HashIndex(self.coded_words)

    @cached_property
    def _words_by_code(self) -> np.ndarray:
        return np.append(EOS_HASH, self.coded_words)

    def of_block(
        self,
        block: TokenBlock,
        nodes: np.ndarray,
        order: np.ndarray | slice = slice(None),
    ) -> Grams:
        """Build each token's n-gram from its deepest node, in the given ``order``.

        An n-gram whose node is at ``max_depth`` has no levels.
        """
        positions = np.arange(len(nodes)) + self.max_depth * (
            arrays.run_ids(block.sizes) + 1
        )
        positions = positions[-1] - positions
        history = np.repeat(EOS_HASH, len(nodes) + self.max_depth * len(block.sizes))
        history[positions] = block.tokens
        nodes, positions = nodes[order], positions[order]
        lengths = self.max_depth - self.tree.depths[nodes]
        positions += self.max_depth + 1 - lengths
        counts = np.ones(len(nodes), np.int8)
        return Grams(nodes, block.tokens[order], lengths, positions, counts, history)

    def _screen_bits(self, keys: np.ndarray) -> np.ndarray:
        return ((keys >> 32) * np.uint64(8 * self.screen_bytes) >> 32).view(np.int64)

    def screen_of(self, grams: Grams) -> bytes:
        """Build the Bloom filter row for one shard."""
        bits = np.zeros(8 * self.screen_bytes, bool)
        if len(bits) and (first_level := next(grams.levels(self.tree), None)):
            bits[self._screen_bits(first_level[1])] = True
        return np.packbits(bits, bitorder="little").tobytes()

    def _shard_numbers(self, grams: Grams) -> np.ndarray:
        shard_nums = np.zeros(len(grams.nodes), np.int64)
        if first_level := next(grams.levels(self.tree), None):
            indices, keys = first_level
            shards = arrays.fast_divmod(keys, self.n_shards)[1].view(np.int64)
            passes_filter = 1
            if self.screen is not None:
                bits = self._screen_bits(keys)
                passes_filter = self.screen[shards, bits >> 3] >> (bits & 7) & 1
            shard_nums[indices] = (shards + 1) * passes_filter
        return shard_nums

    def route(self, grams: Grams) -> tuple[pa.RecordBatch, np.ndarray]:
        """Return one ``GRAMS_SCHEMA`` row per shard and each n-gram's 1-based shard number.

        Input order is preserved within each row. N-grams that have no levels or are rejected by
        the Bloom filter are omitted and get shard number 0.
        """
        shard_nums = np.empty(len(grams.nodes), np.int32)
        for start in range(0, len(shard_nums), _GRAMS_PER_BATCH):
            batch_slice = slice(start, start + _GRAMS_PER_BATCH)
            shard_nums[batch_slice] = self._shard_numbers(grams.take(batch_slice))
        order = get_routing_order(shard_nums)
        return (
            self.pack(shard_nums[order] + self.tree.n_shards - 1, grams, order),
            shard_nums,
        )

    def pack(
        self,
        shards: np.ndarray,
        grams: Grams,
        order: np.ndarray,
        *group_keys: np.ndarray,
    ) -> pa.RecordBatch:
        """Serialize the n-grams at the indices in ``order``.

        Emits one ``GRAMS_SCHEMA`` row per run of equal shard and ``group_keys`` values. ``counts``
        may be null if every count is one. Packing uses many times the memory of its output, so
        rows are built in small batches.
        """
        row_offsets = arrays.run_offsets(shards, *group_keys)
        split_points = row_offsets[
            arrays.run_offsets(row_offsets[:-1] // _GRAMS_PER_BATCH)[1:-1]
        ]
        batches = zip(
            *(np.split(column, split_points) for column in (order, shards, *group_keys))
        )
        return pa.concat_batches(
            [self._rows(grams.take(idx), *keys) for idx, *keys in batches]
        )

    def _rows(
        self, grams: Grams, shards: np.ndarray, *group_keys: np.ndarray
    ) -> pa.RecordBatch:
        row_offsets = arrays.run_offsets(shards, *group_keys)
        offsets = arrays.sizes_to_offsets(grams.lengths + 1)
        positions = np.repeat(grams.starts - 1 - offsets[:-1], grams.lengths + 1)
        positions += np.arange(len(positions))
        tokens = grams.history[positions]
        tokens[offsets[:-1]] = grams.words
        codes = self._codes.of(tokens) + 1
        unencoded = np.flatnonzero(codes == 0)
        contexts = grams.nodes * self.max_depth + grams.lengths - 1
        columns = {
            "shard": shards[row_offsets[:-1]].astype(np.int32),
            "words": arrays.to_binary_array(
                tokens[unencoded], np.searchsorted(unencoded, offsets[row_offsets])
            ),
            "contexts": arrays.encode_varints(contexts, row_offsets),
            "codes": arrays.encode_varints(codes, offsets[row_offsets]),
            "counts": pa.nulls(len(row_offsets) - 1, pa.binary()),
        }
        if grams.counts.max(initial=1) > 1:
            columns["counts"] = arrays.encode_varints(grams.counts, row_offsets)
        return pa.record_batch(columns)

    def _tokens(self, table: pa.Table) -> np.ndarray:
        codes, _ = arrays.decode_varints(table["codes"].combine_chunks())
        tokens = self._words_by_code[codes]
        unencoded, _ = arrays.flatten_binary(table["words"].combine_chunks())
        tokens[codes == 0] = unencoded.copy().view(np.uint64)
        return tokens

    def unpack(self, table: pa.Table) -> Grams:
        """Deserialize n-grams written by :meth:`pack`."""
        tokens = self._tokens(table)
        contexts, offsets = arrays.decode_varints(table["contexts"].combine_chunks())
        nodes, extra_levels = arrays.fast_divmod(contexts, self.max_depth)
        gram_starts = arrays.sizes_to_offsets(extra_levels + 2)[:-1]
        counts = np.ones_like(nodes)
        encoded_counts = table["counts"].combine_chunks()
        has_count = np.repeat(np.asarray(encoded_counts.is_valid()), np.diff(offsets))
        counts[has_count] = arrays.decode_varints(encoded_counts.drop_null())[0]
        return Grams(
            nodes,
            tokens[gram_starts],
            extra_levels + 1,
            gram_starts + 1,
            counts,
            tokens,
        )


def get_routing_order(shard_nums: np.ndarray) -> np.ndarray:
    """Return the indices of the n-grams emitted by :meth:`GramLayout.route`, in output order."""
    order = np.argsort(
        shard_nums.astype(np.min_scalar_type(shard_nums.max(initial=0))), kind="stable"
    )
    return order[np.count_nonzero(shard_nums == 0) :]
