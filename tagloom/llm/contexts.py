"""Tokenization, token contexts, and the packed row format used to shuffle them.

A token is either a word (delimited by ASCII whitespace, with A-Z lower-cased) or an end-of-document
marker (EOS), and is identified by its 64-bit hash. A document's history is left-padded with EOS.

One row per token would make the shuffle many times larger than the text. Instead, each task
deduplicates the (word, context) pairs in a block of documents and emits one row per model shard.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from contextlib import AbstractContextManager
from dataclasses import dataclass
from functools import cached_property
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import SparkSession

from tagloom.llm import arrays
from tagloom.runtime.scratch import unless_set

EOS_HASH = arrays.hash_words([b""])
PAIRS_SCHEMA = "shard int, words binary, contexts binary"

_BLOCK_BYTES = 4 << 20
# A batch includes the row that pushes it over this limit, so leave headroom for that row.
_BATCH_BYTES = _BLOCK_BYTES // 8 - (32 << 10)


class TokenBlock(NamedTuple):
    """The non-text columns, token counts and concatenated tokens of consecutive documents."""

    rows: pa.RecordBatch
    sizes: np.ndarray
    tokens: np.ndarray

    def earlier_tokens(self, max_depth: int) -> Iterator[np.ndarray]:
        """Yield the tokens lagged by 1 to ``max_depth`` positions, EOS-padded per document."""
        starts = arrays.sizes_to_offsets(self.sizes)[:-1]
        lagged = self.tokens
        for _ in range(max_depth):
            lagged = np.roll(lagged, 1)
            lagged[starts] = EOS_HASH
            yield lagged


def _tokenize_batch(batch: pa.RecordBatch) -> TokenBlock:
    # A trailing space separates each text's last word from the first word of the next.
    padded = pc.binary_join_element_wise(batch["text"].cast(pa.binary()), b"", b" ")
    data, offsets = arrays.flatten_binary(pc.ascii_lower(padded.view(pa.string())))
    in_word = (data != ord(" ")) & ((data < ord("\t")) | (data > ord("\r")))
    starts, stops = np.flatnonzero(np.diff(in_word, prepend=False)).reshape(-1, 2).T
    doc_ends = np.searchsorted(starts, offsets[1:])
    tokens = np.insert(
        arrays.hash_spans(data, starts, stops - starts), doc_ends, EOS_HASH
    )
    return TokenBlock(
        batch.drop_columns("text"), np.diff(doc_ends, prepend=0) + 1, tokens
    )


def _concat_blocks(parts: list[TokenBlock]) -> TokenBlock:
    """Concatenate ``parts`` into one block, clearing the list so their memory can be freed."""
    rows, sizes, tokens = zip(*parts)
    parts.clear()
    return TokenBlock(
        pa.concat_batches(rows), np.concatenate(sizes), np.concatenate(tokens)
    )


def blocks(batches: Iterable[pa.RecordBatch]) -> Iterator[TokenBlock]:
    """Tokenize the binary ``text`` column into size-bounded blocks of whole documents.

    Small batches are tokenized on arrival and concatenated, since full blocks deduplicate better.
    """
    parts, n_bytes = [], 0
    for batch in batches:
        for row_slice in arrays.slice_by_bytes(batch["text"], _BLOCK_BYTES):
            rows = batch[row_slice]
            if parts and n_bytes + rows.nbytes > _BLOCK_BYTES:
                yield _concat_blocks(parts)
                n_bytes = 0
            parts.append(_tokenize_batch(rows))
            n_bytes += rows.nbytes
    if parts:
        yield _concat_blocks(parts)


def limit_arrow_batch_size(spark: SparkSession) -> AbstractContextManager[None]:
    """Limit Arrow batches to a fraction of a block, as Spark holds several off-heap copies."""
    return unless_set(
        spark, "spark.sql.execution.arrow.maxBytesPerBatch", str(_BATCH_BYTES)
    )


@dataclass(frozen=True)
class ContextTree:
    """A tree of contexts, where node 0 is the empty context and each child prepends one token.

    ``shares`` holds each context's approximate fraction of all tokens, which determines how many
    of the ``n_shards`` shards a frequent word is salted across.
    """

    keys: np.ndarray
    parents: np.ndarray
    depths: np.ndarray
    shares: np.ndarray
    n_shards: int

    def __len__(self) -> int:
        return len(self.keys)

    @cached_property
    def _index(self) -> arrays.HashIndex:
        return arrays.HashIndex(self.keys)

    @cached_property
    def _branches(self) -> np.ndarray:
        """Each node's ancestor at depth 1."""
        branches = np.arange(len(self))
        for _ in range(self.depths.max()):
            branches = np.where(
                self.depths[branches] > 1, self.parents[branches], branches
            )
        return branches.astype(np.int32)

    def nodes_of_words(self, words: np.ndarray) -> np.ndarray:
        """Return the single-word context node for each word, or -1 if there is none."""
        return self._index.of(arrays.splitmix64(words))

    def longest_suffixes(self, block: TokenBlock) -> np.ndarray:
        """Return the node matching the longest suffix of each token's history."""
        nodes = np.zeros(len(block.tokens), np.int64)
        active = np.arange(len(block.tokens))
        keys = self.keys[0]
        for lagged in block.earlier_tokens(self.depths.max()):
            children = self._index.of(keys := arrays.splitmix64(keys ^ lagged[active]))
            matched = np.flatnonzero(children >= 0)
            active, keys = active[matched], keys[matched]
            nodes[active] = children[matched]
        return nodes

    def route(self, words: np.ndarray, nodes: np.ndarray) -> RoutedPairs:
        """Deduplicate (word, node) pairs and pack them, sorted by shard, word and node.

        Each word maps to one shard, but frequent words are salted across several. The salt is the
        context's branch, so a pair stays co-located with all its shorter contexts except the root.
        """
        word_ids, vocabulary = arrays.numbered(words)
        word_nodes = self.nodes_of_words(vocabulary)
        n_salts = 1 + (
            4 * self.n_shards * self.shares[word_nodes] * (word_nodes > 0)
        ).astype(np.int32)
        base_shards = (vocabulary % self.n_shards).astype(np.int32)

        pair_keys, pair_ids = arrays.unique_with_inverse(word_ids * len(self) + nodes)
        word_ids, nodes = arrays.fast_divmod(pair_keys, len(self))
        shards = base_shards[word_ids] + self._branches[nodes] % n_salts[word_ids]
        shards = arrays.fast_divmod(shards, self.n_shards)[1].astype(
            np.min_scalar_type(self.n_shards)
        )
        order = np.argsort(shards, kind="stable")
        inverse_order = np.empty_like(order)
        inverse_order[order] = np.arange(len(order))
        pair_ids = inverse_order[pair_ids]
        del pair_keys, inverse_order
        shards = shards[order]
        words = vocabulary[word_ids[order]]
        nodes = nodes[order]
        del order, word_ids
        return RoutedPairs(*pack_pairs(shards, words, nodes), pair_ids)


class RoutedPairs(NamedTuple):
    """``PAIRS_SCHEMA`` rows, the offsets of their pairs, and each token's pair index."""

    rows: pa.RecordBatch
    offsets: np.ndarray
    pair_nos: np.ndarray


def pack_pairs(
    shards: np.ndarray, words: np.ndarray, nodes: np.ndarray, *group_keys: np.ndarray
) -> tuple[pa.RecordBatch, np.ndarray]:
    """Pack sorted pairs into ``PAIRS_SCHEMA`` rows and return the rows with their offsets.

    Each run of equal shard and ``group_keys`` becomes one row. A word is stored once per row. Its
    nodes are delta-encoded, with the lowest bit flagging the first one.
    """
    offsets = arrays.run_offsets(shards, *group_keys)
    runs = arrays.run_offsets(shards, words, *group_keys)
    codes = arrays.delta_encode(nodes, runs) << 1
    codes[runs[:-1]] |= 1
    packed = {
        "shard": shards[offsets[:-1]].astype(np.int32),
        "words": arrays.to_binary_array(
            words[runs[:-1]], np.searchsorted(runs, offsets)
        ),
        "contexts": arrays.encode_varints(codes, offsets),
    }
    return pa.record_batch(packed), offsets


class UnpackedPairs(NamedTuple):
    """Decoded ``PAIRS_SCHEMA`` rows: a word and offset per run, node per pair, offset per row."""

    words: np.ndarray
    runs: np.ndarray
    nodes: np.ndarray
    offsets: np.ndarray


def unpack_pairs(batch: pa.RecordBatch) -> UnpackedPairs:
    """Decode the rows produced by :func:`pack_pairs`."""
    codes, offsets = arrays.decode_varints(batch["contexts"])
    runs = np.append(np.flatnonzero(codes & 1), len(codes))
    words = arrays.flatten_binary(batch["words"])[0].copy().view(np.uint64)
    return UnpackedPairs(words, runs, arrays.delta_decode(codes >> 1, runs), offsets)
