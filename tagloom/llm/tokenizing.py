"""Encode texts with a ``tokenizers`` file, at roughly the cost of encoding their distinct words."""

from __future__ import annotations

import json
import os
from collections.abc import Callable, Iterator
from itertools import pairwise
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import SparkSession
from tokenizers import Tokenizer

from tagloom.llm.arrays import (
    to_binary_array,
    flatten_binary,
    sizes_to_offsets,
    slice_by_bytes,
)

DEFAULT_TOKENIZER = "byte_bpe_50k.json"
CACHE_BYTES = 24 << 20

_BYTES_PER_BATCH = 2 << 20
_CHUNKS_PER_CALL = 256
_CACHE_ENTRY_BYTES = 12


def _find_chunk_starts(content: np.ndarray) -> np.ndarray:
    """Return a mask of the positions where the byte-level pre-tokenizer always splits.

    These are a space or line feed after a visible character, and a period or comma after an ASCII
    letter. Two-byte characters count as visible from U+00C0 onward.
    """
    current, prev = content[1:], content[:-1]
    follows_visible = (prev > 0x20) & (prev < 0x7F)
    follows_visible[1:] |= content[:-2] >= 0xC3
    follows_letter = (prev | 0x20 >= ord("a")) & (prev | 0x20 <= ord("z"))
    is_start = np.zeros(len(content) + 1, bool)
    is_start[1:-1] = ((current == ord(" ")) | (current == ord("\n"))) & follows_visible
    is_start[1:-1] |= ((current == ord(".")) | (current == ord(","))) & follows_letter
    return is_start


def _dictionary_encode_chunks(texts: pa.Array) -> tuple[pa.DictionaryArray, np.ndarray]:
    """Return all chunks as one dictionary-encoded array, and each text's offset into it."""
    content, _ = flatten_binary(texts)
    starts = [np.zeros(1, np.int32)]
    chunks_per_text = []
    bytes_read = 0
    for row_slice in slice_by_bytes(texts, _BYTES_PER_BATCH):
        batch_content, offsets = flatten_binary(texts[row_slice])
        is_start = _find_chunk_starts(batch_content)
        is_start[offsets] = True
        boundaries = np.flatnonzero(is_start)
        starts.append((boundaries[1:] + bytes_read).astype(np.int32))
        chunks_per_text.extend(np.diff(np.searchsorted(boundaries, offsets)))
        bytes_read += len(batch_content)
    chunks = to_binary_array(content, np.concatenate(starts))
    return chunks.dictionary_encode(), sizes_to_offsets(chunks_per_text)


def _supports_chunked_encoding(config: dict) -> bool:
    """Return whether encoding by chunk matches whole-text encoding and preserves the input bytes."""
    pre_tokenizer = config["pre_tokenizer"] or {}
    return (
        config["model"]["type"] == "BPE"
        and not config["model"]["dropout"]
        and not config["normalizer"]
        and not config["post_processor"]
        and pre_tokenizer.get("type") == "ByteLevel"
        and pre_tokenizer["use_regex"]
        and not pre_tokenizer["add_prefix_space"]
        and not any(
            token["lstrip"]
            or token["rstrip"]
            or token["single_word"]
            or not token["content"].isascii()
            or set(token["content"]) & set(" \n.,")
            for token in config["added_tokens"]
        )
    )


class ChunkCache:
    """A cache of token ids by chunk, limited to ``max_bytes`` by size-weighted LFU eviction."""

    def __init__(self, max_bytes: int):
        self._max_bytes = max_bytes
        self._chunks = pa.array([], pa.binary())
        self._ids = pa.array([], pa.list_(pa.uint32()))
        self._uses = np.zeros(0, np.float32)

    def ids(
        self, chunks: pa.Array, encode: Callable[[pa.Array], pa.ListArray]
    ) -> pa.ListArray:
        """Return the token ids of distinct ``chunks``, calling ``encode`` on cache misses."""
        indices = np.array(pc.index_in(chunks, self._chunks).fill_null(-1))
        misses = chunks.filter(indices < 0)
        indices[indices < 0] = len(self._chunks) + np.arange(len(misses))
        all_chunks = pa.concat_arrays([self._chunks, misses])
        ids = pa.concat_arrays([self._ids, encode(misses)])
        use_counts = np.pad(self._uses, (0, len(misses)))
        use_counts[indices] += 1

        sizes = (
            _CACHE_ENTRY_BYTES
            + np.diff(flatten_binary(all_chunks)[1])
            + 4 * np.diff(ids.offsets)
        )
        priority_order = np.argsort(sizes / use_counts)
        retained = np.sort(
            priority_order[np.cumsum(sizes[priority_order]) <= self._max_bytes]
        )
        self._chunks, self._ids, self._uses = (
            all_chunks.take(retained),
            ids.take(retained),
            use_counts[retained],
        )
        return ids.take(indices)


class Encoder:
    """Produces the same ids and offsets as ``Tokenizer.encode(text, add_special_tokens=False)``.

    A plain byte-level BPE never merges across certain word boundaries. For such a tokenizer, the
    texts in a batch are split at those boundaries, each distinct chunk is encoded only once, and
    frequent chunks are cached for later batches. Other tokenizers fall back to encoding one text at
    a time. Truncation and padding are always disabled.
    """

    def __init__(self, path: str | os.PathLike, cache_bytes: int = CACHE_BYTES):
        self._cache = ChunkCache(cache_bytes)
        self._tokenizer = Tokenizer.from_file(os.fspath(path))
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        self._by_chunk = _supports_chunked_encoding(
            json.loads(self._tokenizer.to_str())
        )
        vocabulary = self._tokenizer.get_vocab()
        self._token_bytes = np.zeros(max(vocabulary.values()) + 1, np.int32)
        self._token_bytes[list(vocabulary.values())] = list(map(len, vocabulary))

    def _encode(self, text: pa.Scalar):
        return self._tokenizer.encode(text.as_py().decode(), add_special_tokens=False)

    def _ids_of_chunks(self, chunks: pa.BinaryArray) -> pa.ListArray:
        # Default to single-threaded tokenization, as each Spark task has one core.
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        strings = chunks.cast(pa.string())
        id_batches = [np.empty(0, np.uint32)]
        for start in range(0, len(strings), _CHUNKS_PER_CALL):
            (encoded,) = self._tokenizer.encode_batch_fast(
                [
                    strings[start : start + _CHUNKS_PER_CALL]
                    .to_numpy(zero_copy_only=False)
                    .tolist()
                ],
                is_pretokenized=True,
                add_special_tokens=False,
            )
            id_batches.append(np.array(encoded.ids, np.uint32))
        ids = np.concatenate(id_batches)
        offsets = np.searchsorted(
            sizes_to_offsets(self._token_bytes[ids]), flatten_binary(chunks)[1]
        )
        return pa.ListArray.from_arrays(offsets, ids)

    def ids(self, texts: pa.Array) -> Iterator[np.ndarray]:
        """Yield the token ids of each text in a binary array of valid UTF-8."""
        if not self._by_chunk:
            yield from (np.array(self._encode(text).ids, np.uint32) for text in texts)
            return
        chunks, offsets = _dictionary_encode_chunks(texts)
        ids_by_chunk = self._cache.ids(chunks.dictionary, self._ids_of_chunks)
        # Workers are reused across tasks and would otherwise retain the chunk tables' memory.
        pa.default_memory_pool().release_unused()
        chunk_indices = chunks.indices
        for start, stop in pairwise(offsets.tolist()):
            yield ids_by_chunk.take(chunk_indices[start:stop]).values.to_numpy()

    def spans(self, texts: pa.Array) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield the start and stop offsets of each text's tokens, in code points.

        A token that holds only some bytes of a character spans the whole character.
        """
        if not self._by_chunk:
            for text in texts:
                yield tuple(
                    np.array(self._encode(text).offsets, np.int64).reshape(-1, 2).T
                )
            return
        for text, ids in zip(texts, self.ids(texts)):
            byte_offsets = sizes_to_offsets(self._token_bytes[ids])
            char_offsets = sizes_to_offsets(
                np.frombuffer(text.as_buffer(), np.uint8) >> 6 != 0b10
            )
            yield char_offsets[byte_offsets[:-1] + 1] - 1, char_offsets[
                byte_offsets[1:]
            ]


def broadcast_encoder(spark: SparkSession, path: str | os.PathLike | None) -> Broadcast:
    """Broadcast an encoder so that executors do not need a copy of the tokenizer file.

    The path defaults to ``$TOKENIZER_DIR/byte_bpe_50k.json``.
    """
    path = path or Path(os.environ["TOKENIZER_DIR"], DEFAULT_TOKENIZER)
    return spark.sparkContext.broadcast(Encoder(path))
