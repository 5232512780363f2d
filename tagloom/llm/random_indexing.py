"""Random indexing word vectors (Kanerva et al., 2000) and document-level pooling.

Every word has a fixed, sparse, random index vector. Its word vector is the sum of its neighbours'
index vectors over the whole corpus, so words that appear in similar contexts get similar vectors.

The sums are stored in a table keyed and sharded by 64-bit word hash. Vectors for the most frequent
words are also broadcast, and each block of documents looks up the remaining words in the shards.

A word's shape (its length and the character classes of its first and last byte) is indexed the same
way and forms the second half of its vector. That half is well estimated even for a word seen once.
"""

from __future__ import annotations

import math
import string
from collections.abc import Callable, Iterable, Iterator, Sequence
from dataclasses import dataclass
from functools import partial
from typing import NamedTuple

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark import Broadcast, TaskContext
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, desc, expr
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import ArrayType, BinaryType, StructType

from tagloom.llm import arrays
from tagloom.llm.columns import ensure_parallelism, to_utf8
from tagloom.llm.waves import process_in_waves, text_bytes
from tagloom.runtime.broadcasts import share
from tagloom.runtime.parallel import core_count
from tagloom.runtime.scratch import materialize

DIMENSIONS = 32
POOLED_SIZE = 3 * 2 * DIMENSIONS + 1
SUMS_SCHEMA = "shard long, words binary, counts binary, sizes binary, entries binary"

_RESPONSES_SCHEMA = "address long, shard long, sizes binary, entries binary"
_BROADCAST_WORDS = 1 << 17
_BLOCK_BYTES = 8 << 20
_TEXT_BYTES_PER_SHARD = 16 << 20
_WORDS_PER_ROW = 1 << 12
_MAX_DIRECT_SHARDS = 1024
_SIGNS = (1, -1, 1, -1)
_CONTEXT_RADIUS = 1
_WORDS_PER_STEP = 1 << 14
# Unpacked entries and their working arrays take about 50x their packed size.
_ENTRY_BYTES_PER_STEP = 1 << 18

# Character classes used in word shapes. All other bytes share one additional class.
_CHAR_CLASSES = (
    string.ascii_lowercase.encode() + bytes(range(128, 256)),
    string.ascii_uppercase.encode(),
    string.digits.encode(),
    b".",
    b",;:",
    b"!?",
    b"\"'()-",
)
_BYTE_TO_CHAR_CLASS = np.array(
    [
        next((i for i, chars in enumerate(_CHAR_CLASSES, 1) if byte in chars), 0)
        for byte in range(256)
    ]
)
_SHAPE_DIMS = (len(_CHAR_CLASSES) + 1, len(_CHAR_CLASSES) + 1, 12)
_N_SHAPES = int(np.prod(_SHAPE_DIMS))


class Tokens(NamedTuple):
    """Concatenated texts encoded as indices into ``words``. ``shapes`` holds each word's shape."""

    sizes: np.ndarray
    word_nos: np.ndarray
    words: np.ndarray
    shapes: np.ndarray


class CommonVectors(NamedTuple):
    """The most frequent words. ``vectors`` holds unit vectors for all shapes, then these words."""

    words: np.ndarray
    vectors: np.ndarray


@dataclass(frozen=True)
class WordVectors:
    """Sharded context sums (``SUMS_SCHEMA``) for all words and shapes, plus the broadcast subset."""

    sums: DataFrame
    n_shards: int
    common: CommonVectors


def tokenize(texts: Sequence[bytes]) -> Tokens:
    """Split texts into words on ASCII whitespace."""
    hashes = [arrays.hash_words(text.split()) for text in texts]
    word_ids, words = pd.factorize(np.concatenate(hashes))
    sample_positions = np.empty(len(words), np.int64)
    sample_positions[word_ids] = np.arange(len(word_ids))
    content = np.frombuffer(b" ".join(texts), np.uint8)
    in_word = np.zeros(len(content) + 2, bool)
    in_word[1:-1] = (content != 0x20) & ((content < 0x09) | (content > 0x0D))
    starts, stops = (
        np.flatnonzero(in_word[1:] != in_word[:-1]).reshape(-1, 2)[sample_positions].T
    )
    shape_coords = (
        _BYTE_TO_CHAR_CLASS[content[starts]],
        _BYTE_TO_CHAR_CLASS[content[stops - 1]],
        stops - starts - 1,
    )
    shapes = np.ravel_multi_index(shape_coords, _SHAPE_DIMS, mode="clip")
    return Tokens(np.fromiter(map(len, hashes), np.int64), word_ids, words, shapes)


def _iter_token_blocks(
    batches: Iterable[pa.RecordBatch],
) -> Iterator[tuple[pa.RecordBatch, Tokens]]:
    for batch in batches:
        for row_slice in arrays.slice_by_bytes(batch["text"], _BLOCK_BYTES):
            yield batch[row_slice], tokenize(batch["text"][row_slice].to_pylist())


def index_vector_dimensions(words: np.ndarray, seed: int) -> np.ndarray:
    """Return the index vector dimensions set to +1, -1, +1 and -1 for each word hash or shape."""
    counters = np.arange(len(_SIGNS), dtype=np.uint64) + np.uint64(seed + 1 << 32)
    hashes = arrays.splitmix64(arrays.splitmix64(words)[:, None] + counters)
    return (hashes % DIMENSIONS).astype(np.uint8)


def _decode_integer_column(rows: pa.Table, name: str) -> np.ndarray:
    return arrays.decode_varints(rows[name].combine_chunks())[0]


def _decode_word_hashes(rows: pa.Table) -> tuple[np.ndarray, np.ndarray]:
    content, offsets = arrays.flatten_binary(rows["words"].combine_chunks())
    return content.copy().view(np.uint64), offsets // 8


def _pack_sums(
    shards: np.ndarray, words: np.ndarray, counts: np.ndarray, sums: np.ndarray
) -> pa.RecordBatch:
    """Encode sums as sparse ``SUMS_SCHEMA`` rows: magnitude, sign and dimension per non-zero entry."""
    if split_points := list(range(_WORDS_PER_STEP, len(words), _WORDS_PER_STEP)):
        chunks = zip(
            *(
                np.split(column, split_points)
                for column in (shards, words, counts, sums)
            )
        )
        return pa.concat_batches([_pack_sums(*chunk) for chunk in chunks])
    row_offsets = arrays.run_offsets(shards, np.arange(len(words)) // _WORDS_PER_ROW)
    is_nonzero = sums != 0
    sizes = is_nonzero.sum(axis=1)
    flat_indices = np.flatnonzero(is_nonzero)
    values = sums.ravel()[flat_indices].astype(np.int64)
    entries = (
        (np.abs(values) - 1) * 2 + (values < 0)
    ) * DIMENSIONS + flat_indices % DIMENSIONS
    packed = {
        "shard": shards[row_offsets[:-1]].astype(np.int64),
        "words": arrays.to_binary_array(words, row_offsets),
        "counts": arrays.encode_varints(counts, row_offsets),
        "sizes": arrays.encode_varints(sizes, row_offsets),
        "entries": arrays.encode_varints(
            entries, arrays.sizes_to_offsets(sizes)[row_offsets]
        ),
    }
    return pa.record_batch(packed)


def _scatter_add_sums(rows: pa.Table, indices: np.ndarray, n_sums: int) -> np.ndarray:
    """Decode the sums in ``rows`` and add each to the output row given by ``indices``."""
    sums = np.zeros(n_sums * DIMENSIONS, np.int64)
    for batch in rows.to_batches():
        for row_slice in arrays.slice_by_bytes(batch["entries"], _ENTRY_BYTES_PER_STEP):
            chunk = pa.table(batch[row_slice])
            sizes = _decode_integer_column(chunk, "sizes")
            chunk_indices, indices = np.split(indices, [len(sizes)])
            codes, dimensions = np.divmod(
                _decode_integer_column(chunk, "entries"), DIMENSIONS
            )
            flat_indices = np.repeat(chunk_indices * DIMENSIONS, sizes) + dimensions
            np.add.at(sums, flat_indices, ((codes >> 1) + 1) * (1 - 2 * (codes & 1)))
    return sums.reshape(n_sums, DIMENSIONS)


def _to_unit_vectors(rows: pa.Table) -> np.ndarray:
    n_sums = len(_decode_integer_column(rows, "sizes"))
    sums = _scatter_add_sums(rows, np.arange(n_sums), n_sums).astype(np.float32)
    sums /= np.maximum(np.linalg.norm(sums, axis=1, keepdims=True), 1)
    return sums


def _compute_block_sums(
    tokens: Tokens, seed: int, n_shards: int, first_shard: int
) -> pa.RecordBatch:
    shape_ids, shapes = pd.factorize(tokens.shapes)
    words = np.append(tokens.words, shapes.astype(np.uint64))
    order = np.argsort(words % n_shards)
    words, new_ids = words[order], np.argsort(order)
    max_magnitude = 2 * _CONTEXT_RADIUS * len(_SIGNS) * len(tokens.word_nos)
    sums = np.zeros(len(words) * DIMENSIONS, np.min_scalar_type(-max_magnitude - 1))
    index_dims = index_vector_dimensions(words, seed)
    signs = np.array(_SIGNS, sums.dtype)
    counts = np.zeros(len(words), np.int64)
    text_ids = arrays.run_ids(tokens.sizes)
    for id_map in (new_ids, new_ids[len(tokens.words) + shape_ids]):
        token_ids = id_map[tokens.word_nos]
        counts += np.bincount(token_ids, minlength=len(words))
        for target_ids, context_ids in _iter_neighbour_pairs(token_ids, text_ids):
            target_offsets = target_ids * DIMENSIONS
            context_dims = index_dims.take(context_ids, axis=0)
            for i, sign in enumerate(signs):
                np.add.at(sums, target_offsets + context_dims[:, i], sign)
    return _pack_sums(
        first_shard + words % n_shards, words, counts, sums.reshape(-1, DIMENSIONS)
    )


def _iter_neighbour_pairs(
    token_ids: np.ndarray, text_ids: np.ndarray
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield all (token, neighbour) pairs within each text, in chunks of bounded size."""
    for distance in range(1, _CONTEXT_RADIUS + 1):
        for start in range(0, len(token_ids), _WORDS_PER_STEP):
            span = slice(start, start + _WORDS_PER_STEP + distance)
            same_text = text_ids[span][:-distance] == text_ids[span][distance:]
            left = token_ids[span][:-distance][same_text]
            right = token_ids[span][distance:][same_text]
            yield from ((left, right), (right, left))


def _sum_contexts(
    seed: int, n_shards: int, n_salts: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Yield each block's partial sums by shard. Tasks with different salts use disjoint shards."""
    first_shard = TaskContext.get().partitionId() % n_salts * n_shards
    for _, tokens in _iter_token_blocks(batches):
        yield _compute_block_sums(tokens, seed, n_shards, first_shard)


def _merge_shard(rows: pa.Table, n_shards: int) -> pa.Table:
    word_ids, words = pd.factorize(_decode_word_hashes(rows)[0])
    order = np.argsort(words % n_shards, kind="stable")
    word_ids = np.argsort(order)[word_ids]
    words = words[order]
    totals = _scatter_add_sums(rows, word_ids, len(words))
    counts = np.bincount(word_ids, _decode_integer_column(rows, "counts")).astype(
        np.int64
    )
    return pa.table(_pack_sums(words % n_shards, words, counts, totals))


def _merge_and_reshard(sums: DataFrame, n_shards: int) -> DataFrame:
    """Aggregate each shard's sums by word and reassign them to ``n_shards`` new shards."""
    return sums.groupBy("shard").applyInArrow(
        lambda rows: _merge_shard(rows, n_shards), SUMS_SCHEMA
    )


def _collect_common_vectors(sums: DataFrame, n_shards: int) -> CommonVectors:
    words_per_shard = math.ceil(_BROADCAST_WORDS / n_shards)

    def select_candidates(rows: pa.Table) -> pa.Table:
        words = _decode_word_hashes(rows)[0]
        counts = _decode_integer_column(rows, "counts")
        selected = words < _N_SHAPES
        selected[np.argsort(-counts)[:words_per_shard]] = True
        vectors = _to_unit_vectors(rows)[selected]
        vectors = arrays.to_binary_array(
            vectors.ravel(), np.arange(len(vectors) + 1) * DIMENSIONS
        )
        return pa.table(
            {
                "word": words[selected].view(np.int64),
                "n": counts[selected],
                "v": vectors,
            }
        )

    candidates = sums.groupBy("shard").applyInArrow(
        select_candidates, "word long, n long, v binary"
    )
    sort_keys = ~col("word").between(0, _N_SHAPES - 1), desc("n"), "word"
    candidates = (
        candidates.orderBy(*sort_keys).limit(_N_SHAPES + _BROADCAST_WORDS).toArrow()
    )
    words = candidates["word"].to_numpy().view(np.uint64)
    vectors = np.frombuffer(b"".join(candidates["v"].to_pylist()), np.float32).reshape(
        -1, DIMENSIONS
    )
    is_shape = words < _N_SHAPES
    shape_vectors = np.zeros((_N_SHAPES, DIMENSIONS), np.float32)
    shape_vectors[words[is_shape]] = vectors[is_shape]
    return CommonVectors(
        words[~is_shape], np.vstack((shape_vectors, vectors[~is_shape]))
    )


def word_vectors(docs: DataFrame, text_col: str = "text", seed: int = 0) -> WordVectors:
    """Compute vectors for every word and shape in the corpus.

    For large shard counts, sums are pre-aggregated in fewer, salted shards. Otherwise each block
    would send only a word or two per shard, and a frequent word's shard would receive a row from
    every block.
    """
    texts = docs.select(to_utf8(text_col).alias("text"))
    n_shards = max(
        core_count(docs.sparkSession), text_bytes(texts) // _TEXT_BYTES_PER_SHARD + 1
    )
    n_salts = math.isqrt(n_shards) if n_shards > _MAX_DIRECT_SHARDS else 1
    sum_partition = partial(_sum_contexts, seed, n_shards // n_salts, n_salts)
    n_shards -= n_shards % n_salts
    sums = _merge_and_reshard(
        ensure_parallelism(texts).mapInArrow(sum_partition, SUMS_SCHEMA), n_shards
    )
    sums = materialize(
        _merge_and_reshard(sums, n_shards) if n_salts > 1 else sums, "word-vectors"
    )
    return WordVectors(sums, n_shards, _collect_common_vectors(sums, n_shards))


def pool_vectors(embeddings: np.ndarray, rows: np.ndarray) -> np.ndarray | None:
    """Pool a text's word vectors into ``POOLED_SIZE`` features, or return None if it has no words.

    For each word in the text, ``rows`` holds the ``embeddings`` indices of the word and its shape.

    The features are the per-dimension mean, standard deviation and RMS difference between
    consecutive words, which captures repetition. The last feature is the log of the word count.
    """
    if not len(rows):
        return None
    moments = np.zeros((3, 2 * DIMENSIONS))
    for start in range(0, len(rows), _WORDS_PER_STEP):
        vectors = embeddings.take(rows[start : start + _WORDS_PER_STEP + 1], axis=0)
        vectors = vectors.reshape(-1, 2 * DIMENSIONS)
        diffs = vectors[1:] - vectors[:-1]
        vectors = vectors[:_WORDS_PER_STEP]
        moments[0] += vectors.sum(axis=0)
        moments[1] += np.einsum("wd,wd->d", vectors, vectors)
        moments[2] += np.einsum("wd,wd->d", diffs, diffs)
    mean, mean_square, mean_square_diff = moments / len(rows)
    std = np.sqrt(np.maximum(mean_square - mean * mean, 0))
    return np.concatenate((mean, std, np.sqrt(mean_square_diff), [np.log(len(rows))]))


def _generate_requests(
    common: Broadcast, n_shards: int, n_copies: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """For each block, emit a lookup request per shard and a row of texts addressed to the block.

    Texts are encoded as indices into the broadcast words followed by the requested words, in order.
    """
    common_index = pd.Index(common.value.words)
    partition_id = TaskContext.get().partitionId()
    for block_id, (rows, tokens) in enumerate(
        _iter_token_blocks(batches), partition_id << 32
    ):
        codes = common_index.get_indexer(tokens.words)
        missing = np.flatnonzero(codes < 0)
        missing = missing[np.argsort(tokens.words[missing] % n_shards, kind="stable")]
        codes[missing] = len(common_index) + np.arange(len(missing))
        replica = np.random.default_rng(block_id).integers(n_copies)
        shards = (tokens.words[missing] % n_shards).astype(
            np.int64
        ) * n_copies + replica
        offsets = arrays.run_offsets(shards)

        texts = arrays.encode_varints(
            codes[tokens.word_nos], arrays.sizes_to_offsets(tokens.sizes)
        )
        texts = pa.StructArray.from_arrays([rows["key"], texts], ["key", "codes"])
        is_last_offset = (np.arange(len(offsets) + 1) == len(offsets)).astype(np.int64)
        shapes = tokens.shapes[np.argsort(codes)]
        requests = {
            "address": np.append(shards[offsets[:-1]], ~block_id),
            "sender": np.full(len(offsets), ~block_id),
            "words": arrays.to_binary_array(
                tokens.words[missing], np.append(offsets, len(missing))
            ),
            "shapes": arrays.encode_varints(shapes, is_last_offset * len(shapes)),
            "texts": pa.ListArray.from_arrays(is_last_offset * len(texts), texts),
        }
        yield pa.record_batch(requests)


def _lookup_sums(sums: pa.Table, sent: pa.Table) -> pa.Table:
    """Look up the sums of the words requested from a shard. Unknown words get an empty sum."""
    requests = sent.select(["address", "sender", "words"]).filter(
        sent["address"].to_numpy() >= 0
    )
    words, row_offsets = _decode_word_hashes(requests)
    indices = pd.Index(_decode_word_hashes(sums)[0]).get_indexer(words)
    sizes = np.append(_decode_integer_column(sums, "sizes"), 0)
    # Copy the entries without decoding them. Only the last byte of a varint is below 128.
    packed, _ = arrays.flatten_binary(sums["entries"].combine_chunks())
    bounds = np.flatnonzero(np.append(True, packed < 128))[
        arrays.sizes_to_offsets(sizes)
    ]
    entries, offsets = arrays.flatten_binary(
        arrays.to_binary_array(packed, bounds).take(indices % len(sizes))
    )
    responses = {
        "address": requests["sender"],
        "shard": requests["address"],
        "sizes": arrays.encode_varints(sizes[indices], row_offsets),
        "entries": arrays.to_binary_array(entries, offsets[row_offsets]),
    }
    return pa.table(responses)


def _iter_pooled_vectors(
    common: CommonVectors, block: pa.Table, responses: pa.Table
) -> Iterator:
    texts = block["texts"].combine_chunks().flatten()
    codes, offsets = arrays.decode_varints(texts.field("codes"))
    embeddings = np.vstack(
        (common.vectors, _to_unit_vectors(responses.sort_by("shard")))
    )
    shapes = np.zeros(len(embeddings), np.int64)
    shapes[np.flatnonzero(np.bincount(codes))] = _decode_integer_column(block, "shapes")
    rows = np.column_stack((_N_SHAPES + codes, shapes[codes]))
    return (
        pool_vectors(embeddings, text_rows)
        for text_rows in np.split(rows, offsets[1:-1])
    )


def _map_pooled_batch(
    vectors: WordVectors,
    compute: Callable[..., object],
    field: str,
    texts: DataFrame,
    n_bytes: int,
) -> DataFrame:
    # If the input is larger than the training corpus, replicate shards to spread the lookup load.
    n_copies = math.ceil(n_bytes / _TEXT_BYTES_PER_SHARD / vectors.n_shards)
    common = share(texts.sparkSession, vectors.common)
    result_schema = StructType(
        [texts.schema["key"], *StructType.fromDDL(field)]
    ).toNullable()
    arrow_schema = to_arrow_schema(result_schema)

    def compute_block_results(sent: pa.Table, responses: pa.Table) -> pa.Table:
        keys = sent["texts"].combine_chunks().flatten().field("key")
        pooled = (
            _iter_pooled_vectors(common.value, sent, responses) if len(keys) else ()
        )
        results = pa.array(list(map(compute, pooled)), arrow_schema.types[1])
        return pa.table([keys, results], arrow_schema.names)

    # Sort so that a retried task produces the same blocks.
    sorted_texts = ensure_parallelism(texts).sortWithinPartitions("key", "text")
    request_schema = StructType.fromDDL(
        "address long, sender long, words binary, shapes binary"
    )
    request_schema.add(
        "texts",
        ArrayType(StructType([result_schema["key"]]).add("codes", BinaryType())),
    )
    requests = sorted_texts.mapInArrow(
        partial(_generate_requests, common, vectors.n_shards, n_copies), request_schema
    )
    replica_ids = expr(
        f"explode(sequence(shard * {n_copies}, (shard + 1) * {n_copies} - 1))"
    )
    shards = vectors.sums.withColumn("shard", replica_ids).groupBy("shard")
    # Both cogroups reuse one shuffle of the requests, and each skips the rows meant for the other.
    responses = shards.cogroup(requests.groupBy("address")).applyInArrow(
        _lookup_sums, _RESPONSES_SCHEMA
    )
    grouped_requests = requests.toDF(*requests.columns).groupBy("address")
    return grouped_requests.cogroup(responses.groupBy("address")).applyInArrow(
        compute_block_results, result_schema
    )


def map_pooled(
    texts: DataFrame, vectors: WordVectors, compute: Callable[..., object], field: str
) -> DataFrame:
    """Apply ``compute`` to each text's pooled vector and materialise the results with their keys.

    ``texts`` has a ``key`` column and a binary ``text`` column. ``field`` gives the result column's
    name and type as DDL. Out-of-vocabulary words contribute only their shape vector.
    """
    return process_in_waves(texts, partial(_map_pooled_batch, vectors, compute, field))
