"""Near-duplicate detection and deduplication with SimHash (Charikar, 2002)."""

from __future__ import annotations

import re
from collections.abc import Iterator
from functools import partial
from itertools import repeat

import numpy as np
import xxhash
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, isnull, row_number, struct

from tagloom.llm.columns import (
    row_to_json,
    apply_scalar_udf,
    ensure_parallelism,
    unique_column_name,
    to_utf8,
    with_struct_fields,
)
from tagloom.llm.components import connected_components
from tagloom.llm.gray_index import PAGE_SIZE, find_spanning_edges
from tagloom.llm.joins import document_key, salted_left_join
from tagloom.runtime.scratch import materialize

SHINGLE_WORDS = 3
MAX_DISTANCE = 2

_SEED = 42
_PIECE_BYTES = 1 << 18
_WORD_END = re.compile(rb"\s|\Z")


def _iter_word_chunks(text: bytes, shingle_words: int) -> Iterator[list[bytes]]:
    """Yield bounded-size chunks of words, overlapping so each shingle is in exactly one chunk."""
    words, start, is_short_text = [], 0, True
    while start < len(text):
        stop = _WORD_END.search(text, start + _PIECE_BYTES).start()
        words = words + text[start:stop].lower().split()
        start = stop
        if len(words) >= shingle_words:
            yield words
            words = words[len(words) - shingle_words + 1 :]
            is_short_text = False
    if is_short_text:
        yield words


def _compute_simhash(shingle_words: int, text: bytes) -> tuple[int]:
    bit_weights = np.zeros(64, np.int64)
    for words in _iter_word_chunks(text, shingle_words):
        shingles = zip(
            *(words[offset:] for offset in range(min(shingle_words, len(words))))
        )
        hashes = map(xxhash.xxh64_intdigest, map(b" ".join, shingles), repeat(_SEED))
        bits = np.unpackbits(np.fromiter(hashes, np.uint64).view(np.uint8)).reshape(
            -1, 64
        )
        bit_weights += 2 * bits.sum(axis=0, dtype=np.int32) - len(bits)
    return (np.packbits(bit_weights > 0).view(np.int64)[0],)


def with_simhash(
    docs: DataFrame, text_col: str = "text", shingle_words: int = SHINGLE_WORDS
) -> DataFrame:
    """Add a ``simhash`` column containing the 64-bit fingerprint as a long.

    ASCII letters are lowercased and the text is split on ASCII whitespace. Each shingle of
    ``shingle_words`` words (or all words of a shorter text) is joined with spaces and hashed with
    XXH64 (seed 42). A fingerprint bit is set if it is set in more than half of the hashes, so ties
    and texts without words give 0. Texts of any length are processed in full, in chunks to bound
    memory use.
    """
    if shingle_words < 1:
        raise ValueError("a shingle has at least one word")
    simhash_struct = apply_scalar_udf(
        partial(_compute_simhash, shingle_words), "simhash long", to_utf8(text_col)
    )
    return with_struct_fields(ensure_parallelism(docs), simhash_struct)


def group_near_duplicates(
    docs: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
    page_size: int = PAGE_SIZE,
) -> DataFrame:
    """Group documents into connected components of near-duplicates.

    Two fingerprints are connected if their Hamming distance is at most ``max_distance``. Identical
    fingerprints are searched only once, and the search is exact.

    Returns one row per input row with ``doc_id``, ``text_hash``, ``simhash``, ``component_id``
    (the smallest ID in the group) and ``is_representative`` (true for one ID and text per group).

    Null and empty texts have fingerprint 0 and are grouped like any other text. Null IDs sort
    last, so ``component_id`` is null only if all IDs in the group are null. Rows that share an ID
    are grouped by text alone. Other columns are ignored, and empty input returns no rows.
    """
    texts = docs.select(
        document_key(id_col, text_col).alias("key"), col(text_col).alias("text")
    )
    fingerprints = with_simhash(texts, "text", shingle_words).select("key.*", "simhash")
    fingerprints = materialize(fingerprints, "simhashes")
    edges = find_spanning_edges(fingerprints.select("simhash"), max_distance, page_size)
    components = connected_components(edges).withColumnRenamed("node", "simhash")

    sort_key = struct(isnull("id").alias("lacks_id"), "id", "text_hash")
    candidates = fingerprints.groupBy("simhash").agg(F.min(sort_key).alias("first"))
    candidates = candidates.join(components, "simhash", "left")
    candidates = candidates.withColumn("component", coalesce("component", "simhash"))
    candidates = materialize(candidates, "simhash-groups")
    representatives = candidates.groupBy("component").agg(
        F.min("first").alias("leader")
    )
    assignments = salted_left_join(
        candidates, representatives, "component", spread_by="simhash"
    )
    return salted_left_join(
        fingerprints, assignments.select("simhash", "leader"), "simhash", spread_by="id"
    ).select(
        col("id").alias("doc_id"),
        "text_hash",
        "simhash",
        col("leader.id").alias("component_id"),
        (col("leader") == sort_key).alias("is_representative"),
    )


def drop_near_duplicates(
    docs: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
) -> DataFrame:
    """Keep the row with the smallest ID in each group from :func:`group_near_duplicates`.

    If several rows share that ID and text, the one whose other columns sort first as JSON is kept.
    The text is shuffled once, and sorted only if there are such ties.
    """
    groups = group_near_duplicates(docs, id_col, text_col, shingle_words, max_distance)
    key_col = unique_column_name(docs, "key")
    row_num_col = unique_column_name(docs, "place")
    # A plain string key lets the join reuse the window's partitioning.
    join_key = struct("doc_id", "text_hash").cast("string").alias(key_col)
    retained_keys = materialize(
        groups.filter("is_representative").groupBy(join_key).count(), "kept-keys"
    )
    keyed_docs = docs.withColumn(key_col, document_key(id_col, text_col).cast("string"))
    if not retained_keys.filter("count > 1").isEmpty():
        # Deduplicate before the join so the window limit also runs map-side, reducing hot-key skew.
        dedup_window = Window.partitionBy(key_col).orderBy(
            row_to_json(docs.drop(text_col))
        )
        ranked_docs = keyed_docs.withColumn(
            row_num_col, row_number().over(dedup_window)
        )
        keyed_docs = ranked_docs.filter(col(row_num_col) == 1).drop(row_num_col)
    return keyed_docs.join(
        retained_keys.select(key_col).hint("shuffle_hash"), key_col, "left_semi"
    ).drop(key_col)
