"""Score documents with a probabilistic suffix tree whose counts are sharded across the cluster.

A token's state is the longest retained suffix of its history. For each block of documents, the
longest suffixes are found in the broadcast tree, and the distinct (word, node) pairs are looked up
in the word shards. If a prefilter shows that a longer suffix may be retained, the n-gram shards are
queried too. Responses are regrouped by block, along with each document's list of pairs and n-grams.
"""

from __future__ import annotations

import math
from collections.abc import Iterator, Sequence
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark import Broadcast, TaskContext
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, expr, struct, to_json, xxhash64
from pyspark.sql.types import ArrayType, BinaryType, StructType

from tagloom.llm import arrays
from tagloom.llm.columns import ensure_parallelism, flatten_structs, to_utf8
from tagloom.llm.contexts import (
    TokenBlock,
    blocks,
    limit_arrow_batch_size,
    unpack_pairs,
)
from tagloom.llm.rare_contexts import (
    GRAMS_SCHEMA,
    GramLayout,
    LevelCounts,
    count_levels,
    find_longest_matches,
    get_routing_order,
)
from tagloom.llm.suffix_tree import (
    TOKENS_PER_SHARD,
    Shard,
    States,
    SuffixTree,
    group_by_shard,
    map_in_chunks,
)
from tagloom.llm.waves import process_in_waves
from tagloom.runtime.broadcasts import share

_BYTES_PER_TOKEN = 8
_RESPONSE_COLUMNS = ("word_counts", "n_pairs", "gains", "n_levels", "matches")
_SCORES_SCHEMA = "n_tokens long, n_known long, base_score double, score double"


def _build_contents_column(
    block: TokenBlock,
    pair_ids: np.ndarray,
    gram_shards: np.ndarray,
    n_rows: int,
    row_idx: int,
) -> pa.ListArray:
    """Build a list column with the block's document metadata at ``row_idx``, empty elsewhere."""
    offsets = arrays.sizes_to_offsets(block.sizes)
    fields = {
        "kept": block.rows["kept"],
        "pairs": arrays.encode_varints(arrays.delta_encode(pair_ids, offsets), offsets),
        "gram_shards": arrays.encode_varints(gram_shards, offsets),
    }
    documents = pa.StructArray.from_arrays(list(fields.values()), list(fields))
    return pa.ListArray.from_arrays(
        (np.arange(n_rows + 1) > row_idx) * len(documents), documents
    )


def _build_block_requests(
    states: States, layout: GramLayout, n_copies: int, block_no: int, block: TokenBlock
) -> pa.RecordBatch:
    nodes = states.tree.longest_suffixes(block)
    rows, _, pair_ids = states.tree.route(block.tokens, states.longest_retained[nodes])
    sort_order = arrays.stable_argsort(
        arrays.run_ids(block.sizes) * len(nodes) + pair_ids
    )
    pair_ids = pair_ids[sort_order]
    ngrams = layout.of_block(block, nodes, sort_order)
    del nodes, sort_order
    # Only retained nodes can have retained extensions, so skip n-gram lookups for the rest.
    ngrams.lengths[~states.retained[ngrams.nodes]] = 0
    ngram_rows, gram_shards = layout.route(ngrams)
    del ngrams
    for name in ("codes", "counts"):
        rows = rows.append_column(name, pa.nulls(len(rows), pa.binary()))
    rows = pa.concat_batches([rows, ngram_rows])

    replica, contents_row = (
        np.random.default_rng(block_no).integers((n_copies, len(rows))).tolist()
    )
    rows = rows.set_column(
        0, "shard", pa.array(rows["shard"].to_numpy() * n_copies + replica)
    )
    rows = rows.append_column("block", pa.repeat(block_no, len(rows)))
    contents = _build_contents_column(
        block, pair_ids, gram_shards, len(rows), contents_row
    )
    return rows.append_column("contents", contents)


def _generate_requests(
    shared: Broadcast,
    layout: Broadcast,
    n_copies: int,
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    for block_no, block in enumerate(
        blocks(batches), TaskContext.get().partitionId() << 32
    ):
        yield _build_block_requests(
            shared.value, layout.value, n_copies, block_no, block
        )


def _build_response(questions: pa.RecordBatch, **results: pa.Array) -> pa.RecordBatch:
    nulls = pa.nulls(len(questions), pa.binary())
    columns = {name: questions[name] for name in ("shard", "block")}
    columns |= {name: results.get(name, nulls) for name in _RESPONSE_COLUMNS}
    return pa.record_batch(columns | {"contents": questions["contents"]})


def _lookup_pairs(
    states: States, shard: Shard, questions: pa.RecordBatch
) -> pa.RecordBatch:
    """Return each word's count and number of pairs, and each pair's log10 gain over the root."""
    words, runs, nodes, offsets = unpack_pairs(questions)
    n_pairs = np.diff(runs)
    word_counts = shard.word_counts(words, states)
    root_probs = np.repeat(states.root_probability(word_counts), n_pairs)
    probs = shard.probabilities(
        states, np.repeat(shard.find(words), n_pairs), nodes, root_probs
    )
    word_offsets = np.searchsorted(runs, offsets)
    return _build_response(
        questions,
        word_counts=arrays.encode_varints(word_counts, word_offsets),
        n_pairs=arrays.encode_varints(n_pairs, word_offsets),
        gains=arrays.to_binary_array(
            np.log10(probs / root_probs).astype("<f4"), offsets
        ),
    )


def _lookup_ngrams(
    layout: GramLayout, stored: list[LevelCounts], questions: pa.RecordBatch
) -> pa.RecordBatch:
    """Return each n-gram's number of retained levels and the per-level counts for smoothing."""
    n_levels, matches = find_longest_matches(
        stored, layout.unpack(pa.table(questions)), layout.tree
    )
    _, offsets = arrays.decode_varints(questions["contexts"])
    return _build_response(
        questions,
        n_levels=arrays.encode_varints(n_levels, offsets),
        matches=arrays.encode_varints(
            matches.ravel(), 3 * arrays.sizes_to_offsets(n_levels)[offsets]
        ),
    )


def _lookup_shard(
    states: States,
    layout: GramLayout,
    shard_no: int,
    stored: pa.Table,
    questions: pa.Table,
) -> pa.Table:
    if shard_no < states.tree.n_shards:
        return map_in_chunks(
            partial(_lookup_pairs, states, Shard(stored, states.tree)), questions
        )
    levels = count_levels(layout.unpack(stored), layout.tree)
    return map_in_chunks(partial(_lookup_ngrams, layout, levels), questions)


def _compute_ngram_gains(
    states: States, responses: pa.RecordBatch, node_probs: np.ndarray
) -> np.ndarray:
    """Compute each n-gram's log10 probability gain from its longest retained context."""
    n_levels, _ = arrays.decode_varints(responses["n_levels"].drop_null())
    matches = arrays.decode_varints(responses["matches"].drop_null())[0].reshape(-1, 3)
    offsets = arrays.sizes_to_offsets(n_levels)
    probs = node_probs.copy()
    for level in range(n_levels.max(initial=0)):
        active = np.flatnonzero(n_levels > level)
        probs[active] = states.settings.smooth(
            *matches[offsets[active] + level].T, probs[active]
        )
    return np.log10(probs / node_probs)


def _aggregate_scores(states: States, responses: pa.Table) -> pa.Table:
    responses = responses.sort_by("shard").combine_chunks().to_batches()[0]
    word_counts, _ = arrays.decode_varints(responses["word_counts"].drop_null())
    word_ids = arrays.run_ids(
        arrays.decode_varints(responses["n_pairs"].drop_null())[0]
    )
    gains = arrays.flatten_binary(responses["gains"].drop_null())[0].copy().view("<f4")
    documents = responses["contents"].flatten()
    deltas, offsets = arrays.decode_varints(documents.field("pairs"))
    pair_ids = arrays.delta_decode(deltas, offsets)

    word_ids = word_ids[pair_ids]
    gains = gains[pair_ids].astype(np.float64)
    root_scores = np.log10(states.root_probability(word_counts))[word_ids]
    routed = get_routing_order(arrays.decode_varints(documents.field("gram_shards"))[0])
    if len(routed):
        gains[routed] += _compute_ngram_gains(
            states, responses, 10 ** (root_scores + gains)[routed]
        )

    def sum_by_document(token_values: np.ndarray, dtype: type) -> np.ndarray:
        return np.add.reduceat(token_values.astype(dtype), offsets[:-1])

    base_score = sum_by_document(root_scores, np.float64)
    scores = {
        "n_tokens": np.diff(offsets),
        "n_known": sum_by_document(word_counts[word_ids] > 0, np.int64),
        "base_score": base_score,
        "score": base_score + sum_by_document(gains, np.float64),
    }
    return pa.table(
        {
            "kept": documents.field("kept"),
            "scores": pa.record_batch(scores).to_struct_array(),
        }
    )


def _score_batch(model: SuffixTree, texts: DataFrame, n_bytes: int) -> DataFrame:
    passthrough_type = texts.schema["kept"].dataType
    tree = model.states.tree
    shard_bytes = _BYTES_PER_TOKEN * TOKENS_PER_SHARD
    n_copies = math.ceil(n_bytes / shard_bytes / tree.n_shards)
    states_bc, layout_bc = (
        share(texts.sparkSession, obj) for obj in (model.states, model.layout)
    )
    document_type = (
        StructType().add("kept", passthrough_type).add("pairs", BinaryType())
    )
    contents_type = ArrayType(document_type.add("gram_shards", BinaryType()))

    def handle_requests(key: tuple, stored: pa.Table, questions: pa.Table) -> pa.Table:
        shard_no = key[0].as_py() // n_copies
        return _lookup_shard(
            states_bc.value, layout_bc.value, shard_no, stored, questions
        )

    def aggregate_block(responses: pa.Table) -> pa.Table:
        return _aggregate_scores(states_bc.value, responses)

    # Sort deterministically so that a retried task produces the same blocks.
    ordered = ensure_parallelism(texts).sortWithinPartitions(
        xxhash64("text"), to_json("kept")
    )
    schema = StructType.fromDDL(f"{GRAMS_SCHEMA}, block long").add(
        "contents", contents_type
    )
    requests = ordered.mapInArrow(
        partial(_generate_requests, states_bc, layout_bc, n_copies), schema
    )
    replica_ids = expr(
        f"explode(sequence(shard * {n_copies}, (shard + 1) * {n_copies} - 1))"
    )
    shards = model.counts.unionByName(model.grams, allowMissingColumns=True)
    shards = shards.withColumn("shard", replica_ids)

    schema = ", ".join(
        ["shard int, block long", *(f"{name} binary" for name in _RESPONSE_COLUMNS)]
    )
    schema = StructType.fromDDL(schema).add("contents", contents_type)
    responses = (
        group_by_shard(shards, tree)
        .cogroup(group_by_shard(requests, tree))
        .applyInArrow(handle_requests, schema)
    )
    schema = (
        StructType()
        .add("kept", passthrough_type)
        .add("scores", StructType.fromDDL(_SCORES_SCHEMA))
    )
    return responses.groupBy("block").applyInArrow(aggregate_block, schema)


def score_documents(
    docs: DataFrame,
    model: SuffixTree,
    keep: Sequence[str] = ("doc_id",),
    text_col: str = "text",
) -> DataFrame:
    """Return the ``keep`` columns and language model scores for each row of ``docs``.

    ``n_tokens`` counts the words plus the end token, and ``n_known`` counts in-vocabulary tokens.
    ``score`` is the text's log10 probability, accurate to about seven digits, and ``base_score`` is
    the same using only the root (unigram) distribution. A null or empty text is a single end token.
    Null ids and duplicate rows are scored normally. Each text is scored in full by a single task,
    so task memory grows linearly with the length of a very long text.

    Scores are computed eagerly and materialized. If the corpus is larger than the training corpus,
    the shards are replicated to bound the number of lookup requests per task.
    """
    texts = docs.select(struct(*keep).alias("kept"), to_utf8(text_col).alias("text"))
    with limit_arrow_batch_size(docs.sparkSession):
        return flatten_structs(
            process_in_waves(texts, partial(_score_batch, model)), "kept", col("scores")
        )
