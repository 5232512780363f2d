"""Fit a word-level probabilistic suffix tree (Ron, Singer and Tishby, 1996).

A context is retained if it occurs at least ``min_count`` times and its next-word distribution
diverges enough from its parent's. All counts are exact. Frequency determines where they are stored:

1. The contexts that precede at least ``broadcast_share`` of all tokens are few enough to broadcast.
   Their next-word counts and the vocabulary are stored in a table, sharded by word.
2. All others are stored in a second table, sharded by context (see ``rare_contexts``).

The root uses add-one smoothing over the vocabulary plus one unknown word. Every other node
discounts its own counts and interpolates with its parent's distribution, weighted by the discounted
mass plus a prior strength. Each distribution therefore sums to one and is strictly positive.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator
from dataclasses import dataclass, replace
from functools import cached_property, partial

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import DataFrame, GroupedData
from pyspark.sql import functions as F
from pyspark.sql.functions import col, desc

from tagloom.llm import arrays
from tagloom.llm.columns import ensure_parallelism, to_utf8
from tagloom.llm.contexts import (
    PAIRS_SCHEMA,
    ContextTree,
    blocks,
    pack_pairs,
    limit_arrow_batch_size,
    unpack_pairs,
)
from tagloom.llm.rare_contexts import GRAMS_SCHEMA, GramLayout, Grams, LevelCounts
from tagloom.runtime.parallel import core_count
from tagloom.runtime.scratch import (
    drop_materialized,
    materialize,
    eager_shuffle_cleanup,
)

TOKENS_PER_SHARD = 1 << 21

_COUNTS_SCHEMA = f"{PAIRS_SCHEMA}, counts binary"
_MAX_NODES = 1 << 23
_PAIRS_PER_ROW = 1 << 14
_MAX_CODED_WORDS = 1 << 19
_QUERY_BYTES_PER_BATCH = 1 << 17


@dataclass(frozen=True)
class TreeSettings:
    """Pruning thresholds and smoothing parameters for a suffix tree.

    ``min_divergence`` is in nats, summed over a context's occurrences. ``broadcast_share`` affects
    only the execution plan, not the model.
    """

    max_depth: int = 3
    broadcast_share: float = 1e-5
    min_count: int = 5
    min_divergence: float = 2.0
    discount: float = 0.75
    strength: float = 30.0

    def __post_init__(self):
        if not (self.max_depth > 0 and 0 <= self.discount < 1 and self.strength > 0):
            raise ValueError(
                "depth and strength must be positive, and the discount in [0, 1)"
            )
        if not 2 * self.max_depth <= _MAX_NODES * self.broadcast_share:
            raise ValueError(
                f"broadcast_share allows more than {_MAX_NODES} broadcast contexts"
            )

    def smooth(
        self,
        totals: np.ndarray,
        distinct: np.ndarray,
        counts: np.ndarray,
        parent_probs: np.ndarray,
        leave_out: int = 0,
    ) -> np.ndarray:
        """Return smoothed word probabilities, given each context's total and distinct word counts.

        Set ``leave_out`` to 1 for leave-one-out estimates, which exclude the current occurrence.
        """
        distinct = distinct - leave_out * (counts == 1)
        discounted = np.maximum(counts - leave_out - self.discount, 0)
        mass = discounted + (self.strength + self.discount * distinct) * parent_probs
        return mass / (totals - leave_out + self.strength)


@dataclass(frozen=True)
class States:
    """Token count, distinct word count and retained flag for each broadcast node."""

    tree: ContextTree
    settings: TreeSettings
    totals: np.ndarray
    distinct: np.ndarray
    retained: np.ndarray | None = None

    @cached_property
    def longest_retained(self) -> np.ndarray:
        """Each node's deepest retained ancestor, itself included."""
        nodes = np.arange(len(self.tree))
        for _ in range(self.settings.max_depth):
            nodes = np.where(self.retained[nodes], nodes, self.tree.parents[nodes])
        return nodes

    def root_probability(
        self, word_counts: np.ndarray, leave_out: int = 0
    ) -> np.ndarray:
        """Return add-one smoothed unigram probabilities for the given word counts."""
        return (word_counts - leave_out + 1) / (
            self.totals[0] - leave_out + self.distinct[0] + 1
        )

    def smooth(
        self,
        nodes: np.ndarray,
        counts: np.ndarray,
        parent_probs: np.ndarray,
        leave_out: int = 0,
    ) -> np.ndarray:
        """Return smoothed probabilities for the given next-word counts at ``nodes``."""
        totals = self.totals[nodes]
        distinct = self.distinct[nodes]
        return self.settings.smooth(totals, distinct, counts, parent_probs, leave_out)


@dataclass(frozen=True)
class SuffixTree:
    """A fitted model: the broadcast states, their next-word counts, and the rare contexts.

    ``grams`` holds the next-word counts of the retained contexts that are not broadcast.
    """

    states: States
    counts: DataFrame
    layout: GramLayout
    grams: DataFrame

    @property
    def n_tokens(self) -> int:
        """The number of tokens in the training corpus."""
        return int(self.states.totals[0])


def _sum_by_key(keys: np.ndarray, counts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    if (keys[1:] > keys[:-1]).all():
        return keys, counts
    order = arrays.stable_argsort(keys)
    run_starts = arrays.run_offsets(keys[order])[:-1]
    return keys[order[run_starts]], np.add.reduceat(counts[order], run_starts)


def to_record_batch(rows: pa.Table) -> pa.RecordBatch:
    """Convert a table to a single record batch, even if it is empty."""
    return pa.record_batch([column.combine_chunks() for column in rows], rows.schema)


def map_in_chunks(
    func: Callable[[pa.RecordBatch], pa.RecordBatch], queries: pa.Table
) -> pa.Table:
    """Apply ``func`` to packed rows in small chunks, as unpacking multiplies their memory use."""
    byte_offsets = arrays.sizes_to_offsets(
        pc.binary_length(queries["contexts"]).to_numpy()
    )[:-1]
    boundaries = arrays.run_offsets(byte_offsets // _QUERY_BYTES_PER_BATCH)[
        1:-1
    ].tolist()
    chunks = map(slice, [0, *boundaries], [*boundaries, len(queries)])
    return pa.table(
        pa.concat_batches([func(to_record_batch(queries[chunk])) for chunk in chunks])
    )


class Shard:
    """Counts from rows of a single shard, aggregated by (word, node)."""

    def __init__(self, rows: pa.Table, tree: ContextTree):
        batch = to_record_batch(rows)
        pairs = unpack_pairs(batch)
        self._tree = tree
        word_ids, self.words = arrays.numbered(pairs.words)
        keys = np.repeat(word_ids, np.diff(pairs.runs)) * len(tree) + pairs.nodes
        self.keys, self.counts = _sum_by_key(
            keys, arrays.decode_varints(batch["counts"])[0]
        )

    @property
    def nodes(self) -> np.ndarray:
        """The node of each count."""
        return arrays.fast_divmod(self.keys, len(self._tree))[1]

    @property
    def word_nos(self) -> np.ndarray:
        """The index into ``words`` for each count."""
        return self.keys // len(self._tree)

    def credit_ancestors(self) -> None:
        """Roll up each count to all ancestor nodes, i.e. all suffixes of its context."""
        keys, counts = [self.keys], [self.counts]
        while (nodes := arrays.fast_divmod(keys[-1], len(self._tree))[1]).any():
            non_root = np.flatnonzero(nodes > 0)
            keys.append((keys[-1] - nodes + self._tree.parents[nodes])[non_root])
            counts.append(counts[-1][non_root])
        self.keys, self.counts = _sum_by_key(
            np.concatenate(keys), np.concatenate(counts)
        )

    @cached_property
    def _lookups(self) -> tuple[arrays.HashIndex, arrays.HashIndex, np.ndarray]:
        return (
            arrays.HashIndex(self.words),
            arrays.HashIndex(self.keys),
            np.append(self.counts, 0),
        )

    def find(self, words: np.ndarray) -> np.ndarray:
        """Return each word's index in ``self.words``, or -1 if it is missing."""
        return self._lookups[0].of(words)

    def count(self, word_ids: np.ndarray, nodes: np.ndarray | int) -> np.ndarray:
        """Return the count of each (word, node) pair."""
        _, key_index, counts = self._lookups
        return counts[key_index.of(word_ids * len(self._tree) + nodes)]

    def word_counts(self, words: np.ndarray, states: States) -> np.ndarray:
        """Return each word's total count in the corpus.

        A frequent word can span several shards, so its local count may be incomplete. It is also a
        context, and each occurrence precedes one token, so its node's total is used instead.
        """
        word_nodes = self._tree.nodes_of_words(words)
        return np.where(
            word_nodes > 0, states.totals[word_nodes], self.count(self.find(words), 0)
        )

    def probabilities(
        self,
        states: States,
        word_ids: np.ndarray,
        nodes: np.ndarray,
        root_probs: np.ndarray,
        leave_out: int = 0,
    ) -> np.ndarray:
        """Return P(word | node) for each pair, smoothing recursively from ``root_probs``."""
        non_root = np.flatnonzero(nodes)
        if not len(non_root):
            return root_probs
        word_ids = word_ids[non_root]
        nodes = nodes[non_root]
        probs = root_probs.copy()
        parents = self._tree.parents[nodes]
        parent_probs = self.probabilities(
            states, word_ids, parents, root_probs[non_root], leave_out
        )
        probs[non_root] = states.smooth(
            nodes, self.count(word_ids, nodes), parent_probs, leave_out
        )
        return probs


def _find_frequent_in_blocks(
    settings: TreeSettings, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for block in blocks(batches):
        n_tokens = len(block.tokens)
        names = ["key", "parent", "depth", "n"]
        yield pa.record_batch([[0], [0], [0], [n_tokens]], names)
        parent_keys = np.zeros_like(block.tokens)
        positions = np.arange(n_tokens)
        for depth, prev_tokens in enumerate(
            block.earlier_tokens(settings.max_depth), 1
        ):
            keys = arrays.splitmix64(parent_keys ^ prev_tokens[positions])
            counts = np.bincount(group_ids := arrays.HashIndex(keys).of_own())
            is_frequent = counts >= n_tokens * settings.broadcast_share / 2
            frequent = np.flatnonzero(is_frequent)
            key = keys[frequent].view(np.int64)
            parent = parent_keys[frequent].view(np.int64)
            yield pa.record_batch(
                [key, parent, np.full_like(frequent, depth), counts[frequent]], names
            )
            # Apriori pruning: only a frequent context can have frequent extensions.
            to_extend = np.flatnonzero(is_frequent[group_ids])
            parent_keys = keys[to_extend]
            positions = positions[to_extend]


def _find_frequent_contexts(texts: DataFrame, settings: TreeSettings) -> ContextTree:
    """Find a superset of the frequent contexts, with at most ``2 / broadcast_share`` per depth.

    Each block emits the contexts that reach half of ``broadcast_share`` locally. A context is thus
    undercounted by less than half that share of the corpus, so the global threshold is lowered by
    this margin to avoid false negatives.
    """
    schema = "key long, parent long, depth long, n long"
    context_counts = texts.mapInArrow(
        partial(_find_frequent_in_blocks, settings), schema
    )
    context_counts = context_counts.groupBy("key", "parent", "depth").agg(
        F.sum("n").alias("n")
    )
    context_counts = materialize(context_counts, "contexts")
    n_tokens = sum(row.n for row in context_counts.where("depth = 0").collect())
    threshold = max(settings.min_count, n_tokens * settings.broadcast_share)
    is_candidate = col("n") >= threshold - n_tokens * settings.broadcast_share / 2
    candidates = context_counts.where(is_candidate & (col("depth") > 0)).toArrow()
    drop_materialized(context_counts)

    candidates = candidates.sort_by([("n", "descending"), ("key", "ascending")])
    key, parent, depth, n = (np.append(0, column.to_numpy()) for column in candidates)
    n_shards = max(
        core_count(texts.sparkSession), math.ceil(n_tokens / TOKENS_PER_SHARD)
    )
    parents = pd.Index(key).get_indexer(parent)
    return ContextTree(
        key.view(np.uint64), parents, depth, n / max(n_tokens, 1), n_shards
    )


def _count_pairs(
    tree: Broadcast, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for block in blocks(batches):
        rows, offsets, pair_ids = tree.value.route(
            block.tokens, tree.value.longest_suffixes(block)
        )
        yield rows.append_column(
            "counts", arrays.encode_varints(np.bincount(pair_ids), offsets)
        )


def _count_next_words(texts: DataFrame, tree: Broadcast) -> DataFrame:
    def merge_counts(rows: pa.Table) -> pa.Table:
        shard = Shard(rows, tree.value)
        shard.credit_ancestors()
        shard_ids = np.full(len(shard.keys), rows["shard"][0].as_py())
        row_ids = np.arange(len(shard.keys)) // _PAIRS_PER_ROW
        packed, offsets = pack_pairs(
            shard_ids, shard.words[shard.word_nos], shard.nodes, row_ids
        )
        return pa.table(
            packed.append_column("counts", arrays.encode_varints(shard.counts, offsets))
        )

    partial_counts = texts.mapInArrow(partial(_count_pairs, tree), _COUNTS_SCHEMA)
    merged = group_by_shard(partial_counts, tree.value).applyInArrow(
        merge_counts, _COUNTS_SCHEMA
    )
    return materialize(merged, "next-word-counts")


def group_by_shard(rows: DataFrame, tree: ContextTree) -> GroupedData:
    """Repartition and group by shard. Each task gets one word shard or a few n-gram shards."""
    return rows.repartitionById(tree.n_shards, "shard").groupBy("shard")


def _sum_by_node(
    counts: DataFrame, tree: Broadcast, metrics_fn, n_metrics: int
) -> np.ndarray:
    """Apply ``metrics_fn`` to each shard and sum the resulting per-node arrays across shards."""
    names = [f"sum_{i}" for i in range(n_metrics)]

    def aggregate_shard(rows: pa.Table) -> pa.Table:
        sums = np.array(metrics_fn(Shard(rows, tree.value)), np.float64)
        nodes = np.flatnonzero(sums.any(axis=0))
        return pa.table([nodes, *sums[:, nodes]], ["node", *names])

    schema = ", ".join(["node long", *(f"{name} double" for name in names)])
    totals = (
        group_by_shard(counts, tree.value)
        .applyInArrow(aggregate_shard, schema)
        .groupBy("node")
        .sum(*names)
    )
    nodes, *columns = (column.to_numpy() for column in totals.toArrow())
    sums = np.zeros((n_metrics, len(tree.value)))
    sums[:, nodes] = columns
    return sums


def _sizes(tree: Broadcast, shard: Shard) -> tuple[np.ndarray, np.ndarray]:
    """Count tokens and distinct words per node.

    The root's distinct count excludes words that may span several shards.
    """
    n_nodes, nodes = len(tree.value), shard.nodes
    distinct = np.bincount(nodes, minlength=n_nodes)
    distinct[0] = np.count_nonzero(tree.value.nodes_of_words(shard.words) < 0)
    return np.bincount(nodes, shard.counts, n_nodes), distinct


def _compute_divergences(shared: Broadcast, shard: Shard) -> tuple[np.ndarray]:
    """Compute each node's Kullback-Leibler divergence from its parent, weighted by its count.

    Uses leave-one-out probabilities. With a large vocabulary, the plug-in estimate would make any
    sparse sample look divergent.
    """
    states, nodes = shared.value, shard.nodes
    tree, gains = states.tree, np.zeros(len(nodes))
    probs = states.root_probability(shard.word_counts(shard.words, states), 1)[
        shard.word_nos
    ]
    for depth in range(1, states.settings.max_depth + 1):
        idx = np.flatnonzero(tree.depths[nodes] == depth)
        parent_idx = np.searchsorted(
            shard.keys, shard.keys[idx] - nodes[idx] + tree.parents[nodes[idx]]
        )
        probs[idx] = states.smooth(nodes[idx], shard.counts[idx], probs[parent_idx], 1)
        gains[idx] = shard.counts[idx] * np.log(probs[idx] / probs[parent_idx])
    return (np.bincount(nodes, gains, len(tree)),)


def _find_frequent_words(counts: DataFrame, shared: Broadcast) -> np.ndarray:
    """Return the words to dictionary-encode, in descending order of frequency."""

    def select_top_words(rows: pa.Table) -> pa.Table:
        states = shared.value
        shard = Shard(rows, states.tree)
        n = shard.word_counts(shard.words, states)
        top = np.argsort(-n, kind="stable")[
            : math.ceil(_MAX_CODED_WORDS / states.tree.n_shards)
        ]
        return pa.table({"word": shard.words[top].view(np.int64), "n": n[top]})

    top_words = group_by_shard(counts, shared.value.tree).applyInArrow(
        select_top_words, "word long, n long"
    )
    top_words = top_words.orderBy(desc("n"), "word").limit(_MAX_CODED_WORDS).toArrow()
    return pd.unique(top_words["word"].to_numpy()).view(np.uint64)


def _prune_grams(states: States, grams: Grams, probs: np.ndarray) -> Grams:
    """Truncate each n-gram in a shard to its longest retained context.

    Divergence is measured as in ``_compute_divergences``. ``probs`` initially holds the
    leave-one-out probability of each n-gram's word at its node, and is updated in place.
    """
    settings, level_results = states.settings, []
    for length, (idx, keys) in enumerate(grams.levels(states.tree), 1):
        level = LevelCounts(keys, grams.words[idx], grams.counts[idx])
        parent_probs = probs[idx]
        context_ids = level.context_nos
        counts = level.counts[level.pair_nos]
        level_probs = settings.smooth(
            level.totals[context_ids],
            level.distinct[context_ids],
            counts,
            parent_probs,
            1,
        )
        divergences = np.bincount(
            context_ids, grams.counts[idx] * np.log(level_probs / parent_probs)
        )
        level_results.append(
            (length, idx, context_ids, divergences >= settings.min_divergence)
        )
        probs[idx] = level_probs

    lengths = np.zeros_like(grams.lengths)
    for length, idx, context_ids, retained in reversed(level_results):
        # Also retain every suffix of a retained context, with all its occurrences.
        retained[context_ids[lengths[idx] > 0]] = True
        lengths[idx] = np.maximum(lengths[idx], length * retained[context_ids])
    return grams.shortened(lengths)


def _build_retained_grams(
    texts: DataFrame, counts: DataFrame, shared: Broadcast, layout: Broadcast
) -> DataFrame:
    """Prune the contexts outside the broadcast tree and materialize the retained n-grams.

    Pruning is local to an n-gram shard, except that it needs the words' probabilities at the
    broadcast nodes. Each shard therefore materializes its candidates and queries the word shards
    for those probabilities. The first output row of each shard also holds that shard's part of the
    n-gram filter, in ``screen``.
    """

    def route_grams(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in blocks(batches):
            grams = layout.value.of_block(
                block, shared.value.tree.longest_suffixes(block)
            )
            yield layout.value.route(grams)[0]

    def pack_grams(grams: Grams, order: np.ndarray, shard: int) -> pa.Table:
        row_ids = np.arange(len(order)) // _PAIRS_PER_ROW
        return pa.table(
            layout.value.pack(np.full(len(row_ids), shard), grams, order, row_ids)
        )

    def build_queries(rows: pa.Table) -> pa.Table:
        """Return the probability queries and the candidates, sorted to match the responses."""
        states, shard = shared.value, rows["shard"][0]
        grams = layout.value.unpack(rows).seen_at_least(
            states.settings.min_count, states.tree
        )
        queries, _, pair_ids = states.tree.route(grams.words, grams.nodes)
        queries = pa.table(
            queries.append_column("sender", pa.repeat(shard, len(queries)))
        )
        packed = pack_grams(grams, arrays.stable_argsort(pair_ids), shard.as_py())
        packed = packed.append_column(
            "sender", pa.array(np.arange(len(packed), dtype=np.int32))
        )
        return pa.concat_tables([packed, queries], promote_options="default")

    def predict(shard: Shard, queries: pa.RecordBatch) -> pa.RecordBatch:
        states, (words, runs, nodes, offsets) = shared.value, unpack_pairs(queries)
        run_ids = arrays.run_ids(np.diff(runs))
        root_probs = states.root_probability(shard.word_counts(words, states), 1)[
            run_ids
        ]
        probs = shard.probabilities(
            states, shard.find(words)[run_ids], nodes, root_probs, 1
        )
        probs = arrays.to_binary_array(probs.astype("<f8"), offsets)
        return pa.record_batch(
            {"shard": queries["sender"], "sender": queries["shard"], "found": probs}
        )

    def run_queries(rows: pa.Table, queries: pa.Table) -> pa.Table:
        return map_in_chunks(partial(predict, Shard(rows, shared.value.tree)), queries)

    def prune_shard(rows: pa.Table, responses: pa.Table) -> pa.Table:
        grams = layout.value.unpack(rows.sort_by("sender"))
        prob_bytes, _ = arrays.flatten_binary(
            responses.sort_by("sender")["found"].combine_chunks()
        )
        pair_ids = arrays.run_ids(np.diff(arrays.run_offsets(grams.words, grams.nodes)))
        grams = _prune_grams(
            shared.value, grams, prob_bytes.copy().view("<f8")[pair_ids]
        )
        packed = pack_grams(
            grams, np.arange(len(grams.nodes)), rows["shard"][0].as_py()
        )
        filters = [layout.value.screen_of(grams), *[None] * len(packed)][: len(packed)]
        return packed.append_column("screen", pa.array(filters, pa.binary()))

    tree = shared.value.tree
    staged = group_by_shard(
        texts.mapInArrow(route_grams, GRAMS_SCHEMA), tree
    ).applyInArrow(build_queries, f"{GRAMS_SCHEMA}, sender int")
    staged = materialize(staged, "candidates")
    query_groups = group_by_shard(
        staged.where("codes IS NULL").drop("codes", "counts"), tree
    )
    schema = "shard int, sender int, found binary"
    responses = group_by_shard(
        group_by_shard(counts, tree)
        .cogroup(query_groups)
        .applyInArrow(run_queries, schema),
        tree,
    )
    # Assign fresh column ids, as both sides of the cogroup derive from the same DataFrame.
    candidates = group_by_shard(
        staged.where("codes IS NOT NULL").toDF(*staged.columns), tree
    )
    retained = candidates.cogroup(responses).applyInArrow(
        prune_shard, f"{GRAMS_SCHEMA}, screen binary"
    )
    grams = materialize(retained, "grams")
    drop_materialized(staged)
    return grams


def _with_gram_filter(layout: GramLayout, grams: DataFrame) -> GramLayout:
    if not layout.screen_bytes:
        return layout
    parts = grams.select("shard", "screen").dropna().toArrow()
    content, _ = arrays.flatten_binary(parts["screen"].combine_chunks())
    gram_filter = np.zeros((layout.n_shards, layout.screen_bytes), np.uint8)
    gram_filter[parts["shard"].to_numpy() - layout.tree.n_shards] = content.reshape(
        -1, gram_filter.shape[1]
    )
    return replace(layout, screen=gram_filter)


def _find_extended_nodes(grams: DataFrame, layout: Broadcast) -> np.ndarray:
    """Return the broadcast nodes whose context is extended by at least one of ``grams``."""

    def extract_nodes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        extended = np.zeros(len(layout.value.tree), bool)
        for batch in batches:
            for row_slice in arrays.slice_by_bytes(batch["codes"], TOKENS_PER_SHARD):
                extended[layout.value.unpack(pa.table(batch[row_slice])).nodes] = True
        yield pa.record_batch({"node": np.flatnonzero(extended)})

    return (
        grams.mapInArrow(extract_nodes, "node long")
        .distinct()
        .toArrow()["node"]
        .to_numpy()
    )


def _fit(texts: DataFrame, settings: TreeSettings) -> SuffixTree:
    sc = texts.sparkSession.sparkContext
    tree = _find_frequent_contexts(texts, settings)
    tree_bc = sc.broadcast(tree)
    counts = _count_next_words(texts, tree_bc)

    sizes = _sum_by_node(counts, tree_bc, partial(_sizes, tree_bc), 2)
    totals, distinct = sizes.astype(np.int64)
    distinct[0] += np.count_nonzero(tree.depths == 1)
    states = States(tree, settings, totals, distinct)
    states_bc = sc.broadcast(states)
    (divergence,) = _sum_by_node(
        counts, tree_bc, partial(_compute_divergences, states_bc), 1
    )

    layout = GramLayout(
        tree, settings.max_depth, _find_frequent_words(counts, states_bc)
    )
    layout_bc = sc.broadcast(layout)
    grams = _build_retained_grams(texts, counts, states_bc, layout_bc)

    retained = (totals >= settings.min_count) & (divergence >= settings.min_divergence)
    retained[0] = True
    retained[_find_extended_nodes(grams, layout_bc)] = True
    for _ in range(settings.max_depth):
        retained[tree.parents[retained]] = True
    for broadcast in (tree_bc, states_bc, layout_bc):
        broadcast.destroy()
    layout = _with_gram_filter(layout, grams)
    return SuffixTree(
        replace(states, retained=retained), counts, layout, grams.drop("screen")
    )


def fit_suffix_tree(
    docs: DataFrame, text_col: str = "text", settings: TreeSettings = TreeSettings()
) -> SuffixTree:
    """Fit a suffix tree on all tokens in ``docs``.

    A context is retained if it meets the thresholds in ``settings``, or is a suffix of one that
    does. A null or empty text counts as one end token, and rows are not deduplicated. Empty input
    produces a root-only model that assigns probability 1 to every word.
    """
    with eager_shuffle_cleanup(docs.sparkSession), limit_arrow_batch_size(
        docs.sparkSession
    ):
        return _fit(
            ensure_parallelism(docs.select(to_utf8(text_col).alias("text"))), settings
        )
