"""Tests for sharded suffix tree scoring against a token-by-token reference implementation."""

import math
import random
import tracemalloc
from collections import Counter, defaultdict
from dataclasses import replace
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import pytest

from tagloom.llm import arrays, lm_scoring, queries, waves
from tagloom.llm.contexts import TokenBlock, ContextTree, blocks
from tagloom.llm.lm_scoring import score_documents
from tagloom.llm.rare_contexts import GramLayout, get_routing_order
from tagloom.llm.suffix_tree import TreeSettings, fit_suffix_tree
from tests.llm.corpus import (
    CONFLICTING_COLUMNS,
    EDGE_CASE_ROWS,
    preserves_extra_columns,
    documents,
    generate_prose,
)
from tests.support import assert_rows, records, collect_sorted

SETTINGS = TreeSettings(broadcast_share=4e-4)


class ReferenceTree:
    """In-memory reference suffix tree. Contexts are tuples with the most recent token first."""

    def __init__(self, texts):
        self.after = defaultdict(Counter)
        for history, token in (step for text in texts for step in self.steps(text)):
            for depth in range(len(history) + 1):
                self.after[history[:depth]][token] += 1
        self.totals = {
            context: counts.total() for context, counts in self.after.items()
        }
        min_count = SETTINGS.min_count
        self.candidates = [
            context for context, n in self.totals.items() if context and n >= min_count
        ]
        divergent = [
            c for c in self.candidates if self.divergence(c) >= SETTINGS.min_divergence
        ]
        self.retained = {()} | {
            c[:depth] for c in divergent for depth in range(1, len(c) + 1)
        }

    @staticmethod
    def steps(text):
        history = (None,) * SETTINGS.max_depth
        for token in [*(text or "").encode().lower().split(), None]:
            yield history, token
            history = (token, *history[:-1])

    def probability(self, context, token, n_held_out=0):
        counts = self.after[context]
        count = counts[token] - n_held_out
        total = self.totals[context] - n_held_out
        if not context:
            return (count + 1) / (total + len(counts) + 1)
        discount_mass = SETTINGS.discount * (len(counts) - (n_held_out and not count))
        backoff_prob = self.probability(context[:-1], token, n_held_out)
        mass = (
            max(count - SETTINGS.discount, 0)
            + (SETTINGS.strength + discount_mass) * backoff_prob
        )
        return mass / (total + SETTINGS.strength)

    def divergence(self, context):
        return sum(
            n
            * math.log(
                self.probability(context, t, 1) / self.probability(context[:-1], t, 1)
            )
            for t, n in self.after[context].items()
        )

    def scores(self, text):
        token_stats = []
        for history, token in self.steps(text):
            while history not in self.retained:
                history = history[:-1]
            log_probs = (
                math.log10(self.probability(state, token)) for state in ((), history)
            )
            token_stats.append((1, token in self.after[()], *log_probs))
        return [sum(column) for column in zip(*token_stats)]


@pytest.fixture(scope="module")
def corpus():
    rng = random.Random(0)
    phrases = ["one two three GO", "zero two three stop", "the the the the"]
    texts = (
        f"{generate_prose(n, 20)} {rng.choice(phrases)} {generate_prose(-n, 9)}"
        for n in range(400)
    )
    return [*enumerate(texts, 10), *EDGE_CASE_ROWS]


@pytest.fixture(scope="module")
def trees(spark, corpus):
    model = fit_suffix_tree(documents(spark, corpus), settings=SETTINGS)
    return model, ReferenceTree(text for _, text in corpus)


def retained_by_depth(model):
    tree = model.states.tree
    depth_counts = Counter(tree.depths[model.states.retained].tolist())
    grams = model.layout.unpack(model.grams.toArrow())
    for level, (indices, keys) in enumerate(grams.levels(tree), 1):
        depths = tree.depths[grams.nodes[indices]] + level
        depth_counts.update(dict(zip(keys.tolist(), depths.tolist())).values())
    return depth_counts


def test_only_divergent_contexts_are_retained(trees):
    model, reference = trees
    assert retained_by_depth(model) == Counter(map(len, reference.retained))
    assert (b"three", b"two", b"zero") in reference.retained
    assert len(reference.retained) < len(reference.candidates) / 2


def test_rare_context_is_retained_regardless_of_corpus_size(spark):
    filler = [(n, "la " * 50_000) for n in range(40)]
    rare = [(n, "la open sesame") for n in range(100, 100 + SETTINGS.min_count)]
    too_rare = [(n, "la close barley") for n in range(200, 199 + SETTINGS.min_count)]
    model = fit_suffix_tree(documents(spark, filler + rare + too_rare))
    reference = ReferenceTree(text for _, text in filler + rare + too_rare)
    assert (b"open",) in reference.retained and (b"close",) not in reference.retained
    for row in records(
        score_documents(documents(spark, rare + too_rare), model, ["text"])
    ):
        assert row["score"] == pytest.approx(reference.scores(row["text"])[-1], 1e-6)


@pytest.mark.parametrize("share", [1e-6, 0.01, 1.0])
def test_scores_are_independent_of_broadcast_share(spark, corpus, trees, share):
    docs = documents(spark, corpus)
    reference = trees[1]
    model = fit_suffix_tree(docs, settings=TreeSettings(broadcast_share=share))
    assert retained_by_depth(model) == Counter(map(len, reference.retained))
    for row in records(score_documents(docs, model, ["text"])):
        assert row["score"] == pytest.approx(reference.scores(row["text"])[-1], 1e-6)


def test_distributions_sum_to_one(trees):
    _, reference = trees
    for context in reference.retained:
        tokens = [*reference.after[()], b"unknown"]
        assert sum(
            reference.probability(context, token) for token in tokens
        ) == pytest.approx(1)


@pytest.mark.parametrize("tokens_per_shard", [1 << 21, 1500])
def test_scores_match_reference_on_edge_cases_and_unseen_texts(
    spark, corpus, trees, monkeypatch, tokens_per_shard
):
    monkeypatch.setattr(lm_scoring, "TOKENS_PER_SHARD", tokens_per_shard)
    model, reference = trees
    texts = [
        *corpus,
        (7, "one two three stop"),
        (8, "words never seen"),
        (9, generate_prose(999, 300)),
    ]
    rows = records(
        score_documents(
            documents(spark, texts), model, ["doc_id", "text", *CONFLICTING_COLUMNS]
        )
    )
    assert Counter((row["doc_id"], row["text"]) for row in rows) == Counter(texts)
    assert preserves_extra_columns(rows)
    for row in rows:
        *expected, score = reference.scores(row["text"])
        assert [row["n_tokens"], row["n_known"], row["base_score"]] == pytest.approx(
            expected, 1e-11
        )
        assert row["score"] == pytest.approx(score, 1e-6)


def test_prefilter_reduces_lookups_and_neither_prefilter_nor_waves_change_scores(
    spark, corpus, trees, monkeypatch
):
    model, docs = trees[0], documents(spark, corpus)
    unfiltered_model = replace(model, layout=replace(model.layout, screen=None))
    (block,) = blocks([pa.record_batch({"text": [generate_prose(999, 300).encode()]})])
    grams = model.layout.of_block(block, model.states.tree.longest_suffixes(block))
    n_filtered, n_unfiltered = (
        sum(m.layout.route(grams)[1] > 0) for m in (model, unfiltered_model)
    )
    assert n_filtered < n_unfiltered / 4

    expected = collect_sorted(score_documents(docs, model, ["doc_id", "text"]))
    monkeypatch.setattr(waves, "_MIN_BYTES_PER_CORE", 1)
    monkeypatch.setattr(waves, "_MAX_WAVES", 2)
    assert_rows(score_documents(docs, unfiltered_model, ["doc_id", "text"]), expected)


def test_contexts_improve_scores_on_held_out_documents(spark, medium_dir):
    rows = records(queries.language_model_scores(spark, medium_dir))
    held_out = [row for row in rows if row["held_out"]]
    assert sum(row["score"] > row["base_score"] for row in held_out) > 0.85 * len(
        held_out
    )
    n_train_tokens = sum(row["n_tokens"] for row in rows if not row["held_out"])
    assert {row["train_tokens"] for row in rows} == {n_train_tokens}


def test_empty_tables(spark, trees):
    assert records(score_documents(documents(spark, []), trees[0])) == []
    empty_model = fit_suffix_tree(documents(spark, []))
    row = score_documents(documents(spark, [(1, "a b")]), empty_model).first()
    assert (empty_model.n_tokens, row.n_tokens, row.n_known, row.score) == (0, 3, 0, 0)


def test_ngram_packing_uses_bounded_memory_and_round_trips():
    tokens = np.random.default_rng(0).integers(1, 50_000, 400_000).astype(np.uint64)
    root = np.zeros(1, np.int64)
    tree = ContextTree(root.view(np.uint64), root, root, root, n_shards=8)
    layout = GramLayout(tree, 3, np.arange(1, 40_000, dtype=np.uint64))
    grams = layout.of_block(
        TokenBlock(None, np.full(400, 1000), tokens), root.repeat(len(tokens))
    )
    tracemalloc.start()
    try:
        rows, routes = layout.route(grams)
        _, peak = tracemalloc.get_traced_memory()
    finally:
        tracemalloc.stop()
    assert peak < 2 * sum(column.nbytes for column in grams)
    assert len(rows) == layout.n_shards
    expected = grams.take(get_routing_order(routes))
    actual = layout.unpack(pa.table(rows))
    assert len(actual.words) == len(tokens) and np.array_equal(
        actual.words, expected.words
    )
    for lag in range(3):
        assert np.array_equal(
            actual.history[actual.starts + lag], expected.history[expected.starts + lag]
        )


@pytest.mark.parametrize("of_grams", [False, True])
def test_shard_lookup_decodes_requests_in_bounded_memory(corpus, trees, of_grams):
    model = trees[0]
    texts = [(text or "").encode() for _, text in corpus]
    (block,) = blocks([pa.record_batch({"kept": range(len(texts)), "text": texts})])
    shard_id = of_grams * model.states.tree.n_shards
    in_shard = pc.field("shard") == shard_id
    requests = pa.table(
        lm_scoring._build_block_requests(model.states, model.layout, 1, 0, block)
    ).filter(in_shard)
    shard_table = (model.grams if of_grams else model.counts).toArrow().filter(in_shard)
    lookup = partial(
        lm_scoring._lookup_shard, model.states, model.layout, shard_id, shard_table
    )
    expected, peaks = lookup(requests), []
    for n_bytes in (1 << 18, 1 << 21):
        n_rows = n_bytes // len(requests["contexts"][0].as_py())
        repeated_requests = pa.concat_tables([requests] * n_rows)
        tracemalloc.start()
        try:
            actual = lookup(repeated_requests)
            peaks.append(tracemalloc.get_traced_memory()[1])
        finally:
            tracemalloc.stop()
        assert actual.equals(pa.concat_tables([expected] * n_rows))
    assert peaks[1] < 1.5 * peaks[0]


def test_small_batches_coalesce_into_same_block_as_single_batch(corpus):
    texts = [(text or "").encode() for _, text in corpus]
    batch = pa.record_batch({"kept": range(len(texts)), "text": texts})
    (expected,) = blocks([batch])
    (coalesced,) = blocks(
        batch.slice(start, 7) for start in range(0, len(batch) + 7, 7)
    )
    assert coalesced.rows == expected.rows and all(
        map(np.array_equal, coalesced[1:], expected[1:])
    )


def test_words_differing_in_any_byte_or_length_get_distinct_tokens():
    words = [b"\0" * length for length in range(1, 42)]
    words += [
        word[:pos] + b"a" + word[pos + 1 :]
        for word in words
        for pos in range(len(word))
    ]
    texts = [b" ".join(words), b"", b"\r\v" + b"\t\n".join(words).upper()]
    (block,) = blocks([pa.record_batch({"text": texts})])
    lowercase, empty, uppercase = np.split(block.tokens, np.cumsum(block.sizes)[:-1])
    assert len(set(lowercase)) == len(lowercase) == len(words) + 1
    assert np.array_equal(lowercase, uppercase) and empty.tolist() == [lowercase[-1]]


@pytest.mark.parametrize("scale", [1, 1 << 57])
def test_argsort_and_unique_match_numpy_for_small_and_large_keys(scale):
    keys = np.random.default_rng(0).integers(50, size=1000) * scale
    assert np.array_equal(arrays.stable_argsort(keys), np.argsort(keys, kind="stable"))
    assert all(
        map(
            np.array_equal,
            arrays.unique_with_inverse(keys),
            np.unique(keys, return_inverse=True),
        )
    )


@pytest.mark.parametrize("n_keys", [0, 1, 256, 70_000])
def test_hash_index_finds_only_indexed_keys_at_consistent_positions(n_keys):
    probe_keys = arrays.splitmix64(np.arange(100_000, dtype=np.uint64))
    keys = np.random.default_rng(0).choice(probe_keys, n_keys)
    index = arrays.HashIndex(keys)
    positions = index.of(probe_keys)
    is_key = np.isin(probe_keys, keys)
    assert (positions[~is_key] == -1).all() and np.array_equal(
        keys[positions[is_key]], probe_keys[is_key]
    )
    assert np.array_equal(index.of_own(), index.of(keys))
    for input_keys in (keys, np.sort(keys)):
        expected = np.unique(input_keys, return_inverse=True)[::-1]
        assert all(map(np.array_equal, arrays.numbered(input_keys), expected))


@pytest.mark.parametrize("n_bits", [7, 28, 29, 62])
def test_varints_use_one_byte_per_seven_bits_and_round_trip(n_bits):
    boundaries = [
        (1 << bits) - delta for bits in range(n_bits + 1) for delta in (1, 0)
    ][:-1]
    values = np.tile(boundaries, 2000)
    offsets = np.array([0, 0, 1, 1, 2000]) * len(boundaries)
    encoded = arrays.encode_varints(values, offsets)
    assert len(encoded[1].as_py()) == sum(
        max(1, math.ceil(n.bit_length() / 7)) for n in boundaries
    )
    assert all(map(np.array_equal, arrays.decode_varints(encoded), (values, offsets)))
