"""Tests for hard negative mining, comparing the pruned secondary sort with a full sort."""

import math
import random
import tracemalloc

import numpy as np
import pytest
from hypothesis import given
from hypothesis import strategies as st
from pyspark.sql.functions import col

from tagloom.llm import leaders
from tagloom.llm.hard_negatives import (
    MiningConfig,
    emit_negatives,
    mine_hard_negatives,
    pack_keys,
)
from tagloom.llm.leaders import HIGHEST, LOWEST, TopKBuffer
from tests.llm.corpus import CONFLICTING_COLUMNS
from tests.support import assert_rows, table, collect_sorted

VECTORS_SCHEMA = "vec_id long, embedding array<double>, label string"
LONGS = st.integers(LOWEST, HIGHEST)


def _random_vectors(seed, count, levels):
    rng = random.Random(seed)
    return [
        (n - 40, [rng.randint(-levels, 2 * levels) / levels for _ in range(4)], label)
        for n, label in enumerate(rng.choices("abcd", (9, 3, 1, 0.1), k=count))
    ]


EDGE_CASE_VECTORS = [
    (1000, None, "a"),
    (1010, [1.0, None, 1.0, 1.0], "a"),
    (1020, [math.nan, 1.0, 1.0, 1.0], "b"),
    (1030, [math.inf, 1.0, 1.0, 1.0], "b"),
    (1040, [2.0] * 4, None),
    (None, [2.0] * 4, "b"),
    (1050, [], "b"),
    (1060, [0.0] * 4, "c"),
    (1070, [1.5, -0.001], "b"),
    (1080, [1.0] * 5000, "c"),
    (1090, [-1.0] * 4, "e"),
    (1091, [1.0] * 4, "e"),
    (1100, [1.0] * 4, "alone"),
    *[(1110, [1.0, 2.0, 1.0, 1.5], "b")] * 3,
    (1110, [2.0, 2.0, 1.0, 1.5], "c"),
    (LOWEST, [1.0, 2.0, 1.0, 1.0], "c"),
    (HIGHEST, [1.0, 2.0, 1.0, 1.0], "c"),
]


def reference_triplets(rows, config):
    valid_rows = {
        (vec_id, tuple(math.floor(config.scale * x) for x in vector), label)
        for vec_id, vector, label in rows
        if None not in (vec_id, vector, label)
        and all(x is not None and math.isfinite(x) for x in vector)
    }
    for anchor_id, anchor, anchor_label in (
        row for row in valid_rows if row[0] % 10 == 0
    ):
        scored = {
            (
                max(LOWEST, min(HIGHEST, sum(a * x for a, x in zip(anchor, vector)))),
                n,
                label == anchor_label,
            )
            for n, vector, label in valid_rows
            if n != anchor_id
        }
        ranked = sorted(scored, key=lambda pair: (-pair[0], pair[1]))
        for positive_score, positive_id, _ in [pair for pair in ranked if pair[2]][
            : config.n_positives
        ]:
            low, high = (
                config.min_percent * positive_score,
                config.max_percent * positive_score,
            )
            negatives = [
                pair for pair in ranked if not pair[2] and low <= 100 * pair[0] <= high
            ]
            for rank, (score, negative_id, _) in enumerate(
                negatives[: config.n_negatives], 1
            ):
                yield anchor_id, positive_id, rank, negative_id, positive_score, score


def _mine_triplets(spark, rows, config=MiningConfig(), **options):
    extra_columns = (
        f"'mine' AS {name}"
        for name in (*CONFLICTING_COLUMNS, "vector", "score", "slot")
    )
    vectors = table(spark, VECTORS_SCHEMA, rows).selectExpr("*", *extra_columns)
    return mine_hard_negatives(vectors, col("vec_id") % 10 == 0, config, **options)


@pytest.mark.parametrize(
    ("levels", "mining", "max_anchor_bytes"),
    [
        (1000, MiningConfig(), 1 << 30),
        (1, MiningConfig(), 1 << 30),
        (2, MiningConfig(2, 3, 0, 100, 4), 30_000),
    ],
    ids=["few ties", "many ties", "several lots"],
)
def test_triplets_match_reference(spark, levels, mining, max_anchor_bytes):
    rows = _random_vectors(levels, 1500, levels) + EDGE_CASE_VECTORS
    expected = list(reference_triplets(rows, mining))
    assert len(expected) > 500
    assert_rows(
        _mine_triplets(spark, rows, mining, max_anchor_bytes=max_anchor_bytes), expected
    )


def test_large_dot_products_are_exact_or_clamped_to_int64(spark):
    values = [1.0, 3e5 + 0.7, 2e6 + 0.3, 4e6 + 0.1, 5e6 + 0.9, 1e13, 2e13, 1e300]
    rows = [
        (5 * n, [value, 1 / 3], "ab"[n % 3 == 0]) for n, value in enumerate(3 * values)
    ]
    expected = list(reference_triplets(rows, MiningConfig(n_positives=12)))
    assert any(2**53 < row[5] < HIGHEST for row in expected)
    assert_rows(_mine_triplets(spark, rows, MiningConfig(n_positives=12)), expected)


@pytest.mark.parametrize(
    "rows", [[], EDGE_CASE_VECTORS[:6], [(1, [1.0], "a"), (2, [1.0], "b")]]
)
def test_returns_no_rows_without_valid_anchors(spark, rows):
    assert collect_sorted(_mine_triplets(spark, rows)) == []


@given(st.lists(st.tuples(st.integers(0, 2), LONGS, st.booleans(), LONGS), min_size=1))
def test_keys_sort_by_anchor_descending_score_role_and_id(pairs):
    pairs.sort(key=lambda pair: (pair[0], -pair[1], *pair[2:]))
    anchor_indices, scores, roles, ids = (
        np.array(column, np.int64) for column in zip(*pairs)
    )
    keys = pack_keys(anchor_indices, -anchor_indices, scores, roles, ids).tolist()
    assert keys == sorted(keys)


def test_anchor_with_many_pairs_is_streamed_in_constant_memory():
    def generate_pairs():
        for start in range(0, 50_000, 100):
            ids = np.arange(start, start + 100)
            keys = pack_keys(0 * ids, 0 * ids - 1, 50_000 - ids, ids % 2 == 1, ids)
            yield from ((key, None) for key in keys.tolist())

    tracemalloc.start()
    triplets = list(emit_negatives(MiningConfig(), generate_pairs()))
    _, peak = tracemalloc.get_traced_memory()
    tracemalloc.stop()
    assert len(triplets) == 50 and triplets[0] == (-1, 0, 1, 5001, 50_000, 44_999)
    assert peak < 100_000


SMALL = st.tuples(st.integers(0, 2), st.integers(-3, 3), st.integers(0, 6))


@given(st.lists(st.lists(SMALL, min_size=1), max_size=6))
def test_top_k_buffer_keeps_best_candidates_across_batches(batches):
    buffer = TopKBuffer(np.array([LOWEST, 0, 2]), 2)
    for batch in batches:
        buffer.offer(*np.array(batch).T)
    candidates = sorted(
        {(slot, -score, n) for batch in batches for slot, score, n in batch}
    )
    expected = [
        [
            [slot, -neg_score, n]
            for s, neg_score, n in candidates
            if s == slot and -neg_score >= min_score
        ][:2]
        for slot, min_score in enumerate([LOWEST, 0, 2])
    ]
    assert buffer.best().T.tolist() == sum(expected, [])


def test_two_stage_top_k_merge_matches_single_stage(spark):
    candidates = spark.range(900).selectExpr(
        "id % 3 AS slot", "id % 7 AS score", "id % 420 AS id"
    )
    single_stage, two_stage = (
        collect_sorted(leaders.merge_top_k(candidates, 4, n)) for n in (8, 5000)
    )
    assert single_stage == two_stage and len(two_stage) == 12


@pytest.mark.parametrize(
    "settings", [{"scale": 0}, {"max_percent": 101}, {"min_percent": 90}]
)
def test_rejects_invalid_settings(settings):
    with pytest.raises(ValueError):
        MiningConfig(**settings)
