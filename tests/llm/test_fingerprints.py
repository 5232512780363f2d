"""Tests for Order MinHash k-mer selection and sensitivity to edits, repetition and reordering."""

import random
import tracemalloc
from collections import Counter

import numpy as np
import pytest
from hypothesis import given
from hypothesis import strategies as st

from tagloom.llm import fingerprints
from tagloom.llm.arrays import splitmix64
from tagloom.llm.fingerprints import (
    OrderMinHash,
    fingerprint_similarity,
    with_fingerprint,
)
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    preserves_extra_columns,
    documents,
    generate_prose,
)
from tests.support import records, table


def _scramble_scalar(value):
    return int(splitmix64(np.array([value], np.uint64))[0])


@given(st.text("ab é", max_size=60), st.integers(1, 4), st.integers(1, 3))
def test_slots_select_min_hash_kmer_occurrences_in_text_order(text, k, tuple_size):
    sketch = OrderMinHash(k, tuple_size, n_slots=7)
    occurrences = Counter()
    hashes = []
    for kmer in (sketch.kmers(text) >> 32).tolist():
        hashes.append(_scramble_scalar(kmer << 32 | occurrences[kmer]) >> 32)
        occurrences[kmer] += 1
    for slot, selected in enumerate(sketch.select(sketch.kmers(text)).tolist()):
        sort_keys = [
            (0, x) if x * 7 >> 32 == slot else (1, _scramble_scalar(x << 32 | slot))
            for x in hashes
        ]
        assert selected == sorted(
            sorted(range(len(sort_keys)), key=sort_keys.__getitem__)[:tuple_size]
        )


@given(
    st.text("ab é🙂", min_size=20, max_size=120), st.integers(1, 9), st.integers(1, 30)
)
def test_signature_is_independent_of_block_size(text, k, block_kmers):
    sketch = OrderMinHash(k, n_slots=3)
    expected = sketch.signature(text)
    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(fingerprints, "_BLOCK_KMERS", block_kmers)
        assert sketch.signature(text) == expected


def test_long_text_memory_is_bounded_by_block_size_and_distinct_kmers(monkeypatch):
    monkeypatch.setattr(fingerprints, "_BLOCK_KMERS", 10_000)
    text = generate_prose(0, 2000) * 200
    tracemalloc.start()
    OrderMinHash().signature(text)
    _, peak = tracemalloc.get_traced_memory()
    tracemalloc.stop()
    assert peak < len(text)


def test_similarity_decreases_with_edits_repetition_and_reordering(spark):
    rng = random.Random(0)
    text = "".join(rng.choices("abcdefghij ", k=6000))

    def mutate_text(edit_rate):
        return "".join("#" if rng.random() < edit_rate else char for char in text)

    variants = {
        "same": text,
        "few edits": mutate_text(0.004),
        "many edits": mutate_text(0.04),
        "halves swapped": text[3000:] + text[:3000],
        "said twice": text * 2,
        "unrelated": generate_prose(0, 1000),
    }
    pairs = table(
        spark,
        "name string, a string, b string",
        [(n, text, t) for n, t in variants.items()],
    )
    fingerprints_df = with_fingerprint(with_fingerprint(pairs, "a", "a"), "b", "b")
    scores = dict(
        fingerprints_df.select("name", fingerprint_similarity("a", "b")).collect()
    )
    assert (
        1
        == scores["same"]
        > scores["few edits"]
        > scores["many edits"]
        > scores["unrelated"]
        == 0
    )
    assert 0.35 < scores["halves swapped"] < 0.65 and 0.12 < scores["said twice"] < 0.38


def test_edge_case_rows(spark):
    rows = records(with_fingerprint(documents(spark, EDGE_CASE_ROWS)))
    assert len(rows) == len(EDGE_CASE_ROWS) and preserves_extra_columns(rows)
    assert all(
        row["fingerprint"] == OrderMinHash().signature(row["text"] or "")
        for row in rows
    )
    assert len({row["fingerprint"] for row in rows}) == len(
        {text or "" for _, text in EDGE_CASE_ROWS}
    )
    assert records(with_fingerprint(documents(spark, []))) == []
