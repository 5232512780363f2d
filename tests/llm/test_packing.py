"""Packing matches a reference best-two-fit implementation and preserves every token."""

import os
from collections import Counter, defaultdict
from itertools import combinations

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from tagloom.llm.packing import (
    assemble_sequences,
    split_documents,
    pack_pieces,
    plan_bins,
)
from tests.llm.corpus import EDGE_CASE_ROWS, preserves_extra_columns, documents
from tests.support import records, collect_sorted


def _reference_best_two_fit(lengths, capacity):
    unpacked = sorted(lengths, reverse=True)
    while unpacked:
        current_bin = []
        for length in list(unpacked):
            if sum(current_bin) + length <= capacity:
                current_bin.append(length)
                unpacked.remove(length)
        free_space = capacity - sum(current_bin[:-1])
        pairs = [
            pair
            for pair in combinations(unpacked, 2)
            if current_bin[-1] < sum(pair) <= free_space
        ]
        if len(current_bin) > 1 and pairs:
            pair = max(pairs, key=lambda pair: (sum(pair), min(pair)))
            for length in pair:
                unpacked.remove(length)
            unpacked = sorted([*unpacked, current_bin.pop()], reverse=True)
            current_bin += pair
        yield Counter(current_bin)


@settings(max_examples=300)
@given(st.dictionaries(st.integers(1, 30), st.integers(1, 9), max_size=8))
def test_histogram_plan_matches_reference_packing(histogram):
    planned = [
        layout for layout, repeats in plan_bins(histogram, 30) for _ in range(repeats)
    ]
    assert planned == list(_reference_best_two_fit(Counter(histogram).elements(), 30))


def test_pair_swap_saves_a_bin_and_plan_size_is_independent_of_corpus_size():
    plan = list(plan_bins({5: 10**12, 4: 10**12, 3: 3 * 10**12, 2: 10**12}, 10))
    assert len(plan) < 6
    assert [
        sorted(layout.elements())
        for layout, _ in plan_bins({5: 1, 4: 1, 3: 3, 2: 1}, 10)
    ] == [
        [2, 3, 5],
        [3, 3, 4],
    ]


def test_edge_case_documents_round_trip_through_packing(spark):
    tokenizer = Tokenizer.from_file(
        os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    )
    packed_df = pack_pieces(
        split_documents(documents(spark, EDGE_CASE_ROWS), 2, capacity=200), capacity=200
    )
    sequences = {
        row["sequence_id"]: np.frombuffer(row["token_ids"], "<u4").tolist()
        for row in records(assemble_sequences(packed_df))
    }
    assert sorted(sequences) == list(range(len(sequences)))
    assert max(map(len, sequences.values())) == 200

    actual, tail_ids = [], defaultdict(list)
    for row in sorted(records(packed_df), key=lambda row: -row["piece"]):
        ids = sequences[row["sequence_id"]][
            row["offset"] : row["offset"] + row["length"]
        ]
        if row["piece"]:
            assert (
                row["length"] == 200 and (row["start"] - 1) // 200 == row["piece"] - 1
            )
            tail_ids[row["doc_id"]][:0] = ids
        else:
            actual.append((row["doc_id"], *ids, *tail_ids[row["doc_id"]]))
    expected = [
        (doc_id, *tokenizer.encode(text or "").ids, 2)
        for doc_id, text in EDGE_CASE_ROWS
    ]
    assert Counter(actual) == Counter(expected)


def test_packing_is_independent_of_partitioning_and_handles_skewed_lengths(spark):
    rows = [(n, "x" * (3 if n % 2 else 1 + n % 10)) for n in range(400)]
    baseline_df, repartitioned_df = (
        pack_pieces(
            documents(spark, rows, n).selectExpr("*", "length(text) AS length"), 10
        )
        for n in (1, 5)
    )
    assert collect_sorted(baseline_df) == collect_sorted(
        repartitioned_df
    ) and preserves_extra_columns(records(baseline_df))
    positions = [
        (r["sequence_id"], r["offset"] + n)
        for r in records(baseline_df)
        for n in range(r["length"])
    ]
    assert len(set(positions)) == len(positions) == sum(len(text) for _, text in rows)
    assert {(seq_id, offset - 1) for seq_id, offset in positions if offset} <= set(
        positions
    )


def test_handles_empty_table_and_rejects_invalid_lengths(spark):
    assert records(pack_pieces(split_documents(documents(spark, []), 2))) == []
    for length in (None, 0, 11):
        with pytest.raises(ValueError, match="cannot be packed"):
            list(plan_bins({length: 1}, 10))
