"""SimHash fingerprints, the Gray-order index and duplicate groups match brute-force results."""

import random
import tracemalloc
from collections import Counter

import numpy as np
import pytest
import xxhash
from hypothesis import given
from hypothesis import strategies as st
from pyspark.sql.functions import col

from tagloom.llm import gray_index, queries, simhash
from tagloom.llm.components import connected_components
from tagloom.llm.simhash import drop_near_duplicates, group_near_duplicates
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    preserves_extra_columns,
    documents,
    generate_prose,
)
from tests.support import records, read_input_rows, table, collect_sorted


def _simhash(text):
    words = (text or "").encode().lower().split()
    shingles = [words[n : n + 3] for n in range(max(len(words) - 2, bool(words)))]
    hashes = [
        xxhash.xxh64(b" ".join(shingle), seed=42).intdigest() for shingle in shingles
    ]
    bits = [2 * sum(h >> bit & 1 for h in hashes) > len(hashes) for bit in range(64)]
    return sum(is_set << bit for bit, is_set in enumerate(bits)) - (bits[63] << 64)


def _hamming_distances(left, right):
    return np.bitwise_count((left[:, None] ^ right).view(np.uint64))


def _connected_components(codes, max_distance):
    adjacency = _hamming_distances(codes, codes) <= max_distance
    labels = codes
    while (
        (min_labels := np.where(adjacency, labels, labels[:, None]).min(axis=1))
        < labels
    ).any():
        labels = min_labels
    return dict(zip(codes.tolist(), labels.tolist()))


def _clustered_codes(seed, count):
    rng, codes = random.Random(seed), [0, 2**64 - 1]
    while len(codes) < count:
        flip_mask = sum(
            1 << bit for bit in rng.sample(range(64), rng.choice((1, 2, 2, 3, 30)))
        )
        codes.append(rng.choice(codes) ^ flip_mask)
    return np.unique(np.array(codes, np.uint64).view(np.int64))


@given(st.text("aB é\n\x1c", max_size=40), st.integers(1, 9))
def test_fingerprint_is_independent_of_chunk_size(text, piece_bytes):
    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(simhash, "_PIECE_BYTES", piece_bytes)
        assert simhash._compute_simhash(3, text.encode()) == (_simhash(text),)


def test_chunking_bounds_peak_memory_for_long_text(monkeypatch):
    monkeypatch.setattr(simhash, "_PIECE_BYTES", 2000)
    text = generate_prose(0, 50_000).encode()
    tracemalloc.start()
    simhash._compute_simhash(3, text)
    _, peak = tracemalloc.get_traced_memory()
    tracemalloc.stop()
    assert peak < len(text) / 2


def test_codes_of_consecutive_gray_rank_differ_in_one_bit(spark):
    codes_df = spark.range(64).selectExpr("shiftleft(id, 58) AS code")
    ordered = np.array(
        codes_df.orderBy(gray_index.gray_rank(col("code"))).toArrow()["code"]
    )
    assert ordered[0] == 0 and set(
        np.diag(_hamming_distances(ordered[1:], ordered[:-1]))
    ) == {1}


@pytest.mark.parametrize("max_distance", [0, 2, 5])
def test_find_close_pairs_matches_brute_force(max_distance):
    codes = _clustered_codes(0, 900)
    left, right = codes[::2], codes[::3]
    batches = gray_index.find_close_pairs(left, right, max_distance)
    a, b = np.nonzero(_hamming_distances(left, right) <= max_distance)
    assert sorted(pair for batch in batches for pair in zip(*batch)) == sorted(
        zip(left[a], right[b])
    )


def test_multi_page_index_prunes_candidates_and_preserves_components(spark):
    codes = _clustered_codes(1, 1500)
    codes_df = table(spark, "code long", [(code,) for code in codes.tolist() * 2])
    pages_df = gray_index.build_pages(codes_df, page_size=30)
    n_pages = pages_df.count()
    assert (
        gray_index.find_candidate_page_pairs(pages_df, n_pages, 2).count()
        < 0.95 * n_pages * (n_pages + 1) / 2
    )
    actual = dict(
        collect_sorted(
            connected_components(
                gray_index.find_spanning_edges(codes_df, 2, page_size=30)
            )
        )
    )
    assert {
        code: actual.get(code, code) for code in codes.tolist()
    } == _connected_components(codes, 2)


def test_probes_prune_distant_codes_without_missing_matches(spark):
    uniform_codes = np.random.default_rng(2).integers(-(2**63), 2**63, 16_000)
    codes = np.unique(np.append(uniform_codes, uniform_codes[:500] ^ (3 << 60)))
    pages_df = gray_index.build_pages(
        table(spark, "code long", list(zip(codes.tolist()))), 256
    )
    page_codes = {
        page_no: np.array(page)
        for page_no, page in collect_sorted(pages_df.select("no", "codes"))
    }
    probes = {
        (a, b): probe_codes
        for a, b, probe_codes in collect_sorted(
            gray_index.build_probes(pages_df, len(page_codes), 2)
        )
    }
    pairs = collect_sorted(
        gray_index.find_candidate_page_pairs(pages_df, len(page_codes), 2)
    )
    for a, b in pairs:
        matching_codes = page_codes[a][
            (_hamming_distances(page_codes[a], page_codes[b]) <= 2).any(axis=1)
        ]
        assert set(matching_codes.tolist()) <= set(probes.get((a, b), ()))
    assert sum(map(len, probes.values())) < 0.6 * sum(
        len(page_codes[a]) for a, _ in pairs
    )


@pytest.fixture(scope="module")
def rows_and_groups():
    near_duplicates = [
        (100 + n, f"{generate_prose(7, 1500)} ending {n % 4}") for n in range(12)
    ]
    rows = [
        *EDGE_CASE_ROWS,
        *near_duplicates,
        (50, generate_prose(2, 30).upper()),
        (51, "two words"),
    ]
    fingerprints = {text: _simhash(text) for text in {text for _, text in rows}}
    group_by_code = _connected_components(np.unique(list(fingerprints.values())), 2)
    return (
        rows,
        fingerprints,
        {text: group_by_code[code] for text, code in fingerprints.items()},
    )


def test_groups_edge_case_rows_and_near_duplicates(spark, rows_and_groups):
    rows, fingerprints, groups = rows_and_groups

    def get_min_doc_id(text):
        ids = (
            doc_id for doc_id, other_text in rows if groups[other_text] == groups[text]
        )
        return min((doc_id for doc_id in ids if doc_id is not None), default=None)

    actual_df = group_near_duplicates(documents(spark, rows)).select(
        "doc_id", "simhash", "component_id"
    )
    assert Counter(collect_sorted(actual_df)) == Counter(
        (n, fingerprints[text], get_min_doc_id(text)) for n, text in rows
    )


def test_deduplication_keeps_exactly_one_row_per_group(spark, rows_and_groups):
    rows, _, groups = rows_and_groups
    deduped_rows = records(drop_near_duplicates(documents(spark, rows)))
    assert sorted(groups[row["text"]] for row in deduped_rows) == sorted(
        set(groups.values())
    )
    assert preserves_extra_columns(deduped_rows) and {1, 100} <= {
        row["doc_id"] for row in deduped_rows
    }


def test_empty_table(spark):
    assert records(drop_near_duplicates(documents(spark, []))) == []


def test_hot_key_is_partially_deduplicated_before_text_is_shuffled(spark):
    unique_rows = [(n, generate_prose(n, 30)) for n in range(2, 20)]
    deduped_df = drop_near_duplicates(
        documents(spark, [(1, generate_prose(1, 30))] * 200 + unique_rows)
    )
    plan = deduped_df._jdf.queryExecution().executedPlan().toString()
    assert any(
        "WindowGroupLimit" in line and "Partial" in line for line in plan.splitlines()
    )
    assert sorted(row["doc_id"] for row in records(deduped_df)) == list(range(1, 20))


def test_simhash_groups_query_matches_reference(spark, small_dir):
    codes = {
        row["doc_id"]: _simhash(row["text"])
        for row in read_input_rows(small_dir, "documents")
    }
    groups = _connected_components(np.unique(list(codes.values())), 2)
    min_doc_ids = {}
    expected = [
        (doc_id, f"{code % 2**64:016x}", min_doc_ids.setdefault(groups[code], doc_id))
        for doc_id, code in sorted(codes.items())
    ]
    assert collect_sorted(queries.simhash_groups(spark, small_dir)) == expected
