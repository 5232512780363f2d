"""Tests for detecting and removing benchmark passages, using a brute-force reference."""

import re
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tagloom.llm.decontamination import decontaminate, find_contamination
from tagloom.llm.suffix_automaton import SuffixAutomaton
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    preserves_extra_columns,
    documents,
    generate_prose,
)
from tests.support import physical_plan, records, table, collect_sorted

ITEMS_SCHEMA = "item_id long, text string"


def _find_window_matches(items, words, window):
    """Return (start, stop, item_id) for every occurrence of an item's n-grams in ``words``."""
    matches = set()
    for item_id, item in items:
        size = min(window, len(item))
        ngrams = {
            tuple(item[n : n + size]) for n in range(len(item) - size + 1) if size
        }
        starts = range(len(words) - size + 1)
        matches |= {
            (n, n + size, item_id)
            for n in starts
            if tuple(words[n : n + size]) in ngrams
        }
    return matches


def _tokenize(text):
    return re.findall(
        r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", (text or "").encode().lower().decode()
    )


@settings(max_examples=400)
@given(
    st.lists(st.text("abc", max_size=9), max_size=5), st.text("abcd"), st.integers(1, 5)
)
def test_automaton_matches_brute_force_search(items, text, window):
    longest, windows, item_ids = SuffixAutomaton(list(enumerate(items)), window).match(
        text
    )
    expected = _find_window_matches(enumerate(items), text, window)
    assert sorted(windows) == sorted({(start, stop) for start, stop, _ in expected})
    assert item_ids == {item_id for _, _, item_id in expected}
    ngrams = (
        item[a:b]
        for item in items
        for a in range(len(item))
        for b in range(a, len(item) + 1)
    )
    assert longest == max((len(ngram) for ngram in ngrams if ngram in text), default=0)


@pytest.mark.parametrize("max_item_bytes", [10_000, 200])
def test_edge_cases_match_reference_with_one_or_multiple_automata(
    spark, max_item_bytes
):
    items = [
        (10, generate_prose(2, 20)),
        (9, generate_prose(2, 30)),
        (9, generate_prose(2, 30)),
        (None, generate_prose(1, 15)),
    ]
    items += [(3, "東京, 🙂🙂!"), (4, None), (5, "..."), (6, "WORD")]
    docs = documents(spark, EDGE_CASE_ROWS)
    items_df = table(spark, ITEMS_SCHEMA, items)
    rows = records(find_contamination(docs, items_df, max_item_bytes=max_item_bytes))
    assert len(rows) == len(EDGE_CASE_ROWS) and preserves_extra_columns(rows)
    for row in rows:
        words = _tokenize(row["text"])
        matches = _find_window_matches(
            [(item_id, _tokenize(text)) for item_id, text in items], words, 13
        )
        hits = {pos for start, stop, _ in matches for pos in range(start, stop)}
        assert (row["n_words"], row["n_hit"]) == (len(words), len(hits))
        assert row["item_ids"] == sorted(
            {str(i) for _, _, i in matches if i is not None}
        )
        assert row["contaminated"] == (0 < len(hits) and 20 * len(hits) >= len(words))
        spans = " ".join(
            row["text"][span["start"] : span["stop"]] for span in row["hit_spans"]
        )
        assert _tokenize(spans) == [words[pos] for pos in sorted(hits)]
    assert ["10", "9"] in [row["item_ids"] for row in rows]


def test_removes_spans_below_coverage_threshold_and_drops_documents_at_threshold(spark):
    rows = [
        (1, "é " * 38 + "(Secret-ANSWER) z"),
        (2, "é " * 38 + "secret answer"),
        (3, None),
    ]
    docs = documents(spark, rows)
    clean_df = decontaminate(docs, table(spark, ITEMS_SCHEMA, [(0, "secret answer")]))
    assert clean_df.columns == docs.columns
    assert physical_plan(clean_df).count("ArrowEvalPython") == 1
    assert collect_sorted(clean_df.select("doc_id", "text")) == [
        (1, "é " * 38 + "() z"),
        (3, None),
    ]


@pytest.mark.parametrize(
    "columns", [["text"], ["text", "map(1, doc_id) AS unhashable"]]
)
def test_multiple_automata_do_not_checkpoint_document_text(spark, columns):
    checkpoint_dir = Path(spark.conf.get("spark.checkpoint.dir"))
    existing_files = set(checkpoint_dir.rglob("*.parquet"))
    duplicates = [
        (n, f"{generate_prose(0, 600)} {generate_prose(1, 14)}") for n in range(30)
    ]
    docs = documents(spark, [*duplicates, (30, generate_prose(2, 14))]).selectExpr(
        *columns
    )
    items = table(
        spark, ITEMS_SCHEMA, [(n, generate_prose(n, 14)) for n in range(1, 5)]
    )
    clean_df = decontaminate(docs, items, max_item_bytes=150)
    assert clean_df.dtypes == docs.dtypes and clean_df.count() == len(duplicates)
    assert collect_sorted(clean_df) == collect_sorted(decontaminate(docs, items))
    schemas = [
        pq.read_schema(path).names
        for path in set(checkpoint_dir.rglob("*.parquet")) - existing_files
    ]
    assert schemas and all("item_id" in names for names in schemas if "text" in names)


def test_empty_tables(spark):
    no_items = table(spark, ITEMS_SCHEMA, [])
    assert decontaminate(documents(spark, EDGE_CASE_ROWS), no_items).count() == len(
        EDGE_CASE_ROWS
    )
    assert records(find_contamination(documents(spark, []), no_items)) == []
