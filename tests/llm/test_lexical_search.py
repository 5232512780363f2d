"""Tests for automaton-based search against a reference BM25 implementation."""

import math
import re
from collections import Counter

import pytest
from hypothesis import given
from hypothesis import strategies as st

from tagloom.llm import term_automaton
from tagloom.llm.lexical_search import Bm25, search
from tagloom.llm.term_automaton import TermAutomaton
from tests.llm.corpus import EDGE_CASE_ROWS, documents, generate_prose
from tests.support import assert_rows, table, collect_sorted

ITEMS_SCHEMA = "item_id long, text string"

DOCS = [
    *EDGE_CASE_ROWS,
    *((100 + n, generate_prose(n, 5 + 7 * n)) for n in range(40)),
    *((200 - n, generate_prose(99, 20)) for n in range(15)),
    (7, "x" * 29_999 + " WORD-word_word swords"),
]
QUERIES = [
    *((n, generate_prose(50 + n, 12)) for n in range(6)),
    (6, generate_prose(99, 20)),
    (6, generate_prose(99, 20)),
    (7, "word word Word"),
    (8, "émile Émile 東京"),
    (9, "x" * 30_000),
    (10, None),
    (11, " ... "),
    (12, "absent"),
    (None, "b"),
]


def _terms(text):
    terms = re.findall(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+", text or "")
    return [term.encode().lower() for term in terms]


def reference_search(docs, items, top_k=10, k1=8, b=75):
    term_counts = [
        (doc_id, Counter(_terms(text))) for doc_id, text in docs if _terms(text)
    ]
    n_docs = len(term_counts)
    n_terms = sum(terms.total() for _, terms in term_counts)
    doc_freq = Counter(term for _, terms in term_counts for term in terms)

    def score(text, tf):
        length_norm = 100 - b + b * tf.total() * n_docs // n_terms
        return sum(
            math.floor(1000 * math.log((2 * n_docs + 2) / (2 * doc_freq[term] + 1)))
            * (10**9 * tf[term] // (1000 * tf[term] + k1 * length_norm))
            for term in _terms(text)
            if term in tf
        )

    for item_id, text in set(items):
        scored = {
            (-score(text, tf), doc_id)
            for doc_id, tf in term_counts
            if doc_id is not None
        }
        for rank, (neg_score, doc_id) in enumerate(sorted(scored)[:top_k], 1):
            if neg_score:
                yield item_id, rank, doc_id, -neg_score


@pytest.mark.parametrize(
    ("n_partitions", "max_item_bytes"), [(1, 1 << 20), (5, 20_000)]
)
def test_ranking_matches_reference(spark, n_partitions, max_item_bytes):
    docs = documents(spark, DOCS, n_partitions)
    items = table(spark, ITEMS_SCHEMA, QUERIES)
    result = search(docs, items, max_item_bytes=max_item_bytes)
    assert result.schema.simpleString() == (
        "struct<item_id:bigint,rank:int,doc_id:bigint,score:bigint>"
    )
    assert_rows(result, list(reference_search(DOCS, QUERIES)))


def test_batched_queries_with_custom_settings_match_reference(spark):
    docs = documents(spark, DOCS).withColumnsRenamed({"doc_id": "no", "text": "body"})
    items = table(spark, ITEMS_SCHEMA, QUERIES[:8]).selectExpr(
        "*", "1 AS slot", "2 AS _place"
    )
    result = search(docs, items, 3, Bm25(12, 40), "no", "body", max_item_bytes=400)
    assert_rows(result, list(reference_search(DOCS, QUERIES[:8], 3, 12, 40)))


def test_breaks_ties_by_lowest_id_and_matches_whole_terms(spark):
    docs = documents(spark, [(9, "cat"), (3, "CAT."), (5, "cats concat"), (4, "dog")])
    result = search(docs, table(spark, "item_id string, text string", [("q", "Cat")]))
    idf = math.floor(1000 * math.log(10 / 5))
    saturation = 10**9 // (1000 + 8 * (25 + 60))
    assert collect_sorted(result) == [
        ("q", 1, 3, idf * saturation),
        ("q", 2, 9, idf * saturation),
    ]


@pytest.mark.parametrize(
    ("docs", "items"), [([], QUERIES[:2]), (DOCS[:6], []), (DOCS[:3], [(1, "a")])]
)
def test_empty_or_blank_input_returns_no_rows(spark, docs, items):
    assert (
        collect_sorted(
            search(documents(spark, docs), table(spark, ITEMS_SCHEMA, items))
        )
        == []
    )


@given(st.text("aAb .é\n", max_size=12), st.text("aAb .é\n", max_size=60))
def test_term_counts_are_correct_across_chunk_boundaries(item, text):
    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(term_automaton, "_PIECE_BYTES", 4)
        automaton = TermAutomaton([item.encode()])
        counts = automaton.count(text.encode())
    assert counts.length == len(_terms(text))
    expected = sum(_terms(text).count(term) for term in _terms(item))
    assert automaton.item_sums(counts.terms, counts.frequencies).tolist() == [expected]


def test_very_long_term_does_not_match_as_prefix():
    term = b"y" * 3_000_000
    counts = TermAutomaton([term]).count(b"%b %by,%b" % (term, term, term.upper()))
    assert (counts.length, counts.frequencies.tolist()) == (3, [2])


def test_rejects_invalid_settings(spark):
    with pytest.raises(ValueError, match="percent"):
        Bm25(b_percent=101)
    with pytest.raises(ValueError, match="at least one"):
        search(documents(spark, []), table(spark, ITEMS_SCHEMA, []), count=0)
