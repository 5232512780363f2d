"""Tokens match the reference tokenizer, and each is counted exactly once."""

import os
from collections import Counter

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import col
from tokenizers import Tokenizer

from tagloom.llm.token_counts import (
    LINES,
    SENTENCES,
    count_field_tokens,
    count_section_tokens,
)
from tagloom.llm.tokenizing import ChunkCache, Encoder
from tests.llm.corpus import EDGE_CASE_ROWS, preserves_extra_columns, documents
from tests.support import records, table

FRAGMENTS = [
    *" \n\t\r.,'sA1é東🙂\x00\x1c\x85\xa0",
    "  ",
    "'ll",
    "the",
    "<|endoftext|>",
    "\N{EM SPACE}",
]


def _tokenizer_path(name):
    return os.path.join(os.environ["TOKENIZER_DIR"], f"{name}.json")


@pytest.fixture(scope="module", params=["byte_bpe_50k", "word_bpe_49k"])
def encoders(request):
    return Encoder(_tokenizer_path(request.param)), Tokenizer.from_file(
        _tokenizer_path(request.param)
    )


@pytest.fixture(scope="module")
def tokenizer():
    return Tokenizer.from_file(_tokenizer_path("byte_bpe_50k"))


@settings(max_examples=300)
@given(
    st.lists(st.lists(st.sampled_from(FRAGMENTS)).map("".join) | st.text(), max_size=4)
)
def test_encoder_ids_and_offsets_match_reference_tokenizer(encoders, texts):
    encoder, reference = encoders
    expected = [reference.encode(text, add_special_tokens=False) for text in texts]
    batch = pa.array([text.encode() for text in texts], pa.binary())
    assert [ids.tolist() for ids in encoder.ids(batch)] == [e.ids for e in expected]
    assert [list(zip(*spans)) for spans in encoder.spans(batch)] == [
        e.offsets for e in expected
    ]


def test_full_cache_retains_frequent_chunks_and_reencodes_the_rest():
    cache, cache_misses = ChunkCache(max_bytes=30), []

    def encode(chunks):
        cache_misses.extend(chunks.to_pylist())
        return pa.array(map(list, chunks.to_pylist()), pa.list_(pa.uint32()))

    for batch in (
        [b"rare", b"the"],
        [],
        [b"the", b"x" * 99],
        [b"odd", b"the", b"rare"],
    ):
        assert cache.ids(pa.array(batch, pa.binary()), encode).to_pylist() == list(
            map(list, batch)
        )
    assert cache_misses == [b"rare", b"the", b"x" * 99, b"odd", b"rare"]


@given(st.text("ab .!?\n"))
def test_builtin_section_patterns_cover_entire_text(text):
    for pattern in (LINES, SENTENCES):
        sections = pattern.findall(text)
        assert "".join(sections) == text and all(sections)


@pytest.mark.parametrize("rule", ["majority", "first", "last"])
def test_token_assignment_rules_match_brute_force(spark, tokenizer, rule):
    text = "The international 🙂 committee met. Afterwards everybody left"
    spans = [
        (12, 26),
        (0, 6),
        (6, 12),
        (20, 33),
        (50, 999),
        (40, 40),
        (9, 2),
        (None, 4),
        (0, 6),
    ]
    sections = [(f"s{i}", *span) for i, span in enumerate(spans)]
    schema = "text string, parts array<struct<n: string, a: long, b: long>>"
    docs_df = table(spark, schema, [(text, [*sections, None]), (text, None)])
    with_sections, without_sections = sorted(
        records(count_section_tokens(docs_df, col("parts"), rule=rule)),
        key=lambda r: not r["parts"],
    )

    score_overlap = {
        "majority": len,
        "first": lambda overlap: -min(overlap),
        "last": max,
    }[rule]
    expected_counts, n_crossing = Counter(), 0
    for token_span in tokenizer.encode(text).offsets:
        overlaps = (
            set(range(*token_span)) & set(range(*s)) if None not in s else ()
            for s in spans
        )
        scores = {
            i: score_overlap(overlap) for i, overlap in enumerate(overlaps) if overlap
        }
        expected_counts[max(scores, key=scores.get, default=None)] += 1
        n_crossing += len(scores) > 1
    assert [s["n_tokens"] for s in with_sections["sections"]] == [
        expected_counts[n] for n in range(len(spans))
    ]
    assert (with_sections["n_unassigned"], with_sections["n_crossing"]) == (
        expected_counts[None],
        n_crossing,
    )
    assert (
        without_sections["n_unassigned"]
        == without_sections["n_tokens"]
        == expected_counts.total()
    )


def test_sentence_token_counts_sum_to_document_total_for_edge_case_rows(
    spark, tokenizer
):
    rows = records(count_section_tokens(documents(spark, EDGE_CASE_ROWS)))
    assert len(rows) == len(EDGE_CASE_ROWS) and preserves_extra_columns(rows)
    for row in rows:
        n_tokens = len(tokenizer.encode(row["text"] or ""))
        assert (
            row["n_tokens"]
            == sum(section["n_tokens"] for section in row["sections"])
            == n_tokens
        )
    assert records(count_section_tokens(documents(spark, []))) == []


def test_fields_are_concatenated_before_encoding(spark):
    df = table(
        spark, "title string, note string, body string", [("under", None, "stand it")]
    )
    result = count_field_tokens(df, ["title", "note", "body"], separator=" ").first()
    assert [(section.name, section.n_tokens) for section in result.sections] == [
        ("title", 1),
        ("note", 0),
        ("body", 2),
    ]
    assert (result.n_tokens, result.n_unassigned) == (4, 1)
