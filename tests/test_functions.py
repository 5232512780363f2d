"""Tests for text, tag and random sampling column expressions."""

import sys

import numpy as np
import pytest
from pyspark.sql.functions import col

from tagloom.functions import draws, tags, text
from tagloom.functions.language_rules import LanguageRules, linguistic_tokens
from tests.support import records, table


def _apply(spark, column_fn, values):
    df = table(spark, "n int, value string", enumerate(values))
    return [
        row["out"]
        for row in records(
            df.select("n", column_fn(col("value")).alias("out")).sort("n")
        )
    ]


def test_whitespace_handling_matches_python(spark):
    characters = [chr(n) for n in [*range(0x3100), 0xFEFF, sys.maxunicode]]
    line = "x".join(characters)
    assert _apply(spark, text.split_words, [line]) == [line.split()]
    padded = [f"{c}{c}a{c}b{c}{c}" for c in characters]
    assert _apply(spark, text.strip_space, padded) == [
        value.strip() for value in padded
    ]


def test_lowercasing_uses_full_unicode_mapping(spark):
    line = "ΟΔΟΣ İstanbul ẞ Σ ǅ ÉA"
    lowercased = _apply(
        spark, lambda value: text.lower_each(text.split_words(value)), [line]
    )
    assert lowercased == [line.lower().split()]


def test_document_tokens_appends_eos_to_each_line(spark):
    assert _apply(spark, text.document_tokens, ["a b\n\nc\n", "", None]) == [
        ["a", "b", "<eos>", "<eos>", "c", "<eos>", "<eos>"],
        ["<eos>"],
        None,
    ]


def test_detokenize_replaces_eos_with_newline(spark):
    detokenized = _apply(
        spark, lambda value: text.detokenize(text.document_tokens(value)), ["a  b c\n"]
    )
    assert detokenized == ["a b c \n\n"]


def test_tokenizes_words_and_symbols(spark):
    assert _apply(spark, text.words_and_symbols, ["Zo's 3.5 a_b’s ''c 🙂🙂"]) == [
        "Zo 's 3 . 5 a _ b ’ s ' 'c 🙂 🙂".split()
    ]


ENGLISH_CASES = {
    "I don't think they'll say it's O'Neil's.": "I do n't think they 'll say it 's O'Neil 's .",
    "CAN’T we? The boys' won't've": "CA N’T we ? The boys ' wo n't 've",
    "Dr. Lee of Acme Inc. left the U.S. (e.g. by sea).": (
        "Dr. Lee of Acme Inc. left the U.S. ( e.g. by sea ) ."
    ),
    "It cost $1,234.50, up 3.5% at 10:30 on 1/2/2020.": (
        "It cost $ 1,234.50 , up 3.5 % at 10:30 on 1/2/2020 ."
    ),
    "See (https://example.org/a_b?c=1), or a.b+c@example.com.": (
        "See ( https://example.org/a_b?c=1 ) , or a.b+c@example.com ."
    ),
    'Well... a well-known "snake_case" -- <unk>!': (
        'Well ... a well - known " snake_case " -- <unk> !'
    ),
    "So do I. Décor\xa0too": "So do I . Décor too",
}


def test_linguistic_tokens_with_english_rules(spark):
    assert _apply(spark, linguistic_tokens, ENGLISH_CASES) == [
        t.split() for t in ENGLISH_CASES.values()
    ]


def test_linguistic_tokens_with_custom_rules(spark):
    rules = LanguageRules(abbreviations=["bzw."])
    tokens = _apply(
        spark, lambda value: linguistic_tokens(value, rules), ["geht's bzw. etc."]
    )
    assert tokens == [["geht's", "bzw.", "etc", "."]]


def test_linguistic_tokens_preserves_all_characters_in_long_text(spark):
    texts = [
        "a" * 200_000,
        "a." * 50_000,
        "1," * 50_000,
        "a'" * 50_000,
        "www." + "." * 100_000,
    ]
    assert [
        "".join(tokens) for tokens in _apply(spark, linguistic_tokens, texts)
    ] == texts


def test_collapse_tag_merges_punctuation_but_not_bracket_tags(spark):
    tag_ids = _apply(
        spark,
        lambda tag: tags.tag_id(tags.collapse_tag(tag)),
        ["(", "LRB", "PRP$", "MD", "nn"],
    )
    assert tag_ids == [29, 9, 0, 36, None]


def test_random_vectors_are_standard_normal_and_independent(spark):
    words = [f"w{n}" for n in range(400)]
    matrix = np.array(
        _apply(spark, lambda word: draws.random_normal_vector(1, word, 50), words)
    )
    assert matrix.mean() == pytest.approx(0, abs=5 / np.sqrt(matrix.size))
    assert matrix.var() == pytest.approx(1, abs=7 / np.sqrt(matrix.size))
    assert abs(np.corrcoef(matrix.T) - np.eye(50)).max() < 0.25
    assert _apply(
        spark, lambda word: draws.random_normal_vector(1, word, 50), ["w7"]
    ) == [matrix[7].tolist()]
    assert _apply(
        spark, lambda word: draws.random_normal_vector(2, word, 50), ["w7"]
    ) != [matrix[7].tolist()]
