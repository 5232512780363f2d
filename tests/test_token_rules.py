"""Tests that two-pointer affix stripping matches the reference tokenizer and takes linear time."""

import random
import time

import pytest
import regex

from tagloom.functions.token_rules import TokenRules
from tagloom.plans.corpus import tokenize_prose
from tagloom.sources.tables import read_table
from tests.support import assert_rows, read_input_rows, table

RULE_KINDS = ("prefix", "suffix", "unit", "address", "infix")


def _reference_tokenize_chunk(rules, chunk):
    forms, prefixes, suffixes = rules.forms, [], []
    while chunk not in rules.pieces:
        units = [unit for unit in forms["unit"] if chunk[: -len(unit)][-1:].isdecimal()]
        prefix = max(filter(chunk.startswith, forms["prefix"]), key=len, default="")
        suffix = max(
            filter(chunk.endswith, [*forms["suffix"], *units]), key=len, default=""
        )
        if not prefix + suffix or chunk in (prefix, suffix):
            break
        if prefix and chunk.removesuffix(suffix) not in rules.pieces:
            prefixes, chunk = [*prefixes, prefix], chunk.removeprefix(prefix)
        else:
            suffixes, chunk = [suffix, *suffixes], chunk.removesuffix(suffix)
    if chunk in rules.pieces:
        return [*prefixes, *rules.pieces[chunk], *suffixes]
    if not forms["infix"] or any(marker in chunk for marker in forms["address"]):
        return [*prefixes, chunk, *suffixes]
    infixes = "|".join(map(regex.escape, sorted(forms["infix"], key=len, reverse=True)))
    return [
        *prefixes,
        *regex.split(rf"(?<=[\p{{L}}\p{{M}}])({infixes})(?=\p{{L}})", chunk),
        *suffixes,
    ]


def reference_tokenize(rules, text):
    chunks = (_reference_tokenize_chunk(rules, chunk) for chunk in (text or "").split())
    return [token for tokens in chunks for token in tokens if token]


def test_tokenize_prose_matches_reference(spark, medium_dir):
    rules = TokenRules.of(read_table(spark, medium_dir, "token_rules"))
    texts = {
        row["request_id"]: row["raw_text"]
        for row in read_input_rows(medium_dir, "prose_requests")
    }
    expected = [
        (request_id, reference_tokenize(rules, text))
        for request_id, text in texts.items()
    ]
    assert_rows(tokenize_prose(spark, medium_dir), expected)


@pytest.mark.parametrize("n_rules", [0, 2, 5, 9])
def test_overlapping_unicode_rules_match_reference(spark, n_rules):
    rng = random.Random(n_rules)

    def random_string(max_length):
        alphabet = "a1.é…𝕒\N{REPLACEMENT CHARACTER}"
        return "".join(rng.choices(alphabet, k=rng.randint(1, max_length)))

    forms = {
        kind: sorted({random_string(3) for _ in range(n_rules)}) for kind in RULE_KINDS
    }
    rules = TokenRules(
        forms, {text: list(text) for text in map(random_string, [4] * n_rules)}
    )
    texts = [" ".join(map(random_string, [4, 8, 8, 30])) for _ in range(500)]
    result_df = table(spark, "text string", zip(texts)).select("text", rules("text"))
    assert_rows(result_df, [(text, reference_tokenize(rules, text)) for text in texts])


def test_runtime_scales_linearly_with_affix_count(spark, odd_dir):
    rules = TokenRules.of(read_table(spark, odd_dir, "token_rules"))

    def measure_runtime(n_affixes):
        text_expr = f"repeat('(', int(id) + {n_affixes}) || 'é' || repeat(',', {n_affixes}) AS text"
        tokens_df = (
            spark.range(1, numPartitions=1)
            .selectExpr(text_expr)
            .select(rules("text").alias("cut"))
        )
        count_df = tokens_df.selectExpr("array_size(cut)")
        start_time = time.perf_counter()
        assert count_df.collect()[0][0] == 2 * n_affixes + 1
        return time.perf_counter() - start_time

    small_secs, large_secs = (
        min(map(measure_runtime, [n] * 2)) for n in (10_000, 80_000)
    )
    assert large_secs < 2 * 8 * small_secs
