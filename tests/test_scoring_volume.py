"""Tests that sentence assembly for scoring is correct and shuffles tokens only once."""

import numpy as np
import pyarrow.parquet as pq
import pytest
from tagloom.operators import sentences
from tests.support import stage_total, table, collect_sorted

TOKEN_ROWS_SCHEMA = "row_id long, sentence_key string, word string, pos_tag string"


@pytest.mark.parametrize("max_tokens", [16, 1000])
def test_assembles_sentences_across_ranges_and_repeated_keys(spark, max_tokens):
    keys = {0: "a", 3: "b", 4: "c", 90: "a", 95: "d", 97: "c", 299: "e"}
    rows = [(row_id, keys.get(row_id), f"w{row_id}", "NN") for row_id in range(300)]
    words_by_key, key = {}, None
    for _, row_key, word, _ in rows:
        words_by_key.setdefault(key := row_key or key, []).append(word)
    expected = [
        (
            key,
            start // max_tokens,
            start,
            piece := words[start:][:max_tokens],
            ["NN"] * len(piece),
        )
        for key, words in words_by_key.items()
        for start in range(0, len(words), max_tokens)
    ]
    clean_df = sentences.clean_token_rows(
        table(spark, TOKEN_ROWS_SCHEMA, rows[::-1]), with_ranges=True
    )
    assert (
        collect_sorted(sentences.build_sentence_pieces(clean_df, max_tokens))
        == expected
    )


def test_tokens_are_not_reshuffled_after_forward_fill(spark):
    tokens_df = spark.range(40_000).selectExpr(
        "id row_id",
        "IF(id % 20 = 0, string(id), NULL) sentence_key",
        "md5(string(id)) word",
        "'NN' pos_tag",
    )
    clean_df = sentences.clean_token_rows(tokens_df, with_ranges=True)
    with stage_total(spark, "shuffleWriteBytes") as fill_shuffle_bytes:
        clean_df.write.format("noop").mode("append").save()
    with stage_total(spark, "shuffleWriteBytes") as total_shuffle_bytes:
        pieces_df = sentences.build_sentence_pieces(clean_df)
    assert (
        pieces_df.count() == 2000
        and total_shuffle_bytes.value < 1.5 * fill_shuffle_bytes.value
    )
