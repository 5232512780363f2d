"""Operator tests on small inputs with hand-computed expected results."""

import math
from datetime import timedelta

from tagloom.operators import batching, scores, statistics
from tagloom.sources.tables import SCHEMAS
from tests.odd_tables import NOON
from tests.support import assert_rows, table

SENTENCES_SCHEMA = "split_name string, tokens array<string>, tags array<string>"
ANNOTATED_ROWS = [
    ("train", ["a", "b", "a"], ["D", "N", "D"]),
    ("train", ["c"], ["V"]),
    ("train", None, None),
    ("test", ["z", "z"], ["X", "X"]),
]


def _make_batch_log(spark):
    def make_row(split, batch_no, n_tokens, loss, accuracy, start, end):
        timestamps = (NOON + timedelta(seconds=seconds) for seconds in (start, end))
        return 7, "language", 1, split, batch_no, n_tokens, loss, accuracy, *timestamps

    rows = [
        make_row("train", 0, 10, 1.0, 0.5, 0, 30),
        make_row("train", 1, 30, 3.0, 1.0, 30, 100),
        make_row("train", 2, 0, 9.0, 0.0, 100, 101),
        make_row("valid", 0, 5, math.inf, None, 101, 125),
        make_row("test", 0, 4, 0.0, None, 500, 900),
    ]
    return table(spark, SCHEMAS["batch_log"], rows)


def test_distinct_tags(spark):
    rows = [("s1", "WP$"), ("s1", "WP$"), ("s2", "WP$"), ("s2", "MD"), ("s2", "odd")]
    result_df = statistics.distinct_tags(
        table(spark, "sentence_key string, pos_tag string", rows)
    )
    assert_rows(result_df, [("WP$", 1, 3, 2), ("MD", 36, 1, 1), ("odd", None, 1, 1)])


def test_tag_distribution(spark):
    result_df = statistics.tag_distribution(
        table(spark, SENTENCES_SCHEMA, ANNOTATED_ROWS), {"own": "tags"}
    )
    train_rows = [
        ("train", "own", *tag)
        for tag in [("D", 2, 0.5), ("N", 1, 0.25), ("V", 1, 0.25)]
    ]
    assert_rows(result_df, [*train_rows, ("test", "own", "X", 2, 1.0)])


def test_corpus_stats(spark):
    result_df = statistics.corpus_stats(
        table(spark, SENTENCES_SCHEMA, ANNOTATED_ROWS), ["tags"], batch_size=2
    )
    assert_rows(
        result_df, [("train", 3, 4, 3, 3, 2, 3, 4), ("test", 1, 2, 2, 1, 1, 3, 4)]
    )


def test_log_softmax_and_top_class(spark):
    rows = [(0, [1000.0, 1000.0]), (1, [-1.0, 2.0])]
    logits_df = table(spark, "pos int, logits array<float>", rows)
    log_norm = math.log(1 + math.exp(-3))
    expected = [
        (0, 0, -math.log(2)),
        (0, 1, -math.log(2)),
        (1, 0, -3 - log_norm),
        (1, 1, -log_norm),
    ]
    assert_rows(scores.log_softmax(logits_df, ["pos"]), expected)
    assert_rows(scores.top_class(logits_df).drop("logits"), [(0, 0, 0.0), (1, 1, 3.0)])


def test_flatten_unpadded(spark):
    schema = (
        "id int, word_nos array<long>, gold_nos array<long>, logits array<array<float>>"
    )
    rows = [(1, [5, 6, 1], [3, 0, 2], [[0.5], [1.5], [2.5]]), (2, [5], [3, 3], [[0.5]])]
    result_df = scores.flatten_unpadded(table(spark, schema, rows), ["id"])
    assert_rows(result_df, [(1, 0, 5, 3, [0.5]), (1, 2, 1, 2, [2.5])])


def test_pad_batches(spark):
    schema = "split_name string, batch_no int, n_tokens int, ids array<int>"
    rows = [("test", 0, 1, [7]), ("test", 0, 3, [4, 5, 6]), ("test", 1, 1, [8])]
    result_df = batching.pad_batches(table(spark, schema, rows), {"ids": 1})
    assert_rows(result_df.select("ids"), [([7, 1, 1],), ([4, 5, 6],), ([8],)])
