"""Tests for dataset splitting, subsetting and batching."""

from itertools import groupby

import numpy as np

from tagloom.operators import batching, sentences
from tagloom.operators.tokens import tokenize_lines
from tagloom.operators.vocabulary import first_seen_vocab
from tagloom.plans import examples
from tests.support import records, read_input_rows, table, collect_sorted


def test_take_fraction_uses_double_precision(spark):
    assert collect_sorted(sentences.take_fraction(spark.range(100), ["id"], 0.29)) == [
        (n, n) for n in range(28)
    ]


def test_ordered_split_supports_numeric_sort_key(spark):
    split_df = sentences.ordered_split(spark.range(8, 12), 0.75, 0.5, order="id")
    assert collect_sorted(split_df) == [
        (8, 0, "train", True),
        (9, 1, "train", False),
        (10, 2, "train", False),
        (11, 3, "test", False),
    ]


def test_take_sentences_supports_large_offsets(spark):
    corpus = spark.range(5000).selectExpr("id", "id % 2 AS half")
    for start in (3, 2000):
        subset = sentences.take_sentences(
            corpus, ["id"], ["half"], count=1, start=start
        )
        assert collect_sorted(subset) == [
            (2 * start, 0, start),
            (2 * start + 1, 1, start),
        ]


def test_training_batches_are_sorted_within_shuffled_pools(spark):
    lengths_df = spark.range(1003).selectExpr(
        "id AS sentence_id", "int(1 + id * 7 % 31) AS n_tokens"
    )
    batched_df = batching.bucket_batches(lengths_df, batch_size=10, batches_per_pool=30)
    rows = sorted(
        records(batched_df),
        key=lambda r: (r["pool_no"], r["n_tokens"], r["sentence_id"]),
    )
    assert [row["pool_no"] for row in rows] == [n // 300 for n in range(1003)]
    assert [row["slot_no"] for row in rows] == [n % 10 for n in range(1003)]
    batch_nos = [batch_no for batch_no, _ in groupby(row["batch_no"] for row in rows)]
    assert sorted(batch_nos) == list(range(101))
    assert abs(np.corrcoef(batch_nos, range(101))[0, 1]) < 0.35
    assert (
        abs(
            np.corrcoef([[r["pool_no"], r["sentence_id"]] for r in rows], rowvar=False)[
                0, 1
            ]
        )
        < 0.12
    )

    assert collect_sorted(
        batching.bucket_batches(lengths_df.repartition(5), 10, 30)
    ) == collect_sorted(batched_df)
    assert collect_sorted(
        batching.bucket_batches(lengths_df, 10, 30, seed=1)
    ) != collect_sorted(batched_df)


def test_nonempty_training_sentences_get_unique_batch_slots(spark, odd_dir):
    train_rows = [
        row
        for row in read_input_rows(odd_dir, "tagged_sentences")
        if row["split_name"] == "train"
    ]
    expected = sorted(
        (row["sentence_id"], len(row["tokens"])) for row in train_rows if row["tokens"]
    )
    assignments = collect_sorted(examples.bucket_training_batches(spark, odd_dir))
    assert [row[:2] for row in assignments] == expected
    assert len({row[3:] for row in assignments}) == len(assignments)
