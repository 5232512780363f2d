"""Tests that sketches and random sampling stay within their documented error bounds."""

import math
from collections import Counter, defaultdict

import numpy as np
import pytest

from tagloom.operators import metrics, scores, sketches
from tagloom.plans import estimates, logs, logs_sql
from tests.support import assert_rows, run_sql, read_input_rows, table, collect_sorted


@pytest.fixture(params=["odd_dir", "medium_dir"])
def data_dir(request):
    return request.getfixturevalue(request.param)


def test_approx_vocabulary_size(spark, data_dir):
    corpora = {
        "token_rows": [
            r["word"]
            for r in read_input_rows(data_dir, "token_rows")
            if r["word"] is not None
        ],
        "tagged_sentences": [
            w
            for r in read_input_rows(data_dir, "tagged_sentences")
            for w in r["tokens"] or ()
        ],
        "corpus_lines": [
            w
            for r in read_input_rows(data_dir, "corpus_lines")
            for w in r["line_text"].split()
        ],
    }
    assert collect_sorted(estimates.approx_vocabulary_size(spark, data_dir)) == [
        (
            name,
            len(words),
            *(
                pytest.approx(len(set(w)), rel=0.03)
                for w in (words, map(str.lower, words))
            ),
        )
        for name, words in sorted(corpora.items())
    ]


def _assert_frequent(result_df, words):
    exact_counts = Counter(words)
    approx_counts = {word: count for word, count, _ in collect_sorted(result_df)}
    assert {row[2] for row in collect_sorted(result_df)} == {len(words)}
    assert {word for word, n in exact_counts.items() if n * 1000 >= len(words)} <= set(
        approx_counts
    )
    assert all(
        0 <= count - exact_counts[word] <= len(words) / 4000
        for word, count in approx_counts.items()
    )


def test_approx_frequent_words(spark, data_dir):
    words = [
        row["word"]
        for row in read_input_rows(data_dir, "token_rows")
        if row["word"] is not None
    ]
    _assert_frequent(estimates.approx_frequent_words(spark, data_dir), words)


def test_approx_frequent_words_when_cardinality_exceeds_sketch_capacity(spark):
    df = spark.range(300_000).selectExpr(
        "string(IF(id % 1000 < 40, id % 1000, id)) AS word"
    )
    _assert_frequent(
        sketches.approx_frequent_words(df), df.toArrow()["word"].to_pylist()
    )


def test_approx_frequent_words_is_empty_for_all_null_input(spark):
    assert (
        collect_sorted(
            sketches.approx_frequent_words(table(spark, "word string", [(None,)]))
        )
        == []
    )


def _assert_quantiles(actual, values_by_key, percentiles):
    assert [row[:2] for row in actual] == [
        (key, p) for key in sorted(values_by_key) for p in percentiles
    ]
    for key, percentile, count, quantile in actual:
        values = np.array(values_by_key[key])
        assert (
            count == len(values)
            and np.isclose(values, quantile, rtol=0, atol=1e-9).any()
        )
        assert (values < quantile - 1e-9).mean() <= percentile / 100 + 0.005
        assert (values <= quantile + 1e-9).mean() >= percentile / 100 - 0.005


def test_approx_length_quantiles(spark, data_dir):
    lengths = defaultdict(list)
    for row in filter(
        lambda row: row["tokens"], read_input_rows(data_dir, "tagged_sentences")
    ):
        lengths[row["split_name"]].append(len(row["tokens"]))
    actual = collect_sorted(estimates.approx_length_quantiles(spark, data_dir))
    _assert_quantiles(actual, lengths, estimates.LENGTH_PERCENTS)


def test_approx_loss_quantiles(spark, data_dir):
    losses = defaultdict(list)
    for eval_id, loss in run_sql(data_dir, logs_sql.TOKEN_LOSSES)[1]:
        losses[eval_id].append(loss)
    _assert_quantiles(
        collect_sorted(logs.approx_loss_quantiles(spark, data_dir)),
        losses,
        logs.LOSS_PERCENTS,
    )


def test_sampled_classes_follow_softmax_distribution(spark, data_dir):
    probs = defaultdict(lambda: np.zeros(logs.N_CLASSES))
    for score_id, pos, class_no, log_prob in run_sql(data_dir, logs_sql.LOG_SOFTMAX)[1]:
        probs[score_id, pos][class_no] = math.exp(log_prob)
    samples = collect_sorted(logs.sample_class(spark, data_dir))
    assert [row[:2] for row in samples] == sorted(probs)
    assert [row[3] for row in samples] == pytest.approx(
        [probs[row[:2]][row[2]] for row in samples]
    )
    counts = [*np.bincount([row[2] for row in samples], minlength=logs.N_CLASSES)]
    counts.append(
        sum(probs[row[:2]][row[2]] == probs[row[:2]].max() for row in samples)
    )
    expected = np.array(
        [*sum(probs.values()), sum(p[p == p.max()].sum() for p in probs.values())]
    )
    assert (abs(counts - expected) <= 5 * np.sqrt(expected) + 5).all()
    assert collect_sorted(logs.sample_class(spark, data_dir)) == samples


def test_token_averaged_and_batch_averaged_metrics_differ(spark):
    logits_df = table(
        spark,
        "eval_id long, batch_no int, gold_nos array<long>, logits array<array<float>>",
        [(1, 0, [0, 1], [[2, 1, 0], [0, 0, 0]]), (1, 1, [1], [[1000, 1001, 999]])],
    )
    tokens = scores.evaluate_positions(
        logits_df, ["eval_id", "batch_no"], n_classes=3, pad_id=-1
    )
    assert_rows(
        metrics.token_accuracy(tokens, ["eval_id"]), [(1, 3, 2, 2 / 3, 2, 0.75)]
    )
    expected = [
        (1, 0, 2, 0.753109, 0.637941, 0.580358),
        (1, 1, 1, 0.407606, 0.637941, 0.580358),
    ]
    assert_rows(metrics.cross_entropy(tokens, ["eval_id"]), expected, tolerance=1e-5)
