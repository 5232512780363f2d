"""Word vectors are exact sums, and the classifier is accurate and calibrated on held-out rows."""

import re
import tracemalloc
from collections import Counter, defaultdict
from dataclasses import replace

import numpy as np
import pyarrow as pa
import pytest
import xxhash

from tagloom.llm import quality, queries, random_indexing, waves
from tagloom.llm.arrays import hash_words
from tagloom.llm.columns import to_utf8
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    preserves_extra_columns,
    documents,
    generate_prose,
)
from tests.support import records, read_input_rows, table

LABELS_SCHEMA = "doc_id long, quality int"


def keys_of(text):
    tokens = random_indexing.tokenize([text.encode()])
    return np.column_stack((tokens.words, tokens.shapes.astype(np.uint64)))[
        tokens.word_nos
    ]


def compute_pooled_vectors(spark, vectors, texts):
    docs_df = documents(spark, list(enumerate(texts))).select("doc_id", to_utf8("text"))
    pooled_df = random_indexing.map_pooled(
        docs_df.toDF("key", "text"), vectors, list, "x array<double>"
    )
    return np.array([row.x for row in sorted(pooled_df.collect())])


@pytest.mark.parametrize(
    ("n_broadcast", "max_direct"), [(0, 1), (40, 1024), (1 << 17, 1024)]
)
def test_word_vectors_sum_the_index_vectors_of_all_neighbours(
    spark, monkeypatch, n_broadcast, max_direct
):
    monkeypatch.setattr(random_indexing, "_MAX_DIRECT_SHARDS", max_direct)
    monkeypatch.setattr(random_indexing, "_TEXT_BYTES_PER_SHARD", 400)
    monkeypatch.setattr(random_indexing, "_BROADCAST_WORDS", n_broadcast)
    texts = [generate_prose(n, 40) for n in range(20)] + ["alone"]
    vectors = random_indexing.word_vectors(
        documents(spark, list(enumerate([*texts, None])))
    )
    sums = defaultdict(lambda: np.zeros(random_indexing.DIMENSIONS))
    for keys in map(keys_of, texts):
        for pair in np.column_stack((keys[:-1].ravel(), keys[1:].ravel())):
            for target_key, dims in zip(
                pair, random_indexing.index_vector_dimensions(pair[::-1], 0)
            ):
                np.add.at(sums[target_key], dims, (1, -1, 1, -1))

    # Lower the text size per shard to force shard replication.
    monkeypatch.setattr(random_indexing, "_TEXT_BYTES_PER_SHARD", 100)
    query_texts = [
        *sorted({word for text in texts for word in text.split()}),
        "unseen",
        *texts,
    ]
    for text, actual in zip(
        query_texts, compute_pooled_vectors(spark, vectors, query_texts), strict=True
    ):
        unit_vectors = np.array([sums[key] for key in keys_of(text).ravel()])
        unit_vectors /= np.maximum(
            np.linalg.norm(unit_vectors, axis=1, keepdims=True), 1
        )
        indices = np.arange(len(unit_vectors)).reshape(-1, 2)
        mean, _, rms_diff = random_indexing.pool_vectors(unit_vectors, indices)[
            :-1
        ].reshape(3, -1)
        assert np.allclose(actual[:-1].reshape(3, -1)[::2], [mean, rms_diff], atol=1e-6)


def test_words_with_colliding_low_hash_bits_get_distinct_vectors(spark):
    words = np.array([f"w{n:04}" for n in range(2000)])
    low_bits = hash_words([word.encode() for word in words]).astype(np.uint16)
    word_a, word_b = words[low_bits == np.bincount(low_bits).argmax()][:2].tolist()
    texts = [(1, f"red {word_a} green"), (2, f"cold {word_b} warm")]
    vectors = random_indexing.word_vectors(documents(spark, texts))
    assert not np.allclose(
        *compute_pooled_vectors(spark, vectors, [word_a, word_b]), atol=0.01
    )


def test_shard_merge_peak_memory_is_bounded_by_packed_input_size():
    words = np.random.default_rng(0).integers(2000, size=60_000)
    block = random_indexing._compute_block_sums(
        random_indexing.tokenize([" ".join(map(str, words)).encode()]), 0, 1, 0
    )
    rows = pa.Table.from_batches([block] * 128)
    tracemalloc.start()
    merged = random_indexing._merge_shard(rows, 1)
    _, peak = tracemalloc.get_traced_memory()
    tracemalloc.stop()
    assert peak < 4 * rows.nbytes
    assert np.allclose(
        *map(random_indexing._to_unit_vectors, (merged, pa.table(block)))
    )


def test_pooling_does_not_truncate_long_text():
    tokens = random_indexing.tokenize(
        [(generate_prose(0, 20_000) + " SPAM!!" * 20_000).encode()]
    )
    indices = np.column_stack(
        (tokens.word_nos, len(tokens.words) + tokens.shapes[tokens.word_nos])
    )
    vectors = np.random.default_rng(0).normal(
        size=(indices.max() + 1, random_indexing.DIMENSIONS)
    )
    embeddings = vectors[indices].reshape(len(indices), -1)
    rms_diff = np.sqrt((np.diff(embeddings, axis=0) ** 2).sum(axis=0) / len(embeddings))
    expected = np.hstack(
        (embeddings.mean(axis=0), embeddings.std(axis=0), rms_diff, np.log(40_000))
    )
    assert np.allclose(random_indexing.pool_vectors(vectors, indices), expected)


def test_network_gradient_matches_finite_differences():
    rng = np.random.default_rng(0)
    inputs = rng.normal(size=(30, 5))
    labels = rng.integers(2, size=30)
    network = quality.fit_network(inputs, labels)
    point, direction = rng.normal(size=(2, len(network.weights)))
    base, perturbed = (
        replace(network, weights=point + h * direction).loss(inputs, labels)
        for h in (0, 1e-7)
    )
    assert (perturbed[0] - base[0]) / 1e-7 == pytest.approx(
        base[1] @ direction, rel=1e-4
    )


def test_temperature_scaling_corrects_overconfidence():
    rng = np.random.default_rng(0)
    logits = rng.normal(0, 2, 20_000)
    labels = (rng.random(20_000) < 1 / (1 + np.exp(-logits))).astype(float)
    assert quality.fit_temperature(3 * logits, labels) == pytest.approx(3, rel=0.06)


def test_held_out_documents_are_classified(spark, medium_dir):
    labels = {
        row["doc_id"]: row["quality"] for row in read_input_rows(medium_dir, "labels")
    }
    rows = records(queries.quality_scores(spark, medium_dir))
    assert len(rows) == len(read_input_rows(medium_dir, "documents"))
    for label in (0, 1):
        held_out = [
            row
            for row in rows
            if row["held_out"] and labels.get(row["doc_id"]) == label
        ]
        assert np.mean([row["predicted"] == label for row in held_out]) >= 0.9


def test_model_is_independent_of_partitioning_with_edge_case_rows_and_labels(spark):
    # Synthetic low-quality text: the same prose in uppercase, with "!!" between words.
    texts = [
        (n, generate_prose(n, 60).upper().replace(" ", "!! ")) for n in range(100, 130)
    ]
    texts += [(n, generate_prose(n, 60)) for n in range(130, 160)]
    label_rows = [(n, int(n >= 130)) for n, _ in texts if n % 3]
    labels_df = table(
        spark,
        LABELS_SCHEMA,
        [*label_rows, *label_rows[:4], (None, 0), (1, 1), (4, 1), (6, None), (999, 0)],
    )
    model, repartitioned_model = (
        quality.fit_quality_model(
            documents(spark, texts + EDGE_CASE_ROWS, n), labels_df, max_examples=35
        )
        for n in (1, 4)
    )
    assert np.array_equal(model.network.weights, repartitioned_model.network.weights)
    rows = records(
        quality.score_quality(documents(spark, texts + EDGE_CASE_ROWS), model)
    )
    assert len(rows) == len(texts + EDGE_CASE_ROWS) and preserves_extra_columns(rows)
    scores = {row["text"]: row["score"] for row in rows}
    assert all((scores[text] > 0.5) == (n >= 130) for n, text in texts)
    assert scores[None] == scores[""] == 0 and all(
        0 <= score <= 1 for score in scores.values()
    )


def _reference_feature_keys(word):
    """Return a word's hash and shape (character classes of its first and last byte, and length)."""
    char_classes = [
        rb"[a-z\x80-\xff]",
        b"[A-Z]",
        b"[0-9]",
        b"[.]",
        b"[,;:]",
        b"[!?]",
        b"[\"'()-]",
    ]
    first_class, last_class = (
        sum(
            class_id
            for class_id, pattern in enumerate(char_classes, 1)
            if re.match(pattern, byte)
        )
        for byte in (word[:1], word[-1:])
    )
    return (
        xxhash.xxh3_64_intdigest(word),
        (8 * first_class + last_class) * 12 + min(len(word), 12) - 1,
    )


def _reference_scores(texts, network):
    keys = {
        text: list(map(_reference_feature_keys, (text or "").encode().split()))
        for text in texts
    }
    cooccurrences = Counter(
        pair
        for text in texts
        for left, right in zip(keys[text], keys[text][1:])
        for pair in (*zip(left, right), *zip(right, left))
    )
    sums = defaultdict(lambda: np.zeros(random_indexing.DIMENSIONS))
    for (target_key, context_key), count in cooccurrences.items():
        (dims,) = random_indexing.index_vector_dimensions(
            np.array([context_key], np.uint64), 0
        )
        np.add.at(sums[target_key], dims, (count, -count, count, -count))
    hidden_weights = network.weights[:-25].reshape(-1, 24)
    output_weights = network.weights[-25:]
    for text in filter(keys.get, keys):
        vectors = np.array(
            [[sums[key] for key in token_keys] for token_keys in keys[text]]
        )
        vectors /= np.maximum(np.linalg.norm(vectors, axis=2, keepdims=True), 1)
        embeddings = vectors.reshape(len(vectors), -1)
        rms_diff = np.sqrt(
            (np.diff(embeddings, axis=0) ** 2).sum(axis=0) / len(embeddings)
        )
        pooled = np.hstack(
            (
                embeddings.mean(axis=0),
                embeddings.std(axis=0),
                rms_diff,
                np.log(len(embeddings)),
            )
        )
        activations = np.tanh(
            np.append((pooled - network.centre) / network.scale, 1) @ hidden_weights
        )
        yield text, 1 / (
            1
            + np.exp(-np.append(activations, 1) @ output_weights / network.temperature)
        )


def test_scoring_in_waves_matches_reference(spark, monkeypatch):
    rows = [*((100 + n, generate_prose(n, 5 + n)) for n in range(40)), *EDGE_CASE_ROWS]
    labels_df = table(
        spark, LABELS_SCHEMA, [(100 + n, int(n % 4 > 0 and n > 15)) for n in range(40)]
    )
    model = quality.fit_quality_model(documents(spark, rows), labels_df)
    expected = dict(_reference_scores([text for _, text in rows], model.network))
    assert np.ptp(list(expected.values())) > 0.1
    monkeypatch.setattr(waves, "_MIN_BYTES_PER_CORE", 1)
    monkeypatch.setattr(waves, "_MAX_WAVES", 3)
    actual = records(
        quality.score_quality(documents(spark, rows).select("text"), model)
    )
    assert Counter(row["text"] for row in actual) == Counter(text for _, text in rows)
    for row in actual:
        assert row["score"] == pytest.approx(
            expected.get(row["text"], 0), abs=1e-3
        ), row["text"]


def test_model_trained_on_empty_tables_gives_neutral_score(spark):
    model = quality.fit_quality_model(
        documents(spark, []), table(spark, LABELS_SCHEMA, [])
    )
    assert (
        quality.score_quality(documents(spark, [(1, "some words")]), model)
        .first()
        .score
        == 0.5
    )
    assert records(quality.score_quality(documents(spark, []), model)) == []
