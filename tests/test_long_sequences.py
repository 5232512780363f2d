"""Tests that chunked sequences produce the same results as unchunked sequences."""

import tracemalloc
from dataclasses import replace

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql.functions import col
from tagloom.models import arrow, lstm, scoring
from tagloom.models.dropout import Dropout
from tagloom.models.model import Model
from tagloom.operators import sentences
from tagloom.plans import inference, inputs
from tests.support import assert_rows, table, collect_sorted

PIECES_SCHEMA = "name string, piece_no long, tokens array<string>"


@pytest.fixture(scope="module")
def whole_and_cut(spark, odd_dir):
    tokens_df = inputs.load_clean_rows(spark, odd_dir)
    return sentences.build_sentence_pieces(tokens_df), sentences.build_sentence_pieces(
        tokens_df, max_tokens=16
    )


def test_only_sentences_over_max_tokens_are_chunked(whole_and_cut):
    unchunked, chunked = whole_and_cut
    expected = unchunked.selectExpr("sentence_key", "ceil(array_size(tokens) / 16)")
    assert collect_sorted(chunked.groupBy("sentence_key").count()) == collect_sorted(
        expected
    )


def _use_tiny_blocks(monkeypatch, module):
    original_run = module.run_with_model

    def run_with_tiny_blocks(examples, model, task, *args):
        def patched_task(model, batches):
            with pytest.MonkeyPatch.context() as worker_patch:
                worker_patch.setattr(arrow, "_GATES_AT_ONCE", 60)
                yield from task(model, batches)

        return original_run(examples, model, patched_task, *args)

    monkeypatch.setattr(module, "run_with_model", run_with_tiny_blocks)


def _random_tagger(shape):
    rng = np.random.default_rng(0)
    weights = {name: rng.normal(size=size) for name, size in shape.tensors().items()}
    for name in (name for name in weights if name.endswith("b_hh")):
        weights[name][0, shape.hidden_dim : 2 * shape.hidden_dim] += 4
    words = pa.array(["<unk>", *map(str, range(1, shape.n_words))])
    return Model(
        shape, {"weight": weights}, {"word": words, "tag": words[: shape.n_classes]}
    )


def test_dropout_preserves_mean_and_is_independent_across_layers_and_steps():
    next_mask = Dropout(0.25, (1, 2)).masks()
    first_mask = next_mask((400, 50))
    second_mask = next_mask((400, 50))
    other_mask_fn = Dropout(0.25, (1, 3)).masks()
    assert np.mean(first_mask == 0) == pytest.approx(0.25, abs=0.01)
    assert first_mask.mean() == pytest.approx(1, abs=0.02)
    for independent_mask in (second_mask, other_mask_fn((400, 50))):
        assert np.mean((first_mask == 0) & (independent_mask == 0)) == pytest.approx(
            1 / 16, abs=0.01
        )


@pytest.mark.parametrize(
    "query", ["tag_sentences", "line_perplexity", "next_word_predictions"]
)
def test_inference_is_independent_of_block_size(spark, odd_dir, monkeypatch, query):
    expected = collect_sorted(getattr(inference, query)(spark, odd_dir))
    _use_tiny_blocks(monkeypatch, scoring)
    assert_rows(getattr(inference, query)(spark, odd_dir), expected)


def test_blockwise_forward_pass_reduces_peak_memory(spark, odd_dir):
    weights = inputs.bi_tagger(odd_dir).load(spark).astype(np.float64).weights
    sequence = lstm.Sequences(np.arange(4000) % 7, np.array([4000]))

    def profile_forward_pass(max_tokens):
        tracemalloc.start()
        feature_sum = sum(
            output.features.sum()
            for _, output in lstm.forward_in_blocks(weights, sequence, max_tokens)
        )
        _, peak_bytes = tracemalloc.get_traced_memory()
        tracemalloc.stop()
        return feature_sum, peak_bytes

    baseline = profile_forward_pass(4000)
    blockwise = profile_forward_pass(100)
    assert (
        blockwise[0] == pytest.approx(baseline[0], rel=1e-12)
        and blockwise[1] < baseline[1] / 15
    )


def test_chunking_preserves_split_assignment_and_tagset_filtering(whole_and_cut):
    def collect_split_assignments(chunks):
        valid_df, _ = sentences.split_by_tagset(
            sentences.ordered_split(chunks), ["NN", "DT", "IN", "VB", "<UNK>"]
        )
        return collect_sorted(
            valid_df.select(
                "sentence_key", "sentence_no", "split_name", "is_kept"
            ).distinct()
        )

    assert (
        collect_split_assignments(whole_and_cut[0])
        == collect_split_assignments(whole_and_cut[1])
        != []
    )


@pytest.fixture(scope="module")
def never_forgets(spark, odd_dir):
    model = inputs.word_lm(odd_dir).load(spark)
    gate_biases = np.repeat([-2, 60, 0, 0], model.shape.hidden_dim)[None].astype(
        np.float32
    )
    return replace(
        model, slots={"weight": model.weights | {"l0.fwd.b_hh": gate_biases}}
    )


def _make_pieces(spark, chunk_size):
    words = "sho ul ta lamga zuvem . , w1 w2 sho sho ta".split()
    chunks = [
        ("a", n // chunk_size, words[n : n + chunk_size])
        for n in range(0, len(words), chunk_size)
    ]
    return table(spark, PIECES_SCHEMA, [*chunks, ("b", 0, ["ul"])]).withColumn(
        "labels", col("tokens")
    )
