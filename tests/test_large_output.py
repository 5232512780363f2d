"""Tests that an output layer above the broadcast threshold matches the in-memory model."""

import math
import shutil
from dataclasses import replace

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from tagloom.models import scoring, store
from tagloom.models.model import BROADCAST_SETTING, Model, Shape
from tests import brute_force
from tests.brute_force import ReferenceModel
from tests.support import assert_rows, table, collect_sorted

EXAMPLES_SCHEMA = "no long, tokens array<string>, labels array<string>"
BUDGET = 4000


def _random_model(n_words, word_tree, weight_std=1.0):
    shape = Shape(n_words, n_words, 3, 2, 2, word_tree=word_tree)
    rng = np.random.default_rng(0)
    weights = {
        name: rng.normal(0, weight_std, size) for name, size in shape.tensors().items()
    }
    words = pa.array([f"w{n}" if n != 7 else "<unk>" for n in range(n_words)])
    return Model(shape, {"weight": weights}, {"word": words})


@pytest.fixture
def as_tables(spark, configure):
    def to_table_backed_model(model):
        configure(BROADCAST_SETTING, BUDGET)
        model = store.restore_model(store.to_tables(spark, model))
        assert "word" not in model.lists
        return model

    return to_table_backed_model


def _make_examples(spark, lengths):
    rng = np.random.default_rng(1)
    lines = [
        [f"w{n}" for n in rng.integers(520, size=length + 1)] for length in lengths
    ]
    rows = [
        (example_id, words[:-1], words[1:]) for example_id, words in enumerate(lines)
    ]
    return table(spark, EXAMPLES_SCHEMA, [*rows, *rows[:1], (-1, None, None)])


def _reference_top_k(prompts, model, key_cols, k):
    words = model.classes.to_pylist()
    return [
        (*key_values, rank_no, words[word_id], math.exp(log_probs[-1][word_id]))
        for *key_values, log_probs in collect_sorted(
            scoring.score(prompts, model, key_cols, ["log_probs"])
        )
        for rank_no, word_id in enumerate(
            np.argsort(-np.array(log_probs[-1]), kind="stable")[:k], 1
        )
    ]


@pytest.mark.parametrize("word_tree", [False, True])
@pytest.mark.parametrize(
    ("spread", "count"), [(1.0, 5), (0.0, 200)], ids=["peaked", "all ties"]
)
def test_top_k_matches_for_in_memory_and_table_backed_models(
    spark, as_tables, word_tree, spread, count
):
    in_memory_model = _random_model(300, word_tree, spread)
    prompts = _make_examples(spark, range(1, 9)).drop("labels").dropna()
    expected = _reference_top_k(prompts, in_memory_model, ["no"], count)
    for model in (in_memory_model, as_tables(in_memory_model)):
        assert_rows(scoring.predict_next_words(prompts, model, ["no"], count), expected)


def _make_requests(spark, lengths):
    rows = [(sample_id, 5, n_words) for sample_id, n_words in enumerate(lengths)]
    return table(spark, "sample_id long, draw_key long, n_words int", rows)


@pytest.fixture(scope="module")
def text_dir(odd_dir, tmp_path_factory):
    """Return a data directory with a corpus small enough for brute-force gradient computation."""
    data_dir = shutil.copytree(odd_dir, tmp_path_factory.mktemp("text") / "tables")
    lines = (
        pq.read_table(data_dir / "corpus_lines.parquet")
        .sort_by("line_id")[:16]
        .to_pylist()
    )
    lines = [
        line | {"split_name": "train" if n < 10 else "test"}
        for n, line in enumerate(lines)
    ]
    pq.write_table(pa.Table.from_pylist(lines), data_dir / "corpus_lines.parquet")
    return str(data_dir)


def _reference_extended_model(data_dir):
    model = ReferenceModel(data_dir, "word_lm")
    words = list(
        dict.fromkeys([*model.classes, *brute_force.token_streams(data_dir)["train"]])
    )
    source_ids = np.array([model.id_of(word) for word in words])
    n_new = len(words) - len(model.ids)
    for tensors in (model.slots[slot] for slot in ("weight", "adam_m", "adam_v")):
        for name in ("embedding", "out.weight", "out.bias"):
            tensors[name] = tensors[name].take(source_ids, axis=int(name == "out.bias"))
    model.weights["out.bias"][0, source_ids == model.id_of("<unk>")] -= math.log(
        n_new + 1
    )
    model.classes, model.ids = words, {word: n for n, word in enumerate(words)}
    return model


def _reference_test_metrics(model, sequences):
    losses = [
        loss for sequence in sequences for loss in model.next_word_losses(sequence)
    ]
    n_unknown = sum(
        model.is_unknown(word) for sequence in sequences for word in sequence[1:]
    )
    return len(losses), n_unknown, np.mean(losses), np.exp(np.mean(losses))


@pytest.fixture(scope="module")
def plain_growth(text_dir):
    model = _reference_extended_model(text_dir)
    streams = brute_force.token_streams(text_dir)
    train, test = (brute_force.lanes(streams[name], 3, 4) for name in ("train", "test"))
    rows = [
        (2, len(model.ids), None, None, None, *_reference_test_metrics(model, test))
    ]
    for epoch_no, step_no in [(3, 41), (4, 42)]:
        _, *train_metrics = brute_force.clipped_adam_update(model, train, 4, step_no)
        rows.append(
            (
                epoch_no,
                len(model.ids),
                *train_metrics,
                *_reference_test_metrics(model, test),
            )
        )
    return rows, model
