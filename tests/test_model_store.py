"""Tests for saving, loading and validating models."""

from dataclasses import replace

import numpy as np
import pytest
from pyspark.sql.functions import expr

from tagloom.models import store
from tagloom.models.model import BROADCAST_SETTING, ModelError, Shape
from tagloom.plans import inference, inputs
from tagloom.sources.tables import read_table
from tests.support import assert_rows, collect_sorted


def test_save_and_load_round_trip(spark, odd_dir, tmp_path):
    model = inputs.word_lm(odd_dir).load(spark, with_moments=True)
    assert (model.epoch, model.step, model.loss) == (2, 40, 3)
    for _ in range(2):
        store.save_model(spark, replace(model, step=2**40 + 1), str(tmp_path))
    loaded = store.load_model(spark, str(tmp_path), with_moments=True)
    assert (loaded.shape, loaded.lists, loaded.step) == (
        model.shape,
        model.lists,
        2**40 + 1,
    )
    for slot, tensors in model.slots.items():
        assert all(
            np.array_equal(loaded.slots[slot][name], tensors[name]) for name in tensors
        )


def test_uncommitted_save_is_not_loaded(spark, odd_dir, tmp_path):
    model = inputs.csv_tagger(odd_dir).load(spark)
    store.stage_tables(store.to_tables(spark, model), str(tmp_path))
    with pytest.raises(ModelError, match="no completely saved model"):
        store.load_model(spark, str(tmp_path))
    store.save_model(spark, replace(model, epoch=7), str(tmp_path))
    store.stage_tables(store.to_tables(spark, replace(model, epoch=8)), str(tmp_path))
    assert store.load_model(spark, str(tmp_path)).epoch == 7


@pytest.mark.parametrize(
    ("part", "column", "damage", "complaint"),
    [
        ("tensors", "vals", "IF(row_no = 3, slice(vals, 1, 1), vals)", "not 3 wide"),
        (
            "tensors",
            "vals",
            "transform(vals, x -> IF(row_no = 5, float('nan'), x))",
            "NaN",
        ),
        ("tensors", "row_no", "IF(row_no = 2, 1, row_no)", "exactly the rows"),
        (
            "tensors",
            "slot_name",
            "IF(tensor_name = 'out.bias', 'lost', slot_name)",
            "bias is missing",
        ),
        (
            "lists",
            "list_name",
            "IF(entry_text = 'MD', 'lost', list_name)",
            "rows 0 to 35",
        ),
        ("lists", "entry_text", "replace(entry_text, '<unk>', 'x')", "<unk>"),
    ],
)
def test_corrupt_model_raises_descriptive_error(
    spark, odd_dir, part, column, damage, complaint
):
    tables = inputs.csv_tagger(odd_dir).tables(spark)
    corrupt_df = getattr(tables, part).withColumn(column, expr(damage))
    with pytest.raises(ModelError, match=complaint):
        store.restore_model(replace(tables, **{part: corrupt_df}))


def test_vocabulary_above_broadcast_threshold_falls_back_to_join(
    spark, small_dir, configure
):
    expected = collect_sorted(inference.tag_sentences(spark, small_dir))
    configure(BROADCAST_SETTING, 400_000)
    assert "word" not in inputs.bi_tagger(small_dir).load(spark).lists
    assert_rows(inference.tag_sentences(spark, small_dir), expected)


def test_parameter_counts_for_typical_architectures():
    assert (
        Shape(1000, 50, 100, 128, 2, True).n_parameters
        == 100 * 1000 + 257 * 50 + 630_784
    )
    assert Shape(1000, 1000, 128, 1024).n_parameters == 1153 * 1000 + 4_726_784
