"""Tests for scratch storage and parallelism utilities."""

import os
from types import SimpleNamespace
from urllib.parse import urlparse

import pytest

from tagloom.runtime.parallel import core_count, spread, run_concurrently
from tagloom.runtime.scratch import materialize, scratch_dir, short_lived_tables
from tests.support import physical_plan


def _first_file(df):
    return urlparse(df.inputFiles()[0]).path


def test_materialize_writes_to_checkpoint_dir(spark):
    materialized = materialize(spark.range(3), "numbers")
    assert _first_file(materialized).startswith(spark.conf.get("spark.checkpoint.dir"))
    assert "Range" not in physical_plan(materialized)


def test_scratch_dir_requires_checkpoint_dir_on_cluster():
    spark_context = SimpleNamespace(
        master="yarn", applicationId="app", getCheckpointDir=lambda: None
    )
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        scratch_dir(SimpleNamespace(conf={}, sparkContext=spark_context), "numbers")


def test_cleanup_removes_only_tables_created_in_scope(spark):
    outer_path = _first_file(materialize(spark.range(3), "outer"))
    with short_lived_tables(spark):
        (inner_path,) = run_concurrently(
            spark, lambda: _first_file(materialize(spark.range(3), "inner"))
        )
        assert os.path.exists(inner_path)
    assert os.path.exists(outer_path) and not os.path.exists(inner_path)


def test_only_small_inputs_are_repartitioned_to_core_count(spark):
    assert spread(
        spark.range(100, numPartitions=1)
    ).rdd.getNumPartitions() == core_count(spark)
    assert "Exchange" not in physical_plan(spread(spark.range(10**13)))


def test_lasting_flag_defers_cleanup_to_enclosing_scope(spark):
    with short_lived_tables(spark):
        with short_lived_tables(spark):
            retained_path = _first_file(
                materialize(spark.range(3), "lasting", lasting=True)
            )
        assert os.path.exists(retained_path)
    assert not os.path.exists(retained_path)
