"""Tests for weighted averaging of tensor rows across tasks."""

import numpy as np
import pyarrow as pa

from tagloom.models import merging
from tagloom.models.merging import WeightedRows
from tagloom.runtime.session import ship_package
from tests.support import physical_plan, collect_sorted


def test_tree_aggregation_merges_weighted_rows_across_tasks(spark):
    rng = np.random.default_rng(0)
    n_tasks = 100
    width = 40_000
    totals = np.zeros((7, 1))
    weights = np.zeros(7)
    blocks = []
    for task_id in range(n_tasks):
        row_nos = np.sort(rng.choice([0, 1, 2, 4, 6], size=2, replace=False))
        values = rng.normal(size=(2, 1)).astype(np.float32)
        weight = rng.uniform(1, 5)
        totals[row_nos] += values * weight
        weights[row_nos] += weight
        rows = WeightedRows.of(np.repeat(values, width, axis=1), weight, row_nos)
        blocks += merging.to_blocks(task_id, "weight", "embedding", rows)

    ship_package(spark)
    merged = merging.merge_blocks(
        spark.createDataFrame(pa.Table.from_batches(blocks)), n_tasks
    )
    assert physical_plan(merged).count("FlatMapGroupsInArrow") == 2
    actual = merging.collect_blocks(merged)["weight"]["embedding"]
    assert actual.row_nos.tolist() == [0, 1, 2, 4, 6]
    assert np.allclose(actual.weights, weights[actual.row_nos])
    assert np.allclose(actual.totals, totals[actual.row_nos], atol=1e-4)


def test_bundled_sparse_merge_matches_per_block_merge(spark):
    rng = np.random.default_rng(0)
    width = 4
    blocks = []
    for task_id in range(70):
        row_nos = np.sort(
            rng.choice(40, size=20, replace=False)
        ) * merging.rows_per_block(width)
        rows = WeightedRows.of(
            rng.random((20, width), np.float32), 1 + task_id, row_nos
        )
        blocks += merging.to_blocks(task_id, "weight", f"tensor {task_id % 3}", rows)
    assert len(blocks) == 70

    ship_package(spark)
    blocks_df = spark.createDataFrame(pa.Table.from_batches(blocks))
    per_block, bundled = (
        merging.merge_blocks(blocks_df, 70, sparse) for sparse in (False, True)
    )
    assert "FlatMapGroupsInArrow [bundle" in physical_plan(bundled)
    assert collect_sorted(bundled) == collect_sorted(per_block)
