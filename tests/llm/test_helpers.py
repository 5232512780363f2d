"""Tests for varint encoding, the optimizer, salted joins and connected components."""

import random

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given
from hypothesis import strategies as st

from tagloom.llm import arrays, components
from tagloom.llm.fitting import minimize
from tagloom.llm.joins import salted_left_join
from tests.support import table, collect_sorted


@given(st.lists(st.lists(st.integers(0, 2**63 - 1)), min_size=1))
def test_varints_round_trip_from_sliced_array(rows):
    values = np.array([value for row in rows for value in row], np.int64)
    encoded = arrays.encode_varints(
        values, arrays.sizes_to_offsets([len(row) for row in rows])
    )
    decoded, offsets = arrays.decode_varints(encoded[1:])
    assert [decoded[a:b].tolist() for a, b in zip(offsets, offsets[1:])] == rows[1:]


@given(st.lists(st.binary(max_size=30)), st.integers(1, 50))
def test_slices_cover_all_texts_within_soft_byte_limit(texts, limit):
    chunks = [
        texts[span]
        for span in arrays.slice_by_bytes(pa.array(texts, pa.binary()), limit)
    ]
    assert [text for chunk in chunks for text in chunk] == texts
    assert all(sum(map(len, chunk[:-1])) <= limit for chunk in chunks)


def test_minimize_converges_on_rosenbrock():
    def rosenbrock(point):
        x, y = point
        gradient = np.array([-2 * (1 - x) - 400 * x * (y - x * x), 200 * (y - x * x)])
        return (1 - x) ** 2 + 100 * (y - x * x) ** 2, gradient

    assert minimize(rosenbrock, np.zeros(2), 200) == pytest.approx([1, 1], abs=1e-4)


def test_salted_join_spreads_hot_key_across_partitions(spark, configure):
    configure("spark.sql.autoBroadcastJoinThreshold", -1)
    configure("spark.sql.adaptive.enabled", "false")
    skewed_df = spark.range(900).selectExpr(
        "id", "IF(id < 800, 0, nullif(id, 899)) AS k", "7 AS salt"
    )
    joined = salted_left_join(
        skewed_df, table(spark, "k long, v string", [(0, "a"), (850, "b")]), "k", "id"
    )
    counts = joined.groupBy("v", "salt").count()
    assert collect_sorted(counts) == [(None, 7, 99), ("a", 7, 800), ("b", 7, 1)]
    partition_sizes = (
        joined.selectExpr("spark_partition_id() AS task").groupBy("task").count()
    )
    assert max(count for _, count in collect_sorted(partition_sizes)) < 500


def test_connected_components_of_path_and_star_graphs_across_partitions(
    spark, configure
):
    configure("spark.sql.adaptive.coalescePartitions.enabled", "false")
    nodes = random.Random(0).sample(range(-500, 500), 260)
    groups = nodes[:40], nodes[40:60], sorted(nodes[60:])
    edges = [edge for group in groups[:2] for edge in zip(group, group[1:])]
    edges += [(node, groups[2][-1]) for node in groups[2]] + edges[:5] + [(999, 999)]
    result = components.connected_components(table(spark, "a long, b long", edges))
    assert collect_sorted(result) == sorted(
        (node, min(group)) for group in groups for node in group
    )


def test_edge_contraction_links_neighbours_across_batches(monkeypatch):
    monkeypatch.setattr(components, "_BATCHES_PER_CONTRACTION", 1)
    batches = (pa.record_batch({"node": [9], "parent": [parent]}) for parent in (1, 2))
    contracted_edges = pa.Table.from_batches(components._contract_edges(batches))
    assert {"node": 2, "parent": 1} in contracted_edges.to_pylist()
