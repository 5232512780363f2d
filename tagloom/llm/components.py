"""Distributed connected components for graphs too large for a single machine.

Two steps alternate, as in Kiveris et al. (2014): the edges within each partition are contracted
into stars, and each edge is then relinked to the smallest neighbour of its smaller endpoint.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import islice

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, explode, greatest, least

from tagloom.llm.joins import salted_left_join
from tagloom.runtime.scratch import drop_materialized, materialize
from tagloom.runtime.session import ship_package

EDGES_SCHEMA = "node long, parent long"

_BATCHES_PER_CONTRACTION = 100


class DisjointSets:
    """Union-find over ascending ``nodes``, with each set rooted at its smallest member."""

    def __init__(self, nodes: np.ndarray):
        self._nodes = nodes
        self._roots = np.arange(len(nodes))

    def unite(self, left: np.ndarray, right: np.ndarray) -> None:
        """Merge the sets of ``left[i]`` and ``right[i]`` for every ``i``."""
        left = np.searchsorted(self._nodes, left)
        right = np.searchsorted(self._nodes, right)
        while (is_disjoint := self._roots[left] != self._roots[right]).any():
            left = self._roots[left[is_disjoint]]
            right = self._roots[right[is_disjoint]]
            np.minimum.at(self._roots, np.maximum(left, right), np.minimum(left, right))
            while not np.array_equal(
                grandparents := self._roots[self._roots], self._roots
            ):
                self._roots = grandparents

    def stars(self) -> pa.RecordBatch:
        """Return an edge from each non-root node to the root of its set."""
        parents = self._nodes[self._roots]
        is_child = parents != self._nodes
        return pa.record_batch(
            {"node": self._nodes[is_child], "parent": parents[is_child]}
        )


def _contract_edges(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    # Chunks overlap by one edge, so a node's neighbours are merged even across a chunk boundary.
    overlap = []
    while chunk := list(islice(batches, _BATCHES_PER_CONTRACTION)):
        node, parent = (
            column.to_numpy() for column in pa.Table.from_batches(overlap + chunk)
        )
        sets = DisjointSets(np.union1d(node, parent))
        sets.unite(node, parent)
        yield sets.stars()
        overlap = [chunk[-1][-1:]]


def connected_components(edges: DataFrame) -> DataFrame:
    """Label each non-isolated ``node`` with its ``component``, the smallest node it can reach.

    ``edges`` must have two non-null integer columns. Edge direction, duplicate edges and
    self-loops are ignored.
    """
    ship_package(edges.sparkSession)
    endpoints = [col(column).cast("long") for column in edges.columns]
    edges = edges.select(
        greatest(*endpoints).alias("node"), least(*endpoints).alias("parent")
    )
    prev_stars = None
    while True:
        partitioned = edges.repartition("node").sortWithinPartitions("node")
        stars = materialize(
            partitioned.mapInArrow(_contract_edges, EDGES_SCHEMA), "stars"
        )
        if prev_stars is not None:
            drop_materialized(prev_stars)
        labels = stars.select(explode(array("node", "parent")).alias("node"), "parent")
        labels = labels.groupBy("node").agg(
            F.min("parent").alias("component"), F.max("parent").alias("rival")
        )
        if labels.filter("component != rival").isEmpty():
            return labels.drop("rival")
        parent_labels = labels.select(col("node").alias("parent"), "component")
        joined = salted_left_join(stars, parent_labels, "parent", spread_by="node")
        edges, prev_stars = (
            joined.select("node", col("component").alias("parent")),
            stars,
        )
