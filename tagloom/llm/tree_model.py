"""A conditional random field on trees, with exact inference by sum-product message passing.

A node's potential for each state is the exponential of the summed weights of its features, and an
edge has a table of potentials over the states of parent and child. Trees are batched into one
forest and processed level by level.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import cached_property
from typing import NamedTuple

import numpy as np

from tagloom.llm.arrays import run_offsets
from tagloom.llm.fitting import minimize

_TRAINING_STEPS = 60


def _sum_by(groups: np.ndarray, values: np.ndarray, n_groups: int) -> np.ndarray:
    """Sum ``values`` by group along the last axis."""
    rows = values.reshape(int(np.prod(values.shape[:-1])), len(groups))
    sums = np.stack([np.bincount(groups, row, n_groups) for row in rows])
    return sums.reshape(*values.shape[:-1], n_groups).astype(np.float64, copy=False)


@dataclass(frozen=True)
class Forest:
    """Trees with node features. Roots have parent -1; ``edge_kind`` selects an edge's potentials."""

    parent: np.ndarray
    depth: np.ndarray
    edge_kind: np.ndarray
    feature_node: np.ndarray
    feature: np.ndarray

    @cached_property
    def levels(self) -> list[np.ndarray]:
        """Node indices grouped by depth, with roots first and siblings adjacent."""
        order = np.lexsort((self.parent, self.depth))
        return np.split(order, run_offsets(self.depth[order])[1:-1])


class Marginals(NamedTuple):
    """Marginal probabilities indexed by (state, node) and by (parent state, state, node)."""

    nodes: np.ndarray
    edges: np.ndarray
    log_partition: float


@dataclass(frozen=True)
class TreeModel:
    """Log potentials indexed by (state, feature) and by (parent state, child state, edge kind)."""

    feature_weights: np.ndarray
    edge_weights: np.ndarray

    def marginals(self, forest: Forest) -> Marginals:
        """Compute node and edge marginals by upward and downward message passing."""
        n_nodes = len(forest.parent)
        n_states = len(self.feature_weights)
        log_inside = _sum_by(
            forest.feature_node, self.feature_weights[:, forest.feature], n_nodes
        )
        potentials = np.exp(self.edge_weights)
        edges = np.zeros((n_states, n_states, n_nodes))
        roots, *lower_levels = forest.levels
        for level in reversed(lower_levels):
            log_max = log_inside[:, level].max(axis=0)
            joint = potentials[:, :, forest.edge_kind[level]] * np.exp(
                log_inside[:, level] - log_max
            )
            message = joint.sum(axis=1)
            edges[:, :, level] = joint / message[:, None]
            sibling_starts = run_offsets(forest.parent[level])[:-1]
            log_incoming = np.add.reduceat(
                np.log(message) + log_max, sibling_starts, axis=1
            )
            log_inside[:, forest.parent[level[sibling_starts]]] += log_incoming

        # Edges hold P(child state | parent state); the downward pass makes them joint marginals.
        log_partitions = np.logaddexp.reduce(log_inside[:, roots], axis=0)
        nodes = np.zeros((n_states, n_nodes))
        nodes[:, roots] = np.exp(log_inside[:, roots] - log_partitions)
        for level in lower_levels:
            joint = edges[:, :, level] * nodes[:, None, forest.parent[level]]
            edges[:, :, level], nodes[:, level] = joint, joint.sum(axis=0)
        return Marginals(nodes, edges, float(log_partitions.sum()))

    def fitted(
        self, forest: Forest, states: np.ndarray, weight_decay: float
    ) -> TreeModel:
        """Fit a new model of the same shape to ``states`` by L2-regularized maximum likelihood."""
        n_states, n_features = self.feature_weights.shape

        def unflatten(weights: np.ndarray) -> TreeModel:
            features, edges = np.split(weights, [self.feature_weights.size])
            return TreeModel(
                features.reshape(n_states, -1), edges.reshape(self.edge_weights.shape)
            )

        def compute_counts(nodes: np.ndarray, edges: np.ndarray) -> np.ndarray:
            feature_counts = _sum_by(
                forest.feature, nodes[:, forest.feature_node], n_features
            )
            edge_counts = _sum_by(forest.edge_kind, edges, self.edge_weights.shape[-1])
            return np.concatenate((feature_counts.ravel(), edge_counts.ravel()))

        one_hot = np.eye(n_states)[:, states]
        observed = compute_counts(
            one_hot, one_hot[:, None, forest.parent] * one_hot * (forest.parent >= 0)
        )

        def objective(weights: np.ndarray) -> tuple[float, np.ndarray]:
            nodes, edges, log_partition = unflatten(weights).marginals(forest)
            loss = (
                log_partition
                - weights @ observed
                + weight_decay / 2 * (weights @ weights)
            )
            return (
                loss,
                compute_counts(nodes, edges) - observed + weight_decay * weights,
            )

        # Precondition so that rare features take larger steps; L-BFGS is slow to learn this scaling.
        ones = np.ones_like(one_hot)
        scale = (compute_counts(ones, ones[:, None] * ones) + 1) ** -0.25

        def scaled_objective(params: np.ndarray) -> tuple[float, np.ndarray]:
            loss, gradient = objective(params * scale)
            return loss, gradient * scale

        return unflatten(
            minimize(scaled_objective, np.zeros_like(observed), _TRAINING_STEPS) * scale
        )
