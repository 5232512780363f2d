"""Hierarchical softmax output layer for vocabularies of any size (Morin and Bengio, 2005).

Words are the leaves of a balanced binary tree, ordered left to right by id. A word's probability
is the product of the branch probabilities along its path. These probabilities are exact and sum
to one, but computing one of them needs only about log2(V) rows of the layer.

Node ``k`` has children ``2k`` and ``2k + 1``; the root is 1 and the leaves start at V. Row
``k`` of the tensor holds that node's weights followed by its bias. Row 0 is unused.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column
from pyspark.sql.functions import array, shiftright

from tagloom.models.lstm import Tensors

TREE = "tree"

_TOKENS_AT_ONCE = 128


@dataclass(frozen=True)
class WordTree:
    """Hierarchical softmax with the same interface as :mod:`tagloom.models.softmax`.

    If only a subset of the rows is loaded, ``row_nos`` holds their numbers in ascending order.
    """

    n_words: int
    row_nos: np.ndarray | None = None

    @property
    def depth(self) -> int:
        """The number of edges on the longest path from the root to a leaf."""
        return (self.n_words - 1).bit_length()

    def leaves(self, word_ids):
        """Map word ids, given as a scalar, array or column, to leaf nodes."""
        return self.n_words + (word_ids + (1 << self.depth)) % self.n_words

    def word_ids(self, leaves):
        """Map leaf nodes to word ids; the inverse of :meth:`leaves`."""
        return (leaves + self.n_words - (1 << self.depth)) % self.n_words

    def path(self, word_id: Column) -> Column:
        """Return an array of a word's leaf and its ancestors. Shorter paths are padded with 0."""
        leaf = self.leaves(word_id)
        return array(*(shiftright(leaf, level) for level in range(self.depth + 1)))

    def _choices(self, labels: np.ndarray) -> np.ndarray:
        """Return the child nodes along each label's path. Values below 2 are padding."""
        return self.leaves(labels.astype(np.int64))[:, None] >> np.arange(self.depth)

    def _places(self, nodes: np.ndarray) -> np.ndarray:
        return nodes if self.row_nos is None else np.searchsorted(self.row_nos, nodes)

    def rows_reached(self, labels: np.ndarray) -> np.ndarray:
        """Return the sorted indices of the rows needed for these labels."""
        return self._places(np.unique(self._choices(labels) >> 1))

    def class_scores(self, weights: Tensors, features: np.ndarray) -> np.ndarray:
        """Compute the log-probability of every word. Requires all rows to be loaded."""
        right_logits = features @ weights[TREE][:, :-1].T + weights[TREE][:, -1]
        log_probs = np.zeros((len(features), 2 * self.n_words))
        for level in range(self.depth):
            nodes = np.arange(1 << level, min(2 << level, self.n_words))
            log_probs[:, 2 * nodes] = log_probs[:, nodes] - np.logaddexp(
                0, right_logits[:, nodes]
            )
            log_probs[:, 2 * nodes + 1] = (
                log_probs[:, 2 * nodes] + right_logits[:, nodes]
            )
        return log_probs[:, self.leaves(np.arange(self.n_words))]

    def losses(
        self,
        weights: Tensors,
        features: np.ndarray,
        labels: np.ndarray,
        loss_weights: np.ndarray | None = None,
        gradient: Tensors | None = None,
    ) -> tuple[np.ndarray, np.ndarray | None]:
        """See :func:`tagloom.models.softmax.losses`. Every token must have a label."""
        token_losses = np.zeros(len(features))
        d_features = None if loss_weights is None else np.zeros_like(features)
        for start in range(0, len(features), _TOKENS_AT_ONCE):
            chunk = slice(start, start + _TOKENS_AT_ONCE)
            x = np.hstack((features[chunk], np.ones_like(features[chunk, :1])))
            path_nodes = self._choices(labels[chunk])
            row_indices = self._places(path_nodes >> 1)
            path_mask = path_nodes > 1
            node_weights = weights[TREE][row_indices]
            is_right = (path_nodes & 1).astype(x.dtype)
            right_logits = np.einsum("tdh,th->td", node_weights, x)
            token_losses[chunk] = (
                path_mask * (np.logaddexp(0, right_logits) - is_right * right_logits)
            ).sum(1)
            if loss_weights is not None:
                d_logits = path_mask * (
                    0.5 + 0.5 * np.tanh(right_logits / 2) - is_right
                )
                d_logits *= loss_weights[chunk, None].astype(x.dtype)
                d_features[chunk] = np.einsum("td,tdh->th", d_logits, node_weights)[
                    :, :-1
                ]
            if gradient is not None:
                unique_rows, inverse = np.unique(row_indices, return_inverse=True)
                d_logits_by_row = np.zeros((len(unique_rows), len(x)), x.dtype)
                d_logits_by_row[
                    inverse.reshape(row_indices.shape), np.arange(len(x))[:, None]
                ] = d_logits
                gradient[TREE][unique_rows] += d_logits_by_row @ x
        return token_losses, d_features
