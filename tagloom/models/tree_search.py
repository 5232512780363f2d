"""Best-first search for the top-k words of a word tree.

A word's probability never exceeds that of its ancestors. Each search therefore keeps a frontier
sorted by descending probability, expands the best internal nodes, and prunes nodes ranked below k
words. Once only leaves remain they are the top k, and most of the tree has never been read.

If none of its best nodes are loaded, a search requests all of them and resumes in the next pass.
"""

from __future__ import annotations

from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import transform

from tagloom.models.arrow import to_list_array, to_matrix, get_list_lengths
from tagloom.models.model import Model
from tagloom.models.word_pages import RowsAtHand, advance_by_pages, unstarted
from tagloom.models.word_tree import WordTree

# Each step expands the top half of a frontier's internal nodes, clamped to these limits.
_NARROWEST, _WIDEST = 16, 256


class _Frontiers(NamedTuple):
    """The frontier nodes of a batch of searches. ``owners`` holds each node's search index."""

    owners: np.ndarray
    nodes: np.ndarray
    log_probs: np.ndarray

    def only(self, selector: np.ndarray) -> _Frontiers:
        return _Frontiers(*(column[selector] for column in self))

    def n_ahead(self, mask: np.ndarray) -> np.ndarray:
        """For each node, count the preceding nodes in the same search where ``mask`` is true."""
        prefix_counts = np.cumsum(mask) - mask
        return prefix_counts - prefix_counts[np.searchsorted(self.owners, self.owners)]

    def pruned(self, tree: WordTree, count: int) -> _Frontiers:
        """Sort best first, breaking ties left to right, and drop nodes after ``count`` leaves."""
        leftmost = self.nodes << tree.depth + 1 - np.frexp(self.nodes)[1]
        ranked = self.only(np.lexsort((leftmost, -self.log_probs, self.owners)))
        return ranked.only(ranked.n_ahead(ranked.nodes >= tree.n_words) < count)

    def leading(self, tree: WordTree) -> np.ndarray:
        """Return the indices of the internal nodes to expand next."""
        is_internal = self.nodes < tree.n_words
        widths = np.clip(
            np.bincount(self.owners, is_internal) // 2, _NARROWEST, _WIDEST
        )
        return np.flatnonzero(
            is_internal & (self.n_ahead(is_internal) < widths[self.owners])
        )

    def opened(self, indices: np.ndarray, logits: np.ndarray) -> _Frontiers:
        """Replace the nodes at ``indices`` with their children, given the right-branch logits."""
        search_ids, nodes, log_probs = self.only(indices)
        left_log_probs = log_probs - np.logaddexp(0, logits)
        unexpanded = (np.delete(column, indices) for column in self)
        children = (search_ids, 2 * nodes, left_log_probs), (
            search_ids,
            2 * nodes + 1,
            left_log_probs + logits,
        )
        return _Frontiers(*map(np.concatenate, zip(unexpanded, *children)))


def _expand_frontiers(
    frontiers: _Frontiers, rows: RowsAtHand, features: np.ndarray, count: int
) -> _Frontiers:
    """Prune and expand the frontiers until none of the next nodes to expand are loaded."""
    while True:
        frontiers = frontiers.pruned(rows.tree, count)
        indices = frontiers.leading(rows.tree)
        is_loaded, logits = rows.to_right(
            frontiers.nodes[indices], features[frontiers.owners[indices]]
        )
        if not is_loaded.any():
            return frontiers
        frontiers = frontiers.opened(indices[is_loaded], logits[is_loaded])


def top_k_words(
    model: Model, features: np.ndarray, count: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the top word ids and log-probabilities per feature row for a fully loaded model."""
    n = len(features)
    root_frontiers = _Frontiers(np.arange(n), np.ones(n, np.int64), np.zeros(n))
    _, leaves, log_probs = _expand_frontiers(
        root_frontiers, RowsAtHand(model), features, count
    )
    return model.output.word_ids(leaves).reshape(n, -1), log_probs.reshape(n, -1)


def _resume_search(
    count: int, rows: RowsAtHand, searches: pa.RecordBatch
) -> pa.RecordBatch:
    n = len(searches)
    features = to_matrix(searches["x"], len(searches["x"][0]))
    saved_state = (
        searches[name].flatten().to_numpy() for name in ("nodes", "log_probs")
    )
    frontiers = _Frontiers(
        np.repeat(np.arange(n), get_list_lengths(searches["nodes"])), *saved_state
    )
    frontiers = _expand_frontiers(frontiers, rows, features, count)
    search_ids, pending_nodes, _ = frontiers.only(frontiers.leading(rows.tree))
    sizes = np.bincount(frontiers.owners, minlength=n)
    n_pending = np.bincount(search_ids, minlength=n)
    new_state = {
        "nodes": to_list_array(frontiers.nodes, sizes),
        "log_probs": to_list_array(frontiers.log_probs, sizes),
        "wanted": to_list_array(pending_nodes, n_pending),
        "is_done": n_pending == 0,
    }
    return pa.record_batch(
        {name: searches[name] for name in searches.schema.names} | new_state
    )


def likeliest_words(points: DataFrame, model: Model, count: int) -> DataFrame:
    """Return ``(point_no, word_ids, log_probs)``, best first, for features ``(point_no, x)``."""
    searches = unstarted(
        points.selectExpr("*", "array(1L) AS nodes", "array(0D) AS log_probs")
    )
    search_states = advance_by_pages(
        searches, "point_no", model, partial(_resume_search, count)
    )
    word_ids = transform("nodes", lambda leaf: model.output.word_ids(leaf)).alias(
        "word_ids"
    )
    return search_states.filter("is_done").select("point_no", word_ids, "log_probs")
