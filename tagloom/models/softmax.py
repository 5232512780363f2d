"""Forward and backward passes for the standard output layer: a full softmax over all classes."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np

from tagloom.models.lstm import NO_LABEL, Tensors

_SCORES_PER_BATCH = 1 << 16
_MIN_ROWS_PER_BATCH = 64


def class_scores(weights: Tensors, features: np.ndarray) -> np.ndarray:
    """Return the logits: each class's log-probability, up to a constant per row."""
    scores = features @ weights["out.weight"].T
    scores += weights["out.bias"]
    return scores


def log_softmax(scores: np.ndarray) -> np.ndarray:
    """Convert class scores to log-probabilities."""
    shifted = scores - scores.max(axis=1, keepdims=True)
    return shifted - np.log(np.exp(shifted).sum(axis=1, keepdims=True))


def iter_row_slices(n_rows: int, weights: Tensors) -> Iterator[slice]:
    """Yield row slices sized to limit the memory used by their class scores."""
    batch_size = max(
        _MIN_ROWS_PER_BATCH, _SCORES_PER_BATCH // len(weights["out.weight"])
    )
    return (slice(start, start + batch_size) for start in range(0, n_rows, batch_size))


def best_classes(
    weights: Tensors, features: np.ndarray, excluded_class: int | None = None
) -> np.ndarray:
    """Return each token's top class other than ``excluded_class``, breaking ties by lowest index."""
    predictions = np.empty(len(features), np.int64)
    for row_slice in iter_row_slices(len(features), weights):
        scores = class_scores(weights, features[row_slice])
        if excluded_class is not None:
            scores[:, excluded_class] = -np.inf
        predictions[row_slice] = scores.argmax(axis=1)
    return predictions


def top_k_classes(scores: np.ndarray, count: int) -> tuple[np.ndarray, np.ndarray]:
    """Return each row's top ``count`` classes and their scores, breaking ties by lowest index.

    Modifies ``scores`` in place.
    """
    row_indices = np.arange(len(scores))
    top_classes = []
    top_scores = []
    for _ in range(min(count, scores.shape[1])):
        top_classes.append(scores.argmax(axis=1))
        top_scores.append(scores[row_indices, top_classes[-1]])
        scores[row_indices, top_classes[-1]] = -np.inf
    return np.column_stack(top_classes), np.column_stack(top_scores)


def losses(
    weights: Tensors,
    features: np.ndarray,
    labels: np.ndarray,
    loss_weights: np.ndarray | None = None,
    gradient: Tensors | None = None,
) -> tuple[np.ndarray, np.ndarray | None]:
    """Return each token's loss, -ln p(label), or 0 if unlabelled. Rows are batched to limit memory.

    If ``loss_weights`` is given, also return the gradient of the weighted loss sum with respect to
    the features, and accumulate the parameter gradients into ``gradient`` if it is provided.
    """
    token_losses = np.zeros(len(features))
    d_features = None if loss_weights is None else np.zeros_like(features)
    labelled_indices = np.flatnonzero(labels != NO_LABEL)
    for row_slice in iter_row_slices(len(labelled_indices), weights):
        token_indices = labelled_indices[row_slice]
        x = features[token_indices]
        label_positions = (np.arange(len(token_indices)), labels[token_indices])
        scores = class_scores(weights, x)
        scores -= scores.max(axis=1, keepdims=True)
        label_scores = scores[label_positions]
        sum_exp = np.exp(scores, out=scores).sum(axis=1)
        token_losses[token_indices] = np.log(sum_exp) - label_scores
        if loss_weights is not None:
            scores[label_positions] -= sum_exp
            scale = (loss_weights[token_indices] / sum_exp).astype(x.dtype)[:, None]
            d_features[token_indices] = scores @ weights["out.weight"] * scale
            if gradient is not None:
                gradient["out.weight"] += scores.T @ (x * scale)
                gradient["out.bias"] += scale.T @ scores
    return token_losses, d_features
