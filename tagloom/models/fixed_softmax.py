"""A flat softmax over a large vocabulary, optimised for scoring many tokens with fixed weights.

Apart from the label's own row, a softmax depends on the vocabulary only through the *normaliser*:
the sum of exp(x . row), where x is the token's features with a 1 appended, and each row ends with
its bias.

Words added by vocabulary expansion start with identical rows, and training moves each row roughly
in proportion to the word's frequency. All but the frequent words therefore stay *close* to one
centre. For these, exp(x . row) is exp(x . centre) times the Taylor series of
exp(x . (row - centre)), whose first three terms sum to a single quadratic form for any number of
words. Each word still has its own row, probability and gradient. Distance to the centre is checked
for every row, and rows that are not close are scored individually.

Features lie between -1 and 1, so the relative truncation error for a close word is below 4e-13.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import cached_property

import numpy as np

from tagloom.models import softmax
from tagloom.models.lstm import Tensors

# Accumulators stored alongside the gradient tensors: the normaliser's gradient for individually
# scored rows, and the weighted third moments of x, which determine the gradient of any close row.
ROW_SUMS = "normaliser.rows"
CUBE_SUMS = "normaliser.cubes"

# Each task holds several copies of the individually scored rows in memory.
MAX_ROW_BYTES = 32 << 20
ROWS_PER_BATCH = 1 << 14

_RADIUS = 2.0**-13
_MAX_SERIES_WIDTH = 129
_SAMPLED_ROWS = 1024
# Number of tokens and of words per matrix product, chosen so that it fits in the CPU cache.
_TILE = 64
# Scores up to this magnitude can be exponentiated without a shift to avoid overflow or underflow.
_SAFE_SCORE = 300


def sampling_stride(n_words: int) -> int:
    """Return the row sampling stride for choosing the centre. Results are correct for any centre."""
    return -(-n_words // _SAMPLED_ROWS)


def is_close(rows: np.ndarray, centre: np.ndarray | None) -> np.ndarray:
    """Return a mask of the rows close enough to the centre for the series approximation."""
    return (
        np.zeros(len(rows), bool)
        if centre is None
        else abs(rows - centre).sum(1) <= _RADIUS
    )


def choose_centre(sample: np.ndarray, n_words: int) -> np.ndarray | None:
    """Return the sample median, or None if too few words are close to it to justify the series."""
    centre = np.median(sample, axis=0)
    width = sample.shape[1]
    use_series = (
        width <= _MAX_SERIES_WIDTH
        and is_close(sample, centre).mean() * n_words > width**2
    )
    return centre if use_series else None


def _offsets(close_rows: np.ndarray, centre: np.ndarray) -> np.ndarray:
    """Return u for each row such that its first three series terms sum to (1 + (x . u)^2) / 2."""
    offsets = close_rows - centre
    offsets[:, -1] += 1
    return offsets


def _outer_products(vectors: np.ndarray) -> np.ndarray:
    return np.einsum("ti,tj->tij", vectors, vectors).reshape(len(vectors), -1)


def compute_series(close_rows: np.ndarray, centre: np.ndarray) -> np.ndarray:
    """Compute the quadratic form for the given close rows. Forms are additive across batches."""
    offsets = _offsets(close_rows, centre)
    form = offsets.T @ offsets
    form[-1, -1] += len(close_rows)
    return form / 2


def close_gradient(
    close_rows: np.ndarray, centre: np.ndarray, third_moments: np.ndarray
) -> np.ndarray:
    """Compute the normaliser's gradient with respect to each of the given close rows."""
    row_gradients = _offsets(close_rows, centre)
    for start in range(0, len(row_gradients), _TILE):
        offsets = row_gradients[start : start + _TILE]
        offsets[:] = (third_moments[-1] + _outer_products(offsets) @ third_moments) / 2
    return row_gradients


def _rows(tensors: Tensors, indices: np.ndarray | slice) -> np.ndarray:
    return np.column_stack(
        (tensors["out.weight"][indices], tensors["out.bias"].reshape(-1)[indices])
    )


def _add_rows(gradient: Tensors, indices: np.ndarray, rows: np.ndarray) -> None:
    gradient["out.weight"][indices] += rows[:, :-1]
    gradient["out.bias"].flat[indices] += rows[:, -1]


def _iter_rows_by_closeness(
    weights: Tensors, centre: np.ndarray | None, select_close: bool
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield batches of ids and rows from a full layer: close words if ``select_close``, else the rest."""
    for start in range(0, len(weights["out.weight"]), ROWS_PER_BATCH):
        rows = _rows(weights, slice(start, start + ROWS_PER_BATCH))
        indices = np.flatnonzero(is_close(rows, centre) == select_close)
        yield start + indices, rows[indices]


@dataclass(frozen=True)
class Normaliser:
    """Softmax denominator: individually scored ``rows`` plus a ``series`` for rows near ``centre``."""

    word_ids: np.ndarray
    rows: np.ndarray
    centre: np.ndarray | None = None
    series: np.ndarray | None = None

    @classmethod
    def of(cls, weights: Tensors) -> Normaliser | None:
        """Build a full layer's normaliser, or return None if too many rows need individual scoring."""
        n_words, width = weights["out.weight"].shape
        centre = choose_centre(
            _rows(weights, slice(0, None, sampling_stride(n_words))), n_words
        )
        word_ids = np.concatenate(
            [ids for ids, _ in _iter_rows_by_closeness(weights, centre, False)]
        )
        if len(word_ids) * 8 * (width + 1) > MAX_ROW_BYTES:
            return None
        if centre is None:
            return cls(word_ids, _rows(weights, word_ids))
        forms = (
            compute_series(rows, centre)
            for _, rows in _iter_rows_by_closeness(weights, centre, True)
        )
        return cls(word_ids, _rows(weights, word_ids), centre, sum(forms))

    @cached_property
    def _tiles(self) -> tuple[np.ndarray, np.ndarray]:
        """Tiles for computing scores, and tiles for summing rows with the bias replaced by 1.

        The last tile is padded with the centre, so the centre is scored but excluded from the sums.
        """
        n_rows, width = self.rows.shape
        pad_row = self.rows[0] if self.centre is None else self.centre
        rows = np.vstack((self.rows, np.tile(pad_row, (_TILE - n_rows % _TILE, 1))))
        score_tiles = rows.reshape(-1, _TILE, width).transpose(0, 2, 1).copy()
        rows[:, -1], rows[n_rows:] = 1, 0
        return score_tiles, rows.reshape(-1, _TILE, width)

    @cached_property
    def _is_safe(self) -> bool:
        return abs(self._tiles[0]).sum(axis=1).max() < _SAFE_SCORE

    def zero_sums(self) -> Tensors:
        """Return zeroed accumulators to store alongside the gradient tensors."""
        width = self.rows.shape[1]
        third_moments = (
            {} if self.centre is None else {CUBE_SUMS: np.zeros((width**2, width))}
        )
        return {
            ROW_SUMS: np.zeros((self._tiles[1].size // width, width))
        } | third_moments

    def logs(
        self, x: np.ndarray, loss_weights: np.ndarray | None, gradient: Tensors | None
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return each token's log normaliser and, given ``loss_weights``, its feature gradient.

        The gradient of the weighted log normalisers is added to the accumulators in ``gradient``.
        """
        score_tiles, sum_tiles = self._tiles
        columns = slice(-1 if loss_weights is None else 0, None)
        sum_tiles = np.ascontiguousarray(sum_tiles[..., columns])
        sums, shifts = np.zeros_like(x), np.zeros(len(x))
        if self.centre is not None:
            half_gradients = x @ self.series
            values = np.einsum("ti,ti->t", half_gradients, x)
            sums = 2 * half_gradients + np.outer(values, self.centre)
            sums[:, -1] = values
        sums = sums[:, columns]
        terms_buffer = np.empty((len(score_tiles), _TILE, _TILE))
        products = np.empty_like(sum_tiles)
        for start in range(0, len(x), _TILE):
            token_slice = slice(start, start + _TILE)
            x_tile, totals = x[token_slice], sums[token_slice]
            terms = np.matmul(x_tile, score_tiles, out=terms_buffer[:, : len(x_tile)])
            if not self._is_safe:
                shifts[token_slice] = terms.max(axis=0).max(axis=1)
                terms -= shifts[token_slice, None]
            np.exp(terms, out=terms)
            totals *= terms[-1, :, -1:]
            totals += np.matmul(terms, sum_tiles, out=products[:, : len(x_tile)]).sum(
                axis=0
            )
            if gradient is not None:
                weighted = x_tile * (loss_weights[token_slice, None] / totals[:, -1:])
                np.matmul(terms.transpose(0, 2, 1), weighted, out=products)
                gradient[ROW_SUMS] += products.reshape(-1, x.shape[1])
                if self.centre is not None:
                    gradient[CUBE_SUMS] += _outer_products(x_tile).T @ (
                        weighted * terms[-1, :, -1:]
                    )
        return shifts + np.log(sums[:, -1]), sums[:, :-1] / sums[:, -1:]

    def fold_sums(self, weights: Tensors, gradient: Tensors) -> None:
        """Pop the accumulators and add them to the gradient tensors, which must span the full layer."""
        _add_rows(gradient, self.word_ids, gradient.pop(ROW_SUMS)[: len(self.word_ids)])
        if (third_moments := gradient.pop(CUBE_SUMS, None)) is not None:
            for word_ids, rows in _iter_rows_by_closeness(weights, self.centre, True):
                _add_rows(
                    gradient, word_ids, close_gradient(rows, self.centre, third_moments)
                )


@dataclass(frozen=True)
class FixedSoftmax:
    """Fixed-weight output layer with the same interface as :mod:`tagloom.models.softmax`.

    Computing losses requires only the labels' rows. If only a subset of rows is loaded, ``row_nos``
    lists them in ascending order.
    """

    normaliser: Normaliser
    row_nos: np.ndarray | None = None

    class_scores = staticmethod(softmax.class_scores)

    def losses(
        self,
        weights: Tensors,
        features: np.ndarray,
        labels: np.ndarray,
        loss_weights: np.ndarray | None = None,
        gradient: Tensors | None = None,
    ) -> tuple[np.ndarray, np.ndarray | None]:
        """Compute :func:`tagloom.models.softmax.losses` for labelled tokens without dropout."""
        x = np.column_stack((features, np.ones(len(features))))
        label_indices = (
            labels if self.row_nos is None else np.searchsorted(self.row_nos, labels)
        )
        label_rows = _rows(weights, label_indices)
        log_normalisers, normaliser_gradients = self.normaliser.logs(
            x, loss_weights, gradient
        )
        token_losses = np.maximum(
            log_normalisers - np.einsum("ti,ti->t", x, label_rows), 0
        )
        if loss_weights is None:
            return token_losses, None
        if gradient is not None:
            order = np.argsort(label_indices, kind="stable")
            unique_indices, starts = np.unique(label_indices[order], return_index=True)
            _add_rows(
                gradient,
                unique_indices,
                -np.add.reduceat((x * loss_weights[:, None])[order], starts),
            )
        return (
            token_losses,
            (normaliser_gradients - label_rows[:, :-1]) * loss_weights[:, None],
        )
