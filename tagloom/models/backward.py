"""The exact gradient of sequences of any length, in the memory of one block of tokens.

A long sequence keeps only the states and slopes at the edges of its blocks, and a block's
activations are computed again from them whenever they are needed (Gruslys et al., 2016).

With one direction, a sweep to the right saves the states and a sweep back takes the gradient. With
two, a layer needs both directions of its neighbour, so the sweeps go to and fro: each settles the
states of one more layer on the way up, and then the slopes of one more layer on the way down.
"""

from __future__ import annotations

import itertools
from collections.abc import Callable, Iterator
from dataclasses import replace
from typing import NamedTuple

import numpy as np

from tagloom.models import softmax
from tagloom.models.dropout import NO_DROPOUT, Dropout
from tagloom.models.lstm import NO_LABEL, ForwardPass, Sequences, Tensors, state_shape
from tagloom.models.model import Model

# The loss's gradient with respect to the features of a block that starts at the given token. It
# adds that of its own weights to the tensors, which it gets exactly once per block.
Head = Callable[[int, Sequences, np.ndarray, Tensors | None], np.ndarray]

_RIGHT, _LEFT = 1, -1


class BoundaryStates(NamedTuple):
    """The state that each sequence ends in, and the gradient of the state that it starts from."""

    exit_state: np.ndarray
    entry_slope: np.ndarray


class LabelLoss:
    """The head whose loss is the sum of all -ln p(label), each times its sequence's share.

    It tallies ``n_labelled``, ``loss_sum`` and, if ``judging`` a tagger, ``n_correct`` by sequence.
    """

    def __init__(self, model: Model, shares: np.ndarray, judging: bool = False):
        self._model = model
        self._shares = shares
        self._judging = judging and model.is_tagger
        self.n_labelled, self.n_correct, self.loss_sum = np.zeros((3, len(shares)))

    def __call__(
        self,
        first: int,
        block: Sequences,
        features: np.ndarray,
        gradient: Tensors | None,
    ) -> np.ndarray:
        model, n = self._model, len(block.lengths)
        owner = np.repeat(np.arange(n), block.lengths)
        losses, d_features = model.output.losses(
            model.weights, features, block.labels, self._shares[owner], gradient
        )
        if gradient is not None:
            self.n_labelled += np.bincount(owner, block.labels != NO_LABEL, n)
            self.loss_sum += np.bincount(owner, losses, n)
            if self._judging:
                best = softmax.best_classes(model.weights, features, model.pad_class)
                self.n_correct += np.bincount(owner, best == block.labels, n)
        return d_features


class _Blocks:
    """One long sequence, with the state that each block starts from and the slope at its end.

    Blocks are numbered from 1. The entries before and after take what leaves the sequence.
    """

    def __init__(
        self, weights: Tensors, sequence: Sequences, size: int, dropout: Dropout
    ):
        self._weights = weights
        self._sequence = sequence
        self._size = size
        self._dropout = dropout
        self._numbers = range(1, 1 + -(-len(sequence.ids) // size))
        recurrent = weights["l0.fwd.w_hh"]
        self.n_layers, _, n_units = shape = state_shape(weights)
        self.is_two_way = n_units > recurrent.shape[1]
        self._reading = {
            _RIGHT: slice(recurrent.shape[1]),
            _LEFT: slice(recurrent.shape[1], None),
        }
        self._states, self._slopes = np.zeros(
            (2, len(self._numbers) + 2, *shape), recurrent.dtype
        )
        for way, units in self._reading.items():
            first, *_, last = self._numbers[::way]
            if sequence.state is not None:
                self._states[first, ..., units] = sequence.state[0, ..., units]
            if sequence.exit_slope is not None:
                self._slopes[last, ..., units] = sequence.exit_slope[0, ..., units]

    def _passes(
        self, way: int, n_layers: int
    ) -> Iterator[tuple[int, int, Sequences, ForwardPass]]:
        """Each block's number, first token, tokens and forward pass, handing the states along."""
        units = self._reading[way]
        has_context = self._sequence.context
        for no in self._numbers[::way]:
            first = (no - 1) * self._size
            block = self._sequence.block(first, self._size)
            if has_context:
                block = replace(
                    block, state=self._states[[no]], exit_slope=self._slopes[[no]]
                )
            read = ForwardPass(
                self._weights, block, self._dropout.after(first).masks(), n_layers
            )
            self._states[no + way, :n_layers, :, units] = read.exit_state[
                -1, ..., units
            ]
            yield no, first, block, read
            read.forward_only()

    def sweep_states(self, way: int, n_layers: int) -> None:
        """Run the lowest layers over the blocks, saving the states that flow this way."""
        for _ in self._passes(way, n_layers):
            pass

    def sweep_slopes(
        self,
        way: int,
        lowest: int,
        head: Head,
        gradient: Tensors | None,
        window: int | None,
    ) -> None:
        """Also carry the loss down to layer ``lowest``, saving the slopes that flow this way."""
        units = self._reading[-way]
        for no, first, block, read in self._passes(way, self.n_layers):
            d_features = head(first, block, read.features, gradient)
            entry_slope = read.backward(d_features, gradient, window, lowest)
            self._slopes[no + way, ..., units] = entry_slope[0, ..., units]

    def ends(self) -> BoundaryStates:
        """What has left the sequence."""
        right = self._reading[_RIGHT]
        left = self._reading[_LEFT]
        return BoundaryStates(
            np.concatenate(
                (self._states[-1:, ..., right], self._states[:1, ..., left]), axis=-1
            ),
            np.concatenate(
                (self._slopes[:1, ..., right], self._slopes[-1:, ..., left]), axis=-1
            ),
        )


def backpropagate(
    weights: Tensors,
    sequences: Sequences,
    max_tokens: int,
    head: Head,
    gradient: Tensors | None,
    dropout: Dropout = NO_DROPOUT,
    window: int | None = None,
) -> BoundaryStates:
    """Add the gradient of the head's loss to ``gradient``, if one is given.

    A lone sequence is taken in blocks of ``max_tokens``, which changes nothing but the order of
    summing. In a one-way model, ``window`` stops the gradient at every multiple of that many steps.
    """
    size = max(max_tokens // window, 1) * window if window else max_tokens
    if len(sequences.lengths) > 1 or len(sequences.ids) <= size:
        read = ForwardPass(weights, sequences, dropout.masks())
        d_features = head(0, sequences, read.features, gradient)
        return BoundaryStates(
            read.exit_state, read.backward(d_features, gradient, window)
        )

    blocks = _Blocks(weights, sequences, size, dropout)
    ways = itertools.cycle((_RIGHT, _LEFT))
    if sequences.context and blocks.is_two_way:
        for depth in range(blocks.n_layers):
            blocks.sweep_states(next(ways), depth + 1)
        for depth in reversed(range(blocks.n_layers)):
            blocks.sweep_slopes(next(ways), depth, head, None, window)
    elif sequences.context:
        blocks.sweep_states(next(ways), blocks.n_layers)
    blocks.sweep_slopes(next(ways), 0, head, gradient, window)
    return blocks.ends()
