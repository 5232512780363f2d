"""The recurrence that tasks run: an embedding and LSTM layers, forward and backward.

Sequences are packed by time step instead of padded, so a sequence's result never depends on the
others in its batch. Gates are in the order input, forget, candidate, output.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass, replace
from functools import cached_property
from itertools import groupby
from operator import itemgetter

import numpy as np

from tagloom.models.products import CACHE_LINE_BYTES, empty_aligned, select_matmul

Tensors = dict[str, np.ndarray]

NO_LABEL = -1

# The slopes of this many values of each gate are still in the processor's cache when they are used.
_CACHED_VALUES = 1 << 13


@dataclass(frozen=True)
class Sequences:
    """Sequences laid end to end.

    For pieces of longer sequences, ``state`` is where each starts, and ``exit_slope`` is the
    gradient of all later loss with respect to the state it ends in. Both are indexed by
    (sequence, layer, h or c, unit), with any backward units after the forward ones, and None means
    zeros. Without ``context`` every token is read as a sequence of its own.
    """

    ids: np.ndarray
    lengths: np.ndarray
    labels: np.ndarray | None = None
    state: np.ndarray | None = None
    exit_slope: np.ndarray | None = None
    context: bool = True

    @cached_property
    def _starts(self) -> np.ndarray:
        return np.cumsum(self.lengths) - self.lengths

    def take(self, places: np.ndarray) -> Sequences:
        """The sequences at these places, without state or slope."""
        lengths = self.lengths[places]
        at = np.repeat(self._starts[places] + lengths - np.cumsum(lengths), lengths)
        at += np.arange(len(at))
        labels = None if self.labels is None else self.labels[at]
        return Sequences(self.ids[at], lengths, labels, context=self.context)

    def block(self, first: int, size: int) -> Sequences:
        """Up to ``size`` tokens from ``first`` on, as one sequence without state or slope."""
        ids = self.ids[first : first + size]
        labels = None if self.labels is None else self.labels[first : first + size]
        return Sequences(ids, np.array([len(ids)]), labels, context=self.context)

    def abreast(self, max_tokens: int, multiple: int = 1) -> Iterator[Sequences]:
        """The same stretch of all sequences at a time, without state or slope; at least one.

        Stretches start at multiples of ``multiple``. A sequence that has ended stays on, empty.
        """
        starts = np.cumsum(self.lengths) - self.lengths
        first = 0
        while first < self.lengths.max(initial=1):
            n_going = max(np.count_nonzero(self.lengths > first), 1)
            size = max(max_tokens // (n_going * multiple), 1) * multiple
            lengths = np.clip(self.lengths - first, 0, size)
            at = np.repeat(starts + first + lengths - np.cumsum(lengths), lengths)
            at += np.arange(len(at))
            labels = None if self.labels is None else self.labels[at]
            yield Sequences(self.ids[at], lengths, labels, context=self.context)
            first += size


def state_shape(weights: Tensors) -> tuple[int, int, int]:
    """One sequence's recurrent state: (layer, h or c, unit of any direction)."""
    n_layers = sum(name.endswith("fwd.w_hh") for name in weights)
    return (
        n_layers,
        2,
        weights["l0.fwd.w_hh"].shape[1] * (1 + ("l0.bwd.w_hh" in weights)),
    )


class _Packing:
    """Tokens in time-major order, longest sequence first, so each step is one contiguous slice."""

    def __init__(self, lengths: np.ndarray):
        n = len(lengths)
        self.order = np.argsort(-lengths, kind="stable")
        self.rank = rank = np.argsort(self.order)
        widths = n - np.cumsum(np.bincount(lengths))[:-1]
        # States are kept behind the n starting states: step t reads from starts[t] onwards.
        starts = np.concatenate([[0, n], n + np.cumsum(widths)])
        self.steps = list(
            zip(starts.tolist(), (starts[1:] - n).tolist(), widths.tolist())
        )
        self.final = starts[lengths] + rank
        owner = np.repeat(np.arange(n), lengths)
        pos = np.arange(len(owner)) - (np.cumsum(lengths) - lengths)[owner]
        self.place = (
            starts[1:][np.stack([pos, lengths[owner] - 1 - pos])] - n + rank[owner]
        )
        self.token = np.empty_like(self.place)
        np.put_along_axis(self.token, self.place, np.arange(len(owner)), axis=1)
        self.previous = (starts[pos] + rank[owner])[self.token[0]]

    def stretches(self, n_tokens: int) -> list[tuple[slice, list]]:
        """The tokens and the steps of consecutive runs of steps, of about ``n_tokens`` each."""
        runs = (
            list(run)
            for _, run in groupby(self.steps, lambda step: step[1] // (n_tokens + 1))
        )
        return [(slice(run[0][1], run[-1][1] + run[-1][2]), run) for run in runs]


class _Layer:
    """One layer's pass over packed sequences, in both directions at once if it has two.

    ``gates`` is (gate, token, unit), with the candidate last; ``h`` and ``c`` are (state, unit).
    Backward units follow the forward ones in each row, so a step works on contiguous memory,
    where a NumPy call costs a fraction of what it does elsewhere.
    """

    def __init__(
        self,
        weights: Tensors,
        name: str,
        x: np.ndarray,
        packing: _Packing,
        state: np.ndarray | None,
    ):
        self.packing = packing
        self.cells = [
            f"{name}.{way}" for way in ("fwd", "bwd") if f"{name}.{way}.w_hh" in weights
        ]
        self.w_ih, w_hh, b_ih, b_hh = (
            [weights[f"{cell}.{tensor}"] for cell in self.cells]
            for tensor in ("w_ih", "w_hh", "b_ih", "b_hh")
        )
        self.w_hh = empty_aligned((len(w_hh), *w_hh[0].shape), w_hh[0].dtype)
        self.w_hh[:] = w_hh
        n_ways, _, size = self.w_hh.shape
        self._units = n_ways, size
        n, n_units = len(packing.order), n_ways * size

        self.x = x.take(packing.token[:n_ways], axis=0)
        self.gates = np.empty((4, len(x), n_units), x.dtype)
        np.matmul(self.x, self._per_gate(self.w_ih), out=self._by_way(self.gates))
        self.gates += self._per_gate(np.add(b_ih, b_hh)).reshape(4, 1, n_units)

        self.h, self.c = states = np.empty((2, n + len(x), n_units), x.dtype)
        states[:, :n] = 0 if state is None else state[packing.order].swapaxes(0, 1)
        self.squashed = np.empty((len(x), n_units), x.dtype)
        self._recur(self._per_gate(w_hh))
        self.output = self._gathered(self.h[n:], packing.place)
        self.exit_state = states[:, packing.final].swapaxes(0, 1)

    def _per_gate(self, matrices: Sequence[np.ndarray]) -> np.ndarray:
        """Each direction's matrix as (gate, direction, input, unit), halved for the sigmoids.

        sigmoid(z) = (1 + tanh(z / 2)) / 2, so a single tanh then serves all four gates.
        """
        n_ways, size = self._units
        by_gate = empty_aligned(
            (4, n_ways, matrices[0].size // (4 * size), size), self.gates.dtype
        )
        for way, matrix in enumerate(matrices):
            for place, gate in zip((0, 1, 3, 2), matrix.reshape(4, size, -1)):
                by_gate[place, way] = gate.T
        by_gate[:3] *= 0.5
        return by_gate

    def _by_way(self, rows: np.ndarray) -> np.ndarray:
        """A view of (..., row, unit) as (..., direction, row, unit of that direction)."""
        return rows.reshape(rows.shape[:-1] + self._units).swapaxes(-2, -3)

    def _gathered(self, rows: np.ndarray, picks: np.ndarray) -> np.ndarray:
        """The rows with each direction's units in the order of its own ``picks``."""
        n_ways, size = self._units
        halves = picks[:n_ways].T * n_ways + np.arange(n_ways)
        return rows.reshape(-1, size).take(halves, axis=0).reshape(rows.shape)

    def _recur(self, recurrent: np.ndarray) -> None:
        """Turn the input's share of ``gates`` into their values, and fill in the states."""
        n = len(self.packing.order)
        gates = self.gates
        squashed = self.squashed
        old_h = self._by_way(self.h)
        old_c = self.c
        new_h = self.h[n:]
        new_c = self.c[n:]
        half = np.array(0.5, gates.dtype)
        for width, steps in groupby(self.packing.steps, itemgetter(2)):
            i, f, o, g = z = np.empty((4, width, gates.shape[2]), gates.dtype)
            z_by_way = self._by_way(z)
            sigmoids = z[:3]
            matmul = select_matmul(width, recurrent)
            for before, start, _ in steps:
                now = slice(start, start + width)
                then = slice(before, before + width)
                matmul(old_h[:, then], recurrent, out=z_by_way)
                z += gates[:, now]
                np.tanh(z, out=z)
                sigmoids *= half
                sigmoids += half
                gates[:, now] = z
                memory = np.multiply(f, old_c[then], out=new_c[now])
                memory += np.multiply(i, g, out=g)
                np.multiply(o, np.tanh(memory, out=squashed[now]), out=new_h[now])

    def _slopes(self, tokens: slice) -> tuple[np.ndarray, np.ndarray]:
        """How each gate's input moves the state that it feeds, and how ``c`` moves ``h``."""
        (i, f, o, g), squashed = self.gates[:, tokens], self.squashed[tokens]
        slopes = np.empty((5, *squashed.shape), squashed.dtype)
        old_c = self.c.take(self.packing.previous[tokens], axis=0)
        for no, sigmoid, factor in (0, i, g), (1, f, old_c), (3, o, squashed):
            slope = np.subtract(1, sigmoid, out=slopes[no])
            slope *= sigmoid
            slope *= factor
        for no, tanh, factor in (2, g, i), (4, squashed, o):
            slope = np.multiply(tanh, tanh, out=slopes[no])
            np.subtract(1, slope, out=slope)
            slope *= factor
        return slopes[:4], slopes[4]

    def _recur_back(
        self, d_h: np.ndarray, later: np.ndarray, window: int | None
    ) -> np.ndarray:
        """The gradient of the gates' inputs, as (direction, token, gate and unit). Spends ``d_h``.

        ``later`` comes as the gradient of the packed exit states and ends as that of the entries.
        """
        (n_ways, size), forget = self._units, self.gates[1]
        # Rows that lie a power of two apart would compete for the same few places in the cache.
        gap = CACHE_LINE_BYTES // d_h.itemsize
        d_z = np.empty((n_ways, len(d_h), 4 * size + gap), d_h.dtype)[..., :-gap]
        by_gate = d_z.reshape(n_ways, len(d_h), 4, size).transpose(2, 1, 0, 3)
        step_no = len(self.packing.steps)
        for tokens, stretch in self.packing.stretches(_CACHED_VALUES // d_h.shape[1])[
            ::-1
        ]:
            slopes, h_to_c = self._slopes(tokens)
            for width, steps in groupby(reversed(stretch), itemgetter(2)):
                (later_h, later_c), matmul = later[:, :width], select_matmul(
                    width, self.w_hh
                )
                d_gates = np.empty((4, *later_h.shape), d_h.dtype)
                of_memory, of_output = d_gates[:3], d_gates[3]
                d_gates = d_gates.reshape(4, width, n_ways, size)
                back = self._by_way(later_h)
                for _, start, _ in steps:
                    step_no = step_no - 1
                    now = slice(start, start + width)
                    here = slice(start - tokens.start, start - tokens.start + width)
                    via_h = d_h[now]
                    via_h += later_h
                    later_c += np.multiply(via_h, h_to_c[here], out=later_h)
                    np.multiply(slopes[:3, here], later_c, out=of_memory)
                    np.multiply(slopes[3, here], via_h, out=of_output)
                    by_gate[:, now] = d_gates
                    if window and step_no % window == 0:
                        later[:] = 0
                    else:
                        matmul(d_z[:, now], self.w_hh, out=back)
                        later_c *= forget[now]
        return d_z

    def backward(
        self,
        d_output: np.ndarray,
        d_exit: np.ndarray | None,
        gradient: Tensors | None,
        window: int | None,
    ) -> tuple[np.ndarray, np.ndarray]:
        """Add to the weights' ``gradient``; return those of the input and the entry state."""
        packing = self.packing
        later = np.zeros((2, len(packing.order), d_output.shape[1]), d_output.dtype)
        if d_exit is not None:
            later[:] = d_exit[packing.order].swapaxes(0, 1)
        d_z = self._recur_back(self._gathered(d_output, packing.token), later, window)

        d_x = (d_z[0] @ self.w_ih[0]).take(packing.place[0], axis=0)
        if len(d_z) > 1:
            d_x += (d_z[1] @ self.w_ih[1]).take(packing.place[1], axis=0)
        if gradient is not None:
            old_h = self._by_way(self.h.take(packing.previous, axis=0))
            for way, cell in enumerate(self.cells):
                d_bias = d_z[way].sum(axis=0)
                gradient[f"{cell}.w_ih"] += d_z[way].T @ self.x[way]
                gradient[f"{cell}.w_hh"] += d_z[way].T @ old_h[way]
                gradient[f"{cell}.b_ih"] += d_bias
                gradient[f"{cell}.b_hh"] += d_bias
        return d_x, later[:, packing.rank].swapaxes(0, 1)


class ForwardPass:
    """A forward pass, giving each token's ``features`` and each sequence's ``exit_state``.

    ``dropout`` maps a shape to a mask, which is applied to the embeddings and after each layer.
    With ``n_layers`` only that many of the lowest layers are run.
    """

    def __init__(
        self,
        weights: Tensors,
        sequences: Sequences,
        dropout: Callable[[tuple], np.ndarray] | None = None,
        n_layers: int | None = None,
    ):
        self._sequences = sequences
        self._dropout = dropout
        self._masks = []
        self._layers = []
        lengths = (
            sequences.lengths
            if sequences.context
            else np.ones(len(sequences.ids), np.int64)
        )
        packing = _Packing(lengths)
        x = self._drop(weights["embedding"][sequences.ids])
        for depth in range(n_layers or state_shape(weights)[0]):
            state = None if sequences.state is None else sequences.state[:, depth]
            self._layers.append(_Layer(weights, f"l{depth}", x, packing, state))
            x = self._drop(self._layers[-1].output)
        self.features = x
        self.exit_state = np.stack([layer.exit_state for layer in self._layers], axis=1)

    def forward_only(self) -> ForwardPass:
        """Let go of the activations that only :meth:`backward` needs."""
        self._layers = []
        return self

    def _drop(self, x: np.ndarray) -> np.ndarray:
        if self._dropout is None:
            return x
        self._masks.append(self._dropout(x.shape))
        return x * self._masks[-1]

    def _undrop(self, d_x: np.ndarray) -> np.ndarray:
        return d_x * self._masks.pop() if self._masks else d_x

    def backward(
        self,
        d_features: np.ndarray,
        gradient: Tensors | None,
        window: int | None = None,
        lowest: int = 0,
    ) -> np.ndarray:
        """Carry the features' gradient down to layer ``lowest`` and return the entry state's.

        That of the weights is added to ``gradient``, if one is given. With ``window``, nothing
        flows back across a multiple of that many steps.
        """
        ids = self._sequences.ids
        exit_slope = self._sequences.exit_slope
        d_x = d_features
        entry_slope = np.zeros_like(self.exit_state)
        for depth, layer in reversed(list(enumerate(self._layers))[lowest:]):
            d_exit = None if exit_slope is None else exit_slope[:, depth]
            d_x, entry_slope[:, depth] = layer.backward(
                self._undrop(d_x), d_exit, gradient, window
            )
        if gradient is not None and not lowest:
            order = np.argsort(ids, kind="stable")
            rows, starts = np.unique(ids[order], return_index=True)
            gradient["embedding"][rows] += np.add.reduceat(
                self._undrop(d_x)[order], starts
            )
        return entry_slope


def forward_in_blocks(
    weights: Tensors, sequences: Sequences, max_tokens: int
) -> Iterator[tuple[Sequences, ForwardPass]]:
    """Forward passes that cover the tokens in order. A lone long sequence takes several.

    Only the states at the cuts are kept from block to block. With two directions, each sweep over
    the blocks settles one more layer's states, so the last sweep reads as one whole pass would.
    """
    if len(sequences.lengths) > 1 or len(sequences.ids) <= max_tokens:
        yield sequences, ForwardPass(weights, sequences).forward_only()
        return
    n_layers = state_shape(weights)[0]
    size = weights["l0.fwd.w_hh"].shape[1]
    n_ways = 1 + ("l0.bwd.w_hh" in weights)
    n_blocks = -(-len(sequences.ids) // max_tokens)
    # The spare entry takes what leaves the sequence at either end.
    entries = np.zeros((n_blocks + 1, 1, n_layers, 2, n_ways * size))
    entries[0] = 0 if sequences.state is None else sequences.state
    for sweeps_left in reversed(
        range(1 + n_layers * (n_ways > 1 and sequences.context))
    ):
        way, units = (-1, slice(size, None)) if sweeps_left % 2 else (1, slice(size))
        for block in range(n_blocks)[::way]:
            part = sequences.block(block * max_tokens, max_tokens)
            part = replace(part, state=entries[block]) if sequences.context else part
            read = ForwardPass(weights, part).forward_only()
            entries[block + way, ..., units] = read.exit_state[-1:, ..., units]
            if not sweeps_left:
                yield part, read


def forward_in_parallel(
    weights: Tensors, sequences: Sequences, max_tokens: int
) -> Iterator[tuple[Sequences, ForwardPass]]:
    """Forward passes of a one-way model with context, each over a stretch of every sequence."""
    state = sequences.state
    for part in sequences.abreast(max_tokens):
        read = ForwardPass(weights, replace(part, state=state)).forward_only()
        state = read.exit_state
        yield part, read
