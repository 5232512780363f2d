"""A generalised suffix automaton over the words of test items (Blumer et al., 1987)."""

from __future__ import annotations

from collections.abc import Iterable, Sequence
from typing import NamedTuple


class Matches(NamedTuple):
    """A text's overlap with the test items: longest match length, window spans and item IDs."""

    longest: int
    windows: list[tuple[int, int]]
    item_ids: set


class SuffixAutomaton:
    """Recognises every word n-gram of every item, using space linear in the total item length.

    A state represents the n-grams that share the same end positions. Their lengths are
    consecutive, so at most one has ``window`` words. An item shorter than ``window`` is the longest
    n-gram of its state. In both cases a state holds at most one window, of ``min(window, depth)``
    words.
    """

    def __init__(self, items: Sequence[tuple[object, Sequence[bytes]]], window: int):
        self._window = window
        self._edges: list[dict[bytes, int]] = [{}]
        self._link = [-1]
        self._depth = [0]
        window_ends = []
        for item_id, words in items:
            state = 0
            for prefix_length, word in enumerate(words, 1):
                state = self._extend(state, word)
                if prefix_length >= min(window, len(words)):
                    window_ends.append((state, item_id))
        self._mark_windows(window_ends)

    def _new_state(self, edges: dict[bytes, int], link: int, depth: int) -> int:
        self._edges.append(edges)
        self._link.append(link)
        self._depth.append(depth)
        return len(self._depth) - 1

    def _follow(self, state: int, word: bytes) -> int:
        """Return the state whose longest n-gram is that of ``state`` followed by ``word``.

        Clones the transition's target state if necessary.
        """
        target = self._edges[state][word]
        if self._depth[target] == self._depth[state] + 1:
            return target
        clone = self._new_state(
            dict(self._edges[target]), self._link[target], self._depth[state] + 1
        )
        self._link[target] = clone
        while state >= 0 and self._edges[state].get(word) == target:
            self._edges[state][word] = clone
            state = self._link[state]
        return clone

    def _extend(self, state: int, word: bytes) -> int:
        if word in self._edges[state]:
            return self._follow(state, word)
        new_state = self._new_state({}, 0, self._depth[state] + 1)
        while state >= 0 and word not in self._edges[state]:
            self._edges[state][word] = new_state
            state = self._link[state]
        if state >= 0:
            self._link[new_state] = self._follow(state, word)
        return new_state

    def _mark_windows(self, window_ends: Iterable[tuple[int, object]]) -> None:
        """Record each window's item IDs and the longest window among each state's suffixes."""
        link, depth = self._link, self._depth
        states_by_depth = sorted(range(1, len(depth)), key=depth.__getitem__)
        window_states = list(range(len(depth)))
        for state in states_by_depth:
            if depth[link[state]] >= self._window:
                window_states[state] = window_states[link[state]]
        self._items: dict[int, set] = {}
        for state, item_id in window_ends:
            self._items.setdefault(window_states[state], set()).add(item_id)
        self._nearest_window = [0] * len(depth)
        for state in states_by_depth:
            parent_window = self._nearest_window[link[state]]
            self._nearest_window[state] = (
                state if state in self._items else parent_window
            )

    def match(self, words: Iterable[bytes]) -> Matches:
        """Scan ``words``, tracking the longest matching item n-gram that ends at each position.

        The returned ``windows`` are the word spans of all window matches, ordered by end position.
        """
        edges = self._edges
        link = self._link
        depth = self._depth
        nearest = self._nearest_window
        vocabulary = edges[0]
        windows, matched_states = [], set()
        state = length = max_length = 0
        for stop, word in enumerate(words, 1):
            if word not in vocabulary:
                state = length = 0
                continue
            while word not in edges[state]:
                state = link[state]
                length = depth[state]
            state = edges[state][word]
            length += 1
            if length > max_length:
                max_length = length
            window_state = nearest[state]
            while window_state:
                window_size = min(self._window, depth[window_state])
                if window_size <= length:
                    windows.append((stop - window_size, stop))
                    matched_states.add(window_state)
                window_state = nearest[link[window_state]]
        return Matches(
            max_length,
            windows,
            set().union(
                *(self._items[window_state] for window_state in matched_states)
            ),
        )
