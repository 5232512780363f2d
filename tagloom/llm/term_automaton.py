"""Count the terms of search items in a text with a single automaton (Aho and Corasick, 1975).

A term is a maximal run of digits, ASCII letters and non-ASCII characters, with A-Z lower-cased.
Normalization replaces all other characters with spaces, and each pattern is padded with a space on
both sides, so a term never matches inside a longer one.
"""

from __future__ import annotations

import hashlib
import re
import string
from collections import Counter
from collections.abc import Iterator, Sequence
from operator import itemgetter
from typing import NamedTuple

import ahocorasick
import numpy as np

from tagloom.llm import arrays

_SEPARATORS = bytes(code for code in range(128) if not chr(code).isalnum())
_NORMALISE = bytes.maketrans(
    string.ascii_uppercase.encode() + _SEPARATORS,
    string.ascii_lowercase.encode() + b" " * len(_SEPARATORS),
)
# Long terms are matched by their digest to limit the depth of the automaton.
_LONG_TERM = re.compile(rb" [^ ]{256,}")
_PIECE_BYTES = 1 << 18


class TermCounts(NamedTuple):
    """A text's length in terms, the ids of the matched terms, and their frequencies."""

    length: int
    terms: np.ndarray
    frequencies: np.ndarray


def _pieces(text: bytes) -> Iterator[bytes]:
    """Normalize the text and split it at term boundaries into space-padded pieces."""
    padded = b" %b " % text.translate(_NORMALISE)
    start = 0
    while start < len(padded) - 1:
        stop = padded.index(b" ", min(start + _PIECE_BYTES, len(padded) - 1))
        yield padded[start : stop + 1]
        start = stop


def _hash_long_terms(piece: bytes) -> bytes:
    return _LONG_TERM.sub(
        lambda match: b" #" + hashlib.sha256(match[0]).hexdigest().encode(), piece
    )


class TermAutomaton:
    """An Aho-Corasick matcher for the items' terms, with an inverted index from term id to items."""

    def __init__(self, items: Sequence[bytes]):
        term_to_id: dict[bytes, int] = {}
        pair_counts = Counter(
            (term_to_id.setdefault(term, len(term_to_id)), item_id)
            for item_id, text in enumerate(items)
            for piece in _pieces(text)
            for term in _hash_long_terms(piece).split()
        )
        postings = np.array(
            sorted((*pair, n) for pair, n in pair_counts.items()), np.int64
        ).reshape(-1, 3)
        term_ids, self._item_nos, self._repeats = postings.T.copy()
        self.n_items = len(items)
        self.n_terms = len(term_to_id)
        self._first_uses = np.searchsorted(term_ids, np.arange(self.n_terms + 1))
        self._has_long_terms = any(term.startswith(b"#") for term in term_to_id)
        self._automaton = ahocorasick.Automaton()
        for term, term_id in term_to_id.items():
            self._automaton.add_word(f" {term.decode('latin-1')} ", term_id)
        self._automaton.make_automaton()

    def count(self, text: bytes) -> TermCounts:
        """Count term matches by streaming a UTF-8 text through the automaton."""
        length, counts = 0, Counter()
        for piece in _pieces(text):
            length += len(piece.split())
            if self.n_terms:
                piece = _hash_long_terms(piece) if self._has_long_terms else piece
                counts.update(
                    map(itemgetter(1), self._automaton.iter(piece.decode("latin-1")))
                )
        term_ids = np.fromiter(counts, np.int64, len(counts))
        return TermCounts(
            length, term_ids, np.fromiter(counts.values(), np.int64, len(counts))
        )

    def item_sums(self, term_ids: np.ndarray, gains: np.ndarray) -> np.ndarray:
        """Sum the ``gains`` of each item's terms, counting every occurrence of a repeated term."""
        starts = self._first_uses[term_ids]
        n_postings = self._first_uses[term_ids + 1] - starts
        offsets = arrays.sizes_to_offsets(n_postings)
        posting_idx = np.arange(offsets[-1]) + np.repeat(
            starts - offsets[:-1], n_postings
        )
        sums = np.zeros(self.n_items, np.int64)
        np.add.at(
            sums,
            self._item_nos[posting_idx],
            self._repeats[posting_idx] * np.repeat(gains, n_postings),
        )
        return sums
