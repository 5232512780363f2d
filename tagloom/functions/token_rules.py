"""Tokenization driven by a table of language-specific rules.

Text is split on whitespace, then affixes are stripped from each chunk until none match or the
remaining core is a ``special`` case. Each step strips the longest ``prefix``, or else the longest
``suffix`` or ``unit`` following a digit. The suffix takes priority if stripping it leaves a special
case. A special case expands to its configured pieces, a core containing an ``address`` marker is
kept intact, and any other core is split at each ``infix`` between letters.

Stripping only advances two byte cursors and inspects a small window next to each. The stripped
affixes are tokenized once at the end, so runtime is linear even for long runs of punctuation.
"""

from __future__ import annotations

import re
from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    aggregate,
    array,
    array_join,
    array_position,
    array_repeat,
    concat,
    concat_ws,
    get,
    greatest,
    least,
    length,
    lit,
    octet_length,
    regexp_extract,
    regexp_extract_all,
    regexp_replace,
    reverse,
    right,
    struct,
    substring,
    transform,
    when,
)
from pyspark.sql.types import ArrayType, StringType

from tagloom.functions.arrays import constant_array
from tagloom.functions.text import split_words

MAX_RULES = 100_000

# Java lookbehind only handles supplementary (non-BMP) characters if the pattern contains one.
_AFTER_LETTER = "(?<=[\\p{L}\\p{M}\N{MATHEMATICAL BOLD CAPITAL A}])"
_AFTER_DIGIT = "(?<=[\\p{Nd}\N{MATHEMATICAL BOLD DIGIT ZERO}])"


def _build_alternation(literals: Sequence[str]) -> str:
    return "|".join(map(re.escape, sorted(literals, key=len, reverse=True))) or "(?!)"


def _let(value: Column, func) -> Column:
    """Return ``func(value)``, evaluating ``value`` once however often it is referenced."""
    return transform(array(value), func)[0]


def _make_cursors(start: Column, stop: Column, is_done: bool = False) -> Column:
    """Build a struct tracking the byte range of a chunk that has not been stripped yet."""
    return struct(
        start.alias("start"), stop.alias("stop"), lit(is_done).alias("is_done")
    )


def _decode_byte_range(content: Column, start: Column, stop: Column) -> Column:
    """Decode a byte range as text. Unlike character offsets, byte offsets need no linear scan."""
    return substring(content, start + 1, stop - start).cast("string")


@dataclass(frozen=True)
class TokenRules:
    """Rule literals grouped by kind, and the tokens that each special case expands to."""

    forms: Mapping[str, Sequence[str]]
    pieces: Mapping[str, Sequence[str]]

    @classmethod
    def of(cls, rules: DataFrame) -> TokenRules:
        """Load rules from a ``(rule_kind, rule_text, pieces)`` table.

        A special case without ``pieces`` is kept as a single token.
        """
        rows = rules.filter("rule_text != ''").limit(MAX_RULES + 1).collect()
        if len(rows) > MAX_RULES:
            raise ValueError(f"a language has at most {MAX_RULES} token rules")
        kinds = ("prefix", "suffix", "unit", "address", "infix")
        return cls(
            {
                kind: sorted(r.rule_text for r in rows if r.rule_kind == kind)
                for kind in kinds
            },
            {
                r.rule_text: r.pieces or [r.rule_text]
                for r in rows
                if r.rule_kind == "special"
            },
        )

    @property
    def _reach(self) -> int:
        """Window size in bytes: fits any rule, an adjacent character and a truncated character."""
        forms = (
            *self.forms["prefix"],
            *self.forms["suffix"],
            *self.forms["unit"],
            *self.pieces,
        )
        return max((len(form.encode()) for form in forms), default=0) + 8

    @property
    def _opening(self) -> str:
        return rf"\A(?:{_build_alternation(self.forms['prefix'])})"

    @property
    def _ending(self) -> str:
        suffix = _build_alternation(self.forms["suffix"])
        unit = _build_alternation(self.forms["unit"])
        return rf"(?:{suffix}|{_AFTER_DIGIT}(?:{unit}))\z"

    def _peel(self, content: Column, cursors: Column) -> Column:
        """Advance the cursors past one affix, or mark them as done."""
        start, stop = cursors["start"], cursors["stop"]

        def read_head(end: Column) -> Column:
            return _decode_byte_range(content, start, least(end, start + self._reach))

        tail = _decode_byte_range(content, greatest(start, stop - self._reach), stop)
        prefix = regexp_extract(read_head(stop), self._opening, 0)
        suffix = regexp_extract(tail, self._ending, 0)

        def advance_cursors(sizes: Column) -> Column:
            n_prefix = sizes[0]
            n_suffix = sizes[1]
            special_cases = list(self.pieces)
            is_core = read_head(stop).isin(special_cases) | (stop - start).isin(
                n_prefix, n_suffix
            )
            should_strip_prefix = (n_prefix > 0) & ~read_head(stop - n_suffix).isin(
                special_cases
            )
            return (
                when(
                    (n_prefix + n_suffix == 0) | is_core,
                    _make_cursors(start, stop, is_done=True),
                )
                .when(should_strip_prefix, _make_cursors(start + n_prefix, stop))
                .otherwise(_make_cursors(start, stop - n_suffix))
            )

        sizes = array(octet_length(prefix), octet_length(suffix))
        return when(cursors["is_done"], cursors).otherwise(_let(sizes, advance_cursors))

    def _spaced_core(self, core: Column) -> Column:
        """Split the core left after affix stripping into space-separated tokens."""
        special_cases = constant_array(list(self.pieces), StringType())
        pieces = constant_array(list(self.pieces.values()), ArrayType(StringType()))
        infix_pattern = (
            rf"{_AFTER_LETTER}({_build_alternation(self.forms['infix'])})(?=\p{{L}})"
        )
        expanded = array_join(
            get(pieces, array_position(special_cases, core).cast("int") - 1), " "
        )
        return (
            when(core.isin(list(self.pieces)), expanded)
            .when(core.rlike(_build_alternation(self.forms["address"])), core)
            .otherwise(regexp_replace(core, infix_pattern, " $1 "))
        )

    def _spaced_endings(self, core: Column, suffixes: Column) -> Column:
        """Separate suffixes with spaces, matching right to left in the order they were stripped."""
        lookaheads = dict.fromkeys(self.forms["unit"], r"\p{Nd}")
        lookaheads |= dict.fromkeys(self.forms["suffix"], "(?s:.)")
        longest_first = sorted(lookaheads, key=len, reverse=True)
        pattern = "|".join(
            f"{re.escape(form[::-1])}(?={lookaheads[form]})" for form in longest_first
        )
        reversed_text = reverse(concat(right(core, lit(1)), suffixes))
        matches = regexp_extract_all(reversed_text, lit(pattern or "(?!)"), 0)
        return reverse(array_join(matches, " "))

    def _peeled(self, content: Column) -> Column:
        """Convert a chunk's bytes into a string of space-separated tokens."""
        zero, size = lit(0), length(content)

        def join_tokens(cursors: Column) -> Column:
            start, stop = cursors["start"], cursors["stop"]
            prefixes = _decode_byte_range(content, zero, start)
            core = _decode_byte_range(content, start, stop)
            return concat_ws(
                " ",
                regexp_replace(
                    prefixes, _build_alternation(self.forms["prefix"]), "$0 "
                ),
                self._spaced_core(core),
                self._spaced_endings(core, _decode_byte_range(content, stop, size)),
            )

        steps = array_repeat(zero, size)
        initial = _make_cursors(zero, size)
        return aggregate(
            steps, initial, lambda acc, _: self._peel(content, acc), join_tokens
        )

    def __call__(self, text: Column | str) -> Column:
        """Tokenize a text column."""

        def tokenize_chunk(chunk: Column) -> Column:
            tail = right(chunk, lit(self._reach))
            has_affix = chunk.rlike(self._opening) | tail.rlike(self._ending)
            tokenized = _let(chunk.cast("binary"), self._peeled)
            return when(has_affix, tokenized).otherwise(self._spaced_core(chunk))

        return split_words(
            array_join(transform(split_words(text), tokenize_chunk), " ")
        )
