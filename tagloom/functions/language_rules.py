"""Language-specific tokenization using a single regular expression."""

from __future__ import annotations

import re
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql.functions import lit, regexp_extract_all

from tagloom.functions.text import EOS, PAD, SPACE, UNK, WORD


@dataclass(frozen=True)
class LanguageRules:
    """Language-specific additions to the base rules for numbers, URLs, emails and punctuation.

    ``abbreviations`` keep their full stop and are case-sensitive. ``clitics`` are split from the
    end of a word, are case-insensitive and match both straight and curly apostrophes.
    """

    abbreviations: Sequence[str] = ()
    clitics: Sequence[str] = ()


ENGLISH = LanguageRules(
    abbreviations=tuple("""
        Mr. Mrs. Ms. Dr. Prof. Rev. Gen. Gov. Sen. Rep. Lt. Col. Sgt. Capt. Jr. Sr. Ph.D.
        St. Mt. Ave. Blvd. Rd. Inc. Ltd. Co. Corp. Bros. Dept. etc. vs. approx. cf.
        Jan. Feb. Mar. Apr. Jun. Jul. Aug. Sep. Sept. Oct. Nov. Dec.
        """.split()),
    clitics=("n't", "'s", "'m", "'d", "'re", "'ve", "'ll"),
)

_WORD_END = f"(?![{WORD}])"
_URL = rf"""(?i:https?://|ftp://|www\.)[^{SPACE}<>"]*[{WORD}/=#]"""
_EMAIL_ADDRESS = rf"[{WORD}][{WORD}._%+-]{{0,63}}+@[{WORD}-]++(?:\.[{WORD}-]++)++"
_INITIALS = r"(?:\p{L}\.){2,}+"
_NUMBER = r"\p{Nd}++(?:[.,:/]\p{Nd}++)++"
_DOTS_OR_DASHES = r"\.{2,}|-{2,}"


def _build_alternation(literals: Sequence[str]) -> str:
    longest_first = sorted(literals, key=len, reverse=True)
    return "|".join(map(re.escape, longest_first)) or "(?!)"


def build_token_pattern(rules: LanguageRules) -> str:
    """Build a Java regular expression that yields one token per match."""
    clitic = (
        "(?iu:"
        + _build_alternation(rules.clitics).replace("'", "['’]")
        + ")"
        + _WORD_END
    )
    word = rf"[{WORD}](?:(?!{clitic})['’_]?[{WORD}])*+"
    patterns_by_priority = (
        _build_alternation((EOS, UNK, PAD)),
        _URL,
        _EMAIL_ADDRESS,
        _build_alternation(rules.abbreviations),
        _INITIALS + _WORD_END,
        _NUMBER,
        clitic,
        word,
        _DOTS_OR_DASHES,
        rf"[^{SPACE}]\p{{M}}*+",
    )
    return "|".join(patterns_by_priority)


def linguistic_tokens(text: Column | str, rules: LanguageRules = ENGLISH) -> Column:
    """Tokenize text, splitting contractions but not abbreviations, numbers, URLs or emails."""
    return regexp_extract_all(text, lit(build_token_pattern(rules)), 0)
