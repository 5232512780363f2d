"""Column expressions for tokenizing and detokenizing text."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import (
    array_append,
    array_join,
    array_remove,
    concat,
    lit,
    lower,
    regexp_extract,
    regexp_extract_all,
    replace,
    split,
    transform,
    when,
)

# Special tokens: end of line, unknown word and padding.
EOS = "<eos>"
UNK = "<unk>"
PAD = "<pad>"

# Regex character classes, without the enclosing brackets.
SPACE = r"\p{IsWhite_Space}\x1c-\x1f"
WORD = r"\p{L}\p{M}\p{N}"


def split_words(text: Column | str) -> Column:
    """Split text on whitespace, dropping empty tokens."""
    return array_remove(split(text, f"[{SPACE}]+"), "")


def line_tokens(line: Column | str) -> Column:
    """Split a line into words and append ``EOS``."""
    return array_append(split_words(line), EOS)


def document_tokens(text: Column | str) -> Column:
    """Split text into words, adding ``EOS`` after every line, including an empty last line."""
    return line_tokens(replace(text, lit("\n"), lit(f" {EOS} ")))


def words_and_symbols(text: Column | str) -> Column:
    """Tokenize text into words and individual symbols.

    A word is a run of letters, combining marks and digits with an optional leading apostrophe.
    """
    return regexp_extract_all(text, lit(f"'?[{WORD}]+|[^{SPACE}]"), 0)


def lower_each(tokens: Column | str) -> Column:
    """Lowercase every token."""
    return transform(tokens, lambda token: lower(token))


def strip_space(text: Column | str) -> Column:
    """Strip leading and trailing whitespace, including Unicode whitespace."""
    return regexp_extract(text, rf"(?s)\A[{SPACE}]*+(.*[^{SPACE}])?", 1)


def detokenize(tokens: Column | str) -> Column:
    """Join tokens into text: ``EOS`` becomes a newline and other tokens get a trailing space."""
    parts = transform(
        tokens,
        lambda token: when(token == EOS, "\n").otherwise(concat(token, lit(" "))),
    )
    return array_join(parts, "")
