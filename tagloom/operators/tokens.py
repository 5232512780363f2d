"""Conversions between text, token arrays and tables with one row per token."""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_append,
    array_join,
    array_prepend,
    array_size,
    arrays_zip,
    coalesce,
    col,
    concat,
    count_if,
    lit,
    posexplode,
    posexplode_outer,
    sequence,
    split,
    when,
)

from tagloom.functions import text
from tagloom.functions.arrays import collect_in_order, or_empty

Tokenizer = Callable[[str], Column]


def tokenize_lines(lines: DataFrame, mark_end: bool = True) -> DataFrame:
    """Replace ``line_text`` with a ``tokens`` array of its words, appending EOS by default."""
    tokenizer = text.line_tokens if mark_end else text.split_words
    return lines.withColumn("tokens", tokenizer("line_text")).drop("line_text")


def line_examples(lines: DataFrame) -> DataFrame:
    """Build a next-word example per line: ``tokens`` starts with EOS, ``labels`` ends with it."""
    tokenized = tokenize_lines(lines, mark_end=False)
    return tokenized.withColumns(
        {
            "tokens": array_prepend("tokens", text.EOS),
            "labels": array_append("tokens", text.EOS),
        }
    )


def tokenize_text(
    requests: DataFrame, tokenizer: Tokenizer = text.words_and_symbols
) -> DataFrame:
    """Fill null ``tokens`` by tokenizing ``raw_text``. Existing tokens are left unchanged."""
    tokens = or_empty(coalesce("tokens", tokenizer("raw_text")))
    return requests.withColumn("tokens", tokens).drop("raw_text")


def document_sentences(
    documents: DataFrame, tokenizer: Tokenizer = text.words_and_symbols
) -> DataFrame:
    """Return one ``(doc_id, line_no, tokens)`` row per line of ``text``."""
    lines = documents.select(
        "doc_id", posexplode(split("text", "\n")).alias("line_no", "line")
    )
    return lines.select("doc_id", "line_no", tokenizer("line").alias("tokens"))


def lowercase_tokens(sentences: DataFrame) -> DataFrame:
    """Lowercase ``tokens``. Tags keep their case."""
    return sentences.withColumn("tokens", text.lower_each("tokens"))


def explode_tokens(
    sentences: DataFrame,
    keep: Sequence[str],
    /,
    *,
    keep_empty: bool = False,
    **arrays: str,
) -> DataFrame:
    """Explode parallel arrays into rows of ``keep``, ``pos`` and one column per keyword argument.

    ``explode_tokens(df, ["id"], word="tokens")`` returns ``(id, pos, word)``. With ``keep_empty``,
    a sentence without tokens produces one row with a null ``pos``.
    """
    explode = posexplode_outer if keep_empty else posexplode
    zipped = arrays_zip(*(col(source).alias(name) for name, source in arrays.items()))
    exploded = sentences.select(*keep, explode(zipped).alias("pos", "_token"))
    return exploded.select(*keep, "pos", "_token.*")


def collect_tokens(
    tokens: DataFrame, keep: Sequence[str], /, *, order: str = "pos", **columns: str
) -> DataFrame:
    """Invert :func:`explode_tokens`: group by ``keep`` and collect an ordered array per keyword."""
    value_columns = [
        column for column in dict.fromkeys(columns.values()) if column != order
    ]
    grouped = tokens.groupBy(*keep).agg(
        collect_in_order(order, *value_columns).alias("_tokens")
    )
    arrays = (f"_tokens.{source} AS {name}" for name, source in columns.items())
    return grouped.selectExpr(*keep, *arrays)


def render_lines(tokens: DataFrame, key: Sequence[str]) -> DataFrame:
    """Return the text of :func:`render_text` as ``(key, line_no, rendered)`` rows.

    Tokens are aggregated per line to avoid collecting a whole sample into one row.
    """
    is_eos = col("word") == text.EOS
    eos_count = count_if(is_eos).over(Window.partitionBy(*key).orderBy("pos"))
    # Each EOS token adds an empty string to both the line it ends and the next line.
    line_nos = sequence(col("n_markers") - is_eos.cast("long"), col("n_markers"))
    part = when(is_eos, "").otherwise(concat("word", lit(" ")))
    parts = tokens.withColumn("n_markers", eos_count).select(
        *key, "pos", F.explode(line_nos).alias("line_no"), part.alias("part")
    )
    lines = collect_tokens(parts, [*key, "line_no"], rendered="part")
    return lines.withColumn("rendered", array_join("rendered", ""))


def render_text(tokens: DataFrame, key: Sequence[str], order: str = "pos") -> DataFrame:
    """Detokenize the ``word`` rows of each sample into ``(key, n_tokens, rendered)``."""
    samples = collect_tokens(tokens, key, order=order, words="word")
    return samples.select(
        *key,
        array_size("words").alias("n_tokens"),
        text.detokenize("words").alias("rendered"),
    )
