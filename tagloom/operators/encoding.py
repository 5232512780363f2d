"""Encode words and tags as ids, and decode them, by joining against vocabulary tables."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array_compact,
    array_size,
    coalesce,
    col,
    concat,
    expr,
    isnotnull,
    lit,
    raise_error,
    transform,
    when,
)

from tagloom.functions.arrays import or_empty
from tagloom.functions.tags import TAGSET, tag_id
from tagloom.functions.text import UNK
from tagloom.operators.lookup import lookup
from tagloom.operators.tokens import collect_tokens, explode_tokens

NO_TAG_ID = -1
BAD_ENTRY = "<bad>"


def _raise_error_expr(message: str, invalid_value: Column | str) -> Column:
    return raise_error(concat(lit(f"{message}: "), invalid_value))


def _unknown_id(vocab: DataFrame) -> Column:
    return vocab.filter(col("word") == UNK).select("word_id").scalar()


def with_word_ids(tokens: DataFrame, vocab: DataFrame) -> DataFrame:
    """Add the ``word_id`` of each ``word``. Out-of-vocabulary words get the id of ``<unk>``."""
    joined = lookup(tokens, vocab.select("word", "word_id"), "word")
    return joined.withColumn("word_id", coalesce("word_id", _unknown_id(vocab)))


def encode_strict(
    sentences: DataFrame,
    key_cols: Sequence[str],
    vocab: DataFrame,
    fail_on_unseen: bool = False,
) -> DataFrame:
    """Encode ``tokens`` with a closed vocabulary.

    Returns ``(*key_cols, word_ids, n_unseen, first_unseen)``. A sentence with an out-of-vocabulary
    word gets null ``word_ids``. With ``fail_on_unseen``, the job instead fails with an error that
    names the word.
    """
    tokens = explode_tokens(sentences, key_cols, keep_empty=True, word="tokens")
    joined = lookup(tokens, vocab.select("word", "word_id"), "word")
    if fail_on_unseen:
        oov_error = when(
            isnotnull("pos"), _raise_error_expr("word not in the vocabulary", "word")
        )
        joined = joined.withColumn("word_id", coalesce("word_id", oov_error))
    flagged = joined.withColumn("unseen", expr("IF(word_id IS NULL, word, NULL)"))
    encoded = collect_tokens(flagged, key_cols, word_ids="word_id", unseen="unseen")
    return encoded.withColumn("unseen", array_compact("unseen")).selectExpr(
        *key_cols,
        "IF(array_size(unseen) = 0, word_ids, NULL) AS word_ids",
        "array_size(unseen) AS n_unseen",
        "get(unseen, 0) AS first_unseen",
    )


def encode_with_unknown(
    sentences: DataFrame, key_cols: Sequence[str], vocab: DataFrame
) -> DataFrame:
    """Encode ``tokens`` as ``word_ids`` and list the tokens mapped to ``<unk>`` in ``unknowns``."""
    tokens = with_word_ids(
        explode_tokens(sentences, key_cols, keep_empty=True, word="tokens"), vocab
    )
    flagged = tokens.withColumn(
        "unknown", when(col("word_id") == _unknown_id(vocab), col("word"))
    )
    encoded = collect_tokens(flagged, key_cols, word_ids="word_id", unknowns="unknown")
    return encoded.withColumn("unknowns", array_compact("unknowns"))


def unknown_tokens(
    sentences: DataFrame, key_cols: Sequence[str], vocab: DataFrame
) -> DataFrame:
    """Return ``(*key_cols, unknowns)``: each sentence's tokens that map to ``<unk>``, in order."""
    return encode_with_unknown(sentences, key_cols, vocab).drop("word_ids")


def encode_tagged(
    sentences: DataFrame,
    key_cols: Sequence[str],
    vocab: DataFrame,
    tag_vocabs: Mapping[str, DataFrame],
) -> DataFrame:
    """Encode ``tokens`` as ``word_ids`` and replace each aligned tag column with its ids.

    ``tag_vocabs`` maps a tag column to its vocabulary. Unknown tags get ``NO_TAG_ID``. All
    columns share a single explode and a single shuffle to regroup the tokens.
    """
    tag_cols = {column: column for column in tag_vocabs}
    tokens = with_word_ids(
        explode_tokens(sentences, key_cols, keep_empty=True, word="tokens", **tag_cols),
        vocab,
    )
    for column, tag_vocab in tag_vocabs.items():
        joined = lookup(
            tokens, tag_vocab.selectExpr(f"tag AS {column}", "tag_id"), column
        )
        tokens = joined.withColumn(column, expr(f"coalesce(tag_id, {NO_TAG_ID})")).drop(
            "tag_id"
        )
    return collect_tokens(tokens, key_cols, word_ids="word_id", **tag_cols)


def encode_tags(
    sentences: DataFrame, column: str, tagset: Sequence[str] = TAGSET
) -> DataFrame:
    """Add ``tag_ids``, the index of each tag in a fixed tagset. An unknown tag fails the job."""
    ids = transform(
        column,
        lambda tag: coalesce(
            tag_id(tag, tagset), _raise_error_expr("tag not in the tagset", tag)
        ),
    )
    return sentences.withColumn("tag_ids", ids)


def decode_ids(
    sentences: DataFrame, key_cols: Sequence[str], vocabs: Mapping[str, DataFrame]
) -> DataFrame:
    """Decode arrays of ids to their vocabulary entries and count unknown ids in ``n_bad``.

    ``vocabs`` maps a column to its ``(entry_no, entry_text)`` table. The arrays may differ in
    length, null arrays stay null, and unknown ids become ``BAD_ENTRY``.
    """
    size_cols = {f"_n_{column}": array_size(column) for column in vocabs}
    id_cols = {column: column for column in vocabs}
    group_cols = [*key_cols, *size_cols]
    with_sizes = sentences.withColumns(
        size_cols | {column: or_empty(column) for column in vocabs}
    )
    tokens = explode_tokens(
        with_sizes, group_cols, keep_empty=True, **id_cols
    ).withColumn("n_bad", lit(0))
    for column, vocab in vocabs.items():
        joined = lookup(
            tokens, vocab.selectExpr(f"entry_no AS {column}", "entry_text"), column
        )
        decoded_cols = {
            "n_bad": expr(f"n_bad + int({column} IS NOT NULL AND entry_text IS NULL)"),
            column: coalesce("entry_text", lit(BAD_ENTRY)),
        }
        tokens = joined.withColumns(decoded_cols).drop("entry_text")
    return collect_tokens(tokens, group_cols, n_bad="n_bad", **id_cols).selectExpr(
        *key_cols,
        *(f"slice({column}, 1, _n_{column}) AS {column}" for column in vocabs),
        "aggregate(n_bad, 0, (total, n) -> total + n) AS n_bad",
    )
