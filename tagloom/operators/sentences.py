"""Operators that assemble token rows into sentences, and filter or split sentence tables.

Token rows are ``(row_id, sentence_key, word, pos_tag)``. The key is usually set only on a
sentence's first row, and any other field may be missing too.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import array_size, col, expr, row_number, when

from tagloom.functions import tags
from tagloom.functions.arrays import are_aligned, collect_in_order
from tagloom.operators.lookup import lookup
from tagloom.operators.ordering import forward_fill, with_offset, with_ordinal
from tagloom.operators.tokens import collect_tokens, explode_tokens
from tagloom.runtime.scratch import materialize

FIELDS = ("sentence_key", "word", "pos_tag")

TRAIN_FRACTION = 0.81
KEPT_FRACTION = 0.2

# Maximum number of tokens of one sentence, lane or file stored in a single row.
PIECE_TOKENS = 15_360

_MAX_TOP_K = 1000
_RANGE_COLUMN = "range_no"
_COMPRESSION_OPTIONS = {"compression": "zstd"}


def fill_token_rows(
    df: DataFrame, by: Sequence[str] = (), with_ranges: bool = False
) -> DataFrame:
    """Forward-fill missing keys, words and tags within each ``by`` group.

    ``with_ranges`` adds ``range_no``, the range index by which the result is partitioned.
    """
    projected = df.select(*by, "row_id", *FIELDS)
    return forward_fill(
        projected, FIELDS, "row_id", by, _RANGE_COLUMN if with_ranges else None
    )


def filter_complete_rows(filled: DataFrame) -> DataFrame:
    """Return the forward-filled rows that have a key, a word and a tag."""
    return filled.dropna(subset=FIELDS)


def find_unfillable_rows(df: DataFrame) -> DataFrame:
    """Return the raw rows that precede a field's first non-null value and so cannot be filled."""
    first_ids_df = df.selectExpr(
        *(f"min(row_id) FILTER (WHERE {c} IS NOT NULL)" for c in FIELDS)
    )
    first_ids = first_ids_df.first()
    return df if None in tuple(first_ids) else df.filter(col("row_id") < max(first_ids))


def collapse_tags(
    df: DataFrame,
    source_tags: Sequence[str] = tags.PUNCTUATION_TAGS,
    target_tag: str = tags.COLLAPSED_TAG,
) -> DataFrame:
    """Map all punctuation tags to a single ``pos_tag``. Words are unchanged."""
    return df.withColumn(
        "pos_tag", tags.collapse_tag(col("pos_tag"), source_tags, target_tag)
    )


def clean_token_rows(
    df: DataFrame, by: Sequence[str] = (), with_ranges: bool = False
) -> DataFrame:
    """Forward-fill the rows, drop those still incomplete and collapse punctuation tags."""
    return collapse_tags(filter_complete_rows(fill_token_rows(df, by, with_ranges)))


def assemble_sentences(df: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Return one row per ``sentence_key`` with its row id range, ``words`` and aligned ``tags``."""
    key = [*by, "sentence_key"]
    grouped = collect_tokens(
        df, key, order="row_id", ids="row_id", words="word", tags="pos_tag"
    )
    return grouped.selectExpr(
        *key,
        "ids[0] AS first_row_id",
        "element_at(ids, -1) AS last_row_id",
        "array_size(ids) AS n_tokens",
        "words",
        "tags",
    )


def sentence_lengths(df: DataFrame) -> DataFrame:
    """Return ``(sentence_key, n_tokens)`` without collecting tokens into arrays."""
    return df.groupBy("sentence_key").agg(F.count("*").alias("n_tokens"))


def build_sentence_pieces(df: DataFrame, max_tokens: int = PIECE_TOKENS) -> DataFrame:
    """Materialize cleaned token rows as ``(sentence_key, piece_no, start, tokens, labels)``.

    A sentence of up to ``max_tokens`` is a single piece. A longer one, such as results from missing
    keys, is split every ``max_tokens`` tokens to bound the row size. ``start`` is the offset of a
    piece's first token within its sentence.

    Rows cleaned using ``with_ranges`` are aggregated within their existing partitions. Only
    sentences that span several fragments are then shuffled.
    """
    key = ["sentence_key"]
    arrays = {"tokens": "word", "labels": "pos_tag"}
    # Row ids are unique, so a fragment has at most ``max_tokens`` tokens.
    blocks = df.withColumn("block", expr(f"row_id - pmod(row_id, {max_tokens})"))
    block_key = ["block", _RANGE_COLUMN] if _RANGE_COLUMN in df.columns else ["block"]
    fragments = collect_tokens(
        blocks, [*key, *block_key], order="row_id", ids="row_id", **arrays
    )
    fragments = fragments.selectExpr(
        *key, "ids[0] AS first_id", "array_size(ids) AS n", *arrays
    )
    fragments = materialize(fragments, "fragments", options=_COMPRESSION_OPTIONS)
    sizes = fragments.groupBy(key).agg(
        expr("sum(n) AS total"), expr("count(*) AS n_parts")
    )
    multipart_sizes = sizes.filter(f"n_parts > 1 OR total > {max_tokens}").drop(
        "n_parts"
    )
    multipart_sizes = materialize(multipart_sizes, "scattered-sentences")
    joined = lookup(fragments, multipart_sizes, "sentence_key")
    single_part = joined.filter("total IS NULL").selectExpr(
        *key, "0L AS piece_no", "0L AS start", *arrays
    )
    unsplit = single_part.unionByName(
        _concat_fragments(joined.filter(f"total <= {max_tokens}"))
    )
    if multipart_sizes.filter(is_too_long := f"total > {max_tokens}").isEmpty():
        return materialize(unsplit, "sentences", options=_COMPRESSION_OPTIONS)

    with_starts = with_offset(
        joined.filter(is_too_long), "start", col("n"), ["first_id"], key
    )
    tokens = explode_tokens(
        with_starts, [*key, "start"], word="tokens", pos_tag="labels"
    ).withColumns(
        {
            "pos": expr("start + pos"),
            "piece_no": expr(f"(start + pos) div {max_tokens}"),
        }
    )
    pieces = collect_tokens(tokens, [*key, "piece_no"], **arrays)
    pieces = pieces.withColumn("start", col("piece_no") * max_tokens)
    return materialize(
        unsplit.unionByName(pieces), "sentences", options=_COMPRESSION_OPTIONS
    )


def _concat_fragments(fragments: DataFrame) -> DataFrame:
    parts = collect_in_order("first_id", "tokens", "labels").alias("parts")
    flattened = (f"flatten(parts.{name}) AS {name}" for name in ("tokens", "labels"))
    grouped = fragments.groupBy("sentence_key").agg(parts)
    return grouped.selectExpr(
        "sentence_key", "0L AS piece_no", "0L AS start", *flattened
    )


def explode_piece_tokens(
    pieces: DataFrame, keep: Sequence[str], **arrays: str
) -> DataFrame:
    """Like ``explode_tokens``, with ``pos`` relative to the start of the whole sentence."""
    tokens = explode_tokens(pieces, [*keep, "start"], **arrays)
    return tokens.withColumn("pos", expr("int(start + pos)")).drop("start")


def ordered_split(
    sentences: DataFrame,
    train_fraction: float = TRAIN_FRACTION,
    kept_fraction: float = KEPT_FRACTION,
    order: str = "sentence_key",
) -> DataFrame:
    """Add ``sentence_no``, ``split_name`` and ``is_kept`` to sentences or sentence pieces.

    The first ``train_fraction`` of the sentences is 'train' and the rest 'test'; ``is_kept`` flags
    the first ``kept_fraction`` of 'train'. String keys sort lexicographically, so 10 precedes 2.
    """
    has_pieces = "piece_no" in sentences.columns
    is_first_piece = expr("piece_no = 0" if has_pieces else "true")
    sort_columns = [order, "piece_no"] if has_pieces else [order]
    n_train = int(sentences.filter(is_first_piece).count() * train_fraction)
    counted = with_offset(
        sentences, "_opened", is_first_piece.cast("int"), sort_columns
    )
    sentence_no = col("_opened") + is_first_piece.cast("int") - 1
    return counted.withColumns(
        {
            "sentence_no": sentence_no,
            "split_name": when(sentence_no < n_train, "train").otherwise("test"),
            "is_kept": sentence_no < int(n_train * kept_fraction),
        }
    ).drop("_opened")


def take_fraction(
    sentences: DataFrame, order: Sequence[str], fraction: float = KEPT_FRACTION
) -> DataFrame:
    """Return the first ``fraction`` of the sentences, with ``sentence_no``. Not a random sample."""
    numbered = with_ordinal(sentences, "sentence_no", order)
    return numbered.filter(col("sentence_no") < int(sentences.count() * fraction))


def take_sentences(
    sentences: DataFrame,
    order: Sequence[str],
    by: Sequence[str],
    count: int = 10,
    start: int = 0,
) -> DataFrame:
    """Return ``count`` sentences per group from offset ``start``, with their ``sentence_no``.

    For a small ``start + count``, Spark applies a top-k in every scan task, minimizing the shuffle.
    """
    if start + count <= _MAX_TOP_K:
        rank = row_number().over(Window.partitionBy(*by).orderBy(*order))
        ranked = sentences.withColumn("sentence_no", rank).filter(
            f"sentence_no <= {start + count}"
        )
        numbered = ranked.withColumn("sentence_no", expr("sentence_no - 1L"))
    else:
        numbered = with_ordinal(sentences, "sentence_no", order, by)
    return numbered.filter(f"sentence_no >= {start} AND sentence_no < {start + count}")


def split_by_tagset(
    pieces: DataFrame, tagset: Sequence[str] = tags.TAGSET
) -> tuple[DataFrame, DataFrame]:
    """Return (valid, rejected) pieces. Any label outside ``tagset`` rejects the whole sentence."""
    invalid_pieces = pieces.filter(
        array_size(tags.find_unknown_tags("labels", tagset)) > 0
    )
    rejected_keys = invalid_pieces.selectExpr(
        "sentence_key", "true AS _rejected"
    ).distinct()
    flagged = lookup(
        pieces, materialize(rejected_keys, "rejected-keys"), "sentence_key"
    )
    return (
        flagged.filter("_rejected IS NULL").drop("_rejected"),
        flagged.filter("_rejected").drop("_rejected"),
    )


def filter_labelled_sentences(sentences: DataFrame, tag_column: str) -> DataFrame:
    """Return sentences with exactly one tag per token, renaming ``tag_column`` to ``labels``."""
    aligned = sentences.filter(are_aligned("tokens", tag_column))
    return aligned.withColumnRenamed(tag_column, "labels")


def find_misaligned_sentences(sentences: DataFrame, tag_column: str) -> DataFrame:
    """Return the sentences that :func:`filter_labelled_sentences` drops."""
    return sentences.filter(~are_aligned("tokens", tag_column))
