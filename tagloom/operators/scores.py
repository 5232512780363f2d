"""Operators for raw class scores, such as the padded output logged by other taggers.

Logged sentences hold parallel arrays ``word_nos``, ``gold_nos`` and ``logits``. Operators that
take ``positions`` expect one row per position, with that position's ``logits``.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array_size, col, expr

from tagloom.functions import scores
from tagloom.functions.draws import DEFAULT_SEED
from tagloom.operators.tokens import explode_tokens
from tagloom.operators.vocabulary import TAG_PAD_ID

_IS_WELL_FORMED = (
    "(array_size(word_nos) = array_size(gold_nos)"
    " AND array_size(gold_nos) = array_size(logits)) IS TRUE"
)


def malformed_sentences(sentences: DataFrame) -> DataFrame:
    """Return the logged sentences with a null array or mismatched array lengths."""
    return sentences.filter(f"NOT ({_IS_WELL_FORMED})")


def flatten_unpadded(
    sentences: DataFrame, keep: Sequence[str], pad_id: int = TAG_PAD_ID
) -> DataFrame:
    """Explode well-formed sentences to one row per position whose gold tag is not padding."""
    positions = explode_tokens(
        sentences.filter(_IS_WELL_FORMED),
        keep,
        word_no="word_nos",
        gold_no="gold_nos",
        logits="logits",
    )
    return positions.filter(f"gold_no != {pad_id}")


def _is_usable(n_classes: int) -> Column:
    return (array_size("logits") == n_classes) & scores.all_finite("logits")


def get_usable_positions(
    sentences: DataFrame, keep: Sequence[str], n_classes: int
) -> DataFrame:
    """Return every position that has one finite score per class, including padding."""
    return explode_tokens(sentences, keep, logits="logits").filter(
        _is_usable(n_classes)
    )


def _with_normalizer(positions: DataFrame) -> DataFrame:
    """Add ``_top`` and ``_rest``, such that a class's log-probability is logit - _top - _rest."""
    with_max_logit = positions.withColumn("_top", expr("double(array_max(logits))"))
    return with_max_logit.withColumn("_rest", scores.log_sum_exp("logits", col("_top")))


def log_softmax(positions: DataFrame, key: Sequence[str]) -> DataFrame:
    """Return ``(key, class_no, log_prob)`` with one row per position and class."""
    classes = _with_normalizer(positions).selectExpr(
        *key, "_top", "_rest", "posexplode(logits) AS (class_no, logit)"
    )
    return classes.selectExpr(*key, "class_no", "logit - _top - _rest AS log_prob")


def top_class(positions: DataFrame) -> DataFrame:
    """Add ``class_no``, the argmax class, and ``margin``, the gap between the top two logits."""
    return positions.withColumns(
        {"class_no": scores.argmax("logits"), "margin": scores.top_two_margin("logits")}
    )


def sample_class(
    positions: DataFrame, key: Sequence[str], seed: int = DEFAULT_SEED
) -> DataFrame:
    """Reproducibly sample one ``(key, class_no, probability)`` from each position's softmax."""
    noisy = _with_normalizer(positions).withColumn(
        "_noisy", scores.with_gumbel_noise("logits", col("_top"), seed, *key)
    )
    return noisy.withColumn("class_no", scores.argmax("_noisy")).selectExpr(
        *key, "class_no", "exp(logits[class_no] - _top - _rest) AS probability"
    )


def evaluate_positions(
    sentences: DataFrame, keep: Sequence[str], n_classes: int, pad_id: int = TAG_PAD_ID
) -> DataFrame:
    """Return ``(keep, gold, predicted, loss)`` per position with a valid gold class and scores.

    Padding is excluded. Log-probabilities may be passed in place of logits, since log-softmax
    leaves them unchanged.
    """
    aligned = sentences.filter("array_size(gold_nos) = array_size(logits)")
    positions = explode_tokens(aligned, keep, gold="gold_nos", logits="logits")
    labelled = positions.filter(
        f"gold BETWEEN 0 AND {n_classes - 1} AND gold != {pad_id}"
    )
    return _with_normalizer(labelled.filter(_is_usable(n_classes))).select(
        *keep,
        expr("int(gold) AS gold"),
        scores.argmax("logits").alias("predicted"),
        expr("_top - logits[int(gold)] + _rest AS loss"),
    )
