"""Applying a model to examples: tags, scores, losses and next words."""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from functools import cached_property, partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import aggregate, col, expr, lit
from pyspark.sql.types import DataType, StructField, StructType

from tagloom.functions.arrays import collect_in_order, or_empty
from tagloom.models import lstm, sharded_series, sharded_softmax, softmax, tree_search
from tagloom.models.arrow import (
    to_list_array,
    matrix_to_list_array,
    to_sequences,
    max_block_tokens,
    by_opening,
    in_chunks,
    max_parallel_tokens,
)
from tagloom.models.backward import LabelLoss, backpropagate
from tagloom.models.execution import run_with_model
from tagloom.models.model import EMBEDDING, Model, ModelError
from tagloom.models.sharded_softmax import FIRST_POINT
from tagloom.operators.lookup import lookup
from tagloom.operators.ordering import with_ordinal
from tagloom.operators.tokens import lowercase_tokens, explode_tokens
from tagloom.runtime.scratch import materialize

# What can be asked of each example. Only what is asked for is computed and sent back.
OUTPUT_TYPES = {
    "tags": "array<string>",
    "is_unknown": "array<boolean>",
    "best_log_probs": "array<double>",
    "label_log_probs": "array<double>",
    "log_probs": "array<array<double>>",
    "n_tokens": "long",
    "n_labelled": "long",
    "n_unknown": "long",
    "n_unknown_labels": "long",
    "n_correct": "long",
    "loss_sum": "double",
    "exit_state": "array<double>",
    "entry_slope": "array<double>",
}
SUM_METRICS = ("n_tokens", "n_labelled", "n_correct", "loss_sum")

_LOSS_OUTPUTS = ("label_log_probs", "loss_sum")
# These need no row per token, so examples can be read abreast for them.
_RUNNING_OUTPUTS = {*SUM_METRICS, "n_unknown", "n_unknown_labels", "exit_state"}
_MIN_SEGMENT_TOKENS = 16
_INPUT_COLUMNS = ("tokens", "labels", "state", "exit_slope")


class _Outputs:
    """One forward pass, with a method for each of ``OUTPUTS`` that needs no backward pass."""

    def __init__(self, model: Model, sequences: lstm.Sequences, read: lstm.ForwardPass):
        self._model = model
        self._sequences = sequences
        self._pass = read
        self._top = model.weights, self._pass.features

    @cached_property
    def _best(self) -> np.ndarray:
        return softmax.best_classes(*self._top, self._model.pad_class)

    @cached_property
    def _losses(self) -> np.ndarray:
        return self._model.output.losses(*self._top, self._sequences.labels)[0]

    def _per_token(self, values: pa.Array | np.ndarray) -> pa.ListArray:
        return to_list_array(values, self._sequences.lengths)

    def _summed(self, values: np.ndarray) -> np.ndarray:
        lengths = self._sequences.lengths
        sums = np.bincount(
            np.repeat(np.arange(len(lengths)), lengths), values, len(lengths)
        )
        return sums.astype(np.int64 if values.dtype == bool else np.float64)

    def tags(self):
        return self._per_token(self._model.classes.take(self._best))

    def is_unknown(self):
        return self._per_token(self._sequences.ids == self._model.unknown_id)

    def best_log_probs(self):
        return self._per_token(-softmax.losses(*self._top, self._best)[0])

    def label_log_probs(self):
        return self._per_token(
            pa.array(-self._losses, mask=self._sequences.labels == lstm.NO_LABEL)
        )

    def log_probs(self):
        log_probs = softmax.log_softmax(self._model.output.class_scores(*self._top))
        return self._per_token(matrix_to_list_array(log_probs.astype(np.float64)))

    def n_tokens(self):
        return self._sequences.lengths

    def n_labelled(self):
        return self._summed(self._sequences.labels != lstm.NO_LABEL)

    def n_unknown(self):
        return self._summed(self._sequences.ids == self._model.unknown_id)

    def n_unknown_labels(self):
        unknown = self._model.whole_row_nos(EMBEDDING, self._model.unknown_id)
        return self._summed(self._sequences.labels == unknown)

    def n_correct(self):
        if not self._model.is_tagger:
            return np.zeros_like(self._sequences.lengths)
        return self._summed(self._best == self._sequences.labels)

    def loss_sum(self):
        return self._summed(self._losses)

    def exit_state(self):
        return matrix_to_list_array(self._pass.exit_state.astype(np.float64))


def _compute_entry_gradients(model: Model, sequences: lstm.Sequences) -> pa.ListArray:
    loss = LabelLoss(model, np.ones(len(sequences.lengths)))
    ends = backpropagate(model.weights, sequences, max_block_tokens(model), loss, None)
    return matrix_to_list_array(ends.entry_slope.astype(np.float64))


def _combine_block_outputs(name: str, of_blocks: list):
    """One sequence's output from those of its blocks."""
    if len(of_blocks) == 1 or name == "exit_state":
        return of_blocks[-1]
    if isinstance(of_blocks[0], np.ndarray):
        return np.sum(of_blocks, axis=0)
    values = pa.concat_arrays([block.values for block in of_blocks])
    return to_list_array(values, [len(values)])


def _score_in_parallel(
    keep: list[str], outputs: list[str], model: Model, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for chunk in in_chunks(model, batches, _MIN_SEGMENT_TOKENS):
        sequences = to_sequences(model, chunk)
        found = dict.fromkeys(outputs, 0)
        for part, read in lstm.forward_in_parallel(
            model.weights, sequences, max_parallel_tokens(model)
        ):
            computed = _Outputs(model, part, read)
            for name in found:
                value = getattr(computed, name)()
                found[name] = value if name == "exit_state" else found[name] + value
        yield pa.record_batch({name: chunk[name] for name in keep} | found)


def _score_batches(
    keep: list[str], outputs: list[str], model: Model, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    forward = [name for name in outputs if name != "entry_slope"]
    model = model.fixed() if set(_LOSS_OUTPUTS) & set(outputs) else model
    if max_parallel_tokens(model) and _RUNNING_OUTPUTS.issuperset(outputs):
        yield from _score_in_parallel(keep, outputs, model, batches)
        return
    # Read one way, equal openings get equal scores, which compress if they are stored side by side.
    repeats = "log_probs" in outputs and not model.shape.bidirectional
    for chunk in (by_opening if repeats else in_chunks)(model, batches):
        sequences, found = to_sequences(model, chunk), {name: [] for name in outputs}
        if "entry_slope" in outputs:
            found["entry_slope"].append(_compute_entry_gradients(model, sequences))
        if forward:
            for part, read in lstm.forward_in_blocks(
                model.weights, sequences, max_block_tokens(model)
            ):
                computed = _Outputs(model, part, read)
                for name in forward:
                    found[name].append(getattr(computed, name)())
        columns = {name: chunk[name] for name in keep}
        yield pa.record_batch(
            columns
            | {name: _combine_block_outputs(name, found[name]) for name in outputs}
        )


def select_model_inputs(
    examples: DataFrame, model: Model, keep: Sequence[str] = ()
) -> DataFrame:
    """Only the columns that tasks need, with the tokens in the case that the model knows."""
    inputs = [column for column in _INPUT_COLUMNS if column in examples.columns]
    narrow = examples.select(*dict.fromkeys([*keep, *inputs]))
    return lowercase_tokens(narrow) if model.lowercase else narrow


def _score_inputs(
    inputs: DataFrame, model: Model, keep: list[str], outputs: list[str]
) -> DataFrame:
    fields = [
        StructField(name, DataType.fromDDL(OUTPUT_TYPES[name])) for name in outputs
    ]
    schema = StructType([inputs.schema[name] for name in keep] + fields).toNullable()
    return run_with_model(inputs, model, partial(_score_batches, keep, outputs), schema)


def _score_sharded(
    inputs: DataFrame, model: Model, keep: list[str], outputs: list[str]
) -> DataFrame:
    reading = sharded_softmax.ShardedForwardPass(inputs, model)
    losses = reading.losses.withColumn("log_prob", -col("loss")).groupBy(FIRST_POINT)
    losses = losses.agg(
        collect_in_order("point_no", "log_prob")["log_prob"].alias("_losses")
    )
    others = [name for name in outputs if name not in _LOSS_OUTPUTS]
    scored = _score_inputs(reading.examples, model, [*keep, FIRST_POINT], others)
    total = aggregate(
        or_empty("_losses"), lit(0.0), lambda total, log_prob: total - log_prob
    )
    found = {"label_log_probs": or_empty("_losses"), "loss_sum": total}
    return (
        scored.join(losses, FIRST_POINT, "left")
        .withColumns(found)
        .select(*keep, *outputs)
    )


def score(
    examples: DataFrame,
    model: Model,
    keep: Sequence[str],
    outputs: Sequence[str],
    dtype: type = np.float64,
) -> DataFrame:
    """One row per example with the columns ``keep`` and the chosen ``OUTPUTS``.

    Each example is scored on its own, from its ``state`` if it has one. Tokens are lower-cased
    first if the model was trained that way, and unlisted ones read as ``<unk>``. A long example is
    read in blocks, so its activations take no more memory than a short one's.
    """
    if model.word_tables is not None and not model.is_tagger:
        beyond_reach = (
            {"log_probs", "entry_slope"}
            if model.shape.sharded_output
            else {"log_probs"}
        )
        if refused := beyond_reach & set(outputs):
            raise ModelError(
                f"{min(refused)} needs a model within the broadcast budget"
            )
    by_shards = model.shape.sharded_output and set(_LOSS_OUTPUTS) & set(outputs)
    inputs = select_model_inputs(examples, model, keep)
    scorer = model.without_moments().astype(dtype)
    if by_shards and scorer.dtype == np.float64:
        scorer = sharded_series.with_normaliser(scorer)
        by_shards = scorer.normaliser is None
    return (_score_sharded if by_shards else _score_inputs)(
        inputs, scorer, list(keep), list(outputs)
    )


def tag_sentences(sentences: DataFrame, model: Model, keep: Sequence[str]) -> DataFrame:
    """``(keep, tokens, tags, unknowns)``, with the tokens as the model read them."""
    tagged = score(sentences, model, [*keep, "tokens"], ["tags", "is_unknown"])
    unknowns = "filter(tokens, (token, pos) -> is_unknown[pos]) AS unknowns"
    return tagged.selectExpr(*keep, "tokens", "tags", unknowns)


def compare_tags(examples: DataFrame, model: Model, keep: Sequence[str]) -> DataFrame:
    """``(keep, pos, word, predicted, gold, is_unknown)`` for every token."""
    tagged = score(examples, model, [*keep, "tokens", "labels"], ["tags", "is_unknown"])
    return explode_tokens(
        tagged,
        keep,
        word="tokens",
        predicted="tags",
        gold="labels",
        is_unknown="is_unknown",
    )


def evaluate(
    examples: DataFrame, model: Model, by: Sequence[str] = (), dtype: type = np.float64
) -> DataFrame:
    """Per group: ``n_examples``, the ``TALLIES`` and ``loss``, the mean over labelled tokens."""
    tallied = score(examples, model, by, SUM_METRICS, dtype)
    return tallied.groupBy(*by).agg(
        expr("count(*) AS n_examples"),
        *(expr(f"nvl(sum({name}), 0) AS {name}") for name in SUM_METRICS),
        expr("try_divide(sum(loss_sum), sum(n_labelled)) AS loss"),
    )


def _predict_top_classes(
    model: Model, features: np.ndarray, count: int
) -> tuple[np.ndarray, ...]:
    if model.shape.word_tree:
        return tree_search.top_k_words(model, features, count)
    slices = softmax.iter_row_slices(len(features), model.weights)
    scores = (softmax.class_scores(model.weights, features[some]) for some in slices)
    found = (softmax.top_k_classes(softmax.log_softmax(some), count) for some in scores)
    return tuple(map(np.vstack, zip(*found)))


def _rank_next_words(
    keep: list[str], count: int, model: Model, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for chunk in in_chunks(model, batches):
        prompts = to_sequences(model, chunk)
        for _, read in lstm.forward_in_blocks(
            model.weights, prompts, max_block_tokens(model)
        ):
            last_h = read.exit_state[:, -1, 0]
        best, of_best = _predict_top_classes(model, last_h, count)
        words = to_list_array(
            model.classes.take(best.ravel()), np.full(len(best), best.shape[1])
        )
        ranked = {"words": words, "log_probs": matrix_to_list_array(of_best)}
        yield pa.record_batch({name: chunk[name] for name in keep} | ranked)


def _rank_from_tables(
    prompts: DataFrame, model: Model, keep: list[str], count: int
) -> DataFrame:
    size = model.shape.hidden_dim
    read = _score_inputs(prompts, model, keep, ["exit_state"]).selectExpr(
        *keep,
        f"slice(exit_state, {-2 * size}, {size}) _x",
        "monotonically_increasing_id() _row",
    )
    read = materialize(
        with_ordinal(materialize(read, "prompts"), "point_no", ["_row"]), "points"
    )
    layer = tree_search if model.shape.word_tree else sharded_softmax
    best = layer.likeliest_words(read.selectExpr("point_no", "_x AS x"), model, count)
    ranked = explode_tokens(
        read.join(best, "point_no"), keep, entry_no="word_ids", log_prob="log_probs"
    )
    words = model.word_tables.words.withColumnRenamed("entry_text", "word")
    return lookup(ranked, words, "entry_no")


def predict_next_words(
    prompts: DataFrame, model: Model, keep: Sequence[str], count: int = 5
) -> DataFrame:
    """``(keep, rank_no, word, probability)`` for the likeliest words after each ``tokens``.

    Earlier words win ties. A word tree is searched best first, in memory or page by page, and a
    flat softmax beyond the broadcast budget is ranked shard by shard.
    """
    if count < 1:
        raise ValueError("at least one word has to be asked for")
    inputs = select_model_inputs(prompts, model, keep)
    scorer = model.without_moments().astype(np.float64)
    if model.word_tables is None or model.is_tagger:
        added = StructType.fromDDL("words array<string>, log_probs array<double>")
        schema = StructType([inputs.schema[name] for name in keep] + added.fields)
        best = run_with_model(
            inputs, scorer, partial(_rank_next_words, list(keep), count), schema
        )
        ranked = explode_tokens(best, keep, word="words", log_prob="log_probs")
    else:
        ranked = _rank_from_tables(inputs, scorer, list(keep), count)
    return ranked.selectExpr(
        *keep, "pos + 1 AS rank_no", "word", "exp(log_prob) AS probability"
    )
