"""Model data structures and memory budgets."""

from __future__ import annotations

import math
from dataclasses import dataclass, field, replace

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr

from tagloom.functions.text import PAD, UNK
from tagloom.models import softmax
from tagloom.models.fixed_softmax import FixedSoftmax, Normaliser
from tagloom.models.lstm import Tensors
from tagloom.models.word_tree import TREE, WordTree

EMBEDDING = "embedding"
OUT_WEIGHT = "out.weight"
OUT_BIAS = "out.bias"
WEIGHT = "weight"
MOMENTS = ("adam_m", "adam_v")
ROW_KEY = ["tensor_name", "row_no"]
SHARD = "shard"
# Columns for the start of an example's training round (leg), and for the shard, if any, that
# evaluates the merged model on that example.
LEG = "leg"
PROBE = "probe"

BROADCAST_SETTING = "spark.tagloom.model.maxBroadcastBytes"
TRAINED_WORDS_SETTING = "spark.tagloom.training.maxWordBytes"
_DEFAULT_BROADCAST_BYTES = 768 << 20
_DEFAULT_TRAINED_WORD_BYTES = 32 << 20

FLAT_SOFTMAX_SIZE_MESSAGE = (
    f"copies of a flat softmax must fit {BROADCAST_SETTING}: raise it, give the model a word tree,"
    " or train a single copy (shards=1) without dropout"
)


class ModelError(ValueError):
    """A model is missing, corrupt, too large or of the wrong kind for the job."""


def get_broadcast_budget(spark: SparkSession) -> int:
    """Return the maximum bytes of a model that may be collected and broadcast to executors."""
    return int(spark.conf.get(BROADCAST_SETTING, str(_DEFAULT_BROADCAST_BYTES)))


def get_trained_word_budget(spark: SparkSession) -> int:
    """Return the maximum bytes of word rows broadcast with the layers in each training round."""
    return int(spark.conf.get(TRAINED_WORDS_SETTING, str(_DEFAULT_TRAINED_WORD_BYTES)))


@dataclass(frozen=True)
class Shape:
    """The dimensions that determine all of a model's tensor shapes.

    A ``sharded_output`` is a flat softmax whose weight and bias both have one row per word.
    """

    n_words: int
    n_classes: int
    embedding_dim: int
    hidden_dim: int
    n_layers: int = 1
    bidirectional: bool = False
    word_tree: bool = False
    sharded_output: bool = False

    def tensors(self) -> dict[str, tuple[int, int]]:
        """Return the (rows, width) shape of every tensor, by name."""
        directions = ("fwd", "bwd") if self.bidirectional else ("fwd",)
        n_gates = 4 * self.hidden_dim
        width = self.embedding_dim
        shapes = {EMBEDDING: (self.n_words, width)}
        for layer in range(self.n_layers):
            for cell in (f"l{layer}.{direction}" for direction in directions):
                shapes[f"{cell}.w_ih"] = (n_gates, width)
                shapes[f"{cell}.w_hh"] = (n_gates, self.hidden_dim)
                shapes[f"{cell}.b_ih"] = shapes[f"{cell}.b_hh"] = (1, n_gates)
            width = len(directions) * self.hidden_dim
        if self.word_tree:
            return shapes | {TREE: (self.n_words, width + 1)}
        bias = (self.n_classes, 1) if self.sharded_output else (1, self.n_classes)
        return shapes | {OUT_WEIGHT: (self.n_classes, width), OUT_BIAS: bias}

    def word_tensors(self) -> dict[str, tuple[int, int]]:
        """Return the shapes of the tensors with one row per word, which may stay in DataFrames."""
        names = (
            (EMBEDDING, OUT_WEIGHT, OUT_BIAS)
            if self.sharded_output
            else (EMBEDDING, TREE)
        )
        return {name: size for name, size in self.tensors().items() if name in names}

    @property
    def n_parameters(self) -> int:
        """The number of trainable parameters."""
        return sum(rows * width for rows, width in self.tensors().values())

    def words_fit(
        self,
        spark: SparkSession,
        bytes_per_value: int,
        text_bytes: int,
        for_training: bool,
    ) -> bool:
        """Check whether the vocabulary and its rows fit the broadcast budget alongside the layers.

        Raises :class:`ModelError` if the layers alone exceed it, as they must be in memory.
        """
        budget = get_broadcast_budget(spark)
        row_bytes = bytes_per_value * sum(map(math.prod, self.word_tensors().values()))
        layer_bytes = bytes_per_value * self.n_parameters - row_bytes
        if layer_bytes > budget:
            raise ModelError(
                f"the model needs {layer_bytes} bytes in every task, more than {BROADCAST_SETTING}"
                " allows: raise it or narrow the layers"
            )
        # A flat softmax uses all its rows in every update, so training gains nothing from tables.
        if for_training and not self.sharded_output:
            budget = min(budget, layer_bytes + get_trained_word_budget(spark))
        return layer_bytes + row_bytes + text_bytes <= budget


@dataclass(frozen=True)
class WordTables:
    """A vocabulary that is too large to broadcast, stored as DataFrames.

    ``words`` is ``(entry_no, entry_text)``. ``rows`` is ``(tensor_name, row_no)`` with one array
    column per slot. During a training round, ``dealt`` holds those rows packed per training shard,
    and ``probed`` holds them packed per shard that evaluates the merge.
    """

    words: DataFrame
    rows: DataFrame
    dealt: DataFrame | None = None
    probed: DataFrame | None = None


@dataclass(frozen=True)
class Model:
    """Weights, optimizer state, word and tag vocabularies, and training progress.

    ``slots`` holds the weights and any Adam moments. If ``word_tables`` is set, the word list and
    word tensors are stored there: each task then gets a model with only the rows it needs, and
    ``row_nos`` gives their row numbers in each full tensor. A ``normaliser`` summarizes all words
    of a flat softmax, and is valid only while the weights are unchanged.
    """

    shape: Shape
    slots: dict[str, Tensors]
    lists: dict[str, pa.Array]
    lowercase: bool = False
    epoch: int = 0
    step: int = 0
    loss: float | None = None
    settings: dict = field(default_factory=dict)
    history: tuple[dict, ...] = ()
    word_tables: WordTables | None = None
    row_nos: dict[str, np.ndarray] = field(default_factory=dict)
    normaliser: Normaliser | None = None

    @property
    def weights(self) -> Tensors:
        """The trainable tensors."""
        return self.slots[WEIGHT]

    @property
    def dtype(self) -> np.dtype:
        """The precision of the tensors."""
        return self.weights["l0.fwd.w_hh"].dtype

    @property
    def is_tagger(self) -> bool:
        """True for a tagger, false for a language model."""
        return "tag" in self.lists

    @property
    def kind(self) -> str:
        """The model type: 'language', 'one_way' or 'bidirectional'."""
        if not self.is_tagger:
            return "language"
        return "bidirectional" if self.shape.bidirectional else "one_way"

    @property
    def output(self):
        """The output layer implementation, which provides ``losses`` and ``class_scores``."""
        if self.shape.word_tree:
            return WordTree(self.shape.n_words, self.row_nos.get(TREE))
        if self.normaliser is not None:
            return FixedSoftmax(self.normaliser, self.row_nos.get(OUT_WEIGHT))
        return softmax

    @property
    def has_context(self) -> bool:
        """False for a tagger that processes each word independently."""
        return self.settings.get("context", True)

    @property
    def classes(self) -> pa.Array:
        """The output classes: tags for a tagger, words for a language model."""
        return self.lists["tag" if self.is_tagger else "word"]

    @property
    def unknown_id(self) -> int:
        """The embedding row for out-of-vocabulary words."""
        return _place(self.lists["word"], UNK)

    @property
    def pad_class(self) -> int | None:
        """The padding tag's index, if the tagset has one. It is never predicted or trained on."""
        return _place(self.classes, PAD) if self.is_tagger else None

    @property
    def pad_id(self) -> int | None:
        """The frozen embedding row for padding, if the model reserves one."""
        return None if self.pad_class is None else _place(self.lists["word"], PAD)

    @property
    def state_shape(self) -> tuple[int, int, int]:
        """The shape of one sequence's state: (layer, h or c, units across directions)."""
        return (
            self.shape.n_layers,
            2,
            self.shape.hidden_dim * (1 + self.shape.bidirectional),
        )

    def whole_row_nos(self, name: str, indices: np.ndarray) -> np.ndarray:
        """Map local row indices to row numbers in the full tensor."""
        return self.row_nos[name][indices] if name in self.row_nos else indices

    def fixed(self) -> Model:
        """Prepare the model for repeated loss evaluation with frozen weights."""
        is_flat = not (
            self.is_tagger or self.shape.word_tree or self.shape.sharded_output
        )
        if is_flat and self.dtype == np.float64:
            return replace(self, normaliser=Normaliser.of(self.weights))
        return self

    def without_moments(self) -> Model:
        """Return the model without its Adam moments, for scoring."""
        tables = self.word_tables
        if tables is not None:
            tables = replace(tables, rows=tables.rows.drop(*MOMENTS))
        return replace(self, slots={WEIGHT: self.weights}, word_tables=tables)

    def with_moments(self) -> Model:
        """Return the model with Adam moments, initialized to zero if missing."""
        if len(self.slots) > 1:
            return self
        zeros = {name: np.zeros_like(matrix) for name, matrix in self.weights.items()}
        tables = self.word_tables
        if tables is not None:
            zero_cols = dict.fromkeys(
                MOMENTS, expr(f"array_repeat(0F, array_size({WEIGHT}))")
            )
            tables = replace(tables, rows=tables.rows.withColumns(zero_cols))
        return replace(
            self, slots=self.slots | dict.fromkeys(MOMENTS, zeros), word_tables=tables
        )

    def astype(self, dtype: type) -> Model:
        """Return a model with its tensors copied and cast to ``dtype``."""
        slots = {
            slot: {name: matrix.astype(dtype) for name, matrix in tensors.items()}
            for slot, tensors in self.slots.items()
        }
        return replace(self, slots=slots)


def _place(entries: pa.Array, text: str) -> int | None:
    idx = pc.index(entries, text).as_py()
    return None if idx < 0 else idx
