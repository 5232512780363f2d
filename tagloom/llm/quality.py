"""Document quality classifier: a calibrated two-layer network over pooled word vectors."""

from __future__ import annotations

from dataclasses import dataclass, replace
from functools import partial

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    broadcast,
    col,
    lit,
    sha2,
    struct,
    unhex,
    xxhash64,
)

from tagloom.llm.columns import row_to_json, unique_column_name, to_utf8
from tagloom.llm.fitting import minimize
from tagloom.llm.joins import salted_left_join
from tagloom.llm.random_indexing import (
    POOLED_SIZE,
    WordVectors,
    map_pooled,
    word_vectors,
)
from tagloom.runtime.scratch import short_lived_tables, eager_shuffle_cleanup

MAX_EXAMPLES = 20_000

_HIDDEN_UNITS = 24
_WEIGHT_DECAY = 0.3
_TRAINING_STEPS = 80
_CALIBRATION_STRIDE = 5
_TEMPERATURES = np.geomspace(0.05, 20, 241)


def _sigmoid(logits: np.ndarray) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(logits / 2)


def _log_loss(logits: np.ndarray, labels: np.ndarray) -> float:
    return float(np.sum(np.logaddexp(0, logits) - labels * logits))


@dataclass(frozen=True)
class Network:
    """An MLP with standardised inputs, one tanh hidden layer and a temperature-scaled output."""

    centre: np.ndarray
    scale: np.ndarray
    weights: np.ndarray
    temperature: float = 1.0

    def _layers(self) -> tuple[np.ndarray, np.ndarray]:
        """Return the hidden and output layer weights, each with its biases last."""
        w_hidden, w_output = np.split(self.weights, [-_HIDDEN_UNITS - 1])
        return w_hidden.reshape(-1, _HIDDEN_UNITS), w_output

    def _forward(self, inputs: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        w_hidden, w_output = self._layers()
        hidden = np.tanh(inputs @ w_hidden[:-1] + w_hidden[-1])
        return hidden, hidden @ w_output[:-1] + w_output[-1]

    def logits(self, features: np.ndarray) -> np.ndarray:
        """Return the calibrated log odds of label 1."""
        return (
            self._forward((features - self.centre) / self.scale)[1] / self.temperature
        )

    def loss(self, inputs: np.ndarray, labels: np.ndarray) -> tuple[float, np.ndarray]:
        """Return the L2-regularised log loss and its gradient for standardised inputs."""
        hidden, logits = self._forward(inputs)
        error = _sigmoid(logits) - labels
        hidden_error = np.outer(error, self._layers()[1][:-1]) * (1 - hidden * hidden)
        grads = (
            (inputs.T @ hidden_error).ravel(),
            hidden_error.sum(axis=0),
            error @ hidden,
            error.sum(),
        )
        penalty = _WEIGHT_DECAY / 2 * (self.weights @ self.weights)
        return (
            _log_loss(logits, labels) + penalty,
            np.hstack(grads) + _WEIGHT_DECAY * self.weights,
        )


def fit_temperature(logits: np.ndarray, labels: np.ndarray) -> float:
    """Find the temperature that minimises log loss on held-out logits (Guo et al., 2017).

    Labels are smoothed as in Platt (1999) to avoid overconfidence on a perfectly classified
    sample. Returns 1 for empty input.
    """
    if not len(labels):
        return 1.0
    positives = labels.sum()
    negatives = (1 - labels).sum()
    targets = labels * (positives + 1) / (positives + 2) + (1 - labels) / (
        negatives + 2
    )
    return float(
        min(
            _TEMPERATURES,
            key=lambda temperature: _log_loss(logits / temperature, targets),
        )
    )


def fit_network(features: np.ndarray, labels: np.ndarray, seed: int = 0) -> Network:
    """Train on a stratified 80% split and calibrate on the remaining 20%."""
    n_features = features.shape[1]
    n_weights = (n_features + 2) * _HIDDEN_UNITS + 1
    if not len(labels):
        return Network(np.zeros(n_features), np.ones(n_features), np.zeros(n_weights))
    is_held_out = np.zeros(len(labels), bool)
    label_order = np.argsort(labels, kind="stable")
    is_held_out[label_order[_CALIBRATION_STRIDE - 1 :: _CALIBRATION_STRIDE]] = True

    initial_weights = np.random.default_rng(seed).normal(0, n_features**-0.5, n_weights)
    network = Network(
        features.mean(axis=0), features.std(axis=0) + 1e-3, initial_weights
    )
    x_train = (features[~is_held_out] - network.centre) / network.scale
    y_train = labels[~is_held_out]
    weights = minimize(
        lambda w: replace(network, weights=w).loss(x_train, y_train),
        initial_weights,
        _TRAINING_STEPS,
    )
    network = replace(network, weights=weights)
    temperature = fit_temperature(
        network.logits(features[is_held_out]), labels[is_held_out]
    )
    return replace(network, temperature=temperature)


@dataclass(frozen=True)
class QualityModel:
    """Word vectors and the classifier network trained on them."""

    vectors: WordVectors
    network: Network


def _predict_probability(network: Network, features: np.ndarray | None) -> float:
    return 0.0 if features is None else _sigmoid(network.logits(features))


def fit_quality_model(
    docs: DataFrame,
    labels: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
    label_col: str = "quality",
    max_examples: int = MAX_EXAMPLES,
    seed: int = 0,
) -> QualityModel:
    """Fit word vectors on all ``docs`` and a network on those labelled 0 or 1 in ``labels``.

    The network is trained on at most ``max_examples`` labelled ids, sampled by hash. Null ids,
    null labels and texts without words are ignored. Duplicate ids are reduced to one example with
    their mean label and one of their texts. With no examples, every text with words scores 0.5.
    """
    texts = docs.select(col(id_col).alias("id"), col(text_col).alias("text"))
    with eager_shuffle_cleanup(docs.sparkSession):
        vectors = word_vectors(texts, "text", seed)

    targets = labels.select(
        col(id_col).alias("id"), col(label_col).cast("double").alias("label")
    )
    targets = (
        targets.groupBy("id")
        .agg(avg("label").alias("label"))
        .filter("label IS NOT NULL")
    )
    targets = targets.join(texts, "id", "left_semi").withColumn(
        "draw", xxhash64("id", lit(seed))
    )
    sample = texts.join(broadcast(targets.orderBy("draw").limit(max_examples)), "id")
    sample = sample.select(
        struct("draw", "label").alias("key"), to_utf8("text").alias("text")
    )
    with short_lived_tables(docs.sparkSession):
        pooled = map_pooled(
            sample, vectors, lambda features: features, "x array<double>"
        )
        examples = pooled.select("key.*", col("x").cast("array<float>"))
        examples = examples.groupBy("draw", "label").agg(F.min("x").alias("x")).dropna()
        examples = examples.toArrow().sort_by("draw")

    features = (
        examples["x"].combine_chunks().flatten().to_numpy().reshape(-1, POOLED_SIZE)
    )
    network = fit_network(
        features.astype(np.float64), examples["label"].to_numpy(), seed
    )
    return QualityModel(vectors, network)


def score_quality(
    docs: DataFrame, model: QualityModel, text_col: str = "text", name: str = "score"
) -> DataFrame:
    """Add column ``name`` with the probability of label 1, based only on the full text.

    Null texts and texts without words score 0. Duplicate texts get the same score. Scores are
    materialised eagerly, then joined back to ``docs`` with a salted join on the text's SHA-256.
    Each text is scored by a single task, so task memory grows linearly with text length.
    """
    key_col, score_col, row_hash_col = (
        unique_column_name(docs, base) for base in ("digest", "probability", "row")
    )
    digest = unhex(sha2(to_utf8(text_col), 256))
    texts = docs.select(digest.alias("key"), to_utf8(text_col).alias("text"))
    scores = map_pooled(
        texts,
        model.vectors,
        partial(_predict_probability, model.network),
        "score double",
    )
    scores = scores.groupBy("key").agg(F.min("score")).toDF(key_col, score_col)
    keyed = docs.withColumns(
        {key_col: digest, row_hash_col: xxhash64(row_to_json(docs.drop(text_col)))}
    )
    scored = salted_left_join(keyed, scores, key_col, spread_by=row_hash_col)
    return scored.withColumn(name, col(score_col)).drop(
        *{key_col, score_col, row_hash_col} - {name}
    )
