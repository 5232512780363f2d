"""Naive single-machine reference implementations that process one token at a time."""

from collections import defaultdict

import numpy as np
import regex

from tagloom.functions.tags import PUNCTUATION_TAGS
from tests.support import read_input_rows


def _sigmoid(values):
    return 1 / (1 + np.exp(-values))


class ReferenceModel:
    """A NumPy LSTM loaded directly from the checkpoint tables."""

    def __init__(self, data_dir, name):
        tensor_rows = defaultdict(lambda: defaultdict(list))
        vocabs = defaultdict(list)
        for row in sorted(
            read_input_rows(data_dir, "checkpoint_rows"), key=lambda row: row["row_no"]
        ):
            if row["model_name"] == name:
                tensor_rows[row["slot_name"]][row["tensor_name"]].append(row["vals"])
        for row in sorted(
            read_input_rows(data_dir, "checkpoint_vocab"),
            key=lambda row: row["entry_no"],
        ):
            if row["model_name"] == name:
                vocabs[row["list_name"]].append(row["entry_text"])
        self.slots = {
            slot: {k: np.array(v) for k, v in tensors.items()}
            for slot, tensors in tensor_rows.items()
        }
        self.weights = self.slots["weight"]
        self.ids = {word: i for i, word in enumerate(vocabs["word"])}
        self.classes = vocabs.get("tag", vocabs["word"])

    def id_of(self, word):
        return self.ids.get(word, self.ids["<unk>"])

    def is_unknown(self, word):
        return self.id_of(word) == self.ids["<unk>"]

    def label_of(self, tag):
        return (
            self.classes.index(tag) if tag in self.classes and tag != "<pad>" else None
        )

    def _read(self, cell, inputs, state):
        w_ih, w_hh, b_ih, b_hh = (
            self.weights[f"{cell}.{t}"] for t in ("w_ih", "w_hh", "b_ih", "b_hh")
        )
        h, c = np.zeros((2, w_hh.shape[1])) if state is None else state
        outputs = []
        for x in inputs:
            i, f, g, o = (w_ih @ x + b_ih[0] + w_hh @ h + b_hh[0]).reshape(4, -1)
            c = _sigmoid(f) * c + _sigmoid(i) * np.tanh(g)
            h = _sigmoid(o) * np.tanh(c)
            outputs.append(h)
        self.last_state = h, c
        return np.array(outputs)

    def log_probs(self, words, state=None):
        """Return one row of log probabilities per word.

        ``state`` and ``last_state`` apply only to single-layer, unidirectional models.
        """
        if not words:
            return np.empty((0, len(self.classes)))
        x = self.weights["embedding"][[self.id_of(word) for word in words]]
        for layer in ("l0", "l1"):
            if f"{layer}.fwd.w_ih" in self.weights:
                outputs = [self._read(f"{layer}.fwd", x, state)]
                if f"{layer}.bwd.w_ih" in self.weights:
                    outputs.append(self._read(f"{layer}.bwd", x[::-1], None)[::-1])
                x = np.hstack(outputs)
        logits = x @ self.weights["out.weight"].T + self.weights["out.bias"]
        return logits - np.log(np.exp(logits).sum(axis=1, keepdims=True))

    def best_tags(self, log_probs):
        tag_ids = [i for i, tag in enumerate(self.classes) if tag != "<pad>"]
        return [self.classes[max(tag_ids, key=row.__getitem__)] for row in log_probs]

    def tags(self, words):
        return self.best_tags(self.log_probs(words))

    def tag_losses(self, words, tags):
        labels = map(self.label_of, tags)
        return [
            -row[label]
            for row, label in zip(self.log_probs(words), labels)
            if label is not None
        ]

    def next_word_losses(self, words, state=None):
        log_probs = self.log_probs(words[:-1], state)
        return [-row[self.id_of(word)] for row, word in zip(log_probs, words[1:])]

    def gradient(self, objective):
        """Return the complex-step gradient of ``objective()``, accurate to machine precision."""
        grads = {}
        for name, weight in list(self.weights.items()):
            grads[name] = np.zeros(weight.shape)
            for index in np.ndindex(weight.shape):
                self.weights[name] = weight.astype(complex)
                self.weights[name][index] += 1e-30j
                grads[name][index] = np.imag(objective()) * 1e30
            self.weights[name] = weight
        return grads


def norm(tensors):
    return float(np.sqrt(sum((matrix**2).sum() for matrix in tensors.values())))


def _windows_with_initial_states(model, lanes, window_size):
    windows = []
    for lane in lanes:
        state = None
        for start in range(0, len(lane) - 1, window_size):
            windows.append((lane[start : start + window_size + 1], state))
            model.next_word_losses(*windows[-1])
            state = model.last_state
    return windows


def _adam_delta(model, grads, step):
    delta = {}
    first_moments = model.slots["adam_m"]
    second_moments = model.slots["adam_v"]
    for name, grad in grads.items():
        first_moments[name] = 0.9 * first_moments[name] + 0.1 * grad
        second_moments[name] = 0.999 * second_moments[name] + 0.001 * grad**2
        denom = np.sqrt(second_moments[name] / (1 - 0.999**step)) + 1e-8
        delta[name] = -0.002 * first_moments[name] / (1 - 0.9**step) / denom
    return delta


def clipped_adam_update(model, lanes, window_size, step):
    """Apply one clipped Adam step; return the target count, loss, gradient norm and update norm."""
    windows = _windows_with_initial_states(model, lanes, window_size)

    def objective():
        return np.mean([model.next_word_losses(*window) for window in windows])

    loss = objective()
    grads = model.gradient(objective)
    clip_coef = min(1, 0.5 / norm(grads))
    delta = _adam_delta(
        model, {name: grad * clip_coef for name, grad in grads.items()}, step
    )
    model.weights.update({name: model.weights[name] + delta[name] for name in delta})
    return window_size * len(windows), loss, norm(grads), norm(delta)


def token_sentences(data_dir):
    """Return ``{sentence_key: (words, tags)}`` from the token table."""
    last_values = {}
    sentences = defaultdict(lambda: ([], []))
    for row in sorted(
        read_input_rows(data_dir, "token_rows"), key=lambda row: row["row_id"]
    ):
        last_values.update(
            {
                k: row[k]
                for k in ("sentence_key", "word", "pos_tag")
                if row[k] is not None
            }
        )
        if len(last_values) == 3:
            words, tags = sentences[last_values["sentence_key"]]
            words.append(last_values["word"])
            tags.append(
                "<UNK>"
                if last_values["pos_tag"] in PUNCTUATION_TAGS
                else last_values["pos_tag"]
            )
    return dict(sorted(sentences.items()))


def annotated_sentences(data_dir, tag_col="ptb_tags"):
    """Return ``(sentence_id, split_name, lowercased words, tags)`` per well-formed sentence."""
    return [
        (
            row["sentence_id"],
            row["split_name"],
            [word.lower() for word in row["tokens"]],
            row[tag_col],
        )
        for row in read_input_rows(data_dir, "tagged_sentences")
        if row["tokens"] and len(row["tokens"]) == len(row[tag_col] or ())
    ]


def cut_and_lower(text):
    return [
        t.lower()
        for t in regex.findall(r"'?[\p{L}\p{M}\p{N}]+|\S", " ".join(text.split()))
    ]


def request_words(data_dir):
    """Return ``{request_id: lowercased words}``."""
    return {
        row["request_id"]: (
            cut_and_lower(row["raw_text"] or "")
            if row["tokens"] is None
            else [token.lower() for token in row["tokens"]]
        )
        for row in read_input_rows(data_dir, "tag_requests")
    }


def token_streams(data_dir, by="split_name"):
    """Return the corpus tokens grouped by split or file."""
    streams = defaultdict(list)
    for row in sorted(
        read_input_rows(data_dir, "corpus_lines"), key=lambda row: row["line_id"]
    ):
        streams[row[by]] += [*row["line_text"].split(), "<eos>"]
    return streams


def lanes(stream, n_lanes=20, window_size=30):
    """Split a token stream into lanes, each ending at the last target of its last full window."""
    length = len(stream) // n_lanes
    n_targets = max(length - 1, 0) // window_size * window_size
    return (
        [stream[k * length : k * length + n_targets + 1] for k in range(n_lanes)]
        if n_targets
        else []
    )
