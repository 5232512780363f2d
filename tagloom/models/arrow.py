"""Conversions between Arrow batches of examples and the network's input arrays."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from tagloom.models.lstm import NO_LABEL, Sequences
from tagloom.models.model import EMBEDDING, Model

_SEQUENCES_PER_BATCH = 256
_GATES_AT_ONCE = 1 << 23
_PARALLEL_TOKENS = 2048
_PREFIX_TOKENS = 6
_SORT_BUFFER_BYTES = 64 << 20


def to_list_array(values: pa.Array | np.ndarray, lengths: np.ndarray) -> pa.ListArray:
    """Split a flat array into lists of the given lengths."""
    offsets = np.concatenate([[0], np.cumsum(lengths)]).astype(np.int32)
    return pa.ListArray.from_arrays(offsets, values)


def matrix_to_list_array(matrix: np.ndarray) -> pa.ListArray:
    """Convert an array to one flattened list per entry along its first axis."""
    return to_list_array(
        matrix.reshape(-1), np.full(len(matrix), np.prod(matrix.shape[1:]))
    )


def to_matrix(rows: pa.Array | pa.ChunkedArray, width: int) -> np.ndarray:
    """Stack equal-length lists as the rows of a matrix, skipping null lists."""
    return pc.list_flatten(rows).to_numpy(zero_copy_only=False).reshape(-1, width)


def get_list_lengths(lists: pa.Array) -> np.ndarray:
    """Return the length of each list, or 0 for a null list."""
    return pc.list_value_length(lists).fill_null(0).to_numpy().astype(np.int64)


def _ids(lists: pa.Array, entries: pa.Array, default_id: int) -> np.ndarray:
    return pc.index_in(pc.list_flatten(lists), entries).fill_null(default_id).to_numpy()


def encode(model: Model, examples: pa.RecordBatch) -> pa.RecordBatch:
    """Append vocabulary id columns for ``tokens`` and, if present, ``labels``.

    Unknown and padding tags map to ``NO_LABEL``. Out-of-vocabulary next words map to ``<unk>``.
    """
    lengths = get_list_lengths(examples["tokens"])
    ids = _ids(examples["tokens"], model.lists["word"], model.unknown_id)
    encoded = examples.append_column("_ids", to_list_array(ids, lengths))
    if "labels" not in examples.schema.names:
        return encoded
    if not np.array_equal(get_list_lengths(examples["labels"]), lengths):
        raise ValueError("every example needs exactly one label per token")
    default_id = NO_LABEL if model.is_tagger else model.unknown_id
    labels = _ids(examples["labels"], model.classes, default_id)
    if not model.is_tagger:
        labels = model.whole_row_nos(EMBEDDING, labels)
    elif model.pad_class is not None:
        labels = np.where(labels == model.pad_class, NO_LABEL, labels)
    return encoded.append_column("_labels", to_list_array(labels, lengths))


def encode_sorted_examples(
    model: Model, batches: Iterator[pa.RecordBatch], key: str
) -> pa.RecordBatch | None:
    """Encode a task's labelled examples and sort them by ``key``; return None if there are none.

    Rows that share a key are concatenated in ``piece_no`` order. Tokens and labels are kept only
    as ids.
    """
    encoded_batches = [
        encode(model, batch).drop_columns(["tokens", "labels"]) for batch in batches
    ]
    if not encoded_batches:
        return None
    pieces = pa.concat_batches(encoded_batches).sort_by(
        [(key, "ascending"), ("piece_no", "ascending")]
    )
    _, group_starts = np.unique(pieces[key], return_index=True)
    lengths = np.add.reduceat(get_list_lengths(pieces["_ids"]), group_starts)
    examples = pieces.drop_columns(["_ids", "_labels"]).take(group_starts)
    for name in ("_ids", "_labels"):
        examples = examples.append_column(
            name, to_list_array(pieces[name].flatten(), lengths)
        )
    return examples


def _read_state_column(
    model: Model, encoded: pa.RecordBatch, column: str
) -> np.ndarray | None:
    if column not in encoded.schema.names:
        return None
    values = np.zeros((len(encoded), *model.state_shape))
    is_valid = encoded[column].is_valid().to_numpy(zero_copy_only=False)
    values[is_valid] = (
        encoded[column].flatten().to_numpy().reshape(-1, *model.state_shape)
    )
    return values


def to_sequences(model: Model, encoded: pa.RecordBatch) -> Sequences:
    """Convert encoded examples to network input, zero-filling a null ``state`` or ``exit_slope``."""
    return Sequences(
        encoded["_ids"].flatten().to_numpy(),
        get_list_lengths(encoded["_ids"]),
        (
            encoded["_labels"].flatten().to_numpy()
            if "_labels" in encoded.schema.names
            else None
        ),
        _read_state_column(model, encoded, "state"),
        _read_state_column(model, encoded, "exit_slope"),
        model.has_context,
    )


def max_block_tokens(model: Model) -> int:
    """Return the number of tokens whose activations fit in a fixed memory budget."""
    shape = model.shape
    gates_per_token = 4 * shape.hidden_dim * shape.n_layers * (1 + shape.bidirectional)
    return max(1, _GATES_AT_ONCE // gates_per_token)


def max_parallel_tokens(model: Model) -> int:
    """Return the token budget per pass over parallel lanes, or 0 if the model has no lanes.

    A recurrent step costs little more for many lanes than for one, but only a few full lanes would
    fit in a block. This budget keeps the working set close to the CPU cache size.
    """
    has_lanes = not (model.is_tagger or model.shape.bidirectional) and model.has_context
    return min(_PARALLEL_TOKENS, max_block_tokens(model)) if has_lanes else 0


def split_by_token_budget(
    indices: np.ndarray, lengths: np.ndarray, budget: int
) -> Iterator[np.ndarray]:
    """Split example indices into batches of at most ``budget`` tokens, or one oversized example."""
    while len(indices):
        cumulative_tokens = np.cumsum(lengths[indices[:_SEQUENCES_PER_BATCH]])
        count = max(1, np.searchsorted(cumulative_tokens, budget, side="right"))
        yield indices[:count]
        indices = indices[count:]


def batch_by_length(
    model: Model, encoded: pa.RecordBatch, stretch: int = 0
) -> Iterator[pa.RecordBatch]:
    """Batch encoded examples by length. Each batch fits the token budget or holds one example.

    If ``stretch`` is set, batches are sized for processing examples in parallel, at least that
    many tokens of each at a time.
    """
    lengths = get_list_lengths(encoded["_ids"])
    budget = max_block_tokens(model)
    sorted_indices = np.argsort(lengths, kind="stable")
    if stretch:
        lengths = np.minimum(lengths, stretch)
        budget = max_parallel_tokens(model)
    return map(encoded.take, split_by_token_budget(sorted_indices, lengths, budget))


def in_chunks(
    model: Model, batches: Iterator[pa.RecordBatch], stretch: int = 0
) -> Iterator[pa.RecordBatch]:
    """Encode a task's input and rebatch it with :func:`batch_by_length`."""
    for batch in batches:
        yield from batch_by_length(model, encode(model, batch), stretch)


def _coalesce_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    buffer, n_bytes = [], 0
    for batch in batches:
        buffer.append(batch)
        if (n_bytes := n_bytes + batch.nbytes) >= _SORT_BUFFER_BYTES:
            combined = pa.concat_batches(buffer)
            buffer = []
            n_bytes = 0
            yield combined
    if buffer:
        yield pa.concat_batches(buffer)


def by_opening(
    model: Model, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Encode and rebatch like :func:`in_chunks`, keeping examples with a common prefix adjacent."""
    for encoded in _coalesce_batches(encode(model, batch) for batch in batches):
        lengths = get_list_lengths(encoded["_ids"])
        ids = encoded["_ids"].flatten().to_numpy()
        starts = np.cumsum(lengths) - lengths
        prefixes = np.full((_PREFIX_TOKENS, len(lengths)), -1)
        for pos, word_ids in enumerate(prefixes):
            word_ids[lengths > pos] = ids[starts[lengths > pos] + pos]
        batch_indices = split_by_token_budget(
            np.lexsort(prefixes[::-1]), lengths, max_block_tokens(model)
        )
        yield from map(encoded.take, batch_indices)
