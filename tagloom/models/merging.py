"""Merge the matrices computed by many tasks, on the executors.

Tasks split their matrices into row blocks and emit only the rows they touched. A shuffle groups
each block's versions, which are then averaged row by row. With many senders this becomes a tree
aggregation, so no group holds more than about ``_FAN_IN`` versions and only one merged copy is ever
collected.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterable, Iterator
from itertools import groupby
from operator import itemgetter
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, GroupedData
from pyspark.sql.functions import col

from tagloom.models.arrow import matrix_to_list_array

BLOCK_SCHEMA = (
    "slot_name string, tensor_name string, block_no long, sender long,"
    " dtype string, row_nos binary, weights binary, vals binary"
)

_BLOCK_KEY = ("slot_name", "tensor_name", "block_no")
_VALUES_PER_BLOCK = 1 << 17
_FAN_IN = 64


class WeightedRows(NamedTuple):
    """A subset of a matrix's rows, sorted by row number, with their averaging weights."""

    row_nos: np.ndarray
    weights: np.ndarray
    vals: np.ndarray

    @classmethod
    def of(
        cls, vals: np.ndarray, weight: float = 1.0, row_nos: np.ndarray | None = None
    ):
        """Create rows with a uniform weight, numbered from zero by default."""
        row_nos = np.arange(len(vals)) if row_nos is None else row_nos.astype(np.int64)
        return cls(row_nos, np.full(len(vals), float(weight)), vals)

    @property
    def totals(self) -> np.ndarray:
        """The weighted sums: each row's average multiplied by its weight."""
        return self.vals * self.weights[:, None]


def _pack_block(header: dict, rows: WeightedRows) -> dict:
    arrays = {name: array.tobytes() for name, array in rows._asdict().items()}
    return {**header, "dtype": rows.vals.dtype.name, **arrays}


def unpacked(block: dict) -> WeightedRows:
    """Deserialize the rows of one block."""
    row_nos = np.frombuffer(block["row_nos"], np.int64)
    vals = np.frombuffer(block["vals"], block["dtype"]).reshape(len(row_nos), -1)
    return WeightedRows(row_nos, np.frombuffer(block["weights"]), vals)


def concat_blocks(blocks: Iterable[dict]) -> WeightedRows:
    """Concatenate the rows of distinct blocks of one matrix, in block order."""
    parts = map(unpacked, sorted(blocks, key=lambda block: block["block_no"]))
    return WeightedRows(*map(np.concatenate, zip(*parts)))


def rows_per_block(width: int) -> int:
    """Return the number of consecutive rows per block for a matrix of this width."""
    return max(1, _VALUES_PER_BLOCK // width)


def to_blocks(
    sender: int, slot: str, tensor: str, rows: WeightedRows
) -> Iterator[pa.RecordBatch]:
    """Serialize a task's ``rows`` into record batches of blocks for merging."""
    size = rows_per_block(rows.vals.shape[1])
    block_nos = rows.row_nos // size
    unique_block_nos, starts = np.unique(block_nos, return_index=True)
    spans = zip(
        unique_block_nos.tolist(),
        starts.tolist(),
        [*starts[1:].tolist(), len(block_nos)],
    )
    # Blocks of rare words hold few rows each, so batch them together.
    for _, batch_spans in groupby(spans, lambda span: span[1] // size):
        blocks = []
        for block_no, start, end in batch_spans:
            header = dict(zip(_BLOCK_KEY, (slot, tensor, block_no)), sender=sender)
            blocks.append(
                _pack_block(header, WeightedRows(*(array[start:end] for array in rows)))
            )
        yield pa.RecordBatch.from_pylist(blocks)


def _average_block(blocks: list[dict]) -> dict:
    """Compute the row-wise weighted average of one block's versions."""
    parts = [unpacked(block) for block in blocks]
    row_nos = np.unique(np.concatenate([part.row_nos for part in parts]))
    weights = np.zeros(len(row_nos))
    totals = np.zeros((len(row_nos), parts[0].vals.shape[1]))
    for part in parts:
        has_all_rows = len(part.row_nos) == len(row_nos)
        indices = (
            slice(None) if has_all_rows else np.searchsorted(row_nos, part.row_nos)
        )
        weights[indices] += part.weights
        totals[indices] += part.totals
    header = {name: blocks[0][name] for name in _BLOCK_KEY} | {
        "sender": blocks[0]["parent"]
    }
    means = (totals / weights[:, None]).astype(parts[0].vals.dtype)
    return _pack_block(header, WeightedRows(row_nos, weights, means))


def _average_by_block(versions: pa.Table) -> pa.Table:
    """Average each block's versions, in sender order so that the result is deterministic."""
    blocks = sorted(versions.to_pylist(), key=itemgetter(*_BLOCK_KEY, "sender"))
    by_block = groupby(blocks, itemgetter(*_BLOCK_KEY))
    return pa.Table.from_pylist([_average_block(list(group)) for _, group in by_block])


def _group_into_bundles(
    blocks_df: DataFrame, n_parents: int, per_parent: int
) -> GroupedData:
    bundle_expr = (
        f"parent * {per_parent} + pmod(hash(tensor_name) + block_no, {per_parent})"
    )
    bundled_df = blocks_df.selectExpr("*", f"int({bundle_expr}) AS bundle")
    return bundled_df.repartitionById(n_parents * per_parent, "bundle").groupBy(
        "bundle"
    )


def merge_blocks(
    blocks_df: DataFrame, n_senders: int, sparse: bool = False
) -> DataFrame:
    """Average the versions of every block. ``n_senders`` only shapes the aggregation tree.

    Set ``sparse`` for many blocks with few rows each. They are bucketed into groups about the size
    of one task's output, so the number of groups does not grow with the size of the matrices.
    """
    while True:
        fan_in = min(n_senders, _FAN_IN)
        n_senders = -(-n_senders // _FAN_IN)
        blocks_df = blocks_df.withColumn("parent", col("sender") % n_senders)
        if sparse:
            grouped = _group_into_bundles(blocks_df, n_senders, fan_in)
        else:
            grouped = blocks_df.groupBy(*_BLOCK_KEY, "parent")
        blocks_df = grouped.applyInArrow(_average_by_block, BLOCK_SCHEMA)
        if n_senders == 1:
            return blocks_df


def collect_blocks(merged_df: DataFrame) -> dict[str, dict[str, WeightedRows]]:
    """Collect merged blocks to the driver by slot and tensor; at most one model's worth of data."""
    parts = defaultdict(list)
    for block in merged_df.toArrow().to_pylist():
        parts[block["slot_name"], block["tensor_name"]].append(block)
    slots = defaultdict(dict)
    for (slot, tensor), blocks in parts.items():
        slots[slot][tensor] = concat_blocks(blocks)
    return dict(slots)


def _explode_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for block in batch.to_pylist():
            rows = unpacked(block)
            yield pa.record_batch(
                {
                    "tensor_name": pa.repeat(block["tensor_name"], len(rows.row_nos)),
                    "row_no": rows.row_nos,
                    "mass": rows.weights,
                    "vals": matrix_to_list_array(rows.vals.astype(np.float64)),
                }
            )


def blocks_to_rows(merged_df: DataFrame) -> DataFrame:
    """Explode merged blocks into one row per matrix row, with its summed weight as ``mass``."""
    schema = "tensor_name string, row_no long, mass double, vals array<double>"
    return merged_df.mapInArrow(_explode_blocks, schema)
