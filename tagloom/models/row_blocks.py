"""Pack word rows into the blocks used for merging.

Between training rounds, rows are read, shuffled and written several times. Packing lets Spark
process one value per block instead of one per weight.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator
from dataclasses import dataclass
from functools import cached_property

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import DataFrame, GroupedData
from pyspark.sql.functions import call_function, col, lit, when

from tagloom.models.arrow import to_matrix, matrix_to_list_array
from tagloom.models.lstm import Tensors
from tagloom.models.merging import rows_per_block
from tagloom.models.model import EMBEDDING, MOMENTS, SHARD, WEIGHT, Model
from tagloom.models.updates import Coasting
from tagloom.runtime.session import ship_package

STEP = "step"
# ``rows`` is an Arrow stream of ``(row_no, entry_text, step)`` with one array column per slot.
ROW_BLOCK_SCHEMA = f"tensor_name string, block_no long, {SHARD} int, rows binary"
ROW_BLOCK_ARROW_SCHEMA = pa.schema(
    {
        "tensor_name": pa.string(),
        "block_no": pa.int64(),
        SHARD: pa.int32(),
        "rows": pa.binary(),
    }
)

_MAX_FILTER_BITS = 1 << 28
_BITS_PER_PART = 1 << 20


def serialize_rows(rows: pa.Table) -> bytes:
    """Serialize rows as an Arrow IPC stream."""
    sink = pa.BufferOutputStream()
    with pa.ipc.new_stream(sink, rows.schema) as writer:
        writer.write_table(rows)
    return sink.getvalue().to_pybytes()


def pack(template: pa.Table, rows: pa.Table) -> pa.Table:
    """Pack rows into one ``ROW_BLOCK_SCHEMA`` record with ``template``'s key, or none if empty."""
    key = template.select(["tensor_name", "block_no"]).slice(0, 1).to_pylist()
    blocks = [key[0] | {SHARD: 0, "rows": serialize_rows(rows)}] if rows else []
    return pa.Table.from_pylist(blocks, ROW_BLOCK_ARROW_SCHEMA)


def unpack(blocks: pa.Table) -> pa.Table:
    """Deserialize and concatenate the rows of one or more blocks."""
    streams = (pa.ipc.open_stream(rows.as_py()) for rows in blocks["rows"])
    return pa.concat_tables(stream.read_all() for stream in streams)


def iter_tensor_rows(
    blocks: pa.Table | pa.RecordBatch,
) -> Iterator[tuple[str, pa.Table]]:
    """Yield the name and unpacked rows of each tensor in ``blocks``."""
    names = pc.unique(blocks["tensor_name"])
    for name in names:
        group = (
            blocks.filter(pc.equal(blocks["tensor_name"], name))
            if len(names) > 1
            else blocks
        )
        yield name.as_py(), unpack(group).combine_chunks()


def unpack_named_rows(blocks: pa.Table) -> pa.Table:
    """Unpack blocks from any tensors into one table with a ``tensor_name`` column."""
    return pa.concat_tables(
        rows.append_column("tensor_name", pa.repeat(name, len(rows)))
        for name, rows in iter_tensor_rows(blocks)
    ).combine_chunks()


def get_latest_rows(versions: pa.Table) -> pa.Table:
    """Deduplicate a block's versions, keeping each row's latest step, sorted by ``row_no``."""
    rows = unpack(versions)
    row_nos = rows["row_no"].to_numpy()
    order = np.lexsort((rows[STEP].to_numpy(), row_nos))
    return rows.take(order[np.diff(row_nos[order], append=-1) != 0])


def to_slot_matrices(rows: pa.Table, dtype: np.dtype | None = None) -> Tensors:
    """Copy each slot column of ``rows`` into a new matrix."""
    slots = [name for name in rows.column_names if name in (WEIGHT, *MOMENTS)]
    return {
        slot: np.array(to_matrix(rows[slot], len(rows[slot][0])), dtype)
        for slot in slots
    }


def with_step_values(rows: pa.Table, slot_matrices: Tensors, step: int) -> pa.Table:
    """Return the same words' rows with the given slot values, versioned at ``step``."""
    id_cols = {name: rows[name] for name in ("row_no", "entry_text")}
    slot_cols = {
        slot: matrix_to_list_array(matrix) for slot, matrix in slot_matrices.items()
    }
    return pa.table(id_cols | {STEP: np.full(len(rows), step)} | slot_cols)


def apply_skipped_updates(
    rows: pa.Table, coasting: Coasting, target_step: int
) -> pa.Table:
    """Apply the optimizer updates that each row skipped, up to ``target_step``."""
    slot_matrices = to_slot_matrices(rows)
    coasting.apply(slot_matrices, slice(None), rows[STEP].to_numpy(), target_step)
    return with_step_values(rows, slot_matrices, target_step)


def block_size(rows: pa.Table) -> int:
    """Return the number of rows per block, given the combined slot width of ``rows``."""
    return rows_per_block(
        sum(matrix.size for matrix in to_slot_matrices(rows.slice(0, 1)).values())
    )


def with_block_no(rows_df: DataFrame, model: Model) -> DataFrame:
    """Add a ``block_no`` column derived from ``(tensor_name, row_no)``."""
    size = lit(None)
    for name, (_, width) in model.shape.word_tensors().items():
        matches_tensor = col("tensor_name") == name
        size = when(matches_tensor, rows_per_block(len(model.slots) * width)).otherwise(
            size
        )
    return rows_df.withColumn("block_no", call_function("div", col("row_no"), size))


def group_by_block(df: DataFrame) -> GroupedData:
    """Group rows by their block key, ``(tensor_name, block_no)``."""
    return df.groupBy("tensor_name", "block_no")


def to_row_blocks(model: Model) -> DataFrame:
    """Pack a model's word tables into ``ROW_BLOCK_SCHEMA`` blocks at its current step."""
    tables = model.word_tables
    slots = list(model.slots)
    dtype = model.dtype
    step = model.step
    ship_package(tables.rows.sparkSession)

    def pack_group(rows: pa.Table, words: pa.Table) -> pa.Table:
        texts = words["entry_text"].take(pc.index_in(rows["row_no"], words["row_no"]))
        joined = rows.append_column("entry_text", texts)
        return pack(
            rows,
            with_step_values(joined, to_slot_matrices(rows.select(slots), dtype), step),
        )

    words = tables.words.selectExpr(
        f"'{EMBEDDING}' tensor_name", "entry_no row_no", "entry_text"
    )
    rows, words = (
        group_by_block(with_block_no(df, model)) for df in (tables.rows, words)
    )
    return rows.cogroup(words).applyInArrow(pack_group, ROW_BLOCK_SCHEMA)


def compact_blocks(versions_df: DataFrame) -> DataFrame:
    """Compact each block's versions into one, using :func:`get_latest_rows`."""
    return group_by_block(versions_df).applyInArrow(
        lambda block: pack(block, get_latest_rows(block)), ROW_BLOCK_SCHEMA
    )


@dataclass(frozen=True)
class RowBitmapFilter:
    """A membership filter for required rows, stored as compressed parts of one bitmap per tensor.

    Bitmap size is capped. If the vocabulary exceeds the cap, rows share bits and the filter can
    return false positives.
    """

    n_bits: int
    parts: list[tuple[str, int, bytes]]

    @classmethod
    def of(cls, keys_df: DataFrame, n_words: int) -> RowBitmapFilter:
        """Build a filter from distinct ``(tensor_name, row_no)`` keys."""
        n_bits = min(n_words, _MAX_FILTER_BITS)
        part_key = ["tensor_name", "part_no"]

        def build_bitmap(part: pa.Table) -> pa.Table:
            bits = zlib.compress(np.packbits(np.bincount(part["bit"].to_numpy()) > 0))
            return (
                part.select(part_key)
                .slice(0, 1)
                .append_column("bits", pa.array([bits]))
            )

        bit_positions_df = keys_df.selectExpr(
            "tensor_name",
            f"row_no % {n_bits} div {_BITS_PER_PART} AS part_no",
            f"row_no % {n_bits} % {_BITS_PER_PART} AS bit",
        )
        schema = "tensor_name string, part_no long, bits binary"
        parts = (
            bit_positions_df.groupBy(part_key)
            .applyInArrow(build_bitmap, schema)
            .collect()
        )
        return cls(n_bits, [tuple(part) for part in parts])

    @cached_property
    def _bitmaps(self) -> dict[str, np.ndarray]:
        names = {part[0] for part in self.parts}
        bitmaps = {name: np.zeros(-(-self.n_bits // 8), np.uint8) for name in names}
        for name, part_no, compressed in self.parts:
            bits = np.frombuffer(zlib.decompress(compressed), np.uint8)
            bitmaps[name][part_no * _BITS_PER_PART // 8 :][: len(bits)] = bits
        return bitmaps

    def needs(self, block: pa.Table, rows: pa.Table) -> np.ndarray:
        """Return a boolean mask of the block's rows that pass the filter."""
        if (bitmap := self._bitmaps.get(block["tensor_name"][0].as_py())) is None:
            return np.zeros(len(rows), bool)
        bits = rows["row_no"].to_numpy() % self.n_bits
        return bitmap[bits >> 3] & 128 >> (bits & 7) > 0


def filter_blocks(blocks_df: DataFrame, row_filter: Broadcast) -> DataFrame:
    """Keep only the rows of each block that pass the broadcast filter, without a shuffle."""

    def filter_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in map(pa.table, batches):
            filtered = [ROW_BLOCK_ARROW_SCHEMA.empty_table()]
            for block in (batch.slice(idx, 1) for idx in range(len(batch))):
                rows = unpack(block)
                filtered.append(
                    pack(block, rows.filter(row_filter.value.needs(block, rows)))
                )
            yield from pa.concat_tables(filtered).combine_chunks().to_batches()

    return blocks_df.mapInArrow(filter_batches, ROW_BLOCK_SCHEMA)
