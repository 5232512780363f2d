"""Run a model over examples on the executors.

A model within the broadcast budget is broadcast in full, which avoids shuffling the examples. For
larger models, only the layers are broadcast: the examples are partitioned into blocks, and each
block is cogrouped with the embedding and output rows of only the words it uses. The choice of
strategy is transparent to tasks.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import replace

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array_append,
    col,
    concat,
    explode,
    lit,
    monotonically_increasing_id,
    pmod,
    xxhash64,
)
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from tagloom.functions.arrays import or_empty
from tagloom.functions.text import UNK
from tagloom.models.arrow import to_matrix
from tagloom.models.model import EMBEDDING, OUT_BIAS, OUT_WEIGHT, ROW_KEY, SHARD, Model
from tagloom.models.row_blocks import unpack_named_rows
from tagloom.models.word_tree import TREE
from tagloom.runtime.broadcasts import share
from tagloom.runtime.parallel import core_count
from tagloom.runtime.scratch import materialize

Task = Callable[[Model, Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]

_TOKENS_PER_BLOCK = 100_000
_TASKS_PER_CORE = 32


def with_word_rows(base_model: Model, rows: pa.Table) -> Model:
    """Return a copy of the model with the given word rows. Embedding rows include ``entry_text``."""
    slots = {slot: dict(tensors) for slot, tensors in base_model.slots.items()}
    rows, row_nos = rows.sort_by("row_no"), {}
    for name, (_, width) in base_model.shape.word_tensors().items():
        tensor_rows = rows.filter(pc.equal(rows["tensor_name"], name))
        row_nos[name] = tensor_rows["row_no"].to_numpy()
        for slot, tensors in slots.items():
            tensors[name] = np.array(
                to_matrix(tensor_rows[slot], width), base_model.dtype
            )
    lists = {
        **base_model.lists,
        "word": rows["entry_text"].drop_null().combine_chunks(),
    }
    return replace(base_model, slots=slots, lists=lists, row_nos=row_nos)


def _has_next_word_labels(examples: DataFrame, model: Model) -> bool:
    return not model.is_tagger and "labels" in examples.columns


def get_distinct_words(
    examples: DataFrame, model: Model, *group_cols: str
) -> DataFrame:
    """Return the distinct words each group looks up as ``entry_text``, including ``<unk>``."""
    columns = (
        ["tokens", "labels"] if _has_next_word_labels(examples, model) else ["tokens"]
    )
    words = array_append(concat(*map(or_empty, columns)), UNK)
    return examples.select(*group_cols, explode(words).alias("entry_text")).distinct()


def get_row_keys(
    words: DataFrame, model: Model, *group_cols: str, predicted: bool = True
) -> DataFrame:
    """Return the words' embedding row keys per group, plus their output row keys if ``predicted``."""
    keys = words.withColumnRenamed("entry_no", "row_no").withColumn(
        "tensor_name", lit(EMBEDDING)
    )
    if predicted and model.normaliser is not None:
        names = explode(lit([OUT_WEIGHT, OUT_BIAS])).alias("tensor_name")
        output_keys = words.select(*group_cols, col("entry_no").alias("row_no"), names)
        return keys.unionByName(output_keys, allowMissingColumns=True)
    if not (predicted and model.shape.word_tree):
        return keys
    nodes = explode(model.output.path(col("entry_no"))).alias("row_no")
    paths = words.select(*group_cols, nodes, lit(TREE).alias("tensor_name")).distinct()
    return keys.unionByName(paths, allowMissingColumns=True)


def _get_required_rows(blocks: DataFrame, model: Model) -> DataFrame:
    """Look up the rows for each block's distinct words. Frequent words are fetched once per block."""
    words = get_distinct_words(blocks, model, SHARD).join(
        model.word_tables.words, "entry_text"
    )
    keys = get_row_keys(
        words, model, SHARD, predicted=_has_next_word_labels(blocks, model)
    )
    return keys.join(model.word_tables.rows, ROW_KEY)


def _assign_blocks(examples: DataFrame) -> tuple[DataFrame, int]:
    """Return the examples with their block id in ``shard``, and the number of blocks."""
    materialized = materialize(
        examples.withColumn(SHARD, monotonically_increasing_id()), "examples"
    )
    n_tokens = materialized.selectExpr("sum(array_size(tokens))").first()[0] or 0
    n_blocks = n_tokens // _TOKENS_PER_BLOCK + 1
    return (
        materialized.withColumn(SHARD, pmod(xxhash64(SHARD), n_blocks).cast("int")),
        n_blocks,
    )


def run_with_model(
    examples: DataFrame,
    model: Model,
    task: Task,
    schema: StructType | str,
    n_shards: int = 0,
) -> DataFrame:
    """Run ``task(model, batches)`` over the examples and return the rows it yields.

    If ``n_shards`` is set, the examples must have a zero-based ``shard`` column, and each call to
    the task receives exactly one shard.
    """
    broadcast_model = share(examples.sparkSession, replace(model, word_tables=None))
    if model.word_tables is None:
        partitioned = (
            examples.repartitionById(n_shards, SHARD) if n_shards else examples
        )
        return partitioned.mapInArrow(
            lambda batches: task(broadcast_model.value, batches), schema
        )

    arrow_schema = to_arrow_schema(
        StructType.fromDDL(schema) if isinstance(schema, str) else schema
    )

    def run_block(block: pa.Table, rows: pa.Table) -> pa.Table:
        batches = task(
            with_word_rows(broadcast_model.value, rows), iter(block.to_batches())
        )
        return pa.Table.from_batches(batches, arrow_schema)

    def run_shard(shard: pa.Table, packed: pa.Table) -> pa.Table:
        return (
            run_block(shard, unpack_named_rows(packed))
            if len(shard)
            else arrow_schema.empty_table()
        )

    if n_shards and (sharded_rows := model.word_tables.dealt) is not None:
        inputs = examples, sharded_rows.where(col(SHARD).between(0, n_shards - 1))
        shards, rows = (
            df.repartitionById(n_shards, SHARD).groupBy(SHARD) for df in inputs
        )
        return shards.cogroup(rows).applyInArrow(run_shard, schema)
    blocks, n_blocks = (examples, None) if n_shards else _assign_blocks(examples)
    required_rows = _get_required_rows(blocks, model).withColumnRenamed(SHARD, "_block")
    if n_blocks:
        # Blocks are small but compute-heavy, so partitioning by hash and size would cause task skew.
        n_tasks = min(n_blocks, _TASKS_PER_CORE * core_count(examples.sparkSession))
        blocks = blocks.repartitionById(n_tasks, SHARD)
        required_rows = required_rows.repartitionById(n_tasks, "_block")
    return (
        blocks.groupBy(SHARD)
        .cogroup(required_rows.groupBy("_block"))
        .applyInArrow(run_block, schema)
    )
