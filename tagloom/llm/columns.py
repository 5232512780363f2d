"""Helpers for adding columns to DataFrames with arbitrary existing column names."""

from __future__ import annotations

from collections.abc import Callable

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf, coalesce, col, lit, to_json
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import StructType

from tagloom.runtime.parallel import MIN_SPLIT_BYTES, spread
from tagloom.runtime.session import ship_package


def to_utf8(text: Column | str) -> Column:
    """Cast text to UTF-8 bytes, treating null as an empty string."""
    return coalesce(text, lit("")).cast("binary")


def ensure_parallelism(df: DataFrame) -> DataFrame:
    """Repartition ``df`` if it is too small for a scan to use every core."""
    ship_package(df.sparkSession)
    return spread(df, MIN_SPLIT_BYTES)


def unique_column_name(df: DataFrame, name: str) -> str:
    """Append underscores to ``name`` until it does not collide with a column of ``df``."""
    existing = {column.lower() for column in df.columns}
    while name in existing:
        name += "_"
    return name


def row_to_json(df: DataFrame) -> Column:
    """Serialize each row to JSON so it can be sorted and hashed regardless of column types."""
    return to_json(F.struct(*(f"`{name.replace('`', '``')}`" for name in df.columns)))


def with_struct_fields(df: DataFrame, struct: Column) -> DataFrame:
    """Add each field of ``struct`` as a column, evaluating the struct only once."""
    tmp_col = unique_column_name(df, "record")
    df = df.withColumn(tmp_col, struct)
    fields = df.schema[tmp_col].dataType.names
    return df.withColumns({field: col(tmp_col)[field] for field in fields}).drop(
        tmp_col
    )


def flatten_structs(df: DataFrame, struct_col: str, extra_struct: Column) -> DataFrame:
    """Select the fields of ``struct_col``, followed by those of ``extra_struct``."""
    tmp_col = unique_column_name(df.select(f"{struct_col}.*"), "added")
    flattened = df.select(f"{struct_col}.*", extra_struct.alias(tmp_col))
    return with_struct_fields(flattened, col(tmp_col)).drop(tmp_col)


def apply_batch_udf(
    func: Callable[..., pa.StructArray], schema: str, *inputs: Column
) -> Column:
    """Apply ``func`` to ``inputs`` as an Arrow UDF returning a struct with the DDL ``schema``."""
    # Ship the package first: a UDF only captures archives added before it is defined.
    ship_package(SparkSession.active())

    @arrow_udf(StructType.fromDDL(schema))
    def batch_udf(*arrays: pa.Array) -> pa.Array:
        return func(*arrays)

    # Mark as nondeterministic, or the optimizer copies the call into every filter on its result.
    return batch_udf.asNondeterministic()(*inputs)


def apply_scalar_udf(
    func: Callable[..., tuple], schema: str, *inputs: Column
) -> Column:
    """Like :func:`apply_batch_udf`, but call ``func`` on one row at a time to limit memory use."""
    arrow_type = to_arrow_type(StructType.fromDDL(schema))

    def process_batch(*arrays: pa.Array) -> pa.StructArray:
        return pa.array(
            [func(*(value.as_py() for value in row)) for row in zip(*arrays)],
            arrow_type,
        )

    return apply_batch_udf(process_batch, schema, *inputs)
