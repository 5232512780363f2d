"""Backfill a streaming job from an existing table.

The table is split once into chunks of about one micro-batch each. The job stops after each chunk
and resumes from its checkpoint for the next, which bounds the work lost on failure.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame
from pyspark.sql.functions import percentile_approx, pmod, xxhash64

from tagloom.operators.ordering import with_range_no
from tagloom.runtime import files
from tagloom.sources.tables import read_parquet
from tagloom.streaming.job import StreamJob, max_batch_bytes

MIN_CHUNKS = 3


def _with_chunk_no(df: DataFrame, order_col: str | None, n_chunks: int) -> DataFrame:
    if order_col is None:
        position_hash = xxhash64("_metadata.file_name", "_metadata.row_index")
        return df.withColumn("instalment", pmod(position_hash, n_chunks))
    quantiles = [i / n_chunks for i in range(1, n_chunks)]
    bounds = df.agg(percentile_approx(order_col, quantiles, 30 * n_chunks)).first()[0]
    return with_range_no(
        df, "instalment", [order_col], [(bound,) for bound in bounds or ()]
    )


def backfill(job: StreamJob, source: str, input_dir: str) -> DataFrame:
    """Replay the Parquet table ``source`` through ``input_dir`` and return the job's result."""
    spark = job.spark
    n_chunks = max(
        MIN_CHUNKS, math.ceil(files.size(spark, source) / max_batch_bytes(spark))
    )
    df = read_parquet(spark, source, job.input_layout)
    staging_dir = files.temp_sibling_path(input_dir)
    _with_chunk_no(df, job.arrival_order, n_chunks).write.parquet(
        staging_dir, partitionBy="instalment"
    )
    files.make_folder(spark, input_dir)
    for chunk_no in range(n_chunks):
        for part_file in files.glob_paths(
            spark, f"{staging_dir}/instalment={chunk_no}/part-*"
        ):
            files.move(
                spark,
                part_file,
                f"{input_dir}/{chunk_no}-{part_file.rpartition('/')[2]}",
            )
        job.catch_up(input_dir, at_once=True)
    return job.result()
