"""Text file I/O with line numbers that are independent of Spark's input partitioning.

A text file is either a single file or a directory of consecutive ``part-`` files. The directory
form lets many tasks write one large logical file in parallel.
"""

from __future__ import annotations

import re
from collections.abc import Mapping, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, DataFrameWriter, SparkSession
from pyspark.sql.functions import (
    col,
    concat,
    decode,
    expr,
    lit,
    regexp_extract,
    regexp_replace,
    substring_index,
    url_decode,
    when,
)

from tagloom.operators.ordering import with_offset
from tagloom.runtime import files
from tagloom.runtime.scratch import materialize
from tagloom.sources.tables import is_table, read_parquet

_SPLIT_NAME_PATTERN = re.compile("split_name=(.+)|(train|valid|test).*")
_PART_FILE_PATTERN = r"/part-(\d+)-[^/]*$"
_PARTS_FOLDER_PATTERN = r"^file_name=(.*)\.parts$"


def ordered_text_writer(
    df: DataFrame,
    column: str,
    order_by: Sequence[str],
    partition_by: Sequence[str] = (),
) -> DataFrameWriter:
    """Return a writer whose files hold consecutive ``order_by`` ranges per partition directory."""
    sort_cols = [*partition_by, *order_by]
    sorted_rows = (
        df.select(*sort_cols, column)
        .repartitionByRange(*sort_cols)
        .sortWithinPartitions(*sort_cols)
    )
    return sorted_rows.select(*partition_by, column).write.partitionBy(*partition_by)


def write_text_corpus(lines: DataFrame, output_dir: str) -> None:
    """Export lines to a new directory as one UTF-8 file per ``split_name`` and ``file_name``."""
    encoded = lines.withColumn("file_name", expr("url_encode(file_name) || '.parts'"))
    ordered_text_writer(
        encoded, "line_text", ["line_id"], ["split_name", "file_name"]
    ).text(output_dir)


def _unescape(name: Column) -> Column:
    return url_decode(regexp_replace(name, r"\+", "%2B"))


def _file_name(path_col: str) -> Column:
    basename = _unescape(substring_index(path_col, "/", -1))
    original_name = url_decode(
        _unescape(regexp_extract(basename, _PARTS_FOLDER_PATTERN, 1))
    )
    return when(basename.rlike(_PARTS_FOLDER_PATTERN), original_name).otherwise(
        basename
    )


def _scan(spark: SparkSession, paths: str | list[str]) -> DataFrame:
    df = spark.read.schema("value string").text(
        paths, lineSep="\n", recursiveFileLookup=True
    )
    return df.selectExpr(
        "_metadata.file_path AS path",
        "_metadata.file_size AS path_bytes",
        "_metadata.file_block_start AS block",
        "monotonically_increasing_id() AS row_no",
        "binary(value) AS raw",
    )


def _compute_block_offsets(raw_lines: DataFrame) -> DataFrame:
    """Return one row per input block, with its file and starting line offset."""
    blocks = raw_lines.groupBy("split_name", "path", "path_bytes", "block").agg(
        expr("min(row_no) AS first_row_no"),
        expr("count(*) AS n_lines"),
        expr("sum(octet_length(raw) + 1) AS n_bytes"),
    )
    file_blocks = blocks.withColumns(
        {
            "file_path": regexp_replace("path", _PART_FILE_PATTERN, ""),
            "part_no": regexp_extract("path", _PART_FILE_PATTERN, 1).try_cast("long"),
        }
    )
    order_by = ["split_name", "file_path", "part_no", "path", "block"]
    offsets = with_offset(
        materialize(file_blocks, "blocks"), "first_id", col("n_lines"), order_by
    )
    file_window = "PARTITION BY split_name, file_path"
    # Use the file size to detect what the scan does not report: a missing trailing newline, and
    # a leading U+FEFF, which Spark strips as a BOM even though it is content in a part file.
    size_diff = f"path_bytes - sum(n_bytes) OVER ({file_window}, path)"
    last_id = f"max(first_id + n_lines - 1) OVER ({file_window}, path)"
    return offsets.withColumns(
        {
            "file_name": _file_name("file_path"),
            "file_id": expr(f"min(first_id) OVER ({file_window})"),
            "lost_mark": expr(f"block = 0 AND part_no IS NOT NULL AND {size_diff} = 3"),
            "unended_id": expr(f"IF({size_diff} IN (-1, 2), {last_id}, -1)"),
        }
    )


def _assign_line_numbers(df: DataFrame, encoding: str) -> DataFrame:
    """Number lines using block offsets. Only block summaries are sorted, never the text."""
    raw_lines = materialize(df, "scanned-lines")
    offsets = materialize(_compute_block_offsets(raw_lines), "placed-blocks")
    lines = raw_lines.join(offsets, ["split_name", "path", "block"]).withColumns(
        {
            "line_id": expr("first_id + row_no - first_row_no"),
            "text": decode("raw", encoding),
        }
    )
    ends_in_crlf = r"endswith(text, '\r') AND line_id != unended_id"
    text = expr(f"IF({ends_in_crlf}, left(text, length(text) - 1), text)")
    bom = when(expr("lost_mark AND line_id = first_id"), "\ufeff").otherwise("")
    return lines.select(
        "split_name",
        "file_path",
        "file_id",
        "file_name",
        "line_id",
        expr("line_id - file_id AS line_no"),
        concat(bom, text).alias("line_text"),
    )


def read_lines(
    spark: SparkSession, paths: str | list[str], encoding: str = "UTF-8"
) -> DataFrame:
    """Read ``paths`` as ``(file_path, file_id, file_name, line_id, line_no, line_text)``.

    ``line_no`` counts from 0 within a file and ``line_id`` across the files in path order;
    ``file_id`` is the file's first ``line_id``. Lines end in LF or CRLF, and blank lines are kept.
    """
    raw_lines = _scan(spark, paths).withColumn("split_name", lit(""))
    return _assign_line_numbers(raw_lines, encoding).drop("split_name")


def _find_splits(spark: SparkSession, corpus_dir: str) -> dict[str, list[str]]:
    entries = {
        path.rpartition("/")[2]: path
        for path in files.glob_paths(spark, f"{corpus_dir}/*")
    }
    if list(entries) == ["_SUCCESS"]:
        return {"train": [corpus_dir]}
    paths_by_split = {}
    for name, path in entries.items():
        if match := _SPLIT_NAME_PATTERN.fullmatch(name):
            paths_by_split.setdefault(match[1] or match[2], []).append(path)
    if not paths_by_split:
        raise FileNotFoundError(
            f"nothing in {corpus_dir} is named after train, valid or test"
        )
    return paths_by_split


def read_text_corpus(spark: SparkSession, source: str | Mapping[str, str]) -> DataFrame:
    """Read UTF-8 files as in :func:`read_lines`, adding a ``split_name`` column.

    ``source`` maps each split to its files, or is a directory whose entries are named after their
    split, such as ``train.txt``, ``valid/`` or ``split_name=test/``.
    """
    paths_by_split = (
        source if isinstance(source, Mapping) else _find_splits(spark, source)
    )
    scans = (
        _scan(spark, paths).withColumn("split_name", lit(split_name))
        for split_name, paths in paths_by_split.items()
    )
    return _assign_line_numbers(reduce(DataFrame.union, scans), "UTF-8")


def load_lines(spark: SparkSession, source: str | Mapping[str, str]) -> DataFrame:
    """Load ``(line_id, file_name, split_name, line_text, file_id)`` from Parquet or text files.

    ``file_id`` distinguishes files that have the same name in different directories.
    """
    if is_table(source):
        return read_parquet(spark, source, "corpus_lines").withColumn(
            "file_id", expr("0L")
        )
    lines = read_text_corpus(spark, source)
    return lines.select("line_id", "file_name", "split_name", "line_text", "file_id")
