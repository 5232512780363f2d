"""Row numbering, running totals and forward fill over a whole table, without a global window.

Rows are range-partitioned by (group, order) into ranges of about equal size, so a skewed group is
spread over many ranges. A window function runs within each range. Only the group that crosses a
range's upper bound affects later ranges, so each range has a single carry value.

Range bounds and carries are computed before the plan runs, so a retried task sees the same ranges.
Up to ``MAX_RANGES`` of each are embedded in the plan as literals. If those ranges would be too
large for a task, both are materialized as tables instead, and the carries are computed by a
recursive scan over the per-range summaries. This reads the required columns eagerly, so pass a
materialized table rather than an expensive query. Group, order and filled columns must be integers
or strings, and order columns must be non-null. Ties are numbered in arbitrary order.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    expr,
    get,
    last,
    lit,
    max_by,
    pmod,
    rand,
    struct,
    when,
    xxhash64,
)

from tagloom.functions.arrays import collect_in_order, constant_array
from tagloom.runtime.parallel import core_count, estimate_scan_tasks
from tagloom.runtime.scratch import materialize

MAX_RANGES = 16_384
RANGE_SETTING = "spark.tagloom.ordering.minRangeRows"
_DEFAULT_MIN_RANGE_ROWS = 20_000
_MAX_TASKS_FOR_ONE_PASS = 1000
_ROWS_PER_RANGE = 1_000_000
_RANGES_PER_CORE = 8
_MAX_RANGES_PER_TASK = 4
_SAMPLES_PER_RANGE = 10


class _RunningAggregate(NamedTuple):
    """The functions that define a running aggregate. Null or None means a missing value.

    ``of_range`` aggregates a range given its value and order columns. ``so_far`` is the window
    function. ``join`` and ``join_values`` merge an earlier and a later partial result, as Spark
    columns and as Python values respectively.
    """

    of_range: Callable[[Column, Column], Column]
    so_far: Callable[[Column], Column]
    join: Callable[[Column, Column], Column]
    join_values: Callable


_SUM = _RunningAggregate(
    lambda value, _: F.sum(value),
    F.sum,
    lambda earlier, later: coalesce(earlier, lit(0)) + later,
    lambda earlier, later: (earlier or 0) + (later or 0),
)
_LAST = _RunningAggregate(
    lambda value, order: max_by(value, when(value.isNotNull(), order)),
    lambda value: last(value, ignorenulls=True),
    lambda earlier, later: coalesce(later, earlier),
    lambda earlier, later: earlier if later is None else later,
)


def _target_range_count(keys: DataFrame, n_rows: int) -> int:
    spark = keys.sparkSession
    target = max(_RANGES_PER_CORE * core_count(spark), n_rows // _ROWS_PER_RANGE)
    min_rows = int(spark.conf.get(RANGE_SETTING, str(_DEFAULT_MIN_RANGE_ROWS)))
    # Tables with wide rows get more ranges than the row count alone suggests.
    return max(min(target, n_rows // min_rows), estimate_scan_tasks(keys))


def _n_ranges(keys: DataFrame, n_rows: int) -> int:
    return min(_target_range_count(keys, n_rows), MAX_RANGES)


def _sample_keys(keys: DataFrame) -> tuple[list[tuple], int]:
    """Return a random sample of keys for choosing range bounds, and an estimated row count.

    A top-k on a random column gives both in one pass. Every task sends its own top-k, so tables
    with very many scan tasks are counted first and then sampled instead.
    """
    if estimate_scan_tasks(keys) <= _MAX_TASKS_FOR_ONE_PASS:
        limit = (
            _SAMPLES_PER_RANGE
            * _RANGES_PER_CORE
            * min(core_count(keys.sparkSession), 16)
        )
        sample = keys.select(rand(0).alias("_draw"), "*").orderBy("_draw").take(limit)
        n_rows = len(sample) if len(sample) < limit else int(limit / sample[-1][0])
        if min(n_rows, _n_ranges(keys, n_rows) * _SAMPLES_PER_RANGE) <= len(sample):
            return [row[1:] for row in sample], n_rows
    else:
        n_rows = keys.count()
    fraction = min(1.0, _n_ranges(keys, n_rows) * _SAMPLES_PER_RANGE / max(n_rows, 1))
    return [row[:] for row in keys.sample(fraction, seed=0).collect()], n_rows


def _bounds_column(keys: DataFrame, bounds: Sequence[tuple]) -> Column:
    return constant_array(
        [dict(zip(keys.columns, bound)) for bound in bounds], keys.schema
    )


def _with_search_index(
    df: DataFrame, name: str, key: str, max_bounds: int
) -> DataFrame:
    """Add column ``name`` with the number of bounds in ``_listed`` that are <= ``key``.

    ``_listed`` must be sorted ascending. At least its first ``max_bounds`` entries are searched.
    """
    df = df.withColumn(name, lit(0))
    # Unroll the binary search into projections so that it stays in generated code.
    for bit in reversed(range(max_bounds.bit_length())):
        probe = f"{name} + {1 << bit}"
        step = expr(f"IF({key} >= get(_listed, {probe} - 1), {probe}, {name})")
        df = df.withColumn(name, step)
    return df


def _struct_expr(columns: Sequence[str]) -> str:
    return "struct(`" + "`, `".join(columns) + "`)"


def with_range_no(
    df: DataFrame, name: str, columns: Sequence[str], bounds: Sequence[tuple]
) -> DataFrame:
    """Add the range index ``name``: the number of ascending ``bounds`` <= the row's ``columns``."""
    key = _struct_expr(columns)
    bounds_col = _bounds_column(df.select(*columns), bounds)
    if len(columns) == 1:
        key = f"`{columns[0]}`"
        bounds_col = bounds_col[columns[0]]
    return _with_search_index(
        df.withColumn("_listed", bounds_col), name, key, len(bounds)
    ).drop("_listed")


def _is_in_bound_group(bound: Column, by: Sequence[str]) -> Column:
    is_in_group = lit(True)
    for column in by:
        is_in_group &= col(f"`{column}`").eqNullSafe(bound[column])
    return is_in_group


class _Ranges:
    """Range partitioning with literal bounds.

    ``goes_on`` is true for rows whose group continues into the next range.
    """

    def __init__(
        self,
        df: DataFrame,
        keys: DataFrame,
        by: Sequence[str],
        sample: list[tuple],
        n_rows: int,
    ):
        sample.sort(key=lambda key: [(part is not None, part) for part in key])
        stride = len(sample) // _n_ranges(keys, n_rows) + 1
        self._by = by
        self._n_rows = n_rows
        self._bounds = sample[stride::stride]
        self._rows = with_range_no(df, "_range", keys.columns, self._bounds)
        self._listed = _bounds_column(keys, self._bounds)
        self.goes_on = _is_in_bound_group(get(self._listed, col("_range")), by)

    def dealt(
        self, aggregates: Sequence[Column], agg: _RunningAggregate
    ) -> tuple[DataFrame, Column]:
        """Return the rows repartitioned by ``_range``, and a carry column.

        The carry holds the aggregates of the row's group over all preceding ranges.
        """
        summary = self._rows.groupBy("_range").agg(*aggregates)
        by_range = {
            idx: values for idx, *values in (summary.collect() if self._bounds else ())
        }
        nulls = [None] * len(aggregates)
        carries, carry, prev_group = [], nulls, None
        for range_no, bound in enumerate(self._bounds):
            prev_carry = carry if bound[: len(self._by)] == prev_group else nulls
            carry = list(
                map(agg.join_values, prev_carry, by_range.get(range_no, nulls))
            )
            carries.append(dict(zip(summary.columns[1:], carry)))
            prev_group = bound[: len(self._by)]
        prev_range = expr("_range - 1")
        carry_in = get(constant_array(carries, summary.schema[1:]), prev_range)

        cores = core_count(self._rows.sparkSession)
        target_partitions = max(
            cores, self._n_rows // _ROWS_PER_RANGE, estimate_scan_tasks(self._rows)
        )
        rows = self._rows.repartitionById(
            min(target_partitions, len(self._bounds) + 1), "_range"
        )
        return rows, when(
            _is_in_bound_group(get(self._listed, prev_range), self._by), carry_in
        )


class _StoredRanges:
    """Like :class:`_Ranges`, but supports any number of ranges at the cost of one more shuffle.

    Bounds are materialized in buckets (the ``chapter`` column). Literal bounds assign each row to
    a bucket, and a salted join attaches that bucket's bounds, from its lower bound through the
    lower bound of the next bucket.
    """

    def __init__(self, df: DataFrame, keys: DataFrame, by: Sequence[str], n_rows: int):
        n_ranges = _target_range_count(keys, n_rows)
        key = _struct_expr(keys.columns)
        self._by = by
        self._n_tasks = n_ranges // _MAX_RANGES_PER_TASK + 1
        fraction = min(0.5, n_ranges * _SAMPLES_PER_RANGE / n_rows)
        sample = materialize(keys.sample(fraction, seed=0).distinct(), "range-sample")
        bounds = with_ordinal(sample, "_no", keys.columns).filter(
            f"_no % {_SAMPLES_PER_RANGE} = 0"
        )
        bounds = bounds.selectExpr(
            f"_no div {_SAMPLES_PER_RANGE} AS no", f"{key} AS bound"
        )
        bounds = materialize(bounds, "range-bounds")

        bucket_size = bounds.count() // MAX_RANGES + 1
        n_salts = bucket_size // _MAX_RANGES_PER_TASK + 1
        bucket = f"no div {bucket_size}"
        is_boundary = f"no > 0 AND no % {bucket_size} = 0"
        bucket_ids = expr(
            f"explode(IF({is_boundary}, array({bucket} - 1, {bucket}), array({bucket})))"
        )
        sorted_bounds = collect_in_order("no", "bound")["bound"].alias("_listed")
        buckets = (
            bounds.withColumn("chapter", bucket_ids)
            .groupBy("chapter")
            .agg(sorted_bounds)
        )
        salted_keys = f"explode(sequence(chapter * {n_salts}, (chapter + 1) * {n_salts} - 1)) AS _copy"
        buckets = materialize(buckets, "range-chapters").selectExpr(
            "_listed", salted_keys
        )

        bucket_bounds = [
            bound[:] for _, bound in bounds.filter(is_boundary).orderBy("no").collect()
        ]
        salt = pmod(xxhash64(expr(key)), lit(n_salts))
        rows = with_range_no(df, "_chapter", keys.columns, bucket_bounds)
        rows = rows.withColumn("_salted", col("_chapter").cast("long") * n_salts + salt)
        rows = rows.repartition(self._n_tasks, "_salted")
        rows = rows.join(buckets.hint("shuffle_hash"), expr("_salted = _copy"), "left")
        range_columns = {
            "_range": col("_chapter").cast("long") * bucket_size + col("_reached"),
            "_goes_on": _is_in_bound_group(expr("get(_listed, _reached)"), by),
            "_came_in": _is_in_bound_group(expr("get(_listed, _reached - 1)"), by),
        }
        rows = _with_search_index(rows, "_reached", key, bucket_size).withColumns(
            range_columns
        )
        self._rows = rows.drop("_chapter", "_salted", "_copy", "_listed", "_reached")
        self.goes_on = col("_goes_on")

    def dealt(
        self, aggregates: Sequence[Column], agg: _RunningAggregate
    ) -> tuple[DataFrame, Column]:
        """See :meth:`_Ranges.dealt`. Bounds are actual keys, so no empty range can drop a carry."""
        continuing_groups = self._rows.filter("_goes_on").groupBy(
            expr("_range + 1 AS _into"), *self._by
        )
        summary = materialize(continuing_groups.agg(*aggregates), "range-summaries")
        names = summary.columns[1 + len(self._by) :]
        totals = _with_running_aggregates(
            summary, {name: col(name) for name in names}, agg, ["_into"], self._by
        )
        carries = materialize(
            totals.select("_into", struct(*names).alias("_carry")), "carries"
        )
        rows = self._rows.repartition(self._n_tasks, "_range")
        rows = rows.join(carries.hint("shuffle_hash"), expr("_range = _into"), "left")
        return rows.drop("_into", "_goes_on"), when(col("_came_in"), col("_carry"))


def _with_running_aggregates(
    df: DataFrame,
    values: Mapping[str, Column],
    agg: _RunningAggregate,
    order: Sequence[str],
    by: Sequence[str],
    range_column: str | None = None,
) -> DataFrame:
    """Add a per-group running aggregate of each value, up to and including the current row."""
    keys = df.select(*by, *order)
    sample, n_rows = _sample_keys(keys)
    if (
        min(_target_range_count(keys, n_rows), n_rows)
        > MAX_RANGES * _MAX_RANGES_PER_TASK
    ):
        ranges = _StoredRanges(df, keys, by, n_rows)
    else:
        ranges = _Ranges(df, keys, by, sample, n_rows)
    aggregates = [
        agg.of_range(when(ranges.goes_on, value), col(order[0])).alias(name)
        for name, value in values.items()
    ]
    rows, carry = ranges.dealt(aggregates, agg)
    window = Window.partitionBy("_range", *by).orderBy(*order)
    window = window.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    running_columns = {
        name: agg.join(carry[name], agg.so_far(value).over(window))
        for name, value in values.items()
    }
    rows = rows.withColumns(running_columns).drop("_came_in", "_carry")
    return (
        rows.withColumnRenamed("_range", range_column)
        if range_column
        else rows.drop("_range")
    )


def with_offset(
    df: DataFrame, name: str, size: Column, order: Sequence[str], by: Sequence[str] = ()
) -> DataFrame:
    """Add ``name``: the per-group exclusive prefix sum of the non-null integer column ``size``."""
    totals = _with_running_aggregates(df, {"_total": size}, _SUM, order, by)
    return totals.withColumn(name, col("_total") - size).drop("_total")


def with_ordinal(
    df: DataFrame, name: str, order: Sequence[str], by: Sequence[str] = ()
) -> DataFrame:
    """Add ``name``: the zero-based row number within each group."""
    return with_offset(df, name, lit(1), order, by)


def forward_fill(
    df: DataFrame,
    columns: Sequence[str],
    order: str,
    by: Sequence[str] = (),
    range_column: str | None = None,
) -> DataFrame:
    """Fill nulls in ``columns`` with the group's previous non-null value. Leading nulls remain.

    If given, ``range_column`` holds each row's range index. The result is partitioned by it, so
    grouping by keys that include it needs no further shuffle.
    """
    values = {column: col(column) for column in columns}
    return _with_running_aggregates(df, values, _LAST, [order], by, range_column)
