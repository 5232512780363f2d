"""A Hamming-distance self-join on a Gray-order hierarchical index (Tang et al., 2015).

Adjacent codes in Gray order differ in few bits, so a range of sorted fingerprints has many bits in
common. Each index node stores a ``mask`` of the bits shared by all fingerprints in its subtree, and
their values as a ``pattern``. Masks only gain bits with depth, so the distance between two nodes is
a lower bound for their descendants, and the pair can be pruned once it exceeds the threshold.

The index is a single tree in two tiers. The upper levels are DataFrames, traversed with joins to
find candidate page pairs. A page holds a fixed number of consecutive fingerprints, regardless of
skew. The later page of a pair is the *target*, and the earlier page sends it only *probes*: the
fingerprints that the target's top nodes cannot prune. A single task then searches the target's
levels with the probes from all its source pages, in page-sized batches.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from functools import partial
from itertools import chain, groupby
from operator import itemgetter

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql.functions import (
    bit_and,
    col,
    collect_list,
    expr,
    floor,
    lit,
    row_number,
    shiftrightunsigned,
    sort_array,
    struct,
)

from tagloom.llm.columns import apply_scalar_udf
from tagloom.llm.components import EDGES_SCHEMA, DisjointSets
from tagloom.operators.ordering import with_ordinal
from tagloom.runtime.scratch import materialize
from tagloom.runtime.session import ship_package

PAGE_SIZE = 1 << 15

_FAN_OUT = 16
_PAIRS_PER_STEP = 1 << 14
_SUMMARY_DEPTH = 5
_TARGETS_PER_ROW = 4096

Level = tuple[np.ndarray, np.ndarray]


def gray_rank(code: Column) -> Column:
    """Return a 64-bit code's rank in the reflected Gray sequence, starting at the minimum long."""
    for shift in (1, 2, 4, 8, 16, 32):
        code = code.bitwiseXOR(shiftrightunsigned(code, shift))
    return code.bitwiseXOR(lit(-(1 << 63)))


def _build_page_levels(codes: np.ndarray, height: int) -> list[Level]:
    """Build a binary tree's masks and patterns, root first, padding leaves with the last code."""
    pattern = np.pad(codes.view(np.uint64), (0, (1 << height) - len(codes)), "edge")
    levels = [(~np.zeros_like(pattern), pattern)]
    for _ in range(height):
        mask, pattern = levels[-1]
        parent_mask = mask[::2] & mask[1::2] & ~(pattern[::2] ^ pattern[1::2])
        levels.append((parent_mask, pattern[::2] & parent_mask))
    return levels[::-1]


def find_close_pairs(
    left: np.ndarray, right: np.ndarray, max_distance: int
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield all (left, right) code pairs within ``max_distance`` bits, in bounded batches.

    If both sides are the same page, each unordered pair is yielded only once.
    """
    is_self_join = np.array_equal(left, right)
    height = (max(len(left), len(right)) - 1).bit_length()
    left_levels = _build_page_levels(left, height)
    right_levels = _build_page_levels(right, height)
    stack = [(0, np.zeros(1, np.intp), np.zeros(1, np.intp))]
    while stack:
        depth, a, b = stack.pop()
        (mask_a, pattern_a), (mask_b, pattern_b) = (
            left_levels[depth],
            right_levels[depth],
        )
        min_distance = np.bitwise_count(
            (pattern_a[a] ^ pattern_b[b]) & mask_a[a] & mask_b[b]
        )
        levels_below = height - depth
        is_valid = (a <= len(left) - 1 >> levels_below) & (
            b <= len(right) - 1 >> levels_below
        )
        if is_self_join:
            is_valid &= a <= b
        candidates = np.flatnonzero(is_valid & (min_distance <= max_distance))
        a, b = a[candidates], b[candidates]
        if not levels_below:
            yield left[a], right[b]
            continue
        for start in range(0, len(a), _PAIRS_PER_STEP):
            x, y = (2 * nodes[start : start + _PAIRS_PER_STEP] for nodes in (a, b))
            children = np.concatenate((x, x, x + 1, x + 1)), np.concatenate(
                (y, y + 1, y, y + 1)
            )
            stack.append((depth + 1, *children))


def _summarize_page(codes: list[int]) -> tuple[np.ndarray, ...]:
    """Return the masks and patterns of a page's top nodes."""
    height = (len(codes) - 1).bit_length()
    level = _build_page_levels(np.array(codes, np.int64), height)[
        min(_SUMMARY_DEPTH, height)
    ]
    return tuple(values.view(np.int64) for values in level)


def _filter_candidate_codes(
    codes: np.ndarray, target: pa.StructScalar, max_distance: int
) -> np.ndarray:
    is_candidate = np.zeros(len(codes), bool)
    for mask, pattern in zip(target["masks"].as_py(), target["patterns"].as_py()):
        is_candidate |= (
            np.bitwise_count(((codes ^ pattern) & mask).view(np.uint64)) <= max_distance
        )
    return codes[is_candidate]


def _route_probes(
    max_distance: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for page_no, page, targets in zip(
            batch["a"].to_pylist(), batch["codes"], batch["hosts"]
        ):
            for target in targets:
                if len(
                    probes := _filter_candidate_codes(
                        page.values.to_numpy(), target, max_distance
                    )
                ):
                    yield pa.record_batch(
                        {"a": [page_no], "b": [target["b"].as_py()], "codes": [probes]}
                    )


def _paginate(chunks: Iterable[np.ndarray], page_size: int) -> Iterator[np.ndarray]:
    buffer = np.empty(0, np.int64)
    for chunk in chunks:
        buffer = np.append(buffer, chunk)
        if len(buffer) >= page_size:
            page, buffer = np.split(buffer, [page_size])
            yield page
    if len(buffer):
        yield buffer


def _link_probes(
    max_distance: int, page_size: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Yield edges linking close codes. Rows must be sorted by target, with its own codes first."""
    rows = (
        row for batch in batches for row in zip(batch["b"].to_pylist(), batch["codes"])
    )
    for _, target_rows in groupby(rows, itemgetter(0)):
        chunks = (codes.values.to_numpy() for _, codes in target_rows)
        target_codes = next(chunks)
        for probes in chain([target_codes], _paginate(chunks, page_size)):
            components = DisjointSets(np.union1d(probes, target_codes))
            for pairs in find_close_pairs(probes, target_codes, max_distance):
                components.unite(*pairs)
            yield components.stars()


def _build_parent_level(
    nodes: DataFrame, fan_out: int, *aggregates: Column
) -> DataFrame:
    """Aggregate every ``fan_out`` nodes (no, mask, pattern) into a parent of their common bits."""
    mask_expr = "bit_and(mask) & ~(bit_and(pattern) ^ bit_or(pattern)) AS mask"
    return nodes.groupBy(expr(f"no div {fan_out} AS no")).agg(
        expr(mask_expr), bit_and("pattern").alias("pattern"), *aggregates
    )


def _as_join_side(nodes: DataFrame, side: str) -> DataFrame:
    return nodes.selectExpr(
        f"no div {_FAN_OUT} AS {side}", f"struct(*) AS {side}_child"
    )


def find_candidate_page_pairs(
    pages: DataFrame, n_pages: int, max_distance: int
) -> DataFrame:
    """Return the page number pairs ``a`` <= ``b`` that the upper index levels cannot prune."""
    levels = [pages.select("no", "mask", "pattern")]
    while _FAN_OUT ** len(levels) < n_pages:
        levels.append(_build_parent_level(levels[-1], _FAN_OUT))
    min_distance = (
        "bit_count((a_child.pattern ^ b_child.pattern) & a_child.mask & b_child.mask)"
    )
    pairs = pages.sparkSession.range(1, numPartitions=1).selectExpr(
        "id AS a", "id AS b"
    )
    for nodes in reversed(levels):
        children = pairs.join(_as_join_side(nodes, "a"), "a").join(
            _as_join_side(nodes, "b"), "b"
        )
        pairs = children.filter(
            f"a_child.no <= b_child.no AND {min_distance} <= {max_distance}"
        )
        pairs = pairs.selectExpr("a_child.no AS a", "b_child.no AS b")
    return pairs


def build_pages(codes: DataFrame, page_size: int = PAGE_SIZE) -> DataFrame:
    """Deduplicate a single-column DataFrame and materialize it as pages in Gray order.

    Output columns: ``no`` (zero-based page number), ``mask``, ``pattern`` and ``codes``.
    """
    ranked = (
        codes.toDF("pattern").distinct().withColumn("rank", gray_rank(col("pattern")))
    )
    leaves = with_ordinal(materialize(ranked, "gray-ranks"), "no", ["rank"])
    sorted_codes = sort_array(collect_list(struct("rank", "pattern")))["pattern"]
    leaves = leaves.withColumn("mask", lit(-1).cast("long"))
    return materialize(
        _build_parent_level(leaves, page_size, sorted_codes.alias("codes")),
        "gray-pages",
    )


def build_probes(pages: DataFrame, n_pages: int, max_distance: int) -> DataFrame:
    """Return ``(a, b, codes)`` rows with the codes of page ``a`` that may match target page ``b``.

    Every page is also paired with itself, with all of its codes.
    """
    summary = apply_scalar_udf(
        _summarize_page, "masks array<long>, patterns array<long>", col("codes")
    )
    summaries = pages.select(col("no").alias("b"), summary.alias("top")).select(
        "b", "top.*"
    )
    chunk_id = floor(
        row_number().over(Window.partitionBy("a").orderBy("b")) / _TARGETS_PER_ROW
    )
    targets = (
        find_candidate_page_pairs(pages, n_pages, max_distance)
        .join(summaries, "b")
        .withColumn("part", chunk_id)
    )
    target_list = collect_list(struct(*summaries.columns)).alias("hosts")
    sources = (
        targets.groupBy("a", "part")
        .agg(target_list)
        .join(pages.selectExpr("no a", "codes"), "a")
    )
    return sources.mapInArrow(
        partial(_route_probes, max_distance), "a long, b long, codes array<long>"
    )


def find_spanning_edges(
    codes: DataFrame, max_distance: int, page_size: int = PAGE_SIZE
) -> DataFrame:
    """Return edges spanning the components formed by 64-bit ``codes`` within ``max_distance`` bits.

    Every close pair is found, but a target page emits at most one edge per code for each page of
    probes, so a dense cluster is not expanded into all of its pairs.
    """
    spark = codes.sparkSession
    ship_package(spark)
    pages = build_pages(codes, page_size)
    n_pages = pages.count()
    probes = build_probes(pages, n_pages, max_distance)
    probes = probes.repartitionById(max(1, n_pages), col("b").cast("int"))
    sorted_probes = probes.sortWithinPartitions("b", col("a") != col("b"), "a").select(
        "b", "codes"
    )
    return sorted_probes.mapInArrow(
        partial(_link_probes, max_distance, page_size), EDGES_SCHEMA
    )
