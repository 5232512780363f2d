"""Extract the main text of web pages with a graphical model over the DOM tree.

Each node has one of three states: the text in its subtree is all boilerplate, all content, or
mixed. Node features (tag, names, text length, position and link density) are combined across the
tree through parent-child potentials. As a result, a short line between paragraphs is kept, while a
long line in a comment list is dropped. The weights of tags and class names are all learned during
training.
"""

from __future__ import annotations

import re
import zlib
from collections.abc import Iterator, Sequence
from difflib import SequenceMatcher
from functools import lru_cache, partial
from itertools import groupby

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, xxhash64

from tagloom.llm.arrays import sizes_to_offsets, slice_by_bytes, run_ids, splitmix64
from tagloom.llm.columns import (
    apply_batch_udf,
    apply_scalar_udf,
    ensure_parallelism,
    to_utf8,
)
from tagloom.llm.dom import TEXT_TAG, Node, parse_page, join_text_runs
from tagloom.llm.tree_model import Forest, TreeModel

MAX_TRAINING_PAGES = 2_000

BOILERPLATE, CONTENT, MIXED = STATES = range(3)

_N_FEATURES = 1 << 14
_WEIGHT_DECAY = 0.1
_CHUNK_BYTES = 2 << 20
_STEM_CHARS = 6
_NAME_PART = re.compile(r"[A-Z]?[a-z]+|[A-Z]+(?![a-z])")
_LANDMARKS = ("article", "main")
# The edge kind depends on the child node: a text block, an element that normally contains one, a
# container, a text run that is only part of a block, or an inline element.
_EDGE_KINDS = {TEXT_TAG: 0} | dict.fromkeys(
    "p h1 h2 h3 h4 h5 h6 li dd dt pre blockquote".split(), 1
)
_CONTAINER, _PART_OF_BLOCK, _INLINE, _N_EDGE_KINDS = range(2, 6)
_NODE_STAT_FIELDS = (
    "parent",
    "depth",
    "edge_kind",
    "chars",
    "link_chars",
    "is_title",
    "is_landmark",
)


@lru_cache(maxsize=1 << 14)
def _markup_features(tag: str, names: str) -> tuple[int, ...]:
    if "-" in tag:
        tag, names = "custom", f"{tag} {names}"
    stems = {
        part[:_STEM_CHARS].lower().removesuffix("s")
        for part in _NAME_PART.findall(names)
    }
    tokens = (f"<{tag}>", *sorted(stems))
    return tuple(zlib.crc32(token.encode()) % _N_FEATURES for token in tokens)


def _featurize_nodes(nodes: Sequence[Node]) -> tuple[list[tuple], list[tuple]]:
    """Return each node's ``_NODE_STAT_FIELDS`` values and its hashed tag and name features."""
    node_stats = []
    for node in nodes:
        depth = node_stats[node.parent][1] + 1 if node_stats else 0
        kind = _EDGE_KINDS.get(node.tag, _CONTAINER)
        if node.is_inline:
            kind = _PART_OF_BLOCK if node.text else _INLINE
        role_flags = int(node.tag == "h1"), int(node.tag in _LANDMARKS)
        node_stats.append(
            (node.parent, depth, kind, len(node.text), node.link_chars, *role_flags)
        )
    return node_stats, [_markup_features(node.tag, node.names) for node in nodes]


def _layout_features(tree: Forest, node_stats: np.ndarray) -> np.ndarray:
    """Compute bucketed, hashed subtree features from per-node text lengths and role flags."""
    parent = np.where(tree.parent < 0, np.arange(len(tree.parent)), tree.parent)
    subtree_stats = np.vstack((node_stats, node_stats[0] > 0))
    for level in reversed(tree.levels[1:]):
        for stat in subtree_stats:
            np.add.at(stat, parent[level], stat[level])
    chars, link_chars, titles, landmarks, blocks = subtree_stats
    root = parent.copy()
    in_landmark = node_stats[3].copy()
    for level in tree.levels[1:]:
        root[level] = root[parent[level]]
        in_landmark[level] |= in_landmark[parent[level]]
    chars_before, titles_before = (
        sizes_to_offsets(node_stats[row])[:-1] for row in (0, 2)
    )

    def bucketize(part: np.ndarray, total: np.ndarray, n_buckets: int) -> np.ndarray:
        return np.ceil(n_buckets * part / np.maximum(total, 1))

    features = [
        np.log2(1 + chars / np.maximum(blocks, 1)).clip(max=9),
        np.log2(1 + blocks).clip(max=5),
        bucketize(link_chars, chars, 4),
        bucketize(chars - link_chars, (chars - link_chars)[root], 8),
        bucketize(chars_before - chars_before[root], chars[root], 4),
        np.select([titles > 0, titles[parent] > 0, titles[root] > 0], [1, 2, 3])
        + 4 * (titles_before > titles_before[root]),
        np.select([in_landmark > 0, landmarks > 0, landmarks[root] > 0], [1, 2, 3]),
    ]
    codes = np.array(features, np.int64) << 16 | np.arange(len(features))[:, None] << 8
    return (splitmix64((codes | tree.edge_kind).view(np.uint64)) % _N_FEATURES).view(
        np.int64
    )


def _build_forest(pages: Sequence[tuple[Sequence, Sequence]]) -> Forest:
    """Combine featurized pages into a single forest, preserving node order."""
    sizes = [len(node_stats) for node_stats, _ in pages]
    stats = np.array([row for node_stats, _ in pages for row in node_stats], np.int64)
    stats = stats.reshape(-1, len(_NODE_STAT_FIELDS)).T
    parent = np.where(
        stats[0] < 0, -1, stats[0] + np.repeat(sizes_to_offsets(sizes)[:-1], sizes)
    )
    markup = [features for _, page_markup in pages for features in page_markup]
    node_ids = run_ids(np.fromiter(map(len, markup), np.int64))
    markup_ids = np.array(
        [feature for features in markup for feature in features], np.int64
    )
    tree = Forest(parent, stats[1], stats[2], node_ids, markup_ids)
    layout_ids = _layout_features(tree, stats[3:])
    node_ids = np.concatenate(
        (node_ids, np.tile(np.arange(len(parent)), len(layout_ids)))
    )
    return Forest(
        parent, tree.depth, tree.edge_kind, node_ids, np.append(markup_ids, layout_ids)
    )


def _match_runs_to_line(runs: Sequence[tuple[int, str]], line: str) -> list[int]:
    """Return the node indices of the runs that form ``line``, or an empty list on a mismatch."""
    matched = []
    for idx, text in runs:
        if line.startswith(text):
            matched, line = [*matched, idx], line[len(text) :]
    return [] if line else matched


def _find_content_runs(nodes: Sequence[Node], main_text: str) -> Iterator[int]:
    """Align page blocks with the lines of ``main_text``, which may omit some of a block's runs."""
    runs = [
        (idx, node.text.replace(" ", "")) for idx, node in enumerate(nodes) if node.text
    ]
    blocks = [
        list(block) for _, block in groupby(runs, lambda run: nodes[run[0]].block)
    ]
    lines = ["".join(line.split()) for line in main_text.split("\n")]
    block_texts = ["".join(text for _, text in block) for block in blocks]
    matcher = SequenceMatcher(None, block_texts, lines, autojunk=False)
    for _, block_start, block_stop, line_idx, line_stop in matcher.get_opcodes():
        for block in blocks[block_start:block_stop]:
            if line_idx < line_stop and (
                matched := _match_runs_to_line(block, lines[line_idx])
            ):
                yield from matched
                line_idx += 1


def _states(nodes: Sequence[Node], main_text: str) -> list[int]:
    """Return the ground-truth state of each node."""
    has_content = [False] * len(nodes)
    for idx in _find_content_runs(nodes, main_text):
        has_content[idx] = True
    has_boilerplate = [
        bool(node.text) and not content for node, content in zip(nodes, has_content)
    ]
    for idx in reversed(range(1, len(nodes))):
        has_content[nodes[idx].parent] |= has_content[idx]
        has_boilerplate[nodes[idx].parent] |= has_boilerplate[idx]
    return [
        (MIXED if boilerplate else CONTENT) if content else BOILERPLATE
        for content, boilerplate in zip(has_content, has_boilerplate)
    ]


def _parse_nonempty_nodes(html: bytes) -> list[Node]:
    """Parse a page and return its root and every node whose subtree contains text."""
    nodes = parse_page(html.decode(errors="replace"))
    keep_mask = [True] + [bool(node.text) for node in nodes[1:]]
    for idx in reversed(range(1, len(nodes))):
        keep_mask[nodes[idx].parent] |= keep_mask[idx]
    nonempty_nodes, index_map = [], {-1: -1}
    for idx, node in enumerate(nodes):
        if keep_mask[idx]:
            index_map[idx], node.parent = len(nonempty_nodes), index_map[node.parent]
            nonempty_nodes.append(node)
    return nonempty_nodes


def _build_training_example(html: bytes, main_text: bytes) -> tuple:
    nodes = _parse_nonempty_nodes(html)
    return *_featurize_nodes(nodes), _states(nodes, main_text.decode(errors="replace"))


def _extract_batch(
    model: Broadcast, threshold: float, htmls: pa.Array
) -> pa.StructArray:
    texts = []
    for chunk in slice_by_bytes(htmls, _CHUNK_BYTES):
        pages = [_parse_nonempty_nodes(html.as_py()) for html in htmls[chunk]]
        marginals = model.value.marginals(
            _build_forest([_featurize_nodes(nodes) for nodes in pages])
        )
        is_content = iter((marginals.nodes[CONTENT] >= threshold).tolist())
        extracted = [
            join_text_runs(
                [node for node, keep in zip(nodes, is_content) if keep and node.text]
            )
            for nodes in pages
        ]
        texts.append(pa.array(extracted, pa.string()))
    return pa.StructArray.from_arrays([pa.concat_arrays(texts)], ["text"])


def fit_content_model(
    labelled: DataFrame,
    html_col: str = "html",
    text_col: str = "main_text",
    max_pages: int = MAX_TRAINING_PAGES,
) -> TreeModel:
    """Fit the model's potentials on pages labelled with their main text (one block per line).

    At most ``max_pages`` pages are sampled by hash. Parsing and alignment run on the executors, and
    only the features are collected to the driver. Rows with null HTML or text are skipped, while an
    empty text labels a page as having no content. A model fitted on no examples extracts nothing.
    """
    pages = labelled.select(
        col(html_col).alias("html"), col(text_col).alias("text")
    ).dropna()
    pages = (
        pages.withColumn("draw", xxhash64("html", "text"))
        .orderBy("draw")
        .limit(max_pages)
    )
    schema = "outline array<array<long>>, markup array<array<int>>, states array<int>"
    example = apply_scalar_udf(
        _build_training_example, schema, to_utf8("html"), to_utf8("text")
    ).alias("example")
    examples = (
        ensure_parallelism(pages).select("draw", example).toArrow().sort_by("draw")
    )
    examples = examples["example"].to_pylist()
    forest = _build_forest([(page["outline"], page["markup"]) for page in examples])
    states = np.array(
        [state for page in examples for state in page["states"]], np.int64
    )
    n_states = len(STATES)
    edge_weights = np.zeros((n_states, n_states, _N_EDGE_KINDS))
    initial_model = TreeModel(np.zeros((n_states, _N_FEATURES)), edge_weights)
    return initial_model.fitted(forest, states, _WEIGHT_DECAY)


def extract_main_text(
    pages: DataFrame,
    model: TreeModel,
    html_col: str = "html",
    name: str = "text",
    threshold: float = 0.5,
) -> DataFrame:
    """Add a column ``name`` with the text whose content probability is at least ``threshold``.

    The text has one block per line. Pages are not shuffled. Malformed, deeply nested and very long
    HTML is supported. A null or empty page yields an empty string, and duplicate pages are kept.
    """
    if model.edge_weights.shape[-1] != _N_EDGE_KINDS:
        raise ValueError(
            "the content model knows no inline elements and must be trained again"
        )
    model_bc = pages.sparkSession.sparkContext.broadcast(model)
    extracted = apply_batch_udf(
        partial(_extract_batch, model_bc, threshold), "text string", to_utf8(html_col)
    )
    return ensure_parallelism(pages).withColumn(name, extracted["text"])
