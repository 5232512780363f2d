"""Count the tokens in each field or section of a document.

Encoding sections separately gives counts that do not add up to the document total, because tokens
can cross section boundaries. Instead, each document is encoded once, its tokens' character spans
are joined with the section spans, and a rule assigns each token that overlaps several sections:

- ``majority``: the section that contains most of the token's characters;
- ``first``: the section that contains the earliest of them;
- ``last``: the section that contains the latest of them.

Ties go to the section that is listed first.
"""

from __future__ import annotations

import os
import re
from collections.abc import Iterator, Sequence
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    concat_ws,
    length,
    lit,
    make_valid_utf8,
    struct,
)

from tagloom.llm.arrays import sizes_to_offsets, positions_in_runs, run_ids
from tagloom.llm.columns import (
    apply_batch_udf,
    ensure_parallelism,
    to_utf8,
    with_struct_fields,
)
from tagloom.llm.tokenizing import broadcast_encoder

LINES = re.compile(r"(?P<line>[^\n]*\n|[^\n]+)")
SENTENCES = re.compile(
    r"(?P<sentence>(?=.)(?:[^.!?\n]+|[.!?](?=\S))*[.!?]?\s*)", re.DOTALL
)

# Each rule scores a token-section overlap from its start and stop. The highest score wins.
RULES = {
    "majority": lambda start, stop: stop - start,
    "first": lambda start, stop: -start,
    "last": lambda start, stop: stop,
}

_SECTIONS_TYPE = "array<struct<name: string, start: int, stop: int>>"
_COUNTS_SCHEMA = (
    "n_tokens long, n_crossing long, n_unassigned long,"
    " sections array<struct<name: string, start: int, stop: int, n_tokens: int>>"
)


def _allocate_tokens(
    token_starts: np.ndarray, token_stops: np.ndarray, spans: np.ndarray, rule: str
) -> tuple[np.ndarray, int]:
    """Return the token count per span and the number of tokens that overlap several spans."""
    starts, stops = spans.T
    first_tokens = np.searchsorted(token_stops, starts, "right")
    n_overlaps = np.where(
        stops > starts, np.searchsorted(token_starts, stops) - first_tokens, 0
    )
    span_idx = run_ids(n_overlaps)
    token_idx = first_tokens[span_idx] + positions_in_runs(n_overlaps)

    is_crossing = np.bincount(token_idx, minlength=len(token_starts)) > 1
    span_idx = span_idx[is_crossing[token_idx]]
    token_idx = token_idx[is_crossing[token_idx]]
    scores = RULES[rule](
        np.maximum(token_starts[token_idx], starts[span_idx]),
        np.minimum(token_stops[token_idx], stops[span_idx]),
    )
    order = np.lexsort((span_idx, -scores, token_idx))
    rejected_spans = span_idx[order][np.diff(token_idx[order], prepend=-1) == 0]
    return n_overlaps - np.bincount(rejected_spans, minlength=len(spans)), int(
        is_crossing.sum()
    )


def _match_sections(
    pattern: re.Pattern, texts: pa.Array
) -> Iterator[tuple[list, list]]:
    for text in texts:
        matches = list(pattern.finditer(text.as_py().decode()))
        yield [match.lastgroup for match in matches], [
            match.span() for match in matches
        ]


def _listed(sections: pa.Array) -> Iterator[tuple[list, list]]:
    for doc_sections in sections:
        non_null = [section for section in doc_sections.as_py() or () if section]
        spans = [(section["start"], section["stop"]) for section in non_null]
        yield [section["name"] for section in non_null], [
            (0, 0) if None in s else s for s in spans
        ]


def _count(
    encoder: Broadcast, rule: str, texts: pa.Array, sections: pa.Array | re.Pattern
) -> pa.StructArray:
    sections_per_doc = (
        _match_sections(sections, texts)
        if isinstance(sections, re.Pattern)
        else _listed(sections)
    )
    totals, all_names, tables = [], [], []
    for (starts, stops), (names, spans) in zip(
        encoder.value.spans(texts), sections_per_doc
    ):
        spans = np.array(spans, np.int32).reshape(-1, 2)
        counts, n_crossing = _allocate_tokens(starts, stops, spans, rule)
        totals.append((len(starts), n_crossing, len(starts) - counts.sum()))
        all_names += names
        tables.append(np.column_stack((spans, counts.astype(np.int32))))
    section_structs = pa.StructArray.from_arrays(
        [pa.array(all_names, pa.string()), *np.concatenate(tables).T],
        ["name", "start", "stop", "n_tokens"],
    )
    section_lists = pa.ListArray.from_arrays(
        sizes_to_offsets(list(map(len, tables))), section_structs
    )
    return pa.StructArray.from_arrays(
        [*np.array(totals, np.int64).T, section_lists],
        ["n_tokens", "n_crossing", "n_unassigned", "sections"],
    )


def count_section_tokens(
    docs: DataFrame,
    sections: Column | re.Pattern = SENTENCES,
    text_col: Column | str = "text",
    rule: str = "majority",
    tokenizer_path: str | os.PathLike | None = None,
) -> DataFrame:
    """Count the tokens in each section of each document, without a shuffle.

    ``sections`` is an array column of (name, start, stop) in code points, or a pattern whose
    matches are the sections, named after their capture group. Adds the columns ``n_tokens``;
    ``sections``, each with its own ``n_tokens``; ``n_crossing``, the tokens that overlap several
    sections and are assigned by ``rule``; and ``n_unassigned``, those outside all sections. The
    section counts and ``n_unassigned`` always add up to ``n_tokens``.

    Sections may overlap, leave gaps and come in any order. A section that is empty, reversed,
    outside the text or has a null bound gets no tokens. Null sections are skipped, and a null array
    is treated as empty. A null text has no tokens. Duplicate documents are preserved, and empty
    input produces empty output.
    """
    if rule not in RULES:
        raise ValueError(f"rule must be one of {', '.join(RULES)}")
    count_fn = partial(
        _count, broadcast_encoder(docs.sparkSession, tokenizer_path), rule
    )
    text = to_utf8(make_valid_utf8(text_col))
    if isinstance(sections, re.Pattern):
        counts = apply_batch_udf(
            partial(count_fn, sections=sections), _COUNTS_SCHEMA, text
        )
    else:
        counts = apply_batch_udf(
            count_fn, _COUNTS_SCHEMA, text, sections.cast(_SECTIONS_TYPE)
        )
    return with_struct_fields(ensure_parallelism(docs), counts)


def count_field_tokens(
    df: DataFrame,
    fields: Sequence[str],
    separator: str = "\n",
    rule: str = "majority",
    tokenizer_path: str | os.PathLike | None = None,
) -> DataFrame:
    """Concatenate the ``fields`` columns into one document and count the tokens in each field.

    Each field becomes a section for :func:`count_section_tokens`, with nulls treated as empty.
    Tokens that fall entirely within a separator are unassigned.
    """
    values = [coalesce(col(field).cast("string"), lit("")) for field in fields]
    spans, start = [], lit(0)
    for field, value in zip(fields, values):
        stop = start + length(value)
        spans.append(
            struct(lit(field).alias("name"), start.alias("start"), stop.alias("stop"))
        )
        start = stop + len(separator)
    text = concat_ws(separator, *values)
    return count_section_tokens(df, array(*spans), text, rule, tokenizer_path)
