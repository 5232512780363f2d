"""Tests for line deduplication, which keeps a line only in the first document containing it."""

import math
import random
from collections import Counter

from tagloom.llm.line_dedup import apply_bitmaps, build_keep_bitmaps
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    preserves_extra_columns,
    documents,
    generate_prose,
)
from tests.support import records


def _reference_line_dedup(rows):
    def normalize(line):
        return line.encode().strip().lower().decode()

    first_doc_ids = {}
    for doc_id, text in sorted(
        rows, key=lambda row: math.inf if row[0] is None else row[0]
    ):
        lines = (text or "").split("\n")
        kept_lines = [
            x
            for x in lines
            if len(normalize(x)) < 10
            or first_doc_ids.setdefault(normalize(x), doc_id) == doc_id
        ]
        yield doc_id, text if kept_lines == lines else "\n".join(kept_lines), len(
            lines
        ), len(lines) - len(kept_lines)


def test_dedup_matches_reference_on_edge_cases_and_frequent_lines(spark, configure):
    configure("spark.sql.execution.arrow.maxRecordsPerBatch", 7)
    rng = random.Random(0)
    common = [
        "Accept all cookies",
        " ACCEPT all cookies\t\r",
        "ééééééééé",
        "éééééééééé",
    ]
    common += [
        "ÉÉÉÉÉÉÉÉÉÉ",
        "\N{NO-BREAK SPACE}Accept all cookies",
        "",
        generate_prose(1, 30),
        generate_prose(3, 30),
    ]
    rows = [
        (n, "\n".join(rng.choices([*common, generate_prose(n, 5)], k=6)))
        for n in range(10, 200)
    ]
    rows += [*EDGE_CASE_ROWS, (300, "\n".join([common[0], "short"] * 3000))]
    docs = documents(spark, rows)
    actual = records(apply_bitmaps(docs, build_keep_bitmaps(docs), with_counts=True))
    assert preserves_extra_columns(actual)
    assert Counter(
        (row["doc_id"], row["text"], row["n_lines"], row["n_dropped"]) for row in actual
    ) == Counter(_reference_line_dedup(rows))


def test_keep_bitmap_is_run_length_encoded(spark):
    lines = ["own"] * 500 + ["a shared line"] * 2 + ["own"] * 300 + ["a shared line"]
    docs = documents(
        spark, [(1, "a shared line\na shared line"), (2, "\n".join(lines))]
    )
    assert {
        row["doc_id"]: row["keep_bitmap"] for row in records(build_keep_bitmaps(docs))
    } == {
        1: [{"start": 0, "length": 2}],
        2: [{"start": 0, "length": 500}, {"start": 502, "length": 300}],
    }


def test_empty_table(spark):
    docs = documents(spark, [])
    deduped_df = apply_bitmaps(docs, build_keep_bitmaps(docs))
    assert records(deduped_df) == [] and deduped_df.columns == docs.columns
