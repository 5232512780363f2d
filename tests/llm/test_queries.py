"""The built-in queries match their SQL equivalents or reference implementations."""

import os
import zlib
from collections import Counter

import numpy as np
import pytest
from tokenizers import Tokenizer

from tagloom.llm import queries, queries_sql
from tests.support import assert_rows, records, run_sql, read_input_rows


@pytest.mark.parametrize(
    ("query", "sql"),
    [
        (queries.benchmark_contamination, queries_sql.BENCHMARK_CONTAMINATION),
        (queries.deduplicated_lines, queries_sql.DEDUPLICATED_LINES),
        (queries.benchmark_search_results, queries_sql.BENCHMARK_SEARCH_RESULTS),
    ],
    ids=["contamination", "lines", "search"],
)
def test_query_matches_reference_sql(spark, medium_dir, query, sql):
    actual_df, (columns, expected) = query(spark, medium_dir), run_sql(medium_dir, sql)
    assert actual_df.columns == columns
    assert_rows(actual_df, expected)


@pytest.fixture(scope="module")
def token_ids(small_dir):
    tokenizer = Tokenizer.from_file(
        os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    )
    return {
        row["doc_id"]: tokenizer.encode(row["text"] or "", add_special_tokens=False).ids
        for row in read_input_rows(small_dir, "documents")
    }


def test_token_counts_match_whole_document_tokenization(spark, small_dir, token_ids):
    actual_df = queries.sentence_token_counts(spark, small_dir).select(
        "doc_id", "n_tokens"
    )
    assert_rows(actual_df, [(doc_id, len(ids)) for doc_id, ids in token_ids.items()])


def test_packed_pieces_cover_every_token_once_without_gaps(spark, small_dir, token_ids):
    rows = records(queries.packed_pieces(spark, small_dir))
    doc_offsets = Counter()
    sequence_offsets = Counter()
    for row in sorted(rows, key=lambda row: row["piece"]):
        ids = [*token_ids[row["doc_id"]], 2][row["start"] :][: row["length"]]
        assert row["start"] == doc_offsets[row["doc_id"]]
        assert row["ids_crc32"] == zlib.crc32(np.array(ids, "<u4").tobytes())
        doc_offsets[row["doc_id"]] += row["length"]
    assert doc_offsets == {doc_id: len(ids) + 1 for doc_id, ids in token_ids.items()}
    for row in sorted(rows, key=lambda row: row["offset"]):
        assert row["offset"] == sequence_offsets[row["sequence_id"]]
        sequence_offsets[row["sequence_id"]] += row["length"]
    assert max(sequence_offsets.values()) <= 1024
