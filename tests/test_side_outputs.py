"""Tests that job side outputs are readable and complete."""

import numpy as np
import pytest

from tagloom.jobs import tagging
from tagloom.plans import inputs, logs, vocabularies
from tests import brute_force
from tests.brute_force import ReferenceModel
from tests.support import latest_output, records, read_input_rows, collect_sorted


def _ids(spark, output_dir, name, column):
    return {
        row[column]
        for row in records(spark.read.parquet(f"{output_dir}/quarantine/{name}"))
    }


def test_tagged_lines_output_contains_all_lines_and_tags(spark, odd_dir, tmp_path):
    source = f"{odd_dir}/documents.parquet"
    tagging.tag_documents(spark, source, inputs.bi_tagger(odd_dir), str(tmp_path))
    model = ReferenceModel(odd_dir, "bi_tagger")
    df = spark.read.parquet(f"{tmp_path}/tagged_lines")
    texts = {
        row["doc_id"]: row["text"] for row in read_input_rows(odd_dir, "documents")
    }
    assert df.count() == sum(
        text.count("\n") + 1 for text in texts.values() if text is not None
    )
    for row in records(df):
        words = brute_force.cut_and_lower(
            texts[row["doc_id"]].split("\n")[row["line_no"]]
        )
        assert (row["tokens"], row["tags"]) == (
            words,
            model.tags(words) if words else [],
        )


def test_sentences_with_out_of_vocabulary_words_or_tags_are_quarantined(spark, odd_dir):
    annotated = read_input_rows(odd_dir, "tagged_sentences")
    vocab = {
        w
        for row in annotated
        if row["split_name"] == "train"
        for w in row["tokens"] or ()
    }
    expected = {
        row["sentence_id"] for row in annotated if set(row["tokens"] or ()) - vocab
    }
    vocabularies.encode_strict(spark, odd_dir)
    output_dir = latest_output(spark, "strict-encoding")
    assert (
        _ids(spark, output_dir, "rejected_sentences", "sentence_id")
        == expected
        != set()
    )

    encoded_keys = {
        row["sentence_key"] for row in records(vocabularies.encode_tags(spark, odd_dir))
    }
    expected = set(brute_force.token_sentences(odd_dir)) - encoded_keys
    output_dir = latest_output(spark, "tag-encoding")
    assert (
        _ids(spark, output_dir, "rejected_sentences", "sentence_key")
        == expected
        != set()
    )


def test_rows_with_mismatched_array_lengths_are_quarantined(spark, odd_dir, tmp_path):
    source = f"{odd_dir}/tagged_sentences.parquet"
    tagging.compare_tags(spark, source, inputs.bi_tagger(odd_dir), str(tmp_path))
    valid_ids = {sentence[0] for sentence in brute_force.annotated_sentences(odd_dir)}
    expected = {
        row["sentence_id"] for row in read_input_rows(odd_dir, "tagged_sentences")
    } - valid_ids
    assert (
        _ids(spark, tmp_path, "rejected_sentences", "sentence_id") == expected != set()
    )

    logs.flatten_unpadded(spark, odd_dir)
    expected = set()
    for row in read_input_rows(odd_dir, "scored_sentences"):
        arrays = row["word_nos"], row["gold_nos"], row["logits"]
        if None in arrays or len(set(map(len, arrays))) > 1:
            expected.add(row["score_id"])
    output_dir = latest_output(spark, "flattened-scores")
    assert (
        _ids(spark, output_dir, "malformed_sentences", "score_id") == expected != set()
    )
