"""Tests for evaluation and inference using only saved model directories."""

import numpy as np
import pytest

from tagloom.functions.token_rules import TokenRules
from tagloom.plans import checkpoints, corpus, evaluation, files_sql, inference
from tagloom.sources.tables import read_table
from tests import brute_force
from tests.brute_force import ReferenceModel
from tests.support import assert_rows, records, run_sql, table, collect_sorted


def _reference_tagger_metrics(model, sentences):
    words = [word for sentence, _ in sentences for word in sentence]
    losses = [loss for sentence in sentences for loss in model.tag_losses(*sentence)]
    correct = [
        a == b
        for sentence, gold in sentences
        for a, b in zip(model.tags(sentence), gold)
    ]
    return (
        len(words),
        sum(map(model.is_unknown, words)),
        np.mean(losses),
        np.mean(correct),
        None,
    )


def test_evaluates_valid_models_and_rejects_corrupt_models(spark, odd_dir):
    actual = {
        row[0]: row[1:]
        for row in collect_sorted(evaluation.evaluate_saved_models_job(spark, odd_dir))
    }
    validation_rows = records(checkpoints.validate_checkpoints(spark, odd_dir))
    corrupt_models = {
        row["model_name"] for row in validation_rows if row["verdict"] != "ok"
    }
    assert set(actual) == {row["model_name"] for row in validation_rows}
    rejected_models = {
        name for name, row in actual.items() if row[1:] == (False, *[None] * 5)
    }
    assert rejected_models == corrupt_models != set()

    sentences = list(brute_force.token_sentences(odd_dir).values())
    test_sentences = sentences[int(len(sentences) * 0.81) :]
    expected = _reference_tagger_metrics(
        ReferenceModel(odd_dir, "csv_tagger"), test_sentences
    )
    assert actual["csv_tagger"] == pytest.approx(("one_way", True, *expected))

    _, corpus_rows = run_sql(odd_dir, files_sql.READ_TAGGED_CORPUS)
    test_sentences = [
        ([w.lower() for w in row[5]], row[7])
        for row in corpus_rows
        if row[4] and row[2] == "test"
    ]
    expected = _reference_tagger_metrics(
        ReferenceModel(odd_dir, "bi_tagger"), test_sentences
    )
    assert actual["bi_tagger"] == pytest.approx(("bidirectional", True, *expected))

    model = ReferenceModel(odd_dir, "word_lm")
    lanes = brute_force.lanes(brute_force.token_streams(odd_dir)["test"])
    targets = [word for lane in lanes for word in lane[1:]]
    loss = np.mean([model.next_word_losses(lane) for lane in lanes])
    expected = (
        len(targets),
        sum(map(model.is_unknown, targets)),
        loss,
        None,
        np.exp(loss),
    )
    assert actual["word_lm"] == pytest.approx(("language", True, *expected))


def test_token_rules(spark, odd_dir):
    # The email addresses are synthetic test data.
    cases = {
        "(\"Hr. won'k,\" sho's...)": "( \" Hr. wo n'k , \" sho 's ... )",
        "'titu, 'ul' hr. ... 12klm. klm": "'t itu , ' ul ' hr . ... 12 klm . klm",
        "a-b@c-d.invalid, sho-ul 1-2 -ta": "a-b@c-d.invalid , sho - ul 1-2 -ta",
        "\x1f<unk> " + "(" * 2000 + "ul": "<unk> " + "( " * 2000 + "ul",
        "": "",
    }
    tokenizer = TokenRules.of(read_table(spark, odd_dir, "token_rules"))
    texts_df = table(spark, "text string", zip([*cases, None]))
    expected = {text: tokens.split() for text, tokens in cases.items()} | {None: None}
    assert dict(texts_df.select("text", tokenizer("text")).collect()) == expected


def test_request_tokenization_preserves_non_whitespace_characters(spark, odd_dir):
    requests = {
        row["request_id"]: row
        for row in records(read_table(spark, odd_dir, "tag_requests"))
    }
    rows = records(corpus.linguistic_tokenize(spark, odd_dir))
    assert len(rows) == len(requests)
    for row in rows:
        request = requests[row["request_id"]]
        if request["tokens"] is None:
            assert "".join(row["tokens"]) == "".join(
                (request["raw_text"] or "").split()
            )
        else:
            assert row["tokens"] == request["tokens"]


def test_text_files_are_tagged_line_by_line(spark, odd_dir):
    model = ReferenceModel(odd_dir, "bi_tagger")
    tokenizer = TokenRules.of(read_table(spark, odd_dir, "token_rules"))
    _, lines = run_sql(odd_dir, files_sql.READ_TEXT_CORPUS)
    lines = table(spark, "file string, line_no long, text string", lines)
    expected = []
    for *line_key, tokens in collect_sorted(
        lines.withColumn("text", tokenizer("text"))
    ):
        if words := [token.lower() for token in tokens]:
            tagged = zip(words, model.tags(words), map(model.is_unknown, words))
            expected += [(*line_key, pos, *token) for pos, token in enumerate(tagged)]
    assert_rows(inference.tag_text_files_job(spark, odd_dir), expected)
