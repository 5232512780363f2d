"""Tests that inference and evaluation queries match a token-by-token reference implementation."""

import math
from collections import Counter, defaultdict

import numpy as np
import pytest

from tagloom.plans import evaluation, inference, streams
from tests import brute_force
from tests.brute_force import ReferenceModel
from tests.support import assert_rows, records, read_input_rows, collect_sorted


@pytest.fixture(params=["odd_dir", "small_dir"])
def data_dir(request):
    return request.getfixturevalue(request.param)


def _reference_tag_comparisons(data_dir):
    model = ReferenceModel(data_dir, "bi_tagger")
    return [
        (sentence_id, split, pos, *token)
        for sentence_id, split, words, tags in brute_force.annotated_sentences(data_dir)
        for pos, token in enumerate(zip(words, model.tags(words), tags))
    ]


def _mean(values):
    return float(np.mean(values)) if len(values) else None


def _loss_and_perplexity(losses):
    return (_mean(losses), math.exp(_mean(losses))) if losses else (None, None)


def test_restored_tagger_scores_every_token(spark, data_dir):
    model = ReferenceModel(data_dir, "csv_tagger")
    expected = []
    for key, (words, tags) in brute_force.token_sentences(data_dir).items():
        for pos, (word, tag, log_probs) in enumerate(
            zip(words, tags, model.log_probs(words))
        ):
            gold_log_prob = (
                log_probs[model.classes.index(tag)] if tag in model.classes else None
            )
            expected.append(
                (
                    key,
                    pos,
                    word,
                    tag,
                    model.classes[log_probs.argmax()],
                    log_probs.max(),
                    gold_log_prob,
                )
            )
    assert_rows(inference.restore_and_score_job(spark, data_dir), expected)


def test_score_tags_returns_log_probs_for_all_tags(spark, odd_dir):
    model = ReferenceModel(odd_dir, "bi_tagger")
    expected = []
    for row in read_input_rows(odd_dir, "tagged_sentences"):
        words = [token.lower() for token in row["tokens"] or ()]
        scores = zip(words, model.log_probs(words).tolist())
        expected += [
            (row["sentence_id"], pos, *token) for pos, token in enumerate(scores)
        ]
    assert_rows(inference.score_tags(spark, odd_dir), expected)


def test_requests_are_deduplicated_and_tagged(spark, data_dir):
    model = ReferenceModel(data_dir, "bi_tagger")
    expected = [
        (request_id, words, model.tags(words), list(filter(model.is_unknown, words)))
        for request_id, words in brute_force.request_words(data_dir).items()
    ]
    assert_rows(inference.tag_sentences(spark, data_dir), expected)


def test_streaming_requests_are_deduplicated_and_tagged(spark, odd_dir):
    model = ReferenceModel(odd_dir, "bi_tagger")
    expected = [
        (request_id, pos, *token)
        for request_id, words in brute_force.request_words(odd_dir).items()
        for pos, token in enumerate(zip(words, model.tags(words)))
    ]
    assert_rows(streams.stream_tag_requests(spark, odd_dir), expected)


def test_document_tag_counts_use_per_line_tagging(spark, odd_dir):
    model = ReferenceModel(odd_dir, "bi_tagger")
    unknown_flags = defaultdict(list)
    for row in read_input_rows(odd_dir, "documents"):
        for words in map(brute_force.cut_and_lower, (row["text"] or "").split("\n")):
            for word, tag in zip(words, model.tags(words)):
                unknown_flags[row["doc_id"], tag].append(model.is_unknown(word))
    expected = [(*key, len(flags), sum(flags)) for key, flags in unknown_flags.items()]
    assert_rows(inference.tag_documents(spark, odd_dir), expected)


def test_compares_predicted_and_gold_tags(spark, data_dir):
    expected = [
        (sentence_id, pos, word, predicted, gold, predicted == gold)
        for sentence_id, _, pos, word, predicted, gold in _reference_tag_comparisons(
            data_dir
        )
    ]
    assert_rows(evaluation.compare_tags(spark, data_dir), expected)


def test_tagger_accuracy_and_loss(spark, data_dir):
    model = ReferenceModel(data_dir, "bi_tagger")
    sentences_by_split = defaultdict(list)
    expected = []
    for _, split, words, tags in brute_force.annotated_sentences(data_dir):
        sentences_by_split[split].append((words, tags))
    for split, sentences in sentences_by_split.items():
        matches = [
            p == g for words, tags in sentences for p, g in zip(model.tags(words), tags)
        ]
        losses = [
            loss for sentence in sentences for loss in model.tag_losses(*sentence)
        ]
        counts = len(sentences), len(matches), len(matches) - len(losses)
        expected.append((split, *counts, _mean(matches), _mean(losses)))
    assert_rows(evaluation.evaluate_tagger(spark, data_dir), expected)


def test_tagger_batch_averaged_metrics(spark, odd_dir):
    model = ReferenceModel(odd_dir, "bi_tagger")
    metrics_by_split = defaultdict(list)
    sorted_sentences = sorted(
        brute_force.annotated_sentences(odd_dir), key=lambda row: (len(row[2]), row[0])
    )
    for split in ("train", "valid", "test"):
        sentences = [row[2:] for row in sorted_sentences if row[1] == split]
        for batch in (
            sentences[start : start + 128] for start in range(0, len(sentences), 128)
        ):
            losses = [
                loss for sentence in batch for loss in model.tag_losses(*sentence)
            ]
            matches = [
                p == g for words, tags in batch for p, g in zip(model.tags(words), tags)
            ]
            metrics_by_split[split].append((sum(matches) / len(losses), _mean(losses)))
    expected = [
        (split, len(metrics), *np.mean(metrics, axis=0))
        for split, metrics in metrics_by_split.items()
    ]
    assert_rows(evaluation.evaluate_tagger_by_batch(spark, odd_dir), expected)


def test_tag_confusion_matrix(spark, data_dir):
    tokens = _reference_tag_comparisons(data_dir)
    pair_counts = Counter(
        (split, gold, predicted) for _, split, _, _, predicted, gold in tokens
    )
    gold_counts = Counter((split, gold) for _, split, _, _, _, gold in tokens)
    expected = [
        (*pair, n, n / gold_counts[pair[:2]]) for pair, n in pair_counts.items()
    ]
    assert_rows(evaluation.tag_confusion(spark, data_dir), expected)


def test_accuracy_by_word_frequency(spark, data_dir):
    model = ReferenceModel(data_dir, "bi_tagger")
    matches_by_group = defaultdict(list)
    train_rows = [
        row
        for row in read_input_rows(data_dir, "tagged_sentences")
        if row["split_name"] == "train"
    ]
    counts = Counter(word.lower() for row in train_rows for word in row["tokens"] or ())
    for _, split, _, word, predicted, gold in _reference_tag_comparisons(data_dir):
        bucket = max(
            min_count
            for min_count in (0, 1, 2, 10, 100, 1000)
            if min_count <= counts[word]
        )
        matches_by_group[split, model.is_unknown(word), bucket].append(
            predicted == gold
        )
    expected = [
        (*key, len(matches), sum(matches), _mean(matches))
        for key, matches in matches_by_group.items()
    ]
    assert_rows(evaluation.accuracy_by_word_frequency(spark, data_dir), expected)


def test_most_mistagged_words(spark, data_dir):
    model = ReferenceModel(data_dir, "csv_tagger")
    grouped_predictions = defaultdict(list)
    errors_by_tag = defaultdict(list)
    for words, tags in brute_force.token_sentences(data_dir).values():
        for word, gold, predicted in zip(words, tags, model.tags(words)):
            grouped_predictions[gold, word].append(predicted)
    for (gold, word), predictions in grouped_predictions.items():
        if errors := [tag for tag in predictions if tag != gold]:
            most_common_error = min(errors, key=lambda tag: (-errors.count(tag), tag))
            errors_by_tag[gold].append(
                (word, len(predictions), len(errors), most_common_error)
            )
    expected = [
        (gold, rank_no, *entry)
        for gold, entries in errors_by_tag.items()
        for rank_no, entry in enumerate(
            sorted(entries, key=lambda e: (-e[2], e[0]))[:10], 1
        )
    ]
    assert_rows(evaluation.most_mistagged_words(spark, data_dir), expected)


def test_tagger_metrics_with_and_without_context(spark, data_dir):
    model = ReferenceModel(data_dir, "csv_tagger")
    expected = []
    sentences = list(brute_force.token_sentences(data_dir).values())
    n_train = int(len(sentences) * 0.81)
    for split, full_sentences in [
        ("train", sentences[:n_train]),
        ("test", sentences[n_train:]),
    ]:
        single_tokens = [
            ([word], [tag])
            for words, tags in full_sentences
            for word, tag in zip(words, tags)
        ]
        for with_context, examples in [(True, full_sentences), (False, single_tokens)]:
            matches = [
                p == g
                for words, tags in examples
                for p, g in zip(model.tags(words), tags)
            ]
            losses = [
                loss for example in examples for loss in model.tag_losses(*example)
            ]
            expected.append(
                (split, with_context, len(matches), _mean(matches), _mean(losses))
            )
    assert_rows(evaluation.context_effect(spark, data_dir), expected)


def test_sampled_accuracy_is_within_tolerance_and_deterministic(spark, medium_dir):
    exact_metrics = {
        row["split_name"]: row
        for row in records(evaluation.evaluate_tagger(spark, medium_dir))
    }
    estimates = collect_sorted(evaluation.sampled_accuracy(spark, medium_dir))
    assert len(estimates) == len(exact_metrics)
    for split, n_sentences, n_sampled, accuracy in estimates:
        assert n_sentences == exact_metrics[split]["n_sentences"]
        assert abs(n_sampled - n_sentences / 10) <= 1.5 * math.sqrt(n_sentences) + 2
        assert abs(accuracy - exact_metrics[split]["accuracy"]) <= 1 / math.sqrt(
            n_sampled
        )
    assert estimates == collect_sorted(evaluation.sampled_accuracy(spark, medium_dir))


def test_line_perplexity(spark, data_dir):
    model = ReferenceModel(data_dir, "word_lm")
    expected = []
    for row in read_input_rows(data_dir, "corpus_lines"):
        losses = model.next_word_losses(["<eos>", *row["line_text"].split(), "<eos>"])
        expected.append((row["line_id"], len(losses), *_loss_and_perplexity(losses)))
    assert_rows(inference.line_perplexity(spark, data_dir), expected)


def test_next_word_predictions(spark, data_dir):
    model = ReferenceModel(data_dir, "word_lm")
    expected = []
    for row in read_input_rows(data_dir, "corpus_lines"):
        probs = np.exp(model.log_probs(["<eos>", *row["line_text"].split()])[-1])
        for rank_no, word_id in enumerate(np.argsort(-probs, kind="stable")[:5], 1):
            expected.append(
                (row["line_id"], rank_no, model.classes[word_id], probs[word_id])
            )
    assert_rows(inference.next_word_predictions(spark, data_dir), expected)


def test_language_model_loss_over_contiguous_sequences(spark, data_dir):
    model = ReferenceModel(data_dir, "word_lm")
    expected = []
    for split, stream in brute_force.token_streams(data_dir).items():
        sequences = brute_force.lanes(stream)
        losses = [
            loss for sequence in sequences for loss in model.next_word_losses(sequence)
        ]
        n_unknown = sum(
            model.is_unknown(word) for sequence in sequences for word in sequence[1:]
        )
        expected.append((split, len(losses), n_unknown, *_loss_and_perplexity(losses)))
    assert_rows(evaluation.evaluate_language_model(spark, data_dir), expected)


def test_streaming_loss_matches_whole_file_loss(spark, odd_dir):
    model = ReferenceModel(odd_dir, "word_lm")
    expected = []
    line_counts = Counter(
        row["file_name"] for row in read_input_rows(odd_dir, "corpus_lines")
    )
    for name, stream in brute_force.token_streams(odd_dir, by="file_name").items():
        losses = model.next_word_losses(stream)
        expected.append(
            (name, line_counts[name], len(losses), *_loss_and_perplexity(losses))
        )
    assert_rows(streams.stream_language_model_loss(spark, odd_dir), expected)


def test_generated_text_follows_model_distribution(spark, data_dir):
    model = ReferenceModel(data_dir, "word_lm")
    samples = defaultdict(list)
    generated_rows = collect_sorted(inference.generate_text(spark, data_dir))
    for sample_id, *step in generated_rows:
        samples[sample_id].append(step)
    requested_lengths = {
        row["sample_id"]: 200 if row["n_words"] is None else row["n_words"]
        for row in read_input_rows(data_dir, "sample_requests")
    }
    assert {k: len(steps) for k, steps in samples.items()} == {
        k: n for k, n in requested_lengths.items() if n > 0
    }

    expected_counts = np.zeros(len(model.classes))
    for steps in samples.values():
        positions, start_words, words, log_probs = zip(*steps)
        assert list(positions) == list(range(len(steps))) and len(set(start_words)) == 1
        text = [start_words[0], *words]
        assert np.allclose(
            log_probs, np.negative(model.next_word_losses(text)), atol=1e-9
        )
        expected_counts += np.exp(model.log_probs(text[:-1])).sum(axis=0)
    counts = np.bincount(
        [model.id_of(row[3]) for row in generated_rows], minlength=len(model.classes)
    )
    assert (abs(counts - expected_counts) <= 6 * np.sqrt(expected_counts) + 6).all()
    prefixes = [tuple(step[2] for step in steps[:30]) for steps in samples.values()]
    assert len(set(prefixes)) == len(prefixes)
