"""Tests for vocabularies, lookup joins, encoding and embeddings."""

import numpy as np
import pytest
from pyspark.errors import SparkRuntimeException
from pyspark.sql.functions import spark_partition_id

from tagloom.operators import encoding, vocabulary
from tagloom.operators.lookup import BROADCAST_SETTING, lookup
from tagloom.operators.tokens import lowercase_tokens, explode_tokens
from tagloom.plans import (
    examples,
    examples_sql,
    files_sql,
    vocabularies,
    vocabularies_sql,
)
from tests.support import (
    assert_rows,
    physical_plan,
    records,
    run_sql,
    table,
    collect_sorted,
)


@pytest.fixture
def corpus(spark):
    rows = [
        (0, "The cat saw the moon", "D N V D N"),
        (1, "Nobody sang that song", "N V D N"),
    ]
    tokenized_rows = [(n, words.split(), tags.split()) for n, words, tags in rows]
    return table(
        spark, "id long, tokens array<string>, tags array<string>", tokenized_rows
    )


@pytest.fixture
def first_seen(corpus):
    return vocabulary.first_seen_vocab(
        explode_tokens(corpus, ["id"], word="tokens"), ["id", "pos"]
    )


def test_strict_encoding_round_trip(corpus, first_seen):
    encoded = encoding.encode_strict(corpus, ["id"], first_seen, fail_on_unseen=True)
    assert collect_sorted(encoded) == [
        (0, [0, 1, 2, 3, 4], 0, None),
        (1, [5, 6, 7, 8], 0, None),
    ]
    entries = first_seen.selectExpr("word_id AS entry_no", "word AS entry_text")
    decoded = encoding.decode_ids(encoded, ["id"], {"word_ids": entries})
    assert collect_sorted(decoded.drop("n_bad")) == collect_sorted(corpus.drop("tags"))


def test_strict_encoding_raises_on_out_of_vocabulary_word(spark, first_seen):
    sentences = table(
        spark, "id long, tokens array<string>", [(0, []), (1, ["the", "comet"])]
    )
    with pytest.raises(SparkRuntimeException, match="not in the vocabulary: comet"):
        encoding.encode_strict(
            sentences, ["id"], first_seen, fail_on_unseen=True
        ).collect()


def test_rare_words_map_to_unknown(corpus):
    lowercased = lowercase_tokens(corpus)
    vocab = vocabulary.frequency_vocab(lowercased)
    assert collect_sorted(vocab) == [("<pad>", 1, 0), ("<unk>", 0, 0), ("the", 2, 2)]
    assert collect_sorted(encoding.unknown_tokens(lowercased, ["id"], vocab))[0] == (
        0,
        ["cat", "saw", "moon"],
    )


def test_tags_are_encoded_by_tagset_index(corpus):
    encoded = encoding.encode_tags(corpus, "tags", ["D", "N", "V"])
    assert collect_sorted(encoded.select("tag_ids")) == [
        ([0, 1, 2, 0, 1],),
        ([1, 2, 0, 1],),
    ]
    with pytest.raises(SparkRuntimeException, match="not in the tagset: V"):
        encoding.encode_tags(corpus, "tags", ["D", "N"]).collect()


def test_large_lookup_uses_sort_merge_join_without_skew(spark, configure):
    word_expr = "array('w1', IF(id % 2 = 0, 'unlisted', NULL), 'w' || id)[id % 3]"
    skewed_df = spark.range(0, 24_000, numPartitions=8).selectExpr(
        "id", f"{word_expr} AS word"
    )
    vocab = spark.range(20_000).selectExpr("'w' || id AS word", "id AS word_id")
    expected = collect_sorted(lookup(skewed_df, vocab, "word"))
    configure(BROADCAST_SETTING, 10_000)
    configure("spark.sql.autoBroadcastJoinThreshold", -1)
    configure("spark.sql.adaptive.enabled", "false")
    joined = lookup(skewed_df, vocab, "word")
    assert collect_sorted(joined) == expected and "SortMergeJoin" in physical_plan(
        joined
    )
    assert (
        max(row[1] for row in joined.groupBy(spark_partition_id()).count().collect())
        <= 3000
    )


@pytest.mark.parametrize(
    ("query", "sql"),
    [
        (vocabularies.encode_with_unknown, vocabularies_sql.ENCODE_WITH_UNKNOWN),
        (examples.prepare_language_corpus, examples_sql.PREPARE_LANGUAGE_CORPUS),
    ],
    ids=["sentences", "lanes"],
)
def test_encoding_matches_sql_above_broadcast_threshold(
    spark, odd_dir, configure, query, sql
):
    configure(BROADCAST_SETTING, 2000)
    assert_rows(query(spark, odd_dir), run_sql(odd_dir, sql)[1])


def test_embeddings_are_initialized_as_pretrained_random_or_zero(spark, odd_dir):
    pretrained = {
        word: vector
        for word, _, vector in run_sql(odd_dir, files_sql.READ_WORD_VECTORS)[1]
    }
    vocab = {
        word: word_id
        for word, word_id, _ in run_sql(odd_dir, vocabularies_sql.FREQUENCY_VOCAB)[1]
    }
    rows = records(vocabularies.align_embeddings(spark, odd_dir))
    random_values = []
    assert {row["word"]: row["word_id"] for row in rows} == vocab and len(rows) == len(
        vocab
    )
    for row in rows:
        actual = row["origin"], row["pretrained_norm"], row["vector"]
        if row["word"] == "<pad>":
            assert actual == ("padding", None, [0] * 100)
        elif vector := pretrained.get(row["word"]):
            assert actual == (
                "pretrained",
                pytest.approx(np.linalg.norm(vector)),
                vector,
            )
        else:
            assert actual[:2] == ("random", None)
            random_values += row["vector"]
    assert np.mean(random_values) == pytest.approx(
        0, abs=6 / np.sqrt(len(random_values))
    )
    assert np.var(random_values) == pytest.approx(
        1, abs=9 / np.sqrt(len(random_values))
    )
