"""Results are unchanged when shuffle output is lost and tasks are retried."""

import pytest
from pyspark.sql.functions import col

import corpus_pipeline
from tagloom.llm import queries
from tagloom.llm.hard_negatives import mine_hard_negatives
from tests.support import assert_rows, losing_shuffle_output, collect_sorted


def hard_negatives(spark, data_dir):
    return mine_hard_negatives(
        queries.read(spark, data_dir, "embeddings"), col("vec_id") < 9
    )


@pytest.mark.parametrize(
    "query",
    [
        corpus_pipeline.run,
        queries.language_model_scores,
        queries.benchmark_search_results,
        hard_negatives,
    ],
)
def test_results_are_unchanged_after_shuffle_output_loss(spark, small_dir, query):
    expected = collect_sorted(query(spark, small_dir))
    with losing_shuffle_output(spark) as affected_shuffle_ids:
        assert_rows(query(spark, small_dir), expected)
    assert affected_shuffle_ids and expected
