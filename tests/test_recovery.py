"""Tests that results are unchanged when tasks are retried after shuffle output is lost."""

import pytest

from tagloom.plans.examples import prepare_csv_corpus
from tests.support import assert_rows, losing_shuffle_output, collect_sorted


@pytest.mark.parametrize("query", [prepare_csv_corpus])
def test_results_are_unchanged_after_shuffle_output_loss(spark, small_dir, query):
    expected = collect_sorted(query(spark, small_dir))
    with losing_shuffle_output(spark) as lost_outputs:
        assert_rows(query(spark, small_dir), expected)
    assert lost_outputs and expected
