"""Tests that each Spark query with a reference SQL statement matches the DuckDB result."""

import importlib
import pkgutil
from concurrent.futures import ThreadPoolExecutor

import pytest

import tagloom.plans
from tests.support import assert_rows, run_sql


def _queries_with_sql():
    for module_info in pkgutil.iter_modules(tagloom.plans.__path__, "tagloom.plans."):
        if module_info.name.endswith("_sql") and not module_info.name.endswith(
            "inputs_sql"
        ):
            query_module = importlib.import_module(
                module_info.name.removesuffix("_sql")
            )
            for name, sql in vars(importlib.import_module(module_info.name)).items():
                if (
                    name.isupper()
                    and name[0] != "_"
                    and hasattr(query_module, name.lower())
                ):
                    yield pytest.param(
                        getattr(query_module, name.lower()), sql, id=name.lower()
                    )


def _assert_matches_sql(spark, data_dir, query, sql):
    columns, expected = run_sql(data_dir, sql)
    result_df = query(spark, data_dir)
    assert expected
    assert result_df.columns == columns
    assert_rows(result_df, expected)


@pytest.fixture(scope="module")
def comparisons(spark, request):
    """Run the selected comparisons concurrently, since a single one leaves most cores idle."""
    cases = [
        item.callspec.params
        for item in request.session.items
        if item.module is request.module
    ]
    with ThreadPoolExecutor(4) as pool:
        yield {
            (case["query"], case["folder"]): pool.submit(
                _assert_matches_sql,
                spark,
                request.getfixturevalue(case["folder"]),
                case["query"],
                case["sql"],
            )
            for case in cases
        }
        pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("folder", ["odd_dir", "medium_dir"])
@pytest.mark.parametrize(("query", "sql"), list(_queries_with_sql()))
def test_query_matches_reference_sql(comparisons, folder, query, sql):
    comparisons[query, folder].result()
