"""Tests that every query with a reference SQL statement returns the same result as that SQL."""

from concurrent.futures import Future, ThreadPoolExecutor

import pytest

from clinicstar.queries.catalog import QUERIES
from clinicstar.queries.sql import statement_names
from clinicstar.sources.scratch import scratch_scope
from tests.support import LARGE_INPUT_SETTINGS, assert_matches, settings, sql_result

# Data directory fixture and Spark config overrides for each case.
CASES = {
    "typical feeds": ("small_dir", {}),
    "odd feeds with hot groups split": ("odd_dir", LARGE_INPUT_SETTINGS),
    "empty feeds": ("empty_dir", {}),
}


@pytest.fixture(scope="module", params=CASES)
def comparisons(request, spark) -> dict[str, Future]:
    """Compare the selected queries concurrently, as a serial run would leave most cores idle."""
    fixture_name, spark_conf = CASES[request.param]
    data_dir = request.getfixturevalue(fixture_name)

    @scratch_scope()
    def compare_with_sql(name: str) -> None:
        expected = sql_result(name, data_dir)
        assert (
            expected or fixture_name != "odd_dir"
        ), "the odd feeds must give every query work"
        assert_matches(QUERIES[name](spark, data_dir), expected)

    selected_tests = [
        test for test in request.session.items if test.module is request.module
    ]
    query_names = sorted({test.callspec.params["name"] for test in selected_tests})
    with settings(spark, spark_conf), ThreadPoolExecutor(6) as pool:
        return {name: pool.submit(compare_with_sql, name) for name in query_names}


@pytest.mark.parametrize("name", statement_names())
def test_query_matches_reference_sql(comparisons, name):
    comparisons[name].result()
