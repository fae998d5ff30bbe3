"""Test that each query with reference SQL returns the same result as that SQL."""

from concurrent.futures import ThreadPoolExecutor

import pytest

from tests.comparing import assert_matches_sql, get_reference_sql
from tillwise.plans.registry import QUERIES

QUERIES_WITH_SQL = [name for name, query in QUERIES.items() if get_reference_sql(query)]


@pytest.fixture(scope="module")
def comparisons(spark, request, small_dir, shop_dir):
    """Run the selected comparisons concurrently, since a single small Spark job would leave most cores idle."""

    def compare(name, folder):
        data_dir = {"small": small_dir, "shop": shop_dir}[folder]
        assert_matches_sql(
            QUERIES[name](spark, data_dir), data_dir, get_reference_sql(QUERIES[name])
        )

    pool = ThreadPoolExecutor(4)
    selected_cases = [
        item.callspec.params
        for item in request.session.items
        if item.module is request.module
    ]
    yield {
        (case["name"], case["folder"]): pool.submit(compare, **case)
        for case in selected_cases
    }
    pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("folder", ["small", "shop"])
@pytest.mark.parametrize("name", QUERIES_WITH_SQL)
def test_query_matches_reference_sql(comparisons, name, folder):
    comparisons[name, folder].result()
