"""Tests that every query with reference SQL returns the same result as that SQL."""

from concurrent.futures import ThreadPoolExecutor

import pytest

from tallyhouse.plans.cross_check import list_sql_queries, load_sql
from tallyhouse.plans.directory import QUERIES
from tests.support import assert_matches_sql

QUERIES_WITH_SQL = [name for name in QUERIES if name in list_sql_queries()]
CATALOG_QUERIES = {"kpi_views"}


@pytest.fixture(scope="module", params=["sample_dir", "odd_dir", "empty_dir"])
def comparisons(request, spark):
    """Run the selected comparisons concurrently, since small queries mostly wait on the scheduler."""
    data_dir = request.getfixturevalue(request.param)
    selected_tests = {item.name for item in request.session.items}

    def compare(name: str) -> None:
        assert_matches_sql(QUERIES[name](spark, data_dir), load_sql(name), data_dir)

    with ThreadPoolExecutor(4) as parallel_pool, ThreadPoolExecutor(1) as serial_pool:
        yield {
            name: (serial_pool if name in CATALOG_QUERIES else parallel_pool).submit(
                compare, name
            )
            for name in QUERIES_WITH_SQL
            if f"test_query_matches_its_sql[{request.param}-{name}]" in selected_tests
        }


@pytest.mark.parametrize("name", QUERIES_WITH_SQL)
def test_query_matches_its_sql(comparisons, name):
    comparisons[name].result()
