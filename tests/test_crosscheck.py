"""Smoke-test queries that have no reference SQL on edge-case and empty tables."""

from concurrent.futures import ThreadPoolExecutor

import pytest

from civiclake.catalog import discover_queries
from civiclake.crosscheck import list_statement_names
from tests.support import assert_matches_sql

QUERIES = discover_queries()
EXACT_QUERIES = [name for name in QUERIES if name in list_statement_names()]
INEXACT_QUERIES = [name for name in QUERIES if name not in EXACT_QUERIES]
NEVER_EMPTY_QUERIES = ("approx_distinct_addresses",)


@pytest.fixture(scope="module")
def results(request, spark, data_dirs):
    """Run the selected test cases concurrently, since Spark is mostly idle on inputs this small."""

    def run_query(query_name, dataset):
        return QUERIES[query_name](spark.newSession(), data_dirs[dataset]).toArrow()

    selected_items = [
        item for item in request.session.items if item.module is request.module
    ]
    cases = [
        (item.callspec.params["name"], item.callspec.params["data"])
        for item in selected_items
    ]
    pool = ThreadPoolExecutor(5)
    yield {case: pool.submit(run_query, *case) for case in cases}
    pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("name", INEXACT_QUERIES)
@pytest.mark.parametrize("data", ["awkward", "empty"])
def test_query_handles_edge_case_and_empty_tables(results, name, data):
    assert (results[name, data].result().num_rows > 0) == (
        data == "awkward" or name in NEVER_EMPTY_QUERIES
    )
