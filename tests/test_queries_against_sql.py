"""Check that queries with a SQL equivalent match DuckDB's rows and types on realistic, edge-case and empty tables."""

from concurrent.futures import ThreadPoolExecutor

import pytest

from tests.comparing import assert_same_table, row_counts, run_sql
from tillhouse import plain_sql
from tillhouse.catalog import discover_queries

QUERIES = discover_queries()
QUERIES_WITH_SQL = [name for name in QUERIES if plain_sql.has_statement(name)]
QUERIES_WITHOUT_SQL = [name for name in QUERIES if name not in QUERIES_WITH_SQL]


@pytest.fixture(scope="module", params=["sample_dir", "awkward_dir", "empty_dir"])
def data_dir(request):
    return request.getfixturevalue(request.param)


@pytest.fixture(scope="module")
def results(request, spark, data_dir):
    """Yield a future per selected query, keyed by name. Small queries mostly wait on Spark, so they run concurrently."""
    query_names = [
        item.callspec.params["name"]
        for item in request.session.items
        if item.module is request.module
    ]

    def run_query(name):
        return QUERIES[name](spark, data_dir).toArrow()

    pool = ThreadPoolExecutor(6)
    yield {name: pool.submit(run_query, name) for name in dict.fromkeys(query_names)}
    pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("name", QUERIES_WITH_SQL)
def test_query_matches_reference_sql(results, data_dir, name):
    assert_same_table(
        results[name].result(), run_sql(data_dir, plain_sql.statement(name))
    )


@pytest.mark.parametrize("name", QUERIES_WITHOUT_SQL)
def test_query_without_sql_returns_distinct_rows(results, name):
    assert set(row_counts(results[name].result()).values()) <= {1}
