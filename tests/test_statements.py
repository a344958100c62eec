"""Check each query against its DuckDB reference SQL, where one exists."""

from concurrent.futures import ThreadPoolExecutor

import pytest

from skyloom.queries.registry import all_queries
from skyloom.queries.statements import load_statement, list_statement_names
from tests.support import assert_same_rows, connect_duckdb

QUERIES = all_queries()
QUERIES_WITH_SQL = [name for name in list_statement_names() if name in QUERIES]


@pytest.fixture(scope="module")
def results(request, spark):
    """Run the selected queries concurrently, since each leaves most cores idle on small tables."""
    selected_cases = [
        (item.callspec.params["name"], item.callspec.params["folder"])
        for item in request.session.items
        if item.module is request.module
    ]

    def run_query(name: str, path: str):
        return QUERIES[name](spark, path).toArrow()

    pool = ThreadPoolExecutor(4)
    yield {
        (name, folder): pool.submit(run_query, name, request.getfixturevalue(folder))
        for name, folder in selected_cases
    }
    pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("folder", ["data_dir", "awkward_dir"])
@pytest.mark.parametrize("name", QUERIES_WITH_SQL)
def test_query_matches_reference_sql(request, results, name, folder):
    with connect_duckdb(request.getfixturevalue(folder)) as connection:
        expected = connection.sql(load_statement(name)).to_arrow_table()
    assert_same_rows(results[name, folder].result(), expected)
