"""Check each query that has a reference SQL statement against DuckDB's result for that statement."""

from concurrent.futures import ThreadPoolExecutor

import pytest

from ringledger.catalog import get_all_queries
from ringledger.operators.sequences import MIN_SLICE_ROWS_CONF
from ringledger.session import session_settings
from ringledger.sqlspec import StatementRegistry
from tests.comparison import assert_same_rows, run_sql

STATEMENTS = StatementRegistry()
QUERIES = {
    name: query for name, query in get_all_queries().items() if name in STATEMENTS
}


@pytest.fixture(scope="module")
def results(request, spark, rough_dir):
    """Yield a future for each selected query, with skewed keys sliced. Queries run concurrently, since each leaves most cores idle."""

    def run_query(name):
        return QUERIES[name](spark, rough_dir).toArrow()

    selected_names = [
        item.callspec.params["name"]
        for item in request.session.items
        if item.module is request.module
    ]
    with session_settings(spark, {MIN_SLICE_ROWS_CONF: "1"}), ThreadPoolExecutor(
        4
    ) as pool:
        yield {name: pool.submit(run_query, name) for name in selected_names}


@pytest.mark.parametrize("name", QUERIES)
def test_query_matches_reference_sql_on_dirty_data(results, rough_dir, name):
    expected = run_sql(rough_dir, STATEMENTS[name])
    assert expected.num_rows > 0
    assert_same_rows(results[name].result(), expected)
