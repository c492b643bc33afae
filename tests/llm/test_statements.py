"""Compare Spark queries with their reference SQL in DuckDB, using tables with added edge-case rows."""

import pytest

from ringledger.llm import queries, statements
from tests.comparison import assert_same_rows, connect_duckdb, run_sql


@pytest.fixture(scope="module")
def odd_dir(data_dir, tmp_path_factory) -> str:
    output_dir = tmp_path_factory.mktemp("corpus")
    connection = connect_duckdb(data_dir)
    edge_case_selects = {
        "pages": "SELECT -page_id - 1, if(page_id % 2 = 0, upper(url), NULL), if(page_id % 3 = 0, NULL, html)",
        "documents": "SELECT -doc_id - 1, if(doc_id % 2 = 0, text, NULL), lang, NULL, n_chars",
    }
    for table, select_clause in edge_case_selects.items():
        connection.execute(
            f"COPY (FROM {table} UNION ALL ({select_clause} FROM {table} LIMIT 30)) TO '{output_dir}/{table}.parquet'"
        )
    return str(output_dir)


def test_url_verdicts(spark, odd_dir):
    assert_same_rows(
        queries.url_verdicts(spark, odd_dir),
        run_sql(odd_dir, statements.URL_VERDICTS_SQL),
    )


def test_archived_pages(spark, odd_dir):
    assert_same_rows(
        queries.archived_pages(spark, odd_dir),
        run_sql(odd_dir, statements.ARCHIVED_PAGES_SQL),
    )


def test_mix_targets(spark, odd_dir):
    targets = queries.source_mix(spark, odd_dir).select(
        "doc_id", "size", "source_size", "target"
    )
    assert_same_rows(targets, run_sql(odd_dir, statements.MIX_TARGETS_SQL))
