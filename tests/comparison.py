"""Helpers for comparing Spark results with DuckDB reference results."""

from __future__ import annotations

from pathlib import Path

import duckdb
import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame


def connect_duckdb(data_dir: str | Path, **filters: str) -> duckdb.DuckDBPyConnection:
    """Return a DuckDB connection with a view per table in ``data_dir``, applying any per-table ``filters``."""
    connection = duckdb.connect()
    for path in Path(data_dir).glob("*.parquet"):
        files = path / "*.parquet" if path.is_dir() else path
        connection.execute(
            f"CREATE VIEW {path.stem} AS FROM '{files}' WHERE {filters.get(path.stem, 'true')}"
        )
    return connection


def run_sql(data_dir: str | Path, sql: str, **filters: str) -> pa.Table:
    return connect_duckdb(data_dir, **filters).sql(sql).to_arrow_table()


def _sort_table(table: pa.Table) -> pa.Table:
    fields_floats_last = sorted(
        table.schema, key=lambda field: pa.types.is_floating(field.type)
    )
    return table.sort_by([(field.name, "ascending") for field in fields_floats_last])


def _null_safe_equal(left: pa.ChunkedArray, right: pa.ChunkedArray) -> np.ndarray:
    both_null = pc.and_(left.is_null(), right.is_null()).to_numpy()
    if pa.types.is_floating(left.type):
        is_close = np.isclose(
            left.to_numpy(), right.to_numpy(), rtol=1e-9, atol=1e-12, equal_nan=True
        )
        return is_close & pc.equal(left.is_null(), right.is_null()).to_numpy()
    return both_null | pc.equal(left, right).fill_null(False).to_numpy()


def assert_same_rows(
    actual: DataFrame | pa.Table, expected: DataFrame | pa.Table
) -> None:
    """Assert that both tables have the same columns in the same order and the same multiset of rows."""
    actual, expected = (
        table.toArrow() if isinstance(table, DataFrame) else table
        for table in (actual, expected)
    )
    assert actual.column_names == expected.column_names
    assert (
        actual.num_rows == expected.num_rows
    ), f"{actual.num_rows} rows instead of {expected.num_rows}"
    if not actual.num_rows:
        return
    nullable_schema = pa.schema([field.with_nullable(True) for field in actual.schema])
    actual, expected = _sort_table(actual), _sort_table(expected.cast(nullable_schema))
    for name in actual.column_names:
        matches = _null_safe_equal(actual[name], expected[name])
        index = int(np.argmin(matches))
        assert (
            matches.all()
        ), f"{name}: {actual.slice(index, 1).to_pylist()} != {expected.slice(index, 1).to_pylist()}"
