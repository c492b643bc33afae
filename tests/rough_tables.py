"""Write a deliberately corrupted copy of the input tables. All corruption is synthetic.

The copy has nulls in every nullable column, skewed keys that hold a third of the rows, one record
duplicated thousands of times, fractional seconds, timestamps in a daylight-saving gap and before
1970, and call stage durations at the maximum value of their integer type.
"""

from __future__ import annotations

from pathlib import Path

from tests.comparison import connect_duckdb

_MAX_INT = 2**31 - 1


def _one_in_n_predicate(n: int, salt: str, key: str = "call_id") -> str:
    return f"hash({key}::VARCHAR || '{salt}') % {n} = 0"


def _skew_expr(
    column: str, value: str, key: str = "call_id", salt: str | None = None
) -> str:
    return f"if({_one_in_n_predicate(3, salt or column, key)}, {value}, {column})"


_CALL_CORRUPTIONS = {
    "start_time": f"""CASE WHEN {_one_in_n_predicate(400, "gap")} THEN TIMESTAMP '2021-03-14 02:30:00'
                           WHEN {_one_in_n_predicate(400, "report gap")} THEN TIMESTAMP '2021-03-13 23:30:00'
                           WHEN {_one_in_n_predicate(900, "ancient")} THEN TIMESTAMP '1969-12-31 20:59:59.5'
                           WHEN {_one_in_n_predicate(5, "tie")} THEN date_trunc('hour', start_time)
                           WHEN {_one_in_n_predicate(9, "fraction")} THEN start_time + INTERVAL 750001 MICROSECOND
                           ELSE start_time END""",
    "global_interaction_id": _skew_expr("global_interaction_id", "'stuck'"),
    "from_phone": _skew_expr("from_phone", "'gateway'", salt="robot"),
    "custom1": _skew_expr("custom1", "'Robot'", salt="robot"),
    "callee_login_id": _skew_expr("callee_login_id", "'shared.login'"),
    "queue_time": f"if({_one_in_n_predicate(700, 'huge')}, {_MAX_INT}, queue_time)",
    "pending_time": f"if({_one_in_n_predicate(700, 'huge')}, {_MAX_INT}, pending_time)",
}

# Table name -> (key columns, which are left unchanged; corruption expressions for other columns).
_CORRUPTIONS_BY_TABLE = {
    "call_detail": (
        ("call_id", "loaded_at"),
        {
            **_CALL_CORRUPTIONS,
            "tenant_name": _skew_expr(
                "tenant_name", "mode(tenant_name) OVER ()", salt="robot"
            ),
        },
    ),
    "call_detail_legacy": (("call_id",), _CALL_CORRUPTIONS),
    "run_events": (
        ("seq",),
        {
            "id_script": _skew_expr("id_script", "1", "process_key"),
            "table_name": _skew_expr("table_name", "'mart_call_detail'", "process_key"),
        },
    ),
    "app_users": (
        ("id_user", "name"),
        {
            "income": f"if({_one_in_n_predicate(50, 'nan', 'id_user')}, 'NaN'::DOUBLE, income)"
        },
    ),
    "service_dictionary": (("tenant_name", "service"), {}),
    "client_targets": (("client", "date_end"), {}),
    "dictionary_edits": (("edit_id", "changed_at"), {}),
    "target_edits": (("edit_id", "changed_at"), {}),
    "job_configs": (("script_name",), {}),
}
_INFLATED_TABLE_KEYS = {
    "call_detail": "call_id",
    "call_detail_legacy": "call_id",
    "run_events": "seq",
}
_UNMODIFIED_TABLES = (
    "tables_info",
    "scripts_info",
    "scripts_and_tables",
    "products",
    "user_csv_lines",
)


def write_dirty_tables(source_dir: str, target_dir: Path) -> None:
    conn = connect_duckdb(source_dir)
    for table in _UNMODIFIED_TABLES:
        conn.execute(f"COPY {table} TO '{target_dir / table}.parquet'")
    for table, (key_columns, corruptions) in _CORRUPTIONS_BY_TABLE.items():
        row_key = f"concat({', '.join(key_columns)})"
        column_exprs = (
            (
                name
                if name in key_columns
                else f"if({_one_in_n_predicate(60, f'no {name}', row_key)}, NULL, {corruptions.get(name, name)})"
            )
            for name in conn.table(table).columns
        )
        select_list = ", ".join(
            f"{expr} AS {name}"
            for expr, name in zip(column_exprs, conn.table(table).columns, strict=True)
        )
        conn.execute(
            f"CREATE OR REPLACE TABLE damaged AS SELECT {select_list} FROM {table}"
        )
        if table in _INFLATED_TABLE_KEYS:
            conn.execute(
                f"""
                INSERT INTO damaged SELECT * EXCLUDE (copy) FROM (
                    SELECT *, unnest(range((SELECT count(*) // 4 FROM damaged))) AS copy
                    FROM (SELECT * FROM damaged ORDER BY hash({_INFLATED_TABLE_KEYS[table]}) LIMIT 1))"""
            )
        conn.execute(f"COPY damaged TO '{target_dir / table}.parquet'")
