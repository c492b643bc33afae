"""Builders for small test DataFrames. All names, numbers and logins are synthetic."""

from __future__ import annotations

from collections import Counter
from datetime import date, datetime, timedelta
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession

from ringledger import schemas
from ringledger.functions.time import date_to_day_index
from ringledger.sources.frames import create_literal_df

NOON = datetime(2024, 1, 10, 12)
OUTBOUND = {"caller_phone_type": "INTERNAL", "callee_phone_type": "EXTERNAL"}

_ANSWERED_DEFAULTS = {
    "start_time": NOON,
    "duration": 60,
    "media_type": "VOICE",
    "disposition": "CALLER_TERMINATED",
    "callee_login_id": "op.1",
    "queue_time": 0,
    "pending_time": 0,
    "talk_time": 60,
    "hold_time": 0,
    "acw_time": 0,
    "from_phone": "+0001",
    "custom1": "Invoice",
}
_CALL_DEFAULTS = {
    **_ANSWERED_DEFAULTS,
    "tenant_name": "t0",
    "service_name": "sales",
    "caller_phone_type": "EXTERNAL",
    "callee_phone_type": "INTERNAL",
    "loaded_at": datetime(2024, 2, 1),
}
_LEGACY_CALL_DEFAULTS = {
    **_ANSWERED_DEFAULTS,
    "tenant_service_name": "Acme",
    "tenant_name_new": "North",
    "service_name_new": "Sales",
    "call_type": "in",
}
_VERSION_DEFAULTS = {
    "tenant_name": "t0",
    "service_name": "sales",
    "client": "Acme",
    "tenant": "North",
    "service": "Sales",
    "date_start": datetime(2023, 12, 1),
}
_TARGET_DEFAULTS = {
    "client": "Acme",
    "call_type": "in",
    "media_type": "VOICE",
    "date_start": datetime(2023, 12, 1),
    "date_end": datetime(2024, 12, 31),
    "sl_sec": 20,
    "sl_perc": 80,
    "lcr_perc": 5,
    "aht_sec": 180,
}


def after_noon(**offset: float) -> datetime:
    return NOON + timedelta(**offset)


def day(year: int, month: int, day_of_month: int) -> int:
    return date_to_day_index(date(year, month, day_of_month))


def _assign_call_ids(defaults: dict, rows: tuple[dict, ...]) -> list[dict]:
    return [
        {"call_id": n, "global_interaction_id": f"g{n}", **defaults, **row}
        for n, row in enumerate(rows, 1)
    ]


def calls(spark: SparkSession, *rows: dict) -> DataFrame:
    """Build answered inbound voice calls with IDs starting at 1. Each row overrides the defaults."""
    return create_literal_df(
        spark, schemas.CALLS, _assign_call_ids(_CALL_DEFAULTS, rows)
    )


def legacy_calls(spark: SparkSession, *rows: dict) -> DataFrame:
    return create_literal_df(
        spark, schemas.LEGACY_CALLS, _assign_call_ids(_LEGACY_CALL_DEFAULTS, rows)
    )


def dictionary(spark: SparkSession, *rows: dict) -> DataFrame:
    return create_literal_df(
        spark,
        schemas.SERVICE_DICTIONARY,
        [{**_VERSION_DEFAULTS, **row} for row in rows or [{}]],
    )


def targets(spark: SparkSession, *rows: dict) -> DataFrame:
    return create_literal_df(
        spark,
        schemas.CLIENT_TARGETS,
        [{**_TARGET_DEFAULTS, **row} for row in rows or [{}]],
    )


def _make_edits_df(
    spark: SparkSession, schema, defaults: dict, rows: tuple[dict, ...]
) -> DataFrame:
    edit_defaults = {"changed_at": NOON, "action": "put", **defaults}
    return create_literal_df(
        spark,
        schema,
        [{"edit_id": n, **edit_defaults, **row} for n, row in enumerate(rows, 1)],
    )


def dictionary_edits(spark: SparkSession, *rows: dict) -> DataFrame:
    """Build ``put`` edits of the default dictionary version at noon. Each row overrides the defaults."""
    return _make_edits_df(spark, schemas.DICTIONARY_EDITS, _VERSION_DEFAULTS, rows)


def target_edits(spark: SparkSession, *rows: dict) -> DataFrame:
    return _make_edits_df(spark, schemas.TARGET_EDITS, _TARGET_DEFAULTS, rows)


def events(spark: SparkSession, *rows: dict) -> DataFrame:
    """Build start events for a single run, one minute apart. Each row overrides the defaults."""
    defaults = {"process_key": "run", "id_script": 1, "type_log": "script", "status": 1}
    records = [
        {"seq": n, "event_time": after_noon(minutes=n), **defaults, **row}
        for n, row in enumerate(rows, 1)
    ]
    return create_literal_df(spark, schemas.RUN_EVENTS, records)


def table(spark: SparkSession, schema, *rows: tuple) -> DataFrame:
    """Build a DataFrame from tuples in ``schema`` column order. Missing trailing values are null."""
    return create_literal_df(
        spark, schema, [dict(zip(schema.names, row, strict=False)) for row in rows]
    )


def collect_multiset(df: DataFrame, *columns: str) -> Counter:
    return Counter(
        tuple(row) for row in (df.select(*columns) if columns else df).collect()
    )


def collect_by_key(df: DataFrame, key_column: str, *value_columns: str) -> dict:
    """Collect a dict mapping each unique key to its value, or to a tuple if several columns are given."""
    rows = df.select(key_column, *value_columns).collect()
    values_by_key = {
        row[0]: row[1] if len(value_columns) == 1 else tuple(row[1:]) for row in rows
    }
    assert len(values_by_key) == len(rows), f"{key_column} repeats"
    return values_by_key


def list_data_files(directory: str) -> set[Path]:
    return set(Path(directory).rglob("*.parquet"))
