"""Tests for table maintenance jobs."""

from dataclasses import dataclass, field
from datetime import date, datetime

import pytest
from pyspark.sql import functions as F
from ringledger.audit.registry import get_scripts_table
from ringledger.mart import edits
from ringledger.mart.metrics import Metric, build_mart
from ringledger.plans.archive import CallStore
from ringledger.plans.corrections import open_current_calls_table, merge_delivery
from ringledger.sources import files
from ringledger.sources.inputs import Inputs
from tests import rows
from tests.faults import killed_after
from tests.rows import (
    after_noon,
    collect_multiset,
    list_data_files,
    day,
    collect_by_key,
    table,
)

AS_OF = datetime(2024, 1, 30, 18)
CUTOFF = date(2024, 1, 24)
DELIVERED_AT = datetime(2024, 1, 31, 0, 55)
LAST_RUN = datetime(2024, 1, 26)

BEFORE_CUTOFF = {"start_time": datetime(2024, 1, 23, 20, 59, 59)}
FIRST_HOUR_OF_CUTOFF = {"start_time": datetime(2024, 1, 23, 21)}
SINCE_WITHDRAWN = {"start_time": datetime(2024, 1, 26, 12)}
IN_THE_FUTURE = {"start_time": datetime(2024, 3, 1, 12)}
UNDATED = {"start_time": None}

REFRESHED_ARRIVALS = {(23, 23): 1, (24, 0): 2, (1, 15): 1, (None, None): 1}


@dataclass(frozen=True)
class StubInputTables(Inputs):
    tables: dict = field(default_factory=dict)

    def read(self, table, schema=None):
        return self.tables[table]


def _get_stored_arrivals(warehouse):
    """Return call counts from the stored mart, keyed by day of month and hour."""
    return _collect_arrivals(warehouse.mart().read())


def _collect_arrivals(mart_df):
    arrival_rows = mart_df.filter(
        F.col("metric_order") == int(Metric.ARRIVED)
    ).collect()
    assert len(arrival_rows) == len({(row.dt_d, row.dt_n_h) for row in arrival_rows})
    return {(row.dt_d and row.dt_d.day, row.dt_n_h): row.chisl for row in arrival_rows}


def test_latest_valid_edit_replaces_all_rows_for_its_key(spark):
    versions_df = rows.dictionary(
        spark, {}, {}, {"service_name": None}, {"service_name": "0"}
    )
    edit_log_df = rows.dictionary_edits(
        spark,
        {"service": "Later", "changed_at": after_noon(days=1), "client": None},
        {"service": "Outranked"},
        {"service": "Tied"},
        {"service": "Draft", "action": "PUT", "changed_at": after_noon(days=2)},
        {"service_name": None, "action": "delete"},
    )
    key_columns = ("tenant_name", "service_name", "date_start")
    for cutoff, expected_sales in (
        (after_noon(days=1), ("Acme", "Tied")),
        (None, (None, "Later")),
    ):
        edited_df = edits.apply_edits(
            versions_df, edit_log_df.union(edit_log_df), key_columns, cutoff
        )
        assert collect_by_key(edited_df, "service_name", "client", "service") == {
            "sales": expected_sales,
            "0": ("Acme", "Sales"),
        }


@pytest.mark.parametrize("renames", [1, 2, 3, 4])
def test_interrupted_archiving_does_not_lose_or_duplicate_rows(
    spark, warehouse, monkeypatch, renames
):
    november = {"start_time": datetime(2023, 11, 5)}
    december = {"start_time": datetime(2023, 12, 31, 23, 59, 59)}
    initial_df = rows.calls(spark, december, november, {}, UNDATED)
    late_df = rows.calls(spark, december)
    store = CallStore(warehouse)
    store.live.append(initial_df)
    store.archive_before(date(2024, 1, 20))
    untouched_files = list_data_files(f"{store.archive.path}/dt_year=2023/dt_month=11")

    store.live.append(late_df)
    with killed_after(monkeypatch, files, "rename", renames):
        store.archive_before(date(2024, 1, 1))
    store = CallStore(warehouse)
    store.archive_before(date(2024, 1, 1))

    assert collect_multiset(
        store.read().drop("store", "dt_year", "dt_month")
    ) == collect_multiset(initial_df.union(late_df))
    assert collect_multiset(store.read(), "store", "dt_year", "dt_month") == {
        ("archive", "2023", "11"): 1,
        ("archive", "2023", "12"): 2,
        ("live", "2024", "01"): 1,
        ("live", None, None): 1,
    }
    assert (
        len(untouched_files) == 1
        and len(list_data_files(store.archive.path) - untouched_files) == 1
    )


@pytest.mark.parametrize("order", [(0, 1, 2, 1), (2, 1, 0)])
def test_merge_delivery_is_order_independent(spark, warehouse, order):
    moved_call = {
        "call_id": 1,
        "loaded_at": after_noon(days=3),
        "start_time": after_noon(days=1),
        "custom1": None,
    }
    dated_call = {
        "call_id": 2,
        "loaded_at": after_noon(days=4),
        "start_time": after_noon(days=2),
    }
    deliveries = [
        rows.calls(
            spark,
            {"loaded_at": after_noon(days=1)},
            {"loaded_at": after_noon(days=1), "start_time": None},
        ),
        rows.calls(
            spark,
            moved_call,
            moved_call,
            {"call_id": 1, "loaded_at": after_noon(days=2), "custom1": "Superseded"},
        ),
        rows.calls(spark, dated_call),
    ]
    calls_table = open_current_calls_table(warehouse)
    for index in order:
        merge_delivery(calls_table, deliveries[index])
    assert collect_by_key(calls_table.read(), "call_id", "start_time", "custom1") == {
        1: (after_noon(days=1), None),
        2: (after_noon(days=2), "Invoice"),
    }
