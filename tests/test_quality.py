from datetime import date

import pytest

from ringledger.mart.metrics import Metric, build_mart
from ringledger.quality import coverage, lateness, redelivery, validation
from ringledger.schemas import MART_KEY
from ringledger.sources.frames import SchemaMismatchError
from ringledger.sqlspec import StatementRegistry
from tests import rows
from tests.rows import NOON, after_noon, collect_multiset, collect_by_key


def test_validation_splits_input_into_accepted_and_quarantined_records(
    spark, warehouse
):
    invalid_record = {
        "start_time": None,
        "tenant_name": "",
        "callee_phone_type": "SIP",
        "media_type": "voice",
        "duration": None,
        "acw_time": -1,
    }
    calls = rows.calls(
        spark,
        {},
        {"callee_phone_type": None},
        {"start_time": after_noon(days=365)},
        invalid_record,
    )
    accepted, quarantined = validation.validate_calls(calls, warehouse)

    assert collect_by_key(quarantined.read(), "call_id", "reasons") == {
        3: "bad_clock",
        4: "no_start,no_tenant,no_direction,bad_medium,missing_time,negative_time",
    }
    assert collect_multiset(accepted.read()) + collect_multiset(
        quarantined.read().drop("reasons")
    ) == collect_multiset(calls)


def test_schema_validation_reports_missing_columns_and_type_mismatches(
    spark, warehouse
):
    calls = rows.calls(spark, {}).drop("custom1")
    with pytest.raises(
        SchemaMismatchError,
        match="duration should be int but is string; custom1 .* is missing",
    ):
        validation.validate_calls(
            calls.withColumn("duration", calls.duration.cast("string")), warehouse
        )


def test_classifies_unmapped_records_by_cause(spark):
    dictionary = rows.dictionary(
        spark,
        {"date_end": after_noon(days=-2)},
        {"date_start": after_noon(days=2), "date_end": after_noon(days=4)},
    )
    start_times = ({"start_time": after_noon(days=days)} for days in (-99, -3, 0, 9))
    calls = rows.calls(
        spark,
        *start_times,
        {"service_name": "SALES "},
        {"service_name": None},
        {"start_time": None}
    )
    assert collect_by_key(
        coverage.classify_unmapped_records(calls, dictionary),
        "cause",
        "service_name",
        "first_start",
    ) == {
        "before_first_version": ("sales", after_noon(days=-99)),
        "gap_in_versions": ("sales", NOON),
        "after_last_version": ("sales", after_noon(days=9)),
        "spelt_differently": ("SALES ", NOON),
        "not_listed": (None, NOON),
        "incomplete_record": ("sales", None),
    }


def test_volume_reconciliation_accounts_for_duplicates_and_join_fan_out(spark):
    calls = rows.calls(spark, {}, {"call_id": 1, "loaded_at": after_noon(days=99)})
    reconciliation = redelivery.reconcile_volumes(
        calls, rows.dictionary(spark, {}, {}), rows.targets(spark, {}, {}, {})
    )
    assert collect_multiset(reconciliation.drop("tenant_name", "report_month")) == {
        (1, 1, 2, 8, 0, 12): 1
    }


def test_compare_marts_classifies_missing_surplus_and_changed_rows(spark):
    def make_mart(*hours):
        calls = rows.calls(
            spark,
            *(
                {"start_time": after_noon(hours=hour), "tenant_name": None}
                for hour in hours
            )
        )
        return build_mart(
            calls, rows.dictionary(spark), rows.targets(spark), metrics=[Metric.ARRIVED]
        )

    drift = lateness.compare_marts(
        stored=make_mart(0, 1, 2), fresh=make_mart(0, 1, 1, 3)
    )
    assert collect_by_key(drift, "dt_n_h", "drift") == {
        16: "changed",
        17: "surplus",
        18: "missing",
    }


def test_no_drift_without_late_arriving_records(spark):
    dimensions = (rows.dictionary(spark), rows.targets(spark))
    assert lateness.mart_drift(
        rows.calls(spark, {}), *dimensions, after_noon(days=99), date(2025, 1, 1)
    ).isEmpty()
