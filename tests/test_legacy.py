from collections import Counter
from datetime import date, datetime

from pyspark.sql import functions as F

from ringledger.functions.time import month_name
from ringledger.legacy import episodes, first_contact, grid, report
from tests import rows
from tests.rows import after_noon, collect_multiset, collect_by_key


def test_fcr_counts_repeat_at_exactly_24_hours_and_can_exceed_one(spark):
    contacts = rows.legacy_calls(
        spark,
        {"disposition": "ABANDONED"},
        {"disposition": "ABANDONED", "start_time": after_noon(days=1)},
        {"start_time": after_noon(days=2, seconds=1)},
    )
    assert collect_by_key(
        first_contact.compute_first_contact_flags(contacts), "call_id", "flag_fcr"
    ) == {1: 0, 2: 1, 3: 1}
    totals = first_contact.compute_first_contact_resolution(contacts).agg(
        F.sum("flag_fcr"), F.sum("flag_fcr_znam")
    )
    assert collect_multiset(totals) == {(2, 1): 1}


def test_scope_dates_are_inclusive_and_denylist_overrides_allowlist(spark):
    scope = report.ReportScope(
        date(2024, 1, 10), date(2024, 1, 10), ("Acme", "Both"), ("Both",)
    )
    contacts = rows.legacy_calls(
        spark,
        {"start_time": after_noon(hours=-12)},
        {"start_time": after_noon(hours=12, microseconds=-1)},
        {"start_time": after_noon(hours=12)},
        {"tenant_service_name": "Both"},
        {"tenant_service_name": None},
    )
    assert collect_multiset(contacts.filter(scope.contains()), "call_id") == Counter(
        [(1,), (2,)]
    )


def test_report_keeps_values_of_inapplicable_metrics(spark):
    scope = report.ReportScope(date(2024, 1, 1), date(2024, 1, 31), ("Acme",))
    report_df = report.build_legacy_report(
        rows.legacy_calls(spark, {"call_type": "out", "queue_time": 4}), scope
    )

    calendar_columns = ("dt_year", "dt_quarter", "month_name", "dt_day", "dt_hour")
    assert collect_multiset(report_df, *calendar_columns) == {
        ("2024", "1", "ЯНВАРЬ", "10", "12"): 8
    }
    assert collect_by_key(
        report_df, "metric_order", "metric_name", "chisl", "znam"
    ) == {
        "1": ("NONAME", None, 1),
        "2": ("NONAME", None, None),
        "3": ("NONAME", 0, 1),
        "4": (None, None, None),
        "5": ("NONAME", None, None),
        "6": ("AHT", 60, 1),
        "7": ("AHT_PLAN", None, None),
        "8": ("NONAME", 4, 1),
    }


def test_month_name_defaults_to_december_for_null_timestamp(spark):
    month_names = rows.legacy_calls(spark, {"start_time": None}).select(
        month_name("start_time")
    )
    assert collect_multiset(month_names) == {("ДЕКАБРЬ",): 1}


def test_grid_changes_skip_months_without_traffic(spark):
    traffic = [(1, "Old"), (1, None), (2, "New"), (2, None), (4, "Later")]
    contacts = rows.legacy_calls(
        spark,
        *(
            {"start_time": datetime(2024, month, 5), "service_name_new": name}
            for month, name in traffic
        )
    )
    service_grid = grid.build_service_grid(
        contacts.withColumnRenamed("call_type", "direction"),
        direction_column="direction",
    )
    february = datetime(2024, 2, 1)
    assert collect_by_key(
        grid.find_grid_changes(service_grid), "service", "dt_m", "movement"
    ) == {
        "Old": (february, "dropped"),
        "New": (february, "added"),
    }


def test_episode_spans_media_types_and_days(spark):
    contacts = [(0, "VOICE"), (1, "CHAT"), (10, "VOICE"), (34, None), (58.01, "VOICE")]
    calls = rows.legacy_calls(
        spark,
        *({"start_time": after_noon(hours=h), "media_type": m} for h, m in contacts)
    )
    episodes_df = episodes.build_contact_episodes(calls.union(calls))
    assert collect_by_key(episodes_df, "first_call_id", "contacts", "media") == {
        1: (4, 2),
        5: (1, 1),
    }
