from collections import Counter
from dataclasses import replace
from datetime import datetime
from decimal import Decimal

import pytest

from ringledger.mart import enrichment
from ringledger.mart.flags import with_flags
from ringledger.mart.metrics import Metric, build_mart, format_report
from ringledger.rules import DEFAULT_RULES
from tests import rows
from tests.rows import NOON, OUTBOUND, after_noon, collect_multiset, day, collect_by_key


def _make_hour_of_calls(spark):
    column_names = (
        "disposition",
        "queue_time",
        "pending_time",
        "talk_time",
        "hold_time",
        "acw_time",
    )
    calls = [
        ("CALLER_TERMINATED", 15, 5, 100, 10, 20),
        ("TRANSFERRED", 20, 1, 50, 0, 5),
        (None, 0, 2, 30, 0, 0),
        ("ABANDONED", 0, 0, 0, 0, 0),
        ("ABANDONED_QUEUE", 4, 0, 0, 0, 0),
        ("NO_ANSWER", 2, 3, 0, 0, 0),
        ("SELF_SERVICE", 0, 0, 0, 0, 0),
        ("CALLBACK_REQUESTED", 9, 0, 0, 0, 0),
    ]
    late_evening = {"start_time": datetime(2024, 1, 10, 21, 30)}
    return rows.calls(
        spark,
        *(dict(zip(column_names, call, strict=True)) | late_evening for call in calls)
    )


def test_hourly_metrics_match_hand_computed_values(spark):
    mart = build_mart(
        _make_hour_of_calls(spark), rows.dictionary(spark), rows.targets(spark)
    ).collect()

    assert {tuple(row[:7]) for row in mart} == {
        (datetime(2024, 1, 11), 0, "Acme", "North", "Sales", "VOICE", "in")
    }
    sorted_rows = sorted(mart, key=lambda row: row.metric_order)
    ratio_numerators = [2, Decimal("6.4"), 1, Decimal("0.4"), 226, 1440, 61]
    assert [row.chisl for row in sorted_rows] == [
        *ratio_numerators,
        7,
        1,
        1,
        5,
        3,
        2,
        1,
        1,
        0,
        1,
        1,
        1,
    ]
    assert [row.znam for row in sorted_rows] == [10, 8, 4, 8, 3, 8, 5] + [None] * 12


def test_service_level_can_subtract_excluded_calls_from_denominator(spark):
    rules = replace(DEFAULT_RULES, subtract_set_aside=True)
    mart = build_mart(
        _make_hour_of_calls(spark),
        rows.dictionary(spark),
        rows.targets(spark),
        rules,
        [Metric.SL],
    )
    assert collect_multiset(mart, "chisl", "znam") == {(2, 4): 1}


def test_metrics_depend_on_direction_and_media_type(spark):
    media_types = ("VOICE", "CHAT", "EMAIL", None, "none")
    calls = rows.calls(
        spark,
        *(
            {"media_type": media_type, **direction}
            for media_type in media_types
            for direction in ({}, OUTBOUND)
        )
    )
    actual = {}
    for row in build_mart(calls, rows.dictionary(spark), rows.targets(spark)).collect():
        actual.setdefault((row.call_type, row.media_type), set()).add(row.metric_order)

    assert actual == {
        ("in", "VOICE"): set(range(1, 20)),
        ("in", "CHAT"): {*range(1, 18), 19},
        ("in", "EMAIL"): {1, 2, 5, 6, 8, 12, 19, 20, 21},
        ("in", None): {1, 2, 5, 6},
        ("in", "none"): set(range(1, 7)),
        ("out", "VOICE"): {5, 6, 8, 12, 19, 22},
        ("out", "CHAT"): {5, 6, 19},
        ("out", "EMAIL"): {5, 6, 8, 19},
        ("out", None): {5, 6},
        ("out", "none"): {5, 6},
    }


def test_direction_is_derived_from_caller_and_callee_phone_types(spark):
    phone_types = ("EXTERNAL", "INTERNAL", None, "internal")
    calls = rows.calls(
        spark,
        *(
            {"caller_phone_type": a, "callee_phone_type": b}
            for a in phone_types
            for b in phone_types
        )
    )
    call_types = collect_by_key(
        enrichment.enrich_calls(calls, rows.dictionary(spark)), "call_id", "call_type"
    )
    assert [
        [call_types[4 * caller + callee + 1] for callee in range(4)]
        for caller in range(4)
    ] == [
        ["external", "in", "in", "other"],
        ["out", "internal", "internal", "other"],
        ["out", "internal", "other", "other"],
        ["other"] * 4,
    ]


def test_dictionary_join_compares_timestamps_and_fans_out_on_overlaps(spark):
    dictionary = rows.dictionary(
        spark,
        {"service": "Old", "date_end": NOON},
        {"service": "New", "date_start": NOON},
        {"service": "General", "service_name": "0"},
    )
    calls = rows.calls(
        spark,
        {},
        {"start_time": after_noon(microseconds=1)},
        {"service_name": None},
        {"start_time": None},
    )
    assert collect_multiset(
        enrichment.enrich_calls(calls, dictionary), "call_id", "service"
    ) == Counter([(1, "Old"), (1, "New"), (2, "New"), (3, "General"), (4, None)])


def test_targets_join_compares_report_days_and_requires_end_date(spark):
    targets = rows.targets(
        spark, {"date_end": datetime(2024, 1, 10, 1)}, {"date_end": None, "sl_sec": 99}
    )
    calls = rows.calls(
        spark,
        {"start_time": after_noon(hours=9, seconds=-1)},
        {"start_time": after_noon(hours=9)},
    )
    joined = enrichment.attach_targets(
        enrichment.get_customer_contacts(calls, rows.dictionary(spark)), targets
    )
    assert collect_by_key(joined, "call_id", "sl_sec") == {1: 20, 2: None}


@pytest.mark.parametrize(
    ("chat_clients", "counted"), [(("Acme",), 1), (("Other's",), 0), ((), 0)]
)
def test_conferenced_chats_count_only_for_listed_clients(spark, chat_clients, counted):
    calls = rows.calls(
        spark,
        {"media_type": "CHAT", "disposition": "CONFERENCED"},
        {"disposition": "CONFERENCED"},
    )
    contacts = enrichment.get_customer_contacts(calls, rows.dictionary(spark))
    flagged = with_flags(contacts, replace(DEFAULT_RULES, chat_clients=chat_clients))
    assert collect_by_key(flagged, "call_id", "call_all", "flag_with_talk") == {
        1: (counted, counted),
        2: (0, 0),
    }


def test_null_hold_time_makes_handle_time_null_for_voice_but_not_email(spark):
    calls = rows.calls(
        spark, {"hold_time": None}, {"hold_time": None, "media_type": "EMAIL"}
    )
    mart = build_mart(
        calls, rows.dictionary(spark), rows.targets(spark), metrics=[Metric.AHT]
    )
    assert collect_by_key(mart, "media_type", "chisl") == {"VOICE": None, "EMAIL": 60}


def test_report_is_sorted_with_nulls_last(spark):
    calls = rows.calls(
        spark,
        {"start_time": None},
        {"tenant_name": "unmapped"},
        {},
        {"start_time": after_noon(hours=-6)},
    )
    report = format_report(
        build_mart(
            calls, rows.dictionary(spark), rows.targets(spark), metrics=[Metric.SL]
        )
    )
    assert [(row.dt_n_h, row.client) for row in report.collect()] == [
        ("09", "Acme"),
        ("15", "Acme"),
        ("15", None),
        (None, None),
    ]
