"""Check reports against hand-calculated results to catch logic errors shared by a query and its reference SQL."""

from collections import Counter
from datetime import date, datetime

import pytest

from ringledger import schemas
from ringledger.callers import identity, subjects
from ringledger.demand import waiting
from ringledger.journeys import legs, transfers
from ringledger.kpi import periods, usage
from ringledger.mart.metrics import Metric
from ringledger.mart.rollup import build_hourly_rollup
from ringledger.quality import coverage, lateness, redelivery
from ringledger.sources.frames import create_literal_df
from ringledger.users.duplicates import find_duplicate_users
from ringledger.workforce import performance
from tests import rows
from tests.rows import (
    NOON,
    OUTBOUND,
    after_noon,
    collect_multiset,
    collect_by_key,
    table,
)

JANUARY = date(2024, 1, 1)
MONDAY = date(2024, 1, 8)
SAME_INTERACTION = {"global_interaction_id": "same"}


def _make_lost_call_mart(spark, *values):
    """Build a mart DataFrame from (week offset from NOON, service, lost calls, eligible calls) tuples."""
    defaults = {"client": "Acme", "call_type": "in", "metric_order": int(Metric.LCR)}
    records = [
        {
            "dt_d": after_noon(weeks=week_offset),
            "service": service,
            "chisl": lost,
            "znam": eligible,
        }
        for week_offset, service, lost, eligible in values
    ]
    return create_literal_df(spark, schemas.MART, [defaults | row for row in records])


def test_number_format_variants(spark):
    phones = [
        *["+0001234567"] * 3,
        "000 123-45-67",
        "(000) 1234567",
        "+0007654321",
        "12",
        "1 2",
        None,
    ]
    calls_df = rows.calls(
        spark,
        *({"from_phone": phone} for phone in phones),
        {"from_phone": "0007654321", **OUTBOUND}
    )
    assert collect_multiset(identity.find_number_format_variants(calls_df)) == {
        ("+0001234567", 3, 5, 2): 1
    }


def test_duplicate_users(spark):
    users = [
        (5, 1, "Ann Lee", 30),
        (2, 2, " ann  LEE ", 30),
        (9, None, "Ann Lee", 30),
        (3, 1, "Ann Lee", 31),
    ]
    duplicates_df = find_duplicate_users(table(spark, schemas.USERS, *users))
    assert collect_multiset(duplicates_df) == Counter(
        [(5, "Ann Lee", 2, 3), (9, "Ann Lee", 2, 3)]
    )


def test_correction_profile(spark):
    def make_version(call_id, hours, **overrides):
        return {
            "call_id": call_id,
            "loaded_at": after_noon(hours=hours),
            **SAME_INTERACTION,
            **overrides,
        }

    reverted = [
        make_version(1, 0),
        make_version(1, 1, acw_time=9),
        make_version(1, 2, custom1=None),
    ]
    corrected = [make_version(2, 0), make_version(2, 6, custom1="Other", hold_time=1)]
    calls_df = rows.calls(spark, *reverted, *corrected, *[make_version(3, 0)] * 2)
    assert collect_multiset(redelivery.profile_corrections(calls_df)) == Counter(
        [("custom1", 2, 4.0, 6.0), ("hold_time", 1, 6.0, 6.0)]
    )


def test_worst_services(spark):
    service_counts = [
        ("summed", 1, 1),
        ("summed", 0, 9),
        ("busy", 10, 20),
        ("quiet", 1, 2),
        ("fourth", 1, 50),
        ("perfect", 0, 5),
    ]
    ranked_df = periods.rank_worst_services(
        _make_lost_call_mart(spark, *((0, *row) for row in service_counts))
    )
    assert collect_by_key(ranked_df, "place", "service", "lcr") == {
        1: ("busy", 0.5),
        2: ("quiet", 0.5),
        3: ("summed", 0.1),
    }


def test_change_drivers(spark):
    previous_week = [("stays", 10, 50), ("ends", 20, 50)]
    current_week = [("stays", 15, 150), (None, 5, 50)]
    mart_df = _make_lost_call_mart(
        spark,
        *((0, *row) for row in previous_week),
        *((1, *row) for row in current_week),
        (3, "stays", 1, 1)
    )
    drivers_df = periods.compute_change_drivers(mart_df)
    assert collect_multiset(drivers_df, "week_start") == {(date(2024, 1, 15),): 3}
    assert collect_by_key(
        drivers_df, "service", "part_before", "part_at_old_rate", "part_after"
    ) == {
        "stays": (0.1, pytest.approx(0.15), 0.075),
        "ends": (0.2, 0, 0),
        None: (0, 0.025, 0.025),
    }


def test_outbound_attempts(spark):
    unanswered = {**OUTBOUND, "talk_time": 0}
    calls_df = rows.calls(
        spark,
        SAME_INTERACTION
        | OUTBOUND
        | {"start_time": after_noon(hours=1), "caller_login_id": "op.1"},
        SAME_INTERACTION | unanswered | {"disposition": "CALLED_PARTY_BUSY"},
        unanswered | {"disposition": "ABANDONED"},
        SAME_INTERACTION | {"start_time": after_noon(hours=-1)},
    )
    assert collect_multiset(legs.summarise_outbound_attempts(calls_df)) == Counter(
        [("t0", 1, 2, 0, 1, 0, 1, 0.0), ("t0", 2, 1, 1, 0, 1, 0, 1.0)]
    )


def test_transfer_flows(spark):
    transferred = {"disposition": "TRANSFERRED"}
    lost_after_transfer = {
        "service_name": "support",
        "disposition": "ABANDONED_QUEUE",
        "start_time": after_noon(minutes=1),
    }
    flows_df = transfers.compute_transfer_flows(
        rows.calls(
            spark,
            SAME_INTERACTION | lost_after_transfer,
            SAME_INTERACTION | transferred,
            transferred,
            {},
        )
    )
    assert collect_multiset(flows_df) == {
        ("t0", "sales", True, "t0", "support", 1, 1): 1,
        ("t0", "sales", False, None, None, 1, 0): 1,
    }


def test_wait_percentiles(spark):
    answered = ({"queue_time": seconds, "pending_time": 1} for seconds in range(10))
    calls_df = rows.calls(
        spark, *answered, {"queue_time": 99, "talk_time": 0}, {"queue_time": -1}
    )
    assert collect_multiset(waiting.compute_wait_percentiles(calls_df)) == {
        ("t0", "VOICE", MONDAY, 10, 5, 8, 10, 10, 10): 1
    }


def test_subject_mix(spark):
    raw_subjects = ["Big bill", " big\u00a0 BILL", "b", "a", "  ", None]
    mix_df = subjects.compute_subject_mix(
        rows.calls(spark, *({"custom1": subject} for subject in raw_subjects)), places=2
    )
    assert collect_multiset(mix_df) == Counter(
        [("t0", JANUARY, 1, "big bill", 2, 0.5), ("t0", JANUARY, 2, "a", 1, 0.25)]
    )


def test_operator_scorecard(spark):
    calls_df = rows.calls(
        spark,
        {"hold_time": None, "acw_time": 30},
        {"disposition": "TRANSFERRED", "talk_time": 10},
        {"talk_time": 0},
        {**OUTBOUND, "caller_login_id": "op.2"},
    )
    assert collect_multiset(performance.build_operator_scorecard(calls_df)) == Counter(
        [("op.1", MONDAY, 3, 2, 1, 50.0, 1), ("op.2", MONDAY, 1, 1, 0, 60.0, 2)]
    )


def test_late_arrival_profile(spark):
    # In the registry's time zone, the date rolls over five hours after NOON.
    loads = [{"loaded_at": after_noon(hours=hours)} for hours in (-30, 4, 5, 72)]
    calls_df = rows.calls(
        spark,
        *loads,
        {"call_id": 2, "loaded_at": after_noon(days=9)},
        {"start_time": None}
    )
    profile_df = lateness.profile_late_arrivals(calls_df)
    assert collect_by_key(profile_df, "days_late", "calls", "covered_share") == {
        0: (2, 0.5),
        1: (1, 0.75),
        3: (1, 1.0),
    }


def test_dictionary_coverage(spark):
    dictionary_df = rows.dictionary(
        spark, {}, {"date_end": NOON}, {"date_end": NOON}, {"service_name": "0"}
    )
    start_overrides = (
        {"start_time": ts} for ts in (NOON, after_noon(seconds=1), after_noon(days=-99))
    )
    calls_df = rows.calls(spark, *start_overrides, {"service_name": None})
    assert collect_multiset(
        coverage.check_dictionary_coverage(calls_df, dictionary_df)
    ) == {("t0", "sales", 3, 1, 1, 2): 1}


def test_target_coverage(spark):
    targets_df = rows.targets(
        spark,
        {"date_end": after_noon(days=1)},
        {"date_end": datetime(2024, 1, 10)},
        {"date_end": None},
    )
    calls_df = rows.calls(
        spark,
        *({"start_time": after_noon(days=days)} for days in range(3)),
        {"media_type": "CHAT"}
    )
    coverage_df = coverage.check_target_coverage(
        calls_df, rows.dictionary(spark), targets_df
    )
    assert collect_multiset(coverage_df) == Counter(
        [("Acme", "in", "VOICE", 3, 1, 1, 1), ("Acme", "in", "CHAT", 1, 1, 0, 0)]
    )


def test_unknown_dispositions(spark):
    parked_calls = [
        {"disposition": "PARKED", "loaded_at": after_noon(days=days)} for days in (1, 3)
    ]
    unknown_df = coverage.find_unknown_dispositions(
        rows.calls(spark, *parked_calls, {}, {"disposition": None})
    )
    assert collect_multiset(unknown_df) == {
        ("t0", "PARKED", 2, 0.5, after_noon(days=1), after_noon(days=3)): 1
    }


def test_distinct_conferences(spark):
    conference = {"disposition": "CONFERENCED"}
    multi_hour_legs = [
        SAME_INTERACTION | conference | {"start_time": after_noon(hours=hours)}
        for hours in (0, 1)
    ]
    calls_df = rows.calls(
        spark,
        *multi_hour_legs,
        conference,
        conference | {"global_interaction_id": None},
        {}
    )
    assert collect_multiset(usage.count_distinct_conferences(calls_df)) == {
        (JANUARY, "t0", "VOICE", 4, 2): 1
    }


def test_service_level_variants(spark):
    lost_calls = [
        {"disposition": code, "talk_time": 0, "queue_time": 2}
        for code in ("ABANDONED", "ABANDONED_QUEUE")
    ]
    calls_df = rows.calls(spark, {"queue_time": 20}, {"queue_time": 21}, *lost_calls)
    variants_df = periods.compute_service_level_variants(
        build_hourly_rollup(calls_df, rows.dictionary(spark), rows.targets(spark))
    )
    assert collect_multiset(variants_df) == {
        (JANUARY, "Acme", "VOICE", 1, 4, 2, 1 / 6, 1 / 2): 1
    }
