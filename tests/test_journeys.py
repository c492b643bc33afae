import numpy as np
import pytest

from ringledger.functions.dispositions import LOST_WHILE_WAITING
from ringledger.journeys import follow_ups, legs, queries
from ringledger.sqlspec import StatementRegistry
from tests import rows
from tests.comparison import connect_duckdb
from tests.rows import OUTBOUND, after_noon, collect_multiset, collect_by_key

SAME_INTERACTION = {"global_interaction_id": "same"}


def test_journey_uses_latest_version_of_each_leg_in_order(spark):
    calls = rows.calls(
        spark,
        SAME_INTERACTION
        | {
            "start_time": after_noon(minutes=5),
            "service_name": "billing",
            "disposition": None,
            "talk_time": -1,
        },
        SAME_INTERACTION
        | {
            "service_name": None,
            "disposition": "TRANSFERRED",
            "callee_login_id": None,
            "queue_time": None,
        },
        SAME_INTERACTION | {"pending_time": 7},
        SAME_INTERACTION | {"service_name": "withdrawn"},
        SAME_INTERACTION | OUTBOUND | {"call_id": 4, "loaded_at": after_noon(days=99)},
    )
    journey = legs.build_interaction_journeys(calls).drop(
        "global_interaction_id", "started_at", "tenant_name"
    )
    assert collect_multiset(journey) == {(3, 1, "0>sales>billing", None, 1, 7, 119): 1}


def test_callback_attempts_must_start_within_24_hours_after_request(spark):
    request = {"disposition": "CALLBACK_REQUESTED"}
    calls = rows.calls(
        spark,
        SAME_INTERACTION | request,
        SAME_INTERACTION
        | request
        | OUTBOUND
        | {"start_time": after_noon(hours=24), "talk_time": 0},
        request | {"global_interaction_id": None},
        SAME_INTERACTION | OUTBOUND,
        SAME_INTERACTION | OUTBOUND | {"start_time": after_noon(hours=24, seconds=1)},
        OUTBOUND | {"global_interaction_id": None, "start_time": after_noon(hours=1)},
    )
    assert collect_by_key(
        follow_ups.compute_callback_fulfilment(calls),
        "call_id",
        "attempts",
        "first_attempt_at",
        "outcome",
    ) == {
        1: (1, after_noon(hours=24), "tried"),
        2: (1, after_noon(hours=24, seconds=1), "reached"),
        3: (0, None, "missed"),
    }


def test_recovery_matches_next_answered_call_and_ignores_null_phones(spark):
    lost = {"disposition": "NO_ANSWER"}
    hour_later = {"start_time": after_noon(hours=1)}
    null_phone = {"from_phone": None}
    calls = rows.calls(
        spark,
        lost,
        lost | null_phone,
        {},
        hour_later,
        hour_later,
        hour_later | null_phone,
    )
    assert collect_by_key(
        follow_ups.compute_lost_call_recovery(calls), "call_id", "recovery_call_id"
    ) == {1: 4, 2: None}


def test_final_loss_probability_matches_direct_solution(spark, data_dir):
    transitions = connect_duckdb(data_dir).sql(f"""
        SELECT [tenant_name, service_name] AS service,
               lead(service) OVER (PARTITION BY global_interaction_id ORDER BY leg), disposition
        FROM ({StatementRegistry()["inbound_legs"]})""")
    actual = {
        (row.tenant_name, row.service_name): row
        for row in queries.transfer_final_loss(spark, data_dir).collect()
    }
    index = {service: position for position, service in enumerate(actual)}
    leg_counts = np.zeros(len(index))
    lost_counts = np.zeros(len(index))
    transfer_counts = np.zeros((len(index), len(index)))
    for service, next_service, disposition in transitions.fetchall():
        leg_counts[index[tuple(service)]] += 1
        if next_service:
            transfer_counts[index[tuple(service)], index[tuple(next_service)]] += 1
        else:
            lost_counts[index[tuple(service)]] += disposition in LOST_WHILE_WAITING

    expected = np.column_stack(
        [
            leg_counts,
            transfer_counts.sum(axis=1),
            lost_counts,
            np.linalg.solve(np.diag(leg_counts) - transfer_counts, lost_counts),
        ]
    )
    assert np.array([row[2:] for row in actual.values()]) == pytest.approx(
        expected, rel=1e-9, abs=1e-14
    )
