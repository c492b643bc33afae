from collections import defaultdict

import pytest

from ringledger.sqlspec import StatementRegistry
from ringledger.workforce import monitoring, performance, queries
from tests import rows
from tests.brute_force import page_rank
from tests.comparison import connect_duckdb
from tests.rows import after_noon, collect_multiset


def test_occupancy_does_not_double_count_overlapping_calls(spark):
    calls_df = rows.calls(
        spark,
        {"duration": 100, "talk_time": 100},
        {
            "start_time": after_noon(seconds=10),
            "duration": 20,
            "talk_time": 20,
            "hold_time": -5,
        },
        {
            "start_time": after_noon(seconds=150),
            "duration": 40,
            "talk_time": 30,
            "acw_time": 10,
        },
    )
    occupancy_df = performance.compute_operator_occupancy(calls_df)
    assert collect_multiset(
        occupancy_df, "summed_seconds", "busy_seconds", "span_seconds", "occupancy"
    ) == {(160, 140, 200, 0.7): 1}


def test_consult_rank_matches_reference_pagerank(spark, rough_dir):
    edges = connect_duckdb(rough_dir).sql(f"""
        SELECT caller_login_id, callee_login_id, count(*) FROM ({StatementRegistry()["current_calls"]})
        WHERE caller_phone_type = 'INTERNAL' AND callee_phone_type = 'INTERNAL' AND caller_login_id <> callee_login_id
        GROUP BY ALL""")
    edges = edges.fetchall()
    ranked_rows = queries.operator_consult_rank(spark, rough_dir).collect()

    assert {row.operator_id: row.score for row in ranked_rows} == pytest.approx(
        page_rank(edges), rel=1e-9
    )
    for row in ranked_rows:
        assert row.asked == sum(
            weight for caller, _, weight in edges if caller == row.operator_id
        )
        assert row.was_asked == sum(
            weight for _, callee, weight in edges if callee == row.operator_id
        )


def test_monitoring_samples_eligible_calls_uniformly(spark, rough_dir):
    eligible_calls = connect_duckdb(rough_dir).sql(
        f"""
        SELECT operator_id, date_trunc('week', start_time_msk)::DATE, list_sort(list(DISTINCT call_id))
        FROM (FROM ({StatementRegistry()["mapped_calls"]}) QUALIFY loaded_at = max(loaded_at) OVER (PARTITION BY call_id))
        WHERE talk_time > 0 AND flag_monitoring = 1 AND operator_id IS NOT NULL GROUP BY ALL"""
    )
    eligible_by_group = {
        (operator_id, week_start): call_ids
        for operator_id, week_start, call_ids in eligible_calls.fetchall()
    }
    sampled_by_group = defaultdict(set)
    relative_positions = []
    for row in queries.monitoring_sample(spark, rough_dir).collect():
        eligible_ids = eligible_by_group[row.operator_id, row.week_start]
        assert row.eligible == len(eligible_ids)
        sampled_by_group[row.operator_id, row.week_start].add(row.call_id)
        relative_positions.append(
            (eligible_ids.index(row.call_id) + 0.5) / len(eligible_ids)
        )

    assert {group: len(call_ids) for group, call_ids in sampled_by_group.items()} == {
        group: min(3, len(call_ids)) for group, call_ids in eligible_by_group.items()
    }
    assert sum(relative_positions) / len(relative_positions) == pytest.approx(
        0.5, abs=0.04
    )


def test_monitoring_sample_depends_on_seed_but_not_on_input_order(spark):
    calls_df = rows.calls(spark, *[{}] * 30)
    dictionary_df = rows.dictionary(spark, {"flag_monitoring": 1})
    baseline_sample = collect_multiset(
        monitoring.sample_calls_for_monitoring(calls_df, dictionary_df, seed=1)
    )
    assert (
        collect_multiset(
            monitoring.sample_calls_for_monitoring(
                calls_df.repartition(5), dictionary_df, seed=1
            )
        )
        == baseline_sample
    )
    assert (
        collect_multiset(
            monitoring.sample_calls_for_monitoring(calls_df, dictionary_df, seed=2)
        )
        != baseline_sample
    )
