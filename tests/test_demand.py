from bisect import bisect_left, bisect_right

import pytest
from pyspark.sql import functions as F

from ringledger.demand import capacity, queries, volumes, waiting
from ringledger.functions.erlang import required_operators
from ringledger.schemas import DOUBLE, columns
from ringledger.sqlspec import StatementRegistry
from tests import rows
from tests.brute_force import erlang_staffing
from tests.comparison import connect_duckdb
from tests.rows import after_noon, collect_multiset, collect_by_key, table


def test_peak_concurrency_spans_hours_without_arrivals_and_excludes_call_end(spark):
    calls = rows.calls(
        spark,
        {"start_time": after_noon(minutes=30), "duration": 9000},
        {"start_time": after_noon(minutes=40), "duration": 60},
        {"start_time": after_noon(minutes=41), "duration": 60},
    )
    assert collect_by_key(
        capacity.compute_peak_concurrency(calls),
        "hour_start",
        "peak_calls",
        "peak_time",
        "line_seconds",
    ) == {
        after_noon(hours=3): (2, after_noon(hours=3, minutes=40), 1920),
        after_noon(hours=4): (1, after_noon(hours=4), 3600),
        after_noon(hours=5): (1, after_noon(hours=5), 3600),
    }


@pytest.mark.parametrize("target", [0.8, 0.999])
def test_erlang_staffing_matches_reference_across_loads(spark, target):
    loads = [
        (load,) for load in (0.0003, 0.5, 1.0, 7.0, 99.9, 101.0, 2_500.0, 300_000.5)
    ]
    staffing_col = required_operators(F.col("load"), F.lit(900.0), target, 20)
    for row in (
        table(spark, columns(load=DOUBLE), *loads)
        .withColumn("need", staffing_col)
        .collect()
    ):
        assert tuple(row.need) == pytest.approx(
            erlang_staffing(row.load, 900.0, target), rel=1e-8
        )


def test_hourly_staffing_requirement_matches_reference(spark, rough_dir):
    hourly_stats = connect_duckdb(rough_dir).sql(f"""
        SELECT tenant_name, date_trunc('hour', start_time_msk), count(*),
               avg(talk_time + greatest(hold_time, 0) + greatest(acw_time, 0)) FILTER (talk_time > 0) AS handle
        FROM ({StatementRegistry()["current_calls"]})
        WHERE call_type = 'in' AND media_type = 'VOICE' AND start_time IS NOT NULL
          AND ifnull(disposition, '') NOT IN ('ABANDONED', 'SELF_SERVICE')
        GROUP BY ALL HAVING handle IS NOT NULL""")
    expected = {
        (tenant, hour): (
            offered,
            aht,
            offered * aht / 3600,
            *erlang_staffing(offered * aht / 3600, aht),
        )
        for tenant, hour, offered, aht in hourly_stats.fetchall()
    }
    actual = {
        row[:2]: row[2:]
        for row in queries.staffing_requirement(spark, rough_dir).collect()
    }
    assert actual.keys() == expected.keys()
    assert all(
        actual[key] == pytest.approx(values, rel=1e-9)
        for key, values in expected.items()
    )


def test_staffing_gaps_compare_required_and_observed_operators_by_hour_of_week(spark):
    assert [
        erlang_staffing(call_count * 600 / 3600, 600)[0] for call_count in (12, 1)
    ] == [4, 1]
    busy_hour_calls = [
        {"talk_time": 600, "queue_time": 10 * n, "callee_login_id": f"op.{n % 2}"}
        for n in range(12)
    ]
    gaps = capacity.compute_staffing_gaps(
        rows.calls(
            spark,
            *busy_hour_calls,
            {"talk_time": 600, "start_time": after_noon(weeks=1)},
        )
    )
    assert collect_multiset(gaps) == {("t0", 3, 15, 2, 1, 2.5, 1.5, 4 / 13): 1}


def test_hours_without_answered_calls_count_as_understaffed(spark):
    abandoned = {
        "disposition": "ABANDONED_QUEUE",
        "talk_time": 0,
        "start_time": after_noon(weeks=1),
    }
    gaps = capacity.compute_staffing_gaps(
        rows.calls(spark, {}, *[abandoned] * 50, abandoned | {"tenant_name": "silent"})
    )
    assert collect_by_key(
        gaps,
        "tenant_name",
        "hours",
        "hours_short",
        "mean_needed",
        "mean_seen",
        "reached_level",
    ) == {
        "t0": (2, 1, (1 + erlang_staffing(50 * 60 / 3600, 60)[0]) / 2, 0.5, 1 / 51),
        "silent": (1, 1, 1, 0, 0),
    }


def test_patience_curve_censors_answered_calls_and_can_reach_zero(spark):
    abandoned = (
        {"disposition": "ABANDONED_QUEUE", "queue_time": wait_seconds}
        for wait_seconds in (5, 9)
    )
    calls = rows.calls(spark, *abandoned, {"queue_time": 5}, {"queue_time": 8})
    assert collect_by_key(
        waiting.compute_patience_curve(calls), "waited", "at_risk", "still_waiting"
    ) == {5: (4, 0.75), 9: (1, 0.0)}


def test_handle_time_quantile_rank_error_is_within_half_a_percent(spark, rough_dir):
    groups = connect_duckdb(rough_dir).sql("""
        SELECT tenant_name, service_name, media_type, list_sort(list(handle))
        FROM (SELECT *, pending_time::BIGINT + talk_time + hold_time + acw_time AS handle FROM call_detail)
        WHERE talk_time > 0 AND handle IS NOT NULL GROUP BY ALL""")
    times_by_group = {group[:3]: group[3] for group in groups.fetchall()}
    quantiles = queries.approx_handle_quantiles(spark, rough_dir).collect()

    assert len(quantiles) == 3 * len(times_by_group)
    for row in quantiles:
        times = times_by_group[row[:3]]
        lower_rank = bisect_left(times, row.handle_seconds)
        upper_rank = bisect_right(times, row.handle_seconds)
        assert row.records == len(times) and upper_rank > lower_rank
        assert (
            100 * lower_rank / len(times) <= row.pct + 0.5
            and 100 * upper_rank / len(times) >= row.pct - 0.5
        )


def test_detects_volume_drop_in_hour_without_calls(spark):
    calls = rows.calls(
        spark,
        *(
            {"start_time": after_noon(weeks=week)}
            for week in range(4)
            for _ in range(15)
        ),
    )
    anomalies = volumes.detect_volume_anomalies(
        volumes.compute_hourly_volumes(calls),
        after_noon(weeks=4),
        after_noon(weeks=4, days=6),
    )
    assert collect_multiset(anomalies) == {
        ("t0", after_noon(weeks=4, hours=3), 0, 15.0, -3.75, "drop"): 1
    }
