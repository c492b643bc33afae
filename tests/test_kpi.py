from collections import Counter
from datetime import date, datetime

from ringledger import schemas
from ringledger.kpi import daily, periods, usage
from ringledger.mart.metrics import Metric
from ringledger.sources.frames import create_literal_df
from tests import rows
from tests.rows import collect_multiset, collect_by_key


def _make_mart_df(spark, *values):
    """Build a mart DataFrame from (day of January, metric, numerator, denominator) tuples."""
    dimensions = {"client": "Acme", "media_type": "VOICE", "call_type": "in"}
    records = [
        {
            **dimensions,
            "dt_d": datetime(2024, 1, day),
            "metric_order": int(metric),
            "chisl": numerator,
            "znam": denominator,
        }
        for day, metric, numerator, denominator in values
    ]
    return create_literal_df(spark, schemas.MART, records)


def test_kpi_equal_to_target_is_met_despite_float_rounding(spark):
    assert 7 / 10 < 2.1 / 3
    undefined_lcr = ((1, Metric.LCR, 0, 0), (1, Metric.LCR_PLAN, 1, 5))
    mart = _make_mart_df(
        spark, (1, Metric.SL, 7, 10), (1, Metric.SL_PLAN, 2.1, 3), *undefined_lcr
    )
    assert collect_multiset(
        daily.compute_daily_kpi_vs_plan(mart), "sl_met", "lcr_met", "aht_met"
    ) == {(True, None, None): 1}


def test_breach_streak_ends_on_met_target_or_missing_day(spark):
    hits_by_day = {1: 3, 2: 1, 3: 1, 4: 9, 5: 2, 7: 2}
    values = [
        row
        for day, hits in hits_by_day.items()
        for row in ((day, Metric.SL, hits, 10), (day, Metric.SL_PLAN, 8, 10))
    ]
    streaks = daily.find_breach_streaks(
        daily.compute_daily_kpi_vs_plan(_make_mart_df(spark, *values))
    )
    actual = collect_by_key(streaks, "first_day", "streak_days", "worst_day")
    assert {
        first.day: (length, worst.day) for first, (length, worst) in actual.items()
    } == {
        1: (3, 2),
        5: (1, 5),
        7: (1, 7),
    }


def test_rolling_trend_uses_calendar_day_windows_and_ratio_of_sums(spark):
    trend = daily.compute_rolling_kpi_trend(
        _make_mart_df(
            spark, (1, Metric.SL, 1, 2), (2, Metric.SL, 1, 1), (8, Metric.SL, 0, 9)
        )
    )
    values = collect_by_key(
        trend, "report_day", "day_value", "week_value", "previous_week_value"
    )
    assert values[date(2024, 1, 8)] == (0.0, 0.1, 0.5)


def test_hierarchy_totals_distinguish_null_service_from_subtotal(spark):
    totals = periods.compute_hierarchy_totals(
        _make_mart_df(spark, (1, Metric.ARRIVED, 4, None), (2, Metric.ARRIVED, 1, None))
    )
    assert collect_multiset(
        totals, "grain", "client", "service", "chisl", "ratio"
    ) == Counter(
        [
            *(
                (grain, "Acme", None, 5, None)
                for grain in ("service", "tenant", "client")
            ),
            ("all", None, None, 5, None),
        ]
    )


def test_call_is_billed_once_per_matching_contract(spark):
    dictionary = rows.dictionary(
        spark,
        {"covenant": "A"},
        {"covenant": "A", "service": "Other"},
        {"covenant": "B"},
    )
    calls = rows.calls(spark, {}, {"talk_time": -5})
    contract_usage = usage.compute_contract_usage(calls.union(calls), dictionary)
    assert collect_by_key(contract_usage, "covenant", "calls", "talk_seconds") == {
        "A": (2, 60),
        "B": (2, 60),
    }
