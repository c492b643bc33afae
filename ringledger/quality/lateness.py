"""Checks for late-arriving records that miss the refresh window, and the mart drift they cause."""

from __future__ import annotations

from datetime import date, datetime

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ringledger.deliveries import get_first_deliveries
from ringledger.functions.calls import clamp_non_negative, report_time
from ringledger.functions.ratios import ratio
from ringledger.functions.time import (
    truncate_to_day,
    hours,
    date_to_day_index,
    timestamp_literal,
)
from ringledger.mart.days import calls_of_days, report_days
from ringledger.mart.metrics import build_metric_rows
from ringledger.mart.rollup import (
    ADDITIVE_MEASURES,
    ROLLUP_KEY,
    merge_rollups,
    build_hourly_rollup,
)
from ringledger.operators.joins import join_null_safe
from ringledger.rules import DEFAULT_RULES, Rules
from ringledger.schemas import MART_KEY
from ringledger.sources.workspace import materialise


def profile_late_arrivals(calls: DataFrame, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Return, per tenant, the cumulative share of calls captured by a refresh lookback of ``days_late`` days."""
    arrival_day = truncate_to_day(F.col("loaded_at") + hours(rules.log_offset_hours))
    days_late = clamp_non_negative(
        F.datediff(arrival_day, truncate_to_day(report_time(rules)))
    ).alias("days_late")
    first_deliveries = get_first_deliveries(calls).filter("start_time IS NOT NULL")
    call_counts = first_deliveries.groupBy("tenant_name", days_late).agg(
        F.count("*").alias("calls")
    )
    tenant_window = Window.partitionBy("tenant_name")
    cumulative_share = ratio(
        F.sum("calls").over(tenant_window.orderBy("days_late")),
        F.sum("calls").over(tenant_window),
    )
    return call_counts.withColumn("covered_share", cumulative_share)


def compare_marts(stored: DataFrame, fresh: DataFrame) -> DataFrame:
    """Return the keys that are 'missing' from the stored mart, 'surplus' in it, or whose values 'changed'."""

    def prefix_measures(mart: DataFrame, prefix: str) -> DataFrame:
        return mart.selectExpr(
            *MART_KEY,
            f"chisl AS {prefix}_chisl",
            f"znam AS {prefix}_znam",
            f"TRUE AS in_{prefix}",
        )

    drift_expr = (
        "CASE WHEN in_stored IS NULL THEN 'missing' WHEN in_fresh IS NULL THEN 'surplus'"
        " WHEN NOT (stored_chisl <=> fresh_chisl AND stored_znam <=> fresh_znam) THEN 'changed' END AS drift"
    )
    return (
        join_null_safe(
            prefix_measures(stored, "stored"),
            prefix_measures(fresh, "fresh"),
            MART_KEY,
            "full",
        )
        .selectExpr(
            *MART_KEY,
            drift_expr,
            "stored_chisl",
            "stored_znam",
            "fresh_chisl",
            "fresh_znam",
        )
        .filter("drift IS NOT NULL")
    )


def mart_drift(
    calls: DataFrame,
    dictionary: DataFrame,
    targets: DataFrame,
    built_at: datetime,
    cutoff: date,
    rules: Rules = DEFAULT_RULES,
) -> DataFrame:
    """Return the drift caused by records loaded since ``built_at`` on days that a refresh from ``cutoff`` skips.

    Only days with late records are read, and only hourly groups with late records are compared.
    """
    is_late = F.col("loaded_at") >= timestamp_literal(built_at)
    skipped_days = {
        day
        for day in report_days(calls.filter(is_late), rules)
        if day is None or day < date_to_day_index(cutoff)
    }
    affected_calls = calls_of_days(calls, skipped_days, rules)
    late_rollup = materialise(
        build_hourly_rollup(
            affected_calls.filter(is_late),
            dictionary,
            targets,
            rules,
            ADDITIVE_MEASURES,
        )
    )
    on_time_rollup = build_hourly_rollup(
        affected_calls.filter(~is_late), dictionary, targets, rules, ADDITIVE_MEASURES
    )
    baseline_rollup = materialise(
        join_null_safe(
            on_time_rollup, late_rollup.select(*ROLLUP_KEY), ROLLUP_KEY, "left_semi"
        )
    )
    return compare_marts(
        build_metric_rows(baseline_rollup, rules),
        build_metric_rows(merge_rollups(baseline_rollup, late_rollup), rules),
    )
