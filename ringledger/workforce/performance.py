"""Operator workload and occupancy metrics."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ringledger.deliveries import current_calls
from ringledger.functions.calls import (
    clamp_non_negative,
    operator_id,
    coalesce_zero,
    report_time,
    total_seconds,
)
from ringledger.functions.dispositions import TRANSFERRED, has_disposition
from ringledger.functions.ratios import ratio
from ringledger.functions.time import (
    truncate_to_day,
    second_index,
    from_second_index,
    truncate_to_week,
)
from ringledger.operators.intervals import with_uncovered_length
from ringledger.operators.ranking import rank_descending
from ringledger.rules import DEFAULT_RULES, Rules
from ringledger.sources.workspace import checkpoint


def _get_operator_calls(calls: DataFrame) -> DataFrame:
    return calls.withColumn("operator_id", operator_id()).dropna(
        subset=["operator_id", "start_time"]
    )


def build_operator_scorecard(
    calls: DataFrame, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Return weekly calls, conversations, transfers and mean handle time per operator, ranked by conversations."""
    has_talk_time = F.col("talk_time") > 0
    handle_time = total_seconds(
        "talk_time", coalesce_zero("hold_time"), coalesce_zero("acw_time")
    )
    weekly_stats = (
        _get_operator_calls(current_calls(calls))
        .groupBy(
            "operator_id", truncate_to_week(report_time(rules)).alias("week_start")
        )
        .agg(
            F.count("*").alias("calls"),
            F.count_if(has_talk_time).alias("talked"),
            F.count_if(has_disposition(TRANSFERRED)).alias("transfers"),
            F.avg(F.when(has_talk_time, handle_time)).alias("mean_handle"),
        )
    )
    # Checkpoint because ranking reads its input twice and the aggregate is much smaller than the source calls.
    ranked = rank_descending(
        checkpoint(weekly_stats), ["week_start"], "talked", "week_rank"
    )
    return ranked.select(*weekly_stats.columns, "week_rank")


def _get_busy_intervals(calls: DataFrame, rules: Rules) -> DataFrame:
    """Return each conversation's busy interval: talk and hold time before hang-up, plus after-call work."""
    hang_up_time = second_index(report_time(rules)) + F.col("duration")
    busy_start = hang_up_time - total_seconds(
        "talk_time", clamp_non_negative("hold_time")
    )
    return (
        _get_operator_calls(calls)
        .filter("duration > 0 AND talk_time > 0")
        .select(
            "operator_id",
            busy_start.alias("begins"),
            (hang_up_time + clamp_non_negative("acw_time")).alias("ends"),
        )
        .withColumn("report_day", truncate_to_day(from_second_index("begins")))
    )


def compute_operator_occupancy(
    calls: DataFrame, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Compute daily occupancy per operator, counting time in overlapping conversations only once."""
    group_keys = ["operator_id", "report_day"]
    intervals = with_uncovered_length(
        _get_busy_intervals(current_calls(calls), rules),
        group_keys,
        "begins",
        "ends",
        "new",
        _get_busy_intervals(calls, rules),
    )
    return (
        intervals.groupBy(*group_keys)
        .agg(
            F.expr("count(*) AS calls"),
            F.expr("sum(ends - begins) AS summed_seconds"),
            F.expr("sum(new) AS busy_seconds"),
            F.expr("max(ends) - min(begins) AS span_seconds"),
        )
        .withColumn("occupancy", ratio("busy_seconds", "span_seconds"))
    )
