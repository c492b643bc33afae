"""Hourly phone line and staffing requirements for voice traffic."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ringledger.deliveries import current_calls, get_current_inbound_calls
from ringledger.functions.calls import clamp_non_negative, report_time, total_seconds
from ringledger.functions.dispositions import (
    ABANDONED_IN_IVR,
    SELF_SERVED,
    has_disposition,
)
from ringledger.functions.erlang import required_operators
from ringledger.functions.time import (
    SECONDS_PER_DAY,
    SECONDS_PER_HOUR,
    truncate_to_day,
    truncate_to_hour,
    second_index,
    from_second_index,
)
from ringledger.rules import DEFAULT_RULES, Rules


def compute_peak_concurrency(
    calls: DataFrame, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Compute peak concurrent voice calls, the earliest peak time and total line time per tenant and hour.

    Calls are split at hour boundaries and their start and end events are aggregated per second, so
    each hour's running sum covers at most 3,601 rows regardless of call volume. Calls longer than
    a day are excluded because they were never hung up and do not occupy a real line.
    """
    has_valid_duration = F.col("duration").between(1, SECONDS_PER_DAY)
    intervals_df = (
        current_calls(
            calls, "media_type = 'VOICE' AND start_time IS NOT NULL", has_valid_duration
        )
        .withColumn("begins", second_index(report_time(rules)))
        .selectExpr("tenant_name", "begins", "begins + duration AS ends")
    )
    overlapping_hours_sql = (
        f"sequence(begins - begins % {SECONDS_PER_HOUR}, ends - 1, {SECONDS_PER_HOUR})"
    )
    boundary_events_sql = f"stack(2, greatest(begins - hour, 0), 1, least(ends - hour, {SECONDS_PER_HOUR}), -1)"
    deltas_df = (
        intervals_df.withColumn("hour", F.explode(F.expr(overlapping_hours_sql)))
        .selectExpr("tenant_name", "hour", f"{boundary_events_sql} AS (second, step)")
        .groupBy("tenant_name", "hour", "second")
        .agg(F.sum("step").alias("step"))
    )
    concurrent_calls = F.sum("step").over(
        Window.partitionBy("tenant_name", "hour").orderBy("second")
    )
    return (
        deltas_df.withColumn("lines", concurrent_calls)
        .groupBy("tenant_name", "hour")
        .agg(
            from_second_index("hour").alias("hour_start"),
            F.max("lines").alias("peak_calls"),
            from_second_index(
                F.expr("hour + max_by(second, struct(lines, -second))")
            ).alias("peak_time"),
            F.expr("-sum(step * second) AS line_seconds"),
        )
        .drop("hour")
    )


def _aggregate_hourly_traffic(
    calls: DataFrame, target_seconds: float, rules: Rules
) -> DataFrame:
    is_answered = F.col("talk_time") > 0
    handle_time = total_seconds(
        "talk_time", clamp_non_negative("hold_time"), clamp_non_negative("acw_time")
    )
    is_answered_in_time = is_answered & (
        total_seconds("queue_time", "pending_time") <= target_seconds
    )
    return (
        get_current_inbound_calls(
            calls,
            "media_type = 'VOICE'",
            ~has_disposition(ABANDONED_IN_IVR + SELF_SERVED),
        )
        .groupBy(
            "tenant_name", truncate_to_hour(report_time(rules)).alias("hour_start")
        )
        .agg(
            F.count("*").alias("offered"),
            F.count_if(is_answered).alias("answered"),
            F.avg(F.when(is_answered, handle_time)).alias("mean_handle"),
            F.count_distinct(F.when(is_answered, F.col("callee_login_id"))).alias(
                "operators_seen"
            ),
            F.count_if(is_answered_in_time).alias("answered_in_time"),
        )
    )


def _with_required_operators(
    hourly_df: DataFrame, target_level: float, target_seconds: float
) -> DataFrame:
    return (
        hourly_df.withColumn(
            "erlangs", F.col("offered") * F.col("mean_handle") / SECONDS_PER_HOUR
        )
        .withColumn(
            "need",
            required_operators(
                F.col("erlangs"), F.col("mean_handle"), target_level, target_seconds
            ),
        )
        .selectExpr("*", "int(need.operators) AS operators", "need.service_level")
    )


def compute_staffing_requirement(
    calls: DataFrame,
    target_level: float = 0.8,
    target_seconds: float = 20,
    rules: Rules = DEFAULT_RULES,
) -> DataFrame:
    """Compute the operators required to meet the target service level per tenant and hour, using Erlang C."""
    answered_hours_df = _aggregate_hourly_traffic(calls, target_seconds, rules).filter(
        "answered > 0"
    )
    staffing_df = _with_required_operators(
        answered_hours_df, target_level, target_seconds
    )
    return staffing_df.select(
        "tenant_name",
        "hour_start",
        "offered",
        "mean_handle",
        "erlangs",
        "operators",
        "service_level",
    )


def compute_staffing_gaps(
    calls: DataFrame,
    target_level: float = 0.8,
    target_seconds: float = 20,
    rules: Rules = DEFAULT_RULES,
) -> DataFrame:
    """Compare required and active operators per tenant, weekday (1 is Monday) and hour of day.

    Every hour with an offered call is included. Hours with no answered calls fall back to the tenant's
    mean handle time. If that is also null, the requirement defaults to one operator.
    """
    weekday = F.weekday(truncate_to_day("hour_start")) + 1
    hour = F.hour("hour_start")
    tenant_window = Window.partitionBy("tenant_name")
    tenant_mean_handle = F.try_divide(
        F.sum(F.expr("mean_handle * answered")).over(tenant_window),
        F.sum("answered").over(tenant_window),
    )
    hourly_df = _aggregate_hourly_traffic(calls, target_seconds, rules)
    hourly_df = hourly_df.withColumn(
        "mean_handle", F.coalesce("mean_handle", tenant_mean_handle)
    )
    return (
        _with_required_operators(hourly_df, target_level, target_seconds)
        .fillna(1, "operators")
        .groupBy("tenant_name", weekday.alias("weekday"), hour.alias("hour_of_day"))
        .agg(
            F.expr("count(*) AS hours"),
            F.expr("count_if(operators_seen < operators) AS hours_short"),
            F.expr("avg(operators) AS mean_needed"),
            F.expr("avg(operators_seen) AS mean_seen"),
            F.expr("sum(answered_in_time) / sum(offered) AS reached_level"),
        )
    )
