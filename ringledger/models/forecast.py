"""Forecast hourly inbound volume per tenant."""

from __future__ import annotations

from datetime import date

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ringledger.functions.time import (
    HOURS_PER_WEEK,
    date_to_hour_index,
    from_hour_index,
)
from ringledger.sources.workspace import materialise

# Number of expected calls at which a tenant's own seasonality gets half the weight.
_HOUR_PRIOR_WEIGHT = 15
_WEEKDAY_PRIOR_WEIGHT = 300


def _collect_total_volumes(
    history: DataFrame, first_hour: int, num_weeks: int
) -> np.ndarray:
    """Collect call totals across tenants into a (week, day, hour) array, sized only by ``num_weeks``."""
    volumes = np.zeros(num_weeks * HOURS_PER_WEEK)
    for hour, call_count in history.groupBy("hour").agg(F.sum("calls")).collect():
        volumes[hour - first_hour] = call_count
    return volumes.reshape(num_weeks, 7, 24)


def _sum_calls_by_slot(slot_sql: str, num_slots: int) -> Column:
    return F.expr(
        f"array({', '.join(f'sum(IF({slot_sql} = {slot}, calls, 0))' for slot in range(num_slots))})"
    )


def _tenant_seasonal_factor(
    observed_col: str, global_shares: np.ndarray, slot: Column, prior_weight: int
) -> Column:
    """Return the ratio of a tenant's observed to expected calls in a time slot, shrunk towards 1."""
    expected = F.col("total") * F.get(F.lit(global_shares.tolist()), slot)
    return (F.get(observed_col, slot) + prior_weight) / (expected + prior_weight)


def forecast_week(
    volumes: DataFrame, week_start: date, history_weeks: int = 7
) -> DataFrame:
    """Return the ``forecast`` and ``actual`` volume for each tenant and hour of a week.

    The forecast is the tenant's share of a baseline week computed across all tenants from the
    preceding weeks. It is adjusted by the tenant's own hour-of-day and weekday seasonality, with
    shrinkage for low-volume tenants. The baseline uses the median of each weekday, which makes it
    robust to holidays.
    """
    forecast_start = date_to_hour_index(week_start)
    history_start = forecast_start - history_weeks * HOURS_PER_WEEK
    volumes = materialise(
        volumes.filter(
            F.col("hour").between(history_start, forecast_start + HOURS_PER_WEEK - 1)
        )
    )
    history = volumes.filter(F.col("hour") < forecast_start)

    global_volumes = _collect_total_volumes(history, history_start, history_weeks)
    total_calls = max(float(global_volumes.sum()), 1.0)
    weekday_medians = np.median(global_volumes.sum(axis=2), axis=0)
    hour_shares = global_volumes.sum(axis=(0, 1)) / total_calls
    day_shares = global_volumes.sum(axis=(0, 2)) / total_calls

    hour_slot_sql = "int(hour % 24)"
    day_slot_sql = f"int((hour - {history_start}) DIV 24 % 7)"
    tenant_totals = history.groupBy("tenant_name").agg(
        F.sum("calls").alias("total"),
        _sum_calls_by_slot(hour_slot_sql, 24).alias("by_hour"),
        _sum_calls_by_slot(day_slot_sql, 7).alias("by_day"),
    )
    hour = F.expr(hour_slot_sql)
    day = F.expr(day_slot_sql)
    global_forecast = F.get(F.lit(weekday_medians.tolist()), day) * F.get(
        F.lit(hour_shares.tolist()), hour
    )
    forecast = (
        global_forecast
        * (F.col("total") / total_calls)
        * _tenant_seasonal_factor("by_hour", hour_shares, hour, _HOUR_PRIOR_WEIGHT)
        * _tenant_seasonal_factor("by_day", day_shares, day, _WEEKDAY_PRIOR_WEIGHT)
    )
    return (
        tenant_totals.withColumn(
            "hour",
            F.explode(
                F.sequence(
                    F.lit(forecast_start), F.lit(forecast_start + HOURS_PER_WEEK - 1)
                )
            ),
        )
        .select("tenant_name", "hour", forecast.alias("forecast"))
        .join(volumes, ["tenant_name", "hour"], "left")
        .select(
            "tenant_name",
            from_hour_index("hour").alias("hour_start"),
            F.zeroifnull("calls").alias("actual"),
            "forecast",
        )
    )
