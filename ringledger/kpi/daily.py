"""Daily KPI reports built on the mart.

Every KPI is a ratio of summed numerators and denominators, never an average of ratios. Window
functions run over one row per day, so partition size is bounded by the date range, not client volume.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ringledger.functions.ratios import compare_fractions, ratio
from ringledger.functions.time import truncate_to_day
from ringledger.mart.enrichment import REPORT_NAME_COLUMNS
from ringledger.mart.metrics import Metric

PLAN_METRICS = {
    "sl": Metric.SL,
    "sl_plan": Metric.SL_PLAN,
    "lcr": Metric.LCR,
    "lcr_plan": Metric.LCR_PLAN,
    "aht": Metric.AHT,
    "aht_plan": Metric.AHT_PLAN,
    "awt": Metric.AWT,
}
FUNNEL_METRICS = {
    "arrived": Metric.ARRIVED,
    "ended_in_menu": Metric.ENDED_IN_MENU,
    "self_served": Metric.SELF_SERVED,
    "offered": Metric.OFFERED,
    "answered": Metric.ANSWERED,
    "lost_in_queue": Metric.LOST_IN_QUEUE,
    "lost_ringing": Metric.LOST_RINGING,
    "not_reached": Metric.NOT_REACHED,
}
TREND_METRICS = (Metric.SL, Metric.LCR, Metric.AHT, Metric.AWT)


def _filter_daily_inbound(mart: DataFrame) -> DataFrame:
    return mart.filter("call_type = 'in' AND dt_d IS NOT NULL").withColumn(
        "report_day", truncate_to_day("dt_d")
    )


def _sum_metric(metric: Metric, value_expr: str) -> Column:
    return F.expr(f"sum(IF(metric_order = {metric:d}, {value_expr}, NULL))")


def compute_daily_kpi_vs_plan(mart: DataFrame) -> DataFrame:
    """Compute inbound KPIs, their targets and target-met flags per day, client and media type."""
    fractions = {
        name: (_sum_metric(metric, "chisl"), _sum_metric(metric, "znam"))
        for name, metric in PLAN_METRICS.items()
    }

    def compare_to_plan(name: str) -> Column:
        return compare_fractions(fractions[name], fractions[f"{name}_plan"])

    return (
        _filter_daily_inbound(mart)
        .groupBy("report_day", "client", "media_type")
        .agg(
            *(ratio(*fraction).alias(name) for name, fraction in fractions.items()),
            (compare_to_plan("sl") >= 0).alias("sl_met"),
            (compare_to_plan("lcr") <= 0).alias("lcr_met"),
            (compare_to_plan("aht") <= 0).alias("aht_met"),
        )
    )


def find_breach_streaks(daily_kpis: DataFrame) -> DataFrame:
    """Find streaks of consecutive days on which a client missed its service-level target, with the worst day of each."""
    day_window = Window.partitionBy("client", "media_type").orderBy("report_day")
    return (
        daily_kpis.filter("NOT sl_met")
        .withColumn(
            "streak", F.unix_date("report_day") - F.row_number().over(day_window)
        )
        .groupBy("client", "media_type", "streak")
        .agg(
            F.min("report_day").alias("first_day"),
            F.max("report_day").alias("last_day"),
            F.count("*").cast("int").alias("streak_days"),
            F.min("sl").alias("worst_sl"),
            F.min_by("report_day", F.struct("sl", "report_day")).alias("worst_day"),
        )
        .drop("streak")
    )


def compute_rolling_kpi_trend(mart: DataFrame) -> DataFrame:
    """Compute each client's KPIs for the day, the trailing seven days and the seven days before that."""
    daily_totals = (
        _filter_daily_inbound(mart)
        .filter(F.col("metric_order").isin(*map(int, TREND_METRICS)))
        .groupBy("client", "metric_order", "report_day")
        .agg(F.sum("chisl").alias("chisl"), F.sum("znam").alias("znam"))
    )
    day_window = Window.partitionBy("client", "metric_order").orderBy(
        F.unix_date("report_day")
    )

    def rolling_ratio(start_offset: int, end_offset: int) -> Column:
        frame = day_window.rangeBetween(start_offset, end_offset)
        return ratio(F.sum("chisl").over(frame), F.sum("znam").over(frame))

    return daily_totals.select(
        "client",
        "metric_order",
        "report_day",
        ratio("chisl", "znam").alias("day_value"),
        rolling_ratio(-6, 0).alias("week_value"),
        rolling_ratio(-13, -7).alias("previous_week_value"),
    )


def compute_contact_funnel(mart: DataFrame) -> DataFrame:
    """Count inbound calls and chats at each funnel stage, from arrival to answer or loss, per day and service."""
    return (
        _filter_daily_inbound(mart)
        .filter("media_type IN ('VOICE', 'CHAT')")
        .groupBy("report_day", *REPORT_NAME_COLUMNS, "media_type")
        .agg(
            *(
                _sum_metric(metric, "bigint(chisl)").alias(name)
                for name, metric in FUNNEL_METRICS.items()
            )
        )
        .withColumns(
            {
                "unexplained": F.expr(
                    "offered - answered - lost_in_queue - lost_ringing - not_reached"
                ),
                "answer_share": ratio("answered", "offered"),
            }
        )
    )
