"""Entry points that run the management reports on a directory of input tables.

Each report computes only the metrics it needs from the call records. If the mart is persisted in a
warehouse, pass ``warehouse.mart().read()`` to the underlying function instead.
"""

from __future__ import annotations

from collections.abc import Collection

from pyspark.sql import DataFrame, SparkSession

from ringledger.kpi import daily, periods, usage
from ringledger.mart.metrics import Metric, build_mart
from ringledger.mart.rollup import build_hourly_rollup
from ringledger.sources.inputs import Inputs


def _build_mart_from_inputs(
    spark: SparkSession, data_dir: str, metrics: Collection[Metric]
) -> DataFrame:
    inputs = Inputs(spark, data_dir)
    return build_mart(inputs.calls, inputs.dictionary, inputs.targets, metrics=metrics)


def daily_kpi_vs_plan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each client's daily service level, lost-call rate and handling time with its targets."""
    return daily.compute_daily_kpi_vs_plan(
        _build_mart_from_inputs(spark, data_dir, daily.PLAN_METRICS.values())
    )


def service_level_breach_streaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find streaks of consecutive days on which a client missed its service-level target."""
    return daily.find_breach_streaks(
        daily.compute_daily_kpi_vs_plan(
            _build_mart_from_inputs(spark, data_dir, (Metric.SL, Metric.SL_PLAN))
        )
    )


def rolling_kpi_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each client's rolling seven-day KPIs alongside those of the previous seven days."""
    return daily.compute_rolling_kpi_trend(
        _build_mart_from_inputs(spark, data_dir, daily.TREND_METRICS)
    )


def contact_funnel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the daily contact funnel from arrival to answer or loss."""
    return daily.compute_contact_funnel(
        _build_mart_from_inputs(spark, data_dir, daily.FUNNEL_METRICS.values())
    )


def kpi_hierarchy_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return monthly totals of every mart metric by service, tenant, client and overall."""
    return periods.compute_hierarchy_totals(
        _build_mart_from_inputs(spark, data_dir, tuple(Metric))
    )


def worst_services(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the three services with the highest lost-call rate per client and week."""
    return periods.rank_worst_services(
        _build_mart_from_inputs(spark, data_dir, (Metric.LCR,))
    )


def kpi_change_drivers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Attribute each client's week-over-week KPI change to the traffic mix and performance of its services."""
    return periods.compute_change_drivers(
        _build_mart_from_inputs(spark, data_dir, periods.CHANGE_DRIVER_METRICS)
    )


def service_level_variants(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare service level with IVR-ended calls and short abandons added to, or subtracted from, the denominator."""
    inputs = Inputs(spark, data_dir)
    return periods.compute_service_level_variants(
        build_hourly_rollup(inputs.calls, inputs.dictionary, inputs.targets)
    )


def contract_usage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return monthly traffic per legal entity and contract, without double counting."""
    inputs = Inputs(spark, data_dir)
    return usage.compute_contract_usage(inputs.calls, inputs.dictionary)


def distinct_conferences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return exact monthly conference counts, which cannot be derived by summing hourly distinct counts."""
    return usage.count_distinct_conferences(Inputs(spark, data_dir).calls)
