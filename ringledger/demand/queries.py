"""Demand and capacity queries that run over a directory of input tables."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from ringledger.demand import capacity, volumes, waiting
from ringledger.sources.inputs import Inputs


def wait_percentiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute exact weekly wait time percentiles to complement the mart's averages."""
    return waiting.compute_wait_percentiles(Inputs(spark, data_dir).calls)


def patience_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate how long callers queue before abandoning, treating answered calls as censored."""
    return waiting.compute_patience_curve(Inputs(spark, data_dir).calls)


def approx_handle_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate handle time quantiles per service and media type."""
    return waiting.estimate_handle_time_quantiles(Inputs(spark, data_dir).calls)


def volume_anomalies(
    spark: SparkSession,
    data_dir: str,
    first_hour: datetime = datetime(2021, 12, 27),
    last_hour: datetime = datetime(2022, 1, 30, 20),
) -> DataFrame:
    """Detect hours in which a tenant's inbound volume surged or dropped relative to previous weeks."""
    return volumes.detect_volume_anomalies(
        volumes.compute_hourly_volumes(Inputs(spark, data_dir).calls),
        first_hour,
        last_hour,
    )


def peak_concurrency(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute peak concurrent voice calls and total line time per hour, for line capacity planning."""
    return capacity.compute_peak_concurrency(Inputs(spark, data_dir).calls)


def staffing_requirement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the operators required per hour to answer 80% of voice calls within 20 seconds."""
    return capacity.compute_staffing_requirement(Inputs(spark, data_dir).calls)


def staffing_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare required and active operators for each hour of the week to identify understaffing."""
    return capacity.compute_staffing_gaps(Inputs(spark, data_dir).calls)
