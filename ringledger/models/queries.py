"""Queries that train and score the models on a directory of input tables."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from ringledger.demand.volumes import compute_hourly_volumes
from ringledger.models import contacts, forecast, profiles
from ringledger.sources.inputs import Inputs
from ringledger.sources.warehouse import Warehouse


def volume_forecast(
    spark: SparkSession, data_dir: str, week_start: date = date(2022, 1, 17)
) -> DataFrame:
    """Forecast each tenant's hourly inbound volume for one week from the preceding seven weeks."""
    return forecast.forecast_week(
        compute_hourly_volumes(Inputs(spark, data_dir).calls), week_start
    )


def abandon_risk_model(
    spark: SparkSession,
    data_dir: str,
    warehouse_dir: str | None = None,
    train_before: date = date(2022, 1, 17),
) -> DataFrame:
    """Train and save a model that predicts on arrival which callers will abandon the queue."""
    return contacts.predict_abandon_risk(
        Inputs(spark, data_dir).calls, Warehouse.at(spark, warehouse_dir), train_before
    )


def handle_time_model(
    spark: SparkSession,
    data_dir: str,
    warehouse_dir: str | None = None,
    train_before: date = date(2022, 1, 17),
) -> DataFrame:
    """Train and save a model that predicts handle time from service, medium, subject and operator."""
    return contacts.predict_handle_time(
        Inputs(spark, data_dir).calls, Warehouse.at(spark, warehouse_dir), train_before
    )


def repeat_contact_model(
    spark: SparkSession,
    data_dir: str,
    warehouse_dir: str | None = None,
    train_before: date = date(2022, 1, 2),
    score_before: date = date(2022, 1, 29),
) -> DataFrame:
    """Train and save a model that predicts whether a caller will make a repeat contact within 24 hours."""
    legacy_calls = Inputs(spark, data_dir).legacy_calls
    warehouse = Warehouse.at(spark, warehouse_dir)
    return contacts.predict_repeat_contact_risk(
        legacy_calls, warehouse, train_before, score_before
    )


def service_profile_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster services by hourly call distribution to find those that can share shifts."""
    return profiles.cluster_profiles(
        profiles.build_service_profiles(Inputs(spark, data_dir).calls)
    )
