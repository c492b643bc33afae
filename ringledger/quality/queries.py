"""Entry points that run the data quality checks on a directory of input tables."""

from __future__ import annotations

from datetime import date, datetime

from pyspark.sql import DataFrame, SparkSession

from ringledger.quality import coverage, lateness, redelivery, validation
from ringledger.sources.inputs import Inputs
from ringledger.sources.warehouse import Warehouse


def call_validation(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Write valid records, quarantine invalid ones and return the rejection reasons for each."""
    raw_calls = Inputs(spark, data_dir).read("call_detail")
    _, quarantine_table = validation.validate_calls(
        raw_calls, Warehouse.at(spark, warehouse_dir)
    )
    return quarantine_table.read().select("call_id", "loaded_at", "reasons")


def unknown_dispositions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report unrecognised disposition codes, which the mart silently excludes from its volumes."""
    return coverage.find_unknown_dispositions(Inputs(spark, data_dir).calls)


def dictionary_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report services whose records are unmapped or duplicated by the dictionary join."""
    inputs = Inputs(spark, data_dir)
    return coverage.check_dictionary_coverage(inputs.calls, inputs.dictionary)


def unmapped_causes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report why records are unmapped, such as a misspelt or missing service or a gap in its versions."""
    inputs = Inputs(spark, data_dir)
    return coverage.classify_unmapped_records(inputs.calls, inputs.dictionary)


def target_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each client's contacts that match no target, multiple targets, or only open-ended targets."""
    inputs = Inputs(spark, data_dir)
    return coverage.check_target_coverage(
        inputs.calls, inputs.dictionary, inputs.targets
    )


def late_arrival_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how many days of refresh lookback are needed to capture each tenant's late-arriving records."""
    return lateness.profile_late_arrivals(Inputs(spark, data_dir).calls)


def correction_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report which columns later deliveries correct, with the number of affected calls and the delay."""
    return redelivery.profile_corrections(Inputs(spark, data_dir).calls)


def volume_bridge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile mart volumes with actual contacts, attributing the excess to redeliveries and dimension overlaps."""
    inputs = Inputs(spark, data_dir)
    return redelivery.reconcile_volumes(inputs.calls, inputs.dictionary, inputs.targets)


def mart_drift(
    spark: SparkSession,
    data_dir: str,
    built_at: datetime = datetime(2022, 1, 26),
    cutoff: date = date(2022, 1, 24),
    day_column: str | None = None,
) -> DataFrame:
    """Report the mart drift caused by late-arriving records on days outside the refresh window."""
    inputs = Inputs(spark, data_dir, day_column=day_column)
    return lateness.mart_drift(
        inputs.dated_calls(), inputs.dictionary, inputs.targets, built_at, cutoff
    )
