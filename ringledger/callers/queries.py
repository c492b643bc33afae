"""Caller and contact subject queries that run against a directory of input tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ringledger.callers import identity, repeats, sketches, subjects
from ringledger.session import run_concurrently
from ringledger.sources.inputs import Inputs
from ringledger.sources.warehouse import Warehouse


def approx_unique_callers(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Save daily HyperLogLog sketches and use them to estimate distinct callers per day, per month and overall."""
    daily_sketches = sketches.daily_caller_sketches(Inputs(spark, data_dir).calls)
    return sketches.estimate_unique_callers(
        Warehouse.at(spark, warehouse_dir)
        .save("daily_caller_sketches", daily_sketches)
        .read()
    )


def approx_frequent_callers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the heavy hitters among inbound callers, such as gateways, switchboards and autodiallers."""
    return sketches.estimate_frequent_callers(Inputs(spark, data_dir).calls)


def approx_shared_callers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate how many callers each pair of tenants has in common."""
    return sketches.shared_callers(Inputs(spark, data_dir).calls)


def number_spellings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return phone numbers that appear in multiple formats and so count as multiple callers."""
    return identity.find_number_format_variants(Inputs(spark, data_dir).calls)


def caller_identity_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group the phone numbers, chat handles and email addresses that belong to the same customer."""
    return identity.build_identity_groups(Inputs(spark, data_dir).calls)


def subject_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each tenant's top ten contact subjects per month, ignoring case and whitespace."""
    return subjects.compute_subject_mix(Inputs(spark, data_dir).calls)


def subject_grouping(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster equivalent misspelt, reworded and free-text subjects from the current and legacy platforms."""
    inputs = Inputs(spark, data_dir)
    return subjects.group_subjects(
        inputs.calls.select("custom1").union(inputs.legacy_calls.select("custom1"))
    )


def missed_repeats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare repeat contact counts before and after subject grouping and identity resolution."""
    calls = Inputs(spark, data_dir).calls
    groupings = run_concurrently(
        spark,
        lambda: identity.build_identity_groups(calls),
        lambda: subjects.group_subjects(calls),
    )
    return repeats.count_missed_repeats(calls, *groupings)
