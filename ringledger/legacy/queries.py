"""Entry points that run the legacy platform reports on a directory of input tables."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from ringledger.functions.calls import is_customer_contact
from ringledger.legacy import episodes, first_contact, grid, report
from ringledger.legacy.report import ReportScope
from ringledger.mart.flags import DISPOSITION_FLAGS, TIMING_FLAGS
from ringledger.operators.ranking import sort_report
from ringledger.sources.inputs import Inputs

DEFAULT_SCOPE = ReportScope(
    first_day=date(2021, 10, 1),
    last_day=date(2022, 1, 12),
    allowed_clients=("Brelvika", "Зурнавель", "Tazmuro"),
    denied_clients=("Tazmuro", "Fendrash"),
)


def legacy_report(
    spark: SparkSession, data_dir: str, scope: ReportScope = DEFAULT_SCOPE
) -> DataFrame:
    """Build the standalone eight-metric report for the clients and date range in ``scope``."""
    return report.build_legacy_report(Inputs(spark, data_dir).legacy_calls, scope)


def legacy_rollup(
    spark: SparkSession, data_dir: str, scope: ReportScope = DEFAULT_SCOPE
) -> DataFrame:
    """Return the standalone report's 27 underlying measures, grouped by exact start time."""
    return report.legacy_rollup(Inputs(spark, data_dir).legacy_calls, scope)


def legacy_flags(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every inbound and outbound record with the row-level flags that the standalone report aggregates."""
    flagged_contacts = report.with_legacy_flags(
        Inputs(spark, data_dir).legacy_calls.filter(is_customer_contact())
    )
    return flagged_contacts.select(
        "call_id",
        "client",
        "call_type",
        *DISPOSITION_FLAGS,
        *TIMING_FLAGS,
        "flag_subject",
        "service_time",
    )


def first_contact_flags(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag each contact with no repeat for the same caller and subject within 24 hours."""
    return first_contact.compute_first_contact_flags(
        Inputs(spark, data_dir).legacy_calls
    )


def first_contact_resolution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the first-contact resolution rate per day, client and media type."""
    return first_contact.compute_first_contact_resolution(
        Inputs(spark, data_dir).legacy_calls
    )


def contact_episodes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sessionise repeat contacts into episodes by caller and subject."""
    return episodes.build_contact_episodes(Inputs(spark, data_dir).legacy_calls)


def service_grid(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the sorted combinations of month, client, tenant, service, media type and direction that had traffic."""
    return sort_report(
        grid.build_service_grid(Inputs(spark, data_dir).legacy_calls), grid.GRID_COLUMNS
    )


def service_grid_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the services that started or stopped having traffic from one month to the next."""
    return grid.find_grid_changes(
        grid.build_service_grid(Inputs(spark, data_dir).legacy_calls)
    )
