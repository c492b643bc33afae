"""Join interaction records to the two effective-dated dimensions: service dictionary and client targets.

Both joins are equi-joins with an additional range condition. Neither uses a broadcast hint: Spark
broadcasts a dimension whose measured size is below its threshold, and otherwise shuffles and
splits the skewed partitions of a large tenant or client.

Overlapping dimension rows fan out a record and unmatched records are retained, consistent with how
the published figures have always been counted. :mod:`ringledger.quality.coverage` reports both cases.
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ringledger.functions.calls import (
    call_direction,
    is_inbound,
    is_outbound,
    operator_id,
    report_time,
    service_key,
)
from ringledger.functions.time import truncate_to_day, seconds, timestamp_literal
from ringledger.rules import DEFAULT_RULES, Rules

OPEN_END_DATE = date(9999, 12, 31)

REPORT_NAME_COLUMNS = ("client", "tenant", "service")
SERVICE_ATTRIBUTES = (
    "flag_motiv",
    "flag_monitoring",
    "flag_act",
    "org_name",
    "covenant",
    "inn",
    "kpp",
)
TARGET_VALUE_COLUMNS = ("sl_sec", "sl_perc", "lcr_perc", "aht_sec")

VERSION_JOIN_KEY = ("version_tenant", "version_service")
PERIOD_JOIN_KEY = ("target_client", "target_call_type", "target_media_type")


def prepare_service_versions(dictionary: DataFrame) -> DataFrame:
    """Prepare the dictionary for joining on timestamp validity ranges. A null end defaults to ``OPEN_END_DATE``."""
    return dictionary.select(
        F.col("tenant_name").alias("version_tenant"),
        service_key().alias("version_service"),
        F.col("date_start").alias("valid_from"),
        F.coalesce("date_end", timestamp_literal(OPEN_END_DATE)).alias("valid_to"),
        *REPORT_NAME_COLUMNS,
        *SERVICE_ATTRIBUTES,
    )


def join_versions(calls: DataFrame, versions: DataFrame) -> DataFrame:
    """Left join each record to every version of its service that is valid at its raw start time."""
    tenant_and_time_match = F.expr(
        "tenant_name = version_tenant AND start_time >= valid_from AND start_time <= valid_to"
    )
    join_condition = tenant_and_time_match & (service_key() == F.col("version_service"))
    return calls.join(versions, join_condition, "left").drop(
        *VERSION_JOIN_KEY, "valid_from", "valid_to"
    )


def prepare_target_periods(targets: DataFrame) -> DataFrame:
    """Prepare the targets for joining on whole report days. A null end date is *not* treated as open-ended."""
    return targets.selectExpr(
        "client AS target_client",
        "call_type AS target_call_type",
        "media_type AS target_media_type",
        "CAST(date_start AS DATE) AS valid_from",
        "CAST(date_end AS DATE) AS valid_to",
        *TARGET_VALUE_COLUMNS,
    )


def join_periods(contacts: DataFrame, periods: DataFrame) -> DataFrame:
    """Left join each contact to every target period for its client, direction and media type that covers its report day."""
    join_condition = F.expr(
        "client = target_client AND call_type = target_call_type AND media_type = target_media_type"
        " AND _report_day >= valid_from AND _report_day <= valid_to"
    )
    return (
        contacts.withColumn("_report_day", truncate_to_day("start_time_msk"))
        .join(periods, join_condition, "left")
        .drop(*PERIOD_JOIN_KEY, "valid_from", "valid_to", "_report_day")
    )


def _join_dictionary(
    calls: DataFrame, dictionary: DataFrame, rules: Rules
) -> DataFrame:
    prepared_calls = calls.withColumns(
        {"call_type": call_direction(), "start_time_msk": report_time(rules)}
    )
    return join_versions(prepared_calls, prepare_service_versions(dictionary))


def enrich_calls(
    calls: DataFrame, dictionary: DataFrame, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Add the direction, report times, operator and effective-dated service mapping to every record."""
    derived_columns = {
        "end_time_msk": report_time(rules) + seconds("duration"),
        "operator_id": operator_id(),
    }
    return _join_dictionary(calls.withColumns(derived_columns), dictionary, rules)


def get_customer_contacts(
    calls: DataFrame, dictionary: DataFrame, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Return the enriched inbound and outbound records, the only ones the mart reports on."""
    return enrich_calls(calls.filter(is_inbound() | is_outbound()), dictionary, rules)


def match_contacts(
    calls: DataFrame, dictionary: DataFrame, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Like :func:`get_customer_contacts`, but without end time and operator, for records pruned to the join columns."""
    return _join_dictionary(
        calls.filter(is_inbound() | is_outbound()), dictionary, rules
    )


def attach_targets(contacts: DataFrame, targets: DataFrame) -> DataFrame:
    """Join enriched contacts to the service targets in effect for their client on the report day."""
    return join_periods(contacts, prepare_target_periods(targets))
