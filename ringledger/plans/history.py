"""Unified history of customer contacts across the current and legacy platforms."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ringledger.deliveries import current_calls
from ringledger.functions.calls import is_customer_contact, report_time
from ringledger.mart.enrichment import get_customer_contacts
from ringledger.mart.rollup import GROUP_COLUMNS
from ringledger.rules import DEFAULT_RULES, Rules
from ringledger.schemas import STAGE_TIME_COLUMNS

_LEGACY_COLUMN_MAPPING = {
    "tenant_service_name": "client",
    "tenant_name_new": "tenant",
    "service_name_new": "service",
}


def _to_common_schema(contacts: DataFrame, origin: str) -> DataFrame:
    return contacts.select(
        F.lit(origin).alias("origin"),
        "call_id",
        "start_time_msk",
        *GROUP_COLUMNS,
        "disposition",
        "from_phone",
        F.col("custom1").alias("subject"),
        "duration",
        *STAGE_TIME_COLUMNS,
    ).distinct()


def build_unified_history(
    calls: DataFrame,
    dictionary: DataFrame,
    legacy_calls: DataFrame,
    rules: Rules = DEFAULT_RULES,
) -> DataFrame:
    """Return the inbound and outbound calls of both platforms, one row per call and reporting service.

    Each side is deduplicated before the union, while the current calls are still partitioned by ID
    and need no extra shuffle.
    """
    current_contacts = get_customer_contacts(current_calls(calls), dictionary, rules)
    legacy_contacts = (
        legacy_calls.filter(is_customer_contact())
        .withColumnsRenamed(_LEGACY_COLUMN_MAPPING)
        .withColumn("start_time_msk", report_time(rules))
    )
    return _to_common_schema(current_contacts, "current").union(
        _to_common_schema(legacy_contacts, "legacy")
    )
