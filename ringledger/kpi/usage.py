"""Monthly usage computed directly from call records, because the corresponding mart measures are not additive."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ringledger.deliveries import current_calls
from ringledger.functions.calls import (
    clamp_non_negative,
    is_inbound,
    is_outbound,
    report_time,
)
from ringledger.functions.dispositions import CONFERENCE, has_disposition
from ringledger.functions.time import truncate_to_month
from ringledger.mart.enrichment import get_customer_contacts
from ringledger.rules import DEFAULT_RULES, Rules


def compute_contract_usage(
    calls: DataFrame, dictionary: DataFrame, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Aggregate billable calls and talk time per legal entity and contract, deduplicating calls within each group."""
    group_keys = (
        "report_month",
        "org_name",
        "inn",
        "kpp",
        "covenant",
        "media_type",
        "call_type",
    )
    return (
        get_customer_contacts(current_calls(calls), dictionary, rules)
        .withColumn("report_month", truncate_to_month("start_time_msk"))
        .select("call_id", "talk_time", *group_keys)
        .distinct()
        .groupBy(*group_keys)
        .agg(
            F.count("*").alias("calls"),
            F.count_if(F.col("talk_time") > 0).alias("talked"),
            F.sum(clamp_non_negative("talk_time")).alias("talk_seconds"),
        )
    )


def count_distinct_conferences(
    calls: DataFrame, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Count distinct conferences per month. Summing hourly counts would double count any that span two hours."""
    is_conference = has_disposition(CONFERENCE)
    return (
        calls.filter(is_inbound() | is_outbound())
        .groupBy(
            truncate_to_month(report_time(rules)).alias("report_month"),
            "tenant_name",
            "media_type",
        )
        .agg(
            F.count_if(is_conference).alias("conference_records"),
            F.count_distinct(
                F.when(is_conference, F.col("global_interaction_id"))
            ).alias("conferences"),
        )
    )
