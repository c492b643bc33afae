"""First-contact resolution (FCR): contacts with no repeat for the same caller and subject within the repeat window."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ringledger.deliveries import CALL_ORDER
from ringledger.functions.calls import is_customer_contact
from ringledger.functions.dispositions import ANSWERED, has_disposition_sql
from ringledger.functions.ratios import ratio
from ringledger.functions.time import truncate_to_day, hours
from ringledger.mart.rollup import aggregate_measures
from ringledger.operators.sequences import SequenceWindow
from ringledger.rules import DEFAULT_RULES, Rules

# Caller and subject. Gateway phone numbers make this key heavily skewed.
ISSUE_KEY = ("from_phone", "custom1")

# The numerator counts unanswered contacts and the denominator does not, so the rate can exceed 1.
_FCR_ELIGIBLE_SQL = "call_type = 'in' AND custom1 IS NOT NULL"
RESOLUTION_MEASURES = {
    "flag_fcr": f"count_if({_FCR_ELIGIBLE_SQL} AND flag_fcr = 1)",
    "flag_fcr_znam": f"count_if({_FCR_ELIGIBLE_SQL} AND {has_disposition_sql(ANSWERED)})",
}


def filter_timestamped_contacts(legacy_calls: DataFrame) -> DataFrame:
    """Return inbound and outbound records with a non-null start time."""
    return legacy_calls.filter(is_customer_contact()).filter("start_time IS NOT NULL")


def filter_identified_inbound_contacts(legacy_calls: DataFrame) -> DataFrame:
    """Return inbound records with a non-null start time, caller and subject."""
    return legacy_calls.filter("call_type = 'in'").dropna(
        subset=["start_time", *ISSUE_KEY]
    )


def with_first_contact_flag(
    contacts: DataFrame, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Add ``repeat_call_id`` (the next contact within the repeat window) and ``flag_fcr`` (1 if there is none)."""
    contacts_with_next = SequenceWindow.fit(contacts, ISSUE_KEY, CALL_ORDER).with_next(
        contacts, CALL_ORDER
    )
    has_repeat = F.col("next.start_time") <= F.col("start_time") + hours(
        rules.repeat_hours
    )
    return contacts_with_next.withColumns(
        {
            "flag_fcr": F.when(has_repeat, 0).otherwise(1),
            "repeat_call_id": F.when(has_repeat, F.col("next.call_id")),
        }
    ).drop("next")


def compute_first_contact_flags(
    legacy_calls: DataFrame, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Compute the FCR flag for every contact. Duplicates count as repeats, so at most one copy is marked resolved."""
    contacts = filter_timestamped_contacts(legacy_calls).select(
        "call_id", "start_time", "call_type", *ISSUE_KEY
    )
    return with_first_contact_flag(contacts, rules).drop("repeat_call_id")


def compute_first_contact_resolution(
    legacy_calls: DataFrame, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Compute the FCR rate per day, client and media type. Outbound contacts count as repeats but are not scored."""
    contacts = (
        filter_timestamped_contacts(legacy_calls)
        .filter("custom1 IS NOT NULL")
        .select(
            *CALL_ORDER,
            *ISSUE_KEY,
            "call_type",
            "media_type",
            "disposition",
            "tenant_service_name",
        )
    )
    inbound_contacts = with_first_contact_flag(contacts, rules).filter(
        "call_type = 'in'"
    )
    group_keys = [
        truncate_to_day("start_time").alias("call_day"),
        F.col("tenant_service_name").alias("client"),
        "media_type",
    ]
    return aggregate_measures(
        inbound_contacts, group_keys, RESOLUTION_MEASURES
    ).withColumn("fcr", ratio("flag_fcr", "flag_fcr_znam"))
