"""Sessionisation of contacts into episodes by caller and subject, split on an inactivity gap."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ringledger.deliveries import CALL_ORDER
from ringledger.functions.time import hours
from ringledger.legacy.first_contact import (
    ISSUE_KEY,
    filter_identified_inbound_contacts,
)
from ringledger.operators.sequences import RunningAggregate, SequenceWindow
from ringledger.rules import DEFAULT_RULES, Rules


def build_contact_episodes(
    legacy_calls: DataFrame, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Return one row per episode of inbound contacts, including the number of contacts the issue took."""
    inbound_contacts = filter_identified_inbound_contacts(legacy_calls)
    window = SequenceWindow.fit(inbound_contacts, ISSUE_KEY, CALL_ORDER)
    distinct_contacts = inbound_contacts.select(
        *ISSUE_KEY, *CALL_ORDER, "media_type", "disposition"
    ).distinct()

    with_previous_start = window.with_preceding(
        distinct_contacts, heard_last=RunningAggregate.greatest("start_time")
    )
    is_same_episode = F.col("start_time") <= F.col("heard_last") + hours(
        rules.repeat_hours
    )
    with_start_flag = with_previous_start.withColumn(
        "opens", F.when(is_same_episode, 0).otherwise(1)
    )
    return (
        window.with_preceding(
            with_start_flag, opened_before=RunningAggregate.total("opens")
        )
        .groupBy(*ISSUE_KEY, F.expr("opened_before + opens AS episode"))
        .agg(
            F.expr("min(IF(opens = 1, call_id, NULL)) AS first_call_id"),
            F.expr("min(start_time) AS first_start"),
            F.expr("max(start_time) AS last_start"),
            F.expr("count(*) AS contacts"),
            F.expr("count(DISTINCT media_type) AS media"),
            F.max_by("disposition", F.struct(*CALL_ORDER)).alias("last_disposition"),
        )
        .select(
            "first_call_id",
            *ISSUE_KEY,
            "first_start",
            "last_start",
            "contacts",
            "media",
            "last_disposition",
        )
    )
