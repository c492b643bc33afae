"""Detection of repeat contacts missed by exact matching on phone number and subject."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ringledger.deliveries import CALL_ORDER, get_current_inbound_calls
from ringledger.functions.calls import report_time
from ringledger.functions.time import hours, truncate_to_month
from ringledger.operators.ranking import first_per_group
from ringledger.operators.sequences import SequenceWindow
from ringledger.rules import DEFAULT_RULES, Rules
from ringledger.sources.workspace import checkpoint

# The (caller, subject) key columns for each matching strategy, from strictest to loosest.
_MATCH_KEYS = {
    "repeated_exactly": ("address", "subject"),
    "repeated_on_topic": ("address", "subject_group"),
    "repeated_by_customer": ("group_id", "subject_group"),
}


def count_missed_repeats(
    calls: DataFrame,
    identities: DataFrame,
    subject_groups: DataFrame,
    rules: Rules = DEFAULT_RULES,
) -> DataFrame:
    """Count contacts repeated within ``rules.repeat_hours`` per tenant and month, under three matching strategies.

    A contact is the first inbound leg of an interaction, provided it has a subject and comes from a
    personal address. Each strategy matches a superset of the repeats matched by the previous one.
    """
    legs = get_current_inbound_calls(calls).withColumn(
        "alone", F.expr("IF(global_interaction_id IS NULL, call_id, NULL)")
    )
    contacts = checkpoint(
        first_per_group(legs, ["global_interaction_id", "alone"], CALL_ORDER)
        .selectExpr(
            *CALL_ORDER, "tenant_name", "from_phone AS address", "custom1 AS subject"
        )
        .join(identities.select("address", "group_id"), "address")
        .join(subject_groups.select("subject", "subject_group"), "subject")
    )
    stack_args = ", ".join(
        f"'{name}', {caller_col}, {subject_col}"
        for name, (caller_col, subject_col) in _MATCH_KEYS.items()
    )
    keyed_contacts = contacts.selectExpr(
        *CALL_ORDER,
        "tenant_name",
        f"stack({len(_MATCH_KEYS)}, {stack_args}) AS (matching, caller, issue)",
    )
    window = SequenceWindow.fit(
        keyed_contacts, ["matching", "tenant_name", "caller", "issue"], CALL_ORDER
    )
    is_repeated = F.col("next.start_time") <= F.col("start_time") + hours(
        rules.repeat_hours
    )
    return (
        window.with_next(keyed_contacts, ["start_time"])
        .groupBy(
            "tenant_name", truncate_to_month(report_time(rules)).alias("report_month")
        )
        .agg(
            F.expr(f"count(*) DIV {len(_MATCH_KEYS)} AS contacts"),
            *(
                F.count_if(is_repeated & (F.col("matching") == name)).alias(name)
                for name in _MATCH_KEYS
            ),
        )
    )
