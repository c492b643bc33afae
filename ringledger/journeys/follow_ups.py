"""Follow-up outcomes for callback requests and lost calls.

Joining each such call to all later calls with the same number or interaction would be quadratic for
a hot key such as a gateway. Instead, triggering calls and their follow-ups are combined into one event
sequence and scanned in reverse, so that each triggering call gets a running aggregate of all later events.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ringledger.deliveries import current_calls
from ringledger.functions.calls import is_inbound, is_outbound
from ringledger.functions.dispositions import (
    CALLBACK,
    LOST_WHILE_WAITING,
    has_disposition,
)
from ringledger.functions.time import hours
from ringledger.journeys.legs import INTERACTION_KEY
from ringledger.operators.sequences import RunningAggregate, SequenceWindow
from ringledger.rules import DEFAULT_RULES, Rules

# Event roles: follow-up, triggering call and deadline. On a tie, a follow-up sorts first and does not count as later.
_ANSWER, _QUESTION, _DEADLINE = range(3)
_EVENT_ORDER = ("at", "role")


def _explode_events(
    calls: DataFrame, *event_specs: tuple[int, Column, Column]
) -> DataFrame:
    """Emit one row per call and matching (role, condition, event time) spec. A call can match several specs."""
    events = F.array(
        *(
            F.when(
                condition, F.struct(F.lit(role).alias("role"), event_time.alias("at"))
            )
            for role, condition, event_time in event_specs
        )
    )
    return (
        calls.filter("start_time IS NOT NULL")
        .select("*", F.inline(events))
        .filter("role IS NOT NULL")
    )


def compute_callback_fulfilment(
    calls: DataFrame, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """For each callback request, count the attempts made by the deadline and report whether one reached the customer."""
    start_time = F.col("start_time")
    is_request = has_disposition(CALLBACK)
    deadline = start_time + hours(rules.repeat_hours)

    def build_events(df: DataFrame) -> DataFrame:
        return _explode_events(
            df,
            (_ANSWER, is_outbound() & F.col(INTERACTION_KEY).isNotNull(), start_time),
            (_QUESTION, is_request, start_time),
            (_DEADLINE, is_request, deadline),
        ).select(INTERACTION_KEY, *_EVENT_ORDER, "call_id", "start_time", "talk_time")

    role = F.col("role")
    reverse_window = SequenceWindow.fit(
        build_events(calls), [INTERACTION_KEY], _EVENT_ORDER
    ).reversed()
    lookahead_df = reverse_window.with_preceding(
        build_events(current_calls(calls, is_request | is_outbound())),
        later_attempts=RunningAggregate.total((role == _ANSWER).cast("int")),
        next_attempt=RunningAggregate.least(F.when(role == _ANSWER, F.col("at"))),
        next_talk=RunningAggregate.least(
            F.when((role == _ANSWER) & (F.col("talk_time") > 0), F.col("at"))
        ),
    )

    def earliest_within_deadline(time_col: str) -> Column:
        return F.min(F.when(F.col(time_col) <= deadline, F.col(time_col)))

    outcome_sql = "CASE WHEN reached_at IS NOT NULL THEN 'reached' WHEN attempts > 0 THEN 'tried' ELSE 'missed' END"
    return (
        lookahead_df.filter(role != _ANSWER)
        .groupBy("call_id", start_time.alias("requested_at"))
        .agg(
            F.sum(
                F.when(role == _QUESTION, 1).otherwise(-1) * F.col("later_attempts")
            ).alias("attempts"),
            earliest_within_deadline("next_attempt").alias("first_attempt_at"),
            earliest_within_deadline("next_talk").alias("reached_at"),
        )
        .withColumn("outcome", F.expr(outcome_sql))
    )


def compute_lost_call_recovery(
    calls: DataFrame, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Match each lost inbound call to the caller's next answered call to the same tenant within ``repeat_hours``."""
    caller_keys = ("tenant_name", "from_phone")
    start_time = F.col("start_time")
    is_recovery_candidate = F.expr(
        "talk_time > 0 AND tenant_name IS NOT NULL AND from_phone IS NOT NULL"
    )

    def build_events(df: DataFrame) -> DataFrame:
        event_specs = (
            (_ANSWER, is_recovery_candidate, start_time),
            (_QUESTION, has_disposition(LOST_WHILE_WAITING), start_time),
        )
        return _explode_events(df, *event_specs).select(
            *caller_keys, *_EVENT_ORDER, "call_id"
        )

    reverse_window = SequenceWindow.fit(
        build_events(calls.filter(is_inbound())), caller_keys, _EVENT_ORDER
    ).reversed()
    answered_call = F.when(F.col("role") == _ANSWER, F.struct("at", "call_id"))
    lookahead_df = reverse_window.with_preceding(
        build_events(current_calls(calls, is_inbound())),
        next=RunningAggregate.least(answered_call),
    )
    recovery_call = F.when(
        F.col("next.at") <= F.col("at") + hours(rules.repeat_hours), F.col("next")
    )
    return lookahead_df.filter(F.col("role") == _QUESTION).select(
        "call_id",
        F.col("at").alias("lost_at"),
        recovery_call["call_id"].alias("recovery_call_id"),
        recovery_call["at"].alias("recovered_at"),
    )
