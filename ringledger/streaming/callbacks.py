"""Match callback requests to outbound calls, regardless of arrival order."""

from __future__ import annotations

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ringledger.functions.calls import is_outbound
from ringledger.functions.dispositions import CALLBACK, has_disposition
from ringledger.functions.time import day_index, hours
from ringledger.journeys.legs import INTERACTION_KEY
from ringledger.operators.joins import salted_join, semi_join
from ringledger.rules import DEFAULT_RULES, Rules
from ringledger.schemas import BOOLEAN, LONG, TEXT, TIME, columns
from ringledger.sources.warehouse import Warehouse
from ringledger.sources.workspace import ScratchSpace
from ringledger.streaming.runtime import StreamJob, expand_days

_LEGS_SCHEMA = columns(
    global_interaction_id=TEXT, call_id=LONG, start_time=TIME, is_request=BOOLEAN
)
_MATCHES_SCHEMA = columns(
    request_id=LONG, requested_at=TIME, attempt_id=LONG, attempted_at=TIME
)
_REQUESTS_PER_BUCKET = 256


def _to_legs(calls: DataFrame, is_request: bool) -> DataFrame:
    return (
        calls.withColumn("is_request", F.lit(is_request))
        .select(*_LEGS_SCHEMA.names)
        .dropna()
    )


def find_new_matches(
    legs: DataFrame,
    rules: Rules,
    scratch: ScratchSpace,
    rows_per_bucket: int = _REQUESTS_PER_BUCKET,
) -> DataFrame:
    """Return request-attempt pairs within the callback deadline where at least one side has ``is_new`` set.

    New requests are joined to all attempts and existing requests only to new attempts, so earlier pairs
    are not recomputed. Including the day in the join key splits up long-running interactions.
    """
    deadline = F.col("requested_at") + hours(rules.repeat_hours)
    requests = (
        legs.filter("is_request")
        .selectExpr(
            INTERACTION_KEY,
            "call_id AS request_id",
            "start_time AS requested_at",
            "is_new AS request_is_new",
        )
        .withColumn(
            "day", F.explode(F.sequence(day_index("requested_at"), day_index(deadline)))
        )
    )
    attempts = (
        legs.filter("NOT is_request")
        .withColumn(
            "request_is_new",
            F.expr("explode(IF(is_new, array(TRUE, FALSE), array(TRUE)))"),
        )
        .selectExpr(
            INTERACTION_KEY,
            "call_id AS attempt_id",
            "start_time AS attempted_at",
            "request_is_new",
        )
        .withColumn("day", day_index("attempted_at"))
    )
    is_within_deadline = (F.col("attempted_at") > F.col("requested_at")) & (
        F.col("attempted_at") <= deadline
    )
    candidate_pairs = salted_join(
        requests,
        attempts,
        [INTERACTION_KEY, "day", "request_is_new"],
        rows_per_bucket,
        scratch,
    )
    return (
        candidate_pairs.filter(is_within_deadline)
        .select(*_MATCHES_SCHEMA.names)
        .distinct()
    )


def build_callback_match_job(
    requests: DataFrame,
    attempts: DataFrame,
    warehouse: Warehouse,
    rules: Rules = DEFAULT_RULES,
) -> StreamJob:
    """Build a job that appends each request-attempt match to ``callback_matches`` exactly once.

    ``requests`` and ``attempts`` are streams of interaction records. Without a watermark, a stream-stream
    join would keep every outbound call in executor state indefinitely. Legs are stored in
    ``callback_legs`` instead, and each micro-batch reads only its own and nearby date partitions.
    """
    legs_table = warehouse.partitioned("callback_legs", _LEGS_SCHEMA, "start_time")
    matches_table = warehouse.partitioned(
        "callback_matches", _MATCHES_SCHEMA, "requested_at"
    )
    window_days = math.ceil(rules.repeat_hours / 24)

    def match_batch(batch: DataFrame, _: str) -> None:
        batch_days = legs_table.partitions_of(batch)
        existing_legs = legs_table.read(
            expand_days(batch_days, window_days, window_days)
        )
        with ScratchSpace(batch.sparkSession) as scratch:
            new_legs = scratch.table(
                batch.distinct().join(existing_legs, _LEGS_SCHEMA.names, "left_anti")
            )
            related_legs = semi_join(
                existing_legs, new_legs, [INTERACTION_KEY], scratch
            )
            legs = new_legs.withColumn("is_new", F.lit(True)).unionByName(
                related_legs.withColumn("is_new", F.lit(False))
            )
            existing_matches = matches_table.read(
                expand_days(batch_days, window_days, 0)
            )
            new_matches = find_new_matches(scratch.table(legs), rules, scratch)
            matches_table.append(
                new_matches.join(existing_matches, _MATCHES_SCHEMA.names, "left_anti")
            )
            legs_table.append(new_legs)

    legs = _to_legs(requests.filter(has_disposition(CALLBACK)), True).union(
        _to_legs(attempts.filter(is_outbound()), False)
    )
    return StreamJob(legs, matches_table, match_batch)
