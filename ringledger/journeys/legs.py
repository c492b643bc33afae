"""Ordering and aggregation of the call legs within an interaction."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ringledger.deliveries import CALL_ORDER, current_calls
from ringledger.functions import dispositions as codes
from ringledger.functions.calls import (
    is_inbound,
    is_outbound,
    coalesce_zero,
    service_key,
    total_seconds,
)
from ringledger.functions.dispositions import has_disposition
from ringledger.functions.ratios import ratio
from ringledger.operators.sequences import SLICE_COLUMN, SequenceWindow

INTERACTION_KEY = "global_interaction_id"


def get_ordered_legs(
    calls: DataFrame, condition: Column, *columns: Column | str
) -> tuple[SequenceWindow, DataFrame]:
    """Return the ordering window and the current legs that match ``condition`` and have a start time and interaction ID."""
    is_eligible = (
        condition & F.col("start_time").isNotNull() & F.col(INTERACTION_KEY).isNotNull()
    )
    window = SequenceWindow.fit(
        calls.filter(is_eligible), [INTERACTION_KEY], CALL_ORDER
    )
    return window, current_calls(calls, is_eligible).select(
        INTERACTION_KEY, *CALL_ORDER, *columns
    )


def _merge_journey_segments(segments_df: DataFrame, *keys: str) -> DataFrame:
    """Merge consecutive journey segments (single legs or pre-aggregated slices) into one segment per key."""
    return segments_df.groupBy(*keys).agg(
        F.min("head").alias("head"),
        F.max("tail").alias("tail"),
        F.expr(
            "array_join(sort_array(collect_list(struct(head, route))).route, '>') AS route"
        ),
        F.expr("array_distinct(flatten(collect_set(logins))) AS logins"),
        *(
            F.sum(metric).alias(metric)
            for metric in (
                "legs",
                "transfers",
                "operators",
                "wait_seconds",
                "talk_seconds",
            )
        ),
    )


def build_interaction_journeys(calls: DataFrame) -> DataFrame:
    """Build one customer journey per inbound interaction, including its route through services.

    To handle skew, interactions too large for one task are pre-aggregated per slice, and their
    operators are counted with a separate distinct count instead of being collected into an array.
    """
    window, segments_df = get_ordered_legs(
        calls,
        is_inbound(),
        F.struct(*CALL_ORDER, "tenant_name").alias("head"),
        F.struct(*CALL_ORDER, "disposition").alias("tail"),
        service_key().alias("route"),
        F.array("callee_login_id").alias("logins"),
        F.lit(0).alias("operators"),
        F.lit(1).alias("legs"),
        has_disposition(codes.TRANSFERRED).cast("int").alias("transfers"),
        total_seconds(coalesce_zero("queue_time"), coalesce_zero("pending_time")).alias(
            "wait_seconds"
        ),
        coalesce_zero("talk_time").alias("talk_seconds"),
    )
    segments_df, skewed_df = window.split(segments_df)
    if skewed_df is not None:
        slices_df = _merge_journey_segments(
            skewed_df, INTERACTION_KEY, SLICE_COLUMN
        ).drop("logins")
        operator_counts_df = skewed_df.groupBy(INTERACTION_KEY).agg(
            F.expr("count(DISTINCT logins[0]) AS operators")
        )
        segments_df = segments_df.unionByName(
            slices_df, allowMissingColumns=True
        ).unionByName(operator_counts_df, allowMissingColumns=True)
    # Nearly every interaction has only one or two rows here, so map-side aggregation would not reduce the shuffle.
    return _merge_journey_segments(
        segments_df.repartition(INTERACTION_KEY), INTERACTION_KEY
    ).selectExpr(
        INTERACTION_KEY,
        "head.start_time AS started_at",
        "head.tenant_name",
        "legs",
        "transfers",
        "route",
        "tail.disposition AS last_disposition",
        "operators + size(array_compact(logins)) AS operators",
        "wait_seconds",
        "talk_seconds",
    )


def summarise_outbound_attempts(calls: DataFrame) -> DataFrame:
    """Aggregate outbound voice call outcomes by tenant and attempt number."""
    is_manual = F.col("caller_login_id").isNotNull()
    outcomes = {
        "connected": F.col("talk_time") > 0,
        "busy": has_disposition(codes.BUSY),
        "manual_calls": is_manual,
        "autodials": ~is_manual
        & (F.col("talk_time") == 0)
        & has_disposition(codes.ABANDONED_IN_IVR + codes.SYSTEM),
    }
    window, attempts_df = get_ordered_legs(
        calls,
        is_outbound() & (F.col("media_type") == "VOICE"),
        "tenant_name",
        *(outcome.alias(name) for name, outcome in outcomes.items()),
    )
    return (
        window.with_position(attempts_df, "attempt")
        .groupBy("tenant_name", F.col("attempt").cast("int").alias("attempt"))
        .agg(
            F.count("*").alias("calls"),
            *(F.count_if(name).alias(name) for name in outcomes),
        )
        .withColumn("connect_rate", ratio("connected", "calls"))
    )
