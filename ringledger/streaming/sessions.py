"""Sessionise the calls handled by each operator into work sessions."""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ringledger.functions.calls import operator_id, coalesce_zero
from ringledger.functions.time import (
    SECONDS_PER_DAY,
    hours,
    minutes_interval,
    second_index,
)
from ringledger.operators.joins import semi_join
from ringledger.schemas import LONG, TEXT, TIME, columns
from ringledger.sources.warehouse import Warehouse
from ringledger.sources.workspace import ScratchSpace
from ringledger.streaming.runtime import StreamJob, expand_days

_SESSIONS_SCHEMA = columns(
    operator_id=TEXT,
    first_start=TIME,
    last_start=TIME,
    records=LONG,
    talk_seconds=LONG,
    last_batch=TEXT,
    filed_at=TIME,
)


def _aggregate_partial_sessions(calls: DataFrame, gap_minutes: int) -> DataFrame:
    """Pre-aggregate calls by operator and ``gap_minutes`` time bucket; calls in a bucket always share a session."""
    time_bucket = F.floor(second_index("start_time") / (60 * gap_minutes)).alias(
        "stretch"
    )
    return (
        calls.groupBy("operator_id", time_bucket)
        .agg(
            F.min("start_time").alias("first_start"),
            F.max("start_time").alias("last_start"),
            F.count("*").alias("records"),
            F.sum(coalesce_zero("talk_time")).alias("talk_seconds"),
        )
        .drop("stretch")
    )


def _merge_sessions(
    existing_sessions: DataFrame, partial_sessions: DataFrame, gap_minutes: int
) -> DataFrame:
    """Return new and updated sessions, with ``absorbs`` identifying the existing sessions each one replaces."""
    operator_window = Window.partitionBy("operator_id").orderBy("first_start")
    active_until = F.max("last_start").over(
        operator_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    is_existing = F.col("last_batch").isNotNull()
    return (
        existing_sessions.unionByName(partial_sessions, allowMissingColumns=True)
        .withColumn(
            "opens",
            F.when(
                F.col("first_start") <= active_until + minutes_interval(gap_minutes), 0
            ).otherwise(1),
        )
        .withColumn("session", F.sum("opens").over(operator_window))
        .groupBy("operator_id", "session")
        .agg(
            F.min("first_start").alias("first_start"),
            F.max("last_start").alias("last_start"),
            F.sum("records").alias("records"),
            F.sum("talk_seconds").alias("talk_seconds"),
            F.collect_list(
                F.when(is_existing, F.struct("first_start", "filed_at"))
            ).alias("absorbs"),
            F.bool_and(is_existing).alias("unchanged"),
        )
        .filter("NOT unchanged")
    )


def operator_sessions(
    calls: DataFrame, warehouse: Warehouse, gap_minutes: int = 30
) -> StreamJob:
    """Build a job that maintains ``operator_sessions``; a gap of more than ``gap_minutes`` ends a session.

    A late-arriving call can bridge two existing sessions, which are then merged. The window function
    processes at most two rows per operator per gap interval. Each session stores the key of the
    micro-batch that last updated it, which is used to detect replays.

    The partition column ``filed_at`` is the start time for sessions shorter than a day and null otherwise.
    A micro-batch therefore only needs to read nearby date partitions and the small null partition.
    """
    table = warehouse.partitioned("operator_sessions", _SESSIONS_SCHEMA, "filed_at")
    gap_days = math.ceil(60 * gap_minutes / SECONDS_PER_DAY)
    partition_time = F.when(
        F.col("last_start") < F.col("first_start") + hours(24), F.col("first_start")
    )

    def merge_batch(batch: DataFrame, batch_key: str) -> None:
        with ScratchSpace(batch.sparkSession) as scratch:
            partial_sessions = scratch.table(
                _aggregate_partial_sessions(batch, gap_minutes)
            )
            batch_days = table.partitions_of(
                partial_sessions.selectExpr(
                    "explode(array(first_start, last_start)) AS filed_at"
                )
            )
            existing_sessions = table.read(
                {None, *expand_days(batch_days, 1 + gap_days, gap_days)}
            )
            if (
                not batch_days
                or not existing_sessions.filter(
                    F.col("last_batch") == batch_key
                ).isEmpty()
            ):
                return
            related_sessions = semi_join(
                existing_sessions, partial_sessions, ["operator_id"], scratch
            )
            merged_sessions = scratch.table(
                _merge_sessions(related_sessions, partial_sessions, gap_minutes)
            )
            updates = merged_sessions.withColumns(
                {"last_batch": F.lit(batch_key), "filed_at": partition_time}
            )
            table.merge(
                updates,
                merged_sessions.select("operator_id", F.inline("absorbs")),
                ["operator_id", "first_start"],
            )

    operator_calls = calls.select(
        operator_id().alias("operator_id"), "start_time", "talk_time"
    )
    return StreamJob(
        operator_calls.dropna(subset=["operator_id", "start_time"]),
        table,
        merge_batch,
        cache_batches=False,
    )
