"""Job health reports from audit events: reliability, concurrent writes, recurring errors and overdue runs."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ringledger.audit import logs
from ringledger.audit.logs import FAILED, FINISHED, SCRIPT, STARTED, TABLE
from ringledger.functions.ratios import ratio
from ringledger.functions.text import message_signature
from ringledger.functions.time import (
    minutes_interval,
    seconds_between,
    timestamp_literal,
)
from ringledger.operators.intervals import count_overlaps
from ringledger.operators.sequences import RunningAggregate, SequenceWindow

MAX_RUN_MINUTES = 50


def compute_job_reliability(events: DataFrame, scripts: DataFrame) -> DataFrame:
    """Return each job's run counts by status, mean duration, last success and longest failure streak."""
    start_events = logs.events_of(events, SCRIPT).filter(F.col("status") == STARTED)
    window = SequenceWindow.fit(
        start_events, ["id_script"], ["undated", "date_start", "process_key"]
    )
    status = F.col("id_status_process")
    runs = logs.script_run_log(events).withColumn(
        "undated", F.col("date_start").isNull()
    )
    # Gaps and islands: consecutive failures share the same count of preceding non-failed runs.
    runs = window.with_preceding(
        runs, series=RunningAggregate.total((status != FAILED).cast("int"))
    )

    duration = seconds_between("date_start", "date_end")
    valid_duration = F.when((status == FINISHED) & (duration >= 0), duration)
    streak_stats = runs.groupBy("id_script", "series").agg(
        F.count("*").alias("runs"),
        F.count_if(status == FINISHED).alias("finished"),
        F.count_if(status == FAILED).alias("failed"),
        F.count_if(status == STARTED).alias("still_open"),
        F.sum(valid_duration).alias("seconds"),
        F.count(valid_duration).alias("timed_runs"),
        F.max(F.when(status == FINISHED, F.col("date_end"))).alias("last_success"),
    )
    job_stats = streak_stats.groupBy("id_script").agg(
        *(
            F.sum(col_name).alias(col_name)
            for col_name in ("runs", "finished", "failed", "still_open")
        ),
        ratio(F.sum("seconds"), F.sum("timed_runs")).alias("mean_seconds"),
        F.max("last_success").alias("last_success"),
        F.max("failed").alias("longest_failure_streak"),
    )
    return scripts.selectExpr("id AS id_script", "script_name").join(
        job_stats, "id_script", "right"
    )


def find_concurrent_table_writes(events: DataFrame, tables: DataFrame) -> DataFrame:
    """Return completed writes that overlapped another run's write to the same table."""
    writes = logs.table_run_log(events, tables).filter("date_start < date_end")
    overlap_counts = count_overlaps(
        writes,
        ["table_name"],
        "date_start",
        "date_end",
        "other_writers",
        sample=logs.events_of(events, TABLE),
    )
    concurrent_writes = overlap_counts.filter("other_writers > 0")
    return concurrent_writes.select(
        "process_key", "id_table", "date_start", "date_end", "other_writers"
    )


def aggregate_error_signatures(events: DataFrame) -> DataFrame:
    """Aggregate failures by error signature: the message with names and numbers masked."""
    signature = message_signature("exception_text").alias("signature")
    failures = events.filter(F.col("status") == FAILED).select(
        "seq", signature, "process_key", "id_script", "event_time"
    )
    return failures.groupBy("signature").agg(
        F.count_distinct("seq").alias("failures"),
        F.count_distinct("process_key").alias("runs"),
        F.count_distinct("id_script").alias("scripts"),
        F.min("event_time").alias("first_seen"),
        F.max("event_time").alias("last_seen"),
    )


def find_irregular_runs(
    events: DataFrame, as_of: datetime, limit_minutes: int = MAX_RUN_MINUTES
) -> DataFrame:
    """Return runs with inconsistent audit events, listing the failed checks in ``findings``.

    Aggregating events into a run log hides these problems. Each run and each of its table writes
    should have exactly one start and one end event. A missing end is reported only once the run has
    ended or has had no events since ``limit_minutes`` before ``as_of``, measured in the log's local time.
    """
    is_run = f"type_log = '{SCRIPT}'"
    is_write = f"type_log = '{TABLE}'"
    is_start = f"status = {STARTED}"
    is_end = f"status IN ({FAILED}, {FINISHED})"
    table_name_col = F.expr(f"IF({is_write}, table_name, NULL) AS table_name")
    step_stats = (
        events.filter("process_key IS NOT NULL")
        .groupBy(
            "seq",
            "process_key",
            "id_script",
            "type_log",
            table_name_col,
            "status",
            "event_time",
        )
        .count()
        .groupBy("process_key", "type_log", "table_name")
        .agg(
            F.expr("min(id_script) AS id_script"),
            F.expr("count(*) AS events"),
            F.expr("max(count) AS copies"),
            F.expr(f"count_if({is_start}) AS starts"),
            F.expr(f"count_if({is_end}) AS ends"),
            F.expr(f"min(event_time) FILTER (WHERE {is_start}) AS first_start"),
            F.expr(f"min(event_time) FILTER (WHERE {is_end}) AS first_end"),
            F.bool_or(
                F.col("event_time")
                >= timestamp_literal(as_of) - minutes_interval(limit_minutes)
            ).alias("is_recent"),
        )
    )
    is_inactive = "bool_or(is_recent) IS NOT TRUE"
    checks = {
        "no_start": f"count_if({is_run} AND starts > 0) = 0",
        "several_starts": f"bool_or({is_run} AND starts > 1)",
        "no_end": f"count_if({is_run} AND ends > 0) = 0 AND {is_inactive}",
        "several_endings": f"bool_or({is_run} AND ends > 1)",
        "ends_before_start": f"min(first_end) < min(first_start) FILTER (WHERE {is_run})",
        "repeated_event": "max(copies) > 1",
        "write_not_started": f"bool_or({is_write} AND starts = 0 AND ends > 0)",
        "write_left_open": f"bool_or({is_write} AND starts > ends) AND (bool_or({is_run} AND ends > 0) OR {is_inactive})",
        "write_ended_again": f"bool_or({is_write} AND ends > greatest(starts, 1))",
    }
    findings = F.concat_ws(
        ",", *(F.expr(f"IF({check}, '{name}', NULL)") for name, check in checks.items())
    )
    return (
        step_stats.groupBy("process_key")
        .agg(
            F.min("id_script").alias("id_script"),
            F.sum("events").alias("events"),
            findings.alias("findings"),
        )
        .filter("findings <> ''")
    )


def find_overdue_runs(
    script_log: DataFrame, as_of: datetime, limit_minutes: int = MAX_RUN_MINUTES
) -> DataFrame:
    """Return runs over the time limit: 'open' if still running at ``as_of`` (the log's local time), else 'slow'."""
    is_open = F.col("id_status_process") == STARTED
    effective_end = F.when(is_open, timestamp_literal(as_of)).otherwise(
        F.col("date_end")
    )
    overdue_runs = script_log.filter(
        effective_end > F.col("date_start") + minutes_interval(limit_minutes)
    )
    return overdue_runs.withColumn("verdict", F.when(is_open, "open").otherwise("slow"))
