"""Streaming aggregations that upsert updated groups into a table.

Each micro-batch writes the current totals of the affected groups rather than increments, so writes
are idempotent.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ringledger import schemas
from ringledger.audit.logs import SCRIPT, STARTED, events_of, script_run_log
from ringledger.functions.calls import is_inbound
from ringledger.functions.dispositions import LOST_WHILE_WAITING, has_disposition
from ringledger.mart.metrics import build_metric_rows
from ringledger.mart.rollup import ADDITIVE_MEASURES, build_hourly_rollup
from ringledger.operators.joins import semi_join
from ringledger.rules import DEFAULT_RULES, Rules
from ringledger.sources.tables import HashPartitionedTable
from ringledger.sources.warehouse import MART_NAME, Warehouse
from ringledger.sources.workspace import ScratchSpace
from ringledger.streaming.runtime import StreamJob

LIVE_MART_NAME = f"live_{MART_NAME}"


def build_live_mart_job(
    calls: DataFrame,
    dictionary: DataFrame,
    targets: DataFrame,
    warehouse: Warehouse,
    rules: Rules = DEFAULT_RULES,
    table_name: str = LIVE_MART_NAME,
) -> StreamJob:
    """Build a job that maintains the mart ``table_name`` over all records streamed so far.

    The job reuses the batch plan unchanged. Its state holds one row per hour and service, not per
    call. That state only covers streamed records, so the job writes to a dedicated mart and rejects
    a table populated by another writer.
    """
    mart = warehouse.mart(table_name)
    hourly_rollup = build_hourly_rollup(
        calls, dictionary, targets, rules, ADDITIVE_MEASURES
    )

    def upsert_batch(batch: DataFrame, _: str) -> None:
        mart.upsert(build_metric_rows(batch, rules), schemas.MART_KEY)

    return StreamJob(hourly_rollup, mart, upsert_batch, mirrors_state=True)


def queue_alerts(
    calls: DataFrame, warehouse: Warehouse, least_lost: int = 3, one_in: int = 5
) -> StreamJob:
    """Build a job that maintains ``queue_windows``: one-hour windows per tenant, sliding every 15 minutes.

    ``alert`` is set when a window has at least ``least_lost`` lost contacts and a loss rate above
    ``1 / one_in``.
    """
    lost_count = F.col("lost")
    window_stats = (
        calls.filter(is_inbound())
        .groupBy("tenant_name", F.window("start_time", "60 minutes", "15 minutes"))
        .agg(
            F.count("*").alias("records"),
            F.count_if(has_disposition(LOST_WHILE_WAITING)).alias("lost"),
            F.max("queue_time").alias("longest_queue"),
        )
        .select(
            "tenant_name",
            F.col("window.start").alias("window_start"),
            "records",
            "lost",
            "longest_queue",
        )
        .withColumn(
            "alert",
            (lost_count >= least_lost) & (lost_count * one_in > F.col("records")),
        )
    )
    table = warehouse.partitioned("queue_windows", window_stats.schema, "window_start")
    upsert_key = ["tenant_name", "window_start"]
    return StreamJob(
        window_stats,
        table,
        lambda batch, _: table.upsert(batch, upsert_key),
        mirrors_state=True,
    )


def run_watch(events: DataFrame, warehouse: Warehouse, buckets: int = 16) -> StreamJob:
    """Build a job that maintains the current log row of each script run in ``live_script_log``.

    The number of runs is unbounded, so they are not held in executor state. Their events are appended,
    without message text, to a table hash-partitioned by run into a fixed number of ``buckets``. Each
    micro-batch re-aggregates its runs from those buckets, whose start events also identify the date
    partitions that may contain existing log rows.
    """
    table = warehouse.partitioned("live_script_log", schemas.SCRIPT_LOG, "date_start")
    run_events = events_of(events, SCRIPT).filter("process_key IS NOT NULL")
    run_events = run_events.select(
        "seq", "process_key", "id_script", "type_log", "event_time", "status"
    )
    events_table = HashPartitionedTable(
        warehouse.spark,
        warehouse.path("live_script_events"),
        run_events.schema,
        "process_key",
        buckets,
    )

    def merge_batch(batch: DataFrame, _: str) -> None:
        events_table.append(batch)
        with ScratchSpace(batch.sparkSession) as scratch:
            history = scratch.table(
                semi_join(
                    events_table.read_beside(batch), batch, ["process_key"], scratch
                )
            )
            run_starts = history.filter(F.col("status") == STARTED).selectExpr(
                "process_key", "event_time AS date_start"
            )
            table.merge(script_run_log(history), run_starts, ["process_key"])

    return StreamJob(run_events, table, merge_batch, cache_batches=False)
