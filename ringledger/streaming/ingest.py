"""Exactly-once ingestion of a stream of interaction records."""

from __future__ import annotations

from pyspark.sql import DataFrame

from ringledger import schemas
from ringledger.deliveries import DELIVERY_KEY
from ringledger.sources.warehouse import Warehouse
from ringledger.streaming.runtime import StreamJob


def call_ingest(calls: DataFrame, warehouse: Warehouse) -> StreamJob:
    """Build a job that deduplicates call deliveries and appends them to ``landed_calls``.

    The table is partitioned by load date. A duplicate has the same load time as its original, so each
    micro-batch is anti-joined against its own date partitions only. This also makes replays idempotent.
    """
    table = warehouse.partitioned("landed_calls", schemas.CALLS, "loaded_at")

    def append_new_records(batch: DataFrame, _: str) -> None:
        existing_calls = table.read(table.partitions_of(batch))
        table.append(
            batch.distinct().join(existing_calls, list(DELIVERY_KEY), "left_anti")
        )

    return StreamJob(calls, table, append_new_records, cache_batches=False)
