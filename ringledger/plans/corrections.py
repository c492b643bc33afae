"""Upserts into a table that holds the latest record for each call."""

from __future__ import annotations

from pyspark.sql import DataFrame

from ringledger import schemas
from ringledger.deliveries import current_calls
from ringledger.operators.joins import bloom_prefilter
from ringledger.sources.tables import TimePartitionedTable
from ringledger.sources.warehouse import Warehouse
from ringledger.sources.workspace import ScratchSpace


def open_current_calls_table(warehouse: Warehouse) -> TimePartitionedTable:
    return warehouse.partitioned("current_calls", schemas.CALLS, "start_time").open()


def find_newer_versions(delivery: DataFrame, stored: DataFrame) -> DataFrame:
    """Return a delivery's new and updated calls, with the ``stored_start`` and ``stored_load`` they replace.

    Only three narrow columns of the stored calls are scanned, and they are Bloom-filtered on the
    delivery's call IDs before the shuffle.
    """
    stored_versions = stored.selectExpr(
        "call_id", "start_time AS stored_start", "loaded_at AS stored_load"
    )
    joined = current_calls(delivery).join(
        bloom_prefilter(stored_versions, delivery, "call_id"), "call_id", "left"
    )
    return joined.filter("stored_load IS NULL OR loaded_at > stored_load")


def merge_delivery(
    table: TimePartitionedTable, delivery: DataFrame
) -> TimePartitionedTable:
    """Upsert a delivery: insert new calls and replace stored calls for which it has a later version.

    The merge is idempotent, and deliveries may be applied in any order. Only daily partitions with
    a superseded record are rewritten; those with only inserts get a file appended.
    """
    if not table.partitions():
        return table.append(current_calls(delivery))
    with ScratchSpace(table.spark) as scratch:
        upserts = scratch.table(find_newer_versions(delivery, table.read()))
        if upserts.isEmpty():
            return table
        superseded = upserts.filter("stored_load IS NOT NULL").selectExpr(
            "call_id", "stored_start AS start_time"
        )
        return table.merge(upserts, superseded, ["call_id"])
