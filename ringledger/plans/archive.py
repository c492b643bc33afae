"""Archival of closed months from the live table, which accumulates many small loads."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ringledger import schemas
from ringledger.functions.time import timestamp_literal, year_and_month
from ringledger.sources.tables import MonthlyArchive
from ringledger.sources.warehouse import Warehouse


class CallStore:
    """All delivered records, in a ``live`` table partitioned by load day and an ``archive`` by start month."""

    def __init__(
        self, warehouse: Warehouse, live_table_name: str = "live_calls"
    ) -> None:
        self.live = warehouse.partitioned(
            live_table_name, schemas.CALLS, "loaded_at"
        ).open()
        self.archive = MonthlyArchive(
            warehouse.spark,
            warehouse.path(f"{live_table_name}_archive"),
            schemas.CALLS,
            "start_time",
        )
        self.archive.open()

    def archive_before(self, first_live_month: date) -> None:
        """Move live records that started before ``first_live_month`` to the archive.

        Records with a null start time stay live. Both tables are committed together, archive first,
        so an interrupted run neither loses nor duplicates records. Only the live partitions that
        lose records and the small files of the archive months that gain records are rewritten.
        """
        is_closed_month = F.col("start_time") < timestamp_literal(
            first_live_month.replace(day=1)
        )
        affected_days = self.live.partitions_of(
            self.live.read().filter(is_closed_month)
        )
        if not affected_days:
            return
        affected_df = self.live.read(affected_days)
        retained_df = affected_df.filter(
            ~is_closed_month | F.col("start_time").isNull()
        )
        with self.live.change() as transaction:
            self.archive.stage_addition(
                transaction, affected_df.filter(is_closed_month)
            )
            self.live.stage(
                transaction, retained_df, map(self.live.folder, affected_days)
            )

    def read(self) -> DataFrame:
        """Return archived and live records, with their source ``store`` and their start year and month."""
        year_month_columns = [
            column.alias(name) for name, column in year_and_month("start_time").items()
        ]
        archived_df, live_df = (
            table.read().select(F.lit(store).alias("store"), *year_month_columns, "*")
            for store, table in (("archive", self.archive), ("live", self.live))
        )
        return archived_df.union(live_df)
