"""The warehouse directory where jobs store their tables."""

from __future__ import annotations

import re
from dataclasses import dataclass
from typing import Literal, Self

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from ringledger import schemas
from ringledger.sources.tables import ParquetTable, TimePartitionedTable
from ringledger.sources.workspace import new_run_path

MART_NAME = "mart_call_detail"


@dataclass(frozen=True)
class Warehouse:
    """A namespace of Parquet tables, each stored in its own subdirectory of ``root``."""

    spark: SparkSession
    root: str

    @classmethod
    def at(cls, spark: SparkSession, root: str | None) -> Self:
        """Return the warehouse at ``root``, or a new one in the cluster's shared directory if ``root`` is unset."""
        return cls(
            spark, root.rstrip("/") if root else new_run_path(spark, "warehouse")
        )

    def path(self, name: str) -> str:
        """Return the path of table ``name``. Tables get overwritten, so names are checked against path traversal."""
        if not re.fullmatch(r"\w+", name):
            raise ValueError(
                f"{name!r} is not a table name; use letters, digits and underscores"
            )
        return f"{self.root}/{name}"

    def table(self, name: str, schema: StructType) -> ParquetTable:
        return ParquetTable(self.spark, self.path(name), schema)

    def save(self, name: str, df: DataFrame) -> ParquetTable:
        """Save ``df`` as the table ``name``, overwriting any existing data."""
        return self.table(name, df.schema).overwrite(df)

    def partitioned(
        self,
        name: str,
        schema: StructType,
        time_column: str,
        period: Literal["day", "month"] = "day",
    ) -> TimePartitionedTable:
        return TimePartitionedTable(
            self.spark, self.path(name), schema, time_column, period
        )

    def mart(self, name: str = MART_NAME) -> TimePartitionedTable:
        """Return the KPI mart table, partitioned by report day."""
        return self.partitioned(name, schemas.MART, "dt_d")

    def register(self, namespace: str, table: ParquetTable) -> str:
        """Register ``table`` in the catalog, creating ``namespace`` if needed, and return its qualified name.

        The table is external, so dropping it leaves its files. Register again to pick up new partitions.
        """
        namespace_path = self.path(f"{namespace}__namespace")
        name = f"{namespace}.{table.name}"
        partition_by = (
            f"PARTITIONED BY ({table.period} DATE)"
            if isinstance(table, TimePartitionedTable)
            else ""
        )
        self.spark.sql(
            f"CREATE DATABASE IF NOT EXISTS {namespace} LOCATION {{home}}",
            home=namespace_path,
        )
        self.spark.sql(
            f"CREATE TABLE IF NOT EXISTS {name} ({table.schema.toDDL()}) USING parquet {partition_by} LOCATION {{path}}",
            path=table.path,
        )
        if partition_by:
            self.spark.catalog.recoverPartitions(name)
        self.spark.catalog.refreshTable(name)
        return name
