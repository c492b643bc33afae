"""Catalog registration of the warehouse's main tables, so they can be queried by name in SQL."""

from __future__ import annotations

from collections.abc import Iterable
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ringledger import schemas
from ringledger.sources.warehouse import Warehouse


class NamedTables:
    """The mart, users and products tables, registered in a catalog namespace.

    The namespace and tables are created if they do not exist. Existing data is preserved.
    """

    def __init__(self, warehouse: Warehouse, namespace: str) -> None:
        self._warehouse = warehouse
        self._namespace = namespace
        users = warehouse.table("users", schemas.USERS)
        products = warehouse.table("products", schemas.PRODUCTS)
        self._tables = {
            table.name: table.open() for table in (warehouse.mart(), users, products)
        }
        for table in self._tables.values():
            warehouse.register(namespace, table)

    def append(self, table_name: str, df: DataFrame) -> None:
        """Append rows, matching columns by name. They are immediately visible through the catalog."""
        self._warehouse.register(self._namespace, self._tables[table_name].append(df))

    def describe(self) -> DataFrame:
        return describe_tables(self._warehouse.spark, self._namespace, self._tables)


def describe_tables(
    spark: SparkSession, namespace: str, table_names: Iterable[str]
) -> DataFrame:
    """Return the data type, table row count and null count for each column of the given tables.

    Each table is scanned once. Partition columns are excluded.
    """

    def describe_table(table_name: str) -> DataFrame:
        qualified_name = f"{namespace}.{table_name}"
        column_stats = [
            F.struct(
                F.lit(column.name).alias("column_name"),
                F.lit(column.dataType).alias("data_type"),
                F.count("*").alias("table_rows"),
                F.count_if(F.col(f"`{column.name}`").isNull()).alias("null_rows"),
            )
            for column in spark.catalog.listColumns(qualified_name)
            if not column.isPartition
        ]
        stats_df = spark.table(qualified_name).agg(
            F.array(*column_stats).alias("figures")
        )
        return stats_df.select(
            F.lit(table_name).alias("table_name"), F.inline("figures")
        )

    return reduce(DataFrame.union, map(describe_table, table_names))
