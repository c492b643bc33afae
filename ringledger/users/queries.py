"""Entry points for the user and product jobs, which read from a directory of input tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ringledger import schemas
from ringledger.sources.inputs import Inputs
from ringledger.sources.tables import ParquetTable
from ringledger.sources.warehouse import Warehouse
from ringledger.users import duplicates, ingest, samples, summary


def _open_users_table(inputs: Inputs, warehouse: Warehouse) -> ParquetTable:
    return warehouse.table("users", schemas.USERS).open(initial=inputs.users)


def users_with_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """Left-join users to products, keeping both ``date_added`` columns."""
    inputs = Inputs(spark, data_dir)
    return summary.join_users_with_products(inputs.users, inputs.products)


def duplicate_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find users duplicated under another id, who are double-counted in every summary."""
    return duplicates.find_duplicate_users(Inputs(spark, data_dir).users)


def users_products_summary(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Export users and products as CSV, join the files, and report mean age and income by sex."""
    inputs = Inputs(spark, data_dir)
    return summary.summarise_via_csv(
        inputs.users, inputs.products, Warehouse.at(spark, warehouse_dir)
    )


def user_csv_ingest(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Validate incoming user CSV files against the schema and quarantine invalid lines."""
    lines = Inputs(spark, data_dir).user_csv_lines
    valid_table, quarantine_table = ingest.ingest_user_lines(
        lines, Warehouse.at(spark, warehouse_dir)
    )
    valid_users = valid_table.read().select(
        "line_id", F.lit("ok").alias("verdict"), *schemas.USERS.names
    )
    return valid_users.unionByName(
        quarantine_table.read().select("line_id", "verdict"), allowMissingColumns=True
    )


def user_export_merge(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Upsert valid rows from incoming user CSV files into the users table."""
    inputs = Inputs(spark, data_dir)
    warehouse = Warehouse.at(spark, warehouse_dir)
    valid_table, _ = ingest.ingest_user_lines(inputs.user_csv_lines, warehouse)
    return ingest.upsert_users(_open_users_table(inputs, warehouse), valid_table.read())


def load_sample_users(
    spark: SparkSession,
    data_dir: str,
    warehouse_dir: str | None = None,
    count: int = 200_000,
    seed: int = 0,
) -> DataFrame:
    """Create the warehouse's users and products tables if missing, append random rows, and return the new users."""
    warehouse = Warehouse.at(spark, warehouse_dir)
    warehouse.table("products", schemas.PRODUCTS).open().append(
        samples.generate_sample_products(spark, seed)
    )
    return samples.append_sample_users(
        _open_users_table(Inputs(spark, data_dir), warehouse), count, seed
    )
