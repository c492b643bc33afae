"""User and product summary pipeline, which writes every stage to CSV for manual inspection."""

from __future__ import annotations

import logging
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from ringledger.operators.joins import join_null_safe
from ringledger.operators.ranking import preview, sort_report
from ringledger.session import run_concurrently
from ringledger.sources.csv_files import (
    read_csv_with_inferred_schema,
    read_csv,
    write_csv,
)
from ringledger.sources.frames import conform_to_schema
from ringledger.sources.warehouse import Warehouse

log = logging.getLogger(__name__)


def join_users_with_products(users: DataFrame, products: DataFrame) -> DataFrame:
    """Left-join users to products on ``id_products``. The join is null-safe, so null ids match."""
    return join_null_safe(
        users.withColumnRenamed("date_added", "date_added_x"),
        products.withColumnRenamed("date_added", "date_added_y"),
        ["id_products"],
        "left",
    )


def compute_means_by_key(
    df: DataFrame, key_column: str, value_columns: Sequence[str]
) -> DataFrame:
    """Average each value column per non-empty key, ignoring null and NaN and dropping keys with no values."""
    mean_exprs = (
        F.avg(F.nanvl(F.col(name).cast("double"), F.lit(None))).alias(name)
        for name in value_columns
    )
    return (
        df.filter(F.col(key_column) != "")
        .groupBy(key_column)
        .agg(*mean_exprs)
        .dropna(how="all", subset=list(value_columns))
    )


def _log_preview(name: str, df: DataFrame) -> DataFrame:
    log.info("%s begins with %s", name, preview(df).collect())
    return df


def _round_trip_csv(df: DataFrame, warehouse: Warehouse, name: str) -> DataFrame:
    write_csv(df, warehouse.path(name), mode="overwrite")
    string_columns = [
        field.name for field in df.schema if field.dataType == StringType()
    ]
    inferred_df = read_csv_with_inferred_schema(
        df.sparkSession, warehouse.path(name), string_columns
    )
    # Restore the original schema: inference narrows integers and cannot determine the type of an all-null column.
    return _log_preview(name, conform_to_schema(inferred_df, df.schema))


def summarise_via_csv(
    users: DataFrame, products: DataFrame, warehouse: Warehouse
) -> DataFrame:
    """Export both tables to CSV, join the files, then write and return mean age and income by sex."""
    exported_dfs = run_concurrently(
        users.sparkSession,
        lambda: _round_trip_csv(users, warehouse, "users_csv"),
        lambda: _round_trip_csv(products, warehouse, "products_csv"),
    )
    joined = join_users_with_products(*exported_dfs)
    summary = compute_means_by_key(
        _round_trip_csv(joined, warehouse, "users_with_products_csv"),
        "sex",
        ["age", "income"],
    )
    output_path = warehouse.path("users_by_sex_csv")
    write_csv(sort_report(summary, ["sex"]), output_path, mode="overwrite")
    return _log_preview(
        "users_by_sex_csv", read_csv(users.sparkSession, output_path, summary.schema)
    )
