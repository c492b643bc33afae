"""Entry points that run the staging, export and publication jobs on a directory of input tables."""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import replace
from datetime import date, datetime

from pyspark.sql import DataFrame, SparkSession

from ringledger import schemas
from ringledger.mart.metrics import build_mart
from ringledger.plans import history
from ringledger.sources.csv_files import read_csv, write_csv
from ringledger.sources.inputs import Inputs
from ringledger.sources.warehouse import MART_NAME, Warehouse


def unified_call_history(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Write the calls of both platforms to one history table with a common schema, and return it."""
    inputs = Inputs(spark, data_dir)
    history_df = history.build_unified_history(
        inputs.calls, inputs.dictionary, inputs.legacy_calls
    )
    table = Warehouse.at(spark, warehouse_dir).partitioned(
        "call_history", history_df.schema, "start_time_msk", "month"
    )
    # There are few enough monthly partitions for every task to write to each, which avoids another full shuffle.
    return replace(table, rebalance=False).overwrite(history_df).read()


def call_csv_export(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Export all interaction records to CSV and read them back. The round trip is lossless."""
    export_dir = Warehouse.at(spark, warehouse_dir).path("call_detail_csv")
    write_csv(Inputs(spark, data_dir).calls, export_dir, mode="overwrite")
    return read_csv(spark, export_dir, schemas.CALLS)
