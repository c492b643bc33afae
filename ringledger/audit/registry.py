"""Job and table registries, used to determine whether a job has new data to process."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from datetime import date, datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ringledger import schemas
from ringledger.functions.time import timestamp_literal
from ringledger.operators.sequences import number_rows
from ringledger.session import run_concurrently
from ringledger.sources.inputs import Inputs
from ringledger.sources.tables import ParquetTable
from ringledger.sources.warehouse import Warehouse

NEVER_RUN_DATE = date(1970, 1, 1)


def find_stale_links(
    tables: DataFrame,
    scripts: DataFrame,
    links: DataFrame,
    table: str | None = None,
    script: str | None = None,
) -> DataFrame:
    """Return job-table links whose table was updated after the job last ran, optionally filtered by name."""
    if table is not None:
        tables = tables.filter(F.col("table_name") == table)
    if script is not None:
        scripts = scripts.filter(F.col("script_name") == script)
    return (
        links.join(tables.withColumnRenamed("id", "id_table"), "id_table")
        .join(scripts.withColumnRenamed("id", "id_script"), "id_script")
        .filter("last_date_update > last_date_run")
    )


def find_stale_jobs(
    tables: DataFrame,
    scripts: DataFrame,
    links: DataFrame,
    table: str | None = None,
    script: str | None = None,
) -> DataFrame:
    """Return one row per stale job and updated source table, with the lookback period in days."""
    stale_links = find_stale_links(tables, scripts, links, table, script)
    return stale_links.select(
        "id_script", "script_name", "table_name", "day_count"
    ).distinct()


def _assign_next_ids(
    new_rows: DataFrame, existing_rows: DataFrame, order_by: Sequence[str]
) -> DataFrame:
    max_id = existing_rows.agg(F.zeroifnull(F.max("id"))).scalar()
    return number_rows(new_rows, order_by, "id").withColumn("id", F.col("id") + max_id)


def build_new_script_rows(scripts: DataFrame, job_configs: DataFrame) -> DataFrame:
    """Build registry rows for jobs in ``job_configs`` but not in ``scripts``, assigning new ids in name order."""
    new_scripts = (
        job_configs.filter("script_name IS NOT NULL")
        .groupBy("script_name")
        .agg(F.min("customer").alias("customer"))
        .join(scripts, "script_name", "left_anti")
    )
    with_ids = _assign_next_ids(new_scripts, scripts, ["script_name"])
    return with_ids.select(
        "id",
        "script_name",
        "customer",
        timestamp_literal(NEVER_RUN_DATE).alias("last_date_run"),
    )


def find_invalid_links(requested_links: DataFrame) -> DataFrame:
    """Return requested links whose job or table name is missing, unknown or registered more than once."""
    invalid_links = requested_links.filter("id_script IS NULL OR id_table IS NULL")
    return invalid_links.select(
        "script_name", "table_name", "script_outcome", "table_outcome"
    )


def build_new_link_rows(
    requested_links: DataFrame, links: DataFrame, one_per_table: bool = True
) -> DataFrame:
    """Build rows for requested links not yet in ``links``, assigning new ids in table name order.

    With ``one_per_table``, already linked tables are skipped and each remaining table is linked to its oldest job.
    """
    join_keys = ["id_table"] if one_per_table else ["id_table", "id_script"]
    new_links = (
        requested_links.dropna(subset=["id_script", "id_table"])
        .groupBy("table_name", *join_keys)
        .agg(F.min("id_script").alias("oldest_script"))
        .join(links, join_keys, "left_anti")
    )
    with_ids = _assign_next_ids(new_links, links, ["table_name", "oldest_script"])
    return with_ids.selectExpr("id", "oldest_script AS id_script", "id_table")


def get_scripts_table(inputs: Inputs, warehouse: Warehouse) -> ParquetTable:
    """Return the warehouse's job registry table, seeded from the input registry on first use."""
    return warehouse.table("scripts_info", schemas.SCRIPTS_INFO).open(
        initial=inputs.scripts_info
    )


def get_links_table(inputs: Inputs, warehouse: Warehouse) -> ParquetTable:
    """Return the warehouse's table of job-table links, seeded from the input links on first use."""
    return warehouse.table("scripts_and_tables", schemas.SCRIPT_LINKS).open(
        initial=inputs.script_links
    )


@dataclass(frozen=True)
class PendingDelivery:
    """A data delivery that a job has not processed yet."""

    id_script: int
    day_count: int
    delivered_at: datetime
