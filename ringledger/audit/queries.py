"""Registry and audit queries that run against a directory of input tables."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from ringledger.audit import health, lineage, registry
from ringledger.session import run_concurrently
from ringledger.sources.inputs import Inputs
from ringledger.sources.warehouse import Warehouse


def stale_jobs(
    spark: SparkSession,
    data_dir: str,
    table: str | None = None,
    script: str | None = None,
) -> DataFrame:
    """Return jobs whose source table has been updated since their last run."""
    inputs = Inputs(spark, data_dir)
    return registry.find_stale_jobs(
        inputs.tables_info, inputs.scripts_info, inputs.script_links, table, script
    )


def register_scripts(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Append unregistered deployed jobs to the job registry and return the updated registry."""
    inputs = Inputs(spark, data_dir)
    scripts_table = registry.get_scripts_table(
        inputs, Warehouse.at(spark, warehouse_dir)
    )
    return scripts_table.append(
        registry.build_new_script_rows(scripts_table.read(), inputs.job_configs)
    ).read()


def job_reliability(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each job's run counts by status, mean duration and longest failure streak."""
    inputs = Inputs(spark, data_dir)
    return health.compute_job_reliability(inputs.run_events, inputs.scripts_info)


def concurrent_table_writes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return runs that wrote to the same table concurrently, which is unsafe for a window refresh."""
    inputs = Inputs(spark, data_dir)
    return health.find_concurrent_table_writes(inputs.run_events, inputs.tables_info)


def error_signatures(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group job failures by error message pattern to identify recurring causes."""
    return health.aggregate_error_signatures(Inputs(spark, data_dir).run_events)


def irregular_runs(
    spark: SparkSession, data_dir: str, as_of: datetime = datetime(2022, 1, 31, 1)
) -> DataFrame:
    """Return runs whose log rows are unreliable because of missing, duplicate or out-of-order audit events."""
    return health.find_irregular_runs(Inputs(spark, data_dir).run_events, as_of)


def downstream_tables(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the marts that become stale, directly or transitively, when each table changes."""
    return lineage.find_downstream_tables(Inputs(spark, data_dir).job_configs)
