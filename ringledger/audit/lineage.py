"""Table-level data lineage."""

from __future__ import annotations

from pyspark.sql import DataFrame

from ringledger.operators.graphs import shortest_paths


def find_downstream_tables(job_configs: DataFrame) -> DataFrame:
    """Return each table's direct and transitive downstream marts. A table in a cycle is downstream of itself."""
    edges = job_configs.selectExpr("table_name AS src", "mart_name AS dst").dropna()
    return shortest_paths(edges).toDF("source_table", "downstream_table", "hops")
