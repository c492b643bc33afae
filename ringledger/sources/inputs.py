"""Readers for the raw tables delivered by the contact centre's source systems."""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from ringledger import schemas

START_DAY = "start_day"


@dataclass(frozen=True)
class Inputs:
    """A read-only directory with one Parquet file or dataset per table, named ``<table>.parquet``.

    If the interaction records are partitioned by the date of their raw start time, set ``day_column``
    to that partition column. This enables partition pruning for jobs that process specific days.
    """

    spark: SparkSession
    folder: str
    day_column: str | None = field(default=None, kw_only=True)

    def read(self, table: str, schema: StructType | None = None) -> DataFrame:
        """Read ``table`` with ``schema``, or infer the schema from the files if none is given."""
        path = f"{self.folder}/{table}.parquet"
        if schema is None:
            return self.spark.read.parquet(path)
        # Project to the schema, because partition discovery would otherwise add the partition columns.
        return self.spark.read.schema(schema).parquet(path).to(schema)

    def dated_calls(self, table: str = "call_detail") -> DataFrame:
        """Read calls for the :mod:`ringledger.mart.days` filters, exposing any partition column as ``START_DAY``."""
        if self.day_column is None:
            return self.read(table, schemas.CALLS)
        df = self.spark.read.schema(schemas.CALLS).parquet(
            f"{self.folder}/{table}.parquet"
        )
        return df.select(
            *schemas.CALLS.names, F.col(self.day_column).cast("date").alias(START_DAY)
        )

    @property
    def calls(self) -> DataFrame:
        """Call detail records, with one row per delivery of each call, chat or email leg."""
        return self.read("call_detail", schemas.CALLS)

    @property
    def legacy_calls(self) -> DataFrame:
        """Call legs from the legacy platform, which stores direction and reporting names on each record."""
        return self.read("call_detail_legacy", schemas.LEGACY_CALLS)

    @property
    def dictionary(self) -> DataFrame:
        """Effective-dated mapping from the switch's tenant and service names to reporting names."""
        return self.read("service_dictionary", schemas.SERVICE_DICTIONARY)

    @property
    def targets(self) -> DataFrame:
        """Effective-dated service targets per client, direction and media type."""
        return self.read("client_targets", schemas.CLIENT_TARGETS)

    @property
    def dictionary_edits(self) -> DataFrame:
        """Change log for :attr:`dictionary`, which is the snapshot before any of these edits."""
        return self.read("dictionary_edits", schemas.DICTIONARY_EDITS)

    @property
    def target_edits(self) -> DataFrame:
        """Change log for :attr:`targets`, which is the snapshot before any of these edits."""
        return self.read("target_edits", schemas.TARGET_EDITS)

    @property
    def job_configs(self) -> DataFrame:
        """The source and target tables of each deployed job."""
        return self.read("job_configs", schemas.JOB_CONFIGS)

    @property
    def tables_info(self) -> DataFrame:
        """The table registry, with each table's last delivery time and lookback window."""
        return self.read("tables_info", schemas.TABLES_INFO)

    @property
    def scripts_info(self) -> DataFrame:
        """The job registry, with each job's watermark (the last delivery it processed)."""
        return self.read("scripts_info", schemas.SCRIPTS_INFO)

    @property
    def script_links(self) -> DataFrame:
        """Mapping from registered jobs to the registered tables they read."""
        return self.read("scripts_and_tables", schemas.SCRIPT_LINKS)

    @property
    def run_events(self) -> DataFrame:
        """Append-only audit events of job runs."""
        return self.read("run_events", schemas.RUN_EVENTS)

    @property
    def users(self) -> DataFrame:
        return self.read("app_users", schemas.USERS)

    @property
    def products(self) -> DataFrame:
        return self.read("products", schemas.PRODUCTS)

    @property
    def user_csv_lines(self) -> DataFrame:
        """Unparsed lines of the delivered user CSV files."""
        return self.read("user_csv_lines", schemas.USER_CSV_LINES)
