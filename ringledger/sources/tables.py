"""Parquet tables with an explicit schema.

Parquet cannot be updated in place, and a job that fails while Spark swaps files can leave a partition
missing. Updates therefore go through a :class:`~ringledger.sources.changes.TableTransaction`, and
:meth:`ParquetTable.open` completes interrupted commits. Each table expects one writer at a time.
"""

from __future__ import annotations

import secrets
from collections.abc import Collection, Iterable, Sequence
from dataclasses import dataclass, field
from typing import Literal, Self

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from ringledger.functions.time import (
    day_index,
    format_day_index,
    truncate_to_month,
    parse_day_index,
    year_and_month,
)
from ringledger.operators.joins import join_null_safe
from ringledger.session import session_settings
from ringledger.sources import files
from ringledger.sources.changes import TableTransaction, CommitStep
from ringledger.sources.frames import conform_to_schema, create_literal_df

# The day index of a partition's first day, or None for the null partition.
Partition = int | None

_NULL_PARTITION = "__HIVE_DEFAULT_PARTITION__"

# Small writes are dominated by opening one file per partition, so limit AQE coalescing to keep them parallel.
_PARALLEL_WRITE_CONF = {"spark.sql.adaptive.coalescePartitions.minPartitionSize": "1k"}
# By default, Spark launches one listing task per directory.
_LISTING_PARALLELISM_KEY = "spark.sql.sources.parallelPartitionDiscovery.parallelism"


@dataclass(frozen=True)
class ParquetTable:
    """A Parquet table stored at ``path``. Writes resolve columns by name and cast them to the schema.

    Subclasses add partitioning. Their writes use a rebalance hint, which produces few files per
    partition while splitting partitions that are too large for one task. Set ``rebalance=False``
    if the input is already rebalanced.
    """

    spark: SparkSession
    path: str
    schema: StructType
    rebalance: bool = field(default=True, kw_only=True)
    _own_files: dict[str, set[str]] = field(
        default_factory=dict, kw_only=True, repr=False, compare=False
    )

    @property
    def name(self) -> str:
        return self.path.rpartition("/")[2]

    def open(self, initial: DataFrame | None = None) -> Self:
        """Complete interrupted commits, then create the table if missing, either empty or from ``initial``."""
        TableTransaction.finish_pending(self.spark, self._root, self.name)
        if not files.exists(self.spark, self.path):
            if initial is None:
                self.append(create_literal_df(self.spark, self.schema))
            else:
                self.rewrite(initial)
        return self

    def read(self) -> DataFrame:
        return self._scan(self.path).select(*self.schema.names)

    def append(self, df: DataFrame) -> Self:
        # With the default attempt ID of 0, the committer would also publish files left by a killed append.
        attempt_options = {
            "mapreduce.job.application.attempt.id": str(
                1 + secrets.randbelow(2**31 - 1)
            )
        }
        self._write(df, self.path, "append", **attempt_options)
        return self

    def overwrite(self, df: DataFrame) -> Self:
        """Overwrite the whole table with ``df``, which must not read from this table."""
        self._write(df, self.path, "overwrite", partitionOverwriteMode="static")
        return self

    def rewrite(self, df: DataFrame) -> Self:
        """Overwrite the whole table in a transaction, so ``df`` may read from this table."""
        with self.change() as txn:
            self.stage(txn, df, self._folders(self.path))
        return self

    def change(self) -> TableTransaction:
        """Start a transaction, which may also include other tables under the same root."""
        return TableTransaction(self.spark, self._root, self._own_files)

    def stage(
        self,
        txn: TableTransaction,
        df: DataFrame,
        dropped: Iterable[str],
        displace: bool = False,
    ) -> None:
        """Stage ``df`` for insertion and the ``dropped`` partition directories or files for removal in ``txn``.

        With ``displace``, the partitions that ``df`` writes to are overwritten instead of appended to.
        """
        staging_path, dropped = txn.staged(self.name), set(dropped)
        self._write(df, staging_path, "error")
        retained = set() if displace else set(self._folders(self.path)) - dropped
        added = []
        for folder in self._folders(staging_path):
            names = (
                files.list_names(self.spark, f"{staging_path}/{folder}")
                if folder in retained
                else [""]
            )
            added += [
                f"{folder}/{name}".strip("/")
                for name in names
                if not name.startswith("_")
            ]
        steps = [
            *((path, True) for path in added),
            *((path, False) for path in sorted(dropped.difference(added))),
        ]
        txn.steps += [
            CommitStep(f"{self.name}/{path}".rstrip("/"), is_staged)
            for path, is_staged in steps
        ]

    @property
    def _root(self) -> str:
        return self.path.rpartition("/")[0]

    def _layout(self) -> dict[str, Column]:
        """Return the partition column expressions by name, outermost first."""
        return {}

    def _folders(self, base: str) -> list[str]:
        """List the leaf partition directories of this table or a staged copy; '' denotes ``base`` itself."""
        folders = [""]
        for column in self._layout():
            paths = (
                (folder, name)
                for folder in folders
                for name in files.list_names(self.spark, f"{base}/{folder}")
            )
            folders = sorted(
                f"{folder}/{name}".lstrip("/")
                for folder, name in paths
                if name.startswith(f"{column}=")
            )
        return folders

    def _scan(self, *paths: str) -> DataFrame:
        if not paths:
            return create_literal_df(self.spark, self.schema).limit(0)
        with session_settings(
            self.spark,
            {_LISTING_PARALLELISM_KEY: str(self.spark.sparkContext.defaultParallelism)},
        ):
            return self.spark.read.schema(self.schema).parquet(*paths)

    def _scan_folders(self, folders: Iterable[str]) -> DataFrame:
        """Read the given partition directories without listing the files of other partitions."""
        return self._scan(
            *(
                f"{self.path}/{folder}"
                for folder in sorted(set(folders) & set(self._folders(self.path)))
            )
        )

    def _write(self, df: DataFrame, path: str, mode: str, **options: str) -> None:
        partition_cols = self._layout()
        df = conform_to_schema(df, self.schema)
        if partition_cols:
            df = df.withColumns(partition_cols)
            df = df.hint("rebalance", *partition_cols) if self.rebalance else df
        with session_settings(
            df.sparkSession, _PARALLEL_WRITE_CONF if partition_cols else {}
        ):
            df.write.options(**options).parquet(
                path, mode, partitionBy=list(partition_cols)
            )


@dataclass(frozen=True)
class TimePartitionedTable(ParquetTable):
    """A table partitioned by the day or month of ``time_column``, with a separate partition for nulls.

    Only partition values are collected to the driver, and their number is bounded by the date range.
    """

    time_column: str
    period: Literal["day", "month"] = "day"

    def partitions(self) -> set[Partition]:
        """Return the partitions that exist in storage."""
        values = {folder.partition("=")[2] for folder in self._folders(self.path)}
        return {
            None if value == _NULL_PARTITION else parse_day_index(value)
            for value in values
        }

    def partitions_of(self, df: DataFrame) -> set[Partition]:
        """Return the partitions that the rows of ``df`` belong to."""
        return {
            row[0]
            for row in df.select(day_index(self._layout()[self.period]))
            .distinct()
            .collect()
        }

    def folder(self, partition: Partition) -> str:
        return f"{self.period}={_NULL_PARTITION if partition is None else format_day_index(partition)}"

    def read(self, partitions: Collection[Partition] | None = None) -> DataFrame:
        """Read the whole table, or only ``partitions`` without listing the files of the others."""
        return (
            super().read()
            if partitions is None
            else self._scan_folders(map(self.folder, partitions))
        )

    def replace_partitions(
        self, df: DataFrame, partitions: Collection[Partition]
    ) -> Self:
        """Overwrite the partitions present in ``df`` and drop any of ``partitions`` that receive no rows.

        ``df`` may read from this table, which is left unchanged if computing ``df`` fails.
        """
        with self.change() as txn:
            self.stage(txn, df, map(self.folder, partitions), displace=True)
        return self

    def upsert(self, df: DataFrame, key_columns: Sequence[str]) -> Self:
        """Upsert ``df`` on ``key_columns``, which must determine the partition.

        ``df`` is evaluated more than once, so it should be checkpointed or cached.
        """
        return self.merge(df, df, key_columns)

    def merge(
        self, inserts: DataFrame, deletes: DataFrame, key_columns: Sequence[str]
    ) -> Self:
        """Atomically remove the rows matching ``deletes`` and add ``inserts``.

        Only partitions with deletes are rewritten; the others are appended to. ``deletes`` must contain
        the key columns and the stored ``time_column`` value of each row to remove, and is evaluated twice.
        """
        existing = self.partitions()
        to_rewrite = existing and existing & self.partitions_of(deletes)
        df = conform_to_schema(inserts, self.schema)
        if to_rewrite:
            df = df.unionByName(
                join_null_safe(
                    self.read(to_rewrite),
                    deletes.select(*key_columns),
                    key_columns,
                    "left_anti",
                )
            )
        with self.change() as txn:
            self.stage(txn, df, map(self.folder, to_rewrite))
        return self

    def _layout(self) -> dict[str, Column]:
        day = F.col(self.time_column).cast("date")
        return {self.period: day if self.period == "day" else truncate_to_month(day)}


@dataclass(frozen=True)
class LabelPartitionedTable(ParquetTable):
    """A table partitioned by the column ``label``, whose values must be plain names that need no escaping."""

    label: str

    def read_part(self, value: str) -> DataFrame:
        """Read one partition as a standalone table, so that Spark plans with its actual size."""
        return self._scan_folders([f"{self.label}={value}"]).drop(self.label)

    def replace_part(self, value: str, df: DataFrame) -> Self:
        """Overwrite one partition with a non-empty ``df``. Different partitions can be written concurrently."""
        self._write(
            df.withColumn(self.label, F.lit(value)),
            self.path,
            "overwrite",
            partitionOverwriteMode="dynamic",
        )
        return self

    def _layout(self) -> dict[str, Column]:
        return {self.label: F.col(self.label)}


@dataclass(frozen=True)
class HashPartitionedTable(ParquetTable):
    """A table hash-partitioned into a fixed number of buckets for lookups by the column ``key``."""

    key: str
    buckets: int

    def read_beside(self, df: DataFrame) -> DataFrame:
        """Read only the buckets that the keys in ``df`` hash to."""
        buckets = df.select(self._layout()["bucket"]).distinct().collect()
        return self._scan_folders(f"bucket={row[0]}" for row in buckets)

    def _layout(self) -> dict[str, Column]:
        return {"bucket": F.pmod(F.xxhash64(self.key), F.lit(self.buckets))}


@dataclass(frozen=True)
class MonthlyArchive(ParquetTable):
    """An append-only table partitioned by the year and month of ``time_column``, with small-file compaction."""

    time_column: str
    small_file_bytes: int = 16 << 20

    def stage_addition(self, txn: TableTransaction, df: DataFrame) -> None:
        """Stage ``df`` in ``txn``, compacted with the small files in its partitions. No other file is rewritten."""
        months = df.select(*self._layout().values()).distinct().collect()
        affected_folders = {
            f"dt_year={year}/dt_month={month}" for year, month in months
        } & set(self._folders(self.path))
        small_files = [
            f"{folder}/{name}"
            for folder in affected_folders
            for name, size in files.list_file_sizes(
                self.spark, f"{self.path}/{folder}"
            ).items()
            if size < self.small_file_bytes and name.endswith(".parquet")
        ]
        existing_df = self._scan(*(f"{self.path}/{file}" for file in small_files))
        self.stage(
            txn,
            existing_df.unionByName(conform_to_schema(df, self.schema)),
            small_files,
        )

    def _layout(self) -> dict[str, Column]:
        return year_and_month(self.time_column)
