"""Shared storage for intermediate results that all executors can access and that survives executor loss."""

from __future__ import annotations

import re
import uuid

from pyspark.sql import DataFrame, SparkSession

from ringledger.sources.files import get_filesystem_and_path

CHECKPOINT_DIR_KEY = "spark.checkpoint.dir"
WAREHOUSE_DIR_KEY = "spark.sql.warehouse.dir"


def is_local_mode(spark: SparkSession) -> bool:
    """Return whether Spark is in local mode, with all tasks running in the driver process."""
    return re.fullmatch(r"local(\[.*\])?", spark.sparkContext.master) is not None


def shared_folder(spark: SparkSession) -> str:
    """Return the shared directory configured in ``spark.checkpoint.dir``.

    The setting is optional only in local mode, which falls back to a new directory in the SQL
    warehouse that is deleted when the application exits.
    """
    sc = spark.sparkContext
    folder = spark.conf.get(CHECKPOINT_DIR_KEY, None) or sc.getCheckpointDir()
    if not folder:
        if not is_local_mode(spark):
            raise RuntimeError(
                f"set {CHECKPOINT_DIR_KEY} to a folder that all executors share"
            )
        folder = f"{spark.conf.get(WAREHOUSE_DIR_KEY).rstrip('/')}/working-{uuid.uuid4().hex}"
        fs, hadoop_path = get_filesystem_and_path(spark, folder)
        fs.mkdirs(hadoop_path)
        fs.deleteOnExit(hadoop_path)
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(folder)
    return folder.rstrip("/")


def new_run_path(spark: SparkSession, label: str) -> str:
    """Return a unique path in the shared directory, prefixed with ``label``."""
    return f"{shared_folder(spark)}/{label}-{uuid.uuid4().hex}"


def checkpoint(df: DataFrame) -> DataFrame:
    """Checkpoint ``df`` to the shared directory, truncating its lineage."""
    shared_folder(df.sparkSession)
    return df.checkpoint()


def _write_and_read_back(df: DataFrame, path: str) -> DataFrame:
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def materialise(df: DataFrame) -> DataFrame:
    """Write ``df`` to Parquet and read it back. Prefer this to :func:`checkpoint` for loops and join inputs.

    A checkpoint keeps its plan's size estimate, which joins multiply on each iteration until planning
    alone takes minutes. A Parquet table reports its actual size, so Spark broadcasts it if it is small.
    Otherwise Spark can apply skew join optimisation, which it cannot do against an aggregation.

    The files are not deleted, because the caller's result reads them. Use :class:`ScratchSpace` for
    temporary tables.
    """
    return _write_and_read_back(df, new_run_path(df.sparkSession, "step"))


class ScratchSpace:
    """Context manager for temporary tables that are deleted when the ``with`` block exits.

    It only deletes directories under its own unique root.
    """

    def __init__(self, spark: SparkSession) -> None:
        self._spark = spark
        self._root = new_run_path(spark, "scratch")
        self._tables: list[tuple[DataFrame, str]] = []

    def __enter__(self) -> ScratchSpace:
        return self

    def __exit__(self, *_: object) -> None:
        self._remove(self._root)

    def new_path(self) -> str:
        """Return a unique path for the caller to write to. It is also deleted when the block exits."""
        return f"{self._root}/step-{uuid.uuid4().hex}"

    def table(self, df: DataFrame) -> DataFrame:
        """Like :func:`materialise`, but the table is deleted when it is released or the block exits."""
        path = self.new_path()
        table = _write_and_read_back(df, path)
        self._tables.append((table, path))
        return table

    def release(self, *tables: DataFrame) -> None:
        """Delete tables that are no longer needed. DataFrames not returned by :meth:`table` are ignored."""
        for table, path in self._tables:
            if any(table is released for released in tables):
                self._remove(path)
        self._tables = [
            entry
            for entry in self._tables
            if all(entry[0] is not released for released in tables)
        ]

    def advance(self, earlier: DataFrame, df: DataFrame) -> DataFrame:
        """Materialise ``df`` for the next loop iteration, then release the ``earlier`` table it replaces."""
        table = self.table(df)
        self.release(earlier)
        return table

    def _remove(self, path: str) -> None:
        fs, hadoop_path = get_filesystem_and_path(self._spark, path)
        fs.delete(hadoop_path, True)
