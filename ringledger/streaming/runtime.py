"""Shared runtime for streaming jobs: file source, checkpointing and micro-batch processing."""

from __future__ import annotations

import json
from collections.abc import Callable, Iterator
from contextlib import contextmanager, nullcontext
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from ringledger.session import session_settings
from ringledger.sources import files
from ringledger.sources.tables import TimePartitionedTable
from ringledger.sources.workspace import is_local_mode

# State is never evicted, so keep it on disk in RocksDB and checkpoint only the changelog.
_STATE_STORE_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}
# Spark disables AQE for stateful streams, but foreachBatch runs batch queries that need it to split
# skewed joins and coalesce each day's rows into a small number of files.
_BATCH_SETTINGS = {"spark.sql.adaptive.enabled": "true"}


def _get_stream_settings(spark: SparkSession) -> dict[str, str]:
    if not is_local_mode(spark):
        return _STATE_STORE_SETTINGS
    # Streaming shuffle partitions are never coalesced, and each opens a state store in every micro-batch.
    return {
        **_STATE_STORE_SETTINGS,
        "spark.sql.shuffle.partitions": str(spark.sparkContext.defaultParallelism),
    }


def read_landing_stream(
    spark: SparkSession,
    path: str,
    schema: StructType,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Read the Parquet files arriving in the directory ``path`` as a stream."""
    options = (
        {} if files_per_batch is None else {"maxFilesPerTrigger": str(files_per_batch)}
    )
    return spark.readStream.schema(schema).options(**options).parquet(path)


@contextmanager
def cached(rows: DataFrame) -> Iterator[DataFrame]:
    """Persist ``rows`` for the duration of the block and unpersist on exit."""
    try:
        yield rows.persist()
    finally:
        rows.unpersist()


def expand_days(days: set[int], days_before: int, days_after: int) -> set[int]:
    """Expand a set of day indexes to include the given number of days before and after each."""
    return {
        day + offset for day in days for offset in range(-days_before, days_after + 1)
    }


class ForeignTableError(RuntimeError):
    """Raised when a stream would overwrite rows that its state does not account for."""


@dataclass(frozen=True)
class StreamJob:
    """A streaming DataFrame, ``changes``, and the function that applies each micro-batch to ``table``.

    ``apply`` receives a micro-batch and a batch key that is unique across all streams. It must be
    idempotent, because after a restart Spark replays the last micro-batch with the same key. Since
    ``apply`` reads the batch several times, it is cached by default. Disable ``cache_batches`` for a
    plain scan, which is cheaper to repeat.

    Set ``mirrors_state`` when the table holds aggregates from Spark's state store. A stream without a
    checkpoint starts with empty state, so it rejects such a table unless the table is also empty.
    """

    changes: DataFrame
    table: TimePartitionedTable
    apply: Callable[[DataFrame, str], object]
    cache_batches: bool = True
    mirrors_state: bool = False

    @property
    def progress_folder(self) -> str:
        return f"{self.table.path}__progress"

    def start(self, trigger_interval: str | None = None) -> StreamingQuery:
        """Start or resume the query, running at ``trigger_interval`` (e.g. '1 minute') or else until caught up."""
        writer = (
            self.changes.writeStream.outputMode("update")
            .option("checkpointLocation", self.progress_folder)
            .trigger(
                **(
                    {"processingTime": trigger_interval}
                    if trigger_interval
                    else {"availableNow": True}
                )
            )
            .foreachBatch(self._apply_batch)
        )
        self.table.open()
        spark = self.changes.sparkSession
        has_checkpoint = files.list_names(spark, f"{self.progress_folder}/offsets")
        if self.mirrors_state and self.table.partitions() and not has_checkpoint:
            raise ForeignTableError(
                f"{self.table.path} holds rows that this stream did not write; use another table"
            )
        with session_settings(spark, _get_stream_settings(spark)):
            return writer.start()

    def catch_up(self) -> TimePartitionedTable:
        """Process all available data, then stop and return the target table."""
        self.start().awaitTermination()
        return self.table

    def _apply_batch(self, batch: DataFrame, batch_id: int) -> None:
        stream_id = json.loads(
            files.read_text_file(self.table.spark, f"{self.progress_folder}/metadata")
        )["id"]
        with (
            session_settings(batch.sparkSession, _BATCH_SETTINGS),
            cached(batch) if self.cache_batches else nullcontext(batch) as batch_df,
        ):
            self.apply(batch_df, f"{stream_id}/{batch_id}")
