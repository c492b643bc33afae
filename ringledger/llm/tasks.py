"""Helpers for running this package's Python code in Spark tasks, on batches of bounded size."""

from __future__ import annotations

import io
import os
import re
import threading
import zipfile
from collections.abc import Callable, Iterable, Iterator
from functools import lru_cache
from pathlib import Path
from typing import TypeVar
from urllib.parse import quote

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyarrow.fs import FileSystem
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, Row, SparkSession
from pyspark.sql import functions as F

from ringledger.sources import files
from ringledger.sources.workspace import is_local_mode, new_run_path

Batches = Iterator[pa.RecordBatch]
T = TypeVar("T")

CHUNK_BYTES = 1 << 20

_MAX_BATCH_ROWS = 4096
_FETCH_PARTITIONS = 16
_BATCH_BYTES_CONF = "spark.sql.execution.arrow.maxBytesPerBatch"
_LIBRARY_DIR = Path(__file__).resolve().parents[1]
_ARCHIVE_NAME = f"{_LIBRARY_DIR.name}-tasks.zip"
_ship_lock = threading.Lock()


def ship_library(spark: SparkSession) -> None:
    """Make the library importable on the executors, once per application.

    In local mode, it is simply added to the workers' ``PYTHONPATH``. If the library was imported
    from an archive, it was already distributed with ``--py-files``.
    """
    sc = spark.sparkContext
    if is_local_mode(spark):
        python_paths = [
            str(_LIBRARY_DIR.parent),
            *sc.environment.get("PYTHONPATH", "").split(os.pathsep),
        ]
        sc.environment["PYTHONPATH"] = os.pathsep.join(
            dict.fromkeys(filter(None, python_paths))
        )
        return
    with _ship_lock:
        if not _LIBRARY_DIR.is_dir() or any(
            name.endswith(_ARCHIVE_NAME) for name in sc.listFiles
        ):
            return
        zip_buffer = io.BytesIO()
        with zipfile.ZipFile(zip_buffer, "w") as archive:
            for module in sorted(_LIBRARY_DIR.rglob("*.py")):
                archive.writestr(
                    module.relative_to(_LIBRARY_DIR.parent).as_posix(),
                    module.read_bytes(),
                )
        path = files.qualify_path(
            spark, f"{new_run_path(spark, 'code')}/{_ARCHIVE_NAME}"
        )
        files.write_bytes(spark, path, zip_buffer.getvalue())
        sc.addPyFile(path)


def map_batches(
    rows: DataFrame, function: Callable[[Batches], Batches], schema: str
) -> DataFrame:
    """Apply ``function`` with ``mapInArrow``, after shipping this library to the executors.

    Each batch of texts is copied several times between the JVM and Python, so the Arrow batch size
    is lowered from Spark's default unless the session has already configured it.
    """
    spark = rows.sparkSession
    ship_library(spark)
    if spark.conf.get(_BATCH_BYTES_CONF, None) is None:
        spark.conf.set(_BATCH_BYTES_CONF, 4 * CHUNK_BYTES)
    return rows.mapInArrow(function, schema)


def fetch_rows(rows: DataFrame) -> Iterator[Row]:
    """Stream a result of bounded size to the driver one partition at a time, to avoid buffering a full copy."""
    return rows.repartition(_FETCH_PARTITIONS).toLocalIterator()


def columns_to_ddl(rows: DataFrame, *names: str) -> str:
    """Return a DDL schema fragment for the named columns, all marked nullable."""
    return rows.select(*names).schema.toNullable().toDDL()


def sanitize_utf8(name: str) -> Column:
    """Cast a column to string and substitute replacement characters for invalid UTF-8, so Python can decode it."""
    return F.make_valid_utf8(F.col(name).cast("string")).alias(name)


def get_shuffle_partitions(spark: SparkSession) -> int:
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def slices(values: pa.Array, max_bytes: int = CHUNK_BYTES) -> Iterator[slice]:
    """Yield slices of consecutive texts totalling about ``max_bytes`` each. Individual texts are never split."""
    if not len(values):
        return
    sizes = pc.binary_length(values).fill_null(0).to_numpy().astype(np.int64)
    chunk_ids = (np.cumsum(sizes) - sizes) // max_bytes
    bounds = [0, *(np.flatnonzero(np.diff(chunk_ids)) + 1).tolist(), len(values)]
    yield from map(slice, bounds, bounds[1:])


def split_batches(
    batches: Iterable[pa.RecordBatch], column: str, max_bytes: int = CHUNK_BYTES
) -> Batches:
    """Split batches so that each has about ``max_bytes`` in ``column``, to limit memory usage.

    Unused memory is released to the OS after each batch. Arrow's pool would otherwise retain it, and
    because Python workers are reused across tasks, later stages would inherit the peak memory usage.
    """
    for batch in batches:
        for row_slice in slices(batch[column], max_bytes):
            yield batch[row_slice]
            pa.default_memory_pool().release_unused()


def iter_rows(batches: Iterable[pa.RecordBatch]) -> Iterator[dict]:
    for batch in batches:
        yield from batch.to_pylist()


def batch_items(items: Iterable[T], size_of: Callable[[T], int]) -> Iterator[list[T]]:
    """Group consecutive items into lists of bounded length and total size, one per output batch."""
    batch, batch_bytes = [], 0
    for item in items:
        batch.append(item)
        batch_bytes += size_of(item)
        if batch_bytes >= CHUNK_BYTES or len(batch) >= _MAX_BATCH_ROWS:
            yield batch
            batch, batch_bytes = [], 0
    if batch:
        yield batch


def to_utf8_buffer(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated bytes of all texts and their boundary offsets. Nulls are treated as empty."""
    texts = texts.fill_null("").cast(pa.large_binary())
    _, offsets, data = texts.buffers()
    offsets = np.frombuffer(offsets, np.int64, len(texts) + 1, texts.offset * 8)
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def expand_ranges(
    starts: np.ndarray, ends: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Explode half-open ranges into two parallel arrays: the index of the range, and each integer in it."""
    lengths = np.maximum(ends - starts, 0)
    range_idx = np.repeat(np.arange(len(lengths)), lengths)
    return (
        range_idx,
        np.arange(len(range_idx))
        + (starts - (np.cumsum(lengths) - lengths))[range_idx],
    )


@lru_cache(maxsize=64)
def _folder(path: str) -> tuple[FileSystem, str]:
    return FileSystem.from_uri(quote(re.sub(r"^s3[an]:", "s3:", path), safe="/:@"))


def _resolve_path(path: str) -> tuple[FileSystem, str]:
    parent, _, name = path.rpartition("/")
    file_system, location = _folder(parent)
    return file_system, f"{location}/{name}"


def open_file(path: str) -> pa.NativeFile:
    """Open a file for random access from inside a task. ``path`` must include a URI scheme."""
    file_system, location = _resolve_path(path)
    return file_system.open_input_file(location)


def create_file(path: str) -> pa.NativeFile:
    """Create a file from inside a task. ``path`` must include a URI scheme."""
    file_system, location = _resolve_path(path)
    file_system.create_dir(location.rpartition("/")[0])
    return file_system.open_output_stream(
        location, compression=None, buffer_size=CHUNK_BYTES
    )


def make_attempt_file_name() -> str:
    """Return a file name that is unique to the current task attempt.

    Writers return their file names as manifest rows, and Spark commits only one attempt per task.
    Partial files left by a lost executor are therefore never listed or read.
    """
    task_context = TaskContext.get()
    return f"{task_context.partitionId():06d}-{task_context.taskAttemptId()}"
