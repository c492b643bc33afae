"""Hadoop FileSystem helpers for operations that Spark's readers and writers do not provide."""

from __future__ import annotations

from functools import lru_cache

from py4j.protocol import Py4JJavaError
from pyspark.sql import SparkSession


@lru_cache(maxsize=4)
def _get_hadoop_handles(spark: SparkSession):
    """Return the Hadoop ``Path`` class and configuration. Cached because the lookup is slower than a rename."""
    return (
        spark._jvm.org.apache.hadoop.fs.Path,
        spark._jsparkSession.sessionState().newHadoopConf(),
    )


def get_filesystem_and_path(spark: SparkSession, path: str):
    """Return the Hadoop ``FileSystem`` and ``Path`` objects for ``path``."""
    path_class, hadoop_conf = _get_hadoop_handles(spark)
    hadoop_path = path_class(path)
    return hadoop_path.getFileSystem(hadoop_conf), hadoop_path


def qualify_path(spark: SparkSession, path: str) -> str:
    """Return ``path`` as a fully qualified URI, so that it resolves the same way on every node."""
    fs, hadoop_path = get_filesystem_and_path(spark, path)
    return fs.makeQualified(hadoop_path).toString()


def exists(spark: SparkSession, path: str) -> bool:
    fs, hadoop_path = get_filesystem_and_path(spark, path)
    return fs.exists(hadoop_path)


def list_names(spark: SparkSession, folder: str) -> list[str]:
    """Return the entry names directly under ``folder``, or an empty list if it does not exist."""
    fs, hadoop_path = get_filesystem_and_path(spark, folder)
    try:
        statuses = fs.listStatus(hadoop_path) if fs.exists(hadoop_path) else ()
    except Py4JJavaError:
        # Another job may have deleted its working directory between the existence check and the listing.
        if fs.exists(hadoop_path):
            raise
        return []
    return [status.getPath().getName() for status in statuses]


def list_file_sizes(spark: SparkSession, folder: str) -> dict[str, int]:
    """Return the size in bytes of each file directly under ``folder``, keyed by name."""
    fs, hadoop_path = get_filesystem_and_path(spark, folder)
    return {
        status.getPath().getName(): status.getLen()
        for status in fs.listStatus(hadoop_path)
    }


def rename(spark: SparkSession, source: str, target: str) -> None:
    """Move a file or directory to ``target``, which must not already exist."""
    fs, source_path = get_filesystem_and_path(spark, source)
    _, target_path = get_filesystem_and_path(spark, target)
    if not (fs.mkdirs(target_path.getParent()) and fs.rename(source_path, target_path)):
        raise OSError(f"could not rename {source} to {target}")


def write_bytes(spark: SparkSession, path: str, content: bytes) -> None:
    """Write a small binary file."""
    fs, hadoop_path = get_filesystem_and_path(spark, path)
    stream = fs.create(hadoop_path)
    try:
        stream.write(content)
    finally:
        stream.close()


def write_text_file(spark: SparkSession, path: str, text: str = "") -> None:
    """Write a small text file."""
    write_bytes(spark, path, text.encode())


def read_text_file(spark: SparkSession, path: str) -> str:
    """Read a small text file into a string."""
    fs, hadoop_path = get_filesystem_and_path(spark, path)
    stream = fs.open(hadoop_path)
    try:
        return bytes(stream.readAllBytes()).decode()
    finally:
        stream.close()
