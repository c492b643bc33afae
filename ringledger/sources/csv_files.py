"""Read and write CSV with lossless round trips.

Spark's defaults are lossy: they trim whitespace, escape with backslashes, truncate timestamps to
milliseconds, split records at newlines and read empty strings as null.
"""

from __future__ import annotations

import uuid
from collections.abc import Collection

from pyspark.sql import DataFrame, DataFrameReader, SparkSession
from pyspark.sql.types import StructField, StructType, TimestampType

from ringledger.schemas import TEXT, TIME

_CSV_OPTIONS = {
    "header": "true",
    "encoding": "UTF-8",
    "quote": '"',
    "escape": '"',
    "lineSep": "\n",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "timestampNTZFormat": "yyyy-MM-dd HH:mm:ss[.SSSSSS]",
}

# Multiline CSV files are not splittable (one task reads each), so cap their size.
_ROWS_PER_FILE = 1_000_000


def write_csv(df: DataFrame, path: str, mode: str = "errorifexists") -> None:
    """Write ``df`` as CSV files under ``path``. Nulls become empty fields and empty strings become ``""``."""
    df.write.options(**_CSV_OPTIONS, maxRecordsPerFile=_ROWS_PER_FILE).csv(path, mode)


def _create_csv_reader(spark: SparkSession) -> DataFrameReader:
    # The parser turns an unquoted empty field into nullValue and then reads nullValue as null.
    # A random sentinel that no file contains keeps nulls distinct from quoted empty strings.
    return spark.read.options(
        **_CSV_OPTIONS, multiLine="true", mode="FAILFAST", nullValue=uuid.uuid4().hex
    )


def read_csv(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """Read CSV with an explicit schema. A mismatched header or malformed value fails the job."""
    return _create_csv_reader(spark).csv(path, schema, enforceSchema=False)


def read_csv_with_inferred_schema(
    spark: SparkSession, path: str, text_columns: Collection[str] = ()
) -> DataFrame:
    """Read CSV with schema inference, using ``timestamp_ntz`` for timestamps and strings for ``text_columns``."""

    def override_type(field: StructField) -> StructField:
        if field.name in text_columns:
            return StructField(field.name, TEXT)
        return (
            StructField(field.name, TIME)
            if field.dataType == TimestampType()
            else field
        )

    inferred_schema = _create_csv_reader(spark).csv(path, inferSchema=True).schema
    return read_csv(
        spark, path, StructType([override_type(field) for field in inferred_schema])
    )
