"""Cast, validate and create DataFrames using an explicit schema."""

from __future__ import annotations

import json
from collections.abc import Iterable, Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, StructType


class SchemaMismatchError(ValueError):
    """Raised when a required column is missing or has the wrong type."""


def conform_to_schema(df: DataFrame, schema: StructType) -> DataFrame:
    """Select the schema's columns by name and cast them to the declared types."""
    return df.selectExpr(
        *(
            f"CAST(`{field.name}` AS {field.dataType.simpleString()}) AS `{field.name}`"
            for field in schema
        )
    )


def validate_schema(df: DataFrame, schema: StructType) -> None:
    """Raise :class:`SchemaMismatchError` listing any ``schema`` columns that are missing or mistyped in ``df``."""
    actual_types = dict(df.dtypes)
    expected_types = {field.name: field.dataType.simpleString() for field in schema}
    mismatches = [
        f"{name} should be {expected_type} but is {actual_types.get(name, 'missing')}"
        for name, expected_type in expected_types.items()
        if actual_types.get(name) != expected_type
    ]
    if mismatches:
        raise SchemaMismatchError("; ".join(mismatches))


def create_literal_df(
    spark: SparkSession, schema: StructType, rows: Iterable[Mapping[str, object]] = ()
) -> DataFrame:
    """Create a single-partition DataFrame from a few rows, such as one log entry. Missing values are null.

    Unlike ``createDataFrame``, this starts no Python worker and the result is written as a single file.
    """
    parsed = F.from_json(
        F.lit(json.dumps(list(rows), default=str)),
        ArrayType(schema),
        {"mode": "FAILFAST"},
    )
    return spark.range(1, numPartitions=1).select(F.inline(parsed))
