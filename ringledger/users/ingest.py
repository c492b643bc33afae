"""Strictly validate incoming user CSV files and upsert valid rows into the users table.

Spark's CSV parser tolerates stray quotes and accepts numbers such as '1e3' or ' 7'. Such input must
be rejected with a reason, so each line is validated against the grammar defined here.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DataType

from ringledger import schemas
from ringledger.operators.ranking import first_per_group
from ringledger.session import run_concurrently
from ringledger.sources.tables import ParquetTable
from ringledger.sources.warehouse import Warehouse
from ringledger.sources.workspace import ScratchSpace, checkpoint

_COLUMNS = tuple(schemas.USERS.names)
_REQUIRED_COLUMNS = ("id_user", "name")
HEADER = ",".join(_COLUMNS)

# Possessive quantifiers keep matching linear and avoid stack overflows on long fields.
_FIELD_PATTERN = r'(?:"[^"]*+")++|[^",]*+'
_LINE_PATTERN = (
    rf"\A(?:{_FIELD_PATTERN})(?:,(?:{_FIELD_PATTERN})){{{len(_COLUMNS) - 1}}}\z"
)

# Accepted format for each data type; the capture group is the part to cast.
_INTEGER_PATTERN = r"\A(-?[0-9]+)(?:\.0)?\z"
_PATTERNS_BY_TYPE = {
    schemas.INT: _INTEGER_PATTERN,
    schemas.LONG: _INTEGER_PATTERN,
    schemas.DOUBLE: r"\A(-?[0-9]+(?:\.[0-9]+)?)\z",
    schemas.TIME: r"\A((?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2})\z",
}


def _unquote_field(field: Column) -> Column:
    unquoted = F.replace(
        field.substr(F.lit(2), F.length(field) - 2), F.lit('""'), F.lit('"')
    )
    return F.nullif(F.when(field.startswith('"'), unquoted).otherwise(field), F.lit(""))


def _try_cast_field(text: Column, data_type: DataType) -> Column:
    return (
        F.regexp_extract(text, _PATTERNS_BY_TYPE[data_type], 1).try_cast(data_type)
        if data_type in _PATTERNS_BY_TYPE
        else text
    )


def parse_user_lines(lines: DataFrame) -> DataFrame:
    """Parse and validate CSV lines, skipping blank lines and headers.

    ``verdict`` is 'ok' for a valid line, 'shape' for a malformed line, 'missing' for a missing id or
    name, and 'type' for a value that cannot be cast. Typed columns are null unless it is 'ok'.
    """
    line = F.col("line")
    raw_fields = F.regexp_extract_all(
        F.concat(line, F.lit(",")), F.lit(f"({_FIELD_PATTERN}),"), 1
    )
    split_lines = lines.filter(~line.isin("", HEADER)).withColumn(
        "fields",
        F.when(line.rlike(_LINE_PATTERN), F.transform(raw_fields, _unquote_field)),
    )
    string_values = {
        name: F.get("fields", position) for position, name in enumerate(_COLUMNS)
    }
    typed_lines = split_lines.withColumns(
        {
            field.name: _try_cast_field(string_values[field.name], field.dataType)
            for field in schemas.USERS
        }
    )

    missing_flags = [string_values[name].isNull() for name in _REQUIRED_COLUMNS]
    cast_error_flags = [
        string_values[name].isNotNull() & F.col(name).isNull() for name in _COLUMNS
    ]
    validation_status = (
        F.when(F.col("fields").isNull(), "shape")
        .when(F.greatest(*missing_flags), "missing")
        .when(F.greatest(*cast_error_flags), "type")
        .otherwise("ok")
    )
    value_exprs = (f"IF(verdict = 'ok', {name}, NULL) AS {name}" for name in _COLUMNS)
    return typed_lines.withColumn("verdict", validation_status).selectExpr(
        *lines.columns, "verdict", *value_exprs
    )


def ingest_user_lines(
    lines: DataFrame, warehouse: Warehouse
) -> tuple[ParquetTable, ParquetTable]:
    """Write valid lines to the typed table ``delivered_users`` and invalid ones to ``quarantined_user_lines``."""
    with ScratchSpace(lines.sparkSession) as scratch:
        parsed_lines = scratch.table(parse_user_lines(lines))
        invalid_lines = parsed_lines.filter("verdict <> 'ok'").select(
            "line_id", "file_name", "line", "verdict"
        )
        valid_table, quarantine_table = run_concurrently(
            lines.sparkSession,
            lambda: warehouse.save(
                "delivered_users",
                parsed_lines.filter("verdict = 'ok'").select("line_id", *_COLUMNS),
            ),
            lambda: warehouse.save("quarantined_user_lines", invalid_lines),
        )
    return valid_table, quarantine_table


def apply_user_upserts(users: DataFrame, updates: DataFrame) -> DataFrame:
    """Return ``users`` with the latest update for each id applied and the outcome in an ``action`` column."""
    latest_updates = first_per_group(updates, ["id_user"], [F.desc("line_id")])
    row_struct = F.struct(*_COLUMNS)
    joined = users.select("id_user", row_struct.alias("old")).join(
        latest_updates.select("id_user", row_struct.alias("new")), "id_user", "full"
    )
    action_expr = "CASE WHEN old IS NULL THEN 'inserted' WHEN new <> old THEN 'updated' ELSE 'unchanged' END AS action"
    return joined.selectExpr("coalesce(new, old) AS kept", action_expr).select(
        "kept.*", "action"
    )


def upsert_users(table: ParquetTable, updates: DataFrame) -> DataFrame:
    """Upsert ``updates`` into the users table and return all its rows with their ``action``."""
    merged = checkpoint(apply_user_upserts(table.read(), updates))
    table.rewrite(merged)
    return merged
