"""Validate incoming interaction records before they are aggregated."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ringledger import schemas
from ringledger.session import run_concurrently
from ringledger.sources.frames import validate_schema
from ringledger.sources.tables import ParquetTable
from ringledger.sources.warehouse import Warehouse

_DURATION_COLUMNS = ("duration", *schemas.STAGE_TIME_COLUMNS)

# Maps each rejection reason to its SQL predicate. Reasons are reported in this order.
VALIDATION_RULES = {
    "no_start": "start_time IS NULL",
    "bad_clock": "start_time < TIMESTAMP_NTZ'2000-01-01' OR start_time > loaded_at",
    "no_tenant": "tenant_name IS NULL OR tenant_name = ''",
    "no_direction": (
        "coalesce(caller_phone_type, callee_phone_type) IS NULL"
        " OR caller_phone_type NOT IN ('INTERNAL', 'EXTERNAL')"
        " OR callee_phone_type NOT IN ('INTERNAL', 'EXTERNAL')"
    ),
    "bad_medium": "media_type IS NULL OR media_type NOT IN ('VOICE', 'CHAT', 'EMAIL')",
    "missing_time": " OR ".join(f"{column} IS NULL" for column in _DURATION_COLUMNS),
    "negative_time": " OR ".join(f"{column} < 0" for column in _DURATION_COLUMNS),
}


def with_rejection_reasons(calls: DataFrame) -> DataFrame:
    """Add a ``reasons`` column of comma-separated failed rules, which is empty for valid records."""
    validate_schema(calls, schemas.CALLS)
    violations = (
        F.expr(f"IF({condition}, '{reason}', NULL)")
        for reason, condition in VALIDATION_RULES.items()
    )
    return calls.withColumn("reasons", F.concat_ws(",", *violations))


def validate_calls(
    calls: DataFrame, warehouse: Warehouse
) -> tuple[ParquetTable, ParquetTable]:
    """Write valid records to ``accepted_calls`` and invalid records to ``quarantined_calls``."""
    validated = with_rejection_reasons(calls)
    accepted, quarantined = run_concurrently(
        calls.sparkSession,
        lambda: warehouse.save(
            "accepted_calls", validated.filter("reasons = ''").drop("reasons")
        ),
        lambda: warehouse.save("quarantined_calls", validated.filter("reasons <> ''")),
    )
    return accepted, quarantined
