"""Column expressions derived from a single interaction record: direction, operator and times."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from ringledger.functions.time import hours
from ringledger.rules import Rules

# The switch often leaves the phone type null on the contact centre's side.
_INBOUND_SQL = "caller_phone_type = 'EXTERNAL' AND (callee_phone_type = 'INTERNAL' OR callee_phone_type IS NULL)"
_OUTBOUND_SQL = "callee_phone_type = 'EXTERNAL' AND (caller_phone_type = 'INTERNAL' OR caller_phone_type IS NULL)"
_EXTERNAL_SQL = "caller_phone_type = 'EXTERNAL' AND callee_phone_type = 'EXTERNAL'"
_INTERNAL_SQL = (
    "coalesce(caller_phone_type, callee_phone_type) = 'INTERNAL'"
    " AND coalesce(callee_phone_type, caller_phone_type) = 'INTERNAL'"
)


def is_inbound() -> Column:
    return F.expr(_INBOUND_SQL)


def is_outbound() -> Column:
    return F.expr(_OUTBOUND_SQL)


def call_direction() -> Column:
    """Classify a call as 'in', 'out', 'external' or 'internal', or 'other' if the phone types are inconclusive."""
    return F.expr(
        f"CASE WHEN {_INBOUND_SQL} THEN 'in' WHEN {_OUTBOUND_SQL} THEN 'out'"
        f" WHEN {_EXTERNAL_SQL} THEN 'external' WHEN {_INTERNAL_SQL} THEN 'internal' ELSE 'other' END"
    )


def is_customer_contact(direction_col: str = "call_type") -> Column:
    """Return whether the call is between the contact centre and a customer (inbound or outbound)."""
    return F.col(direction_col).isin("in", "out")


def operator_id() -> Column:
    """Return the operator's login ID for an inbound or outbound record."""
    return F.expr(
        f"CASE WHEN {_INBOUND_SQL} THEN callee_login_id WHEN {_OUTBOUND_SQL} THEN caller_login_id END"
    )


def service_key() -> Column:
    """Return the service name with null normalised to '0', as the switch uses both for an unnamed service."""
    return F.expr("coalesce(service_name, '0')")


def report_time(rules: Rules) -> Column:
    """Return the record's start time shifted by the reporting time zone offset."""
    return F.col("start_time") + hours(rules.report_offset_hours)


def total_seconds(*durations: Column | str) -> Column:
    """Sum stage durations as longs so that corrupt values cannot overflow. Return null if any is null."""
    long_cols = [
        (F.col(duration) if isinstance(duration, str) else duration).cast("long")
        for duration in durations
    ]
    return sum(long_cols[1:], long_cols[0])


def coalesce_zero(column: Column | str) -> Column:
    return F.coalesce(column, F.lit(0))


def clamp_non_negative(column: Column | str) -> Column:
    """Replace null and negative values with 0."""
    return F.greatest(column, F.lit(0))
