"""Unpivot each row of measures into one row per metric.

A group's metrics and their labels depend only on its traffic type (direction and medium). The
list is precomputed for each of the ten traffic types and embedded in the query plan as literals,
so the measures are scanned once and no rows are generated only to be filtered out.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame

METRIC_COLUMNS = ("metric_order", "metric_type", "metric_name", "chisl", "znam")

OTHER_MEDIUM = "other"
NO_MEDIUM = "none"

# SQL predicate for each medium. Order matters: the first match wins.
_MEDIA_PREDICATES = {
    "VOICE": "media_type = 'VOICE'",
    "CHAT": "media_type = 'CHAT'",
    "EMAIL": "media_type = 'EMAIL'",
    NO_MEDIUM: "media_type IS NULL",
    OTHER_MEDIUM: "TRUE",
}
_TRAFFIC_TYPES = tuple(
    (direction, medium) for direction in ("in", "out") for medium in _MEDIA_PREDICATES
)

Traffic = frozenset[tuple[str, str]]


def select_traffic(direction: str | None = None, medium: str | None = None) -> Traffic:
    """Return the traffic types with the given direction and medium; ``None`` matches any value."""
    return frozenset(
        traffic_type
        for traffic_type in _TRAFFIC_TYPES
        if direction in (None, traffic_type[0]) and medium in (None, traffic_type[1])
    )


@dataclass(frozen=True)
class MetricFormula:
    """A metric definition: labels by traffic type, and numerator and denominator SQL over the measures."""

    order: int
    metric_type: str
    labels: Mapping[Traffic, str | None]
    numerator: str | None = None
    denominator: str | None = None

    def heading(self, traffic_type: tuple[str, str]) -> str | None:
        """Return a SQL struct of order, type and first matching label, or ``None`` if no label matches."""
        for traffic_types, label in self.labels.items():
            if traffic_type in traffic_types:
                name_sql = "string(NULL)" if label is None else f"'{label}'"
                return f"({self.order:d} AS metric_order, '{self.metric_type}' AS metric_type, {name_sql} AS metric_name)"
        return None


def _select_by_metric(exprs_by_order: Mapping[int, str | None]) -> str:
    cases = " ".join(
        f"WHEN {order:d} THEN {expr}" for order, expr in exprs_by_order.items() if expr
    )
    case_sql = f"CASE metric_order {cases} END" if cases else "NULL"
    return f"CAST({case_sql} AS DECIMAL(38, 6))"


def unpivot(measures: DataFrame, formulas: Sequence[MetricFormula]) -> DataFrame:
    """Explode each row into one row per applicable formula, adding the :data:`METRIC_COLUMNS`."""
    cases = []
    for direction, medium in _TRAFFIC_TYPES:
        metric_structs = ", ".join(
            filter(None, (formula.heading((direction, medium)) for formula in formulas))
        )
        if metric_structs:
            cases.append(
                f"WHEN call_type = '{direction}' AND _medium = '{medium}' THEN array({metric_structs})"
            )
    medium_cases = " ".join(
        f"WHEN {predicate} THEN '{medium}'"
        for medium, predicate in _MEDIA_PREDICATES.items()
    )
    return (
        measures.selectExpr("*", f"CASE {medium_cases} END AS _medium")
        .selectExpr("* EXCEPT (_medium)", f"inline(CASE {' '.join(cases)} END)")
        .selectExpr(
            "*",
            _select_by_metric(
                {formula.order: formula.numerator for formula in formulas}
            )
            + " AS chisl",
            _select_by_metric(
                {formula.order: formula.denominator for formula in formulas}
            )
            + " AS znam",
        )
    )
