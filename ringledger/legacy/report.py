"""The standalone eight-metric report that predates the mart.

Downstream consumers depend on its quirks, so they are preserved: it groups by exact start time, leaves
several metrics blank, and labels inapplicable metrics 'NONAME' instead of dropping them.
"""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass, replace
from datetime import date, timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ringledger.deliveries import CALL_ORDER
from ringledger.functions.calls import is_customer_contact, total_seconds
from ringledger.functions.time import calendar_parts, month_name, timestamp_literal
from ringledger.legacy.first_contact import (
    ISSUE_KEY,
    RESOLUTION_MEASURES,
    with_first_contact_flag,
)
from ringledger.mart import metrics as m
from ringledger.mart.flags import with_flags
from ringledger.mart.layout import MetricFormula, Traffic, unpivot
from ringledger.mart.rollup import TRAFFIC_MEASURES, aggregate_measures
from ringledger.rules import DEFAULT_RULES, Rules
from ringledger.schemas import STAGE_TIME_COLUMNS

_GROUP_COLUMNS = ("tenant_name", "client", "service_name", "media_type", "call_type")
_COLUMN_RENAMES = {
    "tenant_name_new": "tenant_name",
    "tenant_service_name": "client",
    "service_name_new": "service_name",
}
_MEASURE_INPUT_COLUMNS = (
    "disposition",
    "caller_login_id",
    "global_interaction_id",
    "duration",
    *STAGE_TIME_COLUMNS,
)

_MEASURES = {
    **TRAFFIC_MEASURES,
    "duration": "sum(duration)",
    "service_time": "sum(service_time)",
    **RESOLUTION_MEASURES,
}

_HANDLED_TRAFFIC = m.IN_LIVE | m.IN_EMAIL | m.OUT_VOICE


def _build_labels(traffic: Traffic, label: str) -> dict[Traffic, str]:
    return {traffic: label, m.ALL_TRAFFIC: "NONAME"}


FORMULAS = (
    MetricFormula(
        1,
        m.SERVICE_METRIC_TYPE,
        _build_labels(m.INBOUND, "SL"),
        denominator=m.ELIGIBLE_CONTACTS,
    ),
    MetricFormula(2, m.SERVICE_METRIC_TYPE, _build_labels(m.INBOUND, "SL_PLAN")),
    MetricFormula(
        3,
        m.SERVICE_METRIC_TYPE,
        _build_labels(m.IN_NOT_EMAIL, "LCR"),
        m.LOST_AFTER_WAITING,
        m.ELIGIBLE_CONTACTS,
    ),
    MetricFormula(4, m.SERVICE_METRIC_TYPE, {m.ALL_TRAFFIC: None}),
    MetricFormula(5, m.SERVICE_METRIC_TYPE, _build_labels(m.IN_VOICE, "FCR")),
    MetricFormula(
        6,
        m.TIMING_METRIC_TYPE,
        _build_labels(_HANDLED_TRAFFIC, "AHT"),
        m.HANDLING_SECONDS,
        "flag_answer",
    ),
    MetricFormula(7, m.TIMING_METRIC_TYPE, _build_labels(_HANDLED_TRAFFIC, "AHT_PLAN")),
    MetricFormula(
        8,
        m.TIMING_METRIC_TYPE,
        _build_labels(m.IN_VOICE, "AWT"),
        m.WAITING_SECONDS,
        m.OFFERED,
    ),
)


@dataclass(frozen=True)
class ReportScope:
    """A report's inclusive date range and client filter. The denylist takes precedence over the allowlist."""

    first_day: date
    last_day: date
    allowed_clients: tuple[str, ...]
    denied_clients: tuple[str, ...] = ()

    def contains(self) -> Column:
        """Return the scope as a predicate on raw columns, so it can be pushed down to the scan."""
        start_time = F.col("start_time")
        client = F.col("tenant_service_name")
        in_period = (start_time >= timestamp_literal(self.first_day)) & (
            start_time < timestamp_literal(self.last_day + timedelta(days=1))
        )
        return (
            in_period
            & client.isin(*self.allowed_clients)
            & ~client.isin(*self.denied_clients)
        )


def with_legacy_flags(contacts: DataFrame, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Add the mart's row-level flags without the chat client exception, plus ``service_time`` and ``flag_subject``."""
    return with_flags(
        contacts.withColumnsRenamed(_COLUMN_RENAMES), replace(rules, chat_clients=())
    ).withColumns(
        {
            "service_time": total_seconds(
                "pending_time", "talk_time", "hold_time", "acw_time"
            ),
            "flag_subject": F.col("custom1").isNotNull().cast("int"),
        }
    )


def _filter_contacts_in_scope(legacy_calls: DataFrame, scope: ReportScope) -> DataFrame:
    return (
        legacy_calls.filter(is_customer_contact() & scope.contains())
        .withColumnsRenamed(_COLUMN_RENAMES)
        .select(*CALL_ORDER, *ISSUE_KEY, *_GROUP_COLUMNS, *_MEASURE_INPUT_COLUMNS)
    )


def _aggregate_by_start_time(
    contacts: DataFrame, measures: Mapping[str, str], rules: Rules
) -> DataFrame:
    group_keys = [F.col("start_time").alias("dt_d"), *_GROUP_COLUMNS]
    aggregated = aggregate_measures(
        with_legacy_flags(contacts, rules), group_keys, measures
    )
    return aggregated.withColumn("month_name", month_name("dt_d"))


def legacy_rollup(
    legacy_calls: DataFrame, scope: ReportScope, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Aggregate the report's 27 measures by start time (``dt_d``), tenant, client, service, media type and direction."""
    contacts = _filter_contacts_in_scope(legacy_calls, scope)
    # FCR only applies to contacts with a subject, so the other rows bypass the window shuffle.
    contacts_with_fcr = with_first_contact_flag(
        contacts.filter("custom1 IS NOT NULL"), rules
    ).unionByName(contacts.filter("custom1 IS NULL"), allowMissingColumns=True)
    return _aggregate_by_start_time(contacts_with_fcr, _MEASURES, rules).select(
        "dt_d", "month_name", *_GROUP_COLUMNS, *_MEASURES
    )


def build_legacy_report(
    legacy_calls: DataFrame, scope: ReportScope, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Return eight metric rows per :func:`legacy_rollup` row. FCR is blank in the output, so it is not computed."""
    rollup = _aggregate_by_start_time(
        _filter_contacts_in_scope(legacy_calls, scope), TRAFFIC_MEASURES, rules
    )
    calendar_columns = (
        "dt_d",
        "dt_year",
        "dt_quarter",
        "month_name",
        "dt_day",
        "dt_hour",
    )
    metric_exprs = (
        "metric_type",
        "metric_name",
        "chisl",
        "znam",
        "CAST(metric_order AS STRING) AS metric_order",
    )
    return unpivot(rollup.withColumns(calendar_parts("dt_d")), FORMULAS).selectExpr(
        *calendar_columns, *_GROUP_COLUMNS, *metric_exprs
    )
