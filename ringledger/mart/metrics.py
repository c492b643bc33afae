"""The mart's 22 metrics.

Each is stored as a numerator (``chisl``) and a denominator (``znam``), so that consumers can
aggregate to any grain before dividing. Plain counts have no denominator.
"""

from __future__ import annotations

from collections.abc import Collection, Mapping
from enum import IntEnum

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ringledger.functions.time import truncate_to_day, start_of_day, pad_two_digits
from ringledger.mart.layout import (
    METRIC_COLUMNS,
    OTHER_MEDIUM,
    MetricFormula,
    select_traffic,
    unpivot,
)
from ringledger.mart.rollup import ADDITIVE_MEASURES, GROUP_COLUMNS, build_hourly_rollup
from ringledger.operators.ranking import sort_report
from ringledger.rules import DEFAULT_RULES, Rules
from ringledger.schemas import MART_KEY


class Metric(IntEnum):
    """The values of ``metric_order``."""

    SL = 1
    SL_PLAN = 2
    LCR = 3
    LCR_PLAN = 4
    AHT = 5
    AHT_PLAN = 6
    AWT = 7
    ARRIVED = 8
    ENDED_IN_MENU = 9
    SELF_SERVED = 10
    OFFERED = 11
    ANSWERED = 12
    LOST = 13
    LOST_IN_QUEUE = 14
    LOST_RINGING = 15
    NOT_REACHED = 16
    SHORT_ABANDONS = 17
    CALLBACKS = 18
    TRANSFERS = 19
    CLOSED_WITHOUT_REPLY = 20
    UNASSIGNED = 21
    AUTODIALS = 22


def metric_range(first: Metric, last: Metric) -> tuple[Metric, ...]:
    return tuple(metric for metric in Metric if first <= metric <= last)


# The values of metric_type.
SERVICE_METRIC_TYPE = "СЕРВИСНАЯ МЕТРИКА"
TIMING_METRIC_TYPE = "ТАЙМИНГ"
QUANTITY_METRIC_TYPE = "КОЛИЧЕСТВЕННАЯ МЕТРИКА"

ALL_TRAFFIC = select_traffic()
INBOUND = select_traffic("in")
IN_VOICE = select_traffic("in", "VOICE")
IN_CHAT = select_traffic("in", "CHAT")
IN_EMAIL = select_traffic("in", "EMAIL")
IN_LIVE = IN_VOICE | IN_CHAT
IN_NOT_EMAIL = IN_LIVE | select_traffic("in", OTHER_MEDIUM)
OUT_VOICE = select_traffic("out", "VOICE")
OUT_EMAIL = select_traffic("out", "EMAIL")
LIVE = select_traffic(medium="VOICE") | select_traffic(medium="CHAT")
EMAIL = select_traffic(medium="EMAIL")

# Contacts that no operator could have answered: those that ended in the IVR, and short abandons.
EXCLUDED_CONTACTS = "(flag_lost_ivr + flag_answer_ivr + flag_lost_que_short)"
ELIGIBLE_CONTACTS = f"call_all - {EXCLUDED_CONTACTS}"
OFFERED = "call_all - flag_lost_ivr - flag_answer_ivr"
LOST_AFTER_WAITING = "flag_lost - flag_lost_que_short - flag_lost_ivr"
HANDLING_SECONDS = "pending_time + talk_time + hold_time + acw_time"
WAITING_SECONDS = "queue_time + pending_time"


def _count_formula(
    order: Metric, measure: str, labels: Mapping[str, str]
) -> MetricFormula:
    return MetricFormula(order, QUANTITY_METRIC_TYPE, labels, measure)


def _mean_target_sql(target: str, in_percent: bool = False) -> tuple[str, str]:
    numerator = f"{target}_chisl * 0.01" if in_percent else f"{target}_chisl"
    return numerator, f"nullif({target}_znam, 0)"


def build_formulas(rules: Rules = DEFAULT_RULES) -> tuple[MetricFormula, ...]:
    """Build all metric formulas. Dashboards filter on the exact labels, so they must not change."""
    sl_denominator = (
        ELIGIBLE_CONTACTS
        if rules.subtract_set_aside
        else f"call_all + {EXCLUDED_CONTACTS}"
    )
    handle_time_sql = (
        f"IF(media_type = 'EMAIL', talk_time + acw_time, {HANDLING_SECONDS})"
    )
    return (
        MetricFormula(
            Metric.SL,
            SERVICE_METRIC_TYPE,
            {INBOUND: "SL,факт"},
            "flag_sl",
            sl_denominator,
        ),
        MetricFormula(
            Metric.SL_PLAN,
            SERVICE_METRIC_TYPE,
            {INBOUND: "SL,план"},
            *_mean_target_sql("sl_perc", in_percent=True),
        ),
        MetricFormula(
            Metric.LCR,
            SERVICE_METRIC_TYPE,
            {IN_NOT_EMAIL: "LCR,факт"},
            LOST_AFTER_WAITING,
            ELIGIBLE_CONTACTS,
        ),
        MetricFormula(
            Metric.LCR_PLAN,
            SERVICE_METRIC_TYPE,
            {IN_NOT_EMAIL: "LCR,план"},
            *_mean_target_sql("lcr_perc", in_percent=True),
        ),
        MetricFormula(
            Metric.AHT,
            TIMING_METRIC_TYPE,
            {ALL_TRAFFIC: "AHT,факт"},
            handle_time_sql,
            "flag_answer",
        ),
        MetricFormula(
            Metric.AHT_PLAN,
            TIMING_METRIC_TYPE,
            {ALL_TRAFFIC: "AHT,план"},
            *_mean_target_sql("aht_sec"),
        ),
        MetricFormula(
            Metric.AWT,
            TIMING_METRIC_TYPE,
            {IN_LIVE: "AWT,факт"},
            WAITING_SECONDS,
            OFFERED,
        ),
        _count_formula(
            Metric.ARRIVED,
            "call_all",
            {
                IN_VOICE: "КОЛИЧЕСТВО ЗВОНКОВ",
                OUT_VOICE: "КОЛИЧЕСТВО ВЫЗОВОВ",
                IN_CHAT: "КОЛИЧЕСТВО ЧАТОВ/SMS",
                IN_EMAIL: "КОЛИЧЕСТВО ВХОДЯЩИЕ",
                OUT_EMAIL: "КОЛИЧЕСТВО ИСХОДЯЩИХ",
            },
        ),
        _count_formula(
            Metric.ENDED_IN_MENU,
            "flag_lost_ivr",
            {IN_VOICE: "ЗАВЕРШЕНО в IVR", IN_CHAT: "ЗАВЕРШЕНО ЧАТОВ/SMS в IVR"},
        ),
        _count_formula(
            Metric.SELF_SERVED,
            "flag_answer_ivr",
            {IN_VOICE: "ОБРАБОТАНО в IVR", IN_CHAT: "ОБРАБОТАНО ЧАТ-БОТОМ"},
        ),
        _count_formula(
            Metric.OFFERED,
            OFFERED,
            {IN_VOICE: "ПОСТУПИЛО ЗВОНКОВ", IN_CHAT: "ПОСТУПИЛО ЧАТОВ/SMS"},
        ),
        _count_formula(
            Metric.ANSWERED,
            "flag_answer",
            {
                IN_VOICE: "ПРИНЯТЫЕ",
                OUT_VOICE: "КОЛИЧЕСТВО ДОЗВОНОВ (руч.)",
                IN_CHAT: "ПРИНЯТЫЕ ЧАТЫ/SMS",
                IN_EMAIL: "ОБРАБОТАНО",
            },
        ),
        _count_formula(
            Metric.LOST,
            "flag_lost_que + flag_lost_ring + flag_not_reach",
            {IN_LIVE: "КОЛИЧЕСТВО ПОТЕРЯННЫХ"},
        ),
        _count_formula(
            Metric.LOST_IN_QUEUE, "flag_lost_que", {IN_LIVE: "потеряны в QUEUE"}
        ),
        _count_formula(
            Metric.LOST_RINGING, "flag_lost_ring", {IN_LIVE: "потеряны в RING"}
        ),
        _count_formula(Metric.NOT_REACHED, "flag_not_reach", {IN_LIVE: "недозвоны"}),
        _count_formula(
            Metric.SHORT_ABANDONS,
            "flag_lost_que_short",
            {IN_LIVE: "Количество коротких потерянных(<5 сек)"},
        ),
        _count_formula(
            Metric.CALLBACKS, "flag_callback", {IN_VOICE: "ЗАПРОШЕН CALLBACK"}
        ),
        _count_formula(
            Metric.TRANSFERS,
            "flag_transfer",
            {LIVE: "переведено", EMAIL: "перенаправлено"},
        ),
        _count_formula(
            Metric.CLOSED_WITHOUT_REPLY,
            "flag_not_reply",
            {IN_EMAIL: "ЗАКРЫТО БЕЗ ОТВЕТА"},
        ),
        _count_formula(
            Metric.UNASSIGNED, "flag_disconnect", {IN_EMAIL: "НЕ РАСПРЕДЕЛЕНО"}
        ),
        _count_formula(
            Metric.AUTODIALS,
            "flag_out_autodial",
            {OUT_VOICE: "КОЛИЧЕСТВО АВТОДОЗВОНОВ"},
        ),
    )


def build_metric_rows(
    rollup: DataFrame,
    rules: Rules = DEFAULT_RULES,
    metrics: Collection[Metric] = tuple(Metric),
) -> DataFrame:
    """Unpivot an hourly rollup into mart rows, one per group and applicable metric."""
    formulas = [
        formula for formula in build_formulas(rules) if formula.order in metrics
    ]
    dated_df = rollup.withColumns(
        {"dt_d": start_of_day(truncate_to_day("dt_h")), "dt_n_h": F.hour("dt_h")}
    )
    return unpivot(dated_df, formulas).select(
        "dt_d", "dt_n_h", *GROUP_COLUMNS, *METRIC_COLUMNS
    )


def build_mart(
    calls: DataFrame,
    dictionary: DataFrame,
    targets: DataFrame,
    rules: Rules = DEFAULT_RULES,
    metrics: Collection[Metric] = tuple(Metric),
) -> DataFrame:
    """Build the mart rows for ``calls``. Duplicate and corrected records are all counted."""
    return build_metric_rows(
        build_hourly_rollup(calls, dictionary, targets, rules, ADDITIVE_MEASURES),
        rules,
        metrics,
    )


def with_formatted_hour(mart: DataFrame) -> DataFrame:
    """Zero-pad the hour column to two digits for reporting."""
    return mart.withColumn("dt_n_h", pad_two_digits("dt_n_h"))


def format_report(mart: DataFrame) -> DataFrame:
    """Format the mart as a report: zero-pad the hours and sort by the mart key, nulls last."""
    return sort_report(with_formatted_hour(mart), MART_KEY)
