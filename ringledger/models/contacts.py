"""Contact-level prediction models.

Each job trains on contacts before a cutoff date, saves the model, and scores later contacts with
the saved model. Features use only information available at prediction time.
"""

from __future__ import annotations

import math
from datetime import date, datetime, time, timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ringledger.deliveries import CALL_ORDER, get_current_inbound_calls
from ringledger.functions.calls import report_time, total_seconds
from ringledger.functions.dispositions import LOST_IN_QUEUE, has_disposition
from ringledger.functions.text import fold_case_and_spacing
from ringledger.functions.time import (
    SECONDS_PER_HOUR,
    truncate_to_day,
    hours,
    seconds_between,
    timestamp_literal,
)
from ringledger.legacy.first_contact import (
    ISSUE_KEY,
    filter_identified_inbound_contacts,
)
from ringledger.models.categorical import CategoricalModel, category
from ringledger.operators.sequences import RunningAggregate, SequenceWindow
from ringledger.rules import DEFAULT_RULES, Rules
from ringledger.sources.warehouse import Warehouse
from ringledger.sources.workspace import checkpoint

ABANDON_RISK_MODEL = CategoricalModel(
    "abandon_risk_model",
    ("service", "service_shift", "medium", "hour", "weekday"),
    "binomial",
    smoothing=100,
)
HANDLE_TIME_MODEL = CategoricalModel(
    "handle_time_model",
    ("service", "medium", "subject", "operator"),
    "gaussian",
    smoothing=5,
    anchors=(math.log(120), math.log(480)),
)
REPEAT_CONTACT_MODEL = CategoricalModel(
    "repeat_contact_model",
    ("ending", "medium", "subject", "recency", "frequency"),
    "binomial",
    smoothing=20,
)


def predict_abandon_risk(
    calls: DataFrame,
    warehouse: Warehouse,
    train_before: date,
    rules: Rules = DEFAULT_RULES,
) -> DataFrame:
    """Predict the queue abandonment ``risk``, as of arrival, for each call or chat from the cutoff on."""
    arrival_time = report_time(rules)
    features_df = checkpoint(
        get_current_inbound_calls(calls, "media_type IN ('VOICE', 'CHAT')").select(
            "call_id",
            (F.col("start_time") < timestamp_literal(train_before)).alias("training"),
            has_disposition(LOST_IN_QUEUE).cast("int").alias("abandoned"),
            category("tenant_name", "service_name").alias("service"),
            category(
                "tenant_name", "service_name", F.floor(F.hour(arrival_time) / 4)
            ).alias("service_shift"),
            category("media_type").alias("medium"),
            category(F.hour(arrival_time)).alias("hour"),
            category(F.weekday(truncate_to_day(arrival_time))).alias("weekday"),
        )
    )
    ABANDON_RISK_MODEL.train(
        features_df.filter("training"), F.col("abandoned"), "call_id", warehouse
    )
    scored_df = ABANDON_RISK_MODEL.score(features_df.filter("NOT training"), warehouse)
    return scored_df.selectExpr("call_id", "abandoned", "prediction AS risk")


def predict_handle_time(
    calls: DataFrame, warehouse: Warehouse, train_before: date
) -> DataFrame:
    """Predict the handle time of each conversation from the cutoff on, as a fair target for its operator.

    The model is fitted to log handle time, where effects are additive and a few very long calls do
    not inflate every target. ``predicted`` is therefore a typical time rather than an arithmetic mean.
    """
    features_df = checkpoint(
        get_current_inbound_calls(
            calls, "talk_time > 0 AND hold_time >= 0 AND acw_time >= 0"
        ).select(
            "call_id",
            (F.col("start_time") < timestamp_literal(train_before)).alias("training"),
            total_seconds("talk_time", "hold_time", "acw_time").alias("actual"),
            category("tenant_name", "service_name").alias("service"),
            category("media_type").alias("medium"),
            category(fold_case_and_spacing("custom1")).alias("subject"),
            category("callee_login_id").alias("operator"),
        )
    )
    HANDLE_TIME_MODEL.train(
        features_df.filter("training"), F.log("actual"), "call_id", warehouse
    )
    scored_df = HANDLE_TIME_MODEL.score(features_df.filter("NOT training"), warehouse)
    return scored_df.selectExpr("call_id", "actual", "exp(prediction) AS predicted")


def _build_repeat_contact_features(legacy_calls: DataFrame, rules: Rules) -> DataFrame:
    inbound_df = filter_identified_inbound_contacts(legacy_calls)
    window = SequenceWindow.fit(inbound_df, ISSUE_KEY, CALL_ORDER)
    contacts = inbound_df.select(
        *ISSUE_KEY, *CALL_ORDER, "disposition", "media_type"
    ).distinct()
    windowed_df = window.with_preceding(
        window.with_next(contacts, ["start_time"]),
        earlier=RunningAggregate.total(F.lit(1)),
        previous_start=RunningAggregate.greatest("start_time"),
    )
    has_repeat_contact = F.col("next.start_time") <= F.col("start_time") + hours(
        rules.repeat_hours
    )
    hours_since_previous = (
        seconds_between("previous_start", "start_time") / SECONDS_PER_HOUR
    )
    return windowed_df.select(
        *CALL_ORDER,
        F.when(has_repeat_contact, 1).otherwise(0).alias("came_back"),
        category("disposition").alias("ending"),
        category("media_type").alias("medium"),
        category(fold_case_and_spacing("custom1")).alias("subject"),
        category(F.floor(F.log(4.0, 1 + hours_since_previous))).alias("recency"),
        category(F.floor(F.log2(1 + F.col("earlier")))).alias("frequency"),
    )


def predict_repeat_contact_risk(
    legacy_calls: DataFrame,
    warehouse: Warehouse,
    train_before: date,
    score_before: date,
    rules: Rules = DEFAULT_RULES,
) -> DataFrame:
    """Predict the ``risk``, as of the end of each contact, of a repeat contact on the same subject.

    Training labels look ``repeat_hours`` ahead, so scoring starts that long after the training
    cutoff to avoid leakage.
    """
    features_df = checkpoint(_build_repeat_contact_features(legacy_calls, rules))
    start_time = F.col("start_time")
    REPEAT_CONTACT_MODEL.train(
        features_df.filter(start_time < timestamp_literal(train_before)),
        F.col("came_back"),
        "call_id",
        warehouse,
    )
    score_from = datetime.combine(train_before, time.min) + timedelta(
        hours=rules.repeat_hours
    )
    scoring_df = features_df.filter(
        (start_time >= timestamp_literal(score_from))
        & (start_time < timestamp_literal(score_before))
    )
    return REPEAT_CONTACT_MODEL.score(scoring_df, warehouse).selectExpr(
        "call_id", "came_back", "prediction AS risk"
    )
