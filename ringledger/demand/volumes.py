"""Hourly inbound call volumes and anomaly detection."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ringledger.deliveries import get_current_inbound_calls
from ringledger.functions.calls import report_time
from ringledger.functions.time import (
    HOURS_PER_WEEK,
    hour_index,
    from_hour_index,
    timestamp_literal,
)
from ringledger.rules import DEFAULT_RULES, Rules


def compute_hourly_volumes(calls: DataFrame, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Count inbound ``calls`` per non-null tenant and reporting ``hour`` index. Hours with no calls are omitted."""
    return (
        get_current_inbound_calls(calls, "tenant_name IS NOT NULL")
        .groupBy("tenant_name", hour_index(report_time(rules)).alias("hour"))
        .agg(F.count("*").alias("calls"))
    )


def detect_volume_anomalies(
    volumes: DataFrame,
    first_hour: datetime,
    last_hour: datetime,
    weeks: int = 4,
    threshold: float = 3.0,
) -> DataFrame:
    """Return hours whose volume is far above or below the mean for the same hour in the preceding ``weeks``.

    Each count is exploded to its own hour and to the later hours that use it as a baseline. An hour
    with no calls therefore gets a row only if it could be a drop, which avoids building a full time spine.
    """
    exploded_df = volumes.withColumn(
        "weeks_on", F.explode(F.sequence(F.lit(0), F.lit(weeks)))
    )
    return (
        exploded_df.withColumn(
            "hour_start",
            from_hour_index(F.col("hour") + F.col("weeks_on") * HOURS_PER_WEEK),
        )
        .filter(
            F.col("hour_start").between(
                timestamp_literal(first_hour), timestamp_literal(last_hour)
            )
        )
        .groupBy("tenant_name", "hour_start")
        .agg(
            F.expr("sum(IF(weeks_on = 0, calls, 0)) AS calls"),
            F.expr(f"sum(IF(weeks_on = 0, 0, calls)) / {weeks:d} AS expected"),
        )
        .withColumn("score", F.expr("(calls - expected) / sqrt(expected + 1)"))
        .filter(F.abs("score") > threshold)
        .withColumn("kind", F.expr("IF(score > 0, 'surge', 'drop')"))
    )
