"""Wait time and handle time distributions.

Durations are whole seconds, so calls are pre-aggregated into a histogram before the shuffle. Window
functions run over that histogram, whose size does not grow with the number of calls.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ringledger.deliveries import current_calls, get_current_inbound_calls
from ringledger.functions.calls import is_inbound, report_time, total_seconds
from ringledger.functions.dispositions import LOST_IN_QUEUE, has_disposition
from ringledger.functions.time import truncate_to_week
from ringledger.rules import DEFAULT_RULES, Rules


def compute_wait_percentiles(
    calls: DataFrame,
    percentiles: Sequence[int] = (50, 80, 95, 99),
    rules: Rules = DEFAULT_RULES,
) -> DataFrame:
    """Compute exact weekly wait time percentiles for answered calls, using nearest rank (no interpolation)."""
    group_cols = ("tenant_name", "media_type", "week_start")
    histogram_df = (
        get_current_inbound_calls(
            calls, "talk_time > 0 AND queue_time >= 0 AND pending_time >= 0"
        )
        .withColumn("week_start", truncate_to_week(report_time(rules)))
        .groupBy(*group_cols, total_seconds("queue_time", "pending_time").alias("wait"))
        .count()
    )
    group_window = Window.partitionBy(*group_cols)
    cumulative_df = histogram_df.withColumns(
        {
            "up_to": F.sum("count").over(group_window.orderBy("wait")),
            "total": F.sum("count").over(group_window),
        }
    )
    return cumulative_df.groupBy(*group_cols).agg(
        F.sum("count").alias("calls"),
        *(
            F.expr(f"min(IF(100 * up_to >= {pct:d} * total, wait, NULL)) AS p{pct:d}")
            for pct in percentiles
        ),
        F.max("wait").alias("longest"),
    )


def compute_patience_curve(calls: DataFrame) -> DataFrame:
    """Compute the Kaplan-Meier estimate of the share of callers still willing to wait at each queue time.

    Answered calls are right-censored: they count as at risk only until they leave the queue.
    """
    group_cols = ("tenant_name", "media_type")
    histogram_df = (
        current_calls(
            calls, is_inbound(), "media_type IN ('VOICE', 'CHAT') AND queue_time > 0"
        )
        .groupBy(*group_cols, F.col("queue_time").alias("waited"))
        .agg(
            F.count("*").alias("left_queue"),
            F.count_if(has_disposition(LOST_IN_QUEUE)).alias("gave_up"),
        )
    )
    group_window = Window.partitionBy(*group_cols)
    survival = F.product(1 - F.col("gave_up") / F.col("at_risk")).over(
        group_window.orderBy("waited")
    )
    return (
        histogram_df.withColumn(
            "at_risk", F.sum("left_queue").over(group_window.orderBy(F.desc("waited")))
        )
        .filter("gave_up > 0")
        .select(
            *group_cols, "waited", "at_risk", "gave_up", survival.alias("still_waiting")
        )
    )


def estimate_handle_time_quantiles(
    calls: DataFrame, percentiles: Sequence[int] = (50, 90, 99), accuracy: int = 2000
) -> DataFrame:
    """Estimate handle time quantiles per service and media type, within a relative rank error of ``1 / accuracy``."""
    handle_time = total_seconds("pending_time", "talk_time", "hold_time", "acw_time")
    quantiles = F.percentile_approx(
        handle_time, [pct / 100 for pct in percentiles], accuracy
    )
    group_cols = ("tenant_name", "service_name", "media_type")
    return (
        calls.filter((F.col("talk_time") > 0) & handle_time.isNotNull())
        .groupBy(*group_cols)
        .agg(
            F.count("*").alias("records"),
            F.map_from_arrays(F.lit(list(percentiles)), quantiles).alias("by_percent"),
        )
        .select("*", F.explode("by_percent").alias("pct", "handle_seconds"))
        .select(*group_cols, "pct", "records", "handle_seconds")
    )
