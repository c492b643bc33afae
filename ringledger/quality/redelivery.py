"""Measure the impact of redelivered call records on reported metrics."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ringledger import schemas
from ringledger.deliveries import current_calls
from ringledger.functions.calls import is_inbound, is_outbound, report_time
from ringledger.functions.dispositions import COUNTED_DISPOSITIONS, has_disposition
from ringledger.functions.time import (
    SECONDS_PER_HOUR,
    truncate_to_month,
    seconds_between,
)
from ringledger.mart.enrichment import (
    PERIOD_JOIN_KEY,
    get_customer_contacts,
    join_periods,
    prepare_target_periods,
)
from ringledger.mart.flags import with_flags
from ringledger.operators.intervals import flatten
from ringledger.rules import DEFAULT_RULES, Rules
from ringledger.sources.workspace import materialise

_CORRECTABLE_COLUMNS = tuple(
    name for name in schemas.CALLS.names if name not in ("call_id", "loaded_at")
)


def profile_corrections(calls: DataFrame) -> DataFrame:
    """Count, per column, the calls that changed between first and last delivery, with the mean and max delay.

    Few calls are corrected, so they are identified from ``call_id`` and ``loaded_at`` first and only
    their full rows are compared.
    """
    corrected = (
        calls.groupBy("call_id")
        .agg(F.expr("min(loaded_at) < max(loaded_at) AS corrected"))
        .filter("corrected")
    )
    version = F.struct("loaded_at", *_CORRECTABLE_COLUMNS)
    diff_sql = ", ".join(
        f"IF(original.{name} <=> latest.{name}, NULL, '{name}')"
        for name in _CORRECTABLE_COLUMNS
    )
    delay_hours = (
        seconds_between("original.loaded_at", "latest.loaded_at").cast("double")
        / SECONDS_PER_HOUR
    )
    return (
        calls.join(materialise(corrected), "call_id", "left_semi")
        .groupBy("call_id")
        .agg(
            F.min_by(version, "loaded_at").alias("original"),
            F.max_by(version, "loaded_at").alias("latest"),
        )
        .withColumn("column_name", F.expr(f"explode(array_compact(array({diff_sql})))"))
        .groupBy("column_name")
        .agg(
            F.count("*").alias("calls"),
            F.avg(delay_hours).alias("mean_hours"),
            F.max(delay_hours).alias("longest_hours"),
        )
    )


def reconcile_volumes(
    calls: DataFrame,
    dictionary: DataFrame,
    targets: DataFrame,
    rules: Rules = DEFAULT_RULES,
) -> DataFrame:
    """Reconcile deduplicated call counts with the mart volume, stage by stage, per tenant and month.

    One scan finds the current calls. A second scan explodes each delivery into two rows. One has a
    null start time, so it matches no dictionary or target version and gives the delivered count.
    The other is joined as it is in the mart.
    """
    is_counted = (is_inbound() | is_outbound()) & has_disposition(COUNTED_DISPOSITIONS)
    month = truncate_to_month(report_time(rules)).alias("report_month")
    current = current_calls(calls, is_counted).select(
        "tenant_name", month, F.lit(1).alias("current")
    )

    exploded = calls.select(
        "*", month, F.explode(F.lit([True, False])).alias("as_delivered")
    )
    exploded = exploded.withColumn(
        "start_time", F.expr("IF(as_delivered, NULL, start_time)")
    )
    mapped = get_customer_contacts(exploded, dictionary, rules)
    target_counts = flatten(
        prepare_target_periods(targets),
        PERIOD_JOIN_KEY,
        tick=F.lit(1),
        targets=F.lit(True),
    )
    target_fanout = F.greatest("targets", F.lit(1))
    is_mapped = ~F.col("as_delivered")
    stages = {
        "delivered": F.when(is_counted & ~is_mapped, 1),
        "mapped": F.when(is_counted & is_mapped, 1),
        "targeted": F.when(is_counted & is_mapped, target_fanout),
        "listed_chat": F.when(~is_counted, target_fanout),
    }
    counted = (
        with_flags(join_periods(mapped, target_counts), rules)
        .filter("call_all = 1")
        .withColumns(stages)
    )
    return (
        current.unionByName(
            counted.select("tenant_name", "report_month", *stages),
            allowMissingColumns=True,
        )
        .groupBy("tenant_name", "report_month")
        .agg(
            *(F.zeroifnull(F.sum(stage)).alias(stage) for stage in ("current", *stages))
        )
        .selectExpr(
            "tenant_name",
            "report_month",
            "current AS calls",
            "delivered - current AS from_redelivery",
            "mapped - delivered AS from_dictionary",
            "targeted - mapped AS from_targets",
            "listed_chat AS from_conferenced_chats",
            "targeted + listed_chat AS mart_volume",
        )
    )
