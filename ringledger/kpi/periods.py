"""Weekly and monthly KPI reports built on the mart."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ringledger.functions.ratios import ratio
from ringledger.functions.time import truncate_to_month, truncate_to_week
from ringledger.mart.enrichment import REPORT_NAME_COLUMNS
from ringledger.mart.metrics import EXCLUDED_CONTACTS, Metric
from ringledger.operators.ranking import top_n_per_group

CHANGE_DRIVER_METRICS = (Metric.SL, Metric.LCR, Metric.AHT, Metric.AWT)


def compute_hierarchy_totals(mart: DataFrame) -> DataFrame:
    """Compute monthly totals of every metric by service, tenant, client and overall.

    The mart is pre-aggregated per service, so the four grouping sets expand only a small number of rows.
    """
    base_keys = ("report_month", "call_type", "metric_order")
    sum_exprs = (F.sum("chisl").alias("chisl"), F.sum("znam").alias("znam"))
    mart_with_month = mart.filter("dt_d IS NOT NULL").withColumn(
        "report_month", truncate_to_month("dt_d")
    )
    grouping_sets = [
        [*base_keys, *REPORT_NAME_COLUMNS[:depth]]
        for depth in range(len(REPORT_NAME_COLUMNS) + 1)
    ]
    grain = F.coalesce(
        *(
            F.when(F.grouping(name) == 0, name)
            for name in reversed(REPORT_NAME_COLUMNS)
        ),
        F.lit("all"),
    )
    return (
        mart_with_month.groupBy(*base_keys, *REPORT_NAME_COLUMNS)
        .agg(*sum_exprs)
        .groupingSets(grouping_sets, *base_keys, *REPORT_NAME_COLUMNS)
        .agg(grain.alias("grain"), *sum_exprs)
        .select(
            *base_keys,
            "grain",
            *REPORT_NAME_COLUMNS,
            "chisl",
            "znam",
            ratio("chisl", "znam").alias("ratio"),
        )
    )


def rank_worst_services(mart: DataFrame, top_n: int = 3) -> DataFrame:
    """Return the ``top_n`` services with the highest lost-call rate per client and week."""
    weekly_lcr = (
        mart.filter(
            f"metric_order = {Metric.LCR:d} AND dt_d IS NOT NULL AND client IS NOT NULL"
        )
        .groupBy(truncate_to_week("dt_d").alias("week_start"), *REPORT_NAME_COLUMNS)
        .agg(
            F.expr("sum(bigint(chisl)) AS lost"),
            F.expr("sum(bigint(znam)) AS eligible"),
        )
        .filter("lost > 0 AND eligible > 0")
        .withColumn("lcr", ratio("lost", "eligible"))
    )
    order_by = [
        F.desc("lcr"),
        F.desc("eligible"),
        F.asc_nulls_last("tenant"),
        F.asc_nulls_last("service"),
    ]
    ranked = top_n_per_group(weekly_lcr, ["week_start", "client"], order_by, top_n)
    return ranked.select(
        "week_start", "client", "place", "tenant", "service", "lost", "eligible", "lcr"
    )


def compute_change_drivers(mart: DataFrame) -> DataFrame:
    """Decompose each client's week-over-week KPI change into mix and rate effects per service.

    ``part_at_old_rate - part_before`` is the mix effect (the service's share of traffic), and
    ``part_after - part_at_old_rate`` is the rate effect (its performance). The service contributions
    sum to the client's KPI. Each weekly total is also emitted as the next week's baseline to avoid a self-join.
    """
    partition_keys = ("client", "metric_order", "week_start")
    weekly_totals = (
        mart.filter(F.col("metric_order").isin(*map(int, CHANGE_DRIVER_METRICS)))
        .filter("call_type = 'in' AND dt_d IS NOT NULL")
        .groupBy(
            *REPORT_NAME_COLUMNS, "metric_order", truncate_to_week("dt_d").alias("week")
        )
        .agg(
            *(
                F.zeroifnull(F.sum(name)).cast("double").alias(name)
                for name in ("chisl", "znam")
            )
        )
    )
    sum_columns = ("part", "base", "old_part", "old_base")
    stacked_weeks = F.expr(
        "stack(2, week, chisl, znam, 0d, 0d, week + 7, 0d, 0d, chisl, znam)"
    ).alias("week_start", *sum_columns)
    client_window = Window.partitionBy(*partition_keys)
    return (
        weekly_totals.select(*REPORT_NAME_COLUMNS, "metric_order", stacked_weeks)
        .groupBy(*partition_keys, "tenant", "service")
        .agg(*(F.sum(name).alias(name) for name in sum_columns))
        .withColumns(
            {
                "total": F.sum("base").over(client_window),
                "old_total": F.sum("old_base").over(client_window),
            }
        )
        .filter("total > 0 AND old_total > 0")
        .selectExpr(
            *partition_keys,
            "tenant",
            "service",
            "old_part / old_total AS part_before",
            "IF(old_base = 0, part / total, base / total * (old_part / old_base)) AS part_at_old_rate",
            "part / total AS part_after",
        )
    )


def compute_service_level_variants(rollup: DataFrame) -> DataFrame:
    """Compute monthly service level with IVR-ended calls and short abandons added to, or subtracted from, the denominator."""
    calls = F.col("calls")
    excluded = F.col("set_aside")
    return (
        rollup.filter("call_type = 'in'")
        .groupBy(
            truncate_to_month("dt_h").alias("report_month"), "client", "media_type"
        )
        .agg(
            F.sum("flag_sl").alias("hits"),
            F.sum("call_all").alias("calls"),
            F.sum(F.expr(EXCLUDED_CONTACTS)).alias("set_aside"),
        )
        .withColumns(
            {
                "sl_added": ratio("hits", calls + excluded),
                "sl_subtracted": ratio("hits", calls - excluded),
            }
        )
    )
