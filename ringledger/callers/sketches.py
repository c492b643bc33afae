"""Approximate caller counts using fixed-size sketches, which avoids shuffling raw phone numbers."""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ringledger.functions.calls import is_inbound, report_time
from ringledger.functions.time import truncate_to_day, truncate_to_month
from ringledger.rules import DEFAULT_RULES, Rules
from ringledger.sources.workspace import materialise

# Base-2 logarithms of the sketch sizes. HyperLogLog: 16 KB, standard error 0.8%. Theta: about
# 1 MB, exact up to 65,536 callers, with an error within 0.4% of the union size above that.
_HLL_LOG_SIZE = 14
_THETA_LOG_SIZE = 16

# The maximum error of a frequent-items sketch is this factor * row count / number of tracked items.
_FREQUENT_ITEMS_ERROR = 3.5
# Per-task sketches are merged into this many intermediate sketches before the final merge.
_MERGE_GROUPS = 64


def _filter_known_callers(calls: DataFrame) -> DataFrame:
    return calls.filter(is_inbound()).filter("from_phone IS NOT NULL")


def _caller_hash() -> Column:
    # Sketches ignore empty strings, so hash the value to count an empty string as a caller too.
    return F.xxhash64("from_phone")


def daily_caller_sketches(calls: DataFrame, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Build one HyperLogLog ``sketch`` of inbound callers per tenant and report day."""
    return (
        _filter_known_callers(calls)
        .filter("start_time IS NOT NULL")
        .groupBy("tenant_name", truncate_to_day(report_time(rules)).alias("report_day"))
        .agg(F.hll_sketch_agg(_caller_hash(), _HLL_LOG_SIZE).alias("sketch"))
    )


def estimate_unique_callers(daily_sketches: DataFrame) -> DataFrame:
    """Estimate each tenant's distinct callers per day, per month and overall by merging the daily sketches."""
    periods_expr = "stack(3, 'day', report_day, 'month', report_month, 'all', NULL) AS (grain, period_start)"
    return (
        daily_sketches.withColumn("report_month", truncate_to_month("report_day"))
        .selectExpr("tenant_name", "sketch", periods_expr)
        .groupBy("tenant_name", "grain", "period_start")
        .agg(F.hll_sketch_estimate(F.hll_union_agg("sketch")).alias("callers"))
    )


def estimate_frequent_callers(calls: DataFrame, min_share: float = 0.001) -> DataFrame:
    """Return every number with at least ``min_share`` of inbound records, and none with less than half that share.

    Uses a single-pass Misra-Gries sketch, sized so that each count's error is at most a quarter of
    ``min_share`` of all inbound records. This bound is deterministic, not probabilistic.
    """
    max_items_tracked = math.ceil(_FREQUENT_ITEMS_ERROR / (min_share / 4))
    top_k = math.ceil(2 / min_share)
    merged_sketch = (
        _filter_known_callers(calls)
        .select(
            "from_phone",
            F.pmod(F.spark_partition_id(), F.lit(_MERGE_GROUPS)).alias("merge_group"),
        )
        .groupBy("merge_group")
        .agg(
            F.expr(
                f"approx_top_k_accumulate(from_phone, {max_items_tracked}) AS sketch"
            ),
            F.expr("count(*) AS total"),
        )
        # Group by a constant so empty input yields no rows; a global aggregate would fail with no sketch to combine.
        .groupBy(F.lit(True))
        .agg(
            F.expr(f"approx_top_k_combine(sketch, {max_items_tracked}) AS sketch"),
            F.expr("sum(total) AS total"),
        )
    )
    return (
        merged_sketch.selectExpr(
            "total",
            f"inline(approx_top_k_estimate(sketch, {top_k})) AS (from_phone, records)",
        )
        .filter(F.col("records") >= 0.75 * min_share * F.col("total"))
        .drop("total")
    )


def shared_callers(calls: DataFrame, tenants_per_block: int = 32) -> DataFrame:
    """Estimate the union and intersection sizes of the caller sets for each pair of tenants.

    Returns one row per tenant pair without joining individual callers: each tenant is aggregated
    to one Theta sketch, and only the sketches are self-joined. The join is done in blocks, so each
    sketch is shuffled once per block of tenants rather than once per tenant.
    """
    sketches = materialise(
        _filter_known_callers(calls)
        .filter("tenant_name IS NOT NULL")
        .groupBy("tenant_name")
        .agg(F.theta_sketch_agg(_caller_hash(), _THETA_LOG_SIZE).alias("sketch"))
    )
    num_blocks = max(1, math.ceil(sketches.count() / tenants_per_block))
    # The blocks are small but compute-heavy, so repartition explicitly to preserve parallelism.
    num_partitions = int(calls.sparkSession.conf.get("spark.sql.shuffle.partitions"))

    def build_join_side(side: str, other_side: str) -> DataFrame:
        blocked_sketches = sketches.selectExpr(
            f"tenant_name AS tenant_{side}",
            f"sketch AS {side}",
            f"theta_sketch_estimate(sketch) AS callers_{side}",
            f"pmod(hash(tenant_name), {num_blocks}) AS block_{side}",
        )
        replicated_sketches = blocked_sketches.withColumn(
            f"block_{other_side}", F.expr(f"explode(sequence(0, {num_blocks - 1}))")
        )
        return replicated_sketches.repartition(num_partitions, "block_a", "block_b")

    pairs = (
        build_join_side("a", "b")
        .join(build_join_side("b", "a").hint("merge"), ["block_a", "block_b"])
        .filter("tenant_a < tenant_b")
    )
    overlaps = pairs.withColumn(
        "shared_callers", F.theta_sketch_estimate(F.theta_intersection("a", "b"))
    )
    return overlaps.selectExpr(
        "tenant_a",
        "tenant_b",
        "callers_a + callers_b - shared_callers AS either_callers",
        "shared_callers",
    )
