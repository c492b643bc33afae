"""Sweep-line operations on overlapping intervals that avoid a self-join."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ringledger.operators.sequences import RunningAggregate, SequenceWindow


def _to_endpoint_events(intervals: DataFrame, start: Column, stop: Column) -> DataFrame:
    """Explode each interval into two events: ``_step`` is 1 at its start and -1 at its stop."""
    events = F.array(
        F.struct(start.alias("_at"), F.lit(1).alias("_step")),
        F.struct(stop.alias("_at"), F.lit(-1).alias("_step")),
    )
    return intervals.select("*", F.inline(events))


def flatten(
    intervals: DataFrame, keys: Sequence[str], tick: Column, **count_filters: Column
) -> DataFrame:
    """Split intervals into non-overlapping segments and count the intervals covering each segment.

    Intervals and segments run from ``valid_from`` to ``valid_to`` inclusive, and ``tick`` is the
    smallest step between two such values. ``count_filters`` maps each output count column to a
    predicate that selects the intervals to count.
    """
    events = _to_endpoint_events(
        intervals.filter("valid_from <= valid_to"),
        F.col("valid_from"),
        F.col("valid_to") + tick,
    )
    deltas = events.groupBy(*keys, "_at").agg(
        *(
            F.sum(F.when(predicate, F.col("_step")).otherwise(0)).alias(name)
            for name, predicate in count_filters.items()
        )
    )
    window = Window.partitionBy(*keys).orderBy("_at")
    return deltas.select(
        *keys,
        F.col("_at").alias("valid_from"),
        (F.lead("_at").over(window) - tick).alias("valid_to"),
        *(F.sum(name).over(window).alias(name) for name in count_filters),
    )


def count_overlaps(
    intervals: DataFrame,
    keys: Sequence[str],
    start: str,
    stop: str,
    output_column: str,
    sample: DataFrame | None = None,
) -> DataFrame:
    """Add the number of other intervals with the same key that each interval overlaps.

    Intervals that only share an endpoint do not overlap. The count is the number of intervals that
    start before this one stops, minus those that have stopped by its start, minus one for itself.
    Rows must be distinct and have positive length. ``sample`` is an optional, cheaper DataFrame
    with a similar key distribution, used to detect skew.
    """
    window = SequenceWindow.fit(
        intervals if sample is None else sample, keys, ["_at", "_step"]
    )
    is_start = F.col("_step") == 1
    running_counts = window.with_preceding(
        _to_endpoint_events(intervals, F.col(start), F.col(stop)),
        _started=RunningAggregate.total(is_start.cast("int")),
        _stopped=RunningAggregate.total((~is_start).cast("int")),
    )
    contribution = F.when(is_start, -F.col("_stopped")).otherwise(F.col("_started") - 1)
    return running_counts.groupBy(*intervals.columns).agg(
        F.sum(contribution).alias(output_column)
    )


def with_uncovered_length(
    intervals: DataFrame,
    keys: Sequence[str],
    start: str,
    stop: str,
    output_column: str,
    sample: DataFrame | None = None,
) -> DataFrame:
    """Add the length of each interval not covered by an earlier one. Per key, it sums to the length of the union."""
    window = SequenceWindow.fit(
        intervals if sample is None else sample, keys, [start, stop]
    )
    with_max_stop = window.with_preceding(
        intervals, _covered_to=RunningAggregate.greatest(stop)
    )
    uncovered_length = F.greatest(
        F.col(stop) - F.greatest(start, "_covered_to"), F.lit(0)
    )
    return with_max_stop.withColumn(output_column, uncovered_length).drop("_covered_to")
