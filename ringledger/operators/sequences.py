"""Ordered window functions that stay parallel on skewed keys.

A standard window sorts each key in a single task, and a gateway number or a bot's login can account
for a third of all rows. :class:`SequenceWindow` produces the same results in three steps:

1. Hot keys are detected from a sample. The sample only affects partitioning, never the results.
2. All other keys use a standard window. If there are no hot keys, that is the whole plan.
3. Hot keys are range-partitioned into slices by their sort order. Each slice is windowed
   independently, then combined with a one-row summary of the slices before or after it.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Sequence
from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from ringledger.operators.joins import join_null_safe
from ringledger.sources.workspace import checkpoint, materialise

# Session config: keys with fewer rows than this are not worth slicing.
MIN_SLICE_ROWS_CONF = "spark.ringledger.sequence.minSliceRows"
_DEFAULT_MIN_SLICE_ROWS = 25_000

# Target maximum rows per slice, exceeded only if more than _MAX_SLICES slices would be needed.
# _MAX_SLICES bounds both the number of hot keys and the number of slice summaries.
_MAX_SLICE_ROWS = 5_000_000
_MAX_SLICES = 50_000
_SAMPLED_ROWS_PER_SLICE = 200

SLICE_COLUMN = "_slice"


@dataclass(frozen=True)
class RunningAggregate:
    """An associative aggregate of ``value``, whose partial results are merged with ``combine``."""

    value: Column | str
    aggregate: Callable[[Column | str], Column]
    combine: Callable[[Column, Column], Column]

    @classmethod
    def total(cls, value: Column | str) -> RunningAggregate:
        """Return a running sum that is 0 for an empty window frame."""
        return cls(value, F.sum, lambda a, b: F.zeroifnull(a) + F.zeroifnull(b))

    @classmethod
    def greatest(cls, value: Column | str) -> RunningAggregate:
        return cls(value, F.max, F.greatest)

    @classmethod
    def least(cls, value: Column | str) -> RunningAggregate:
        return cls(value, F.min, F.least)


@dataclass(frozen=True)
class SequenceWindow:
    """A skew-tolerant window partitioned by ``keys`` (null keys included) and sorted by ``order``."""

    keys: tuple[str, ...]
    order: tuple[str, ...]
    large_key_hashes: tuple[int, ...] = ()
    slices: int = 0
    descending: bool = False

    @classmethod
    def fit(
        cls, df: DataFrame, keys: Sequence[str], order: Sequence[str]
    ) -> SequenceWindow:
        """Build a window by sampling ``df`` for hot keys. Only the key columns are read.

        ``df`` only needs the same key distribution as the data to be windowed. Passing a plain scan
        instead of a shuffled DataFrame avoids running that shuffle just to take a sample.
        """
        conf = df.sparkSession.conf
        min_slice_rows = int(
            conf.get(MIN_SLICE_ROWS_CONF, str(_DEFAULT_MIN_SLICE_ROWS))
        )
        num_partitions = int(conf.get("spark.sql.shuffle.partitions"))
        total_rows = df.count()
        slice_rows = max(
            min_slice_rows,
            min(total_rows / (2 * num_partitions), _MAX_SLICE_ROWS),
            total_rows / _MAX_SLICES,
        )
        if total_rows <= slice_rows:
            return cls(tuple(keys), tuple(order))

        fraction = min(1.0, _SAMPLED_ROWS_PER_SLICE / slice_rows)
        key_counts = (
            df.select(F.xxhash64(*keys).alias("hash"))
            .sample(fraction, seed=0)
            .groupBy("hash")
            .count()
        )
        hot_key_counts = dict(
            key_counts.filter(F.col("count") > slice_rows * fraction).collect()
        )
        num_slices = math.ceil(sum(hot_key_counts.values()) / fraction / slice_rows)
        return cls(tuple(keys), tuple(order), tuple(sorted(hot_key_counts)), num_slices)

    def reversed(self) -> SequenceWindow:
        """Return a copy of this window with the sort order reversed."""
        return replace(self, descending=not self.descending)

    def with_next(
        self, df: DataFrame, columns: Sequence[str], output_column: str = "next"
    ) -> DataFrame:
        """Add a struct ``output_column`` with the next row's ``columns``, or null on each key's last row."""
        value = F.struct(*columns)
        regular_df, sliced_df = self.split(df)
        result = regular_df.withColumn(
            output_column, F.lead(value).over(self._within())
        )
        if sliced_df is None:
            return result

        first_value = (F.max_by if self.descending else F.min_by)(
            value, F.struct(*self.order)
        )
        first_per_slice = sliced_df.groupBy(*self.keys, SLICE_COLUMN).agg(
            first_value.alias(output_column)
        )
        summaries = first_per_slice.withColumn(
            output_column, F.lead(output_column).over(self._across())
        )
        output_exprs = {
            output_column: F.coalesce(
                F.lead(value).over(self._within(SLICE_COLUMN)), output_column
            )
        }
        return result.unionByName(self._complete(sliced_df, summaries, output_exprs))

    def with_preceding(
        self, df: DataFrame, **aggregates: RunningAggregate
    ) -> DataFrame:
        """Add each named aggregate over all preceding rows with the same key, excluding the current row."""

        def aggregate_preceding(
            agg: RunningAggregate, value: Column | str, window: WindowSpec
        ) -> Column:
            return agg.aggregate(value).over(
                window.rowsBetween(Window.unboundedPreceding, -1)
            )

        def build_columns(
            window: WindowSpec, get_carry_over: Callable[[str], Column]
        ) -> dict[str, Column]:
            return {
                name: agg.combine(
                    aggregate_preceding(agg, agg.value, window), get_carry_over(name)
                )
                for name, agg in aggregates.items()
            }

        regular_df, sliced_df = self.split(df)
        result = regular_df.withColumns(
            build_columns(self._within(), lambda name: F.lit(None))
        )
        if sliced_df is None:
            return result

        slice_aggregates = sliced_df.groupBy(*self.keys, SLICE_COLUMN).agg(
            *(agg.aggregate(agg.value).alias(name) for name, agg in aggregates.items())
        )
        summaries = slice_aggregates.withColumns(
            {
                name: aggregate_preceding(agg, name, self._across())
                for name, agg in aggregates.items()
            }
        )
        return result.unionByName(
            self._complete(
                sliced_df, summaries, build_columns(self._within(SLICE_COLUMN), F.col)
            )
        )

    def with_position(self, df: DataFrame, output_column: str) -> DataFrame:
        """Add ``output_column`` with the 1-based row number within each key."""
        return self.with_preceding(
            df, **{output_column: RunningAggregate.total(F.lit(1))}
        ).withColumn(output_column, F.col(output_column) + 1)

    def split(self, df: DataFrame) -> tuple[DataFrame, DataFrame | None]:
        """Split ``df`` into regular-key rows and hot-key rows. The latter is ``None`` if there are no hot keys.

        Hot-key rows get the column :data:`SLICE_COLUMN`, which is non-decreasing in window order and
        divides each key into slices small enough for one task.
        """
        if not self.large_key_hashes:
            return df, None
        keys_sql = ", ".join(f"`{key}`" for key in self.keys)
        is_hot_key = F.expr(
            f"xxhash64({keys_sql}) IN ({', '.join(map(str, self.large_key_hashes))})"
        )
        # The input partition ID breaks ties, so even identical rows are spread across slices. Range
        # bounds differ between evaluations; the checkpoint pins them for the two downstream reads.
        sliced_df = (
            df.filter(is_hot_key)
            .withColumn(SLICE_COLUMN, F.spark_partition_id())
            .repartitionByRange(
                self.slices, *self.keys, *self._sort_order(), SLICE_COLUMN
            )
            .withColumn(SLICE_COLUMN, F.spark_partition_id())
        )
        return df.filter(~is_hot_key), checkpoint(sliced_df)

    def _sort_order(self) -> list[Column]:
        return [
            F.desc(column) if self.descending else F.asc(column)
            for column in self.order
        ]

    def _within(self, *extra_keys: str) -> WindowSpec:
        return Window.partitionBy(*self.keys, *extra_keys).orderBy(*self._sort_order())

    def _across(self) -> WindowSpec:
        return Window.partitionBy(*self.keys).orderBy(SLICE_COLUMN)

    def _complete(
        self,
        sliced_df: DataFrame,
        summaries: DataFrame,
        output_exprs: dict[str, Column],
    ) -> DataFrame:
        # There are few summaries, but keys can be long strings, so let Spark decide from their
        # materialised size whether to broadcast them.
        joined = join_null_safe(
            sliced_df, materialise(summaries), [*self.keys, SLICE_COLUMN]
        )
        return joined.withColumns(output_exprs).drop(SLICE_COLUMN)


def number_rows(df: DataFrame, order: Sequence[str], output_column: str) -> DataFrame:
    """Add a global 1-based row number, distributing the work across tasks if ``df`` is large."""
    keyed_df = df.withColumn("_all", F.lit(0))
    return (
        SequenceWindow.fit(keyed_df, ["_all"], order)
        .with_position(keyed_df, output_column)
        .drop("_all")
    )
