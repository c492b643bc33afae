"""Distributed prefix sums over groups of any size, using only DataFrame functions."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from ringledger.operators.joins import join_null_safe
from ringledger.sources.workspace import ScratchSpace, materialise


def with_exclusive_prefix_sum(
    df: DataFrame,
    group_cols: Sequence[str],
    order_by: Sequence[Column | str],
    value_col: str,
    output_col: str,
) -> DataFrame:
    """Add ``output_col``: the sum of ``value_col`` over the preceding rows of the same group, sorted by ``order_by``.

    Rows are range-partitioned evenly, regardless of group size. Each partition computes local prefix
    sums and adds the totals of earlier partitions, so computing those offsets takes at most one row per
    partition for each group. Null is treated as an ordinary group. Ties are broken in an arbitrary but
    fixed order, and tied rows can also span partitions. The result is materialised.
    """

    def sum_preceding(window: WindowSpec) -> Column:
        return F.sum(value_col).over(
            window.rowsBetween(Window.unboundedPreceding, Window.currentRow)
        ) - F.col(value_col)

    with ScratchSpace(df.sparkSession) as scratch:
        indexed_df = scratch.table(
            df.withColumn("_row", F.monotonically_increasing_id())
        )
        partitioned_df = indexed_df.repartitionByRange(*group_cols, *order_by, "_row")
        partitioned_df = scratch.advance(
            indexed_df, partitioned_df.withColumn("_range", F.spark_partition_id())
        )

        totals_df = partitioned_df.groupBy(*group_cols, "_range").agg(
            F.sum(value_col).alias(value_col)
        )
        offsets_df = totals_df.select(
            *group_cols,
            "_range",
            sum_preceding(Window.partitionBy(*group_cols).orderBy("_range")).alias(
                "_start"
            ),
        )
        local_window = Window.partitionBy(*group_cols, "_range").orderBy(
            *order_by, "_row"
        )
        joined_df = join_null_safe(
            partitioned_df.withColumn(output_col, sum_preceding(local_window)),
            offsets_df,
            [*group_cols, "_range"],
        )
        return materialise(
            joined_df.withColumn(output_col, F.col(output_col) + F.col("_start")).drop(
                "_row", "_range", "_start"
            )
        )
