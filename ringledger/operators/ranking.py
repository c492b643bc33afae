"""Ordering and ranking without shuffling a whole group to a single task."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ringledger.operators.joins import join_null_safe


def top_n_per_group(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[Column | str],
    n: int,
    rank_column: str = "place",
) -> DataFrame:
    """Return the first ``n`` rows of each group, numbered from 1 in ``rank_column``.

    Spark recognises this exact pattern, a filter directly on ``row_number``, and applies the limit
    before the shuffle. Each input partition sends at most ``n`` rows per group, whatever its size.
    """
    row_number = F.row_number().over(Window.partitionBy(*keys).orderBy(*order_by))
    return df.withColumn(rank_column, row_number).filter(F.col(rank_column) <= n)


def first_per_group(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[Column | str]
) -> DataFrame:
    """Return the first row of each group, with the same skew tolerance as :func:`top_n_per_group`."""
    return top_n_per_group(df, keys, order_by, 1, "_place").drop("_place")


def rank_descending(
    df: DataFrame, keys: Sequence[str], count_column: str, rank_column: str
) -> DataFrame:
    """Add ``rank_column``: 1 plus the number of rows in the group with a greater count.

    The window runs over a histogram of the counts, which stays small: counts that sum to n have at
    most about sqrt(2n) distinct values.
    """
    window = Window.partitionBy(*keys).orderBy(F.desc(count_column))
    ranks = (
        df.groupBy(*keys, count_column)
        .agg(F.count("*").alias("_tied"))
        .select(
            *keys,
            count_column,
            (F.sum("_tied").over(window) - F.col("_tied") + 1).alias(rank_column),
        )
    )
    return join_null_safe(df, ranks, [*keys, count_column])


def sort_report(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Sort for presentation: ascending, with nulls last."""
    return df.orderBy(*(F.asc_nulls_last(key) for key in keys))


def preview(df: DataFrame, n: int = 2, order_by: Sequence[str] = ()) -> DataFrame:
    """Return up to ``n`` rows for inspection. The selection is non-deterministic without ``order_by``."""
    return (sort_report(df, order_by) if order_by else df).limit(n)
