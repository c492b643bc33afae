"""Deduplication of delivered call records.

A call can be delivered many times: as exact duplicates and, on the current platform, also as later
corrections. The mart counts every delivery; most other jobs need one record per call.
"""

from __future__ import annotations

from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ringledger.functions.calls import is_inbound
from ringledger.operators.ranking import first_per_group

# Rows with the same key are exact duplicates.
DELIVERY_KEY = ("call_id", "loaded_at")
# Start times have one-second precision and often tie, so call_id is the tiebreaker.
CALL_ORDER = ("start_time", "call_id")


def current_calls(calls: DataFrame, *conditions: Column | str) -> DataFrame:
    """Return the latest record for each call, if that record meets all ``conditions``.

    A correction can change any column, so the filter cannot be applied before deduplication. Records
    that fail it only need to supersede older ones, so their non-key columns are nulled to reduce shuffle size.
    """
    predicates = (
        F.expr(condition) if isinstance(condition, str) else condition
        for condition in conditions
    )
    select_exprs = (
        name if name in DELIVERY_KEY else f"IF(_wanted, `{name}`, NULL) AS `{name}`"
        for name in calls.columns
    )
    masked_df = calls.withColumn(
        "_wanted", reduce(and_, predicates, F.lit(True))
    ).selectExpr("_wanted", *select_exprs)
    return (
        first_per_group(masked_df, ["call_id"], [F.desc("loaded_at")])
        .filter("_wanted")
        .drop("_wanted")
    )


def get_current_inbound_calls(calls: DataFrame, *conditions: Column | str) -> DataFrame:
    """Return the :func:`current_calls` that are inbound and have a non-null start time."""
    return current_calls(calls, is_inbound(), "start_time IS NOT NULL", *conditions)


def get_first_deliveries(calls: DataFrame) -> DataFrame:
    """Return the earliest loaded record for each call."""
    return first_per_group(calls, ["call_id"], ["loaded_at"])
