"""Graph analysis of consultations between operators."""

from __future__ import annotations

from pyspark.sql import DataFrame

from ringledger.deliveries import current_calls
from ringledger.operators.graphs import page_rank


def rank_operators_by_consultations(calls: DataFrame) -> DataFrame:
    """Score operators by PageRank over internal calls.

    An operator scores highly when consulted by operators who are themselves frequently consulted.
    """
    internal_call_filter = (
        "caller_phone_type = 'INTERNAL' AND callee_phone_type = 'INTERNAL'"
    )
    consultation_counts = (
        current_calls(calls, internal_call_filter, "caller_login_id <> callee_login_id")
        .groupBy("caller_login_id", "callee_login_id")
        .count()
    )
    return page_rank(consultation_counts.toDF("src", "dst", "weight")).toDF(
        "operator_id", "asked", "was_asked", "score"
    )
