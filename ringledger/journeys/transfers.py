"""Transfer flows between services and the outcomes of transferred contacts."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ringledger.functions.calls import is_inbound
from ringledger.functions.dispositions import (
    LOST_WHILE_WAITING,
    TRANSFERRED,
    has_disposition,
)
from ringledger.journeys.legs import get_ordered_legs
from ringledger.operators.equations import solve_by_substitution
from ringledger.sources.workspace import materialise


def _get_legs_with_next(calls: DataFrame) -> DataFrame:
    window, legs = get_ordered_legs(
        calls,
        is_inbound(),
        F.struct("tenant_name", "service_name").alias("service"),
        has_disposition(TRANSFERRED).alias("transferred"),
        has_disposition(LOST_WHILE_WAITING).alias("lost"),
    )
    return window.with_next(legs, ["service", "lost"])


def compute_transfer_flows(calls: DataFrame) -> DataFrame:
    """Count transfers per source and destination service, and how many were lost at the destination."""
    return (
        _get_legs_with_next(calls)
        .filter("transferred")
        .groupBy(
            F.col("service.tenant_name").alias("from_tenant"),
            F.col("service.service_name").alias("from_service"),
            F.col("next").isNotNull().alias("continued"),
            F.col("next.service.tenant_name").alias("to_tenant"),
            F.col("next.service.service_name").alias("to_service"),
        )
        .agg(
            F.count("*").alias("transfers"), F.count_if("next.lost").alias("lost_after")
        )
    )


def compute_final_loss_probability(calls: DataFrame) -> DataFrame:
    """Compute the probability that a contact entering each service is lost there or downstream.

    Services are modelled as an absorbing Markov chain, with transitions counted from consecutive legs.
    """
    transitions = materialise(
        _get_legs_with_next(calls)
        .groupBy(F.col("service").alias("node"), F.col("next.service").alias("source"))
        .agg(F.count("*").alias("taken"), F.count_if("lost").alias("lost"))
    )
    service_totals = transitions.groupBy("node").agg(
        F.expr("sum(taken) AS legs"),
        F.expr("sum(IF(source IS NULL, 0, taken)) AS passed_on"),
        F.expr("sum(IF(source IS NULL, lost, 0)) AS lost_here"),
    )
    transfer_edges = transitions.filter("source IS NOT NULL").join(
        service_totals, "node"
    )
    loss_probabilities = solve_by_substitution(
        service_totals.selectExpr("node", "lost_here / legs AS value"),
        transfer_edges.selectExpr("node", "source", "taken / legs AS weight"),
    )
    return service_totals.join(loss_probabilities, "node", "left").select(
        "node.*",
        "legs",
        "passed_on",
        "lost_here",
        F.coalesce("value", F.lit(0.0)).alias("final_loss"),
    )
