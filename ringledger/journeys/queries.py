"""Entry points that run the customer journey reports on a directory of input tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ringledger.journeys import follow_ups, legs, transfers
from ringledger.sources.inputs import Inputs


def interaction_journeys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Combine the legs of each inbound interaction into a single customer journey."""
    return legs.build_interaction_journeys(Inputs(spark, data_dir).calls)


def outbound_dialling(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the rate at which customers are reached, by outbound attempt number."""
    return legs.summarise_outbound_attempts(Inputs(spark, data_dir).calls)


def transfer_flows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count transfers between services and the contacts lost at the destination."""
    return transfers.compute_transfer_flows(Inputs(spark, data_dir).calls)


def transfer_final_loss(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the probability that a contact entering a service is eventually lost, across any number of transfers."""
    return transfers.compute_final_loss_probability(Inputs(spark, data_dir).calls)


def callback_fulfilment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report whether and when each callback request was fulfilled."""
    return follow_ups.compute_callback_fulfilment(Inputs(spark, data_dir).calls)


def lost_call_recovery(spark: SparkSession, data_dir: str) -> DataFrame:
    """Match each lost inbound call to the same caller's next successful contact."""
    return follow_ups.compute_lost_call_recovery(Inputs(spark, data_dir).calls)
