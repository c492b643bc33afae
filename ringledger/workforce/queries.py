"""Entry points for the operator reports, which read from a directory of input tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ringledger.sources.inputs import Inputs
from ringledger.workforce import consultations, monitoring, performance


def operator_scorecard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank operators weekly by conversation count and report their transfers and mean handle time."""
    return performance.build_operator_scorecard(Inputs(spark, data_dir).calls)


def operator_occupancy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute daily occupancy per operator, counting time in overlapping chats and calls only once."""
    return performance.compute_operator_occupancy(Inputs(spark, data_dir).calls)


def monitoring_sample(spark: SparkSession, data_dir: str, seed: int = 0) -> DataFrame:
    """Randomly sample up to three conversations per operator and week for quality monitoring."""
    inputs = Inputs(spark, data_dir)
    return monitoring.sample_calls_for_monitoring(
        inputs.calls, inputs.dictionary, seed=seed
    )


def operator_consult_rank(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score operators by PageRank over the consultation graph to find those others rely on most."""
    return consultations.rank_operators_by_consultations(Inputs(spark, data_dir).calls)
