"""Cluster services by their hourly call distribution."""

from __future__ import annotations

from functools import partial

from pyspark.ml.clustering import KMeans, KMeansModel
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ringledger.deliveries import get_current_inbound_calls
from ringledger.functions.calls import report_time
from ringledger.rules import DEFAULT_RULES, Rules
from ringledger.session import run_concurrently
from ringledger.sources.workspace import checkpoint

_HOURS = range(24)
_SERVICE_KEY = ("tenant_name", "service_name")


def build_service_profiles(
    calls: DataFrame, least_calls: int = 20, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Build each service's ``profile``: the share of its inbound calls in each of the 24 report hours."""
    hourly_shares_sql = ", ".join(
        f"count_if(hour = {hour}) / count(*)" for hour in _HOURS
    )
    return (
        get_current_inbound_calls(calls)
        .withColumn("hour", F.hour(report_time(rules)))
        .groupBy(*_SERVICE_KEY)
        .agg(
            F.count("*").alias("calls"),
            F.expr(f"array({hourly_shares_sql}) AS profile"),
        )
        .filter(F.col("calls") >= least_calls)
    )


def _fit_best_k_means(
    features_df: DataFrame, num_clusters: int, num_restarts: int
) -> KMeansModel:
    """Fit k-means with several seeds and return the model with the fewest empty clusters, then lowest cost.

    A single run can converge to a poor local optimum.
    """

    def fit_with_seed(seed: int) -> tuple[tuple[int, float], KMeansModel]:
        model = KMeans(
            k=num_clusters, seed=seed, maxIter=50, predictionCol="cluster_id"
        ).fit(features_df)
        return (model.summary.clusterSizes.count(0), model.summary.trainingCost), model

    results = run_concurrently(
        features_df.sparkSession,
        *(partial(fit_with_seed, seed) for seed in range(num_restarts)),
    )
    return min(results, key=lambda result: result[0])[1]


def cluster_profiles(
    profiles: DataFrame, num_clusters: int = 4, num_restarts: int = 4
) -> DataFrame:
    """Return each service with its ``cluster_id`` and squared ``distance`` from the cluster centroid."""
    features_df = checkpoint(
        profiles.withColumn("features", array_to_vector("profile"))
    )
    num_clusters = features_df.select("profile").distinct().limit(num_clusters).count()
    if num_clusters < 2:
        clustered_df = features_df.withColumn("cluster_id", F.lit(0))
    else:
        clustered_df = _fit_best_k_means(
            features_df, num_clusters, num_restarts
        ).transform(features_df)

    centroid_sql = ", ".join(f"avg(profile[{hour}])" for hour in _HOURS)
    centroids_df = clustered_df.groupBy("cluster_id").agg(
        F.expr(f"array({centroid_sql}) AS centre")
    )
    distance_sql = "aggregate(zip_with(profile, centre, (a, b) -> (a - b) * (a - b)), 0d, (sum, term) -> sum + term)"
    return clustered_df.join(centroids_df, "cluster_id").selectExpr(
        *_SERVICE_KEY, "calls", "cluster_id", f"{distance_sql} AS distance"
    )
