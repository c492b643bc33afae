"""Evaluate the models on held-out contacts."""

from datetime import date

import numpy as np
import pytest
from pyspark.sql import functions as F

from ringledger.demand.volumes import compute_hourly_volumes
from ringledger.functions.time import (
    HOURS_PER_WEEK,
    date_to_hour_index,
    hour_index,
    timestamp_literal,
)
from ringledger.models import contacts, forecast, profiles
from ringledger.sqlspec import StatementRegistry
from tests import rows
from tests.brute_force import area_under_roc, best_k_means_cost
from tests.comparison import assert_same_rows, run_sql
from tests.rows import after_noon, collect_multiset, collect_by_key

SPLIT_DATE = date(2022, 1, 17)
CURRENT_CALLS = StatementRegistry()["current_calls"]


def _override_values_from_day(df, start_date, **overrides):
    should_override = F.col("start_time") >= timestamp_literal(start_date)
    return df.withColumns(
        {
            name: F.when(should_override, value).otherwise(F.col(name))
            for name, value in overrides.items()
        }
    )


def test_abandon_risk_meets_auc_and_calibration_bounds_without_label_leakage(
    inputs, warehouse
):
    scored = contacts.predict_abandon_risk(
        inputs.calls, warehouse, SPLIT_DATE
    ).toArrow()
    labels_sql = f"""
        SELECT call_id, if(disposition = 'ABANDONED_QUEUE', 1, 0) AS abandoned FROM ({CURRENT_CALLS})
        WHERE call_type = 'in' AND media_type IN ('VOICE', 'CHAT') AND start_time >= DATE '{SPLIT_DATE}'"""
    assert_same_rows(scored.drop_columns("risk"), run_sql(inputs.folder, labels_sql))
    abandoned = scored["abandoned"].to_numpy()
    risk = scored["risk"].to_numpy()
    assert area_under_roc(abandoned, risk) >= 0.55
    assert risk.mean() == pytest.approx(abandoned.mean(), abs=0.03)

    relabeled_calls = _override_values_from_day(
        inputs.calls, SPLIT_DATE, disposition="ABANDONED_QUEUE", queue_time=999
    )
    rescored = contacts.predict_abandon_risk(relabeled_calls, warehouse, SPLIT_DATE)
    assert_same_rows(rescored.drop("abandoned"), scored.drop_columns("abandoned"))


def test_handle_time_model_beats_median_baseline(inputs, warehouse):
    scored = contacts.predict_handle_time(inputs.calls, warehouse, SPLIT_DATE).toArrow()
    sql_prefix = f"""
        SELECT call_id, talk_time + hold_time + acw_time AS actual FROM ({CURRENT_CALLS})
        WHERE call_type = 'in' AND talk_time > 0 AND hold_time >= 0 AND acw_time >= 0 AND start_time"""
    assert_same_rows(
        scored.drop_columns("predicted"),
        run_sql(inputs.folder, f"{sql_prefix} >= DATE '{SPLIT_DATE}'"),
    )
    median = np.median(
        run_sql(inputs.folder, f"{sql_prefix} < DATE '{SPLIT_DATE}'")[
            "actual"
        ].to_numpy()
    )
    actual = scored["actual"].to_numpy()
    assert (
        np.abs(actual - scored["predicted"].to_numpy()).mean()
        <= 0.9 * np.abs(actual - median).mean()
    )


def test_repeat_risk_meets_auc_bound_without_future_leakage(inputs, warehouse):
    train_before = date(2022, 1, 2)
    score_before = date(2022, 1, 29)
    scored = contacts.predict_repeat_contact_risk(
        inputs.legacy_calls, warehouse, train_before, score_before
    ).toArrow()
    labels_sql = """
        SELECT call_id, if(lead(start_time) OVER (PARTITION BY from_phone, custom1 ORDER BY start_time, call_id)
                           - start_time <= INTERVAL 24 HOUR, 1, 0) AS came_back
        FROM (SELECT DISTINCT * FROM call_detail_legacy)
        WHERE call_type = 'in' AND start_time IS NOT NULL AND from_phone IS NOT NULL AND custom1 IS NOT NULL
        QUALIFY start_time >= DATE '2022-01-03' AND start_time < DATE '2022-01-29'"""
    assert_same_rows(scored.drop_columns("risk"), run_sql(inputs.folder, labels_sql))
    assert (
        area_under_roc(scored["came_back"].to_numpy(), scored["risk"].to_numpy()) >= 0.6
    )

    truncated_calls = inputs.legacy_calls.filter(
        F.col("start_time") < timestamp_literal(SPLIT_DATE)
    )
    truncated_risks = collect_by_key(
        contacts.predict_repeat_contact_risk(
            truncated_calls, warehouse, train_before, score_before
        ),
        "call_id",
        "risk",
    )
    risks = dict(
        zip(scored["call_id"].to_pylist(), scored["risk"].to_pylist(), strict=True)
    )
    assert truncated_risks and truncated_risks == pytest.approx(
        {call_id: risks[call_id] for call_id in truncated_risks}, rel=1e-9
    )


@pytest.mark.parametrize("history", [0, 5], ids=["no history", "nobody gave up"])
def test_abandon_risk_scores_unseen_and_null_categories_without_positive_labels(
    spark, warehouse, history
):
    unseen = {
        "start_time": after_noon(days=9),
        "tenant_name": None,
        "service_name": "new",
        "media_type": "CHAT",
    }
    [scored] = contacts.predict_abandon_risk(
        rows.calls(spark, *[{}] * history, unseen), warehouse, date(2024, 1, 15)
    ).collect()
    assert 0 < scored.risk <= 0.5


def test_forecast_beats_seasonal_naive_and_mean_baselines_without_future_leakage(
    inputs,
):
    volumes = compute_hourly_volumes(inputs.calls)
    split_hour = date_to_hour_index(SPLIT_DATE)
    counts = {(row.tenant_name, row.hour): row.calls for row in volumes.collect()}
    training_hours = range(split_hour - 7 * HOURS_PER_WEEK, split_hour)
    tenants = {tenant for tenant, hour in counts if hour in training_hours}
    means = {
        tenant: np.mean([counts.get((tenant, hour), 0) for hour in training_hours])
        for tenant in tenants
    }

    predicted = forecast.forecast_week(volumes, SPLIT_DATE)
    forecast_rows = predicted.withColumn("hour", hour_index("hour_start")).collect()
    assert len(forecast_rows) == HOURS_PER_WEEK * len(tenants)
    assert all(
        row.actual == counts.get((row.tenant_name, row.hour), 0) and row.forecast >= 0
        for row in forecast_rows
    )

    def compute_sse(predict):
        return sum((row.actual - predict(row)) ** 2 for row in forecast_rows)

    seasonal_naive_sse = compute_sse(
        lambda row: counts.get((row.tenant_name, row.hour - HOURS_PER_WEEK), 0)
    )
    assert compute_sse(lambda row: row.forecast) < min(
        seasonal_naive_sse, compute_sse(lambda row: means[row.tenant_name])
    )
    predicted_from_history = forecast.forecast_week(
        volumes.filter(F.col("hour") < split_hour), SPLIT_DATE
    )
    assert_same_rows(predicted_from_history.drop("actual"), predicted.drop("actual"))


def test_clustering_cost_is_close_to_best_reference_k_means_run(inputs):
    profiles_df = profiles.build_service_profiles(inputs.calls)
    profile_by_service = {row[:2]: row.profile for row in profiles_df.collect()}
    clustered = profiles.cluster_profiles(profiles_df).collect()
    points = np.array([profile_by_service[row[:2]] for row in clustered])
    clusters = np.array([row.cluster_id for row in clustered])

    assert len(clustered) == len(profile_by_service) and set(clusters) == {0, 1, 2, 3}
    centroids = np.array(
        [points[clusters == cluster].mean(axis=0) for cluster in range(4)]
    )
    assert [row.distance for row in clustered] == pytest.approx(
        ((points - centroids[clusters]) ** 2).sum(axis=1)
    )
    assert sum(row.distance for row in clustered) <= 1.25 * best_k_means_cost(
        points, 4, runs=20
    )


@pytest.mark.parametrize(("hours", "clusters"), [((), 0), ((0, 0), 1), ((0, 0, 5), 2)])
def test_cluster_count_does_not_exceed_distinct_profiles(spark, hours, clusters):
    calls = rows.calls(
        spark,
        *(
            {"service_name": str(n), "start_time": after_noon(hours=h)}
            for n, h in enumerate(hours)
        ),
    )
    clustered = profiles.cluster_profiles(
        profiles.build_service_profiles(calls, least_calls=1)
    )
    assert set(collect_multiset(clustered, "cluster_id", "distance")) == {
        (cluster, 0.0) for cluster in range(clusters)
    }
