"""Queries that build the mart and its intermediate stages from a directory of input tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ringledger.mart import enrichment, flags, metrics, rollup
from ringledger.mart.metrics import Metric
from ringledger.sources.inputs import Inputs
from ringledger.sources.warehouse import Warehouse


def _get_flagged_contacts(inputs: Inputs) -> DataFrame:
    return flags.with_flags(
        enrichment.get_customer_contacts(inputs.calls, inputs.dictionary)
    )


def _build_formatted_metrics(inputs: Inputs, first: Metric, last: Metric) -> DataFrame:
    selected_metrics = metrics.metric_range(first, last)
    mart = metrics.build_mart(
        inputs.calls, inputs.dictionary, inputs.targets, metrics=selected_metrics
    )
    return metrics.with_formatted_hour(mart)


def mart_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all 22 metrics as a formatted report, sorted by day, hour, service and metric."""
    inputs = Inputs(spark, data_dir)
    return metrics.format_report(
        metrics.build_mart(inputs.calls, inputs.dictionary, inputs.targets)
    )


def calls_enriched(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each record with its effective-dated service mapping, direction, report times and operator."""
    inputs = Inputs(spark, data_dir)
    return enrichment.enrich_calls(inputs.calls, inputs.dictionary).select(
        "call_id",
        "call_type",
        "start_time_msk",
        "end_time_msk",
        "operator_id",
        *enrichment.REPORT_NAME_COLUMNS,
        *enrichment.SERVICE_ATTRIBUTES,
    )


def disposition_flags(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return inbound and outbound records classified by disposition."""
    flagged_df = _get_flagged_contacts(Inputs(spark, data_dir))
    return flagged_df.select(
        "call_id", "client", "call_type", "disposition", *flags.DISPOSITION_FLAGS
    )


def timing_flags(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return inbound and outbound records classified by the call stage they reached."""
    flagged_df = _get_flagged_contacts(Inputs(spark, data_dir))
    return flagged_df.select("call_id", "client", "call_type", *flags.TIMING_FLAGS)


def calls_with_targets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return inbound and outbound records with the client targets in effect on their report date."""
    inputs = Inputs(spark, data_dir)
    contacts = enrichment.get_customer_contacts(inputs.calls, inputs.dictionary)
    return enrichment.attach_targets(contacts, inputs.targets).select(
        "call_id",
        "start_time_msk",
        *rollup.GROUP_COLUMNS,
        *enrichment.TARGET_VALUE_COLUMNS,
    )


def hourly_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the 30 measures per hour, client, tenant, service, medium and direction."""
    inputs = Inputs(spark, data_dir)
    return rollup.build_hourly_rollup(inputs.calls, inputs.dictionary, inputs.targets)


def service_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return hourly service level and lost-call rate, actual and planned."""
    return _build_formatted_metrics(Inputs(spark, data_dir), Metric.SL, Metric.LCR_PLAN)


def timing_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return hourly average handle time (actual and planned) and average wait time."""
    return _build_formatted_metrics(Inputs(spark, data_dir), Metric.AHT, Metric.AWT)


def volume_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return hourly counts of total, IVR-abandoned, self-served, offered and answered contacts."""
    return _build_formatted_metrics(
        Inputs(spark, data_dir), Metric.ARRIVED, Metric.ANSWERED
    )


def loss_and_routing_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return hourly counts of lost contacts by stage, callbacks, transfers, unanswered emails and autodials."""
    return _build_formatted_metrics(
        Inputs(spark, data_dir), Metric.LOST, Metric.AUTODIALS
    )
