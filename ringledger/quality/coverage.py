"""Checks for gaps and overlaps in the mart's lookups: disposition codes, the service dictionary and targets.

To count a record's matches without join fan-out, each dimension is first flattened into non-overlapping
segments. A record then matches at most one segment, and counts are partially aggregated before any shuffle.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ringledger.functions.calls import service_key
from ringledger.functions.dispositions import KNOWN_DISPOSITIONS, has_disposition
from ringledger.functions.ratios import ratio
from ringledger.functions.text import fold_case_and_spacing
from ringledger.functions.time import timestamp_literal
from ringledger.mart import enrichment
from ringledger.operators.intervals import flatten
from ringledger.operators.joins import join_null_safe
from ringledger.rules import DEFAULT_RULES, Rules

# Reasons a record matches no dictionary version. Order matters: the first matching condition is used.
_UNMAPPED_CAUSES = {
    "incomplete_record": "tenant_name IS NULL OR start_time IS NULL",
    "spelt_differently": "listed_to IS NULL AND has_lookalike",
    "not_listed": "listed_to IS NULL",
    "before_first_version": "start_time < listed_from",
    "after_last_version": "start_time > listed_to",
    "gap_in_versions": "TRUE",
}


def find_unknown_dispositions(calls: DataFrame) -> DataFrame:
    """Return each tenant's unrecognised disposition codes, which the mart excludes from its volumes."""
    unknown_code = F.when(
        ~has_disposition(KNOWN_DISPOSITIONS), F.col("disposition")
    ).alias("disposition")
    code_counts = calls.groupBy("tenant_name", unknown_code).agg(
        F.count("*").alias("records"),
        F.min("loaded_at").alias("first_loaded"),
        F.max("loaded_at").alias("last_loaded"),
    )
    tenant_totals = calls.groupBy("tenant_name").count()
    return join_null_safe(
        code_counts.filter("disposition IS NOT NULL"), tenant_totals, ["tenant_name"]
    ).select(
        "tenant_name",
        "disposition",
        "records",
        ratio("records", "count").alias("tenant_share"),
        "first_loaded",
        "last_loaded",
    )


def _with_version_count(calls: DataFrame, dictionary: DataFrame) -> DataFrame:
    segments = flatten(
        enrichment.prepare_service_versions(dictionary),
        enrichment.VERSION_JOIN_KEY,
        tick=F.expr("INTERVAL 1 MICROSECOND"),
        versions=F.lit(True),
    )
    return enrichment.join_versions(calls, segments).fillna(0, "versions")


def check_dictionary_coverage(calls: DataFrame, dictionary: DataFrame) -> DataFrame:
    """Return the services with records that match no dictionary version or more than one."""
    return (
        _with_version_count(calls, dictionary)
        .groupBy("tenant_name", "service_name")
        .agg(
            F.expr("count(*) AS records"),
            F.expr("count_if(versions = 0) AS unmapped"),
            F.expr("count_if(versions > 1) AS multiplied"),
            F.expr("sum(greatest(versions - 1, 0)) AS extra_rows"),
        )
        .filter("unmapped > 0 OR multiplied > 0")
    )


def classify_unmapped_records(calls: DataFrame, dictionary: DataFrame) -> DataFrame:
    """Count each service's unmapped records by root cause, whether in the record or in the dictionary."""
    key_columns = (F.col("tenant_name"), service_key())
    exact_key = F.array(*key_columns)
    normalised_key = F.array(*map(fold_case_and_spacing, key_columns))
    validity_ranges = dictionary.groupBy(exact_key.alias("exact_name")).agg(
        F.min("date_start").alias("listed_from"),
        F.max(
            F.coalesce("date_end", timestamp_literal(enrichment.OPEN_END_DATE))
        ).alias("listed_to"),
    )
    normalised_lookup = dictionary.select(
        normalised_key.alias("loose_name"), F.lit(True).alias("has_lookalike")
    ).distinct()
    when_clauses = " ".join(
        f"WHEN {condition} THEN '{cause}'"
        for cause, condition in _UNMAPPED_CAUSES.items()
    )
    return (
        _with_version_count(calls, dictionary)
        .filter("versions = 0")
        .withColumns({"exact_name": exact_key, "loose_name": normalised_key})
        .join(validity_ranges, "exact_name", "left")
        .join(normalised_lookup, "loose_name", "left")
        .groupBy(
            "tenant_name", "service_name", F.expr(f"CASE {when_clauses} END AS cause")
        )
        .agg(
            F.count("*").alias("records"),
            F.min("start_time").alias("first_start"),
            F.max("start_time").alias("last_start"),
        )
    )


def check_target_coverage(
    calls: DataFrame,
    dictionary: DataFrame,
    targets: DataFrame,
    rules: Rules = DEFAULT_RULES,
) -> DataFrame:
    """Count each client's contacts that match no target, multiple targets, or only open-ended targets."""
    periods = enrichment.prepare_target_periods(targets).withColumns(
        {
            "has_end": F.col("valid_to").isNotNull(),
            "valid_to": F.coalesce("valid_to", F.lit(enrichment.OPEN_END_DATE)),
        }
    )
    segments = flatten(
        periods,
        enrichment.PERIOD_JOIN_KEY,
        tick=F.lit(1),
        dated=F.col("has_end"),
        open=~F.col("has_end"),
    )
    return (
        enrichment.join_periods(
            enrichment.get_customer_contacts(calls, dictionary, rules), segments
        )
        .groupBy("client", "call_type", "media_type")
        .agg(
            F.expr("count(*) AS records"),
            F.expr("count_if(zeroifnull(dated) = 0) AS no_target"),
            F.expr("count_if(dated > 1) AS several_targets"),
            F.expr("count_if(dated = 0 AND open > 0) AS open_end_only"),
        )
    )
