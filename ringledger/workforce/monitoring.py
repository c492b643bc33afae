"""Sample conversations for review by quality managers."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ringledger.deliveries import current_calls
from ringledger.functions.time import truncate_to_week
from ringledger.mart.enrichment import enrich_calls
from ringledger.operators.ranking import top_n_per_group
from ringledger.rules import DEFAULT_RULES, Rules
from ringledger.sources.workspace import checkpoint


def sample_calls_for_monitoring(
    calls: DataFrame,
    dictionary: DataFrame,
    samples_per_week: int = 3,
    seed: int = 0,
    rules: Rules = DEFAULT_RULES,
) -> DataFrame:
    """Uniformly sample up to ``samples_per_week`` conversations per operator and week on monitored services.

    Calls are ordered by a hash of their id and the seed, so the sample is reproducible for audits.
    """
    group_keys = ["operator_id", "week_start"]
    eligible_calls = checkpoint(
        enrich_calls(current_calls(calls, "talk_time > 0"), dictionary, rules)
        .filter("operator_id IS NOT NULL AND flag_monitoring = 1")
        .select(
            "call_id",
            "operator_id",
            truncate_to_week("start_time_msk").alias("week_start"),
        )
        .distinct()
    )
    sampled_calls = top_n_per_group(
        eligible_calls,
        group_keys,
        [F.xxhash64("call_id", F.lit(seed)), "call_id"],
        samples_per_week,
    )
    eligible_counts = eligible_calls.groupBy(*group_keys).agg(
        F.count("*").alias("eligible")
    )
    return sampled_calls.join(eligible_counts, group_keys).select(
        "call_id", *group_keys, "eligible"
    )
