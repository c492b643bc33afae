"""Aggregate flagged records into the hourly measures from which every metric is derived.

This is the mart's only shuffle. Records are partially aggregated map-side, so shuffle volume
scales with the number of hours and services rather than the number of calls.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ringledger.functions.time import hour_index, from_hour_index
from ringledger.mart.enrichment import (
    REPORT_NAME_COLUMNS,
    attach_targets,
    get_customer_contacts,
)
from ringledger.mart.flags import with_flags
from ringledger.rules import DEFAULT_RULES, Rules
from ringledger.schemas import STAGE_TIME_COLUMNS

GROUP_COLUMNS = (*REPORT_NAME_COLUMNS, "media_type", "call_type")
ROLLUP_KEY = ("dt_h", *GROUP_COLUMNS)


def _count_any_flag(*flags: str) -> str:
    return f"sum({' | '.join(flags)})"


# Several measures count matching inconclusive records in addition to the row flag of the same name.
TRAFFIC_MEASURES = {
    "flag_new_disposition": "sum(flag_new_disposition)",
    "flag_callback": "sum(flag_callback)",
    "flag_conferenc": "sum(flag_conferenc)",
    "flag_conferenc_unic": "count(DISTINCT IF(flag_conferenc = 1, global_interaction_id, NULL))",
    "call_all": "sum(call_all)",
    "flag_answer": _count_any_flag("flag_answer", "flag_with_talk"),
    "flag_answer_ivr": "sum(flag_answer_ivr)",
    "flag_not_reply": "sum(flag_not_reply)",
    "flag_lost": _count_any_flag(
        "flag_lost_ivr",
        "flag_lost_que",
        "flag_lost_ring",
        "flag_not_reach",
        "flag_no_talk",
    ),
    "flag_lost_ivr": _count_any_flag("flag_lost_ivr", "flag_no_talk_no_ring_no_que"),
    "flag_lost_que": _count_any_flag("flag_lost_que", "flag_no_talk_no_ring_with_que"),
    "flag_lost_ring": _count_any_flag("flag_lost_ring", "flag_no_talk_with_ring"),
    "flag_not_reach": "sum(flag_not_reach)",
    "flag_lost_que_short": _count_any_flag(
        "flag_lost_que_short", "flag_no_talk_with_que_short"
    ),
    "flag_transfer": "sum(flag_transfer)",
    "flag_out_autodial": "sum(flag_out_autodial)",
    "flag_out_manual_call": "sum(flag_out_manual_call)",
    "flag_disconnect": "sum(flag_disconnect)",
    **{column: f"sum({column})" for column in STAGE_TIME_COLUMNS},
}

# Dividing a target's sum by its count gives its traffic-weighted mean.
TARGET_MEASURES = {
    "flag_sl": "count_if((flag_answer | flag_with_talk) = 1 AND wait_time <= sl_sec)",
    "sl_perc_chisl": "CAST(sum(sl_perc) AS DECIMAL(38, 6))",
    "lcr_perc_chisl": "CAST(sum(lcr_perc) AS DECIMAL(38, 6))",
    "aht_sec_chisl": "sum(aht_sec)",
    "sl_perc_znam": "count(sl_perc)",
    "lcr_perc_znam": "count(lcr_perc)",
    "aht_sec_znam": "count(aht_sec)",
}

ALL_MEASURES = {**TRAFFIC_MEASURES, **TARGET_MEASURES}

# No metric uses the distinct count, which needs a second shuffle and is unsupported in streaming.
ADDITIVE_MEASURES = {
    name: sql for name, sql in ALL_MEASURES.items() if name != "flag_conferenc_unic"
}


def aggregate_measures(
    df: DataFrame, keys: Sequence[Column | str], measures: Mapping[str, str]
) -> DataFrame:
    """Group by ``keys`` and compute the given ``measures``."""
    return df.groupBy(*keys).agg(
        *(F.expr(f"{sql} AS {name}") for name, sql in measures.items())
    )


def build_hourly_rollup(
    calls: DataFrame,
    dictionary: DataFrame,
    targets: DataFrame,
    rules: Rules = DEFAULT_RULES,
    measures: Mapping[str, str] = ALL_MEASURES,
) -> DataFrame:
    """Aggregate the measures by report hour (``dt_h``), client, tenant, service, medium and direction."""
    flagged_df = with_flags(
        attach_targets(get_customer_contacts(calls, dictionary, rules), targets), rules
    )
    aggregated_df = aggregate_measures(
        flagged_df,
        [hour_index("start_time_msk").alias("dt_h"), *GROUP_COLUMNS],
        measures,
    )
    return aggregated_df.withColumn("dt_h", from_hour_index("dt_h"))


def merge_rollups(left: DataFrame, right: DataFrame) -> DataFrame:
    """Merge two rollups by summing their additive measures per rollup key."""
    return aggregate_measures(
        left.unionByName(right),
        ROLLUP_KEY,
        {name: f"sum({name})" for name in ADDITIVE_MEASURES},
    )
