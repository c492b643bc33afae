"""Customer identity resolution across phone numbers, chat handles and email addresses."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ringledger.functions.calls import is_inbound
from ringledger.functions.text import phone_number
from ringledger.operators.graphs import connected_components
from ringledger.session import run_concurrently
from ringledger.sources.workspace import ScratchSpace, materialise

# Placeholder values the telephony switch records when the caller ID is withheld.
ANONYMOUS_ADDRESSES = ("", "anonymous")


def find_number_format_variants(calls: DataFrame) -> DataFrame:
    """Return inbound phone numbers that appear in multiple formats and so count as multiple callers."""
    return (
        calls.filter(is_inbound())
        .groupBy("from_phone")
        .count()
        .groupBy(phone_number("from_phone").alias("number"))
        .agg(
            F.count("*").alias("spellings"),
            F.sum("count").alias("records"),
            (F.sum("count") - F.max("count")).alias("stray_records"),
        )
        .filter("number IS NOT NULL AND spellings > 1")
    )


def _cluster_addresses(
    calls: DataFrame, shared_line_interactions: int, scratch: ScratchSpace
) -> DataFrame:
    address_interactions = scratch.table(
        calls.filter(is_inbound() & ~F.col("from_phone").isin(*ANONYMOUS_ADDRESSES))
        .selectExpr("from_phone AS address", "global_interaction_id AS interaction")
        .distinct()
    )
    low_volume_addresses = (
        address_interactions.groupBy("address")
        .agg(F.count("interaction").alias("interactions"))
        .filter(F.col("interactions") <= shared_line_interactions)
        .select("address")
    )
    # Few interactions have multiple addresses, so filtering to those first keeps the downstream joins small.
    multi_address_interactions = (
        address_interactions.groupBy("interaction")
        .agg(F.expr("count(*) > 1 AS mixed"))
        .filter("mixed AND interaction IS NOT NULL")
    )
    personal_addresses, linking_interactions = run_concurrently(
        calls.sparkSession,
        lambda: scratch.table(low_volume_addresses),
        lambda: scratch.table(multi_address_interactions),
    )
    links = scratch.table(
        address_interactions.join(
            linking_interactions, "interaction", "left_semi"
        ).join(personal_addresses, "address", "left_semi")
    )
    hubs = scratch.table(
        links.groupBy("interaction").agg(F.min("address").alias("dst"))
    )
    components = connected_components(
        links.join(hubs, "interaction").selectExpr("address AS src", "dst")
    )

    groups = components.groupBy("component").agg(
        F.min("node").alias("group_id"), F.count("*").alias("group_size")
    )
    address_groups = components.join(
        scratch.table(groups), "component"
    ).withColumnRenamed("node", "address")
    return personal_addresses.join(address_groups, "address", "left").selectExpr(
        "address",
        "coalesce(group_id, address) AS group_id",
        "coalesce(group_size, 1) AS group_size",
    )


def build_identity_groups(
    calls: DataFrame, shared_line_interactions: int = 50
) -> DataFrame:
    """Assign each personal address to a group: the connected component of addresses that share interactions.

    An address with more than ``shared_line_interactions`` interactions is treated as a switchboard or
    gateway and excluded. Each interaction's addresses are linked to its minimum address rather than
    pairwise, which yields the same components with one edge per address.
    """
    with ScratchSpace(calls.sparkSession) as scratch:
        return materialise(_cluster_addresses(calls, shared_line_interactions, scratch))
