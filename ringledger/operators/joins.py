"""Null-safe and skew-tolerant joins."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ringledger.sources.workspace import ScratchSpace

# Maximum number of 64-bit words in a Bloom filter (16 MB as rows), regardless of the number of keys.
_BLOOM_FILTER_WORDS = 1 << 20


def join_null_safe(
    left: DataFrame, right: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join on the shared ``keys`` columns using null-safe equality, keeping one copy of each key column."""
    aliases = {key: f"_right_{key}" for key in keys}
    condition = " AND ".join(f"`{key}` <=> `{alias}`" for key, alias in aliases.items())
    joined = left.join(right.withColumnsRenamed(aliases), F.expr(condition), how)
    if how in ("right", "full"):
        joined = joined.withColumns(
            {key: F.coalesce(key, alias) for key, alias in aliases.items()}
        )
    return joined.drop(*aliases.values())


def semi_join(
    left: DataFrame, right: DataFrame, keys: Sequence[str], scratch: ScratchSpace
) -> DataFrame:
    """Return the rows of ``left`` whose ``keys`` occur in ``right``.

    The distinct keys are materialised first, because Spark can split a hot key when joining against
    a table but not when joining against an aggregation.
    """
    return join_null_safe(
        left, scratch.table(right.select(*keys).distinct()), keys, "left_semi"
    )


def bloom_prefilter(left: DataFrame, right: DataFrame, key: str) -> DataFrame:
    """Filter ``left`` to the rows whose ``key`` may occur in ``right``, without shuffling ``left``.

    Each key sets one bit in a bounded-size Bloom filter, which is broadcast. False positives are
    possible, so follow this with an exact join.
    """
    word_index = f"pmod(xxhash64(`{key}`), {_BLOOM_FILTER_WORDS})"
    bit_mask = f"shiftleft(1L, int(shiftrightunsigned(xxhash64(`{key}`), 58)))"
    bloom_filter = right.groupBy(F.expr(f"{word_index} AS _word")).agg(
        F.expr(f"bit_or({bit_mask}) AS _bits")
    )
    return left.join(
        F.broadcast(bloom_filter),
        F.expr(f"{word_index} = _word AND ({bit_mask} & _bits) <> 0"),
        "left_semi",
    )


def salted_join(
    left: DataFrame,
    right: DataFrame,
    keys: Sequence[str],
    rows_per_salt: int,
    scratch: ScratchSpace,
) -> DataFrame:
    """Inner join with salted hot keys, for high fan-out joins that Spark's skew handling does not detect.

    The ``left`` rows of a hot key are split into salt buckets of about ``rows_per_salt`` rows. The
    key's ``right`` rows are replicated to every bucket, and the buckets are spread over all partitions.
    """
    salt_counts = left.groupBy(*keys).agg(
        F.ceil(F.count("*") / rows_per_salt).alias("_lanes")
    )
    hot_keys = scratch.table(salt_counts.filter("_lanes > 1"))
    num_salts = F.coalesce("_lanes", F.lit(1))
    num_partitions = int(left.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    salted = left.join(hot_keys, list(keys), "left").withColumn(
        "_lane", F.pmod(F.xxhash64(*left.columns), num_salts)
    )
    replicated = right.join(hot_keys, list(keys), "left").withColumn(
        "_lane", F.explode(F.sequence(F.lit(0), num_salts - 1))
    )
    salted, replicated = (
        df.drop("_lanes").repartition(num_partitions, *keys, "_lane")
        for df in (salted, replicated)
    )
    return salted.join(replicated.hint("merge"), [*keys, "_lane"]).drop("_lane")
