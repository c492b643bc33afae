"""Helpers for joining narrow lookup tables to wide text rows."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ringledger.operators.joins import join_null_safe
from ringledger.sources.workspace import materialise

MAX_BROADCAST_BYTES_KEY = "spark.ringledger.llm.maxBroadcastBytes"

_DEFAULT_BROADCAST_BYTES = 32 << 20
_ROW_OVERHEAD_BYTES = 32
_DOC_KEY = ("doc_id", "text_hash")


def prepare_lookup_table(df: DataFrame) -> DataFrame:
    """Materialise the narrow side of a join and add a broadcast hint if it is small enough.

    Broadcasting avoids shuffling the text on the other side. Spark's own size estimate is based on
    compressed files, so the rows are measured here instead. Above the session's ``MAX_BROADCAST_BYTES_KEY``
    setting the join shuffles, and Spark can split skewed keys because both sides are plain tables.
    """
    lookup_df = materialise(df)
    size_bytes = (
        lookup_df.agg(
            F.sum(F.octet_length(F.to_json(F.struct("*"))) + _ROW_OVERHEAD_BYTES)
        ).first()[0]
        or 0
    )
    max_bytes = int(
        df.sparkSession.conf.get(MAX_BROADCAST_BYTES_KEY, str(_DEFAULT_BROADCAST_BYTES))
    )
    return F.broadcast(lookup_df) if size_bytes <= max_bytes else lookup_df


def text_hash() -> Column:
    """Return a hash of ``text``, used to distinguish rows with a duplicate or null ``doc_id``."""
    return F.xxhash64(F.col("text").cast("string")).alias("text_hash")


def filter_by_decisions(docs: DataFrame, decisions: DataFrame, how: str) -> DataFrame:
    """Filter ``docs`` with a ``semi`` or ``anti`` join to ``decisions`` on ``doc_id`` and ``text_hash``."""
    keyed_df = docs.select(F.struct("*").alias("row"), "doc_id", text_hash())
    return join_null_safe(
        keyed_df, prepare_lookup_table(decisions.select(*_DOC_KEY)), _DOC_KEY, how
    ).select("row.*")
