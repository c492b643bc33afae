"""Deterministic, size-bounded sampling for fitting a model or an index."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

_HASH_RESOLUTION = 1 << 52


def sample_by_hash(df: DataFrame, hash_col: Column, size: int) -> DataFrame:
    """Return the ``size`` rows of a materialised table with the smallest hashes, regardless of partitioning.

    An oversampling pre-filter runs first. Without it, every partition would send ``size`` rows to a single task.
    """
    normalised_hash = F.pmod(hash_col, F.lit(_HASH_RESOLUTION)) / _HASH_RESOLUTION
    return (
        df.filter(normalised_hash < (2 * size + 100) / max(df.count(), 1))
        .orderBy(normalised_hash)
        .limit(size)
    )
