"""Sort-merge range join of strings with their prefixes.

In sort order, the keys that start with a prefix form an interval beginning at the prefix itself,
and any two such intervals are either nested or disjoint. A single pass over both sides therefore
needs only a stack of open intervals, whose depth is bounded by the key length.
"""

from __future__ import annotations

from bisect import bisect_right
from functools import partial

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ringledger.llm import tasks
from ringledger.llm.tasks import Batches
from ringledger.sources.workspace import ScratchSpace

_SAMPLES_PER_RANGE = 32

RangeBound = tuple[str, int]


def join_prefixes(
    probes: DataFrame, prefixes: DataFrame, scratch: ScratchSpace
) -> DataFrame:
    """Add ``matches`` to ``probes``: the ``match`` value of every prefix of the row's ``key``, shortest first.

    Both sides must have a non-null ``key`` and may be of any size. Probes are range-partitioned evenly,
    splitting skewed keys across partitions if necessary, and each prefix is replicated to every
    partition that its interval overlaps. The result is valid until ``scratch`` is closed.
    """
    probes = scratch.table(
        probes.withColumn("_tie", F.xxhash64(F.monotonically_increasing_id()))
    )
    bounds = _sample_range_bounds(probes)
    combined_df = probes.unionByName(
        prefixes.select("key", "match"), allowMissingColumns=True
    )
    assigned_df = tasks.map_batches(
        combined_df,
        partial(_place, bounds),
        f"{tasks.columns_to_ddl(combined_df, '*')}, _range int",
    )
    partitioned_df = assigned_df.repartitionById(len(bounds) + 1, F.col("_range"))
    partitioned_df = partitioned_df.sortWithinPartitions(
        "key", F.asc_nulls_first("_tie")
    )
    matches_ddl = f"matches array<{prefixes.schema['match'].dataType.simpleString()}>"
    return tasks.map_batches(
        partitioned_df,
        _match_sorted_prefixes,
        f"{tasks.columns_to_ddl(probes.drop('_tie'), '*')}, {matches_ddl}",
    )


def _sample_range_bounds(probes: DataFrame) -> list[RangeBound]:
    """Return the lower bound of every partition but the first. Sampling affects only balance, not the result."""
    sample_size = tasks.get_shuffle_partitions(probes.sparkSession) * _SAMPLES_PER_RANGE
    sample_df = probes.select("key", "_tie").sample(
        min(1.0, sample_size / max(probes.count(), 1)), seed=0
    )
    return sorted(map(tuple, sample_df.collect()))[
        _SAMPLES_PER_RANGE::_SAMPLES_PER_RANGE
    ]


def _place(bounds: list[RangeBound], batches: Batches) -> Batches:
    def get_partition_ids(key: str, tiebreaker: int | None) -> range:
        if tiebreaker is not None:
            partition_id = bisect_right(bounds, (key, tiebreaker))
            return range(partition_id, partition_id + 1)
        last_partition_id = bisect_right(
            bounds, key, key=lambda bound: bound[0][: len(key)]
        )
        return range(bisect_right(bounds, (key,)), last_partition_id + 1)

    for batch in batches:
        ids_per_row = list(
            map(get_partition_ids, batch["key"].to_pylist(), batch["_tie"].to_pylist())
        )
        row_indices = pa.array(
            [row for row, ids in enumerate(ids_per_row) for _ in ids], pa.int32()
        )
        yield batch.take(row_indices).append_column(
            "_range", pa.array([i for ids in ids_per_row for i in ids], pa.int32())
        )


def _match_sorted_prefixes(batches: Batches) -> Batches:
    prefix_stack, match_stack = [], []
    for batch in batches:
        probe_mask, matches = batch["_tie"].is_valid(), []
        for key, match, is_probe in zip(
            batch["key"].to_pylist(), batch["match"].to_pylist(), probe_mask.to_pylist()
        ):
            while prefix_stack and not key.startswith(prefix_stack[-1]):
                prefix_stack.pop()
                match_stack.pop()
            if is_probe:
                matches.append(match_stack.copy())
            else:
                prefix_stack.append(key)
                match_stack.append(match)
        probes = batch.filter(probe_mask).drop_columns(["match", "_tie", "_range"])
        yield probes.append_column(
            "matches", pa.array(matches, pa.list_(batch["match"].type))
        )
