"""Hamming-distance self-join of 64-bit keys, implemented by traversing node pairs in a binary trie.

Two nodes at the same depth are expanded together. The pair is pruned as soon as the Hamming
distance between their prefixes exceeds the maximum distance.

Near the root this prunes nothing. However, by the pigeonhole principle, keys within distance ``d``
match exactly on at least one of any ``d + 1`` blocks. One trie is therefore built per block, over
keys rotated to start with that block, and no mismatches are allowed until the block ends. Each
subtrie below that depth can then be processed independently.

Pairs too large for one task are expanded with Spark joins; the rest are traversed within tasks.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ringledger.llm import tasks
from ringledger.llm.groups import union_edges
from ringledger.llm.tasks import Batches
from ringledger.sources.workspace import ScratchSpace, materialise

KEY_BITS = 64
MAX_NODE_KEYS = 200_000

_LEVELS_PER_PASS = 4
_KEYS_PER_WALK = 1 << 16
_PAIRS_PER_STEP = 1 << 16


def find_spanning_edges(
    values: DataFrame, max_distance: int, max_node_keys: int = MAX_NODE_KEYS
) -> DataFrame:
    """Return edges (``src``, ``dst``) that span the connected components of keys linked within ``max_distance`` bits.

    ``values`` must be materialised and unique on ``node``. No match is missed, but each task runs
    union-find on its matches, so a dense cluster yields a spanning tree rather than all pairs. A
    pair of trie nodes is assigned to a task once neither has more than ``max_node_keys`` keys.
    """
    if not 0 <= max_distance < KEY_BITS or max_node_keys < 1:
        raise ValueError(
            f"the distance must be from 0 to {KEY_BITS - 1}, and a node must be allowed a key"
        )
    block_bits = KEY_BITS // (max_distance + 1)
    rotations = [
        F.shiftleft("node", shift).bitwiseOR(
            F.shiftrightunsigned("node", -shift % KEY_BITS)
        )
        for shift in range(0, block_bits * (max_distance + 1), block_bits)
    ]
    keys = values.select("node", F.posexplode(F.array(*rotations)).alias("trie", "key"))
    with ScratchSpace(values.sparkSession) as scratch:
        candidates = reduce(
            DataFrame.unionByName,
            _iter_small_node_pairs(
                keys, block_bits, max_distance, max_node_keys, scratch
            ),
        )
        pair_cols = ("trie", "depth", "a", "b")
        partitioned = candidates.repartition(*pair_cols).sortWithinPartitions(
            *pair_cols
        )
        edges = tasks.map_batches(
            partitioned,
            lambda batches: _link_node_pairs(batches, max_distance),
            "src long, dst long",
        )
        return materialise(edges.distinct())


def _key_prefix(depth: int) -> Column:
    return F.shiftrightunsigned("key", KEY_BITS - depth)


def _iter_small_node_pairs(
    keys: DataFrame, depth: int, max_distance: int, max_keys: int, scratch: ScratchSpace
) -> Iterator[DataFrame]:
    """Yield the keys under each node pair (``a``, ``b``) that is within ``max_distance`` and fits in one task."""
    keys = keys.withColumn("prefix", _key_prefix(depth))
    large_nodes = scratch.table(
        keys.groupBy("trie", "prefix")
        .count()
        .filter(F.col("count") > max_keys)
        .drop("count")
    )
    self_pair_exprs = (
        "trie",
        f"{depth} AS depth",
        "prefix AS a",
        "prefix AS b",
        "key",
        "node",
    )
    yield keys.join(large_nodes, ["trie", "prefix"], "anti").selectExpr(
        *self_pair_exprs
    )

    pairs = large_nodes.selectExpr("trie", "prefix AS a", "prefix AS b")
    pair_prefix_exprs = (
        "trie",
        "a",
        "b",
        "explode(array_distinct(array(a, b))) AS prefix",
    )
    while not pairs.isEmpty():
        depth = min(depth + _LEVELS_PER_PASS, KEY_BITS)
        keys = keys.join(
            pairs.selectExpr(*pair_prefix_exprs), ["trie", "prefix"], "semi"
        )
        keys = scratch.table(
            keys.withColumns({"parent": F.col("prefix"), "prefix": _key_prefix(depth)})
        )
        children = scratch.table(keys.groupBy("trie", "parent", "prefix").count())
        for side in "ab":
            side_children = children.selectExpr(
                "trie", f"parent AS {side}", "prefix", f"count AS keys_{side}"
            )
            pairs = (
                pairs.join(side_children, ["trie", side])
                .drop(side)
                .withColumnRenamed("prefix", side)
            )
        pairs = scratch.table(
            pairs.filter(f"a <= b AND bit_count(a ^ b) <= {max_distance}")
        )
        is_small = F.greatest("keys_a", "keys_b") <= max_keys
        members = keys.join(
            pairs.filter(is_small).selectExpr(*pair_prefix_exprs), ["trie", "prefix"]
        )
        yield members.selectExpr("trie", f"{depth} AS depth", "a", "b", "key", "node")
        pairs = pairs.filter(~is_small).select("trie", "a", "b")


def _find_pair_offsets(rows: pa.Table) -> np.ndarray:
    changes = [
        np.diff(rows[name].to_numpy()) != 0 for name in ("trie", "depth", "a", "b")
    ]
    return np.flatnonzero(np.append(True, np.any(changes, axis=0)))


def _rebatch_by_pair(batches: Batches) -> Iterator[pa.Table]:
    """Rebatch sorted rows so that no node pair spans two batches and small pairs are processed together."""
    buffer = None
    for batch in batches:
        buffer = pa.Table.from_batches(
            [*(buffer.to_batches() if buffer is not None else ()), batch]
        )
        if len(buffer) >= _KEYS_PER_WALK and (
            last_offset := _find_pair_offsets(buffer)[-1]
        ):
            yield buffer[:last_offset]
            buffer = buffer[last_offset:]
    if buffer is not None and len(buffer):
        yield buffer


def _link_node_pairs(batches: Batches, max_distance: int) -> Batches:
    for rows in _rebatch_by_pair(batches):
        starts = _find_pair_offsets(rows)
        ends = np.append(starts[1:], len(rows))
        pair_ids = np.repeat(np.arange(len(starts)), ends - starts)
        keys = rows["key"].to_numpy().view(np.uint64)
        order = np.lexsort((keys, pair_ids))
        keys = keys[order]
        nodes = rows["node"].to_numpy()[order]

        suffix_bits = (KEY_BITS - rows["depth"].to_numpy()).astype(np.uint64)
        in_node_a = keys >> suffix_bits == rows["a"].to_numpy().view(np.uint64)
        splits = starts + np.add.reduceat(in_node_a.astype(np.int64), starts)
        roots = np.arange(len(rows))
        pairs = np.stack(
            [starts, splits, np.where(splits == ends, starts, splits), ends]
        )
        for left, right in walk(keys, pairs, int(suffix_bits.max()), max_distance):
            union_edges(roots, left, right)
        non_roots = np.flatnonzero(roots != np.arange(len(rows)))
        yield pa.record_batch({"src": nodes[non_roots], "dst": nodes[roots[non_roots]]})


def walk(
    keys: np.ndarray, pairs: np.ndarray, suffix_bits: int, max_distance: int
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Traverse the given node pairs and yield the indices of key pairs that differ in at most ``max_distance`` bits.

    A node is a sorted range of ``keys`` that are equal except for their lowest ``suffix_bits`` bits.
    Each column of ``pairs`` holds the bounds of two ranges. Pairs are expanded depth first in
    vectorised batches, so memory stays bounded regardless of the number of pairs.
    """
    zero_counts_by_bit: dict[int, np.ndarray] = {}
    stack = [(suffix_bits, pairs)]
    while stack:
        suffix_bits, pairs = stack.pop()
        a_start, a_end, b_start, b_end = pairs
        is_leaf_pair = (a_end - a_start == 1) & (b_end - b_start == 1)
        left = a_start[is_leaf_pair]
        right = b_start[is_leaf_pair]
        is_match = (left != right) & (
            np.bitwise_count(keys[left] ^ keys[right]) <= max_distance
        )
        if is_match.any():
            yield left[is_match], right[is_match]
        if is_leaf_pair.all():
            continue

        suffix_bits -= 1
        if suffix_bits not in zero_counts_by_bit:
            zero_counts_by_bit[suffix_bits] = np.append(
                0, np.cumsum(keys >> suffix_bits & 1 == 0)
            ).astype(np.int32)
        zero_counts = zero_counts_by_bit[suffix_bits]
        a_start, a_end, b_start, b_end = pairs[:, ~is_leaf_pair]
        a_split = a_start + zero_counts[a_end] - zero_counts[a_start]
        b_split = b_start + zero_counts[b_end] - zero_counts[b_start]
        a_children, b_children = ((a_start, a_split), (a_split, a_end)), (
            (b_start, b_split),
            (b_split, b_end),
        )
        pairs = np.concatenate(
            [np.stack([*a, *b]) for a in a_children for b in b_children], axis=1
        )
        pairs = pairs[
            :, (pairs[0] < pairs[1]) & (pairs[2] < pairs[3]) & (pairs[0] <= pairs[2])
        ]
        pairs = pairs[
            :,
            np.bitwise_count((keys[pairs[0]] ^ keys[pairs[2]]) >> suffix_bits)
            <= max_distance,
        ]
        stack += [
            (suffix_bits, pairs[:, start : start + _PAIRS_PER_STEP])
            for start in range(0, pairs.shape[1], _PAIRS_PER_STEP)
        ]
