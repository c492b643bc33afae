"""Graph algorithms over an edge list with the columns ``src`` and ``dst``.

Each iteration is a join and an aggregation, materialised as a table in shared storage. The iteration
count is logarithmic in the length of the longest path, or for PageRank in the required precision.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ringledger.operators.equations import solve_by_sweeps
from ringledger.sources.workspace import ScratchSpace, materialise


def _relabel_nodes(df: DataFrame, labels: DataFrame, *columns: str) -> DataFrame:
    """Replace the nodes in ``columns`` with their ``component`` from ``labels``, keeping unmatched nodes as is."""
    for column in columns:
        lookup = labels.selectExpr(f"node AS {column}", "component AS _label")
        df = (
            df.join(lookup, column, "left")
            .withColumn(column, F.coalesce("_label", column))
            .drop("_label")
        )
    return df


def _select_min_hash_labels(candidates: DataFrame, seed: int) -> DataFrame:
    """Label each node with the ``a`` or ``b`` candidate that has the smallest hash across its incident edges."""
    min_label_expr = f"IF(xxhash64(a, {seed}) <= xxhash64(b, {seed}), a, b) AS offer"
    per_node = candidates.selectExpr(
        "explode(array(src, dst)) AS node", min_label_expr
    ).groupBy("node")
    return per_node.agg(F.expr(f"min_by(offer, xxhash64(offer, {seed})) AS component"))


def connected_components(edges: DataFrame) -> DataFrame:
    """Return each ``node`` that has an edge to another node, with a representative node as its ``component``.

    Uses randomised contraction (Bögeholz, Brand and Todor, 2020), which shrinks any graph by a
    constant fraction per iteration. Every node merges into the node with the smallest hash within
    two hops, so a star of any size is contracted in one iteration.
    """
    with ScratchSpace(edges.sparkSession) as scratch:
        remaining = scratch.table(edges.filter("src <> dst").select("src", "dst"))
        mappings = []
        while not remaining.isEmpty():
            seed = len(mappings)
            candidates = remaining.selectExpr("src", "dst", "src AS a", "dst AS b")
            one_hop = scratch.table(_select_min_hash_labels(candidates, seed))
            mappings.append(
                scratch.advance(
                    one_hop,
                    _select_min_hash_labels(
                        _relabel_nodes(candidates, one_hop, "a", "b"), seed
                    ),
                )
            )
            contracted = _relabel_nodes(remaining, mappings[-1], "src", "dst").filter(
                "src <> dst"
            )
            canonical_edges = contracted.selectExpr(
                "least(src, dst) AS src", "greatest(src, dst) AS dst"
            )
            remaining = scratch.advance(remaining, canonical_edges.distinct())

        # Later mappings are smaller, so composing them in reverse order keeps most joins small.
        labels = mappings.pop() if mappings else remaining.toDF("node", "component")
        for mapping in reversed(mappings):
            labels = _relabel_nodes(mapping, labels, "component")
        return materialise(labels.select("node", "component"))


def shortest_paths(edges: DataFrame) -> DataFrame:
    """Return every ``src`` and ``dst`` pair connected by one or more edges, with the minimum number of ``hops``.

    Uses path doubling: once all shortest paths up to length n are known, every longer one up to 2n
    starts with a shortest path of exactly length n. Extending only those avoids a full self-join.
    """
    with ScratchSpace(edges.sparkSession) as scratch:
        paths = scratch.table(
            edges.select("src", "dst").distinct().withColumn("hops", F.lit(1))
        )
        max_hops = 1
        while True:
            frontier = paths.filter(F.col("hops") == max_hops).selectExpr(
                "src AS origin", "dst AS src"
            )
            if frontier.isEmpty():
                return materialise(paths)
            extended = frontier.join(paths, "src").selectExpr(
                "origin AS src", "dst", f"hops + {max_hops} AS hops"
            )
            shortest = (
                paths.union(extended)
                .groupBy("src", "dst")
                .agg(F.min("hops").alias("hops"))
            )
            paths = scratch.advance(paths, shortest)
            max_hops *= 2


def page_rank(edges: DataFrame, damping: float = 0.85) -> DataFrame:
    """Compute weighted PageRank over distinct edges with a ``weight`` column.

    Returns each ``node`` with its ``out_weight``, ``in_weight`` and ``score``. The rank of dangling
    nodes (no outgoing edges) is redistributed uniformly. That scales every score by the same factor,
    so it is omitted from the equations and recovered by normalising the scores to sum to 1.
    """
    with ScratchSpace(edges.sparkSession) as scratch:
        edges = scratch.table(edges)
        endpoints = edges.selectExpr(
            "stack(2, src, weight, 0 * weight, dst, 0 * weight, weight) AS (node, sent, received)"
        )
        weight_sums = (
            F.sum("sent").alias("out_weight"),
            F.sum("received").alias("in_weight"),
        )
        nodes = materialise(endpoints.groupBy("node").agg(*weight_sums))
        transitions = edges.join(nodes.withColumnRenamed("node", "src"), "src").select(
            F.col("dst").alias("node"),
            F.col("src").alias("source"),
            (damping * F.col("weight") / F.col("out_weight")).alias("weight"),
        )
        raw_scores = solve_by_sweeps(
            nodes.select("node", F.lit(1.0).alias("value")),
            transitions,
            guess=1 / (1 - damping),
        )
    total_score = raw_scores.agg(F.sum("value")).first()[0]
    return nodes.join(
        raw_scores.select("node", (F.col("value") / F.lit(total_score)).alias("score")),
        "node",
    )
