"""Embedding deduplication: bucket vectors with a projection forest, compare within leaves, and cluster the matches."""

from __future__ import annotations

import math
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ringledger.llm import tasks
from ringledger.llm.groups import union_edges, with_component_minimum
from ringledger.llm.lookups import prepare_lookup_table
from ringledger.llm.projection_forest import (
    ProjectionForest,
    ForestSettings,
    normalise_rows,
)
from ringledger.llm.sampling import sample_by_hash
from ringledger.llm.tasks import Batches
from ringledger.sources.workspace import ScratchSpace, materialise

TILE_SIZE = 2048

_LEAF_KEY = ["width", "leaf"]
_LINKS_SCHEMA = "node long, links long, root long"
_ROWS_PER_CHUNK = 512
_ROUNDING_TOLERANCE = 1e-12


def cluster_embeddings(
    embeddings: DataFrame,
    threshold: float = 0.9,
    settings: ForestSettings | None = None,
    tile_size: int = TILE_SIZE,
) -> DataFrame:
    """Cluster rows by linking embeddings that share a leaf and have a cosine similarity of at least ``threshold``.

    Reads ``vec_id`` and ``embedding``, and returns one row per input row: ``vec_id``, ``n_links``
    (the number of other rows directly linked to it), ``component_id`` (the smallest id in its
    connected component) and ``kept`` (whether that id is its own). Similarities are computed exactly,
    in double precision, so there are no false positives; ``settings`` controls recall.

    Pairs are never shuffled: each task emits link counts and one edge per vector, and a pair is
    counted only in the first leaf that contains both vectors. Identical vectors are deduplicated
    before routing. In leaves with more than ``tile_size`` vectors, links within a dense cluster are
    counted without pairwise comparison. All other pairs are compared exhaustively, in tiles
    distributed across tasks.

    Vectors that are null, empty or zero, or have a null or non-finite component, are never linked.
    Neither are vectors of different dimensions. Duplicate rows link to each other. A row with a null
    id is linked as usual, but never supplies a ``component_id`` and is never kept. Empty input
    returns no rows. Other columns are ignored.
    """
    if not 0 < threshold <= 1 or tile_size < 1:
        raise ValueError(
            "the threshold must be above 0 and at most 1, and a tile must hold a vector"
        )
    is_float32 = (
        dict(embeddings.select("embedding").dtypes)["embedding"] == "array<float>"
    )
    vector = F.col("embedding").cast("array<float>" if is_float32 else "array<double>")
    hashed = embeddings.select(
        "vec_id", vector.alias("vector"), _hash_vector(vector).alias("digest")
    )

    with ScratchSpace(embeddings.sparkSession) as scratch:
        agg_exprs = (
            F.first("vector").alias("vector"),
            F.count("*").alias("copies"),
            F.min("vec_id").alias("first_id"),
        )
        distinct = hashed.filter("digest IS NOT NULL").groupBy("digest").agg(*agg_exprs)
        nodes = scratch.table(
            distinct.withColumn("node", F.monotonically_increasing_id())
        )
        nodes = nodes.withColumn("width", F.size("vector"))
        links = scratch.table(
            _find_links(
                nodes, threshold, settings or ForestSettings(), tile_size, scratch
            )
        )
        edges = links.selectExpr("node AS src", "root AS dst").distinct()
        clustered = with_component_minimum(
            nodes.drop("vector"), edges, "first_id", "least_id", scratch
        )
        clustered = clustered.join(
            links.groupBy("node").agg(F.sum("links").alias("links")), "node", "left"
        )
        assignments = clustered.selectExpr(
            "digest", "copies - 1 + coalesce(links, 0) AS n_links", "least_id"
        )
        assignments = materialise(assignments.filter("n_links > 0"))

    component_id = F.coalesce("least_id", "vec_id")
    return hashed.join(assignments, "digest", "left").select(
        "vec_id",
        F.coalesce("n_links", F.lit(0)).alias("n_links"),
        component_id.alias("component_id"),
        F.coalesce(F.col("vec_id") == component_id, F.lit(False)).alias("kept"),
    )


def _hash_vector(vector: Column) -> Column:
    """Return a 128-bit hash of the vector, or null if it cannot be normalised."""
    max_abs = F.greatest(F.abs(F.array_max(vector)), F.abs(F.array_min(vector)))
    is_valid = (
        (max_abs > 0)
        & (max_abs < float("inf"))
        & ~F.exists(vector, lambda value: value.isNull())
    )
    return F.when(
        is_valid,
        F.concat_ws(" ", *(F.hex(F.xxhash64(F.lit(seed), vector)) for seed in (0, 1))),
    )


def _to_unit_matrix(vectors: pa.Array | pa.ChunkedArray) -> np.ndarray:
    return normalise_rows(pc.list_flatten(vectors).to_numpy().reshape(len(vectors), -1))


def _split_by_dimension(batches: Batches) -> Batches:
    for batch in batches:
        for dim in pc.unique(batch["width"]):
            group = batch.filter(pc.equal(batch["width"], dim))
            yield from (
                group[start : start + _ROWS_PER_CHUNK]
                for start in range(0, len(group), _ROWS_PER_CHUNK)
            )


def _fit_forest(
    nodes: DataFrame, threshold: float, settings: ForestSettings
) -> ProjectionForest | None:
    """Fit a forest on a sample of the vectors with the most common dimension. Return None if there are no vectors."""
    top_dim = nodes.groupBy("width").count().orderBy(F.desc("count"), "width").first()
    if top_dim is None:
        return None
    sample = sample_by_hash(
        nodes.filter(F.col("width") == top_dim.width),
        F.xxhash64("digest"),
        settings.sample_size,
    )
    return ProjectionForest(
        _to_unit_matrix(sample.select("vector").toArrow()["vector"]),
        top_dim["count"],
        threshold,
        settings,
    )


def _route_to_leaves(forest: Broadcast, batches: Batches) -> Batches:
    for chunk in _split_by_dimension(batches):
        row_indices, leaf_ids = forest.value.leaves(_to_unit_matrix(chunk["vector"]))
        offsets = np.searchsorted(row_indices, np.arange(len(chunk) + 1)).astype(
            np.int32
        )
        yield chunk.append_column("leaves", pa.ListArray.from_arrays(offsets, leaf_ids))


def _assign_leaves(nodes: DataFrame, forest: Broadcast) -> DataFrame:
    """Return one row per vector and assigned ``leaf``, with the vector's preceding leaves in ``earlier``."""
    routed = tasks.map_batches(
        nodes,
        partial(_route_to_leaves, forest),
        f"{tasks.columns_to_ddl(nodes, '*')}, leaves array<long>",
    )
    exploded = routed.select("*", F.posexplode("leaves").alias("place", "leaf"))
    return exploded.withColumn("earlier", F.slice("leaves", 1, F.col("place"))).drop(
        "leaves", "place"
    )


def _find_links(
    nodes: DataFrame,
    threshold: float,
    settings: ForestSettings,
    tile_size: int,
    scratch: ScratchSpace,
) -> DataFrame:
    """Return each linked ``node`` with its count of new ``links`` and its local ``root``, per tile or dense cluster."""
    spark = nodes.sparkSession
    if (fitted_forest := _fit_forest(nodes, threshold, settings)) is None:
        return spark.createDataFrame([], _LINKS_SCHEMA)
    forest = spark.sparkContext.broadcast(fitted_forest)
    pivot = F.min_by("node", F.xxhash64("digest")).alias("pivot")
    leaf_sizes = (
        _assign_leaves(nodes, forest)
        .groupBy(*_LEAF_KEY)
        .agg(F.count("*").alias("size"), pivot)
    )
    large_leaves = scratch.table(leaf_sizes.filter(F.col("size") > tile_size))

    nodes = nodes.select("node", "copies", "width", "vector")
    if large_leaves.isEmpty():
        single_tile_exprs = (
            "CAST(NULL AS LONG) AS crowd",
            "0 AS block",
            "0 AS low",
            "0 AS high",
        )
        return _compare_tiles(
            _assign_leaves(nodes, forest).selectExpr("*", *single_tile_exprs), threshold
        )

    clusters = scratch.table(
        _find_dense_clusters(nodes, forest, large_leaves, threshold)
    )
    cluster_sizes = scratch.table(
        clusters.groupBy("crowd").agg(F.sum("copies").alias("total"))
    )
    cluster_links = clusters.join(cluster_sizes, "crowd").selectExpr(
        "node", "total - copies AS links", "crowd AS root"
    )
    leaf_members = _assign_leaves(
        scratch.table(nodes.join(clusters.drop("copies"), "node", "left")), forest
    )
    return cluster_links.union(
        _compare_tiles(_assign_tiles(leaf_members, large_leaves, tile_size), threshold)
    )


def _find_dense_clusters(
    nodes: DataFrame, forest: Broadcast, large_leaves: DataFrame, threshold: float
) -> DataFrame:
    """Assign a dense cluster id (``crowd``) to each vector within half the threshold angle of one of its leaves' pivots.

    By the triangle inequality, any two vectors in a cluster are then within the threshold angle.
    Pivots are sampled at random from large leaves, so a pivot is most likely one of the near
    duplicates that made its leaf large.
    """
    min_cosine = math.cos(math.acos(threshold) / 2) + _ROUNDING_TOLERANCE

    def filter_near_pivot(batches: Batches) -> Batches:
        for chunk in _split_by_dimension(batches):
            cosines = (
                _to_unit_matrix(chunk["vector"]) * _to_unit_matrix(chunk["centre"])
            ).sum(axis=1)
            yield chunk.select(["node", "copies", "pivot"]).filter(
                pa.array(cosines >= min_cosine)
            )

    pivots = prepare_lookup_table(
        large_leaves.join(
            nodes.selectExpr("node AS pivot", "vector AS centre"), "pivot"
        )
    )
    candidates = _assign_leaves(nodes, forest).drop("earlier").join(pivots, _LEAF_KEY)
    matches = tasks.map_batches(
        candidates, filter_near_pivot, "node long, copies long, pivot long"
    )
    return matches.groupBy("node", "copies").agg(F.min("pivot").alias("crowd"))


def _assign_tiles(
    leaf_members: DataFrame, large_leaves: DataFrame, tile_size: int
) -> DataFrame:
    """Hash-partition each large leaf into blocks and replicate rows to one tile (``low``, ``high``) per block pair.

    The leaf's largest dense cluster takes the last blocks, which need not be compared with each other.
    """
    cluster_sizes = (
        leaf_members.join(large_leaves, _LEAF_KEY)
        .groupBy(*_LEAF_KEY, "size", "crowd")
        .agg(F.count("crowd").alias("members"))
    )
    largest_clusters = cluster_sizes.groupBy(*_LEAF_KEY, "size").agg(
        F.expr("max(struct(members, crowd)) AS greatest")
    )
    layouts = largest_clusters.selectExpr(
        *_LEAF_KEY,
        "greatest.crowd AS main_crowd",
        f"ceil(greatest.members / {tile_size}) AS crowd_blocks",
        f"ceil((size - greatest.members) / {tile_size}) AS blocks",
    )
    with_layout = leaf_members.join(
        prepare_lookup_table(layouts), _LEAF_KEY, "left"
    ).fillna({"crowd_blocks": 0, "blocks": 1})
    tiled = with_layout.filter("blocks > 0").selectExpr(
        *leaf_members.columns,
        "IF(crowd = main_crowd, blocks + pmod(xxhash64(node), crowd_blocks), pmod(xxhash64(node), blocks)) AS block",
        "explode(sequence(0, blocks - 1 + IF(crowd = main_crowd, 0, crowd_blocks))) AS other",
    )
    return tiled.withColumns(
        {"low": F.least("block", "other"), "high": F.greatest("block", "other")}
    ).drop("other")


def _compare_tiles(tiled: DataFrame, threshold: float) -> DataFrame:
    return tiled.groupBy(*_LEAF_KEY, "low", "high").applyInArrow(
        lambda tile: _compare_tile(tile, threshold), _LINKS_SCHEMA
    )


class _EarlierLeafIndex:
    """Index of the earlier leaves of each row in a tile, used to avoid counting a pair twice."""

    def __init__(self, leaf_lists: pa.ChunkedArray) -> None:
        self._counts = pc.list_value_length(leaf_lists).to_numpy()
        self._starts = np.cumsum(self._counts) - self._counts
        self._leaves = pc.list_flatten(leaf_lists).to_numpy()
        self._visits = self._leaves * len(leaf_lists) + np.repeat(
            np.arange(len(leaf_lists)), self._counts
        )

    def have_met(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        shares_leaf = np.zeros(len(left), bool)
        pending, position = np.arange(len(left)), 0
        while len(
            pending := pending[
                ~shares_leaf[pending] & (self._counts[left[pending]] > position)
            ]
        ):
            leaf = self._leaves[self._starts[left[pending]] + position]
            shares_leaf[pending] = np.isin(
                leaf * len(self._counts) + right[pending], self._visits
            )
            position += 1
        return shares_leaf


def _compare_tile(tile: pa.Table, threshold: float) -> pa.Table:
    unit_vectors = _to_unit_matrix(tile["vector"])
    copies = tile["copies"].to_numpy()
    nodes = tile["node"].to_numpy()
    low_rows, high_rows = (
        np.flatnonzero(pc.equal(tile["block"], tile[side]).to_numpy())
        for side in ("low", "high")
    )
    is_diagonal = tile["low"][0] == tile["high"][0]
    earlier_leaves = _EarlierLeafIndex(tile["earlier"])
    high_vectors = unit_vectors[high_rows].T
    cluster_ids = pc.coalesce(
        tile["crowd"], pa.array(-1 - np.arange(len(tile)))
    ).to_numpy()
    link_counts = np.zeros(len(tile), np.int64)
    roots = np.arange(len(tile))
    for start in range(0, len(low_rows), _ROWS_PER_CHUNK):
        chunk = low_rows[start : start + _ROWS_PER_CHUNK]
        is_match = (unit_vectors[chunk] @ high_vectors >= threshold) & (
            cluster_ids[chunk, None] != cluster_ids[high_rows]
        )
        left, right = np.nonzero(
            np.triu(is_match, start + 1) if is_diagonal else is_match
        )
        left, right = chunk[left], high_rows[right]
        is_new = ~earlier_leaves.have_met(left, right)
        left, right = left[is_new], right[is_new]
        np.add.at(link_counts, left, copies[right])
        np.add.at(link_counts, right, copies[left])
        union_edges(roots, left, right)
    is_linked = link_counts > 0
    return pa.table(
        {
            "node": nodes[is_linked],
            "links": link_counts[is_linked],
            "root": nodes[roots[is_linked]],
        }
    )
