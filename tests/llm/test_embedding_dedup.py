from collections import Counter

import numpy as np
import pytest

from ringledger.llm.embedding_dedup import cluster_embeddings
from ringledger.llm.projection_forest import (
    ProjectionForest,
    ForestSettings,
    normalise_rows,
)
from tests.brute_force import connected_components
from tests.llm.samples import make_df, with_clashing_columns
from tests.rows import collect_multiset

EMBEDDINGS_SCHEMA = "vec_id long, embedding array<double>"


def _make_vectors_at_cosine(
    unit_vectors: np.ndarray, cosine: float, rng: np.random.Generator
) -> np.ndarray:
    noise = rng.normal(size=unit_vectors.shape)
    return cosine * unit_vectors + np.sqrt(1 - cosine**2) * normalise_rows(
        noise - np.sum(noise * unit_vectors, axis=1)[:, None] * unit_vectors
    )


@pytest.mark.parametrize(
    ("offset", "population"),
    [(0, 3000), (1, 3000), (0, 10**7)],
    ids=["round", "cone", "deep"],
)
def test_forest_has_high_recall_at_threshold_with_small_leaves(offset, population):
    rng = np.random.default_rng(1)
    sample, held_out = (
        normalise_rows(rng.normal(offset, 1, (count, 48))) for count in (1000, 1000)
    )
    forest = ProjectionForest(sample, population, 0.9, ForestSettings(leaf_size=64))
    held_out_leaves, neighbour_leaves = (
        set(zip(*forest.leaves(vectors)))
        for vectors in (held_out, _make_vectors_at_cosine(held_out, 0.9, rng))
    )

    assert len({row for row, _ in held_out_leaves & neighbour_leaves}) >= 0.97 * len(
        held_out
    )
    assert max(Counter(leaf for _, leaf in held_out_leaves).values()) < 0.1 * len(
        held_out
    )


@pytest.mark.usefixtures("as_if_large")
def test_link_counts_and_clusters_match_brute_force(spark):
    rng = np.random.default_rng(2)
    base = normalise_rows(rng.normal(size=(400, 32)))
    dense_cluster = _make_vectors_at_cosine(
        np.repeat(base[:1], 300, axis=0), 0.995, rng
    )
    chain = [base[1:2]]
    for _ in range(12):
        chain.append(_make_vectors_at_cosine(chain[-1], 0.94, rng))
    above_threshold = _make_vectors_at_cosine(base[2:60], 0.96, rng)
    below_threshold = _make_vectors_at_cosine(base[60:120], 0.8999, rng)
    vectors = np.concatenate(
        [
            base,
            dense_cluster,
            dense_cluster[:20],
            *chain,
            above_threshold,
            above_threshold[:5],
            below_threshold,
        ]
    )

    adjacency = (vectors @ vectors.T >= 0.9) & ~np.eye(len(vectors), dtype=bool)
    cluster_ids = {
        member: min(group)
        for group in connected_components(np.argwhere(adjacency).tolist())
        for member in group
    }
    expected = Counter(
        (n, adjacency[n].sum(), cluster_ids.get(n, n), cluster_ids.get(n, n) == n)
        for n in range(len(vectors))
    )
    embeddings_df = make_df(spark, EMBEDDINGS_SCHEMA, enumerate(vectors.tolist()))
    assert (
        collect_multiset(
            cluster_embeddings(
                embeddings_df, settings=ForestSettings(leaf_size=32), tile_size=100
            )
        )
        == expected
    )


def test_cluster_too_loose_for_bulk_counting_is_compared_in_tiles(spark):
    rng = np.random.default_rng(3)
    centre = np.repeat(normalise_rows(rng.normal(size=(1, 16))), 150, axis=0)
    vectors = np.concatenate(
        [_make_vectors_at_cosine(centre, cosine, rng) for cosine in (0.999, 0.96)]
    )
    link_counts = ((vectors @ vectors.T >= 0.9).sum(axis=1) - 1).tolist()
    # Spill nearly every vector to both sides of each split so that no pair is missed.
    settings = ForestSettings(spill=0.99)
    clusters_df = cluster_embeddings(
        make_df(spark, EMBEDDINGS_SCHEMA, enumerate(vectors.tolist())),
        settings=settings,
        tile_size=60,
    )
    assert min(link_counts) < len(vectors) - 1 and collect_multiset(
        clusters_df, "vec_id", "n_links"
    ) == Counter(enumerate(link_counts))


def test_handles_edge_case_vectors(spark):
    invalid_vectors = [
        None,
        [],
        *[[0.0, -0.0]] * 2,
        *([1.0, value] for value in (None, np.nan, np.inf, -np.inf)),
    ]
    rows = [
        *enumerate(invalid_vectors),
        (10, [1e300, 1e299]),
        (11, [1e-300, 1e-301]),
        (None, [1.0, 0.0]),
        *[(12, [-1.0, 0.0])] * 2,
        (13, [1.0, 0.0, 0.0]),
        (14, [2.0, 0.1, 0.0]),
        (15, [1.0]),
    ]
    assert collect_multiset(
        cluster_embeddings(
            with_clashing_columns(make_df(spark, EMBEDDINGS_SCHEMA, rows))
        )
    ) == Counter(
        [
            *((n, 0, n, True) for n in range(len(invalid_vectors))),
            (10, 2, 10, True),
            (11, 2, 10, False),
            (None, 2, 10, False),
            *[(12, 1, 12, True)] * 2,
            (13, 1, 13, True),
            (14, 1, 13, False),
            (15, 0, 15, True),
        ]
    )


def test_handles_empty_input(spark):
    assert cluster_embeddings(make_df(spark, EMBEDDINGS_SCHEMA)).collect() == []
