"""A forest of random-projection spill trees (Dasgupta and Freund, 2008; Liu et al., 2004).

Each node projects unit vectors onto a random direction and splits them at the median. Vectors in a
band around the median spill into both children, so a pair is separated only if the whole band lies
between them. A pair separated in one tree is likely to share a leaf in another.
"""

from __future__ import annotations

import math
from dataclasses import dataclass

import numpy as np

from ringledger.llm.hashing import mix64

_NUM_DIRECTIONS = 1024
_MIN_NODE_SAMPLE = 32
_MIN_TREES = 8
_ROWS_PER_CHUNK = 512


@dataclass(frozen=True)
class ForestSettings:
    """Settings for building a projection forest.

    Tree depth targets about ``leaf_size`` vectors per leaf, and each split sends the fraction ``spill``
    to both children. Trees are added until the fraction ``recall`` of synthetic pairs exactly at the
    similarity threshold share a leaf; more similar pairs have higher recall. Medians are estimated
    from at most ``sample_size`` vectors.
    """

    leaf_size: int = 512
    spill: float = 0.1
    recall: float = 0.995
    sample_size: int = 4096
    seed: int = 0

    def __post_init__(self) -> None:
        if not (
            0 <= self.spill < 1
            and 0 <= self.recall < 1
            and min(self.leaf_size, self.sample_size) >= 1
        ):
            raise ValueError(
                "spill and recall must be from 0 to below 1, and the sizes at least 1"
            )


def normalise_rows(vectors: np.ndarray) -> np.ndarray:
    """L2-normalise each row in double precision, avoiding overflow. Zero rows stay zero."""
    vectors = vectors.astype(np.float64)
    max_abs = np.abs(vectors).max(axis=1, keepdims=True)
    vectors /= np.where(max_abs > 0, max_abs, 1)
    return vectors / np.maximum(np.linalg.norm(vectors, axis=1, keepdims=True), 1)


class ProjectionForest:
    """Spill trees fitted on a small ``sample`` of unit vectors. Model size does not grow with ``population_size``.

    Nodes use binary-heap numbering and select their direction from a shared pool by hash. Nodes with
    enough sample vectors get their own spill band; deeper nodes fall back to that of the whole sample.
    """

    def __init__(
        self,
        sample: np.ndarray,
        population_size: int,
        threshold: float,
        settings: ForestSettings,
    ) -> None:
        rng = np.random.default_rng(settings.seed)
        self._spill = settings.spill
        self._directions = normalise_rows(
            rng.normal(size=(_NUM_DIRECTIONS, sample.shape[1]))
        )
        # Drop near-duplicates first, or a large cluster of them would pull every median into that cluster.
        deduplicated = _drop_near_duplicates(sample, threshold)
        num_leaves = (
            population_size * len(deduplicated) / len(sample) / settings.leaf_size
        )
        self.depth = max(1, math.ceil(math.log(num_leaves, 2 / (1 + settings.spill))))
        projections = self._project(deduplicated)
        self._overall_bands = self._band(projections).T
        fitted_levels = min(
            self.depth, (len(deduplicated) // _MIN_NODE_SAMPLE).bit_length()
        )
        self._bands = np.empty((0, 1 << fitted_levels, 2))

        neighbour_projections = self._project(
            _rotate_randomly(deduplicated, threshold, rng)
        )
        shares_leaf = np.zeros(len(deduplicated), bool)
        while self.trees < _MIN_TREES or shares_leaf.mean() < settings.recall:
            tree = np.array([self.trees])
            self._bands = np.concatenate(
                [self._bands, np.full((1, *self._bands.shape[1:]), np.nan)]
            )
            self._fit_node(projections, np.arange(len(deduplicated)), tree, 1)
            leaf_assignments = (
                self._descend(side, tree)
                for side in (projections, neighbour_projections)
            )
            sample_keys, neighbour_keys = (
                leaf * len(shares_leaf) + row for row, leaf in leaf_assignments
            )
            shares_leaf[
                np.intersect1d(sample_keys, neighbour_keys) % len(shares_leaf)
            ] = True
        self.trial_recall = float(shares_leaf.mean())

    @property
    def trees(self) -> int:
        return len(self._bands)

    def leaves(self, unit_vectors: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the row index and leaf id of every leaf assignment, sorted. Leaf ids are unique across the forest."""
        row, leaf = self._descend(self._project(unit_vectors), np.arange(self.trees))
        order = np.lexsort((leaf, row))
        return row[order], leaf[order]

    def _project(self, unit_vectors: np.ndarray) -> np.ndarray:
        """Project onto all directions, truncating or tiling them if the dimension differs from the sample's."""
        return (
            unit_vectors
            @ self._directions.take(
                np.arange(unit_vectors.shape[1]), axis=1, mode="wrap"
            ).T
        )

    def _band(self, projections: np.ndarray) -> np.ndarray:
        """Return the spill band around each column's median, padded to a minimum width if the variance is low."""
        low, high = np.quantile(
            projections, [(1 - self._spill) / 2, (1 + self._spill) / 2], axis=0
        )
        padding = np.maximum(
            self._spill / math.sqrt(self._directions.shape[1]) - (high - low), 0
        )
        return np.stack([low - padding / 2, high + padding / 2])

    def _direction(self, tree: np.ndarray, node: np.ndarray | int) -> np.ndarray:
        return mix64((tree << self.depth | node).astype(np.uint64)) % _NUM_DIRECTIONS

    def _fit_node(
        self, projections: np.ndarray, rows: np.ndarray, tree: np.ndarray, node: int
    ) -> None:
        if node < self._bands.shape[1] and len(rows) >= _MIN_NODE_SAMPLE:
            values = projections[rows, self._direction(tree, node)]
            low, high = self._bands[tree, node] = self._band(values)
            self._fit_node(projections, rows[values <= high], tree, 2 * node)
            self._fit_node(projections, rows[values >= low], tree, 2 * node + 1)

    def _descend(
        self, projections: np.ndarray, trees: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        row = np.repeat(np.arange(len(projections)), len(trees))
        tree = np.tile(trees, len(projections))
        node = np.ones_like(row)
        for _ in range(self.depth):
            direction = self._direction(tree, node)
            node_bands = self._bands[
                tree, np.where(node < self._bands.shape[1], node, 0)
            ]
            low, high = np.where(
                np.isnan(node_bands), self._overall_bands[direction], node_bands
            ).T
            values = projections[row, direction]
            branch, indices = np.nonzero([values <= high, values >= low])
            row = row[indices]
            tree = tree[indices]
            node = 2 * node[indices] + branch
        return row, (tree - 1 << self.depth) + node


def _drop_near_duplicates(unit_vectors: np.ndarray, threshold: float) -> np.ndarray:
    duplicate_masks = [
        np.tril(
            unit_vectors[start : start + _ROWS_PER_CHUNK] @ unit_vectors.T >= threshold,
            start - 1,
        ).any(axis=1)
        for start in range(0, len(unit_vectors), _ROWS_PER_CHUNK)
    ]
    return unit_vectors[~np.concatenate(duplicate_masks)]


def _rotate_randomly(
    unit_vectors: np.ndarray, cosine: float, rng: np.random.Generator
) -> np.ndarray:
    """Rotate each vector in a random direction so that its cosine similarity to the original is ``cosine``."""
    orthogonal = rng.normal(size=unit_vectors.shape)
    orthogonal = normalise_rows(
        orthogonal
        - (orthogonal * unit_vectors).sum(axis=1, keepdims=True) * unit_vectors
    )
    return normalise_rows(cosine * unit_vectors + math.sqrt(1 - cosine**2) * orthogonal)
