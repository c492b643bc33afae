"""Brute-force reference implementations for logic that cannot be expressed in SQL."""

from __future__ import annotations

import math
from collections.abc import Iterable, Sequence

import numpy as np


def connected_components(edges: Iterable[Sequence]) -> set[frozenset]:
    """Return the connected components of a graph whose edges may list any number of nodes."""
    component_by_node: dict[object, set] = {}
    for edge in edges:
        merged = set(edge).union(*(component_by_node.get(node, ()) for node in edge))
        component_by_node.update(dict.fromkeys(merged, merged))
    return {
        frozenset(component)
        for component in {
            id(component): component for component in component_by_node.values()
        }.values()
    }


def page_rank(edges: Sequence[tuple], damping: float = 0.85) -> dict:
    nodes = sorted({node for edge in edges for node in edge[:2]})
    weights = np.zeros((len(nodes), len(nodes)))
    for source, target, weight in edges:
        weights[nodes.index(source), nodes.index(target)] += weight
    weights[weights.sum(axis=1) == 0] = 1
    transition_matrix = weights / weights.sum(axis=1, keepdims=True)
    scores = np.linalg.solve(
        np.eye(len(nodes)) - damping * transition_matrix.T,
        np.full(len(nodes), (1 - damping) / len(nodes)),
    )
    return dict(zip(nodes, scores, strict=True))


def erlang_staffing(
    load: float,
    mean_handle_time: float,
    target_level: float = 0.8,
    threshold_seconds: float = 20,
) -> tuple[int, float]:
    """Return the minimum operator count that meets ``target_level``, and the service level it achieves.

    Uses the textbook Erlang C sum, with each term scaled by exp(-load) to avoid overflow.
    """

    def poisson_pmf(k: int) -> float:
        return math.exp(k * math.log(load) - math.lgamma(k + 1) - load)

    num_operators = math.floor(load) + 1
    partial_sum = math.fsum(poisson_pmf(k) for k in range(num_operators))
    while True:
        queueing_term = (
            poisson_pmf(num_operators) * num_operators / (num_operators - load)
        )
        service_level = 1 - queueing_term / (partial_sum + queueing_term) * math.exp(
            -(num_operators - load) * threshold_seconds / mean_handle_time
        )
        if service_level >= target_level:
            return num_operators, service_level
        partial_sum += poisson_pmf(num_operators)
        num_operators += 1


def area_under_roc(labels: np.ndarray, scores: np.ndarray) -> float:
    pairwise_diffs = scores[labels == 1][:, None] - scores[labels == 0][None, :]
    return float((np.sign(pairwise_diffs).mean() + 1) / 2)


def best_k_means_cost(points: np.ndarray, num_clusters: int, runs: int) -> float:
    rng = np.random.default_rng(0)
    best_cost = math.inf
    for _ in range(runs):
        centroids = points[rng.choice(len(points), num_clusters, replace=False)]
        for _ in range(100):
            squared_distances = ((points[:, None] - centroids[None]) ** 2).sum(axis=2)
            assignments = squared_distances.argmin(axis=1)
            centroids = np.array(
                [
                    points[assignments == cluster].mean(axis=0)
                    for cluster in np.unique(assignments)
                ]
            )
        best_cost = min(best_cost, squared_distances.min(axis=1).sum())
    return best_cost


def strict_csv_fields(line: str) -> list[str] | None:
    """Parse a CSV line character by character; return its fields, or ``None`` if it has a stray quote."""
    fields, state = [""], "start"
    for character in line:
        if character == "," and state != "quoted":
            fields.append("")
            state = "start"
        elif character == '"' and state != "plain":
            fields[-1] += '"' if state == "closed" else ""
            state = "closed" if state == "quoted" else "quoted"
        elif character == '"' or state == "closed":
            return None
        else:
            fields[-1] += character
            state = "quoted" if state == "quoted" else "plain"
    return None if state == "quoted" else fields
