import random
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from ringledger.operators import graphs, intervals
from ringledger.operators.equations import solve_by_substitution, solve_by_sweeps
from ringledger.operators.joins import salted_join, join_null_safe, bloom_prefilter
from ringledger.operators.ranking import preview, rank_descending
from ringledger.schemas import DOUBLE, INT, LONG, TEXT, columns
from ringledger.session import session_settings
from ringledger.sources import workspace
from tests.brute_force import connected_components, page_rank
from tests.rows import collect_multiset, list_data_files, collect_by_key, table

EDGES_SCHEMA = columns(src=INT, dst=INT, weight=LONG)


@pytest.fixture(scope="module")
def spans():
    rng = random.Random(2)
    starts = [rng.randrange(200) for _ in range(120)]
    return [
        (n, rng.choice("aaab"), start, start + rng.randint(1, 8))
        for n, start in enumerate(starts)
    ]


@pytest.mark.usefixtures("eager_slicing")
def test_overlap_counts_and_union_length_match_brute_force(spark, spans):
    df = table(spark, columns(id=INT, key=TEXT, start=INT, stop=INT), *spans)
    expected_overlaps = {
        n: sum(k == key and a < stop and start < b for _, k, a, b in spans) - 1
        for n, key, start, stop in spans
    }
    assert (
        collect_by_key(
            intervals.count_overlaps(df, ["key"], "start", "stop", "others"),
            "id",
            "others",
        )
        == expected_overlaps
    )

    expected_lengths = Counter(
        key
        for key, _ in {
            (key, point)
            for _, key, start, stop in spans
            for point in range(start, stop)
        }
    )
    uncovered = intervals.with_uncovered_length(df, ["key"], "start", "stop", "new")
    assert (
        collect_by_key(
            uncovered.groupBy("key").agg(F.sum("new").alias("union")), "key", "union"
        )
        == expected_lengths
    )


def test_flatten_preserves_overlap_depth_at_every_point(spark, spans):
    df = table(
        spark,
        columns(id=INT, key=TEXT, valid_from=INT, valid_to=INT),
        *spans,
        (0, "a", 50, 10),
        (0, "a"),
    )
    segments = (
        intervals.flatten(df, ["key"], F.lit(1), depth=F.lit(True))
        .filter("depth > 0")
        .collect()
    )
    actual = [
        ((row.key, point), row.depth)
        for row in segments
        for point in range(row.valid_from, row.valid_to + 1)
    ]
    expected = Counter(
        (key, point)
        for _, key, first, last in spans
        for point in range(first, last + 1)
    )
    assert sorted(actual) == sorted(expected.items())


def test_connected_components_handle_long_chain_hub_and_self_loop(spark):
    edges = (
        [(n, n + 1) for n in range(40)]
        + [(100, n) for n in range(101, 160)]
        + [(200, 200), (301, 300), (300, 301)]
    )
    labels = collect_by_key(
        graphs.connected_components(table(spark, EDGES_SCHEMA, *edges)),
        "node",
        "component",
    )
    actual = {
        frozenset(node for node in labels if labels[node] == label)
        for label in labels.values()
    }
    assert actual == {
        component for component in connected_components(edges) if len(component) > 1
    }


def test_shortest_paths_handle_shortcuts_and_cycles(spark):
    edges = [(n, n + 1) for n in range(9)] + [(9, 3), (0, 5), (0, 5), (20, 20)]
    hops = {edge: 1 for edge in edges}
    for length in range(2, 12):
        for (origin, via), distance in list(hops.items()):
            for source, target in edges:
                if source == via and distance == length - 1:
                    hops.setdefault((origin, target), length)
    assert collect_multiset(
        graphs.shortest_paths(table(spark, EDGES_SCHEMA, *edges))
    ) == Counter((*pair, n) for pair, n in hops.items())


def test_page_rank_handles_dangling_node_and_isolated_cycle(spark):
    edges = [
        (0, 1, 3),
        (0, 2, 1),
        (1, 2, 1),
        (2, 0, 2),
        (2, 3, 1),
        (4, 5, 1),
        (5, 4, 7),
        (6, 0, 1),
    ]
    scores = collect_by_key(
        graphs.page_rank(table(spark, EDGES_SCHEMA, *edges)), "node", "score"
    )
    assert scores == pytest.approx(page_rank(edges), rel=1e-9)


def test_graph_algorithms_accept_an_empty_graph(spark):
    for algorithm in (
        graphs.connected_components,
        graphs.shortest_paths,
        graphs.page_rank,
    ):
        assert algorithm(table(spark, EDGES_SCHEMA)).collect() == []


def _solve_with_reference(
    spark, solver, constants: dict, weights: list
) -> tuple[dict, dict]:
    """Return the ``solver`` result for a linear system and the positive values of its direct NumPy solution."""
    matrix = np.eye(1 + max(node for node, _, _ in weights))
    for node, source, weight in weights:
        matrix[node, source] -= weight
    reference = np.linalg.solve(
        matrix, [constants.get(node, 0) for node in range(len(matrix))]
    )
    solution_df = solver(
        table(spark, columns(node=INT, value=DOUBLE), *constants.items()),
        table(spark, columns(node=INT, source=INT, weight=DOUBLE), *weights),
    )
    return collect_by_key(solution_df, "node", "value"), {
        node: value for node, value in enumerate(reference) if value > 0
    }


def test_substitution_solves_near_singular_hub_and_spoke_system(spark):
    spokes = range(5, 45)
    weights = [
        (0, 1, 0.49999),
        (1, 0, 0.99999),
        (2, 0, 0.5),
        (2, 2, 0.05),
        (3, 4, 0.5),
        (4, 3, 0.5),
    ]
    weights += [
        *((0, spoke, 0.5 / len(spokes)) for spoke in spokes),
        *((spoke, 0, 0.99999) for spoke in spokes),
    ]
    actual, expected = _solve_with_reference(
        spark, solve_by_substitution, {0: 0.00001, 3: 0.0}, weights
    )
    assert actual == pytest.approx(expected, rel=1e-9) and 3 not in actual


def test_sweeps_converge_within_tolerance_and_delete_intermediate_tables(
    spark, tmp_path, monkeypatch
):
    table_counts = []
    original_advance = workspace.ScratchSpace.advance

    def spy_advance(self, previous, df):
        table_counts.append(len({file.parent for file in list_data_files(tmp_path)}))
        return original_advance(self, previous, df)

    monkeypatch.setattr(workspace.ScratchSpace, "advance", spy_advance)
    monkeypatch.setattr(workspace, "shared_folder", lambda _: str(tmp_path))
    weights = [(0, 1, 0.5), (1, 0, 0.4), (2, 0, 0.1), (2, 2, 0.05)]
    actual, expected = _solve_with_reference(
        spark, solve_by_sweeps, {0: 1000.0, 1: 0.001, 2: 1.0}, weights
    )

    assert actual == pytest.approx(expected, rel=1e-9)
    assert (
        len(table_counts) > 3
        and max(table_counts) == 2
        and len({file.parent for file in list_data_files(tmp_path)}) == 1
    )


def test_bloom_prefilter_keeps_all_matches_with_few_false_positives(spark):
    filtered_ids = {
        row.id
        for row in bloom_prefilter(
            spark.range(200_000), spark.range(0, 400_000, 100), "id"
        ).collect()
    }
    assert filtered_ids >= set(range(0, 200_000, 100)) and len(filtered_ids) < 2100


def test_salted_join_spreads_skewed_key_across_partitions(spark):
    left = spark.range(300).selectExpr("least(id, 2) AS key", "id AS a")
    right = spark.range(20).selectExpr("least(id, 2) AS key", "id AS b")
    with session_settings(
        spark, {"spark.sql.shuffle.partitions": "16"}
    ), workspace.ScratchSpace(spark) as scratch:
        pairs = (
            salted_join(left, right, ["key"], 10, scratch)
            .withColumn("task", F.spark_partition_id())
            .collect()
        )
    assert Counter(pair[:3] for pair in pairs) == collect_multiset(
        left.join(right, "key")
    )
    assert max(Counter(pair.task for pair in pairs).values()) < len(pairs) / 3


def test_null_safe_full_join_matches_null_keys(spark):
    left = table(spark, columns(key=INT, a=TEXT), (None, "a0"), (1, "a1"))
    right = table(spark, columns(key=INT, b=TEXT), (None, "b0"), (2, "b2"))
    joined = join_null_safe(left, right, ["key"], "full")
    assert collect_multiset(joined) == Counter(
        [(None, "a0", "b0"), (1, "a1", None), (2, None, "b2")]
    )


def test_tied_counts_share_a_rank(spark):
    df = table(
        spark,
        columns(name=TEXT, week=INT, n=INT),
        ("a", 1, 5),
        ("b", 1, 5),
        ("c", 1, 2),
        ("d", None, 0),
    )
    assert collect_by_key(
        rank_descending(df, ["week"], "n", "rank"), "name", "rank"
    ) == {"a": 1, "b": 1, "c": 3, "d": 1}
    assert [
        row.name for row in preview(df, order_by=["week", "n", "name"]).collect()
    ] == ["c", "a"]
