"""Test the graph algorithms against simple Python reference implementations."""

from itertools import pairwise
from random import Random

import pytest

from landfall.operators import graphs
from tests.helpers import row_multiset


@pytest.fixture
def passes(monkeypatch):
    """Record the DataFrame saved by each iteration of a graph algorithm."""
    saved_dfs = []
    original_save = graphs._IterationStore.save

    def save_spy(*args):
        df, count = original_save(*args)
        saved_dfs.append(df)
        return df, count

    monkeypatch.setattr(graphs._IterationStore, "save", save_spy)
    return saved_dfs


def make_random_edges(seed, num_nodes, num_edges):
    rng = Random(seed)
    return [
        (rng.randrange(num_nodes), rng.randrange(num_nodes)) for _ in range(num_edges)
    ]


def make_shuffled_chain(min_node, length):
    return list(pairwise(Random(1).sample(range(min_node, min_node + length), length)))


def test_find_roots_resolves_roots_and_excludes_cycles(spark, passes):
    parents = (
        dict(make_random_edges(1, 60, 150))
        | {n: n - 1 for n in range(101, 400)}
        | {100: None}
    )
    parents |= {500: 501, 501: 502, 502: 500, 503: 500, 504: 504}

    expected = []
    for node in parents:
        path = [node]
        while parents[path[-1]] in parents and len(path) <= len(parents):
            path.append(parents[path[-1]])
        if len(path) <= len(parents):
            expected.append(
                (node, path[-1], len(path) - 1, sum(path), parents[path[-1]])
            )

    rows = [(node, parent, node) for node, parent in parents.items()]
    nodes_df = spark.createDataFrame(rows, "node bigint, parent bigint, weight bigint")
    assert row_multiset(graphs.find_roots(nodes_df)) == row_multiset(expected)
    assert len(passes) < 15


@pytest.mark.parametrize("seed", [1, 2])
def test_connected_components_are_labeled_by_min_node(spark, passes, seed):
    star = [(2000, leaf) for leaf in range(1900, 2100)]
    edges = (
        make_random_edges(seed, 200, 130) + make_shuffled_chain(1000, 150 * seed) + star
    )
    groups = {}
    for a, b in edges:
        merged = groups.get(a, {a}) | groups.get(b, {b})
        groups |= dict.fromkeys(merged, merged)
    expected = [
        (node, min(group)) for node, group in groups.items() if node != min(group)
    ]

    components_df = graphs.connected_components(
        spark.createDataFrame(edges, "a int, b int")
    )
    assert row_multiset(components_df) == row_multiset(expected)
    assert len(passes) < 15


@pytest.mark.parametrize("seed", [1, 2])
def test_finds_nearest_goal_and_breaks_ties_by_min_id(spark, passes, seed):
    chain = make_shuffled_chain(1000, 300)
    edges = (
        make_random_edges(seed, 120, 220)
        + chain
        + [(2000, 2001), (2001, 2002), (2002, 2000)]
    )
    goals = [*range(0, 120, 17), chain[-1][1]]

    nearest = frontier = {goal: (goal, 0) for goal in goals}
    while frontier:
        reached = [
            (*frontier[b], a) for a, b in edges if b in frontier and a not in nearest
        ]
        frontier = {
            node: (goal, hops + 1) for goal, hops, node in sorted(reached, reverse=True)
        }
        nearest = nearest | frontier

    result = graphs.find_nearest_goals(
        spark.createDataFrame(edges, "node int, next int"),
        spark.createDataFrame([(goal,) for goal in goals], "node int"),
    )
    assert row_multiset(result) == row_multiset(
        (node, *route) for node, route in nearest.items()
    )
    assert len(passes) < 15


def test_plan_size_estimate_stays_bounded_across_iterations(spark, passes):
    bidirectional_edges = [
        edge for a, b in pairwise(range(12)) for edge in ((a, b), (b, a))
    ]
    result = graphs.find_nearest_goals(
        spark.createDataFrame(bidirectional_edges, "node int, next int"),
        spark.createDataFrame([(0,)], "node int"),
    )
    assert row_multiset(result) == row_multiset((node, 0, node) for node in range(12))
    assert (
        passes[-1]._jdf.queryExecution().optimizedPlan().stats().sizeInBytes() < 2**20
    )


def test_converged_nodes_are_pruned_from_later_iterations(spark, passes):
    edges = [(node, node - step) for node in range(2, 12) for step in (1, 2)]
    result = graphs.find_nearest_goals(
        spark.createDataFrame(edges, "node int, next int"),
        spark.createDataFrame([(0,), (1,)], "node int"),
    )
    assert row_multiset(result) == row_multiset(
        (node, node % 2, node // 2) for node in range(12)
    )
    assert passes[-1].count() < 6


def test_empty_graphs_return_empty_results(spark):
    def make_empty_df(schema):
        return spark.createDataFrame([], schema).limit(0)

    assert graphs.find_roots(
        make_empty_df("node int, parent int, weight bigint")
    ).isEmpty()
    assert graphs.connected_components(make_empty_df("a int, b int")).isEmpty()
    assert graphs.find_nearest_goals(
        make_empty_df("node int, next int"), make_empty_df("node int")
    ).isEmpty()
