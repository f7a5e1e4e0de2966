"""Test graph traversals on long chains and random graphs against in-memory breadth-first search."""

from __future__ import annotations

import random
from itertools import pairwise

import pytest

from fleetlens.operators import graphs
from tests.support import assert_same_rows, group_by_key


def compute_distances(start, directed_edges):
    distances, frontier = {}, {start}
    while frontier:
        distances.update(
            dict.fromkeys(frontier, max(distances.values(), default=-1) + 1)
        )
        frontier = {
            b for a, b in directed_edges if a in frontier and b not in distances
        }
    return distances


@pytest.fixture(scope="module")
def edges():
    """Return edges for 20 random graphs with cycles and branches, plus one long shuffled chain."""
    rng = random.Random(2)
    random_edges = {
        (g, rng.randrange(14), rng.randrange(14)) for g in list(range(20)) * 13
    }
    return [
        *random_edges,
        *[(-1, a, b) for a, b in pairwise(rng.sample(range(200), 200))],
    ]


def test_connected_components_are_labelled_by_min_node(spark, edges):
    edges_df = spark.createDataFrame(edges, "graph int, a int, b int")
    expected = []
    for graph, graph_edges in group_by_key(edges, lambda edge: edge[0]).items():
        symmetric_edges = {pair for _, a, b in graph_edges for pair in ((a, b), (b, a))}
        expected += [
            (graph, node, min(compute_distances(node, symmetric_edges)))
            for node in dict(symmetric_edges)
        ]
    assert_same_rows(
        graphs.connected_components(edges_df, ["graph"]).collect(), expected
    )


def test_distances_to_sinks_use_shortest_paths(spark, edges):
    edges_df = spark.createDataFrame(edges, "graph int, node int, parent int")
    expected = []
    for graph, graph_edges in group_by_key(edges, lambda edge: edge[0]).items():
        reversed_edges = {(parent, node) for _, node, parent in graph_edges}
        for sink in {parent for parent, _ in reversed_edges} - {
            node for _, node in reversed_edges
        }:
            distances = compute_distances(sink, reversed_edges).items()
            expected += [
                (graph, node, sink, distance)
                for node, distance in distances
                if distance
            ]
    assert_same_rows(graphs.distances_to_sinks(edges_df, ["graph"]).collect(), expected)


def test_resolve_roots_handles_deep_tree_and_excludes_cycle(spark):
    chain = [
        (0, node, node - 1 if node else None, node == 1500) for node in range(3000)
    ]
    cycle = [(0, -1, -2, False), (0, -2, -3, False), (0, -3, -1, False)]
    nodes_df = spark.createDataFrame(
        chain + cycle, "graph int, node int, parent int, marked boolean"
    )
    expected = [(0, node, 0, node, node > 1500) for node in range(3000)]
    assert_same_rows(graphs.resolve_roots(nodes_df, ["graph"]).collect(), expected)
