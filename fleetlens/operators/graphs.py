"""Join-based traversal of trees and graphs of any depth in a logarithmic number of iterations.

Every function takes ``graph_keys``, the columns that identify one graph (a trace, a cluster, a
poll), and processes all graphs at once. No graph has to fit in a single task, and each iteration
is checkpointed.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    count_if,
    explode,
    greatest,
    least,
    lit,
    posexplode,
    struct,
    try_add,
    when,
)

from fleetlens.operators.skew import join_skewed
from fleetlens.session import checkpoint


def resolve_roots(nodes: DataFrame, graph_keys: Sequence[str]) -> DataFrame:
    """Find the root of each node in a forest.

    ``nodes`` has ``node``, ``parent`` (null for a root) and a boolean ``marked``. The result has
    ``node``, ``root``, ``depth`` and ``below_mark``, which is true if any ancestor is marked.
    Nodes whose ancestry leads to a missing parent or a cycle are excluded.

    Uses pointer jumping: each iteration replaces a node's pointer with its target's pointer,
    doubling the distance covered.
    """
    is_root = col("parent").isNull()
    pointers = checkpoint(
        nodes.select(
            *graph_keys,
            "node",
            "marked",
            coalesce("parent", "node").alias("target"),
            (~is_root).cast("int").alias("depth"),
            lit(False).alias("below_mark"),
            when(is_root, 0).alias("settled_in"),
        )
    )
    is_unresolved = col("settled_in").isNull()
    resolved_batches = []
    while True:
        is_newly_resolved = col("settled_in") == len(resolved_batches)
        resolved_batches.append(pointers.where(is_newly_resolved))
        resolved_count, unresolved_count = pointers.agg(
            count_if(is_newly_resolved), count_if(is_unresolved)
        ).first()
        # Depths are contiguous, so once an iteration resolves no nodes, only cycles remain.
        if not (resolved_count and unresolved_count):
            break
        unresolved = pointers.where(is_unresolved)
        # Prune resolved nodes that nothing points to, since they can never be referenced again.
        targets = unresolved.select(*graph_keys, col("target").alias("node")).distinct()
        referenced = pointers.where(~is_unresolved).join(
            targets, [*graph_keys, "node"], "left_semi"
        )
        pointers = checkpoint(
            referenced.unionByName(
                _jump_pointers(unresolved, pointers, graph_keys, len(resolved_batches))
            )
        )
    return reduce(DataFrame.unionByName, resolved_batches).select(
        *graph_keys, "node", col("target").alias("root"), "depth", "below_mark"
    )


def _jump_pointers(
    unresolved: DataFrame,
    pointers: DataFrame,
    graph_keys: Sequence[str],
    iteration: int,
) -> DataFrame:
    target_state = struct("target", "depth", "marked", "below_mark", "settled_in")
    targets = pointers.select(
        *graph_keys, target_state.alias("up"), col("node").alias("target")
    )
    return unresolved.join(targets, [*graph_keys, "target"]).select(
        *graph_keys,
        "node",
        "marked",
        col("up.target").alias("target"),
        # On a cycle, depth doubles every iteration and may overflow; those rows are never returned.
        try_add("depth", "up.depth").alias("depth"),
        (col("below_mark") | col("up.marked") | col("up.below_mark")).alias(
            "below_mark"
        ),
        when(col("up.settled_in").isNotNull(), iteration).alias("settled_in"),
    )


def distances_to_sinks(edges: DataFrame, graph_keys: Sequence[str]) -> DataFrame:
    """Compute the shortest ``distance`` from each ``node`` to every reachable ``sink``.

    ``edges`` holds distinct pairs of ``node`` and ``parent``; a sink has no parent. Chains of
    single-parent nodes are contracted by :func:`resolve_roots`, so the breadth-first search only
    has to visit forks (nodes with multiple parents).
    """
    node_keys = [*graph_keys, "node"]
    parent_nodes = edges.select(*graph_keys, col("parent").alias("node"))
    degrees = (
        edges.unionByName(parent_nodes, allowMissingColumns=True)
        .groupBy(*node_keys)
        .agg(count("parent").alias("parents"), F.min("parent").alias("parent"))
    )
    is_fork = col("parents") > 1
    forest = degrees.select(
        *node_keys,
        when(~is_fork, col("parent")).alias("parent"),
        is_fork.alias("marked"),
    )
    node_roots = resolve_roots(forest, graph_keys)
    fork_free_paths = node_roots.where((col("depth") > 0) & ~col("below_mark")).select(
        *node_keys, col("root").alias("sink"), col("depth").alias("distance")
    )
    forks = degrees.where(is_fork).select(*node_keys)
    if forks.isEmpty():
        return fork_free_paths

    contracted_edges = (
        join_skewed(edges, forks, node_keys, "left_semi")
        .join(node_roots.withColumnRenamed("node", "parent"), [*graph_keys, "parent"])
        .select(*node_keys, "root", (col("depth") + 1).alias("depth"))
    )
    sinks = degrees.where(col("parents") == 0).select(*node_keys)
    fork_paths = _search_from_sinks(sinks, checkpoint(contracted_edges), graph_keys)
    return fork_free_paths.unionByName(
        _extend_paths(fork_paths, node_roots, graph_keys)
    )


def _extend_paths(
    paths: DataFrame, edges: DataFrame, graph_keys: Sequence[str]
) -> DataFrame:
    """Extend paths to a sink with weighted edges from ``node`` to a path's start, ``root``."""
    return edges.join(
        paths.withColumnRenamed("node", "root"), [*graph_keys, "root"]
    ).select(
        *graph_keys, "node", "sink", (col("depth") + col("distance")).alias("distance")
    )


def _search_from_sinks(
    sinks: DataFrame, edges: DataFrame, graph_keys: Sequence[str]
) -> DataFrame:
    """Search breadth-first, checkpointing only new or shorter paths so none is written twice."""
    path_keys = [*graph_keys, "node", "sink"]
    min_distance = F.min("distance").alias("distance")
    known_paths = frontier = sinks.withColumns(
        {"sink": col("node"), "distance": lit(0)}
    )
    while not frontier.isEmpty():
        candidates = (
            _extend_paths(frontier, edges, graph_keys)
            .groupBy(*path_keys)
            .agg(min_distance)
        )
        known_distances = known_paths.select(
            struct(*path_keys).alias("pair"), col("distance").alias("known")
        )
        is_dominated = (struct(*path_keys) == col("pair")) & (
            col("known") <= col("distance")
        )
        frontier = checkpoint(
            candidates.join(known_distances, is_dominated, "left_anti")
        )
        known_paths = known_paths.unionByName(frontier)
    return known_paths.where(col("distance") > 0).groupBy(*path_keys).agg(min_distance)


def _orient_edges(edges: DataFrame, graph_keys: Sequence[str]) -> DataFrame:
    endpoints = greatest("a", "b").alias("node"), least("a", "b").alias("other")
    return checkpoint(edges.select(*graph_keys, *endpoints).distinct())


def _contract_to_stars(
    oriented_edges: DataFrame, graph_keys: Sequence[str]
) -> DataFrame:
    edges = oriented_edges.where(col("node") != col("other"))
    while not _is_star_forest(edges, graph_keys):
        edges = checkpoint(_small_star(_large_star(edges, graph_keys), graph_keys))
    return edges


def link_to_component_min(
    edges: DataFrame, graph_keys: Sequence[str] = ()
) -> DataFrame:
    """Map each ``node`` of the undirected edges ``(a, b)`` to its component's minimum, ``other``.

    The minimum nodes themselves are omitted. This is the alternating large-star and small-star
    algorithm of Kiveris et al., "Connected Components in MapReduce and Beyond" (2014), which never
    increases the number of edges.
    """
    return _contract_to_stars(_orient_edges(edges, graph_keys), graph_keys)


def connected_components(edges: DataFrame, graph_keys: Sequence[str]) -> DataFrame:
    """Label every ``node`` with its ``component``, as found by :func:`link_to_component_min`."""
    oriented_edges = _orient_edges(edges, graph_keys)
    nodes = oriented_edges.select(
        *graph_keys, explode(array("node", "other")).alias("node")
    ).distinct()
    return nodes.join(
        _contract_to_stars(oriented_edges, graph_keys), [*graph_keys, "node"], "left"
    ).select(*graph_keys, "node", coalesce("other", "node").alias("component"))


def _min_neighbours(edges: DataFrame, graph_keys: Sequence[str]) -> DataFrame:
    return edges.groupBy(*graph_keys, "node").agg(F.min("other").alias("least"))


def _large_star(edges: DataFrame, graph_keys: Sequence[str]) -> DataFrame:
    """Replace each edge's smaller endpoint with that endpoint's minimum neighbour, if smaller."""
    min_neighbours = _min_neighbours(edges, graph_keys).withColumnRenamed(
        "node", "other"
    )
    return join_skewed(edges, min_neighbours, [*graph_keys, "other"], "left").select(
        *graph_keys, "node", coalesce("least", "other").alias("other")
    )


def _small_star(edges: DataFrame, graph_keys: Sequence[str]) -> DataFrame:
    """Connect each node and all its smaller neighbours to its minimum neighbour."""
    larger_endpoint = when(col("other") == col("least"), col("node")).otherwise(
        col("other")
    )
    return (
        join_skewed(edges, _min_neighbours(edges, graph_keys), [*graph_keys, "node"])
        .select(*graph_keys, larger_endpoint.alias("node"), col("least").alias("other"))
        .distinct()
    )


def _is_star_forest(edges: DataFrame, graph_keys: Sequence[str]) -> bool:
    """Return whether every node with an edge to a smaller node has degree one."""
    endpoints = edges.select(
        *graph_keys, posexplode(array("node", "other")).alias("side", "end")
    )
    degrees = endpoints.groupBy(*graph_keys, "end").agg(
        F.min("side").alias("side"), count("*").alias("n")
    )
    return degrees.where((col("side") == 0) & (col("n") > 1)).isEmpty()
