"""Reachability and connected components using iterative joins.

Both run until convergence, with no depth limit. Intermediate results are materialized to the shared directory between
passes, which keeps query plans small and limits recomputation after an executor loss to one pass.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cupel.operators.joins import lookup
from cupel.session import materialize

_HOPS_PER_PASS = 6


def reachable(edges: DataFrame, origins: DataFrame) -> DataFrame:
    """Run a breadth-first search from each ``origin`` over directed ``edges`` (``source``, ``target``).

    Returns one row per ``origin`` and reachable ``node``, with the minimum number of ``hops``; an origin reaches
    itself in 0 hops. Cycles and duplicate edges do not affect the result.
    """
    edges = materialize(
        edges.select("source", "target")
        .filter(F.col("source") != F.col("target"))
        .distinct(),
        "links",
    )
    frontier = origins.select(
        "origin", F.col("origin").alias("node"), F.lit(0).alias("hops")
    ).distinct()
    visited, depth = frontier, 0
    while True:
        # Each hop processes only this pass's nodes. Previously visited nodes are removed by one anti join at the end.
        for _ in range(_HOPS_PER_PASS):
            frontier = _expand_frontier(frontier, edges, depth)
            depth += 1
        new_nodes = materialize(
            frontier.join(visited, ["origin", "node"], "left_anti"), "reached"
        )
        visited = visited.unionByName(new_nodes)
        frontier = new_nodes.filter(F.col("hops") == depth)
        if frontier.isEmpty():
            return visited


def connected_components(edges: DataFrame) -> DataFrame:
    """Label each ``node`` of undirected ``edges`` (``source``, ``target``) with the minimum node of its ``component``.

    The minimum node of each component is omitted. Alternates the large-star and small-star steps of Kiveris et
    al., "Connected Components in MapReduce and Beyond" (2014): the number of edges never grows, and in practice the
    number of passes is logarithmic in the length of the longest path.
    """
    pairs = edges.filter(F.col("source") != F.col("target")).select(
        F.greatest("source", "target").alias("high"),
        F.least("source", "target").alias("low"),
    )
    pairs = materialize(pairs.distinct(), "pairs")
    while not _is_star_forest(pairs):
        pairs = materialize(_small_star(_large_star(pairs)), "pairs")
    return pairs.select(F.col("high").alias("node"), F.col("low").alias("component"))


def _expand_frontier(visited: DataFrame, edges: DataFrame, depth: int) -> DataFrame:
    join_condition = (F.col("node") == F.col("source")) & (F.col("hops") == depth)
    current_node = F.struct("node", "hops")
    next_node = F.struct(
        F.col("target").alias("node"), (F.col("hops") + 1).alias("hops")
    )
    return (
        visited.join(edges, join_condition, "left")
        .select("origin", F.inline(F.array(current_node, next_node)))
        .filter(F.col("node").isNotNull())
        .groupBy("origin", "node")
        .agg(F.min("hops").alias("hops"))
    )


def _min_neighbours(pairs: DataFrame) -> DataFrame:
    return pairs.groupBy("high").agg(F.min("low").alias("least"))


def _large_star(pairs: DataFrame) -> DataFrame:
    """Connect each node's larger neighbours to its minimum neighbour."""
    joined = lookup(
        pairs, _min_neighbours(pairs).withColumnRenamed("high", "low"), ["low"]
    )
    return joined.select("high", F.coalesce("least", "low").alias("low")).distinct()


def _small_star(pairs: DataFrame) -> DataFrame:
    """Connect each node and its smaller neighbours to the minimum among them."""
    new_high = F.when(F.col("low") == F.col("least"), F.col("high")).otherwise(
        F.col("low")
    )
    joined = lookup(pairs, _min_neighbours(pairs), ["high"])
    return joined.select(new_high.alias("high"), F.col("least").alias("low")).distinct()


def _is_star_forest(pairs: DataFrame) -> bool:
    """Return whether every node with a smaller neighbour has exactly one edge."""
    endpoints = pairs.select(
        F.posexplode(F.array("low", "high")).alias("is_high", "node")
    )
    degrees = endpoints.groupBy("node").agg(
        F.max("is_high").alias("is_high"), F.count("*").alias("links")
    )
    return degrees.filter((F.col("is_high") == 1) & (F.col("links") > 1)).isEmpty()
