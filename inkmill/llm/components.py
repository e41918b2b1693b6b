"""Distributed connected components over an edge list.

Each iteration first contracts the edges within every task, which resolves most small components
immediately. Components that span tasks are merged by a large-star and a small-star step (Kiveris
et al., 2014). Both use a partially aggregated minimum and a join, so neither requires collecting
all of a node's edges in one task.
"""

import itertools
import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from inkmill.functions.arrow import OutputSchema, map_tables
from inkmill.sources.workspace import Workspace

EDGES_PER_TASK = 500_000
EDGE_BYTES = 16


def connected_components(
    edges: DataFrame, workspace: Workspace, edges_per_task: int = EDGES_PER_TASK
) -> DataFrame:
    """Return ``(node, root)`` for each non-root node; the root is its component's smallest id.

    ``edges`` has two columns of integer ids. Self-loops, duplicates and edges with a null endpoint
    are ignored. Every iteration is checkpointed to ``workspace``, so losing an executor costs at
    most one iteration.
    """
    edges = (
        edges.toDF("one", "other")
        .filter("one != other")
        .selectExpr(
            "bigint(greatest(one, other)) AS node", "bigint(least(one, other)) AS root"
        )
    )
    for iteration in itertools.count():
        edges = workspace.write(f"links-{iteration}", edges)
        n_tasks = math.ceil(edges.count() / edges_per_task)
        if not n_tasks:
            return edges
        contracted = _contract_edges(edges.coalesce(n_tasks), edges_per_task)
        if n_tasks == 1:
            return workspace.write(f"stars-{iteration}", contracted)
        stars = workspace.write(f"stars-{iteration}", contracted.distinct())
        if _are_disjoint_stars(stars):
            return stars
        edges = _small_star(_large_star(stars))


def find_component_roots(
    n_nodes: int, left: np.ndarray, right: np.ndarray
) -> np.ndarray:
    """Return the smallest id reachable from each node of an in-memory graph with 0-based ids."""
    roots = np.arange(n_nodes)
    while len(left):
        np.minimum.at(roots, np.maximum(left, right), np.minimum(left, right))
        while not np.array_equal(grandparents := roots[roots], roots):
            roots = grandparents
        is_unmerged = roots[left] != roots[right]
        left = roots[left[is_unmerged]]
        right = roots[right[is_unmerged]]
    return roots


def _contract_edges(edges: DataFrame, edges_per_task: int) -> DataFrame:
    """Replace each bounded batch of edges with star graphs that preserve its connectivity."""
    output_schema = OutputSchema(edges, [], "node BIGINT, root BIGINT")

    def contract_batch(batch: pa.Table) -> Iterator[pa.Table]:
        endpoints = np.concatenate([batch["node"].to_numpy(), batch["root"].to_numpy()])
        nodes, node_indices = np.unique(endpoints, return_inverse=True)
        roots = nodes[find_component_roots(len(nodes), *node_indices.reshape(2, -1))]
        yield output_schema.table(
            {"node": nodes[nodes != roots], "root": roots[nodes != roots]}
        )

    return map_tables(
        edges, contract_batch, output_schema, min_bytes=2 * EDGE_BYTES * edges_per_task
    )


def _large_star(edges: DataFrame) -> DataFrame:
    """Replace each edge's smaller endpoint with the minimum of that node and its neighbors."""
    min_neighbors = edges.groupBy(F.col("node").alias("via")).agg(
        F.min("root").alias("lowest")
    )
    joined = edges.withColumnRenamed("root", "via").join(min_neighbors, "via", "left")
    return joined.select("node", F.coalesce("lowest", "via").alias("root"))


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and all of its smaller neighbors to its minimum neighbor."""
    min_neighbors = edges.groupBy("node").agg(F.min("root").alias("lowest"))
    neighbor_edges = (
        edges.join(min_neighbors, "node")
        .filter("root != lowest")
        .select("root", "lowest")
    )
    return min_neighbors.union(neighbor_edges).toDF("node", "root").distinct()


def _are_disjoint_stars(edges: DataFrame) -> bool:
    """Check that no node has multiple roots and no root points to another root."""
    endpoints = edges.selectExpr("stack(2, node, 1, root, 0) AS (id, has_root)")
    degrees = endpoints.groupBy("id").agg(
        F.max("has_root").alias("has_root"), F.count("*").alias("n")
    )
    return degrees.filter("has_root = 1 AND n > 1").isEmpty()
