"""Connected components of a document graph, computed by alternating large-star and small-star steps.

Implements Kiveris et al., "Connected Components in MapReduce and Beyond" (2014). No step increases the edge count,
and the number of steps grows with the logarithm of a component's size, not with its diameter.
"""

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, coalesce, col, count, explode, posexplode

from voxelmill.llm.tables import store


def find_local_components(
    left: np.ndarray, right: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Reduce an in-memory edge list to one edge from each non-root node to the smallest node in its component."""
    nodes, endpoints = np.unique(np.concatenate([left, right]), return_inverse=True)
    endpoints = endpoints.reshape(2, -1)
    parent = np.arange(len(nodes))
    while not np.array_equal(*(roots := parent[endpoints])):
        np.minimum.at(parent, roots.max(axis=0), roots.min(axis=0))
        while not np.array_equal(parent, parent[parent]):
            parent = parent[parent]
    non_root_mask = parent != np.arange(len(nodes))
    return nodes[non_root_mask], nodes[parent[non_root_mask]]


def find_connected_components(edges: DataFrame) -> DataFrame:
    """Compute the connected components of an edge list with columns `high, low`, where high > low.

    Returns one row per node, excluding the smallest node in each component. In the result, `high` is the node and
    `low` is the smallest node in its component.
    """
    edges = store(edges.distinct(), "links")
    while not _is_star_forest(edges):
        edges = store(_small_star(_large_star(edges)), "links")
    return edges


def _get_parents(edges: DataFrame, node_col: str) -> DataFrame:
    return (
        edges.groupBy("high")
        .agg(F.min("low").alias("parent"))
        .withColumnRenamed("high", node_col)
    )


def _large_star(edges: DataFrame) -> DataFrame:
    """Replace each edge's low endpoint with its parent, if any. Adaptive query execution handles skewed join keys."""
    joined = edges.join(_get_parents(edges, "low"), "low", "left")
    return joined.select("high", coalesce("parent", "low").alias("low"))


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and its smaller neighbours to the smallest of them."""
    joined = edges.join(_get_parents(edges, "high"), "high")
    new_edges = joined.select(
        explode(array("high", "low")).alias("high"), col("parent").alias("low")
    )
    return new_edges.where(col("high") != col("low")).distinct()


def _is_star_forest(edges: DataFrame) -> bool:
    """Return whether every node with a smaller neighbour has degree 1."""
    endpoints = edges.select(posexplode(array("low", "high")).alias("is_high", "node"))
    degrees = endpoints.groupBy("node").agg(
        F.max("is_high").alias("is_high"), count("*").alias("degree")
    )
    return degrees.where((col("is_high") == 1) & (col("degree") > 1)).count() == 0
