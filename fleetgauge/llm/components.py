"""Local (union-find) and distributed connected components."""

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fleetgauge.session import materialize


class DisjointSets:
    """Vectorized union-find over the integers below `size`. Each set's root is its minimum."""

    def __init__(self, size: int) -> None:
        self._parents = np.arange(size)

    def roots(self, nodes: np.ndarray) -> np.ndarray:
        """Return the root of each node's set, applying path compression."""
        current = self._parents[nodes]
        while not np.array_equal(parents := self._parents[current], current):
            self._parents[nodes] = current = parents
        return current

    def link(self, left: np.ndarray, right: np.ndarray) -> None:
        """Merge the sets of each (left, right) pair."""
        while len(left):
            left, right = self.roots(left), self.roots(right)
            left, right = left[left != right], right[left != right]
            np.minimum.at(
                self._parents, np.maximum(left, right), np.minimum(left, right)
            )


def connected_components(input_edges: DataFrame) -> DataFrame:
    """Map each `node` to its component's minimum id, `root`, given numeric edges (`a`, `b`).

    Root nodes are omitted from the output. Alternates the small-star and large-star steps of
    Kiveris et al. (2014), which never add edges and converge in few iterations even on long chains.
    Neighbours are reduced to their minimum before any shuffle, and join inputs are materialized so
    that Spark can split partitions skewed by high-degree nodes.
    """
    oriented_columns = [
        F.greatest("a", "b").alias("node"),
        F.least("a", "b").alias("parent"),
    ]
    edges = materialize(
        input_edges.filter("a != b").select(*oriented_columns).distinct()
    )
    while True:
        min_parents = materialize(
            edges.groupBy("node").agg(F.min("parent").alias("root"))
        )
        # Small-star: attach each node's other parents to its minimum parent.
        other_parents = edges.join(min_parents, "node").filter("parent != root")
        small_star = other_parents.selectExpr(
            "parent AS node", "root AS parent", "true AS moved"
        )
        edges = materialize(small_star.union(min_parents.select("*", F.lit(False))))
        # Large-star: attach each node's children to its minimum parent.
        grandparents = edges.groupBy(F.col("node").alias("parent")).agg(
            F.min("parent").alias("above")
        )
        large_star = edges.join(materialize(grandparents), "parent", "left").selectExpr(
            "node",
            "coalesce(above, parent) AS parent",
            "moved OR above IS NOT NULL AS moved",
        )
        edges = materialize(
            large_star.groupBy("node", "parent").agg(F.max("moved").alias("moved"))
        )
        if edges.filter("moved").isEmpty():
            return min_parents
