"""Distributed connected components for graphs too large for a single machine."""

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_or, coalesce, col, count, lit, when

from pricestrata.llm.joins import lookup
from pricestrata.sources.scratch import stage

EDGE_SCHEMA = "node long, root long"


def connected_components(edges: DataFrame, task_edges: int = 1_000_000) -> DataFrame:
    """Map each node in the ``(node, root)`` edge list to the smallest node in its component.

    The smallest node appears only as ``root`` and has no row of its own. Each iteration contracts
    chunks of about ``task_edges`` edges locally within tasks, then applies the large-star and
    small-star steps of Kiveris et al. (2014). No step increases the edge count, and each iteration
    is materialized to shared storage.
    """

    def contract_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for chunk in _coalesce_batches(batches, task_edges):
            endpoints = np.concatenate(
                [chunk["node"].to_numpy(), chunk["root"].to_numpy()]
            )
            nodes, indices = np.unique(endpoints, return_inverse=True)
            union_find = UnionFind(nodes)
            union_find.link(*np.split(indices, 2))
            yield union_find.edges()

    while True:
        edges = stage(edges)
        num_partitions = max(1, math.ceil(edges.count() / task_edges))
        edges = stage(
            edges.coalesce(num_partitions).mapInArrow(contract_partition, EDGE_SCHEMA)
        )
        if _is_star_forest(edges):
            return edges
        edges = _small_star(stage(_large_star(edges)))


class UnionFind:
    """Vectorized union-find over the indices of ``nodes``."""

    def __init__(self, nodes: np.ndarray):
        self.nodes = nodes
        self.roots = np.arange(len(nodes))

    def apart(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Return a boolean mask of the index pairs that are not yet connected."""
        return self.roots[left] != self.roots[right]

    def link(self, left: np.ndarray, right: np.ndarray) -> None:
        """Union the sets containing each pair of indices."""
        while (disconnected := self.apart(left, right)).any():
            left = self.roots[left[disconnected]]
            right = self.roots[right[disconnected]]
            np.minimum.at(self.roots, np.maximum(left, right), np.minimum(left, right))
            while not np.array_equal(
                grandparents := self.roots[self.roots], self.roots
            ):
                self.roots = grandparents

    def edges(self) -> pa.RecordBatch:
        """Return an edge from each non-root node to its root, the lowest-index node in its set."""
        roots = self.nodes[self.roots]
        is_non_root = roots != self.nodes
        return pa.record_batch(
            {"node": self.nodes[is_non_root], "root": roots[is_non_root]}
        )


def _coalesce_batches(
    batches: Iterator[pa.RecordBatch], target_rows: int
) -> Iterator[pa.Table]:
    buffer = []
    for batch in batches:
        buffer.append(batch)
        if sum(map(len, buffer)) >= target_rows:
            yield pa.Table.from_batches(buffer)
            buffer = []
    if buffer:
        yield pa.Table.from_batches(buffer)


def _is_star_forest(edges: DataFrame) -> bool:
    """Check whether every non-root node appears in exactly one edge."""
    endpoints = edges.select("node", lit(True).alias("has_root")).union(
        edges.select("root", lit(False))
    )
    not_converged = (bool_or("has_root") & (count("*") > 1)).alias("unsettled")
    return endpoints.groupBy("node").agg(not_converged).filter("unsettled").count() == 0


def _large_star(edges: DataFrame) -> DataFrame:
    """Connect each node's larger neighbours to its smallest neighbour."""
    min_neighbours = edges.groupBy("node").agg(F.min("root").alias("smallest"))
    joined = lookup(
        edges, stage(min_neighbours.withColumnRenamed("node", "root")), ["root"], "node"
    )
    return joined.select("node", coalesce("smallest", "root").alias("root"))


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and its smaller neighbours to its smallest neighbour."""
    min_neighbours = stage(edges.groupBy("node").agg(F.min("root").alias("smallest")))
    source_node = when(col("root") == col("smallest"), col("node")).otherwise(
        col("root")
    )
    joined = lookup(edges, min_neighbours, ["node"], "root")
    return joined.select(
        source_node.alias("node"), col("smallest").alias("root")
    ).distinct()
