"""Distributed connected components, without collecting edges to the driver.

Two steps alternate until every component is a star rooted at its smallest node: each task contracts
its local edges, then a join redirects every edge to the parent of its smaller endpoint. These are
the small-star and large-star steps of Kiveris et al., "Connected Components in MapReduce and
Beyond" (2014), with the first strengthened, so long chains take logarithmically many iterations.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from curvefold.llm.ragged import coalesce_batches
from curvefold.plans.skew import lookup_join
from curvefold.plans.workspace import checkpointed, ship_package

STAR_EDGES_SCHEMA = "node BIGINT, root BIGINT"

_EDGES_PER_BATCH = 1 << 20


def min_reachable_ids(
    ids: np.ndarray, left: np.ndarray, right: np.ndarray
) -> np.ndarray:
    """Return the smallest id in the connected component of each of ``ids``.

    ``left`` and ``right`` give the edge endpoints as indices into ``ids``.
    """
    nodes, node_idx = np.unique(ids, return_inverse=True)
    root = np.arange(len(nodes))
    left, right = node_idx[left], node_idx[right]
    while (unmerged := left != right).any():
        left, right = left[unmerged], right[unmerged]
        np.minimum.at(root, np.maximum(left, right), np.minimum(left, right))
        while (root != (compressed := root[root])).any():
            root = compressed
        left, right = root[left], root[right]
    return nodes[root[node_idx]]


def to_star_edges(ids: np.ndarray, left: np.ndarray, right: np.ndarray) -> pa.Table:
    """Reduce the edges to at most one (node, root) edge per node, preserving the components."""
    roots = min_reachable_ids(ids, left, right)
    nodes, first_idx = np.unique(ids, return_index=True)
    is_leaf = nodes != roots[first_idx]
    return pa.table({"node": nodes[is_leaf], "root": roots[first_idx][is_leaf]})


def _contract_edges(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for edges in coalesce_batches(batches, _EDGES_PER_BATCH):
        endpoints = np.concatenate([edges["node"].to_numpy(), edges["root"].to_numpy()])
        edge_idx = np.arange(edges.num_rows)
        yield from to_star_edges(
            endpoints, edge_idx, edge_idx + edges.num_rows
        ).to_batches()


def _check_convergence(edges: DataFrame) -> tuple[bool, int]:
    """Return whether the edges form disjoint stars, and the maximum in-degree."""
    endpoints = edges.selectExpr("stack(2, node, 1, root, 0) AS (id, upward)")
    degrees = endpoints.groupBy("id").agg(
        F.sum("upward").alias("up"), F.sum(1 - F.col("upward")).alias("down")
    )
    in_star = F.expr("up = 0 OR (up = 1 AND down = 0)")
    n_unconverged, max_in_degree = degrees.agg(
        F.count_if(~in_star), F.max("down")
    ).first()
    return n_unconverged == 0, max_in_degree or 0


def connected_components(edges: DataFrame) -> DataFrame:
    """Return a checkpointed (node, root) table mapping each node to its component's smallest node.

    ``edges`` has two integer columns, in either order. Self-loops, duplicate edges and edges with a
    null endpoint are ignored. The root of a component has no row of its own.
    """
    ship_package(edges.sparkSession)
    edges = (
        edges.toDF("one", "other")
        .filter("one != other")
        .selectExpr(
            "bigint(greatest(one, other)) AS node", "bigint(least(one, other)) AS root"
        )
    )
    while True:
        edges = checkpointed(
            edges.repartition("node").mapInArrow(_contract_edges, STAR_EDGES_SCHEMA)
        )
        converged, max_in_degree = _check_convergence(edges)
        if converged:
            return edges
        parents = edges.groupBy("node").agg(F.min("root")).toDF("root", "parent")
        joined = lookup_join(
            edges, parents, ["root"], ["node"], "left", at_most=max_in_degree
        )
        edges = joined.select("node", F.coalesce("parent", "root").alias("root"))
