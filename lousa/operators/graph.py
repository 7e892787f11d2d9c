"""Root finding and connected components over integer node ids, in logarithmically many passes."""

from collections.abc import Iterable, Iterator
from functools import reduce
from itertools import islice

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lousa.operators.joins import lookup
from lousa.session import checkpoint

_EDGES_PER_CHUNK = 500_000
# Assumes Spark's default of 10,000 rows per Arrow batch.
_BATCHES_PER_CHUNK = _EDGES_PER_CHUNK // 10_000


def find_roots(edges: DataFrame) -> DataFrame:
    """Find the root of each ``node`` by following its single ``parent``, using pointer jumping.

    Returns ``node``, ``root`` and ``depth``; the last two are null for a node that is on a cycle
    or leads into one. Each pass doubles the length of every unresolved path. The shortest path
    that can reach a root always resolves in the next pass, so if none resolves, only cycles remain.
    """
    non_roots = edges.selectExpr("node AS root", "false AS is_done")
    first_hops = edges.selectExpr("node", "parent AS root", "1L AS depth")
    paths = checkpoint(
        lookup(first_hops, non_roots, ["root"], "left").fillna({"is_done": True})
    )
    resolved: list[DataFrame] = []
    while all(paths.agg(F.bool_or("is_done"), F.expr("bool_or(NOT is_done)")).first()):
        next_hops = reduce(DataFrame.unionByName, resolved, paths).selectExpr(
            "node AS root", "root AS next_root", "depth AS next_depth", "is_done"
        )
        resolved.append(paths.filter("is_done"))
        paths = checkpoint(
            lookup(
                paths.filter("NOT is_done").drop("is_done"), next_hops, ["root"]
            ).selectExpr(
                "node", "next_root AS root", "depth + next_depth AS depth", "is_done"
            )
        )
    return reduce(DataFrame.unionByName, resolved, paths).selectExpr(
        "node", "IF(is_done, root, NULL) AS root", "IF(is_done, depth, NULL) AS depth"
    )


def connected_components(edges: DataFrame, n_edges: int | None = None) -> DataFrame:
    """Label each node of the undirected edges ``a``, ``b`` with its component's minimum node id.

    Returns ``node`` and ``component`` for all nodes except each component's minimum. This is the
    alternating star algorithm of Kiveris et al., "Connected Components in MapReduce and Beyond"
    (2014). Neighbourhoods are only aggregated to their minimum, never collected in one task.
    Passing ``n_edges`` saves passes, since every task can then be given a full chunk.
    """
    n_chunks = None if n_edges is None else 1 + n_edges // _EDGES_PER_CHUNK
    parent_edges = edges.selectExpr(
        "CAST(a AS BIGINT) AS node", "CAST(b AS BIGINT) AS parent"
    )
    parent_edges = _contract_edges(parent_edges, n_chunks)
    while not _is_star_forest(parent_edges):
        parent_edges = _contract_edges(
            _small_star(checkpoint(_large_star(parent_edges))), n_chunks
        )
    return parent_edges.distinct().withColumnRenamed("parent", "component")


def _contract_edges(edges: DataFrame, n_chunks: int | None) -> DataFrame:
    """Within each chunk of edges, link every node directly to the minimum of its local component.

    A retried task may chunk differently, so the result is checkpointed before any shuffle.
    """

    def contract(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        batch_iter = iter(batches)
        while chunk := list(islice(batch_iter, _BATCHES_PER_CHUNK)):
            yield _to_star_forest(pa.Table.from_batches(chunk))

    distinct_edges = (
        edges.distinct().coalesce(n_chunks) if n_chunks else edges.distinct()
    )
    return checkpoint(distinct_edges.mapInArrow(contract, edges.schema))


def _to_star_forest(edges: pa.Table) -> pa.RecordBatch:
    nodes, endpoints = np.unique(np.concatenate(edges.columns), return_inverse=True)
    endpoints = endpoints.reshape(2, -1)
    root = np.arange(len(nodes))
    while (root[endpoints[0]] != root[endpoints[1]]).any():
        np.minimum.at(root, root[endpoints].max(axis=0), root[endpoints].min(axis=0))
        while (root[root] != root).any():
            root = root[root]
    is_child = nodes != nodes[root]
    return pa.record_batch(
        [nodes[is_child], nodes[root][is_child]], names=edges.column_names
    )


def _large_star(edges: DataFrame) -> DataFrame:
    """Link every node to the smallest parent of each of its parents."""
    min_parents = (
        edges.groupBy("node").agg(F.min("parent")).toDF("parent", "grandparent")
    )
    return (
        lookup(edges, min_parents, ["parent"], "left")
        .selectExpr("node", "coalesce(grandparent, parent) AS parent")
        .distinct()
    )


def _small_star(edges: DataFrame) -> DataFrame:
    """Link every node, and all its other parents, to its smallest parent."""
    min_parents = edges.groupBy("node").agg(F.min("parent").alias("smallest"))
    other_parents = (
        lookup(edges, min_parents, ["node"]).filter("parent <> smallest").drop("node")
    )
    return min_parents.union(other_parents).toDF("node", "parent")


def _is_star_forest(edges: DataFrame) -> bool:
    """Return whether every node is either a root or a leaf with exactly one parent."""
    endpoints = edges.selectExpr(
        "stack(2, node, parent, parent, NULL) AS (node, parent)"
    )
    violates_star = F.expr(
        "min(parent) < max(parent) OR count(parent) BETWEEN 1 AND count(*) - 1"
    )
    return (
        endpoints.groupBy("node")
        .agg(violates_star.alias("is_tangled"))
        .filter("is_tangled")
        .isEmpty()
    )
