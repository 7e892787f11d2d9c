"""Approximate nearest neighbour search by inner product, using one robust-pruned graph per shard.

*Vectors* are rows with an integer ``vec_id`` and an ``embedding``. A row is ignored, both as a
query and as a candidate, if its id is null or its embedding is null, all zero, or has a null or
non-finite component. Only embeddings of the same dimension are compared. Duplicate rows count once.
An id with several embeddings is a candidate once per embedding, and as a query gets one combined
result list.

Rows are hash-partitioned into shards, which avoids skew regardless of the data, and identical
embeddings within a shard share a node. Every query block searches every shard (see
``pruned_graph``).
"""

from collections.abc import Callable, Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lousa.llm.batches import per_shard, concat_ranges
from lousa.llm.pruned_graph import GraphConfig, build_graph, search_graph
from lousa.llm.staging import staging, materialize
from lousa.operators.ordering import top_k_per_group

SHARD_SIZE = 16_384
BEAM_WIDTH = 128

_NODE_SCHEMA = "shard int, node bigint, embedding array<double>, vec_ids array<bigint>, edges array<int>"
_HIT_SCHEMA = "query_id bigint, vec_id bigint, score double"
_EMPTY_HITS = pa.schema(
    {"query_id": "int64", "vec_id": "int64", "score": "double"}
).empty_table()
_QUERIES_PER_BATCH = 128

# Maps (shard vectors, shard edges, queries) to the candidate nodes to score for each query.
_CandidateGenerator = Callable[[np.ndarray, np.ndarray, np.ndarray], np.ndarray]


@dataclass(frozen=True)
class GraphIndex:
    """The materialized graphs of all shards, with one row per node. Reusable across searches."""

    nodes: DataFrame
    n_shards: int

    @classmethod
    def build(
        cls,
        vectors: DataFrame,
        shape: GraphConfig = GraphConfig(),
        shard_size: int = SHARD_SIZE,
    ) -> "GraphIndex":
        """Index all valid vectors in shards of about ``shard_size`` rows."""
        with staging(vectors.sparkSession, "vectors") as stage:
            valid_vectors = stage(_filter_valid_vectors(vectors))
            n_shards = 1 + valid_vectors.count() // shard_size
            nodes = per_shard(
                valid_vectors,
                "hash",
                n_shards,
                partial(_index_shard, shape),
                _NODE_SCHEMA,
            )
            return cls(materialize(nodes, "graph-index"), n_shards)

    def search(
        self,
        queries: DataFrame,
        k: int,
        beam_width: int = BEAM_WIDTH,
        block_size: int = SHARD_SIZE,
    ) -> DataFrame:
        """Return the approximate top ``k`` neighbours of each query.

        The output has ``query_id``, ``rank`` (1-based), ``vec_id`` and ``score``. The score is the
        double-precision inner product, with ties broken by the smaller id. A query never matches
        its own id, and returns all candidates if there are fewer than ``k``.
        """
        generate_candidates = partial(search_graph, beam_width=max(beam_width, 2 * k))
        return self._answer(queries, k, generate_candidates, block_size)

    def search_exactly(
        self, queries: DataFrame, k: int, block_size: int = SHARD_SIZE
    ) -> DataFrame:
        """Like ``search``, but by brute force, to provide the ground truth for ``recall``."""
        return self._answer(queries, k, partial(_brute_force_search, k + 1), block_size)

    def _answer(
        self, queries: DataFrame, k: int, propose: _CandidateGenerator, block_size: int
    ) -> DataFrame:
        valid_queries = materialize(_filter_valid_vectors(queries), "queries")
        n_blocks = 1 + valid_queries.count() // block_size
        n_tasks = self.n_shards * n_blocks

        def replicate_to_tasks(df: DataFrame, task_ids_expr: str):
            replicated = df.withColumn("task", F.explode(F.expr(task_ids_expr)))
            return replicated.repartitionById(n_tasks, "task").groupBy("task")

        shards = replicate_to_tasks(
            self.nodes, f"sequence(shard * {n_blocks}, (shard + 1) * {n_blocks} - 1)"
        )
        blocks = replicate_to_tasks(
            valid_queries,
            f"sequence(int(pmod(hash, {n_blocks})), {n_tasks - 1}, {n_blocks})",
        )
        hits = shards.cogroup(blocks).applyInArrow(
            partial(_search_shard, propose, k), _HIT_SCHEMA
        )
        top_hits = top_k_per_group(
            hits, ["query_id"], [F.desc("score"), "vec_id"], k, "rank"
        )
        return top_hits.select("query_id", "rank", "vec_id", "score")


def recall(retrieved: DataFrame, ground_truth: DataFrame) -> float:
    """Return the fraction of ``ground_truth`` neighbours retrieved, or 1 if there are none."""
    hits = retrieved.select("query_id", "vec_id", F.lit(1.0).alias("hit")).distinct()
    joined = ground_truth.join(hits, ["query_id", "vec_id"], "left")
    (hit_rate,) = joined.agg(F.avg(F.zeroifnull("hit"))).first()
    return 1.0 if hit_rate is None else hit_rate


def _filter_valid_vectors(vectors: DataFrame) -> DataFrame:
    return (
        vectors.select(
            F.col("vec_id").cast("bigint"), F.col("embedding").cast("array<double>")
        )
        .filter("vec_id IS NOT NULL AND exists(embedding, x -> x <> 0)")
        .filter("forall(embedding, x -> abs(x) < double('inf'))")
        .distinct()
        .withColumn("hash", F.xxhash64("vec_id", "embedding"))
    )


def _index_shard(shape: GraphConfig, shard: pa.Table) -> pa.Table:
    graphs = []
    for rows in _group_by_dimension(shard.sort_by("hash")).values():
        vectors = _to_matrix(rows["embedding"])
        _, first_rows, inverse = np.unique(
            vectors, axis=0, return_index=True, return_inverse=True
        )
        node_rows, row_to_node = np.unique(first_rows[inverse], return_inverse=True)
        ids = rows["vec_id"].to_numpy()
        id_offsets = np.append(0, np.bincount(row_to_node).cumsum())
        graph = {
            "shard": rows["shard"].take(node_rows),
            "node": np.arange(len(node_rows)),
            "embedding": rows["embedding"].take(node_rows),
            "vec_ids": pa.ListArray.from_arrays(
                id_offsets, ids[np.lexsort([ids, row_to_node])]
            ),
            "edges": list(build_graph(vectors[node_rows], shape)),
        }
        graphs.append(pa.table(graph))
    return pa.concat_tables(graphs)


def _search_shard(
    propose: _CandidateGenerator, k: int, shard: pa.Table, block: pa.Table
) -> pa.Table:
    graphs = _group_by_dimension(shard.sort_by("node"))
    hits = [
        batch
        for dimension, queries in _group_by_dimension(block).items()
        if dimension in graphs
        for batch in _search_nodes(propose, k, graphs[dimension], queries)
    ]
    return pa.concat_tables([_EMPTY_HITS, *hits])


def _search_nodes(
    propose: _CandidateGenerator, k: int, nodes: pa.Table, block: pa.Table
) -> Iterator[pa.Table]:
    """Score the candidate nodes exactly and yield the top ``k`` vector ids for each query."""
    vectors = _to_matrix(nodes["embedding"])
    queries = _to_matrix(block["embedding"])
    query_ids = block["vec_id"].to_numpy()
    # A node's ids tie on score, so keep the k smallest, plus one in case of a self-match.
    node_vec_ids = pc.list_slice(nodes["vec_ids"].combine_chunks(), 0, k + 1)
    candidates = propose(vectors, _to_matrix(nodes["edges"]), queries)
    for start in range(0, len(queries), _QUERIES_PER_BATCH):
        batch = slice(start, start + _QUERIES_PER_BATCH)
        scores = sum(
            vector_component[candidates[batch]] * query_component[:, None]
            for vector_component, query_component in zip(vectors.T, queries[batch].T)
        )
        candidate_ids = node_vec_ids.take(candidates[batch].ravel())
        parent_indices = candidate_ids.value_parent_indices().to_numpy()
        hits = np.rec.fromarrays(
            [
                start + parent_indices // candidates.shape[1],
                candidate_ids.flatten(),
                scores.ravel()[parent_indices],
            ],
            names=["row", "vec_id", "score"],
        )
        hits = hits[hits.vec_id != query_ids[hits.row]]
        hits = hits[np.lexsort([hits.vec_id, -hits.score, hits.row])]
        hits = hits[concat_ranges(0, np.bincount(hits.row - start)) < k]
        yield pa.table(
            [query_ids[hits.row], hits.vec_id, hits.score], schema=_EMPTY_HITS.schema
        )


def _brute_force_search(
    n: int, vectors: np.ndarray, _: np.ndarray, queries: np.ndarray
) -> np.ndarray:
    """Return the ``n`` nodes with the largest inner product for each query."""
    kth = max(len(vectors) - n, 0)
    return np.vstack(
        [(vectors @ query).argpartition(kth)[kth:].copy() for query in queries]
    )


def _group_by_dimension(table: pa.Table) -> dict[int, pa.Table]:
    dimensions = pc.list_value_length(table["embedding"])
    return {
        n: table.filter(pc.equal(dimensions, n))
        for n in dimensions.unique().to_pylist()
    }


def _to_matrix(lists: pa.ChunkedArray) -> np.ndarray:
    return pc.list_flatten(lists).to_numpy().reshape(len(lists), -1)
