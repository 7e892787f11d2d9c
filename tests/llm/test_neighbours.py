import math

import numpy as np
import pyarrow as pa
import pytest

from lousa.llm import neighbours, queries
from lousa.llm.neighbours import GraphIndex
from lousa.llm.pruned_graph import GraphConfig, build_graph, search_graph
from tests.support.compare import assert_same_rows, read_stored_rows

SCHEMA = pa.schema({"vec_id": pa.int64(), "embedding": pa.list_(pa.float64())})


def table(spark, rows):
    records = [dict(zip(SCHEMA.names, row)) for row in rows]
    return spark.createDataFrame(pa.Table.from_pylist(records, SCHEMA))


def reference_nearest_neighbours(rows, k: int) -> list[tuple]:
    results = []
    for query_id, query in (row for row in rows if row[0] % 20 == 0):
        candidates = [
            row for row in rows if row[0] != query_id and len(row[1]) == len(query)
        ]
        ranked = sorted(
            (-float(np.dot(query, vector)), vec_id) for vec_id, vector in candidates
        )
        results += [
            (query_id, rank, vec_id, 0 - neg_score)
            for rank, (neg_score, vec_id) in enumerate(ranked[:k], 1)
        ]
    return results


@pytest.mark.parametrize("kind", ["even", "unequal lengths", "one tight cluster"])
def test_narrow_beam_search_recall_exceeds_90_percent(kind):
    rng = np.random.default_rng(0)
    vectors = rng.normal(size=(3200, 32))
    if kind == "unequal lengths":
        vectors *= rng.lognormal(0, 0.7, (len(vectors), 1))
    if kind == "one tight cluster":
        vectors[::3] = vectors[0] + 0.05 * vectors[::3]
    points = vectors[:3000]
    query_vectors = vectors[3000:]
    edges = build_graph(points, GraphConfig())
    assert (edges != np.arange(3000)[:, None]).all() and (edges[:, 0] < 3000).all()
    exact = (-query_vectors @ points.T).argsort(axis=1)[:, :20]
    beams = search_graph(points, edges, query_vectors, 64)
    assert np.mean([np.isin(top_k, beam) for top_k, beam in zip(exact, beams)]) > 0.9


def test_pruning_yields_sparse_graph_for_points_on_a_curve():
    angles = np.random.default_rng(0).uniform(0, math.tau, 2000)
    points = np.column_stack([np.cos(angles), np.sin(angles)])
    n_strict_edges, n_relaxed_edges = (
        (build_graph(points, GraphConfig(alpha=a)) < 2000).sum() for a in (1, 2)
    )
    assert n_strict_edges < 8 * 2000 < n_relaxed_edges


def test_search_handles_invalid_vectors_ties_and_few_candidates(spark, like_a_cluster):
    valid_rows = [
        *((n, [1.0, 2.0]) for n in range(100)),
        *((n, [float(n % 7 - 3), float(n % 5 + 1)]) for n in range(100, 161)),
        (180, [1.0, 0.0, 0.0]),
        (181, [-1.0, 5.0, 0.0]),
        (200, [3.0]),
    ]
    invalid_vectors = [
        None,
        [],
        [0.0, 0.0],
        [1.0, None],
        [math.nan, 1.0],
        [-math.inf, 1.0],
    ]
    rows = [
        *valid_rows,
        *valid_rows[:30],
        *zip(range(220, 999, 20), invalid_vectors),
        (None, [9.0, 9.0]),
    ]
    vectors = table(spark, rows).selectExpr(
        "*", "1 AS shard", "2 AS hash", "3 AS score"
    )
    index = GraphIndex.build(vectors, shard_size=60)
    result = index.search(vectors.filter("vec_id % 20 = 0"), k=20, block_size=5)
    assert_same_rows(result, reference_nearest_neighbours(valid_rows, 20))


def test_recall_is_measured_against_exact_search(spark):
    rows = list(enumerate(np.random.default_rng(0).normal(size=(900, 24)).tolist()))
    vectors = table(spark, rows)
    query_vectors = vectors.filter("vec_id % 20 = 0")
    low_recall_index = GraphIndex.build(
        vectors, GraphConfig(degree=2, n_proposals=2), shard_size=500
    )
    exact = low_recall_index.search_exactly(query_vectors, k=5)
    assert_same_rows(exact, reference_nearest_neighbours(rows, 5))
    assert (
        0
        < neighbours.recall(
            low_recall_index.search(query_vectors, k=5, beam_width=1), exact
        )
        < 0.9
    )


def test_nearest_embeddings_recall_exceeds_90_percent(spark, data_root):
    data_dir = str(data_root / "sf0.1")
    rows = [
        (r["vec_id"], np.array(r["embedding"]))
        for r in read_stored_rows(data_dir, "embeddings")
    ]
    exact = {
        (query_id, vec_id): score
        for query_id, _, vec_id, score in reference_nearest_neighbours(rows, 20)
    }
    results = queries.nearest_embeddings(spark, data_dir).collect()
    true_positives = [
        row
        for row in results
        if math.isclose(row.score, exact.get((row[0], row[2]), 9))
    ]
    assert len(results) == len(exact) and len(true_positives) > 0.9 * len(exact)
