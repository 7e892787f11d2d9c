"""A directed graph index over one shard of vectors, for maximum inner product beam search.

Points are inserted in batches, following Subramanya et al., "DiskANN" (2019). A greedy search finds
candidate neighbours for each new point. Robust pruning keeps a candidate unless an already selected
neighbour is ``alpha`` times closer to it, so edges point in diverse directions. Each selected edge
also gets a reverse edge, and any point that exceeds its edge capacity is pruned again.

Edges are stored as a matrix with one adjacency list per row, padded with a sentinel equal to the
number of points.
"""

from dataclasses import dataclass

import numpy as np

from lousa.llm.batches import concat_ranges

_BATCH_SIZE = 128
_EXPANSIONS_PER_STEP = 4


@dataclass(frozen=True)
class GraphConfig:
    """Graph construction parameters.

    Pruning keeps up to ``degree`` edges per point out of ``n_proposals`` candidates. Reverse edges
    can raise a point's out-degree to twice ``degree``.
    """

    degree: int = 32
    n_proposals: int = 64
    alpha: float = 1.2


def build_graph(vectors: np.ndarray, config: GraphConfig) -> np.ndarray:
    """Build the edge matrix for vectors, which are assumed to be in no particular order."""
    points, n = _scale_and_pad(vectors), len(vectors)
    edges = np.full((n + 1, 2 * config.degree), n, np.int32)
    n_inserted = 1
    while n_inserted < n:
        new_nodes = np.arange(
            n_inserted, min(n, n_inserted + min(1 + n_inserted // 8, _BATCH_SIZE))
        )
        candidates = _beam_search(
            points, edges, n_inserted, points[new_nodes], config.n_proposals
        )
        edges[new_nodes, : config.degree] = _robust_prune(
            points, new_nodes, candidates, config
        )
        _add_reverse_edges(points, edges, new_nodes, config)
        n_inserted += len(new_nodes)
    return edges[:n]


def search_graph(
    vectors: np.ndarray, edges: np.ndarray, queries: np.ndarray, beam_width: int
) -> np.ndarray:
    """Return the top ``beam_width`` points found per query, or all points if there are fewer."""
    points, n = _scale_and_pad(vectors), len(vectors)
    edges = np.vstack([edges, np.full(edges.shape[1], n, edges.dtype)])
    scaled_queries = (queries / np.abs(queries).max(axis=1, keepdims=True)).astype(
        np.float32
    )
    batches = np.split(
        scaled_queries, range(_BATCH_SIZE, len(scaled_queries), _BATCH_SIZE)
    )
    return np.vstack(
        [_beam_search(points, edges, n, batch, beam_width) for batch in batches]
    )


def _scale_and_pad(vectors: np.ndarray) -> np.ndarray:
    """Scale the vectors to fit in float32 and append a zero row for the sentinel index."""
    return np.pad(vectors / np.abs(vectors).max(), [(0, 1), (0, 0)]).astype(np.float32)


def _beam_search(
    points: np.ndarray,
    edges: np.ndarray,
    n_inserted: int,
    queries: np.ndarray,
    beam_width: int,
) -> np.ndarray:
    """Expand the best unvisited points in each beam until none remain.

    Each beam is initialized with the first ``beam_width`` points. Unlike a single entry point,
    these cannot all lie in one tight cluster unless nearly all points do.
    """
    sentinel = len(points) - 1
    beam_width = min(beam_width, n_inserted)
    rows = np.arange(len(queries))[:, None]
    beam = np.tile(np.arange(beam_width), (len(queries), 1))
    scores = queries @ points[:beam_width].T
    is_open = np.ones(beam.shape, bool)
    is_seen = np.zeros((len(queries), len(points)), bool)
    is_seen[:, :beam_width] = is_seen[:, sentinel] = True
    while is_open.any():
        best = _top_n_indices(np.where(is_open, scores, -np.inf), _EXPANSIONS_PER_STEP)
        neighbours = edges[np.where(is_open[rows, best], beam[rows, best], sentinel)]
        is_open[rows, best] = False
        is_new = np.empty(neighbours.shape, bool)
        for step in range(neighbours.shape[1]):
            is_new[:, step] = ~is_seen[rows, neighbours[:, step]]
            is_seen[rows, neighbours[:, step]] = True
        neighbours = neighbours.reshape(len(queries), -1)
        is_new = is_new.reshape(len(queries), -1)
        neighbour_scores = (
            points[np.where(is_new, neighbours, sentinel)] @ queries[:, :, None]
        )[:, :, 0]
        scores = np.hstack([scores, np.where(is_new, neighbour_scores, -np.inf)])
        top_indices = rows, _top_n_indices(scores, beam_width)
        beam = np.hstack([beam, neighbours])[top_indices]
        is_open = np.hstack([is_open, is_new])[top_indices]
        scores = scores[top_indices]
    return beam


def _robust_prune(
    points: np.ndarray, sources: np.ndarray, candidates: np.ndarray, config: GraphConfig
) -> np.ndarray:
    """Select up to ``degree`` edges for each source from its distinct candidates, best first.

    Candidates that pass without relaxation (``alpha`` = 1) take priority, so edges within a tight
    cluster cannot displace the long-range edges that leave it.
    """
    sentinel = len(points) - 1
    rows = np.arange(len(sources))[:, None]
    scores = (points[candidates] @ points[sources, :, None])[:, :, 0]
    candidates = candidates[
        rows, np.where(candidates == sentinel, np.inf, -scores).argsort(axis=1)
    ]
    offsets = points[candidates] - points[sources, None]
    gram_matrix = offsets @ offsets.mT
    source_sq_dists = gram_matrix.diagonal(axis1=1, axis2=2)
    pairwise_sq_dists = (
        source_sq_dists[:, :, None] + source_sq_dists[:, None] - 2 * gram_matrix
    )
    priority = np.zeros(candidates.shape, np.int8)
    for alpha in (1, config.alpha):
        is_selected = candidates != sentinel
        for i in range(candidates.shape[1] - 1):
            remaining = slice(i + 1, None)
            is_occluded = (
                alpha**2 * pairwise_sq_dists[:, i, remaining]
                <= source_sq_dists[:, remaining]
            )
            is_selected[:, remaining] &= ~(is_occluded & is_selected[:, i, None])
        priority = 2 * priority + is_selected
    ranked = np.where(priority > 0, candidates, sentinel)[
        rows, (-priority).argsort(axis=1, stable=True)
    ]
    return np.pad(ranked, [(0, 0), (0, config.degree)], constant_values=sentinel)[
        :, : config.degree
    ]


def _add_reverse_edges(
    points: np.ndarray, edges: np.ndarray, new_nodes: np.ndarray, config: GraphConfig
) -> None:
    """Add a reverse edge for each out-edge of ``new_nodes``, pruning targets that overflow."""
    sentinel = len(points) - 1
    capacity = edges.shape[1]
    sources, slots = (edges[new_nodes] != sentinel).nonzero()
    neighbours = edges[new_nodes[sources], slots]
    targets, n_incoming = np.unique(neighbours, return_counts=True)
    n_edges = (edges[targets] != sentinel).sum(axis=1)
    extended_edges = np.pad(
        edges[targets], [(0, 0), (0, n_incoming.max())], constant_values=sentinel
    )
    insert_indices = np.repeat(np.arange(len(targets)), n_incoming), concat_ranges(
        n_edges, n_incoming
    )
    extended_edges[insert_indices] = new_nodes[sources[neighbours.argsort(stable=True)]]
    edges[targets] = extended_edges[:, :capacity]
    overflow_rows = (n_edges + n_incoming > capacity).nonzero()[0]
    for start in range(0, len(overflow_rows), _BATCH_SIZE):
        batch = overflow_rows[start : start + _BATCH_SIZE]
        pruned = _robust_prune(points, targets[batch], extended_edges[batch], config)
        edges[targets[batch]] = np.pad(
            pruned, [(0, 0), (0, config.degree)], constant_values=sentinel
        )


def _top_n_indices(scores: np.ndarray, n: int) -> np.ndarray:
    """Return the column indices of each row's ``n`` largest scores, unsorted."""
    n = min(n, scores.shape[1])
    return scores.argpartition(-n, axis=1)[:, -n:]
