"""Vamana graph index over one shard of unit vectors (Subramanya et al., NeurIPS 2019).

The graph is stored as a matrix with one adjacency list per row, padded with -1. Queries in a batch are
searched in lockstep, so each step takes only a few vectorised operations.
"""

import numpy as np

from ledgersift.llm.arrays import (
    lengths_to_offsets,
    concat_ranges,
    lengths_to_row_indices,
)

_ALPHAS = (1.0, 1.2)
_MEDOIDS = 8
_RANDOM_EDGES = 2
_NUMBERS_PER_BLOCK = 1 << 18


def build_graph(vectors: np.ndarray, degree: int, beam: int) -> np.ndarray:
    """Build the graph by refining random edges in two passes of greedy search, pruning and reverse-edge insertion.

    A few random edges are kept, so a cluster that fills its members' adjacency lists isn't disconnected.
    """
    num_vertices = len(vectors)
    random_graph = np.random.default_rng(0).integers(
        num_vertices, size=(num_vertices, degree)
    )
    graph = random_graph
    entry_points = np.tile(find_medoids(vectors), (num_vertices, 1))
    for alpha in _ALPHAS:
        candidates, _ = greedy_search(vectors, graph, vectors, entry_points, beam)
        graph = robust_prune(vectors, np.hstack([candidates, graph]), degree, alpha)
        # Transposing orders edges by neighbour rank, so truncating a row keeps the best-ranked reverse edges.
        reverse_graph = build_adjacency(
            graph.T.ravel(),
            np.tile(np.arange(num_vertices), graph.shape[1]),
            num_vertices,
        )[:, :degree]
        graph = robust_prune(vectors, np.hstack([graph, reverse_graph]), degree, alpha)
    return np.hstack([graph, random_graph[:, :_RANDOM_EDGES]])


def robust_prune(
    vectors: np.ndarray, candidates: np.ndarray, degree: int, alpha: float
) -> np.ndarray:
    """Select each vertex's neighbours nearest first, skipping candidates `alpha` times closer to a selected one."""
    vertex_ids, candidates = np.arange(len(vectors))[:, None], np.sort(
        candidates, axis=1
    )
    eligible = (
        (candidates >= 0)
        & (candidates != vertex_ids)
        & (np.diff(candidates, axis=1, prepend=-1) != 0)
    )
    # For unit vectors, 1 - cosine is half the squared Euclidean distance.
    distances = 1 - _compute_cosines(
        vectors, vertex_ids.ravel(), vectors, candidates, eligible
    )
    order = np.argsort(distances, axis=1)
    candidates, distances, eligible = (
        np.take_along_axis(x, order, axis=1) for x in (candidates, distances, eligible)
    )
    for rows in _block_slices(
        len(vectors),
        candidates.shape[1] * max(vectors.shape[1], candidates.shape[1]) // 8,
    ):
        candidate_vectors = vectors[candidates[rows]]
        not_occluded = (
            alpha**2 * (1 - candidate_vectors @ candidate_vectors.transpose(0, 2, 1))
            > distances[rows, None, :]
        )
        for rank in range(candidates.shape[1] - 1):
            eligible[rows, rank + 1 :] &= (
                not_occluded[:, rank, rank + 1 :] | ~eligible[rows, rank, None]
            )
    selected = np.argsort(~eligible, axis=1, kind="stable")[:, :degree]
    return np.take_along_axis(np.where(eligible, candidates, -1), selected, axis=1)


def greedy_search(
    vectors: np.ndarray,
    graph: np.ndarray,
    queries: np.ndarray,
    entry_points: np.ndarray,
    beam: int,
) -> tuple[np.ndarray, np.ndarray]:
    """Expand each query's nearest unexpanded vertex until its `beam` nearest have all been expanded.

    Returns those vertices and a query-by-vertex cosine similarity matrix, with NaN for unvisited vertices.
    """
    similarities = np.full((len(queries), len(vectors)), np.nan, np.float32)
    beam_vertices = np.full((len(queries), beam), -1)
    beam_cosines = np.full(beam_vertices.shape, -np.inf, np.float32)
    unexpanded = np.zeros(beam_vertices.shape, bool)
    active = np.arange(len(queries))
    candidates = entry_points
    while len(active):
        unvisited = (candidates >= 0) & np.isnan(
            similarities[active[:, None], candidates]
        )
        new_cosines = _compute_cosines(queries, active, vectors, candidates, unvisited)
        similarities[active[np.nonzero(unvisited)[0]], candidates[unvisited]] = (
            new_cosines[unvisited]
        )
        nearest = np.argsort(-np.hstack([beam_cosines[active], new_cosines]), axis=1)[
            :, :beam
        ]
        nearest += np.arange(len(active))[:, None] * (beam + candidates.shape[1])
        for state, new_values in (
            (beam_cosines, new_cosines),
            (beam_vertices, candidates),
            (unexpanded, unvisited),
        ):
            state[active] = np.hstack([state[active], new_values]).take(nearest)
        active = active[unexpanded[active].any(axis=1)]
        next_index = unexpanded[active].argmax(axis=1)
        unexpanded[active, next_index] = False
        candidates = graph[beam_vertices[active, next_index]]
    return beam_vertices, similarities


def range_search(
    vectors: np.ndarray,
    graph: np.ndarray,
    queries: np.ndarray,
    entry_points: np.ndarray,
    beam: int,
    min_cosine: float,
) -> np.ndarray:
    """Return a query-by-vertex mask of the matches found with a cosine similarity of at least `min_cosine`.

    Greedy search finds the initial matches. These are expanded breadth-first, along edges in both
    directions, until no new match is found, so the number of matches is unbounded.
    """
    _, similarities = greedy_search(vectors, graph, queries, entry_points, beam)
    edges = np.nonzero(graph >= 0)[0], graph[graph >= 0]
    sources, targets = np.divmod(
        np.unique(np.append(*edges) * len(graph) + np.append(*edges[::-1])), len(graph)
    )
    degrees = np.bincount(sources, minlength=len(graph))
    offsets, (query_ids, vertex_ids) = lengths_to_offsets(degrees), np.nonzero(
        similarities >= min_cosine
    )
    while len(query_ids):
        is_candidate = np.zeros(similarities.shape, bool)
        for block in _block_slices(len(query_ids), graph.shape[1]):
            counts = degrees[vertex_ids[block]]
            is_candidate[
                np.repeat(query_ids[block], counts),
                targets[concat_ranges(offsets[vertex_ids[block]], counts)],
            ] = True
        query_ids, vertex_ids = np.nonzero(is_candidate & np.isnan(similarities))
        similarities[query_ids, vertex_ids] = cosines = paired_dot_products(
            queries, query_ids, vectors, vertex_ids
        )
        query_ids = query_ids[cosines >= min_cosine]
        vertex_ids = vertex_ids[cosines >= min_cosine]
    return similarities >= min_cosine


def find_medoids(vectors: np.ndarray) -> np.ndarray:
    """Return the vertices nearest to the k-means centroids, for use as search entry points."""
    return np.unique((vectors @ k_means(vectors, _MEDOIDS).T).argmax(axis=0))


def k_means(points: np.ndarray, num_clusters: int, iterations: int = 6) -> np.ndarray:
    """Return at most `num_clusters` centroids, using Lloyd's algorithm initialised from random points."""
    centroids = points[np.random.default_rng(0).permutation(len(points))[:num_clusters]]
    for _ in range(iterations):
        sums = centroids.copy()
        counts = np.ones(len(centroids), points.dtype)
        for rows in _block_slices(len(points), len(centroids)):
            membership = (
                score_centroids(points[rows], centroids).argmax(axis=1)
                == np.arange(len(centroids))[:, None]
            )
            sums += membership @ points[rows]
            counts += membership.sum(axis=1)
        centroids = sums / counts[:, None]
    return centroids


def score_centroids(points: np.ndarray, centroids: np.ndarray) -> np.ndarray:
    """Score every centroid for each point, such that nearer centroids score higher."""
    return points @ centroids.T - (centroids * centroids).sum(axis=1) / 2


def build_adjacency(
    sources: np.ndarray, targets: np.ndarray, num_vertices: int
) -> np.ndarray:
    """Build padded adjacency lists, preserving edge order and dropping edges with a -1 endpoint."""
    valid = (sources >= 0) & (targets >= 0)
    degrees = np.bincount(sources[valid], minlength=num_vertices)
    graph = np.full((num_vertices, degrees.max(initial=1)), -1)
    graph[lengths_to_row_indices(degrees), concat_ranges(0, degrees)] = targets[valid][
        np.argsort(sources[valid], kind="stable")
    ]
    return graph


def paired_dot_products(
    left: np.ndarray, left_rows: np.ndarray, right: np.ndarray, right_rows: np.ndarray
) -> np.ndarray:
    """Return the dot product of `left[left_rows[i]]` and `right[right_rows[i]]` for each i."""
    products = np.empty(len(left_rows), left.dtype)
    for block in _block_slices(len(left_rows), 4 * left.shape[1]):
        products[block] = np.einsum(
            "ij,ij->i",
            left.take(left_rows[block], axis=0),
            right.take(right_rows[block], axis=0),
        )
    return products


def _compute_cosines(
    queries: np.ndarray,
    query_ids: np.ndarray,
    vectors: np.ndarray,
    vertex_ids: np.ndarray,
    mask: np.ndarray,
):
    cosines = np.full(vertex_ids.shape, -np.inf, np.float32)
    cosines[mask] = paired_dot_products(
        queries, query_ids[np.nonzero(mask)[0]], vectors, vertex_ids[mask]
    )
    return cosines


def _block_slices(num_rows: int, row_width: int) -> list[slice]:
    step = max(1, _NUMBERS_PER_BLOCK // max(row_width, 1))
    return [slice(start, start + step) for start in range(0, num_rows, step)]
