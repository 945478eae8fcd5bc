"""Batched construction and search of a flat, robust-pruned graph over one shard's unit vectors.

The graph follows Subramanya et al., "DiskANN" (2019). It is stored as a matrix with one row of
neighbours per point. The index `len(points)` is the "no neighbour" sentinel and has its own row.
"""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np

from settlekit.llm.arrays import lengths_to_offsets, concat_ranges

QUERY_BATCH = 256
MEDOIDS = 6


@dataclass(frozen=True)
class GraphParams:
    """Graph parameters: maximum out-degree, search beam width and pruning relaxation factor."""

    degree: int = 16
    beam: int = 16
    alpha: float = 1.2


def fit_centroids(
    points: np.ndarray, num_clusters: int, too_alike: float, iterations: int = 5
) -> np.ndarray:
    """Run spherical k-means seeded with the first points, dropping near-duplicate centroids."""
    centroids = points[:num_clusters]
    for _ in range(iterations):
        sums = np.zeros_like(centroids)
        np.add.at(sums, (points @ centroids.T).argmax(axis=1), points)
        norms = np.linalg.norm(sums, axis=1, keepdims=True)
        centroids = np.divide(sums, norms, out=centroids.copy(), where=norms > 0)
        centroids = centroids[
            ~np.triu(centroids @ centroids.T >= too_alike, 1).any(axis=0)
        ]
    return centroids


def find_medoids(points: np.ndarray) -> np.ndarray:
    """Find the medoids of several clusters, so that searches cannot all get stuck in one."""
    return np.unique(
        (fit_centroids(points, MEDOIDS, too_alike=0.9) @ points.T).argmax(axis=1)
    )


def edges_to_graph(
    sources: np.ndarray, targets: np.ndarray, num_points: int, max_degree: int
) -> np.ndarray:
    """Build a neighbour matrix from an edge list, keeping the first `max_degree` per source."""
    order = np.argsort(sources, kind="stable")
    degrees = np.bincount(sources, minlength=num_points)
    columns = concat_ranges(0, degrees)
    graph = np.full(
        (num_points + 1, min(degrees.max(initial=1), max_degree)), num_points
    )
    selected_edges = order[columns < max_degree]
    graph[sources[selected_edges], columns[columns < max_degree]] = targets[
        selected_edges
    ]
    return graph


def _cosine_similarities(
    points: np.ndarray, queries: np.ndarray, nodes: np.ndarray
) -> np.ndarray:
    """Return each query's cosine similarity to its row of nodes, with -inf for sentinel entries."""
    dot_products = points.take(nodes, axis=0, mode="clip") @ points[queries, :, None]
    return np.where(nodes < len(points), dot_products[..., 0], -np.inf)


def _greedy_search(
    points: np.ndarray,
    graph: np.ndarray,
    queries: np.ndarray,
    entry_points: np.ndarray,
    beam_width: int,
) -> np.ndarray:
    """Return each query's search path, always expanding the nearest unexpanded node in its beam."""
    sentinel = len(points)
    rows = np.arange(len(queries))[:, None]
    seen = np.zeros((len(queries), sentinel + 1), bool)
    expanded = np.zeros_like(seen)
    beam = np.full((len(queries), beam_width), sentinel)
    similarities = np.full(beam.shape, -np.inf, np.float32)
    candidates, search_path = entry_points, []
    while True:
        candidates = np.where(seen[rows, candidates], sentinel, candidates)
        seen[rows, candidates] = True
        similarities = np.hstack(
            [similarities, _cosine_similarities(points, queries, candidates)]
        )
        top_k = np.argpartition(similarities, -beam_width, axis=1)[:, -beam_width:]
        beam = np.hstack([beam, candidates])[rows, top_k]
        similarities = similarities[rows, top_k]

        priorities = np.where(expanded[rows, beam], -np.inf, similarities)
        nearest_idx = priorities.argmax(axis=1, keepdims=True)
        current = np.where(
            priorities[rows, nearest_idx] > -np.inf, beam[rows, nearest_idx], sentinel
        )
        if (current == sentinel).all():
            return np.hstack(search_path)
        expanded[rows, current] = True
        search_path.append(current)
        candidates = graph[current[:, 0]]


def robust_prune(
    points: np.ndarray, nodes: np.ndarray, candidates: np.ndarray, params: GraphParams
) -> np.ndarray:
    """Repeatedly select each node's nearest candidate and prune those `alpha` times closer to it."""
    rows = np.arange(len(nodes))
    distances = np.where(
        candidates == nodes[:, None],
        np.inf,
        1 - _cosine_similarities(points, nodes, candidates),
    )
    vectors = points.take(candidates, axis=0, mode="clip")
    pairwise_distances = 1 - vectors @ vectors.transpose(0, 2, 1).copy()
    neighbours = np.empty((len(nodes), params.degree), np.int64)
    for slot in range(params.degree):
        nearest_idx = distances.argmin(axis=1)
        has_candidate = distances[rows, nearest_idx] < np.inf
        neighbours[:, slot] = np.where(
            has_candidate, candidates[rows, nearest_idx], len(points)
        )
        distances[
            params.alpha**2 * pairwise_distances[rows, nearest_idx] <= distances
        ] = np.inf
        distances[rows, nearest_idx] = np.inf
    return neighbours


def build_graph(points: np.ndarray, params: GraphParams) -> np.ndarray:
    """Build the graph in growing batches: search, prune, then add reverse edges and prune again."""
    num_points = len(points)
    medoids = find_medoids(points)
    graph = np.full((num_points + 1, params.degree), num_points)
    graph[medoids] = robust_prune(
        points, medoids, np.tile(medoids, (len(medoids), 1)), params
    )
    pending = np.setdiff1d(np.arange(num_points), medoids)
    while len(pending):
        batch, pending = np.split(
            pending, [min(num_points - len(pending), QUERY_BATCH)]
        )
        search_paths = _greedy_search(
            points, graph, batch, np.tile(medoids, (len(batch), 1)), params.beam
        )
        graph[batch] = robust_prune(points, batch, search_paths, params)

        neighbour_ranks, rows = np.nonzero(graph[batch].T < num_points)
        reverse_graph = edges_to_graph(
            graph[batch[rows], neighbour_ranks], batch[rows], num_points, params.degree
        )
        affected = np.flatnonzero(reverse_graph[:, 0] < num_points)
        graph[affected] = robust_prune(
            points, affected, np.hstack([graph, reverse_graph])[affected], params
        )
    return graph


def range_search(
    points: np.ndarray,
    graph: np.ndarray,
    shards: np.ndarray,
    min_cosine: float,
    params: GraphParams,
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield batches of query indices with a boolean mask of the in-range points found for each.

    A greedy search from each shard's medoids finds the initial candidates. From those and from the
    query point itself, the search expands along edges, in both directions, until it finds no new
    points with a similarity of at least `min_cosine`.
    """
    num_points = len(points)
    shard_members = [np.flatnonzero(shards == shard) for shard in np.unique(shards)]
    shard_medoids = [
        members[find_medoids(points[members])] for members in shard_members
    ]
    sources, columns = np.nonzero(graph < num_points)
    targets = graph[sources, columns]
    edges = np.unique(
        np.concatenate([sources * num_points + targets, targets * num_points + sources])
    )
    degrees = np.bincount(edges // num_points, minlength=num_points)
    neighbours = edges % num_points
    offsets = lengths_to_offsets(degrees)

    for queries in np.split(
        np.arange(num_points), range(QUERY_BATCH, num_points, QUERY_BATCH)
    ):
        entry_points = (
            np.tile(medoids, (len(queries), 1)) for medoids in shard_medoids
        )
        search_paths = [
            _greedy_search(points, graph, queries, entries, params.beam)
            for entries in entry_points
        ]
        seen, matches = np.zeros((2, len(queries), num_points), bool)
        reached = np.zeros((len(queries), num_points + 1), bool)
        np.put_along_axis(
            reached, np.column_stack([queries, *search_paths]), True, axis=1
        )
        while (frontier := reached[:, :num_points] & ~seen).any():
            seen |= frontier
            rows, nodes = np.nonzero(
                filter_pairs_by_cosine(points[queries], points, frontier, min_cosine)
            )
            matches[rows, nodes] = True
            next_nodes = neighbours[concat_ranges(offsets[nodes], degrees[nodes])]
            reached[np.repeat(rows, degrees[nodes]), next_nodes] = True
        yield queries, matches


def filter_pairs_by_cosine(
    left: np.ndarray, right: np.ndarray, pair_mask: np.ndarray, min_cosine: float
) -> np.ndarray:
    """Filter a mask of unit-vector pairs to those with a similarity of at least `min_cosine`."""
    rows = np.flatnonzero(pair_mask.any(axis=1))
    columns = np.flatnonzero(pair_mask.any(axis=0))
    matches = pair_mask.copy()
    matches[np.ix_(rows, columns)] &= left[rows] @ right[columns].T >= min_cosine
    return matches
