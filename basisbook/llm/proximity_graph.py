"""Build and search a single-layer, robustly pruned proximity graph over one shard of unit vectors.

Implements the Vamana graph of Subramanya et al., "DiskANN" (2019). Inserts and searches are batched,
so every step is vectorised. A graph is a matrix with one adjacency list per row, padded with the
number of points as a sentinel. Distances, including `GraphSearch.gaps`, are 1 - cosine similarity.
"""

import numpy as np

from basisbook.llm.common.arrays import index_in_run, is_run_start

MAX_DEGREE = 24
QUERY_BATCH_SIZE = 256

# Prune an edge if a selected neighbour is closer to its target by this factor, in squared distance.
_PRUNE_ALPHA_SQUARED = 1.2**2
_NUM_BATCH_NEIGHBOURS = 4
_PAIR_BATCH_SIZE = 1 << 13


def find_medoid(points: np.ndarray) -> int:
    """Return the index of the point closest to the centroid."""
    return int(np.argmax(points @ points.mean(axis=0)))


def build_graph(points: np.ndarray, beam: int) -> np.ndarray:
    """Insert points in growing batches, adding bidirectional edges to nodes visited by beam search."""
    num_points = len(points)
    entry_point = find_medoid(points)
    graph = np.full((num_points, MAX_DEGREE), num_points, np.int32)
    pending = np.random.default_rng(0).permutation(
        np.delete(np.arange(num_points), entry_point)
    )
    while len(pending):
        batch, pending = np.split(
            pending, [min(num_points - len(pending), QUERY_BATCH_SIZE)]
        )
        visited = GraphSearch(points, graph, points[batch]).walk(entry_point, beam)
        graph[batch] = _robust_prune(
            points, batch, np.hstack([visited, _find_batch_neighbours(points, batch)])
        )

        rows, slots = np.nonzero(graph[batch] < num_points)
        targets, reverse_edges = _group_into_padded_rows(
            graph[batch][rows, slots], batch[rows], num_points
        )
        merged_edges = np.sort(
            np.hstack([graph[targets], reverse_edges[:, :MAX_DEGREE]]), axis=1
        )
        exceeds_degree = merged_edges[:, MAX_DEGREE] < num_points
        graph[targets] = merged_edges[:, :MAX_DEGREE]
        graph[targets[exceeds_degree]] = _robust_prune(
            points, targets[exceeds_degree], merged_edges[exceeds_degree]
        )
    return graph


def graph_from_edges(
    sources: np.ndarray, targets: np.ndarray, num_points: int
) -> np.ndarray:
    """Build a graph of padded adjacency lists from an edge list."""
    nodes, adjacency_lists = _group_into_padded_rows(sources, targets, num_points)
    graph = np.full((num_points, adjacency_lists.shape[1]), num_points, np.int32)
    graph[nodes] = adjacency_lists
    return graph


class GraphSearch:
    """Batched graph search. `gaps` holds query-to-point distances, or infinity if not yet computed."""

    def __init__(self, points: np.ndarray, graph: np.ndarray, queries: np.ndarray):
        self._points = points
        self._graph = graph
        self._queries = queries
        self.gaps = np.full((len(queries), len(points) + 1), np.inf, np.float32)

    def measure(self, query_indices: np.ndarray, point_indices: np.ndarray) -> None:
        """Compute the cosine distance of each (query, point) pair and store it in `gaps`."""
        for start in range(0, len(query_indices), _PAIR_BATCH_SIZE):
            query_idx, point_idx = (
                idx[start : start + _PAIR_BATCH_SIZE]
                for idx in (query_indices, point_indices)
            )
            similarities = np.einsum(
                "nd,nd->n", self._queries[query_idx], self._points[point_idx]
            )
            self.gaps[query_idx, point_idx] = 1 - similarities

    def walk(self, entry_point: int, beam: int) -> np.ndarray:
        """Run a greedy beam search of width `beam` for each query and return the visited nodes."""
        num_queries = len(self._queries)
        sentinel = len(self._points)
        active = np.arange(num_queries)
        nearest = np.full((num_queries, beam), sentinel)
        nearest[:, 0] = entry_point
        is_unvisited, visited = nearest < sentinel, []
        self.measure(active, nearest[:, 0])
        while len(active):
            slots = is_unvisited[active].argmax(axis=1)
            is_unvisited[active, slots] = False
            visited.append(np.full(num_queries, sentinel))
            visited[-1][active] = nearest[active, slots]

            neighbours = self._graph[nearest[active, slots]]
            is_new = (neighbours < sentinel) & np.isinf(
                self.gaps[active[:, None], neighbours]
            )
            self.measure(active[np.nonzero(is_new)[0]], neighbours[is_new])
            candidates = np.hstack(
                [nearest[active], np.where(is_new, neighbours, sentinel)]
            )
            best = np.argsort(self.gaps[active[:, None], candidates], axis=1)[:, :beam]
            nearest[active] = np.take_along_axis(candidates, best, 1)
            is_unvisited[active] = np.take_along_axis(
                np.hstack([is_unvisited[active], is_new]), best, 1
            )
            active = active[is_unvisited[active].any(axis=1)]
        return np.column_stack(visited)

    def widen(self, radius: float) -> None:
        """Run a range search, expanding every point found within `radius` with no beam limit."""
        visited = np.zeros(self.gaps.shape, bool)
        while (frontier := (self.gaps <= radius) & ~visited).any():
            visited |= frontier
            # Queries in a dense cluster visit the same points, so expand them with one matrix product.
            sources = np.flatnonzero(frontier.any(axis=0))
            adjacency = np.zeros((len(sources), self.gaps.shape[1]), np.float32)
            np.put_along_axis(adjacency, self._graph[sources], 1, axis=1)
            is_adjacent = frontier[:, sources].astype(np.float32) @ adjacency > 0
            self.measure(*np.nonzero((is_adjacent & np.isinf(self.gaps))[:, :-1]))


def _find_batch_neighbours(points: np.ndarray, batch: np.ndarray) -> np.ndarray:
    """Find each point's nearest neighbours within its batch, which graph search cannot reach yet."""
    distances = 1 - points[batch] @ points[batch].T
    np.fill_diagonal(distances, np.inf)
    return batch[
        np.argsort(distances, axis=1)[:, : min(_NUM_BATCH_NEIGHBOURS, len(batch) - 1)]
    ]


def _group_into_padded_rows(
    keys: np.ndarray, values: np.ndarray, padding: int
) -> tuple[np.ndarray, np.ndarray]:
    """Group `values` by key, returning the distinct keys and a padded row of values for each."""
    order = np.argsort(keys, kind="stable")
    is_group_start = is_run_start(keys[order])
    positions = index_in_run(keys[order])
    padded_rows = np.full(
        (is_group_start.sum(), positions.max(initial=0) + 1), padding, np.int32
    )
    padded_rows[np.cumsum(is_group_start) - 1, positions] = values[order]
    return keys[order][is_group_start], padded_rows


def _robust_prune(
    points: np.ndarray, nodes: np.ndarray, candidates: np.ndarray
) -> np.ndarray:
    """Repeatedly select each node's nearest candidate and prune those much closer to it than to the node."""
    sentinel = len(points)
    rows = np.arange(len(nodes))
    vectors = points.take(candidates, axis=0, mode="clip")
    distances = np.where(
        candidates < sentinel,
        1 - np.einsum("ncd,nd->nc", vectors, points[nodes]),
        np.inf,
    )
    pairwise_distances = 1 - vectors @ vectors.swapaxes(1, 2)
    selected = np.full((len(nodes), MAX_DEGREE), sentinel, np.int32)
    for slot in range(min(MAX_DEGREE, candidates.shape[1])):
        best = distances.argmin(axis=1)
        selected[:, slot] = np.where(
            np.isfinite(distances[rows, best]), candidates[rows, best], sentinel
        )
        distances[_PRUNE_ALPHA_SQUARED * pairwise_distances[rows, best] < distances] = (
            np.inf
        )
        distances[rows, best] = np.inf
    return selected
