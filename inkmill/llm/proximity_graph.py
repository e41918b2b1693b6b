"""A single-layer proximity graph over one shard of unit vectors: robust pruning and greedy search.

Implements the Vamana graph of Subramanya et al. (2019), with batched insertion and search.
All distances are cosine distances (one minus the cosine similarity).
"""

from dataclasses import dataclass

import numpy as np

from inkmill.functions.arrays import lengths_to_offsets, run_start_mask, concat_ranges
from inkmill.llm.vectors import paired_dot_products

# Prune an edge if a selected neighbour is this many times closer to its target than the source is.
ALPHA = 1.2

# Entry points in addition to the medoid, so that a search cannot get stuck in one tight cluster.
N_EXTRA_ENTRY_POINTS = 4

# Total number of beam slots across all queries in one search batch.
BEAM_SLOTS = 1 << 14

# Empty-slot sentinel. A beam entry packs the distance bits, node id and a low "expanded" bit.
NO_ENTRY = np.uint64(2**64 - 1)


@dataclass(frozen=True)
class Graph:
    """Unit vectors and their flattened adjacency lists."""

    vectors: np.ndarray
    degrees: np.ndarray
    neighbors: np.ndarray

    @classmethod
    def from_edges(
        cls, vectors: np.ndarray, sources: np.ndarray, targets: np.ndarray
    ) -> "Graph":
        """Build an undirected graph from an edge list."""
        sources, targets = _distinct_pairs(
            np.append(sources, targets), np.append(targets, sources)
        )
        return cls(vectors, np.bincount(sources, minlength=len(vectors)), targets)

    def search(
        self, queries: np.ndarray, entry_nodes: np.ndarray, width: int
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Run a greedy beam search for each query, starting from its row of ``entry_nodes``.

        Returns the query indices, node ids and distances of up to ``width`` results per query.
        """
        batch_size = max(BEAM_SLOTS // width, 1)
        beams = np.vstack(
            [
                self._beams(
                    queries[i : i + batch_size], entry_nodes[i : i + batch_size], width
                )
                for i in range(0, len(queries), batch_size)
            ]
        )
        occupied = beams != NO_ENTRY
        distances = (beams[occupied] >> 32).astype(np.uint32).view(np.float32)
        return np.nonzero(occupied)[0], _decode_node_ids(beams[occupied]), distances

    def within(
        self,
        queries: np.ndarray,
        entry_nodes: np.ndarray,
        radius: float,
        width: int,
        max_width: int,
    ) -> tuple[np.ndarray, np.ndarray]:
        """Run a range search and return the query indices and node ids found within ``radius``.

        A query is retried with twice the beam width if matches fill at least half of its beam. Once
        the width would exceed ``max_width``, it falls back to a brute-force scan of the shard.
        """
        pending, pairs = np.arange(len(queries)), []
        while len(pending) and width <= max_width:
            rows, nodes, distances = self.search(
                queries[pending], entry_nodes[pending], width
            )
            rows = rows[distances <= radius]
            nodes = nodes[distances <= radius]
            needs_retry = 2 * np.bincount(rows, minlength=len(pending)) >= width
            pairs.append((pending[rows[~needs_retry[rows]]], nodes[~needs_retry[rows]]))
            pending, width = pending[needs_retry], 2 * width
        rows, nodes = np.nonzero(1 - queries[pending] @ self.vectors.T <= radius)
        return tuple(map(np.concatenate, zip(*pairs, (pending[rows], nodes))))

    def _beams(
        self, queries: np.ndarray, entry_nodes: np.ndarray, width: int
    ) -> np.ndarray:
        n_queries = len(queries)
        n_nodes = len(self.vectors)
        offsets = lengths_to_offsets(self.degrees)
        beams = np.full((n_queries, width), NO_ENTRY)
        visited = np.zeros(n_queries * n_nodes, np.int32)
        rows = np.arange(n_queries).repeat(entry_nodes.shape[1])
        nodes = entry_nodes.ravel()
        while True:
            # Deduplicate unvisited (query, node) pairs: each writes its index, and one write wins.
            pair_ids = rows * n_nodes + nodes
            new_indices = np.flatnonzero(visited[pair_ids] == 0)
            visited[pair_ids[new_indices]] = new_indices + 1
            new_indices = new_indices[visited[pair_ids[new_indices]] == new_indices + 1]
            rows = rows[new_indices]
            nodes = nodes[new_indices]

            distances = np.abs(
                1 - paired_dot_products(queries, rows, self.vectors, nodes)
            )
            distance_bits = distances.view(np.uint32).astype(np.uint64)
            new_entries = distance_bits << 32 | (nodes << 1).view(np.uint64)
            beams = np.hstack(
                [beams, _build_padded_matrix(rows, new_entries, n_queries, NO_ENTRY)]
            )
            beams = np.sort(beams, axis=1)[:, :width]

            unexpanded = beams & 1 == 0
            should_expand = unexpanded & (
                unexpanded.cumsum(axis=1) <= max(width // 4, 1)
            )
            rows, slots = np.nonzero(should_expand)
            if not len(rows):
                return beams
            beams[rows, slots] |= 1
            expanded = _decode_node_ids(beams[rows, slots])
            rows = rows.repeat(self.degrees[expanded])
            nodes = self.neighbors[
                concat_ranges(offsets[expanded], self.degrees[expanded])
            ]


def entry_points(vectors: np.ndarray, n_queries: int) -> np.ndarray:
    """Return each query's entry points: the medoid and a few evenly spaced node ids."""
    medoid = np.argmax(vectors @ vectors.sum(axis=0))
    extra_nodes = np.arange(N_EXTRA_ENTRY_POINTS) * len(vectors) // N_EXTRA_ENTRY_POINTS
    return np.tile(np.append(medoid, extra_nodes), (n_queries, 1))


def build_graph(vectors: np.ndarray, degree: int, width: int) -> np.ndarray:
    """Return up to ``degree`` neighbours for each of the float32 unit ``vectors``, padded with -1.

    Nodes are inserted in batches that grow with the graph. Each new node's neighbours are chosen by
    searching for its vector and pruning the results. Reverse edges are then added, and nodes that
    exceed ``degree`` are pruned again.
    """
    adjacency = np.full((len(vectors), degree), -1)
    n_inserted = 1
    while n_inserted < len(vectors):
        batch = np.arange(n_inserted, min(2 * n_inserted, len(vectors)))
        sources = np.nonzero(adjacency >= 0)[0]
        targets = adjacency[adjacency >= 0]
        graph = Graph.from_edges(vectors[:n_inserted], sources, targets)
        entry_nodes = entry_points(graph.vectors, len(batch))
        rows, candidate_ids, _ = graph.search(vectors[batch], entry_nodes, width)
        candidates = _build_padded_matrix(rows, candidate_ids, len(batch), -1)
        adjacency[batch] = robust_prune(vectors, batch, candidates, degree)

        new_rows, slots = np.nonzero(adjacency[batch] >= 0)
        sources, targets = _distinct_pairs(
            np.append(sources, adjacency[batch[new_rows], slots]),
            np.append(targets, batch[new_rows]),
        )
        neighbor_lists = _build_padded_matrix(
            sources, targets, n_inserted, -1, degree + 1
        )
        to_prune = np.flatnonzero(neighbor_lists[:, degree] >= 0)
        adjacency[:n_inserted] = neighbor_lists[:, :degree]
        adjacency[to_prune] = robust_prune(
            vectors, to_prune, neighbor_lists[to_prune], degree
        )
        n_inserted += len(batch)
    return adjacency


def robust_prune(
    vectors: np.ndarray, nodes: np.ndarray, candidates: np.ndarray, degree: int
) -> np.ndarray:
    """Repeatedly select each node's nearest candidate and prune the others by the ``ALPHA`` rule.

    Both ``candidates`` and the result have one row per node, padded with -1.
    """
    rows = np.nonzero(candidates >= 0)[0]
    targets = candidates[candidates >= 0]
    distances = 1 - paired_dot_products(vectors, nodes[rows], vectors, targets)
    order = np.lexsort((distances, rows))
    rows = rows[order]
    targets = targets[order]
    distances = distances[order]
    neighbors = np.full((len(nodes), degree), -1)
    for slot in range(degree):
        is_nearest = run_start_mask(rows)
        neighbors[rows[is_nearest], slot] = targets[is_nearest]
        neighbor_distances = 1 - paired_dot_products(
            vectors, neighbors[rows, slot], vectors, targets
        )
        remaining = ~is_nearest & (ALPHA * neighbor_distances > distances)
        rows = rows[remaining]
        targets = targets[remaining]
        distances = distances[remaining]
    return neighbors


def _decode_node_ids(beam_entries: np.ndarray) -> np.ndarray:
    return (beam_entries.astype(np.uint32) >> 1).astype(np.int64)


def _distinct_pairs(
    left: np.ndarray, right: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    pairs = np.sort(left << 32 | right)
    pairs = pairs[run_start_mask(pairs)]
    return pairs >> 32, pairs & 0xFFFFFFFF


def _build_padded_matrix(
    rows: np.ndarray,
    values: np.ndarray,
    n_rows: int,
    fill_value: int,
    min_width: int = 0,
) -> np.ndarray:
    """Arrange ``values`` in a padded matrix. The indices in ``rows`` must be sorted ascending."""
    counts = np.bincount(rows, minlength=n_rows)
    matrix = np.full((n_rows, counts.max(initial=min_width)), fill_value, values.dtype)
    matrix[np.arange(matrix.shape[1]) < counts[:, None]] = values
    return matrix
