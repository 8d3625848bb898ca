"""A nearest-neighbour graph index over one shard's unit vectors, built and searched in a task.

Based on Subramanya et al., "DiskANN" (2019): each new node runs a greedy search, and the expanded
nodes become its candidate neighbours. Robust pruning keeps a candidate unless a selected neighbour
is closer to it by a factor of ``alpha``, which yields edges in diverse directions and some
long-range edges. Searches are vectorised, with one query per array row.
"""

from dataclasses import dataclass
from functools import cached_property

import numpy as np

from curvefold.llm import ragged

# Sentinel for an unused slot in a node list. As an index, it selects the trailing padding row.
NO_NODE = -1

_N_ENTRY_POINTS = 16
_MAX_BATCH = 256
_CELLS_PER_CHUNK = 1 << 21

# Size of each search's visited-node cache, independent of graph size. Must be a power of two.
VISITED_SLOTS = 1 << 13

# Beam entries are packed integers: the distance bits, the node ID plus 1, and an expanded flag.
_EXPANDED_FLAG = 1
_EMPTY_SLOT = (int(np.float32(np.inf).view(np.int32)) << 32) | _EXPANDED_FLAG


def _decode_node_ids(beam: np.ndarray) -> np.ndarray:
    return ((beam & 0xFFFFFFFF) >> 1) - 1


@dataclass(frozen=True, eq=False)
class PrunedGraph:
    """A graph index of unit vectors, their adjacency lists and the search entry points."""

    units: np.ndarray
    edges: np.ndarray
    entries: np.ndarray

    @cached_property
    def _points(self) -> np.ndarray:
        return np.pad(self.units.astype(np.float32), [(0, 1), (0, 0)])

    def _distances(self, nodes: np.ndarray, targets: np.ndarray) -> np.ndarray:
        """Compute squared distances from differences, to preserve precision for near-duplicates."""
        differences = self._points.take(nodes, axis=0) - targets
        return np.einsum("...i,...i->...", differences, differences)

    def search(
        self, queries: np.ndarray, beam_width: int
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the ``beam_width`` nearest nodes found and all expanded nodes per unit query.

        Nodes can collide in the visited cache, so a distance may be computed twice. This does not
        affect the result: the node is either still in the beam or too far away to re-enter it.
        """
        queries, active = queries.astype(np.float32), np.arange(len(queries))
        visited = np.full((len(queries), VISITED_SLOTS), NO_NODE, np.int32)
        beams = np.full((len(queries), beam_width), _EMPTY_SLOT)
        frontier = np.tile(self.entries, (len(queries), 1))
        history = []
        while len(active):
            slots = (active * VISITED_SLOTS)[:, None] + (frontier & (VISITED_SLOTS - 1))
            cached = visited.take(slots)
            misses = np.flatnonzero((cached != frontier) & (frontier != NO_NODE))
            query = active.take(misses // frontier.shape[1])
            node = frontier.take(misses).astype(np.int64)
            visited.put(slots.take(misses), node)
            distances = self._distances(node, queries.take(query, axis=0))
            keys = distances.view(np.int32).astype(np.int64) << 32 | (node + 1) << 1
            to_check = np.flatnonzero(
                (cached.take(misses) != NO_NODE) & (keys <= beams[query, -1])
            )
            in_beam = (
                _decode_node_ids(beams[query[to_check]]) == node[to_check, None]
            ).any(axis=1)
            keys[to_check[in_beam]] = _EMPTY_SLOT
            new_keys = np.full(frontier.shape, _EMPTY_SLOT)
            new_keys.put(misses, keys)
            merged = np.sort(np.hstack([beams[active], new_keys]))[:, :beam_width]

            nearest_unexpanded = np.arange(len(active)), (
                merged & _EXPANDED_FLAG
            ).argmin(axis=1)
            selected = merged[nearest_unexpanded]
            merged[nearest_unexpanded] |= _EXPANDED_FLAG
            beams[active] = merged
            still_active = selected & _EXPANDED_FLAG == 0
            active = active[still_active]
            expanded = _decode_node_ids(selected[still_active])
            frontier = self.edges[expanded]
            history.append(np.full(len(queries), NO_NODE))
            history[-1][active] = expanded
        return _decode_node_ids(beams), np.column_stack(history)

    def prune(
        self, nodes: np.ndarray, candidates: np.ndarray, degree: int, alpha: float
    ) -> np.ndarray:
        """Select up to ``degree`` diverse neighbours for each node from its row of candidates.

        Candidates closer to the node than to any selected neighbour take priority. Those that pass
        only the relaxed ``alpha`` rule get the remaining slots, so near-duplicates cannot dominate.
        """
        origins = self._points[nodes, None]
        rows = np.arange(len(nodes))
        deltas = self._points.take(candidates, axis=0) - origins
        gram = deltas @ deltas.transpose(0, 2, 1)
        dist_to_node = np.einsum("ijj->ij", gram)
        rank = np.argsort(np.argsort(dist_to_node, axis=1, kind="stable"), axis=1)
        dist_to_selected = np.where(candidates == NO_NODE, -1, np.float32(np.inf))
        selected = np.full((len(nodes), degree), NO_NODE)
        n_candidates = candidates.shape[1]
        for slot in range(degree):
            tier = (dist_to_selected <= dist_to_node).astype(np.int64) + (
                alpha**2 * dist_to_selected <= dist_to_node
            )
            best = (rank + n_candidates * tier).argmin(axis=1)
            selected[:, slot] = np.where(
                tier[rows, best] < 2, candidates[rows, best], NO_NODE
            )
            dist_to_best = (
                dist_to_node + dist_to_node[rows, best, None] - 2 * gram[rows, best]
            )
            np.minimum(
                dist_to_selected,
                dist_to_best,
                out=dist_to_selected,
                where=rank > rank[rows, best, None],
            )
            dist_to_selected[rows, best] = -1
        return selected

    def rewire(
        self, nodes: np.ndarray, candidates: np.ndarray, degree: int, alpha: float
    ) -> None:
        """Replace the nodes' edges with their pruned candidates."""
        self.edges[nodes] = NO_NODE
        cells = np.full(
            len(nodes), candidates.shape[1] * (candidates.shape[1] + len(self.units.T))
        )
        for chunk in ragged.bounded_slices(cells, _CELLS_PER_CHUNK):
            self.edges[nodes[chunk], :degree] = self.prune(
                nodes[chunk], candidates[chunk], degree, alpha
            )

    def link_back(self, nodes: np.ndarray, degree: int, alpha: float) -> None:
        """Add reverse edges for new nodes and prune any adjacency lists that overflow."""
        row, slot = np.nonzero(self.edges[nodes] != NO_NODE)
        neighbours = self.edges[nodes[row], slot]
        targets, counts = np.unique(neighbours, return_counts=True)
        incoming = np.full((len(targets), counts.max(initial=1)), NO_NODE)
        sources = nodes[row[np.argsort(neighbours, kind="stable")]]
        incoming[ragged.segment_ids(counts), ragged.segment_positions(counts)] = sources

        capacity = self.edges.shape[1]
        merged = -np.sort(-np.hstack([self.edges[targets], incoming]))
        self.edges[targets] = merged[:, :capacity]
        overflows = merged[:, capacity] != NO_NODE
        self.rewire(targets[overflows], merged[overflows], degree, alpha)

    def covering_entries(self) -> np.ndarray:
        """Return the entry points, extended so that every node is reachable."""
        is_reached = np.append(np.zeros(len(self.units), bool), True)
        entry_points = self.entries
        frontier = self.entries
        while len(frontier):
            is_reached[frontier] = True
            frontier = np.unique(self.edges[frontier])
            frontier = frontier[~is_reached[frontier]]
            if not len(frontier):
                frontier = np.flatnonzero(~is_reached)[:1]
                entry_points = np.append(entry_points, frontier)
        return entry_points


def build_graph(
    vectors: np.ndarray, degree: int, beam_width: int, alpha: float
) -> PrunedGraph:
    """Build a graph from distinct, randomly ordered unit vectors, inserted in growing batches.

    An adjacency list may grow to 1.5 times ``degree`` before it is pruned again.
    """
    edges = np.full((len(vectors), degree + degree // 2), NO_NODE, np.int32)
    graph = PrunedGraph(vectors, edges, np.arange(min(_N_ENTRY_POINTS, len(vectors))))
    n_inserted = len(graph.entries)
    while n_inserted < len(vectors):
        batch = n_inserted + np.arange(
            min(len(vectors) - n_inserted, n_inserted // 2, _MAX_BATCH)
        )
        graph.rewire(batch, graph.search(vectors[batch], beam_width)[1], degree, alpha)
        graph.link_back(batch, degree, alpha)
        n_inserted += len(batch)
    return PrunedGraph(vectors, edges, graph.covering_entries())
