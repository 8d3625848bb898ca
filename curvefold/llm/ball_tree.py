"""Exact maximum inner product search over one shard of sparse, non-negative integer vectors.

The shard is indexed by a ball tree (Ram and Gray, "Maximum Inner-Product Search using Cone Trees",
2012). For a query q, scores in a ball with centroid c and radius R are at most q.c + |q| R.
Sparsity allows two refinements: only terms that occur in the ball contribute to |q|, and the ball's
per-term radii r give a second upper bound, q.c + q.r. The search is best-first: each query expands
the balls with the highest bounds and stops when no bound reaches its k-th best score.

Bounds are computed in floating point and always rounded up. Scores are integers throughout.
"""

import math
from typing import NamedTuple

import numpy as np

from curvefold.llm import ragged

# Relative tolerance, well above the rounding error from summing millions of doubles.
_BOUND_TOLERANCE = 1e-8

# Number of balls each query expands per vectorised step.
_BALLS_PER_BATCH = 8


class SparseVectors(NamedTuple):
    """Concatenated sparse vectors: the term count per vector, the term ids and their values."""

    lengths: np.ndarray
    terms: np.ndarray
    values: np.ndarray

    def part(self, rows: slice) -> "SparseVectors":
        """Return a contiguous slice of the vectors."""
        start = self.lengths[: rows.start].sum()
        entries = slice(start, start + self.lengths[rows].sum())
        return SparseVectors(
            self.lengths[rows], self.terms[entries], self.values[entries]
        )


class TopKMatches:
    """Running top ``k`` positive scores for each query, with ties broken by lowest id."""

    def __init__(self, n_queries: int, k: int) -> None:
        self.k, self.n_scored = k, 0
        self.queries, self.ids, self.scores = np.zeros((3, 0), np.int64)
        self.floors = np.ones(n_queries, np.int64)

    def offer(self, queries: np.ndarray, ids: np.ndarray, scores: np.ndarray) -> None:
        """Merge scored pairs into the top k and update ``floors``, the per-query minimum scores."""
        self.n_scored += len(scores)
        if not (eligible := scores >= self.floors[queries]).any():
            return
        queries = np.append(self.queries, queries[eligible])
        ids = np.append(self.ids, ids[eligible])
        scores = np.append(self.scores, scores[eligible])
        order = np.lexsort((ids, -scores, queries))
        ranks = ragged.segment_positions(np.bincount(queries))
        top_k = order[ranks < self.k]
        kth = order[ranks == self.k - 1]
        self.floors[queries[kth]] = scores[kth]
        self.queries, self.ids, self.scores = queries[top_k], ids[top_k], scores[top_k]


class _Level:
    """The balls at one tree depth. A *cell* is the posting list of one (ball, term) pair."""

    def __init__(self, ball_of: np.ndarray, postings: np.ndarray, n_terms: int) -> None:
        self.ball_of = ball_of
        self.sizes = np.bincount(ball_of)
        downcast_balls = ball_of.astype(np.min_scalar_type(len(self.sizes)))
        self.postings = postings[
            :, np.argsort(downcast_balls[postings[0]], kind="stable")
        ]
        self.rows, terms, self.values = self.postings
        keys = ball_of[self.rows] * n_terms + terms
        self.starts = np.flatnonzero(np.diff(keys, prepend=-1))
        self.lengths = np.diff(self.starts, append=len(keys))
        self.keys, self._cell_of = keys[self.starts], ragged.segment_ids(self.lengths)
        self._balls = self.keys // n_terms
        self.centroids = (
            np.add.reduceat(self.values, self.starts) / self.sizes[self._balls]
        )
        self.term_radii = np.maximum.reduceat(self.values, self.starts) - self.centroids

    def squared_distances(
        self, points: np.ndarray, squared_norms: np.ndarray
    ) -> np.ndarray:
        """Return the squared distance from each vector to its ball's reference point.

        ``points`` has one coordinate per cell. Distances are never underestimated.
        """
        products = np.bincount(
            self.rows, self.values * points[self._cell_of], len(self.ball_of)
        )
        point_sq_norms = np.bincount(self._balls, points * points, len(self.sizes))[
            self.ball_of
        ]
        return (1 + _BOUND_TOLERANCE) * (squared_norms + point_sq_norms) - 2 * products

    def ranks(self, sort_key: np.ndarray) -> np.ndarray:
        """Return each vector's zero-based rank within its ball, by ascending ``sort_key``."""
        ranks = np.empty_like(self.ball_of)
        ranks[np.lexsort((sort_key, self.ball_of))] = ragged.segment_positions(
            self.sizes
        )
        return ranks

    def _farthest(self, distances: np.ndarray) -> np.ndarray:
        is_farthest = (self.ranks(-distances) == 0)[self.rows]
        return np.bincount(
            self._cell_of[is_farthest], self.values[is_farthest], len(self.keys)
        )

    def halved(
        self, centroid_distances: np.ndarray, squared_norms: np.ndarray
    ) -> np.ndarray:
        """Return each vector's child ball, splitting at the median between two distant pivots."""
        left_distances = self.squared_distances(
            self._farthest(centroid_distances), squared_norms
        )
        right_distances = self.squared_distances(
            self._farthest(left_distances), squared_norms
        )
        is_right = (
            2 * self.ranks(left_distances - right_distances) >= self.sizes[self.ball_of]
        )
        return 2 * self.ball_of + is_right


class BallTree:
    """A balanced ball tree over at least one vector.

    Ball 1 is the root, and ball n has children 2n and 2n + 1.
    """

    def __init__(
        self, ids: np.ndarray, vectors: SparseVectors, n_terms: int, leaf_size: int
    ):
        depth = max(0, math.ceil(math.log2(len(ids) / leaf_size)))
        self._ids = ids
        self._n_terms = n_terms
        self._first_leaf = 1 << depth
        rows = ragged.segment_ids(vectors.lengths)
        squared_norms = np.bincount(rows, vectors.values.astype(float) ** 2, len(ids))
        postings = np.stack([rows, vectors.terms, vectors.values])[
            :, np.argsort(vectors.terms)
        ]

        squared_radii = np.zeros(2 << depth)
        cells = []
        ball_of = np.ones(len(ids), np.int64)
        for level_idx in range(depth + 1):
            level = _Level(ball_of, postings, n_terms)
            distances = level.squared_distances(level.centroids, squared_norms)
            np.maximum.at(squared_radii, ball_of, distances)
            cells.append((level.keys, level.centroids, level.term_radii))
            if level_idx < depth:
                ball_of = level.halved(distances, squared_norms)
                postings = level.postings
        self._radii = np.sqrt(squared_radii)
        self._keys, self._centroids, self._term_radii = map(np.concatenate, zip(*cells))
        self._leaves = level
        self._slots = level.ranks(ids)
        self._members = np.lexsort((ids, ball_of))
        self._first_members = ragged.lengths_to_offsets(level.sizes)

    def _common_cells(
        self,
        keys: np.ndarray,
        queries: SparseVectors,
        query_idx: np.ndarray,
        balls: np.ndarray,
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return the pair index, query weight and cell of each term a query and its ball share."""
        lengths = queries.lengths[query_idx]
        entries = ragged.concat_ranges(
            ragged.lengths_to_offsets(queries.lengths)[query_idx], lengths
        )
        pairs = ragged.segment_ids(lengths)
        lookup_keys = balls[pairs] * self._n_terms + queries.terms[entries]
        cells = np.searchsorted(keys[:-1], lookup_keys)
        present = keys[cells] == lookup_keys
        return pairs[present], queries.values[entries[present]], cells[present]

    def bounds(
        self, queries: SparseVectors, query_idx: np.ndarray, balls: np.ndarray
    ) -> np.ndarray:
        """Return an integer upper bound on the scores of each (query, ball) pair."""
        pairs, weights, cells = self._common_cells(
            self._keys, queries, query_idx, balls
        )
        centroid_score, term_margin, squared_norm = (
            np.bincount(pairs, weights * factors, len(balls))
            for factors in (
                self._centroids[cells],
                self._term_radii[cells],
                weights.astype(float),
            )
        )
        margin = np.minimum(np.sqrt(squared_norm) * self._radii[balls], term_margin)
        return np.ceil((1 + _BOUND_TOLERANCE) * (centroid_score + margin)).astype(
            np.int64
        )

    def _score(
        self,
        queries: SparseVectors,
        query_idx: np.ndarray,
        balls: np.ndarray,
        top_k: TopKMatches,
    ) -> None:
        leaves = self._leaves
        pairs, weights, cells = self._common_cells(
            leaves.keys, queries, query_idx, balls
        )
        lengths = leaves.lengths[cells]
        sizes = leaves.sizes[balls]
        postings = ragged.concat_ranges(leaves.starts[cells], lengths)
        offsets = np.repeat(ragged.lengths_to_offsets(sizes)[pairs], lengths)
        scores = np.zeros(sizes.sum(), np.int64)
        products = np.repeat(weights, lengths) * leaves.values[postings]
        np.add.at(scores, offsets + self._slots[leaves.rows[postings]], products)
        members = self._members[ragged.concat_ranges(self._first_members[balls], sizes)]
        top_k.offer(np.repeat(query_idx, sizes), self._ids[members], scores)

    def search(self, queries: SparseVectors, top_k: TopKMatches) -> None:
        """Search this shard and update ``top_k``, which may hold matches from other shards."""
        all_query_idx = np.arange(len(queries.lengths))
        frontier = np.zeros((len(all_query_idx), len(self._radii)), np.int64)
        frontier[:, 1] = self.bounds(
            queries, all_query_idx, np.ones_like(all_query_idx)
        )
        batch_size = min(_BALLS_PER_BATCH, len(self._radii))
        while len(active := np.flatnonzero(frontier.max(axis=1) >= top_k.floors)):
            top_balls = np.argpartition(-frontier[active], batch_size - 1, axis=1)[
                :, :batch_size
            ]
            rows, columns = np.nonzero(
                frontier[active[:, None], top_balls] >= top_k.floors[active, None]
            )
            query_idx = active[rows]
            balls = top_balls[rows, columns]
            frontier[query_idx, balls] = 0
            is_leaf = balls >= self._first_leaf
            self._score(queries, query_idx[is_leaf], balls[is_leaf], top_k)
            query_idx = query_idx[~is_leaf].repeat(2)
            children = (2 * balls[~is_leaf, None] + [0, 1]).ravel()
            frontier[query_idx, children] = self.bounds(queries, query_idx, children)
