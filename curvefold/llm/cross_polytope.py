"""Multiprobe cross-polytope locality-sensitive hashing (LSH) for angular distance.

Based on Andoni et al., "Practical and Optimal LSH for Angular Distance" (2015): randomly rotate a
vector and hash it to the nearest signed axis. The rotation is approximated by three rounds of
random sign flips and a fast Hadamard transform.
"""

import math
from dataclasses import dataclass, replace

import numpy as np

_MAX_AXES = 64
_ROUNDS = 3
_SIMULATED_PAIRS = 4000


def hadamard_transform(columns: np.ndarray) -> np.ndarray:
    """Apply the orthonormal Walsh-Hadamard transform to each column of power-of-two length."""
    size = len(columns)
    result = columns / math.sqrt(len(columns))
    for level in range(size.bit_length() - 1):
        upper, lower = np.moveaxis(result.reshape(1 << level, 2, -1), 1, 0)
        result = np.stack([upper + lower, upper - lower], axis=1).reshape(columns.shape)
    return result


def probes_hit_bucket(probes: np.ndarray, primary_buckets: np.ndarray) -> np.ndarray:
    """Return whether any probe along the last axis matches the other vector's primary bucket."""
    hits = probes[..., 0] == primary_buckets
    for rank in range(1, probes.shape[-1]):
        hits |= probes[..., rank] == primary_buckets
    return hits


@dataclass(frozen=True)
class CrossPolytopes:
    """A family of LSH tables. Each bucket id concatenates one hash per entry of ``axes``."""

    axes: tuple[int, ...]
    n_tables: int
    n_probes: int
    seed: int

    @classmethod
    def planned(
        cls, n_buckets: float, cosine: float, miss_rate: float, seed: int
    ) -> "CrossPolytopes":
        """Choose LSH parameters that give at least ``n_buckets`` buckets per table.

        Uses enough tables that a pair with similarity ``cosine`` has a false negative probability
        of at most ``miss_rate``. The collision probability is estimated from simulated pairs.
        """
        axes = [_MAX_AXES]
        while (
            remaining_factor := n_buckets / math.prod(2 * n_axes for n_axes in axes)
        ) > 1:
            axes.append(min(_MAX_AXES, math.ceil(remaining_factor / 2)))
        single_table = cls(tuple(axes), 1, 1 + 2 * len(axes), seed)

        shape = (2, len(axes), _MAX_AXES, _SIMULATED_PAIRS)
        vectors, noise = np.random.default_rng(seed).standard_normal(shape)
        neighbours = cosine * vectors + math.sqrt(1 - cosine**2) * noise
        left = single_table._ranked_buckets(vectors)
        right = single_table._ranked_buckets(neighbours)
        n_collisions = np.count_nonzero(
            probes_hit_bucket(left, right[:, 0]) | probes_hit_bucket(right, left[:, 0])
        )
        table_miss_rate = 1 - (n_collisions + 1) / (_SIMULATED_PAIRS + 2)
        return replace(
            single_table,
            n_tables=math.ceil(math.log(miss_rate) / math.log(table_miss_rate)),
        )

    def _rotated(
        self, unit_vectors: np.ndarray, table: int, hash_idx: int
    ) -> np.ndarray:
        size = max(_MAX_AXES, 1 << (unit_vectors.shape[1] - 1).bit_length())
        columns = np.pad(unit_vectors.T, [(0, size - unit_vectors.shape[1]), (0, 0)])
        rng = np.random.default_rng([self.seed, table, hash_idx])
        for signs in rng.choice([-1.0, 1.0], (_ROUNDS, size, 1)):
            columns = hadamard_transform(columns * signs)
        return columns

    def _ranked_buckets(self, rotations: np.ndarray | list[np.ndarray]) -> np.ndarray:
        """Return each vector's primary bucket, then the buckets most likely to hold a neighbour."""
        n_vectors = rotations[0].shape[1]
        buckets, costs = np.zeros((n_vectors, 1), np.int64), np.zeros((n_vectors, 1))
        for n_axes, columns in zip(self.axes, rotations):
            projections = np.hstack([columns[:n_axes].T, -columns[:n_axes].T])
            vertices = np.argsort(-projections, axis=1, kind="stable")[
                :, : self.n_probes
            ]
            top_projections = np.take_along_axis(projections, vertices, axis=1)
            probe_costs = np.square(top_projections[:, :1] - top_projections)
            costs = (costs[:, :, None] + probe_costs[:, None]).reshape(n_vectors, -1)
            buckets = (buckets[:, :, None] * 2 * n_axes + vertices[:, None]).reshape(
                n_vectors, -1
            )
            top_idx = np.argsort(costs, axis=1, kind="stable")[:, : self.n_probes]
            buckets, costs = (
                np.take_along_axis(x, top_idx, axis=1) for x in (buckets, costs)
            )
        return buckets

    def probes(self, unit_vectors: np.ndarray) -> np.ndarray:
        """Return bucket ids indexed by (vector, table, rank). Rank 0 is the primary bucket."""
        tables = [
            self._ranked_buckets(
                [self._rotated(unit_vectors, table, i) for i in range(len(self.axes))]
            )
            for table in range(self.n_tables)
        ]
        return np.stack(tables, axis=1)
