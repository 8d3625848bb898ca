"""Sufficient statistics for fitting any linear model without rescanning the table.

Moments are computed per subset of rows, such as a fold, and are additive. They track pairwise
non-missing counts, so a training set can be imputed with its own means after aggregation. One pass
therefore serves every fold, penalty and feature subset, and no held-out value leaks into a fit.
"""

import operator
from collections.abc import Iterable, Mapping, Sequence
from dataclasses import dataclass, replace
from functools import reduce
from itertools import accumulate, islice

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from curvefold.functions.arrays import group_indices_by_label, to_matrix
from curvefold.functions.columns import named
from curvefold.plans.bounded import reduce_by_key

# Each subset's moments are collected to the driver and take 2 MB for 300 features.
MAX_PARTS = 128

# At this many features, cross products take 24 MB per subset, and merging takes several times that.
MAX_MOMENT_FEATURES = 1000


@dataclass(frozen=True)
class Moments:
    """Sums and cross products of deviations from ``centre``. The last column is the target.

    Attributes:
        centre: Each column's mean, or 0 if all its values are missing. ``about`` can change it.
        pairs: [i, j] is the number of rows in which columns i and j are both non-missing.
        sums: [i, j] is the sum of column i's deviations over those rows.
        products: [i, j] is the sum of the products of both deviations over those rows.
        checksum: The sum of the row hashes modulo 2 ** 64, if hashes were provided.
    """

    n_rows: int
    low: np.ndarray
    high: np.ndarray
    centre: np.ndarray
    pairs: np.ndarray
    sums: np.ndarray
    products: np.ndarray
    checksum: int = 0

    @classmethod
    def of(cls, matrix: np.ndarray) -> "Moments":
        """Compute the moments of a non-empty batch in which NaN marks missing values."""
        missing = np.isnan(matrix)
        counts = len(matrix) - missing.sum(axis=0)
        low = np.fmin.reduce(matrix)
        high = np.fmax.reduce(matrix)
        deviations = np.where(missing, 0.0, matrix)
        centre = np.where(
            low == high, low, deviations.sum(axis=0) / np.maximum(counts, 1)
        )
        deviations -= centre
        deviations[missing] = 0.0
        # When paired with a complete column, pairwise counts and sums equal the per-column ones.
        pairs = np.repeat(counts[:, None].astype(float), len(counts), axis=1)
        sums = np.repeat(deviations.sum(axis=0)[:, None], len(counts), axis=1)
        has_missing = counts < len(matrix)
        present = (~missing[:, has_missing]).astype(float)
        pairs[:, has_missing] = counts[has_missing]
        pairs[np.ix_(has_missing, has_missing)] = present.T @ present
        sums[:, has_missing] = deviations.T @ present
        return cls(
            len(matrix), low, high, centre, pairs, sums, deviations.T @ deviations
        )

    @property
    def counts(self) -> np.ndarray:
        """The number of non-missing values in each column."""
        return np.diag(self.pairs)

    @property
    def deviations(self) -> np.ndarray:
        """Population standard deviations after mean imputation; 0 if constant or all missing."""
        variances = np.maximum(np.diag(self.products), 0.0) / self.n_rows
        return np.where(self.high > self.low, np.sqrt(variances), 0.0)

    def about(self, centre: np.ndarray) -> "Moments":
        """Return the moments recentred on ``centre``."""
        shift = (self.centre - centre)[:, None]
        sums = self.sums + shift * self.pairs
        products = self.products + sums * shift.T + shift * self.sums.T
        return replace(self, centre=centre, sums=sums, products=products)

    def __add__(self, other: "Moments") -> "Moments":
        other_weight = other.counts / np.maximum(self.counts + other.counts, 1)
        centre = self.centre + other_weight * (other.centre - self.centre)
        left = self.about(centre)
        right = other.about(centre)
        return Moments(
            self.n_rows + other.n_rows,
            np.fmin(self.low, other.low),
            np.fmax(self.high, other.high),
            centre,
            left.pairs + right.pairs,
            left.sums + right.sums,
            left.products + right.products,
            (self.checksum + other.checksum) % 2**64,
        )

    def narrowed(self, feature_indices: Sequence[int]) -> "Moments":
        """Return the moments of only the selected features and the target."""
        indices = [*feature_indices, len(self.centre) - 1]
        vectors = (vector[indices] for vector in (self.low, self.high, self.centre))
        matrices = (
            matrix[np.ix_(indices, indices)]
            for matrix in (self.pairs, self.sums, self.products)
        )
        return Moments(self.n_rows, *vectors, *matrices)


@dataclass(frozen=True)
class ColumnMoments:
    """The diagonal of ``Moments``, for tables too wide for a full cross-product matrix."""

    n_rows: int
    low: np.ndarray
    high: np.ndarray
    centre: np.ndarray
    counts: np.ndarray
    squares: np.ndarray
    checksum: int = 0

    @classmethod
    def of(cls, matrix: np.ndarray) -> "ColumnMoments":
        """Compute the moments of a non-empty batch in which NaN marks missing values."""
        counts = len(matrix) - np.isnan(matrix).sum(axis=0)
        low = np.fmin.reduce(matrix)
        high = np.fmax.reduce(matrix)
        centre = np.where(
            low == high, low, np.nansum(matrix, axis=0) / np.maximum(counts, 1)
        )
        return cls(
            len(matrix), low, high, centre, counts, np.nansum((matrix - centre) ** 2, 0)
        )

    @property
    def deviations(self) -> np.ndarray:
        """Population standard deviations after mean imputation; 0 if constant or all missing."""
        return np.where(self.high > self.low, np.sqrt(self.squares / self.n_rows), 0.0)

    def __add__(self, other: "ColumnMoments") -> "ColumnMoments":
        counts = self.counts + other.counts
        shift = other.centre - self.centre
        other_weight = other.counts / np.maximum(counts, 1)
        return ColumnMoments(
            self.n_rows + other.n_rows,
            np.fmin(self.low, other.low),
            np.fmax(self.high, other.high),
            self.centre + other_weight * shift,
            counts,
            self.squares + other.squares + shift * shift * other_weight * self.counts,
            (self.checksum + other.checksum) % 2**64,
        )


def compute_moments_by_label(
    rows: DataFrame,
    label: str | Column | None,
    features: Column,
    target: str | Column,
    row_hash: Column | None = None,
    kind: type[Moments | ColumnMoments] = Moments,
) -> dict[int, Moments]:
    """Compute the moments of a feature array and the target, grouped by integer label.

    If ``label`` is None, all rows get label 0. Fails as soon as any task sees more than 128 labels.
    """

    def summarise_batch(batch: pa.RecordBatch) -> dict[int, Moments]:
        matrix = np.column_stack(
            [to_matrix(batch["features"]), batch["target"].to_numpy()]
        )
        hashes = batch["hash"].to_numpy().view(np.uint64)
        return {
            key: replace(kind.of(matrix[indices]), checksum=int(hashes[indices].sum()))
            for key, indices in islice(
                group_indices_by_label(batch["part"].to_numpy()), MAX_PARTS + 1
            )
        }

    labelled_df = rows.select(
        (F.lit(0) if label is None else named(label)).alias("part"),
        features.alias("features"),
        named(target).cast("double").alias("target"),
        (F.lit(0) if row_hash is None else row_hash).cast("bigint").alias("hash"),
    )
    return dict(sorted(reduce_by_key(labelled_df, summarise_batch, MAX_PARTS).items()))


def total(partial_moments: Iterable[Moments]) -> Moments:
    """Merge the moments of disjoint subsets of rows."""
    partial_moments = list(partial_moments)
    if not partial_moments:
        raise ValueError("There are no rows to train on")
    return reduce(operator.add, partial_moments)


def leave_one_out_moments(
    moments_by_label: Mapping[int, Moments],
) -> dict[int, Moments]:
    """Map each label to the merged moments of all other labels; empty for fewer than two labels.

    Uses prefix and suffix sums, since subtracting a subset from the total would leave rounding
    error from the held-out rows.
    """
    if len(moments_by_label) < 2:
        return {}
    values = list(moments_by_label.values())
    prefix_sums = [None, *accumulate(values[:-1])]
    suffix_sums = [*reversed(list(accumulate(reversed(values[1:])))), None]
    return {
        label: total(filter(None, pair))
        for label, *pair in zip(moments_by_label, prefix_sums, suffix_sums)
    }
