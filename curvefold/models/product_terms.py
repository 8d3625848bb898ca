"""Interaction terms between each row's feature values and its weights (``shares``).

The expanded design matrix is many times wider than the source table, so it is never materialised.
Each pass reads the two factors, and each task computes only the products that the pass needs.
"""

import operator
from collections.abc import Callable, Sequence
from dataclasses import replace
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from curvefold.functions.arrays import to_matrix
from curvefold.functions.columns import (
    array_literal,
    double_array,
    named,
    pack_columns,
    quoted,
)
from curvefold.models.moments import ColumnMoments, Moments, total
from curvefold.models.wide_linear import DesignMatrix
from curvefold.plans.bounded import reduce_batches

# Limits the size of the matrices that a task holds in memory.
_ROWS_PER_CHUNK = 2500


def _compute_column_moments(
    shares: np.ndarray, values: np.ndarray, target: np.ndarray
) -> ColumnMoments:
    zero_moments = ColumnMoments.of(np.zeros((1, len(values))))
    blocks = []
    for share in shares:
        nonzero = np.flatnonzero(share)
        n_zeros = len(share) - len(nonzero)
        partial_moments = (
            [ColumnMoments.of((values.take(nonzero, axis=1) * share[nonzero]).T)]
            if len(nonzero)
            else []
        )
        if n_zeros:
            partial_moments.append(
                replace(
                    zero_moments, n_rows=n_zeros, counts=zero_moments.counts * n_zeros
                )
            )
        blocks.append(total(partial_moments))
    blocks.append(ColumnMoments.of(target[:, None]))
    vectors = zip(
        *(
            (block.low, block.high, block.centre, block.counts, block.squares)
            for block in blocks
        )
    )
    return ColumnMoments(len(target), *map(np.concatenate, vectors))


def _moments_at(
    positions: Sequence[int], shares: np.ndarray, values: np.ndarray, target: np.ndarray
) -> Moments:
    share_indices, value_indices = np.divmod(positions, len(values))
    return Moments.of(
        np.vstack([shares[share_indices] * values[value_indices], target]).T
    )


def _compute_batch_gradient(
    centre: np.ndarray,
    coefficients: np.ndarray,
    shares: np.ndarray,
    values: np.ndarray,
    target: np.ndarray,
) -> np.ndarray:
    fitted = (coefficients.reshape(len(shares), -1) @ values * shares).sum(axis=0)
    errors = fitted - coefficients @ centre[:-1] - (target - centre[-1])
    return (shares * errors @ values.T).ravel() - errors.sum() * centre[:-1]


def build_interaction_design(
    rows: DataFrame, shares: Column, means: dict[str, float], target: str
) -> DesignMatrix:
    """Build a design matrix in which each share is followed by its product with every feature.

    ``shares`` must be finite. Features are imputed with and centred on their ``means``. Every pass
    rescans the input, so it should be file-backed or cached.

    Raises:
        ValueError: There are no rows.
    """
    centres = np.array(list(means.values()))
    target_col = named(target).cast("double").alias("target")
    inputs = double_array([f"double({quoted(name)})" for name in means])
    factors_df = rows.select(shares.alias("shares"), inputs.alias("inputs"), target_col)

    def aggregate[Summary](summarise: Callable[..., Summary]) -> Summary | None:
        def summarise_chunk(batch: pa.RecordBatch) -> Summary:
            values = np.ones((1 + len(centres), batch.num_rows))
            np.subtract(to_matrix(batch["inputs"]).T, centres[:, None], out=values[1:])
            values[~np.isfinite(values)] = 0.0
            return summarise(
                to_matrix(batch["shares"]).T, values, batch["target"].to_numpy()
            )

        def summarise_batch(batch: pa.RecordBatch) -> Summary:
            offsets = range(0, batch.num_rows, _ROWS_PER_CHUNK)
            return total(
                summarise_chunk(batch.slice(offset, _ROWS_PER_CHUNK))
                for offset in offsets
            )

        return reduce_batches(factors_df, summarise_batch, operator.add)

    if (column_moments := aggregate(_compute_column_moments)) is None:
        raise ValueError("There are no rows to train on")
    centred = F.zip_with(
        pack_columns(list(means)),
        array_literal(centres.tolist(), "ARRAY<DOUBLE>"),
        lambda value, mean: F.coalesce(value, mean) - mean,
    )
    terms_sql = "flatten(transform(shares, share -> transform(centred, x -> share * x))) AS values"
    arrays_df = rows.select(
        shares.alias("shares"),
        F.array_prepend(centred, 1.0).alias("centred"),
        target_col,
    )
    return DesignMatrix(
        arrays_df.selectExpr(terms_sql, "target"),
        column_moments,
        lambda coefficients: aggregate(
            partial(_compute_batch_gradient, column_moments.centre, coefficients)
        ),
        lambda positions: aggregate(partial(_moments_at, positions)),
    )
