"""Elastic net regression for tables with too many features for a moment matrix.

The moment matrix grows quadratically with the number of features. MLlib's L-BFGS and OWL-QN need
only a gradient per iteration, so each task holds at most a block of rows and a few vectors. The
objective is the same as in ``models.linear``, and a final pass measures the KKT violations.

Each iteration is a full pass over the data, and correlated features slow convergence. Since an L1
penalty leaves most coefficients at 0, a sparse fit is instead solved from the moments of a *working
set* of features, and the gradient shows whether any others must be added (Tibshirani et al., 2012).
"""

import math
import operator
from collections.abc import Callable, Collection, Mapping, Sequence
from dataclasses import dataclass, replace
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.ml.functions import array_to_vector
from pyspark.ml.regression import LinearRegression
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from curvefold.functions.arrays import to_matrix
from curvefold.functions.columns import array_literal, named
from curvefold.models.linear import ElasticNet
from curvefold.models.model import LINEAR, Model, Term
from curvefold.models.moments import (
    MAX_MOMENT_FEATURES,
    ColumnMoments,
    Moments,
    compute_moments_by_label,
    total,
)
from curvefold.plans.bounded import reduce_batches
from curvefold.plans.workspace import checkpointed

_MAX_STEPS = 10_000
_STEP_TOLERANCE = 1e-12

# Minimum working set size. Above this, a set is twice the number of active features.
_SMALLEST_SET = 256

# Fall back to the MLlib solver if the fit has not converged after this many working sets.
_MAX_WORKING_SETS = 12

# KKT violations below this fraction of the L1 penalty are treated as rounding error.
_GRADIENT_TOLERANCE = 1e-8


def _compute_scale_factors(columns: ColumnMoments) -> np.ndarray:
    """Return each feature's inverse standard deviation, or 0 if it is constant or empty."""
    std_devs = columns.deviations[:-1]
    return np.divide(1.0, std_devs, out=np.zeros_like(std_devs), where=std_devs > 0)


@dataclass(frozen=True)
class WideFit:
    """Standardised coefficients and the ``gradient`` of half the MSE at that solution."""

    learner: ElasticNet
    columns: ColumnMoments
    solution: np.ndarray
    gradient: np.ndarray

    @property
    def coefficients(self) -> np.ndarray:
        """The coefficients on the original feature scale."""
        return self.solution * _compute_scale_factors(self.columns)

    @property
    def violations(self) -> np.ndarray:
        """The KKT violation per feature: the distance from 0 to the objective's subdifferential."""
        smooth_gradient = self.gradient + self.learner.l2 * self.solution
        l1 = self.learner.l1
        violation_at_zero = np.maximum(np.abs(smooth_gradient) - l1, 0.0)
        return np.where(
            self.solution == 0,
            violation_at_zero,
            np.abs(smooth_gradient + l1 * np.sign(self.solution)),
        )

    def model(self, features: Sequence[str], model_id: str = LINEAR) -> Model:
        """Build the fitted model, with coefficients on the original feature scale."""
        raw_coefficients = self.coefficients
        means = self.columns.centre
        return Model(
            model_id,
            LINEAR,
            tuple(features),
            intercept=float(means[-1] - raw_coefficients @ means[:-1]),
            terms=tuple(map(Term, features, raw_coefficients.tolist(), means.tolist())),
            importances=dict(
                zip(features, np.abs(self.solution).tolist(), strict=True)
            ),
            params={"l1": self.learner.l1, "l2": self.learner.l2},
        )


def _solve_with_mllib(
    table: DataFrame, columns: ColumnMoments, learner: ElasticNet
) -> np.ndarray:
    *means, mean_target = columns.centre.tolist()
    standardised = F.zip_with(
        "values",
        array_literal(
            list(zip(means, _compute_scale_factors(columns).tolist())),
            "ARRAY<ARRAY<DOUBLE>>",
        ),
        lambda value, mean_scale: F.coalesce(
            (value - mean_scale[0]) * mean_scale[1], F.lit(0.0)
        ),
    )
    vectors_df = table.select(
        array_to_vector(standardised), F.col("target") - mean_target
    )
    # MLlib divides the L2 penalty, but not the L1, by the target's sample standard deviation.
    penalty = learner.l1 + learner.l2 * math.sqrt(
        columns.squares[-1] / (columns.n_rows - 1)
    )
    solver = LinearRegression(
        regParam=penalty,
        elasticNetParam=learner.l1 / penalty if penalty else 0.0,
        solver="l-bfgs",
        standardization=False,
        fitIntercept=False,
        maxIter=_MAX_STEPS,
        tol=_STEP_TOLERANCE,
    )
    return solver.fit(vectors_df.toDF("features", "label")).coefficients.toArray()


def _centre_batch(batch: pa.RecordBatch, columns: ColumnMoments) -> np.ndarray:
    """Centre the features and target on their training means, mean-imputing missing values."""
    matrix = np.column_stack([to_matrix(batch["values"]), batch["target"].to_numpy()])
    matrix -= columns.centre
    matrix[np.isnan(matrix)] = 0.0
    return matrix


def _select_training_columns(
    rows: DataFrame, values: Column, target: str, *extra_cols: Column
) -> DataFrame:
    return rows.select(
        values.alias("values"),
        named(target).cast("double").alias("target"),
        *extra_cols,
    )


def _moments_at(
    table: DataFrame, label: str | None, positions: Sequence[int]
) -> Mapping[int, Moments]:
    """Compute the full moments of the features at ``positions`` for each label value."""
    selected_values = F.transform(
        array_literal(list(positions), "ARRAY<INT>"),
        lambda index: F.get("values", index),
    )
    return compute_moments_by_label(table, label, selected_values, "target")


def _compute_gradient(
    table: DataFrame, columns: ColumnMoments, coefficients: np.ndarray
) -> np.ndarray:
    def compute_batch_gradient(batch: pa.RecordBatch) -> np.ndarray:
        centred = _centre_batch(batch, columns)
        return centred @ np.append(coefficients, -1.0) @ centred[:, :-1]

    return reduce_batches(table, compute_batch_gradient, operator.add)


@dataclass(frozen=True)
class DesignMatrix:
    """The terms of a linear model, with the two aggregations that a sparse fit needs.

    Attributes:
        table: All terms in the ``values`` array, plus the ``target``. Read only by the MLlib solver.
        slopes: Maps raw coefficients to the unscaled gradient: the sum of each centred term times
            the prediction error.
        moments: Computes the moments of the terms at the given positions.
    """

    table: DataFrame
    columns: ColumnMoments
    slopes: Callable[[np.ndarray], np.ndarray]
    moments: Callable[[Sequence[int]], Moments]


def _build_fit_with_gradient(
    design: DesignMatrix, learner: ElasticNet, solution: np.ndarray
) -> WideFit:
    scales = _compute_scale_factors(design.columns)
    gradient = design.slopes(solution * scales) * scales / design.columns.n_rows
    return WideFit(learner, design.columns, solution, gradient)


def _fit_with_working_sets(design: DesignMatrix, learner: ElasticNet) -> WideFit | None:
    """Find the optimum over all features, using two passes over the data per working set.

    Returns None if too many features are active for a moment matrix or the fit does not converge.
    """
    non_constant = np.flatnonzero(_compute_scale_factors(design.columns))
    solution = np.zeros(len(design.columns.centre) - 1)
    working_set = non_constant[:0]
    for _ in range(_MAX_WORKING_SETS):
        fit = _build_fit_with_gradient(design, learner, solution)
        if (
            np.delete(fit.violations, working_set).max(initial=0.0)
            <= _GRADIENT_TOLERANCE * learner.l1
        ):
            return fit
        if (n_active := np.count_nonzero(solution)) >= MAX_MOMENT_FEATURES:
            return None
        set_size = min(max(_SMALLEST_SET, 2 * n_active), MAX_MOMENT_FEATURES)
        priorities = np.where(solution != 0, np.inf, np.abs(fit.gradient))[non_constant]
        working_set = non_constant[np.argsort(-priorities, kind="stable")[:set_size]]
        moments = design.moments(working_set.tolist())
        solution = np.zeros_like(solution)
        try:
            solution[working_set] = learner.solve(moments)
        except ArithmeticError:
            return None
    return None


def fit_design(design: DesignMatrix, learner: ElasticNet) -> WideFit:
    """Fit with working sets if the solution is sparse enough, and with MLlib otherwise."""
    columns = design.columns
    scales = _compute_scale_factors(design.columns)
    if not (scales.any() and columns.deviations[-1]):
        return WideFit(learner, columns, np.zeros_like(scales), np.zeros_like(scales))
    if learner.l1 and (sparse_fit := _fit_with_working_sets(design, learner)):
        return sparse_fit
    return _build_fit_with_gradient(
        design, learner, _solve_with_mllib(design.table, columns, learner)
    )


def fit_wide_with_moments(
    rows: DataFrame,
    values: Column,
    target: str,
    learner: ElasticNet,
    columns: ColumnMoments,
) -> WideFit:
    """Like ``fit_wide``, but for cached or stored rows with precomputed column moments."""
    table = _select_training_columns(rows, values, target)

    def compute_subset_moments(positions: Sequence[int]) -> Moments:
        return total(_moments_at(table, None, positions).values())

    return fit_design(
        DesignMatrix(
            table,
            columns,
            partial(_compute_gradient, table, columns),
            compute_subset_moments,
        ),
        learner,
    )


@dataclass(frozen=True)
class WideParts:
    """A checkpointed table split into parts (e.g. folds), with column moments reused across fits."""

    table: DataFrame
    parts: Mapping[int, ColumnMoments]

    @classmethod
    def of(
        cls, rows: DataFrame, label: str | Column, values: Column, target: str
    ) -> "WideParts":
        """Checkpoint the rows and compute column moments for each integer ``label`` value."""
        table = checkpointed(
            _select_training_columns(rows, values, target, named(label).alias("part"))
        )
        return cls(
            table,
            compute_moments_by_label(
                table, "part", F.col("values"), "target", kind=ColumnMoments
            ),
        )

    def _rows_of(self, labels: Collection[int]) -> DataFrame:
        return self.table.filter(F.col("part").isin(*labels))

    def moments(self, positions: Sequence[int]) -> Mapping[int, Moments]:
        """Compute the full moments of a small subset of features for each part."""
        return _moments_at(self.table, "part", positions)

    def fit(
        self,
        learner: ElasticNet,
        labels: Collection[int],
        positions: Sequence[int] | None = None,
    ) -> WideFit:
        """Fit on the given parts, using means and scales from those parts only.

        If ``positions`` is given, all other features are treated as constant and get coefficient 0.
        """
        columns = total(self.parts[label] for label in sorted(labels))
        if positions is not None:
            selected_indices = [*positions, -1]
            squares = np.zeros_like(columns.squares)
            squares[selected_indices] = columns.squares[selected_indices]
            columns = replace(columns, squares=squares)
        return fit_wide_with_moments(
            self._rows_of(labels), F.col("values"), "target", learner, columns
        )

    def mse(self, fit: WideFit, labels: Collection[int]) -> float:
        """Compute the mean squared error of a fit on the given parts."""
        n_rows = total(self.parts[label] for label in labels).n_rows

        def sum_squared_residuals(batch: pa.RecordBatch) -> float:
            residuals = _centre_batch(batch, fit.columns) @ np.append(
                fit.coefficients, -1.0
            )
            return float(residuals @ residuals)

        return (
            reduce_batches(self._rows_of(labels), sum_squared_residuals, operator.add)
            / n_rows
        )


def fit_wide(
    rows: DataFrame, values: Column, target: str, learner: ElasticNet
) -> WideFit:
    """Fit an elastic net on an array column of feature ``values``.

    The target must be finite, and missing feature values must be null.

    Raises:
        ValueError: There are no rows.
    """
    single_part = WideParts.of(rows, F.lit(0), values, target)
    return single_part.fit(learner, single_part.parts)
