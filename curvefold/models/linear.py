"""Linear models solved from moments aggregated in Spark.

Features are imputed with their training means and scaled by their population standard deviation.
Constant and all-missing features get a coefficient of 0, and the intercept is never penalised.
"""

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np

from curvefold.models.model import LINEAR, Model, Term
from curvefold.models.moments import Moments

# Directions with less than this fraction of the largest variance are treated as exactly collinear.
RANK_TOLERANCE = 1e-13

_STEP_TOLERANCE = 1e-11
_MAX_STEPS = 100_000


def _standardise_moments(moments: Moments) -> tuple[np.ndarray, np.ndarray]:
    """Return the feature correlations and the standardised features' covariances with the target."""
    deviations = moments.deviations[:-1]
    scale = np.divide(
        1.0, deviations, out=np.zeros_like(deviations), where=deviations > 0
    )
    covariances = moments.products / moments.n_rows
    return covariances[:-1, :-1] * np.outer(scale, scale), covariances[:-1, -1] * scale


def _solve_with_l1(gram: np.ndarray, target_cov: np.ndarray, l1: float) -> np.ndarray:
    """Run accelerated proximal gradient descent with restarts (O'Donoghue and Candès, 2015)."""
    step = 1.0 / max(np.linalg.eigvalsh(gram).max(initial=0.0), 1.0)
    solution = np.zeros_like(target_cov)
    lookahead = np.zeros_like(target_cov)
    momentum_steps = 0
    for _ in range(_MAX_STEPS):
        updated = lookahead - step * (gram @ lookahead - target_cov)
        shrunk = updated - np.clip(updated, -step * l1, step * l1)
        if np.linalg.norm(
            shrunk - lookahead
        ) <= _STEP_TOLERANCE * step * np.linalg.norm(target_cov):
            return shrunk
        momentum_steps = (
            0 if (lookahead - shrunk) @ (shrunk - solution) > 0 else momentum_steps + 1
        )
        solution, lookahead = shrunk, shrunk + momentum_steps / (momentum_steps + 3) * (
            shrunk - solution
        )
    raise ArithmeticError("The elastic net did not converge; try a larger l2 penalty")


@dataclass(frozen=True)
class ElasticNet:
    """Minimises ``mse / 2 + l1 * sum(|b|) + l2 * sum(b ** 2) / 2`` over standardised coefficients.

    With ``l2`` alone this is ridge regression, ``mse + l2 * sum(b ** 2)``. Without penalties it is
    ordinary least squares, where duplicate features receive equal coefficients.
    """

    l1: float = 0.0
    l2: float = 0.0

    def solve(self, moments: Moments) -> np.ndarray:
        """Solve for the standardised coefficients."""
        correlations, target_cov = _standardise_moments(moments)
        varying = moments.deviations[:-1] > 0
        gram = correlations[np.ix_(varying, varying)] + self.l2 * np.eye(varying.sum())
        solution = np.zeros_like(target_cov)
        if self.l1:
            solution[varying] = _solve_with_l1(gram, target_cov[varying], self.l1)
        elif self.l2:
            solution[varying] = np.linalg.solve(gram, target_cov[varying])
        else:
            solution[varying] = (
                np.linalg.pinv(gram, RANK_TOLERANCE, hermitian=True)
                @ target_cov[varying]
            )
        return solution

    def objective(self, moments: Moments, solution: np.ndarray) -> float:
        """Return the penalised loss for the given standardised coefficients."""
        correlations, target_cov = _standardise_moments(moments)
        mse = (
            moments.deviations[-1] ** 2
            - 2 * target_cov @ solution
            + solution @ correlations @ solution
        )
        return float(
            mse / 2
            + self.l1 * np.abs(solution).sum()
            + self.l2 * solution @ solution / 2
        )

    def fit(
        self, moments: Moments, features: Sequence[str], model_id: str = LINEAR
    ) -> Model:
        """Fit a model with coefficients on the original feature scale."""
        solution = self.solve(moments)
        deviations = moments.deviations[:-1]
        means = moments.centre[:-1]
        coefficients = np.divide(
            solution, deviations, out=np.zeros_like(solution), where=deviations > 0
        )
        return Model(
            model_id,
            LINEAR,
            tuple(features),
            intercept=float(moments.centre[-1] - coefficients @ means),
            terms=tuple(map(Term, features, coefficients.tolist(), means.tolist())),
            importances=dict(zip(features, np.abs(solution).tolist(), strict=True)),
            params={"l1": self.l1, "l2": self.l2},
        )


def sum_squared_error(model: Model, moments: Moments) -> float:
    """Compute a linear model's sum of squared errors from moments, without scanning the rows."""
    coefficients = np.array([term.coefficient for term in model.terms])
    fill_values = np.array([term.fill_value for term in model.terms])
    # Centre on the fill values so that missing values contribute zero, as they do in a prediction.
    products = moments.about(
        np.append(fill_values, model.intercept + coefficients @ fill_values)
    ).products
    residual_weights = np.append(coefficients, -1.0)
    return max(float(residual_weights @ products @ residual_weights), 0.0)
