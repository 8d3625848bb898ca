"""Stacked ensembles: a metalearner over base models' held-out predictions.

See Breiman, "Stacked Regressions" (1996). MLlib cannot constrain regression coefficients, so a
linear metalearner's non-negative weights are solved from the predictions' moments, a matrix with
one row per base model.
"""

import math
from collections.abc import Iterable, Mapping, Sequence
from dataclasses import replace

import numpy as np

from curvefold.models.linear import RANK_TOLERANCE, sum_squared_error
from curvefold.models.model import ENSEMBLE, LINEAR, Model, Term
from curvefold.models.moments import Moments

ALL_MODELS = "all"
BEST_OF_FAMILY = "best_of_family"

# This ridge penalty is small enough that it only breaks ties, in favour of the smallest weights.
_TIE_BREAK_PENALTY = 1e-10


def _solve_nnls(gram: np.ndarray, xty: np.ndarray) -> np.ndarray:
    """Solve non-negative least squares with the Lawson-Hanson active-set method."""
    regularised_gram = gram + _TIE_BREAK_PENALTY * np.diag(gram).min(
        initial=np.inf
    ) * np.eye(len(xty))
    tolerance = RANK_TOLERANCE * np.abs(xty).max(initial=0.0)
    weights = np.zeros_like(xty)
    free = np.zeros(len(xty), dtype=bool)
    visited = set()
    while free.tobytes() not in visited:
        visited.add(free.tobytes())
        negative_gradient = np.where(free, 0.0, xty - regularised_gram @ weights)
        if negative_gradient.max(initial=0.0) <= tolerance:
            break
        free[negative_gradient.argmax()] = True
        while True:
            candidate = np.zeros_like(xty)
            candidate[free] = np.linalg.lstsq(
                regularised_gram[np.ix_(free, free)], xty[free]
            )[0]
            infeasible = np.flatnonzero(candidate < 0)
            if not len(infeasible):
                break
            step_sizes = weights[infeasible] / (
                weights[infeasible] - candidate[infeasible]
            )
            weights += step_sizes.min() * (candidate - weights)
            free[infeasible[step_sizes.argmin()]] = False
        weights = candidate
    weights[free] = (
        np.linalg.pinv(gram[np.ix_(free, free)], RANK_TOLERANCE, hermitian=True)
        @ xty[free]
    )
    return np.maximum(weights, 0.0)


def fit_metalearner(
    moments: Moments, model_ids: Sequence[str], member_ids: Sequence[str]
) -> Model:
    """Fit an unconstrained intercept and non-negative weights for a subset of the models.

    Args:
        moments: Moments of the held-out predictions of ``model_ids``, in order, and the target.
        member_ids: IDs of the models to stack.

    Returns:
        A linear model whose features are ``model_ids``.
    """
    member_moments = moments.narrowed(
        [model_ids.index(member_id) for member_id in member_ids]
    )
    non_constant = np.flatnonzero(member_moments.deviations[:-1] > 0)
    weights = np.zeros(len(member_ids))
    weights[non_constant] = _solve_nnls(
        member_moments.products[np.ix_(non_constant, non_constant)],
        member_moments.products[non_constant, -1],
    )
    return Model(
        "metalearner",
        LINEAR,
        tuple(model_ids),
        intercept=float(
            member_moments.centre[-1] - weights @ member_moments.centre[:-1]
        ),
        terms=tuple(map(Term, member_ids, weights.tolist())),
        importances=dict(
            zip(member_ids, (weights * member_moments.deviations[:-1]).tolist())
        ),
    )


def stack(kind: str, metalearner: Model, models: Mapping[str, Model]) -> Model:
    """Combine a metalearner and its base models into one model over the original features."""
    is_linear = metalearner.family == LINEAR
    member_ids = list(metalearner.coefficients if is_linear else metalearner.features)
    base_models = tuple(models[model_id] for model_id in member_ids)
    ensemble = Model(
        f"{ENSEMBLE}_{kind}",
        ENSEMBLE,
        tuple(dict.fromkeys(name for base in base_models for name in base.features)),
        bases=base_models,
        importances=metalearner.importances,
        params={"kind": kind, "base_models": member_ids},
    )
    if is_linear:
        return replace(
            ensemble, intercept=metalearner.intercept, terms=metalearner.terms
        )
    return replace(
        ensemble,
        model_id=f"{ensemble.model_id}_{metalearner.family}",
        params={**ensemble.params, "metalearner": metalearner.family},
        metalearner=metalearner,
    )


def replace_base_models(ensemble: Model, base_models: Sequence[Model]) -> Model:
    """Return the ensemble with refitted base models. Zero-weight models may be omitted."""
    member_ids = tuple(base.model_id for base in base_models)
    return replace(
        ensemble,
        bases=tuple(base_models),
        terms=tuple(term for term in ensemble.terms if term.name in member_ids),
        metalearner=ensemble.metalearner
        and replace(ensemble.metalearner, features=member_ids),
    )


def ensemble_members(
    models: Iterable[Model], errors: Mapping[str, float]
) -> dict[str, list[str]]:
    """Return the base model IDs for each ensemble kind: all models, and the best per family."""
    ranked = sorted(models, key=lambda model: (errors[model.model_id], model.model_id))
    best_by_family = {model.family: model.model_id for model in reversed(ranked)}
    all_ids = (model.model_id for model in ranked)
    return {
        ALL_MODELS: sorted(all_ids),
        BEST_OF_FAMILY: sorted(best_by_family.values()),
    }


def blend_rmse(
    moments: Moments,
    model_ids: Sequence[str],
    weights: Mapping[str, float],
    intercept: float = 0.0,
) -> float:
    """Compute the RMSE of a weighted blend from the moments of all the models' predictions."""
    terms = tuple(Term(model_id, weights.get(model_id, 0.0)) for model_id in model_ids)
    blend = Model("blend", LINEAR, tuple(model_ids), intercept, terms)
    return math.sqrt(sum_squared_error(blend, moments) / moments.n_rows)
