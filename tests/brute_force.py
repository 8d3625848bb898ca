"""Brute-force reference implementations of the library's computations, in pandas and numpy."""

import math
from collections.abc import Callable, Mapping, Sequence
from itertools import combinations

import numpy as np
import pandas as pd

from curvefold.models.model import Model
from tests.support import read_pandas_table


def assign_folds_greedily(sizes: Mapping, n_folds: int) -> dict:
    """Assign each group, largest first, to the fold with the fewest rows so far."""
    fold_sizes, folds = [0] * n_folds, {}
    for group in sorted(sizes, key=lambda group: (-sizes[group], group)):
        folds[group] = fold_sizes.index(min(fold_sizes)) + 1
        fold_sizes[folds[group] - 1] += sizes[group]
    return folds


def load_usable_points(data_dir: str) -> pd.DataFrame:
    """Load the measurements with no missing required values and assign each a fold_no."""
    points = read_pandas_table(data_dir, "release_points").dropna(
        subset=["formulation_no", "time_days", "q_perc"]
    )
    points = points.astype({"formulation_no": "int64"}).reset_index(drop=True).copy()
    folds = assign_folds_greedily(points["formulation_no"].value_counts().to_dict(), 10)
    return points.assign(fold_no=points["formulation_no"].map(folds))


def standardise(
    train: pd.DataFrame, df: pd.DataFrame, features: Sequence[str]
) -> np.ndarray:
    """Mean-impute and scale with training statistics; constant or all-null features become 0."""
    train_x = pd.DataFrame(train[list(features)].to_numpy(float))
    means = train_x.mean()
    stddevs = (
        (train_x - means)
        .fillna(0.0)
        .pow(2)
        .mean()
        .pow(0.5)
        .where(train_x.max() > train_x.min())
    )
    return np.nan_to_num(
        (df[list(features)].to_numpy(float) - means.to_numpy()) / stddevs.to_numpy()
    )


def ridge_coefficients(
    train: pd.DataFrame, features: Sequence[str], penalty: float
) -> np.ndarray:
    """Fit ridge as ordinary least squares on a design matrix augmented with penalty rows."""
    design = np.vstack(
        [
            standardise(train, train, features),
            math.sqrt(penalty * len(train)) * np.eye(len(features)),
        ]
    )
    targets = np.append(
        train["q_perc"] - train["q_perc"].mean(), np.zeros(len(features))
    )
    return np.linalg.lstsq(design, targets, rcond=1e-9)[0]


def predict_ridge(
    train: pd.DataFrame,
    test: pd.DataFrame,
    features: Sequence[str],
    penalty: float = 0.01,
) -> pd.Series:
    """Fit ridge on ``train`` and return predictions for ``test``."""
    effects = standardise(train, test, features) @ ridge_coefficients(
        train, features, penalty
    )
    return pd.Series(train["q_perc"].mean() + effects, test.index)


def out_of_fold(
    points: pd.DataFrame, features: Sequence[str], penalty: float = 0.01
) -> pd.Series:
    """Return each row's prediction from a ridge model fitted on the other folds."""
    folds = points.groupby("fold_no")
    return pd.concat(
        predict_ridge(points[points["fold_no"] != fold], test, features, penalty)
        for fold, test in folds
    ).sort_index()


def rmse(errors) -> float:
    return math.sqrt(np.mean(np.square(errors)))


def fit_exhaustive_nnls(
    predictions: np.ndarray, targets: np.ndarray
) -> tuple[float, np.ndarray]:
    """Fit the intercept and weights by trying every model subset; break ties by minimum norm."""
    centred_x = predictions - predictions.mean(axis=0)
    centred_y = targets - targets.mean()
    fits = []
    for size in range(centred_x.shape[1] + 1):
        for subset in map(list, combinations(range(centred_x.shape[1]), size)):
            weights = np.zeros(centred_x.shape[1])
            weights[subset] = np.linalg.lstsq(
                centred_x[:, subset], centred_y, rcond=1e-9
            )[0]
            if (weights >= 0).all():
                fits.append((rmse(centred_x @ weights - centred_y), weights))
    min_error = min(error for error, _ in fits)
    weights = min(
        (weights for error, weights in fits if error <= min_error + 1e-11),
        key=np.linalg.norm,
    )
    return targets.mean() - predictions.mean(axis=0) @ weights, weights


def brute_force_shapley_values(
    predict: Callable[[np.ndarray], np.ndarray],
    row: np.ndarray,
    background: np.ndarray,
    weights: np.ndarray,
    players: Sequence[int] | None = None,
) -> np.ndarray:
    """Compute exact Shapley values over all coalitions of ``players`` (default: all features)."""
    players = range(len(row)) if players is None else players
    payoffs = {}
    for size in range(len(players) + 1):
        for coalition in combinations(players, size):
            samples = background.copy()
            samples[:, list(coalition)] = row[list(coalition)]
            payoffs[frozenset(coalition)] = np.average(
                predict(samples), weights=weights
            )
    values = np.zeros(len(row))
    for coalition, payoff in payoffs.items():
        for player in set(players) - coalition:
            denominator = len(players) * math.comb(len(players) - 1, len(coalition))
            values[player] += (payoffs[coalition | {player}] - payoff) / denominator
    return values


def brute_force_model_shapley_values(
    model: Model, row: np.ndarray, background: np.ndarray, weights: np.ndarray
) -> np.ndarray:
    """Sum Shapley values over a model's terms and trees; tractable as each uses few features."""
    submodels = [
        (Model("term", "linear", model.features, terms=(term,)), {term.name})
        for term in model.flat.terms
    ]
    for tree in model.flat.trees:
        submodels.append(
            (
                Model("tree", "forest", model.features, trees=(tree,)),
                {node.feature for node in tree.values()} - {None},
            )
        )
    return sum(
        brute_force_shapley_values(
            submodel.predict,
            row,
            background,
            weights,
            [model.features.index(name) for name in features],
        )
        for submodel, features in submodels
    )
