"""A common representation for all models: an intercept plus linear terms plus regression trees.

Linear models, forests, boosted trees and their linear ensembles all have this additive form, so
scoring, storage and explanation are each implemented once. The exception is an ensemble with a
tree-based metalearner, which has two levels that are each additive.
"""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field, fields, replace
from functools import cached_property
from typing import Any, NamedTuple

import numpy as np

LINEAR = "linear"
FOREST = "forest"
BOOSTED = "boosted"
ENSEMBLE = "ensemble"
ROOT = 1


class Term(NamedTuple):
    """A coefficient applied to a feature or, in an ensemble, to a base model's prediction."""

    name: str
    coefficient: float
    fill_value: float = 0.0


class Node(NamedTuple):
    """A split that sends values below ``value`` left or, without a feature, a leaf predicting it."""

    feature: str | None
    value: float
    missing_left: bool = False


# Nodes keyed by number: the children of node n are 2n and 2n + 1. An absent node predicts 0.
type Tree = Mapping[int, Node]

ABSENT_NODE = Node(None, 0.0)


def normalise_importances(
    importances: Mapping[str, float], features: Sequence[str]
) -> dict[str, float]:
    """Divide each feature's importance by the maximum, giving 0 if absent or the maximum is 0."""
    values = {name: importances.get(name, 0.0) for name in features}
    largest = max(values.values(), default=0.0)
    return {name: value / largest if largest else 0.0 for name, value in values.items()}


class _TreeArrays(NamedTuple):
    """A full tree as arrays for vectorised level-by-level traversal. Leaves point to themselves."""

    depth: int
    column: np.ndarray
    bound: np.ndarray
    left: np.ndarray
    value: np.ndarray

    @classmethod
    def of(cls, tree: Tree, feature_index: Mapping[str, int]) -> "_TreeArrays":
        node_index = {node_no: i for i, node_no in enumerate(sorted(tree))}
        entries = []
        for node_no, (feature, value, missing_left) in sorted(tree.items()):
            if feature is None:
                entries.append((0, np.nan, node_index[node_no], value))
            else:
                entries.append(
                    (
                        2 * feature_index[feature] + (not missing_left),
                        value,
                        node_index[2 * node_no],
                        0.0,
                    )
                )
        return cls(max(tree).bit_length() - 1, *map(np.array, zip(*entries)))

    def outputs(self, flat_values: np.ndarray, row_offsets: np.ndarray) -> np.ndarray:
        idx = 0
        for _ in range(self.depth):
            goes_right = flat_values.take(
                row_offsets + self.column.take(idx)
            ) >= self.bound.take(idx)
            idx = self.left.take(idx) + goes_right
        return self.value.take(idx)


def _normalise_tree(tree: Tree, features: frozenset[str], weight: float) -> Tree:
    """Return a tree with scaled leaves, absent nodes filled and unknown-feature splits pruned."""
    resolved, pending = {}, [(ROOT, ROOT)]
    while pending:
        old_no, new_no = pending.pop()
        node = tree.get(old_no, ABSENT_NODE)
        if node.feature is None:
            resolved[new_no] = Node(None, weight * node.value)
        elif node.feature in features:
            resolved[new_no] = node
            pending += [(2 * old_no + side, 2 * new_no + side) for side in (0, 1)]
        else:
            pending.append((2 * old_no + (not node.missing_left), new_no))
    return resolved


@dataclass(frozen=True)
class Model:
    """A fitted model.

    Attributes:
        features: The input columns. Any other name in a term or split is treated as always missing.
        terms: The linear terms. In a linear ensemble they form the metalearner, with one weight
            for each of ``bases``.
        importances: Unscaled feature importances: split gain for trees, otherwise the absolute
            standardised coefficient.
        metalearner: For a two-level ensemble, the model that makes the final prediction. Its
            features are the ids of ``bases``, in the same order.
    """

    model_id: str
    family: str
    features: tuple[str, ...]
    intercept: float = 0.0
    terms: tuple[Term, ...] = ()
    trees: tuple[Tree, ...] = ()
    bases: tuple["Model", ...] = ()
    importances: Mapping[str, float] = field(default_factory=dict)
    params: Mapping[str, Any] = field(default_factory=dict)
    metalearner: "Model | None" = None

    def __getstate__(self) -> dict[str, Any]:
        """Pickle only the fields for tasks, as another thread may be setting a cached property."""
        return {f.name: getattr(self, f.name) for f in fields(self)}

    @property
    def coefficients(self) -> dict[str, float]:
        """Each term's coefficient by name."""
        return {term.name: term.coefficient for term in self.terms}

    @property
    def weights(self) -> dict[str, float]:
        """Each base model's coefficient, or its fraction of the metalearner's split gain."""
        if not self.metalearner:
            return self.coefficients
        gains = {
            base.model_id: self.importances.get(base.model_id, 0.0)
            for base in self.bases
        }
        return {
            model_id: gain / (sum(gains.values()) or 1.0)
            for model_id, gain in gains.items()
        }

    @property
    def scaled_importances(self) -> dict[str, float]:
        """Each feature's importance divided by the maximum, or 0 if the feature is unused."""
        return normalise_importances(self.importances, self.features)

    @cached_property
    def flat(self) -> "Model":
        """An equivalent additive model over the features, with ensemble weights applied.

        A two-level ensemble keeps both levels, and each of its models is flattened separately.
        """
        if self.metalearner:
            bases = tuple(
                replace(base, features=self.features).flat for base in self.bases
            )
            return replace(self, bases=bases, metalearner=self.metalearner.flat)
        components = [
            (1.0, self),
            *((self.coefficients[base.model_id], base) for base in self.bases),
        ]
        known_features = frozenset(self.features)
        intercept = 0.0
        terms = []
        trees = []
        for weight, component in components:
            if weight == 0:
                continue
            intercept += weight * component.intercept
            trees += [
                _normalise_tree(tree, known_features, weight)
                for tree in component.trees
            ]
            for term in () if component.family == ENSEMBLE else component.terms:
                if term.name in known_features:
                    terms.append(term._replace(coefficient=weight * term.coefficient))
                else:
                    intercept += weight * term.coefficient * term.fill_value
        nonzero_terms = tuple(term for term in terms if term.coefficient)
        return Model(
            self.model_id, "sum", self.features, intercept, nonzero_terms, tuple(trees)
        )

    @property
    def size(self) -> int:
        """The number of terms and tree nodes used for prediction."""
        if self.metalearner:
            return sum(model.size for model in (self.metalearner, *self.bases))
        return len(self.flat.terms) + sum(map(len, self.flat.trees))

    @cached_property
    def _split_features(self) -> list[str]:
        used_features = {
            node.feature for tree in self.flat.trees for node in tree.values()
        }
        return [name for name in self.position_of if name in used_features]

    @cached_property
    def _tree_arrays(self) -> list[_TreeArrays]:
        feature_index = {name: i for i, name in enumerate(self._split_features)}
        return [_TreeArrays.of(tree, feature_index) for tree in self.flat.trees]

    @cached_property
    def position_of(self) -> dict[str, int]:
        """Each feature's column index in the input."""
        return {name: position for position, name in enumerate(self.features)}

    def predict(self, matrix: np.ndarray) -> np.ndarray:
        """Predict a batch that has one column per feature and NaN for missing values."""
        if self.metalearner:
            outputs = [base.predict(matrix) for base in self.flat.bases]
            return self.metalearner.predict(
                np.reshape(outputs, (len(outputs), len(matrix))).T
            )
        predictions = np.full(len(matrix), self.flat.intercept)
        for name, coefficient, fill_value in self.flat.terms:
            values = matrix[:, self.position_of[name]].copy()
            predictions += coefficient * np.where(np.isnan(values), fill_value, values)
        if self.flat.trees:
            tree_inputs = matrix.take(
                [self.position_of[name] for name in self._split_features], axis=1
            )
            missing = np.isnan(tree_inputs)
            # Store each value twice: NaN becomes -inf for missing-left splits and +inf for others.
            flat_values = np.stack(
                [
                    np.where(missing, sentinel, tree_inputs)
                    for sentinel in (-np.inf, np.inf)
                ],
                axis=2,
            ).ravel()
            row_offsets = np.arange(len(matrix)) * 2 * tree_inputs.shape[1]
            for tree in self._tree_arrays:
                predictions += tree.outputs(flat_values, row_offsets)
        return predictions

    def named(self, model_id: str, params: Mapping[str, Any]) -> "Model":
        """Return a copy with the id and parameters that identify it in a model search."""
        return replace(self, model_id=model_id, params=params)
