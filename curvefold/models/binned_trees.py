"""Random forests and boosted trees for large tables, grown from histograms aggregated in Spark.

The algorithm and its parameters follow MLlib, and a fit without sampling produces the same trees.
Rows and features are sampled with the same probabilities, but from different random numbers.
"""

import math
from collections import Counter, defaultdict
from collections.abc import Mapping, Sequence
from itertools import accumulate
from typing import Any, NamedTuple

import numpy as np

from curvefold.models.binned_rows import BinnedRows, BinnedTree, BinSplit
from curvefold.models.model import ROOT, Model, Node, Tree

# Supported parameters, with MLlib's defaults. The last three do not affect the fitted model.
DEFAULTS = {
    "numTrees": 20,
    "maxIter": 20,
    "maxDepth": 5,
    "maxBins": 32,
    "stepSize": 0.1,
    "subsamplingRate": 1.0,
    "bootstrap": True,
    "featureSubsetStrategy": "auto",
    "minInstancesPerNode": 1,
    "minWeightFractionPerNode": 0.0,
    "validationTol": 0.0,
    "seed": 0,
    "cacheNodeIds": False,
    "checkpointInterval": 10,
    "maxMemoryInMB": 256,
}

# Limit on histogram bins per pass, which bounds task and driver memory.
_BINS_PER_PASS = 1 << 21

# Relative tolerance within which gains are tied and means are equal.
_ROUNDING_TOLERANCE = 1e-10

# Bootstrapping samples fewer than one row in a billion more often than this.
_MAX_DRAWS = 11

# Trees paired with the weight applied to their predictions.
type Weighted = list[tuple[BinnedTree, float]]


class _PendingNode(NamedTuple):
    """A node awaiting its histogram. Subtracting that from ``parent`` gives the sibling's."""

    tree_no: int
    depth: int
    node: int
    sibling: int | None = None
    parent: np.ndarray | None = None


def _feature_subset_size(strategy: str, n_features: int, n_trees: int) -> int:
    size_by_strategy = {
        "auto": n_features if n_trees == 1 else n_features / 3,
        "all": n_features,
        "onethird": n_features / 3,
        "sqrt": math.sqrt(n_features),
        "log2": max(1, math.log2(n_features)),
    }
    if strategy.isdigit():
        return min(int(strategy), n_features)
    return math.ceil(
        size_by_strategy.get(strategy.lower()) or float(strategy) * n_features
    )


def _sampling_probabilities(rate: float, bootstrap: bool) -> list[float]:
    """Return the probabilities that a row is sampled at least once, at least twice, and so on."""
    if not bootstrap:
        return [rate]
    poisson_pmf = (
        math.exp(-rate) * rate**n / math.factorial(n) for n in range(_MAX_DRAWS)
    )
    return [max(1 - cdf, 0.0) for cdf in accumulate(poisson_pmf)]


def _compute_split_gains(histogram: np.ndarray, min_rows: float) -> np.ndarray:
    """Return the squared error reduction from splitting after each bin, or 0 if it is invalid."""
    left = histogram.cumsum(axis=1)
    right = left[:, -1:] - left
    with np.errstate(divide="ignore", invalid="ignore"):
        left_mean = left.imag / left.real
        right_mean = right.imag / right.real
        gains = (
            (left_mean - right_mean) ** 2
            * left.real
            * right.real
            / (left.real + right.real)
        )
        means_differ = abs(left_mean - right_mean) > _ROUNDING_TOLERANCE * abs(
            left_mean
        )
    return np.where(
        means_differ & (np.minimum(left.real, right.real) >= min_rows), gains, 0.0
    )


def _split_node(
    tree: BinnedTree,
    current: _PendingNode,
    histogram: np.ndarray,
    candidates: np.ndarray,
    min_rows: float,
) -> _PendingNode | None:
    """Split a node on the best candidate column and return its smaller child; None if no gain."""
    gains = _compute_split_gains(histogram[candidates], min_rows)
    # Histogram subtraction adds rounding error, which could look like a gain when the mean is 0.
    if not (best_gain := float(gains.max())) > _ROUNDING_TOLERANCE**2 * sum(
        tree.gains.values()
    ):
        return None
    idx, last_bin = divmod(
        int(np.argmax(gains >= (1 - _ROUNDING_TOLERANCE) * best_gain)), gains.shape[1]
    )
    column = int(candidates[idx])
    left = len(tree.means)
    child_stats = [
        complex(bins.sum()) for bins in np.split(histogram[column], [last_bin + 1])
    ]
    if current.depth == len(tree.levels):
        tree.levels.append([])
    tree.levels[current.depth].append(BinSplit(current.node, column, last_bin, left))
    tree.means += [stats.imag / stats.real for stats in child_stats]
    tree.gains[column] = tree.gains.get(column, 0.0) + best_gain
    smaller = int(child_stats[1].real < child_stats[0].real)
    return _PendingNode(
        current.tree_no,
        current.depth + 1,
        left + smaller,
        left + 1 - smaller,
        histogram,
    )


def grow_trees(rows: BinnedRows, params: Mapping[str, Any]) -> list[BinnedTree]:
    """Fit a forest's trees to the current residuals, sharing passes over the data between them."""
    params = DEFAULTS | params
    n_columns = len(rows.edges)
    rng = np.random.default_rng(params["seed"] % 2**64)
    probabilities = _sampling_probabilities(
        params["subsamplingRate"], params["bootstrap"]
    )
    salts = rng.integers(2**63, size=params["numTrees"]).tolist()
    trees = [BinnedTree(2 * salt + 1, probabilities) for salt in salts]
    subset_size = _feature_subset_size(
        params["featureSubsetStrategy"], n_columns, len(trees)
    )
    batch_size = max(1, _BINS_PER_PASS // (n_columns * rows.n_bins))
    pending = [_PendingNode(tree_no, 0, 0) for tree_no in range(len(trees))]
    min_rows = {}
    while pending:
        # Process the deepest nodes first to keep few parent histograms in memory.
        pending, batch, nodes = (
            pending[:-batch_size],
            pending[-batch_size:],
            defaultdict(list),
        )
        for entry in batch:
            nodes[entry.tree_no].append(entry.node)
        histograms = rows.histograms(trees, nodes)
        for entry in batch:
            tree = trees[entry.tree_no]
            by_node = {entry.node: histograms.pop((entry.tree_no, entry.node))}
            if entry.depth:
                by_node[entry.sibling] = entry.parent - by_node[entry.node]
            else:
                root_stats = complex(by_node[entry.node][0].sum())
                tree.means[entry.node] = root_stats.imag / (root_stats.real or 1.0)
                min_weight = params["minWeightFractionPerNode"] * root_stats.real
                min_rows[entry.tree_no] = max(
                    params["minInstancesPerNode"], min_weight, 1
                )
            for node, histogram in by_node.items() if params["maxDepth"] else ():
                candidates = np.sort(rng.permutation(n_columns)[:subset_size])
                current = entry._replace(node=node)
                child = _split_node(
                    tree, current, histogram, candidates, min_rows[entry.tree_no]
                )
                if child and child.depth < params["maxDepth"]:
                    pending.append(child)
    return trees


def forest(rows: BinnedRows, params: Mapping[str, Any]) -> Weighted:
    """Fit a random forest, weighting the trees equally so that their predictions are averaged."""
    trees = grow_trees(rows, params)
    return [(tree, 1 / len(trees)) for tree in trees]


def boosted(rows: BinnedRows, params: Mapping[str, Any], validates: bool) -> Weighted:
    """Fit up to maxIter boosted trees, stopping early if the validation error stops improving."""
    params = DEFAULTS | params
    weighted_trees = []
    best_error = math.inf
    for round_no in range(params["maxIter"]):
        overrides = {
            "numTrees": 1,
            "bootstrap": False,
            "seed": params["seed"] + round_no,
        }
        [tree] = grow_trees(rows, params | overrides)
        # After the first tree, each step follows the gradient, which is twice the residual.
        rate = 2 * params["stepSize"] if round_no else 1.0
        rows.subtract([tree], rate)
        if validates:
            _, error = rows.mse()
            if best_error - error <= params["validationTol"] * max(error, 0.01):
                break
            best_error = error
        weighted_trees.append((tree, rate))
    return weighted_trees


def trees_to_model(
    family: str,
    weighted_trees: Weighted,
    rows: BinnedRows,
    inputs: Sequence[tuple[str, float]],
) -> Model:
    """Convert trees to a model over ``inputs``, routing missing values like their fill value."""

    def convert_tree(binned: BinnedTree, weight: float) -> Tree:
        node_nos, tree = {0: ROOT}, {}
        for node, column, last_bin, left in (
            split for splits in binned.levels for split in splits
        ):
            (feature, fill_value), node_no = inputs[column], node_nos.pop(node)
            threshold = math.nextafter(rows.edges[column][last_bin], math.inf)
            tree[node_no] = Node(feature, threshold, fill_value < threshold)
            node_nos |= {left: 2 * node_no, left + 1: 2 * node_no + 1}
        return tree | {
            leaf_no: Node(None, weight * binned.means[node])
            for node, leaf_no in node_nos.items()
        }

    gains = sum((Counter(tree.gains) for tree, _ in weighted_trees), Counter())
    return Model(
        family,
        family,
        tuple(feature for feature, _ in inputs),
        trees=tuple(convert_tree(*weighted_tree) for weighted_tree in weighted_trees),
        importances={inputs[column][0]: gain for column, gain in gains.items()},
    )
