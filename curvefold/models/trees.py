"""Random forests and gradient-boosted trees, fitted by MLlib or, for large tables, on binned data."""

import json
import math
from collections import Counter
from collections.abc import Mapping, Sequence
from contextlib import AbstractContextManager
from dataclasses import dataclass
from types import SimpleNamespace
from typing import Any

import numpy as np
import pyarrow as pa
from pyspark.ml.functions import array_to_vector
from pyspark.ml.regression import GBTRegressor, RandomForestRegressor
from pyspark.ml.wrapper import JavaModel
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from curvefold.functions.arrays import from_matrix, to_matrix
from curvefold.functions.columns import array_literal, is_binary_column, named
from curvefold.models import binned_trees
from curvefold.models.binned_rows import BinnedRows
from curvefold.models.model import BOOSTED, FOREST, ROOT, Model, Node, Tree
from curvefold.models.moments import Moments
from curvefold.plans.workspace import get_shared_folder
from curvefold.roles import Roles

# A boosting parameter in addition to MLlib's own: the fraction of training groups held out for
# early stopping. Boosting runs for up to maxIter rounds, as long as the validation error decreases.
VALIDATION_SHARE = "validationShare"

_ESTIMATORS = {FOREST: RandomForestRegressor, BOOSTED: GBTRegressor}
_SCALA_OBJECTS = (
    "org.apache.spark.ml.tree.DecisionTreeModelReadWrite$NodeData",
    "org.json4s.jackson.Serialization",
    "org.json4s.DefaultFormats",
)

# MLlib's defaults for the parameters that determine training cost.
_DEFAULTS = {"numTrees": 20, "maxIter": 20, "maxDepth": 5, "maxBins": 32}

# Up to this many nodes, tasks receive the partial trees and traverse them. Above it, node IDs are
# cached per row, and MLlib checkpoints them in the shared folder.
_MAX_NODES_PER_TRANSFER = 2048

# Each pass serialises the nodes being split, and their candidate features, into its tasks. This
# budget keeps tasks below Spark's large-task warning threshold.
_PASS_BYTES = 450_000
_NODE_BYTES = 500
_FEATURE_BYTES = 4

# MLlib limits a pass by histogram memory: three doubles per bin, with about half the bins in use.
_BYTES_PER_ALLOWED_BIN = 12

# A group that would exceed this fraction of the validation rows stays in the training set.
_MAX_INFLUENCE = 0.25

type _Nodes = Mapping[int, SimpleNamespace]


def with_defaults(params: Mapping[str, Any]) -> dict[str, Any]:
    """Fill in defaults for the tree parameters that determine model size."""
    return {**_DEFAULTS, **params}


def _get_large_model_settings(
    family: str, params: Mapping[str, Any], n_features: int
) -> dict[str, Any]:
    """Return MLlib settings that limit task size when training deep trees or large forests."""
    if (params["numTrees"] if family == FOREST else 1) << params[
        "maxDepth"
    ] <= _MAX_NODES_PER_TRANSFER:
        return {}
    features_per_node = math.ceil(n_features / 2) if family == FOREST else n_features
    n_nodes = _PASS_BYTES // (_NODE_BYTES + _FEATURE_BYTES * features_per_node)
    n_bytes = n_nodes * features_per_node * params["maxBins"] * _BYTES_PER_ALLOWED_BIN
    return {"cacheNodeIds": True, "maxMemoryInMB": math.ceil(n_bytes / 2**20)}


def _extract_trees(spark: SparkSession, fitted: JavaModel) -> list[_Nodes]:
    """Return each tree's nodes by ID, in MLlib's persistence format. The root has ID 0.

    PySpark does not expose the nodes, and a JVM round trip per node would take longer than
    training, so each tree is serialised as a single JSON document.
    """
    node_data, writer, formats = (
        getattr(getattr(spark._jvm, f"{name}$"), "MODULE$") for name in _SCALA_OBJECTS
    )
    trees = []
    for tree in fitted._java_obj.trees():
        tree_json = writer.write(node_data.build(tree.rootNode(), 0)._1(), formats)
        nodes = json.loads(
            tree_json, object_hook=lambda fields: SimpleNamespace(**fields)
        )
        trees.append({node.id: node for node in nodes})
    return trees


def _convert_tree(
    nodes: _Nodes, inputs: Sequence[tuple[str, float]], weight: float
) -> Tree:
    """Convert an MLlib tree, routing missing values down the same branch as their fill value."""
    tree, pending = {}, [(ROOT, nodes[0])]
    while pending:
        node_id, node = pending.pop()
        if node.leftChild < 0:
            tree[node_id] = Node(None, weight * node.prediction)
            continue
        feature, fill_value = inputs[node.split.featureIndex]
        threshold = math.nextafter(node.split.leftCategoriesOrThreshold[0], math.inf)
        tree[node_id] = Node(feature, threshold, fill_value < threshold)
        pending += [
            (2 * node_id, nodes[node.leftChild]),
            (2 * node_id + 1, nodes[node.rightChild]),
        ]
    return tree


def _sum_split_gains(
    trees: Sequence[_Nodes], family: str, features: Sequence[str]
) -> dict[str, float]:
    """Sum the reduction in squared error from each feature's splits, on the target's scale.

    MLlib's importances differ in two ways: it normalises each tree of a forest to the same total,
    and it fits every boosted tree after the first to twice the residual, which quadruples gains.
    """
    gains = Counter()
    for tree_index, nodes in enumerate(trees):
        scale = 1 / 4 if family == BOOSTED and tree_index else 1
        for node in nodes.values():
            if node.leftChild >= 0:
                n_rows = node.impurityStats[0]
                gains[features[node.split.featureIndex]] += scale * node.gain * n_rows
    return dict(+gains)


def _impute_features(
    rows: DataFrame, packed_column: str, fill_values: np.ndarray
) -> Column:
    if not is_binary_column(rows, packed_column):
        means = array_literal(fill_values.tolist(), "ARRAY<DOUBLE>")
        return F.zip_with(
            named(packed_column), means, lambda value, mean: F.coalesce(value, mean)
        )

    @F.arrow_udf("array<double>")
    def impute(batch: pa.Array) -> pa.Array:
        matrix = to_matrix(batch).reshape(len(batch), len(fill_values))
        return from_matrix(np.where(np.isnan(matrix), fill_values, matrix))

    return impute(named(packed_column))


@dataclass(frozen=True)
class TreeInput:
    """Training rows in MLlib format with a group hash column, together with their moments.

    If ``is_large`` is set, the rows also include the unimputed ``values`` and a hashed ``key``.
    """

    vectors: DataFrame
    features: tuple[str, ...]
    moments: Moments
    is_large: bool = False

    @classmethod
    def of(
        cls, rows: DataFrame, packed_column: str, roles: Roles, moments: Moments
    ) -> "TreeInput":
        """Build the training input with mean imputation, which keeps constant features constant."""
        imputed = _impute_features(rows, packed_column, moments.centre[:-1])
        group_columns = [roles.group] if roles.group else roles.keys or [packed_column]
        is_large = is_binary_column(rows, packed_column)
        # Keys may be duplicated or null, so hash all descriptive columns to form the sampling key.
        sampling_key = F.xxhash64(*map(named, [*roles.report_columns, *group_columns]))
        binning_columns = (
            [named(packed_column).alias("values"), sampling_key.alias("key")]
            if is_large
            else []
        )
        vectors = rows.select(
            array_to_vector(imputed).alias("features"),
            named(roles.target).alias("label"),
            F.xxhash64(*map(named, group_columns)).alias("group"),
            *binning_columns,
        )
        return cls(vectors, roles.features, moments, is_large)

    @property
    def inputs(self) -> list[tuple[str, float]]:
        """The name and fill value of each feature."""
        return list(zip(self.features, self.moments.centre.tolist()))

    def binned(
        self,
        params: Mapping[str, Any],
        is_validation: Column | None,
        start: float = 0.0,
    ) -> AbstractContextManager[BinnedRows]:
        """Bin a large table's rows into cached blocks, subtracting ``start`` from the target."""
        params = binned_trees.DEFAULTS | params
        rows = self.vectors.select(
            "values",
            (F.col("label").cast("double") - start).alias("label"),
            "key",
            (F.lit(False) if is_validation is None else is_validation).alias(
                "validates"
            ),
        )
        fill_values = self.moments.centre[:-1]
        n_rows = self.moments.n_rows
        return BinnedRows.of(
            rows, fill_values, n_rows, params["maxBins"], params["seed"]
        )

    def validation_side(self, fraction: float, seed: int) -> Column | None:
        """Return a validation indicator column for a seeded sample of the groups.

        Dominant groups are excluded, since their error alone would determine early stopping.
        Returns None if the training or validation set would be empty.
        """
        if not 0 < fraction < 1:
            raise ValueError("The validation share must lie between 0 and 1")
        is_sampled = F.pmod(
            F.xxhash64(F.lit(seed), "group"), F.lit(1 << 30)
        ) < fraction * (1 << 30)
        is_dominant = F.col("count") > _MAX_INFLUENCE * fraction * self.moments.n_rows
        group_sizes_df = self.vectors.filter(is_sampled).groupBy("group").count()
        # Safe to collect: fewer than 1 / (_MAX_INFLUENCE * fraction) groups can be dominant.
        dominant_groups, n_validation_rows = group_sizes_df.agg(
            F.collect_list(F.when(is_dominant, F.col("group"))),
            F.sum(F.when(~is_dominant, F.col("count"))),
        ).first()
        if n_validation_rows is None or n_validation_rows == self.moments.n_rows:
            return None
        return is_sampled & ~F.col("group").isin(dominant_groups)

    def settings(self, family: str, params: Mapping[str, Any]) -> dict[str, Any]:
        """Return the MLlib estimator ``params`` plus any settings that a large model needs."""
        get_shared_folder(self.vectors.sparkSession)
        return {
            **_get_large_model_settings(
                family, with_defaults(params), len(self.features)
            ),
            **params,
        }

    def converted(self, family: str, fitted: JavaModel, factor: float = 1.0) -> Model:
        """Convert an MLlib model fitted on these rows, scaling its outputs by ``factor``."""
        trees = _extract_trees(self.vectors.sparkSession, fitted)
        scale = factor / len(trees) if family == FOREST else factor
        inputs = self.inputs
        weighted_trees = zip(trees, fitted.treeWeights, strict=True)
        return Model(
            family,
            family,
            self.features,
            trees=tuple(
                _convert_tree(nodes, inputs, scale * weight)
                for nodes, weight in weighted_trees
            ),
            importances=_sum_split_gains(trees, family, self.features),
        )

    def fit(self, family: str, params: Mapping[str, Any]) -> Model:
        """Fit a random forest or gradient-boosted trees using MLlib estimator ``params``."""
        if not self.moments.deviations[:-1].any():
            mean_target = float(self.moments.centre[-1])
            return Model(family, family, self.features, mean_target, params=params)
        vectors = self.vectors
        settings = self.settings(family, params)
        is_validation = None
        if (fraction := settings.pop(VALIDATION_SHARE, None)) is not None:
            is_validation = self.validation_side(fraction, params.get("seed", 0))
        if self.is_large and settings.keys() <= binned_trees.DEFAULTS.keys():
            with self.binned(settings, is_validation) as rows:
                if family == FOREST:
                    trees = binned_trees.forest(rows, settings)
                else:
                    trees = binned_trees.boosted(
                        rows, settings, is_validation is not None
                    )
                return binned_trees.trees_to_model(
                    family, trees, rows, self.inputs
                ).named(family, params)
        if is_validation is not None:
            vectors = vectors.withColumn("validates", is_validation)
            settings = {
                "validationIndicatorCol": "validates",
                "validationTol": 0.0,
                **settings,
            }
        fitted = _ESTIMATORS[family](**settings).fit(vectors)
        return self.converted(family, fitted).named(family, params)
