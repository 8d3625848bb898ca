"""Saving and loading models.

A stored model is a folder of JSON documents: one for the model itself, which for an ensemble holds
its metalearner, and one for each base model. They can be read without this library.
"""

import math
from collections import Counter, defaultdict
from collections.abc import Mapping, Sequence
from dataclasses import replace
from functools import reduce
from types import SimpleNamespace
from typing import Any

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from curvefold.models.model import ENSEMBLE, Model, Node, Term
from curvefold.models.scoring import prediction_sql
from curvefold.sources.folders import Folder

# Models are held in memory and sent to every task, so their tables may not be larger than this.
MAX_MODEL_ROWS = 2_000_000


def model_to_dict(model: Model) -> dict[str, Any]:
    """A model without its base models, as plain values."""
    return {
        "model_id": model.model_id,
        "family": model.family,
        "params": model.params,
        "features": model.features,
        "intercept": model.intercept,
        "terms": [term._asdict() for term in model.terms],
        "trees": [
            [(node_no, *node) for node_no, node in sorted(tree.items())]
            for tree in model.trees
        ],
        "importances": model.importances,
        "metalearner": model.metalearner and model_to_dict(model.metalearner),
    }


def model_from_dict(document: Mapping[str, Any], bases: Sequence[Model] = ()) -> Model:
    """The inverse of ``to_document``."""
    return Model(
        document["model_id"],
        document["family"],
        tuple(document["features"]),
        document["intercept"],
        tuple(Term(**term) for term in document["terms"]),
        tuple(
            {node_no: Node(*node) for node_no, *node in tree}
            for tree in document["trees"]
        ),
        tuple(bases),
        document["importances"],
        document["params"],
        document.get("metalearner") and model_from_dict(document["metalearner"]),
    )


def save_model(model: Model, folder: Folder, overwrite: bool = False) -> None:
    """Store a model with its base models, and as an SQL expression for use elsewhere.

    Raises:
        FileExistsError: The folder already holds a model and ``overwrite`` is not set.
    """
    if folder.has_version() and not overwrite:
        raise FileExistsError(
            f"{folder.path} already holds a model; pass overwrite=True to replace it"
        )
    with folder.new_version() as version:
        version.write_json("model.json", model_to_dict(model))
        version.write_bytes("prediction.sql", prediction_sql(model).encode())
        for position, base in enumerate(model.bases, start=1):
            (version / "base_models").write_json(
                f"{position:06d}.json", model_to_dict(base)
            )


def load_model(folder: Folder) -> Model:
    """The model last saved in a folder."""
    version = folder.latest_version()
    base_models = version / "base_models"
    bases = [
        model_from_dict(base_models.read_json(name)) for name in base_models.names()
    ]
    return model_from_dict(version.read_json("model.json"), bases)


def _finite_or_zero(number: float | None) -> float:
    return number if number is not None and math.isfinite(number) else 0.0


def _collect_tables(
    tables: Mapping[str, DataFrame | None],
) -> dict[str, list[SimpleNamespace]]:
    """The rows of several small tables, fetched by a single job."""
    labelled = (
        table.withColumn("source", F.lit(name))
        for name, table in tables.items()
        if table is not None
    )
    stacked = reduce(
        lambda upper, lower: upper.unionByName(lower, allowMissingColumns=True),
        labelled,
    )
    collected = stacked.coalesce(1).limit(MAX_MODEL_ROWS + 1).toArrow()
    if collected.num_rows > MAX_MODEL_ROWS:
        raise ValueError(
            f"The model tables exceed {MAX_MODEL_ROWS:,} rows; filter them first"
        )
    rows = {name: [] for name in tables}
    for row in collected.to_pylist():
        rows[row["source"]].append(SimpleNamespace(**row))
    return rows


def load_models_from_tables(
    models: DataFrame,
    terms: DataFrame,
    nodes: DataFrame | None,
    features: Sequence[str],
) -> dict[str, Model]:
    """Load models that another system has exported as tables. Missing numbers count as 0.

    Args:
        models: model_id, family, intercept.
        terms: model_id, term, coefficient, fill_value. An ensemble's terms name its base models;
            one that names no model, or another ensemble, adds nothing.
        nodes: model_id, tree_no, node_no, feature, node_value, missing_left, gain; or None.
        features: The columns that the models may read.
    """
    rows = _collect_tables({"models": models, "terms": terms, "nodes": nodes})
    terms_of = defaultdict(list)
    for row in rows["terms"]:
        term = Term(
            row.term, _finite_or_zero(row.coefficient), _finite_or_zero(row.fill_value)
        )
        terms_of[row.model_id].append(term)
    trees_of = defaultdict(lambda: defaultdict(dict))
    gains_of = defaultdict(Counter)
    for row in rows["nodes"]:
        node = Node(
            row.feature, _finite_or_zero(row.node_value), bool(row.missing_left)
        )
        trees_of[row.model_id][row.tree_no][row.node_no] = node
        if row.feature is not None:
            gains_of[row.model_id][row.feature] += _finite_or_zero(row.gain)
    plain = {
        row.model_id: Model(
            row.model_id,
            row.family,
            tuple(features),
            _finite_or_zero(row.intercept),
            terms=tuple(sorted(terms_of[row.model_id])),
            trees=tuple(tree for _, tree in sorted(trees_of[row.model_id].items())),
            importances=dict(gains_of[row.model_id]),
        )
        for row in rows["models"]
    }
    singles = {
        model_id: model for model_id, model in plain.items() if model.family != ENSEMBLE
    }
    ensembles = {
        model_id: replace(
            model,
            bases=tuple(
                singles[name] for name in model.coefficients if name in singles
            ),
        )
        for model_id, model in plain.items()
        if model.family == ENSEMBLE
    }
    return dict(sorted((singles | ensembles).items()))
