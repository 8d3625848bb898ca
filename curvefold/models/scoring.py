"""Model scoring for batch and streaming DataFrames.

Small and medium models compile to Spark SQL expressions and run entirely in the JVM. Planning time
grows with expression size, so large models are scored with NumPy in an Arrow UDF instead.
"""

from collections.abc import Callable, Iterable, Mapping, Sequence
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.ml import PipelineModel, Transformer
from pyspark.ml.param.shared import HasPredictionCol
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from curvefold.functions.arrays import group_indices_by_label, to_matrix
from curvefold.functions.columns import (
    double_sql,
    finite,
    finite_sql,
    is_binary_column,
    named,
    pack_columns,
    quoted,
    sum_sql,
)
from curvefold.models.model import ROOT, Model, Tree
from curvefold.plans.workspace import ship_package

PREDICTION = "prediction"

# Maximum number of terms and tree nodes compiled into one projection.
MAX_COMPILED_SIZE = 1000

# Whole-stage code generation puts a projection into one method, which beyond this size is too long
# for the JIT compiler. Adding zero through a higher-order function disables it for the projection,
# and Spark then splits the code into small methods that run several times faster.
_MAX_INLINE_SIZE = 25
_DISABLE_CODEGEN_SQL = " + transform(array(0D), zero -> zero)[0]"

# Takes a pandas DataFrame of features and returns one or more output columns. The last is used.
type Scorer = Callable[[pd.DataFrame], pd.DataFrame | pd.Series | np.ndarray]


@dataclass(frozen=True)
class ModelsByLabel:
    """Models with the same features, selected per row by an integer label column.

    With per-fold models, this gives all out-of-fold predictions in one pass. The prediction is null
    for rows whose label has no model.
    """

    label: str
    models: Mapping[int, Model]


def _get_models(choice: Model | ModelsByLabel) -> Mapping[int, Model]:
    return choice.models if isinstance(choice, ModelsByLabel) else {0: choice}


def _tree_sql(tree: Tree, inputs: Mapping[str, str], node_id: int = ROOT) -> str:
    node = tree[node_id]
    if node.feature is None:
        return double_sql(node.value)
    left, right = (_tree_sql(tree, inputs, 2 * node_id + offset) for offset in (0, 1))
    # A comparison with null falls through to the else branch.
    if node.missing_left:
        return (
            f"if({inputs[node.feature]} >= {double_sql(node.value)}, {right}, {left})"
        )
    return f"if({inputs[node.feature]} < {double_sql(node.value)}, {left}, {right})"


def prediction_sql(model: Model, inputs: Mapping[str, str] | None = None) -> str:
    """Compile a model to a Spark SQL expression.

    Args:
        inputs: A SQL expression for each feature, evaluating to null for missing values. Defaults
            to the column of the same name.
    """
    inputs = inputs or {name: finite_sql(quoted(name)) for name in model.features}
    if model.metalearner:
        # The lambda binds the base models' outputs, so each is computed once for all splits on it.
        base_outputs = ", ".join(
            prediction_sql(base, inputs) for base in model.flat.bases
        )
        metalearner_inputs = {
            base.model_id: f"_outputs[{i}]" for i, base in enumerate(model.bases)
        }
        metalearner_sql = prediction_sql(model.metalearner, metalearner_inputs)
        return (
            f"transform(array(array({base_outputs})), _outputs -> {metalearner_sql})[0]"
        )
    terms = [
        f"{double_sql(coefficient)} * coalesce({inputs[name]}, {double_sql(fill_value)})"
        for name, coefficient, fill_value in model.flat.terms
    ]
    trees = [_tree_sql(tree, inputs) for tree in model.flat.trees]
    return sum_sql([double_sql(model.flat.intercept), *terms, *trees])


def _linear_lookup_sql(
    models: Sequence[Model], inputs: Mapping[str, str], index_sql: str
) -> str:
    """Compile linear models to one compact sum that looks up coefficients by model index."""

    def lookup_sql(values: Iterable[float]) -> str:
        return f"get(array({', '.join(map(double_sql, values))}), {index_sql})"

    summands = [lookup_sql(model.intercept for model in models)]
    for name in dict.fromkeys(term.name for model in models for term in model.terms):
        terms_by_model = [
            [term for term in model.terms if term.name == name] for model in models
        ]
        slopes = (sum(term.coefficient for term in terms) for terms in terms_by_model)
        fallbacks = (
            sum(term.coefficient * term.fill_value for term in terms)
            for terms in terms_by_model
        )
        summands.append(
            f"coalesce({lookup_sql(slopes)} * {inputs[name]}, {lookup_sql(fallbacks)})"
        )
    return sum_sql(summands)


def _model_index_sql(choice: Model | ModelsByLabel) -> str:
    """Return SQL for the zero-based index of each row's model, or -1 or null if none matches."""
    if isinstance(choice, Model) or not choice.models:
        return "0"
    labels = ", ".join(map(str, choice.models))
    return f"int(array_position(array({labels}), {quoted(choice.label)})) - 1"


def _model_dispatch_sql(
    choice: Model | ModelsByLabel, inputs: Mapping[str, str], index_sql: str
) -> str:
    models = [model.flat for model in _get_models(choice).values()]
    if not models:
        return "double(NULL)"
    if not any(model.trees or model.metalearner for model in models):
        return _linear_lookup_sql(models, inputs, index_sql)
    cases = (
        f"WHEN {i} THEN {prediction_sql(model, inputs)}"
        for i, model in enumerate(models)
    )
    return f"CASE {index_sql} {' '.join(cases)} END"


def _predict_with_udf(
    choice: Model | ModelsByLabel, packed_column: str | None
) -> Column:
    flat_models = {key: model.flat for key, model in _get_models(choice).items()}
    features = next((model.features for model in flat_models.values()), ())

    @F.arrow_udf("double")
    def predict(labels: pa.Array, rows: pa.Array) -> pa.Array:
        matrix = to_matrix(rows)
        result = np.full(len(rows), np.nan)
        for key, indices in group_indices_by_label(
            labels.to_numpy(zero_copy_only=False)
        ):
            if key in flat_models:
                result[indices] = flat_models[key].predict(matrix[indices])
        return pa.array(result, from_pandas=True)

    label = named(choice.label) if isinstance(choice, ModelsByLabel) else F.lit(0)
    return predict(
        label, named(packed_column) if packed_column else pack_columns(features)
    )


def with_predictions(
    rows: DataFrame,
    choices: Mapping[str, Model | ModelsByLabel],
    packed_column: str | None = None,
) -> DataFrame:
    """Add a prediction column for each entry in ``choices``, in a single pass.

    The input may contain columns that the models do not use. If ``packed_column`` is set, features
    are read from that array or binary column, in the order in which the models list them.
    """
    models = [
        model for choice in choices.values() for model in _get_models(choice).values()
    ]
    total_size = sum(model.size + 1 for model in models)
    if total_size > MAX_COMPILED_SIZE or (
        packed_column and is_binary_column(rows, packed_column)
    ):
        ship_package(rows.sparkSession)
        return rows.withColumns(
            {
                name: _predict_with_udf(choice, packed_column)
                for name, choice in choices.items()
            }
        )
    features = list(dict.fromkeys(name for model in models for name in model.features))
    inputs = {name: f"_input_{position}" for position, name in enumerate(features)}
    input_exprs = [
        (
            f"{quoted(packed_column)}[{position}]"
            if packed_column
            else finite_sql(quoted(name))
        )
        for position, name in enumerate(features)
    ]
    index_columns = {
        name: f"_place_{position}" for position, name in enumerate(choices)
    }
    temp_columns = dict(zip(inputs.values(), input_exprs))
    temp_columns |= {
        index_columns[name]: _model_index_sql(choice)
        for name, choice in choices.items()
    }
    codegen_suffix = _DISABLE_CODEGEN_SQL if total_size > _MAX_INLINE_SIZE else ""
    prediction_columns = {
        name: F.expr(
            _model_dispatch_sql(choice, inputs, index_columns[name]) + codegen_suffix
        )
        for name, choice in choices.items()
    }
    prepared_df = rows.selectExpr(
        "*", *(f"{expr} AS {name}" for name, expr in temp_columns.items())
    )
    return prepared_df.withColumns(prediction_columns).drop(*temp_columns)


def predict(
    rows: DataFrame, model: Model | ModelsByLabel, packed_column: str | None = None
) -> DataFrame:
    """Add a ``prediction`` column. Missing values are allowed, and predictions are not clipped."""
    return with_predictions(rows, {PREDICTION: model}, packed_column)


def with_prediction_array(
    rows: DataFrame,
    name: str,
    choices: Sequence[Model | ModelsByLabel],
    packed_column: str | None = None,
) -> DataFrame:
    """Add several models' predictions as one array column, e.g. as input to a metalearner."""
    columns = {
        f"_prediction_{position}": choice for position, choice in enumerate(choices)
    }
    scored_df = with_predictions(rows, columns, packed_column)
    return scored_df.withColumn(name, F.array(*columns).cast("ARRAY<DOUBLE>")).drop(
        *columns
    )


def predictions_by_model(
    rows: DataFrame,
    choices: Mapping[str, Model | ModelsByLabel],
    keep: Sequence[str],
    packed_column: str | None = None,
) -> DataFrame:
    """Score all models in one scan and return one row per input row and model.

    The output has the ``keep`` columns, ``model_id`` and ``prediction``.
    """
    scored_df = with_prediction_array(
        rows, "_predictions", list(choices.values()), packed_column
    )
    prediction_map = F.map_from_arrays(
        F.lit(list(choices)).cast("ARRAY<STRING>"), "_predictions"
    )
    return scored_df.select(
        *map(named, keep), F.explode(prediction_map).alias("model_id", PREDICTION)
    )


def call_scorer(
    scorer: Scorer, matrix: np.ndarray, features: Sequence[str]
) -> np.ndarray:
    """Call a scorer on a batch with named columns and return its last output column as doubles."""
    outputs = np.asarray(scorer(pd.DataFrame(matrix, columns=list(features))))
    if len(outputs) != len(matrix):
        raise ValueError(f"The scorer returned {len(outputs)} rows for {len(matrix)}")
    return outputs.reshape(len(matrix), -1)[:, -1].astype(np.float64)


def _get_prediction_names(model: Transformer) -> list[str]:
    if isinstance(model, PipelineModel):
        return [name for stage in model.stages for name in _get_prediction_names(stage)]
    return [model.getPredictionCol()] if isinstance(model, HasPredictionCol) else []


def prediction_column(model: Transformer) -> Column:
    """Return the output column of an MLlib model's last predictor, defaulting to ``prediction``."""
    return named([PREDICTION, *_get_prediction_names(model)][-1]).cast("double")


def _score_with_mllib(
    rows: DataFrame, model: Transformer, features: Sequence[str]
) -> DataFrame:
    # Nest the input columns in a struct to avoid name collisions with columns that the model adds.
    passthrough = F.struct(*map(named, rows.drop(PREDICTION).columns)).alias("_kept")
    scored_df = model.transform(rows.select(passthrough, *map(finite, features)))
    return scored_df.select("_kept.*", prediction_column(model).alias(PREDICTION))


def score_with(
    rows: DataFrame, scorer: Scorer | Transformer, features: Sequence[str]
) -> DataFrame:
    """Add a ``prediction`` column using a Python function or a fitted MLlib model or pipeline.

    For a Python function, rows with a missing feature are skipped and get a null prediction. An
    MLlib model runs in the JVM and receives missing values as nulls, which its stages may impute.
    """
    if isinstance(scorer, Transformer):
        return _score_with_mllib(rows, scorer, features)
    ship_package(rows.sparkSession)

    @F.arrow_udf("double")
    def score(batch: pa.Array) -> pa.Array:
        matrix = to_matrix(batch)
        result = np.zeros(len(batch))
        is_complete = ~np.isnan(matrix).any(axis=1)
        if is_complete.any():
            result[is_complete] = call_scorer(scorer, matrix[is_complete], features)
        return pa.array(result, mask=~is_complete)

    return rows.withColumn(PREDICTION, score(pack_columns(features)))
