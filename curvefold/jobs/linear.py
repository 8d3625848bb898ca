"""Jobs that fit linear baselines and evaluate them on held-out formulations."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from curvefold.functions.columns import pack_columns
from curvefold.jobs import tables
from curvefold.jobs.tables import (
    CORE_FEATURES,
    CORE_ROLES,
    FORMULATION,
    ROW_ID,
    SEED,
    TARGET,
    TIME,
)
from curvefold.models.linear import ElasticNet
from curvefold.models.moments import compute_moments_by_label, total
from curvefold.models.scoring import PREDICTION, predict
from curvefold.operators import validation
from curvefold.operators.folds import FOLD
from curvefold.operators.metrics import number_curve_points, regression_metrics, rmse
from curvefold.operators.splits import draw_splits
from curvefold.operators.time_effects import time_varying_effects
from curvefold.operators.validation import (
    BOTH_ERRORS,
    CV_PREDICTION,
    TRAIN_PREDICTION,
    SubsetValidation,
    WideSubsets,
    cross_validate_linear,
)
from curvefold.plans.bounded import create_local_table, global_rank
from curvefold.plans.workspace import checkpointed, new_output_version
from curvefold.roles import Roles
from curvefold.sources import fold_files
from curvefold.sources.lines import LINE_KEYS
from curvefold.sources.model_store import save_model

LEAST_SQUARES = ElasticNet()
RIDGE = ElasticNet(l2=0.01)
SPARSE = ElasticNet(l1=0.25, l2=0.25)

# Knots (in days) at which feature effects are estimated, denser where release is fastest.
KNOT_DAYS = (0, 1, 2, 4, 7, 14, 28, 56, 112)

# Maps each feature set to the score threshold that its features must exceed.
FEATURE_SETS = {"all": -1.0, "loose": 0.001, "strict": 0.01}


def fit_linear(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return least-squares fitted values, allowing identical or constant core features."""
    points_df = tables.load_usable_points(spark, data_dir)
    model = validation.fit_linear(points_df, CORE_ROLES, LEAST_SQUARES)
    return predict(points_df, model).select(ROW_ID, FORMULATION, TARGET, PREDICTION)


def fit_elastic_net(
    spark: SparkSession, data_dir: str, learner: ElasticNet = SPARSE
) -> DataFrame:
    """Fit an elastic net on all features and return its standardised and raw coefficients."""
    points_df = tables.load_usable_points(spark, data_dir, wide=True)
    features = tables.wide_roles(points_df).features
    moments = total(
        compute_moments_by_label(
            points_df, None, pack_columns(features), TARGET
        ).values()
    )
    std_coefficients = learner.solve(moments)
    objective = learner.objective(moments, std_coefficients)
    rows = []
    for i, feature in enumerate(features):
        mean = moments.centre[i] if moments.counts[i] else None
        stddev = moments.deviations[i]
        raw_coefficient = std_coefficients[i] / stddev if stddev else 0.0
        rows.append(
            (feature, mean, stddev, std_coefficients[i], raw_coefficient, objective)
        )
    schema = (
        "feature STRING, mean_value DOUBLE, deviation DOUBLE, std_coefficient DOUBLE, "
        "coefficient DOUBLE, objective DOUBLE"
    )
    return create_local_table(spark, rows, schema)


def fit_time_varying_effects(
    spark: SparkSession,
    data_dir: str,
    knots: tuple[float, ...] = KNOT_DAYS,
    learner: ElasticNet = SPARSE,
) -> DataFrame:
    """Estimate how each feature's effect on release varies over time.

    With a coefficient for every feature and knot, the model has thousands of terms.
    """
    points_df = tables.load_usable_points(spark, data_dir, wide=True)
    effects_df = time_varying_effects(
        points_df, tables.wide_roles(points_df), knots, learner
    )
    return effects_df.withColumnRenamed("knot", TIME)


def group_train_error(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the training error per formulation for a ridge model fitted on all formulations."""
    points_df = tables.load_usable_points(spark, data_dir)
    scored_df = predict(points_df, validation.fit_linear(points_df, CORE_ROLES, RIDGE))
    return regression_metrics(
        scored_df, TARGET, [FORMULATION], "n_rows", "rmse", "max_abs_error"
    )


def group_cv_error(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the out-of-fold error per formulation for a linear regression on time alone."""
    points_df, _ = tables.load_points_with_folds(spark, data_dir)
    cv_result = cross_validate_linear(
        points_df, CORE_ROLES.with_features([TIME]), LEAST_SQUARES
    )
    return regression_metrics(
        predict(points_df, cv_result.out_of_fold),
        TARGET,
        [FORMULATION, FOLD],
        "n_rows",
        "rmse",
    )


def oof_predictions(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Generate out-of-fold ridge predictions for every measurement.

    Saves the fold models, the fold assignment and the predictions.
    """
    points_df, folds = tables.load_points_with_folds(spark, data_dir)
    cv_result = cross_validate_linear(points_df, CORE_ROLES, RIDGE)
    scored_df = predict(points_df, cv_result.out_of_fold).select(
        ROW_ID, FORMULATION, FOLD, TIME, TARGET, PREDICTION
    )
    with new_output_version(spark, output, "oof_predictions") as folder:
        for fold_no, model in cv_result.fold_models.items():
            save_model(model, folder / "fold_models" / f"fold_{fold_no}")
        folder.write_table("folds", folds.assignment)
        return folder.write_table("predictions", scored_df)


def model_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the ridge model's per-fold, pooled out-of-fold and training metrics."""
    points_df, _ = tables.load_points_with_folds(spark, data_dir)
    scored_df = cross_validate_linear(
        points_df, CORE_ROLES, RIDGE
    ).with_both_predictions(points_df)
    stack_args = (
        f"'fold', {FOLD}, {CV_PREDICTION}, 'pooled', 0, {CV_PREDICTION}, 'train', 0, "
        f"{TRAIN_PREDICTION}"
    )
    unpivoted_df = scored_df.selectExpr(
        TARGET, f"stack(3, {stack_args}) AS (scope, {FOLD}, {PREDICTION})"
    )
    return regression_metrics(
        unpivoted_df, TARGET, ["scope", FOLD], "n_rows", "mse", "rmse", "mae", "r2"
    )


def worst_formulations(
    spark: SparkSession, data_dir: str, n_worst: int = 20
) -> DataFrame:
    """Rank the formulations with the highest out-of-fold ridge RMSE, alongside training RMSE."""
    points_df, _ = tables.load_points_with_folds(spark, data_dir)
    scored_df = cross_validate_linear(
        points_df, CORE_ROLES, RIDGE
    ).with_both_predictions(points_df)
    errors_df = scored_df.groupBy(FORMULATION, FOLD).agg(
        F.count("*").alias("n_rows"),
        *(rmse(TARGET, column).alias(name) for name, column in BOTH_ERRORS.items()),
    )
    sort_keys = [F.desc("cv_rmse"), FORMULATION]
    worst_df = errors_df.orderBy(*sort_keys).limit(n_worst)
    return worst_df.select(
        global_rank(*sort_keys).alias("error_rank"),
        FORMULATION,
        FOLD,
        "n_rows",
        "cv_rmse",
        "train_rmse",
    )


def fit_curves(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each formulation's observed, fitted and out-of-fold curves, with train and CV RMSE."""
    points_df, folds = tables.load_points_with_folds(spark, data_dir)
    scored_df = cross_validate_linear(
        points_df, CORE_ROLES, RIDGE
    ).with_both_predictions(points_df)
    columns = [ROW_ID, TIME, TARGET, TRAIN_PREDICTION, CV_PREDICTION]
    curves_df = number_curve_points(
        scored_df.select(FORMULATION, *columns),
        CORE_ROLES,
        BOTH_ERRORS,
        folds.largest_group,
    )
    return curves_df.select(FORMULATION, "point_no", *columns, *BOTH_ERRORS)


def split_trial_errors(
    spark: SparkSession, data_dir: str, n_trials: int = 6
) -> DataFrame:
    """Evaluate the ridge model on several random splits to show its sensitivity to the split."""
    points_df = tables.load_usable_points(spark, data_dir)
    splits = draw_splits(points_df, FORMULATION, n_trials, seed=SEED)
    return validation.errors_by_split(
        points_df,
        CORE_ROLES,
        validation.fit_on_splits(points_df, CORE_ROLES, RIDGE, splits),
    )


def _build_ridge_subset_validation(
    spark: SparkSession, data_dir: str
) -> SubsetValidation | WideSubsets:
    points_df, _ = tables.load_points_with_folds(spark, data_dir, wide=True)
    return SubsetValidation.of(points_df, tables.wide_roles(points_df), RIDGE)


def select_and_validate_linear(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the ridge model's errors on all features and on selected feature subsets.

    All fits and errors are derived from per-fold moments, so the wide table is scanned only once.
    """
    validator = _build_ridge_subset_validation(spark, data_dir)
    rows = []
    for name, threshold in FEATURE_SETS.items():
        subset = validator.select(threshold)
        errors = validator.train_rmse(subset), validator.cv_rmse(
            dict.fromkeys(validator.by_fold, subset)
        )
        rows.append((name, len(subset), validator.whole.n_rows, *errors))
    schema = "feature_set STRING, n_features INT, n_rows BIGINT, train_rmse DOUBLE, cv_rmse DOUBLE"
    return create_local_table(spark, rows, schema)


def nested_selection_error(
    spark: SparkSession,
    data_dir: str,
    thresholds: tuple[float, ...] = (0.001, 0.01, 0.03, 0.1),
) -> DataFrame:
    """Estimate the ridge model's optimistic bias from selecting features on its validation rows.

    For each threshold, cv_rmse selects features once on all rows, as the study does, while
    nested_rmse reselects them on each fold's training set. n_stable counts the features selected
    in every fold.
    """
    validator = _build_ridge_subset_validation(spark, data_dir)
    rows = []
    for threshold in thresholds:
        subset = validator.select(threshold)
        subsets_by_fold = {
            fold: validator.select(threshold, fold) for fold in validator.by_fold
        }
        n_stable = len(set.intersection(*map(set, subsets_by_fold.values())))
        cv_rmse = validator.cv_rmse(dict.fromkeys(subsets_by_fold, subset))
        nested_rmse = validator.cv_rmse(subsets_by_fold)
        rows.append(
            (
                threshold,
                len(subset),
                n_stable,
                cv_rmse,
                nested_rmse,
                nested_rmse - cv_rmse,
            )
        )
    schema = (
        "threshold DOUBLE, n_features INT, n_stable INT, cv_rmse DOUBLE, nested_rmse DOUBLE, "
        "optimism DOUBLE"
    )
    return create_local_table(spark, rows, schema)


def formulation_error_report(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Report training and out-of-fold ridge error per formulation from the full-width fold files.

    Saves the underlying observed, fitted and out-of-fold curves.
    """
    roles = Roles(LINE_KEYS, FORMULATION, CORE_FEATURES, TARGET, TIME)
    files = fold_files.select_held_out_files(
        tables.read(spark, data_dir, "fold_lines"), fold_files.FULL
    )
    records_df = checkpointed(
        files.accepted(FORMULATION, TARGET, CORE_FEATURES, keep=[FOLD])
    )
    scored_df = cross_validate_linear(records_df, roles, RIDGE).with_both_predictions(
        records_df
    )
    points_df = scored_df.select(*roles.report_columns, FOLD, *BOTH_ERRORS.values())
    with new_output_version(spark, output, "formulation_error_report") as folder:
        curves_df = folder.write_table(
            "curves", number_curve_points(points_df, roles, BOTH_ERRORS)
        )
    return curves_df.groupBy(FORMULATION).agg(
        F.count("*").alias("n_rows"),
        F.count_distinct(FOLD).cast("int").alias("n_folds"),
        *(F.max(name).alias(name) for name in BOTH_ERRORS),
    )
