"""Jobs that analyse logs of past search runs for best models and selected features."""

from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from curvefold.jobs import tables
from curvefold.jobs.tables import FORCED_FEATURES, RMSE_LIMIT, SELECTION_THRESHOLD
from curvefold.models.model import ENSEMBLE
from curvefold.operators.importance import (
    BY_METALEARNER,
    BY_RMSE,
    ModelLog,
    is_selected,
)
from curvefold.operators.run_logs import select_best_trials, build_leaderboards

DEFAULT_THRESHOLDS = (0.001, 0.002, 0.005, 0.01)


def _load_model_log(spark: SparkSession, data_dir: str) -> ModelLog:
    return ModelLog(
        tables.read(spark, data_dir, "search_models"),
        tables.read(spark, data_dir, "model_variables"),
    )


def _ensemble_feature_scores(model_log: ModelLog, weighting: str) -> DataFrame:
    selected_flag = is_selected(SELECTION_THRESHOLD).alias("selected")
    return model_log.ensemble_scores(weighting).select(
        "ensemble_id", "feature", "total", "score", selected_flag
    )


def best_trial(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each run's best split trial, stopping early at the first to meet the RMSE limit."""
    return select_best_trials(tables.read(spark, data_dir, "search_trials"), RMSE_LIMIT)


def leaderboard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each run's top ten models by held-out error, flagging the best of each family."""
    return build_leaderboards(tables.read(spark, data_dir, "search_models"))


def model_importance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each individual model's scaled importances and potential ensemble contributions."""
    return _load_model_log(spark, data_dir).single_importances()


def ensemble_weights(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each ensemble's base models with their metalearner weights."""
    return (
        _load_model_log(spark, data_dir)
        .members(BY_METALEARNER)
        .selectExpr(
            "ensemble_id",
            "model_id AS base_model_id",
            "run_id",
            "weight",
            "family AS base_family",
            "int(n_variables) AS n_features",
        )
    )


def rmse_weights(spark: SparkSession, data_dir: str) -> DataFrame:
    """Weight each ensemble's base models by training RMSE, from 0 (worst) to 1 (best)."""
    base_models_df = _load_model_log(spark, data_dir).members(BY_RMSE)
    return base_models_df.selectExpr(
        "ensemble_id", "model_id AS base_model_id", "train_rmse", "ratio", "weight"
    )


def importance_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each ensemble's weighted contributions per feature, pivoted by model family."""
    return _load_model_log(spark, data_dir).family_matrix()


def ensemble_importance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute feature importance per ensemble, with base models weighted by the metalearner."""
    return _ensemble_feature_scores(_load_model_log(spark, data_dir), BY_METALEARNER)


def ensemble_importance_by_rmse(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute feature importance per ensemble, with base models weighted by training RMSE."""
    return _ensemble_feature_scores(_load_model_log(spark, data_dir), BY_RMSE)


def ensemble_importance_unsigned(spark: SparkSession, data_dir: str) -> DataFrame:
    """Like ``ensemble_importance``, but linear models contribute scaled importances as trees do.

    This avoids raw coefficients, which depend on units and can rank a strong negative effect last.
    """
    return _ensemble_feature_scores(
        replace(_load_model_log(spark, data_dir), signed_linear=False), BY_METALEARNER
    )


def weighting_agreement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each ensemble's Jaccard overlap of the features selected by the two weightings."""
    model_log = _load_model_log(spark, data_dir)
    meta_selected_df, rmse_selected_df = (
        _ensemble_feature_scores(model_log, weighting)
        .filter("selected")
        .select("ensemble_id", "feature", F.lit(True).alias(weighting))
        for weighting in (BY_METALEARNER, BY_RMSE)
    )
    counts_df = (
        meta_selected_df.join(rmse_selected_df, ["ensemble_id", "feature"], "full")
        .groupBy("ensemble_id")
        .agg(
            F.count(BY_METALEARNER).cast("int").alias("n_meta"),
            F.count(BY_RMSE).cast("int").alias("n_rmse"),
            F.count_if(F.col(BY_METALEARNER) & F.col(BY_RMSE))
            .cast("int")
            .alias("n_both"),
        )
    )
    ensembles_df = model_log.models.filter(F.col("family") == ENSEMBLE).selectExpr(
        "model_id AS ensemble_id", "run_id"
    )
    jaccard_index = F.expr("try_divide(n_both, n_meta + n_rmse - n_both)")
    return (
        ensembles_df.join(counts_df, "ensemble_id", "left")
        .fillna(0)
        .withColumn("overlap", jaccard_index)
    )


def rank_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank the features selected by each run's leader model by score."""
    return _load_model_log(spark, data_dir).selected_features(SELECTION_THRESHOLD)


def include_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each run's deduplicated feature list: forced features first, then selected ones."""
    return _load_model_log(spark, data_dir).feature_lists(
        SELECTION_THRESHOLD, FORCED_FEATURES
    )


def threshold_sweep(
    spark: SparkSession,
    data_dir: str,
    thresholds: tuple[float, ...] = DEFAULT_THRESHOLDS,
) -> DataFrame:
    """Count the features that each run's leader model would select at each threshold."""
    model_log = _load_model_log(spark, data_dir)
    # Add a null-score row per run so that runs whose leader has no features are not dropped.
    scores_df = model_log.leader_scores().unionByName(
        model_log.leaders.select("run_id"), allowMissingColumns=True
    )
    threshold_aggs = [
        F.struct(
            F.lit(threshold).alias("threshold"),
            F.count("score").cast("int").alias("n_scored"),
            F.count_if(is_selected(threshold)).cast("int").alias("n_kept"),
        )
        for threshold in thresholds
    ]
    return (
        scores_df.groupBy("run_id")
        .agg(F.array(*threshold_aggs).alias("outcomes"))
        .select("run_id", F.inline("outcomes"))
    )


def selection_stability(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each feature's selection frequency across the runs whose leader model scores it."""
    return (
        _load_model_log(spark, data_dir)
        .leader_scores()
        .groupBy("feature")
        .agg(
            F.count("*").alias("n_runs"),
            F.count_if(is_selected(SELECTION_THRESHOLD)).alias("n_selected"),
            F.avg(is_selected(SELECTION_THRESHOLD).cast("int")).alias("selected_share"),
            F.avg("score").alias("mean_score"),
        )
    )
