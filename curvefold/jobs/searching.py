"""Jobs for tree model training, model search and model-based feature selection."""

from collections.abc import Mapping, Sequence
from dataclasses import replace
from functools import reduce
from typing import Any

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from curvefold.jobs import tables
from curvefold.jobs.tables import (
    CORE_ROLES,
    FORMULATION,
    N_FOLDS,
    RMSE_LIMIT,
    ROW_ID,
    SEED,
    TARGET,
    SELECTION_THRESHOLD,
    TIME,
)
from curvefold.models.boosting import PATIENCE, TREES_PER_ROUND, boost
from curvefold.models.model import BOOSTED, ENSEMBLE, FOREST, LINEAR, Model
from curvefold.models.scoring import PREDICTION, predict
from curvefold.operators import selection
from curvefold.operators.candidates import (
    Candidate,
    random_candidates,
    ridge_candidates,
)
from curvefold.operators.folds import (
    FOLD,
    SIDE,
    TEST,
    TRAIN,
    assign_folds,
    load_or_assign_folds,
)
from curvefold.operators.importance import ModelLog, is_selected
from curvefold.operators.metrics import rmse
from curvefold.operators.racing import RaceConfig
from curvefold.operators.search import SearchBudget, ModelSearch, search_and_stack
from curvefold.operators.selection import SelectionSettings, Trial
from curvefold.operators.splits import TRIAL, draw_splits
from curvefold.operators.training import FEATURES_COLUMN, Trainer, cached_for_training
from curvefold.plans.bounded import create_local_table
from curvefold.plans.workspace import (
    checkpointed,
    new_output_version,
    resolve_output_folder,
)
from curvefold.roles import Roles
from curvefold.sources import fold_files
from curvefold.sources.folders import Folder
from curvefold.sources.lines import LINE_KEYS
from curvefold.sources.model_store import load_model, save_model
from curvefold.study import StudySettings, run_study

SELECTION = SelectionSettings(
    seed=SEED, stop_rmse=RMSE_LIMIT, threshold=SELECTION_THRESHOLD
)
STUDY_SETTINGS = StudySettings(
    FORMULATION,
    TIME,
    TARGET,
    SELECTION,
    N_FOLDS,
    dependence_pairs=tables.DEPENDENCE_PAIRS,
)

FOREST_MODEL = Candidate(
    "forest",
    FOREST,
    {
        "numTrees": 12,
        "maxDepth": 8,
        "featureSubsetStrategy": "0.6",
        "minInstancesPerNode": 10,
        "seed": SEED,
    },
)
BOOSTED_MODEL = Candidate(
    "boosted",
    BOOSTED,
    {
        "maxIter": 20,
        "maxDepth": 3,
        "stepSize": 0.2,
        "minInstancesPerNode": 10,
        "seed": SEED,
    },
)
EARLY_STOPPING_PARAMS = {
    PATIENCE: 5,
    TREES_PER_ROUND: 4,
    "maxIter": 200,
    "validationTol": 0.005,
    "stepSize": 0.25,
    "maxDepth": 4,
    "subsamplingRate": 0.7,
    "featureSubsetStrategy": "0.5",
    "minInstancesPerNode": 20,
    "seed": SEED,
}
RIDGE_PENALTIES = (10.0, 1.0, 0.1, 0.01, 0.001)


def _fit_and_predict(
    spark: SparkSession, data_dir: str, output: str | None, candidate: Candidate
) -> DataFrame:
    points, folds = tables.load_points_with_folds(spark, data_dir)
    split_df = points.withColumn(SIDE, tables.holdout_split_column())
    train_df = split_df.filter(F.col(SIDE) == TRAIN)
    with cached_for_training(train_df, CORE_ROLES, [FOLD], folds.n_rows) as cached_df:
        model = Trainer(cached_df, CORE_ROLES, FOLD).fit(candidate)
    with new_output_version(spark, output, candidate.model_id) as folder:
        save_model(model, folder / "model")
    return predict(split_df, model).select(
        ROW_ID, FORMULATION, SIDE, TARGET, PREDICTION
    )


def fit_forest(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Train a random forest on seven folds, save it and return predictions for all ten."""
    return _fit_and_predict(spark, data_dir, output, FOREST_MODEL)


def fit_boosted_trees(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Train boosted trees on seven folds, save the model and return predictions for all ten."""
    return _fit_and_predict(spark, data_dir, output, BOOSTED_MODEL)


def boosting_history(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    params: Mapping[str, Any] = EARLY_STOPPING_PARAMS,
) -> DataFrame:
    """Train and save boosted trees with early stopping, and return the errors per round.

    Training uses seven folds. A fifth of their formulations form the validation set that determines
    how many rounds are ``kept``. The other three folds are only used to evaluate that choice, as
    test_rmse.
    """
    points, folds = tables.load_points_with_folds(spark, data_dir)
    train_df, test_df = (
        points.filter(tables.holdout_split_column() == split) for split in (TRAIN, TEST)
    )
    with cached_for_training(train_df, CORE_ROLES, [FOLD], folds.n_rows) as cached_df:
        run = boost(Trainer(cached_df, CORE_ROLES, FOLD).tree_input(), params)
    with new_output_version(spark, output, "boosting_history") as folder:
        save_model(run.model, folder / "model")
        return folder.write_table("history", run.history(test_df, TARGET))


def search_holdout(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    budget: SearchBudget = SearchBudget(max_models=4),
) -> DataFrame:
    """Rank random candidates on three holdout folds, and save their predictions and the leader."""
    points, folds = tables.load_points_with_folds(spark, data_dir, wide=True)
    roles = tables.wide_roles(points)
    with (
        new_output_version(spark, output, "search_holdout") as folder,
        cached_for_training(points, roles, [FOLD], folds.n_rows) as cached_df,
    ):
        search = ModelSearch.on_holdout(
            cached_df, roles, tables.holdout_split_column(), folder
        ).run(random_candidates(SEED), budget)
        folder.write_table("predictions", search.predictions())
        save_model(search.leader.model, folder / "model")
    return search.leaderboard().selectExpr(
        "model_id",
        "family",
        "params",
        "n_rows AS n_test",
        "rmse",
        "mse",
        "mae",
        "model_rank",
    )


def search_splits(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    settings: SelectionSettings = SELECTION,
) -> DataFrame:
    """Run short searches on random splits, stopping once one meets the RMSE limit.

    Saves the best trial's split, seed and model.
    """
    points = tables.load_usable_points(spark, data_dir, wide=True)
    roles = tables.wide_roles(points)
    with (
        new_output_version(spark, output, "search_splits") as folder,
        cached_for_training(points, roles) as cached_df,
    ):
        trials = selection.search_splits(cached_df, roles, settings, folder)
        save_model(trials.best.search.leader.model, folder / "model")
    return trials.log


def refine_search(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    settings: SelectionSettings = SELECTION,
) -> DataFrame:
    """Checkpoint a short search, then resume it with a larger budget without refitting models."""
    points = tables.load_usable_points(spark, data_dir, wide=True)
    roles = tables.wide_roles(points)
    [split] = draw_splits(points, FORMULATION, 1, settings.test_share, settings.seed)
    with (
        new_output_version(spark, output, "refine_search") as folder,
        cached_for_training(points, roles) as cached_df,
    ):
        short_trial = Trial.start(cached_df, roles, split, folder).run(
            settings.short_search
        )
        folder.write_table("short_leaderboard", short_trial.search.leaderboard())
        refined_trial = Trial.reopen(cached_df, roles, folder).run(settings.long_search)
        save_model(refined_trial.search.leader.model, folder / "model")
    return refined_trial.search.leaderboard().select(
        "model_id",
        F.when(F.col("reused"), "short").otherwise("long").alias("stage"),
        "family",
        "params",
        F.lit(refined_trial.split.n_test_groups).cast("bigint").alias("n_test_groups"),
        "rmse",
        "model_rank",
    )


def search_cv(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    budget: SearchBudget = STUDY_SETTINGS.final_search,
) -> DataFrame:
    """Search and stack models with 10-fold cross-validation.

    Saves the per-fold models, their predictions and the leader.
    """
    points, folds = tables.load_points_with_folds(spark, data_dir)
    with new_output_version(spark, output, "search_cv") as folder:
        folder.write_table("folds", folds.assignment)
        search_result = search_and_stack(
            points, CORE_ROLES, random_candidates(SEED), budget, folder, folds.n_rows
        )
    return search_result.leaderboard.selectExpr(
        "model_id",
        "family",
        "params",
        "n_rows",
        "rmse AS cv_rmse",
        "mae AS cv_mae",
        "model_rank",
    )


def race_cv(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    budget: SearchBudget = SearchBudget(max_models=6, race=RaceConfig()),
    metalearners: Sequence[str] = (LINEAR, BOOSTED),
) -> DataFrame:
    """Race candidates over ten folds, stack those that finish and return each candidate's status.

    Significantly worse candidates are pruned after two or four folds. Only the models that the
    leader depends on are refitted and saved.
    """
    points, folds = tables.load_points_with_folds(spark, data_dir)
    with new_output_version(spark, output, "race_cv") as folder:
        folder.write_table("folds", folds.assignment)
        return search_and_stack(
            points,
            CORE_ROLES,
            random_candidates(SEED),
            budget,
            folder,
            folds.n_rows,
            metalearners,
        ).standings


def train_from_fold_files(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    budget: SearchBudget = STUDY_SETTINGS.final_search,
) -> DataFrame:
    """Search and stack on the reduced fold files, and return the leader's out-of-fold predictions.

    The leader is refitted on all records and saved twice: as the main model and as a copy for
    external testing.
    """
    files = fold_files.select_held_out_files(
        tables.read(spark, data_dir, "fold_lines"), fold_files.REDUCED
    )
    feature_cols = [name for name in files.column_names if name not in (TARGET, FOLD)]
    records = checkpointed(files.accepted(None, TARGET, feature_cols, keep=[FOLD]))
    roles = Roles(
        LINE_KEYS, None, tuple(records.drop(*LINE_KEYS, FOLD, TARGET).columns), TARGET
    )
    with new_output_version(spark, output, "train_from_fold_files") as folder:
        search_result = search_and_stack(
            records, roles, random_candidates(SEED), budget, folder
        )
        save_model(search_result.leader.model, folder / "external_test_model")
    leader_predictions = search_result.predictions.filter(
        F.col("model_id") == search_result.leader.model_id
    )
    return leader_predictions.select(*LINE_KEYS, FOLD, TARGET, "model_id", PREDICTION)


def _run_resumable_search(
    points: DataFrame,
    candidates: Sequence[Candidate],
    budget: SearchBudget,
    folder: Folder,
) -> ModelSearch:
    """Run a cross-validated search, restoring any earlier state solely from ``folder``."""
    folds = load_or_assign_folds(points, CORE_ROLES, N_FOLDS, folder / "folds")
    with cached_for_training(
        folds.attach(points), CORE_ROLES, [FOLD], folds.n_rows
    ) as cached_df:
        return ModelSearch.on_folds(cached_df, CORE_ROLES, folder).run(
            candidates, budget
        )


def resume_model_search(
    spark: SparkSession, data_dir: str, output: str | None = None, stop_after: int = 2
) -> DataFrame:
    """Stop a ridge penalty search after ``stop_after`` candidates, resume it and save its leader.

    ``reused`` marks the candidates that the resumed run loaded from checkpoints.
    """
    points = tables.load_usable_points(spark, data_dir)
    candidates = ridge_candidates(RIDGE_PENALTIES)
    folder = resolve_output_folder(spark, output, "resume_model_search")
    _run_resumable_search(
        points, candidates, SearchBudget(max_models=stop_after), folder
    )
    search = _run_resumable_search(points, candidates, SearchBudget(), folder)
    save_model(search.leader.model, folder / "model", overwrite=True)
    candidate_no = F.array_position(
        F.lit([candidate.model_id for candidate in candidates]), F.col("model_id")
    ).cast("int")
    return search.leaderboard().select(
        candidate_no.alias("candidate_no"),
        F.element_at(F.lit(list(RIDGE_PENALTIES)), candidate_no).alias("penalty"),
        "n_rows",
        F.col("rmse").alias("cv_rmse"),
        F.col("mae").alias("cv_mae"),
        "model_rank",
        "reused",
    )


def select_features(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    settings: SelectionSettings = SELECTION,
) -> DataFrame:
    """Run a model search, then score and rank all features by the best model's importances."""
    points = tables.load_usable_points(spark, data_dir, wide=True)
    with new_output_version(spark, output, "select_features") as folder:
        selection_result = selection.select_features(
            points, tables.wide_roles(points), settings, folder
        )
    return selection_result.ranking.withColumns(
        {
            "model_id": F.lit(selection_result.model.model_id),
            "holdout_rmse": F.lit(selection_result.holdout_rmse),
        }
    )


def select_features_stacked(
    spark: SparkSession, data_dir: str, output: str | None = None, inner_folds: int = 3
) -> DataFrame:
    """Score all features by stacking each family's best model, with per-family contributions."""
    points = tables.load_usable_points(spark, data_dir, wide=True)
    settings = replace(SELECTION, inner_folds=inner_folds)
    with new_output_version(spark, output, "select_features_stacked") as folder:
        model_log = selection.select_features(
            points, tables.wide_roles(points), settings, folder
        ).log
    scores = model_log.ensemble_scores().select(
        "feature", "total", "score", is_selected(settings.threshold).alias("selected")
    )
    return (
        model_log.weighted_contributions()
        .join(scores, "feature")
        .select(
            "family", "feature", "weight", "contribution", "total", "score", "selected"
        )
    )


def select_features_by_leader(
    spark: SparkSession, data_dir: str, output: str | None = None, inner_folds: int = 3
) -> DataFrame:
    """Rank single models and two ensembles by holdout error, and select features with the leader.

    Returns one score per model and feature. ``weight`` is a model's coefficient in the leader, and
    an ensemble's ``contribution`` is the weighted sum over its base models.
    """
    points = tables.load_usable_points(spark, data_dir, wide=True)
    settings = replace(SELECTION, inner_folds=inner_folds, compete=True)
    with new_output_version(spark, output, "select_features_by_leader") as folder:
        selection_result = selection.select_features(
            points, tables.wide_roles(points), settings, folder
        )
    leader = selection_result.model
    weights = leader.coefficients if leader.bases else {}
    model_rows = [
        (
            result.model_id,
            result.model.family,
            result.rmse,
            result.model is leader,
            weights.get(result.model_id),
        )
        for result in selection_result.trials.best.search.results
    ]
    schema = "model_id STRING, family STRING, holdout_rmse DOUBLE, is_leader BOOLEAN, weight DOUBLE"
    single_importances = selection_result.log.single_importances()
    ensemble_scores = selection_result.log.ensemble_scores()
    scores = single_importances.selectExpr(
        "model_id", "feature", "contribution", "scaled_importance AS score"
    ).union(ensemble_scores.select("ensemble_id", "feature", "total", "score"))
    return scores.join(
        create_local_table(spark, model_rows, schema), "model_id"
    ).select(
        "model_id",
        "feature",
        "family",
        "holdout_rmse",
        "is_leader",
        "weight",
        "contribution",
        "score",
        (F.col("is_leader") & is_selected(settings.threshold)).alias("selected"),
    )


def _ensemble_importances_by_family(
    spark: SparkSession, trial: Trial, ensemble: Model, error: float
) -> DataFrame:
    """Return the weighted importances of a trial's ensemble per base model family and feature."""
    rmse_by_model = {result.model_id: result.rmse for result in trial.search.singles}
    base_entries = [
        (base, None, rmse_by_model[base.model_id]) for base in ensemble.bases
    ]
    model_log = ModelLog.of(spark, [*base_entries, (ensemble, None, error)])
    return (
        model_log.weighted_contributions()
        .join(
            model_log.models.selectExpr("model_id", "holdout_rmse AS base_rmse"),
            "model_id",
        )
        .join(
            model_log.ensemble_scores().select("feature", "total", "score"), "feature"
        )
        .withColumns(
            {TRIAL: F.lit(trial.split.trial_no), "ensemble_rmse": F.lit(error)}
        )
    )


def search_nonlinear_ensembles(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    settings: SelectionSettings = replace(SELECTION, inner_folds=3),
) -> DataFrame:
    """Add a stacked ensemble with a boosted-tree metalearner as a candidate in every short search.

    Each trial's ensemble stacks the best model of each family and combines their importances,
    weighted by their shares of the metalearner's split gain. The best trial's ensemble is saved as
    ``model``. Its metrics, holdout ``predictions`` and feature ``ranking`` are all computed from
    the reloaded model.
    """
    points = tables.load_usable_points(spark, data_dir, wide=True)
    roles = tables.wide_roles(points)
    importance_dfs = []
    settings = replace(settings, metalearner=BOOSTED, stack_trials=True, compete=False)
    with (
        new_output_version(spark, output, "search_nonlinear_ensembles") as folder,
        cached_for_training(points, roles) as cached_df,
    ):
        trials, best_trial, _ = selection.search_splits(
            cached_df, roles, settings, folder
        )
        for trial in trials:
            [ensemble_result] = (
                result
                for result in trial.search.results
                if result.model.family == ENSEMBLE
            )
            if trial is best_trial:
                save_model(ensemble_result.model, folder / "model")
            else:
                importance_dfs.append(
                    _ensemble_importances_by_family(
                        spark, trial, ensemble_result.model, ensemble_result.rmse
                    )
                )
        ensemble = load_model(folder / "model")
        holdout_predictions = predict(
            cached_df.filter(best_trial.split.side == TEST), ensemble, FEATURES_COLUMN
        )
        scored_df = folder.write_table(
            "predictions", holdout_predictions.drop(FEATURES_COLUMN)
        )
        best_importances = checkpointed(
            _ensemble_importances_by_family(
                spark, best_trial, ensemble, scored_df.agg(rmse(TARGET)).first()[0]
            )
        )
        scores = dict(best_importances.select("feature", "score").collect())
        selection.write_ranking(scores, settings.threshold, folder)
    return reduce(DataFrame.unionByName, importance_dfs, best_importances).select(
        TRIAL,
        "family",
        "feature",
        "base_rmse",
        "ensemble_rmse",
        (F.col(TRIAL) == best_trial.split.trial_no).alias("is_best"),
        "weight",
        "contribution",
        "total",
        "score",
        is_selected(settings.threshold).alias("selected"),
    )


def search_within_time_budget(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    trial_secs: float = 45,
    long_secs: float = 600,
    cv_secs: float = 1200,
    patience: int | None = 2,
) -> DataFrame:
    """Run feature selection and model search within wall-clock budgets, and return all candidates.

    The stages are the split trials ('trial_1' and so on), the long search on the best split
    ('holdout') and the 10-fold race on the selected features ('cv'). Each stage trains one model
    per family, then samples candidates until its budget is exhausted or ``patience`` consecutive
    generations fail to improve the error by more than its noise. ``patience=None`` disables early
    stopping. Every row includes its stage's stop_reason, budget_secs, elapsed_secs and overrun; see
    ``ModelSearch.standings``. The top-ranked model of the 'cv' stage is saved.
    """
    points = tables.load_usable_points(spark, data_dir, wide=True)
    folds = assign_folds(points, CORE_ROLES, N_FOLDS)
    settings = replace(
        SELECTION,
        short_search=SearchBudget(max_secs=trial_secs, patience=patience),
        long_search=SearchBudget(max_secs=long_secs, patience=patience),
    )
    with new_output_version(spark, output, "search_within_time_budget") as folder:
        selection_result = selection.select_features(
            points,
            tables.wide_roles(points),
            settings,
            folder / "selection",
            folds.n_rows,
        )
        cv_result = search_and_stack(
            folds.attach(points),
            selection_result.roles,
            random_candidates(SEED),
            SearchBudget(max_secs=cv_secs, patience=patience, race=RaceConfig()),
            folder / "search",
            folds.n_rows,
        )
    standings_by_stage = {
        f"trial_{trial.split.trial_no}": trial.short_standings
        for trial in selection_result.trials.tried
    }
    standings_by_stage |= {
        "holdout": selection_result.trials.best.search.standings(),
        "cv": cv_result.standings,
    }
    stage_dfs = (
        df.select(F.lit(stage).alias("stage"), "*")
        for stage, df in standings_by_stage.items()
    )
    return reduce(DataFrame.union, stage_dfs)


def release_study(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    settings: StudySettings = STUDY_SETTINGS,
) -> DataFrame:
    """Run the study end to end and return each formulation's training and out-of-fold error.

    Starts from the source files. See ``curvefold.study.run_study`` for the outputs it writes.
    """
    with new_output_version(spark, output, "release_study") as folder:
        errors = run_study(
            tables.read(spark, data_dir, "source_lines"), settings, folder
        )
    return errors.drop("target_mean")


def study_by_position(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    group_position: int = 1,
) -> DataFrame:
    """Run the study end to end, identifying columns by position instead of by name.

    Each file's last field is the target, the field at ``group_position`` is a free-text group
    label, and the remaining fields are features.
    """
    settings = StudySettings(
        selection=SELECTION, n_folds=N_FOLDS, group_position=group_position
    )
    with new_output_version(spark, output, "study_by_position") as folder:
        return run_study(tables.read(spark, data_dir, "source_lines"), settings, folder)
