"""Jobs that split measurements into training and test sets, keeping each formulation together."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from curvefold.functions.columns import count_finite
from curvefold.jobs import tables
from curvefold.jobs.tables import (
    CORE_FEATURES,
    CORE_ROLES,
    FORMULATION,
    N_FOLDS,
    ROW_ID,
    SEED,
    TARGET,
    TIME,
)
from curvefold.operators.features import feature_means, fill_missing
from curvefold.operators.folds import (
    FOLD,
    SIDE,
    TRAIN,
    assign_folds,
    explode_train_test,
    describe_fold_splits,
)
from curvefold.operators.splits import TRIAL, by_trial, draw_splits
from curvefold.plans.skew import repartition_small_scan
from curvefold.plans.workspace import new_output_version
from curvefold.roles import Roles
from curvefold.sources import text_sets
from curvefold.sources.folders import Folder


def group_shuffle_split(
    spark: SparkSession, data_dir: str, n_trials: int = 6
) -> DataFrame:
    """Draw seeded random 70/30 splits and label each formulation as train or test per trial."""
    points_df = tables.load_usable_points(spark, data_dir)
    group_sizes_df = points_df.groupBy(FORMULATION).agg(F.count("*").alias("n_rows"))
    splits = draw_splits(points_df, FORMULATION, n_trials, seed=SEED)
    return by_trial(group_sizes_df, splits).select(TRIAL, FORMULATION, SIDE, "n_rows")


def group_kfold(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign the formulations to ten folds with balanced row counts."""
    return assign_folds(
        tables.load_usable_points(spark, data_dir), CORE_ROLES, N_FOLDS
    ).assignment


def fold_sizes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarise the size and target distribution of each fold's training and test sets."""
    points_df = tables.load_usable_points(spark, data_dir)
    split_stats_df = describe_fold_splits(
        points_df, assign_folds(points_df, CORE_ROLES, N_FOLDS)
    )
    return split_stats_df.withColumnsRenamed(
        {"n_groups": "n_formulations", "target_mean": "q_mean", "target_std": "q_std"}
    )


def assemble_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the numeric model input, imputing missing values with training-set means."""
    points_df, _ = tables.load_points_with_folds(spark, data_dir)
    split_df = points_df.select(
        ROW_ID,
        FORMULATION,
        tables.holdout_split_column().alias(SIDE),
        *CORE_FEATURES,
        TARGET
    )
    return fill_missing(
        split_df, feature_means(split_df.filter(F.col(SIDE) == TRAIN), CORE_FEATURES)
    )


def write_split(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Write a 70/30 train/test split as TSV files, and return the rows read back."""
    points_df = tables.load_usable_points(spark, data_dir, wide=True)
    roles = tables.wide_roles(points_df)
    [split] = draw_splits(points_df, FORMULATION, seed=SEED)
    with new_output_version(spark, output, "write_split") as folder:
        text_sets.write_split(
            split.attach(repartition_small_scan(points_df, roles.keys)),
            roles,
            folder / "split",
        )
    exported_df = text_sets.read_datasets(folder / "split")
    return exported_df.select(
        ROW_ID,
        SIDE,
        FORMULATION,
        TIME,
        TARGET,
        count_finite(roles.features).alias("n_finite"),
    )


def _summarise_exported_sets(
    folder: Folder, width: str, roles: Roles, group_columns: list[str]
) -> DataFrame:
    exported_df = text_sets.read_datasets(folder / width).withColumn(
        "n_finite", count_finite(roles.features)
    )
    return exported_df.groupBy(F.lit(width).alias("width"), *group_columns).agg(
        F.count("*").alias("n_rows"),
        F.count_distinct(FORMULATION).alias("n_formulations"),
        F.lit(len(roles.features)).alias("n_features"),
        F.sum("n_finite").alias("n_finite"),
        F.sum(TARGET).alias("q_sum"),
    )


def export_folds(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Export ten folds as TSV with full and reduced feature sets, and summarise the written data.

    Each row is written once per feature set: a fold's training set is the other nine folds' files.
    """
    points_df = tables.load_usable_points(spark, data_dir, wide=True)
    roles_by_width = {
        text_sets.FULL: tables.wide_roles(points_df),
        text_sets.REDUCED: CORE_ROLES,
    }
    with_folds_df = assign_folds(points_df, CORE_ROLES, N_FOLDS).attach(
        repartition_small_scan(points_df, CORE_ROLES.keys)
    )
    with new_output_version(spark, output, "export_folds") as folder:
        text_sets.write_folds_per_feature_set(with_folds_df, roles_by_width, folder)
    fold_summaries = [
        _summarise_exported_sets(folder, width, roles, [FOLD])
        for width, roles in roles_by_width.items()
    ]
    grouped = explode_train_test(
        fold_summaries[0].union(fold_summaries[1]), N_FOLDS
    ).groupBy("width", FOLD, SIDE)
    return grouped.agg(
        F.sum("n_rows").alias("n_rows"),
        F.sum("n_formulations").alias("n_formulations"),
        F.max("n_features").alias("n_features"),
        F.sum("n_finite").alias("n_finite"),
        F.sum("q_sum").alias("q_sum"),
    )


def export_fold_pairs(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Export separate training and test sets per fold, for tools that cannot share fold files.

    This writes each row ten times, so only the core features are included. Returns a summary of
    the data read back.
    """
    points_df = tables.load_usable_points(spark, data_dir)
    with_folds_df = assign_folds(points_df, CORE_ROLES, N_FOLDS).attach(
        repartition_small_scan(points_df, CORE_ROLES.keys)
    )
    with new_output_version(spark, output, "export_fold_pairs") as folder:
        text_sets.write_folds(
            with_folds_df, CORE_ROLES, folder / text_sets.REDUCED, pairs=True
        )
    return _summarise_exported_sets(folder, text_sets.REDUCED, CORE_ROLES, [FOLD, SIDE])
