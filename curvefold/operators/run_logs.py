"""Best trials and leaderboards computed from the logs of multiple search runs."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from curvefold.functions.columns import finite, is_finite
from curvefold.plans.skew import with_group_totals


def select_best_trials(trials_df: DataFrame, stop_rmse: float) -> DataFrame:
    """Select each run's best trial by replaying the early stopping rule over its logged trials.

    ``trials_df`` must have run_id, trial_no, random_state and rmse. A run uses its trials up to and
    including the first whose rmse is at most ``stop_rmse``. The best is the used trial with the
    lowest rmse, with ties going to the earliest. Failed trials count as used but are never selected.
    """
    deduplicated_df = trials_df.select(
        "run_id", "trial_no", "random_state", finite("rmse")
    ).distinct()
    stop_trial_no = F.min(F.when(F.col("rmse") <= stop_rmse, F.col("trial_no")))
    is_used = F.col("stop_no").isNull() | (F.col("trial_no") <= F.col("stop_no"))
    eligible_trial = F.when(
        is_used & F.col("rmse").isNotNull(),
        F.struct("rmse", "trial_no", "random_state"),
    )
    return (
        with_group_totals(deduplicated_df, ["run_id"], {"stop_no": stop_trial_no})
        .groupBy("run_id")
        .agg(
            F.count("*").cast("int").alias("n_logged"),
            F.count_if(is_used).cast("int").alias("n_used"),
            F.max("stop_no").isNotNull().alias("limit_met"),
            F.min(eligible_trial).alias("winner"),
        )
        .selectExpr(
            "* EXCEPT (winner)",
            "winner.trial_no AS best_trial_no",
            "winner.rmse AS best_rmse",
            "winner.random_state",
        )
    )


def build_leaderboards(models_df: DataFrame, top_n: int = 10) -> DataFrame:
    """Return each run's top models by holdout_rmse and model_id, flagging the best of each family.

    Spark pushes the rank limit down before the shuffle, so a run may have any number of models.
    """
    ranked_df = (
        models_df.filter(is_finite("holdout_rmse"))
        .withColumn(
            "model_rank",
            F.row_number().over(
                Window.partitionBy("run_id").orderBy("holdout_rmse", "model_id")
            ),
        )
        .filter(F.col("model_rank") <= top_n)
    )
    best_family_rank = F.min("model_rank").over(Window.partitionBy("run_id", "family"))
    return ranked_df.select(
        "run_id",
        "model_rank",
        "model_id",
        "family",
        F.col("holdout_rmse").alias("rmse"),
        F.pow("holdout_rmse", 2).alias("mse"),
        (F.col("model_rank") == best_family_rank).alias("best_of_family"),
    )
