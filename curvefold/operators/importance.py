"""Feature scoring from model importances, for a single search or a log of millions.

For a single model, a feature's score is its importance divided by the model's maximum importance.
For an ensemble, it is the weighted sum of the base models' *contributions*, min-max scaled to
[0, 1]. Tree models contribute their scaled importances. Linear models contribute their raw, signed
coefficients, so a strong negative effect can rank last; set ``signed_linear=False`` to use scaled
importances for them too.
"""

from collections.abc import Iterable, Mapping, Sequence
from dataclasses import dataclass
from functools import cached_property
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from curvefold.functions.columns import finite, is_finite, minmax_scale, safe_divide
from curvefold.models.model import (
    BOOSTED,
    ENSEMBLE,
    FOREST,
    LINEAR,
    Model,
    normalise_importances,
)
from curvefold.plans import limits
from curvefold.plans.bounded import create_local_table
from curvefold.plans.skew import (
    JoinSide,
    skew_join,
    lookup_join,
    number_rows,
    estimate_row_bytes,
    with_group_totals,
)
from curvefold.plans.workspace import checkpointed

# Base models are weighted either by the metalearner or by their training RMSE.
BY_METALEARNER, BY_RMSE = "meta", "rmse"

INTERCEPT = "Intercept"

MODELS_SCHEMA = (
    "model_id STRING, run_id BIGINT, family STRING, meta_family STRING, train_rmse DOUBLE, "
    "holdout_rmse DOUBLE"
)
VARIABLES_SCHEMA = (
    "model_id STRING, variable_name STRING, importance DOUBLE, coefficient DOUBLE"
)


class _SizeBounds(NamedTuple):
    """Size statistics that bound the groups and lookup tables in the query plans below."""

    n_bytes: int
    n_ensembles: int
    most_members: int
    most_variables: int


def is_selected(threshold: float | Column) -> Column:
    """Return a predicate that is true when ``score`` is strictly above the threshold."""
    return F.col("score") > threshold


class RankedFeature(NamedTuple):
    """An entry in a model's feature ranking."""

    feature: str
    score: float
    feature_rank: int
    selected: bool


def rank_scores(scores: Mapping[str, float], threshold: float) -> list[RankedFeature]:
    """Rank features by descending score, then name, and flag those strictly above the threshold."""
    sorted_scores = sorted(scores.items(), key=lambda entry: (-entry[1], entry[0]))
    return [
        RankedFeature(name, score, rank, score > threshold)
        for rank, (name, score) in enumerate(sorted_scores, start=1)
    ]


def split_gain_scores(nodes_df: DataFrame, features: Sequence[str]) -> dict[str, float]:
    """Sum ``gain`` per feature over one model's tree nodes and normalise by the largest total."""
    splits_df = nodes_df.filter(F.col("feature").isin(*features))
    gains = dict(
        splits_df.groupBy("feature")
        .agg(F.sum(F.coalesce(finite("gain"), F.lit(0.0))))
        .collect()
    )
    return normalise_importances(gains, features)


@dataclass(frozen=True)
class ModelLog:
    """The models from one or more search runs, with their importances and coefficients.

    Attributes:
        models: One row per model, matching ``MODELS_SCHEMA``.
        variables: One row per model and input, matching ``VARIABLES_SCHEMA``. An ensemble's inputs
            are its base models. Intercept rows are ignored, and missing values are treated as 0.
    """

    models: DataFrame
    variables: DataFrame
    signed_linear: bool = True

    @classmethod
    def of(
        cls,
        spark: SparkSession,
        models: Iterable[tuple[Model, float | None, float | None]],
        signed_linear: bool = True,
    ) -> "ModelLog":
        """Build the log for one run from (model, training RMSE, holdout RMSE) tuples."""
        model_rows, variable_rows = [], []
        for model, train_rmse, holdout_rmse in models:
            meta_family = LINEAR if model.family == ENSEMBLE else None
            if model.metalearner:
                meta_family = model.metalearner.family
            model_rows.append(
                (model.model_id, 1, model.family, meta_family, train_rmse, holdout_rmse)
            )
            coefficients = model.coefficients
            for name in model.weights if model.family == ENSEMBLE else model.features:
                variable_rows.append(
                    (
                        model.model_id,
                        name,
                        model.importances.get(name),
                        coefficients.get(name),
                    )
                )
        tables = (
            create_local_table(spark, model_rows, MODELS_SCHEMA),
            create_local_table(spark, variable_rows, VARIABLES_SCHEMA),
        )
        return cls(*tables, signed_linear)

    @cached_property
    def _listed(self) -> DataFrame:
        numeric_cols = (
            F.coalesce(finite(name), F.lit(0.0)).alias(name)
            for name in ("importance", "coefficient")
        )
        variables_df = self.variables.filter(F.col("variable_name") != INTERCEPT)
        return variables_df.select(
            "model_id", F.col("variable_name").alias("feature"), *numeric_cols
        )

    @cached_property
    def _summaries(self) -> DataFrame:
        """One summary row for each model that appears in either table."""
        variable_stats_df = self._listed.groupBy("model_id").agg(
            F.count("*").alias("n_variables"),
            F.max("importance").alias("largest"),
            F.sum("importance").alias("summed"),
        )
        return checkpointed(
            self.models.join(variable_stats_df, "model_id", "full").fillna(
                {"n_variables": 0}
            )
        )

    @cached_property
    def _extent(self) -> _SizeBounds:
        is_ensemble = F.col("family") == ENSEMBLE
        size_stats_df = self._summaries.agg(
            F.sum(estimate_row_bytes(self._summaries.schema)),
            F.count_if(is_ensemble),
            F.max(F.when(is_ensemble, F.col("n_variables"))),
            F.max("n_variables"),
        )
        return _SizeBounds(*(value or 0 for value in size_stats_df.first()))

    def _variables_of(self, summaries_df: DataFrame) -> DataFrame:
        """Inner join the variables to the given model summaries."""
        n_bytes, *_, max_variables = self._extent
        return lookup_join(
            self._listed,
            summaries_df,
            ["model_id"],
            ["feature"],
            "inner",
            n_bytes,
            max_variables,
        )

    @property
    def _contribution(self) -> Column:
        use_coefficient = (F.col("family") == LINEAR) & F.lit(self.signed_linear)
        return F.when(use_coefficient, F.col("coefficient")).otherwise(
            safe_divide("importance", "largest")
        )

    @property
    def _most_scores(self) -> int:
        """An upper bound on the number of features scored by any model or ensemble."""
        return max(self._extent.most_members, 1) * self._extent.most_variables

    def _for_grouping(self, scores_df: DataFrame) -> DataFrame:
        """Checkpoint the scores if one model's may not fit in a task, as they are then reread."""
        return (
            scores_df
            if self._most_scores <= limits.get_slice_rows(scores_df.sparkSession)
            else checkpointed(scores_df)
        )

    def single_importances(self, summaries_df: DataFrame | None = None) -> DataFrame:
        """Return scaled_importance and contribution for each non-ensemble model and feature."""
        single_models_df = (
            self._summaries if summaries_df is None else summaries_df
        ).filter(F.col("family") != ENSEMBLE)
        return self._variables_of(single_models_df).select(
            "model_id",
            "feature",
            "run_id",
            "family",
            safe_divide("importance", "largest").alias("scaled_importance"),
            self._contribution.alias("contribution"),
        )

    def members(
        self, weighting: str = BY_METALEARNER, summaries_df: DataFrame | None = None
    ) -> DataFrame:
        """Return run_id, weight and the base model's summary per ensemble_id and base model_id.

        Weights are the coefficients of a linear metalearner, or the importance shares of any other.
        RMSE weighting keeps only base models with variables and a positive train_rmse. Their
        ``ratio`` is the total RMSE divided by their own, and their weight is that ratio min-max
        scaled so that the best model gets 1 and the worst 0.
        """
        if weighting not in (BY_METALEARNER, BY_RMSE):
            raise ValueError(f"Unknown weighting {weighting!r}")
        ensembles_df = (
            self._summaries if summaries_df is None else summaries_df
        ).filter(F.col("family") == ENSEMBLE)
        weight = F.when(F.col("meta_family") == LINEAR, F.col("coefficient")).otherwise(
            safe_divide("importance", "summed")
        )
        weights_df = self._variables_of(ensembles_df).select(
            F.col("model_id").alias("ensemble_id"),
            F.col("feature").alias("model_id"),
            "run_id",
            weight.alias("weight"),
        )
        base_models_df = self._summaries.select(
            "model_id", "family", "train_rmse", "n_variables", "largest"
        )
        n_bytes, n_ensembles, max_members, _ = self._extent
        members_df = lookup_join(
            weights_df,
            base_models_df,
            ["model_id"],
            ["ensemble_id"],
            "left",
            n_bytes,
            n_ensembles,
        )
        if weighting == BY_METALEARNER:
            return members_df.fillna({"n_variables": 0})

        rmse = F.col("train_rmse")
        valid_df = members_df.filter(
            (F.col("n_variables") > 0) & (rmse > 0) & is_finite(rmse)
        )
        rmse_aggs = {
            "all_errors": F.sum(rmse),
            "best": F.min(rmse),
            "worst": F.max(rmse),
        }
        ratio, best_ratio, worst_ratio = (
            F.col("all_errors") / F.col(name)
            for name in ("train_rmse", "best", "worst")
        )
        return (
            with_group_totals(valid_df, ["ensemble_id"], rmse_aggs, max_members)
            .withColumns(
                {"ratio": ratio, "weight": minmax_scale(ratio, worst_ratio, best_ratio)}
            )
            .drop(*rmse_aggs)
        )

    def weighted_contributions(
        self, weighting: str = BY_METALEARNER, summaries_df: DataFrame | None = None
    ) -> DataFrame:
        """Return weight, contribution and ``weighted`` per ensemble, base model and feature."""
        members_side = JoinSide(
            self.members(weighting, summaries_df),
            ["ensemble_id"],
            self._extent.n_ensembles,
        )
        variables_side = JoinSide(
            self._listed, ["feature"], self._extent.most_variables
        )
        return skew_join(variables_side, members_side, ["model_id"]).select(
            "ensemble_id",
            "run_id",
            "model_id",
            "family",
            "feature",
            "weight",
            self._contribution.alias("contribution"),
            (F.col("weight") * self._contribution).alias("weighted"),
        )

    def family_matrix(self) -> DataFrame:
        """Sum the weighted contributions per ensemble and feature, pivoted by model family."""
        families = (LINEAR, FOREST, BOOSTED)
        family_col = F.when(F.col("family").isin(*families), F.col("family")).otherwise(
            "other"
        )
        family_sums = [
            F.sum(F.when(family_col == name, F.col("weighted"))).alias(f"{name}_sum")
            for name in (*families, "other")
        ]
        grouped = self.weighted_contributions().groupBy("ensemble_id", "feature")
        return grouped.agg(
            *family_sums,
            F.count("*").cast("int").alias("n_models"),
            F.sum("weighted").alias("total"),
        )

    def ensemble_scores(
        self, weighting: str = BY_METALEARNER, summaries_df: DataFrame | None = None
    ) -> DataFrame:
        """Return run_id, ``total`` over base models and ``score`` per ensemble_id and feature."""
        grouped = self.weighted_contributions(weighting, summaries_df).groupBy(
            "ensemble_id", "run_id", "feature"
        )
        totals_df = self._for_grouping(grouped.agg(F.sum("weighted").alias("total")))
        bounds = {"lowest": F.min("total"), "highest": F.max("total")}
        with_bounds_df = with_group_totals(
            totals_df, ["ensemble_id"], bounds, self._most_scores
        )
        return with_bounds_df.withColumn("score", minmax_scale("total", *bounds)).drop(
            *bounds
        )

    @cached_property
    def leaders(self) -> DataFrame:
        """Each run's model with the lowest finite holdout_rmse, with ties broken by model_id."""
        other_cols = [
            name
            for name in self._summaries.columns
            if name not in ("holdout_rmse", "model_id")
        ]
        best_model = F.min(F.struct("holdout_rmse", "model_id", *other_cols)).alias(
            "best"
        )
        return (
            self._summaries.filter(is_finite("holdout_rmse"))
            .groupBy("run_id")
            .agg(best_model)
            .select("best.*")
        )

    def leader_scores(self, weighting: str = BY_METALEARNER) -> DataFrame:
        """Return model_id and ``score`` for each feature of each run's best model."""
        importances_df = self.single_importances(self.leaders)
        ensemble_scores_df = self.ensemble_scores(weighting, self.leaders)
        single_scores_df = importances_df.selectExpr(
            "run_id", "feature", "model_id", "scaled_importance AS score"
        )
        return single_scores_df.union(
            ensemble_scores_df.select("run_id", "feature", "ensemble_id", "score")
        )

    def _numbered(
        self,
        scores_df: DataFrame,
        output_col: str,
        *leading_sort_cols: Column,
        extra_rows: int = 0,
    ) -> DataFrame:
        # Round the scores, since summation order can make equal totals differ in their last bits.
        sort_cols = [*leading_sort_cols, -F.rint(F.col("score") * 1e12), "feature"]
        max_rows = self._most_scores + extra_rows
        numbered_df = number_rows(
            self._for_grouping(scores_df),
            ["run_id"],
            sort_cols,
            output_col,
            at_most=max_rows,
        )
        return numbered_df.withColumn(output_col, F.col(output_col).cast("int"))

    def selected_features(self, threshold: float) -> DataFrame:
        """Keep ``leader_scores`` strictly above the threshold, with feature_rank by score and name."""
        return self._numbered(
            self.leader_scores().filter(is_selected(threshold)), "feature_rank"
        )

    def feature_lists(self, threshold: float, include: Iterable[str]) -> DataFrame:
        """Return each run's final features numbered by column_no: ``forced`` first, then selected."""
        include = list(dict.fromkeys(include))
        forced_names = F.lit(include).cast("ARRAY<STRING>")
        forced_df = (
            self.models.select("run_id")
            .distinct()
            .select("run_id", F.posexplode(forced_names).alias("place", "feature"))
        )
        merged_df = (
            self.leader_scores()
            .filter(is_selected(threshold))
            .unionByName(forced_df, allowMissingColumns=True)
            .groupBy("run_id", "feature")
            .agg(F.min("place").alias("place"), F.max("score").alias("score"))
        )
        position = F.coalesce("place", F.lit(len(include)))
        return self._numbered(
            merged_df, "column_no", position, extra_rows=len(include)
        ).select(
            "run_id",
            "feature",
            "column_no",
            F.col("place").isNotNull().alias("forced"),
            "score",
        )
