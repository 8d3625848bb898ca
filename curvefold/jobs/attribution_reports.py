"""Jobs that report on the stored attributions of a retired model, without recomputing them."""

from pyspark.sql import DataFrame, SparkSession

from curvefold.explain import reports
from curvefold.explain.attributions import Attributions
from curvefold.explain.similarity import POSITION, order_by_similarity
from curvefold.jobs import tables
from curvefold.jobs.tables import (
    CORE_ROLES,
    DEPENDENCE_PAIRS,
    EXAMPLE_ROW_NO,
    FORMULATION,
)
from curvefold.plans.workspace import new_output_version


def _load_attributions(spark: SparkSession, data_dir: str) -> Attributions:
    stored_df = tables.read(spark, data_dir, "stored_attributions")
    return Attributions.align(
        stored_df, tables.load_core_points(spark, data_dir), CORE_ROLES
    )


def report_stored_attributions(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Write all standard reports and return the features ranked by mean absolute attribution."""
    attributions = _load_attributions(spark, data_dir).checkpointed()
    with new_output_version(spark, output, "attribution_reports") as folder:
        return reports.write_reports(
            attributions, folder, DEPENDENCE_PAIRS, EXAMPLE_ROW_NO
        )["importance"]


def explain_row(
    spark: SparkSession, data_dir: str, row_no: int = EXAMPLE_ROW_NO
) -> DataFrame:
    """Return one prediction's waterfall: the base value plus each feature's attribution in turn."""
    return reports.walk_row(_load_attributions(spark, data_dir), row_no)


def explain_all(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each explained row's positive and negative attribution totals and its top feature."""
    return reports.row_pushes(_load_attributions(spark, data_dir))


def explain_all_by_similarity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ``explain_all`` rows with a position_no ordering them by attribution similarity."""
    return reports.row_pushes(
        order_by_similarity(_load_attributions(spark, data_dir).known()), [POSITION]
    )


def feature_effects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each feature's mean attribution at each of its observed values."""
    return reports.effects_by_value(_load_attributions(spark, data_dir))


def shap_dependence(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pair a feature's value and attribution with a second feature's value to show interactions."""
    return reports.dependence(_load_attributions(spark, data_dir), DEPENDENCE_PAIRS)


def shap_interaction_choice(spark: SparkSession, data_dir: str) -> DataFrame:
    """For each feature, select the other feature that best explains its attribution variance."""
    return reports.interaction_strengths(
        _load_attributions(spark, data_dir).checkpointed()
    )


def shap_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize each feature's attributions: distribution and correlation with the feature value."""
    return reports.summary(_load_attributions(spark, data_dir).checkpointed())


def shap_importance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank the features by mean absolute attribution, without writing any reports."""
    return reports.importance(_load_attributions(spark, data_dir))


def formulation_drivers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the three properties that most affect each formulation's predicted release."""
    return reports.strongest_by_group(_load_attributions(spark, data_dir)).selectExpr(
        FORMULATION,
        "feature",
        "feature_rank AS driver_rank",
        "n",
        "mean_abs",
        "mean_attribution",
    )
