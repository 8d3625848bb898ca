"""Check every job that can be expressed in SQL against its reference query, run in DuckDB."""

from pathlib import Path

import pyarrow.parquet as pq
import pytest

from curvefold.jobs import (
    attribution_reports,
    attribution_reports_sql,
    ingest,
    ingest_sql,
    linear,
    linear_sql,
    monitoring,
    monitoring_sql,
    profiling,
    profiling_sql,
    resampling,
    resampling_sql,
    run_logs,
    run_logs_sql,
)
from tests.support import assert_same_table, run_sql

JOBS_WITH_SQL = [
    (
        attribution_reports.report_stored_attributions,
        attribution_reports_sql.MEAN_ABSOLUTE_ATTRIBUTIONS,
    ),
    (
        attribution_reports.shap_importance,
        attribution_reports_sql.MEAN_ABSOLUTE_ATTRIBUTIONS,
    ),
    (attribution_reports.explain_row, attribution_reports_sql.TENTH_ROW_STEPS),
    (attribution_reports.explain_all, attribution_reports_sql.ROW_ATTRIBUTION_TOTALS),
    (attribution_reports.feature_effects, attribution_reports_sql.EFFECTS_BY_VALUE),
    (attribution_reports.shap_dependence, attribution_reports_sql.DEPENDENCE),
    (
        attribution_reports.shap_interaction_choice,
        attribution_reports_sql.INTERACTION_STRENGTHS,
    ),
    (attribution_reports.shap_summary, attribution_reports_sql.ATTRIBUTION_SUMMARY),
    (attribution_reports.formulation_drivers, attribution_reports_sql.TOP_PROPERTIES),
    (ingest.load_and_profile, ingest_sql.SOURCE_PROFILE),
    (ingest.read_table, ingest_sql.PARSED_RECORDS),
    (ingest.assign_roles, ingest_sql.FILE_SCHEMAS),
    (ingest.validate_source_lines, ingest_sql.REJECTED_LINES),
    (ingest.read_folds, ingest_sql.STACKED_FOLDS),
    (ingest.restore_fold_groups, ingest_sql.RESTORED_GROUPS),
    (ingest.audit_fold_files, ingest_sql.FOLD_AUDIT),
    (ingest.merge_incoming_points, ingest_sql.MERGED_POINTS),
    (linear.group_cv_error, linear_sql.OUT_OF_FOLD_LINE_ERRORS),
    (monitoring.stream_predict, monitoring_sql.DELIVERY_PREDICTIONS),
    (monitoring.stream_group_error, monitoring_sql.FORMULATION_ERRORS),
    (monitoring.stream_daily_error, monitoring_sql.DAILY_ERRORS),
    (monitoring.stream_describe, monitoring_sql.DELIVERY_STATISTICS),
    (profiling.describe_columns, profiling_sql.COLUMN_PROFILE),
    (profiling.head_tail_rows, profiling_sql.HEAD_AND_TAIL),
    (profiling.group_profiles, profiling_sql.OBSERVED_CURVES),
    (resampling.export_folds, resampling_sql.EXPORTED_SETS),
    (resampling.export_fold_pairs, resampling_sql.EXPORTED_PAIRS),
    (resampling.group_kfold, resampling_sql.FOLD_ASSIGNMENT),
    (resampling.fold_sizes, resampling_sql.FOLD_SIDES),
    (resampling.assemble_features, resampling_sql.IMPUTED_FEATURES),
    (run_logs.best_trial, run_logs_sql.WINNING_TRIALS),
    (run_logs.leaderboard, run_logs_sql.BEST_MODELS),
    (run_logs.model_importance, run_logs_sql.SINGLE_MODEL_IMPORTANCES),
    (run_logs.ensemble_weights, run_logs_sql.METALEARNER_WEIGHTS),
    (run_logs.rmse_weights, run_logs_sql.ERROR_WEIGHTS),
    (run_logs.importance_matrix, run_logs_sql.FAMILY_MATRIX),
    (run_logs.ensemble_importance, run_logs_sql.SCORES_BY_METALEARNER),
    (run_logs.ensemble_importance_by_rmse, run_logs_sql.SCORES_BY_ERROR),
    (run_logs.ensemble_importance_unsigned, run_logs_sql.UNSIGNED_SCORES),
    (run_logs.weighting_agreement, run_logs_sql.WEIGHTING_OVERLAP),
    (run_logs.rank_features, run_logs_sql.SELECTED_FEATURES),
    (run_logs.include_features, run_logs_sql.FINAL_FEATURE_LISTS),
    (run_logs.threshold_sweep, run_logs_sql.FEATURE_COUNTS_BY_THRESHOLD),
    (run_logs.selection_stability, run_logs_sql.SELECTION_RATES),
]
parametrize_jobs = pytest.mark.parametrize(
    ("job", "sql"), JOBS_WITH_SQL, ids=[job.__name__ for job, _ in JOBS_WITH_SQL]
)


@parametrize_jobs
def test_matches_sql_on_sample_study(spark, study_dir, job, sql):
    assert_same_table(job(spark, study_dir), run_sql(sql, study_dir))


@parametrize_jobs
@pytest.mark.usefixtures("large_table_plans")
def test_matches_sql_on_edge_cases_with_large_table_plans(spark, odd_dir, job, sql):
    assert_same_table(job(spark, odd_dir), run_sql(sql, odd_dir))


@pytest.fixture(scope="module")
def empty_dir(odd_dir, tmp_path_factory) -> str:
    """Create a study in which all tables are empty except the saved model tables."""
    output_dir = tmp_path_factory.mktemp("empty")
    for path in Path(odd_dir).glob("*.parquet"):
        table = pq.read_table(path)
        pq.write_table(
            table if path.name.startswith("saved_") else table[:0],
            output_dir / path.name,
        )
    return str(output_dir)


@pytest.mark.parametrize(
    "job",
    [
        attribution_reports.explain_row,
        attribution_reports.shap_interaction_choice,
        ingest.load_and_profile,
        ingest.read_folds,
        profiling.describe_columns,
    ],
)
def test_matches_sql_on_empty_tables(spark, empty_dir, job):
    expected = run_sql(dict(JOBS_WITH_SQL)[job], empty_dir)
    assert_same_table(job(spark, empty_dir), expected, allow_empty=True)
