"""Tests that check jobs against hand-calculated results on small tables."""

import math

import pytest

from curvefold.jobs import attribution_reports, ingest, resampling, run_logs, tables
from curvefold.plans.bounded import create_local_table

POINTS_SCHEMA = "row_id BIGINT, formulation_no BIGINT, time_days DOUBLE, q_perc DOUBLE"
SCHEMAS = tables.SCHEMAS | {
    "release_points": POINTS_SCHEMA,
    "incoming_points": f"delivery_id BIGINT, {POINTS_SCHEMA}",
}

# Predicts 1 + 0.5 * (4 + 10 * time_days), imputing a missing time_days as 2.
SAVED_MODEL_TABLES = {
    "saved_models": [("line", "linear", 4.0), ("ensemble_best", "ensemble", 1.0)],
    "saved_terms": [
        ("line", "time_days", 10.0, 2.0),
        ("ensemble_best", "line", 0.5, 0.0),
    ],
    "saved_nodes": [],
}

SOURCE_FILE = [
    " Formulation_No\ttime_days\tq_perc\r",
    *("7\t1\t9", "\t\t", "7\t2", "NA\t3\t20", "7.5\t4\t", "8\t5\tnan", "8\tn.d.\t12,5"),
]
SOURCE_LINES = [
    ("a.txt", line_no, line) for line_no, line in enumerate(SOURCE_FILE, start=1)
]

# Attributions for time_days and prod_method. Row 1 is duplicated, and row 9 has been deleted from
# release_points.
ATTRIBUTION_TABLES = {
    "stored_attributions": [
        *[(1, 50.0, [-4.0, 4.0])] * 2,
        (2, 50.0, [-2.0, 0.0]),
        (3, 50.0, [6.0, math.nan]),
        (4, 50.0, [8.0, -1.0]),
        (5, 50.0, [math.nan]),
        (9, 50.0, [99.0, 99.0]),
    ],
    "release_points": [
        (row_id, 7, days, 0.0)
        for row_id, days in enumerate([1.0, 1.0, 4.0, None, 2.0], start=1)
    ],
}

FULL_HEADER = "time_days\tq_perc\tformulation_no"
FOLD_FILES = {
    "b/10cv_orig/t-x_no1.txt": [FULL_HEADER, "1\t10\t7", "2\t20\t7", "3\t30\t8"],
    "b/10cv_FS/t-x_no1.txt": ["q_perc", "10.0", "", "too\twide", "31", "40"],
    "b/10cv_orig/t-x_no2.txt": [FULL_HEADER, "5\t50\t8"],
    "b/10cv_orig/t-x_no12.txt": [FULL_HEADER, "6\t60\t9"],
    "b/10cv_FS/t-x_no12.txt": ["q_perc", "60"],
    "b/10cv_orig/x_no1.txt": [FULL_HEADER, "6\t60\t9"],
}
FOLD_LINES = [
    (name, line_no, line)
    for name, lines in FOLD_FILES.items()
    for line_no, line in enumerate(lines, start=1)
]

# Metalearner weighting gives all the weight to the forest, while training-error weighting gives
# it all to the boosted model.
SEARCH_LOG_TABLES = {
    "search_models": [
        ("forest", 1, "forest", None, 9.0, 12.0),
        ("boosted", 1, "boosted", None, 3.0, 11.0),
        ("stack", 1, "ensemble", "linear", 2.0, 10.0),
        ("hollow", 2, "ensemble", "linear", 2.0, 10.0),
    ],
    "model_variables": [
        *(
            ("forest", name, gain, None)
            for name, gain in zip("abcde", [1000, 500, 10, 3, 0])
        ),
        *(("boosted", name, gain, None) for name, gain in zip("abcd", [4, 0, 2, 1])),
        ("stack", "forest", 1.0, 1.0),
        ("stack", "boosted", 0.0, 0.0),
        ("stack", "Intercept", None, 5.0),
    ],
}


@pytest.fixture
def run(spark, folder):
    def run_job(job, **rows_by_table) -> list[tuple]:
        for name, rows in rows_by_table.items():
            folder.write_table(
                f"{name}.parquet", create_local_table(spark, rows, SCHEMAS[name])
            )
        return sorted(map(tuple, job(spark, folder.path).collect()))

    return run_job


def test_best_trial_ignores_trials_after_early_stopping(run):
    rmses_by_run = {1: [17.0, 15.0, 9.0], 2: [math.nan, 16.0, 16.0, 18.0], 3: [None]}
    trials = [
        (run_id, trial_no, 100 + trial_no, rmse, None)
        for run_id, rmses in rmses_by_run.items()
        for trial_no, rmse in enumerate(rmses, start=1)
    ]
    assert run(run_logs.best_trial, search_trials=trials + trials[:2]) == [
        (1, 3, 2, True, 2, 15.0, 102),
        (2, 4, 4, False, 2, 16.0, 102),
        (3, 1, 1, False, None, None, None),
    ]


def test_audit_detects_ragged_line_and_formulation_split_across_folds(run):
    assert run(ingest.audit_fold_files, fold_lines=FOLD_LINES) == [
        ("b", 1, 3, 3, 1, 2, 1, False),
        ("b", 2, 1, 0, 0, 1, 1, False),
        *(("b", fold_no, 0, 0, 0, 0, 0, False) for fold_no in range(3, 11)),
        ("b", 12, 1, 1, 0, 1, 0, True),
    ]


def test_positional_join_counts_ragged_lines_and_skips_blank_lines(run):
    assert [
        row[1:] for row in run(ingest.restore_fold_groups, fold_lines=FOLD_LINES)
    ] == [
        (2, 1, 1, 10.0, 7, 1.0, True),
        (5, 1, 3, 31.0, 8, 3.0, False),
        (6, 1, 4, 40.0, None, None, False),
        (2, 12, 1, 60.0, 9, 6.0, True),
    ]


def test_weighting_agreement_reports_selected_feature_overlap(run):
    assert run(run_logs.weighting_agreement, **SEARCH_LOG_TABLES) == [
        ("hollow", 2, 0, 0, 0, None),
        ("stack", 1, 2, 3, 1, 0.25),
    ]


def test_threshold_sweep_excludes_scores_equal_to_threshold(run):
    n_selected_by_threshold = {0.001: 4, 0.002: 4, 0.005: 3, 0.01: 2}
    assert run(run_logs.threshold_sweep, **SEARCH_LOG_TABLES) == [
        *(
            (1, threshold, 5, n_selected)
            for threshold, n_selected in n_selected_by_threshold.items()
        ),
        *((2, threshold, 0, 0) for threshold in n_selected_by_threshold),
    ]


def test_formulation_drivers_exclude_time_and_rank_ties_equally(run):
    attributions = [
        (1, 0.0, [99.0, 4.0, -2.0, 1.0, 0.5]),
        (1, 0.0, [99.0, 4.0, -2.0, 1.0, 0.5]),
        (2, 0.0, [99.0, -2.0, math.nan, 3.0, 0.5]),
        (3, 0.0, [5.0, 0.0, 0.0, 6.0]),
        (4, 0.0, [0.0, 50.0]),
        (5, 0.0, [0.0, 50.0]),
    ]
    points = [
        (row_id, group, 1.0, 0.0)
        for row_id, group in enumerate([7, 7, 8, None], start=1)
    ]
    job = attribution_reports.formulation_drivers
    assert run(job, stored_attributions=attributions, release_points=points) == [
        (7, "encaps_rate", 2, 2, 2.0, 2.0),
        (7, "mean_part_size", 2, 1, 2.0, -2.0),
        (7, "prod_method", 1, 2, 3.0, 1.0),
        (8, "encaps_rate", 1, 1, 6.0, 6.0),
    ]


def test_rejected_lines_report_first_failed_validation(run):
    assert [
        row[1:4] for row in run(ingest.validate_source_lines, source_lines=SOURCE_LINES)
    ] == [
        (4, "ragged", 2),
        (5, "missing_group", 3),
        (6, "bad_group", 3),
        (7, "missing_target", 3),
        (8, "bad_target", 3),
    ]


def test_assigns_largest_formulation_to_fold_1_and_eleventh_to_fold_2(run):
    targets = [*((group, 10.0) for group in range(1, 11)), (99, 0.0), (99, 20.0)]
    valid_points = [
        (row_id, group, 1.0, target) for row_id, (group, target) in enumerate(targets)
    ]
    split_stats = run(
        resampling.fold_sizes, release_points=[*valid_points, (50, 1, None, 5.0)]
    )
    assert len(split_stats) == 20
    assert split_stats[:5] == [
        (1, "test", 2, 1, 2, 10.0, pytest.approx(math.sqrt(200))),
        (1, "train", 10, 10, 1, 10.0, 0.0),
        (2, "test", 2, 2, 1, 10.0, 0.0),
        (2, "train", 10, 9, 2, 10.0, pytest.approx(math.sqrt(200 / 9))),
        (3, "test", 1, 1, 1, 10.0, None),
    ]


def test_importance_is_zero_for_zero_weight_family_and_null_for_missing_family(run):
    assert [
        row[1:] for row in run(run_logs.importance_matrix, **SEARCH_LOG_TABLES)
    ] == [
        ("a", None, 1.0, 0.0, None, 2, 1.0),
        ("b", None, 0.5, 0.0, None, 2, 0.5),
        ("c", None, 0.01, 0.0, None, 2, 0.01),
        ("d", None, 0.003, 0.0, None, 2, 0.003),
        ("e", None, 0.0, None, None, 1, 0.0),
    ]


def test_selection_stability_counts_only_runs_where_best_model_scores_feature(run):
    models = [
        ("lone", 3, "forest", None, 1.0, 5.0),
        ("failed", 3, "forest", None, 1.0, math.nan),
    ]
    variables = [
        ("lone", "a", 0.0, None),
        ("lone", "c", 7.0, None),
        ("failed", "e", 1.0, None),
    ]
    assert run(
        run_logs.selection_stability,
        search_models=SEARCH_LOG_TABLES["search_models"] + models,
        model_variables=SEARCH_LOG_TABLES["model_variables"] + variables,
    ) == [
        ("a", 2, 1, 0.5, 0.5),
        ("b", 1, 1, 1.0, 0.5),
        ("c", 2, 1, 0.5, 0.505),
        ("d", 1, 0, 0.0, 0.003),
        ("e", 1, 0, 0.0, 0.0),
    ]


def test_explain_all_counts_zero_attributions_and_breaks_ties_by_feature_name(run):
    assert run(attribution_reports.explain_all, **ATTRIBUTION_TABLES) == [
        (1, 7, 2, 4.0, -4.0, 50.0, "prod_method"),
        (2, 7, 2, 0.0, -2.0, 48.0, "time_days"),
        (3, 7, 1, 6.0, 0.0, 56.0, "time_days"),
        (4, 7, 2, 8.0, -1.0, 57.0, "time_days"),
    ]


def test_effects_are_averaged_at_each_observed_value(run):
    assert run(attribution_reports.feature_effects, **ATTRIBUTION_TABLES) == [
        ("time_days", 1.0, 2, -3.0, -4.0, -2.0),
        ("time_days", 4.0, 1, 6.0, 6.0, 6.0),
    ]


def test_shap_summary_interpolates_quartiles_and_correlates_only_non_missing_values(
    run,
):
    correlation = pytest.approx(18 / math.sqrt(6 * 56))
    assert run(attribution_reports.shap_summary, **ATTRIBUTION_TABLES) == [
        ("prod_method", 3, 5.0, -1.0, -0.5, 0.0, 2.0, 4.0, None, 2),
        ("time_days", 4, 20.0, -4.0, -2.5, 2.0, 6.5, 8.0, correlation, 1),
    ]
