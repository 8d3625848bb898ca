"""Tests for background data and SHAP values, using the exact Shapley formula as a reference."""

import numpy as np
import pandas as pd
import pytest
from curvefold.jobs import attribution_reports, attribution_reports_sql, tables
from curvefold.jobs.tables import CORE_FEATURES
from curvefold.models.model import Model, Node, Term
from curvefold.plans.bounded import create_local_table
from curvefold.roles import Roles
from tests.support import (
    assert_same_table,
    to_sorted_pandas,
    read_pandas_table,
    run_sql,
)


@pytest.fixture(scope="module", params=["study_dir", "odd_dir"])
def data_dir(request) -> str:
    return request.getfixturevalue(request.param)


@pytest.fixture(scope="module")
def core_values(data_dir) -> pd.DataFrame:
    return (
        read_pandas_table(data_dir, "release_points")
        .set_index("row_id")
        .sort_index()[list(CORE_FEATURES)]
        .astype(float)
    )


def _pivot_to_matrix(pdf: pd.DataFrame, index: str, values: str) -> np.ndarray:
    return pdf.pivot(index=index, columns="feature", values=values)[
        list(CORE_FEATURES)
    ].to_numpy()


def _run_explainer(
    spark, explainer, model, matrix, background, weights, **options
) -> pd.DataFrame:
    feature_names = [f"x{i}" for i in range(matrix.shape[1])]
    feature_schema = ", ".join(f"{name} DOUBLE" for name in feature_names)
    input_df = create_local_table(
        spark,
        [(i, *row) for i, row in enumerate(matrix.tolist())],
        f"id INT, {feature_schema}",
    )
    background_rows = [
        [None if np.isnan(value) else value for value in row]
        for row in background.tolist()
    ]
    background_df = create_local_table(
        spark,
        zip(weights.tolist(), background_rows),
        "weight DOUBLE, feature_values ARRAY<DOUBLE>",
    )
    return to_sorted_pandas(
        explainer(
            input_df,
            Roles(("id",), None, tuple(feature_names), "y"),
            model,
            background_df,
            **options,
        ).rows,
        "id",
    )


def _make_random_case(n_features: int, depth: int):
    """Build a model with balanced and skewed trees, rows to explain and a weighted background."""
    rng = np.random.default_rng(n_features)
    feature_names = tuple(f"x{i}" for i in range(n_features))
    balanced_tree = {
        node_no: Node(
            str(rng.choice(feature_names)), float(rng.integers(1, 4)), node_no % 3 == 0
        )
        for node_no in range(1, 2**depth)
    }
    balanced_tree |= {
        node_no: Node(None, rng.normal())
        for node_no in range(2**depth, 2 ** (depth + 1))
    }
    skewed_tree = {
        2**level: Node(name, 3.0, level % 2 == 0)
        for level, name in enumerate(feature_names)
    }
    skewed_tree |= {
        2**n_features: Node(None, 50.0),
        2**n_features + 1: Node(None, -20.0),
    }
    model = Model(
        "m",
        "boosted",
        feature_names,
        3.0,
        (Term("x0", 2.0, 1.5),),
        (balanced_tree, skewed_tree, {1: Node(None, 4.0)}),
    )
    matrix, background = rng.choice([0.0, 1.0, 2.0, 3.0, np.nan], (2, 12, n_features))
    return model, matrix, background, rng.uniform(1, 5, 12)


def test_similarity_ordering_groups_similar_explanations(spark, study_dir):
    result_df = attribution_reports.explain_all_by_similarity(spark, study_dir)
    assert_same_table(
        result_df.drop("position_no"),
        run_sql(attribution_reports_sql.ROW_ATTRIBUTION_TOTALS, study_dir),
    )
    ordered_pdf = to_sorted_pandas(result_df, "position_no")
    assert list(ordered_pdf["position_no"]) == list(range(1, len(ordered_pdf) + 1))

    contributions = (
        read_pandas_table(study_dir, "stored_attributions")
        .drop_duplicates("row_id")
        .set_index("row_id")["contributions"]
    )

    def mean_adjacent_distance(row_ids) -> float:
        return np.linalg.norm(
            np.diff(np.nan_to_num(np.vstack(contributions[row_ids])), axis=0), axis=1
        ).mean()

    assert mean_adjacent_distance(ordered_pdf["row_id"]) < 0.2 * mean_adjacent_distance(
        ordered_pdf["row_id"].sample(frac=1, random_state=1)
    )
    assert mean_adjacent_distance(ordered_pdf["row_id"]) < 0.5 * mean_adjacent_distance(
        ordered_pdf["row_id"].sort_values()
    )


@pytest.mark.usefixtures("large_table_plans")
def test_similarity_ordering_assigns_unique_positions_on_edge_cases(spark, odd_dir):
    result_df = attribution_reports.explain_all_by_similarity(spark, odd_dir)
    assert_same_table(
        result_df.drop("position_no"),
        run_sql(attribution_reports_sql.ROW_ATTRIBUTION_TOTALS, odd_dir),
    )
    assert sorted(to_sorted_pandas(result_df)["position_no"]) == list(
        range(1, result_df.count() + 1)
    )
