"""Tests for folds and train/test splits that keep each group's rows together."""

import math
from collections import Counter
from itertools import combinations

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from curvefold.jobs import resampling
from curvefold.operators.folds import (
    assign_folds,
    split_by_fold,
    plan_fold_allocations,
    load_or_assign_folds,
)
from curvefold.plans.bounded import create_local_table
from curvefold.roles import Roles
from tests import brute_force
from tests.support import assert_matches_pandas, to_sorted_pandas

ROLES = Roles(("id",), "batch", (), "y")


def _make_grouped_rows(spark, sizes: dict):
    groups = [group for group, size in sizes.items() for _ in range(size)]
    return create_local_table(spark, enumerate(groups), "id BIGINT, batch STRING")


@settings(deadline=None, database=None, max_examples=300)
@given(
    st.lists(st.integers(1, 6) | st.integers(1, 300), max_size=120), st.integers(2, 12)
)
def test_fold_allocation_by_size_matches_greedy_assignment(sizes, n_folds):
    plan = plan_fold_allocations(Counter(sizes), n_folds)
    seen = Counter()
    fold_by_group = {}
    for group, size in enumerate(sizes):
        seen[size] += 1
        allocation = [
            allocation for allocation in plan[size] if allocation.first <= seen[size]
        ][-1]
        fold_by_group[group] = allocation.folds[
            (seen[size] - allocation.first) % len(allocation.folds)
        ]
    assert fold_by_group == brute_force.assign_folds_greedily(
        dict(enumerate(sizes)), n_folds
    )


def test_allocation_plan_size_is_bounded_for_large_group_counts():
    plan = plan_fold_allocations({10**10: 1, 700: 3, 11: 10**10, 1: 10**9}, 10)
    assert max(map(len, plan.values())) <= 10


def test_string_keys_are_assigned_in_code_point_order(spark):
    sizes = {
        name: 1 + i % 3
        for i, name in enumerate(["b", "a", "Z", "é", "", "10", "9", "😀", "ｚ"])
    }
    folds = assign_folds(_make_grouped_rows(spark, sizes).repartition(5), ROLES, 4)
    assert {
        row.batch: row.fold_no for row in folds.assignment.collect()
    } == brute_force.assign_folds_greedily(sizes, 4)


@pytest.mark.parametrize(
    ("sizes", "message"),
    [({"a": 9, "b": 9}, "at least as many"), ({"a": 1, "b": 1, None: 1}, "without")],
)
def test_assign_folds_rejects_too_few_groups_or_null_keys(spark, sizes, message):
    with pytest.raises(ValueError, match=message):
        assign_folds(_make_grouped_rows(spark, sizes), ROLES, 3)


def test_stored_folds_are_reused_only_for_the_same_rows(spark, folder):
    df = _make_grouped_rows(spark, {"a": 3, "b": 2, "c": 2})
    initial = load_or_assign_folds(df, ROLES, 2, folder)
    reloaded = load_or_assign_folds(df, ROLES, 2, folder)
    assert initial.assignment.inputFiles() == reloaded.assignment.inputFiles()
    with pytest.raises(ValueError, match="not these"):
        load_or_assign_folds(df.where("id > 0"), ROLES, 2, folder)


def test_split_by_fold_returns_train_and_test_sets(spark):
    records = [(1, 2, None, 1), (1, 2, None, 1), (None, 3, 4, 2)]
    train_df, test_df = split_by_fold(
        create_local_table(spark, records, "a INT, b INT, c INT, fold_no INT"), 2
    )
    assert (
        list(map(tuple, train_df.select("a", "b", "c").collect())) == [(1, 2, None)] * 2
    )
    assert list(map(tuple, test_df.select("a", "b", "c").collect())) == [(None, 3, 4)]


def test_group_shuffle_split_trials_are_independent(spark, study_dir):
    result_pdf = to_sorted_pandas(resampling.group_shuffle_split(spark, study_dir))
    sizes = (
        brute_force.load_usable_points(study_dir)["formulation_no"]
        .value_counts()
        .to_dict()
    )
    held_out = []
    for _, trial in result_pdf.groupby("trial_no"):
        assert dict(zip(trial["formulation_no"], trial["n_rows"])) == sizes
        held_out.append(set(trial["formulation_no"][trial["side"] == "test"]))
    assert [len(groups) for groups in held_out] == [math.ceil(0.3 * len(sizes))] * 6
    assert all(
        0.15 < len(left & right) / len(left) < 0.45
        for left, right in combinations(held_out, 2)
    )


def test_write_split_round_trips_and_replaces_previous_split(spark, odd_dir, folder):
    resampling.write_split(spark, odd_dir, folder.path)
    result_df = resampling.write_split(spark, odd_dir, folder.path)
    points_pdf = brute_force.load_usable_points(odd_dir)
    assert_matches_pandas(
        result_df.drop("side"),
        points_pdf.assign(n_finite=points_pdf.iloc[:, 2:-2].count(axis=1)),
        ["row_id"],
        error=0,
    )
    assignments = to_sorted_pandas(result_df)[
        ["formulation_no", "side"]
    ].drop_duplicates()
    assert assignments["formulation_no"].is_unique
    assert (assignments["side"] == "test").sum() == math.ceil(0.3 * len(assignments))
    assert {"side=train", "side=test"} <= set(
        (folder.latest_version() / "split").names()
    )
