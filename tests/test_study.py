"""End-to-end tests for the study pipeline and CLI."""

from dataclasses import replace

import numpy as np
import pandas as pd
import pytest

from curvefold import cli
from curvefold.jobs import ingest_sql, searching
from curvefold.sources.text_sets import read_datasets
from tests.brute_force import assign_folds_greedily, rmse
from tests.support import assert_same_table, to_sorted_pandas, run_sql


def test_study_by_position(spark, study_dir):
    result = searching.study_by_position(spark, study_dir)
    expected = run_sql(ingest_sql.GROUPS_BY_POSITION, study_dir)
    assert_same_table(result.select(*expected.schema.names), expected)
    group_metrics = to_sorted_pandas(result).set_index("group_label")
    assert group_metrics["fold_no"].to_dict() == assign_folds_greedily(
        group_metrics["n_rows"].to_dict(), 10
    )
    targets = run_sql(ingest_sql.PARSED_RECORDS, study_dir).to_pandas()["q_perc"]
    assert (
        np.average(group_metrics["cv_rmse"] ** 2, weights=group_metrics["n_rows"])
        ** 0.5
        < 0.7 * targets.std()
    )


def test_cli_runs_job_by_name(spark, odd_dir, tmp_path):
    cli.main(["job", "head_tail_rows", odd_dir, "--result", str(tmp_path / "preview")])
    assert spark.read.parquet(str(tmp_path / "preview")).count() == 20
