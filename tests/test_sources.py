"""Tests for text datasets and versioned folders."""

import math
import random
import struct
from dataclasses import replace

import pytest
from pyspark.sql import functions as F

from curvefold.jobs import (
    resampling,
    resampling_sql,
    tables,
)
from curvefold.plans.bounded import create_local_table
from curvefold.roles import Roles
from curvefold.sources.text_sets import (
    list_latest_datasets,
    read_delimited,
    read_datasets,
    write_folds,
)
from tests.support import assert_same_table, run_sql


@pytest.mark.parametrize("pairs", [False, True])
def test_text_datasets_round_trip_without_precision_loss(spark, folder, pairs):
    rng = random.Random(1)
    doubles = [struct.unpack("d", rng.randbytes(8))[0] for _ in range(300)] + [
        5e-324,
        math.nan,
        -math.inf,
        None,
    ]
    rows = [
        (i, i % 3 + 1, 2**63 - 1 - i, value, 0.1) for i, value in enumerate(doubles)
    ]
    df = create_local_table(
        spark, rows, "id INT, fold_no INT, `big.count` BIGINT, x DOUBLE, y DOUBLE"
    )
    write_folds(df, Roles(("id",), None, ("big.count", "x"), "y"), folder, pairs)
    stored_df = read_datasets(folder)
    held_out_df = stored_df.filter("side = 'test'") if pairs else stored_df
    expected = [
        (
            *row[:3],
            row[3] if row[3] is not None and math.isfinite(row[3]) else None,
            0.1,
        )
        for row in rows
    ]
    assert (
        sorted(
            map(
                tuple,
                held_out_df.select("id", "fold_no", "`big.count`", "x", "y").collect(),
            )
        )
        == expected
    )
    assert stored_df.count() == len(rows) * (3 if pairs else 1)


def test_version_is_visible_only_after_commit(spark, folder):
    with pytest.raises(FileNotFoundError):
        folder.latest_version()
    with folder.new_version() as version:
        version.write_table("rows", spark.range(3))
        version.write_json("stale.json", {})
    with pytest.raises(KeyboardInterrupt), folder.new_version() as version:
        version.write_table("rows", spark.range(4))
        raise KeyboardInterrupt
    assert folder.latest_version().read_table("rows").count() == 3
    with folder.new_version() as version:
        version.write_table("rows", spark.range(5))
    assert folder.latest_version().read_table("rows").count() == 5
    assert "stale.json" not in folder.latest_version().names()


def test_export_rerun_replaces_latest_datasets(spark, study_dir, odd_dir, folder):
    resampling.export_folds(spark, study_dir, folder.path)
    totals = resampling.export_folds(spark, odd_dir, folder.path)
    assert_same_table(totals, run_sql(resampling_sql.EXPORTED_SETS, odd_dir))
    dfs = [
        read_delimited(spark, dataset.path, "line STRING")
        for dataset in list_latest_datasets(folder)
    ]
    files = [file for df in dfs for file in df.inputFiles()]
    n_rows = totals.filter("side = 'test'").agg(F.sum("n_rows")).first()[0]
    assert len(dfs) == 20 and spark.read.text(files).count() == n_rows + len(files)
