"""Tests for Arrow batch conversion when caching large tables for training."""

import numpy as np
from pyspark.sql import functions as F

from curvefold.functions.arrays import to_matrix
from curvefold.operators import training
from curvefold.operators.training import FEATURES_COLUMN, cached_for_training
from curvefold.plans.bounded import reduce_batches
from curvefold.plans.settings import ARROW_BATCH_BYTES_KEY
from curvefold.roles import Roles
from tests.support import get_physical_plan, session_settings
from tests.test_binned_trees import FORCE_LARGE_FIT_CONF


def test_conversion_avoids_udf_row_queue_and_preserves_other_columns(
    spark, monkeypatch
):
    input_df = spark.range(4).selectExpr(
        "nullif(id, 1) AS `row.id`",
        "nullif(string(id), '2') AS kept",
        "array(1.5D, NULL, double('inf'), -2D)[id] AS x",
        "float(id) AS y",
        "timestamp_micros(id) AS seen_at",
    )
    plans, original_stored = [], training._stored
    monkeypatch.setattr(
        training,
        "_stored",
        lambda df, n: plans.append(get_physical_plan(df)) or original_stored(df, n),
    )
    roles = Roles(("row.id",), "kept", ("x",), "y")
    with session_settings(spark, FORCE_LARGE_FIT_CONF), cached_for_training(
        input_df, roles, ["seen_at"]
    ) as cached_df:
        sorted_df = cached_df.orderBy("y")
        assert sorted_df.drop(FEATURES_COLUMN).dtypes == input_df.drop("x").dtypes
        assert sorted_df.drop(FEATURES_COLUMN).collect() == input_df.drop("x").collect()
        values = to_matrix(sorted_df.toArrow()[FEATURES_COLUMN]).ravel()
    np.testing.assert_array_equal(values, [1.5, np.nan, np.nan, -2])
    assert "ArrowEvalPython" not in plans[0]


def test_limits_arrow_batch_size_for_wide_rows(spark):
    columns = tuple(f"x{i}" for i in range(100))
    df = spark.range(0, 12_000, numPartitions=1).withColumns(
        dict.fromkeys(columns, F.sin("id"))
    )
    with session_settings(
        spark, {**FORCE_LARGE_FIT_CONF, ARROW_BATCH_BYTES_KEY: "64m"}
    ):
        spark.conf.unset(ARROW_BATCH_BYTES_KEY)
        with cached_for_training(
            df, Roles(("id",), None, columns[1:], columns[0])
        ) as cached_df:
            assert reduce_batches(cached_df, lambda batch: batch.nbytes, max) < 5 << 20
        assert spark.conf.get(ARROW_BATCH_BYTES_KEY, None) is None
