"""Tests for column profiles and the histograms used to compute their quartiles."""

import operator
from functools import reduce

import numpy as np
import pandas as pd
import pyarrow as pa
import pytest
from hypothesis import settings
from hypothesis import strategies as st
from curvefold.jobs import profiling
from tests.support import read_pandas_table

values = st.floats(-1e100, 1e100) | st.sampled_from([0.0, -0.0, 1.0])


@pytest.mark.parametrize("tables", ["study_dir", "odd_dir"])
def test_approximate_quartiles_are_observed_values_within_rank_tolerance(
    spark, request, tables
):
    data_dir = request.getfixturevalue(tables)
    points_pdf = read_pandas_table(data_dir, "release_points").drop(columns="row_id")
    profile = profiling.describe_columns_approx(spark, data_dir).collect()
    assert [row.column_name for row in profile] == list(points_pdf)
    for row in profile:
        sorted_values = np.sort(points_pdf[row.column_name].dropna().to_numpy(float))
        assert row.n == len(sorted_values)
        for probability, quartile in (
            ((0.25, row.p25), (0.5, row.p50), (0.75, row.p75)) if row.n else ()
        ):
            assert (
                np.abs(
                    np.flatnonzero(sorted_values == quartile) + 1 - probability * row.n
                ).min()
                <= 0.001 * row.n + 1
            )
