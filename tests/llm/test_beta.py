import math
from statistics import NormalDist

import numpy as np
import pytest

from curvefold.llm.beta import beta_quantiles

parametrize_share = pytest.mark.parametrize("share", [0.01, 0.05, 0.5, 0.95])


@parametrize_share
def test_skewed_shapes_match_closed_form(share):
    shapes, ones = np.logspace(-6, 9, 61), np.ones(61)
    assert beta_quantiles(shapes, ones, share) == pytest.approx(
        share ** (1 / shapes), abs=1e-3
    )
    mirrored = 1 - (1 - share) ** (1 / shapes)
    assert beta_quantiles(ones, shapes, share) == pytest.approx(mirrored, abs=1e-3)


@parametrize_share
def test_integer_shapes_match_binomial_tail(share):
    shapes = [(2, 2), (3, 40), (40, 3), (150, 250)]
    for (a, b), x in zip(
        shapes, beta_quantiles(*np.array(shapes, float).T, share).tolist()
    ):
        n = a + b - 1
        tail = sum(math.comb(n, k) * x**k * (1 - x) ** (n - k) for k in range(a, n + 1))
        assert tail == pytest.approx(share, abs=1e-4)


@parametrize_share
def test_large_shapes_match_normal_approximation(share):
    [quantile] = beta_quantiles(np.array([3e9]), np.array([1e9]), share)
    normal = NormalDist(0.75, math.sqrt(0.75 * 0.25 / 4e9))
    assert normal.cdf(quantile) == pytest.approx(share, abs=1e-4)
