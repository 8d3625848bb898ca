"""Vectorised quantiles of beta distributions."""

import numpy as np

_GRID = np.linspace(-1, 1, 1025)

# Extent of the grid, in peak widths and in decay lengths of each tail.
_PEAK_WIDTHS, _TAIL_LENGTHS = 8, 25


def beta_quantiles(a: np.ndarray, b: np.ndarray, probability: float) -> np.ndarray:
    """Return the quantile at ``probability`` of each Beta(a, b), for positive ``a`` and ``b``.

    The log-odds density is unimodal with exponential tails, regardless of skew. It is integrated
    numerically on a grid that is fine at the mode and coarser in the tails, so the cost does not
    depend on the shape parameters. Results are accurate to about three decimal places.
    """
    a, b = a[:, None], b[:, None]
    width = np.sqrt(np.minimum(1 / a + 1 / b, 1.0))
    grid = np.arcsinh(_PEAK_WIDTHS + _TAIL_LENGTHS * (1 / a + 1 / b) / width) * _GRID
    log_odds = np.log(a / b) + width * np.sinh(grid)
    log_density = -a * np.logaddexp(0, -log_odds) - b * np.logaddexp(0, log_odds)
    masses = np.exp(log_density - log_density.max(axis=1, keepdims=True)) * np.cosh(
        grid
    )
    cdf = (masses.cumsum(axis=1) - masses / 2) / masses.sum(axis=1, keepdims=True)
    quantile_log_odds = np.array(
        [np.interp(probability, *curve) for curve in zip(cdf, log_odds)]
    )
    return np.exp(-np.logaddexp(0, -quantile_log_odds))
