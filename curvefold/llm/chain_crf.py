"""A binary linear-chain conditional random field (CRF), vectorised over many sequences.

Sequences are concatenated, and ``lengths`` gives the number of items in each. The score of a
labelling is the sum of a linear term for every item labelled 1 and a transition weight for every
adjacent pair. The linear term uses the features of the item and both of its neighbours.
"""

from collections import deque
from collections.abc import Callable
from dataclasses import dataclass

import numpy as np

from curvefold.llm.ragged import segment_positions

# Beyond these log odds a label is effectively certain, and products of potentials could underflow.
_MAX_LOG_ODDS = 40.0

# Adjacent items tend to be similar, so neighbour features need stronger regularisation to keep them
# from outweighing the item's own features.
_NEIGHBOUR_PENALTY_FACTOR = 10.0

_MIN_SCALE = 0.05
_MAX_ITERATIONS = 100
_LBFGS_HISTORY_SIZE = 12
_CONVERGENCE_TOLERANCE = 1e-6


def _forward_messages(
    emissions: np.ndarray, transitions: np.ndarray, lengths: np.ndarray
) -> np.ndarray:
    """Return each item's label probabilities, given its sequence up to and including that item.

    The 2x2 step matrices are multiplied with a prefix scan, so n items take log n passes.
    """
    positions = segment_positions(lengths)
    matrices = np.where(positions == 0, 1.0, transitions[:, :, None]) * emissions
    stride = 1
    while len(idx := np.flatnonzero(positions >= stride)):
        left = matrices.take(idx - stride, axis=2)
        right = matrices.take(idx, axis=2)
        product = left[:, :1] * right[0] + left[:, 1:] * right[1]
        matrices[:, :, idx] = product / product.sum(axis=(0, 1))
        stride *= 2
    return matrices[0] / matrices[0].sum(axis=0)


def forward_backward(
    log_odds: np.ndarray, log_transitions: np.ndarray, lengths: np.ndarray
) -> tuple[np.ndarray, np.ndarray, float]:
    """Return the label-1 marginals, expected transition counts and log partition function."""
    odds = np.exp(np.clip(log_odds, -_MAX_LOG_ODDS, _MAX_LOG_ODDS))
    emissions = np.stack([np.ones_like(odds), odds])
    transitions = np.exp(log_transitions)
    prev_forward = np.roll(
        _forward_messages(emissions, transitions, lengths), 1, axis=1
    )
    backward = _forward_messages(emissions[:, ::-1], transitions.T, lengths[::-1])[
        :, ::-1
    ]

    has_prev = segment_positions(lengths) > 0
    incoming = np.where(
        has_prev, (transitions[:, :, None] * prev_forward[:, None]).sum(axis=0), 1.0
    )
    joint = incoming * backward
    evidence = joint.sum(axis=0)
    expected_transitions = transitions * (
        (prev_forward * has_prev / evidence) @ backward.T
    )
    log_partition = np.log((incoming * emissions).sum(axis=0)).sum()
    return joint[1] / evidence, expected_transitions, log_partition


def _add_neighbour_features(features: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Stack an intercept with the features of each item, its predecessor and its successor."""
    has_prev = (segment_positions(lengths) > 0)[:, None]
    lag = np.roll(features, 1, axis=0) * has_prev
    lead = np.roll(features * has_prev, -1, axis=0)
    return np.hstack([np.ones((len(features), 1)), features, lag, lead])


@dataclass(frozen=True, eq=False)
class ChainCrf:
    """A fitted CRF. The weights apply to features standardised by ``centre`` and ``scale``."""

    centre: np.ndarray
    scale: np.ndarray
    weights: np.ndarray
    log_transitions: np.ndarray

    def marginals(self, features: np.ndarray, lengths: np.ndarray) -> np.ndarray:
        """Return each item's probability of label 1, given its whole sequence."""
        inputs = _add_neighbour_features((features - self.centre) / self.scale, lengths)
        log_odds = (inputs * self.weights).sum(axis=1)
        return forward_backward(log_odds, self.log_transitions, lengths)[0]


def _minimise_lbfgs(
    objective: Callable[[np.ndarray], tuple[float, np.ndarray]], n_params: int
) -> np.ndarray:
    """Minimise a strictly convex function with L-BFGS, starting from zero.

    ``objective`` returns the function's value and gradient.
    """
    params = np.zeros(n_params)
    history = deque(maxlen=_LBFGS_HISTORY_SIZE)
    loss, gradient = objective(params)
    for _ in range(_MAX_ITERATIONS):
        step, alphas = -gradient, []
        for param_delta, grad_delta in reversed(history):
            alphas.append(param_delta @ step / (param_delta @ grad_delta))
            step = step - alphas[-1] * grad_delta
        if history:
            param_delta, grad_delta = history[-1]
            step = step * (param_delta @ grad_delta) / (grad_delta @ grad_delta)
        for (param_delta, grad_delta), alpha in zip(history, reversed(alphas)):
            step = (
                step
                + (alpha - grad_delta @ step / (param_delta @ grad_delta)) * param_delta
            )
        step = step / max(1.0, np.abs(step).max())

        while -(gradient @ step) > _CONVERGENCE_TOLERANCE * loss:
            new_loss, new_gradient = objective(params + step)
            if new_loss < loss:
                break
            step = step / 2
        else:
            break
        history.append((step, new_gradient - gradient))
        params = params + step
        loss = new_loss
        gradient = new_gradient
    return params


def fit_chain_crf(
    features: np.ndarray, labels: np.ndarray, lengths: np.ndarray, penalty: float
) -> ChainCrf:
    """Maximise the conditional likelihood of the labels, with an L2 ``penalty`` on the weights.

    With no training items, all weights are 0 and every marginal is 0.5.
    """
    n_items = max(len(labels), 1)
    centre = features.sum(axis=0) / n_items
    scale = np.maximum(
        np.sqrt(np.square(features - centre).sum(axis=0) / n_items), _MIN_SCALE
    )
    inputs = _add_neighbour_features((features - centre) / scale, lengths)
    transition_ids = (2 * np.roll(labels, 1) + labels)[segment_positions(lengths) > 0]
    observed = np.bincount(transition_ids, minlength=4)
    penalties = np.full(4 + inputs.shape[1], penalty)
    penalties[-2 * features.shape[1] :] *= _NEIGHBOUR_PENALTY_FACTOR

    def objective(params: np.ndarray) -> tuple[float, np.ndarray]:
        transitions, weights = params[:4], params[4:]
        log_odds = np.clip(inputs @ weights, -_MAX_LOG_ODDS, _MAX_LOG_ODDS)
        marginals, expected, log_partition = forward_backward(
            log_odds, transitions.reshape(2, 2), lengths
        )
        loss = log_partition - log_odds @ labels - transitions @ observed
        gradient = np.concatenate(
            [expected.ravel() - observed, (marginals - labels) @ inputs]
        )
        return (
            (loss + penalties @ np.square(params) / 2) / n_items,
            (gradient + penalties * params) / n_items,
        )

    fitted_params = _minimise_lbfgs(objective, len(penalties))
    return ChainCrf(centre, scale, fitted_params[4:], fitted_params[:4].reshape(2, 2))
