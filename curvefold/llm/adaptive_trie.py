"""Adaptive prediction by partial matching (PPM), reset for each text and updated after each byte.

The trie is never materialized. A node's counts at any byte are determined by the earlier visits to
it, so sorting a text's visits by node yields the trie state at every byte at once. With update
exclusion, each context order is only visited by the bytes that escaped from the next higher order.
"""

from typing import NamedTuple

import numpy as np

from curvefold.llm import ragged


class _Runs(NamedTuple):
    """Node visits, indexed chronologically and grouped into runs with the same key and text.

    Attributes:
        visits: Visit indices, grouped by run and ascending within each run.
        starts: For each visit, the offset of its run in ``visits``.
        ranks: For each visit, the number of earlier visits in its run.
    """

    visits: np.ndarray
    starts: np.ndarray
    ranks: np.ndarray

    @classmethod
    def of(cls, keys: np.ndarray, text_ids: np.ndarray) -> "_Runs":
        visits = np.argsort(keys, kind="stable")
        positions = np.arange(len(keys))
        is_run_start = (
            np.diff(keys[visits], prepend=-1) | np.diff(text_ids[visits], prepend=-1)
        ) != 0
        starts, ranks = np.empty((2, len(keys)), np.int64)
        starts[visits], ranks[visits] = (
            np.maximum.accumulate(positions * is_run_start),
            positions,
        )
        return cls(visits, starts, ranks - starts)

    def sums_before(self, values: np.ndarray) -> np.ndarray:
        """Return, for each visit, the exclusive prefix sum of ``values`` within its run."""
        prefix_sums = np.cumulative_sum(values[self.visits], include_initial=True)
        return prefix_sums[self.starts + self.ranks] - prefix_sums[self.starts]


def _excluded_counts(higher_order_runs: _Runs, symbol_runs: _Runs) -> np.ndarray:
    """Return, for each visit, its node's total count of the symbols seen in the longer context.

    Each excluded symbol escaped from the higher-order context exactly once, so these symbols
    correspond to that context's earlier visits at this order. There are fewer than 256 of them, and
    each iteration processes one, vectorized over all visits.
    """
    n_visits = len(symbol_runs.visits)
    sorted_keys = symbol_runs.starts[symbol_runs.visits] * n_visits + symbol_runs.visits
    counts = np.zeros(n_visits, np.int64)
    active_visits = higher_order_runs.visits
    for rank in range(higher_order_runs.ranks.max(initial=0)):
        active_visits = active_visits[higher_order_runs.ranks[active_visits] > rank]
        start = symbol_runs.starts[
            higher_order_runs.visits[higher_order_runs.starts[active_visits] + rank]
        ]
        counts[active_visits] += (
            np.searchsorted(sorted_keys, start * n_visits + active_visits) - start
        )
    return counts


def adaptive_log_probabilities(
    ngrams: np.ndarray,
    offsets: np.ndarray,
    order: int,
    discount: float,
    escape_weight: float,
) -> np.ndarray:
    """Return the log10 probability of each n-gram's symbol, given the earlier n-grams in its text.

    N-grams are packed as in ``ppm``, and ``offsets`` holds the start index of each text.
    """
    log_probs = np.zeros(len(ngrams))
    pending = np.arange(len(ngrams))
    text_ids = ragged.segment_ids(np.diff(offsets))
    higher_order_runs = None
    for context_len in range(order, -1, -1):
        contexts = ngrams & ((1 << 8 * context_len) - 1)
        context_runs = _Runs.of(contexts, text_ids)
        symbol_runs = _Runs.of(ngrams, text_ids)
        is_new = symbol_runs.ranks == 0
        n_distinct = context_runs.sums_before(is_new)
        total_weight = context_runs.ranks + (escape_weight - discount) * n_distinct
        if higher_order_runs is not None:
            total_weight -= (
                _excluded_counts(higher_order_runs, symbol_runs)
                - discount * higher_order_runs.ranks
            )
        event_weight = np.where(
            is_new, escape_weight * n_distinct, symbol_runs.ranks - discount
        )
        has_node = n_distinct > 0
        log_probs[pending[has_node]] += np.log10(
            event_weight[has_node] / total_weight[has_node]
        )

        pending = pending[is_new]
        text_ids = text_ids[is_new]
        ngrams = ngrams[is_new] >> 8
        higher_order_runs = _Runs.of(contexts[is_new], text_ids)
    log_probs[pending] -= np.log10(256 - higher_order_runs.ranks)
    return log_probs
