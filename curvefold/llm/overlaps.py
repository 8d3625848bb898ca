"""Exact pairwise intersection sizes between two bounded blocks of sets, computed within a task."""

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from curvefold.llm import ragged

_CELLS_PER_BATCH = 1 << 20

# Approximate cost of scanning one pair from the posting lists, in cells of a matrix product.
_CELLS_PER_SCANNED_PAIR = 128


class _InvertedIndex:
    """Maps each zero-based token id to its posting list: the sets in a block that contain it."""

    def __init__(
        self, tokens: np.ndarray, set_sizes: np.ndarray, n_tokens: int
    ) -> None:
        self.n_sets = len(set_sizes)
        self.lengths = np.bincount(tokens, minlength=n_tokens)
        self._starts = ragged.lengths_to_offsets(self.lengths)
        self._sets = ragged.segment_ids(set_sizes)[np.argsort(tokens)]

    def entries(self, tokens: np.ndarray) -> np.ndarray:
        """Return the concatenated posting lists of the given tokens."""
        return self._sets[
            ragged.concat_ranges(self._starts[tokens], self.lengths[tokens])
        ]

    def matrix(self, tokens: np.ndarray) -> np.ndarray:
        """Return a binary incidence matrix with one row per set and one column per given token."""
        incidence = np.zeros((self.n_sets, len(tokens)), np.float32)
        incidence[self.entries(tokens), ragged.segment_ids(self.lengths[tokens])] = 1
        return incidence


def overlap_sizes(
    left_sets: pa.ChunkedArray, right_sets: pa.ChunkedArray
) -> np.ndarray:
    """Count the tokens that each left set shares with each right set.

    Short posting lists are scanned pair by pair, and long ones use matrix multiplication.
    """
    left_tokens, right_tokens = (
        pc.list_flatten(x).to_numpy() for x in (left_sets, right_sets)
    )
    vocabulary, token_ids = np.unique(
        np.concatenate([left_tokens, right_tokens]), return_inverse=True
    )
    left, right = (
        _InvertedIndex(ids, ragged.list_lengths(sets), len(vocabulary))
        for ids, sets in zip(
            np.split(token_ids, [len(left_tokens)]), (left_sets, right_sets)
        )
    )
    overlaps = np.zeros((left.n_sets, right.n_sets), np.int64)
    n_pairs = left.lengths * right.lengths
    is_frequent = n_pairs * _CELLS_PER_SCANNED_PAIR > overlaps.size

    frequent_tokens = np.flatnonzero(is_frequent)
    batch_size = max(1, _CELLS_PER_BATCH // max(*overlaps.shape, 1))
    for token_batch in np.split(
        frequent_tokens, range(batch_size, len(frequent_tokens), batch_size)
    ):
        overlaps += (left.matrix(token_batch) @ right.matrix(token_batch).T).astype(
            np.int64
        )

    rare_tokens = np.flatnonzero(~is_frequent & (n_pairs > 0))
    for batch in ragged.bounded_slices(n_pairs[rare_tokens], _CELLS_PER_BATCH):
        posting_tokens = np.repeat(rare_tokens[batch], left.lengths[rare_tokens[batch]])
        rows = np.repeat(
            left.entries(rare_tokens[batch]), right.lengths[posting_tokens]
        )
        flat_indices = rows * right.n_sets + right.entries(posting_tokens)
        overlaps += np.bincount(flat_indices, minlength=overlaps.size).reshape(
            overlaps.shape
        )
    return overlaps
