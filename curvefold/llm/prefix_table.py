"""Byte-pair encoding in a single left-to-right pass, without applying merges to the input.

Two tokens are *compatible* if encoding their concatenated text yields exactly those two tokens. A
token sequence is the encoding of its text if and only if all adjacent tokens are compatible. Each
prefix of a text therefore has a unique last token: the piece ending there that is compatible with
the last token of the preceding prefix. An Aho-Corasick automaton enumerates the candidate pieces.
"""

import math
import sys
from collections.abc import Callable
from itertools import pairwise
from typing import NamedTuple

import numpy as np

from curvefold.llm.piece_model import NORMAL, PieceModel
from curvefold.llm.ragged import GOLDEN_GAMMA

_NO_MERGE_SCORE = -math.inf
_CACHE_BITS = 20

# Words up to this length are encoded together, in vectorised steps of one character.
_MAX_VECTORIZED_LENGTH = 32


class _VectorizedCache:
    """Memoises a pure function of two small integers in a fixed-size cache with array lookups."""

    def __init__(self, function: Callable[[int, int], int], key_stride: int) -> None:
        self._function = function
        self._n_seconds = key_stride
        self._keys = np.full(1 << _CACHE_BITS, -1, np.int64)
        self._values = np.zeros(1 << _CACHE_BITS, np.int32)

    def __call__(self, first_args: np.ndarray, second_args: np.ndarray) -> np.ndarray:
        keys = first_args.astype(np.int64) * self._n_seconds + second_args
        slots = (keys.view(np.uint64) * GOLDEN_GAMMA >> (64 - _CACHE_BITS)).view(
            np.int64
        )
        values = self._values.take(slots)
        misses = np.flatnonzero(self._keys.take(slots) != keys)
        if len(misses):
            new_keys, first_indices, inverse = np.unique(
                keys[misses], return_index=True, return_inverse=True
            )
            new_values = [
                self._function(*divmod(key, self._n_seconds))
                for key in new_keys.tolist()
            ]
            values[misses] = np.take(new_values, inverse)
            # Keys can collide, so pick one per slot to keep the key and value arrays consistent.
            unique_slots, key_indices = np.unique(
                slots[misses[first_indices]], return_index=True
            )
            self._keys[unique_slots], self._values[unique_slots] = new_keys[
                key_indices
            ], np.take(new_values, key_indices)
        return values


class _MergeState(NamedTuple):
    """A partially merged token: its first and last symbols and the score of its next merge."""

    first: str
    last: str
    next_score: float


class PrefixTable:
    """Encodes words as BPE tokens. ``no_token`` represents an out-of-vocabulary character."""

    def __init__(self, model: PieceModel) -> None:
        token_ids = {
            piece.text: token_id
            for token_id, piece in enumerate(model.pieces)
            if piece.kind == NORMAL
        }
        self.no_token = len(model.pieces)
        self._texts = [piece.text for piece in model.pieces]
        self._scores = {
            text: model.pieces[token_id].score for text, token_id in token_ids.items()
        }
        self._lengths = np.array([*map(len, self._texts), 1])
        self._stages: dict[int, list[_MergeState] | None] = {}

        def match_longest_suffix(text: str) -> int:
            suffixes = (text[start:] for start in range(len(text)))
            return next(
                (token_ids[suffix] for suffix in suffixes if suffix in token_ids),
                self.no_token,
            )

        # A state is the longest suffix of the input that is a prefix of some piece.
        self._states = sorted(
            {text[:size] for text in token_ids for size in range(len(text) + 1)}
        )
        self._state_numbers = {
            state: state_id for state_id, state in enumerate(self._states)
        }
        self._longest_match = np.array(
            [match_longest_suffix(state) for state in self._states]
        )
        self._shorter_match = np.array(
            [match_longest_suffix(text[1:]) for text in self._texts]
        )
        self._next_states = _VectorizedCache(self._next_state, sys.maxunicode + 1)
        self._are_compatible = _VectorizedCache(self.compatible, self.no_token + 1)

    def _next_state(self, state: int, code_point: int) -> int:
        suffix = self._states[state] + chr(code_point)
        while suffix not in self._state_numbers:
            suffix = suffix[1:]
        return self._state_numbers[suffix]

    def _replay(self, token: int) -> list[_MergeState] | None:
        """Return the merge steps that build a token from its characters, or None if unreachable."""
        if token not in self._stages:
            symbols, stages = list(self._texts[token]), []
            while not stages or stages[-1].next_score != _NO_MERGE_SCORE:
                scores = [
                    self._scores.get(left + right, _NO_MERGE_SCORE)
                    for left, right in pairwise(symbols)
                ]
                stages.append(
                    _MergeState(
                        symbols[0], symbols[-1], max(scores, default=_NO_MERGE_SCORE)
                    )
                )
                if stages[-1].next_score != _NO_MERGE_SCORE:
                    merge_idx = scores.index(stages[-1].next_score)
                    symbols[merge_idx : merge_idx + 2] = [
                        symbols[merge_idx] + symbols[merge_idx + 1]
                    ]
            self._stages[token] = stages if len(symbols) == 1 else None
        return self._stages[token]

    def compatible(self, left: int, right: int) -> bool:
        """Return whether both tokens form without any merge crossing the boundary between them.

        Ties between merge scores are broken in favour of the leftmost merge.
        """
        if right == self.no_token:
            return True
        right_stages = self._replay(right)
        if left == self.no_token or right_stages is None:
            return right_stages is not None
        left_iter = iter(self._replay(left))
        right_iter = iter(right_stages)
        left_stage = next(left_iter)
        right_stage = next(right_iter)
        while True:
            boundary_score = self._scores.get(
                left_stage.last + right_stage.first, _NO_MERGE_SCORE
            )
            if (
                boundary_score > left_stage.next_score
                and boundary_score >= right_stage.next_score
            ):
                return False
            if left_stage.next_score == right_stage.next_score == _NO_MERGE_SCORE:
                return True
            if left_stage.next_score >= right_stage.next_score:
                left_stage = next(left_iter)
            else:
                right_stage = next(right_iter)

    def _fill_in_step(
        self,
        table: np.ndarray,
        code_points: np.ndarray,
        positions: np.ndarray,
        ends: np.ndarray,
    ) -> None:
        states = np.zeros(len(positions), np.int32)
        prefix_length = 0
        while len(positions):
            states = self._next_states(states, code_points.take(positions))
            prefix_length = prefix_length + 1
            tokens = self._longest_match.take(states)
            pending = positions
            while len(tokens):
                lengths = self._lengths.take(tokens)
                previous_tokens = np.where(
                    lengths == prefix_length,
                    self.no_token,
                    table.take(pending - lengths),
                )
                table[pending] = tokens
                incompatible = np.flatnonzero(
                    self._are_compatible(previous_tokens, tokens) == 0
                )
                tokens = self._shorter_match.take(tokens[incompatible])
                pending = pending[incompatible]
            active = np.flatnonzero(positions + 1 < ends)
            states = states[active]
            positions = positions[active] + 1
            ends = ends[active]

    def _fill_alone(self, code_points: list[int]) -> list[int]:
        """Build the prefix table for a single long word, where vectorised steps would be slower."""
        table, state = [self.no_token], 0
        for code_point in code_points:
            state = self._next_state(state, code_point)
            token = self._longest_match.item(state)
            while not self.compatible(table[-self._lengths.item(token)], token):
                token = self._shorter_match.item(token)
            table.append(token)
        return table[1:]

    def encode(
        self, code_points: np.ndarray, offsets: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Encode concatenated non-empty words, returning tokens and their last-character indices.

        Fills a table with the last token of every prefix, then backtracks from the end of each word.
        """
        table = np.zeros(len(code_points), np.int32)
        is_token_end = np.zeros(len(code_points), bool)
        is_long = np.diff(offsets) > _MAX_VECTORIZED_LENGTH
        for start, end in zip(
            offsets[:-1][is_long].tolist(), offsets[1:][is_long].tolist()
        ):
            table[start:end] = self._fill_alone(code_points[start:end].tolist())
            while end > start:
                is_token_end[end - 1] = True
                end -= self._lengths.item(table.item(end - 1))

        starts = offsets[:-1][~is_long]
        ends = offsets[1:][~is_long]
        self._fill_in_step(table, code_points, starts, ends)
        while len(ends):
            is_token_end[ends - 1] = True
            ends = ends - self._lengths.take(table.take(ends - 1))
            starts, ends = starts[ends > starts], ends[ends > starts]
        return table[is_token_end], np.flatnonzero(is_token_end)
