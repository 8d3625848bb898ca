"""Language-agnostic line-level features for distinguishing prose from low-quality text."""

from dataclasses import dataclass
from functools import cache

import numpy as np
import pyarrow as pa

from curvefold.llm import ragged
from curvefold.llm.characters import to_code_points, every_character

_BLANK, _LOWER, _UPPER, _DIGIT, _STOP, _PAUSE, _SYMBOL = _KINDS = range(7)

# Sentence-ending punctuation, and other punctuation common in prose.
_TERMINAL_PUNCTUATION = ".!?…。！？؟।"
_INNER_PUNCTUATION = ",;:'\"()-–—‘’“”«»¿¡、，；："

_SHORT_WORD_BYTES = 3
_LONG_WORD_BYTES = 24

FEATURES = (
    "log_length",
    "lower_case_share",
    "upper_case_share",
    "digit_share",
    "stop_share",
    "pause_share",
    "symbol_share",
    "starts_with_capital",
    "ends_with_stop",
    "log_word_length",
    "short_word_share",
    "long_word_share",
    "distinct_word_share",
    "doubled_word_share",
    "log_copies_in_text",
)


@dataclass(frozen=True)
class LineFeatures:
    """Features of the non-blank lines in a batch of texts, concatenated in text order."""

    per_text: np.ndarray
    numbers: np.ndarray
    lengths: np.ndarray
    features: np.ndarray


@cache
def _build_char_class_table() -> np.ndarray:
    characters = every_character()
    char_classes = np.full(len(characters), _SYMBOL, np.uint8)
    char_classes[np.strings.isalpha(characters)] = _LOWER
    char_classes[np.strings.isupper(characters)] = _UPPER
    char_classes[np.strings.isdecimal(characters)] = _DIGIT
    char_classes[np.strings.isspace(characters)] = _BLANK
    char_classes[list(map(ord, _TERMINAL_PUNCTUATION))] = _STOP
    char_classes[list(map(ord, _INNER_PUNCTUATION))] = _PAUSE
    return char_classes


def _line_offsets(code_units: np.ndarray) -> np.ndarray:
    return np.concatenate([[0], np.flatnonzero(code_units == ord("\n")) + 1])


def _character_features(
    code_points: np.ndarray, offsets: np.ndarray
) -> tuple[np.ndarray, dict]:
    """Return each line's non-whitespace character count and its character-class features."""
    char_classes = _build_char_class_table().take(code_points)
    n_lines = len(offsets) - 1
    flat_indices = (
        np.repeat(np.arange(n_lines) * len(_KINDS), np.diff(offsets)) + char_classes
    )
    counts = (
        np.bincount(flat_indices, minlength=n_lines * len(_KINDS))
        .reshape(n_lines, -1)
        .T
    )
    n_visible = np.diff(offsets) - counts[_BLANK]
    shares = counts / np.maximum(n_visible, 1)
    visible_classes = np.append(char_classes[char_classes != _BLANK], _BLANK)
    visible_offsets = ragged.lengths_to_offsets(n_visible)
    return n_visible, {
        "log_length": np.log1p(n_visible),
        "lower_case_share": shares[_LOWER],
        "upper_case_share": shares[_UPPER],
        "digit_share": shares[_DIGIT],
        "stop_share": shares[_STOP],
        "pause_share": shares[_PAUSE],
        "symbol_share": shares[_SYMBOL],
        "starts_with_capital": visible_classes[visible_offsets[:-1]] == _UPPER,
        "ends_with_stop": visible_classes[visible_offsets[1:] - 1] == _STOP,
    }


def _word_features(data: np.ndarray, text_indices: np.ndarray) -> dict:
    """Return the word-level features of each line."""
    starts, ends = ragged.find_word_spans(data)
    word_hashes = ragged.hash_spans(data, starts, ends)
    lengths = ends - starts
    offsets = np.searchsorted(starts, _line_offsets(data))
    n_words = np.diff(offsets)

    def mean_per_line(values: np.ndarray) -> np.ndarray:
        return ragged.segment_sums(values, offsets) / np.maximum(n_words, 1)

    def equals_previous(values: np.ndarray) -> np.ndarray:
        return np.concatenate([[False], values[1:] == values[:-1]])

    # Pack the line index into the high bits so that sorting keeps words grouped by line.
    word_keys = ragged.segment_ids(n_words).astype(np.uint64) << 32 | word_hashes >> 32
    line_keys = ragged.segment_sums(word_hashes, offsets) + ragged.mix64(
        text_indices.astype(np.uint64)
    )
    _, inverse, line_counts = np.unique(
        line_keys, return_inverse=True, return_counts=True
    )
    return {
        "log_word_length": np.log1p(mean_per_line(lengths)),
        "short_word_share": mean_per_line(lengths <= _SHORT_WORD_BYTES),
        "long_word_share": mean_per_line(lengths >= _LONG_WORD_BYTES),
        "distinct_word_share": mean_per_line(~equals_previous(np.sort(word_keys))),
        "doubled_word_share": mean_per_line(equals_previous(word_keys)),
        "log_copies_in_text": np.log(line_counts[inverse]),
    }


def extract_line_features(texts: pa.Array) -> LineFeatures:
    """Split texts on line feeds and compute features for each non-blank line.

    Line numbers are zero-based and include blank lines.
    """
    terminated_texts = ragged.wrap_texts(ragged.to_binary_array(texts), b"", b"\n")
    code_points, text_offsets = to_code_points(terminated_texts)
    line_offsets = _line_offsets(code_points)
    first_lines = np.searchsorted(line_offsets, text_offsets)
    n_lines = np.diff(first_lines)

    n_visible, features = _character_features(code_points, line_offsets)
    features |= _word_features(
        ragged.flatten_bytes(terminated_texts)[0], ragged.segment_ids(n_lines)
    )
    is_non_blank = n_visible > 0
    return LineFeatures(
        per_text=ragged.segment_sums(is_non_blank, first_lines),
        numbers=ragged.segment_positions(n_lines)[is_non_blank],
        lengths=n_visible[is_non_blank],
        features=np.column_stack([features[name][is_non_blank] for name in FEATURES]),
    )
