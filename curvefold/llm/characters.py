"""Conversion of texts to Unicode code point arrays, and lookup tables indexed by code point."""

import sys
from functools import cache

import numpy as np
import pyarrow as pa

from curvefold.llm.ragged import lengths_to_offsets

SPACE = ord(" ")


@cache
def every_character() -> np.ndarray:
    """Return a one-character string for every code point, for building lookup tables."""
    return np.arange(sys.maxunicode + 1, dtype="<u4").view("<U1")


@cache
def folded_letters() -> np.ndarray:
    """Return a code point lookup table that lowercases letters and maps non-letters to a space."""
    characters = every_character()
    folded = np.where(np.strings.isalpha(characters), characters.view("<u4"), SPACE)
    uppercase = np.flatnonzero(np.strings.isupper(characters) & (folded != SPACE))
    folded[uppercase] = [ord(chr(code_point).lower()[0]) for code_point in uppercase]
    return folded


def to_code_points(texts: pa.LargeBinaryArray) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated code points and per-text offsets. Invalid UTF-8 becomes U+FFFD."""
    strings = [
        text.decode(errors="replace") for text in texts.to_numpy(zero_copy_only=False)
    ]
    code_points = np.frombuffer("".join(strings).encode("utf-32-le"), "<u4")
    return code_points, lengths_to_offsets(
        np.fromiter(map(len, strings), np.int64, len(strings))
    )
