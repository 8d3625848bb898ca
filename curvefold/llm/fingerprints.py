"""Composable sequence fingerprints (a monoid under concatenation), built as SQL expressions.

A fingerprint is a struct of the sequence's ``length`` and, for each of several hash lanes, the
polynomial hash ``sum(element[i] * base ** i)`` modulo a prime (Karp and Rabin, 1987). The
fingerprint of a concatenation can be computed from the fingerprints of its two parts, so sequences
can be concatenated without being materialised.
"""

import random
from collections.abc import Iterable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from curvefold.llm.frames import with_running_sums

_DIGIT_BITS = 6


def _fingerprint_struct(length: str, hashes: Iterable[str]) -> Column:
    return F.expr(
        f"named_struct('length', bigint({length}), 'hashes', array({', '.join(hashes)}))"
    )


@dataclass(frozen=True)
class FingerprintMonoid:
    """Operations on fingerprints. Methods take column names. The prime must be below 2 ** 31."""

    n_lanes: int = 3
    prime: int = 2**31 - 1

    @property
    def _lanes(self) -> range:
        return range(self.n_lanes)

    def _shifted(self, hash_expr: str, lane: int, exponent: str) -> str:
        """Return SQL for ``hash * base ** exponent % prime``, using per-digit lookup tables."""
        base = random.Random(lane).randrange(2, self.prime)
        for shift in range(0, self.prime.bit_length(), _DIGIT_BITS):
            powers = (
                f"{pow(base, x << shift, self.prime)}L" for x in range(1 << _DIGIT_BITS)
            )
            digit = f"shiftright(({exponent}) % {self.prime - 1}, {shift}) % {1 << _DIGIT_BITS}"
            hash_expr = f"{hash_expr} * get(array({', '.join(powers)}), int({digit})) % {self.prime}"
        return hash_expr

    @property
    def identity(self) -> Column:
        """The fingerprint of the empty sequence."""
        return _fingerprint_struct("0", ["0L"] * self.n_lanes)

    def of(self, *columns: str) -> Column:
        """Return the fingerprint of a single element made up of the given columns."""
        hashes = (f"xxhash64({lane}, {', '.join(columns)})" for lane in self._lanes)
        return _fingerprint_struct(
            "1", (f"pmod({value}, {self.prime})" for value in hashes)
        )

    def combine(self, left: str, right: str) -> Column:
        """Return the fingerprint of the concatenation of ``left`` and ``right``."""
        shifted = (
            self._shifted(f"{right}.hashes[{i}]", i, f"{left}.length")
            for i in self._lanes
        )
        hashes = (
            f"({left}.hashes[{i}] + {value}) % {self.prime}"
            for i, value in enumerate(shifted)
        )
        return _fingerprint_struct(f"{left}.length + {right}.length", hashes)

    def without_end(self, sequence: str, suffix: str) -> Column:
        """Return the fingerprint of ``sequence`` with ``suffix`` removed from its end."""
        length = f"{sequence}.length - {suffix}.length"
        shifted = (
            self._shifted(f"{suffix}.hashes[{lane}]", lane, length)
            for lane in self._lanes
        )
        hashes = (
            f"pmod({sequence}.hashes[{i}] - {value}, {self.prime})"
            for i, value in enumerate(shifted)
        )
        return _fingerprint_struct(length, hashes)

    def with_products(
        self,
        df: DataFrame,
        keys: Sequence[str],
        position: str,
        element: str,
        max_length: int,
    ) -> DataFrame:
        """Add ``product``, the fingerprint of the prefix from position 1 to the current row."""
        terms = {
            f"_lane_{i}": F.expr(
                self._shifted(f"{element}.hashes[{i}]", i, f"{position} - 1")
            )
            for i in self._lanes
        }
        product = _fingerprint_struct(
            position, (f"{name} % {self.prime}" for name in terms)
        )
        summed = with_running_sums(df, keys, position, terms, max_length)
        return summed.withColumn("product", product).drop(*terms)
