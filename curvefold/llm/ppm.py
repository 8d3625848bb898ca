"""Text scoring with prediction by partial matching (PPM; Cleary and Witten, 1984; Moffat, 1990).

Each byte is coded in the longest context present in the trie. If it was never seen in that context,
an *escape* is coded and the model backs off to the next shorter context, *excluding* the symbols
already predicted. After escaping from the empty context, all remaining bytes are equally likely.
The per-symbol code lengths sum to the text's code length, which is its negative log probability.

A *gram* is a context plus the next symbol, packed into an integer with the oldest byte least
significant, so that a right shift gives the parent node. Training uses update exclusion: a context
counts a symbol only if the longer context had not seen it yet. That count equals the number of
distinct longer grams regardless of text order, so the highest-order counts determine the trie.

The trie is partitioned at depth two. The at most 257 nodes above it are sent to every task. Each
subtree below is sharded by its two context bytes, so a gram's escapes are all computed in one shard.
"""

from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from functools import cached_property
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from curvefold.functions.columns import quoted
from curvefold.llm import ragged
from curvefold.llm.adaptive_trie import adaptive_log_probabilities
from curvefold.llm.count_models import CountModel, update_counts, count_keys
from curvefold.llm.frames import with_computed_columns

# This byte never occurs in UTF-8. It pads the initial context and serves as the end-of-text symbol.
BOUNDARY = b"\xff"

_SHARD_DEPTH, _MAX_ORDER = 2, 6


class EscapeMethod(NamedTuple):
    """The discount on each distinct symbol's count, and the weight it adds to the escape count."""

    discount: float
    weight: float


# The escape estimators of Moffat (1990) and Howard (1993).
METHOD_C = EscapeMethod(0.0, 1.0)
METHOD_D = EscapeMethod(0.5, 0.5)


def _low_bytes(grams: np.ndarray, n_bytes: int) -> np.ndarray:
    return grams & ((1 << 8 * n_bytes) - 1)


def _lookup_values(
    keys: np.ndarray, values: np.ndarray, query_keys: np.ndarray
) -> np.ndarray:
    """Look up the values of ``query_keys`` in the sorted ``keys``, returning 0 for missing keys."""
    indices = np.searchsorted(keys, query_keys)
    return np.append(values, 0)[indices] * (np.append(keys, -1)[indices] == query_keys)


@dataclass(frozen=True)
class _Level:
    """The trie nodes with contexts of ``order`` bytes, stored as sorted grams."""

    order: int
    grams: np.ndarray
    counts: np.ndarray
    escape: EscapeMethod

    @cached_property
    def _nodes(self) -> tuple[np.ndarray, np.ndarray]:
        return np.unique(_low_bytes(self.grams, self.order), return_inverse=True)

    def down_to(self, order: int) -> Iterator["_Level"]:
        """Yield this level and lower orders down to ``order``, deriving counts by update exclusion."""
        yield self
        if self.order > order:
            parent_grams_and_counts = np.unique(self.grams >> 8, return_counts=True)
            yield from _Level(
                self.order - 1, *parent_grams_and_counts, self.escape
            ).down_to(order)

    def shortened(self, grams: np.ndarray, order: int) -> np.ndarray:
        """Truncate grams of a higher ``order`` to this level's order by dropping the oldest bytes."""
        return grams >> 8 * (order - self.order)

    def weights(self, grams: np.ndarray) -> np.ndarray:
        """Return the discounted count of each gram's symbol in its context, or 0 if unseen."""
        return _lookup_values(self.grams, self.counts - self.escape.discount, grams)

    def node_sums(
        self, gram_values: np.ndarray | float, grams: np.ndarray
    ) -> np.ndarray:
        """Sum ``gram_values`` by context and return each gram's context total, or 0 if unseen."""
        contexts, context_indices = self._nodes
        sums = np.bincount(
            context_indices,
            np.broadcast_to(gram_values, context_indices.shape),
            len(contexts),
        )
        return _lookup_values(contexts, sums, _low_bytes(grams, self.order))


# The order -1 model: every byte has a count of one and there is no escape.
_UNIFORM_LEVEL = _Level(0, np.arange(256), np.ones(256), EscapeMethod(0.0, 0.0))


def _compute_log_probabilities(
    levels: Sequence[_Level], grams: np.ndarray
) -> np.ndarray:
    """Return the log10 probability of each gram's symbol, including any preceding escapes."""
    log_probabilities = np.zeros(len(grams))
    pending = np.arange(len(grams))
    excluded_weight = 0.0
    for level, parent in pairwise([*levels, _UNIFORM_LEVEL, _UNIFORM_LEVEL]):
        level_grams = level.shortened(grams[pending], levels[0].order)
        weight = level.weights(level_grams)
        escape_weight = level.node_sums(level.escape.weight, level_grams)
        total_weight = (
            level.node_sums(level.weights(level.grams), level_grams)
            - excluded_weight
            + escape_weight
        )
        coded_weight = np.where(weight > 0, weight, escape_weight)
        has_node = total_weight > 0
        log_probabilities[pending[has_node]] += np.log10(
            coded_weight[has_node] / total_weight[has_node]
        )

        # A node's symbols are a superset of its descendants', so excluding them is sufficient.
        parent_weights = parent.weights(parent.shortened(level.grams, level.order))
        pending = pending[weight == 0]
        excluded_weight = level.node_sums(parent_weights, level_grams[weight == 0])
    return log_probabilities


def _aggregate_by_text(
    log_probabilities: np.ndarray, offsets: np.ndarray
) -> list[np.ndarray]:
    """Return each text's log10 probability and its code length in bits per symbol."""
    scores = np.add.reduceat(log_probabilities, offsets[:-1])
    return [scores, -np.log2(10) * scores / np.diff(offsets)]


@dataclass(frozen=True)
class _NGrams:
    """Extracts one gram per byte of a text, plus one for the end-of-text symbol."""

    order: int
    normalise: bool
    key_type = "BIGINT"

    def _padded(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        if self.normalise:
            texts = pc.ascii_trim_whitespace(pc.ascii_lower(texts))
        padded = ragged.wrap_texts(
            ragged.to_binary_array(texts), BOUNDARY * self.order, BOUNDARY
        )
        data, offsets = ragged.flatten_bytes(padded)
        if not self.normalise:
            return data, offsets
        data = np.where(data - np.uint8(9) <= 4, np.uint8(32), data)
        extra_spaces = np.flatnonzero((data[:-1] == 32) & (data[1:] == 32))
        return np.delete(data, extra_spaces), offsets - np.searchsorted(
            extra_spaces, offsets
        )

    def keys(self, texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
        data, offsets = self._padded(texts)
        byte_windows = np.ndarray(
            len(data), "<i8", np.append(data, np.zeros(8, np.uint8)), 0, (1,)
        )
        is_within_text = np.ones(len(data), bool)
        is_within_text[offsets[1:, None] - np.arange(1, self.order + 1)] = False
        grams = _low_bytes(byte_windows, self.order + 1)[is_within_text]
        return pa.array(grams), offsets - self.order * np.arange(len(offsets))

    def routes(self, keys: pa.Array) -> np.ndarray:
        contexts = _low_bytes(keys.to_numpy(), self.order)
        return ragged.mix64(
            (contexts >> 8 * (self.order - _SHARD_DEPTH)).view(np.uint64)
        )


@dataclass(frozen=True)
class _TrieCoder:
    """Scores grams using a shard's subtrees and ``top``, the deepest level shared by all shards."""

    order: int
    top: _Level
    columns: dict[str, str]

    def evaluate(
        self, model_keys: pa.Array, counts: np.ndarray, query_keys: pa.Array
    ) -> np.ndarray:
        grams = model_keys.to_numpy()
        sort_indices = np.argsort(grams)
        deepest_level = _Level(
            self.order, grams[sort_indices], counts[sort_indices], self.top.escape
        )
        levels = [*deepest_level.down_to(_SHARD_DEPTH), *self.top.down_to(0)]
        return _compute_log_probabilities(levels, query_keys.to_numpy())

    def summarise(self, values: np.ndarray, offsets: np.ndarray) -> list[np.ndarray]:
        return _aggregate_by_text(values, offsets)


@dataclass(frozen=True)
class PpmConfig:
    """Settings for a PPM model, either pretrained for ``score_texts`` or adaptive within a text.

    Attributes:
        order: The maximum context length in bytes, from 2 to 6.
        normalise: Whether to lowercase ASCII letters and trim and collapse whitespace.
        score: The output column for a text's log10 probability, including the end-of-text symbol.
        bits: The output column for its code length in bits per symbol.
    """

    order: int = 4
    escape: EscapeMethod = METHOD_D
    normalise: bool = True
    score: str = "score"
    bits: str = "bits_per_byte"

    def __post_init__(self) -> None:
        if not _SHARD_DEPTH <= self.order <= _MAX_ORDER:
            raise ValueError(f"The order must be from {_SHARD_DEPTH} to {_MAX_ORDER}")

    @property
    def _grams(self) -> _NGrams:
        return _NGrams(self.order, self.normalise)

    def fit(self, documents: DataFrame, text_column: str = "text") -> CountModel:
        """Train a model on every byte of every text. No other column is read.

        A null text is treated as empty and contributes only an end-of-text symbol. Duplicate rows
        are each counted. An empty table gives every byte and end-of-text a probability of 1/256.
        """
        return self.from_counts(count_keys(documents, self._grams, text_column))

    def update(
        self,
        model: CountModel,
        added_df: DataFrame | None = None,
        removed_df: DataFrame | None = None,
        text_column: str = "text",
    ) -> CountModel:
        """Update a model incrementally, matching a full refit exactly while reading only the changes.

        Texts are counted as in ``fit``: in full, with null as empty, and once per row. An empty
        table is a no-op, and no other column is read. The input model is not modified.

        Raises:
            ValueError: If the model's order or normalisation differs, or a count would be negative.
        """
        if model.keying != self._grams:
            raise ValueError("The model was fitted with another order or reading")
        return self.from_counts(update_counts(model, added_df, removed_df, text_column))

    def from_counts(self, counts: DataFrame) -> CountModel:
        """Build a model from ``counts`` saved by a fit with the same order and normalisation."""
        shift = 8 * (self.order - _SHARD_DEPTH)
        root_counts = counts.groupBy(F.shiftright("key", shift).alias("gram")).count()
        # Safe to collect: one row per byte pair, so at most 65,536 rows.
        grouped_by_pair = root_counts.groupBy(F.shiftright("gram", 8).alias("pair"))
        pair_counts = (
            grouped_by_pair.agg(F.count("*"), F.sum("count")).toArrow().sort_by("pair")
        )
        grams, continuation_counts, n_keys = (
            column.to_numpy() for column in pair_counts.columns
        )
        level = _Level(_SHARD_DEPTH - 1, grams, continuation_counts, self.escape)
        coder = _TrieCoder(
            self.order, level, dict.fromkeys((self.score, self.bits), "DOUBLE")
        )
        return CountModel(counts, int(n_keys.sum()), self._grams, coder)

    def score_adaptively(
        self, documents: DataFrame, text_column: str = "text"
    ) -> DataFrame:
        """Add ``score`` and ``bits`` columns, predicting each byte from earlier bytes of its text.

        This needs no training corpus and no shuffle, and measures how repetitive a text is: loops
        and templated text take few bits, and noise takes many. Texts are never truncated. A null
        text is treated as empty, and its end-of-text symbol takes 8 bits. Duplicate rows get the
        same scores, and an empty table gives an empty result. Other columns are preserved, except
        that any with the same name as an output column is overwritten.
        """

        def score_batch(texts: pa.Array) -> list[np.ndarray]:
            grams, offsets = self._grams.keys(texts)
            log_probabilities = adaptive_log_probabilities(
                grams.to_numpy(), offsets, self.order, *self.escape
            )
            return _aggregate_by_text(log_probabilities, offsets)

        ddl = f"{quoted(self.score)} DOUBLE, {quoted(self.bits)} DOUBLE"
        return with_computed_columns(documents, text_column, score_batch, ddl)
