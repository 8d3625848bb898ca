"""Language identification using multinomial naive Bayes over hashed character n-grams."""

from collections import defaultdict
from collections.abc import Collection, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from curvefold.functions.columns import named, quoted, unique_column_name
from curvefold.llm.characters import SPACE, to_code_points, folded_letters
from curvefold.llm.frames import with_computed_columns
from curvefold.llm.ragged import to_binary_array, wrap_texts, text_slices
from curvefold.plans import limits
from curvefold.plans.workspace import ship_package

UNDETERMINED = "und"

# 2^32 divided by the golden ratio, the usual multiplier for multiplicative hashing.
_HASH_MULTIPLIER = np.uint32(0x9E3779B1)

# Cap on log-odds to avoid overflow. Larger values are effectively certain anyway.
_MAX_LOG_ODDS = 500.0


def _normalise_texts(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return lower-case letter code points with one space around each word, and text offsets."""
    code_points, offsets = to_code_points(
        wrap_texts(to_binary_array(texts), b" ", b" ")
    )
    folded = folded_letters().take(code_points)
    is_space = folded == SPACE
    is_extra_space = is_space & np.roll(is_space, 1)
    is_extra_space[offsets[:-1]] = False
    return folded[~is_extra_space], offsets - np.searchsorted(
        np.flatnonzero(is_extra_space), offsets
    )


@dataclass(frozen=True)
class NgramHashing:
    """Hashes n-grams of 1 to ``max_order`` characters into ``2 ** bits`` buckets."""

    max_order: int = 4
    bits: int = 17

    @property
    def n_buckets(self) -> int:
        return 1 << self.bits

    def buckets(self, letters: np.ndarray, offsets: np.ndarray) -> Iterator[np.ndarray]:
        """Yield, for each n-gram order, the bucket of the n-gram starting at each position.

        Together with the offsets, each array forms a sparse text-by-bucket count matrix in CSR
        format. N-grams that run past the end of their text go to the sentinel bucket ``n_buckets``.
        """
        padded = np.concatenate([letters, np.zeros(self.max_order, np.uint32)])
        hashes = np.zeros(len(letters), np.uint32)
        out_of_bounds = np.zeros(0, np.int64)
        for shift in range(self.max_order):
            hashes ^= hashes >> 15
            hashes += padded[shift : shift + len(letters)]
            hashes *= _HASH_MULTIPLIER
            buckets = (hashes >> (32 - self.bits)).astype(np.intp)
            buckets[out_of_bounds] = self.n_buckets
            yield buckets
            out_of_bounds = np.append(
                out_of_bounds, np.maximum(offsets[1:] - shift - 1, offsets[:-1])
            )

    def counts(self, texts: pa.Array) -> np.ndarray:
        """Return the n-gram count per bucket, summed over all texts."""
        total = np.zeros(self.n_buckets + 1, np.int64)
        for text_slice in text_slices(texts):
            for buckets in self.buckets(*_normalise_texts(texts[text_slice])):
                total += np.bincount(buckets, minlength=len(total))
        return total[:-1]


@dataclass(frozen=True, eq=False)
class LanguageModel:
    """Language log-priors and a language-by-bucket matrix of n-gram log-probabilities."""

    hashing: NgramHashing
    languages: tuple[str, ...]
    log_priors: np.ndarray
    log_probabilities: np.ndarray

    def predict(
        self, texts: pa.Array, unknown_odds: float = 0.0
    ) -> tuple[pa.Array, np.ndarray]:
        """Return each text's most probable known language and its posterior probability."""
        if not self.languages:
            return pa.repeat(UNDETERMINED, len(texts)), np.zeros(len(texts))
        letters, offsets = _normalise_texts(texts)
        log_joint = np.repeat(self.log_priors[:, None], len(texts), axis=1)
        for buckets in self.hashing.buckets(letters, offsets):
            for totals, weights in zip(log_joint, self.log_probabilities):
                totals += np.add.reduceat(
                    weights.take(buckets), offsets[:-1], dtype=np.float64
                )
        has_letter = np.diff(offsets) > 1
        best_index = np.where(has_letter, log_joint.argmax(axis=0), len(self.languages))
        normaliser = np.exp(log_joint - (max_log_joint := log_joint.max(axis=0))).sum(
            axis=0
        )
        if unknown_odds:
            ngram_counts = np.diff(offsets)[:, None] - np.arange(self.hashing.max_order)
            log_uniform = -np.log(self.hashing.n_buckets) * np.maximum(
                ngram_counts, 0
            ).sum(axis=1)
            normaliser += unknown_odds * np.exp(
                np.minimum(log_uniform - max_log_joint, _MAX_LOG_ODDS)
            )
        posterior = 1 / normaliser
        return (
            pa.array([*self.languages, UNDETERMINED]).take(best_index),
            posterior * has_letter,
        )


def _count_ngrams(
    labelled_df: DataFrame, languages: list[str], hashing: NgramHashing
) -> np.ndarray:
    """Return the language-by-bucket count matrix for a (text, lang) DataFrame.

    Counts are pre-aggregated per partition, so each task emits its totals only once.
    """

    def count_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        totals = defaultdict(int)
        for batch in batches:
            for language in batch["lang"].unique():
                texts = batch["text"].filter(pc.equal(batch["lang"], language))
                totals[language.as_py()] += hashing.counts(texts)
        for language, counts in totals.items():
            nonzero_buckets = np.flatnonzero(counts)
            flat_indices = (
                languages.index(language) * hashing.n_buckets + nonzero_buckets
            )
            yield pa.record_batch({"cell": flat_indices, "n": counts[nonzero_buckets]})

    ship_package(labelled_df.sparkSession)
    partial_counts_df = labelled_df.mapInArrow(count_partition, "cell BIGINT, n BIGINT")
    total_counts = (
        partial_counts_df.groupBy("cell").agg(F.sum("n").alias("n")).toArrow()
    )
    matrix = np.zeros((len(languages), hashing.n_buckets))
    matrix.flat[total_counts["cell"].to_numpy()] = total_counts["n"].to_numpy()
    return matrix


def fit_language_model(
    documents: DataFrame,
    text_column: str = "text",
    language_column: str = "lang",
    hashing: NgramHashing = NgramHashing(),
    smoothing: float = 0.01,
) -> LanguageModel:
    """Fit a naive Bayes model on the n-gram counts of all labelled texts, without truncation.

    Rows with a null text or language are ignored, and duplicate rows are counted each time. Empty
    input produces a model with no languages.

    Args:
        smoothing: The fraction of each language's probability mass spread uniformly over all
            buckets. Unlike a fixed pseudo-count, this penalises an unseen n-gram equally for
            high- and low-resource languages.

    Raises:
        ValueError: If the matrix would exceed the session's broadcast limit, which allows 128
            languages with the defaults. This is checked before any n-grams are counted.
    """
    labelled_df = documents.select(
        named(text_column).alias("text"),
        named(language_column).cast("string").alias("lang"),
    ).dropna()
    max_languages = limits.broadcast_bytes(documents.sparkSession) // (
        4 * hashing.n_buckets
    )
    doc_counts = dict(
        labelled_df.groupBy("lang").count().limit(max_languages + 1).collect()
    )
    if len(doc_counts) > max_languages:
        raise ValueError(
            f"Over {max_languages} languages: use fewer bits or raise {limits.BROADCAST_BYTES_KEY}"
        )
    languages = sorted(doc_counts)
    counts = _count_ngrams(labelled_df, languages, hashing)
    frequencies = counts / counts.sum(axis=1, keepdims=True)
    log_probabilities = np.log(
        (1 - smoothing) * frequencies + smoothing / hashing.n_buckets
    )
    return LanguageModel(
        hashing,
        tuple(languages),
        np.log(
            [doc_counts[language] / sum(doc_counts.values()) for language in languages]
        ),
        np.pad(log_probabilities, [(0, 0), (0, 1)]).astype(np.float32),
    )


def identify_language(
    documents: DataFrame,
    model: LanguageModel,
    text_column: str = "text",
    prediction_column: str = "lang_pred",
    score_column: str = "score",
    unknown_odds: float = 0.0,
) -> DataFrame:
    """Add columns for the predicted language and its posterior probability, without a shuffle.

    Texts are not truncated. Null texts and texts with no letters get 'und' with score 0, as do all
    texts if the model has no languages. Ties go to the language whose name sorts first. Duplicate
    rows get the same score, and empty input gives empty output. Existing columns are preserved
    unless they share a name with an output column, in which case they are replaced.

    Args:
        unknown_odds: The prior odds of an unseen language, modelled as a uniform distribution over
            n-grams. It is never predicted, but takes part of the posterior mass. Without it, a
            text in an unseen script scores near 1 for the closest known language.
    """
    broadcast_model = documents.sparkSession.sparkContext.broadcast(model)
    ddl = f"{quoted(prediction_column)} STRING, {quoted(score_column)} DOUBLE"

    def predict_batch(texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
        return broadcast_model.value.predict(texts, unknown_odds)

    return with_computed_columns(documents, text_column, predict_batch, ddl)


def filter_by_language(
    documents: DataFrame,
    model: LanguageModel,
    languages: Collection[str] | None = None,
    min_score: float = 0.65,
    text_column: str = "text",
    unknown_odds: float = 0.01,
) -> DataFrame:
    """Keep documents predicted to be in one of ``languages`` with at least ``min_score``.

    ``languages`` defaults to all languages in the model, and rows are returned unchanged. Texts in
    an unseen script are dropped; see ``identify_language``. An unseen language with spelling
    similar to a known one may be misclassified as that language.
    """
    prediction_column = unique_column_name(documents, "_language")
    score_column = unique_column_name(documents, "_score")
    is_target_language = F.col(prediction_column).isin(
        *(model.languages if languages is None else languages)
    )
    predictions_df = identify_language(
        documents, model, text_column, prediction_column, score_column, unknown_odds
    )
    return predictions_df.filter(
        is_target_language & (F.col(score_column) >= min_score)
    ).drop(prediction_column, score_column)
