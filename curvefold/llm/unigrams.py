"""Unigram model with Laplace (add-one) smoothing, used as a baseline for language model scores."""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from curvefold.llm import ragged
from curvefold.llm.count_models import CountModel, count_keys


class _WordSequence:
    """Splits each text into words and appends an empty string as the end-of-text token."""

    key_type = "STRING"

    def keys(self, texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
        trimmed = pc.ascii_trim_whitespace(
            pc.ascii_lower(texts.cast(pa.string()).fill_null(""))
        )
        separator = pc.if_else(pc.equal(trimmed, ""), "", " ")
        words = pc.ascii_split_whitespace(
            pc.binary_join_element_wise(trimmed, "", separator)
        )
        return words.flatten(), ragged.lengths_to_offsets(ragged.list_lengths(words))

    def routes(self, keys: pa.Array) -> np.ndarray:
        data, offsets = ragged.flatten_bytes(
            ragged.wrap_texts(ragged.to_binary_array(keys), b"", b" ")
        )
        return ragged.hash_spans(data, offsets[:-1], offsets[1:])


@dataclass(frozen=True)
class _LaplaceScorer:
    n_tokens: int
    n_distinct: int
    columns: dict[str, str]

    def evaluate(
        self, vocab: pa.Array, counts: np.ndarray, query_keys: pa.Array
    ) -> np.ndarray:
        return np.append(counts, 0.0)[
            pc.index_in(query_keys, vocab).fill_null(-1).to_numpy()
        ]

    def summarise(self, counts: np.ndarray, offsets: np.ndarray) -> list[np.ndarray]:
        log_probabilities = np.log10(
            (counts + 1) / (self.n_tokens + self.n_distinct + 1)
        )
        return [
            np.diff(offsets),
            ragged.segment_sums(counts > 0, offsets),
            np.full(len(offsets) - 1, self.n_tokens),
            np.add.reduceat(log_probabilities, offsets[:-1]),
        ]


def fit_unigrams(
    documents: DataFrame, text: str = "text", score: str = "base_score"
) -> CountModel:
    """Fit a unigram model on the full text of every document, for use with ``score_texts``.

    Texts are ASCII-lowercased, split on ASCII whitespace and terminated with an end-of-text token.
    Null or empty texts contain only that token, and duplicate rows are counted each time. With N
    training tokens and a vocabulary of size V, a token seen c times has probability
    (c + 1) / (N + V + 1), which is 1 if the training data is empty.

    Scoring outputs n_tokens, n_known (tokens with c > 0), train_tokens (N) and the text's log10
    probability in the column named by ``score``.
    """
    counts_df = count_keys(documents, _WordSequence(), text)
    n_distinct, n_tokens = counts_df.agg(F.count("*"), F.sum("n")).first()
    columns = dict.fromkeys(("n_tokens", "n_known", "train_tokens"), "BIGINT") | {
        score: "DOUBLE"
    }
    return CountModel(
        counts_df,
        n_distinct,
        _WordSequence(),
        _LaplaceScorer(n_tokens or 0, n_distinct, columns),
    )
