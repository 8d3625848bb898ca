"""Score document quality with a conditional random field that labels each line good or bad."""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from curvefold.functions.columns import named, quoted, unique_column_name
from curvefold.llm import ragged
from curvefold.llm.chain_crf import ChainCrf, fit_chain_crf
from curvefold.llm.frames import with_computed_columns
from curvefold.llm.line_features import FEATURES, LineFeatures, extract_line_features
from curvefold.plans.workspace import ship_package

MIN_SCORE, UNTRAINED_SCORE = 0.7, 0.5

_LINES_PER_EXAMPLE = 4
_EXAMPLES_PER_DOCUMENT = 4


def _split_into_examples(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Split labelled documents into examples with the features of a bounded number of lines."""
    for batch in batches:
        for chunk in ragged.text_slices(batch["text"]):
            lines = extract_line_features(batch["text"][chunk])
            line_index = ragged.segment_positions(lines.per_text)
            starts = np.flatnonzero(line_index % _LINES_PER_EXAMPLE == 0)
            doc_index = ragged.segment_ids(lines.per_text)[starts]
            offsets = np.append(starts, len(line_index)) * len(FEATURES)
            yield pa.record_batch(
                {
                    "draw": batch["draw"][chunk].take(doc_index),
                    "first_line": line_index[starts],
                    "label": batch["label"][chunk].take(doc_index),
                    "features": ragged.to_list_array(
                        lines.features.astype("f4").ravel(), offsets
                    ),
                }
            )


def fit_quality_model(
    documents: DataFrame,
    labels: DataFrame,
    id_column: str = "doc_id",
    text: str = "text",
    label: str = "quality",
    max_documents: int = 4000,
    penalty: float = 1.0,
    seed: int = 1,
) -> ChainCrf:
    """Train a line classifier on documents that ``labels`` marks as good (1) or bad (0).

    Each line inherits its document's label. Examples from different documents are concatenated in
    pairs so that the model sees label transitions; otherwise it would learn that they never occur.

    Labels other than 0 and 1, null IDs and blank texts are ignored. An ID with both labels is
    treated as bad. With no training examples, the model scores every non-blank text 0.5.

    Args:
        max_documents: The maximum number of labelled documents to sample, using a seeded hash. Up
            to four times as many examples, of at most four lines each, are sampled from them. Only
            their features are collected to the driver, at most 240 bytes per example.
        penalty: The L2 regularisation strength.
    """
    ship_package(documents.sparkSession)
    texts = documents.select(named(id_column).alias("id"), named(text).alias("text"))
    sampled_labels = (
        labels.select(
            named(id_column).alias("id"), named(label).try_cast("double").alias("label")
        )
        .filter(F.col("label").isin(0, 1))
        .groupBy("id")
        .agg(F.min("label").cast("int").alias("label"))
        .join(texts.select("id"), "id", "left_semi")
        .withColumn("draw", F.xxhash64(F.lit(seed), "id"))
        .orderBy("draw")
        .limit(max_documents)
    )
    examples = (
        texts.join(F.broadcast(sampled_labels), "id")
        .mapInArrow(
            _split_into_examples,
            "draw BIGINT, first_line BIGINT, label INT, features ARRAY<FLOAT>",
        )
        .orderBy(F.xxhash64("draw", "first_line"), "features")
        .limit(_EXAMPLES_PER_DOCUMENT * max_documents)
        .coalesce(1)
        .toArrow()
    )
    n_lines = ragged.list_lengths(examples["features"]) // len(FEATURES)
    return fit_chain_crf(
        pc.list_flatten(examples["features"])
        .to_numpy()
        .astype(float)
        .reshape(-1, len(FEATURES)),
        np.repeat(examples["label"].to_numpy(), n_lines),
        np.pad(n_lines, (0, len(n_lines) % 2)).reshape(-1, 2).sum(axis=1),
        penalty,
    )


def _compute_document_scores(lines: LineFeatures, marginals: np.ndarray) -> np.ndarray:
    doc_index = ragged.segment_ids(lines.per_text)
    n_documents = len(lines.per_text)
    good_chars = np.bincount(doc_index, marginals * lines.lengths, n_documents)
    return good_chars / np.maximum(
        np.bincount(doc_index, lines.lengths, n_documents), 1
    )


def score_quality(
    documents: DataFrame, model: ChainCrf, text: str = "text", score: str = "score"
) -> DataFrame:
    """Add a quality score from 0 to 1: the expected fraction of characters in good lines.

    All lines are scored, regardless of count or length. A null, empty or blank text scores 0.
    Duplicate rows get the same score, and empty input gives empty output. No shuffle is needed.
    Other columns are preserved, but an existing score column is overwritten.
    """

    def score_batch(texts: pa.Array) -> list[np.ndarray]:
        lines = extract_line_features(texts)
        return [
            _compute_document_scores(
                lines, model.marginals(lines.features, lines.per_text)
            )
        ]

    return with_computed_columns(
        documents, text, score_batch, f"{quoted(score)} DOUBLE"
    )


def label_lines(documents: DataFrame, model: ChainCrf, text: str = "text") -> DataFrame:
    """Add ``score`` as in ``score_quality``, and per-line predictions in ``lines``.

    Each non-blank line has its zero-based line number, its visible character count, the
    probability that it is good, and its label: good if that probability is at least 0.5.
    """

    def label_batch(texts: pa.Array) -> list:
        lines = extract_line_features(texts)
        marginals = model.marginals(lines.features, lines.per_text)
        predictions = pa.StructArray.from_arrays(
            [lines.numbers, lines.lengths, marginals, marginals >= 0.5],
            ["line_no", "n_visible", "p_good", "good"],
        )
        per_document = ragged.to_list_array(
            predictions, ragged.lengths_to_offsets(lines.per_text)
        )
        return [_compute_document_scores(lines, marginals), per_document]

    line_schema = (
        "STRUCT<line_no: BIGINT, n_visible: BIGINT, p_good: DOUBLE, good: BOOLEAN>"
    )
    return with_computed_columns(
        documents, text, label_batch, f"score DOUBLE, lines ARRAY<{line_schema}>"
    )


def filter_by_quality(
    documents: DataFrame,
    model: ChainCrf,
    min_score: float = MIN_SCORE,
    text: str = "text",
) -> DataFrame:
    """Return the documents that score at least ``min_score``, with their columns unchanged."""
    score = unique_column_name(documents, "_score")
    return (
        score_quality(documents, model, text, score)
        .filter(F.col(score) >= min_score)
        .drop(score)
    )
