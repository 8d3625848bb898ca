"""Ranked lexical search: exact integer BM25, implemented as inner-product search over ball trees.

Documents are vectors of saturated term frequencies, and queries are vectors of term weights.
Queries are processed in blocks. For each block, a single pass projects the documents onto the
block's vocabulary, which also yields the corpus statistics. Each task then builds a ball tree for
one document shard at a time while maintaining a running top-k. Only those matches are shuffled,
not the documents.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial, reduce
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from curvefold.functions.columns import named
from curvefold.llm import ragged
from curvefold.llm.ball_tree import BallTree, TopKMatches, SparseVectors
from curvefold.llm.frames import deduplicate_by_id, with_computed_columns
from curvefold.plans.bounded import collect_in_parts, create_local_table, reduce_batches
from curvefold.plans.skew import estimate_row_bytes, repartition_small_scan
from curvefold.plans.workspace import checkpointed

_MATCHES_SCHEMA = "query_id BIGINT, id BIGINT, score BIGINT"

# Lower-cases A-Z and maps non-alphanumeric ASCII characters to spaces.
_TERM_TRANSLATION_TABLE = bytes(
    x if x > 127 or chr(x).isalnum() else 32 for x in range(256)
).lower()

# Bound memory use: a search step stores a few values per (query, ball) pair and per query term.
_QUERIES_AT_ONCE = 512
_QUERY_TERMS_AT_ONCE = 1 << 15
_POSTINGS_PER_SHARD = 1 << 20


def _tokenize(texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """Return the flattened terms of all texts and the index of each term's source text."""
    data, offsets = ragged.flatten_bytes(ragged.to_binary_array(texts))
    normalised = np.frombuffer(
        data.tobytes().translate(_TERM_TRANSLATION_TABLE), np.uint8
    )
    tokens = pc.ascii_split_whitespace(
        ragged.unflatten_bytes(normalised, offsets).view(pa.large_string())
    )
    is_term = pc.binary_length(tokens.flatten()).to_numpy() > 0
    return (
        tokens.flatten().filter(is_term),
        ragged.segment_ids(ragged.list_lengths(tokens))[is_term],
    )


def _count_terms(
    texts: pa.Array, vocabulary: pa.Array
) -> tuple[np.ndarray, SparseVectors]:
    """Return each text's total term count and its term frequencies over the vocabulary."""
    terms, text_indices = _tokenize(texts)
    term_ids = pc.index_in(terms, vocabulary).fill_null(-1).to_numpy()
    stride = len(vocabulary) + 1
    flat_indices, counts = np.unique(
        (text_indices * stride + term_ids)[term_ids >= 0], return_counts=True
    )
    lengths = np.bincount(flat_indices // stride, minlength=len(texts))
    return np.bincount(text_indices, minlength=len(texts)), SparseVectors(
        lengths, flat_indices % stride, counts
    )


class _Statistics(NamedTuple):
    """Count, total length and per-term document frequencies of documents with at least one term."""

    n_documents: int
    n_terms: int
    frequencies: np.ndarray

    @classmethod
    def of(
        cls, term_counts_df: DataFrame, vocabulary_size: int
    ) -> "_Statistics | None":
        def summarise(batch: pa.RecordBatch) -> _Statistics:
            lengths = batch["length"].to_numpy()
            frequencies = np.bincount(
                batch["terms"].flatten().to_numpy(), minlength=vocabulary_size
            )
            return cls(int(np.count_nonzero(lengths)), int(lengths.sum()), frequencies)

        def merge(left: _Statistics, right: _Statistics) -> _Statistics:
            return cls(*(a + b for a, b in zip(left, right)))

        return reduce_batches(
            term_counts_df.select("length", "terms"), summarise, merge
        )

    @property
    def weights(self) -> np.ndarray:
        idf = np.log((2 * self.n_documents + 2) / (2 * self.frequencies + 1))
        return np.floor(1000 * idf).astype(np.int64)


def _prepare_texts(df: DataFrame, id_column: str, text_column: str) -> DataFrame:
    texts_df = df.select(named(id_column).cast("bigint"), named(text_column)).toDF(
        "id", "text"
    )
    return deduplicate_by_id(texts_df, "id", "text")


@dataclass(frozen=True)
class LexicalSearch:
    """Configurable top-k BM25 search.

    A term is a run of ASCII letters, digits and non-ASCII characters, with A-Z lower-cased. Let N
    be the number of documents with at least one term and L their total term count. A term with
    document frequency df has weight ``w = floor(1000 * ln((2N + 2) / (2df + 1)))``. A document of
    n terms has length norm ``m = 100 - B + (B * n * N) div L``. Each query term, including repeats,
    with term frequency tf in the document adds ``w * ((10**9 * tf) div (1000 * tf + K * m))`` to
    the document's score.

    Attributes:
        saturation_tenths: K, the BM25 parameter k1 multiplied by 10.
        length_percent: B, the BM25 parameter b multiplied by 100.
        leaf_size: Maximum number of documents per tree leaf; at least 2.
        shard_rows: Maximum number of documents per tree.

    Only the first two settings affect the result.
    """

    saturation_tenths: int = 8
    length_percent: int = 75
    leaf_size: int = 8
    shard_rows: int = 4096

    def __post_init__(self) -> None:
        if self.saturation_tenths < 0 or not 0 <= self.length_percent <= 100:
            raise ValueError(
                "The saturation must not be negative, and the percentage 0 to 100"
            )
        if self.leaf_size < 2:
            raise ValueError("A leaf must have room for two documents")

    def search(
        self,
        documents: DataFrame,
        queries: DataFrame,
        k: int = 10,
        id_column: str = "doc_id",
        text_column: str = "text",
        query_id: str = "query_id",
        query_text_column: str = "text",
    ) -> DataFrame:
        """Return the top ``k`` documents per query as (query_id, rank, id, score), ranked from 1.

        Only positive scores are returned, so a query may have fewer than ``k`` matches or none.
        Ties are broken by ascending document id. Texts are not truncated, and null or empty texts
        have no terms. Ids must be integers. In both inputs, rows with a null id are dropped and
        the rest are deduplicated by id, keeping the maximum text. If either input is empty, so is
        the result. Other columns are neither read nor returned, regardless of their names.
        """
        if k < 1:
            raise ValueError("At least one match must be asked for")
        texts_df = repartition_small_scan(
            _prepare_texts(documents, id_column, text_column), ["id"]
        )
        queries_df = _prepare_texts(queries, query_id, query_text_column)
        max_row_bytes = (
            queries_df.agg(F.max(estimate_row_bytes(queries_df.schema))).first()[0] or 1
        )
        match_dfs = (
            self._matches(texts_df, block, k)
            for block in collect_in_parts(queries_df, max_row_bytes)
        )
        window = Window.partitionBy("query_id").orderBy(F.desc("score"), "id")
        ranked_df = reduce(DataFrame.union, match_dfs).withColumn(
            "rank", F.row_number().over(window)
        )
        return ranked_df.filter(F.col("rank") <= k).select(
            "query_id", "rank", "id", "score"
        )

    def _vectors(self, shard: pa.Table, statistics: _Statistics) -> SparseVectors:
        sizes = ragged.list_lengths(shard["terms"])
        terms, counts = (
            pc.list_flatten(shard[x]).to_numpy() for x in ("terms", "counts")
        )
        # Use Python ints: on a very large corpus this product overflows int64, though the norm fits.
        scaled_lengths = (
            shard["length"].to_numpy().astype(object) * statistics.n_documents
        )
        norms = (
            100
            - self.length_percent
            + self.length_percent * scaled_lengths // statistics.n_terms
        )
        saturation = np.repeat(self.saturation_tenths * norms.astype(np.int64), sizes)
        counts = counts.astype(np.int64)
        return SparseVectors(
            sizes, terms, 10**9 * counts // (1000 * counts + saturation)
        )

    def _trees(
        self, batches: Iterator[pa.RecordBatch], corpus_stats: _Statistics
    ) -> Iterator[BallTree]:
        min_weight = max(1, _POSTINGS_PER_SHARD // self.shard_rows)
        for rows in ragged.coalesce_batches(batches, self.shard_rows):
            weights = np.maximum(ragged.list_lengths(rows["terms"]), min_weight)
            for shard in (
                rows[row_slice]
                for row_slice in ragged.bounded_slices(weights, _POSTINGS_PER_SHARD)
            ):
                ids = shard["id"].to_numpy()
                vectors = self._vectors(shard, corpus_stats)
                yield BallTree(
                    ids, vectors, len(corpus_stats.frequencies), self.leaf_size
                )

    def _matches(self, texts_df: DataFrame, query_block: pa.Table, k: int) -> DataFrame:
        """Return the per-partition top ``k`` matches for each query in the block."""
        spark = texts_df.sparkSession
        query_texts = query_block["text"].combine_chunks()
        vocabulary = pc.unique(_tokenize(query_texts)[0])
        if not len(vocabulary):
            return create_local_table(spark, [], _MATCHES_SCHEMA)
        broadcast_vocabulary = spark.sparkContext.broadcast(vocabulary)
        # The vocabulary is rehashed for every slice, so slices should be at least as large as it.
        slice_texts = partial(
            ragged.text_slices, limit=max(ragged.SLICE_BYTES, vocabulary.nbytes)
        )

        def count_batch_terms(texts: pa.Array) -> list:
            lengths, (sizes, *terms_and_counts) = _count_terms(
                texts, broadcast_vocabulary.value
            )
            offsets = ragged.lengths_to_offsets(sizes)
            return [
                lengths,
                *(
                    ragged.to_list_array(x.astype(np.int32), offsets)
                    for x in terms_and_counts
                ),
            ]

        ddl = "length BIGINT, terms ARRAY<INT>, counts ARRAY<INT>"
        term_counts_df = checkpointed(
            with_computed_columns(
                texts_df, "text", count_batch_terms, ddl, slice_texts
            ).drop("text")
        )
        if (statistics := _Statistics.of(term_counts_df, len(vocabulary))) is None:
            return create_local_table(spark, [], _MATCHES_SCHEMA)
        sizes, terms, counts = _count_terms(query_texts, vocabulary)[1]
        vectors = SparseVectors(sizes, terms, counts * statistics.weights[terms])
        broadcast_queries = spark.sparkContext.broadcast(
            (query_block["id"].to_numpy(), vectors, statistics)
        )

        def search_partition(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            query_ids, queries, corpus_stats = broadcast_queries.value
            weights = np.maximum(
                queries.lengths, _QUERY_TERMS_AT_ONCE // _QUERIES_AT_ONCE
            )
            query_groups = [
                (
                    query_ids[rows],
                    queries.part(rows),
                    TopKMatches(rows.stop - rows.start, k),
                )
                for rows in ragged.bounded_slices(weights, _QUERY_TERMS_AT_ONCE)
            ]
            for tree in self._trees(batches, corpus_stats):
                for _, query_vectors, top_k in query_groups:
                    tree.search(query_vectors, top_k)
            for ids, _, top_k in query_groups:
                columns = [ids[top_k.queries], top_k.ids, top_k.scores]
                yield pa.record_batch(columns, ["query_id", "id", "score"])

        return term_counts_df.filter("size(terms) > 0").mapInArrow(
            search_partition, _MATCHES_SCHEMA
        )
