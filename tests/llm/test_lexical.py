import math
import random
import re
from collections import Counter

import numpy as np
import pytest

from curvefold.llm import jobs, jobs_sql
from curvefold.llm.ball_tree import BallTree, TopKMatches, SparseVectors
from curvefold.llm.lexical import LexicalSearch
from curvefold.plans import limits
from tests.llm.support import table
from tests.support import (
    assert_same_table,
    get_physical_plan,
    run_sql,
    session_settings,
)

DOCUMENTS = "doc_id BIGINT, text STRING"
QUERIES = "query_id BIGINT, text STRING"


def terms(text: str | None) -> list[bytes]:
    return re.findall(rb"[0-9a-z\x80-\xff]+", (text or "").encode().lower())


def reference_ranking(
    documents: dict, queries: dict, k: int, search=LexicalSearch()
) -> list[tuple]:
    term_counts = {
        doc_id: Counter(tokens)
        for doc_id, text in documents.items()
        if (tokens := terms(text))
    }
    n_docs = len(term_counts)
    n_tokens = sum(counts.total() for counts in term_counts.values())
    doc_frequencies = Counter(
        term for counts in term_counts.values() for term in counts
    )

    def score(query_terms: list[bytes], counts: Counter) -> int:
        norm = (
            100
            - search.length_percent
            + search.length_percent * counts.total() * n_docs // n_tokens
        )
        return sum(
            math.floor(
                1000 * math.log((2 * n_docs + 2) / (2 * doc_frequencies[term] + 1))
            )
            * (
                10**9
                * counts[term]
                // (1000 * counts[term] + search.saturation_tenths * norm)
            )
            for term in query_terms
            if term in counts
        )

    rows = []
    for query_id, text in sorted(queries.items()):
        ranked = sorted(
            (-score(terms(text), counts), doc_id)
            for doc_id, counts in term_counts.items()
        )[:k]
        rows += [
            (query_id, rank, doc_id, -neg_score)
            for rank, (neg_score, doc_id) in enumerate(ranked, start=1)
            if neg_score
        ]
    return rows


def collect_sorted(df) -> list[tuple]:
    return sorted(map(tuple, df.collect()))


def sparse(matrix: np.ndarray) -> SparseVectors:
    return SparseVectors(
        np.count_nonzero(matrix, axis=1), matrix.nonzero()[1], matrix[matrix > 0]
    )


def make_topic_vectors(
    rng: np.random.Generator, n_rows: int, weight_limit: int
) -> np.ndarray:
    """Generate 200-term vectors, each concentrated on one ten-term topic with occasional noise."""
    in_topic = np.arange(200) // 10 == rng.integers(20, size=(n_rows, 1))
    term_mask = rng.random((n_rows, 200)) < np.where(in_topic, 0.7, 0.002)
    return term_mask * rng.integers(1, weight_limit, (n_rows, 200))


@pytest.mark.parametrize("largest", [2, 10**6])
def test_node_upper_bounds_cover_all_member_scores(largest):
    rng = np.random.default_rng(largest)
    vectors = make_topic_vectors(rng, 40, largest).repeat(
        rng.integers(1, 12, 40), axis=0
    )
    queries = np.vstack([make_topic_vectors(rng, 10, 10**11), vectors[::20] * 999_983])
    tree = BallTree(np.arange(len(vectors)), sparse(vectors), 200, leaf_size=3)
    query_indices, vector_indices = np.indices((len(queries), len(vectors))).reshape(
        2, -1
    )
    nodes = tree._leaves.ball_of[vector_indices]
    scores = (queries @ vectors.T).ravel()
    while nodes.any():
        assert (tree.bounds(sparse(queries), query_indices, nodes) >= scores).all()
        nodes = nodes // 2


def test_radius_bound_can_be_tighter_than_per_term_bound():
    vectors = 1000 * np.eye(16, dtype=np.int64)
    tree = BallTree(np.arange(16), sparse(vectors), 16, leaf_size=16)
    [bound] = tree.bounds(
        sparse(np.ones((1, 16), np.int64)), np.array([0]), np.array([1])
    )
    assert bound == math.ceil(1000 + 4 * 1000 * math.sqrt(15 / 16)) < vectors.sum()


def test_search_is_exact_and_prunes_most_subtrees():
    rng = np.random.default_rng(1)
    vectors = make_topic_vectors(rng, 3000, 10**6)
    queries = make_topic_vectors(rng, 30, 10**4)
    ids = rng.permutation(3000)
    top_k = TopKMatches(len(queries), k=5)
    for shard in np.split(np.arange(3000), [2000, 2999]):
        BallTree(ids[shard], sparse(vectors[shard]), 200, leaf_size=8).search(
            sparse(queries), top_k
        )
    expected = [ids[np.lexsort((ids, -scores))[:5]] for scores in queries @ vectors.T]
    assert top_k.ids.tolist() == np.concatenate(expected).tolist()
    assert top_k.n_scored < 0.2 * len(queries) * len(vectors)


@pytest.mark.parametrize(
    ("search", "broadcast_bytes"),
    [
        (LexicalSearch(), "1000000"),
        (LexicalSearch(12, 100, leaf_size=2, shard_rows=16), "2000"),
    ],
    ids=["default", "small trees and several blocks of queries"],
)
def test_rankings_match_brute_force(spark, search, broadcast_bytes):
    rng = random.Random(1)

    def make_text(n_words: int) -> str:
        words = (
            f"{rng.choice('wWé')}{int(rng.paretovariate(0.5))}" for _ in range(n_words)
        )
        return "".join(
            word + rng.choice([" ", ", ", "_", "\n", "\x7f", "\xa0"]) for word in words
        )

    texts = [make_text(rng.randrange(60)) for _ in range(250)]
    documents = dict(zip(rng.sample(range(-999, 999), 375), texts + [texts[0]] * 125))
    queries = {i: make_text(rng.randrange(12)) for i in range(25)} | {25: texts[0][:80]}
    inputs = table(spark, documents.items(), DOCUMENTS), table(
        spark, queries.items(), QUERIES
    )
    with session_settings(spark, {limits.BROADCAST_BYTES_KEY: broadcast_bytes}):
        assert collect_sorted(search.search(*inputs, k=7)) == reference_ranking(
            documents, queries, 7, search
        )


def test_handles_edge_case_rows_and_column_name_collisions(spark):
    long_text = "filler " * 700_000 + "Needle"
    documents = {
        1: None,
        2: "",
        3: "?!",
        4: "needle",
        5: "NEEDLE",
        6: long_text,
        7: "Éa",
        8: "twice",
    }
    queries = {
        1: "needle needle",
        2: None,
        3: "...",
        4: "absent",
        5: "éa twice",
        6: long_text,
    }
    extra_rows = [(8, "twice"), (7, "lesser"), (None, "needle")]
    rows = [(*row, 0, 0) for row in [*documents.items(), *extra_rows]]
    documents_df = table(spark, rows, f"{DOCUMENTS}, score INT, id INT")
    queries_df = table(
        spark, [*queries.items(), (1, "needle needle"), (None, "twice")], QUERIES
    )
    assert collect_sorted(
        LexicalSearch().search(documents_df, queries_df)
    ) == reference_ranking(documents, queries, 10)


def test_handles_empty_inputs_and_rejects_invalid_settings(spark):
    documents, queries = (
        table(spark, [(1, "word")], schema) for schema in (DOCUMENTS, QUERIES)
    )
    null_text_df = table(spark, [(1, None)], DOCUMENTS)
    for inputs in [
        (documents.limit(0), queries),
        (documents, queries.limit(0)),
        (null_text_df, queries),
    ]:
        assert LexicalSearch().search(*inputs).collect() == []
    with pytest.raises(ValueError, match="percentage"):
        LexicalSearch(length_percent=101)


def test_benchmark_search_matches_sql_reference_with_single_shuffle(spark, study_dir):
    result = jobs.benchmark_matches(spark, study_dir)
    assert get_physical_plan(result).count("Exchange") == 1
    assert_same_table(result, run_sql(jobs_sql.BEST_LEXICAL_MATCHES, study_dir))
