import random
from fractions import Fraction
from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from curvefold.llm import jobs, jobs_sql
from curvefold.llm.jaccard import JaccardJoin
from curvefold.llm.overlaps import overlap_sizes
from curvefold.llm.shingles import compute_shingle_sets
from tests.llm.support import by_id, component_ids, table, random_words
from tests.support import assert_same_table, run_sql

DOCUMENTS_SCHEMA = "doc_id BIGINT, text STRING"


def shingles(text: str | None, width: int = 5) -> frozenset:
    words = (text or "").encode().lower().split()
    starts = range(max(len(words) - width + 1, bool(words)))
    return frozenset(tuple(words[start : start + width]) for start in starts)


def brute_force_similar_pairs(
    sets: dict[int, frozenset], threshold: float
) -> dict[tuple[int, int], int]:
    return {
        (left_id, right_id): n_common
        for left_id, right_id in combinations(sorted(sets), 2)
        if (n_common := len(sets[left_id] & sets[right_id]))
        and n_common >= Fraction(str(threshold)) * len(sets[left_id] | sets[right_id])
    }


def apply_random_edits(
    rng: random.Random, original: list[str], n_edits: int
) -> list[str]:
    edited = list(original)
    for _ in range(n_edits):
        pos = rng.randrange(len(edited) + 1)
        edited[pos : pos + rng.randrange(2)] = random_words(
            rng, rng.randrange(2), vocabulary=5
        )
    return edited


def make_near_duplicate_corpus() -> dict[int, str]:
    """Build a corpus of tight and loose clusters, an edit chain, boilerplate and short texts."""
    rng, texts = random.Random(3), []
    for n_words, n_copies, n_edits in [
        (200, 90, 2),
        (60, 60, 4),
        (12, 25, 1),
        (400, 3, 15),
    ]:
        original = random_words(rng, n_words)
        texts += [apply_random_edits(rng, original, n_edits) for _ in range(n_copies)]
    for _ in range(30):
        texts.append(apply_random_edits(rng, texts[-1], 14))
    passage = random_words(rng, 50)
    texts += [passage + random_words(rng, rng.randrange(25)) for _ in range(50)]
    texts += [random_words(rng, rng.randrange(14), vocabulary=2) for _ in range(150)]
    return dict(
        zip(rng.sample(range(-(2**62), 2**62 - 1), len(texts)), map(" ".join, texts))
    )


@settings(deadline=None)
@given(
    st.lists(
        st.none() | st.text("aAÉé \t\x0b\x1c\xa0", max_size=40), min_size=1, max_size=4
    )
)
def test_shingle_hashing_preserves_intersection_sizes(texts):
    hashes, sizes = compute_shingle_sets(pa.array(texts, pa.string()), 3)
    hashed = [set(part) for part in np.split(hashes, sizes.cumsum()[:-1])]
    expected = [shingles(text, 3) for text in texts]
    assert sizes.tolist() == list(map(len, expected))
    for i, j in combinations(range(len(texts)), 2):
        assert len(hashed[i] & hashed[j]) == len(expected[i] & expected[j])


def test_overlap_sizes_with_rare_and_frequent_tokens():
    rng = random.Random(1)
    sets = [{int(rng.paretovariate(0.4)) for _ in range(40)} for _ in range(90)]
    column = pa.chunked_array([list(map(sorted, sets))])
    expected = [[len(left & right) for right in sets[30:]] for left in sets[:50]]
    assert overlap_sizes(column[:50], column[30:]).tolist() == expected


@pytest.mark.parametrize(
    "join",
    [
        JaccardJoin(),
        JaccardJoin(boundary=0, block_tokens=4000),
        JaccardJoin(boundary=56),
        JaccardJoin(0.4, width=2, subset_size=3, boundary=30),
    ],
    ids=["by cost", "all large", "boundary inside a group", "low threshold"],
)
def test_pairs_match_brute_force_for_any_size_boundary(spark, join):
    corpus = make_near_duplicate_corpus()
    sets = {
        doc_id: shingles(text, join.width) for doc_id, text in sorted(corpus.items())
    }
    min_ids = {}
    canonical_ids = {
        doc_id: min_ids.setdefault(tokens, doc_id) if tokens else doc_id
        for doc_id, tokens in sets.items()
    }
    pairs, members = join.pairs(table(spark, corpus.items(), DOCUMENTS_SCHEMA))
    expected = brute_force_similar_pairs(
        {doc_id: tokens for tokens, doc_id in min_ids.items()}, join.threshold
    )
    assert by_id(pairs.select(F.struct("left_id", "right_id"), "n_common")) == expected
    assert by_id(members) == canonical_ids


def test_components_with_hot_shingles_and_large_clusters(spark, large_table_plans):
    corpus = make_near_duplicate_corpus()
    sets = {doc_id: shingles(text) for doc_id, text in corpus.items()}
    roots = component_ids(sets, brute_force_similar_pairs(sets, 0.75))
    result = JaccardJoin(block_tokens=3000).components(
        table(spark, corpus.items(), DOCUMENTS_SCHEMA)
    )
    assert by_id(result) == {
        doc_id: (len(sets[doc_id]), roots[doc_id]) for doc_id in sets
    }


def test_large_near_duplicate_cluster_avoids_pairwise_block_comparisons(spark):
    rng = random.Random(1)
    original = random_words(rng, 300)
    rows = [
        (i, " ".join(apply_random_edits(rng, original, 2) + [f"own{i}"]))
        for i in range(1500)
    ]
    join = JaccardJoin(block_tokens=8000)
    sets = join._read(table(spark, rows, DOCUMENTS_SCHEMA), "doc_id", "text").sets
    blocks, roots = join._connect_crowds(sets)
    assert roots.select("root").distinct().count() == 1 and roots.count() > 0.95 * len(
        rows
    )
    assert join._meetings(blocks).count() < 2 * len(rows)


def test_texts_sharing_only_a_long_passage_avoid_pairwise_block_comparisons(spark):
    rng = random.Random(1)
    passage = random_words(rng, 84)
    rows = [(i, " ".join(passage + random_words(rng, 20))) for i in range(1500)]
    join = JaccardJoin(block_tokens=8000)
    sets = join._read(table(spark, rows, DOCUMENTS_SCHEMA), "doc_id", "text").sets
    assert sets.count() == len(rows)
    assert join._meetings(join._connect_crowds(sets)[0]).count() == 0


def test_boilerplate_does_not_generate_unrelated_candidate_pairs(spark):
    rng = random.Random(1)
    boilerplate = random_words(rng, 60)
    bodies = [random_words(rng, 60) for _ in range(400)]
    rows = [
        (i, " ".join([*boilerplate, *bodies[i // 2], f"own{i}"])) for i in range(800)
    ]
    join = JaccardJoin(block_tokens=8000)
    sets = join._read(table(spark, rows, DOCUMENTS_SCHEMA), "doc_id", "text").sets
    group_sizes = (
        join._meetings(join._connect_crowds(sets)[0]).groupBy("meeting").count()
    )
    assert [row["count"] for row in group_sizes.collect()] == [2] * 400


def make_templated_corpus(n_texts: int) -> dict[int, str]:
    """Build texts of eight sentences from a pool of 300, plus a near-duplicate of every 20th."""
    rng = random.Random(1)
    sentences = [" ".join(random_words(rng, 25)) for _ in range(300)]
    texts = [rng.sample(sentences, 8) for _ in range(n_texts)]
    texts += [[*text[1:], rng.choice(sentences)] for text in texts[::20]]
    return dict(enumerate(map(" ".join, texts)))


def test_templated_text_comparisons_are_bounded_by_prefix_filter_candidates(spark):
    corpus = make_templated_corpus(2000)
    join = JaccardJoin()
    sets = join._read(
        table(spark, corpus.items(), DOCUMENTS_SCHEMA), "doc_id", "text"
    ).sets
    postings = sets.select("id", F.explode(join._prefix(1)).alias("token"))
    pairs = postings.join(postings.toDF("other", "token"), "token").filter("id < other")
    n_candidates = pairs.select("id", "other").distinct().count()
    candidate_groups = join._meetings(join._connect_crowds(sets)[0]).groupBy("meeting")
    pair_counts = candidate_groups.agg(F.count_if("is_host") * F.count_if("is_guest"))
    n_scored = sum(n_pairs for _, n_pairs in pair_counts.collect())
    assert 100 <= n_scored <= min(n_candidates, 0.02 * len(corpus) ** 2 / 2)


def test_templated_text_components_match_brute_force(spark):
    corpus = make_templated_corpus(600)
    sets = {doc_id: shingles(text) for doc_id, text in corpus.items()}
    roots = component_ids(sets, brute_force_similar_pairs(sets, 0.75))
    result = JaccardJoin().components(table(spark, corpus.items(), DOCUMENTS_SCHEMA))
    assert (
        by_id(result.drop("n_shingles")) == roots
        and len(set(roots.values())) < len(roots) - 20
    )


def test_cost_model_chooses_subsets_only_for_long_posting_lists(spark):
    def compute_boundary(n_tokens: int) -> int:
        rng = random.Random(1)
        sizes = [8] * 300 + [400] * 5
        pools = {8: range(n_tokens), 400: range(10**6, 10**7)}
        rows = [(i, n, sorted(rng.sample(pools[n], n))) for i, n in enumerate(sizes)]
        blocks = table(spark, rows, "family BIGINT, size BIGINT, tokens ARRAY<BIGINT>")
        return JaccardJoin()._cheapest_boundary(blocks)

    assert (compute_boundary(n_tokens=40), compute_boundary(n_tokens=10**6)) == (8, 0)


def test_handles_edge_case_rows_and_column_name_collisions(spark):
    words = random_words(random.Random(1), 150_000)
    rows = [
        *enumerate([None, None, "", " \n", "One  two", "one\tTWO", "É", "é"]),
        *[(10, "a b c d e f g"), (11, "a b c d e f g h"), (12, "a b c d e f x")],
        *[
            (20, " ".join(words)),
            (21, " ".join(words[:120_000])),
            (22, " ".join(words[:80_000])),
        ],
        *[
            (30, "twice"),
            (30, "twice"),
            (31, "one two"),
            (31, "zzz"),
            (None, "one two"),
        ],
    ]
    schema = f"{DOCUMENTS_SCHEMA}, id INT, _unwanted INT"
    input_df = table(spark, [(*row, 1, 2) for row in rows], schema)
    assert by_id(JaccardJoin().components(input_df)) == {
        **{doc_id: (0, doc_id) for doc_id in range(4)},
        **{
            4: (1, 4),
            5: (1, 4),
            6: (1, 6),
            7: (1, 7),
            10: (3, 10),
            11: (4, 10),
            12: (3, 12),
        },
        **{
            20: (149_996, 20),
            21: (119_996, 20),
            22: (79_996, 22),
            30: (1, 30),
            31: (1, 31),
        },
    }
    deduped_df = JaccardJoin().deduplicate(input_df)
    assert deduped_df.columns == input_df.columns
    assert sorted(by_id(deduped_df.drop("text"))) == [
        0,
        1,
        2,
        3,
        4,
        6,
        7,
        10,
        12,
        20,
        22,
        30,
        31,
    ]


def test_empty_input_returns_no_components(spark):
    assert JaccardJoin().components(table(spark, [], DOCUMENTS_SCHEMA)).count() == 0


def test_near_duplicate_groups_match_sql_reference(spark, study_dir):
    expected = run_sql(jobs_sql.SHINGLE_COMPONENTS, study_dir)
    assert_same_table(jobs.near_duplicate_groups(spark, study_dir), expected)
