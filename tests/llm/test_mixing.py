import random
from collections import Counter, defaultdict
from dataclasses import replace

import pytest
from pyspark.sql import functions as F

from curvefold.llm import jobs
from curvefold.llm.mixing import MixtureLevel, Mixture, count_words
from tests.llm.support import table
from tests.support import to_sorted_pandas, get_physical_plan

LEAVES_SCHEMA = "domain STRING, lang STRING, source STRING, tokens BIGINT"
MIXTURE_LEVELS = (
    MixtureLevel("domain", {"web": 3}),
    MixtureLevel("lang", {"en": 3, "books/en": 1}),
    MixtureLevel("source"),
)


def budgets(spark, mixture: Mixture, leaves: list[tuple]) -> dict[tuple, int]:
    rows = mixture.budgets(table(spark, leaves, LEAVES_SCHEMA), "tokens").collect()
    return {row[:3]: row.budget for row in rows}


def reference_budget_allocation(
    budget: float, capacities: dict[tuple, int], levels, path: tuple = ()
) -> dict:
    """Recursively allocate a budget by weight, redistributing each shortfall among siblings."""
    if not levels:
        return {path: budget}
    child_caps = Counter()
    for leaf, capacity in capacities.items():
        child_caps[leaf[len(path)]] += capacity * (leaf[: len(path)] == path)
    weights = {name: levels[0].weights[name] for name in +child_caps}
    allocated = Counter()
    while (
        unsaturated := [name for name in weights if allocated[name] < child_caps[name]]
    ) and budget > 1e-6:
        budget_per_weight = budget / sum(weights[name] for name in unsaturated)
        for name in unsaturated:
            share = min(
                child_caps[name], allocated[name] + budget_per_weight * weights[name]
            )
            budget, allocated[name] = budget - share + allocated[name], share
    subtrees = (
        reference_budget_allocation(
            allocated[name], capacities, levels[1:], (*path, name)
        )
        for name in weights
    )
    return {leaf: share for shares in subtrees for leaf, share in shares.items()}


def test_redistributes_shortfall_to_siblings_before_ancestors(spark):
    paths = [
        ("web", "en", "a"),
        ("web", "en", "b"),
        ("web", "de", "c"),
        ("web", "de", "d"),
    ]
    paths += [("books", "en", "e"), ("books", "de", "f")]

    def allocate(*tokens: int) -> list[int]:
        leaves = [(*path, n_tokens) for path, n_tokens in zip(paths, tokens)]
        return list(
            map(
                budgets(spark, Mixture(MIXTURE_LEVELS, total_tokens=1600), leaves).get,
                paths,
            )
        )

    assert allocate(100, 999, 999, 999, 999, 999) == [100, 800, 150, 150, 200, 200]
    assert allocate(100, 200, 50, 999, 999, 999) == [100, 200, 50, 850, 200, 200]
    assert allocate(100, 200, 50, 50, 999, 300) == [100, 200, 50, 50, 900, 300]


@pytest.mark.parametrize("corpus_share", [0.9, 5.0])
def test_budgets_match_reference_allocation(spark, corpus_share):
    rng = random.Random(1)
    levels = [
        MixtureLevel(level.name, {name: rng.uniform(0.1, 3) for name in "wxyz"})
        for level in MIXTURE_LEVELS
    ]
    tokens = {
        tuple(rng.choices("wxyz", k=3)): 2 * rng.randrange(50) ** 3 for _ in range(50)
    }
    mixture = Mixture(levels, corpus_share=corpus_share, max_epochs=1.5)
    actual = budgets(
        spark, mixture, [(*leaf, n_tokens) for leaf, n_tokens in tokens.items()]
    )
    capacities = {leaf: 3 * n_tokens // 2 for leaf, n_tokens in tokens.items()}
    total = int(min(corpus_share, 1.5) * sum(tokens.values()))
    assert sum(actual.values()) == total
    assert actual == pytest.approx(
        dict.fromkeys(tokens, 0)
        | reference_budget_allocation(total, capacities, levels),
        abs=3,
    )


def test_samples_each_leaf_in_epoch_and_hash_order_until_budget_is_met(
    spark, large_table_plans
):
    rng = random.Random(2)
    sources = rng.choices(["hot", "small", "tiny", None], [30, 5, 1, 3], k=900)
    rows = [
        (doc_id, source, rng.randrange(1, 60)) for doc_id, source in enumerate(sources)
    ]
    documents = table(spark, rows, "doc_id BIGINT, source STRING, tokens INT")
    mixture = Mixture(
        [MixtureLevel("source")], corpus_share=0.8, max_epochs=2.5, seed=7
    )

    ordered_df = documents.withColumn("epoch", F.explode(F.lit([0, 1, 2]))).orderBy(
        "epoch", F.expr("shiftrightunsigned(xxhash64(xxhash64(7, doc_id), epoch), 1)")
    )
    remaining = {
        row.source: row.budget for row in mixture.budgets(documents, "tokens").collect()
    }
    expected = []
    for doc_id, source, tokens, epoch in ordered_df.collect():
        expected += [(doc_id, epoch)] * (remaining[source] > 0)
        remaining[source] -= tokens
    actual = mixture.sample(documents, "tokens").select("doc_id", "epoch").collect()
    assert sorted(actual) == sorted(expected)


def test_larger_budget_samples_superset_and_seed_changes_sample(spark):
    documents = spark.range(400).selectExpr("id AS doc_id", "'only' AS source")
    base = Mixture([MixtureLevel("source")], total_tokens=100)
    samples = [
        {row.doc_id for row in mixture.sample(documents, F.lit(1)).collect()}
        for mixture in (base, replace(base, total_tokens=250), replace(base, seed=2))
    ]
    assert list(map(len, samples)) == [100, 250, 100]
    assert samples[2] != samples[0] < samples[1]


def test_handles_edge_case_rows_and_column_name_collisions(spark):
    rows = [
        (1, None, "a"),
        (2, " ", "a"),
        (3, "", "empty"),
        (4, "not wanted", "banned"),
    ]
    rows += [
        (5, "word " * 500_000, None),
        (6, "x y", "a"),
        (6, "x y", "a"),
        (None, "z " * 9, "b"),
    ]
    ddl = "doc_id BIGINT, text STRING, source STRING, epoch STRING, leaf INT, _end INT, _key INT"
    documents = table(spark, [(*row, "old", 1, 2, 3) for row in rows], ddl)
    mixture = Mixture(
        [MixtureLevel("source", {"banned": 0})], total_tokens=15, max_epochs=2
    )
    sampled_df = mixture.sample(documents, count_words("text"))
    epochs = defaultdict(list)
    for row in sampled_df.drop("text").orderBy("epoch").collect():
        epochs[row.doc_id].append(row.epoch)
        assert row[3:] == (1, 2, 3)
    assert epochs == {5: [0], 6: [0, 0, 1, 1], None: [0]}
    assert mixture.sample(documents.limit(0), count_words("text")).count() == 0


def test_rejects_negative_weights():
    with pytest.raises(ValueError, match="not negative"):
        MixtureLevel("source", {"a": -1})


def test_mixed_corpus_matches_domain_weights_without_python_udfs(spark, study_dir):
    mixed_df = jobs.mixed_corpus(spark, study_dir)
    tokens = to_sorted_pandas(mixed_df).groupby("domain").n_tokens.sum()
    assert (tokens / tokens.sum()).to_dict() == pytest.approx(
        jobs.DOMAIN_WEIGHTS, abs=0.03
    )
    assert not any(
        keyword in get_physical_plan(mixed_df)
        for keyword in ("Python", "Arrow", "Pandas")
    )


@pytest.mark.parametrize(
    "settings",
    [
        {"levels": []},
        {"total_tokens": -1},
        {"corpus_share": -0.5},
        {"max_epochs": float("inf")},
    ],
)
def test_rejects_invalid_mixture_settings_at_construction(settings):
    with pytest.raises(ValueError):
        Mixture(**{"levels": [MixtureLevel("source")], **settings})
