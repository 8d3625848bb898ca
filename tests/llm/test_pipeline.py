from collections import Counter

import pytest

import corpus_pipeline
from tests.llm.support import by_id, table
from tests.llm.test_jaccard import brute_force_similar_pairs, shingles
from tests.llm.test_tokens import REFERENCE_TOKENIZER

DOCUMENTS_SCHEMA = (
    "doc_id BIGINT, text STRING, lang STRING, source STRING, n_chars BIGINT"
)
LABELS_SCHEMA = "doc_id BIGINT, quality INT"


def test_each_stage_processes_previous_stage_output(
    spark, study_dir, documents, labels, folder
):
    result = corpus_pipeline.run(spark, study_dir, folder.path)
    stage_names = [name for name, _ in corpus_pipeline.STAGES[:-1]]
    stage_dfs = [
        corpus_pipeline.read_stage_result(spark, folder.path, name)
        for name in stage_names
    ]
    assert all(df.schema == documents.schema for df in stage_dfs)
    known_language, good_quality, deduplicated = map(by_id, stage_dfs[:3])
    assert (
        deduplicated.items()
        < good_quality.items()
        < known_language.items()
        <= by_id(documents).items()
    )
    assert len(known_language) > 0.99 * documents.count()

    confusion = Counter(
        (row.quality, row.doc_id in good_quality) for row in labels.collect()
    )
    assert (
        confusion[1, True] > 50 * confusion[1, False]
        and confusion[0, False] > 10 * confusion[0, True]
    )

    similar_pairs = brute_force_similar_pairs(
        {doc_id: shingles(row[0]) for doc_id, row in good_quality.items()}, 0.75
    )
    assert not any(
        left in deduplicated and right in deduplicated for left, right in similar_pairs
    )
    assert good_quality.keys() - deduplicated.keys() <= {
        doc_id for pair in similar_pairs for doc_id in pair
    }

    sample_counts = Counter(row.doc_id for row in stage_dfs[3].collect())
    assert sample_counts.keys() < deduplicated.keys() and set(
        sample_counts.values()
    ) == {1, 2}
    rows = result.collect()
    assert Counter(row.doc_id for row in rows) == sample_counts
    assert all(
        row.ids == REFERENCE_TOKENIZER.encode(deduplicated[row.doc_id][0])
        for row in rows
    )
    assert all(row.round_trips for row in rows)


def test_handles_edge_case_rows_and_column_name_collisions(spark, folder):
    prose = "The river rose slowly during the night, and by morning it had reached the bridge."
    long_text = "\n".join(
        f"On day {day} the water fell, and it left mud behind." for day in range(30_000)
    )
    # Synthetic spam.
    spam = "BUY!! NOW!! $$$ BUY!! NOW!! ###"
    texts = [
        (1, prose),
        (1, prose),
        (2, prose),
        (3, None),
        (4, ""),
        (5, "123"),
        (None, prose),
    ]
    texts += [(6, long_text), *((doc_id, spam) for doc_id in range(10, 40))]
    rows = [
        (doc_id, text, None if doc_id == 6 else "en", None, None, 1, 2)
        for doc_id, text in texts
    ]
    label_rows = [(1, 1), (2, None), (6, 1), *((doc_id, 0) for doc_id in range(10, 40))]
    folder.write_table(
        "documents.parquet",
        table(spark, rows, f"{DOCUMENTS_SCHEMA}, epoch INT, ids INT"),
    )
    folder.write_table("labels.parquet", table(spark, label_rows, LABELS_SCHEMA))
    result = corpus_pipeline.run(spark, folder.path)
    assert Counter(row.doc_id for row in result.select("doc_id").collect()) == {
        1: 2,
        6: 1,
    }


def test_quality_stage_drops_only_blank_texts_without_labels(spark, folder):
    rows = [
        (doc_id, text, "en", "a", 0)
        for doc_id, text in enumerate(["Any text.", "$$$\n!", " ", None])
    ]
    docs = folder.write_table("documents.parquet", table(spark, rows, DOCUMENTS_SCHEMA))
    folder.write_table("labels.parquet", table(spark, [], LABELS_SCHEMA))
    assert (
        sorted(corpus_pipeline.keep_good_quality(spark, docs, folder.path).collect())
        == rows[:2]
    )


def test_mixing_balances_token_counts_for_languages_without_spaces(
    spark, study_dir, documents
):
    sentence = "川は夜の間にゆっくりと増水し、朝には橋に達していた。"
    english_texts = [
        row.text[:600] for row in documents.filter("lang = 'en'").collect()
    ]
    texts = [
        *(("a", text) for text in english_texts),
        *(("b", sentence * 8) for _ in english_texts),
    ]
    rows = [
        (doc_id, text, "en", source, 0) for doc_id, (source, text) in enumerate(texts)
    ]
    mixed_df = corpus_pipeline.mix_sources(
        spark, table(spark, rows, DOCUMENTS_SCHEMA), study_dir
    )
    n_tokens = Counter()
    for row in mixed_df.collect():
        n_tokens[row.source] += len(REFERENCE_TOKENIZER.encode(row.text))
    assert n_tokens["b"] / n_tokens.total() == pytest.approx(0.5, abs=0.04)


def test_failed_run_resumes_after_last_completed_stage(
    spark, folder, monkeypatch, capsys
):
    started_stages, failing_stages = [], set()

    def make_stage(name):
        def apply(spark, docs, sf_dir):
            started_stages.append(name)
            if name in failing_stages:
                raise RuntimeError("stopped")
            return docs.union(docs)

        return name, apply

    def run_pipeline(*flags):
        started_stages.clear()
        corpus_pipeline.main([folder.path, (folder / "prepared").path, *flags])
        return "".join(started_stages)

    monkeypatch.setattr(corpus_pipeline, "STAGES", [make_stage(name) for name in "abc"])
    folder.write_table(
        "documents.parquet", table(spark, [(1, "One.", "en", "a", 4)], DOCUMENTS_SCHEMA)
    )
    assert run_pipeline("--resume") == "abc"
    assert capsys.readouterr().out == "a\t2\nb\t4\nc\t8\n"
    failing_stages.add("b")
    with pytest.raises(RuntimeError, match="stopped"):
        run_pipeline()
    failing_stages.clear()
    # The first run's outputs for b and c are complete but stale, because a has since been rerun.
    assert run_pipeline("--resume") == "bc"
    assert run_pipeline("--resume") == ""


def test_empty_corpus_produces_no_rows(spark, folder):
    folder.write_table("documents.parquet", table(spark, [], DOCUMENTS_SCHEMA))
    folder.write_table("labels.parquet", table(spark, [], LABELS_SCHEMA))
    assert corpus_pipeline.run(spark, folder.path).count() == 0
