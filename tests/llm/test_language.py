import math
import re
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from curvefold.llm import jobs
from curvefold.llm.language import (
    NgramHashing,
    filter_by_language,
    fit_language_model,
    identify_language,
)
from curvefold.plans import limits
from tests.llm.support import by_id, table
from tests.support import (
    assert_same_table,
    to_sorted_pandas,
    get_physical_plan,
    session_settings,
)

TRAINING_SAMPLES = [
    ("The cat sat on the mat, and the dog watched it.", "en"),
    ("What will the weather be this week?", "en"),
    ("Die Katze saß auf der Matte, und der Hund schaute zu.", "de"),
    ("Кошка сидела на коврике.", "ru"),
    (None, "en"),
    ("No language is given for this one.", None),
]


def ngrams(text: str) -> Counter:
    padded = re.sub(
        " +", " ", "".join(c if c.isalpha() else " " for c in f" {text.lower()} ")
    )
    return Counter(
        padded[i : i + n] for n in range(1, 5) for i in range(len(padded) - n + 1)
    )


@pytest.fixture(scope="module")
def model(spark):
    train_df = table(spark, TRAINING_SAMPLES, "text STRING, lang STRING")
    return fit_language_model(train_df, hashing=NgramHashing(bits=22))


@pytest.mark.parametrize("text", ["a", "at", "DER", "und the", "t к", "zzz"])
def test_posteriors_match_reference_naive_bayes(model, text):
    joint = {}
    for language in model.languages:
        texts = [
            sample for sample, label in TRAINING_SAMPLES if label == language and sample
        ]
        counts = sum(map(ngrams, texts), Counter())
        joint[language] = len(texts) * math.prod(
            (0.99 * counts[ngram] / counts.total() + 0.01 / 2**22) ** n
            for ngram, n in ngrams(text).items()
        )
    [language], [score] = model.predict(pa.array([text]))
    assert language.as_py() == max(joint, key=joint.get)
    assert score == pytest.approx(max(joint.values()) / sum(joint.values()), rel=1e-4)


@settings(deadline=None, max_examples=50)
@given(st.lists(st.none() | st.text("ab Ké1", max_size=6), min_size=1, max_size=5))
def test_ngrams_do_not_cross_document_boundaries(texts):
    hashing = NgramHashing(bits=10)
    column = pa.array(texts, pa.string())
    expected = sum(hashing.counts(column[i : i + 1]) for i in range(len(texts)))
    assert np.array_equal(hashing.counts(column), expected)


def test_handles_edge_case_texts_and_column_name_collisions(spark, model):
    long_text = "the " * 10 + "der Hund und die Katze " * 60_000
    texts = [None, "", " 12 + 3 = ?\n", "КОШКА", long_text, "the dog", "the dog"]
    rows = [(i, text, "old", "mine") for i, text in enumerate(texts)]
    input_df = table(spark, rows, "id INT, text STRING, score STRING, _fields STRING")
    predictions_df = identify_language(input_df, model)
    actual = by_id(predictions_df.select("id", "lang_pred", "score", "_fields"))
    assert [actual[i][0] for i in range(7)] == [
        "und",
        "und",
        "und",
        "ru",
        "de",
        "en",
        "en",
    ]
    assert actual[0] == actual[1] == actual[2] == ("und", 0.0, "mine")
    filtered_df = filter_by_language(input_df, model, ["en", "ru"])
    assert get_physical_plan(filtered_df).count("ArrowEvalPython") == 1
    assert sorted(filtered_df.collect()) == [rows[3], rows[5], rows[6]]


def test_language_ties_are_broken_alphabetically(spark):
    tied_df = table(spark, [("same", "xx"), ("same", "aa")], "text STRING, lang STRING")
    result = identify_language(tied_df, fit_language_model(tied_df)).select(
        "lang_pred", "score"
    )
    assert result.collect() == [("aa", 0.5)] * 2


def test_handles_empty_training_set(spark):
    empty_df = table(spark, [], "text STRING, lang STRING")
    empty_model = fit_language_model(empty_df)
    assert identify_language(empty_df, empty_model).count() == 0
    single_row_df = table(spark, [("word",)], "text STRING")
    assert identify_language(single_row_df, empty_model).first() == ("word", "und", 0.0)
    assert filter_by_language(single_row_df, empty_model).count() == 0


def test_fit_raises_when_matrix_exceeds_broadcast_limit(spark):
    with session_settings(spark, {limits.BROADCAST_BYTES_KEY: str(2 * 4 << 17)}):
        with pytest.raises(ValueError, match="Over 2 languages"):
            fit_language_model(
                table(spark, TRAINING_SAMPLES, "text STRING, lang STRING")
            )


def test_filter_rejects_unseen_scripts(spark, documents):
    unseen_texts = [
        "Река медленно поднималась всю ночь и к утру дошла до моста. ",
        "Το ποτάμι ανέβαινε αργά όλη τη νύχτα και το πρωί έφτασε στη γέφυρα. ",
        "河水在夜里慢慢上涨，到了早上已经到了桥边。",
    ]
    df = table(
        spark, [(text * n,) for text in unseen_texts for n in (1, 5000)], "text STRING"
    )
    fitted_model = fit_language_model(documents.where("doc_id % 2 = 0"))
    assert filter_by_language(df, fitted_model, unknown_odds=0).count() >= 3
    assert filter_by_language(df, fitted_model).count() == 0


def test_filter_keeps_clean_held_out_texts(documents, labels):
    fitted_model = fit_language_model(documents.where("doc_id % 2 = 0"))
    clean_df = documents.join(
        labels.where("quality = 1 AND doc_id % 2 = 1"), "doc_id", "left_semi"
    )
    n_retained = filter_by_language(clean_df, fitted_model).count()
    assert (
        n_retained
        == filter_by_language(clean_df, fitted_model, unknown_odds=0).count()
        > 50
    )


def test_held_out_accuracy(spark, study_dir, documents):
    result = to_sorted_pandas(
        jobs.document_languages(spark, study_dir).join(documents, "doc_id")
    )
    held_out = result[result.held_out]
    assert (
        len(result) == documents.count() and 0.25 < len(held_out) / len(result) < 0.42
    )
    assert (held_out.lang_pred == held_out.lang).mean() > 0.98
    assert result.score.between(0, 1).all()


def test_held_out_labels_do_not_leak_into_predictions(
    spark, study_dir, documents, folder
):
    corrupted_lang = F.expr("if(crc32(string(doc_id)) % 3 = 1, 'xx', lang)")
    folder.write_table(
        "documents.parquet", documents.withColumn("lang", corrupted_lang)
    )
    expected = jobs.document_languages(spark, study_dir).toArrow()
    assert_same_table(jobs.document_languages(spark, folder.path), expected)
