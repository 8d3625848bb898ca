import hashlib
import os
from itertools import pairwise
from pathlib import Path

import pyarrow as pa
import pytest
import sentencepiece
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from curvefold.llm import jobs
from curvefold.llm.piece_model import NORMAL, Piece, PieceModel
from curvefold.llm.tokens import BatchDecoder, BatchEncoder, decode, encode
from tests.llm.support import by_id, table

PIECE_MODEL = jobs.load_piece_model()
ENCODER = BatchEncoder(PIECE_MODEL)
DECODER = BatchDecoder(PIECE_MODEL)
REFERENCE_TOKENIZER = sentencepiece.SentencePieceProcessor(
    model_file=str(Path(os.environ["TOKENIZER_DIR"]) / jobs.PIECE_MODEL_FILE)
)

EDGE_CASE_STRINGS = [
    " ",
    "   ",
    " " * 17,
    "▁",
    "\n",
    "\r",
    "\0",
    "<s>",
    "<0x41>",
    "=",
    "--",
    "𪚥",
    "\ufffd",
]
FRAGMENT_STRATEGY = (
    st.sampled_from(EDGE_CASE_STRINGS)
    | st.sampled_from([piece.text for piece in PIECE_MODEL.pieces])
    | st.text("aeinrst", max_size=60)
    | st.text(max_size=3)
)


@settings(deadline=None, max_examples=400)
@given(
    st.lists(
        st.lists(FRAGMENT_STRATEGY, max_size=12).map("".join), min_size=1, max_size=4
    )
)
def test_encoding_matches_sentencepiece(texts):
    assert ENCODER(pa.array(texts)).to_pylist() == REFERENCE_TOKENIZER.encode(texts)


def test_encoding_matches_sentencepiece_for_all_pieces_and_repeated_spaces():
    texts = [piece.text for piece in PIECE_MODEL.pieces]
    texts += [f"{affix}{' ' * n}{affix}" for n in range(70) for affix in ("", "the")]
    assert ENCODER(pa.array(texts)).to_pylist() == REFERENCE_TOKENIZER.encode(texts)


@settings(deadline=None, max_examples=400)
@given(
    st.lists(
        st.lists(st.integers(0, 2) | st.integers(3, 300) | st.just(28705)), min_size=1
    )
)
def test_decoding_matches_sentencepiece(id_lists):
    decoded = DECODER(pa.array(id_lists, pa.list_(pa.int32()))).to_pylist()
    assert decoded == [REFERENCE_TOKENIZER.decode(ids) for ids in id_lists]


@settings(deadline=None, max_examples=60)
@given(
    st.dictionaries(
        st.text("ab ", min_size=2, max_size=4), st.integers(0, 3), max_size=25
    ),
    st.text("ab ", max_size=50),
)
def test_encoding_matches_naive_bpe_for_any_vocabulary(merges, text):
    scores = dict.fromkeys("ab ", 0) | merges
    symbols = list(text)
    while (
        max(
            pair_scores := [scores.get(a + b, -1) for a, b in pairwise(symbols)],
            default=-1,
        )
        >= 0
    ):
        i = pair_scores.index(max(pair_scores))
        symbols[i : i + 2] = ["".join(symbols[i : i + 2])]
    model = PieceModel(tuple(Piece(*entry, NORMAL) for entry in scores.items()), False)
    [ids] = BatchEncoder(model)(pa.array([text])).to_pylist()
    assert [model.pieces[token].text for token in ids] == symbols


def test_handles_edge_case_texts_and_column_name_collisions(spark):
    texts = [None, "", " ", "twice", "twice", "abc" * 100_000, "many words, " * 300_000]
    rows = [(i, text, "old", "mine") for i, text in enumerate(texts)]
    input_df = table(spark, rows, "id INT, text STRING, ids STRING, _fields STRING")
    round_trip_df = decode(encode(input_df, PIECE_MODEL), PIECE_MODEL)
    expected = {
        i: (REFERENCE_TOKENIZER.encode(text or ""), text or "", "mine")
        for i, text, *_ in rows
    }
    assert by_id(round_trip_df.select("id", "ids", "decoded", "_fields")) == expected
    assert decode(encode(input_df.limit(0), PIECE_MODEL), PIECE_MODEL).count() == 0


def test_handles_invalid_utf8_and_out_of_vocabulary_ids(spark):
    # Deliberately invalid UTF-8.
    invalid_df = spark.range(1).select(
        F.lit(b"a\xe2\x82 \xff").cast("string").alias("text")
    )
    assert encode(invalid_df, PIECE_MODEL).select(
        "ids"
    ).first().ids == REFERENCE_TOKENIZER.encode(b"a\xe2\x82 \xff")
    ids = table(
        spark,
        [(1, None), (2, [-1]), (3, [None]), (4, [99_999])],
        "id INT, ids ARRAY<INT>",
    )
    unknown = REFERENCE_TOKENIZER.decode([0])
    assert by_id(decode(ids, PIECE_MODEL).drop("ids")) == {
        1: "",
        2: unknown,
        3: unknown,
        4: unknown,
    }


def test_rejects_non_bpe_model(tmp_path):
    (tmp_path / "defaults.model").write_bytes(b"")
    with pytest.raises(ValueError, match="is not of the BPE type"):
        PieceModel.read(tmp_path / "defaults.model")


def test_corpus_token_digests_match_sentencepiece(spark, study_dir, documents):
    def compute_digests(ids: list[int]) -> tuple[int, str, str]:
        texts = ",".join(map(str, ids)), REFERENCE_TOKENIZER.decode(ids)
        return len(ids), *(hashlib.sha256(text.encode()).hexdigest() for text in texts)

    expected = {
        row.doc_id: compute_digests(REFERENCE_TOKENIZER.encode(row.text))
        for row in documents.collect()
    }
    assert by_id(jobs.token_digests(spark, study_dir)) == expected
