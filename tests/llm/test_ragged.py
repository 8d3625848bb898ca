import numpy as np
import pyarrow as pa
from hypothesis import given
from hypothesis import strategies as st

from curvefold.llm import ragged


@given(
    st.lists(
        st.sampled_from([b"a", b"\0", b"abcdefgh", b"12345678", b" ", b"\t", b"\x1c"])
    )
)
def test_word_hashes_match_iff_words_are_equal(parts):
    text = b"".join(parts)
    data = np.frombuffer(text, np.uint8)
    starts, ends = ragged.find_word_spans(data)
    words = [text[start:end] for start, end in zip(starts, ends)]
    hashes = ragged.hash_spans(data, starts, ends).tolist()
    assert words == text.split()
    assert len(set(hashes)) == len(set(words)) == len(set(zip(words, hashes)))


@given(st.lists(st.integers(0, 9)), st.integers(1, 12))
def test_bounded_slices_cover_input_and_respect_limit(weights, limit):
    parts = [
        weights[part] for part in ragged.bounded_slices(np.array(weights, int), limit)
    ]
    assert sum(parts, []) == weights
    assert all(sum(part) <= limit or len(part) == 1 for part in parts)


@given(st.lists(st.none() | st.text(max_size=5)), st.integers(0, 2))
def test_flatten_bytes_round_trips_sliced_column(texts, offset):
    column = ragged.to_binary_array(pa.array(texts, pa.string()))[offset:]
    expected = [(text or "").encode() for text in texts[offset:]]
    assert ragged.unflatten_bytes(*ragged.flatten_bytes(column)).to_pylist() == expected
