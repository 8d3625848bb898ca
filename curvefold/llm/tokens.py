"""Encode and decode text columns, matching the output of the SentencePiece library."""

import re
from collections.abc import Iterator
from functools import cached_property, partial
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from curvefold.functions.columns import quoted
from curvefold.llm import ragged
from curvefold.llm.frames import with_computed_columns
from curvefold.llm.piece_model import (
    BYTE,
    CONTROL,
    NORMAL,
    SPACE_MARK,
    Piece,
    PieceModel,
)
from curvefold.llm.prefix_table import PrefixTable

_ENCODE_CHUNK_SIZE = 1 << 20
_DECODE_CHUNK_SIZE = 1 << 18

_ESCAPED_BYTE = re.compile("[\udc80-\udcff]")


def _decode_utf8(texts: pa.LargeBinaryArray) -> pa.StringArray:
    """Decode bytes as UTF-8, replacing each invalid byte with U+FFFD."""
    try:
        return texts.cast(pa.string())
    except pa.ArrowInvalid:
        escaped = (text.decode(errors="surrogateescape") for text in texts.to_pylist())
        return pa.array(
            [_ESCAPED_BYTE.sub("\N{REPLACEMENT CHARACTER}", text) for text in escaped]
        )


def _is_continuation_byte(data: np.ndarray) -> np.ndarray:
    return data & 0xC0 == 0x80


class BatchEncoder:
    """Encodes Arrow text arrays, running each distinct word through the prefix table once per batch."""

    def __init__(self, model: PieceModel) -> None:
        self._model = model
        self._byte_ids = np.zeros(256, np.int32)
        self._may_join = np.tile(_is_continuation_byte(np.arange(256)), (256, 1))
        for token_id, piece in enumerate(model.pieces):
            if piece.kind == BYTE:
                self._byte_ids[piece.byte] = token_id
            elif piece.kind == NORMAL:
                for byte_pair in pairwise(piece.text.encode()):
                    self._may_join[byte_pair] = True

    @cached_property
    def _table(self) -> PrefixTable:
        return PrefixTable(self._model)

    def _normalised(self, texts: pa.Array) -> pa.LargeBinaryArray:
        texts = _decode_utf8(ragged.to_binary_array(texts))
        texts = ragged.to_binary_array(pc.replace_substring(texts, SPACE_MARK, " "))
        if not self._model.adds_leading_space:
            return texts
        is_empty = pc.equal(pc.binary_length(texts), 0)
        return pc.if_else(is_empty, texts, ragged.wrap_texts(texts, b" ", b""))

    def _words(
        self, texts: pa.LargeBinaryArray
    ) -> tuple[pa.LargeBinaryArray, np.ndarray]:
        """Split texts at byte pairs that no piece spans; return the words and per-text offsets."""
        data, offsets = ragged.flatten_bytes(texts)
        is_boundary = np.ones(len(data) + 1, bool)
        is_boundary[1:-1] = ~self._may_join.take(
            data[:-1].astype(np.uint16) << 8 | data[1:]
        )
        is_boundary[offsets] = True
        boundaries = np.flatnonzero(is_boundary)
        return ragged.unflatten_bytes(data, boundaries), np.searchsorted(
            boundaries, offsets
        )

    def _packed_ids(self, words: pa.LargeBinaryArray) -> pa.LargeBinaryArray:
        """Encode each word as packed 4-byte token ids, with byte fallback for unknown characters."""
        data, offsets = ragged.flatten_bytes(words)
        code_points = np.frombuffer(data.tobytes().decode().encode("utf-32-le"), "<u4")
        char_offsets = np.append(
            np.flatnonzero(~_is_continuation_byte(data)), len(data)
        )
        tokens, last_chars = self._table.encode(
            code_points, np.searchsorted(char_offsets, offsets)
        )

        is_unknown = tokens == self._table.no_token
        n_ids = np.where(
            is_unknown, char_offsets[last_chars + 1] - char_offsets[last_chars], 1
        )
        byte_positions = ragged.concat_ranges(char_offsets[last_chars], n_ids)
        ids = np.repeat(tokens, n_ids)
        ids = np.where(
            np.repeat(is_unknown, n_ids), self._byte_ids[data[byte_positions]], ids
        )
        return ragged.unflatten_bytes(ids, 4 * np.searchsorted(byte_positions, offsets))

    def __call__(self, texts: pa.Array) -> pa.ListArray:
        words, word_offsets = self._words(self._normalised(texts))
        dict_array = words.dictionary_encode()
        ids, offsets = ragged.flatten_bytes(
            self._packed_ids(dict_array.dictionary).take(dict_array.indices)
        )
        return ragged.to_list_array(ids.view(np.int32), offsets[word_offsets] // 4)


class BatchDecoder:
    """Decodes Arrow arrays of token id lists into text."""

    def __init__(self, model: PieceModel) -> None:
        def get_surface(piece: Piece, is_first: bool) -> bytes:
            if piece.kind == NORMAL:
                dummy_prefix = " " if is_first and model.adds_leading_space else ""
                return piece.text.removeprefix(dummy_prefix).encode()
            if piece.kind == BYTE:
                return bytes([piece.byte])
            return b"" if piece.kind == CONTROL else model.unknown_surface.encode()

        # Two entries per id (mid-text, then start of text), plus two for all out-of-vocabulary ids.
        surfaces = [
            get_surface(piece, is_first)
            for piece in model.pieces
            for is_first in (False, True)
        ]
        surfaces += [model.unknown_surface.encode()] * 2
        self._surfaces = pa.array(surfaces, pa.large_binary())
        self._is_visible = np.array([bool(text) for text in surfaces[::2]])
        self._foreign = len(model.pieces)

    def __call__(self, id_lists: pa.Array) -> pa.Array:
        offsets = ragged.lengths_to_offsets(ragged.list_lengths(id_lists))
        ids = id_lists.flatten().fill_null(-1).to_numpy().astype(np.int64)
        ids[(ids < 0) | (ids > self._foreign)] = self._foreign
        is_visible = self._is_visible.take(ids)
        visible_indices = np.append(np.flatnonzero(is_visible), len(ids))
        first_visible = visible_indices[np.searchsorted(visible_indices, offsets[:-1])]
        surface_indices = 2 * ids
        surface_indices[first_visible[first_visible < offsets[1:]]] += 1
        data, token_offsets = ragged.flatten_bytes(self._surfaces.take(surface_indices))

        # Split at control ids so that bytes on either side never decode as a single character.
        boundaries = np.union1d(offsets, np.flatnonzero(~is_visible))
        segments = _decode_utf8(ragged.unflatten_bytes(data, token_offsets[boundaries]))
        return pc.binary_join(
            ragged.to_list_array(segments, np.searchsorted(boundaries, offsets)), ""
        )


def _with_token_ids(
    documents: DataFrame,
    text_col: str,
    model: PieceModel,
    schema: str,
    decoder: BatchDecoder | None,
) -> DataFrame:
    codec_broadcast = documents.sparkSession.sparkContext.broadcast(
        (BatchEncoder(model), decoder)
    )

    def tokenise_batch(texts: pa.Array) -> list[pa.Array]:
        batch_encoder, batch_decoder = codec_broadcast.value
        id_lists = batch_encoder(texts)
        return [id_lists, batch_decoder(id_lists)] if batch_decoder else [id_lists]

    slice_batch = partial(ragged.text_slices, limit=_ENCODE_CHUNK_SIZE)
    return with_computed_columns(
        documents, text_col, tokenise_batch, schema, slice_batch
    )


def encode(
    documents: DataFrame, model: PieceModel, text: str = "text", ids: str = "ids"
) -> DataFrame:
    """Add a column of token ids for each text, without truncation, BOS/EOS ids or a shuffle.

    Null or empty texts give an empty array. Runtime is linear in text length, even for a single
    very long word. Invalid UTF-8 is replaced with U+FFFD. Merges with equal scores are applied left
    to right. Duplicate rows get identical ids, and empty input gives empty output. Other columns
    are preserved, but an existing column with the name given by ``ids`` is overwritten.
    """
    return _with_token_ids(
        documents, text, model, f"{quoted(ids)} ARRAY<INT>", decoder=None
    )


def round_trip(
    documents: DataFrame, model: PieceModel, text: str = "text"
) -> DataFrame:
    """Add ``ids`` and ``decoded`` columns, running ``encode`` then ``decode`` in a single worker."""
    return _with_token_ids(
        documents, text, model, "ids ARRAY<INT>, decoded STRING", BatchDecoder(model)
    )


def decode(
    documents: DataFrame, model: PieceModel, ids: str = "ids", text: str = "decoded"
) -> DataFrame:
    """Add a column with the decoded text of each token id array, without a shuffle.

    Null or empty arrays decode to an empty string, and control ids produce no output. Null or
    out-of-vocabulary ids decode as the unknown piece, and invalid UTF-8 bytes as U+FFFD.
    """
    decoder = documents.sparkSession.sparkContext.broadcast(BatchDecoder(model))

    def slice_batch(id_lists: pa.Array) -> Iterator[slice]:
        return ragged.bounded_slices(
            ragged.list_lengths(id_lists) + 1, _DECODE_CHUNK_SIZE
        )

    schema = f"{quoted(text)} STRING"
    return with_computed_columns(
        documents, ids, lambda id_lists: [decoder.value(id_lists)], schema, slice_batch
    )
