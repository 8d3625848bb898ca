"""Read the vocabulary of a SentencePiece BPE model from its model file."""

import struct
from collections.abc import Iterator
from dataclasses import dataclass
from pathlib import Path

# Constants from the model file's protobuf format: piece types, field numbers and wire types.
NORMAL, UNKNOWN, CONTROL, USER_DEFINED, UNUSED, BYTE = range(1, 7)
_PIECES = 1
_TRAINER = 2
_NORMALIZER = 3
_DENORMALIZER = 5
_TEXT, _SCORE, _KIND = 1, 2, 3
_MODEL_TYPE = 3
_SPACE_AS_SUFFIX = 24
_BYTE_FALLBACK = 35
_UNKNOWN_SURFACE = 44
_CHARACTER_MAP = 2
_ADD_DUMMY_PREFIX = 3
_REMOVE_EXTRA_SPACES = 4
_ESCAPE_SPACES = 5
_BPE_MODEL_TYPE = 2
_VARINT = 0
_FIXED_64 = 1
_DELIMITED = 2
_FIXED_32 = 5

SPACE_MARK = "\N{LOWER ONE EIGHTH BLOCK}"


def _read_varint(message: bytes, offset: int) -> tuple[int, int]:
    value = shift = 0
    while message[offset] & 0x80:
        value |= (message[offset] & 0x7F) << shift
        offset, shift = offset + 1, shift + 7
    return value | message[offset] << shift, offset + 1


def _fields(message: bytes) -> Iterator[tuple[int, int | bytes]]:
    offset = 0
    while offset < len(message):
        tag, offset = _read_varint(message, offset)
        field_number, wire_type = divmod(tag, 8)
        if wire_type == _VARINT:
            value, offset = _read_varint(message, offset)
        else:
            if wire_type == _DELIMITED:
                size, offset = _read_varint(message, offset)
            else:
                size = {_FIXED_64: 8, _FIXED_32: 4}[wire_type]
            value = message[offset : offset + size]
            offset = offset + size
        yield field_number, value


@dataclass(frozen=True, slots=True)
class Piece:
    """A vocabulary entry. Spaces in its text are unescaped; higher scores merge first."""

    text: str
    score: float
    kind: int

    @property
    def byte(self) -> int:
        """The value of a byte piece, parsed from text such as <0x0A>."""
        return int(self.text[1:-1], 16)


@dataclass(frozen=True)
class PieceModel:
    """The vocabulary in token id order, with the settings needed for encoding and decoding."""

    pieces: tuple[Piece, ...]
    adds_leading_space: bool = True
    unknown_surface: str = " \N{DOUBLE QUESTION MARK} "

    @classmethod
    def read(cls, path: str | Path) -> "PieceModel":
        """Load a model from a local file. Executors do not need access to the file.

        Raises:
            ValueError: If the model is unsupported. It must be a BPE model with byte fallback and
                no text normalisation, as used by recent language models.
        """
        fields = list(_fields(Path(path).read_bytes()))
        trainer, normalizer, denormalizer = (
            dict(_fields(dict(fields).get(field_number, b"")))
            for field_number in (_TRAINER, _NORMALIZER, _DENORMALIZER)
        )
        pieces = tuple(
            Piece(
                entry[_TEXT].decode().replace(SPACE_MARK, " "),
                struct.unpack("<f", entry.get(_SCORE, bytes(4)))[0],
                entry.get(_KIND, NORMAL),
            )
            for entry in (
                dict(_fields(value))
                for field_number, value in fields
                if field_number == _PIECES
            )
        )
        texts = {piece.text for piece in pieces if piece.kind == NORMAL}
        checks = {
            "is not of the BPE type": trainer.get(_MODEL_TYPE) != _BPE_MODEL_TYPE,
            "has no byte fallback": not trainer.get(_BYTE_FALLBACK),
            "puts spaces after words": trainer.get(_SPACE_AS_SUFFIX),
            "maps characters": normalizer.get(_CHARACTER_MAP)
            or denormalizer.get(_CHARACTER_MAP),
            "removes spaces": normalizer.get(_REMOVE_EXTRA_SPACES, True),
            "does not mark spaces": not normalizer.get(_ESCAPE_SPACES, True),
            "has reserved pieces": any(
                piece.kind in (USER_DEFINED, UNUSED) for piece in pieces
            ),
            "merges characters that it lacks": not texts >= set("".join(texts)),
        }
        if errors := [message for message, failed in checks.items() if failed]:
            raise ValueError(f"The model in {path} {' and '.join(errors)}")
        return cls(
            pieces,
            bool(normalizer.get(_ADD_DUMMY_PREFIX, True)),
            trainer.get(_UNKNOWN_SURFACE, cls.unknown_surface.encode()).decode(),
        )
