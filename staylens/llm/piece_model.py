"""Parse the vocabulary and settings of a SentencePiece model file."""

from __future__ import annotations

import struct
from collections.abc import Iterator
from dataclasses import dataclass

# Piece types and protobuf field numbers, as defined by the public SentencePiece model format.
NORMAL, UNKNOWN, CONTROL, USER_DEFINED, UNUSED, BYTE = range(1, 7)
_PIECE = 1
_TRAINER = 2
_NORMALIZER = 3
_DENORMALIZER = 5
_TEXT, _SCORE, _TYPE = 1, 2, 3
_MODEL_TYPE = 3
_SPACE_AS_SUFFIX = 24
_BYTE_FALLBACK = 35
_CHARACTER_MAP = 2
_DUMMY_PREFIX = 3
_REMOVE_EXTRA_SPACES = 4
_ESCAPE_SPACES = 5
_BPE_MODEL_TYPE = 2


@dataclass(frozen=True)
class PieceModel:
    """Piece strings, merge scores and types indexed by token id, and whether a space is prepended to the input."""

    pieces: list[str]
    scores: list[float]
    types: list[int]
    dummy_prefix: bool


def parse_model(content: bytes) -> PieceModel:
    """Parse a BPE model with byte fallback and no character or whitespace normalization.

    Raises ``ValueError`` for any other model, since it would produce incorrect encodings.
    """
    fields = list(_fields(content))
    entries = [
        dict(_fields(value)) for field_number, value in fields if field_number == _PIECE
    ]
    trainer, normalizer, denormalizer = (
        dict(_fields(dict(fields).get(field_number, b"")))
        for field_number in (_TRAINER, _NORMALIZER, _DENORMALIZER)
    )
    types = [entry.get(_TYPE, NORMAL) for entry in entries]
    unsupported = {
        "a type other than BPE": trainer.get(_MODEL_TYPE) != _BPE_MODEL_TYPE,
        "no byte fallback": not trainer.get(_BYTE_FALLBACK),
        "a character map": normalizer.get(_CHARACTER_MAP)
        or denormalizer.get(_CHARACTER_MAP),
        "merged spaces": normalizer.get(_REMOVE_EXTRA_SPACES, 1),
        "unmarked or trailing spaces": not normalizer.get(_ESCAPE_SPACES, 1)
        or trainer.get(_SPACE_AS_SUFFIX),
        "user-defined or unused pieces": {USER_DEFINED, UNUSED} & set(types),
    }
    if reasons := [reason for reason, applies in unsupported.items() if applies]:
        raise ValueError(
            f"Unsupported SentencePiece model: it has {', '.join(reasons)}"
        )
    return PieceModel(
        pieces=[entry[_TEXT].decode() for entry in entries],
        scores=[
            struct.unpack("<f", entry.get(_SCORE, bytes(4)))[0] for entry in entries
        ],
        types=types,
        dummy_prefix=bool(normalizer.get(_DUMMY_PREFIX, 1)),
    )


def _fields(message: bytes) -> Iterator[tuple[int, int | bytes]]:
    """Yield ``(field_number, value)`` for each field of a protobuf message."""
    offset = 0
    while offset < len(message):
        tag, offset = _read_varint(message, offset)
        field_number, wire_type = divmod(tag, 8)
        if wire_type == 0:
            value, offset = _read_varint(message, offset)
        else:
            size, offset = (
                _read_varint(message, offset)
                if wire_type == 2
                else (8 if wire_type == 1 else 4, offset)
            )
            value = message[offset : offset + size]
            offset = offset + size
        yield field_number, value


def _read_varint(message: bytes, offset: int) -> tuple[int, int]:
    value = shift = 0
    while message[offset] >= 0x80:
        value = value | (message[offset] & 0x7F) << shift
        shift = shift + 7
        offset = offset + 1
    return value | message[offset] << shift, offset + 1
