"""Word tokenization and hashing, processed in bounded-size chunks."""

from __future__ import annotations

import re
import unicodedata
from collections.abc import Iterator
from functools import cache

import numpy as np

# Character classes. Each ideograph is its own word; runs of the higher-numbered classes form words.
OTHER, IDEOGRAPH, LETTER, CAPITAL, DIGIT = range(5)

_CHUNK_SIZE = 1 << 16
_ASCII_SPACE = re.compile(rb"[\x20\x09-\x0d]")
_WORD_SEPARATOR = re.compile(r"[^\w.,]")
# All letters and digits are in the first four Unicode planes.
_NUM_CODE_POINTS = 0x40000
_HASH_BASE = 0x9E3779B97F4A7C15
# The shifts and multipliers of the SplitMix64 finalizer.
_HASH_MIX_STEPS = ((30, 0xBF58476D1CE4E5B9), (27, 0x94D049BB133111EB))


def iter_text_chunks(content: bytes) -> Iterator[bytes]:
    """Yield text chunks split at ASCII whitespace, stripped and with A-Z lowercased."""
    start = 0
    while start < len(content):
        separator = _ASCII_SPACE.search(content, start + _CHUNK_SIZE)
        end = separator.end() if separator else len(content)
        yield content[start:end].lower().strip()
        start = end


def stretches(content: bytes) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield lowercased code points and their character classes, in chunks split at word boundaries.

    The text is NFKC-normalized first, so full-width or decomposed letters match their standard forms.
    """
    text = unicodedata.normalize("NFKC", content.decode(errors="replace")).replace(
        "ß", "ss"
    )
    lowercase_table, class_table = _build_character_tables()
    start = 0
    while start < len(text):
        separator = _WORD_SEPARATOR.search(
            text, start + _CHUNK_SIZE, start + 2 * _CHUNK_SIZE
        )
        end = separator.end() if separator else start + 2 * _CHUNK_SIZE
        code_points = np.frombuffer(
            text[start:end].encode("utf-32-le"), np.uint32
        ).astype(np.intp)
        yield lowercase_table.take(code_points, mode="clip"), class_table.take(
            code_points, mode="clip"
        )
        start = end


def find_word_spans(
    code_points: np.ndarray, char_classes: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return word start and end offsets in a chunk. A period or comma between digits is part of the number."""
    is_joinable = char_classes >= LETTER
    is_digit = char_classes == DIGIT
    if is_digit.any():
        is_joinable[1:-1] |= (
            is_digit[:-2]
            & is_digit[2:]
            & ((code_points[1:-1] == ord(".")) | (code_points[1:-1] == ord(",")))
        )
    in_word = is_joinable | (char_classes == IDEOGRAPH)
    is_boundary = np.ones(len(code_points) + 1, bool)
    is_boundary[1:-1] = ~(is_joinable[:-1] & is_joinable[1:])
    return (in_word & is_boundary[:-1]).nonzero()[0], (
        in_word & is_boundary[1:]
    ).nonzero()[0] + 1


def hash_spans(values: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Compute a 64-bit hash of each ``values[start:end]`` from one pass of polynomial prefix sums."""
    powers, inverses = _hash_base_powers(max(len(values), _CHUNK_SIZE).bit_length())
    prefix_sums = np.zeros(len(values) + 1, np.uint64)
    (values * powers[: len(values)]).cumsum(out=prefix_sums[1:])
    hashes = (prefix_sums[ends] - prefix_sums[starts]) * inverses[starts]
    for shift, multiplier in _HASH_MIX_STEPS:
        hashes ^= hashes >> np.uint64(shift)
        hashes *= np.uint64(multiplier)
    return hashes ^ (hashes >> np.uint64(31))


def find_in_sorted(
    sorted_array: np.ndarray, values: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return a mask of the ``values`` found in ``sorted_array``, and the positions of those matches in it."""
    if not len(sorted_array):
        return np.zeros(len(values), bool), np.zeros(0, np.intp)
    positions = sorted_array.searchsorted(values)
    found = sorted_array.take(positions, mode="clip") == values
    return found, positions[found]


@cache
def _hash_base_powers(bits: int) -> tuple[np.ndarray, np.ndarray]:
    return tuple(
        np.full(1 << bits, base, np.uint64).cumprod()
        for base in (_HASH_BASE, pow(_HASH_BASE, -1, 1 << 64))
    )


@cache
def _build_character_tables() -> tuple[np.ndarray, np.ndarray]:
    lowercase_table = np.fromiter(
        (ord(chr(cp).casefold()[0]) for cp in range(_NUM_CODE_POINTS)), np.uint64
    )
    return lowercase_table, np.fromiter(
        (_classify_character(chr(cp)) for cp in range(_NUM_CODE_POINTS)), np.uint8
    )


def _classify_character(character: str) -> int:
    category = unicodedata.category(character)
    if category in ("Lu", "Lt"):
        return CAPITAL
    if category == "Lo" and unicodedata.east_asian_width(character) == "W":
        return IDEOGRAPH
    return {"L": LETTER, "M": LETTER, "N": DIGIT}.get(category[0], OTHER)
