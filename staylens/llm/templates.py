"""Convert text to word templates, replacing numbers, names and units with typed placeholders."""

from __future__ import annotations

from collections.abc import Iterator
from functools import cache
from typing import NamedTuple

import numpy as np

from staylens.llm.words import (
    CAPITAL,
    DIGIT,
    find_in_sorted,
    hash_spans,
    stretches,
    find_word_spans,
)

LITERAL, NUMBER, UNIT, NAME = range(4)
# Each view masks the slot types up to and including its value. The first matches verbatim copies regardless
# of content. The second is robust to case changes, which break name detection.
VIEWS = np.array([[LITERAL], [UNIT], [NAME]])

# English slot values that do not start with a digit or capital. Pronouns are included as they change with names.
_SLOT_WORDS = {
    NUMBER: """zero one two three four five six seven eight nine ten eleven twelve thirteen fourteen fifteen sixteen
        seventeen eighteen nineteen twenty thirty forty fifty sixty seventy eighty ninety hundred thousand million
        billion half dozen""",
    UNIT: """mm cm m km millimeter millimeters centimeter centimeters meter meters metre metres kilometer kilometers
        kilometre kilometres inch inches foot feet ft yard yards mile miles mph kph acre acres hectare hectares
        mg g kg gram grams kilogram kilograms ounce ounces oz pound pounds lb lbs ton tons tonne tonnes
        ml l liter liters litre litres pint pints quart quarts gallon gallons
        second seconds minute minutes hour hours day days week weeks month months year years
        cent cents dollar dollars euro euros yen rupee rupees percent degree degrees celsius fahrenheit
        watt watts volt volts joule joules""",
    NAME: "he she him her his hers himself herself",
}
_PREFILTER_SIZE = 1 << 16


class Tokens(NamedTuple):
    """A tokenized chunk: the hash and slot type of each word, and the chunk's word offset in the text."""

    words: np.ndarray
    slots: np.ndarray
    offset: int

    def windows(self, width: int) -> np.ndarray:
        """Return the template hash of each sliding window of ``width`` words, indexed by ``[view, start]``."""
        num_words = len(self.words)
        is_masked = (self.slots > LITERAL) & (self.slots <= VIEWS)
        templates = np.where(is_masked, _placeholder_hashes()[self.slots], self.words)
        starts = (
            np.arange(max(num_words - width + 1, 0))
            + num_words * np.arange(len(VIEWS))[:, None]
        )
        return hash_spans(templates.ravel(), starts, starts + width)


def tokenize(content: bytes, overlap: int) -> Iterator[Tokens]:
    """Tokenize text into chunks that overlap by ``overlap`` words, ignoring case and punctuation."""
    slot_hashes, slot_types, prefilter = _build_slot_lookup()
    chunk = None
    for code_points, char_classes in stretches(content):
        starts, ends = find_word_spans(code_points, char_classes)
        word_hashes, first_char_classes = (
            hash_spans(code_points, starts, ends),
            char_classes[starts],
        )
        slots = (first_char_classes == DIGIT) * np.int8(NUMBER) + (
            first_char_classes == CAPITAL
        ) * np.int8(NAME)
        candidates = prefilter[word_hashes.astype(np.uint16)].nonzero()[0]
        found, positions = find_in_sorted(slot_hashes, word_hashes[candidates])
        slots[candidates[found]] = slot_types[positions]
        if chunk is None:
            chunk = Tokens(word_hashes, slots, 0)
        else:
            overlap_start = max(len(chunk.words) - overlap, 0)
            merged = (
                np.concatenate([old[overlap_start:], new])
                for old, new in zip(chunk, (word_hashes, slots))
            )
            chunk = Tokens(*merged, chunk.offset + overlap_start)
        yield chunk


def _hash_words(text: str) -> np.ndarray:
    code_points, char_classes = next(stretches(text.encode()))
    return hash_spans(code_points, *find_word_spans(code_points, char_classes))


@cache
def _placeholder_hashes() -> np.ndarray:
    return ~_hash_words("literal number unit name")


@cache
def _build_slot_lookup() -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the sorted hashes of ``_SLOT_WORDS``, their slot types, and a prefilter on their low 16 bits."""
    hashes, types = zip(
        *sorted(
            (word, slot)
            for slot, text in _SLOT_WORDS.items()
            for word in _hash_words(text)
        )
    )
    hashes = np.array(hashes)
    return (
        hashes,
        np.array(types, np.int8),
        np.bincount(hashes.astype(np.uint16), minlength=_PREFILTER_SIZE) > 0,
    )
