"""From the bytes of one gzip CSV file to its records, a block at a time.

This is the one step of a load that has to go through a file in order. It runs inside a task.
"""

from __future__ import annotations

import gzip
import io
from collections.abc import Iterable, Iterator
from typing import BinaryIO

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

# A line that ends inside a quoted field, and one that leaves such a field by a quote in mid-field.
_UNCLOSED_QUOTE_PATTERN = r'^(?:(?:"(?:[^"]|"")*")?(?:[^",][^,]*)?,)*"(?:[^"]|"")*$'
_INVALID_CLOSING_QUOTE_PATTERN = r'^(?:[^"]|"")*"[^",\r]'
_BLOCK_CHARACTERS = 1 << 19
# A quote that is still open after this much text is taken for a stray one.
_LONGEST_RECORD_BYTES = 1 << 27


def read_records(packed: BinaryIO) -> Iterator[pa.StructArray]:
    """Runs of ``(record, unclosed)``, without blank lines and a byte-order mark.

    A line whose quote is never properly closed is a record by itself, marked ``unclosed``, and reading
    goes on with the next line. So no text is ever lost. A damaged file raises what ``gzip`` raises.
    """
    text = io.TextIOWrapper(
        gzip.GzipFile(fileobj=packed, mode="rb"), "utf-8-sig", "replace", newline="\n"
    )
    blocks = iter(lambda: text.read(_BLOCK_CHARACTERS) + text.readline(), "")
    lines = (
        pc.split_pattern(pa.array([block.removesuffix("\n")]), "\n").flatten()
        for block in blocks
    )
    for records in _iter_complete_records(lines):
        filled = records.filter(
            pc.invert(pc.is_in(records.field("record"), pa.array(["", "\r"])))
        )
        if len(filled):
            yield filled


def _iter_complete_records(blocks: Iterable[pa.Array]) -> Iterator[pa.StructArray]:
    waiting = []
    for lines in blocks:
        waiting.append(lines)
        too_long = (
            len(waiting) > 1
            and sum(block.nbytes for block in waiting) > _LONGEST_RECORD_BYTES
        )
        if len(waiting) == 1 or too_long or len(_find_closing_quotes(lines)[0]):
            records, rest = _join_lines(
                pa.concat_arrays(waiting), patient_from=int(too_long)
            )
            waiting = [rest] if len(rest) else []
            yield records
    if waiting:
        lines = pa.concat_arrays(waiting)
        yield _join_lines(lines, patient_from=len(lines))[0]


def _join_lines(lines: pa.Array, patient_from: int) -> tuple[pa.StructArray, pa.Array]:
    """The whole records, and the lines of one that is still open, if it starts at ``patient_from`` or later."""
    openers = _matches(lines, _UNCLOSED_QUOTE_PATTERN).nonzero()[0]
    starts = np.ones(len(lines), bool)
    unclosed = np.zeros(len(lines), bool)
    done, end = 0, len(lines)
    if len(openers):
        closers, badly = _find_closing_quotes(lines)
        next_closers = np.append(closers, end)[closers.searchsorted(openers + 1)]
        for opener, closer in zip(openers.tolist(), next_closers.tolist()):
            if opener < done:
                continue
            if closer == len(lines) and opener >= patient_from:
                end = opener
                break
            if closer == len(lines) or badly[closer]:
                unclosed[opener] = True
            else:
                starts[opener + 1 : closer + 1], done = False, closer + 1
    firsts = starts[:end].nonzero()[0]
    records = pc.binary_join(
        pa.ListArray.from_arrays(np.append(firsts, end).astype(np.int32), lines), "\n"
    )
    return (
        pa.StructArray.from_arrays([records, unclosed[firsts]], ["record", "unclosed"]),
        lines[end:],
    )


def _find_closing_quotes(lines: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The positions of the lines at which an open record ends, and for every line whether it would end badly."""
    badly = _matches(lines, _INVALID_CLOSING_QUOTE_PATTERN)
    return (
        badly
        | ~_matches(pc.utf8_replace_slice(lines, 0, 0, '"'), _UNCLOSED_QUOTE_PATTERN)
    ).nonzero()[0], badly


def _matches(lines: pa.Array, pattern: str) -> np.ndarray:
    return pc.match_substring_regex(lines, pattern).to_numpy(zero_copy_only=False)
