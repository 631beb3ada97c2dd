"""SentencePiece BPE encoding and decoding with a backtracking encoder.

A sequence of pieces is the BPE encoding of its text if and only if re-merging the characters of each
adjacent pair reproduces that pair. The encoder therefore never runs the merges on the input text.
It takes the longest Aho-Corasick match at the current position that is compatible with the previous
piece, and backtracks if there is none. A bitset records dead-end positions so that none is retried,
which keeps the running time linear.
"""

from __future__ import annotations

import os
import re
from array import array
from collections.abc import Callable, Iterable, Iterator, Sequence
from functools import lru_cache
from pathlib import Path

import ahocorasick
import numpy as np
from pyspark.sql import DataFrame

from staylens.llm.piece_model import (
    BYTE,
    CONTROL,
    NORMAL,
    UNKNOWN,
    PieceModel,
    parse_model,
)
from staylens.llm.tasks import Rows, map_rows, map_texts

DEFAULT_MODEL = "piece_bpe_32k.model"

_SPACE_MARKER = "▁"
_UNKNOWN_TEXT = " ⁇ "
_ESCAPED_BYTE_PATTERN = re.compile("[\udc80-\udcff]")
_CHUNK_SIZE = 1 << 16
_MAX_CACHE_ENTRIES = 600_000
_MAX_CACHE_KEY_LENGTH = 48
# Packs two token ids into one integer key. Larger than any vocabulary size.
_PAIR_KEY_MULTIPLIER = 10_000_019


class _BoundedCache(dict):
    """Memoizes a function for integer and short string keys, evicting all entries when full."""

    def __init__(self, func: Callable):
        self._function = func

    def __missing__(self, key):
        if isinstance(key, str) and len(key) > _MAX_CACHE_KEY_LENGTH:
            return self._function(key)
        if len(self) >= _MAX_CACHE_ENTRIES:
            self.clear()
        result = self[key] = self._function(key)
        return result


class PieceCodec:
    """Encodes text to the same token ids as the SentencePiece library, and decodes ids back to text."""

    def __init__(self, model: PieceModel):
        self._model = model
        vocab = {
            model.pieces[id_]: id_
            for id_, kind in enumerate(model.types)
            if kind == NORMAL
        }
        self._scores = {piece: model.scores[id_] for piece, id_ in vocab.items()}
        self._surfaces = np.array(
            list(map(_piece_to_bytes, model.pieces, model.types)), object
        )
        self._is_control = np.array(model.types) == CONTROL
        self._byte_ids = {
            self._surfaces[id_][0]: id_
            for id_, kind in enumerate(model.types)
            if kind == BYTE
        }

        self._alphabet = set("".join(vocab))
        if not self._alphabet <= vocab.keys() or any(
            _SPACE_MARKER in piece.lstrip(_SPACE_MARKER) for piece in vocab
        ):
            raise ValueError(
                "Unsupported SentencePiece model: a piece spans words, or has a character without an id"
            )
        # No piece extends past a word (a single-script run plus leading spaces), so words are encoded independently.
        run_pattern = "".join(
            f"[{re.escape(char_group)}]+|"
            for char_group in _find_character_groups(vocab)
        )
        self._words = re.compile(f"{_SPACE_MARKER}*(?:{run_pattern}.)", re.DOTALL)
        self._word_end = re.compile(f"[^{_SPACE_MARKER}](?={_SPACE_MARKER})")

        self._automaton = ahocorasick.Automaton()
        for piece, id_ in vocab.items():
            if self._merge(piece) == [piece]:
                self._automaton.add_word(piece, (id_, len(piece)))
        self._automaton.make_automaton()
        # Map each piece to the pieces that are its prefixes (including itself), longest first.
        self._prefixes = {
            id_: [
                self._automaton.get(piece[:end])
                for end in range(size, 0, -1)
                if piece[:end] in self._automaton
            ]
            for piece, (id_, size) in self._automaton.items()
        }
        self._compatible, self._word_ids = _BoundedCache(self._remerges), _BoundedCache(
            self._encode_word
        )

    def encode(self, text: str) -> np.ndarray:
        """Encode ``text`` to token ids, without BOS or EOS tokens."""
        escaped = (" " + text if text and self._model.dummy_prefix else text).replace(
            " ", _SPACE_MARKER
        )
        ids, start = bytearray(), 0
        while start < len(escaped):
            boundary = self._word_end.search(escaped, start + _CHUNK_SIZE)
            end = boundary.end() if boundary else len(escaped)
            ids += b"".join(
                map(
                    self._word_ids.__getitem__, self._words.findall(escaped, start, end)
                )
            )
            start = end
        return np.frombuffer(ids, np.intc)

    def decode(self, ids: Sequence[int]) -> str:
        """Decode ``ids`` to text, skipping control tokens and replacing each invalid UTF-8 byte with U+FFFD."""
        ids = np.asarray(ids, np.intc)
        is_control = self._is_control[ids]
        text = "".join(map(self._spell, np.split(ids, is_control.nonzero()[0])))
        first_piece = (
            "" if is_control.all() else self._model.pieces[ids[is_control.argmin()]]
        )
        return (
            text[1:]
            if self._model.dummy_prefix and first_piece.startswith(_SPACE_MARKER)
            else text
        )

    def knows(self, ids: Sequence[int | None]) -> bool:
        """Return whether all ``ids`` are in the vocabulary."""
        return (
            None not in ids
            and 0 <= min(ids, default=0)
            and max(ids, default=0) < len(self._surfaces)
        )

    def _spell(self, ids: np.ndarray) -> str:
        chunks = (
            self._surfaces[ids[pos : pos + _CHUNK_SIZE]].tolist()
            for pos in range(0, len(ids), _CHUNK_SIZE)
        )
        content = b"".join(map(b"".join, chunks))
        try:
            return content.decode()
        except UnicodeDecodeError:
            return _ESCAPED_BYTE_PATTERN.sub(
                "�", content.decode(errors="surrogateescape")
            )

    def _encode_word(self, word: str) -> bytes:
        if word and word[-1] not in self._alphabet:
            return (
                self._word_ids[word[:-1]]
                + array("i", map(self._byte_ids.get, word[-1].encode())).tobytes()
            )
        # Matches are ordered by end position, so the last match for each start position is the longest.
        longest_match = [0] * len(word)
        for last_pos, (id_, size) in self._automaton.iter(word):
            longest_match[last_pos + 1 - size] = id_

        dead_ends = bytearray(len(word) // 8 + 1)
        compatible = self._compatible
        ids, pos = [], 0
        while pos < len(word):
            for id_, size in self._prefixes[longest_match[pos]]:
                end = pos + size
                if not dead_ends[end >> 3] >> (end & 7) & 1 and (
                    not ids or compatible[ids[-1] * _PAIR_KEY_MULTIPLIER + id_]
                ):
                    ids.append(id_)
                    pos = end
                    break
            else:
                dead_ends[pos >> 3] |= 1 << (pos & 7)
                pos -= len(self._model.pieces[ids.pop()])
        return array("i", ids).tobytes()

    def _remerges(self, pair_key: int) -> bool:
        pair = [
            self._model.pieces[id_] for id_ in divmod(pair_key, _PAIR_KEY_MULTIPLIER)
        ]
        return self._merge("".join(pair)) == pair

    def _merge(self, text: str) -> list[str]:
        """Apply BPE merges to ``text``, taking the highest-scoring pair first and the leftmost on ties."""
        parts = list(text)
        get_score = self._scores.get
        neg_inf = float("-inf")
        scores = [
            get_score(left + right, neg_inf) for left, right in zip(parts, parts[1:])
        ]
        while scores and (best_score := max(scores)) > neg_inf:
            pos = scores.index(best_score)
            parts[pos] += parts.pop(pos + 1)
            del scores[pos]
            if pos:
                scores[pos - 1] = get_score(parts[pos - 1] + parts[pos], neg_inf)
            if pos < len(scores):
                scores[pos] = get_score(parts[pos] + parts[pos + 1], neg_inf)
        return parts


def encode_texts(
    docs: DataFrame, model_path: str | None = None, decode: bool = False
) -> DataFrame:
    """Return ``(doc_id, token_ids)`` for every row, plus the round-tripped ``decoded`` text if ``decode`` is set.

    Null or empty text produces no tokens. Each row is encoded in full and independently, so ``doc_id``
    may be duplicated or null. Other columns are ignored, and empty input returns no rows. The model file
    is read on the driver and defaults to the one in ``$TOKENIZER_DIR``.
    """
    get_codec = _make_codec_loader(model_path)

    def encode_text(content: bytes) -> tuple:
        ids = get_codec().encode(content.decode(errors="replace"))
        return (ids, get_codec().decode(ids)) if decode else (ids,)

    return map_texts(
        docs,
        encode_text,
        "token_ids array<int>" + (", decoded string" if decode else ""),
    )


def decode_ids(encoded: DataFrame, model_path: str | None = None) -> DataFrame:
    """Return ``(doc_id, decoded)`` per row, with null text if ``token_ids`` is null or has a null or unknown id."""
    get_codec = _make_codec_loader(model_path)

    def decode_rows(rows: Rows) -> Iterator[tuple]:
        for doc_id, ids in map(dict.values, rows):
            yield doc_id, (
                get_codec().decode(ids)
                if ids is not None and get_codec().knows(ids)
                else None
            )

    schema = encoded.selectExpr("doc_id", "string(NULL) AS decoded").schema
    return map_rows(encoded.select("doc_id", "token_ids"), decode_rows, schema)


def _make_codec_loader(model_path: str | None) -> Callable[[], PieceCodec]:
    """Return a loader that lets tasks reuse their worker process's codec and its word cache."""
    content = Path(
        model_path or os.path.join(os.environ["TOKENIZER_DIR"], DEFAULT_MODEL)
    ).read_bytes()
    parse_model(content)
    return lambda: _load_codec(content)


@lru_cache(maxsize=1)
def _load_codec(content: bytes) -> PieceCodec:
    return PieceCodec(parse_model(content))


def _find_character_groups(pieces: Iterable[str]) -> list[str]:
    """Group characters connected by co-occurrence in a piece, largest group first. No piece spans two groups."""
    group_by_char: dict[str, frozenset[str]] = {}
    for chars in (piece.lstrip(_SPACE_MARKER) for piece in pieces):
        if len(chars) > 1 and not group_by_char.get(chars[0], frozenset()).issuperset(
            chars
        ):
            merged = frozenset(chars).union(
                *(group_by_char.get(char, ()) for char in chars)
            )
            group_by_char.update(dict.fromkeys(merged, merged))
    return sorted(
        ("".join(sorted(group)) for group in set(group_by_char.values())),
        key=len,
        reverse=True,
    )


def _piece_to_bytes(piece: str, kind: int) -> bytes:
    if kind == BYTE:
        return bytes([int(piece[1:-1], 16)])
    return (
        {CONTROL: "", UNKNOWN: _UNKNOWN_TEXT}
        .get(kind, piece.replace(_SPACE_MARKER, " "))
        .encode()
    )
