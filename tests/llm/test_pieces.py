"""Tests for the backtracking encoder and the decoder against the SentencePiece library."""

import hashlib
import os
import random
from pathlib import Path

import pytest
import sentencepiece

from staylens.llm import queries
from staylens.llm.piece_model import parse_model
from staylens.llm.pieces import DEFAULT_MODEL, PieceCodec, decode_ids, encode_texts
from tests.llm.support import documents, make_edge_case_rows, with_conflicting_columns
from tests.support.compare import collect_sorted_rows


@pytest.fixture(scope="module")
def model_bytes():
    return Path(os.environ["TOKENIZER_DIR"], DEFAULT_MODEL).read_bytes()


@pytest.fixture(scope="module")
def codec(model_bytes):
    return PieceCodec(parse_model(model_bytes))


@pytest.fixture(scope="module")
def library(model_bytes):
    return sentencepiece.SentencePieceProcessor(model_proto=model_bytes)


def test_encoding_pieces_and_random_sequences_matches_sentencepiece(codec, library):
    pieces = [library.id_to_piece(id_) for id_ in range(len(library))]
    rng = random.Random(1)
    sequences = (
        "".join(rng.choices(pieces[: rng.choice([600, 32000])], k=rng.randint(2, 12)))
        for _ in range(8000)
    )
    for text in (*pieces, *sequences):
        assert codec.encode(text).tolist() == library.encode(text), text


def test_tied_merges_and_unknown_characters_match_sentencepiece(codec, library):
    rng = random.Random(2)
    repeats = (
        affix + unit * count + affix
        for unit in (" ", "-", "ab")
        for count in range(70)
        for affix in ("x", "")
    )
    noise = (
        "".join(rng.choices("    ▁\n\r\tae=*.0\x00𐍈�灯", k=rng.randrange(40)))
        for _ in range(8000)
    )
    for text in (*repeats, *noise, " " * 100_001, "ha" * 50_000):
        ids = codec.encode(text).tolist()
        assert ids == library.encode(text) and codec.decode(ids) == library.decode(
            ids
        ), repr(text)


def test_decoding_random_ids_matches_sentencepiece(codec, library):
    rng = random.Random(3)
    candidate_ids = [
        0,
        1,
        2,
        35,
        259,
        264,
        28705,
        28708,
        *(3 + byte for byte in "▁𐍈é".encode()),
        3 + 0xED,
        3 + 0xA0,
    ]
    for ids in (rng.choices(candidate_ids, k=rng.randrange(7)) for _ in range(20_000)):
        assert codec.decode(ids) == library.decode(ids), ids


def test_rejects_unsupported_model_type():
    with pytest.raises(ValueError, match="a type other than BPE"):
        parse_model(b"")


def test_edge_case_rows_round_trip(spark):
    docs = with_conflicting_columns(documents(spark, make_edge_case_rows()))
    assert collect_sorted_rows(decode_ids(encode_texts(docs))) == collect_sorted_rows(
        docs.selectExpr("doc_id", "ifnull(text, '')")
    )
    assert decode_ids(encode_texts(docs.limit(0))).isEmpty()


def test_out_of_vocabulary_ids_decode_to_null(spark):
    encoded = spark.createDataFrame(
        enumerate([None, [None], [-1], [32000], []]),
        "doc_id long, token_ids array<int>",
    )
    assert collect_sorted_rows(decode_ids(encoded)) == list(
        enumerate([None, None, None, None, ""])
    )


def test_sample_digests_match_sentencepiece(spark, sample_folder, library):
    def compute_digests(ids):
        return (
            hashlib.sha256(text.encode()).hexdigest()
            for text in (",".join(map(str, ids)), library.decode(ids))
        )

    docs = collect_sorted_rows(
        queries.read_table(spark, sample_folder, "documents"), "doc_id", "text"
    )
    expected = [
        (doc_id, len(ids), *compute_digests(ids))
        for doc_id, text in docs
        for ids in [library.encode(text)]
    ]
    assert (
        collect_sorted_rows(queries.token_round_trip(spark, sample_folder)) == expected
    )
