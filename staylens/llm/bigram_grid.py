"""Corpus bigrams, partitioned on a 2D grid so that each task needs only part of the vocabulary.

Words are hash-partitioned into slices and ranked by frequency within each. A (context, word) pair is
assigned to the cell indexed by their two slices, which spreads a hot word over a whole row and column.
Within a cell, pairs are shuffled as compressed arrays of small integers, at about three bytes per token.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial
from itertools import chain

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrays_zip,
    ceil,
    col,
    desc,
    inline,
    lit,
    monotonically_increasing_id,
    pmod,
    posexplode,
    row_number,
    xxhash64,
)
from pyspark.sql.types import ArrayType, StructType

from staylens.llm.tasks import Rows, map_groups, map_rows, text_bytes
from staylens.llm.words import iter_text_chunks
from staylens.sources.scratch import materialize, release

CELL_COLUMNS = ["context_slice", "word_slice"]

# End-of-text token, also used as the context of the first word. Words are lowercase, so it cannot collide.
_BOUNDARY_TOKEN = b"B"
_BYTES_PER_TOKEN = 7
_PAIRS_SCHEMA = "context_slice int, word_slice int, pairs binary"
_POSTINGS_SCHEMA = (
    f"{_PAIRS_SCHEMA}, uses binary, chunk long, first_row long, tokens long"
)


@dataclass(frozen=True)
class BigramGrid:
    """The DataFrames and training totals of a grid-partitioned corpus.

    ``documents`` has ``(row, doc_id, held_out)``. ``cells`` has each cell's training pairs with their
    counts. ``postings`` maps pairs to the rows that contain them; skewed cells are salted by ``part``.
    """

    documents: DataFrame
    cells: DataFrame
    postings: DataFrame
    slices: int
    train_tokens: int
    train_words: int


def build_bigram_grid(docs: DataFrame, block_tokens: int) -> BigramGrid:
    """Partition ``(doc_id, text, held_out)`` rows into chunks and cells of about ``block_tokens`` tokens."""
    rows = docs.select(
        monotonically_increasing_id().alias("row"),
        "doc_id",
        "held_out",
        text_bytes().alias("text"),
    )
    chunk_schema = StructType.fromDDL(
        "words array<binary>, counts array<long>, first_row long, runs binary"
    )
    chunk_schema.add("documents", ArrayType(rows.drop("text").schema))
    chunks = map_rows(
        rows, partial(_split_into_chunks, block_tokens=block_tokens), chunk_schema
    )
    chunks = materialize(chunks.withColumn("chunk", monotonically_increasing_id()))
    documents = materialize(chunks.select(inline("documents")))

    chunk_vocab = chunks.select(
        "chunk", posexplode(arrays_zip("words", "counts")).alias("code", "entry")
    )
    chunk_vocab = chunk_vocab.selectExpr(
        "chunk", "code", "entry.words AS word", "entry.counts AS count"
    )
    word_counts = materialize(
        chunk_vocab.groupBy("word").agg(F.sum("count").alias("count"))
    )
    train_tokens, train_words, vocab_size = word_counts.selectExpr(
        "ifnull(sum(count), 0)", "count_if(count > 0)", "count(*)"
    ).first()
    num_slices = max(
        1,
        math.ceil(math.sqrt(train_tokens / block_tokens)),
        math.ceil(2 * vocab_size / block_tokens),
    )
    rank = (
        row_number().over(Window.partitionBy("slice").orderBy(desc("count"), "word"))
        - 1
    )
    ranked_vocab = word_counts.withColumn(
        "slice", pmod(xxhash64("word"), lit(num_slices))
    ).withColumn("rank", rank)

    codes = chunk_vocab.join(ranked_vocab.hint("shuffle_hash"), "word")
    codes = materialize(codes.select("chunk", "code", "slice", "rank"))
    runs = chunks.select(col("chunk").alias("id"), "first_row", "runs")
    postings = runs.groupBy("id").cogroup(codes.groupBy("chunk"))
    postings = materialize(
        postings.applyInArrow(
            lambda runs, codes: _partition_pairs(runs, codes, num_slices),
            _POSTINGS_SCHEMA,
        )
    )
    release(chunks, word_counts, codes)

    parts_per_cell = postings.groupBy(*CELL_COLUMNS).agg(
        ceil(F.sum("tokens") / (4 * block_tokens)).alias("parts")
    )
    postings = postings.join(materialize(parts_per_cell), CELL_COLUMNS).withColumn(
        "part", pmod(xxhash64("chunk"), "parts")
    )
    merge_counts = partial(_merge_pair_counts, block_tokens=block_tokens)
    partial_counts = map_groups(
        postings.select(*CELL_COLUMNS, "part", "pairs"),
        [*CELL_COLUMNS, "part"],
        merge_counts,
        _PAIRS_SCHEMA,
    )
    return BigramGrid(
        documents,
        materialize(
            map_groups(partial_counts, CELL_COLUMNS, merge_counts, _PAIRS_SCHEMA)
        ),
        postings,
        num_slices,
        train_tokens,
        train_words,
    )


def pack_arrays(*arrays: np.ndarray) -> bytes:
    """Serialize non-negative integer arrays as zstd-compressed byte planes."""
    sizes = [
        (len(values), np.min_scalar_type(values.max(initial=0)).itemsize)
        for values in arrays
    ]
    downcast = (
        values.astype(f"<u{width}").view(np.uint8)
        for values, (_, width) in zip(arrays, sizes)
    )
    planes = [
        values[byte::width]
        for values, (_, width) in zip(downcast, sizes)
        for byte in range(width)
    ]
    header = np.array([len(arrays), *chain(*sizes)], "<u4").tobytes()
    return header + pa.compress(np.concatenate(planes), "zstd", asbytes=True)


def unpack_arrays(packed: bytes) -> list[np.ndarray]:
    """Deserialize the output of ``pack_arrays`` into int64 arrays."""
    sizes = np.frombuffer(packed, "<u4", 2 * packed[0], 4).reshape(-1, 2).astype(int)
    ends = sizes.prod(axis=1).cumsum()
    payload = np.frombuffer(
        pa.decompress(packed[4 + 8 * len(sizes) :], ends[-1], "zstd", asbytes=True),
        np.uint8,
    )
    return [
        np.stack(planes.reshape(width, length), axis=1)
        .view(f"<u{width}")
        .ravel()
        .astype(np.int64)
        for planes, (length, width) in zip(np.split(payload, ends[:-1]), sizes)
    ]


def unpack_pairs(packed: bytes) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Decode sorted pairs into context ranks, word ranks and training counts."""
    context_deltas, words, counts = unpack_arrays(packed)
    return context_deltas.cumsum(), words, counts


def encode_pair_keys(contexts: np.ndarray, words: np.ndarray) -> np.ndarray:
    """Encode each pair as a single integer key that sorts in storage order."""
    return contexts << 32 | words


def _pack_pairs(keys: np.ndarray, counts: np.ndarray) -> bytes:
    return pack_arrays(np.diff(keys >> 32, prepend=0), keys & 0xFFFFFFFF, counts)


class _Chunk:
    """A buffer of texts to dictionary-encode with a local vocabulary. Each token run starts with its context token."""

    def __init__(self):
        self._runs: list[tuple[int, bool, bytes]] = []
        self.documents: list[tuple] = []
        self.size = 0

    def add(self, row_id: int, is_train: bool, segments: list[bytes]) -> None:
        self._runs.append((row_id, is_train, b" ".join(segments)))
        self.size += len(self._runs[-1][-1]) + _BYTES_PER_TOKEN

    def as_row(self) -> tuple:
        row_ids, is_train, runs = zip(*self._runs)
        tokenized = pc.ascii_split_whitespace(
            pa.array(runs, pa.binary()).view(pa.string())
        )
        encoded = tokenized.flatten().view(pa.binary()).dictionary_encode()
        lengths = tokenized.value_lengths().to_numpy()
        words = encoded.dictionary.to_numpy(zero_copy_only=False)
        tokens = encoded.indices.to_numpy()
        train_mask = np.repeat(is_train, lengths)
        train_mask[lengths.cumsum() - lengths] = False
        counts = np.bincount(tokens[train_mask], minlength=len(words))
        packed = pack_arrays(
            np.array(row_ids) - row_ids[0], np.array(is_train, int), lengths, tokens
        )
        return words, counts, row_ids[0], packed, self.documents


def _split_into_chunks(rows: Rows, block_tokens: int) -> Iterator[tuple]:
    """Yield chunks of about ``block_tokens`` tokens. A longer text spans multiple chunks."""
    chunk = _Chunk()
    target_bytes = block_tokens * _BYTES_PER_TOKEN
    for row_id, doc_id, held_out, text in map(dict.values, rows):
        run = [_BOUNDARY_TOKEN]
        for segment in filter(None, iter_text_chunks(text)):
            if len(run) > 1:
                chunk.add(row_id, not held_out, run)
            run = [run[-1].rsplit(None, 1)[-1], segment]
            if chunk.size >= target_bytes:
                yield chunk.as_row()
                chunk = _Chunk()
        chunk.add(row_id, not held_out, [*run, _BOUNDARY_TOKEN])
        chunk.documents.append((row_id, doc_id, held_out))
        if chunk.size >= target_bytes:
            yield chunk.as_row()
            chunk = _Chunk()
    if chunk.size:
        yield chunk.as_row()


def _partition_pairs(runs: pa.Table, codes: pa.Table, num_slices: int) -> pa.Table:
    """Build one chunk's postings per cell: distinct pairs, their training counts and the rows containing each."""
    chunk_id, first_row, packed = runs.to_pylist()[0].values()
    row_offsets, is_train, lengths, tokens = unpack_arrays(packed)
    codes = codes.sort_by("code")
    slice_by_code = codes["slice"].to_numpy().astype(np.int32)
    rank_by_code = codes["rank"].to_numpy().astype(np.int64)
    run_ids = np.arange(len(lengths), dtype=np.int32).repeat(lengths)
    cell_ids = slice_by_code[tokens[:-1]] * num_slices + slice_by_code[tokens[1:]]
    cell_ids[run_ids[:-1] != run_ids[1:]] = sentinel_cell = num_slices * num_slices
    cell_order = cell_ids.astype(np.min_scalar_type(sentinel_cell)).argsort(
        kind="stable"
    )

    postings = []
    for positions in np.split(
        cell_order, np.diff(cell_ids[cell_order]).nonzero()[0] + 1
    ):
        if (cell := int(cell_ids[positions[0]])) != sentinel_cell:
            keys = encode_pair_keys(
                rank_by_code[tokens[positions]], rank_by_code[tokens[positions + 1]]
            )
            order = keys.argsort(kind="stable")
            keys = keys[order]
            pair_run_ids = run_ids[positions[order]]
            starts = np.diff(keys, prepend=-1).nonzero()[0]
            pairs = _pack_pairs(
                keys[starts], np.add.reduceat(is_train[pair_run_ids], starts)
            )
            occurrences = pack_arrays(
                np.diff(starts, append=len(keys)), row_offsets[pair_run_ids]
            )
            postings.append(
                (
                    *divmod(cell, num_slices),
                    pairs,
                    occurrences,
                    chunk_id,
                    first_row,
                    len(positions),
                )
            )
    names = [field.split()[0] for field in _POSTINGS_SCHEMA.split(", ")]
    types = [pa.int32()] * 2 + [pa.binary()] * 2 + [pa.int64()] * 3
    return pa.table(list(map(pa.array, zip(*postings), types)), names)


def _merge_pair_counts(rows: Rows, block_tokens: int) -> Iterator[tuple]:
    """Sum a cell's training counts by pair, compacting the buffer whenever ``block_tokens`` pairs are pending."""

    def sum_by_key(
        batches: list[tuple[np.ndarray, np.ndarray]],
    ) -> tuple[np.ndarray, np.ndarray]:
        keys, counts = map(np.concatenate, zip(*batches))
        order = keys.argsort(kind="stable")
        starts = np.diff(keys[order], prepend=-1).nonzero()[0]
        return keys[order[starts]], np.add.reduceat(counts[order], starts)

    batches, num_pending = [], 0
    for row in rows:
        contexts, words, counts = unpack_pairs(row["pairs"])
        batches.append(
            (encode_pair_keys(contexts, words)[counts > 0], counts[counts > 0])
        )
        num_pending += len(counts)
        if num_pending >= block_tokens:
            batches, num_pending = [sum_by_key(batches)], 0
    yield row["context_slice"], row["word_slice"], _pack_pairs(*sum_by_key(batches))
