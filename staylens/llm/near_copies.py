"""Near-duplicate detection with SimHash (Charikar 2002; Manku, Jain and Das Sarma 2007).

Fingerprints are deduplicated first, then bucketed so that any two within the Hamming radius share at
least one bucket. Each bucket is compared using bit slicing. Tasks emit a spanning forest instead of
all matching pairs, and the forests are merged into connected components. No matching pair is missed.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from functools import partial
from itertools import combinations, repeat

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    ceil,
    coalesce,
    col,
    count,
    explode,
    lit,
    xxhash64,
)
from xxhash import xxh64_intdigest

from staylens.llm.bit_slices import find_component_roots
from staylens.llm.tasks import map_texts
from staylens.llm.verdicts import document_key, keep_one_per_group
from staylens.llm.words import iter_text_chunks
from staylens.operators.components import connected_components
from staylens.operators.skew import join_lookup
from staylens.sources.scratch import materialize
from staylens.sources.shipping import ship_package

_BITS_OF_BYTE = np.unpackbits(
    np.arange(256, dtype=np.uint8)[:, None], axis=1, bitorder="little"
).astype(float)
_BYTE_OFFSETS = np.arange(8) * 256
_MAX_MATCHING_SEGMENTS = 4


@dataclass(frozen=True)
class SimHash:
    """Fingerprinting and matching settings. ``cell_size`` only affects how work is partitioned, not the result."""

    shingle_words: int = 4
    radius: int = 4
    seed: int = 42
    cell_size: int = 32_768

    def __post_init__(self) -> None:
        if self.shingle_words < 1 or not 0 <= self.radius < 32 or self.cell_size < 2:
            raise ValueError(f"Impossible settings: {self}")

    def fingerprint(self, content: bytes) -> int:
        """Return the signed 64-bit SimHash: the bits that are set in over half of the text's shingle hashes."""
        byte_counts = np.zeros(8 * 256, np.int64)
        n_shingles = 0
        for shingles in self._shingles(content):
            hashes = np.fromiter(
                map(xxh64_intdigest, shingles, repeat(self.seed)), "<u8"
            )
            byte_counts += np.bincount(
                (hashes.view(np.uint8).reshape(-1, 8) + _BYTE_OFFSETS).ravel(),
                None,
                8 * 256,
            )
            n_shingles += len(hashes)
        majority_bits = 2 * (byte_counts.reshape(8, 256) @ _BITS_OF_BYTE) > n_shingles
        return int.from_bytes(
            np.packbits(majority_bits, bitorder="little").tobytes(),
            "little",
            signed=True,
        )

    def _shingles(self, content: bytes) -> Iterator[Iterable[bytes]]:
        words, n_words = [], 0
        for chunk in map(bytes.split, iter_text_chunks(content)):
            words, n_words = words[
                max(0, len(words) - self.shingle_words + 1) :
            ] + chunk, n_words + len(chunk)
            yield map(
                b" ".join,
                zip(*(words[offset:] for offset in range(self.shingle_words))),
            )
        if 0 < n_words < self.shingle_words:
            yield [b" ".join(words)]


def label_near_duplicates(docs: DataFrame, simhash: SimHash = SimHash()) -> DataFrame:
    """Return ``(doc_id, fingerprint, component_id)`` for each row, labelling each component with its smallest id.

    A text shorter than a shingle counts as one shingle. A text with no words has fingerprint 0 and is matched
    like any other. Duplicate rows are preserved, and ``component_id`` is null only if all ids in the component are.
    Texts are read in full and null is treated as empty. Other columns are ignored, and empty input returns no rows.
    """
    fingerprints_df = _compute_fingerprints(docs, simhash)
    labelled_df = join_lookup(
        fingerprints_df,
        _find_duplicate_groups(fingerprints_df, simhash),
        ["fingerprint"],
        "left",
    )
    return labelled_df.select(
        "key.doc_id",
        "fingerprint",
        coalesce("first_id", "key.doc_id").alias("component_id"),
    )


def drop_near_duplicates(docs: DataFrame, simhash: SimHash = SimHash()) -> DataFrame:
    """Deduplicate ``docs`` to exactly one row per component, keeping the smallest id (nulls last, ties arbitrary).

    All columns are preserved regardless of their names, and empty input returns no rows.
    """
    fingerprints_df = _compute_fingerprints(docs, simhash)
    return keep_one_per_group(
        docs,
        join_lookup(
            fingerprints_df,
            _find_duplicate_groups(fingerprints_df, simhash),
            ["fingerprint"],
        ),
    )


def cluster_fingerprints(
    distinct_df: DataFrame, simhash: SimHash = SimHash()
) -> DataFrame:
    """Return ``(fingerprint, group)`` for each fingerprint in ``distinct_df`` within the Hamming radius of another."""
    ship_package(distinct_df.sparkSession)
    cells_df = (
        _assign_cells(distinct_df, simhash)
        .repartition("cell")
        .sortWithinPartitions("cell", "fingerprint")
    )
    edges_df = cells_df.mapInArrow(
        partial(_iter_spanning_edges, radius=simhash.radius), "a long, b long"
    )
    return connected_components(edges_df).toDF("fingerprint", "group")


def _compute_fingerprints(docs: DataFrame, simhash: SimHash) -> DataFrame:
    return materialize(
        map_texts(
            docs,
            lambda text: (simhash.fingerprint(text),),
            "fingerprint long",
            [document_key()],
        )
    )


def _find_duplicate_groups(fingerprints_df: DataFrame, simhash: SimHash) -> DataFrame:
    """Return ``(fingerprint, group, first_id)`` for fingerprints in groups with more than one row."""
    first_id = F.min("first_id").alias("first_id")
    ids_df = fingerprints_df.select("fingerprint", col("key.doc_id").alias("first_id"))
    distinct_df = materialize(
        ids_df.groupBy("fingerprint").agg(first_id, count("*").alias("rows"))
    )
    clustered_df = distinct_df.join(
        cluster_fingerprints(distinct_df, simhash), "fingerprint", "left"
    )
    duplicates_df = clustered_df.filter("rows > 1 OR group IS NOT NULL").withColumn(
        "group", coalesce("group", "fingerprint")
    )
    duplicates_df = materialize(duplicates_df)
    return join_lookup(
        duplicates_df.select("fingerprint", "group"),
        duplicates_df.groupBy("group").agg(first_id),
        ["group"],
    )


def _assign_cells(distinct_df: DataFrame, simhash: SimHash) -> DataFrame:
    """Return ``(cell, fingerprint)`` rows where close fingerprints share a cell and no cell far exceeds ``cell_size``.

    A bucket normally maps to one cell. An oversized bucket is salted into parts of about half ``cell_size``,
    and each pair of parts forms a cell.
    """
    masks = _build_bucket_masks(distinct_df.count(), simhash)
    bucket_keys = [
        xxhash64(lit(mask), col("fingerprint").bitwiseAND(mask)) for mask in masks
    ]
    bucketed_df = distinct_df.select(
        "fingerprint", explode(array(*bucket_keys)).alias("bucket")
    )
    oversized_df = (
        bucketed_df.groupBy("bucket").count().filter(col("count") > simhash.cell_size)
    )
    oversized_df = materialize(
        oversized_df.select(
            "bucket", ceil(2 * col("count") / simhash.cell_size).alias("parts")
        )
    )
    with_parts_df = join_lookup(bucketed_df, oversized_df, ["bucket"], "left").fillna(
        1, ["parts"]
    )
    salted_df = with_parts_df.selectExpr(
        "*",
        "pmod(xxhash64(fingerprint), parts) AS own",
        "explode(sequence(0, parts - 1)) AS other",
    ).filter("parts = 1 OR own <> other")
    return salted_df.selectExpr(
        "xxhash64(bucket, least(own, other), greatest(own, other)) AS cell",
        "fingerprint",
    )


def _build_bucket_masks(n_fingerprints: int, simhash: SimHash) -> list[int]:
    """Build bit masks such that any two fingerprints within the radius match under at least one mask.

    With the bits split into ``radius + k`` segments, two such fingerprints match on at least ``k`` full
    segments. A larger corpus uses a larger ``k`` to keep buckets small.
    """
    for n_matching in range(1, _MAX_MATCHING_SEGMENTS + 1):
        n_segments = simhash.radius + n_matching
        if n_fingerprints >> (64 * n_matching // n_segments) <= simhash.cell_size // 8:
            break
    segments = [
        sum(1 << bit for bit in range(offset, 64, n_segments))
        for offset in range(n_segments)
    ]
    return [
        int(np.uint64(sum(subset)).view(np.int64))
        for subset in combinations(segments, n_matching)
    ]


def _iter_spanning_edges(
    batches: Iterable[pa.RecordBatch], radius: int
) -> Iterator[pa.RecordBatch]:
    for cells, fingerprints in _rebatch_by_cell(batches):
        if len(cells):
            roots = fingerprints[
                find_component_roots(fingerprints.view(np.uint64), cells, radius)
            ]
            is_non_root = roots != fingerprints
            yield pa.record_batch(
                {"a": fingerprints[is_non_root], "b": roots[is_non_root]}
            )


def _rebatch_by_cell(batches: Iterable[pa.RecordBatch]) -> Iterator[np.ndarray]:
    """Realign sorted batches on cell boundaries so that no cell spans two batches."""
    buffer = np.zeros((2, 0), np.int64)
    for batch in filter(len, batches):
        buffer = np.hstack([buffer, [column.to_numpy() for column in batch.columns]])
        last_cell_start = buffer[0].searchsorted(buffer[0, -1])
        yield buffer[:, :last_cell_start]
        buffer = buffer[:, last_cell_start:]
    yield buffer
