"""Benchmark contamination detection, including items whose numbers, names or units were changed.

Items and documents are split into sliding windows of template words, which are hash-joined. A fixed-size
Bloom filter removes nearly all of the corpus's windows before that join. Matching windows are then aligned
into passages, and a passage counts only if its slots are filled consistently: wherever the item
repeats a value, the document must repeat one too.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from functools import partial

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrays_zip,
    bit_or,
    bool_and,
    bool_or,
    col,
    count,
    count_if,
    expr,
    min_by,
    posexplode,
    size,
    struct,
)
from xxhash import xxh64_intdigest

from staylens.llm.tasks import flat_map_texts
from staylens.llm.templates import LITERAL, VIEWS, Tokens, tokenize
from staylens.llm.verdicts import document_key, drop_documents
from staylens.operators.rows import dedup_keep_first
from staylens.operators.skew import join_lookup
from staylens.sources.scratch import materialize

# The Bloom filter has one 64-bit word per window, rounded up to a power of two and clamped to 2**12..2**22 (32 MB).
_FEWEST_WORD_BITS, _MOST_WORD_BITS = 12, 22
_BIT_SHIFTS = (40, 46, 52, 58)


@dataclass(frozen=True)
class ContaminationOptions:
    """A match is ``window`` consecutive words, or an entire shorter item of at least ``shortest_item`` words.

    At least ``literal_share`` of a window must be literal words; otherwise any numeric table would match it.
    """

    window: int = 10
    shortest_item: int = 6
    literal_share: float = 0.5


def find_contaminated_passages(
    docs: DataFrame,
    benchmark: DataFrame,
    options: ContaminationOptions = ContaminationOptions(),
) -> DataFrame:
    """Return one row per document passage that matches a ``benchmark`` item's template.

    Each row has the document's ``key``, the ``item_id``, the ``first_word`` and ``last_word`` (1-based), and the
    ``matched_words`` and ``changed_slots`` counts. To avoid join fan-out, a window shared by several items is
    first matched only to the item with the fewest slot constraints, breaking ties by smallest id.
    Only documents with no leak in that pass are checked against all the items that share their windows.
    """
    windows = _build_benchmark_windows(benchmark, options)
    index = materialize(_deduplicate_windows(windows, "window"))
    widths = sorted(
        row.width
        for row in index.select(size("item_words").alias("width")).distinct().collect()
    )
    probe = partial(
        _probe_bloom_filter, bloom=_build_bloom_filter(index), widths=widths
    )
    candidates = materialize(
        flat_map_texts(
            docs, probe, "window long, at long, words array<long>", [document_key()]
        )
    )

    leaks = materialize(_align_matching_windows(candidates, index))
    unmatched = join_lookup(
        candidates, leaks.select("key").distinct(), ["key"], "left_anti"
    )
    return leaks.unionByName(
        _align_matching_windows(
            unmatched, _deduplicate_windows(windows, "window", "form", "item_at")
        )
    )


def label_contamination(
    docs: DataFrame,
    benchmark: DataFrame,
    options: ContaminationOptions = ContaminationOptions(),
) -> DataFrame:
    """Return ``(doc_id, contaminated)`` for every row, with details of its longest leak (nulls and zeros if none).

    Ties are broken by fewest changed slots, then by smallest ``item_id``. A null or empty text is not
    contaminated, and a null or too short item matches nothing. Ids may be duplicated or null on both sides.
    Texts are scanned in full, other columns are ignored, and empty ``docs`` produce no rows.
    """
    detail_columns = [
        "item_id",
        "first_word",
        "last_word",
        "matched_words",
        "changed_slots",
    ]
    sort_key = struct(-col("matched_words"), "changed_slots", "item_id", "first_word")
    longest_leaks = (
        find_contaminated_passages(docs, benchmark, options)
        .groupBy("key")
        .agg(min_by(struct(*detail_columns), sort_key).alias("leak"))
    )
    labelled = docs.select(document_key()).join(longest_leaks, "key", "left")
    labelled = labelled.select(
        "key.doc_id", col("leak").isNotNull().alias("contaminated"), "leak.*"
    )
    return labelled.fillna(0, ["matched_words", "changed_slots"])


def drop_contaminated(
    docs: DataFrame,
    benchmark: DataFrame,
    options: ContaminationOptions = ContaminationOptions(),
) -> DataFrame:
    """Return ``docs`` without the rows that ``label_contamination`` flags.

    Duplicate rows are kept or dropped together. All columns are preserved regardless of name, and
    empty input produces no rows.
    """
    return drop_documents(docs, find_contaminated_passages(docs, benchmark, options))


def _align_matching_windows(candidates: DataFrame, index: DataFrame) -> DataFrame:
    """Align matching windows into passages per item, keeping those with consistent slots or a verbatim window."""
    passage_keys = ["key", "item_id", "form", "shift"]
    joined = join_lookup(candidates, index, ["window"]).withColumn(
        "shift", col("at") - col("item_at")
    )
    # A verbatim window is a leak even if the surrounding slots are filled inconsistently.
    is_verbatim = expr("words = item_words AS verbatim")
    any_verbatim = bool_or("verbatim").alias("verbatim")
    aligned = joined.select(
        *passage_keys, "at", is_verbatim, posexplode(arrays_zip("item_words", "words"))
    ).selectExpr(
        *passage_keys,
        "verbatim",
        "at + pos + 1 AS at",
        "col.item_words AS wanted",
        "col.words AS found",
    )
    per_word = aligned.groupBy(*passage_keys, "at", "wanted", "found").agg(any_verbatim)
    per_value = per_word.groupBy(*passage_keys, "wanted").agg(
        any_verbatim,
        (F.min("found") == F.max("found")).alias("consistent"),
        F.min("at").alias("first_word"),
        F.max("at").alias("last_word"),
        count("*").alias("words"),
        count_if(col("found") != col("wanted")).alias("changed"),
    )
    passages = per_value.groupBy(*passage_keys).agg(
        (bool_and("consistent") | bool_or("verbatim")).alias("leaked"),
        F.min("first_word").alias("first_word"),
        F.max("last_word").alias("last_word"),
        F.sum("words").alias("matched_words"),
        F.sum("changed").alias("changed_slots"),
    )
    return passages.filter("leaked").drop("form", "leaked")


def _build_benchmark_windows(
    benchmark: DataFrame, options: ContaminationOptions
) -> DataFrame:
    """Return each item's ``window`` hashes, with their positions and original words."""
    schema = "window long, form long, repeats int, item_at long, item_words array<long>"
    return materialize(
        flat_map_texts(
            benchmark, partial(_iter_item_windows, options=options), schema, ["item_id"]
        )
    )


def _deduplicate_windows(windows: DataFrame, *keys: str) -> DataFrame:
    return dedup_keep_first(
        windows, keys, ["repeats", "item_id", "form", "item_at", "item_words"]
    )


def _iter_item_windows(
    content: bytes, options: ContaminationOptions
) -> Iterator[tuple]:
    chunks = list(tokenize(content, options.window - 1))
    width = (
        min(options.window, chunks[-1].offset + len(chunks[-1].words)) if chunks else 0
    )
    if width < min(options.shortest_item, options.window):
        return
    template_hash = _hash_template(chunks, width)
    for chunk in chunks:
        slot_values = chunk.words[chunk.slots > LITERAL]
        num_repeats = len(slot_values) - len(np.unique(slot_values))
        for (view, start), window in np.ndenumerate(
            chunk.windows(width).view(np.int64)
        ):
            slots = chunk.slots[start : start + width]
            if (
                (slots == LITERAL) | (slots > VIEWS[view])
            ).mean() >= options.literal_share:
                yield window, template_hash, num_repeats, chunk.offset + start, chunk.words[
                    start : start + width
                ].view(
                    np.int64
                )


def _hash_template(chunks: Sequence[Tokens], width: int) -> int:
    """Hash an item's template and pattern of repeated values. Items with equal hashes accept the same slot values."""
    template = np.concatenate([chunk.windows(width)[-1] for chunk in chunks])
    words = np.concatenate([chunk.words for chunk in chunks])
    _, first_indices, inverse = np.unique(words, return_index=True, return_inverse=True)
    return xxh64_intdigest(template.tobytes() + first_indices[inverse].tobytes()) >> 1


def _build_bloom_filter(index: DataFrame) -> np.ndarray:
    bloom = np.zeros(
        1 << min(max(index.count().bit_length(), _FEWEST_WORD_BITS), _MOST_WORD_BITS),
        np.int64,
    )
    bitmask = expr(
        " | ".join(
            f"shiftleft(1L, int(shiftright(window, {shift}) & 63))"
            for shift in _BIT_SHIFTS
        )
    )
    bloom_words = (
        index.groupBy(col("window").bitwiseAND(len(bloom) - 1))
        .agg(bit_or(bitmask))
        .toArrow()
    )
    bloom[bloom_words[0].to_numpy()] = bloom_words[1].to_numpy()
    return bloom


def _probe_bloom_filter(
    content: bytes, bloom: np.ndarray, widths: Sequence[int]
) -> Iterator[tuple]:
    """Yield the windows of a text that pass the Bloom filter, with their positions and original words."""
    for chunk in tokenize(content, max(widths, default=1) - 1):
        for width in widths:
            windows = chunk.windows(width).view(np.int64)
            bloom_words = bloom[windows & (len(bloom) - 1)]
            views, starts = (
                (bloom_words >> (windows >> _BIT_SHIFTS[0] & 63) & 1)
                .astype(bool)
                .nonzero()
            )
            windows = windows[views, starts]
            bloom_words = bloom_words[views, starts]
            all_bits_set = (
                bloom_words[:, None] >> (windows[:, None] >> _BIT_SHIFTS & 63) & 1
            ).all(axis=1)
            for window, start in set(
                zip(windows[all_bits_set].tolist(), starts[all_bits_set].tolist())
            ):
                yield window, chunk.offset + start, chunk.words[
                    start : start + width
                ].view(np.int64)
