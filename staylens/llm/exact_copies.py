"""Exact deduplication by progressive refinement, in built-in functions only.

Texts are grouped by length, then by a hash of their first bytes, and only those that still have
company are hashed in full. The surviving groups reach the second scan as a sieve of fixed size, so
finding copies shuffles no text at all.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    desc_nulls_last,
    length,
    row_number,
    sha2,
    struct,
    substring,
    unhex,
    when,
    xxhash64,
)

from staylens.llm.tasks import text_bytes
from staylens.operators.sieve import KeyBloomFilter
from staylens.operators.skew import join_lookup
from staylens.sources.scratch import materialize, release

PREFIX_BYTES = 256


def label_exact_duplicates(
    docs: DataFrame,
    carry: Sequence[Column | str] = (),
    prefix_bytes: int = PREFIX_BYTES,
) -> DataFrame:
    """``(doc_id, keep_id, group_size, kept)`` and the ``carry`` columns, for every row.

    Texts are equal if their bytes are, and null equals empty. Of equal texts the largest id stays; a
    null id loses to any other. A repeated row counts in ``group_size`` each time, and rows that tie for
    the largest id are all marked as kept. Other columns are ignored, and an empty table gives no rows.
    """
    rows = docs.select(
        struct("doc_id", *carry).alias("row"), text_bytes().alias("content")
    )
    marked = _find_candidate_groups(rows, prefix_bytes).mark(
        rows, "survives", *_blocking_key_columns(prefix_bytes)
    )
    hashed = materialize(
        marked.select("row", when(col("survives"), _full_hash()).alias("digest"))
    )

    candidates = hashed.filter("digest IS NOT NULL")
    groups = candidates.groupBy("digest").agg(
        F.max("row.doc_id").alias("keep_id"), count("*").alias("group_size")
    )
    grouped = join_lookup(candidates, materialize(groups), ["digest"]).drop("digest")
    alone = hashed.filter("digest IS NULL").selectExpr(
        "row", "row.doc_id AS keep_id", "1L AS group_size"
    )
    carried = [
        col("row")[name].alias(name) for name in hashed.schema["row"].dataType.names[1:]
    ]
    kept = col("row.doc_id").eqNullSafe(col("keep_id")).alias("kept")
    return grouped.unionByName(alone).select(
        "row.doc_id", "keep_id", "group_size", kept, *carried
    )


def drop_exact_duplicates(
    docs: DataFrame, prefix_bytes: int = PREFIX_BYTES
) -> DataFrame:
    """``docs`` with exactly one row per text: that of the largest id, null last, and any one of a tie.

    Rows outside the surviving groups pass straight through. Of the others, each task sends on only
    its own best row per text, so even a huge group of copies is small by the time it is shuffled.
    Null equals empty. All columns pass through, whatever their names, and an empty table stays empty.
    """
    rows = docs.select(
        struct("*").alias("row"), "doc_id", text_bytes().alias("content")
    )
    candidates, alone = _find_candidate_groups(rows, prefix_bytes).split(
        rows, *_blocking_key_columns(prefix_bytes)
    )
    place = row_number().over(
        Window.partitionBy("digest").orderBy(desc_nulls_last("doc_id"))
    )
    best = candidates.select("row", "doc_id", _full_hash().alias("digest")).withColumn(
        "place", place
    )
    return best.filter("place = 1").select("row.*").union(alone.select("row.*"))


def _find_candidate_groups(rows: DataFrame, prefix_bytes: int) -> KeyBloomFilter:
    """The pairs of length and prefix hash that more than one row has."""
    outlines = materialize(rows.select(*_blocking_key_columns(prefix_bytes)))
    same_length, _ = KeyBloomFilter(_find_duplicate_keys(outlines, "length")).split(
        outlines, "length"
    )
    survivors = KeyBloomFilter(
        _find_duplicate_keys(same_length, "length", "prefix_hash")
    )
    release(outlines)
    return survivors


def _find_duplicate_keys(rows: DataFrame, *keys: str) -> DataFrame:
    return rows.groupBy(*keys).count().filter("count > 1").select(*keys)


def _blocking_key_columns(prefix_bytes: int) -> list[Column]:
    prefix = substring("content", 1, prefix_bytes)
    return [length("content").alias("length"), xxhash64(prefix).alias("prefix_hash")]


def _full_hash() -> Column:
    return unhex(sha2("content", 256))
