"""Filter and deduplicate the full corpus using a small set of flagged document keys."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql.functions import col, min_by, row_number, struct, xxhash64

from staylens.llm.tasks import text_bytes
from staylens.operators.sieve import KeyBloomFilter
from staylens.sources.scratch import materialize


def document_key() -> Column:
    """Build a composite key that tolerates null or duplicate ids. Rows with the same id and text share a key."""
    return struct("doc_id", xxhash64(text_bytes()).alias("text_hash")).alias("key")


def drop_documents(docs: DataFrame, keys: DataFrame) -> DataFrame:
    """Drop the rows of ``docs`` whose document ``key`` appears in ``keys``."""
    keys = materialize(keys.select("key"))
    candidates, unmatched = _split_candidates(docs, keys)
    return unmatched.unionByName(candidates.join(keys, "key", "left_anti")).select(
        "row.*"
    )


def keep_one_per_group(docs: DataFrame, members: DataFrame) -> DataFrame:
    """Deduplicate ``docs``, keeping the row with the smallest id (nulls last) in each ``group`` of ``members``."""
    members = materialize(members.select("key", "group"))
    sort_key = struct(col("key.doc_id").isNull(), "key")
    canonical_keys = members.groupBy("group").agg(min_by("key", sort_key).alias("key"))
    duplicate_keys = members.join(canonical_keys, "key", "left_anti").select("key")
    candidates, unmatched = _split_candidates(docs, members)
    row_num = row_number().over(Window.partitionBy("key").orderBy("key.doc_id"))
    deduplicated = (
        candidates.withColumn("copy", row_num).filter("copy = 1").drop("copy")
    )
    return unmatched.unionByName(
        deduplicated.join(duplicate_keys, "key", "left_anti")
    ).select("row.*")


def _split_candidates(docs: DataFrame, keys: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Use a Bloom filter on ``keys`` to split ``docs`` into candidates and non-matches. Only candidates need a shuffle."""
    return KeyBloomFilter(keys.select("key")).split(
        docs.select(struct("*").alias("row"), document_key()), "key"
    )
