"""Surrogate keys for dimension members."""

from __future__ import annotations

from itertools import accumulate

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import expr, lit, pmod

_NUM_BUCKETS = 256


def assign_surrogate_keys(
    members: DataFrame,
    natural_key: str,
    surrogate_key: str,
    existing: DataFrame | None = None,
) -> DataFrame:
    """Return the ``members`` missing from ``existing`` with the next available integer keys. Members must be distinct.

    Members are numbered within hash buckets and only the bucket sizes are collected, so no task processes
    the whole dimension. Keys are deterministic regardless of row order or cluster configuration.
    """
    max_key = 0
    if existing is not None:
        max_key = existing.agg(F.max(surrogate_key)).first()[0] or 0
        members = members.join(existing.select(natural_key), natural_key, "left_anti")
    bucketed = members.withColumn(
        "_bucket", pmod(F.hash(natural_key), lit(_NUM_BUCKETS))
    )
    bucket_sizes = dict(bucketed.groupBy("_bucket").count().collect())
    offsets = accumulate(
        (bucket_sizes.get(bucket, 0) for bucket in range(_NUM_BUCKETS)), initial=max_key
    )
    offset = expr(f"array({', '.join(map(str, offsets))})[_bucket]")
    row_number = F.row_number().over(Window.partitionBy("_bucket").orderBy(natural_key))
    return bucketed.select((offset + row_number).alias(surrogate_key), *members.columns)
