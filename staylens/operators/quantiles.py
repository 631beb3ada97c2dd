"""Exact quantiles without a global sort or collecting all distinct values in one task."""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, floor

from staylens.functions.parsing import finite_or_null

# The initial histogram is log-scaled up to a magnitude of about a million; larger values fall into the
# outermost buckets. It has at most 2 * 14 * 2048 + 1 buckets, regardless of input size.
_INITIAL_BUCKET_EXPR = "signum(value) * least(log1p(abs(value)), 14) * 2048"
_BUCKETS_PER_REFINEMENT = 4096


def exact_quantile(df: DataFrame, col_name: str, quantile: float) -> float | None:
    """Return the linearly interpolated quantile of a column's finite values, or None if there are none.

    Spark's ``percentile`` collects every distinct value in one task. This builds a histogram instead
    and recursively refines the bucket containing the target rank until its value is known. Price
    data takes one or two passes.
    """
    if not 0 <= quantile <= 1:
        raise ValueError(f"A quantile lies between 0 and 1, not at {quantile}")
    values = df.select(finite_or_null(col(col_name).cast("double")).alias("value"))
    buckets = _build_histogram(values, expr(_INITIAL_BUCKET_EXPR))
    total = sum(count for _, _, count in buckets)
    if not total:
        return None
    position = quantile * (total - 1)
    lower_rank = math.floor(position)
    upper_rank = math.ceil(position)
    rank_values = _find_values_at_ranks(
        values, buckets, {lower_rank, upper_rank}, first_rank=0
    )
    return rank_values[lower_rank] + (
        rank_values[upper_rank] - rank_values[lower_rank]
    ) * (position - lower_rank)


def _build_histogram(
    values: DataFrame, bucket_expr: Column
) -> list[tuple[float, float, int]]:
    """Return sorted ``(min, max, count)`` buckets, grouping by the floor of a non-decreasing ``bucket_expr``."""
    buckets = values.groupBy(floor(bucket_expr)).agg(
        F.min("value"), F.max("value"), F.count("value")
    )
    return sorted(
        (low, high, count) for _, low, high, count in buckets.collect() if count
    )


def _find_values_at_ranks(
    values: DataFrame,
    buckets: list[tuple[float, float, int]],
    ranks: set[int],
    first_rank: int,
) -> dict[int, float]:
    rank_values = {}
    for low, high, count in buckets:
        last_rank = first_rank + count - 1
        bucket_ranks = {rank for rank in ranks if first_rank <= rank <= last_rank}
        if low == high or bucket_ranks <= {first_rank, last_rank}:
            rank_values.update(
                {rank: low if rank == first_rank else high for rank in bucket_ranks}
            )
        else:
            value = col("value")
            bucket_expr = (value - low) / (high - low) * _BUCKETS_PER_REFINEMENT
            sub_buckets = _build_histogram(
                values.filter(value.between(low, high)), bucket_expr
            )
            rank_values.update(
                _find_values_at_ranks(values, sub_buckets, bucket_ranks, first_rank)
            )
        first_rank = last_rank + 1
    return rank_values
