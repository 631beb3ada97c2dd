"""Z-order clustering for the fact table, so filtered reads use data skipping instead of database indexes."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, desc, expr, lit

from staylens import rules
from staylens.functions.quoting import identifier
from staylens.functions.zorder import z_order
from staylens.operators.rows import union_all
from staylens.sources.sinks import sink_parquet

FILTER_COLUMNS = ("neighbourhood_id", "investment_score", "price", "occupancy_rate")
_NUM_RANK_BUCKETS = 64


def write_clustered_fact(
    fact: DataFrame,
    path: str,
    columns: Sequence[str] = FILTER_COLUMNS,
    files: int | None = None,
) -> DataFrame:
    """Overwrite ``path`` with the fact table Z-ordered by ``columns``, and return the written copy.

    Each file and row group covers a narrow range of every clustering column, so Parquet statistics
    prune most of them for a filter on any one. A linear sort would only help its leading column. Values
    are mapped to quantile ranks, and the listing id breaks ties so that a frequent value spans several
    files. If ``files`` is omitted, adaptive query execution chooses the file count.
    """
    quantiles = [rank / _NUM_RANK_BUCKETS for rank in range(1, _NUM_RANK_BUCKETS)]
    boundaries = fact.approxQuantile(list(columns), quantiles, 0.1 / _NUM_RANK_BUCKETS)
    ranks = [
        expr(_rank_sql(name, column_boundaries))
        for name, column_boundaries in zip(columns, boundaries)
    ]
    sort_keys = ["_z", "listing_id"]
    z_value_df = fact.withColumn("_z", z_order(*ranks))
    partitioned_df = (
        z_value_df.repartitionByRange(files, *sort_keys)
        if files
        else z_value_df.repartitionByRange(*sort_keys)
    )
    return sink_parquet(
        partitioned_df.sortWithinPartitions(*sort_keys).drop("_z"), path
    )


def run_sample_filter_queries(fact: DataFrame, neighbourhoods: DataFrame) -> DataFrame:
    """Return totals for the full fact table and for one typical filter per clustering column."""
    listing_counts = (
        fact.groupBy("neighbourhood_id")
        .count()
        .join(neighbourhoods, "neighbourhood_id")
    )
    largest = listing_counts.orderBy(desc("count"), "neighbourhood_name").first()
    filters = {
        "all": lit(True),
        "neighbourhood": col("neighbourhood_id")
        == lit(largest.neighbourhood_id if largest else None),
        "score": col("investment_score") >= rules.STRONG_BUY_SCORE,
        "price": col("price").between(rules.SWEET_SPOT_LOW, rules.SWEET_SPOT_HIGH),
        "occupancy": col("occupancy_rate") >= rules.HIGH_OCCUPANCY_RATE,
    }
    return union_all(
        fact.filter(condition).selectExpr(
            f"'{filter_name}' AS probe",
            "count(*) AS listings",
            "coalesce(sum(total_review_count), 0) AS review_sum",
            "coalesce(sum(estimated_monthly_revenue), 0) AS revenue_sum",
        )
        for filter_name, condition in filters.items()
    )


def _rank_sql(column: str, boundaries: Sequence[float], offset: int = 0) -> str:
    """Build a SQL binary search that counts the ``boundaries`` at or below a value. Nulls get the lowest rank."""
    if not boundaries:
        return str(offset)
    middle = len(boundaries) // 2
    upper = _rank_sql(column, boundaries[middle + 1 :], offset + middle + 1)
    lower = _rank_sql(column, boundaries[:middle], offset)
    return (
        f"if({identifier(column)} >= double('{boundaries[middle]}'), {upper}, {lower})"
    )
