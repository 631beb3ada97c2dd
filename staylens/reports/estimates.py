"""Metrics computed in bounded memory from mergeable sketches and cumulative counts."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    expr,
    least,
    lit,
    percentile_approx,
    theta_sketch_agg,
    theta_sketch_estimate,
    theta_union_agg,
    try_divide,
)

from staylens import rules
from staylens.functions.dates import month_start
from staylens.operators.ordered import OrderedGroups
from staylens.operators.rows import filter_not_null, union_all
from staylens.operators.skew import join_lookup
from staylens.reports.guests import join_reviews_to_neighbourhoods
from staylens.session import run_concurrently
from staylens.sources.scratch import materialize

# percentile_approx has a relative rank error of at most 1 / accuracy.
_CAP_ACCURACY = 10_000
# A theta sketch of 2**14 entries is exact up to that many distinct values, with about 0.8% error beyond.
_SKETCH_LG_NOM_ENTRIES = 14


def approx_price_cap(
    quantile: float = rules.PRICE_CAP_QUANTILE, **datasets: DataFrame
) -> DataFrame:
    """Return an approximate outlier cap and the exact count above it for each DataFrame of parsed prices."""

    def estimate_cap(dataset: str, df: DataFrame) -> DataFrame:
        # The estimate can vary with merge order, so collect it once before counting.
        (cap,) = df.agg(percentile_approx("price", quantile, _CAP_ACCURACY)).first()
        return df.agg(
            lit(dataset).alias("dataset"),
            count("price").alias("prices"),
            lit(cap).cast("double").alias("price_cap"),
            count_if(col("price") > lit(cap)).alias("above_cap"),
        )

    return union_all(estimate_cap(dataset, df) for dataset, df in datasets.items())


def approx_nightly_price_quantiles(places: DataFrame, calendar: DataFrame) -> DataFrame:
    """Compute p10, p50 and p90 nightly prices per neighbourhood and month.

    A listing has few distinct prices per month, so the calendar is pre-aggregated to counts per price
    before joining to ``places``. Cumulative counts then give exact quantiles.
    """
    keys = ["neighbourhood_name", "month_start"]
    nights = F.sum("nights").alias("nights")
    prices = calendar.groupBy(
        "listing_id", month_start("date").alias("month_start"), "price"
    )
    prices = prices.agg(expr("count(date, price) AS nights")).filter("nights > 0")
    prices = materialize(
        prices.join(places, "listing_id").groupBy(*keys, "price").agg(nights)
    )
    ranked = OrderedGroups(prices, keys, ["price"]).earlier(
        prices, cheaper=(F.sum, col("nights"))
    )
    ranked = join_lookup(
        ranked.drop("nights"),
        prices.groupBy(*keys).agg(nights),
        keys,
        sample_from=prices,
    )
    quantile_sql = (
        "max(if(100 * ifnull(cheaper, 0) < {0} * nights, price, NULL)) AS p{0}"
    )
    return ranked.groupBy(*keys, "nights").agg(
        *(expr(quantile_sql.format(pct)) for pct in (10, 50, 90))
    )


def approx_distinct_reviewers(places: DataFrame, reviews: DataFrame) -> DataFrame:
    """Estimate distinct reviewers by neighbourhood and year, with deduplicated totals.

    Reviews are sketched once and the totals are unions of those sketches. A theta sketch keeps the
    smallest hashes, so the estimate does not depend on row order.
    """
    keys = ["neighbourhood_name", "review_year"]
    sketches = (
        join_reviews_to_neighbourhoods(places, filter_not_null(reviews, "reviewer_id"))
        .groupBy(*keys)
        .agg(
            count("*").alias("reviews"),
            theta_sketch_agg("reviewer_id", _SKETCH_LG_NOM_ENTRIES).alias("guests"),
        )
    )
    reviewer_estimate = theta_sketch_estimate(
        theta_union_agg("guests", _SKETCH_LG_NOM_ENTRIES)
    )
    return sketches.cube(*keys).agg(
        F.sum("reviews").alias("reviews"),
        least(reviewer_estimate, F.sum("reviews")).alias("approx_reviewers"),
    )


def approx_dominant_review_sources(
    reviews: DataFrame, min_share: float = 0.002
) -> DataFrame:
    """Find the listings and reviewers that each account for at least ``min_share`` of the reviews.

    A frequent-items sketch of ``2 / min_share`` counters finds candidates with no false negatives.
    Only those candidates are then counted, so the other ids are never shuffled.
    """

    def find_heavy_hitters(entity: str) -> DataFrame:
        ids = reviews.selectExpr(f"{entity}_id AS id").dropna()
        (candidates,) = ids.freqItems(["id"], min_share / 2).first()
        total = ids.count()
        return (
            ids.filter(f"id IN ({', '.join(map(str, candidates)) or 'NULL'})")
            .groupBy(lit(entity).alias("kind"), "id")
            .agg(
                count("*").alias("approx_rows"),
                lit(total).cast("bigint").alias("total_rows"),
            )
            .filter(try_divide("approx_rows", "total_rows") >= min_share)
        )

    tasks = (partial(find_heavy_hitters, entity) for entity in ("listing", "reviewer"))
    return union_all(run_concurrently(reviews.sparkSession, *tasks))
