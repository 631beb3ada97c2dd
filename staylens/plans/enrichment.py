"""Enrich cleaned listings with occupancy, revenue, score and review activity.

The calendar and reviews are aggregated to one row per listing before being joined to the listings,
so every join is one-to-one and a listing with millions of rows causes no join skew.
"""

from __future__ import annotations

from functools import cache

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, coalesce, col, datediff, expr, lit, when

from staylens import rules
from staylens.functions import scoring
from staylens.functions.rounding import round_half_even
from staylens.operators.rows import filter_not_null
from staylens.sources.scratch import materialize

_SCORE_INPUTS = ("price", "occupancy_rate", "review_scores_rating", "availability_365")


def count_occupied() -> Column:
    """Return an aggregate expression that counts booked or blocked rows in the cleaned calendar."""
    return expr("count_if(NOT is_available)")


def occupancy_by_listing(calendar: DataFrame) -> DataFrame:
    """Compute each listing's occupancy rate: the percentage of its cleaned calendar rows that are unavailable."""
    return (
        filter_not_null(calendar, "listing_id")
        .groupBy("listing_id")
        .agg(
            F.count("*").alias("calendar_rows"), count_occupied().alias("occupied_rows")
        )
        .withColumn("occupancy_rate", scoring.percent("occupied_rows", "calendar_rows"))
    )


def attach_occupancy(
    listings: DataFrame, occupancy: DataFrame, default: float | None = 0.0
) -> DataFrame:
    """Add ``occupancy_rate``. A listing without calendar rows gets ``default``."""
    rates = occupancy.selectExpr("listing_id AS id", "occupancy_rate")
    joined = listings.drop("occupancy_rate").join(rates, "id", "left")
    return joined.withColumn("occupancy_rate", coalesce("occupancy_rate", lit(default)))


def with_score(listings: DataFrame) -> DataFrame:
    """Add monthly revenue and the investment score. Requires the ``occupancy_rate`` column."""
    return listings.withColumns(_score_columns())


def score_listings(listings: DataFrame, calendar: DataFrame) -> DataFrame:
    """Add occupancy, revenue and score to cleaned listings, based on the cleaned calendar."""
    return with_score(attach_occupancy(listings, occupancy_by_listing(calendar)))


def score_breakdown(scored: DataFrame) -> DataFrame:
    """Return each listing's revenue and score, with the points from each of the four scoring factors."""
    factors = scoring.score_factors(*map(col, _SCORE_INPUTS))
    return scored.withColumns(factors).select(
        "id",
        "price",
        "occupancy_rate",
        "estimated_monthly_revenue",
        *factors,
        "investment_score",
    )


def filter_score_range(
    scored: DataFrame, low: int | None = None, high: int | None = None
) -> DataFrame:
    """Keep listings with ``low <= investment_score < high``. Both bounds are optional."""
    if low is not None:
        scored = scored.filter(col("investment_score") >= low)
    return scored if high is None else scored.filter(col("investment_score") < high)


def review_counts_by_listing(reviews: DataFrame) -> DataFrame:
    """Count cleaned reviews per listing."""
    return filter_not_null(review_stats(reviews), "listing_id").select(
        "listing_id", "total_review_count"
    )


def review_rating_by_listing(reviews: DataFrame) -> DataFrame:
    """Compute the mean rating of each listing's cleaned reviews, ignoring null ratings."""
    stats = filter_not_null(review_stats(reviews), "listing_id")
    return stats.select("listing_id", "avg_review_rating_from_reviews")


def review_stats(reviews: DataFrame) -> DataFrame:
    """Aggregate the review count, mean rating (if the column exists) and date range per ``listing_id``.

    The null ``listing_id`` group is kept, because its reviews count towards the market's date range.
    """
    metric_aggs = [F.count("*").alias("total_review_count")]
    if "review_scores_rating" in reviews.columns:
        metric_aggs.append(
            avg("review_scores_rating").alias("avg_review_rating_from_reviews")
        )
    date_aggs = [
        F.min("date").alias("first_review"),
        F.max("date").alias("last_review"),
    ]
    return reviews.groupBy("listing_id").agg(*metric_aggs, *date_aggs)


def review_date_span(stats: DataFrame) -> DataFrame:
    """Aggregate ``review_stats`` into the market's review count, date range and active months (at least 1)."""
    market_stats = stats.agg(
        coalesce(F.sum("total_review_count"), lit(0)).alias("reviews"),
        F.min("first_review").alias("first_review"),
        F.max("last_review").alias("last_review"),
    )
    months = datediff("last_review", "first_review") / rules.DAYS_PER_MONTH
    return market_stats.withColumn(
        "months_active", when(months < 1, 1.0).otherwise(months)
    )


def reviews_per_month(review_count: Column, months_active: Column) -> Column:
    """Divide a listing's review count by the whole market's active months, rounding to 2 decimal places."""
    return round_half_even(review_count / months_active, 2)


def attach_review_stats(listings: DataFrame, stats: DataFrame) -> DataFrame:
    """Add the review count, mean rating and monthly rate. Count and rate are 0 for listings without reviews."""
    listing_stats = stats.drop("first_review", "last_review").withColumnRenamed(
        "listing_id", "id"
    )
    months = (
        review_date_span(stats).selectExpr("if(reviews = 0, 1, months_active)").scalar()
    )
    count = coalesce("total_review_count", lit(0))
    return (
        listings.drop(*listing_stats.columns[1:], "reviews_per_month")
        .join(listing_stats, "id", "left")
        .withColumns(
            {
                "total_review_count": count,
                "reviews_per_month": reviews_per_month(count, months),
            }
        )
    )


def stage_listings(scored: DataFrame, stats: DataFrame) -> DataFrame:
    """Add the investment category and ``review_stats`` to scored listings. ``stats`` is read twice."""
    category = scoring.investment_category(col("investment_score"))
    return attach_review_stats(
        scored.withColumn("investment_category", category), stats
    )


def enrich_listings(
    listings: DataFrame, calendar: DataFrame, reviews: DataFrame
) -> DataFrame:
    """Build the staged listings from the three cleaned tables."""
    return stage_listings(
        score_listings(listings, calendar), materialize(review_stats(reviews))
    )


@cache
def _score_columns() -> dict[str, Column]:
    price, occupancy_rate, rating, availability = map(col, _SCORE_INPUTS)
    return {
        "estimated_monthly_revenue": scoring.monthly_revenue(price, occupancy_rate),
        "investment_score": scoring.investment_score(
            price, occupancy_rate, rating, availability
        ),
    }
