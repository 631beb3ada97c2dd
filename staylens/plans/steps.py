"""Run individual cleaning and scoring rules over the whole market in ``data_dir``.

Use these to inspect a single rule's output when debugging a downstream metric.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, count, lit

from staylens import rules
from staylens.functions import parsing
from staylens.operators import rows
from staylens.plans import cleaning, enrichment
from staylens.plans.market import Market
from staylens.schemas import SOURCE_ROW


def parse_money(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each distinct raw nightly price with its row count and parsed value."""
    return _count_raw_values(
        Market(spark, data_dir), "price", parsing.parse_money(col("price"))
    )


def parse_date(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each distinct raw calendar date with its row count and parsed value."""
    return _count_raw_values(
        Market(spark, data_dir), "date", parsing.parse_date(col("date"))
    )


def availability_flag(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each distinct raw availability flag with its row count and parsed value."""
    return _count_raw_values(
        Market(spark, data_dir),
        "available",
        parsing.availability_flag(col("available")),
    )


def dedup_keep_first(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the first raw row for each listing id."""
    return rows.dedup_keep_first(
        Market(spark, data_dir).raw("listings"), ["id"], [SOURCE_ROW]
    )


def price_quantile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the outlier cap and the number of prices used to compute it."""
    market = Market(spark, data_dir)
    cap = lit(market.price_cap).cast("double").alias("price_cap")
    return market.untrimmed_listings.agg(count("price").alias("prices"), cap)


def trim_price_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the listings priced at or below the outlier cap, before missing values are filled."""
    market = Market(spark, data_dir)
    return cleaning.trim_price_outliers(market.untrimmed_listings, market.price_cap)


def fill_listing_defaults(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the rating and room counts of every raw listing, with missing values filled."""
    filled = cleaning.fill_listing_defaults(Market(spark, data_dir).raw("listings"))
    return filled.select(SOURCE_ROW, *rules.LISTING_DEFAULTS)


def fill_review_defaults(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the reviewer name and comment of every raw review, with missing values filled."""
    filled = cleaning.fill_review_defaults(Market(spark, data_dir).raw("reviews"))
    return filled.select(SOURCE_ROW, *rules.REVIEW_DEFAULTS)


def filter_not_null(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the cleaned listings with a non-null id and neighbourhood, as used in neighbourhood reports."""
    return Market(spark, data_dir).places


def review_length(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the length of each cleaned review."""
    return Market(spark, data_dir).reviews.select("id", "review_length")


def review_date_parts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the year, month and quarter of each cleaned review."""
    return Market(spark, data_dir).reviews.select(
        "id", "review_year", "review_month", "review_quarter"
    )


def reviewer_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count reviews per reviewer."""
    return cleaning.reviewer_counts(Market(spark, data_dir).reviews)


def attach_reviewer_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each review with its reviewer's review count."""
    return cleaning.attach_reviewer_counts(
        Market(spark, data_dir).reviews.select("id", "reviewer_id")
    )


def review_counts_by_listing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count reviews per listing."""
    return enrichment.review_counts_by_listing(Market(spark, data_dir).reviews)


def review_rating_by_listing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the mean review rating per listing."""
    return enrichment.review_rating_by_listing(Market(spark, data_dir).reviews)


def review_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the review count, mean rating and date range per listing."""
    return rows.filter_not_null(
        enrichment.review_stats(Market(spark, data_dir).reviews), "listing_id"
    )


def review_date_span(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the market's first and last review dates and its active months, the review rate denominator."""
    return enrichment.review_date_span(
        enrichment.review_stats(Market(spark, data_dir).reviews)
    )


def attach_review_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each cleaned listing with its review count, mean rating and monthly rate."""
    market = Market(spark, data_dir)
    return enrichment.attach_review_stats(
        market.listings.select("id"), market.review_stats
    )


def reviews_per_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count listings by monthly review rate."""
    return attach_review_stats(spark, data_dir).groupBy("reviews_per_month").count()


def attach_occupancy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each cleaned listing with its occupancy rate, which is 0 if it has no calendar rows."""
    market = Market(spark, data_dir)
    return enrichment.attach_occupancy(market.listings.select("id"), market.occupancy)


def monthly_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each cleaned listing's estimated monthly revenue."""
    return Market(spark, data_dir).scored.select("id", "estimated_monthly_revenue")


def investment_score(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count listings by investment score."""
    return Market(spark, data_dir).scored.groupBy("investment_score").count()


def filter_score_range(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the listings that meet the top investment threshold but score below the strong buy threshold."""
    scored = Market(spark, data_dir).scored.select("id", "investment_score")
    return enrichment.filter_score_range(
        scored, rules.TOP_INVESTMENT_SCORE, rules.STRONG_BUY_SCORE
    )


def _count_raw_values(market: Market, column: str, parsed: Column) -> DataFrame:
    return market.raw("calendar").groupBy(column).count().withColumn("parsed", parsed)
