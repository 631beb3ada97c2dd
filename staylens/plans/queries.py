"""Queries that build the cleaned, scored and enriched tables for the market stored in ``data_dir``."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession

from staylens.plans import cleaning, enrichment
from staylens.plans.market import Market
from staylens.session import run_concurrently


def clean_listings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate listings, parse prices, drop price outliers and fill missing values."""
    return cleaning.clean_listings(Market(spark, data_dir).raw("listings"))


def clean_calendar(
    spark: SparkSession, data_dir: str, strict: bool = False
) -> DataFrame:
    """Parse all calendar rows and flag availability. Malformed dates are counted, or raise if ``strict``."""
    raw = Market(spark, data_dir).raw("calendar")
    cleaning.check_dates(raw, "calendar", strict)
    return cleaning.clean_calendar(raw)


def clean_reviews(
    spark: SparkSession, data_dir: str, strict: bool = False
) -> DataFrame:
    """Deduplicate reviews and fill missing text. Malformed dates are counted, or raise if ``strict``."""
    raw = Market(spark, data_dir).raw("reviews")
    validate_dates = partial(cleaning.check_dates, raw, "reviews", strict)
    return run_concurrently(
        spark, partial(cleaning.clean_reviews, raw), validate_dates
    )[0]


def occupancy_by_listing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate the calendar to one occupancy rate per listing."""
    return Market(spark, data_dir).occupancy


def score_listings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each listing's monthly revenue and investment score breakdown."""
    return enrichment.score_breakdown(Market(spark, data_dir).scored)


def enrich_listings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the staged listings with cleaned columns, occupancy, revenue, score and review activity."""
    return Market(spark, data_dir).enriched
