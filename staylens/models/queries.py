"""Entry points that train and apply each model on the raw market tables in ``data_dir``."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from staylens.models import (
    bookings,
    forecast,
    listings,
    multipliers,
    pricing,
    reputation,
    segments,
    text,
    topics,
)
from staylens.plans.market import Market


def listing_guest_rank(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each listing's PageRank in the guest-listing review graph."""
    return reputation.compute_listing_pagerank(Market(spark, data_dir).reviews)


def bias_adjusted_ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute listing ratings adjusted for reviewer bias and low review counts."""
    return reputation.compute_bias_adjusted_ratings(Market(spark, data_dir).reviews)


def neighbourhood_price_multipliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each neighbourhood's price multiplier for comparable listings."""
    return multipliers.fit_neighbourhood_price_multipliers(
        Market(spark, data_dir).listings
    )


def predict_list_price(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict a fair nightly price to detect mispriced listings and impute missing prices."""
    market = Market(spark, data_dir)
    return listings.predict_list_price(market.untrimmed_listings, market.price_cap)


def estimate_missing_occupancy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Impute occupancy for listings without calendar data, which otherwise default to 0."""
    market = Market(spark, data_dir)
    return listings.estimate_missing_occupancy(market.listings, market.occupancy)


def predict_high_potential(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict the probability of scoring at least 70, using features known before a property is rented out."""
    return listings.predict_high_potential(Market(spark, data_dir).scored)


def segment_listings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster listings into six market segments by price, occupancy, rating and availability."""
    return segments.segment_listings(Market(spark, data_dir).scored)


def predict_booking_pickup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict the probability that a night available in the extract is booked later."""
    market = Market(spark, data_dir)
    updates = market.raw("calendar_updates")
    return bookings.predict_booking_pickup(
        market.untrimmed_listings, market.calendar, updates
    )


def optimal_nightly_price(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each listing's revenue-maximising nightly price from the market's price experiment."""
    market = Market(spark, data_dir)
    return pricing.optimize_nightly_price(market.listings, market.raw("price_trials"))


def forecast_review_demand(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forecast next year's monthly review counts per neighbourhood and backtest on the past year."""
    market = Market(spark, data_dir)
    return forecast.forecast_review_demand(market.places, market.reviews)


def predict_review_rating(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict star ratings from review comments to impute missing ratings."""
    return text.predict_review_rating(Market(spark, data_dir).reviews)


def review_topics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarise praise and complaints by review topic and neighbourhood."""
    market = Market(spark, data_dir)
    return topics.summarize_review_topics(market.places, market.reviews)
