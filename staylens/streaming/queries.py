"""Backfill the streaming jobs from the stored feeds of the market in ``data_dir``.

Each query replays a feed in several batches, stopping and resuming the job between them, and returns
the job's output once the feed is fully processed.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from staylens.plans.market import Market
from staylens.sources.scratch import create_scratch_folder
from staylens.streaming.listings import (
    ListingScores,
    NeighbourhoodPerformance,
    PriceAlerts,
)
from staylens.streaming.nights import CalendarIngest, CurrentOccupancy, MarketWindows
from staylens.streaming.reviews import ReviewStats


def stream_calendar_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the calendar into a staging table and return its monthly control totals."""
    job = CalendarIngest(spark, create_scratch_folder(spark, "stream"))
    job.backfill(Market(spark, data_dir))
    return job.monthly_totals()


def stream_review_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return review counts and mean ratings per listing, computed incrementally from the review stream."""
    return ReviewStats(spark, create_scratch_folder(spark, "stream")).backfill(
        Market(spark, data_dir)
    )


def stream_current_occupancy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each listing's occupancy, maintained incrementally from calendar updates."""
    market = Market(spark, data_dir)
    return CurrentOccupancy(
        spark, create_scratch_folder(spark, "stream"), market
    ).backfill(market)


def stream_weekly_market_windows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return occupancy and asking prices per neighbourhood over sliding seven-day windows of scrape time."""
    market = Market(spark, data_dir)
    return MarketWindows(
        spark, create_scratch_folder(spark, "stream"), market
    ).backfill(market)


def stream_listing_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each incoming listing update and flag new strong buys."""
    market = Market(spark, data_dir)
    return ListingScores(
        spark, create_scratch_folder(spark, "stream"), market
    ).backfill(market)


def stream_price_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the updates that changed a listing's price by 20% or more."""
    return PriceAlerts(spark, create_scratch_folder(spark, "stream")).backfill(
        Market(spark, data_dir)
    )


def stream_neighborhood_performance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the neighbourhood report, maintained incrementally from listing updates."""
    market = Market(spark, data_dir)
    return NeighbourhoodPerformance(
        spark, create_scratch_folder(spark, "stream"), market
    ).backfill(market)
