"""Upserts and change reports for the market in ``data_dir`` and its listing and calendar update feeds."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from staylens.changes import history, merge
from staylens.plans.cleaning import clean_listings
from staylens.plans.enrichment import score_listings
from staylens.plans.market import Market
from staylens.session import run_concurrently
from staylens.sources.feeds import arrival_batch
from staylens.sources.scratch import create_scratch_folder
from staylens.warehouse.catalog import Warehouse


def upsert_listings(
    spark: SparkSession, data_dir: str, num_batches: int = 2
) -> DataFrame:
    """Load the listings, upsert the feed in ``num_batches`` batches by arrival order, and return the result.

    The upsert is idempotent: replaying a batch leaves the rows unchanged.
    """
    market = Market(spark, data_dir)
    store = merge.ListingStore(
        spark, f"{create_scratch_folder(spark, 'merge')}/listings"
    )
    store.create(market.raw("listings"))
    updates = market.raw("listing_updates")
    batch_column = arrival_batch(updates, num_batches)
    for batch_id in range(num_batches):
        store.merge(updates.filter(batch_column == batch_id))
    return store.read()


def merge_calendar_updates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the cleaned calendar, upsert the calendar updates, and return the result."""
    market = Market(spark, data_dir)
    scratch_dir = create_scratch_folder(spark, "merge")
    store = merge.CalendarStore(spark, f"{scratch_dir}/calendar")
    store.create(market.calendar)
    store.merge(market.raw("calendar_updates"), f"{scratch_dir}/quarantine")
    return store.read()


def listing_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write and return the SCD Type 2 history of listing price, host, room type, neighbourhood and delisted status."""
    market = Market(spark, data_dir)
    versions = history.listing_history(
        market.raw("listings"), market.raw("listing_updates")
    )
    return Warehouse.temporary(spark).replace("dim_listing_history", versions)


def nightly_price_as_of(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare quoted nightly prices with the list price as of the scrape time."""
    tables = map(
        Market(spark, data_dir).raw, ("listings", "listing_updates", "calendar_updates")
    )
    return history.nightly_price_as_of(*tables)


def booking_pace(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate bookings and cancellations inferred from consecutive scrapes, by stay month and lead time."""
    return history.booking_pace(Market(spark, data_dir).raw("calendar_updates"))


def grade_migration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize investment grade transitions between the initial load and the refresh."""
    market = Market(spark, data_dir)
    before, listings, calendar = run_concurrently(
        spark,
        lambda: market.scored,
        lambda: clean_listings(
            merge.apply_listing_updates(
                market.raw("listings"), market.raw("listing_updates")
            )
        ),
        lambda: merge.apply_calendar_updates(
            market.calendar, market.raw("calendar_updates")
        ),
    )
    return history.grade_migration(before, score_listings(listings, calendar))
