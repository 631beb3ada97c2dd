"""Change analytics: listing history, point-in-time prices, booking pace and grade migration."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, expr, isnotnull, lit, struct, when

from staylens.changes.merge import (
    CALENDAR_KEYS,
    recency_struct,
    get_valid_calendar_updates,
)
from staylens.functions.dates import month_start
from staylens.functions.scoring import grade_attribute
from staylens.operators.ordered import OrderedGroups
from staylens.operators.rows import filter_not_null, union_all
from staylens.plans.cleaning import with_parsed_price
from staylens.schemas import SOURCE_ROW

TRACKED_COLUMNS = (
    "price",
    "host_id",
    "room_type",
    "neighbourhood_cleansed",
    "delisted",
)
_VERSION_ORDER = ["scraped_at", SOURCE_ROW]


def listing_history(listings: DataFrame, updates: DataFrame) -> DataFrame:
    """Build an SCD Type 2 history of the tracked listing columns from the raw extract and its updates.

    ``valid_from`` is null for the extract's version, and ``valid_to`` is null for the current version.
    """
    records = _get_listing_versions(listings, updates).withColumn(
        "tracked", struct(*TRACKED_COLUMNS)
    )
    by_listing = OrderedGroups(records, ["id"], _VERSION_ORDER)
    with_previous = by_listing.earlier(
        records, previous=(F.max, recency_struct("tracked"))
    )
    # Keep only the first record per timestamp, and only if it changes a tracked column.
    versions = with_previous.filter(
        "previous IS NULL OR NOT (previous.scraped_at <=> scraped_at OR previous.tracked <=> tracked)"
    )
    versions = by_listing.earlier(versions, older=(F.sum, lit(1)))
    versions = by_listing.later(versions, valid_to=(F.min, col("scraped_at")))
    return versions.selectExpr(
        "id",
        "int(coalesce(older, 0) + 1) AS version_no",
        "scraped_at AS valid_from",
        "valid_to",
        "tracked.*",
    )


def nightly_price_as_of(
    listings: DataFrame, listing_updates: DataFrame, calendar_updates: DataFrame
) -> DataFrame:
    """Compare each listing's quoted nightly prices with its list price as of the scrape time.

    The as-of join unions quotes and listing versions into one timeline and carries the latest version
    forward to each quote. A range join would pair every quote of a listing with all of its versions.
    """
    list_prices = _get_listing_versions(listings, listing_updates).selectExpr(
        "id AS listing_id",
        *_VERSION_ORDER,
        "if(NOT delisted AND price > 0, price, NULL) AS list_price",
    )
    quotes = with_parsed_price(
        filter_not_null(calendar_updates, "listing_id")
    ).selectExpr("listing_id", *_VERSION_ORDER, "price AS quote")
    events = union_all([list_prices, quotes.filter("quote > 0")]).withColumn(
        "is_quote", isnotnull("quote")
    )
    timeline = OrderedGroups(
        events, ["listing_id"], ["scraped_at", "is_quote", SOURCE_ROW]
    )
    priced_events = timeline.earlier(
        events, in_force=(F.max, when(~col("is_quote"), recency_struct("list_price")))
    )
    return (
        priced_events.filter("is_quote")
        .groupBy("listing_id")
        .agg(
            count("*").alias("quotes"),
            count("in_force.list_price").alias("matched"),
            expr("count_if(quote > in_force.list_price) AS above_list"),
            expr("avg(quote / in_force.list_price) AS avg_price_ratio"),
        )
    )


def get_calendar_transitions(calendar_updates: DataFrame) -> DataFrame:
    """Return cleaned updates that follow an earlier scrape of the same key, attached as the ``previous`` struct."""
    valid_updates = get_valid_calendar_updates(calendar_updates)
    by_night = OrderedGroups(valid_updates, CALENDAR_KEYS, _VERSION_ORDER)
    with_previous = by_night.earlier(
        valid_updates, previous=(F.max, recency_struct("is_available", "price"))
    )
    return with_previous.filter("previous.scraped_at < scraped_at")


def booking_pace(calendar_updates: DataFrame) -> DataFrame:
    """Aggregate bookings and cancellations between consecutive scrapes by stay month and lead time in weeks."""
    booked_condition = "previous.is_available AND NOT is_available"
    lead_weeks = expr("int(floor(datediff(date, date(scraped_at)) / 7)) AS lead_weeks")
    return (
        get_calendar_transitions(calendar_updates)
        .groupBy(month_start("date").alias("stay_month"), lead_weeks)
        .agg(
            count("*").alias("pairs"),
            expr(f"count_if({booked_condition}) AS booked"),
            expr("count_if(is_available AND NOT previous.is_available) AS released"),
            expr(
                f"coalesce(sum(previous.price) FILTER (WHERE {booked_condition}), 0) AS booked_value"
            ),
        )
    )


def grade_migration(before: DataFrame, after: DataFrame) -> DataFrame:
    """Aggregate listing counts and revenue by grade transition between two snapshots of scored listings."""

    def select_grade_and_revenue(scored_listings: DataFrame, suffix: str) -> DataFrame:
        return filter_not_null(scored_listings, "id").select(
            "id",
            grade_attribute(col("investment_score"), "grade_name").alias(
                f"grade_{suffix}"
            ),
            col("estimated_monthly_revenue").alias(f"revenue_{suffix}"),
        )

    grade_columns = ["grade_before", "grade_after"]
    transitions = (
        select_grade_and_revenue(before, "before")
        .join(select_grade_and_revenue(after, "after"), "id", "full")
        .fillna("Absent", grade_columns)
    )
    return transitions.groupBy(*grade_columns).agg(
        count("*").alias("listings"),
        F.sum("revenue_before").alias("revenue_before"),
        F.sum("revenue_after").alias("revenue_after"),
    )


def _get_listing_versions(listings: DataFrame, updates: DataFrame) -> DataFrame:
    """Union the extract and its updates, dropping null ids. Extract rows have a null timestamp, so they sort first."""
    records = filter_not_null(
        union_all([listings.withColumn("delisted", lit(False)), updates]), "id"
    )
    return with_parsed_price(records).select("id", *_VERSION_ORDER, *TRACKED_COLUMNS)
