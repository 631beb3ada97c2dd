"""Upsert incremental updates into the listings and calendar tables.

The record with the latest ``scraped_at`` is kept, with ties broken by earliest arrival. Each stored row
retains its timestamp and source row number, and delisted listings are kept as tombstones. Merges are
therefore idempotent and independent of batch order.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bitwise_not,
    col,
    desc_nulls_last,
    isnull,
    lit,
    struct,
    when,
)

from staylens.functions.parsing import parse_date
from staylens.functions.quoting import identifier
from staylens.operators.rows import dedup_keep_first, filter_not_null, union_all
from staylens.operators.sieve import rows_among, rows_outside
from staylens.plans.cleaning import clean_calendar
from staylens.schemas import SOURCE_ROW
from staylens.sources.layered import MergeOnReadTable
from staylens.sources.scratch import materialize
from staylens.sources.sinks import sink_parquet

CALENDAR_KEYS = ["listing_id", "date"]


def recency_struct(*payload: Column | str) -> Column:
    """Build a struct of sort keys plus ``payload`` whose max is the latest record, or the first to arrive on ties."""
    return struct("scraped_at", bitwise_not(SOURCE_ROW).alias("promptness"), *payload)


def get_latest_records(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return the latest record for each key. Null timestamps are treated as oldest."""
    return dedup_keep_first(df, keys, [desc_nulls_last("scraped_at"), SOURCE_ROW])


def init_listing_state(raw_listings: DataFrame) -> DataFrame:
    """Build the initial merge state from raw listings, keeping the first row per id."""
    return dedup_keep_first(raw_listings, ["id"], [SOURCE_ROW]).withColumns(
        {
            "scraped_at": _null_timestamp(),
            "delisted": lit(False),
            "in_first_load": lit(True),
        }
    )


def merge_listings(state: DataFrame, updates: DataFrame) -> DataFrame:
    """Upsert raw ``updates`` into the state, ignoring those with a null id. Unmatched listings pass through."""
    latest_updates = _get_latest_listing_updates(updates)
    # The updates are already deduplicated, so each id has at most two rows here.
    candidates = union_all(
        [
            rows_among(state, latest_updates, ["id"]),
            latest_updates.withColumn("in_first_load", lit(False)),
        ]
    )
    in_first_load = F.max("in_first_load").over(Window.partitionBy("id"))
    merged = get_latest_records(
        candidates.withColumn("in_first_load", in_first_load), ["id"]
    )
    return union_all([rows_outside(state, latest_updates, ["id"]), merged]).select(
        *map(identifier, state.columns)
    )


def get_active_listings(state: DataFrame) -> DataFrame:
    """Return listings that are not delisted, with their merge ``outcome``: kept, updated or inserted."""
    outcome = when(isnull("scraped_at"), "kept").when(col("in_first_load"), "updated")
    active_listings = state.filter("NOT delisted").withColumn(
        "outcome", outcome.otherwise("inserted")
    )
    return active_listings.drop(SOURCE_ROW, "delisted", "in_first_load")


def apply_listing_updates(raw_listings: DataFrame, updates: DataFrame) -> DataFrame:
    """Apply ``updates`` to the raw listings and return the resulting snapshot in the raw schema."""
    records = union_all(
        [
            raw_listings.withColumn("delisted", lit(False)),
            filter_not_null(updates, "id"),
        ]
    )
    return (
        get_latest_records(records, ["id"])
        .filter("NOT delisted")
        .drop("scraped_at", "delisted")
    )


def get_valid_calendar_updates(updates: DataFrame) -> DataFrame:
    """Clean raw calendar updates and drop rows with a null listing id or an invalid date."""
    return filter_not_null(clean_calendar(updates), *CALENDAR_KEYS)


def get_rejected_calendar_updates(updates: DataFrame) -> DataFrame:
    """Return raw calendar updates that have an invalid merge key, with the rejection ``reason``."""
    reason = when(isnull("listing_id"), "missing_listing").when(
        parse_date(col("date")).isNull(), "bad_date"
    )
    return filter_not_null(updates.withColumn("reason", reason), "reason")


def get_latest_calendar_updates(updates: DataFrame) -> DataFrame:
    """Clean raw calendar updates and return the latest record for each listing and date."""
    return get_latest_records(get_valid_calendar_updates(updates), CALENDAR_KEYS)


def init_calendar_state(calendar: DataFrame) -> DataFrame:
    """Build the initial merge state from a cleaned calendar."""
    return calendar.withColumns(
        {"scraped_at": _null_timestamp(), SOURCE_ROW: lit(None).cast("bigint")}
    )


def merge_calendar(state: DataFrame, nights: DataFrame) -> DataFrame:
    """Upsert cleaned ``nights`` into the state, replacing all rows of an updated key with its latest record.

    Initial load rows are only filtered, and those without a matching update are never shuffled.
    """
    unchanged = rows_outside(state.filter("scraped_at IS NULL"), nights, CALENDAR_KEYS)
    latest_updates = get_latest_records(
        union_all([state.filter("scraped_at IS NOT NULL"), nights]), CALENDAR_KEYS
    )
    return union_all([unchanged, latest_updates]).select(
        *map(identifier, state.columns)
    )


def apply_calendar_updates(calendar: DataFrame, updates: DataFrame) -> DataFrame:
    """Apply raw ``updates`` to the cleaned calendar."""
    merged = merge_calendar(
        init_calendar_state(calendar), materialize(get_latest_calendar_updates(updates))
    )
    return merged.drop("scraped_at", SOURCE_ROW)


class ListingStore:
    """Merge-on-read table of raw listings at ``path``. Each merge writes only the latest update per id."""

    def __init__(self, spark: SparkSession, path: str, compact_every: int = 16):
        self._table = MergeOnReadTable(spark, path, merge_listings, compact_every)

    def create(self, raw_listings: DataFrame) -> None:
        """Create the table from the initial load."""
        self._table.create(init_listing_state(raw_listings))

    def merge(self, updates: DataFrame) -> None:
        """Insert, update and soft-delete listings according to the raw ``updates``."""
        self._table.merge(_get_latest_listing_updates(updates))

    def read(self) -> DataFrame:
        """Return the currently active listings."""
        return get_active_listings(self._table.read())


class CalendarStore:
    """Merge-on-read table of the cleaned calendar at ``path``. Each merge writes only the latest update per key."""

    def __init__(self, spark: SparkSession, path: str, compact_every: int = 16):
        self._table = MergeOnReadTable(spark, path, merge_calendar, compact_every)

    def create(self, calendar: DataFrame) -> None:
        """Create the table from the initial load."""
        self._table.create(init_calendar_state(calendar))

    def merge(self, updates: DataFrame, quarantine_path: str) -> None:
        """Upsert raw ``updates`` and overwrite ``quarantine_path`` with the rejected rows."""
        sink_parquet(get_rejected_calendar_updates(updates), quarantine_path)
        self._table.merge(get_latest_calendar_updates(updates))

    def read(self) -> DataFrame:
        """Return the merged calendar. ``scraped_at`` is null for rows from the initial load."""
        return self._table.read().drop(SOURCE_ROW)


def _get_latest_listing_updates(updates: DataFrame) -> DataFrame:
    return get_latest_records(filter_not_null(updates, "id"), ["id"])


def _null_timestamp() -> Column:
    return lit(None).cast("timestamp_ntz")
