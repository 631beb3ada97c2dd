"""Streaming jobs for calendar data."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_distinct,
    lit,
    to_date,
    trunc,
    try_divide,
)
from pyspark.sql.streaming import DataStreamWriter

from staylens.changes.merge import CALENDAR_KEYS, get_valid_calendar_updates
from staylens.functions.scoring import percent
from staylens.operators.rows import filter_not_null, union_all
from staylens.plans.cleaning import clean_calendar
from staylens.plans.enrichment import count_occupied
from staylens.plans.market import Market
from staylens.sources.files import SharedPath
from staylens.sources.scratch import materialize
from staylens.streaming.job import MicroBatchJob, StreamJob, upsert_latest
from staylens.streaming.outputs import INITIAL_BATCH_ID, AppendOnlyTable, KeyedTable

_COUNT_COLUMNS = ("calendar_rows", "occupied_rows")


class CalendarIngest(StreamJob):
    """Cleans raw calendar rows and appends them to ``stg_calendar`` using the file sink's commit log."""

    feed = "calendar"
    _COLUMNS = "listing_id BIGINT, date DATE, available STRING, price DOUBLE, is_available BOOLEAN"

    def __init__(self, spark: SparkSession, folder: str):
        super().__init__(spark, folder)
        self._table = f"{folder}/stg_calendar"
        SharedPath(spark, self._table).make_folder()

    def read(self) -> DataFrame:
        return self.spark.read.schema(self._COLUMNS).parquet(self._table)

    def monthly_totals(self) -> DataFrame:
        """Return monthly control totals for the staging table. Rows with a null date form a separate group."""
        return (
            self.read()
            .groupBy(trunc("date", "month").alias("month_start"))
            .agg(
                count("*").alias("calendar_rows"),
                count_distinct("listing_id").alias("listings"),
                count_occupied().alias("occupied_rows"),
                F.sum("price").alias("price_sum"),
            )
        )

    def _writer(self, stream: DataFrame) -> DataStreamWriter:
        return (
            clean_calendar(stream)
            .writeStream.format("parquet")
            .option("path", self._table)
        )


class CurrentOccupancy(MicroBatchJob):
    """Incrementally maintains each listing's occupancy as calendar updates arrive.

    Each upserted row adds one night and retracts what it replaces: the previous update for that night
    or, if there is none, all of the night's original calendar rows. Only listings in the batch are rewritten.
    The calendar is aggregated by listing and date when the job first starts, and is never scanned again.
    """

    feed = "calendar_updates"

    def __init__(self, spark: SparkSession, folder: str, market: Market):
        super().__init__(spark, folder)
        schema = (
            "listing_id BIGINT, date DATE, calendar_rows BIGINT, occupied_rows BIGINT"
        )
        self._first_nights = AppendOnlyTable(
            spark, f"{folder}/first_nights", schema, "listing_id"
        )
        self._nights = KeyedTable(
            spark,
            f"{folder}/nights",
            CALENDAR_KEYS,
            "listing_id BIGINT, date DATE, scraped_at TIMESTAMP_NTZ, src_row BIGINT, is_available BOOLEAN",
        )
        self._occupancy = KeyedTable(
            spark,
            f"{folder}/occupancy",
            ["listing_id"],
            "listing_id BIGINT, calendar_rows BIGINT, occupied_rows BIGINT, last_scraped_at TIMESTAMP_NTZ",
        )
        if not self._occupancy.holds(INITIAL_BATCH_ID):
            nights = filter_not_null(market.calendar, "listing_id").groupBy(
                *CALENDAR_KEYS
            )
            nights = nights.agg(
                count("*").alias("calendar_rows"),
                count_occupied().alias("occupied_rows"),
            )
            sums = (F.sum(name).alias(name) for name in _COUNT_COLUMNS)
            totals = (
                self._first_nights.write(nights, INITIAL_BATCH_ID)
                .groupBy("listing_id")
                .agg(*sums)
            )
            self._occupancy.write(
                totals.withColumn("last_scraped_at", lit(None)), INITIAL_BATCH_ID
            )

    def process(self, batch_df: DataFrame, batch_id: int) -> None:
        upserted, replaced = upsert_latest(
            self._nights, get_valid_calendar_updates(batch_df), batch_id
        )
        # The lookup scans its keys several times, so materialize them to avoid repeating these joins and broadcasts.
        inserted = materialize(upserted.join(replaced, CALENDAR_KEYS, "left_anti"))
        initial_counts = self._first_nights.read(
            matching=inserted.select(*CALENDAR_KEYS)
        )
        increments = [
            _select_weighted_counts(upserted, 1, "scraped_at AS last_scraped_at"),
            _select_weighted_counts(replaced, -1),
            initial_counts.select(
                "listing_id", *((-col(name)).alias(name) for name in _COUNT_COLUMNS)
            ),
        ]
        self._occupancy.accumulate(
            union_all(increments), batch_id, last_scraped_at=F.max
        )

    def read(self) -> DataFrame:
        rate = percent("occupied_rows", "calendar_rows").alias("occupancy_rate")
        occupancy = self._occupancy.read()
        return occupancy.select(
            "listing_id", "calendar_rows", "occupied_rows", rate, "last_scraped_at"
        )


class MarketWindows(MicroBatchJob):
    """Aggregates occupancy and asking prices per neighbourhood over sliding windows of scrape time.

    Updates are pre-aggregated by listing and day before the join to the market's listings, then by
    neighbourhood and day before being exploded into windows. The sums are kept in a table rather
    than the state store, so windows accept late data at no extra cost.
    """

    feed = "calendar_updates"

    def __init__(
        self, spark: SparkSession, folder: str, market: Market, window_days: int = 7
    ):
        super().__init__(spark, folder)
        self._window_days = window_days
        schema = "listing_id BIGINT, neighbourhood_name STRING"
        self._places = AppendOnlyTable(spark, f"{folder}/places", schema, "listing_id")
        self._places.write(market.places, INITIAL_BATCH_ID)
        self._windows = KeyedTable(
            spark,
            f"{folder}/windows",
            ["neighbourhood_name", "window_start"],
            "neighbourhood_name STRING, window_start DATE, readings BIGINT, occupied BIGINT, "
            "price_sum DOUBLE, priced BIGINT",
        )

    def process(self, batch_df: DataFrame, batch_id: int) -> None:
        measures = {
            "readings": count("*"),
            "occupied": count_occupied(),
            "price_sum": F.sum("price"),
            "priced": count("price"),
        }
        by_day = clean_calendar(batch_df).groupBy(
            "listing_id", to_date("scraped_at").alias("day")
        )
        by_day = materialize(
            by_day.agg(*(expr.alias(name) for name, expr in measures.items()))
        )
        joined = by_day.join(
            self._places.read(matching=by_day.select("listing_id").distinct()),
            "listing_id",
        )
        daily_totals = joined.groupBy("neighbourhood_name", "day").agg(
            *(F.sum(name).alias(name) for name in measures)
        )
        window_expr = (
            f"explode(sequence(day - {self._window_days - 1}, day)) AS window_start"
        )
        self._windows.accumulate(
            daily_totals.selectExpr("neighbourhood_name", window_expr, *measures),
            batch_id,
        )

    def read(self) -> DataFrame:
        return self._windows.read().select(
            *self._windows.keys,
            "readings",
            percent("occupied", "readings").alias("occupancy_rate"),
            try_divide("price_sum", "priced").alias("avg_nightly_price"),
        )


def _select_weighted_counts(
    nights: DataFrame, weight: int, *extra_exprs: str
) -> DataFrame:
    count_exprs = (
        f"{weight} AS calendar_rows",
        f"if(is_available, 0, {weight}) AS occupied_rows",
    )
    return nights.selectExpr("listing_id", *count_exprs, *extra_exprs)
