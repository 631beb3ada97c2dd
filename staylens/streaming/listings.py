"""Streaming jobs for listing updates."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, isnotnull, lit

from staylens.changes.merge import get_latest_records, recency_struct
from staylens.functions.rounding import round_numeric
from staylens.functions.scoring import is_high_potential, monthly_revenue
from staylens.operators.ordered import OrderedGroups
from staylens.operators.rows import filter_not_null, union_all
from staylens.operators.skew import join_lookup
from staylens.plans.cleaning import (
    fill_listing_defaults,
    trim_price_outliers,
    with_parsed_price,
)
from staylens.plans.enrichment import attach_occupancy, with_score
from staylens.plans.market import Market
from staylens.rules import STRONG_BUY_SCORE
from staylens.schemas import SOURCE_ROW
from staylens.sources.scratch import materialize
from staylens.streaming.job import MicroBatchJob, upsert_latest
from staylens.streaming.outputs import INITIAL_BATCH_ID, AppendOnlyTable, KeyedTable

_LISTING_UPDATE_SCHEMA = (
    "src_row BIGINT, id BIGINT, scraped_at TIMESTAMP_NTZ, price DOUBLE"
)


class ListingScores(MicroBatchJob):
    """Scores each update using the price cap and occupancy from the initial load, and flags new strong buys."""

    feed = "listing_updates"

    def __init__(self, spark: SparkSession, folder: str, market: Market):
        super().__init__(spark, folder)
        self._cap = market.price_cap
        occupancy = market.occupancy.selectExpr("listing_id AS id", "occupancy_rate")
        scores = market.scored.selectExpr("id", "investment_score AS first_load_score")
        schema = "id BIGINT, occupancy_rate DOUBLE, first_load_score INT"
        self._first_load = AppendOnlyTable(spark, f"{folder}/first_load", schema, "id")
        self._first_load.write(occupancy.join(scores, "id", "full"), INITIAL_BATCH_ID)
        self._scores = AppendOnlyTable(
            spark,
            f"{folder}/scores",
            f"{_LISTING_UPDATE_SCHEMA}, occupancy_rate DOUBLE, estimated_monthly_revenue DOUBLE, investment_score INT, "
            "first_load_score INT, new_strong_buy BOOLEAN",
        )

    def process(self, batch_df: DataFrame, batch_id: int) -> None:
        updates = _clean_updates(_parse_updates(batch_df), self._cap)
        first_load = materialize(
            self._first_load.read(matching=batch_df.select("id").distinct())
        )
        enriched = join_lookup(updates, first_load, ["id"], "left")
        new_strong_buy = expr(
            f"investment_score >= {STRONG_BUY_SCORE} AND coalesce(first_load_score, 0) < {STRONG_BUY_SCORE}"
        )
        scored = with_score(enriched.fillna(0.0, "occupancy_rate"))
        self._scores.write(
            scored.withColumn("new_strong_buy", new_strong_buy), batch_id
        )

    def read(self) -> DataFrame:
        return self._scores.read()


class PriceAlerts(MicroBatchJob):
    """Emits an alert when a listing's price changes by at least ``1 / one_in`` of its previous price.

    Updates are processed in arrival order. An update that is no newer than one already received is
    skipped, so alerts never need to be retracted.
    """

    feed = "listing_updates"

    def __init__(self, spark: SparkSession, folder: str, one_in: int = 5):
        super().__init__(spark, folder)
        self._one_in = one_in
        self._accepted = KeyedTable(
            spark, f"{folder}/last_accepted", ["id"], _LISTING_UPDATE_SCHEMA
        )
        self._alerts = AppendOnlyTable(
            spark,
            f"{folder}/alerts",
            f"{_LISTING_UPDATE_SCHEMA}, previous_scraped_at TIMESTAMP_NTZ, previous_price DOUBLE, direction STRING",
        )

    def process(self, batch_df: DataFrame, batch_id: int) -> None:
        valid_updates = _parse_updates(batch_df).filter("NOT delisted AND price > 0")
        incoming = valid_updates.selectExpr(
            SOURCE_ROW, "id", "scraped_at", "price", "true AS is_fresh"
        )
        existing = self._accepted.read(
            before=batch_id, matching=incoming.select("id").distinct()
        )
        updates = materialize(
            union_all([existing.withColumn("is_fresh", lit(False)), incoming])
        )
        arrival_order = OrderedGroups(updates, ["id"], ["is_fresh", SOURCE_ROW])
        alerts = (
            arrival_order.earlier(updates, previous=(F.max, recency_struct("price")))
            .selectExpr(
                "*",
                "previous.scraped_at AS previous_scraped_at",
                "previous.price AS previous_price",
            )
            .filter("scraped_at > previous_scraped_at")
            .filter(f"{self._one_in} * abs(price - previous_price) >= previous_price")
            .withColumn("direction", expr("if(price > previous_price, 'up', 'down')"))
        )
        self._alerts.write(alerts, batch_id)
        self._accepted.write(
            get_latest_records(updates, ["id"]).filter("is_fresh"), batch_id
        )

    def read(self) -> DataFrame:
        return self._alerts.read()


class NeighbourhoodPerformance(MicroBatchJob):
    """Incrementally maintains the neighbourhood report as listings are added, repriced, moved and delisted.

    The price cap and occupancy are fixed at the market's initial load. Each upserted row is added to
    its neighbourhood's sums and the row it replaces is retracted. The sums use decimals so repeated
    updates do not accumulate rounding error. Prices that would overflow the decimal type are summed
    separately, in units of ``10 ** magnitude``.
    """

    feed = "listing_updates"
    _SUM_TYPE = "DECIMAL(38, 12)"
    _MONEY = ("price", "estimated_monthly_revenue")
    # Report averages: output column -> (source measure, decimal places).
    _MEANS = {
        "avg_daily_rate": ("price", 0),
        "avg_occupancy": ("occupancy_rate", 1),
        "avg_monthly_revenue": ("estimated_monthly_revenue", 0),
        "avg_investment_score": ("investment_score", 1),
    }

    def __init__(self, spark: SparkSession, folder: str, market: Market):
        super().__init__(spark, folder)
        self._cap = market.price_cap
        occupancy_schema = "listing_id BIGINT, occupancy_rate DOUBLE"
        self._occupancy = AppendOnlyTable(
            spark, f"{folder}/occupancy", occupancy_schema, "listing_id"
        )
        self._occupancy.write(market.occupancy, INITIAL_BATCH_ID)
        self._listings = KeyedTable(
            spark,
            f"{folder}/listings",
            ["id"],
            f"{_LISTING_UPDATE_SCHEMA}, delisted BOOLEAN, neighbourhood_cleansed STRING, review_scores_rating DOUBLE, "
            "availability_365 INT",
        )
        sums_ddl = ", ".join(
            f"{measure} {self._SUM_TYPE}" for measure, _ in self._MEANS.values()
        )
        self._report = KeyedTable(
            spark,
            f"{folder}/report",
            ["neighbourhood_name", "magnitude"],
            "neighbourhood_name STRING, magnitude INT, members BIGINT, total_listings BIGINT, "
            f"high_potential BIGINT, {sums_ddl}",
        )
        update_defaults = {
            "scraped_at": lit(None),
            SOURCE_ROW: lit(None),
            "delisted": lit(False),
        }
        first_load = self._listings.write(
            market.listings.withColumns(update_defaults), INITIAL_BATCH_ID
        )
        if not self._report.holds(INITIAL_BATCH_ID):
            contributions = self._contributions(
                first_load.withColumn("weight", lit(1)), self._occupancy.read()
            )
            self._report.accumulate(contributions, INITIAL_BATCH_ID)

    def process(self, batch_df: DataFrame, batch_id: int) -> None:
        upserted, replaced = upsert_latest(
            self._listings, _parse_updates(batch_df), batch_id
        )
        changes = union_all(
            [
                upserted.withColumn("weight", lit(1)),
                replaced.withColumn("weight", lit(-1)),
            ]
        )
        occupancy = self._occupancy.read(
            matching=upserted.selectExpr("id AS listing_id")
        )
        self._report.accumulate(self._contributions(changes, occupancy), batch_id)

    def read(self) -> DataFrame:
        def rounded_mean(measure: str, decimal_places: int) -> Column:
            unit = F.pow(10.0, "magnitude") if measure in self._MONEY else 1
            return round_numeric(
                F.sum(col(measure).cast("double") * unit) / F.sum("members"),
                decimal_places,
            )

        means = (rounded_mean(*spec).alias(name) for name, spec in self._MEANS.items())
        total, high_potential = (
            F.sum(name).alias(name) for name in ("total_listings", "high_potential")
        )
        return (
            self._report.read()
            .filter("members > 0")
            .groupBy("neighbourhood_name")
            .agg(total, *means, high_potential)
        )

    def _contributions(self, updates: DataFrame, occupancy: DataFrame) -> DataFrame:
        """Return each update's contribution to its neighbourhood's sums, multiplied by its ``weight``."""
        weight = col("weight")
        cleaned = filter_not_null(
            _clean_updates(updates, self._cap), "neighbourhood_cleansed"
        )
        # Magnitude is 0 below 1e12. Larger prices are scaled to 6 to 12 integer digits and lose no fractional digits.
        magnitude = expr("int(6 * greatest(floor(log10(abs(price)) / 6) - 1, 0))")
        scaled_price = col("price") / F.pow(10.0, magnitude)
        scaled_amounts = dict(
            zip(
                self._MONEY,
                (scaled_price, monthly_revenue(scaled_price, col("occupancy_rate"))),
            )
        )
        scored = with_score(attach_occupancy(cleaned, occupancy)).withColumns(
            {"magnitude": magnitude, **scaled_amounts}
        )
        return scored.select(
            col("neighbourhood_cleansed").alias("neighbourhood_name"),
            "magnitude",
            weight.alias("members"),
            (isnotnull("id").cast("int") * weight).alias("total_listings"),
            (is_high_potential(col("investment_score")).cast("int") * weight).alias(
                "high_potential"
            ),
            *(
                (col(name) * weight).cast(self._SUM_TYPE).alias(name)
                for name, _ in self._MEANS.values()
            ),
        )


def _parse_updates(updates: DataFrame) -> DataFrame:
    """Drop raw updates with a null id and parse the price as a number."""
    return with_parsed_price(filter_not_null(updates, "id"))


def _clean_updates(updates: DataFrame, price_cap: float | None) -> DataFrame:
    """Apply the listing cleaning rules to parsed updates: drop delisted rows and price outliers, and fill defaults."""
    return fill_listing_defaults(
        trim_price_outliers(updates.filter("NOT delisted"), price_cap)
    )
