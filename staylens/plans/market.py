"""Access to a market's raw tables and the cleaned and scored tables that most jobs use as input."""

from __future__ import annotations

from dataclasses import dataclass
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession

from staylens.operators.rows import filter_not_null
from staylens.plans import cleaning, enrichment
from staylens.schemas import DATASETS
from staylens.session import run_concurrently
from staylens.sources.scratch import materialize


@dataclass
class Market:
    """A market's tables in ``folder``, each stored as ``<name>.parquet``.

    Tables are loaded on demand. The derived tables are lazy query plans, except for
    ``price_cap`` and ``review_stats``, which are computed on first access.
    """

    spark: SparkSession
    folder: str

    def __post_init__(self) -> None:
        self._raw: dict[str, DataFrame] = {}

    def raw(self, name: str) -> DataFrame:
        """Load a raw source table by name."""
        if name not in self._raw:
            self._raw[name] = self.spark.read.parquet(f"{self.folder}/{name}.parquet")
        return self._raw[name]

    @property
    def extracts(self) -> dict[str, DataFrame]:
        """The raw listings, calendar and reviews, keyed by dataset name."""
        return {name: self.raw(name) for name in DATASETS}

    @cached_property
    def untrimmed_listings(self) -> DataFrame:
        """The deduplicated listings, before filtering on price."""
        return cleaning.deduplicate_listings(self.raw("listings"))

    @cached_property
    def price_cap(self) -> float | None:
        """The price above which a listing is an outlier."""
        return cleaning.price_quantile(self.untrimmed_listings)

    @cached_property
    def listings(self) -> DataFrame:
        """The cleaned listings."""
        trimmed = cleaning.trim_price_outliers(self.untrimmed_listings, self.price_cap)
        return cleaning.fill_listing_defaults(trimmed)

    @cached_property
    def calendar(self) -> DataFrame:
        """The cleaned calendar."""
        return cleaning.clean_calendar(self.raw("calendar"))

    @cached_property
    def reviews(self) -> DataFrame:
        """The cleaned reviews, without the per-reviewer count, which only staging needs."""
        return cleaning.deduplicate_reviews(self.raw("reviews"))

    @cached_property
    def review_stats(self) -> DataFrame:
        """The review statistics per listing, materialized once."""
        return materialize(enrichment.review_stats(self.reviews))

    @cached_property
    def places(self) -> DataFrame:
        """``listing_id`` and ``neighbourhood_name`` of the cleaned listings that have both."""
        with_neighbourhood = filter_not_null(
            self.listings, "id", "neighbourhood_cleansed"
        )
        return with_neighbourhood.selectExpr(
            "id AS listing_id", "neighbourhood_cleansed AS neighbourhood_name"
        )

    @cached_property
    def occupancy(self) -> DataFrame:
        """The occupancy of every listing in the calendar."""
        return enrichment.occupancy_by_listing(self.calendar)

    @cached_property
    def scored(self) -> DataFrame:
        """The cleaned listings with occupancy, revenue and score."""
        return enrichment.score_listings(self.listings, self.calendar)

    @cached_property
    def enriched(self) -> DataFrame:
        """The scored listings with category and review activity, as stored in ``stg_listings``."""
        return enrichment.stage_listings(
            *run_concurrently(
                self.spark, lambda: self.scored, lambda: self.review_stats
            )
        )
