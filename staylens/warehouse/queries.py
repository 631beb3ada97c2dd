"""Warehouse tables and views for the market in ``data_dir``. Tables are written to a temporary warehouse."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from staylens.plans.market import Market
from staylens.warehouse import build, dimensions, facts, layout, views
from staylens.warehouse.catalog import Warehouse


def build_warehouse(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stage the listings, run the warehouse job, and return the table row counts."""
    return build.build_warehouse(build.create_temp_warehouse(Market(spark, data_dir)))


def dim_neighbourhood(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the neighbourhood dimension after an initial load."""
    listings = Market(spark, data_dir).listings
    return dimensions.load_dim_neighbourhood(Warehouse.temporary(spark), listings).drop(
        "created_at"
    )


def dim_property_type(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the property type dimension after an initial load."""
    return dimensions.load_dim_property_type(
        Warehouse.temporary(spark), Market(spark, data_dir).listings
    )


def dim_date(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the date dimension for the calendar's full date range."""
    market = Market(spark, data_dir)
    return dimensions.load_dim_date(
        Warehouse.temporary(spark), market.calendar, market.raw("holidays")
    )


def fact_listings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the fact table and join in each listing's neighbourhood name and room type."""
    warehouse = build.create_temp_warehouse(Market(spark, data_dir))
    return facts.star_join(
        build.load_star(warehouse),
        warehouse.read("dim_neighbourhood").select(
            "neighbourhood_id", "neighbourhood_name"
        ),
        warehouse.read("dim_property_type").select("property_type_id", "room_type"),
        how="left",
    )


def listing_monthly_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load and return the fact table of monthly occupancy and revenue per listing."""
    market = Market(spark, data_dir)
    monthly_revenue = facts.listing_monthly_revenue(market.listings, market.calendar)
    return Warehouse.temporary(spark).replace("fact_listing_months", monthly_revenue)


def write_clustered_fact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write a Z-ordered copy of the fact table and run five sample queries against it."""
    warehouse = build.create_temp_warehouse(Market(spark, data_dir))
    clustered = layout.write_clustered_fact(
        build.load_star(warehouse), warehouse.path("fact_clustered")
    )
    return layout.run_sample_filter_queries(
        clustered, warehouse.read("dim_neighbourhood")
    )


def vw_neighborhood_performance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank neighbourhoods by average revenue, with their average price, occupancy and score."""
    return views.vw_neighborhood_performance(_get_labelled_listings(spark, data_dir))


def vw_top_investments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top-scoring listings with their grade, recommendation and projected ROI."""
    return views.vw_top_investments(_get_labelled_listings(spark, data_dir))


def vw_market_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return five market-wide metrics formatted as strings."""
    return views.vw_market_summary(Market(spark, data_dir).scored)


def vw_price_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return average occupancy, score and revenue for the four price segments."""
    return views.vw_price_segments(Market(spark, data_dir).scored)


def _get_labelled_listings(spark: SparkSession, data_dir: str) -> DataFrame:
    return views.label_listings(Market(spark, data_dir).scored)
