"""Run each warehouse load step in isolation on the full market in ``data_dir``."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from staylens.functions import scoring
from staylens.operators import keys
from staylens.plans.market import Market
from staylens.sources import database
from staylens.warehouse import build, dimensions, facts, views
from staylens.warehouse.catalog import Warehouse


def investment_category(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count listings by the investment category used in staging."""
    category = scoring.investment_category(col("investment_score")).alias(
        "investment_category"
    )
    return Market(spark, data_dir).scored.groupBy(category).count()


def grade_id(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each listing's investment grade key."""
    grade = scoring.grade_id(col("investment_score")).alias("grade_id")
    return Market(spark, data_dir).scored.select("id", grade)


def annual_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each listing's estimated annual revenue."""
    revenue = scoring.annual_revenue(col("estimated_monthly_revenue")).alias(
        "estimated_annual_revenue"
    )
    return Market(spark, data_dir).scored.select("id", revenue)


def room_category(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each distinct raw room type with its row count and category."""
    room_type_counts = (
        Market(spark, data_dir).raw("listings").groupBy("room_type").count()
    )
    return room_type_counts.withColumn(
        "category", scoring.room_category(col("room_type"))
    )


def price_segment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each cleaned listing's price segment."""
    segment = scoring.price_segment(col("price")).alias("price_segment")
    return Market(spark, data_dir).listings.select("id", segment)


def projected_roi(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each listing's unrounded projected ROI."""
    roi = scoring.projected_roi(col("estimated_monthly_revenue"), col("price"))
    return Market(spark, data_dir).scored.select(
        "id", roi.alias("projected_roi_percent")
    )


def assign_surrogate_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the surrogate keys assigned to neighbourhoods on an initial load."""
    members = dimensions.extract_neighbourhoods(Market(spark, data_dir).listings)
    return keys.assign_surrogate_keys(members, "neighbourhood_name", "neighbourhood_id")


def sink_table_append(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the property type dimension, append new members from the update feed, and return it."""
    market = Market(spark, data_dir)
    warehouse = Warehouse.temporary(spark)
    dimensions.load_dim_property_type(warehouse, market.listings)
    return dimensions.load_dim_property_type(warehouse, market.raw("listing_updates"))


def sink_table_replace(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the cleaned listings to a catalog table and read them back."""
    return Warehouse.temporary(spark).replace(
        "stg_clean_listings", Market(spark, data_dir).listings
    )


def lookup_neighbourhood_key(spark: SparkSession, data_dir: str) -> DataFrame:
    """Look up the neighbourhood key for each cleaned listing."""
    listings = Market(spark, data_dir).listings.select("id", "neighbourhood_cleansed")
    dimension = dimensions.load_dim_neighbourhood(Warehouse.temporary(spark), listings)
    return facts.lookup_neighbourhood_key(listings, dimension)


def lookup_property_type_key(spark: SparkSession, data_dir: str) -> DataFrame:
    """Look up the property type key for each cleaned listing."""
    listings = Market(spark, data_dir).listings.select("id", "room_type")
    dimension = dimensions.load_dim_property_type(Warehouse.temporary(spark), listings)
    return facts.lookup_property_type_key(listings, dimension)


def project_fact_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the fact table exactly as stored."""
    return _build_warehouse(spark, data_dir).read("fact_listings")


def star_join(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return dimension attributes for the fact rows that match all three dimensions."""
    joined = facts.star_join(
        *map(
            _build_warehouse(spark, data_dir).read,
            ("fact_listings", *views.DIMENSION_KEYS),
        )
    )
    return joined.select(
        "listing_id", "neighbourhood_name", "room_type", "category", "grade_name"
    )


def warehouse_row_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return row counts for the fact table and its three dimensions."""
    return build.warehouse_row_counts(_build_warehouse(spark, data_dir))


def publish_views(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the views and read the neighbourhood report from the catalog, as a dashboard would."""
    warehouse = _build_warehouse(spark, data_dir)
    views.publish_views(warehouse)
    return warehouse.read("vw_neighborhood_performance")


def scan_sql(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the staged listings from the catalog with a SQL query."""
    warehouse = build.create_temp_warehouse(Market(spark, data_dir))
    return database.scan_sql(spark, f"SELECT * FROM {warehouse.name('stg_listings')}")


def _build_warehouse(spark: SparkSession, data_dir: str) -> Warehouse:
    warehouse = build.create_temp_warehouse(Market(spark, data_dir))
    build.load_star(warehouse)
    return warehouse
