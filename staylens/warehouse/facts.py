"""Build the fact tables and join them to the dimensions.

The neighbourhood dimension grows with the market, so no dimension is broadcast without a size check.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, expr, try_divide

from staylens.functions import scoring
from staylens.functions.dates import month_start
from staylens.operators.skew import join_lookup
from staylens.plans.enrichment import count_occupied
from staylens.warehouse.catalog import Warehouse

# The columns of fact_listings, in schema order.
FACT_COLUMNS = (
    "listing_id",
    "neighbourhood_id",
    "property_type_id",
    "grade_id",
    "name",
    "host_id",
    "latitude",
    "longitude",
    "accommodates",
    "bedrooms",
    "bathrooms",
    "price",
    "minimum_nights",
    "maximum_nights",
    "number_of_reviews",
    "review_scores_rating",
    "availability_365",
    "occupancy_rate",
    "estimated_monthly_revenue",
    "estimated_annual_revenue",
    "investment_score",
    "total_review_count",
    "reviews_per_month",
)


def lookup_neighbourhood_key(listings: DataFrame, dimension: DataFrame) -> DataFrame:
    """Add ``neighbourhood_id``, which is null if the neighbourhood is not in the dimension."""
    lookup = dimension.selectExpr(
        "neighbourhood_name AS neighbourhood_cleansed", "neighbourhood_id"
    )
    return join_lookup(
        listings.drop("neighbourhood_id"), lookup, ["neighbourhood_cleansed"], "left"
    )


def lookup_property_type_key(listings: DataFrame, dimension: DataFrame) -> DataFrame:
    """Add ``property_type_id``, which is null if the room type is not in the dimension."""
    lookup = dimension.select("room_type", "property_type_id")
    return join_lookup(listings.drop("property_type_id"), lookup, ["room_type"], "left")


def project_fact_columns(listings_with_keys: DataFrame) -> DataFrame:
    """Project staged listings that already have both dimension keys to the fact table schema."""
    return listings_with_keys.withColumns(
        {
            "listing_id": col("id"),
            "grade_id": scoring.grade_id(col("investment_score")),
            "estimated_annual_revenue": scoring.annual_revenue(
                col("estimated_monthly_revenue")
            ),
        }
    ).select(*FACT_COLUMNS)


def fact_listings(
    listings: DataFrame, neighbourhoods: DataFrame, property_types: DataFrame
) -> DataFrame:
    """Build one fact row per staged listing, with its three dimension keys and its measures."""
    listings_with_keys = lookup_property_type_key(
        lookup_neighbourhood_key(listings, neighbourhoods), property_types
    )
    return project_fact_columns(listings_with_keys)


def load_fact_listings(warehouse: Warehouse) -> DataFrame:
    """Rebuild the fact table from ``stg_listings`` and the dimension tables, and return it."""
    sources = map(
        warehouse.read, ("stg_listings", "dim_neighbourhood", "dim_property_type")
    )
    return warehouse.replace("fact_listings", fact_listings(*sources))


def star_join(fact: DataFrame, *dimensions: DataFrame, how: str = "inner") -> DataFrame:
    """Join each dimension to the fact, using its first column as the join key. Inner joins drop null keys."""
    joined = fact
    for dimension in dimensions:
        joined = join_lookup(
            joined, dimension, dimension.columns[:1], how, sample_from=fact
        )
    return joined.select(
        *fact.columns,
        *(name for dimension in dimensions for name in dimension.columns[1:]),
    )


def listing_monthly_revenue(listings: DataFrame, calendar: DataFrame) -> DataFrame:
    """Sum occupied-night revenue per listing and month, using the listing price where the nightly price is null."""
    monthly_revenue = (
        calendar.groupBy("listing_id", month_start("date").alias("month_start"))
        .agg(
            count("date").alias("nights"),
            count_occupied().alias("occupied_nights"),
            expr("coalesce(sum(if(is_available, NULL, price)), 0) AS quoted_revenue"),
            expr("count_if(NOT is_available AND price IS NULL) AS unquoted_nights"),
        )
        .filter("nights > 0")
        .join(listings.selectExpr("id AS listing_id", "price"), "listing_id")
        .withColumn("revenue", expr("quoted_revenue + unquoted_nights * price"))
    )
    running_window = (
        Window.partitionBy("listing_id")
        .orderBy("month_start")
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    return monthly_revenue.select(
        "listing_id",
        "month_start",
        "nights",
        "occupied_nights",
        "revenue",
        try_divide("revenue", "occupied_nights").alias("avg_daily_rate"),
        F.sum("revenue").over(running_window).alias("revenue_to_date"),
    )
