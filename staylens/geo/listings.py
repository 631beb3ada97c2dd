"""Geospatial analyses of listings: comparables, duplicate properties and investment hotspots."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from staylens import rules
from staylens.functions.geo import has_valid_coordinates
from staylens.geo.clusters import cluster_by_distance, cluster_by_density
from staylens.geo.neighbours import find_nearest_neighbours
from staylens.operators.rows import filter_not_null
from staylens.plans.enrichment import filter_score_range


def find_nearest_comparables(
    scored: DataFrame, k: int = 5, radius_m: float = 1000
) -> DataFrame:
    """Return each listing's ``k`` nearest competitors of the same room type, with their price and revenue."""
    valid_listings = filter_not_null(scored, "id", "room_type").filter(
        has_valid_coordinates()
    )
    points = valid_listings.select(
        "id", "room_type", "latitude", "longitude", "price", "estimated_monthly_revenue"
    )
    return find_nearest_neighbours(points, ["room_type"], k, radius_m).selectExpr(
        "id",
        "position",
        "neighbour.id AS comparable_id",
        "distance_m",
        "neighbour.price AS comparable_price",
        "neighbour.estimated_monthly_revenue AS comparable_revenue",
    )


def find_same_property_groups(
    listings: DataFrame, max_distance_m: float = 50
) -> DataFrame:
    """Group likely duplicates of a property: nearby listings with the same host, room type and capacity."""
    match_keys = ["host_id", "room_type", "accommodates"]
    points = filter_not_null(listings, "id").select(
        "id", *match_keys, "latitude", "longitude"
    )
    is_matchable = has_valid_coordinates() & expr(
        " AND ".join(f"{name} IS NOT NULL" for name in match_keys)
    )
    grouped = cluster_by_distance(
        points.filter(is_matchable), match_keys, max_distance_m
    ).select("id", "group_id", "group_size")
    return grouped.union(points.filter(~is_matchable).selectExpr("id", "id", "1L"))


def find_investment_hotspots(
    scored: DataFrame, radius_m: float = 300, min_listings: int = 5
) -> DataFrame:
    """Find dense clusters of high-potential listings, regardless of neighbourhood boundaries."""
    high_potential = filter_score_range(
        filter_not_null(scored, "id"), rules.HIGH_POTENTIAL_SCORE
    )
    clusters = cluster_by_density(
        high_potential.filter(has_valid_coordinates()), radius_m, min_listings
    )
    return clusters.toDF("id", "role", "hotspot_id", "hotspot_size")
