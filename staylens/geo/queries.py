"""Geospatial queries over the raw tables of the market stored in ``data_dir``."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from staylens.geo import listings
from staylens.plans.market import Market


def nearest_comparables(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each listing's five nearest competitors of the same room type within a kilometre."""
    return listings.find_nearest_comparables(Market(spark, data_dir).scored)


def same_property_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group listings that are likely the same property, to avoid double-counting supply."""
    return listings.find_same_property_groups(Market(spark, data_dir).listings)


def investment_hotspots(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return dense spatial clusters of high-potential listings."""
    return listings.find_investment_hotspots(Market(spark, data_dir).scored)
