"""Data quality checks for the market stored in ``data_dir``."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from staylens.plans.market import Market
from staylens.quality import audit, constraints, coverage, places, profile
from staylens.sources.scratch import create_scratch_folder
from staylens.sources.sinks import sink_parquet
from staylens.warehouse.build import load_star, create_temp_warehouse
from staylens.warehouse.views import DIMENSION_KEYS


def profile_raw_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count missing, blank and distinct values in every column of the three raw extracts."""
    return profile.profile_raw_columns(**Market(spark, data_dir).extracts)


def cleaning_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the rows dropped and the values imputed during cleaning."""
    market = Market(spark, data_dir)
    return audit.cleaning_audit(market.raw("listings"), market.raw("reviews"))


def quarantine_raw_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write invalid raw rows to a quarantine output and list them with their failure reasons."""
    invalid_rows = audit.find_invalid_rows(**Market(spark, data_dir).extracts)
    return sink_parquet(
        invalid_rows, f"{create_scratch_folder(spark, 'quarantine')}/raw_rows"
    ).drop("raw_values")


def calendar_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report which listings have a missing calendar, date gaps or conflicting entries."""
    market = Market(spark, data_dir)
    return coverage.calendar_coverage(market.listings, market.calendar)


def repair_neighbourhoods(spark: SparkSession, data_dir: str) -> DataFrame:
    """Match listings to the neighbourhood lookup table by exact name, normalized name or coordinates."""
    market = Market(spark, data_dir)
    return places.repair_neighbourhoods(market.listings, market.raw("neighbourhoods"))


def check_constraints(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report key and range constraint violations in the raw tables and in a warehouse loaded from them."""
    market = Market(spark, data_dir)
    warehouse = create_temp_warehouse(market)
    return constraints.check_constraints(
        {
            **market.extracts,
            "stg_calendar": market.calendar,
            "stg_reviews": market.reviews,
            "fact_listings": load_star(warehouse),
            **{dimension: warehouse.read(dimension) for dimension in DIMENSION_KEYS},
        }
    )
