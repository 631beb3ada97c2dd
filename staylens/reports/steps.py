"""Entry points that run each step of the ETL completion report separately on the whole market in ``data_dir``."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from staylens import rules
from staylens.functions import rounding
from staylens.operators import rows
from staylens.plans.market import Market
from staylens.reports import summary


def preview(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the first five raw listings."""
    return summary.preview(Market(spark, data_dir).raw("listings"))


def dataset_volumes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return row counts for the raw, cleaned and occupancy tables."""
    market = Market(spark, data_dir)
    derived = {
        "clean_listings": market.listings,
        "clean_reviews": market.reviews,
        "occupancy": market.occupancy,
    }
    return summary.dataset_volumes(**market.extracts, **derived)


def market_means(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the listing count and the market's mean price, occupancy, revenue, score and review count."""
    return summary.market_means(Market(spark, data_dir).enriched)


def score_band_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the listing counts per grade as a single row."""
    return summary.score_band_counts(Market(spark, data_dir).scored)


def stack_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Unpivot the listing counts per grade into metric names and string values for a dashboard card."""
    return rows.stack_metrics(score_band_counts(spark, data_dir))


def neighbourhood_means(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return mean revenue, price and occupancy per neighbourhood."""
    return summary.neighbourhood_means(Market(spark, data_dir).scored)


def sort_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sort neighbourhoods by mean occupancy, descending."""
    return summary.sort_report(
        neighbourhood_means(spark, data_dir), "avg_occupancy", "neighbourhood_name"
    )


def best_neighbourhood(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the name of the highest-earning neighbourhood."""
    return summary.best_neighbourhood(Market(spark, data_dir).scored)


def format_metric(spark: SparkSession, data_dir: str) -> DataFrame:
    """Format each neighbourhood's revenue and occupancy as display strings."""
    return neighbourhood_means(spark, data_dir).select(
        "neighbourhood_name",
        rounding.format_metric(
            col("avg_monthly_revenue"), 0, prefix=rules.CURRENCY
        ).alias("revenue"),
        rounding.format_metric(col("avg_occupancy"), 0, suffix="%").alias("occupancy"),
    )


def round_half_even(spark: SparkSession, data_dir: str) -> DataFrame:
    """Round occupancy rates to one decimal place, using the same half-even rounding as the staging tables."""
    rate = rounding.round_half_even(col("occupancy_rate"), 1).alias("occupancy_rate")
    return Market(spark, data_dir).occupancy.select("listing_id", rate)


def round_numeric(spark: SparkSession, data_dir: str) -> DataFrame:
    """Round occupancy rates to one decimal place, using the same rounding as the warehouse views."""
    rate = rounding.round_numeric(col("occupancy_rate"), 1).alias("occupancy_rate")
    return Market(spark, data_dir).occupancy.select("listing_id", rate)
