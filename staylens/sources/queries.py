"""Queries that validate and read the CSV deliveries archived in a market's ``extract_files`` table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from staylens.plans.market import Market
from staylens.sources.archive import restore_delivery
from staylens.sources.extracts import Delivery
from staylens.sources.scratch import create_scratch_folder
from staylens.sources.sinks import sink_parquet


def validate_extract_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the validation status and malformed record counts of each delivered file."""
    delivery = Delivery(
        spark, _restore_to_scratch(Market(spark, data_dir).raw("extract_files"))
    )
    return delivery.files.drop("file_path", "dataset")


def read_listings_csv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the listing files into typed rows, regardless of column order."""
    return _read_dataset(Market(spark, data_dir), "listings")


def read_calendar_csv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the calendar files into typed rows, allowing optional columns to be missing."""
    return _read_dataset(Market(spark, data_dir), "calendar")


def read_reviews_csv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the review files into typed rows, preserving multi-line comments."""
    return _read_dataset(Market(spark, data_dir), "reviews")


def _restore_to_scratch(archive_df: DataFrame) -> str:
    return restore_delivery(
        archive_df,
        f"{create_scratch_folder(archive_df.sparkSession, 'delivery')}/files",
    )


def _read_dataset(market: Market, dataset: str) -> DataFrame:
    archive_df = market.raw("extract_files").filter(col("dataset") == dataset)
    delivery = Delivery(market.spark, _restore_to_scratch(archive_df))
    sink_parquet(
        delivery.rejects(),
        f"{create_scratch_folder(market.spark, 'quarantine')}/rejects",
    )
    return delivery.rows(dataset)
