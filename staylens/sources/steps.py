"""Standalone steps that run each file source and sink on full tables of the market in ``data_dir``."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from staylens.plans.market import Market
from staylens.schemas import COLUMN_TYPES, SOURCE_ROW
from staylens.sources import extracts, sinks
from staylens.sources.scratch import create_scratch_folder


def sink_parquet(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the cleaned calendar as Parquet and read it back."""
    return sinks.sink_parquet(
        Market(spark, data_dir).calendar,
        f"{create_scratch_folder(spark, 'sink')}/calendar",
    )


def sink_csv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the raw reviews, including multi-line comments, as CSV and read them back."""
    return sinks.sink_csv(
        Market(spark, data_dir).raw("reviews"),
        f"{create_scratch_folder(spark, 'sink')}/reviews",
    )


def scan_csv_gz(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the raw listings as gzipped CSV and read them back as a source extract."""
    folder = f"{create_scratch_folder(spark, 'sink')}/listings"
    sinks.sink_csv(
        Market(spark, data_dir).raw("listings").drop(SOURCE_ROW),
        folder,
        compression="gzip",
    )
    return extracts.scan_csv_gz(spark, folder, COLUMN_TYPES["listings"]).drop(
        "file_path", "record_no"
    )
