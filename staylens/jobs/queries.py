"""Trial runs of the jobs on the market in ``data_dir``. Outputs are written to scratch space."""

from __future__ import annotations

from contextlib import suppress
from dataclasses import replace
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from staylens.jobs import etl, refresh, resumable
from staylens.plans.market import Market
from staylens.reports.summary import sink_run_summary
from staylens.sources.archive import restore_delivery
from staylens.sources.scratch import create_scratch_folder
from staylens.sources.sinks import sink_csv
from staylens.warehouse.build import build_warehouse, create_temp_warehouse
from staylens.warehouse.catalog import Warehouse

# Trial runs report a fixed timestamp so that their outputs are comparable.
FIXED_RUN_TIME = datetime(2024, 10, 1, 6)


class SimulatedFailure(Exception):
    """Raised to abort the first attempt of a failure recovery test."""


def run_etl(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the ETL job on the raw tables and reconcile its seven outputs."""
    warehouse = Warehouse.temporary(spark)
    return etl.run_etl(spark, data_dir, f"{warehouse.location}/files", warehouse)


def run_etl_from_csv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the ETL job on the archived gzip CSV files and return the staged listings."""
    warehouse = Warehouse.temporary(spark)
    csv_folder = restore_delivery(
        Market(spark, data_dir).raw("extract_files"), f"{warehouse.location}/csv"
    )
    return etl.run_etl_from_csv(
        spark, csv_folder, f"{warehouse.location}/files", warehouse
    ).select(
        "id",
        "name",
        "host_id",
        "neighbourhood_cleansed",
        "room_type",
        "price",
        "review_scores_rating",
        "occupancy_rate",
        "estimated_monthly_revenue",
        "investment_score",
        "investment_category",
        "total_review_count",
        "avg_review_rating_from_reviews",
        "reviews_per_month",
    )


def export_listings_csv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the enriched listings as CSV and return the main columns read back from the export."""
    files = etl.OutputFiles(create_scratch_folder(spark, "export"))
    return sink_csv(Market(spark, data_dir).enriched, files.export).select(
        "id",
        "name",
        "description",
        "host_id",
        "neighbourhood_cleansed",
        "room_type",
        "price",
        "occupancy_rate",
        "investment_score",
        "investment_category",
        "reviews_per_month",
    )


def etl_summary_file(
    spark: SparkSession, data_dir: str, run_time: datetime = FIXED_RUN_TIME
) -> DataFrame:
    """Write the six-line run summary, and read it back."""
    files = etl.OutputFiles(create_scratch_folder(spark, "summary"))
    return sink_run_summary(Market(spark, data_dir).scored, files.summary, run_time)


def refresh_warehouse(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load a warehouse, refresh it from the update feeds, and return the fact table's keys and measures."""
    market = Market(spark, data_dir)
    warehouse = create_temp_warehouse(market)
    build_warehouse(warehouse)
    return refresh.refresh_warehouse(market, warehouse).select(
        "listing_id",
        "neighbourhood_id",
        "property_type_id",
        "grade_id",
        "neighbourhood_name",
        "room_type",
        "new_neighbourhood",
        "new_room_type",
        "price",
        "occupancy_rate",
        "estimated_annual_revenue",
        "investment_score",
        "total_review_count",
    )


def resume_after_stop(
    spark: SparkSession, data_dir: str, stop_after: str = "dim_neighbourhood"
) -> DataFrame:
    """Simulate a failure after the ``stop_after`` step, resume the load, and return each table's row count."""

    def inject_failure(step: str) -> None:
        if step == stop_after:
            raise SimulatedFailure(step)

    warehouse = Warehouse.temporary(spark)
    with suppress(SimulatedFailure):
        resumable.run_resumable(
            Market(spark, data_dir), warehouse, "drill", on_step=inject_failure
        )
    # A different schema prefix simulates a new session: the restart finds nothing in the catalog.
    restarted = replace(warehouse, prefix=f"{warehouse.prefix}restarted_")
    return resumable.run_resumable(Market(spark, data_dir), restarted, "drill")
