"""ETL job that reads raw tables or CSV files and writes cleaned files, a summary and staging tables."""

from __future__ import annotations

import logging
from collections.abc import Callable, Mapping
from dataclasses import dataclass
from datetime import datetime
from functools import partial

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql.functions import col, count_if, isnotnull, lit

from staylens.functions.quoting import literal
from staylens.operators.rows import union_all
from staylens.plans import cleaning
from staylens.plans.enrichment import enrich_listings
from staylens.plans.market import Market
from staylens.reports.summary import dataset_volumes, preview, sink_run_summary
from staylens.schemas import DATASETS, LISTING_KEY, require_columns
from staylens.session import run_concurrently
from staylens.sources.extracts import Delivery
from staylens.sources.sinks import read_csv_export, sink_csv, sink_parquet
from staylens.warehouse.catalog import Warehouse

log = logging.getLogger(__name__)

# Metric name -> (aggregate function, required column, expected data type).
_RECONCILIATION_METRICS = {
    "price_sum": ("sum", "price", "double"),
    "score_sum": ("sum", "investment_score", "int"),
    "first_date": ("min", "date", "date"),
    "last_date": ("max", "date", "date"),
}


@dataclass(frozen=True)
class EtlOptions:
    """Job options. ``strict`` fails the load on a malformed date or missing dataset. ``run_time`` defaults to now."""

    strict: bool = False
    date_pattern: str | None = None
    run_time: datetime | None = None


@dataclass(frozen=True)
class OutputFiles:
    """Paths of the job's output files in ``folder``."""

    folder: str

    def cleaned(self, dataset: str) -> str:
        return f"{self.folder}/{dataset}_cleaned.parquet"

    @property
    def export(self) -> str:
        return f"{self.folder}/listings_cleaned.csv"

    @property
    def summary(self) -> str:
        return f"{self.folder}/etl_summary.txt"

    @property
    def quarantine(self) -> str:
        return f"{self.folder}/quarantine.parquet"


def run_etl(
    spark: SparkSession,
    input_folder: str,
    output_folder: str,
    warehouse: Warehouse | None = None,
    options: EtlOptions = EtlOptions(),
) -> DataFrame:
    """Load the raw Parquet tables in ``input_folder`` and return the metrics from ``reconcile``.

    Staging tables are written to ``warehouse``, which defaults to one in ``output_folder``.
    """
    files = OutputFiles(output_folder)
    warehouse = warehouse or Warehouse(spark, output_folder)
    export_tasks = _write_cleaned(Market(spark, input_folder).extracts, files, options)
    run_concurrently(
        spark, *export_tasks, *build_staging_loaders(files, warehouse).values()
    )
    return reconcile(files, warehouse)


def run_etl_from_csv(
    spark: SparkSession,
    csv_folder: str,
    output_folder: str,
    warehouse: Warehouse | None = None,
    options: EtlOptions = EtlOptions(),
) -> DataFrame:
    """Load the gzip CSV files under ``csv_folder`` as one market and return ``stg_listings``.

    Files missing required columns and records that do not match their header are quarantined.
    """
    files = OutputFiles(output_folder)
    warehouse = warehouse or Warehouse(spark, output_folder)
    delivery = Delivery(spark, csv_folder)
    if missing := delivery.absent_datasets():
        message = f"{csv_folder} has no usable file of {', '.join(missing)}"
        if options.strict:
            raise FileNotFoundError(message)
        log.warning("%s; loading no rows in their place", message)
    tables = run_concurrently(
        spark, *(partial(delivery.raw_table, dataset) for dataset in DATASETS)
    )
    export_tasks = _write_cleaned(dict(zip(DATASETS, tables)), files, options)
    quarantine_task = partial(sink_parquet, delivery.rejects(), files.quarantine)
    rejects, *_ = run_concurrently(
        spark,
        quarantine_task,
        *export_tasks,
        *build_staging_loaders(files, warehouse).values(),
    )
    log.info(
        "%s rejected files and records are in %s", rejects.count(), files.quarantine
    )
    return warehouse.read("stg_listings")


def write_files(
    extracts: Mapping[str, DataFrame], files: OutputFiles, options: EtlOptions
) -> None:
    """Validate the raw tables, then overwrite the cleaned Parquet, the CSV export and the summary."""
    run_concurrently(
        extracts["listings"].sparkSession, *_write_cleaned(extracts, files, options)
    )


def build_staging_loaders(
    files: OutputFiles, warehouse: Warehouse
) -> dict[str, Callable[[], DataFrame]]:
    """Map each staging table name to a callable that overwrites the table from its cleaned file."""

    def load_staging_table(dataset: str) -> DataFrame:
        return warehouse.replace(
            f"stg_{dataset}", warehouse.spark.read.parquet(files.cleaned(dataset))
        )

    return {
        f"stg_{dataset}": partial(load_staging_table, dataset) for dataset in DATASETS
    }


def reconcile(files: OutputFiles, warehouse: Warehouse) -> DataFrame:
    """Read back all seven outputs and return their reconciliation metrics. Copies of a table should match."""
    spark, metrics = warehouse.spark, []
    for dataset, key in LISTING_KEY.items():
        cleaned = spark.read.parquet(files.cleaned(dataset))
        outputs = {
            f"{dataset}_parquet": cleaned,
            f"stg_{dataset}": warehouse.read(f"stg_{dataset}"),
        }
        if dataset == "listings":
            outputs["listings_csv"] = read_csv_export(
                spark, files.export, cleaned.schema
            )
        metrics.extend(
            _compute_output_metrics(output_name, df, key)
            for output_name, df in outputs.items()
        )
    return union_all(metrics)


def _write_cleaned(
    extracts: Mapping[str, DataFrame], files: OutputFiles, options: EtlOptions
) -> list[Callable[[], DataFrame]]:
    """Validate the raw tables and write the cleaned Parquet. Return callables that write the export and summary."""
    require_columns(**extracts)
    spark = extracts["listings"].sparkSession
    pattern = options.date_pattern
    # The calendar is large, so it only gets a separate date validation scan if that can fail the load.
    to_validate = ["calendar", "reviews"] if options.strict else ["reviews"]
    checks = [
        partial(
            cleaning.check_dates, extracts[dataset], dataset, options.strict, pattern
        )
        for dataset in to_validate
    ]
    if options.strict:
        run_concurrently(spark, *checks)
    calendar, reviews, listings, *_ = run_concurrently(
        spark,
        partial(
            _write_calendar, extracts["calendar"], files.cleaned("calendar"), pattern
        ),
        lambda: sink_parquet(
            cleaning.clean_reviews(extracts["reviews"], pattern),
            files.cleaned("reviews"),
        ),
        partial(cleaning.clean_listings, extracts["listings"]),
        partial(_log_extracts, extracts),
        *([] if options.strict else checks),
    )
    # Each downstream step reads the previous step's written output to avoid recomputing the cleaning.
    staged = sink_parquet(
        enrich_listings(listings, calendar, reviews), files.cleaned("listings")
    )
    return [
        partial(sink_csv, staged, files.export),
        partial(
            sink_run_summary, staged, files.summary, options.run_time or datetime.now()
        ),
    ]


def _write_calendar(raw: DataFrame, path: str, date_pattern: str | None) -> DataFrame:
    """Write the cleaned calendar and count its malformed dates in the same pass."""
    observation = Observation()
    has_date = isnotnull("date") if "date" in raw.columns else lit(False)
    cleaned = cleaning.clean_calendar(
        raw.withColumn("_had_date", has_date), date_pattern
    )
    observed = cleaned.observe(
        observation, count_if(col("_had_date") & ~has_date).alias("malformed")
    )
    written = sink_parquet(observed.drop("_had_date"), path)
    if malformed_count := observation.get.get("malformed"):
        log.info("calendar has %s malformed dates", f"{malformed_count:,}")
    return written


def _compute_output_metrics(
    output_name: str, df: DataFrame, listing_key: str
) -> DataFrame:
    metric_exprs = []
    for name, (agg_func, column, dtype) in _RECONCILIATION_METRICS.items():
        value_expr = (
            column if (column, dtype) in df.dtypes else f"cast(NULL AS {dtype})"
        )
        metric_exprs.append(f"{agg_func}({value_expr}) AS {name}")
    return df.selectExpr(
        f"{literal(output_name)} AS output",
        "count(*) AS row_count",
        f"count(DISTINCT {listing_key}) AS listing_count",
        *metric_exprs,
    )


def _log_extracts(extracts: Mapping[str, DataFrame]) -> None:
    for dataset, row_count in dataset_volumes(**extracts).collect():
        log.info("Raw %s: %s rows", dataset, row_count)
    for listing in preview(extracts["listings"]).collect():
        log.info("Raw listing: %s", listing.asDict())
