"""Command-line interface: ``python -m staylens COMMAND`` or ``spark-submit staylens/__main__.py COMMAND``."""

from __future__ import annotations

import argparse
import importlib
import inspect
import logging
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession

from staylens.jobs.database import load_staging_database, publish_warehouse
from staylens.jobs.etl import EtlOptions, run_etl, run_etl_from_csv
from staylens.jobs.ingest import DeliveryStore
from staylens.jobs.refresh import refresh_warehouse
from staylens.jobs.resumable import run_resumable
from staylens.plans.market import Market
from staylens.reports.summary import market_means
from staylens.session import build_session
from staylens.sources.database import Database
from staylens.sources.feeds import read_feed_stream
from staylens.streaming.job import StreamJob
from staylens.streaming.listings import (
    ListingScores,
    NeighbourhoodPerformance,
    PriceAlerts,
)
from staylens.streaming.nights import CalendarIngest, CurrentOccupancy, MarketWindows
from staylens.streaming.reviews import ReviewStats
from staylens.warehouse.build import build_warehouse, warehouse_row_counts
from staylens.warehouse.catalog import Warehouse
from staylens.warehouse.dimensions import load_dim_date

Query = Callable[[SparkSession, str], DataFrame]

_QUERY_MODULES = (
    "plans.queries",
    "sources.queries",
    "jobs.queries",
    "warehouse.queries",
    "reports.queries",
    "quality.queries",
    "changes.queries",
    "streaming.queries",
    "geo.queries",
    "models.queries",
    "plans.steps",
    "sources.steps",
    "warehouse.steps",
    "reports.steps",
)

_STREAM_JOBS: dict[str, type[StreamJob]] = {
    "calendar-ingest": CalendarIngest,
    "review-stats": ReviewStats,
    "price-alerts": PriceAlerts,
}
_MARKET_STREAM_JOBS: dict[str, type[StreamJob]] = {
    "current-occupancy": CurrentOccupancy,
    "market-windows": MarketWindows,
    "listing-scores": ListingScores,
    "neighbourhood-performance": NeighbourhoodPerformance,
}


def discover_queries() -> dict[str, Query]:
    """Return the ``(spark, data_dir)`` functions available to the ``query`` command, keyed by name."""
    modules = (importlib.import_module(f"staylens.{name}") for name in _QUERY_MODULES)
    return {
        name: function
        for module in modules
        for name, function in vars(module).items()
        if inspect.isfunction(function)
        and function.__module__ == module.__name__
        and name[0] != "_"
    }


def main(argv: Sequence[str] | None = None) -> None:
    """Run one command and print its result."""
    options = _build_parser().parse_args(argv)
    if options.command == "list":
        for name, query in discover_queries().items():
            print(f"{name}: {inspect.getdoc(query).splitlines()[0]}")
        return
    logging.basicConfig(format="%(asctime)s %(name)s: %(message)s")
    logging.getLogger("staylens").setLevel(logging.INFO)
    options.run(build_session(), options).show(options.rows, truncate=60)


def _etl(spark: SparkSession, options: argparse.Namespace) -> DataFrame:
    """Clean and score raw Parquet tables, and write the output files and staging tables."""
    return run_etl(
        spark,
        options.market,
        options.output,
        _get_warehouse(spark, options),
        _get_etl_options(options),
    )


def _etl_csv(spark: SparkSession, options: argparse.Namespace) -> DataFrame:
    """Run the ETL job on a directory of gzip CSV extracts."""
    warehouse = _get_warehouse(spark, options)
    return market_means(
        run_etl_from_csv(
            spark, options.csv, options.output, warehouse, _get_etl_options(options)
        )
    )


def _ingest(spark: SparkSession, options: argparse.Namespace) -> DataFrame:
    """Ingest a delivery into the raw tables, skipping incomplete, invalid and already ingested files."""
    outcomes = DeliveryStore(spark, options.store).ingest(options.csv)
    return outcomes.groupBy("dataset", "outcome").count()


def _build(spark: SparkSession, options: argparse.Namespace) -> DataFrame:
    """Build the star schema and its views from the staged listings."""
    return build_warehouse(_get_warehouse(spark, options))


def _dates(spark: SparkSession, options: argparse.Namespace) -> DataFrame:
    """Populate the date dimension for the staged calendar's date range."""
    warehouse = _get_warehouse(spark, options)
    holidays = spark.read.parquet(options.holidays) if options.holidays else None
    return load_dim_date(warehouse, warehouse.read("stg_calendar"), holidays)


def _load(spark: SparkSession, options: argparse.Namespace) -> DataFrame:
    """Run the pipeline from raw tables to views, skipping stages already completed for this run id."""
    market = Market(spark, options.market)
    return run_resumable(
        market,
        _get_warehouse(spark, options),
        options.run_id,
        _get_etl_options(options),
    )


def _refresh(spark: SparkSession, options: argparse.Namespace) -> DataFrame:
    """Refresh the warehouse from the market's update feeds."""
    warehouse = _get_warehouse(spark, options)
    refresh_warehouse(Market(spark, options.market), warehouse)
    return warehouse_row_counts(warehouse, with_views=True)


def _database(spark: SparkSession, options: argparse.Namespace) -> DataFrame:
    """Replace the staging tables in a relational database."""
    database = Database.from_file(options.connection) if options.connection else None
    return load_staging_database(Market(spark, options.market), database)


def _publish(spark: SparkSession, options: argparse.Namespace) -> DataFrame:
    """Publish the star schema and view results to a relational database."""
    return publish_warehouse(
        _get_warehouse(spark, options), Database.from_file(options.connection)
    )


def _stream(spark: SparkSession, options: argparse.Namespace) -> DataFrame:
    """Run a streaming job on Parquet files arriving in the inbox directory."""
    if options.job in _STREAM_JOBS:
        job = _STREAM_JOBS[options.job](spark, options.output)
    elif options.market:
        job = _MARKET_STREAM_JOBS[options.job](
            spark, options.output, Market(spark, options.market)
        )
    else:
        raise SystemExit(
            f"{options.job} starts from a first load; name its folder with --market"
        )
    job.start(
        read_feed_stream(spark, options.inbox, job.feed), options.interval
    ).awaitTermination()
    return job.read()


def _query(spark: SparkSession, options: argparse.Namespace) -> DataFrame:
    """Run one of the named queries."""
    queries = discover_queries()
    if options.name not in queries:
        raise SystemExit(
            f"There is no query named {options.name}; the list command shows them all"
        )
    result = queries[options.name](spark, options.market)
    if not options.output:
        return result
    result.write.parquet(options.output)
    return spark.read.parquet(options.output)


def _get_warehouse(spark: SparkSession, options: argparse.Namespace) -> Warehouse:
    return Warehouse(spark, options.warehouse, options.prefix)


def _get_etl_options(options: argparse.Namespace) -> EtlOptions:
    return EtlOptions(strict=options.strict, date_pattern=options.date_pattern)


def _build_parser() -> argparse.ArgumentParser:
    market_args, output_args, warehouse_args, validation_args = (
        argparse.ArgumentParser(add_help=False) for _ in range(4)
    )
    market_args.add_argument(
        "--market", required=True, help="folder of raw tables, each as NAME.parquet"
    )
    output_args.add_argument(
        "--output", required=True, help="folder for the job's files"
    )
    warehouse_args.add_argument(
        "--warehouse", required=True, help="folder of the staging and warehouse tables"
    )
    warehouse_args.add_argument(
        "--prefix", default="", help="text to put before the schema names"
    )
    validation_args.add_argument(
        "--strict",
        action="store_true",
        help="stop on a malformed date or an absent dataset",
    )
    validation_args.add_argument(
        "--date-pattern", help="Spark pattern of the dates, if not yyyy-MM-dd"
    )

    parser = argparse.ArgumentParser(
        prog="staylens", description="Short-term rental investment analytics."
    )
    subparsers = parser.add_subparsers(dest="command", required=True)

    def add_command(
        name: str, handler: Callable, *parents: argparse.ArgumentParser
    ) -> argparse.ArgumentParser:
        subparser = subparsers.add_parser(
            name, parents=parents, help=handler.__doc__, description=handler.__doc__
        )
        subparser.add_argument(
            "--rows", type=int, default=20, help="how many result rows to print"
        )
        subparser.set_defaults(run=handler)
        return subparser

    add_command("etl", _etl, market_args, output_args, warehouse_args, validation_args)
    etl_csv = add_command(
        "etl-csv", _etl_csv, output_args, warehouse_args, validation_args
    )
    etl_csv.add_argument(
        "--csv", required=True, help="folder of files such as listings.csv.gz"
    )
    ingest = add_command("ingest", _ingest)
    ingest.add_argument(
        "--csv", required=True, help="folder of the delivery's gzip CSV files"
    )
    ingest.add_argument(
        "--store",
        required=True,
        help="folder of the raw tables, the quarantine and the outcomes",
    )
    add_command("build", _build, warehouse_args)
    add_command("dates", _dates, warehouse_args).add_argument(
        "--holidays", help="Parquet table with a holiday_date column"
    )
    load = add_command("load", _load, market_args, warehouse_args, validation_args)
    load.add_argument(
        "--run-id", required=True, help="name shared by all attempts at one run"
    )
    add_command("refresh", _refresh, market_args, warehouse_args)
    connection_help = "file of key=value lines: url, user, password, JDBC options"
    add_command("database", _database, market_args).add_argument(
        "--connection", help=connection_help
    )
    add_command("publish", _publish, warehouse_args).add_argument(
        "--connection", required=True, help=connection_help
    )
    stream = add_command("stream", _stream, output_args)
    stream.add_argument("job", choices=[*_STREAM_JOBS, *_MARKET_STREAM_JOBS])
    stream.add_argument(
        "--inbox", required=True, help="folder in which the feed's files arrive"
    )
    stream.add_argument("--market", help="folder of the raw tables of the first load")
    stream.add_argument(
        "--interval", help="such as '1 minute'; without it the job stops once caught up"
    )
    query = add_command("query", _query, market_args)
    query.add_argument("name")
    query.add_argument("--output", help="new folder to write the result to, as Parquet")
    subparsers.add_parser("list", help="List the named queries.")
    return parser
