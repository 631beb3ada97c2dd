"""Idempotent warehouse job that builds the star schema and views from the staged listings."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame

from staylens.operators.rows import count_rows
from staylens.plans.market import Market
from staylens.session import run_concurrently
from staylens.warehouse import dimensions
from staylens.warehouse.catalog import Warehouse
from staylens.warehouse.facts import load_fact_listings
from staylens.warehouse.views import publish_views

_TABLE_COUNTS = {
    "fact_rows": "fact_listings",
    "dim_neighborhoods": "dim_neighbourhood",
    "dim_property_types": "dim_property_type",
    "dim_grades": "dim_investment_grade",
}
_VIEW_COUNTS = {
    "performance_rows": "vw_neighborhood_performance",
    "top_investment_rows": "vw_top_investments",
    "summary_rows": "vw_market_summary",
    "segment_rows": "vw_price_segments",
}


def dimension_loads(warehouse: Warehouse) -> dict[str, Callable[[], DataFrame]]:
    """Return loaders for the fact table's three dimensions, keyed by table name. They can run independently."""
    staged = warehouse.read("stg_listings")
    return {
        "dim_neighbourhood": lambda: dimensions.load_dim_neighbourhood(
            warehouse, staged
        ),
        "dim_property_type": lambda: dimensions.load_dim_property_type(
            warehouse, staged
        ),
        "dim_investment_grade": lambda: dimensions.load_dim_investment_grade(warehouse),
    }


def load_star(warehouse: Warehouse) -> DataFrame:
    """Load the dimension and fact tables from ``stg_listings`` and return the fact table."""
    warehouse.create()
    run_concurrently(warehouse.spark, *dimension_loads(warehouse).values())
    return load_fact_listings(warehouse)


def build_warehouse(warehouse: Warehouse) -> DataFrame:
    """Load the star schema from ``stg_listings``, publish the views and return table and view row counts."""
    load_star(warehouse)
    publish_views(warehouse)
    return warehouse_row_counts(warehouse, with_views=True)


def warehouse_row_counts(warehouse: Warehouse, with_views: bool = False) -> DataFrame:
    """Return a single row with the row counts of the fact table, its dimensions and, optionally, every view."""
    tables_by_metric = _TABLE_COUNTS | _VIEW_COUNTS if with_views else _TABLE_COUNTS
    return count_rows(
        **{metric: warehouse.read(table) for metric, table in tables_by_metric.items()}
    )


def create_temp_warehouse(market: Market) -> Warehouse:
    """Create a temporary warehouse containing only the market's staged listings."""
    warehouse = Warehouse.temporary(market.spark)
    warehouse.replace("stg_listings", market.enriched)
    return warehouse
