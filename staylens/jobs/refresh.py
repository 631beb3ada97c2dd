"""Scheduled refresh job that applies the update feeds to an existing warehouse."""

from __future__ import annotations

from pyspark.sql import DataFrame, Row
from pyspark.sql import functions as F

from staylens.changes.merge import apply_calendar_updates, apply_listing_updates
from staylens.operators.rows import cross_join_all
from staylens.plans.cleaning import clean_listings, clean_reviews
from staylens.plans.enrichment import enrich_listings
from staylens.plans.market import Market
from staylens.schemas import require_columns
from staylens.session import run_concurrently
from staylens.streaming.outputs import INITIAL_BATCH_ID, AppendOnlyTable
from staylens.warehouse.build import load_star
from staylens.warehouse.catalog import Warehouse
from staylens.warehouse.facts import star_join
from staylens.warehouse.views import publish_views


def refresh_warehouse(market: Market, warehouse: Warehouse) -> DataFrame:
    """Rebuild the staging and fact tables from a market's extracts and its complete update feeds.

    Any update can change the price cap, and therefore every listing, so the tables are overwritten
    rather than updated incrementally. Dimension members keep their surrogate keys. Returns the fact
    table with each listing's neighbourhood and room type, flagging those added after the initial load.
    The refresh is idempotent.
    """
    require_columns(**market.extracts)
    warehouse.create()
    read_raw = market.raw
    listings, calendar, reviews, (max_neighbourhood_id, max_property_type_id) = (
        run_concurrently(
            market.spark,
            lambda: clean_listings(
                apply_listing_updates(read_raw("listings"), read_raw("listing_updates"))
            ),
            lambda: warehouse.replace(
                "stg_calendar",
                apply_calendar_updates(market.calendar, read_raw("calendar_updates")),
            ),
            lambda: warehouse.replace(
                "stg_reviews", clean_reviews(read_raw("reviews"))
            ),
            lambda: _get_initial_max_keys(warehouse),
        )
    )
    warehouse.replace("stg_listings", enrich_listings(listings, calendar, reviews))
    fact = load_star(warehouse)
    publish_views(warehouse)
    neighbourhoods = warehouse.read("dim_neighbourhood").selectExpr(
        "neighbourhood_id",
        "neighbourhood_name",
        f"neighbourhood_id > {max_neighbourhood_id} AS new_neighbourhood",
    )
    room_types = warehouse.read("dim_property_type").selectExpr(
        "property_type_id",
        "room_type",
        f"property_type_id > {max_property_type_id} AS new_room_type",
    )
    return star_join(fact, neighbourhoods, room_types, how="left")


def _get_initial_max_keys(warehouse: Warehouse) -> Row:
    """Return both dimensions' maximum keys as of the initial load. The first refresh persists them in the warehouse."""
    keys_table = AppendOnlyTable(
        warehouse.spark,
        f"{warehouse.location}/first_load_keys",
        "neighbourhood_id INT, property_type_id INT",
    )
    dimensions = map(warehouse.read, ("dim_neighbourhood", "dim_property_type"))
    max_keys = cross_join_all(
        *(df.agg(F.max(df.columns[0]).alias(df.columns[0])) for df in dimensions)
    )
    return keys_table.write(max_keys.fillna(0), INITIAL_BATCH_ID).first()
