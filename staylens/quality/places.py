"""Match listings to the neighbourhood lookup table, so location reports neither split groups nor drop listings."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    collate,
    count,
    isnotnull,
    lit,
    lower,
    struct,
    trim,
    when,
)

from staylens.functions.geo import has_valid_coordinates
from staylens.geo.anchors import POSITION_COLUMNS, find_nearest_anchors
from staylens.operators.rows import filter_not_null
from staylens.operators.skew import join_lookup
from staylens.sources.scratch import materialize


def repair_neighbourhoods(
    listings: DataFrame, neighbourhoods: DataFrame, radius_m: float = 1000
) -> DataFrame:
    """Match each cleaned listing with a non-null id to ``neighbourhoods``, recording the method in ``matched_by``.

    The method is ``exact`` for identical names, or ``spelling`` if exactly one entry matches ignoring case
    and surrounding spaces. A listing with a null or blank name is matched by ``position``, using the nearest
    name-matched listing within ``radius_m``. Names missing from the lookup table stay unmatched, as ``none``.
    """
    source_name = col("neighbourhood_cleansed")
    lookup_name = col("neighbourhood_name")
    entry = struct(lookup_name, "area")
    exact_lookup = neighbourhoods.select(
        lookup_name.alias("neighbourhood_cleansed"), entry.alias("exact")
    )
    normalized_lookup = neighbourhoods.groupBy(
        _normalize_name(lookup_name).alias("plain")
    )
    normalized_lookup = normalized_lookup.agg(
        when(count("*") == 1, F.max(entry)).alias("spelling")
    )

    normalized = filter_not_null(listings, "id").select(
        "id",
        source_name,
        *POSITION_COLUMNS,
        _normalize_name(source_name).alias("plain"),
    )
    matched = join_lookup(normalized, exact_lookup, ["neighbourhood_cleansed"], "left")
    matched = join_lookup(
        matched, normalized_lookup, ["plain"], "left", sample_from=normalized
    )
    match_method = when(isnotnull("exact"), "exact").when(
        isnotnull("spelling"), "spelling"
    )
    needs_geo_match = (
        match_method.isNull()
        & (coalesce("plain", lit("")) == "")
        & has_valid_coordinates()
    )
    match_columns = {
        "entry": coalesce("exact", "spelling"),
        "matched_by": match_method,
        "seeks": needs_geo_match,
    }
    matched = materialize(
        matched.withColumns(match_columns).select(
            "id", source_name, *POSITION_COLUMNS, *match_columns
        )
    )

    anchors = matched.filter(isnotnull("entry") & has_valid_coordinates())
    unnamed = matched.filter("seeks").drop("entry")
    nearest = find_nearest_anchors(unnamed, anchors, radius_m)
    nearest = join_lookup(
        nearest, anchors.selectExpr("id AS anchor_id", "entry"), ["anchor_id"]
    ).drop("anchor_id")
    geo_matched = join_lookup(unnamed, nearest, POSITION_COLUMNS, "left")
    geo_matched = geo_matched.withColumn(
        "matched_by", when(isnotnull("entry"), "position")
    )
    repaired = (
        matched.filter("NOT seeks")
        .unionByName(geo_matched)
        .fillna("none", "matched_by")
    )
    return repaired.select("id", source_name, "entry.*", "matched_by")


def _normalize_name(name: Column) -> Column:
    """Trim and lowercase a name, using Unicode rules rather than the system locale."""
    return collate(lower(collate(trim(name), "UNICODE")), "UTF8_BINARY").cast("string")
