"""Exact k-nearest-neighbour search whose cost scales with the number of points, not their density."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    expr,
    floor,
    log,
    sort_array,
    struct,
)

from staylens.functions.geo import (
    chord_to_arc_m,
    cartesian_columns,
    arc_to_chord_m,
    haversine_distance_m,
    round_to_millimetres,
)
from staylens.functions.zorder import z_order
from staylens.geo.grid import (
    AXES,
    CELL_COLUMNS,
    ROUNDING_TOLERANCE_M,
    cell_columns,
    squared_distance_sql,
    join_within_radius,
)
from staylens.operators.ordered import OrderedGroups
from staylens.operators.rows import top_n_per_key
from staylens.operators.skew import join_lookup
from staylens.sources.scratch import materialize, release

_MILLIMETRE = 0.001
# A micro-cell (the ``speck`` column) has a diagonal under half a millimetre, so all its points tie at distance 0.
_MICRO_CELL_SIZE_M = 0.28 * _MILLIMETRE
_GRID_RATIO = 4
_Z_ORDER_STEPS = 2**20


def find_nearest_neighbours(
    points: DataFrame, keys: Sequence[str], k: int, radius_m: float
) -> DataFrame:
    """Return each point's ``k`` nearest neighbours with the same keys, within ``radius_m``.

    Points must have a unique ``id``, a ``latitude``, a ``longitude`` and non-null keys. The result has
    ``id``, a 1-based ``position``, ``distance_m`` and the neighbour's row as the struct ``neighbour``.
    Neighbours are ordered by distance rounded to millimetres, then by id.

    Points with identical coordinates form a site. Each site runs a single search and keeps only its
    lowest ids as candidates. Its search radius is just large enough to guarantee an exact result, and
    its cell size is chosen to match. Sites in a dense micro-cell also share a single search.
    """
    site_keys = [*keys, "latitude", "longitude"]
    wanted = k + 1
    max_cell_size = 2 * (radius_m + 2 * _MILLIMETRE)
    points = materialize(points)
    top_per_site = materialize(
        top_n_per_key(points, site_keys, ["id"], wanted, "place").withColumns(
            cartesian_columns()
        )
    )
    grid_level = floor(log(float(_GRID_RATIO), max_cell_size / col("reach")))
    micro_cell = struct(
        *(cell.alias(name) for name, cell in cell_columns(_MICRO_CELL_SIZE_M).items())
    )
    search_columns = {
        "side": max_cell_size / F.pow(float(_GRID_RATIO), grid_level),
        "speck": micro_cell,
    }
    candidates = materialize(
        _with_search_radius(
            top_per_site, keys, wanted, arc_to_chord_m(radius_m), max_cell_size
        ).withColumns(search_columns)
    )
    release(top_per_site)

    coordinates = map(
        col, ("probe.latitude", "probe.longitude", "latitude", "longitude")
    )
    pairs = (
        _candidate_pairs(candidates, points.columns, keys, wanted)
        .withColumns(
            {
                "distance_m": haversine_distance_m(*coordinates),
                "neighbour": struct(*points.columns),
            }
        )
        .filter(col("distance_m") <= radius_m)
        .withColumn("millimetres", round_to_millimetres(col("distance_m")))
        .select(
            *(f"probe.{name}" for name in site_keys),
            "millimetres",
            "distance_m",
            "neighbour",
        )
    )
    nearest = top_n_per_key(
        pairs, site_keys, ["millimetres", "neighbour.id"], wanted, "place"
    )
    sorted_neighbours = sort_array(
        collect_list(struct("place", "distance_m", "neighbour"))
    ).alias("found")
    top_k_excluding_self = (
        f"slice(filter(found, other -> other.neighbour.id <> id), 1, {k})"
    )
    return (
        join_lookup(
            points, nearest.groupBy(*site_keys).agg(sorted_neighbours), site_keys
        )
        .selectExpr("id", f"posexplode({top_k_excluding_self})")
        .selectExpr("id", "pos + 1 AS position", "col.distance_m", "col.neighbour")
    )


def _candidate_pairs(
    candidates: DataFrame, columns: Sequence[str], keys: Sequence[str], wanted: int
) -> DataFrame:
    """Pair each site, as the struct ``probe``, with the ``columns`` of its candidate neighbours.

    In a micro-cell with at least ``wanted`` points, each point has enough neighbours at distance 0. Candidates
    must then be within half a millimetre, with an id no greater than the micro-cell's ``wanted``-th lowest.
    """
    micro_cell_keys = [*keys, "speck"]
    points = candidates.select(*columns, *AXES)
    dense_cells = materialize(
        top_n_per_key(candidates, micro_cell_keys, ["id"], wanted, "rank").filter(
            f"rank = {wanted}"
        )
    )
    sites = candidates.filter("place = 1").select(
        *micro_cell_keys, "latitude", "longitude", *AXES, "reach", "side"
    )
    cell_sizes = [size for (size,) in sites.select("side").distinct().collect()]
    pairs = join_within_radius(
        join_lookup(sites, dense_cells, micro_cell_keys, "left_anti"),
        points,
        keys,
        cell_sizes,
    ).select("probe", *columns)
    if dense_cells.isEmpty():
        return pairs
    probes = dense_cells.selectExpr(
        *micro_cell_keys,
        *AXES,
        "id",
        f"{_MILLIMETRE}D AS reach",
        f"{_MILLIMETRE}D AS side",
    )
    matches = (
        join_within_radius(probes, points, keys, [_MILLIMETRE])
        .filter("id <= probe.id")
        .select("probe.speck", *columns)
    )
    dense_pairs = join_lookup(
        sites.select(*micro_cell_keys, struct("*").alias("probe")),
        materialize(matches),
        micro_cell_keys,
    )
    return pairs.union(dense_pairs.select("probe", *columns))


def _with_search_radius(
    points: DataFrame,
    keys: Sequence[str],
    wanted: int,
    max_chord_m: float,
    tile_size: float,
) -> DataFrame:
    """Add a search radius (``reach``) covering ``wanted`` points, the point itself included, capped by ``max_chord_m``.

    Any set of points gives a valid upper bound; adjacent points in Z-order give a tight one.
    """
    quantized_coords = (
        expr(f"pmod(floor({axis} / {tile_size} * {_Z_ORDER_STEPS}), {_Z_ORDER_STEPS})")
        for axis in AXES
    )
    tiled = points.withColumns(
        {**cell_columns(tile_size), "curve": z_order(*quantized_coords)}
    )
    with_adjacent = OrderedGroups(
        tiled, [*keys, *CELL_COLUMNS], ["curve", "id"]
    ).nearby(tiled, "near", struct(*AXES), wanted)
    distances = f"sort_array(transform(near, other -> sqrt({squared_distance_sql('', 'other.')})))"
    upper_bound_m = (
        chord_to_arc_m(
            expr(f"least(try_element_at({distances}, {wanted}), {max_chord_m}D)")
        )
        + ROUNDING_TOLERANCE_M
    )
    # Include every distance that rounds to the same millimetre, since ties are broken by id.
    search_radius = (
        round_to_millimetres(upper_bound_m) + 0.5
    ) * _MILLIMETRE + ROUNDING_TOLERANCE_M
    return with_adjacent.select(*points.columns, search_radius.alias("reach"))
