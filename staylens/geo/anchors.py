"""Nearest-neighbour search between two point sets, using branch and bound over a hierarchical 3D grid."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, collect_list, count, expr, inline, struct, when

from staylens.functions.geo import (
    chord_to_arc_m,
    cartesian_columns,
    arc_to_chord_m,
    haversine_distance_m,
    round_to_millimetres,
)
from staylens.geo.grid import (
    AXES,
    CELL_COLUMNS,
    ROUNDING_TOLERANCE_M,
    cell_columns,
    explode_to_nearby_cells,
)
from staylens.operators.rows import dedup_keep_first, union_all
from staylens.operators.skew import join_lookup
from staylens.sources.scratch import materialize, release

POSITION_COLUMNS = ["latitude", "longitude"]

_SUBDIVISIONS_PER_SIDE = 4


def find_nearest_anchors(
    query_points: DataFrame, anchors: DataFrame, radius_m: float
) -> DataFrame:
    """Return ``(latitude, longitude, anchor_id)`` for each distinct query point with an anchor within ``radius_m``.

    Anchors must have a unique ``id`` and coordinates. They are ranked by distance in whole millimetres, then by id.

    Each grid cell is represented by its lowest-id anchor. A cell is expanded only if its anchors' bounding box could
    contain a better match than the current best, which keeps the search cheap when either input is densely clustered.
    """
    anchors = materialize(
        dedup_keep_first(
            anchors.select("id", *POSITION_COLUMNS), POSITION_COLUMNS, ["id"]
        ).withColumns(cartesian_columns())
    )
    cell_size = 2 * arc_to_chord_m(radius_m)
    frontier = (
        query_points.select(*POSITION_COLUMNS)
        .distinct()
        .withColumns(cartesian_columns())
    )
    frontier = explode_to_nearby_cells(
        frontier, "", f"{cell_size / 2 + ROUNDING_TOLERANCE_M}D", f"{cell_size}D"
    )
    previous_best, previous_outputs = [], []
    while True:
        joined = join_lookup(
            frontier.select(*POSITION_COLUMNS, *AXES, *CELL_COLUMNS),
            _parts(anchors, cell_size),
            CELL_COLUMNS,
        )
        distance = haversine_distance_m(
            *map(col, [*POSITION_COLUMNS, "first.latitude", "first.longitude"])
        )
        candidate = when(
            distance <= radius_m,
            struct(round_to_millimetres(distance).alias("millimetres"), "first.id"),
        )
        squared_gaps = (
            f"pow(greatest(min_{axis} - {axis}, {axis} - max_{axis}, 0), 2)"
            for axis in AXES
        )
        min_distance = (
            chord_to_arc_m(expr(f"sqrt({' + '.join(squared_gaps)})"))
            - ROUNDING_TOLERANCE_M
        )
        lower_bound = struct(
            round_to_millimetres(min_distance).alias("millimetres"), "first.id"
        ).alias("hope")
        candidate_cell = when(
            (col("anchors") > 1) & (min_distance <= radius_m),
            struct(lower_bound, "part"),
        )

        candidates = union_all(
            [
                joined.select(
                    *POSITION_COLUMNS,
                    candidate.alias("best"),
                    candidate_cell.alias("cube"),
                ),
                *previous_best,
            ]
        )
        best_matches = candidates.groupBy(*POSITION_COLUMNS).agg(
            F.min("best").alias("best"), collect_list("cube").alias("cubes")
        )
        best_matches = materialize(
            best_matches.withColumn(
                "cubes", expr("filter(cubes, cube -> (cube.hope < best) IS NOT FALSE)")
            )
        )
        release(*previous_outputs)
        cell_size = cell_size / _SUBDIVISIONS_PER_SIDE
        previous_best = [best_matches.drop("cubes")]
        previous_outputs = [best_matches]
        frontier = best_matches.select(
            *POSITION_COLUMNS, inline("cubes.part")
        ).withColumns(cartesian_columns())
        if cell_size < ROUNDING_TOLERANCE_M or frontier.isEmpty():
            return best_matches.filter("best IS NOT NULL").select(
                *POSITION_COLUMNS, col("best.id").alias("anchor_id")
            )


def _parts(anchors: DataFrame, cell_size: float) -> DataFrame:
    """Return the anchor count, bounding box and lowest-id anchor for each non-empty subcell of each grid cell."""
    subcell = struct(
        *(
            cell.alias(name)
            for name, cell in cell_columns(cell_size / _SUBDIVISIONS_PER_SIDE).items()
        )
    )
    bounding_box = (
        expr(f"{agg_func}({axis}) AS {agg_func}_{axis}")
        for axis in AXES
        for agg_func in ("min", "max")
    )
    aggregations = [
        count("*").alias("anchors"),
        F.min(struct("id", *POSITION_COLUMNS)).alias("first"),
        *bounding_box,
    ]
    return (
        anchors.withColumns(cell_columns(cell_size))
        .groupBy(*CELL_COLUMNS, subcell.alias("part"))
        .agg(*aggregations)
    )
