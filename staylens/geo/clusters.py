"""Distance-based (single-linkage) clustering, and DBSCAN built on top of it.

Points are assigned to a 3D grid whose cell diagonal is just under the distance threshold. Points in
the same cell are linked without comparison, so only neighbouring cells need checking for a linked pair.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_list,
    count,
    expr,
    lit,
    struct,
    xxhash64,
)

from staylens.functions.geo import cartesian_columns, arc_to_chord_m
from staylens.geo.grid import (
    AXES,
    CELL_COLUMNS,
    cell_columns,
    squared_distance_sql,
    join_within_radius,
)
from staylens.operators.components import connected_components
from staylens.operators.rows import top_n_per_key, union_all
from staylens.operators.skew import join_lookup
from staylens.sources.scratch import materialize, release

# Number of points per cell compared directly. Denser cells are subdivided if the sample is inconclusive.
_SAMPLE_POINTS_PER_CELL = 24
# The floating-point precision limit for Earth-scale coordinates.
_MIN_CELL_SIZE_M = 1e-9


def cluster_by_distance(
    points: DataFrame, keys: Sequence[str], max_distance_m: float
) -> DataFrame:
    """Cluster points by distance, adding ``group_id`` (the group's smallest id) and ``group_size``.

    Points must have a unique ``id``, a ``latitude``, a ``longitude`` and non-null keys. Two points are
    linked if they have the same keys and are at most ``max_distance_m`` apart.
    """
    max_chord_m = arc_to_chord_m(max_distance_m)
    cell_size = _compute_cell_size(max_chord_m)
    cell_keys = [*keys, *CELL_COLUMNS]
    indexed_points = materialize(
        points.withColumns(cartesian_columns()).withColumns(cell_columns(cell_size))
    )
    cells = materialize(_summarise_cells(indexed_points, cell_keys))
    edges = _find_linked_cells(indexed_points, cells, keys, cell_size, max_chord_m)
    components = connected_components(edges.filter("linked"))
    labelled_cells = materialize(
        cells.join(components.toDF("label", "component"), "label", "left").select(
            *cell_keys,
            "label",
            "points",
            coalesce("component", "label").alias("component"),
        )
    )
    release(cells, edges, components)
    groups = labelled_cells.groupBy("component").agg(
        F.min("label").alias("group_id"), F.sum("points").alias("group_size")
    )
    grouped = join_lookup(
        indexed_points, join_lookup(labelled_cells, groups, ["component"]), cell_keys
    )
    return grouped.select(*points.columns, "group_id", "group_size")


def cluster_by_density(
    points: DataFrame, radius_m: float, min_points: int
) -> DataFrame:
    """Run DBSCAN and return ``id``, ``role``, ``cluster_id`` and ``cluster_size`` for each point.

    A core point has at least ``min_points`` points within ``radius_m``, itself included. Connected core
    points form a cluster, identified by its smallest core id. A border point is assigned the lowest
    cluster id within the radius. Isolated (noise) points have no cluster.
    """
    max_chord_m = arc_to_chord_m(radius_m)
    cartesian_points = points.select("id", "latitude", "longitude").withColumns(
        cartesian_columns()
    )
    indexed_points = materialize(
        cartesian_points.withColumns(cell_columns(_compute_cell_size(max_chord_m)))
    )

    def join_neighbours(query_points: DataFrame, candidates: DataFrame) -> DataFrame:
        probes = query_points.select(
            "id",
            *AXES,
            lit(max_chord_m).alias("reach"),
            lit(2 * max_chord_m).alias("side"),
        )
        return join_within_radius(probes, candidates, [], [2 * max_chord_m])

    # All points in a dense cell are core. Only sparse cells need a neighbour search, which bounds the probes per cell.
    sparse_cells = (
        indexed_points.groupBy(*CELL_COLUMNS).count().filter(col("count") < min_points)
    )
    sparse_points = join_lookup(indexed_points, sparse_cells, CELL_COLUMNS, "left_semi")
    neighbour_counts = (
        join_neighbours(sparse_points, indexed_points).groupBy("probe").count()
    )
    non_core_points = materialize(
        neighbour_counts.filter(col("count") < min_points).select("probe.*")
    )

    core_points = materialize(
        cluster_by_distance(
            indexed_points.join(non_core_points, "id", "left_anti"), [], radius_m
        )
    )
    borders = (
        join_neighbours(non_core_points, core_points)
        .groupBy("probe.id")
        .agg(F.min("group_id").alias("cluster_id"))
    )
    labelled_non_core = non_core_points.join(borders, "id", "left")
    roles = materialize(
        core_points.selectExpr("id", "'core' AS role", "group_id AS cluster_id").union(
            labelled_non_core.selectExpr(
                "id", "if(cluster_id IS NULL, 'isolated', 'border')", "cluster_id"
            )
        )
    )
    release(indexed_points, non_core_points, core_points)
    cluster_sizes = roles.groupBy("cluster_id").agg(count("*").alias("cluster_size"))
    return join_lookup(roles, cluster_sizes, ["cluster_id"], "left").select(
        *roles.columns, "cluster_size"
    )


def _compute_cell_size(max_chord_m: float) -> float:
    """Return a cell size whose diagonal is just under ``max_chord_m``, with a margin for rounding error."""
    return 0.999 * max_chord_m / math.sqrt(3)


def _summarise_cells(points: DataFrame, cell_keys: list[str]) -> DataFrame:
    """Return each cell's smallest id (``label``), point count, bounding box and sample points (``witnesses``)."""
    bounds = [
        expr(f"{agg_func}({axis}) AS {agg_func}_{axis}")
        for axis in AXES
        for agg_func in ("min", "max")
    ]
    cell_stats = points.groupBy(*cell_keys).agg(
        F.min("id").alias("label"), count("*").alias("points"), *bounds
    )
    sampled = top_n_per_key(
        points, cell_keys, [xxhash64("id")], _SAMPLE_POINTS_PER_CELL, "place"
    )
    return cell_stats.join(
        sampled.groupBy(*cell_keys).agg(collect_list(struct(*AXES)).alias("witnesses")),
        cell_keys,
    )


def _find_linked_cells(
    points: DataFrame,
    cells: DataFrame,
    keys: Sequence[str],
    cell_size: float,
    max_chord_m: float,
) -> DataFrame:
    """Return a scratch table of cell labels ``(a, b)``, ``linked`` if they have points within ``max_chord_m`` of each other.

    A cell pair is resolved if two sample points are close enough, the bounding boxes are too far apart,
    or the samples cover every point. Otherwise both cells are subdivided and their subcells compared,
    until one subcell pair is linked or all are resolved.
    """
    box = struct(
        *(name for name in cells.columns if name not in (*keys, *CELL_COLUMNS))
    ).alias("box")
    # In grid units, cells in range are at most 2 apart on each axis, so their Euclidean distance is under 3.5.
    cell_coords = cells.select(
        *keys, box, *(col(f"cell_{axis}").alias(axis) for axis in AXES)
    )
    probes = cell_coords.selectExpr("*", "3.5D AS reach", "12D AS side")
    pairs = (
        join_within_radius(probes, cell_coords, keys, [12])
        .selectExpr(
            "probe.box.label AS a",
            "box.label AS b",
            "probe.box AS box_a",
            "box AS box_b",
        )
        .filter("a < b")
    )
    members = join_lookup(
        points, cells.select(*keys, *CELL_COLUMNS, "label"), [*keys, *CELL_COLUMNS]
    )
    edges, to_release = [], []
    while True:
        evaluated = materialize(
            union_all([_filter_candidate_pairs(pairs, max_chord_m), *edges])
        )
        edges = [evaluated.filter("linked")]
        unresolved = evaluated.filter("NOT linked").join(
            edges[0].select("a", "b"), ["a", "b"], "left_anti"
        )
        cell_size /= 2
        if cell_size < _MIN_CELL_SIZE_M or unresolved.isEmpty():
            release(*to_release)
            return evaluated
        cells_to_split = unresolved.selectExpr(
            "explode(array(part_a, part_b)) AS label"
        ).distinct()
        to_reindex = materialize(
            join_lookup(
                members.select("label", "id", *AXES),
                cells_to_split,
                ["label"],
                "left_semi",
            )
        )
        reindexed = to_reindex.withColumnRenamed("label", "whole").withColumns(
            cell_columns(cell_size)
        )
        subcells = materialize(_summarise_cells(reindexed, ["whole", *CELL_COLUMNS]))
        release(*to_release)
        to_release = [evaluated, to_reindex, subcells]
        members = join_lookup(
            reindexed,
            subcells.select("whole", *CELL_COLUMNS, "label"),
            ["whole", *CELL_COLUMNS],
        )
        pairs = unresolved
        for suffix in ("a", "b"):
            pairs = pairs.join(
                subcells.select("whole", box).toDF(f"part_{suffix}", f"box_{suffix}"),
                f"part_{suffix}",
            )


def _filter_candidate_pairs(pairs: DataFrame, max_chord_m: float) -> DataFrame:
    """Return the cell pairs that are ``linked`` or still unresolved."""
    gaps = (
        f"greatest(box_a.min_{axis} - box_b.max_{axis}, box_b.min_{axis} - box_a.max_{axis}, 0)"
        for axis in AXES
    )
    in_range = f"{squared_distance_sql('p.', 'q.')} <= {max_chord_m**2}D"
    return (
        pairs.filter(
            f"{' + '.join(f'{gap} * {gap}' for gap in gaps)} <= {max_chord_m**2}D"
        )
        .withColumn(
            "linked",
            expr(
                f"exists(box_a.witnesses, p -> exists(box_b.witnesses, q -> {in_range}))"
            ),
        )
        .filter(
            f"greatest(box_a.points, box_b.points) > {_SAMPLE_POINTS_PER_CELL} OR linked"
        )
        .selectExpr(
            "a", "b", "box_a.label AS part_a", "box_b.label AS part_b", "linked"
        )
    )
