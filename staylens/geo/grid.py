"""Spatial distance joins using a 3D grid index.

A point is a row with ``x``, ``y`` and ``z`` in metres.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import broadcast, explode, expr, lit, struct

from staylens.operators.skew import SaltedRows, fits_broadcast

AXES = ("x", "y", "z")
CELL_COLUMNS = [f"cell_{axis}" for axis in AXES]
# Upper bound on the floating-point error of distances computed from Earth-scale coordinates.
ROUNDING_TOLERANCE_M = 1e-8
_CELLS_PER_PROBE = 3 ** len(AXES)


def cell_columns(cell_size: float | str) -> dict[str, Column]:
    """Return a point's grid cell coordinates as columns. ``cell_size`` is a length or a column name."""
    return {
        f"cell_{axis}": expr(f"floor({axis} / double({cell_size}))") for axis in AXES
    }


def squared_distance_sql(a: str, b: str) -> str:
    """Return SQL for the squared distance between the points with column prefixes ``a`` and ``b``."""
    return " + ".join(
        f"({a}{axis} - {b}{axis}) * ({a}{axis} - {b}{axis})" for axis in AXES
    )


def explode_to_nearby_cells(
    points: DataFrame, prefix: str, radius: str, cell_size: str
) -> DataFrame:
    """Explode each point, whose columns start with ``prefix``, to one row per cell within ``radius`` on every axis."""
    for axis in AXES:
        low, high = (
            f"floor(({prefix}{axis} {sign} {radius}) / {cell_size})" for sign in "-+"
        )
        points = points.selectExpr(
            "*", f"explode(sequence({low}, {high})) AS cell_{axis}"
        )
    return points


def join_within_radius(
    probes: DataFrame,
    points: DataFrame,
    keys: Sequence[str],
    cell_sizes: Sequence[float],
) -> DataFrame:
    """Join each probe to the points that have the same keys and lie within its search radius (``reach``).

    The probe row is returned as the struct ``probe``. Its ``side`` column sets the cell size of the grid
    it searches, and must be one of ``cell_sizes`` and at least its radius. Callers must keep the number
    of probes per cell small; ``points`` may be arbitrarily skewed.
    """
    probe_cells = probes.select(*keys, "side", struct("*").alias("probe"))
    probe_cells = explode_to_nearby_cells(probe_cells, "probe.", "probe.reach", "side")
    cell_size_array = lit([float(size) for size in cell_sizes]).cast("array<double>")
    indexed_points = points.withColumn("side", explode(cell_size_array)).withColumns(
        cell_columns("side")
    )
    join_keys = [*keys, "side", *CELL_COLUMNS]
    if fits_broadcast(probes, copies=_CELLS_PER_PROBE):
        joined = indexed_points.join(broadcast(probe_cells), join_keys)
    else:
        # Force a sort-merge join: the optimizer ignores the rows added by explode and might broadcast the table.
        joined = SaltedRows(indexed_points, join_keys).join(probe_cells.hint("merge"))
    return joined.drop("side", *CELL_COLUMNS).filter(
        f"{squared_distance_sql('', 'probe.')} <= probe.reach * probe.reach"
    )
