"""Per-group skyline (Pareto frontier) over three measures."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, when

from staylens.operators.ordered import OrderedGroups
from staylens.operators.skew import join_lookup
from staylens.sources.scratch import materialize


def skyline(
    rows: DataFrame, keys: Sequence[str], measures: tuple[str, str, str]
) -> DataFrame:
    """Return the non-dominated rows of each group defined by ``keys``.

    A row is dominated if another is at least as high in all ``measures`` and strictly higher in one.
    Keys and measures must not be null, and the last measure should have the lowest cardinality.
    Instead of a pairwise self-join, this computes running maxima over ``n log k`` rows for ``k``
    distinct values, and stays distributed even if every row of a very large group is non-dominated.
    """
    x, y, z = measures
    rows = materialize(rows)
    points = rows.groupBy(*keys, y, z).agg(F.max(x).alias(x))

    # Among points with the same z, a point is dominated if a later one in (x, y) order has an equal or higher y.
    with_max_y = OrderedGroups(points, [*keys, z], [x, y]).later(
        points, _rival=(F.max, col(y))
    )
    candidates = materialize(
        with_max_y.filter(~(col("_rival") >= col(y)).eqNullSafe(True)).drop("_rival")
    )

    dominated = _find_dominated_by_higher_z(candidates, keys, measures)
    non_dominated = candidates.join(dominated, [*keys, *measures], "left_anti")
    return join_lookup(rows, non_dominated, [*keys, *measures], "left_semi").select(
        *rows.columns
    )


def _find_dominated_by_higher_z(
    points: DataFrame, keys: Sequence[str], measures: tuple[str, str, str]
) -> DataFrame:
    """Return the points dominated by a point with a higher z. The result may contain duplicates.

    Rank the distinct values of z. Two different ranks share a binary prefix, followed by a bit where
    the higher rank has a 1. So for each bit, among points with the same prefix, those with a 1 have
    a higher z than those with a 0, and only x and y need to be compared.
    """
    x, y, z = measures
    z_values = points.select(*keys, z).distinct()
    preceding_counts = OrderedGroups(z_values, keys, [z]).earlier(
        z_values, _rank=(F.sum, lit(1))
    )
    ranks = materialize(preceding_counts.fillna(0, "_rank"))
    num_bits = max(1, (ranks.agg(F.max("_rank")).first()[0] or 0).bit_length())
    points_by_bit = (
        join_lookup(points, ranks, [*keys, z])
        .selectExpr("*", f"explode(sequence(0, {num_bits - 1})) AS _bit")
        .selectExpr(
            "*",
            "shiftright(_rank, _bit + 1) AS _leading",
            "getbit(_rank, _bit) = 1 AS _challenges",
        )
    )
    points_by_bit = materialize(points_by_bit)
    with_max_y = OrderedGroups(
        points_by_bit, [*keys, "_bit", "_leading"], [x, y, "_challenges"]
    ).later(points_by_bit, _rival=(F.max, when(col("_challenges"), col(y))))
    return with_max_y.filter(~col("_challenges") & (col("_rival") >= col(y)))
