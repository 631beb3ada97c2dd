"""Neighbourhood price multipliers, adjusted for each neighbourhood's mix of home types.

A listing's fitted price is its neighbourhood's multiplier times its home type's base price, such
that fitted and actual price totals match for every neighbourhood and every home type. Given the
base prices, the multipliers have a closed form, so only the base prices are fitted iteratively. Each
Newton step on their logarithms is a linear system on the bipartite graph of home types and
neighbourhoods, solved with DataFrames regardless of size.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, concat_ws, count, expr, lit

from staylens.operators.bipartite import (
    NotConvergedError,
    BipartiteSide,
    solve_bipartite,
)
from staylens.operators.components import connected_components
from staylens.operators.rows import filter_not_null
from staylens.operators.skew import join_lookup
from staylens.session import run_concurrently
from staylens.sources.scratch import materialize, release

_NEIGHBOURHOOD_COL = "neighbourhood_name"
_MAX_ITERATIONS = 200
# Weak links between home types greatly amplify residuals in their totals, so the tolerance must be tight.
_TOLERANCE = 1e-9
# Each connected component is only identified up to scale. This diagonal term keeps its system nonsingular.
_RIDGE = 1e-11


def fit_neighbourhood_price_multipliers(listings: DataFrame) -> DataFrame:
    """Fit each neighbourhood's multiplier, normalized to a listing-weighted mean of 1 per connected component."""
    valid_listings = filter_not_null(
        listings, "neighbourhood_cleansed", "room_type", "accommodates"
    ).filter("price > 0")
    home_type = concat_ws(" ", "accommodates", "room_type").alias("home")
    cells = valid_listings.groupBy(
        col("neighbourhood_cleansed").alias(_NEIGHBOURHOOD_COL), home_type
    )
    cells = materialize(
        cells.agg(count("*").alias("listings"), F.sum("price").alias("paid"))
    )
    anchors = cells.groupBy(_NEIGHBOURHOOD_COL).agg(F.min("home").alias("a"))
    fitted, components = run_concurrently(
        cells.sparkSession,
        lambda: _fit_multipliers(cells),
        lambda: connected_components(
            join_lookup(cells, anchors, [_NEIGHBOURHOOD_COL]).selectExpr(
                "a", "home AS b"
            )
        ),
    )
    neighbourhoods = fitted.groupBy(_NEIGHBOURHOOD_COL).agg(
        F.min("home").alias("node"),
        F.sum("listings").alias("listings"),
        F.max("multiplier").alias("multiplier"),
    )
    neighbourhoods = join_lookup(
        neighbourhoods, components, ["node"], "left"
    ).withColumn("component", coalesce("component", "node"))
    neighbourhoods = materialize(neighbourhoods)
    component_means = neighbourhoods.groupBy("component").agg(
        expr("sum(listings * multiplier) / sum(listings) AS mean")
    )
    with_means = join_lookup(neighbourhoods, component_means, ["component"])
    return with_means.selectExpr(
        _NEIGHBOURHOOD_COL, "listings", "multiplier / mean AS price_multiplier"
    )


def _fit_multipliers(cells: DataFrame) -> DataFrame:
    """Fit each cell's ``base``, ``multiplier`` and ``fitted`` total, initialized from a log-linear fit."""
    initial_step = _solve_base_price_step(
        cells, weight="paid", surplus="paid * ln(paid / listings)", allowance=1e-6
    )
    fitted = _apply_step(cells.withColumn("base", lit(1.0)), initial_step, share=1.0)
    for _ in range(_MAX_ITERATIONS):
        residuals = fitted.groupBy("home").agg(
            expr("abs(sum(paid) / sum(fitted) - 1) AS misfit")
        )
        max_residual = residuals.agg(F.max("misfit")).first()[0] or 0.0
        if max_residual <= _TOLERANCE:
            return fitted
        solver_tolerance = max(min(max_residual, 1) ** 2 / 100, _TOLERANCE / 2)
        step = _solve_base_price_step(
            fitted, weight="fitted", surplus="paid - fitted", allowance=solver_tolerance
        )
        # Damping the step by this factor guarantees progress and has little effect on small steps.
        step_range = step.selectExpr("max(value) - min(value)").first()[0]
        previous = fitted
        fitted = _apply_step(
            fitted,
            step,
            math.log1p(step_range) / step_range if step_range > 0.5 else 1.0,
        )
        release(previous)
    raise NotConvergedError(
        f"The base prices did not settle within {_MAX_ITERATIONS} steps"
    )


def _solve_base_price_step(
    cells: DataFrame, weight: str, surplus: str, allowance: float
) -> DataFrame:
    """Solve for the update to each home type's log base price, given the per-cell residual expression ``surplus``."""
    edges = cells.selectExpr(
        _NEIGHBOURHOOD_COL, "home", f"{weight} AS weight", f"{surplus} AS surplus"
    )
    home_side = BipartiteSide("home", F.sum("weight") * (1 + _RIDGE), F.sum("surplus"))
    neighbourhood_side = BipartiteSide(
        _NEIGHBOURHOOD_COL, F.sum("weight"), -F.sum("surplus")
    )
    return solve_bipartite(
        edges, home_side, neighbourhood_side, allowance, relative=True
    )


def _apply_step(cells: DataFrame, step: DataFrame, share: float) -> DataFrame:
    """Update the log base prices by ``share`` times ``step``, refit the multipliers, and release ``step``."""
    updated = join_lookup(cells, step, ["home"])
    updated = updated.selectExpr(
        _NEIGHBOURHOOD_COL,
        "home",
        "listings",
        "paid",
        f"base * exp({share}D * value) AS base",
    )
    multipliers = updated.groupBy(_NEIGHBOURHOOD_COL).agg(
        expr("sum(paid) / sum(listings * base) AS multiplier")
    )
    refitted = join_lookup(
        updated, multipliers, [_NEIGHBOURHOOD_COL], sample_from=cells
    )
    refitted = materialize(
        refitted.selectExpr("*", "listings * base * multiplier AS fitted")
    )
    release(step)
    return refitted
