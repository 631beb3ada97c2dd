"""Conjugate gradient solver for linear systems on a bipartite graph, with vectors stored as DataFrames."""

from __future__ import annotations

import logging
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import count, expr, lit

from staylens.operators.skew import SaltedRows, join_lookup
from staylens.sources.scratch import materialize, release

log = logging.getLogger(__name__)

_MAX_ITERATIONS = 10_000


class BipartiteSide(NamedTuple):
    """One side of the graph: its key column and two equation coefficients, as aggregates over a node's edges."""

    key: str
    diagonal: Column
    target: Column


class NotConvergedError(RuntimeError):
    """Raised when an iterative solver fails to reach the requested tolerance."""


def solve_bipartite(
    edges: DataFrame,
    left: BipartiteSide,
    right: BipartiteSide,
    allowance: float,
    relative: bool = False,
) -> DataFrame:
    """Solve for the ``value`` of each left node, such that every node on either side satisfies

        diagonal * value - sum(weight * neighbour's value) = target.

    ``edges`` must have one row per key pair with a positive ``weight``, and the system must be strictly
    diagonally dominant. The error at each node is then bounded by the value that the node would have if
    every target were ``allowance``. If ``relative`` is set, the residual of each left equation is
    bounded by ``allowance`` times its diagonal instead.

    Eliminating the right values halves the iteration count and removes right nodes of degree 1 from
    the iteration entirely. Returns a scratch table and releases all intermediate tables.
    """
    right_nodes = edges.groupBy(right.key).agg(
        right.diagonal.alias("far_diagonal"),
        right.target.alias("far_target"),
        count("*").alias("far_edges"),
    )
    joined_edges = materialize(join_lookup(edges, right_nodes, [right.key]))
    diagonal_correction = "weight * weight / far_diagonal"
    state = joined_edges.groupBy(left.key).agg(
        (
            left.diagonal - expr(f"sum(if(far_edges = 1, {diagonal_correction}, 0))")
        ).alias("diagonal"),
        (left.diagonal - expr(f"sum({diagonal_correction})")).alias("scale"),
        (
            allowance
            * (left.diagonal if relative else expr("1 + sum(weight / far_diagonal)"))
        ).alias("allowed"),
        (left.target + expr("sum(weight * far_target / far_diagonal)")).alias(
            "residual"
        ),
        *(lit(0.0).alias(name) for name in ("value", "direction", "direction_image")),
    )
    shared_edges = joined_edges.filter("far_edges > 1").selectExpr(
        left.key, right.key, "weight / sqrt(far_diagonal) AS tie"
    )
    with SaltedRows(shared_edges, [left.key]) as edges_by_left, SaltedRows(
        shared_edges, [right.key]
    ) as edges_by_right:

        def apply_reduced_matrix(nodes: DataFrame) -> DataFrame:
            """Add ``image``, the product of the reduced matrix and the preconditioned residual."""
            messages = edges_by_left.join(
                nodes.selectExpr(left.key, "residual / scale AS flow")
            )
            right_sums = messages.groupBy(right.key).agg(
                expr("sum(tie * flow) AS flow")
            )
            left_sums = (
                edges_by_right.join(right_sums)
                .groupBy(left.key)
                .agg(expr("sum(tie * flow) AS flow"))
            )
            product = expr("diagonal * residual / scale - coalesce(flow, 0)")
            return materialize(
                nodes.join(left_sums, left.key, "left")
                .withColumn("image", product)
                .drop("flow")
            )

        # The Chronopoulos-Gear variant needs only one reduction, and so one materialised table, per iteration.
        checkpoint = state = materialize(state)
        prev_norm_sq, alpha = None, 1.0
        for iteration in range(_MAX_ITERATIONS):
            state = apply_reduced_matrix(state)
            release(checkpoint)
            checkpoint = state
            max_residual_ratio, norm_sq, curvature = state.selectExpr(
                "max(abs(residual) / allowed)",
                "sum(residual * residual / scale)",
                "sum(image * residual / scale)",
            ).first()
            log.debug(
                "After %s passes the worst residual is %s times its allowance",
                iteration,
                max_residual_ratio,
            )
            if max_residual_ratio is None or max_residual_ratio <= 1:
                solution = materialize(state.select(left.key, "value"))
                release(checkpoint, joined_edges)
                return solution
            beta = norm_sq / prev_norm_sq if prev_norm_sq else 0.0
            prev_norm_sq, alpha = norm_sq, norm_sq / (
                curvature - beta * norm_sq / alpha
            )
            state = _apply_conjugate_gradient_step(state, beta, alpha)
    raise NotConvergedError(
        f"The system was not solved within {_MAX_ITERATIONS} passes"
    )


def _apply_conjugate_gradient_step(
    state: DataFrame, beta: float, alpha: float
) -> DataFrame:
    with_direction = state.withColumns(
        {
            "direction": expr(f"residual / scale + {beta}D * direction"),
            "direction_image": expr(f"image + {beta}D * direction_image"),
        }
    )
    return with_direction.withColumns(
        {
            "value": expr(f"value + {alpha}D * direction"),
            "residual": expr(f"residual - {alpha}D * direction_image"),
        }
    )
