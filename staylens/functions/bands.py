"""Build CASE WHEN expressions that bucket values into the bands of a scale."""

from __future__ import annotations

import operator
from functools import reduce

from pyspark.sql import Column
from pyspark.sql.functions import when

from staylens.functions.quoting import literal
from staylens.rules import Band, Scale

_COMPARISONS = {
    ">=": operator.ge,
    ">": operator.gt,
    "<=": operator.le,
    "<": operator.lt,
}


def assign_band(column: Column, scale: Scale) -> Column:
    """Return the value of the first band that matches ``column``, or the scale's default."""
    case_expr = None
    for band in scale.bands:
        condition = reduce(
            operator.and_,
            (_COMPARISONS[op](column, bound) for op, bound in _get_bounds(band)),
        )
        case_expr = (
            when(condition, band.value)
            if case_expr is None
            else case_expr.when(condition, band.value)
        )
    return case_expr.otherwise(scale.otherwise)


def assign_band_sql(expr: str, scale: Scale) -> str:
    """Return the SQL equivalent of ``assign_band`` for use in view definitions."""
    branches = []
    for band in scale.bands:
        condition = " AND ".join(
            f"{expr} {op} {bound}" for op, bound in _get_bounds(band)
        )
        branches.append(f"WHEN {condition} THEN {literal(band.value)}")
    return f"CASE {' '.join(branches)} ELSE {literal(scale.otherwise)} END"


def _get_bounds(band: Band) -> list[tuple[str, float]]:
    bounds = {">=": band.at_least, ">": band.above, "<=": band.at_most, "<": band.below}
    return [(op, bound) for op, bound in bounds.items() if bound is not None]
