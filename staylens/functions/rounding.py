"""Rounding and formatting. Staging tables, views and text reports each use a different tie-breaking rule."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import concat, format_number, lit, rint

# Digits beyond this decimal place are floating-point error that depends on summation order.
_NOISE_PLACES = 9


def round_half_even(column: Column, places: int) -> Column:
    """Scale the double, round half to even and scale back. Used for staging metrics.

    This differs from ``bround``, which rounds the decimal representation and so rounds 1.015 to 1.02, not 1.01.
    """
    factor = float(10**places)
    return rint(column * factor) / factor


def round_numeric(column: Column, places: int) -> Column:
    """Round half away from zero after removing floating-point noise. Used for views."""
    return F.round(F.round(column, _NOISE_PLACES), places)


def round_numeric_sql(expr: str, places: int) -> str:
    """Return the SQL equivalent of ``round_numeric`` for use in view definitions."""
    return f"round(round({expr}, {_NOISE_PLACES}), {places})"


def format_metric(
    column: Column, places: int, prefix: str = "", suffix: str = ""
) -> Column:
    """Format a number for reports, e.g. ``R1,234`` or ``47.0%``, rounding half to even. Nulls are preserved."""
    return concat(lit(prefix), format_number(column, places), lit(suffix))
