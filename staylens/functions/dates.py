"""Date expressions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import trunc, weekday

_SATURDAY = 5


def is_weekend(date: Column | str) -> Column:
    """Return true if the date is a Saturday or Sunday."""
    return weekday(date) >= _SATURDAY


def month_start(date: Column | str) -> Column:
    """Truncate a date to the first day of its month."""
    return trunc(date, "month")
