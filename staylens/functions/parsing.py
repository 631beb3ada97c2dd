"""Parse numbers, prices, dates and flags from raw strings. Malformed values become null, never NaN or an error."""

from __future__ import annotations

import math

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    char_length,
    lit,
    replace,
    substr,
    try_to_timestamp,
    when,
)

from staylens import rules

# Spark's casts also accept "12d", "0x1p3", "nan" and "2024-1-5 noon", so validate with a regex before casting.
_DECIMAL = r"[+-]?(?:[0-9]++\.?[0-9]*+|\.[0-9]++)(?:[eE][+-]?[0-9]++)?"
_INTEGER = r"\A *[+-]?[0-9]++ *\z"
_ISO_DATE = r"\A(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2}\z"
_SIMPLE_PRICE = r"\A\$[,.0-9]{1,30}\z"


def finite_or_null(column: Column) -> Column:
    """Replace NaN and infinite values with null."""
    return when(F.abs(column) < math.inf, column)


def parse_decimal(text: Column, padding: str = " ") -> Column:
    """Parse a decimal string as a finite double. ``padding`` is a regex for one leading or trailing character."""
    return when(
        text.rlike(rf"\A{padding}*{_DECIMAL}{padding}*\z"),
        finite_or_null(text.try_cast("double")),
    )


def parse_as(text: Column, data_type: str) -> Column:
    """Parse a string as ``data_type``, returning null if it is malformed or out of range."""
    if data_type == "double":
        return parse_decimal(text)
    if data_type in ("int", "bigint"):
        return when(text.rlike(_INTEGER), text.try_cast(data_type))
    return text.try_cast(data_type)


def parse_money(price: Column) -> Column:
    """Parse a price such as ``$1,250.00`` as a double.

    Nearly all prices use this format, with no sign, exponent or padding. They take a fast path
    that runs in half the time, which matters for the calendar table.
    """
    text = price.cast("string")
    stripped = replace(replace(text, lit("$")), lit(","))
    fast_path_price = replace(substr(text, lit(2)), lit(",")).try_cast("double")
    return when(text.rlike(_SIMPLE_PRICE), fast_path_price).otherwise(
        parse_decimal(stripped, r"\s")
    )


def parse_date(day: Column, pattern: str | None = None) -> Column:
    """Parse a date in strict ``yyyy-MM-dd`` format, or with the given Spark datetime ``pattern``."""
    text = day.cast("string")
    if pattern:
        return try_to_timestamp(text, lit(pattern)).cast("date")
    return when(text.rlike(_ISO_DATE), text.try_cast("date"))


def availability_flag(available: Column) -> Column:
    """Return true only for the exact value ``t``. Any other value, including null, is treated as occupied."""
    return available.eqNullSafe(rules.AVAILABLE_FLAG)


def review_length(comments: Column) -> Column:
    """Return the length of a comment in Unicode code points."""
    return char_length(comments)
