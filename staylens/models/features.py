"""Model features built from listing columns: bounded, non-null, and with missing-value indicators."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import col, expr

from staylens import rules
from staylens.functions.scoring import room_category


def build_numeric_features(
    name: str, low: float, high: float, logarithmic: bool = False
) -> dict[str, Column]:
    """Build a value feature and a presence indicator for a column. Out-of-range values are treated as missing."""
    in_range = f"{name} BETWEEN {low} AND {high}"
    value = f"log1p({name})" if logarithmic else f"double({name})"
    return {
        f"{name}_value": expr(f"if({in_range}, {value}, 0)"),
        f"{name}_known": expr(f"if({in_range}, 1, 0)"),
    }


def home_features() -> dict[str, Column]:
    """Return one-hot room category and home size features."""
    category = room_category(col("room_type"))
    categories = {**rules.ROOM_CATEGORIES, "other": rules.OTHER_ROOM_CATEGORY}
    return {
        **{
            f"is_{keyword}": category.eqNullSafe(name).cast("int")
            for keyword, name in categories.items()
        },
        **build_numeric_features("accommodates", 1, 100, logarithmic=True),
        **build_numeric_features("bedrooms", 0.5, 50, logarithmic=True),
        **build_numeric_features("bathrooms", 0.5, 50, logarithmic=True),
    }


def price_features() -> dict[str, Column]:
    """Return log-scaled list price features."""
    return build_numeric_features("price", 0.01, 1e9, logarithmic=True)


def rating_features() -> dict[str, Column]:
    """Return features for the site's review rating."""
    return build_numeric_features(
        "review_scores_rating", rules.MIN_STARS, rules.MAX_STARS
    )


def activity_features() -> dict[str, Column]:
    """Return features for the site's reported availability, review count and minimum stay."""
    return {
        **build_numeric_features("availability_365", 0, 366),
        **build_numeric_features("number_of_reviews", 0, 1e6, logarithmic=True),
        **build_numeric_features("minimum_nights", 1, 1000, logarithmic=True),
    }
