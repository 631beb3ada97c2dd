"""Expressions for revenue, ROI, the investment score and derived labels."""

from __future__ import annotations

import operator
from functools import reduce

from pyspark.sql import Column
from pyspark.sql.functions import coalesce, least, lit, try_divide, when

from staylens import rules
from staylens.functions.bands import assign_band


def percent(part: Column | str, total: Column | str) -> Column:
    """Return ``part`` as a percentage of ``total``, or null if ``total`` is 0."""
    return try_divide(part, total) * 100


def percent_above(value: Column | str, base: Column | str) -> Column:
    """Return the percentage by which ``value`` exceeds ``base``, or null if ``base`` is 0."""
    return (try_divide(value, base) - 1) * 100


def monthly_revenue(price: Column, occupancy_rate: Column) -> Column:
    """Estimate revenue over 30 nights from the list price and occupancy rate."""
    return price * (occupancy_rate / 100) * rules.DAYS_PER_MONTH


def annual_revenue(revenue_per_month: Column) -> Column:
    """Annualize monthly revenue over 12 months (360 nights)."""
    return revenue_per_month * rules.MONTHS_PER_YEAR


def projected_roi(revenue_per_month: Column, price: Column) -> Column:
    """Return annual revenue as a percentage of 365 nights at list price, or null if the price is 0.

    Purchase price and operating costs are excluded, so this measures utilisation rather than profit.
    """
    return percent(annual_revenue(revenue_per_month), price * rules.DAYS_PER_YEAR)


def score_factors(
    price: Column, occupancy_rate: Column, rating: Column, availability: Column
) -> dict[str, Column]:
    """Return the points for each of the four scoring factors, keyed by column name."""
    return {
        "price_points": assign_band(price, rules.PRICE_POINTS),
        "occupancy_points": assign_band(occupancy_rate, rules.OCCUPANCY_POINTS),
        "rating_points": assign_band(rating, rules.RATING_POINTS),
        "availability_points": assign_band(availability, rules.AVAILABILITY_POINTS),
    }


def investment_score(
    price: Column, occupancy_rate: Column, rating: Column, availability: Column
) -> Column:
    """Sum the four scoring factors. The result is a multiple of 5 from 15 to 100."""
    points = score_factors(price, occupancy_rate, rating, availability).values()
    return least(reduce(operator.add, points), lit(rules.MAX_SCORE))


def is_high_potential(score: Column) -> Column:
    """Return true if the score meets the threshold for the dashboard's high-potential metric."""
    return score >= rules.HIGH_POTENTIAL_SCORE


def investment_category(score: Column) -> Column:
    """Map a score to its staging category. At 40, 60 and 80 this is one level below the warehouse grade."""
    return assign_band(score, rules.INVESTMENT_CATEGORIES)


def grade_attribute(score: Column, attribute: str) -> Column:
    """Return the given attribute of a score's warehouse grade. Null scores map to the lowest grade."""
    *higher_grades, lowest_grade = rules.GRADES
    bands = tuple(
        rules.Band(getattr(grade, attribute), at_least=grade.score_min)
        for grade in higher_grades
    )
    return assign_band(score, rules.Scale(bands, getattr(lowest_grade, attribute)))


def grade_id(score: Column) -> Column:
    """Map a score to its warehouse grade key, from 1 (Excellent) to 4 (Poor)."""
    return grade_attribute(score, "grade_id")


def price_segment(price: Column) -> Column:
    """Map a nightly price to its market segment."""
    return assign_band(price, rules.PRICE_SEGMENTS)


def room_category(room_type: Column) -> Column:
    """Map a room type to its category, ignoring ASCII case. Nulls are preserved."""
    matches = [
        when(room_type.rlike(f"(?i){keyword}"), category)
        for keyword, category in rules.ROOM_CATEGORIES.items()
    ]
    return coalesce(*matches, when(room_type.isNotNull(), rules.OTHER_ROOM_CATEGORY))
