"""Business rules: all thresholds and labels that affect results."""

from __future__ import annotations

from typing import NamedTuple


class Band(NamedTuple):
    """A numeric range and the value it maps to. Omitting a bound leaves that side unbounded."""

    value: int | str
    at_least: float | None = None
    above: float | None = None
    at_most: float | None = None
    below: float | None = None


class Scale(NamedTuple):
    """Bands evaluated in order. ``otherwise`` is the default for unmatched values and nulls."""

    bands: tuple[Band, ...]
    otherwise: int | str | None


class Grade(NamedTuple):
    """A member of the investment grade dimension."""

    grade_id: int
    grade_name: str
    score_min: int
    score_max: int
    recommendation: str


# Cleaning: outlier threshold, calendar availability flags and defaults for missing values.
PRICE_CAP_QUANTILE = 0.99
AVAILABLE_FLAG = "t"
UNAVAILABLE_FLAG = "f"
LISTING_DEFAULTS = {"review_scores_rating": 0.0, "bedrooms": 0.0, "bathrooms": 0.0}
REVIEW_DEFAULTS = {"reviewer_name": "Anonymous", "comments": "No comment provided"}

# Revenue calculation constants, the star rating range and the currency symbol for reports.
DAYS_PER_MONTH = 30
MONTHS_PER_YEAR = 12
DAYS_PER_YEAR = 365
MIN_STARS = 1.0
MAX_STARS = 5.0
CURRENCY = "R"

# Points for the four factors of the investment score.
PRICE_POINTS = Scale(
    (
        Band(30, at_least=800, at_most=2500),
        Band(20, at_least=500, below=800),
        Band(5, above=4000),
    ),
    otherwise=10,
)
OCCUPANCY_POINTS = Scale(
    (Band(40, at_least=70), Band(30, at_least=50), Band(15, at_least=40)), otherwise=5
)
RATING_POINTS = Scale(
    (Band(20, at_least=4.8), Band(15, at_least=4.5), Band(10, at_least=4.0)),
    otherwise=5,
)
AVAILABILITY_POINTS = Scale(
    (Band(10, at_least=100, at_most=250), Band(5, below=100)), otherwise=0
)
MAX_SCORE = 100

# Thresholds used by the reports.
HIGH_POTENTIAL_SCORE = 70
TOP_INVESTMENT_SCORE = 60
STRONG_BUY_SCORE = 80
STRONG_BUY_PERCENT = 15
TARGET_SCORE = 70
HIGH_OCCUPANCY_RATE = 70
SWEET_SPOT_LOW = 1500
SWEET_SPOT_HIGH = 3000

# Warehouse grades. A boundary score gets the higher grade: 80 is Excellent.
GRADES = (
    Grade(1, "Excellent", 80, 100, "Strong Buy - High ROI potential"),
    Grade(2, "Good", 60, 79, "Buy - Solid investment"),
    Grade(3, "Fair", 40, 59, "Consider - Review details"),
    Grade(4, "Poor", 0, 39, "Avoid - Low potential"),
)

# Staging categories. Unlike in GRADES, a boundary score gets the lower category: 80 is Good.
INVESTMENT_CATEGORIES = Scale(
    (
        Band("Poor", above=0, at_most=40),
        Band("Fair", above=40, at_most=60),
        Band("Good", above=60, at_most=80),
        Band("Excellent", above=80, at_most=101),
    ),
    otherwise=None,
)

# Segments of the nightly list price.
PRICE_SEGMENTS = Scale(
    (
        Band("Budget (<R1000)", below=1000),
        Band("Mid-Range (R1000-2000)", at_most=2000),
        Band("Premium (R2000-3500)", at_most=3500),
    ),
    otherwise="Luxury (>R3500)",
)

# Keywords that map a room type to a category; the first match takes precedence.
ROOM_CATEGORIES = {
    "entire": "Entire Home",
    "private": "Private Room",
    "shared": "Shared Room",
}
OTHER_ROOM_CATEGORY = "Other"
