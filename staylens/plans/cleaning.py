"""Cleaning transformations for the raw listings, calendar and reviews extracts.

Columns without a cleaning rule pass through unchanged, and a step is skipped if its column is missing.
"""

from __future__ import annotations

import logging
from functools import cache

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lit, month, nanvl, quarter, when, year

from staylens import rules
from staylens.functions.parsing import (
    availability_flag,
    parse_date,
    parse_money,
    review_length,
)
from staylens.functions.quoting import identifier
from staylens.operators.quantiles import exact_quantile
from staylens.operators.rows import dedup_keep_first, filter_not_null
from staylens.operators.skew import join_lookup
from staylens.schemas import SOURCE_ROW, SOURCE_UNKEYED
from staylens.sources.scratch import materialize

log = logging.getLogger(__name__)


class MalformedDatesError(ValueError):
    """Raised in strict mode when a date column contains unparseable values."""


def check_dates(
    raw: DataFrame, dataset: str, strict: bool = False, date_pattern: str | None = None
) -> int:
    """Count and log the malformed dates that cleaning will set to null. If ``strict``, raise when any are found."""
    if "date" not in raw.columns:
        return 0
    # Dates have low cardinality, so aggregate first and parse each distinct value once.
    date_counts = filter_not_null(raw, "date").groupBy("date").count()
    is_malformed = parse_date(col("date"), date_pattern).isNull()
    count, example = date_counts.agg(
        F.sum(when(is_malformed, col("count"))), F.min(when(is_malformed, col("date")))
    ).first()
    if not count:
        return 0
    message = f"{dataset} has {count:,} malformed dates, such as {example!r}"
    if strict:
        raise MalformedDatesError(message)
    log.info(message)
    return count


def with_parsed_price(rows: DataFrame) -> DataFrame:
    """Parse the ``price`` string column into a number."""
    return (
        rows.withColumn("price", _parsed_price()) if "price" in rows.columns else rows
    )


def deduplicate_listings(raw: DataFrame) -> DataFrame:
    """Keep the first row for each listing id and parse its price.

    Deduplication runs first, so an invalid price in the first row yields null even if a later row has a valid one.
    """
    return with_parsed_price(
        dedup_keep_first(raw, ["id"], [SOURCE_ROW]).drop(SOURCE_ROW)
    )


def price_quantile(
    listings: DataFrame, quantile: float = rules.PRICE_CAP_QUANTILE
) -> float | None:
    """Return the exact quantile of the parsed prices (the outlier cap by default), or None if there are no prices."""
    return exact_quantile(listings, "price", quantile)


def trim_price_outliers(listings: DataFrame, cap: float | None) -> DataFrame:
    """Keep listings with a non-null price of at most ``cap``. The result is empty if ``cap`` is None."""
    return listings.filter(col("price") <= lit(cap))


def fill_listing_defaults(listings: DataFrame) -> DataFrame:
    """Replace null and NaN in the rating and the room counts with 0."""
    return listings.withColumns(
        {
            name: nanvl(coalesce(name, lit(default)), lit(default))
            for name, default in rules.LISTING_DEFAULTS.items()
            if name in listings.columns
        }
    )


def clean_listings(
    raw: DataFrame, quantile: float = rules.PRICE_CAP_QUANTILE
) -> DataFrame:
    """Deduplicate listings, parse prices, drop price outliers above ``quantile`` and fill missing values."""
    listings = deduplicate_listings(raw)
    if "price" in listings.columns:
        listings = trim_price_outliers(listings, price_quantile(listings, quantile))
    return fill_listing_defaults(listings)


def clean_calendar(raw: DataFrame, date_pattern: str | None = None) -> DataFrame:
    """Parse dates and prices and add ``is_available``. Keeps all rows and supports streaming DataFrames."""
    calendar = with_parsed_price(_with_parsed_date(raw, date_pattern))
    if "available" in raw.columns:
        calendar = calendar.withColumn(
            "is_available", availability_flag(col("available"))
        )
    return calendar


def parse_reviews(raw: DataFrame, date_pattern: str | None = None) -> DataFrame:
    """Parse review dates and convert NaN ratings to null."""
    reviews = _with_parsed_date(raw, date_pattern)
    if "review_scores_rating" in raw.columns:
        reviews = reviews.withColumn(
            "review_scores_rating", nanvl("review_scores_rating", lit(None))
        )
    return reviews


def fill_review_defaults(reviews: DataFrame) -> DataFrame:
    """Fill null reviewer names and comments with defaults. Empty and blank strings are left unchanged."""
    return reviews.withColumns(
        {
            name: coalesce(name, lit(default))
            for name, default in rules.REVIEW_DEFAULTS.items()
            if name in reviews.columns
        }
    )


def review_date_parts(reviews: DataFrame) -> DataFrame:
    """Add the year, month and quarter of the parsed date."""
    return reviews.withColumns(
        {
            "review_year": year("date"),
            "review_month": month("date"),
            "review_quarter": quarter("date"),
        }
    )


def deduplicate_reviews(raw: DataFrame, date_pattern: str | None = None) -> DataFrame:
    """Keep the first row for each review, parse it, fill defaults, and add length and date parts."""
    return _prepare_reviews(_deduplicate_raw_reviews(raw), date_pattern)


def reviewer_counts(reviews: DataFrame) -> DataFrame:
    """Count reviews per non-null ``reviewer_id``."""
    with_reviewer_id = filter_not_null(reviews, "reviewer_id")
    return with_reviewer_id.groupBy("reviewer_id").agg(
        F.count("*").alias("reviews_by_reviewer")
    )


def attach_reviewer_counts(reviews: DataFrame) -> DataFrame:
    """Add the reviewer's review count to each review. The count is null if ``reviewer_id`` is null."""
    reviews = reviews.drop("reviews_by_reviewer")
    with_counts = join_lookup(
        reviews, reviewer_counts(reviews), ["reviewer_id"], "left"
    )
    return with_counts.select(*map(identifier, reviews.columns), "reviews_by_reviewer")


def clean_reviews(raw: DataFrame, date_pattern: str | None = None) -> DataFrame:
    """Deduplicate reviews, fill missing text, and add length, date parts and the reviewer's review count."""
    if "reviewer_id" not in raw.columns:
        return deduplicate_reviews(raw, date_pattern)
    if SOURCE_ROW not in raw.columns:
        return attach_reviewer_counts(deduplicate_reviews(raw, date_pattern))
    # Deduplicate and count on the id columns only, so that the comments are shuffled once instead of twice.
    ids = raw.select(
        *(
            name
            for name in ("id", "reviewer_id", SOURCE_ROW, SOURCE_UNKEYED)
            if name in raw.columns
        )
    )
    deduped_ids = materialize(
        _deduplicate_raw_reviews(ids).select(SOURCE_ROW, "reviewer_id")
    )
    deduped_ids = attach_reviewer_counts(deduped_ids).drop("reviewer_id")
    reviews = _prepare_reviews(
        raw.drop("reviews_by_reviewer").join(deduped_ids, SOURCE_ROW), date_pattern
    )
    return reviews.selectExpr("* EXCEPT (reviews_by_reviewer)", "reviews_by_reviewer")


def _deduplicate_raw_reviews(raw: DataFrame) -> DataFrame:
    if "id" not in raw.columns:
        return raw
    keys = [col("id")]
    if SOURCE_UNKEYED in raw.columns:
        keys.append(when(col(SOURCE_UNKEYED), col(SOURCE_ROW)))
    return dedup_keep_first(raw, keys, [SOURCE_ROW])


def _prepare_reviews(raw: DataFrame, date_pattern: str | None) -> DataFrame:
    reviews = fill_review_defaults(
        parse_reviews(raw.drop(SOURCE_ROW, SOURCE_UNKEYED), date_pattern)
    )
    if "comments" in raw.columns:
        reviews = reviews.withColumn("review_length", review_length(col("comments")))
    return review_date_parts(reviews) if "date" in raw.columns else reviews


# Cached because building this large expression in Python is slower than planning it, and nearly every job uses it.
@cache
def _parsed_price() -> Column:
    return parse_money(col("price"))


def _with_parsed_date(rows: DataFrame, pattern: str | None) -> DataFrame:
    return (
        rows.withColumn("date", parse_date(col("date"), pattern))
        if "date" in rows.columns
        else rows
    )
