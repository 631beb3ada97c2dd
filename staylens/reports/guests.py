"""Guest demand and retention reports, based on the cleaned reviews."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    count,
    count_distinct,
    expr,
    lit,
    trunc,
    try_divide,
)

from staylens.functions.scoring import percent
from staylens.operators.rows import filter_not_null
from staylens.operators.skew import join_lookup


def join_reviews_to_neighbourhoods(places: DataFrame, reviews: DataFrame) -> DataFrame:
    """The dated reviews of listings in ``places``, each with its ``neighbourhood_name``."""
    return join_lookup(
        filter_not_null(reviews, "date").drop("neighbourhood_name"),
        places,
        ["listing_id"],
    )


def review_growth(places: DataFrame, reviews: DataFrame) -> DataFrame:
    """Return quarterly review activity per neighbourhood, with year-over-year growth."""
    quarterly = (
        join_reviews_to_neighbourhoods(places, reviews)
        .groupBy("neighbourhood_name", "review_year", "review_quarter")
        .agg(
            count("*").alias("reviews"),
            count_distinct("reviewer_id").alias("reviewers"),
            avg("review_length").alias("avg_length"),
            avg("review_scores_rating").alias("avg_rating"),
        )
    )
    quarter_window = Window.partitionBy("neighbourhood_name", "review_quarter").orderBy(
        "review_year"
    )
    prior_year_reviews = coalesce(
        F.sum("reviews").over(quarter_window.rangeBetween(-1, -1)), lit(0)
    )
    with_prior_year = quarterly.withColumn("year_ago_reviews", prior_year_reviews)
    return with_prior_year.withColumn(
        "growth_ratio", try_divide("reviews", "year_ago_reviews")
    )


def reviewer_cohorts(reviews: DataFrame) -> DataFrame:
    """Compute quarterly reviewer retention, with cohorts defined by the quarter of the first review."""
    # Pre-aggregate by reviewer and quarter, so even the most active reviewer adds only a few dozen rows.
    activity = (
        filter_not_null(reviews, "reviewer_id", "date")
        .groupBy("reviewer_id", trunc("date", "quarter").alias("quarter"))
        .count()
        .withColumn(
            "cohort_start", F.min("quarter").over(Window.partitionBy("reviewer_id"))
        )
    )
    quarters_since = expr(
        "int(months_between(quarter, cohort_start) / 3) AS quarters_since"
    )
    cohorts = activity.groupBy("cohort_start", quarters_since).agg(
        F.sum("count").alias("reviews"), count("*").alias("reviewers")
    )
    cohort_size = F.max("reviewers").over(Window.partitionBy("cohort_start"))
    return cohorts.withColumn("retention_percent", percent("reviewers", cohort_size))
