"""Booking pickup model: predict which available nights will be booked."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, datediff, expr, log1p

from staylens import rules
from staylens.changes.merge import CALENDAR_KEYS, get_latest_calendar_updates
from staylens.functions.dates import is_weekend
from staylens.models.features import home_features, rating_features
from staylens.models.regression import clamp, fit_linear, is_held_out, smoothed_log_odds
from staylens.operators.skew import join_lookup
from staylens.plans.enrichment import count_occupied
from staylens.session import run_concurrently
from staylens.sources.scratch import materialize


def predict_booking_pickup(
    listings: DataFrame, calendar: DataFrame, calendar_updates: DataFrame
) -> DataFrame:
    """Predict the booking probability of each updated night that was available in the cleaned calendar.

    The updates supply only the ``taken`` label. The features are current listing and market occupancy,
    lead time, a weekend flag, and the home's type, size and rating.
    """
    outcomes = materialize(
        get_latest_calendar_updates(calendar_updates).selectExpr(
            *CALENDAR_KEYS, "NOT is_available AS taken"
        )
    )
    updated_nights = (
        join_lookup(calendar, outcomes, CALENDAR_KEYS)
        .groupBy(*CALENDAR_KEYS, "taken")
        .agg(count_occupied().alias("held"))
    )

    def compute_occupancy_log_odds(group_key: str, output_col: str) -> DataFrame:
        log_odds = smoothed_log_odds(count_occupied(), count("*"))
        return materialize(calendar.groupBy(group_key).agg(log_odds.alias(output_col)))

    available_nights, by_listing, by_date = run_concurrently(
        calendar.sparkSession,
        lambda: materialize(updated_nights.filter("held = 0").drop("held")),
        lambda: compute_occupancy_log_odds("listing_id", "listing_fullness"),
        lambda: compute_occupancy_log_odds("date", "market_fullness"),
    )
    listing_attrs = by_listing.join(
        listings.withColumn("listing_id", col("id")).drop("date"), "listing_id", "left"
    )
    nights = join_lookup(
        join_lookup(available_nights, by_date, ["date"]),
        listing_attrs,
        ["listing_id"],
        sample_from=available_nights,
    )
    lead_days = datediff("date", by_date.agg(F.min("date")).scalar())
    features = {
        "listing_fullness": col("listing_fullness"),
        "market_fullness": col("market_fullness"),
        "lead_time": log1p(lead_days),
        "lead_years": clamp(lead_days / rules.DAYS_PER_YEAR, 0, 2),
        "on_weekend": is_weekend("date").cast("int"),
        **home_features(),
        **rating_features(),
    }
    passthrough_cols = [*CALENDAR_KEYS, "taken", "held_out"]
    df = nights.withColumns({"held_out": is_held_out("listing_id"), **features}).select(
        *passthrough_cols, *features
    )
    df = materialize(df).withColumn("label", expr("if(held_out, NULL, taken)"))
    model = fit_linear(df, "label", list(features), binary=True)
    return df.select(*passthrough_cols, model.prediction().alias("probability"))
