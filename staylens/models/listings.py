"""Listing-level predictions. Each result includes the true label and a holdout flag."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, exp, lit, ln, when

from staylens import rules
from staylens.functions.bands import assign_band
from staylens.functions.scoring import is_high_potential
from staylens.models.features import (
    activity_features,
    home_features,
    price_features,
    rating_features,
)
from staylens.models.regression import clamp, is_held_out, predict_with_location_effects
from staylens.operators.rows import filter_not_null
from staylens.plans.enrichment import attach_occupancy

# Clamping to this magnitude keeps exp() a finite, positive double.
_MAX_LOG_PRICE = 700


def predict_list_price(
    untrimmed_listings: DataFrame, price_cap: float | None
) -> DataFrame:
    """Predict a fair nightly price for every listing, training on prices above 0 and at most ``price_cap``."""
    price = col("price")
    listings = untrimmed_listings.withColumn(
        "price", when((price > 0) & (price <= lit(price_cap)), price)
    )
    predicted = _predict(
        listings, "price", ln(price), {**home_features(), **rating_features()}
    )
    fair_price = exp(clamp(col("prediction"), -_MAX_LOG_PRICE, _MAX_LOG_PRICE))
    return predicted.withColumn("predicted_price", fair_price).drop("prediction")


def estimate_missing_occupancy(listings: DataFrame, occupancy: DataFrame) -> DataFrame:
    """Estimate every cleaned listing's occupancy rate from its attributes rather than its calendar."""
    features = {
        **home_features(),
        **price_features(),
        **rating_features(),
        **activity_features(),
    }
    observed = attach_occupancy(listings, occupancy, default=None)
    predicted = _predict(observed, "occupancy_rate", col("occupancy_rate"), features)
    return predicted.withColumn(
        "predicted_occupancy", clamp(col("prediction"), 0, 100)
    ).drop("prediction")


def predict_high_potential(scored_listings: DataFrame) -> DataFrame:
    """Predict the probability that a listing is high-potential, using only its price, location, type and size."""
    features = {
        **home_features(),
        **price_features(),
        "price_points": assign_band(col("price"), rules.PRICE_POINTS),
    }
    labelled = scored_listings.withColumn(
        "high_potential", is_high_potential(col("investment_score"))
    )
    predicted = _predict(
        labelled, "high_potential", col("high_potential"), features, binary=True
    )
    return predicted.withColumnRenamed("prediction", "probability")


def _predict(
    listings: DataFrame,
    target_col: str,
    label: Column,
    features: dict[str, Column],
    binary: bool = False,
) -> DataFrame:
    df = filter_not_null(listings, "id").withColumn("held_out", is_held_out("id"))
    return predict_with_location_effects(
        df,
        when(~col("held_out"), label),
        features,
        ["id", target_col, "held_out"],
        binary,
    )
