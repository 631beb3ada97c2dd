"""Revenue-maximizing nightly price recommendations.

Calendar data cannot identify how bookings respond to price, because hosts raise prices when demand is
high. The response is instead estimated from an experiment in which each offer's price was randomized,
making it independent of the listing, date and lead time.

The demand curve's shape is fitted market-wide. Comparable nearby listings provide a prior on guests'
willingness to pay, which each listing's own offers update. Listings without offers fall back to that prior.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    arrow_udf,
    coalesce,
    col,
    count,
    count_if,
    desc,
    expr,
    greatest,
    isnull,
    least,
    lit,
    size,
    when,
)

from staylens.models import demand
from staylens.models.features import home_features, price_features, rating_features
from staylens.models.regression import is_held_out, predict_with_location_effects
from staylens.operators.rows import filter_not_null
from staylens.session import get_shuffle_partitions
from staylens.sources.scratch import materialize
from staylens.sources.shipping import ship_package

# Recommendations require the slope of bookings on log price to be this many standard errors below zero.
_MIN_Z_SCORE = 3
_CEILING_SPREADS = np.geomspace(0.03, 0.8, 9)
_INTEREST_SPREADS = np.array([0.06, 0.13, 0.25])
# Large enough to amortize a matrix product, and small enough for the listings' grids to fit in the CPU cache.
_LISTING_BATCH_SIZE = 32
_LISTING_COLUMNS = (
    *(
        "price",
        "room_type",
        "accommodates",
        "bedrooms",
        "bathrooms",
        "review_scores_rating",
    ),
    *("neighbourhood_cleansed", "latitude", "longitude"),
)
_RECOMMENDATION_SCHEMA = "best_factor double, list_price_chance double, advised_chance double, predicted_bookings double"


def optimize_nightly_price(
    listings: DataFrame, trials: DataFrame, max_step_percent: int = 20
) -> DataFrame:
    """Return one price recommendation row for each cleaned listing with a non-null id.

    ``advised_price`` maximizes expected revenue per offered night, and is ``extrapolated`` if its multiple
    of the list price is outside the tested range. ``next_price`` moves towards it by at most ``max_step_percent``.
    Without a recommendation, ``reason`` is ``no_price``, ``no_price_response`` (none detected in the experiment)
    or ``no_maximum`` (revenue is highest at a search bound: 0.1 or 10 times the list price).

    A fifth of all nights is held out, so ``predicted_bookings`` can be validated against ``held_out_bookings``.
    """
    factor = col("price_factor")
    offers = filter_not_null(trials, "listing_id", "booked").filter(
        factor.between(demand.LOWEST_FACTOR, demand.HIGHEST_FACTOR)
    )
    offer_stats = offers.agg(
        F.min(factor), F.max(factor), expr(_negative_price_slope_sql())
    )
    min_factor, max_factor, has_price_response = offer_stats.first()
    df = materialize(_with_outcomes(filter_not_null(listings, "id"), offers))
    has_price_response = (
        has_price_response and not df.filter("size(training) > 1").isEmpty()
    )
    recommendations = (
        _with_recommendations(df)
        if has_price_response
        else df.withColumn("fit", lit(None).cast(f"struct<{_RECOMMENDATION_SCHEMA}>"))
    )

    reason = (
        when(~(col("price") > 0).eqNullSafe(True), "no_price")
        .when(lit(not has_price_response), "no_price_response")
        .when(isnull("fit.best_factor"), "no_maximum")
    )
    price = col("price")
    best_factor = when(reason.isNull(), col("fit.best_factor"))
    max_step = max_step_percent / 100
    return recommendations.select(
        "id",
        when(best_factor > 1.005, "raise")
        .when(best_factor < 0.995, "lower")
        .when(best_factor > 0, "hold")
        .alias("advice"),
        reason.alias("reason"),
        price.alias("current_price"),
        (price * best_factor).alias("advised_price"),
        when(
            best_factor > 0,
            price * least(greatest(best_factor, lit(1 - max_step)), lit(1 + max_step)),
        ).alias("next_price"),
        (~best_factor.between(lit(min_factor), lit(max_factor))).alias("extrapolated"),
        when(best_factor > 0, price * col("fit.list_price_chance")).alias(
            "current_revenue_per_offer"
        ),
        (price * best_factor * col("fit.advised_chance")).alias(
            "expected_revenue_per_offer"
        ),
        expr(
            "aggregate(training.offers, 0L, (sum, more) -> sum + more) AS training_offers"
        ),
        expr(
            "aggregate(held_out.offers, 0L, (sum, more) -> sum + more) AS held_out_offers"
        ),
        expr(
            "aggregate(held_out.taken, 0L, (sum, more) -> sum + more) AS held_out_bookings"
        ),
        "fit.predicted_bookings",
    )


def _negative_price_slope_sql() -> str:
    regression_args = "double(booked), ln(price_factor)"
    r_squared = f"regr_r2({regression_args})"
    return f"regr_slope({regression_args}) < 0 AND {r_squared} * count(*) >= {_MIN_Z_SCORE**2}"


def _with_outcomes(listings: DataFrame, offers: DataFrame) -> DataFrame:
    """Add each listing's ``training`` and ``held_out`` offer counts, grouped by factor rounded to two decimals."""
    factor = F.round("price_factor", 2).alias("factor")
    group_keys = [
        col("listing_id").alias("id"),
        factor,
        is_held_out("listing_id", "date").alias("held"),
    ]
    counts = offers.groupBy(*group_keys).agg(
        count("*").alias("offers"), count_if("booked").alias("taken")
    )
    collect_sql = "sort_array(collect_list(struct(factor, offers, taken)) FILTER (WHERE {})) AS {}"
    outcomes = counts.groupBy("id").agg(
        expr(collect_sql.format("NOT held", "training")),
        expr(collect_sql.format("held", "held_out")),
    )
    df = _repartition_for_compute(
        listings.select("id", *_LISTING_COLUMNS).join(outcomes, "id", "left")
    )
    return df.withColumns(
        {name: coalesce(name, array()) for name in ("training", "held_out")}
    )


def _repartition_for_compute(df: DataFrame) -> DataFrame:
    """Repartition by id so that small but compute-heavy rows are not coalesced into a few tasks."""
    return df.repartition(get_shuffle_partitions(df.sparkSession), "id")


def _pricing_features() -> dict[str, Column]:
    return {**home_features(), **rating_features(), **price_features()}


def _with_recommendations(df: DataFrame) -> DataFrame:
    ship_package(df.sparkSession)
    df = df.withColumn("centre", lit(0.0))
    market_prior = _fit_prior(
        df, np.linspace(-2, 2, 21), np.ones(1), np.linspace(0.1, 0.9, 5)
    )
    df = _with_peer_centres(df, market_prior)
    offsets = np.linspace(-0.09, 0.09, 7)
    prior = _fit_prior(
        df, offsets, 0.9 + 2 * offsets, market_prior.interest + offsets[::2]
    )

    @arrow_udf(_RECOMMENDATION_SCHEMA)
    def recommend(training: pa.Array, held_out: pa.Array, centre: pa.Array) -> pa.Array:
        return pa.concat_arrays(
            [
                _recommend_prices(prior, *batch)
                for batch in _iter_outcome_batches(training, held_out, centres=centre)
            ]
        )

    return df.withColumn("fit", recommend("training", "held_out", "centre"))


def _with_peer_centres(df: DataFrame, prior: demand.Prior) -> DataFrame:
    """Replace each ``centre`` with the log ceiling predicted from comparable nearby listings."""

    @arrow_udf("double")
    def estimate_log_ceiling(training: pa.Array, centre: pa.Array) -> pa.Array:
        posteriors = (
            demand.DemandPosterior(outcomes, prior, centres)
            for outcomes, centres in _iter_outcome_batches(training, centres=centre)
        )
        return pa.array(
            np.concatenate([posterior.own_log_ceilings() for posterior in posteriors])
        )

    label = when(size("training") > 1, estimate_log_ceiling("training", "centre"))
    predicted = predict_with_location_effects(
        df, label, _pricing_features(), df.drop("centre").columns
    )
    return materialize(
        _repartition_for_compute(predicted.withColumnRenamed("prediction", "centre"))
    )


def _fit_prior(
    df: DataFrame, shifts: np.ndarray, scales: np.ndarray, interests: np.ndarray
) -> demand.Prior:
    """Grid-search for the prior that maximizes the marginal likelihood of all training offers."""
    steepness_indices = np.arange(len(demand.STEEPNESS_GRID))
    grid = demand.PriorGrid(
        steepness_indices,
        shifts,
        scales,
        _CEILING_SPREADS,
        interests,
        _INTEREST_SPREADS,
    )

    def sum_log_evidence(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        outcome_batches = (
            chunk
            for batch in batches
            for chunk in _iter_outcome_batches(
                batch["training"], centres=batch["centre"]
            )
        )
        total = grid.log_evidence(outcome_batches)
        yield pa.record_batch({"choice": np.arange(len(total)), "evidence": total})

    evidence = df.filter("size(training) > 0").select("centre", "training")
    evidence = (
        evidence.mapInArrow(sum_log_evidence, "choice long, evidence double")
        .groupBy("choice")
        .sum("evidence")
    )
    return grid.prior(evidence.orderBy(desc("sum(evidence)"), "choice").first().choice)


def _recommend_prices(
    prior: demand.Prior,
    training: demand.OfferOutcomes,
    held_out: demand.OfferOutcomes,
    centres: np.ndarray,
) -> pa.Array:
    booking_probs = demand.DemandPosterior(training, prior, centres).chances()
    best_indices = (demand.PRICE_FACTOR_GRID * booking_probs).argmax(axis=1)
    eval_factors = np.append(1.0, held_out.factors)
    eval_probs = np.array(
        [
            np.interp(eval_factors, demand.PRICE_FACTOR_GRID, curve)
            for curve in booking_probs
        ]
    )
    fields = {
        "best_factor": pa.array(
            demand.PRICE_FACTOR_GRID[best_indices],
            mask=(best_indices == 0)
            | (best_indices == len(demand.PRICE_FACTOR_GRID) - 1),
        ),
        "list_price_chance": eval_probs[:, 0],
        "advised_chance": booking_probs[np.arange(len(best_indices)), best_indices],
        "predicted_bookings": (held_out.offers * eval_probs[:, 1:]).sum(axis=1),
    }
    return pa.record_batch(fields).to_struct_array()


def _iter_outcome_batches(*offers: pa.Array, centres: pa.Array) -> Iterator[tuple]:
    """For each batch of listings, yield the outcomes from each column of ``offers``, followed by the centres."""
    for start in range(0, len(centres), _LISTING_BATCH_SIZE):
        batch_slice = slice(start, start + _LISTING_BATCH_SIZE)
        yield *(_to_outcomes(column[batch_slice]) for column in offers), centres[
            batch_slice
        ].to_numpy(zero_copy_only=False)


def _to_outcomes(offers: pa.Array) -> demand.OfferOutcomes:
    entries = offers.flatten()
    listing_indices = np.repeat(np.arange(len(offers)), np.diff(offers.offsets))
    factors, factor_indices = np.unique(entries.field("factor"), return_inverse=True)
    counts = np.zeros((2, len(offers), len(factors)))
    counts[:, listing_indices, factor_indices] = (
        entries.field("offers").to_numpy(),
        entries.field("taken").to_numpy(),
    )
    return demand.OfferOutcomes(factors, *counts)
