"""Regression on listing features, with location effects estimated from aggregated residuals."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector
from pyspark.ml.regression import LinearRegression
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    exp,
    expr,
    isnotnull,
    lit,
    ln,
    pmod,
    when,
    xxhash64,
)

from staylens.functions.geo import has_valid_coordinates
from staylens.operators.skew import join_lookup
from staylens.sources.scratch import materialize

_RIDGE = 1e-3
_HOLDOUT_MODULUS = 5
_DISTRICT_DEGREES = 0.05
_STREET_DEGREES = 0.005
# Location levels from coarse to fine, with the prior weight that each gives to its parent level.
_LOCATION_PRIOR_WEIGHTS = {"district": 3, "neighbourhood": 2, "street": 20}


def is_held_out(*key_cols: str) -> Column:
    """Flag a deterministic 20% of ids as the holdout set, excluded from training and used for evaluation."""
    return pmod(xxhash64(*key_cols), lit(_HOLDOUT_MODULUS)) == 0


def clamp(value: Column, low: float, high: float) -> Column:
    """Clamp a value to ``[low, high]``, preserving nulls."""
    return (
        when(value < low, float(low)).when(value > high, float(high)).otherwise(value)
    )


def logistic(log_odds: Column) -> Column:
    """Convert log-odds to a probability."""
    return 1 / (1 + exp(-log_odds))


def smoothed_log_odds(successes: Column, trials: Column) -> Column:
    """Return the log-odds of a success rate, with Laplace smoothing to keep the result finite."""
    return ln((successes + 1) / (trials - successes + 1))


@dataclass(frozen=True)
class LinearModel:
    """A weighted sum of feature columns, interpreted as log-odds for binary labels."""

    intercept: float
    weights: Mapping[str, float]
    binary: bool = False

    def prediction(self, *offset_cols: str) -> Column:
        """Return the predicted label or probability, adding ``offset_cols`` to the linear predictor."""
        terms = (f"{weight}D * {name}" for name, weight in self.weights.items())
        linear_predictor = expr(
            " + ".join([f"{self.intercept}D", *terms, *offset_cols])
        )
        return logistic(linear_predictor) if self.binary else linear_predictor


def fit_linear(
    df: DataFrame,
    label_col: str,
    feature_cols: Sequence[str],
    binary: bool = False,
    weight: Column | None = None,
) -> LinearModel:
    """Fit ridge regression, or logistic regression if ``binary``, on rows with a non-null label."""
    train_df = df.filter(isnotnull(label_col)).select(
        col(label_col).cast("double").alias("label"),
        array_to_vector(array(*feature_cols).cast("array<double>")).alias("features"),
        (lit(1.0) if weight is None else weight).alias("weight"),
    )
    if train_df.isEmpty():
        return LinearModel(0.0, dict.fromkeys(feature_cols, 0.0), binary)
    if binary:
        estimator = LogisticRegression(
            family="binomial", tol=1e-4, regParam=_RIDGE, weightCol="weight"
        )
    else:
        estimator = LinearRegression(
            solver="normal", regParam=_RIDGE, weightCol="weight"
        )
    model = estimator.fit(train_df)
    # Clamp the intercept, which is infinite when the training data has only one class.
    intercept = max(-30.0, min(30.0, model.intercept)) if binary else model.intercept
    return LinearModel(
        intercept,
        dict(zip(feature_cols, model.coefficients.toArray().tolist())),
        binary,
    )


def predict_with_location_effects(
    listings: DataFrame,
    label: Column,
    features: Mapping[str, Column],
    keep_cols: Sequence[str],
    binary: bool = False,
) -> DataFrame:
    """Train on non-null labels and return ``keep_cols`` and a ``prediction`` for every listing.

    A linear model is fitted on ``features``. Its residuals are averaged by location and added back
    as an offset.
    """

    def grid_cell_id(degrees: float) -> Column:
        cell_id = expr(
            f"floor(latitude / {degrees}) * 1000000 + floor(longitude / {degrees})"
        )
        return when(has_valid_coordinates(), cell_id)

    location_cols = {
        "district": grid_cell_id(_DISTRICT_DEGREES),
        "neighbourhood": col("neighbourhood_cleansed"),
        "street": grid_cell_id(_STREET_DEGREES),
    }
    derived_cols = {"label": label.cast("double"), **location_cols, **features}
    features_df = materialize(
        listings.withColumns(derived_cols).select(*keep_cols, *derived_cols)
    )
    model = fit_linear(features_df, "label", list(features), binary)
    fitted = model.prediction()
    # Dividing a probability residual by the slope of the logistic curve converts it to the log-odds scale.
    weight = when(isnotnull("label"), fitted * (1 - fitted) if binary else 1.0)
    residuals = features_df.withColumns(
        {"miss": col("label") - fitted, "weight": weight}
    ).fillna(0, ["miss", "weight"])
    return _with_location_effect(residuals).select(
        *keep_cols, model.prediction("place_effect").alias("prediction")
    )


def _with_location_effect(residuals: DataFrame) -> DataFrame:
    """Add the leave-one-out mean residual by location, shrinking each level towards its parent.

    Excluding a row's own residual stops a mispriced listing from biasing its own fair price. A
    location that is null or has no other rows falls back to the effect of the parent level.
    """
    result = residuals.withColumn("place_effect", lit(0.0))
    for level, prior in _LOCATION_PRIOR_WEIGHTS.items():
        totals = residuals.groupBy(level).agg(
            F.sum("miss").alias("misses"), F.sum("weight").alias("weights")
        )
        level_effect = expr(
            f"(misses - miss + {prior} * place_effect) / (weights - weight + {prior})"
        )
        joined = join_lookup(result, totals, [level], "left", sample_from=residuals)
        result = joined.withColumn(
            "place_effect", coalesce(level_effect, "place_effect")
        ).drop("misses", "weights")
    return result
