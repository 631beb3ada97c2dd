"""A year-ahead forecast of monthly reviews per neighbourhood, as a proxy for seasonal demand.

Most neighbourhoods have too few reviews to estimate their own seasonality. Seasonality and growth are
therefore estimated market-wide, and the market forecast is allocated by each neighbourhood's recent share.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql.functions import expr, lit, posexplode

from staylens.operators.rows import union_all
from staylens.reports.guests import join_reviews_to_neighbourhoods
from staylens.sources.scratch import materialize

_YEAR = 12
# Half-life, in years, of the weights used to estimate seasonality.
_SEASON_HALF_LIFE = 3
# Half-life, in months, of the weights used to estimate a neighbourhood's share.
_SHARE_HALF_LIFE = 24
# Growth is expected to slow, so last year's ratio is damped by this exponent and clipped to these bounds.
_GROWTH_DAMPING = 0.9
_GROWTH_BOUNDS = (0.5, 2.0)
# Pseudocount added to both years' totals, so that a few reviews are not mistaken for a trend.
_GROWTH_PRIOR = 20


def forecast_review_demand(
    listing_locations: DataFrame, reviews: DataFrame
) -> DataFrame:
    """Forecast twelve ``future`` months per neighbourhood, with a ``backtest`` on the last twelve observed."""
    month_no = expr(f"review_year * {_YEAR} + review_month - 1 AS month_no")
    counts = materialize(
        join_reviews_to_neighbourhoods(listing_locations, reviews)
        .groupBy("neighbourhood_name", month_no)
        .count()
    )
    market_counts = dict(counts.groupBy("month_no").sum("count").collect())
    next_month = max(market_counts, default=0) + 1
    phases = {"backtest": next_month - _YEAR, "future": next_month}
    forecasts = union_all(
        _forecast_from(counts, market_counts, start).withColumn("phase", lit(phase))
        for phase, start in phases.items()
    )
    return forecasts.join(
        counts, ["neighbourhood_name", "month_no"], "left"
    ).selectExpr(
        "neighbourhood_name",
        f"make_date(int(month_no div {_YEAR}), month_no % {_YEAR} + 1, 1) AS month_start",
        "phase",
        "if(phase = 'backtest', coalesce(count, 0), NULL) AS actual",
        "forecast",
    )


def forecast_market_demand(history: np.ndarray) -> np.ndarray:
    """Forecast the market's next twelve monthly counts from a history of consecutive months."""
    full_years = len(history) // _YEAR
    if not full_years:
        return np.full(_YEAR, history.mean() if len(history) else 0.0)
    by_year = np.pad(
        history, (-len(history) % _YEAR, 0), constant_values=np.nan
    ).reshape(-1, _YEAR)
    totals = by_year[-full_years:].sum(axis=1)
    weights = 0.5 ** (np.arange(len(by_year))[::-1] / _SEASON_HALF_LIFE)
    # Impute the oldest year's missing months from the full years' seasonal profile, scaled to that year's level.
    profile = by_year[-full_years:].sum(axis=0) + 1
    oldest = by_year[0]
    oldest[np.isnan(oldest)] = (
        profile[np.isnan(oldest)] * np.nansum(oldest) / profile[~np.isnan(oldest)].sum()
    )
    seasonality = weights @ by_year + 1
    growth = (
        (totals[-1] + _GROWTH_PRIOR) / (totals[-2] + _GROWTH_PRIOR)
        if full_years > 1
        else 1.0
    )
    return (
        totals[-1]
        * np.clip(growth**_GROWTH_DAMPING, *_GROWTH_BOUNDS)
        * seasonality
        / seasonality.sum()
    )


def _forecast_from(
    counts: DataFrame, market_counts: dict[int, int], start: int
) -> DataFrame:
    """Forecast the twelve months beginning at ``start``, using only earlier months."""
    months = np.arange(min(market_counts, default=start), start)
    history = np.array([market_counts.get(month, 0) for month in months], dtype=float)
    market_weight = history @ 0.5 ** ((start - months) / _SHARE_HALF_LIFE)
    forecast_per_weight = (
        forecast_market_demand(history) / market_weight
        if market_weight
        else np.zeros(_YEAR)
    )
    decayed_count_sql = f"sum(if(month_no < {start}, count * pow(0.5, ({start} - month_no) / {_SHARE_HALF_LIFE}), 0))"
    return (
        counts.groupBy("neighbourhood_name")
        .agg(expr(decayed_count_sql).alias("weight"))
        .select("*", posexplode(lit(forecast_per_weight.tolist())))
        .selectExpr(
            "neighbourhood_name",
            f"{start} + pos AS month_no",
            "weight * col AS forecast",
        )
    )
