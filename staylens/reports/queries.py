"""Entry points that run each report on the raw tables of the market stored in ``data_dir``."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from staylens.plans.market import Market
from staylens.reports import dashboard, estimates, guests, nights, rankings, summary


def etl_completion_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the row counts, market means, score bands and review date range of a load."""
    return summary.completion_report(Market(spark, data_dir))


def top_neighbourhoods(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the five neighbourhoods with the highest mean monthly revenue."""
    return summary.top_neighbourhoods(Market(spark, data_dir).scored)


def dashboard_kpis(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the dashboard's KPIs and score gauge values."""
    return dashboard.dashboard_kpis(Market(spark, data_dir).scored)


def price_occupancy_grid(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count listings per bin of the price vs. occupancy plot."""
    return dashboard.price_occupancy_grid(Market(spark, data_dir).scored)


def scatter_sample(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a deterministic, weighted sample stratified by grade for the price vs. occupancy plot."""
    return dashboard.scatter_sample(Market(spark, data_dir).scored)


def grade_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the count and share of listings per investment grade."""
    return dashboard.grade_distribution(Market(spark, data_dir).scored)


def neighbourhood_vs_market(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each neighbourhood's revenue and ROI with the market mean."""
    return dashboard.neighbourhood_vs_market(Market(spark, data_dir).scored)


def price_sweet_spot(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare occupancy below, inside and above the nightly price band of 1500 to 3000."""
    return dashboard.price_sweet_spot(Market(spark, data_dir).scored)


def property_type_comparison(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return mean revenue per room category and its ratio to the private room mean."""
    return dashboard.property_type_comparison(Market(spark, data_dir).scored)


def market_cube(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate dashboard metrics for every drill-down by location, room category and price segment."""
    market = Market(spark, data_dir)
    return dashboard.market_cube(market.scored, market.raw("neighbourhoods"))


def metric_correlations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute pairwise Pearson correlations between listing metrics."""
    return dashboard.metric_correlations(Market(spark, data_dir).enriched)


def strong_buy_shortlist(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 15 percent of listings by score, with their market and neighbourhood ranks."""
    return rankings.strong_buy_shortlist(Market(spark, data_dir).scored)


def peer_benchmark(spark: SparkSession, data_dir: str) -> DataFrame:
    """Benchmark each listing against those with the same room type and neighbourhood."""
    return rankings.peer_benchmark(Market(spark, data_dir).scored)


def unbeaten_listings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each neighbourhood's Pareto-optimal listings by price, occupancy and rating."""
    return rankings.find_pareto_optimal_listings(Market(spark, data_dir).scored)


def host_portfolios(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize each host's portfolio and share of market revenue."""
    return rankings.host_portfolios(Market(spark, data_dir).enriched)


def seasonality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return occupancy and revenue by month of year."""
    market = Market(spark, data_dir)
    return nights.seasonality(market.listings, market.calendar)


def weekend_holiday_premium(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each neighbourhood's occupancy and price on weekdays, weekends and holidays."""
    market = Market(spark, data_dir)
    return nights.weekend_holiday_premium(
        market.places, market.calendar, market.raw("holidays")
    )


def rolling_neighbourhood_occupancy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return daily occupancy per neighbourhood, with rolling 7-day and 30-day rates."""
    market = Market(spark, data_dir)
    return nights.rolling_neighbourhood_occupancy(market.places, market.calendar)


def occupied_stretches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return runs of consecutive occupied nights, to help distinguish guest stays from long owner blocks."""
    return nights.occupied_stretches(Market(spark, data_dir).calendar)


def review_growth(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return quarterly review activity per neighbourhood, with year-over-year growth."""
    market = Market(spark, data_dir)
    return guests.review_growth(market.places, market.reviews)


def reviewer_cohorts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute quarterly reviewer retention, with cohorts defined by the quarter of the first review."""
    return guests.reviewer_cohorts(Market(spark, data_dir).reviews)


def approx_price_cap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate outlier caps for list prices and nightly prices."""
    market = Market(spark, data_dir)
    return estimates.approx_price_cap(
        listings=market.untrimmed_listings, calendar=market.calendar
    )


def approx_nightly_price_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute p10, p50 and p90 nightly prices per neighbourhood and month."""
    market = Market(spark, data_dir)
    return estimates.approx_nightly_price_quantiles(market.places, market.calendar)


def approx_distinct_reviewers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct reviewers per neighbourhood and year, with totals."""
    market = Market(spark, data_dir)
    return estimates.approx_distinct_reviewers(market.places, market.reviews)


def approx_dominant_review_sources(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the heavy-hitter listings and reviewers in the raw reviews."""
    return estimates.approx_dominant_review_sources(
        Market(spark, data_dir).raw("reviews")
    )
