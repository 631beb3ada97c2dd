"""Summary reports for a load: row counts, market averages and top neighbourhoods."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    coalesce,
    col,
    collect_list,
    concat,
    count,
    count_if,
    desc_nulls_first,
    lit,
    posexplode,
    sort_array,
    struct,
    translate,
)

from staylens import rules
from staylens.functions.rounding import format_metric, round_half_even
from staylens.functions.scoring import grade_id
from staylens.operators.rows import (
    filter_not_null,
    count_rows,
    cross_join_all,
    union_all,
)
from staylens.plans import enrichment
from staylens.plans.market import Market
from staylens.schemas import SOURCE_ROW
from staylens.session import run_concurrently
from staylens.sources.scratch import materialize
from staylens.sources.sinks import sink_text_report

_MEANS = {
    "avg_price": "price",
    "avg_occupancy": "occupancy_rate",
    "avg_monthly_revenue": "estimated_monthly_revenue",
    "avg_score": "investment_score",
    "avg_review_count": "total_review_count",
}


def preview(raw_df: DataFrame, num_rows: int = 5) -> DataFrame:
    """Return the first ``num_rows`` rows of an extract, in file order."""
    return raw_df.orderBy(SOURCE_ROW).limit(num_rows)


def dataset_volumes(**datasets: DataFrame) -> DataFrame:
    """Return a ``(dataset, row_count)`` row for each DataFrame."""
    return union_all(
        df.agg(lit(name).alias("dataset"), count("*").alias("row_count"))
        for name, df in datasets.items()
    )


def market_means(scored: DataFrame) -> DataFrame:
    """Return one row with the listing count and the mean of each measure present in ``scored``."""
    return scored.agg(*_mean_aggregates(scored))


def score_band_counts(scored: DataFrame) -> DataFrame:
    """Return one row with the number of listings in each grade."""
    return scored.agg(*_band_count_aggregates())


def neighbourhood_means(scored: DataFrame) -> DataFrame:
    """Compute mean revenue, price and occupancy per neighbourhood, rounded to 2 decimal places."""
    metric_names = ("avg_monthly_revenue", "avg_price", "avg_occupancy")
    return (
        filter_not_null(scored, "neighbourhood_cleansed")
        .groupBy(col("neighbourhood_cleansed").alias("neighbourhood_name"))
        .agg(
            *(
                round_half_even(avg(_MEANS[name]), 2).alias(name)
                for name in metric_names
            )
        )
    )


def sort_report(
    report_df: DataFrame, metric_col: str, tiebreaker_col: str
) -> DataFrame:
    """Sort by ``metric_col`` descending, nulls first. ``tiebreaker_col`` makes the order deterministic."""
    return report_df.orderBy(desc_nulls_first(metric_col), tiebreaker_col)


def top_neighbourhoods(scored: DataFrame, top_n: int = 5) -> DataFrame:
    """Return the ``top_n`` neighbourhoods by mean revenue, with their 1-based position."""
    means_df = neighbourhood_means(scored)
    sort_keys = [-col("avg_monthly_revenue"), col("neighbourhood_name")]
    top_df = (
        filter_not_null(means_df, "avg_monthly_revenue")
        .orderBy(*sort_keys)
        .limit(top_n)
    )
    ranking = sort_array(collect_list(struct(*sort_keys, struct("*").alias("means"))))
    return top_df.agg(posexplode(ranking)).selectExpr(
        "pos + 1 AS position", "col.means.*"
    )


def best_neighbourhood(scored: DataFrame) -> DataFrame:
    """Return one row with the name of the top neighbourhood by mean revenue, or null if there is none."""
    return top_neighbourhoods(scored, 1).agg(
        F.max("neighbourhood_name").alias("neighbourhood_name")
    )


def run_summary(scored: DataFrame, run_time: datetime) -> DataFrame:
    """Build the six-line run summary as ``(line_no, line)`` rows."""
    # Map each label in the summary file to its value expression.
    values_by_label = {
        "ETL Pipeline completed on ": lit(f"{run_time:%Y-%m-%d %H:%M:%S}"),
        "Total listings processed: ": format_metric(col("listings"), 0),
        "Average price: ": format_metric(col("avg_price"), 0, prefix=rules.CURRENCY),
        "Average occupancy: ": format_metric(col("avg_occupancy"), 1, suffix="%"),
        "Average investment score: ": format_metric(col("avg_score"), 1),
        "Top neighborhood: ": translate("neighbourhood_name", "\r\n", "  "),
    }
    lines = (
        concat(lit(label), coalesce(value, lit("n/a")))
        for label, value in values_by_label.items()
    )
    metrics_df = cross_join_all(market_means(scored), best_neighbourhood(scored))
    return metrics_df.select(posexplode(array(*lines))).selectExpr(
        "pos + 1 AS line_no", "col AS line"
    )


def sink_run_summary(scored: DataFrame, path: str, run_time: datetime) -> DataFrame:
    """Overwrite the summary file, then read it back and return its lines."""
    return sink_text_report(run_summary(scored, run_time), path)


def completion_report(market: Market) -> DataFrame:
    """Return one row with a load's row counts, market means, score band counts and review date range."""
    # Each large table feeds two sets of metrics, so aggregate it once and reuse the result.
    listings, occupancy, review_stats = run_concurrently(
        market.spark,
        lambda: market.listings,
        lambda: materialize(market.occupancy),
        lambda: market.review_stats,
    )
    scored = enrichment.with_score(enrichment.attach_occupancy(listings, occupancy))
    scored = enrichment.attach_review_stats(scored, review_stats)
    raw = market.extracts
    raw_datasets = {
        "raw_listings": raw["listings"],
        "calendar_rows": raw["calendar"],
        "raw_reviews": raw["reviews"],
    }
    report_df = cross_join_all(
        count_rows(**raw_datasets, occupancy_listings=occupancy),
        scored.agg(*_mean_aggregates(scored), *_band_count_aggregates()),
        enrichment.review_date_span(review_stats),
    )
    count_cols = [*raw_datasets, "listings", "reviews", "occupancy_listings"]
    return report_df.select(
        *count_cols, *(name for name in report_df.columns if name not in count_cols)
    )


def _mean_aggregates(scored: DataFrame) -> list[Column]:
    means = (
        avg(measure).alias(name)
        for name, measure in _MEANS.items()
        if measure in scored.columns
    )
    return [count("*").alias("listings"), *means]


def _band_count_aggregates() -> list[Column]:
    grade = grade_id(col("investment_score"))
    return [
        count_if(grade == band.grade_id).alias(band.grade_name.lower())
        for band in rules.GRADES
    ]
