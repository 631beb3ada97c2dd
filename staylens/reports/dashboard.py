"""Metrics for the investment dashboard. Every report takes scored listings."""

from __future__ import annotations

from itertools import combinations, product

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    count,
    count_distinct,
    count_if,
    expr,
    floor,
    grouping,
    grouping_id,
    lit,
    struct,
    try_divide,
    when,
    xxhash64,
)

from staylens import rules
from staylens.functions import scoring
from staylens.functions.parsing import finite_or_null
from staylens.operators.rows import filter_not_null, top_n_per_key, with_totals
from staylens.operators.skew import join_lookup
from staylens.sources.scratch import materialize
from staylens.warehouse.dimensions import dim_investment_grade

CORRELATED_METRICS = (
    "accommodates",
    "availability_365",
    "estimated_monthly_revenue",
    "investment_score",
    "occupancy_rate",
    "price",
    "review_scores_rating",
    "total_review_count",
)


def count_high_potential() -> Column:
    """Return an aggregate that counts high-potential listings, aliased ``high_potential``."""
    return count_if(scoring.is_high_potential(col("investment_score"))).alias(
        "high_potential"
    )


def dashboard_kpis(scored: DataFrame, target: float = rules.TARGET_SCORE) -> DataFrame:
    """Return one row with the four KPIs, the mean score and its gap to the target."""
    return scored.agg(
        count("*").alias("total_properties"),
        avg("price").alias("avg_daily_rate"),
        avg("occupancy_rate").alias("avg_occupancy"),
        count_high_potential(),
        avg("investment_score").alias("avg_score"),
    ).withColumn("gap_to_target", col("avg_score") - target)


def price_occupancy_grid(
    scored: DataFrame, price_step: int = 500, occupancy_step: int = 10
) -> DataFrame:
    """Count listings per price and occupancy bin, omitting empty bins."""
    scaled_price = col("price") / price_step
    # floor() returns a 64-bit integer, and doubles that would overflow it are already whole numbers.
    price_bin = when(F.abs(scaled_price) < 2**53, floor(scaled_price)).otherwise(
        scaled_price
    )
    return scored.groupBy(
        (price_bin * price_step).alias("price_from"),
        expr(
            f"int(floor(occupancy_rate / {occupancy_step}) * {occupancy_step}) AS occupancy_from"
        ),
    ).agg(count("*").alias("listings"))


def scatter_sample(scored: DataFrame, per_grade: int = 100, seed: int = 0) -> DataFrame:
    """Return a stratified sample of up to ``per_grade`` listings per grade, with sampling weights.

    Rows are selected by a hash of the id, so the sample is deterministic and changes little between loads.
    """
    grade = scoring.grade_id(col("investment_score")).alias("grade_id")
    graded = materialize(
        filter_not_null(scored, "id").select("id", grade, "price", "occupancy_rate")
    )
    weights = graded.groupBy("grade_id").agg(
        expr(f"greatest(count(*) / {per_grade}, 1) AS weight")
    )
    sampled = top_n_per_key(
        graded, ["grade_id"], [xxhash64("id", lit(seed)), "id"], per_grade, "draw"
    )
    return sampled.join(weights, "grade_id").select(*graded.columns, "weight")


def grade_distribution(scored: DataFrame) -> DataFrame:
    """Return the count and share of listings per grade, including empty grades."""
    counts = scored.groupBy(
        scoring.grade_id(col("investment_score")).alias("grade_id")
    ).count()
    grades = dim_investment_grade(scored.sparkSession)
    grade_counts = grades.join(counts, "grade_id", "left").withColumn(
        "listings", coalesce("count", lit(0))
    )
    return with_totals(grade_counts, market=F.sum("listings")).select(
        *grades.columns,
        "listings",
        scoring.percent("listings", "market").alias("share_percent"),
    )


def neighbourhood_vs_market(scored: DataFrame) -> DataFrame:
    """Return each neighbourhood's mean revenue and ROI, with their percentage difference from the market mean."""
    revenue = col("estimated_monthly_revenue")
    means = materialize(
        scored.rollup("neighbourhood_cleansed").agg(
            grouping_id().alias("level"),
            count("*").alias("listings"),
            avg(revenue).alias("avg_monthly_revenue"),
            avg(scoring.projected_roi(revenue, col("price"))).alias("avg_roi"),
        )
    )
    market = (
        means.filter("level = 1")
        .select(struct("avg_monthly_revenue", "avg_roi"))
        .scalar()
    )
    return filter_not_null(means, "neighbourhood_cleansed").select(
        col("neighbourhood_cleansed").alias("neighbourhood_name"),
        "listings",
        "avg_monthly_revenue",
        "avg_roi",
        scoring.percent_above("avg_monthly_revenue", market.avg_monthly_revenue).alias(
            "revenue_above_market"
        ),
        scoring.percent_above("avg_roi", market.avg_roi).alias("roi_above_market"),
    )


def price_sweet_spot(
    scored: DataFrame,
    min_price: float = rules.SWEET_SPOT_LOW,
    max_price: float = rules.SWEET_SPOT_HIGH,
) -> DataFrame:
    """Compare occupancy below, inside and above a price band. Both bounds are inclusive."""
    price = col("price")
    band = (
        when(price < min_price, "below")
        .when(price <= max_price, "inside")
        .otherwise("above")
    )
    return scored.groupBy(band.alias("band")).agg(
        count("*").alias("listings"),
        avg("occupancy_rate").alias("avg_occupancy"),
        count_if(col("occupancy_rate") >= rules.HIGH_OCCUPANCY_RATE).alias(
            "well_occupied"
        ),
    )


def property_type_comparison(scored: DataFrame) -> DataFrame:
    """Return mean revenue per room category and its ratio to the private room mean."""
    categories = (
        filter_not_null(scored, "room_type")
        .groupBy(scoring.room_category(col("room_type")).alias("category"))
        .agg(
            count("*").alias("listings"),
            avg("estimated_monthly_revenue").alias("avg_monthly_revenue"),
        )
    )
    private_revenue = when(
        col("category") == rules.ROOM_CATEGORIES["private"], col("avg_monthly_revenue")
    )
    return with_totals(categories, private=F.max(private_revenue)).select(
        *categories.columns,
        try_divide("avg_monthly_revenue", "private").alias("ratio_to_private_room"),
    )


def market_cube(scored: DataFrame, neighbourhoods: DataFrame) -> DataFrame:
    """Aggregate dashboard metrics over all twelve grouping sets of location, room category and price segment."""
    listings = scored.select(
        col("neighbourhood_cleansed").alias("neighbourhood_name"),
        scoring.room_category(col("room_type")).alias("category"),
        scoring.price_segment(col("price")).alias("price_segment"),
        "host_id",
        "investment_score",
        "price",
        "occupancy_rate",
        "estimated_monthly_revenue",
    )
    areas = neighbourhoods.select("neighbourhood_name", "area")
    dimensions = ["area", "neighbourhood_name", "category", "price_segment"]
    levels = product(
        [[], ["area"], ["area", "neighbourhood_name"]],
        [[], ["category"]],
        [[], ["price_segment"]],
    )
    grouping_columns = {
        "place_level": when(grouping("area") == 1, "market")
        .when(grouping("neighbourhood_name") == 1, "area")
        .otherwise("neighbourhood"),
        "by_category": grouping("category") == 0,
        "by_segment": grouping("price_segment") == 0,
    }
    cube = (
        join_lookup(listings, areas, ["neighbourhood_name"], "left")
        .groupingSets(
            [place + category + segment for place, category, segment in levels],
            *dimensions,
        )
        .agg(
            *(column.alias(name) for name, column in grouping_columns.items()),
            count("*").alias("listings"),
            count_distinct("host_id").alias("hosts"),
            count_high_potential(),
            avg("price").alias("avg_price"),
            avg("occupancy_rate").alias("avg_occupancy"),
            avg("estimated_monthly_revenue").alias("avg_monthly_revenue"),
        )
    )
    return cube.select(
        *grouping_columns,
        *(name for name in cube.columns if name not in grouping_columns),
    )


def metric_correlations(
    enriched: DataFrame, metrics: tuple[str, ...] = CORRELATED_METRICS
) -> DataFrame:
    """Compute the Pearson correlation for each pair of metrics, over listings where both are finite."""
    metric_pairs = list(combinations(metrics, 2))
    values = enriched.select(
        *(finite_or_null(col(name).cast("double")).alias(name) for name in metrics)
    )
    stack_args = ", ".join(f"'{a}', '{b}', {a}, {b}" for a, b in metric_pairs)
    # corr() fails on a constant column, and floating-point error can leave its variance just above 0.
    pair_stats = (
        values.selectExpr(
            f"stack({len(metric_pairs)}, {stack_args}) AS (metric_a, metric_b, a, b)"
        )
        .filter("a IS NOT NULL AND b IS NOT NULL")
        .groupBy("metric_a", "metric_b")
        .agg(
            count("*").alias("listings"),
            expr("min(a) < max(a) AND min(b) < max(b) AS both_vary"),
            expr(
                "try_divide(covar_pop(a, b), stddev_pop(a) * stddev_pop(b)) AS pearson"
            ),
        )
    )
    pairs_sql = ", ".join(f"('{a}', '{b}')" for a, b in metric_pairs)
    all_pairs = enriched.sparkSession.sql(
        f"VALUES {pairs_sql} AS pairs (metric_a, metric_b)"
    )
    return all_pairs.join(pair_stats, all_pairs.columns, "left").selectExpr(
        *all_pairs.columns,
        "coalesce(listings, 0) AS listings",
        "if(both_vary, nanvl(pearson / greatest(abs(pearson), 1), NULL), NULL) AS correlation",
    )
