"""Shortlists and benchmarks that rank and compare listings and hosts.

Ranks and medians are computed from counts per distinct value, to avoid sorting a neighbourhood in a single task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    count,
    count_distinct,
    desc,
    expr,
    lit,
    min_by,
    when,
)

from staylens import rules
from staylens.functions.scoring import percent
from staylens.operators.ordered import OrderedGroups
from staylens.operators.rows import filter_not_null
from staylens.operators.skew import join_lookup
from staylens.operators.skyline import skyline
from staylens.reports.dashboard import count_high_potential
from staylens.sources.scratch import materialize

_PEER_GROUP_KEYS = ["neighbourhood_cleansed", "room_type"]


def strong_buy_shortlist(
    scored: DataFrame, top_percent: int = rules.STRONG_BUY_PERCENT
) -> DataFrame:
    """Return the ``top_percent`` of listings by score, including ties, with market and neighbourhood ranks."""
    columns = [
        "id",
        "neighbourhood_cleansed",
        "investment_score",
        "estimated_monthly_revenue",
    ]
    listings = materialize(scored.select(*columns))

    # Scores range from 15 to 100 in steps of 5, so this collects at most 18 rows.
    counts = dict(listings.groupBy("investment_score").count().collect())
    higher_counts = {
        score: sum(n for other, n in counts.items() if other > score)
        for score in counts
    }
    market_rank = lit(None).cast("bigint")
    for score, higher_count in higher_counts.items():
        if 100 * higher_count < top_percent * sum(counts.values()):
            market_rank = when(
                col("investment_score") == score, higher_count + 1
            ).otherwise(market_rank)
    shortlist = filter_not_null(
        listings.withColumn("market_rank", market_rank), "market_rank"
    )

    # Ranking within the shortlist is enough, since it includes every higher-scoring listing.
    keys = ["neighbourhood_cleansed", "investment_score"]
    cumulative_count = F.sum("count").over(
        Window.partitionBy(keys[0]).orderBy(desc(keys[1]))
    )
    neighbourhood_rank = (cumulative_count - col("count") + 1).alias(
        "neighbourhood_rank"
    )
    rank_lookup = shortlist.groupBy(*keys).count().select(*keys, neighbourhood_rank)
    ranked = join_lookup(shortlist, rank_lookup, keys, "left")
    return ranked.select(*columns, "market_rank", "neighbourhood_rank")


def peer_benchmark(scored: DataFrame) -> DataFrame:
    """Benchmark each listing's price, occupancy and score against peers with the same room type and neighbourhood."""
    measures = ["price", "occupancy_rate", "investment_score"]
    listings = materialize(
        filter_not_null(scored, "id", *_PEER_GROUP_KEYS).select(
            "id", *_PEER_GROUP_KEYS, *measures
        )
    )
    measure_keys = [*_PEER_GROUP_KEYS, "measure"]
    unpivoted = listings.unpivot(_PEER_GROUP_KEYS, measures, "measure", "value")
    histogram = unpivoted.groupBy(*measure_keys, "value").agg(count("*").alias("equal"))
    cumulative = OrderedGroups(unpivoted, measure_keys, ["value"]).earlier(
        histogram, lower=(F.sum, col("equal"))
    )
    distribution = materialize(cumulative.fillna(0, "lower"))

    def median_sql(measure: str) -> str:
        median_filter = (
            f"measure = '{measure}' AND peers BETWEEN 2 * lower AND 2 * (lower + equal)"
        )
        return f"avg(value) FILTER (WHERE {median_filter})"

    group_sizes = listings.groupBy(*_PEER_GROUP_KEYS).agg(count("*").alias("peers"))
    score_ranks_sql = "struct(int(value), peers - lower - equal + 1)) FILTER (WHERE measure = 'investment_score'"
    group_stats = (
        join_lookup(distribution, group_sizes, _PEER_GROUP_KEYS)
        .groupBy(*_PEER_GROUP_KEYS, "peers")
        .agg(
            expr(median_sql("price")).alias("median_price"),
            expr(median_sql("occupancy_rate")).alias("median_occupancy"),
            expr(f"map_from_entries(collect_list({score_ranks_sql}))").alias(
                "score_ranks"
            ),
        )
    )
    price_ranks = distribution.filter("measure = 'price'").selectExpr(
        *_PEER_GROUP_KEYS, "value AS price", "lower AS cheaper"
    )
    ranked = join_lookup(listings, price_ranks, [*_PEER_GROUP_KEYS, "price"])
    return join_lookup(
        ranked, group_stats, _PEER_GROUP_KEYS, sample_from=listings
    ).select(
        "id",
        "peers",
        "price",
        "median_price",
        percent("cheaper", "peers").alias("cheaper_percent"),
        "occupancy_rate",
        "median_occupancy",
        expr("score_ranks[investment_score] AS score_rank"),
    )


def find_pareto_optimal_listings(scored: DataFrame) -> DataFrame:
    """Return each neighbourhood's Pareto-optimal listings by nightly price, occupancy and rating."""
    measures = ("price", "occupancy_rate", "review_scores_rating")
    valid_listings = filter_not_null(scored, "id", "neighbourhood_cleansed")
    listings = valid_listings.select(
        "id", "neighbourhood_cleansed", *measures, "investment_score"
    )
    return skyline(listings, ["neighbourhood_cleansed"], measures)


def host_portfolios(enriched: DataFrame) -> DataFrame:
    """Summarize each host's portfolio size, quality and share of market revenue."""
    sort_key = expr("if(id IS NULL, NULL, struct(-investment_score, id))")
    hosts = materialize(
        enriched.groupBy("host_id").agg(
            count("*").alias("listings"),
            count_distinct("neighbourhood_cleansed").alias("neighbourhoods"),
            count_high_potential(),
            F.sum("total_review_count").alias("reviews"),
            F.sum("estimated_monthly_revenue").alias("monthly_revenue"),
            avg("occupancy_rate").alias("avg_occupancy"),
            min_by("id", sort_key).alias("best_listing_id"),
        )
    )
    revenue_share = percent(
        "monthly_revenue", hosts.agg(F.sum("monthly_revenue")).scalar()
    )
    return filter_not_null(hosts, "host_id").select(
        *hosts.columns[:-1],
        revenue_share.alias("revenue_share_percent"),
        "best_listing_id",
    )
