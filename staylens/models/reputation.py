"""Listing reputation metrics computed from the guest-listing review graph."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, expr, lit

from staylens import rules
from staylens.operators.bipartite import BipartiteSide, solve_bipartite
from staylens.operators.rows import filter_not_null
from staylens.sources.scratch import materialize

_EDGE_KEYS = ("listing_id", "reviewer_id")


def compute_listing_pagerank(
    reviews: DataFrame, damping: float = 0.85, tolerance: float = 5e-4
) -> DataFrame:
    """Compute each listing's PageRank in the guest-listing graph, scaled to a mean of 1 over all nodes.

    Every rank is within the relative ``tolerance`` of its converged value. Expressed as rank per edge,
    PageRank on an undirected graph is a symmetric linear system, which can be solved in far fewer
    iterations than the power method needs.
    """
    pairs = materialize(
        filter_not_null(reviews, *_EDGE_KEYS).select(*_EDGE_KEYS).distinct()
    )
    listing_side, guest_side = (
        BipartiteSide(key, count("*"), lit(1 - damping)) for key in _EDGE_KEYS
    )
    edges = pairs.withColumn("weight", lit(damping))
    rank_per_edge = solve_bipartite(
        edges, listing_side, guest_side, allowance=tolerance * (1 - damping)
    )
    degrees = pairs.groupBy("listing_id").agg(count("*").alias("guests"))
    return degrees.join(rank_per_edge, "listing_id").selectExpr(
        *degrees.columns, "guests * value AS guest_rank"
    )


def compute_bias_adjusted_ratings(
    reviews: DataFrame, shrinkage: float = 5.0, tolerance: float = 5e-5
) -> DataFrame:
    """Compute each listing's rating, adjusted for reviewer bias and low review counts.

    A rating is modelled as the global mean plus a listing effect plus a guest effect, fitted by least
    squares with the ridge penalty ``shrinkage``. Results are within ``tolerance`` stars of the optimum.
    """
    rating = col("review_scores_rating")
    rated = filter_not_null(reviews, *_EDGE_KEYS).filter(
        rating.between(rules.MIN_STARS, rules.MAX_STARS)
    )
    pairs = materialize(
        rated.groupBy(*_EDGE_KEYS).agg(
            count("*").alias("reviews"), F.sum(rating).alias("stars")
        )
    )
    mean = lit(pairs.selectExpr("sum(stars) / sum(reviews)").first()[0])
    edges = pairs.withColumns(
        {
            "weight": col("reviews").cast("double"),
            "surplus": col("stars") - mean * col("reviews"),
        }
    )
    # Solve for the negated guest effect, so a higher value means a harsher reviewer.
    diagonal = F.sum("weight") + shrinkage
    listing_side = BipartiteSide("listing_id", diagonal, F.sum("surplus"))
    guest_side = BipartiteSide("reviewer_id", diagonal, -F.sum("surplus"))
    effects = solve_bipartite(
        edges, listing_side, guest_side, allowance=tolerance * shrinkage
    )
    ratings = pairs.groupBy("listing_id").agg(
        F.sum("reviews").alias("rated_reviews"),
        expr("sum(stars) / sum(reviews) AS raw_rating"),
    )
    return ratings.join(effects, "listing_id").select(
        *ratings.columns, (mean + col("value")).alias("adjusted_rating")
    )
