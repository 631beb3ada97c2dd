"""Market segmentation using k-means instead of fixed price bands."""

from __future__ import annotations

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array,
    avg,
    broadcast,
    col,
    desc,
    expr,
    lit,
    sqrt,
    when,
)

from staylens import rules
from staylens.operators.rows import filter_not_null
from staylens.sources.scratch import materialize

FEATURES = ("price", "occupancy_rate", "review_scores_rating", "availability_365")
# Training stops when every centroid moves less than this many standard deviations.
_CONVERGENCE_TOLERANCE = 0.005


def segment_listings(
    scored_df: DataFrame, num_segments: int = 6, seed: int = 1
) -> DataFrame:
    """Return each rated listing's 1-based ``segment`` and its ``distance`` to the segment centroid.

    Distances are computed on the four standardised features; constant features contribute nothing.
    """
    has_valid_rating = col("review_scores_rating").between(
        rules.MIN_STARS, rules.MAX_STARS
    )
    listings = materialize(
        filter_not_null(scored_df, "id", *FEATURES)
        .filter(has_valid_rating)
        .select("id", *FEATURES)
    )
    stat_exprs = (
        f"struct(avg({n}), if(min({n}) < max({n}), stddev_pop({n}), 0))"
        for n in FEATURES
    )
    feature_stats = dict(zip(FEATURES, listings.selectExpr(*stat_exprs).first()))
    if not any(stddev for _, stddev in feature_stats.values()):
        return listings.selectExpr("id", "1 AS segment", "0D AS distance")
    scaled_cols = {
        name: (col(name) - mean) / stddev if stddev else lit(0.0)
        for name, (mean, stddev) in feature_stats.items()
    }
    points = listings.withColumns(scaled_cols).withColumn(
        "features", array_to_vector(array(*FEATURES))
    )
    model = KMeans(
        k=num_segments,
        seed=seed,
        tol=_CONVERGENCE_TOLERANCE,
        maxIter=200,
        predictionCol="segment",
    ).fit(points)
    assignments = model.transform(points).drop("features")
    for empty_cluster_id in (
        cluster_id
        for cluster_id, size in enumerate(model.summary.clusterSizes)
        if not size
    ):
        assignments = _reseed_empty_cluster(assignments, empty_cluster_id)
    return _with_distance(assignments).selectExpr(
        "id", "segment + 1 AS segment", "distance"
    )


def _with_distance(assignments: DataFrame) -> DataFrame:
    """Add the ``distance`` to the centroid and a ``varied`` flag for segments with multiple distinct points."""
    has_variance = expr(
        " OR ".join(f"min({name}) < max({name})" for name in FEATURES)
    ).alias("varied")
    centroids = assignments.groupBy("segment").agg(
        has_variance, *(avg(name).alias(f"mean_{name}") for name in FEATURES)
    )
    distance = sqrt(
        expr(" + ".join(f"pow({name} - mean_{name}, 2)" for name in FEATURES))
    )
    # Safe to broadcast: there is one centroid per segment, regardless of market size.
    return assignments.join(broadcast(centroids), "segment").withColumn(
        "distance", distance
    )


def _reseed_empty_cluster(assignments: DataFrame, empty_cluster_id: int) -> DataFrame:
    """Reassign the point farthest from its centroid, and its exact duplicates, to an empty cluster."""
    farthest = (
        _with_distance(assignments)
        .filter("varied")
        .orderBy(desc("distance"), "id")
        .first()
    )
    if farthest is None:
        return assignments
    matches_farthest = array(*FEATURES) == lit([farthest[name] for name in FEATURES])
    return assignments.withColumn(
        "segment", when(matches_farthest, empty_cluster_id).otherwise(col("segment"))
    )
