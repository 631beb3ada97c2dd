"""Streaming deduplication and aggregation of reviews."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import min_by, struct
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from staylens.operators.rows import filter_not_null
from staylens.plans.cleaning import parse_reviews
from staylens.schemas import SOURCE_ROW
from staylens.session import default_settings
from staylens.streaming.job import MicroBatchJob
from staylens.streaming.outputs import KeyedTable

# Deduplication state retains every review id indefinitely, so it would not fit in the executor heap.
_ROCKSDB_STATE_CONF = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}


def deduplicate_stream(stream: DataFrame, key: str) -> DataFrame:
    """Deduplicate a stream, emitting only the first row per key. Use with ``update`` output mode.

    ``dropDuplicates`` alone would keep an arbitrary row among duplicates in the same batch. Each batch is
    therefore first aggregated to one row per key, which also combines hot-key duplicates before the shuffle.
    """
    agg_exprs = [
        min_by(name, SOURCE_ROW).alias(name) for name in stream.columns if name != key
    ]
    earliest = stream.groupBy(key).agg(*agg_exprs)
    # One task cannot hold the state of both operators. Wrapping the key in a struct forces a shuffle between them.
    return (
        earliest.withColumn("_key", struct(key)).dropDuplicates(["_key"]).drop("_key")
    )


class ReviewStats(MicroBatchJob):
    """Incrementally maintains each listing's review count, mean rating and date range, ignoring duplicates."""

    feed = "reviews"

    def __init__(self, spark: SparkSession, folder: str):
        super().__init__(spark, folder)
        self._stats = KeyedTable(
            spark,
            f"{folder}/review_stats",
            ["listing_id"],
            "listing_id BIGINT, reviews BIGINT, stars DOUBLE, rated BIGINT, first_review DATE, last_review DATE",
        )

    def start(self, stream: DataFrame, interval: str | None = None) -> StreamingQuery:
        with default_settings(self.spark, _ROCKSDB_STATE_CONF):
            return super().start(stream, interval)

    def process(self, batch_df: DataFrame, batch_id: int) -> None:
        increments = filter_not_null(batch_df, "listing_id").selectExpr(
            "listing_id",
            "1 AS reviews",
            "review_scores_rating AS stars",
            "int(review_scores_rating IS NOT NULL) AS rated",
            "date AS first_review",
            "date AS last_review",
        )
        self._stats.accumulate(
            increments, batch_id, first_review=F.min, last_review=F.max
        )

    def read(self) -> DataFrame:
        return self._stats.read().selectExpr(
            "listing_id",
            "reviews AS total_review_count",
            "try_divide(stars, rated) AS avg_review_rating_from_reviews",
            "first_review",
            "last_review",
        )

    def _writer(self, stream: DataFrame) -> DataStreamWriter:
        reviews = parse_reviews(stream).select(
            "id", SOURCE_ROW, "listing_id", "date", "review_scores_rating"
        )
        return super()._writer(deduplicate_stream(reviews, "id")).outputMode("update")
