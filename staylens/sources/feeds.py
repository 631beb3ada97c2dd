"""Streaming feeds: read an inbox folder as a stream, or replay a stored feed into one."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, pmod
from pyspark.sql.streaming import StreamingQuery

from staylens.functions.quoting import identifier
from staylens.schemas import FEED_TYPES, SOURCE_ROW
from staylens.sources.files import SharedPath
from staylens.sources.scratch import create_scratch_folder


def read_feed_stream(spark: SparkSession, folder: str, feed_name: str) -> DataFrame:
    """Stream the Parquet files that arrive at or under ``folder``, using the schema of ``feed_name``."""
    schema = ", ".join(
        f"{name} {data_type}" for name, data_type in FEED_TYPES[feed_name].items()
    )
    return (
        spark.readStream.schema(schema)
        .option("recursiveFileLookup", True)
        .parquet(folder)
    )


def arrival_batch(feed_df: DataFrame, num_batches: int) -> Column:
    """Assign each row to one of ``num_batches`` roughly equal batches, numbered from 0 in arrival order.

    A feed without ``src_row`` is unordered, so it is bucketed by a hash of its first column.
    """
    if SOURCE_ROW not in feed_df.columns:
        return pmod(F.hash(identifier(feed_df.columns[0])), lit(num_batches))
    boundaries = feed_df.approxQuantile(
        SOURCE_ROW, [index / num_batches for index in range(1, num_batches)], 0.01
    )
    return sum(
        ((col(SOURCE_ROW) > boundary).cast("int") for boundary in boundaries), lit(0)
    )


def replay_feed(
    feed_df: DataFrame,
    feed_name: str,
    start_query: Callable[[DataFrame], StreamingQuery],
    num_batches: int = 3,
) -> None:
    """Backfill a streaming job by replaying the stored rows of ``feed_df`` in ``num_batches`` batches.

    After each batch lands, ``start_query`` starts the job, which drains the inbox and stops. Every
    batch after the first therefore resumes from the job's checkpoint, as it would under a scheduler.
    """
    spark = feed_df.sparkSession
    folder = create_scratch_folder(spark, "replay")
    staging_path = f"{folder}/waiting"
    inbox_path = f"{folder}/inbox"
    feed_df.withColumn(
        "delivery", arrival_batch(feed_df, num_batches)
    ).write.partitionBy("delivery").parquet(staging_path)
    SharedPath(spark, inbox_path).make_folder()
    stream_df = read_feed_stream(spark, inbox_path, feed_name)
    for batch_id in range(num_batches):
        batch_path = SharedPath(spark, f"{staging_path}/delivery={batch_id}")
        if batch_path.exists():
            batch_path.move_to(SharedPath(spark, f"{inbox_path}/{batch_id}"))
            start_query(stream_df).awaitTermination()
