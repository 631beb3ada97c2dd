"""Base classes and shared helpers for streaming jobs."""

from __future__ import annotations

from abc import ABC, abstractmethod
from typing import ClassVar

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, isnull
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from staylens.changes.merge import get_latest_records, recency_struct
from staylens.plans.market import Market
from staylens.sources.feeds import replay_feed
from staylens.sources.scratch import materialize, scratch_scope
from staylens.streaming.outputs import KeyedTable


class StreamJob(ABC):
    """A streaming query that stores its checkpoint and outputs in ``folder``."""

    # Name of the input feed.
    feed: ClassVar[str]

    def __init__(self, spark: SparkSession, folder: str):
        self.spark, self.folder = spark, folder

    def start(self, stream: DataFrame, interval: str | None = None) -> StreamingQuery:
        """Start or resume the job. Without a trigger ``interval``, process the available data and stop."""
        writer = self._writer(stream).option(
            "checkpointLocation", f"{self.folder}/checkpoint"
        )
        trigger = {"processingTime": interval} if interval else {"availableNow": True}
        return writer.trigger(**trigger).start()

    def backfill(self, market: Market, batches: int = 3) -> DataFrame:
        """Replay the market's stored feed through the job, and return the job's output."""
        replay_feed(market.raw(self.feed), self.feed, self.start, batches)
        return self.read()

    @abstractmethod
    def read(self) -> DataFrame:
        """Return the job's output as of the last committed batch."""

    @abstractmethod
    def _writer(self, stream: DataFrame) -> DataStreamWriter:
        """Build the streaming query and configure its sink."""


class MicroBatchJob(StreamJob):
    """A job that processes each micro-batch as a static DataFrame, so hot keys can be detected and redistributed."""

    @abstractmethod
    def process(self, batch_df: DataFrame, batch_id: int) -> None:
        """Process one micro-batch. Must be idempotent when retried after a failure at any point."""

    def _writer(self, stream: DataFrame) -> DataStreamWriter:
        def process_batch(batch_df: DataFrame, batch_id: int) -> None:
            with scratch_scope():
                self.process(batch_df, batch_id)

        return stream.writeStream.foreachBatch(process_batch)


def upsert_latest(
    table: KeyedTable, updates: DataFrame, batch_id: int
) -> tuple[DataFrame, DataFrame]:
    """Upsert the latest update per key, skipping stale ones. Return the upserted rows and the rows they replace."""
    latest = materialize(get_latest_records(updates.select(*table.columns), table.keys))
    existing = materialize(table.read(before=batch_id, matching=latest))
    joined = latest.join(
        existing.select(*table.keys, recency_struct().alias("_stored")),
        table.keys,
        "left",
    )
    upserted = table.write(
        joined.filter(isnull("_stored") | (recency_struct() > col("_stored"))), batch_id
    )
    return upserted, existing.join(upserted, table.keys, "left_semi")
