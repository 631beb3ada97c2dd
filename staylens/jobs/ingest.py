"""Incremental ingestion of gzip CSV deliveries into raw tables, loading each file exactly once."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, isnotnull, lit, when

from staylens.operators.rows import union_all
from staylens.schemas import COLUMN_TYPES
from staylens.session import run_concurrently
from staylens.sources.extracts import Delivery
from staylens.sources.scratch import materialize, scratch_scope
from staylens.streaming.outputs import AppendOnlyTable

_FILE_SCHEMA = "file_key STRING, file_id BIGINT"


class DeliveryStore:
    """The raw listings, calendar and reviews in ``location``, with a quarantine table and a log of file outcomes.

    A file is keyed by its path starting at its ``file_id=N`` folder, or else relative to the delivery folder.
    A delivery is committed by its last step, which logs its outcomes. A run that fails earlier leaves no
    visible data, and the next run reuses its delivery id. Concurrent runs are not supported.
    """

    def __init__(self, spark: SparkSession, location: str):
        def make_table(name: str, schema_ddl: str) -> AppendOnlyTable:
            return AppendOnlyTable(
                spark, f"{location}/{name}", f"{_FILE_SCHEMA}, {schema_ddl}"
            )

        self._spark = spark
        self._log = make_table(
            "outcomes",
            "file_path STRING, dataset STRING, outcome STRING, stored_rows BIGINT",
        )
        self._quarantine = make_table(
            "quarantine",
            "file_path STRING, reason STRING, record_no BIGINT, record STRING",
        )
        self._raw = {
            dataset: make_table(
                dataset, ", ".join(["record_no BIGINT", *map(" ".join, types.items())])
            )
            for dataset, types in COLUMN_TYPES.items()
        }

    def ingest(self, csv_folder: str) -> DataFrame:
        """Load the files under ``csv_folder`` as the next delivery and return their outcomes.

        A file is ``damaged`` if it cannot be fully decompressed, ``skipped`` if it was already loaded,
        ``rejected`` if it fails validation, and otherwise ``loaded``. Only ``loaded`` files add rows.
        """
        delivery_id = max(self._log.batches(), default=0) + 1
        with scratch_scope():
            delivery = Delivery(self._spark, csv_folder)
            already_loaded = (
                self._log.read()
                .filter("outcome = 'loaded'")
                .select("file_key", "stored_rows")
            )
            outcome = (
                when(col("status") == "damaged", "damaged")
                .when(isnotnull("stored_rows"), "skipped")
                .when(col("status") != "ok", "rejected")
                .otherwise("loaded")
            )
            files = delivery.files.withColumn("file_key", delivery.file_key()).join(
                already_loaded, "file_key", "left"
            )
            files = materialize(files.withColumn("outcome", outcome))
            pending = delivery.without(files.filter("outcome = 'skipped'"))

            def stage_rows(table: AppendOnlyTable, df: DataFrame) -> DataFrame:
                return table.stage(
                    df.withColumn("file_key", delivery.file_key()), delivery_id
                )

            loaders = (
                partial(stage_rows, table, pending.rows(dataset, "file_path"))
                for dataset, table in self._raw.items()
            )
            *staged, _ = run_concurrently(
                self._spark,
                *loaders,
                partial(stage_rows, self._quarantine, pending.rejects()),
            )
            with_counts = files.join(
                union_all(staged).groupBy("file_key").count(), "file_key", "left"
            )
            log_entries = with_counts.withColumn(
                "stored_rows", coalesce("stored_rows", "count", lit(0))
            )
            self._log.write(log_entries, delivery_id)
        return self.outcomes().filter(col("delivery") == delivery_id)

    def outcomes(self) -> DataFrame:
        """Return each file's outcome per ``delivery``, with its stored row count as of that delivery."""
        return self._delivered(self._log)

    def rows(self, dataset: str) -> DataFrame:
        """Return a dataset's stored rows, each with its delivery, file and record number."""
        return self._delivered(self._raw[dataset])

    def quarantine(self) -> DataFrame:
        """Return the damaged files, rejected files and rejected records of all deliveries, with the reason."""
        return self._delivered(self._quarantine)

    def _delivered(self, table: AppendOnlyTable) -> DataFrame:
        return table.read_batches(self._log.batches()).selectExpr(
            "int(batch) AS delivery", "* EXCEPT (batch)"
        )
