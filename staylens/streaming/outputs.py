"""Exactly-once ``foreachBatch`` outputs backed by plain Parquet.

Each batch overwrites its own partition and reads state only from earlier batches. Retries are
therefore idempotent: a batch rerun after a failure sees the same state and writes the same result.
"""

from __future__ import annotations

import re
from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, desc, lit, pmod
from pyspark.sql.types import StructType

from staylens.operators.rows import dedup_keep_first, union_all
from staylens.operators.sieve import rows_among
from staylens.sources.files import SharedPath
from staylens.sources.scratch import materialize

# Batch id of a table's initial load, written before its stream starts.
INITIAL_BATCH_ID = -1
_SNAPSHOT_INTERVAL = 16
_SLOT, _SLOTS = "_slot", 4096


class AppendOnlyTable:
    """An append-only table partitioned by batch, with its schema given as a DDL string.

    If ``key`` is set, files are sorted by a hash slot of that column, so a lookup of a few keys can
    skip nearly all Parquet pages.
    """

    def __init__(
        self, spark: SparkSession, path: str, schema: str, key: str | None = None
    ):
        self._spark = spark
        self.path = path
        self._key = key
        self._schema = StructType.fromDDL(schema)

    def batches(self) -> list[int]:
        """Return the committed batch ids in ascending order."""
        names = SharedPath(self._spark, f"{self.path}/_committed").names()
        return sorted(int(name) for name in names if re.fullmatch(r"-?\d+", name))

    def write(self, frame: DataFrame, batch_id: int) -> DataFrame:
        """Write and commit a batch unless it is already committed, and return the stored rows."""
        commit_marker = SharedPath(self._spark, f"{self.path}/_committed/{batch_id}")
        if not commit_marker.exists():
            self.stage(frame, batch_id)
            commit_marker.write_text("")
        return self.read_batches([batch_id]).drop("batch")

    def stage(self, frame: DataFrame, batch_id: int) -> DataFrame:
        """Overwrite a batch's partition without committing it, and return the stored rows."""
        frame = frame.selectExpr(
            *(
                f"cast({field.name} AS {field.dataType.simpleString()})"
                for field in self._schema
            )
        )
        if self._key:
            frame = frame.withColumn(_SLOT, self._slot()).sortWithinPartitions(_SLOT)
        frame.write.mode("overwrite").parquet(f"{self.path}/batch={batch_id}")
        return self.read_batches([batch_id]).drop("batch")

    def read(self, matching: DataFrame | None = None) -> DataFrame:
        """Read committed rows, optionally semi-joined on all columns of ``matching``, whose rows must be distinct."""
        if matching is None:
            return self.read_batches(self.batches()).drop("batch")
        candidates = self.read_batches(self.batches(), self.slot_filter(matching)).drop(
            "batch"
        )
        return rows_among(candidates, matching, matching.columns)

    def read_batches(
        self, batch_ids: Sequence[int], predicate: str = "true"
    ) -> DataFrame:
        """Read the given batches, including the ``batch`` partition column."""
        schema = StructType(list(self._schema)).add("batch", "long")
        if not batch_ids:
            return self._spark.range(0).select(
                *(lit(None).cast(f.dataType).alias(f.name) for f in schema)
            )
        reader = self._spark.read.schema(schema.add(_SLOT, "integer")).option(
            "basePath", self.path
        )
        return (
            reader.parquet(*(f"{self.path}/batch={batch_id}" for batch_id in batch_ids))
            .filter(predicate)
            .drop(_SLOT)
        )

    def slot_filter(self, lookup_keys: DataFrame) -> str:
        """Build a scan predicate covering the slots of ``lookup_keys``, or ``true`` if there are too many to prune."""
        slots = [
            str(slot)
            for (slot,) in lookup_keys.select(self._slot()).distinct().collect()
        ]
        return (
            f"{_SLOT} IN ({', '.join(slots) or 'NULL'})"
            if len(slots) <= _SLOTS // 4
            else "true"
        )

    def _slot(self) -> Column:
        return pmod(
            F.hash(col(self._key).cast(self._schema[self._key].dataType)), lit(_SLOTS)
        )


class KeyedTable:
    """A merge-on-read table with one row per non-null key, where each batch writes only changed rows.

    Periodic full snapshots limit the number of batches a read has to merge.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        keys: Sequence[str],
        schema: str,
        snapshot_every: int = _SNAPSHOT_INTERVAL,
    ):
        self.keys = list(keys)
        self.columns = StructType.fromDDL(schema).names
        self._changes = AppendOnlyTable(spark, f"{path}/changes", schema, keys[0])
        self._snapshots = AppendOnlyTable(spark, f"{path}/snapshots", schema, keys[0])
        self._snapshot_every = snapshot_every

    def holds(self, batch_id: int) -> bool:
        """Return whether the batch's changes have been committed."""
        return batch_id in self._changes.batches()

    def write(self, changes: DataFrame, batch_id: int) -> DataFrame:
        """Upsert a batch's changed rows and return them as stored."""
        stored = self._changes.write(changes, batch_id)
        if batch_id > 0 and batch_id % self._snapshot_every == 0:
            self._snapshots.write(self.read(before=batch_id + 1), batch_id)
        return stored

    def accumulate(
        self, increments: DataFrame, batch_id: int, **agg_funcs: Callable[[str], Column]
    ) -> None:
        """Merge ``increments`` into the stored rows, summing each column unless overridden in ``agg_funcs``."""
        measures = [name for name in increments.columns if name not in self.keys]
        agg_exprs = [agg_funcs.get(name, F.sum)(name).alias(name) for name in measures]
        deltas = materialize(increments.groupBy(*self.keys).agg(*agg_exprs))
        combined = union_all([deltas, self.read(before=batch_id, matching=deltas)])
        self.write(combined.groupBy(*self.keys).agg(*agg_exprs), batch_id)

    def read(
        self, before: int | None = None, matching: DataFrame | None = None
    ) -> DataFrame:
        """Read the latest row per key, optionally only ``before`` a batch id or for the distinct keys ``matching``."""

        def list_visible_batches(table: AppendOnlyTable) -> list[int]:
            return [
                batch_id
                for batch_id in table.batches()
                if before is None or batch_id < before
            ]

        snapshot_ids = list_visible_batches(self._snapshots)[-1:]
        delta_ids = [
            b
            for b in list_visible_batches(self._changes)
            if not snapshot_ids or b > snapshot_ids[0]
        ]
        predicate = (
            self._changes.slot_filter(matching)
            if matching is not None and (delta_ids or snapshot_ids)
            else "true"
        )
        versions = self._changes.read_batches(delta_ids, predicate)
        if snapshot_ids:
            versions = versions.union(
                self._snapshots.read_batches(snapshot_ids, predicate)
            )
        if matching is not None:
            versions = rows_among(versions, matching, self.keys)
        if len(snapshot_ids) + len(delta_ids) > 1:
            versions = dedup_keep_first(versions, self.keys, [desc("batch")])
        return versions.select(*self.columns)
