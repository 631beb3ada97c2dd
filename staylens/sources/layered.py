"""A merge-on-read Parquet table that stores changes without rewriting existing rows."""

from __future__ import annotations

import re
from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from staylens.sources.files import SharedPath


@dataclass(frozen=True)
class MergeOnReadTable:
    """A table at ``path``, stored as a base snapshot plus change batches that ``combine`` merges on read.

    Write cost is proportional to batch size. After ``compact_every`` batches, the table is compacted into
    a new base. Each layer is a new folder that becomes visible only once its commit marker exists, so an
    interrupted write leaves the table unchanged and previously read DataFrames remain valid.
    Concurrent writers are not supported.
    """

    spark: SparkSession
    path: str
    combine: Callable[[DataFrame, DataFrame], DataFrame]
    compact_every: int

    def create(self, df: DataFrame) -> None:
        """Replace the whole table."""
        self._add(df, "base")

    def merge(self, changes_df: DataFrame) -> None:
        """Commit a batch of changes, compacting the table if needed."""
        self._add(changes_df, "changes")
        if len(self._current()) > self.compact_every:
            self.compact()

    def compact(self) -> None:
        """Merge the committed changes into a new base snapshot."""
        self.create(self.read())

    def read(self) -> DataFrame:
        """Return the current state of the table."""
        base_path, *change_paths = self._current()
        base_df = self.spark.read.parquet(base_path)
        return (
            self.combine(
                base_df, self.spark.read.parquet(*change_paths, mergeSchema=True)
            )
            if change_paths
            else base_df
        )

    def _add(self, df: DataFrame, layer_type: str) -> None:
        layer = f"{len(self._layers()):09}-{layer_type}"
        df.write.mode("overwrite").parquet(f"{self.path}/{layer}")
        SharedPath(self.spark, f"{self.path}/_committed/{layer}").write_text("")

    def _layers(self) -> list[str]:
        names = SharedPath(self.spark, f"{self.path}/_committed").names()
        return [name for name in names if re.fullmatch(r"\d+-(base|changes)", name)]

    def _current(self) -> list[str]:
        """Return the paths of the latest base snapshot and all subsequent change batches."""
        layers = self._layers()
        base_indices = [
            index for index, layer in enumerate(layers) if layer.endswith("base")
        ]
        if not base_indices:
            raise FileNotFoundError(f"The table at {self.path} has no first load yet")
        return [f"{self.path}/{layer}" for layer in layers[base_indices[-1] :]]
