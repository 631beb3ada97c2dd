"""Hot key detection and salted joins for skewed data.

Adaptive query execution splits a skewed join only if both sides come directly from a shuffle. A lookup
that was just aggregated or deduplicated by the join key does not, so hot keys are salted here.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    broadcast,
    col,
    desc,
    explode,
    lit,
    sequence,
    spark_partition_id,
    when,
    xxhash64,
)

from staylens.session import get_shuffle_partitions

# Session config for the row count at which a key is considered hot.
HOT_KEY_SETTING = "spark.staylens.hotKeyRows"
_DEFAULT_HOT_KEY_ROWS = 50_000
# A key outside the 1,000 most frequent holds under 0.1% of the rows, so it is not salted.
_MAX_HOT_KEYS = 1000
_SAMPLED_ROWS_PER_HOT_KEY = 50
_BYTES_PER_ROW = 20
_SALT_COL = "_salt"


def estimate_size_bytes(df: DataFrame) -> int:
    """Return the optimizer's size estimate, based on file sizes. Filters and grouping by key do not lower it."""
    return int(str(df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()))


def fits_broadcast(df: DataFrame, copies: int = 1) -> bool:
    """Whether that many ``copies`` of ``frame`` are within ``spark.sql.autoBroadcastJoinThreshold``."""
    threshold = (
        df.sparkSession._jsparkSession.sessionState()
        .conf()
        .autoBroadcastJoinThreshold()
    )
    return estimate_size_bytes(df) * copies <= threshold


def hot_key_filter(rows: DataFrame, keys: Sequence[str]) -> Column | None:
    """Return a predicate matching the hot keys of ``rows`` (which may include null), or None if there are none.

    Hot keys are detected by sampling, which is skipped for inputs under about a megabyte. They affect
    only how work is distributed, never the result.
    """
    hot_key_threshold = int(
        rows.sparkSession.conf.get(HOT_KEY_SETTING, str(_DEFAULT_HOT_KEY_ROWS))
    )
    if estimate_size_bytes(rows) < hot_key_threshold * _BYTES_PER_ROW:
        return None
    fraction = min(1.0, _SAMPLED_ROWS_PER_HOT_KEY / hot_key_threshold)
    key_hash = xxhash64(*keys)
    sample_counts = (
        rows.select(*keys)
        .sample(fraction, seed=1)
        .groupBy(key_hash.alias("key"))
        .count()
    )
    hot_key_counts = sample_counts.filter(
        col("count") >= hot_key_threshold * fraction
    ).orderBy(desc("count"))
    hot_key_hashes = [row.key for row in hot_key_counts.take(_MAX_HOT_KEYS)]
    return key_hash.isin(hot_key_hashes) if hot_key_hashes else None


class SaltedRows:
    """The large side of a many-to-one join, with hot keys salted to distribute them across all tasks.

    The salt is derived from each row's input partition ID. This also distributes identical rows, and
    is deterministic across task retries.
    """

    def __init__(
        self, rows: DataFrame, keys: Sequence[str], sample_from: DataFrame | None = None
    ):
        self._hot = hot_key_filter(rows if sample_from is None else sample_from, keys)
        self._salts = 4 * get_shuffle_partitions(rows.sparkSession)
        self._rows, self._keys = rows, list(keys)
        if self._hot is not None:
            salt = when(self._hot, spark_partition_id() % self._salts).otherwise(0)
            self._rows = rows.withColumn(_SALT_COL, salt)
            self._keys = [*keys, _SALT_COL]

    def join(self, lookup: DataFrame, how: str = "inner") -> DataFrame:
        """Join to ``lookup``, replicating its hot key rows once per salt value."""
        if self._hot is not None:
            key_types = {
                name: self._rows.schema[name].dataType for name in self._keys[:-1]
            }
            lookup = lookup.withColumns(
                {name: col(name).try_cast(dtype) for name, dtype in key_types.items()}
            )
            max_salt = when(self._hot, self._salts - 1).otherwise(0)
            lookup = lookup.withColumn(_SALT_COL, explode(sequence(lit(0), max_salt)))
        return self._rows.join(lookup, self._keys, how).drop(_SALT_COL)

    def __enter__(self) -> SaltedRows:
        """Persist the rows partitioned and sorted by join key, so that repeated joins shuffle them only once."""
        num_partitions = get_shuffle_partitions(self._rows.sparkSession)
        self._rows = self._rows.repartition(
            num_partitions, *self._keys
        ).sortWithinPartitions(*self._keys)
        self._rows.persist().count()
        return self

    def __exit__(self, *exc_info: object) -> None:
        self._rows.unpersist()


def join_lookup(
    rows: DataFrame,
    lookup: DataFrame,
    keys: Sequence[str],
    how: str = "inner",
    sample_from: DataFrame | None = None,
) -> DataFrame:
    """Join ``rows``, which may have hot keys, to a ``lookup`` that has few rows per key.

    The lookup is broadcast if it is small enough. Otherwise both sides are shuffled, with hot keys
    salted. ``how`` is ``inner``, ``left``, ``left_semi`` or ``left_anti``. If ``rows`` is expensive to
    compute, pass a cheaper DataFrame with a similar key distribution as ``sample_from``.
    """
    if how not in ("inner", "left", "left_semi", "left_anti"):
        raise ValueError(
            f"A {how} join would repeat the unmatched rows of a salted lookup"
        )
    if fits_broadcast(lookup):
        return rows.join(broadcast(lookup), list(keys), how)
    return SaltedRows(rows, keys, sample_from).join(lookup, how)
