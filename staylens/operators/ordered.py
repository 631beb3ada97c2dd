"""Running aggregates per key that avoid processing all rows of a hot key in one task."""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql.functions import (
    asc,
    col,
    collect_list,
    desc,
    get,
    lit,
    sort_array,
    struct,
    when,
    xxhash64,
)

from staylens.operators.rows import union_all
from staylens.operators.skew import hot_key_filter
from staylens.session import get_shuffle_partitions
from staylens.sources.scratch import materialize

# An aggregate function that can merge its own partial results (F.sum, F.min or F.max), and its input column.
RunningAggregate = tuple[Callable[[str], Column], Column]

_BLOCKS_PER_TASK = 8
_BLOCK_COL = "_block"
_CARRIED = "_carried"


class OrderedGroups:
    """Skew-aware window operations over each key's rows in ascending ``order``, nulls first.

    Without hot keys this is a plain window. Hot keys are range-partitioned into blocks. Each block is
    a separate window partition, preceded by a carry-in row that aggregates the previous blocks.

    The running maximum of a struct that starts with the order columns is the previous row, so this
    also supports ``lag`` and as-of joins. Block boundaries are computed once from ``rows`` and
    can be reused for any DataFrame with the same key and order columns.
    """

    def __init__(self, rows: DataFrame, keys: Sequence[str], order: Sequence[str]):
        self._keys, self._order = list(keys), list(order)
        self._hot = hot_key_filter(rows, keys)
        if self._hot is not None:
            self._cut_count = _BLOCKS_PER_TASK * get_shuffle_partitions(
                rows.sparkSession
            )
            sample = (
                rows.filter(self._hot)
                .orderBy(xxhash64(*keys, *order))
                .limit(self._cut_count)
            )
            self._cuts = materialize(
                sample.agg(sort_array(collect_list(struct(*order))).alias("cuts"))
            )

    def earlier(self, rows: DataFrame, **aggregates: RunningAggregate) -> DataFrame:
        """Add aggregates over the preceding rows of the same key; null for the key's first row."""
        return self._accumulate(rows, aggregates, asc)

    def later(self, rows: DataFrame, **aggregates: RunningAggregate) -> DataFrame:
        """Add aggregates over the following rows of the same key; null for the key's last row."""
        return self._accumulate(rows, aggregates, desc)

    def nearby(
        self, rows: DataFrame, output_col: str, value: Column, radius: int
    ) -> DataFrame:
        """Collect ``value`` into a list over each row and up to ``radius`` rows on either side of it.

        The window does not cross block boundaries, so use it only for estimates and bounds.
        """
        window = (
            Window.partitionBy(*self._keys, _BLOCK_COL)
            .orderBy(*self._order)
            .rowsBetween(-radius, radius)
        )
        return (
            self._with_block(rows)
            .withColumn(output_col, collect_list(value).over(window))
            .drop(_BLOCK_COL)
        )

    def _accumulate(
        self,
        rows: DataFrame,
        aggregates: dict[str, RunningAggregate],
        direction: Callable[[str], Column],
    ) -> DataFrame:
        def aggregate_preceding(
            keys: list[str], order: list[Column]
        ) -> dict[str, Column]:
            window = (
                Window.partitionBy(*keys)
                .orderBy(*order)
                .rowsBetween(Window.unboundedPreceding, -1)
            )
            return {
                name: agg_fn(name).over(window)
                for name, (agg_fn, _) in aggregates.items()
            }

        rows = rows.withColumns(
            {name: value for name, (_, value) in aggregates.items()}
        )
        order = [direction(name) for name in self._order]
        if self._hot is None:
            return rows.withColumns(aggregate_preceding(self._keys, order))

        with_blocks = self._with_block(rows)
        agg_exprs = [
            agg_fn(name).alias(name) for name, (agg_fn, _) in aggregates.items()
        ]
        block_aggs = (
            with_blocks.filter(self._hot)
            .groupBy(*self._keys, _BLOCK_COL)
            .agg(*agg_exprs)
        )
        carry_in = materialize(
            block_aggs.withColumns(
                aggregate_preceding(self._keys, [direction(_BLOCK_COL)])
            )
        )
        return (
            union_all(
                [
                    with_blocks.withColumn(_CARRIED, lit(False)),
                    carry_in.withColumn(_CARRIED, lit(True)),
                ]
            )
            .withColumns(
                aggregate_preceding([*self._keys, _BLOCK_COL], [desc(_CARRIED), *order])
            )
            .filter(~col(_CARRIED))
            .drop(_BLOCK_COL, _CARRIED)
        )

    def _with_block(self, rows: DataFrame) -> DataFrame:
        """Assign block ids to hot-key rows by binary search over the boundaries. Other keys use a single block."""
        rows = rows.withColumn(_BLOCK_COL, lit(0))
        if self._hot is None:
            return rows
        block = col(_BLOCK_COL)
        boundaries = self._cuts.scalar()
        rows = rows.withColumn("_position", when(self._hot, struct(*self._order)))
        for bit in reversed(range(self._cut_count.bit_length())):
            reached_boundary = get(boundaries, block + (2**bit - 1)) <= col("_position")
            rows = rows.withColumn(
                _BLOCK_COL, when(reached_boundary, block + 2**bit).otherwise(block)
            )
        return rows.drop("_position")
