"""Helpers to filter, deduplicate, union and count rows."""

from __future__ import annotations

from collections.abc import Iterable, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql.functions import (
    col,
    collect_list,
    count,
    inline,
    row_number,
    sort_array,
    struct,
)

from staylens.functions.quoting import identifier


def top_n_per_key(
    df: DataFrame,
    keys: Sequence[Column | str],
    order: Sequence[Column | str],
    n: int,
    rank_col: str,
) -> DataFrame:
    """Return the top ``n`` rows per key with a 1-based rank in ``rank_col``. Null keys form their own group.

    Spark also applies row-number limits of up to 1000 before the shuffle, so each task shuffles
    at most ``n`` rows per key, regardless of skew.
    """
    window = Window.partitionBy(*keys).orderBy(*order)
    return df.withColumn(rank_col, row_number().over(window)).filter(
        f"{identifier(rank_col)} <= {n}"
    )


def dedup_keep_first(
    df: DataFrame, keys: Sequence[Column | str], order: Sequence[Column | str]
) -> DataFrame:
    """Deduplicate by key, keeping the first row in ``order``. ``dropDuplicates`` would keep an arbitrary one."""
    return top_n_per_key(df, keys, order, 1, "_copy").drop("_copy")


def filter_not_null(df: DataFrame, *col_names: str) -> DataFrame:
    """Return the rows where all the given columns are non-null."""
    return df.filter(
        " AND ".join(f"{identifier(name)} IS NOT NULL" for name in col_names)
    )


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with null."""
    return reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), dfs)


def stack_metrics(metrics: DataFrame) -> DataFrame:
    """Unpivot a row of metrics into ``(metric, value)`` rows, casting the values to strings."""
    values = [
        col(identifier(name)).cast("string").alias(name) for name in metrics.columns
    ]
    return metrics.unpivot([], values, "metric", "value")


def cross_join_all(*dfs: DataFrame) -> DataFrame:
    """Combine single-row DataFrames with disjoint columns into one row."""
    unioned = union_all(dfs)
    return unioned.selectExpr(
        *(f"max({name}) AS {name}" for name in map(identifier, unioned.columns))
    )


def count_rows(**dfs: DataFrame) -> DataFrame:
    """Return a single row with each DataFrame's row count in a column named after its keyword."""
    return cross_join_all(*(df.agg(count("*").alias(name)) for name, df in dfs.items()))


def with_totals(report_df: DataFrame, **totals: Column) -> DataFrame:
    """Add global aggregates to each row of a small, fixed-size report, such as twelve monthly rows."""
    rows = sort_array(collect_list(struct("*"))).alias("_rows")
    aggregated = report_df.agg(
        rows, *(total.alias(name) for name, total in totals.items())
    )
    return aggregated.select(inline("_rows"), *totals)
