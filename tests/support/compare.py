"""Helpers for comparing query results with each other and with reference SQL."""

from __future__ import annotations

import math

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame

from staylens.specs import sql_for
from tests.support.markets import TABLE_TYPES


def run_sql(folder: str, query_name: str) -> pa.Table:
    """Run one of the library's SQL queries in DuckDB against the market tables in ``folder``."""
    with duckdb.connect() as connection:
        for table in TABLE_TYPES:
            connection.read_parquet(f"{folder}/{table}.parquet").create_view(table)
        return connection.sql(sql_for(query_name)).to_arrow_table()


def collect_sorted_rows(result: DataFrame | pa.Table, *columns: str) -> list[tuple]:
    """Collect rows as sorted tuples, nulls first, selecting only ``columns`` if any are given."""
    table = result.toArrow() if isinstance(result, DataFrame) else result
    values = (
        column.to_pylist()
        for column in (table.select(columns) if columns else table).columns
    )
    return sorted(zip(*values), key=lambda row: [_sort_key(value) for value in row])


def assert_same_rows(actual: list[tuple], expected: list[tuple]) -> None:
    assert len(actual) == len(
        expected
    ), f"{len(actual)} rows instead of {len(expected)}"
    for row, expected_row in zip(actual, expected):
        assert len(row) == len(expected_row) and all(
            map(_values_match, row, expected_row)
        ), f"{row} instead of {expected_row}"


def physical_plan(frame: DataFrame) -> str:
    return frame._jdf.queryExecution().executedPlan().toString()


def _sort_key(value) -> tuple:
    if value is None or value != value:
        return (0 if value is None else 2, 0)
    return (1, float(f"{value:.7g}") if isinstance(value, float) else value)


def _values_match(found, wanted) -> bool:
    if isinstance(found, float) and isinstance(wanted, (int, float)):
        return math.isclose(found, wanted, rel_tol=1e-9, abs_tol=1e-9) or (
            found != found and wanted != wanted
        )
    return found == wanted
