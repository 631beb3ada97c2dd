"""Column profiling for raw tables."""

from __future__ import annotations

from pyspark.sql import DataFrame

from staylens.functions.quoting import identifier, literal
from staylens.operators.rows import union_all
from staylens.schemas import SOURCE_ROW

_PROFILE_SQL = r"""
    SELECT column_no,
           sum(copies) AS total_rows,
           sum(copies) FILTER (WHERE value IS NULL) AS missing,
           count(value) AS distinct_values,
           sum(copies) FILTER (WHERE btrim(value, ' \t\r\n') = '') AS blank,
           max(char_length(value)) AS max_length
    FROM (SELECT column_no, value, count(*) AS copies FROM {cells} GROUP BY ALL)
    GROUP BY ALL
"""


def profile_raw_columns(**datasets: DataFrame) -> DataFrame:
    """Count missing, distinct and blank values per column, scanning each table once."""
    return union_all(
        _profile_dataset(dataset, raw.drop(SOURCE_ROW))
        for dataset, raw in datasets.items()
    )


def _profile_dataset(dataset: str, raw: DataFrame) -> DataFrame:
    spark = raw.sparkSession
    values_sql = ", ".join(
        _canonical_string_sql(identifier(name), dtype) for name, dtype in raw.dtypes
    )
    cells = raw.selectExpr(f"posexplode(array({values_sql})) AS (column_no, value)")
    metadata_sql = ", ".join(
        f"({index}, {literal(name)}, {dtype == 'string'})"
        for index, (name, dtype) in enumerate(raw.dtypes)
    )
    column_metadata = spark.sql(
        f"VALUES {metadata_sql} AS columns (column_no, column_name, is_text)"
    )
    return column_metadata.join(
        spark.sql(_PROFILE_SQL, cells=cells), "column_no", "left"
    ).selectExpr(
        f"{literal(dataset)} AS dataset",
        "column_name",
        *(
            f"coalesce({name}, 0) AS {name}"
            for name in ("total_rows", "missing", "distinct_values")
        ),
        "if(is_text, coalesce(blank, 0), NULL) AS blank",
        "if(is_text, max_length, NULL) AS max_length",
    )


def _canonical_string_sql(column: str, dtype: str) -> str:
    """Build SQL that casts equal values to equal strings. NaN becomes null; adding 0 normalizes -0.0 to 0.0."""
    return (
        f"string(nanvl({column}, NULL) + 0)"
        if dtype in ("float", "double")
        else f"string({column})"
    )
