"""Sinks that write DataFrames to files and catalog tables."""

from __future__ import annotations

import secrets

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, expr
from pyspark.sql.types import StructType

from staylens.functions.quoting import identifier
from staylens.sources.files import SharedPath

# Standard CSV. Spark's defaults would escape quotes with backslashes, trim whitespace and rewrite CRLF.
_CSV_OPTIONS = {
    "header": True,
    "encoding": "UTF-8",
    "escape": '"',
    "lineSep": "\n",
    "emptyValue": "",
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}


def sink_parquet(frame: DataFrame, path: str) -> DataFrame:
    """Overwrite a Parquet output and return a DataFrame that reads it."""
    frame.write.mode("overwrite").parquet(path)
    return frame.sparkSession.read.schema(frame.schema).parquet(path)


def sink_csv(frame: DataFrame, path: str, compression: str | None = None) -> DataFrame:
    """Overwrite a CSV export, with a header in every file, and return a DataFrame that reads it.

    Nulls and empty strings are both written as empty fields, which read back as null.
    """
    frame.write.mode("overwrite").options(**_CSV_OPTIONS).csv(
        path, compression=compression
    )
    return read_csv_export(frame.sparkSession, path, frame.schema)


def read_csv_export(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """Read a CSV export written by ``sink_csv``, given the schema of the exported DataFrame."""
    return (
        spark.read.schema(schema)
        .options(**_CSV_OPTIONS, multiLine=True, mode="FAILFAST")
        .csv(path)
    )


def sink_text_report(lines: DataFrame, path: str) -> DataFrame:
    """Overwrite a single text file with a small report of ``(line_no, line)`` rows and read it back."""
    spark = lines.sparkSession
    SharedPath(spark, path).write_text(
        "".join(f"{line}\n" for _, line in sorted(lines.collect()))
    )
    return (
        spark.read.text(path, wholetext=True)
        .selectExpr(
            r"posexplode(regexp_extract_all(value, '([^\n]*)\n')) AS (position, line)"
        )
        .selectExpr("position + 1 AS line_no", "line")
    )


def sink_table_replace(frame: DataFrame, table_name: str, path: str) -> None:
    """Overwrite a catalog table's data and schema, storing its files at ``path``."""
    frame.write.mode("overwrite").format("parquet").option("path", path).saveAsTable(
        table_name
    )


def sink_table_append(frame: DataFrame, table_name: str, path: str) -> None:
    """Append to the catalog table at ``path``, matching columns by name. Missing columns use their defaults."""
    spark = frame.sparkSession
    schema = spark.table(table_name).schema
    unknown_columns = sorted(set(frame.columns) - set(schema.names))
    if unknown_columns:
        raise ValueError(
            f"{table_name} has no column named {', '.join(unknown_columns)}"
        )
    defaults = {
        field.name: expr(field.metadata.get("CURRENT_DEFAULT", "NULL"))
        for field in schema
        if field.name not in frame.columns
    }
    columns = [col(identifier(field.name)).cast(field.dataType) for field in schema]
    writer = frame.withColumns(defaults).select(*columns).write.mode("append")
    # Writes with the same attempt id share a staging folder. Use a random id so this commit does not
    # also publish leftover output from the completed tasks of a killed job, duplicating their rows.
    writer.option(
        "mapreduce.job.application.attempt.id", secrets.randbits(30) + 1
    ).parquet(path)
    spark.catalog.refreshTable(table_name)
