"""Validate a delivery of gzip CSV extracts and read it into typed rows.

A file's dataset comes from an enclosing ``dataset=NAME`` folder or, failing that, from its file name
prefix (``listings.csv.gz``, ``calendar-2.csv.gz``). Files are ordered by their ``file_id=N`` folder
if they have one, and otherwise by path.
"""

from __future__ import annotations

from collections.abc import Collection, Mapping
from copy import copy

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array_contains,
    coalesce,
    col,
    desc,
    explode,
    expr,
    isnotnull,
    isnull,
    lit,
    map_filter,
    nullif,
    regexp_extract,
    to_json,
    when,
)

from staylens.functions.quoting import literal
from staylens.operators.rows import union_all
from staylens.operators.sieve import rows_outside
from staylens.schemas import (
    COLUMN_TYPES,
    DATASETS,
    REQUIRED_COLUMNS,
    SOURCE_ROW,
    SOURCE_UNKEYED,
)
from staylens.sources.csv_records import (
    CORRUPT_FILE_MARKER,
    explode_records,
    list_files,
    read_chunks,
)
from staylens.sources.files import SharedPath
from staylens.sources.scratch import materialize

# Maximum number of unknown header names that get their own column. Less frequent ones share one JSON column.
_MAX_COLUMNS = 2000
_EXTRA_FIELDS_COL = "further_fields"
_RESERVED_COLUMNS = (
    "file_path",
    "file_id",
    "record_no",
    _EXTRA_FIELDS_COL,
    SOURCE_ROW,
    SOURCE_UNKEYED,
)
# A column name has the same type in every dataset, so all files are parsed in one pass.
_ALL_TYPES = {
    name: data_type
    for types in COLUMN_TYPES.values()
    for name, data_type in types.items()
}
_WELL_FORMED_FILTER = "record_no > 0 AND surplus <= 0"
_MALFORMED_FILTER = "record_no > 0 AND (surplus > 0 OR surplus IS NULL)"


def scan_csv_gz(spark: SparkSession, path: str, types: Mapping[str, str]) -> DataFrame:
    """Read gzip CSV files, matching columns by header name and adding ``file_path`` and ``record_no``.

    Columns in ``types`` are parsed to those types; the rest remain strings. Raises ``ValueError`` for a
    corrupt file, or a record with an unclosed quote or more fields than its header. Use ``Delivery``
    to quarantine those instead.
    """
    records_df = materialize(
        explode_records(read_chunks(list_files(spark, path)), types)
    )
    if invalid_row := records_df.filter(
        f"record_no = {CORRUPT_FILE_MARKER} OR {_MALFORMED_FILTER}"
    ).first():
        if invalid_row.record_no == CORRUPT_FILE_MARKER:
            raise ValueError(
                f"{invalid_row.file_path} is damaged: {invalid_row.record}"
            )
        raise ValueError(
            f"Record {invalid_row.record_no} of {invalid_row.file_path} does not fit its header"
        )
    return records_df.filter(_WELL_FORMED_FILTER).select(
        "file_path", "record_no", *_build_value_columns(records_df, types, typed=types)
    )


class Delivery:
    """The CSV files under a folder, decompressed and parsed once into a scratch table.

    A file that cannot be fully decompressed gets the status ``damaged``, and even its readable rows are dropped.
    """

    def __init__(self, spark: SparkSession, folder: str):
        files_df = list_files(spark, folder)
        self._folder = SharedPath(spark, folder).qualified()
        self._paths = files_df.select("file_path")
        chunks_df = _with_file_status(read_chunks(files_df))
        chunks_df = chunks_df.withColumn(
            SOURCE_UNKEYED, ~array_contains("header", "id")
        ).drop("missing_names")
        self._records = materialize(explode_records(chunks_df, _ALL_TYPES), "dataset")
        self._damaged = materialize(
            self._records.filter(f"record_no = {CORRUPT_FILE_MARKER}").select(
                "file_path"
            )
        )
        if not self._damaged.isEmpty():
            self._records = rows_outside(self._records, self._damaged, ["file_path"])

    def without(self, files_df: DataFrame) -> Delivery:
        """Return a copy of the delivery that excludes every ``file_path`` in ``files_df``."""
        filtered = copy(self)
        filtered._paths, filtered._records = (
            rows_outside(df, files_df, ["file_path"])
            for df in (self._paths, self._records)
        )
        return filtered

    def file_key(self) -> Column:
        """Return the part of ``file_path`` that is stable across redeliveries."""
        relative_path = expr(f"substring(file_path, {len(self._folder) + 2})")
        return coalesce(_extract_path_part(r".*/(file_id=-?\d+/.*)"), relative_path)

    @property
    def files(self) -> DataFrame:
        """One row per file, with its status and, if accepted, its total and malformed record counts."""
        count_conditions = {
            "records": "record_no > 0",
            "surplus_records": "surplus > 0",
            "short_records": "surplus < 0",
        }
        counts_df = (
            self._records.filter("status = 'ok'")
            .groupBy("file_path")
            .agg(
                *(
                    expr(f"count_if({condition}) AS {name}")
                    for name, condition in count_conditions.items()
                )
            )
        )
        return self._statuses().join(counts_df, "file_path", "left")

    def rejects(self) -> DataFrame:
        """Return the rejected files and the rejected records of accepted files, each with a reason."""
        files_df = (
            self._statuses()
            .filter("status <> 'ok'")
            .withColumnRenamed("status", "reason")
        )
        reason_sql = "if(surplus IS NULL, 'unclosed_quote', 'surplus_fields') AS reason"
        records_df = self._records.filter(f"status = 'ok' AND {_MALFORMED_FILTER}")
        return union_all(
            [
                files_df,
                records_df.selectExpr(
                    "file_path", "file_id", "dataset", reason_sql, "record_no", "record"
                ),
            ]
        )

    def absent_datasets(self) -> list[str]:
        """Return the datasets that have no accepted file."""
        accepted_df = (
            self._records.filter("status = 'ok' AND record_no = 0")
            .select("dataset")
            .distinct()
        )
        return sorted(set(DATASETS) - {dataset for (dataset,) in accepted_df.collect()})

    def rows(self, dataset: str, *lineage_cols: str) -> DataFrame:
        """Return a dataset's accepted records: ``lineage_cols``, ``file_id``, ``record_no`` and its known columns."""
        value_cols = (f"typed.{name}" for name in COLUMN_TYPES[dataset])
        return (
            self._accepted(dataset)
            .filter(_WELL_FORMED_FILTER)
            .select(*lineage_cols, "file_id", "record_no", *value_cols)
        )

    def raw_table(self, dataset: str) -> DataFrame:
        """Return a dataset ready for cleaning, keeping unknown columns. ``src_row`` orders listings and reviews."""
        records_df = self._accepted(dataset)
        types = COLUMN_TYPES[dataset]
        sort_key = expr(f"struct(file_id, file_path, record_no) AS {SOURCE_ROW}")
        lineage_cols = {
            "listings": [sort_key],
            "calendar": [],
            "reviews": [sort_key, SOURCE_UNKEYED],
        }[dataset]
        return records_df.filter(_WELL_FORMED_FILTER).select(
            *lineage_cols, *_build_value_columns(records_df, types, typed=_ALL_TYPES)
        )

    def _accepted(self, dataset: str) -> DataFrame:
        return self._records.filter(f"status = 'ok' AND dataset = {literal(dataset)}")

    def _statuses(self) -> DataFrame:
        headers_df = self._records.filter("record_no = 0").select("file_path", "header")
        files_df = _with_file_status(self._paths.join(headers_df, "file_path", "left"))
        files_df = files_df.join(
            self._damaged.withColumn("damage", lit("damaged")), "file_path", "left"
        )
        status_exprs = [
            "coalesce(damage, status) AS status",
            "if(damage IS NULL, missing_names, NULL) AS missing_names",
        ]
        return files_df.selectExpr("file_path", "file_id", "dataset", *status_exprs)


def _with_file_status(files_df: DataFrame) -> DataFrame:
    """Derive ``file_id``, ``dataset``, ``missing_names`` and ``status`` from ``file_path`` and ``header``."""
    required_cols_sql = " ".join(
        f"WHEN {literal(dataset)} THEN array({', '.join(map(literal, sorted(names)))})"
        for dataset, names in REQUIRED_COLUMNS.items()
    )
    file_name_pattern = rf"/({'|'.join(DATASETS)})[^a-z/][^/]*$"
    return (
        files_df.withColumns(
            {
                "file_id": _extract_path_part(r".*/file_id=(-?\d+)/").try_cast(
                    "bigint"
                ),
                "dataset": coalesce(
                    _extract_path_part(r".*/dataset=([^/]+)/"),
                    _extract_path_part(file_name_pattern),
                ),
            }
        )
        .withColumn(
            "missing_names",
            expr(
                f"nullif(array_join(array_except(CASE dataset {required_cols_sql} END, header), ','), '')"
            ),
        )
        .withColumn(
            "status",
            when(~col("dataset").isin(*DATASETS).eqNullSafe(True), "unknown_dataset")
            .when(~col("file_path").endswith(".gz"), "not_gzip")
            .when(isnull("header"), "empty")
            .when(isnotnull("missing_names"), "missing_columns")
            .otherwise("ok"),
        )
    )


def _extract_path_part(pattern: str) -> Column:
    return nullif(regexp_extract("file_path", pattern, 1), lit(""))


def _build_value_columns(
    records_df: DataFrame, known_cols: Collection[str], typed: Collection[str]
) -> list[Column]:
    """Build a column for each of ``known_cols`` and each other header name, adding a suffix on name collisions."""
    header_names_df = records_df.filter("record_no = 0").select(
        explode("header").alias("name")
    )
    unknown_counts_df = (
        header_names_df.filter(~col("name").isin(*known_cols)).groupBy("name").count()
    )
    ranked_df = unknown_counts_df.orderBy(
        ~col("name").isin(*typed), desc("count"), "name"
    )
    unknown_cols = [row.name for row in ranked_df.take(_MAX_COLUMNS + 1)]
    used_names = {name.lower() for name in (*known_cols, *_RESERVED_COLUMNS)}
    aliases = {name: name for name in known_cols}
    for name in sorted(unknown_cols[:_MAX_COLUMNS]):
        alias = name or "unnamed"
        while alias.lower() in used_names:
            alias += "_"
        used_names.add(alias.lower())
        aliases[name] = alias
    value_cols = [
        col("typed" if name in typed else "others")[name].alias(alias)
        for name, alias in aliases.items()
    ]
    if len(unknown_cols) > _MAX_COLUMNS:
        value_cols.append(
            to_json(map_filter("others", lambda name, _: ~name.isin(*aliases))).alias(
                _EXTRA_FIELDS_COL
            )
        )
    return value_cols
