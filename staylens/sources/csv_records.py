"""Parse CSV files into records and fields, using each file's own header.

Spark's CSV source maps all files to a single header by position, cannot distinguish a short record from
one with empty fields, does not number records, and either fails on a corrupt file or silently loads part
of it. Instead, tasks decompress the files into complete records directly. Fields are split in the JVM;
for large files, this happens after the records are repartitioned across all tasks.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterable, Iterator, Mapping
from gzip import BadGzipFile

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    expr,
    lit,
    regexp_extract_all,
    replace,
    struct,
    transform,
    when,
)

from staylens.functions.parsing import parse_as
from staylens.functions.quoting import literal
from staylens.operators.skew import estimate_size_bytes
from staylens.session import get_shuffle_partitions
from staylens.sources.csv_text import read_records
from staylens.sources.files import get_executor_file_system
from staylens.sources.shipping import ship_package

# The strings that pandas treats as missing values by default.
MISSING_VALUE_TOKENS = (
    "",
    "#N/A",
    "#N/A N/A",
    "#NA",
    "-1.#IND",
    "-1.#QNAN",
    "-NaN",
    "-nan",
    "1.#IND",
    "1.#QNAN",
    "<NA>",
    "N/A",
    "NA",
    "NULL",
    "NaN",
    "None",
    "n/a",
    "nan",
    "null",
)

# Matches a field and its trailing comma. A field counts as quoted only if it starts with a quote.
_FIELD_PATTERN = r'("[^"]*+(?:""[^"]*+)*+"[^,]*+|[^,]*+),'

# Sentinel record number for the extra row that marks a file as corrupt.
CORRUPT_FILE_MARKER = -1

_CHUNK_SCHEMA = "file_path string, header string, first_record_no bigint, records array<struct<record: string, unclosed: boolean>>"
_BYTES_PER_TASK = 16 * 1024 * 1024
_MIN_REPARTITION_BYTES = 512 * 1024
# Spark loads files up to this size into memory whole. Tasks stream larger files through PyArrow.
_STREAMED_ABOVE_BYTES = 64 * 1024 * 1024


def list_files(spark: SparkSession, path: str) -> DataFrame:
    """Return the ``file_path``, ``length`` and ``content`` of every plain or gzip CSV file at or under ``path``."""
    files = (
        spark.read.options(recursiveFileLookup=True, pathGlobFilter="*.{gz,csv}")
        .format("binaryFile")
        .load(path)
    )
    return files.selectExpr("path AS file_path", "length", "content")


def read_chunks(files: DataFrame) -> DataFrame:
    """Read the gzip ``files`` into chunks of consecutive records, each with its parsed ``header`` (record 0).

    A file that cannot be fully decompressed gets an extra record, numbered ``CORRUPT_FILE_MARKER``.
    """
    ship_package(files.sparkSession)
    total_bytes = estimate_size_bytes(files)
    num_partitions = max(
        get_shuffle_partitions(files.sparkSession), total_bytes // _BYTES_PER_TASK
    )
    size_threshold = min(
        max(total_bytes // num_partitions, _MIN_REPARTITION_BYTES),
        _STREAMED_ABOVE_BYTES,
    )
    gzip_files = files.where(col("file_path").endswith(".gz"))
    length = col("length")
    small_files = gzip_files.where(length <= size_threshold)
    large_files = gzip_files.where(
        length.between(size_threshold + 1, _STREAMED_ABOVE_BYTES)
    ).union(
        gzip_files.where(length > _STREAMED_ABOVE_BYTES).withColumn(
            "content", lit(None)
        )
    )
    # Without coalesce, Spark would assign only a few dozen files to each task, however small they are.
    coalesced_df = small_files.coalesce(num_partitions).mapInArrow(
        _decompress_to_chunks, _CHUNK_SCHEMA
    )
    repartitioned_df = large_files.mapInArrow(
        _decompress_to_chunks, _CHUNK_SCHEMA
    ).repartition(num_partitions, "file_path", "first_record_no")
    chunks_df = (
        coalesced_df
        if gzip_files.where(length > size_threshold).isEmpty()
        else coalesced_df.union(repartitioned_df)
    )
    return chunks_df.withColumn("header", transform(_split_fields("header"), _unquote))


def explode_records(chunks_df: DataFrame, types: Mapping[str, str]) -> DataFrame:
    """Explode chunks into one row per record, with its ``record_no`` and any columns added to its chunk.

    The ``typed`` struct holds the fields in ``types``, parsed to those types; the ``others`` map holds the
    rest as strings. ``surplus`` is the record's field count minus the header's, or null if the record has
    an unclosed quote. Only record 0 keeps the ``header``, and only malformed records keep their raw text.
    """
    names_sql = f"cast(array({', '.join(map(literal, types))}) AS array<string>)"
    indices_sql = "transform({}, name -> int(array_position(header, name)) - 1)"
    records = (
        chunks_df.selectExpr("*", f"array_except(header, {names_sql}) AS other_names")
        .selectExpr(
            "*",
            f"{indices_sql.format(names_sql)} AS places",
            f"{indices_sql.format('other_names')} AS other_places",
        )
        .selectExpr("* EXCEPT (records)", "posexplode(records) AS (place, found)")
        .withColumn(
            "fields",
            when(
                ~col("found.unclosed"),
                transform(_split_fields("found.record"), _parse_field),
            ),
        )
    )
    typed_cols = (
        parse_as(expr(f"get(fields, places[{index}])"), data_type).alias(name)
        for index, (name, data_type) in enumerate(types.items())
    )
    others_sql = "map_from_arrays(other_names, transform(other_places, other -> get(fields, other)))"
    return records.select(
        *(
            name
            for name in chunks_df.columns
            if name not in ("header", "first_record_no", "records")
        ),
        expr("first_record_no + place AS record_no"),
        expr("array_size(fields) - array_size(header) AS surplus"),
        expr("if(first_record_no + place = 0, header, NULL) AS header"),
        expr(
            "if(array_size(fields) <= array_size(header), NULL, found.record) AS record"
        ),
        expr(f"if(array_size(other_names) > 0, {others_sql}, NULL) AS others"),
        *([struct(*typed_cols).alias("typed")] if types else []),
    )


def _parse_field(field: Column) -> Column:
    text = _unquote(field)
    return when(~text.isin(*MISSING_VALUE_TOKENS), text)


def _unquote(field: Column) -> Column:
    unquoted = replace(field.substr(lit(2), F.length(field) - 2), lit('""'), lit('"'))
    return when(field.startswith('"'), unquoted).otherwise(field)


def _split_fields(record: str) -> Column:
    comma_terminated = expr(
        rf"concat(if(endswith({record}, '\r'), left({record}, length({record}) - 1), {record}), ',')"
    )
    return regexp_extract_all(comma_terminated, lit(_FIELD_PATTERN))


def _decompress_to_chunks(
    batches: Iterable[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for path, content in zip(batch["file_path"].to_pylist(), batch["content"]):
            header, record_no = None, 0
            try:
                with (
                    pa.BufferReader(content.as_buffer())
                    if content.is_valid
                    else _open_input_stream(path)
                ) as stream:
                    for records in read_records(stream):
                        header = header if record_no else records[0]["record"].as_py()
                        yield _build_chunk(path, header, record_no, records)
                        record_no += len(records)
            except (EOFError, BadGzipFile, zlib.error) as error:
                yield _build_chunk(
                    path,
                    None,
                    CORRUPT_FILE_MARKER,
                    pa.array([{"record": str(error), "unclosed": True}]),
                )


def _open_input_stream(path: str) -> pa.NativeFile:
    fs, fs_path = get_executor_file_system(path)
    return fs.open_input_stream(fs_path, compression=None, buffer_size=_BYTES_PER_TASK)


def _build_chunk(
    path: str, header: str | None, first_record_no: int, records: pa.StructArray
) -> pa.RecordBatch:
    record_list = pa.ListArray.from_arrays([0, len(records)], records)
    columns = [[path], pa.array([header], pa.string()), [first_record_no], record_list]
    return pa.record_batch(
        columns, names=["file_path", "header", "first_record_no", "records"]
    )
