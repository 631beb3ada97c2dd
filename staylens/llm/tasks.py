"""Apply Python functions to texts and groups of rows, streaming through Arrow in bounded batches."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator, Sequence
from itertools import groupby
from operator import itemgetter

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, col, lit
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from staylens.sources.shipping import ship_package

Rows = Iterator[dict]

_BATCH_BYTES = 2 << 20
_BATCH_ROWS = 10_000


def text_bytes(col_name: str = "text") -> Column:
    """Cast a text column to UTF-8 bytes, treating null as empty."""
    return coalesce(col(col_name).cast("string"), lit("")).cast("binary")


def map_rows(
    df: DataFrame, func: Callable[[Rows], Iterable[tuple]], schema: str | StructType
) -> DataFrame:
    """Apply ``func`` to each partition. It receives rows as dictionaries and yields result tuples."""
    ship_package(df.sparkSession)
    schema = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    use_large_types = (
        df.sparkSession.conf.get("spark.sql.execution.arrow.useLargeVarTypes") == "true"
    )
    arrow_schema = to_arrow_schema(schema, prefers_large_types=use_large_types)
    return df.mapInArrow(
        lambda batches: _to_record_batches(func(_to_rows(batches)), arrow_schema),
        schema,
    )


def map_groups(
    df: DataFrame,
    keys: Sequence[str],
    func: Callable[[Rows], Iterable[tuple]],
    schema: str,
    order: Sequence[Column | str] = (),
) -> DataFrame:
    """Apply ``func`` to each key's rows, sorted by ``order``. Groups are streamed rather than loaded into memory."""

    def process_groups(rows: Rows) -> Iterator[tuple]:
        for _, group in groupby(rows, itemgetter(*keys)):
            yield from func(group)

    return map_rows(
        df.repartition(*keys).sortWithinPartitions(*keys, *order),
        process_groups,
        schema,
    )


def flat_map_texts(
    df: DataFrame,
    func: Callable[[bytes], Iterable[tuple]],
    schema: str,
    carry: Sequence[Column | str] = ("doc_id",),
    text_col: str = "text",
) -> DataFrame:
    """Flat-map ``func`` over each row's text, returning the ``carry`` columns followed by the ``schema`` fields."""
    inputs = df.select(*carry, text_bytes(text_col).alias("_content"))

    def process_texts(rows: Rows) -> Iterator[tuple]:
        for row in rows:
            *passthrough, content = row.values()
            for result in func(content):
                yield *passthrough, *result

    return map_rows(
        inputs,
        process_texts,
        StructType(inputs.schema.fields[:-1] + StructType.fromDDL(schema).fields),
    )


def map_texts(
    df: DataFrame,
    func: Callable[[bytes], tuple],
    schema: str,
    carry: Sequence[Column | str] = ("doc_id",),
    text_col: str = "text",
) -> DataFrame:
    """Apply ``func`` to each text, returning one row per input row with the ``carry`` columns and ``schema`` fields."""
    return flat_map_texts(df, lambda content: [func(content)], schema, carry, text_col)


def _to_rows(batches: Iterable[pa.RecordBatch]) -> Rows:
    for batch in batches:
        rows_per_slice = max(1, batch.num_rows * _BATCH_BYTES // max(batch.nbytes, 1))
        for start in range(0, batch.num_rows, rows_per_slice):
            yield from batch.slice(start, rows_per_slice).to_pylist()


def _to_record_batches(
    results: Iterable[tuple], schema: pa.Schema
) -> Iterator[pa.RecordBatch]:
    def build_batch(rows: list[tuple]) -> pa.RecordBatch:
        return pa.record_batch(
            [pa.array(values, field.type) for values, field in zip(zip(*rows), schema)],
            schema,
        )

    buffer, buffer_size = [], 0
    for result in results:
        buffer.append(result)
        buffer_size += sum(
            len(value)
            for value in result
            if isinstance(value, (bytes, str, list, np.ndarray))
        )
        if buffer_size >= _BATCH_BYTES // 4 or len(buffer) >= _BATCH_ROWS:
            yield build_batch(buffer)
            buffer, buffer_size = [], 0
    if buffer:
        yield build_batch(buffer)
