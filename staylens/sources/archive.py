"""Restore archived deliveries so that they load exactly as the originals did."""

from __future__ import annotations

import gzip
import uuid
from collections.abc import Iterable, Iterator
from pathlib import Path

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, col, expr, lit, when

from staylens.schemas import DATASETS
from staylens.session import get_shuffle_partitions
from staylens.sources.files import SharedPath

_PARTITION_COLUMNS = ("lot", "dataset", "file_id")
# Spark lists up to this many subfolders on the driver. Above that, it launches one task per subfolder.
_FILES_PER_BATCH = 32
# Every file gets a trailing line break, which readers skip. Unlike LF, CRLF cannot merge with a preceding CR.
_LAST_LINE_END = "\r\n"


def restore_delivery(archive_df: DataFrame, folder: str) -> str:
    """Write each ``(file_id, dataset, content)`` row as a gzip file under ``folder``, which must not exist yet."""
    spark = archive_df.sparkSession
    dataset = col("dataset")
    files_df = archive_df.select(
        expr(f"file_id div {_FILES_PER_BATCH} AS lot"),
        when(dataset.isin(*DATASETS), dataset).otherwise("unknown").alias("dataset"),
        "file_id",
        coalesce("content", lit("")).alias("content"),
    ).repartition(get_shuffle_partitions(spark), "lot", "dataset")
    target = SharedPath(spark, folder)
    if target.exists():
        raise FileExistsError(folder)
    if target.qualified().startswith("file:"):
        target.make_folder()
        _write_to_mount(files_df, target.qualified().removeprefix("file:"))
    else:
        files_df.write.partitionBy(*_PARTITION_COLUMNS).text(
            folder, compression="gzip", lineSep=_LAST_LINE_END
        )
    return folder


def _write_to_mount(files_df: DataFrame, root: str) -> None:
    """Write directly to a mounted file system, since Hadoop would spawn a process per file and folder."""

    def write_partition(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in batch.to_pylist():
                folder = Path(
                    root, *(f"{name}={row[name]}" for name in _PARTITION_COLUMNS)
                )
                folder.mkdir(parents=True, exist_ok=True)
                # Readers skip hidden files, so a failed task never exposes a partially written file.
                temp_path = folder / f".{uuid.uuid4().hex}"
                temp_path.write_bytes(
                    gzip.compress(
                        (row["content"] + _LAST_LINE_END).encode(), compresslevel=1
                    )
                )
                temp_path.replace(folder / f"{row['dataset']}.csv.gz")
            yield batch.select(["file_id"])

    files_df.mapInArrow(write_partition, "file_id bigint").count()
