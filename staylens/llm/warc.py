"""Indexed storage of web pages in WARC archives.

Tasks write ``.warc.gz`` files and emit each record's offset, length, URL and digest. Readers filter
that index first, and then fetch only the selected byte ranges, sorted and coalesced.

The index is committed by Spark and is the source of truth for an archive's contents. Each task attempt
writes its own files, so the index never references output from failed or duplicate attempts.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from functools import partial
from itertools import chain

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, floor, sha1, struct, xxhash64

from staylens.llm.tasks import Rows, map_groups, map_rows, text_bytes
from staylens.llm.warc_records import Capture, Record, pack_record, unpack_record
from staylens.operators.sieve import KeyBloomFilter
from staylens.operators.skew import join_lookup
from staylens.sources.files import SharedPath, get_executor_file_system
from staylens.sources.scratch import materialize

_INDEX_SCHEMA = "page_id long, url string, digest string, record_type string, file string, offset long, length long"
_RECORDS_SCHEMA = (
    "page_id long, target_uri string, record_type string, refers_to long,"
    " payload_bytes long, payload_digest string, payload binary"
)


@dataclass(frozen=True)
class ArchiveOptions:
    """Archive write options. ``date`` is the capture time of every record, as pages have no timestamp."""

    revisit_from_bytes: int = 1000
    file_bytes: int = 1 << 30
    compression_level: int = 3
    date: str = "1970-01-01T00:00:00Z"


class Archive:
    """A WARC archive in ``folder``, which must be accessible to both Spark and PyArrow on every executor."""

    def __init__(self, spark: SparkSession, folder: str):
        self._spark = spark
        self._folder = SharedPath(spark, folder).qualified()

    def write(
        self, pages: DataFrame, options: ArchiveOptions = ArchiveOptions()
    ) -> None:
        """Write one record per row, with null ``html`` as an empty payload. Fails if the archive already exists.

        Payloads of at least ``revisit_from_bytes`` are deduplicated: the largest ``page_id`` gets the response
        record and the others get revisit records. Tied rows are all responses, and null ids rank lowest.
        A null URL is written as ``about:blank``. Other columns are ignored, and empty input produces an
        empty archive. Only candidate duplicates are shuffled.
        """
        payload = text_bytes("html").alias("payload")
        rows = pages.select(
            col("page_id").cast("long"), col("url").cast("string"), payload
        )
        # SHA-1 collisions can be crafted, so duplicates must also match on a second hash.
        rows = rows.withColumns(
            {"digest": sha1("payload"), "checksum": xxhash64("payload")}
        )
        large_pages = rows.filter(F.length("payload") >= options.revisit_from_bytes)
        payload_groups = large_pages.groupBy("digest", "checksum").agg(
            F.max(struct("page_id", "url")), count("*")
        )
        originals = materialize(
            payload_groups.toDF("digest", "checksum", "original", "rows")
            .filter("rows > 1")
            .drop("rows")
        )
        candidates, non_candidates = KeyBloomFilter(originals.select("checksum")).split(
            rows, "checksum"
        )
        matched = join_lookup(candidates, originals, ["digest", "checksum"], "left")

        SharedPath(self._spark, f"{self._folder}/records").make_folder()
        write_files = partial(_write_files, folder=self._folder, options=options)
        index = map_rows(
            matched.unionByName(non_candidates, allowMissingColumns=True),
            write_files,
            _INDEX_SCHEMA,
        )
        index.write.parquet(f"{self._folder}/index")

    def index(self) -> DataFrame:
        """Return one row per record with its page id, URL, payload digest, type, file and byte range."""
        return self._spark.read.schema(_INDEX_SCHEMA).parquet(f"{self._folder}/index")

    def read(
        self, selection: DataFrame, gap_bytes: int = 64 << 10, read_bytes: int = 8 << 20
    ) -> DataFrame:
        """Read the record for each selected index row, preserving duplicates.

        Records at most ``gap_bytes`` apart are fetched together, in splits of up to roughly ``read_bytes``.
        Splits are distributed independently, so many tasks can read a large file in parallel.
        """
        locations = selection.select(
            "file",
            "offset",
            "length",
            floor(col("offset") / read_bytes).alias("stretch"),
        )
        read_split = partial(
            _read_record_ranges, folder=self._folder, gap_bytes=gap_bytes
        )
        return map_groups(
            locations,
            ["file", "stretch"],
            read_split,
            _RECORDS_SCHEMA,
            order=["offset"],
        )


def coalesce_ranges(
    ranges: Iterable[tuple[int, int]], gap_bytes: int
) -> Iterator[list[tuple[int, int]]]:
    """Group sorted ``(offset, length)`` ranges so that consecutive ranges in a group are at most ``gap_bytes`` apart."""
    group = []
    for offset, length in ranges:
        if group and offset - sum(group[-1]) > gap_bytes:
            yield group
            group = []
        group.append((offset, length))
    if group:
        yield group


def _write_files(rows: Rows, folder: str, options: ArchiveOptions) -> Iterator[tuple]:
    for first_row in rows:
        file_name = f"{uuid.uuid4().hex}.warc.gz"
        offset = 0
        fs, path = get_executor_file_system(f"{folder}/records/{file_name}")
        with fs.open_output_stream(path, compression=None) as file:
            for row in chain([first_row], rows):
                page, original = (
                    Capture(row["page_id"], row["url"], row["digest"]),
                    None,
                )
                if row["original"] and row["original"]["page_id"] != page.page_id:
                    original = Capture(**row["original"], digest=page.digest)
                record = pack_record(
                    page,
                    row["payload"],
                    original,
                    options.date,
                    options.compression_level,
                )
                length = file.write(record)
                yield *page, (
                    "revisit" if original else "response"
                ), file_name, offset, length
                offset += length
                if offset >= options.file_bytes:
                    break


def _read_record_ranges(rows: Rows, folder: str, gap_bytes: int) -> Iterator[Record]:
    first_row = next(rows)
    fs, path = get_executor_file_system(f"{folder}/records/{first_row['file']}")
    with fs.open_input_file(path) as file:
        for ranges in coalesce_ranges(
            ((row["offset"], row["length"]) for row in chain([first_row], rows)),
            gap_bytes,
        ):
            start = ranges[0][0]
            content = memoryview(file.read_at(sum(ranges[-1]) - start, start))
            for offset, length in ranges:
                yield unpack_record(content[offset - start : offset - start + length])
