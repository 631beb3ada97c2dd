"""Tests for WARC round trips, indexing and range reads. The pages and corrupt records are synthetic."""

import gzip
import hashlib
import re
import zlib

import duckdb
import pytest
from pyspark.errors import AnalysisException

from staylens.llm import queries
from staylens.llm.warc import Archive, ArchiveOptions, coalesce_ranges
from staylens.llm.warc_records import Capture, pack_record, unpack_record
from tests.llm.support import LONG_TEXT, with_conflicting_columns
from tests.support.compare import collect_sorted_rows

PAGE_SCHEMA = "page_id long, url string, html string"
LARGE, SMALL = "é" * 500, "x" * 999
PAGES = [
    *((page_id, f"http://example.com/{page_id}", LARGE) for page_id in range(10, 22)),
    *[
        (1, None, None),
        (2, "", ""),
        (3, "http://example.com/a b\r\nWARC-Type: x/灯", SMALL),
        (4, "u", SMALL),
    ],
    (5, "u", "\r\n\r\nWARC/1.1\r\nContent-Length: 0\r\n\r\n"),
    *[(6, "u", LONG_TEXT), (6, "u", LONG_TEXT), (None, "u", LARGE)],
]


@pytest.fixture(scope="module")
def folder(tmp_path_factory):
    return tmp_path_factory.mktemp("archives") / "with space%20"


@pytest.fixture(scope="module")
def archive(crowded_spark, folder):
    archive = Archive(crowded_spark, str(folder))
    pages = with_conflicting_columns(
        crowded_spark.createDataFrame(PAGES, PAGE_SCHEMA)
    ).repartition(2)
    archive.write(pages, ArchiveOptions(file_bytes=1500))
    return archive


def test_pages_round_trip_as_response_or_revisit_records(archive):
    def make_expected_row(page_id, html):
        payload = (html or "").encode()
        is_revisit = html == LARGE and page_id != 21
        type_fields = ("revisit", 21) if is_revisit else ("response", None)
        return (
            page_id,
            *type_fields,
            len(payload),
            hashlib.sha1(payload).hexdigest(),
            None if is_revisit else payload,
        )

    actual = collect_sorted_rows(archive.read(archive.index()).drop("target_uri"))
    assert sorted(actual, key=repr) == sorted(
        (make_expected_row(page_id, html) for page_id, _, html in PAGES), key=repr
    )


def test_index_covers_each_file_with_contiguous_gzip_members(archive, folder):
    index, records = (
        collect_sorted_rows(archive.index(), "file", "offset", "length"),
        [],
    )
    for file in (folder / "records").iterdir():
        ranges = [
            (offset, length) for name, offset, length in index if name == file.name
        ]
        assert (
            list(coalesce_ranges(ranges, 0)) == [ranges]
            and sum(ranges[-1]) == file.stat().st_size
        )
        records += [
            gzip.decompress(file.read_bytes()[offset : offset + length])
            for offset, length in ranges
        ]
    assert len(records) == len(PAGES)
    assert all(
        re.fullmatch(rb"WARC/1.1\r\n.*\r\n\r\n", record, re.DOTALL)
        for record in records
    )
    content = b"".join(records)
    record_ids, referenced_ids = (
        set(re.findall(rb"\nWARC-%b: (<.*>)" % name, content))
        for name in (b"Record-ID", b"Refers-To")
    )
    assert len(referenced_ids) == 1 and referenced_ids <= record_ids


@pytest.mark.parametrize("gap_bytes", [0, 10**6])
def test_url_filter_reads_only_matching_records(archive, gap_bytes):
    filtered_index = archive.index().filter("url RLIKE '/1[048]$' OR url IS NULL")
    assert collect_sorted_rows(archive.read(filtered_index, gap_bytes), "page_id") == [
        (1,),
        (10,),
        (14,),
        (18,),
    ]


def test_coalesces_nearby_ranges():
    assert list(coalesce_ranges([(0, 10), (15, 5), (26, 4), (26, 4)], 5)) == [
        [(0, 10), (15, 5)],
        [(26, 4), (26, 4)],
    ]


def test_truncated_record_raises():
    with pytest.raises(zlib.error):
        unpack_record(
            pack_record(
                Capture(1, "u", "00" * 20), b"payload", None, "2025-01-01T00:00:00Z", 1
            )[:-3]
        )


def test_write_accepts_empty_input_and_rejects_overwrite(spark, tmp_path):
    archive = Archive(spark, str(tmp_path))
    pages = spark.createDataFrame([], PAGE_SCHEMA)
    archive.write(pages)
    assert archive.read(archive.index()).isEmpty()
    with pytest.raises(AnalysisException):
        archive.write(pages)


def test_sample_matches_reference_sql(spark, sample_folder):
    with duckdb.connect() as connection:
        connection.read_parquet(f"{sample_folder}/pages.parquet").create_view("pages")
        expected = connection.sql(queries.ARCHIVED_PAGES_SQL).to_arrow_table()
    assert collect_sorted_rows(
        queries.archived_pages(spark, sample_folder)
    ) == collect_sorted_rows(expected)
