"""Test CSV deliveries, sinks, databases and scratch space. The malformed files are synthetic."""

import csv
import gzip
import io
import math
import os
import random
from types import SimpleNamespace
from urllib.parse import urlparse

import pytest
from pyspark.sql.functions import expr

from staylens.jobs.ingest import DeliveryStore
from staylens.plans.cleaning import clean_reviews
from staylens.sources import csv_records, csv_text as csv_reading, scratch, steps
from staylens.sources.archive import restore_delivery
from staylens.sources.csv_records import MISSING_VALUE_TOKENS
from staylens.sources.extracts import Delivery, scan_csv_gz
from staylens.sources.sinks import sink_csv
from staylens.streaming.outputs import AppendOnlyTable
from tests.support.compare import assert_same_rows, collect_sorted_rows
from tests.support.markets import EDGE_CASE_TEXTS, BIG_ID, to_csv_text

MOCK_CLUSTER_SESSION = SimpleNamespace(
    conf={}, sparkContext=SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
)


@pytest.fixture
def deliver(spark, tmp_path):
    def write_delivery(files):
        for name, content in files.items():
            data = content.encode() if isinstance(content, str) else content
            (tmp_path / name).parent.mkdir(parents=True, exist_ok=True)
            (tmp_path / name).write_bytes(
                gzip.compress(data)
                if name.endswith(".gz") and "cut" not in name
                else data
            )
        return Delivery(spark, str(tmp_path))

    return write_delivery


def with_folder_column(df):
    return df.withColumn("folder", expr("element_at(split(file_path, '/'), -2)"))


@pytest.mark.parametrize("line_end", ["\n", "\r\n"])
def test_text_is_preserved_except_missing_value_tokens(deliver, line_end):
    texts = [
        *EDGE_CASE_TEXTS,
        *MISSING_VALUE_TOKENS,
        " NA",
        "x" * 400_000,
        '"' * 100_000,
    ]
    content = to_csv_text(
        ["listing_id", "date", "comments"],
        [{"comments": text} for text in texts],
        line_end,
    )
    reviews_df = deliver({"reviews.csv.gz": "\N{BYTE ORDER MARK}" + content}).rows(
        "reviews"
    )
    expected = [None if text in MISSING_VALUE_TOKENS else text for text in texts]
    assert collect_sorted_rows(reviews_df, "record_no", "comments") == list(
        enumerate(expected, start=1)
    )


@pytest.mark.parametrize("quoting", [csv.QUOTE_MINIMAL, csv.QUOTE_ALL])
def test_random_text_from_csv_writer_round_trips(spark, tmp_path, quoting):
    rng = random.Random(1)
    rows = [
        ["".join(rng.choices('a,""\r\n\\ é😀', k=rng.randrange(6))) for _ in "xyz"]
        for _ in range(20_000)
    ]
    with gzip.open(
        tmp_path / "random.csv.gz", "wt", newline="", encoding="utf-8"
    ) as file:
        csv.writer(file, quoting=quoting).writerows(["xyz", *rows])
    expected = [
        (record_no, *(text or None for text in row))
        for record_no, row in enumerate(rows, start=1)
    ]
    assert (
        collect_sorted_rows(scan_csv_gz(spark, str(tmp_path), {}), "record_no", *"xyz")
        == expected
    )


def test_records_are_numbered_padded_and_rejected(deliver):
    content = f'\n"available",listing_id,available\nt,{BIG_ID},x\n\r\nf\nt,3,x,surplus\na\rb, 4 ,x\n""\nf,five'
    delivery = deliver({"calendar.csv.gz": content})
    assert collect_sorted_rows(
        delivery.rows("calendar"), "record_no", "listing_id", "available", "date"
    ) == [
        (1, BIG_ID, "t", None),
        (2, None, "f", None),
        (4, 4, "a\rb", None),
        (5, None, None, None),
        (6, None, "f", None),
    ]
    assert collect_sorted_rows(
        delivery.files, "records", "surplus_records", "short_records"
    ) == [(6, 1, 3)]
    rejected = collect_sorted_rows(delivery.rejects(), "reason", "record_no", "record")
    assert rejected == [("surplus_fields", 3, "t,3,x,surplus")]


@pytest.mark.parametrize(("records", "is_spread"), [(30_000, False), (400_000, True)])
def test_record_numbers_are_sequential_in_large_file(deliver, records, is_spread):
    content = "listing_id,available\n" + "".join(
        f'{listing_id},"t\n"\n' for listing_id in range(1, records + 1)
    )
    calendar_df = deliver({"calendar.csv.gz": content}).rows("calendar")
    assert calendar_df.selectExpr(
        "count(*)", "count_if(record_no = listing_id)"
    ).first() == (records, records)
    assert (len(calendar_df.inputFiles()) > 2) == is_spread


def test_every_file_gets_status_without_failing_job(deliver):
    delivery = deliver(
        {
            "a/calendar.csv.gz": "",
            "b/calendar.csv.gz": "Listing_ID,date\n1,x\n",
            "c/photos.csv.gz": "a\n1\n",
            "d/calendar-2025.csv.gz": "listing_id,available",
            "e/calendar.csv.gz": 'listing_id,available\n1,"never closed\n2,t\n',
            "f/calendar.csv.gz": b"listing_id,available\n1,\xff\xfe\n",
            "g/calendar.csv": "listing_id,available\n1,t\n",
        }
    )
    assert collect_sorted_rows(
        with_folder_column(delivery.files),
        "folder",
        "status",
        "missing_names",
        "records",
    ) == [
        ("a", "empty", None, None),
        ("b", "missing_columns", "available,listing_id", None),
        ("c", "unknown_dataset", None, None),
        ("d", "ok", None, 0),
        ("e", "ok", None, 2),
        ("f", "ok", None, 1),
        ("g", "not_gzip", None, None),
    ]
    reasons = {
        "a": "empty",
        "b": "missing_columns",
        "c": "unknown_dataset",
        "e": "unclosed_quote",
        "g": "not_gzip",
    }
    assert (
        dict(
            collect_sorted_rows(
                with_folder_column(delivery.rejects()), "folder", "reason"
            )
        )
        == reasons
    )


def compress_and_truncate(content):
    compressed = gzip.compress(content.encode())
    return compressed[: len(compressed) // 2]


def test_corrupt_files_are_fully_rejected_while_valid_files_load(deliver):
    content = "listing_id,available\n" + "".join(
        f"{listing_id},t\n" for listing_id in range(200_000)
    )
    compressed = gzip.compress(b"listing_id,available\n1,t\n")
    corrupt_files = {
        "cut": compress_and_truncate(content),
        "cut checksum": compressed[:-8] + bytes(8),
        "cut plain": b"listing_id,available\n",
    }
    files = {
        f"{folder}/calendar.csv.gz": data for folder, data in corrupt_files.items()
    }
    delivery = deliver(
        {**files, "whole/calendar.csv.gz": "listing_id,available\n-1,f\n"}
    )
    assert dict(
        collect_sorted_rows(with_folder_column(delivery.rejects()), "folder", "reason")
    ) == dict.fromkeys(corrupt_files, "damaged")
    assert collect_sorted_rows(delivery.raw_table("calendar"), "listing_id") == [(-1,)]


def test_streaming_read_of_large_file_gives_same_result(deliver, monkeypatch):
    monkeypatch.setattr(csv_records, "_STREAMED_ABOVE_BYTES", 10)
    content = "listing_id,available\n1,t\n2,f\n"
    delivery = deliver(
        {
            "a b%/calendar.csv.gz": content,
            "cut/calendar.csv.gz": compress_and_truncate(content),
        }
    )
    assert collect_sorted_rows(delivery.files, "status", "records") == [
        ("damaged", None),
        ("ok", 2),
    ]


@pytest.mark.parametrize(
    "last", ["1000,t", '1000,"t"'], ids=["no later quote", "a later quoted field"]
)
def test_unclosed_quote_rejects_only_its_own_line(deliver, last):
    lines = [
        "listing_id,available",
        '0,"stray',
        *(f"{listing_id},t" for listing_id in range(1, 1000)),
        last,
    ]
    delivery = deliver({"calendar.csv.gz": "\n".join(lines)})
    assert collect_sorted_rows(
        delivery.rows("calendar"), "listing_id", "available"
    ) == [(listing_id, "t") for listing_id in range(1, 1001)]
    assert collect_sorted_rows(delivery.rejects(), "reason", "record_no", "record") == [
        ("unclosed_quote", 1, '0,"stray')
    ]


def test_no_text_is_lost_with_random_quotes_and_small_size_limits(monkeypatch):
    monkeypatch.setattr(csv_reading, "_BLOCK_CHARACTERS", 7)
    monkeypatch.setattr(csv_reading, "_LONGEST_RECORD_BYTES", 60)
    rng = random.Random(2)
    for _ in range(150):
        text = "\n".join(
            "".join(rng.choices('aaaa,,"', k=rng.randint(1, 5))) for _ in range(30)
        )
        batches = csv_reading.read_records(io.BytesIO(gzip.compress(text.encode())))
        assert (
            "\n".join(
                record
                for batch in batches
                for record in batch.field("record").to_pylist()
            )
            == text
        )


def test_shared_file_id_does_not_duplicate_reviews(deliver):
    files = {
        f"file_id=1/reviews-{review_id}.csv.gz": f"id,reviewer_id,listing_id,date\n{review_id},5,1,x\n"
        for review_id in (1, 2)
    }
    assert collect_sorted_rows(
        clean_reviews(deliver(files).raw_table("reviews")), "id", "reviews_by_reviewer"
    ) == [(1, 2), (2, 2)]


def test_columns_beyond_limit_are_stored_in_one_json_column(deliver, monkeypatch):
    monkeypatch.setattr("staylens.sources.extracts._MAX_COLUMNS", 1)
    raw_df = deliver(
        {"calendar.csv.gz": "listing_id,available,a,b,c\n1,t,x,y,z\n"}
    ).raw_table("calendar")
    assert collect_sorted_rows(raw_df, "a", "further_fields") == [
        ("x", '{"b":"y","c":"z"}')
    ]


def test_ingest_loads_each_file_exactly_once_after_interruption(
    spark, deliver, tmp_path, monkeypatch
):
    def ingest(folder):
        outcomes_df = DeliveryStore(spark, str(tmp_path / "store")).ingest(
            str(tmp_path / folder)
        )
        return collect_sorted_rows(outcomes_df, "file_id", "outcome", "stored_rows")

    def interrupt(*_):
        raise InterruptedError

    content = "listing_id,available\n1,t\n2,f\n3,t,surplus\n"
    first_delivery = {
        "first/file_id=1": content,
        "first/cut/file_id=2": compress_and_truncate(content),
        "first/file_id=3": "listing_id\n1\n",
    }
    second_delivery = {"second/file_id=1": content, "second/file_id=2": content}
    deliver(
        {
            f"{folder}/calendar.csv.gz": data
            for folder, data in (first_delivery | second_delivery).items()
        }
    )
    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(AppendOnlyTable, "write", interrupt)
        ingest("second")
    assert ingest("first") == [(1, "loaded", 2), (2, "damaged", 0), (3, "rejected", 0)]
    assert ingest("second") == [(1, "skipped", 2), (2, "loaded", 2)]
    store = DeliveryStore(spark, str(tmp_path / "store"))
    stored_rows = collect_sorted_rows(
        store.rows("calendar"), "delivery", "file_id", "listing_id"
    )
    assert stored_rows == [(1, 1, 1), (1, 1, 2), (2, 2, 1), (2, 2, 2)]
    expected_quarantine = [
        (1, 1, "surplus_fields"),
        (1, 2, "damaged"),
        (1, 3, "missing_columns"),
        (2, 2, "surplus_fields"),
    ]
    assert (
        collect_sorted_rows(store.quarantine(), "delivery", "file_id", "reason")
        == expected_quarantine
    )


def test_sample_listings_round_trip_through_gzip_csv(spark, sample_folder):
    raw_rows = collect_sorted_rows(
        spark.read.parquet(f"{sample_folder}/listings.parquet"),
        "id",
        "latitude",
        "description",
    )
    expected = [
        (listing_id, latitude, None if text in MISSING_VALUE_TOKENS else text)
        for listing_id, latitude, text in raw_rows
    ]
    actual = collect_sorted_rows(
        steps.scan_csv_gz(spark, sample_folder), "id", "latitude", "description"
    )
    assert sorted(actual, key=repr) == sorted(expected, key=repr)


def test_quote_inside_unquoted_field_is_literal(deliver):
    content = 'comments,listing_id,date\na 5" screen,1,x\n"two\n""lines""",2,x\n'
    reviews_df = deliver({"reviews.csv.gz": content}).rows("reviews")
    assert collect_sorted_rows(reviews_df, "listing_id", "comments") == [
        (1, 'a 5" screen'),
        (2, 'two\n"lines"'),
    ]


def test_unknown_columns_are_preserved_without_name_collisions(deliver):
    wide_csv = "listing_id,available,PRICE,,a.b\n1,t,p,q,r\n"
    narrow_csv = "listing_id,available\n2,f"
    raw_df = deliver(
        {"a/calendar.csv.gz": wide_csv, "b/calendar.csv.gz": narrow_csv}
    ).raw_table("calendar")
    assert collect_sorted_rows(
        raw_df, "listing_id", "price", "PRICE_", "unnamed", "a.b"
    ) == [
        (1, None, "p", "q", "r"),
        (2, None, None, None, None),
    ]


def test_archive_restores_identically_across_file_systems(
    spark, awkward_folder, tmp_path
):
    session = spark.newSession()
    session.conf.set("fs.viewfs.mounttable.elsewhere.link./shared", tmp_path.as_uri())
    archive_df = session.read.parquet(f"{awkward_folder}/extract_files.parquet")
    mounted, remote = (
        Delivery(session, restore_delivery(archive_df, folder))
        for folder in (str(tmp_path / "mounted"), "viewfs://elsewhere/shared/remote")
    )
    assert collect_sorted_rows(remote.files.drop("file_path")) == collect_sorted_rows(
        mounted.files.drop("file_path")
    )
    assert collect_sorted_rows(remote.rows("reviews")) == collect_sorted_rows(
        mounted.rows("reviews")
    )


def test_csv_scan_casts_columns_by_name_and_raises_on_extra_fields(spark, tmp_path):
    (tmp_path / "good.csv.gz").write_bytes(
        gzip.compress(b"note,size\nhi,2.5\nho,big\n")
    )
    (tmp_path / "bad.csv.gz").write_bytes(gzip.compress(b"note\nhi,ho\n"))
    scanned_df = scan_csv_gz(spark, str(tmp_path / "good.csv.gz"), {"size": "double"})
    assert collect_sorted_rows(scanned_df, "record_no", "size", "note") == [
        (1, 2.5, "hi"),
        (2, None, "ho"),
    ]
    with pytest.raises(ValueError, match="Record 1 of .*bad.csv.gz"):
        scan_csv_gz(spark, str(tmp_path), {})


def test_csv_export_round_trips_and_overwrites_previous_output(spark, tmp_path):
    numbers = [0.1 + 0.2, 1e-320, -1e300, math.inf, math.nan, None]
    rows = [
        (text, BIG_ID + n, numbers[n % len(numbers)], text)
        for n, text in enumerate(EDGE_CASE_TEXTS)
    ]
    df = spark.createDataFrame(
        rows, "first string, id long, number double, last string"
    )
    sink_csv(df.limit(3), str(tmp_path))
    actual = collect_sorted_rows(
        sink_csv(df.repartition(3), str(tmp_path)), "id", "first", "number", "last"
    )
    assert_same_rows(
        actual,
        [
            (row_id, text or None, number, text or None)
            for text, row_id, number, _ in rows
        ],
    )
    assert [path.read_bytes().split(b"\n")[0] for path in tmp_path.glob("*.csv")] == [
        b"first,id,number,last"
    ] * 3


def test_scratch_space_must_be_accessible_to_cluster_executors(spark, monkeypatch):
    monkeypatch.setattr(scratch, "runs_in_one_process", lambda _: False)
    with monkeypatch.context() as patch, pytest.raises(
        RuntimeError, match="all executors can reach"
    ):
        patch.setattr(scratch.SharedPath, "write_text", lambda *_: None)
        scratch.create_scratch_folder(spark, "test")
    assert scratch.create_scratch_folder(spark, "test")


def test_scratch_scope_removes_only_folders_created_inside_it(spark):
    outer_path = urlparse(scratch.create_scratch_folder(spark, "test")).path
    with scratch.scratch_scope():
        inner_path = urlparse(scratch.create_scratch_folder(spark, "test")).path
        assert os.path.isdir(inner_path)
    assert os.path.isdir(outer_path) and not os.path.exists(inner_path)
