"""Tests that merges are idempotent and independent of batch order."""

from datetime import date

import pytest

from staylens.changes.merge import CalendarStore, ListingStore
from staylens.plans.market import Market
from staylens.sources.files import SharedPath
from tests.support.compare import assert_same_rows, collect_sorted_rows, run_sql
from tests.support.markets import listing, nights, make_update

OUT_OF_ORDER_BATCH_FILTERS = [
    "src_row % 3 = 2",
    "src_row % 3 = 0",
    "false",
    "src_row % 3 > 0",
]


def test_listing_merge_handles_out_of_order_and_replayed_batches(
    spark, awkward_folder, tmp_path
):
    market = Market(spark, awkward_folder)
    store = ListingStore(spark, str(tmp_path), compact_every=3)
    store.create(market.raw("listings"))
    for batch_filter in OUT_OF_ORDER_BATCH_FILTERS:
        store.merge(market.raw("listing_updates").filter(batch_filter))
    assert_same_rows(
        collect_sorted_rows(store.read()),
        collect_sorted_rows(run_sql(awkward_folder, "upserted_listings")),
    )


@pytest.mark.parametrize(
    ("day", "expected"), [(5, []), (9, [(1, "$7", "updated")])], ids=["older", "newer"]
)
def test_only_newer_update_restores_delisted_listing(
    spark, make_market, tmp_path, day, expected
):
    updates = [
        make_update(8, {"id": 1}, delisted=True),
        make_update(day, listing(1, "$7")),
    ]
    market = make_market(listings=[listing(1)], listing_updates=updates)
    store = ListingStore(spark, str(tmp_path))
    store.create(market.raw("listings"))
    for src_row in (1, 2):
        store.merge(market.raw("listing_updates").filter(f"src_row = {src_row}"))
    assert collect_sorted_rows(store.read(), "id", "price", "outcome") == expected


def test_merge_writes_only_applied_updates_and_quarantines_invalid_keys(
    spark, make_market, tmp_path
):
    updates = [
        *nights(1, "f", date(2025, 2, 1)),
        *nights(None, "f"),
        {"listing_id": 1, "date": "soon"},
    ]
    market = make_market(
        calendar=nights(1, "t" * 40),
        calendar_updates=[make_update(4, row) for row in updates],
    )
    store = CalendarStore(spark, str(tmp_path / "calendar"))
    store.create(market.calendar)
    files_before = set(tmp_path.glob("calendar/*/*.parquet"))
    store.merge(market.raw("calendar_updates"), str(tmp_path / "quarantine"))
    files_after = set(tmp_path.glob("calendar/*/*.parquet"))
    assert (
        files_before < files_after
        and spark.read.parquet(*map(str, files_after - files_before)).count() == 1
    )
    assert collect_sorted_rows(store.read().filter("NOT is_available"), "date") == [
        (date(2025, 2, 1),)
    ]
    quarantined_df = spark.read.parquet(str(tmp_path / "quarantine"))
    assert collect_sorted_rows(quarantined_df, "date", "reason") == [
        ("2025-01-01", "missing_listing"),
        ("soon", "bad_date"),
    ]


@pytest.mark.parametrize(
    ("stop_at", "price"),
    [("changes", "$5"), ("base", "$7")],
    ids=["merging", "compacting"],
)
def test_failure_before_commit_causes_no_data_loss(
    spark, make_market, tmp_path, monkeypatch, stop_at, price
):
    market = make_market(
        listings=[listing(1, "$5"), listing(2, "$6")],
        listing_updates=[make_update(4, listing(1, "$7"))],
    )
    store = ListingStore(spark, str(tmp_path), compact_every=1)
    commit = SharedPath.write_text
    store.create(market.raw("listings"))

    def commit_or_fail(marker, text):
        if marker.qualified().endswith(stop_at):
            raise InterruptedError
        commit(marker, text)

    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(SharedPath, "write_text", commit_or_fail)
        store.merge(market.raw("listing_updates"))
    assert collect_sorted_rows(store.read(), "id", "price") == [(1, price), (2, "$6")]
    store.merge(market.raw("listing_updates"))
    assert collect_sorted_rows(store.read(), "id", "price") == [(1, "$7"), (2, "$6")]
