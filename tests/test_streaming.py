"""Test that streaming jobs neither lose nor duplicate records on failure or restart."""

import re
from functools import partial

import pytest

from staylens.plans.market import Market
from staylens.sources.feeds import read_feed_stream
from staylens.sources.files import SharedPath
from staylens.streaming.listings import (
    ListingScores,
    NeighbourhoodPerformance,
    PriceAlerts,
)
from staylens.streaming.nights import CalendarIngest, CurrentOccupancy, MarketWindows
from staylens.streaming.outputs import AppendOnlyTable, KeyedTable
from tests.support.compare import assert_same_rows, physical_plan, collect_sorted_rows
from tests.support.markets import listing, nights, make_update


@pytest.fixture(scope="module")
def market(spark, awkward_folder):
    return Market(spark, awkward_folder)


def test_ingest_batch_replay_is_idempotent(spark, market, tmp_path):
    job = CalendarIngest(spark, str(tmp_path / "job"))
    input_path = str(tmp_path / "inbox")
    market.raw("calendar").write.parquet(input_path)
    job.start(read_feed_stream(spark, input_path, job.feed)).awaitTermination()
    for commit in (tmp_path / "job" / "checkpoint" / "commits").iterdir():
        commit.unlink()
    job.start(read_feed_stream(spark, input_path, job.feed)).awaitTermination()
    assert collect_sorted_rows(job.read()) == collect_sorted_rows(market.calendar)


def test_alerts_compare_against_last_accepted_price(spark, make_market, tmp_path):
    price_updates = [
        (4, "100"),
        (5, "119"),
        (3, "999"),
        (5, "999"),
        (6, "junk"),
        (7, "100"),
        (8, "120"),
        (9, "96"),
    ]
    market = make_market(
        listing_updates=[
            make_update(day, listing(1, price)) for day, price in price_updates
        ]
    )
    alerts_df = PriceAlerts(spark, str(tmp_path)).backfill(market, batches=2)
    assert collect_sorted_rows(alerts_df, "src_row", "previous_price", "direction") == [
        (7, 100, "up"),
        (8, 120, "down"),
    ]


def test_stored_report_matches_view_with_extreme_prices(spark, make_market, tmp_path):
    make_east_listing = partial(listing, 5, neighbourhood_cleansed="East")
    market = make_market(
        listings=[
            listing(1, "-1e30"),
            *(listing(listing_id, "100") for listing_id in (2, 3, 4)),
            make_east_listing("100"),
        ],
        listing_updates=[
            make_update(4, make_east_listing("-3.3e300")),
            make_update(5, make_east_listing("7")),
        ],
    )
    job = NeighbourhoodPerformance(spark, str(tmp_path), market)
    actual = collect_sorted_rows(
        job.backfill(market, batches=2),
        "neighbourhood_name",
        "total_listings",
        "avg_daily_rate",
    )
    assert_same_rows(actual, [("East", 1, 7), ("North", 4, -2.5e29)])


@pytest.mark.parametrize(
    "job_type",
    [CurrentOccupancy, ListingScores, NeighbourhoodPerformance, MarketWindows],
)
def test_single_listing_batch_reads_only_its_bucket(
    crowded_spark, make_market, tmp_path, written, job_type
):
    folder = make_market(
        listings=[listing(1), listing(2)],
        calendar=nights(1, "tt") + nights(2, "f"),
        listing_updates=[make_update(4, listing(1))],
        calendar_updates=[make_update(4, *nights(1, "f"))],
    ).folder
    market = Market(crowded_spark, folder)
    job = job_type(crowded_spark, str(tmp_path), market)
    written.clear()
    job.process(market.raw(job.feed), 0)
    input_files = [(path, df) for df in written for path in df.inputFiles()]
    assert not any(
        path.endswith(("/calendar.parquet", "/listings.parquet"))
        for path, _ in input_files
    )
    lookup_plans = [physical_plan(df) for path, df in input_files if "batch=-1" in path]
    assert lookup_plans and all(
        re.search(r"_slot#\d+ = \d+", plan) and "_sieve_word" in plan
        for plan in lookup_plans
    )


def test_first_updates_are_materialized_before_calendar_lookup(
    spark, make_market, tmp_path, monkeypatch
):
    market = make_market(
        calendar=nights(1, "tt"),
        calendar_updates=[make_update(4, night) for night in nights(1, "ff")],
    )
    job = CurrentOccupancy(spark, str(tmp_path), market)
    updates_df = market.raw("calendar_updates")
    job.process(updates_df.orderBy("date").limit(1), 0)
    original_slot_filter = AppendOnlyTable.slot_filter
    plans = []

    def slot_filter_spy(table, keys_df):
        plans.append(physical_plan(keys_df))
        return original_slot_filter(table, keys_df)

    monkeypatch.setattr(AppendOnlyTable, "slot_filter", slot_filter_spy)
    job.process(updates_df, 1)
    assert plans and not any("Join" in plan for plan in plans)
    assert collect_sorted_rows(job.read(), "calendar_rows", "occupied_rows") == [(2, 2)]


def test_keyed_table_reads_only_latest_snapshot_and_later_changes(spark, tmp_path):
    table = KeyedTable(
        spark, str(tmp_path), ["key"], "key INT, total BIGINT", snapshot_every=2
    )
    for batch_id in range(4):
        table.accumulate(
            spark.range(batch_id, 4).selectExpr("id AS key", "1 AS total"), batch_id
        )
    assert collect_sorted_rows(table.read()) == [(0, 1), (1, 2), (2, 3), (3, 4)]
    assert collect_sorted_rows(table.read(before=2)) == [(0, 1), (1, 2), (2, 2), (3, 2)]
    folders = {tuple(path.split("/")[-3:-1]) for path in table.read().inputFiles()}
    assert folders == {("snapshots", "batch=2"), ("changes", "batch=3")}


def test_uncommitted_batch_is_ignored_then_overwritten(spark, tmp_path):
    table = AppendOnlyTable(spark, str(tmp_path), "id BIGINT")
    spark.range(5).write.parquet(str(tmp_path / "batch=0"))
    assert table.read().isEmpty()
    table.write(spark.range(2), 0)
    assert collect_sorted_rows(table.read()) == [(0,), (1,)]
