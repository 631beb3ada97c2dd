"""Edge case tests for cleaning and enrichment."""

import json
import logging

import pytest
from pyspark.sql.functions import lit

from staylens.plans import cleaning, enrichment
from staylens.plans.market import Market
from staylens.quality.audit import find_invalid_rows
from tests.support.compare import collect_sorted_rows
from tests.support.markets import listing, nights


@pytest.mark.parametrize(
    ("listings", "kept"),
    [
        ([listing(1, "junk"), listing(2, None)], []),
        ([listing(1, "$5")], [(1, 5)]),
        ([listing(1, "junk"), listing(1, "$5"), listing(2, "$7")], [(2, 7)]),
        (
            [listing(None, "$5"), listing(None, "$4"), listing(2, "$5")],
            [(None, 5), (2, 5)],
        ),
        ([listing(1, "-5"), listing(2, "0"), listing(3, "9")], [(1, -5), (2, 0)]),
    ],
    ids=[
        "no price",
        "one price",
        "junk in the first copy",
        "null ids",
        "zero and negative",
    ],
)
def test_clean_listings_deduplicates_and_filters_by_price(make_market, listings, kept):
    assert (
        collect_sorted_rows(
            cleaning.clean_listings(make_market(listings=listings).raw("listings")),
            "id",
            "price",
        )
        == kept
    )


def test_unknown_columns_pass_through_and_stale_metrics_are_replaced(make_market):
    market = make_market(
        listings=[listing(1)],
        reviews=[{"id": 1, "listing_id": 1, "date": "2024-01-01"}],
    )
    extra_columns = {
        "host.since `x`": lit("kept"),
        "reviews_per_month": lit("stale"),
        "listing_id": lit(1),
    }
    listings = cleaning.clean_listings(
        market.raw("listings").withColumns(extra_columns)
    )
    reviews = cleaning.clean_reviews(market.raw("reviews").withColumns(extra_columns))
    enriched_df = enrichment.enrich_listings(listings, market.calendar, reviews)
    assert collect_sorted_rows(enriched_df, *extra_columns) == [("kept", 1.0, 1)]
    assert collect_sorted_rows(reviews, *extra_columns) == [("kept", "stale", 1)]


@pytest.mark.parametrize(
    ("dataset", "absent", "also_absent"),
    [
        ("listings", "price", []),
        ("listings", "bedrooms", []),
        ("calendar", "date", []),
        ("calendar", "price", []),
        ("calendar", "available", ["is_available"]),
        ("reviews", "id", []),
        ("reviews", "date", ["review_year", "review_month", "review_quarter"]),
        ("reviews", "reviewer_id", ["reviews_by_reviewer"]),
        ("reviews", "reviewer_name", []),
        ("reviews", "comments", ["review_length"]),
        ("reviews", "review_scores_rating", []),
    ],
)
def test_cleaning_step_is_skipped_when_column_is_missing(
    spark, awkward_folder, dataset, absent, also_absent
):
    raw_df = Market(spark, awkward_folder).raw(dataset)
    clean = getattr(cleaning, f"clean_{dataset}")
    full_df = clean(raw_df)
    partial_df = clean(raw_df.drop(absent))
    assert partial_df.dtypes == full_df.drop(absent, *also_absent).dtypes
    assert partial_df.count() >= full_df.count()


def test_malformed_dates_are_counted_or_raise_in_strict_mode(make_market, caplog):
    dates = ["2024-01-01", None, "2024-13-01", "2024-13-01", "soon"]
    raw_df = make_market(calendar=[{"date": day} for day in dates]).raw("calendar")
    with caplog.at_level(logging.INFO, "staylens"):
        assert cleaning.check_dates(raw_df, "calendar") == 3
    assert "calendar has 3 malformed dates" in caplog.text
    with pytest.raises(cleaning.MalformedDatesError, match="2024-13-01"):
        cleaning.check_dates(raw_df, "calendar", strict=True)
    assert (
        cleaning.check_dates(raw_df.filter("date IS NULL"), "calendar", strict=True)
        == 0
    )


def test_quarantine_preserves_raw_values_for_each_reason(make_market):
    invalid_row = {"listing_id": 2, "date": "soon", "available": "T", "price": "12d"}
    market = make_market(
        listings=[listing(1)], calendar=[invalid_row, *nights(1, "tf")]
    )
    actual = collect_sorted_rows(
        find_invalid_rows(**market.extracts), "reason", "raw_values"
    )
    reasons = ["bad_date", "bad_flag", "bad_price", "unknown_listing"]
    assert [(reason, json.loads(values)) for reason, values in actual] == [
        (reason, invalid_row) for reason in reasons
    ]


@pytest.mark.parametrize(
    ("days", "rate"),
    [
        ([], 0),
        ([None, "junk"], None),
        (["2024-01-01", "2024-01-20"], 2),
        (["2024-01-01", "2024-04-30"], 0.5),
    ],
    ids=["no reviews", "no dates", "under a month", "four months"],
)
def test_review_rate(make_market, days, rate):
    reviews = [
        {"id": review_id, "listing_id": 1, "date": day}
        for review_id, day in enumerate(days)
    ]
    enriched_df = make_market(listings=[listing(1)], reviews=reviews).enriched
    assert collect_sorted_rows(
        enriched_df, "total_review_count", "reviews_per_month"
    ) == [(len(days), rate)]
