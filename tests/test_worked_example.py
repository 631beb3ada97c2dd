"""End-to-end tests on ten synthetic listing rows with hand-calculated expected results."""

from datetime import datetime

import pytest

from staylens.plans import cleaning
from staylens.plans.market import Market
from staylens.reports.summary import run_summary
from staylens.warehouse.build import build_warehouse, create_temp_warehouse
from tests.support.compare import assert_same_rows, collect_sorted_rows
from tests.support.markets import BIG_ID, nights, write_market

LISTING_COLUMNS = (
    "id",
    "neighbourhood_cleansed",
    "room_type",
    "price",
    "review_scores_rating",
    "availability_365",
)
LISTINGS = [
    (1, "North", "Entire home/apt", "$800.00", 4.8, 100),
    (1, "North", "Entire home/apt", "$1.00", 1.0, 0),
    (2, "North", "Private room", "$2,000.00", 4.0, 250),
    (3, "South", "Shared room", "$500.00", 4.5, 250),
    (4, "South", "Hotel room", "$3,500.00", 4.8, 99),
    (5, None, "Entire home/apt", "$2,500.00", None, None),
    (BIG_ID, "South", "Entire home/apt", "$4,001.00", 3.9, 251),
    (7, "North", "Private room", "$0.00", 5.0, 0),
    (8, "North", "Private room", "on request", 4.9, 120),
    (9, "South", "Entire home/apt", "$90,000.00", 4.9, 120),
]
AVAILABILITY_FLAGS = {
    1: "fffffffttt",
    2: "fffffttttt",
    3: "ffftttttt?",
    5: "f" * 10,
    BIG_ID: "fttttttttt",
    7: "f" * 10,
}
REVIEW_COLUMNS = (
    "id",
    "listing_id",
    "date",
    "reviewer_id",
    "reviewer_name",
    "comments",
)
REVIEWS = [
    (1, 1, "2024-01-01", 10, "Ana", "Great"),
    (1, 1, "2023-01-01", 10, "Ana", "Repeat"),
    (2, 1, "2024-03-31", 10, None, None),
    (3, 2, "2024-04-01", None, "Bo", "ok😀"),
    (4, 9, "2024-08-28", 11, "Cy", "Pricey"),
]


@pytest.fixture(scope="module")
def market(spark, tmp_path_factory):
    tables = {
        "listings": [dict(zip(LISTING_COLUMNS, row)) for row in LISTINGS],
        "calendar": [
            night
            for listing_id, flags in AVAILABILITY_FLAGS.items()
            for night in nights(listing_id, flags)
        ],
        "reviews": [dict(zip(REVIEW_COLUMNS, row)) for row in REVIEWS],
    }
    return Market(spark, write_market(tmp_path_factory.mktemp("example"), **tables))


@pytest.fixture(scope="module")
def warehouse(market):
    warehouse = create_temp_warehouse(market)
    build_warehouse(warehouse)
    return warehouse


def test_price_cap_is_interpolated(market):
    assert market.price_cap == pytest.approx(83_980.07)


def test_clean_reviews(market):
    reviews = cleaning.clean_reviews(market.raw("reviews"))
    assert collect_sorted_rows(
        reviews,
        "id",
        "reviewer_name",
        "review_length",
        "review_quarter",
        "reviews_by_reviewer",
    ) == [
        (1, "Ana", 5, 1, 2),
        (2, "Anonymous", 19, 1, 2),
        (3, "Bo", 3, 2, None),
        (4, "Cy", 6, 3, 1),
    ]


def test_enriched_listings(market):
    measures = (
        "occupancy_rate",
        "estimated_monthly_revenue",
        "investment_score",
        "investment_category",
    )
    expected = [
        (1, 70, 16800, 100, "Excellent", 2, 0.25),
        (2, 50, 30000, 80, "Good", 1, 0.12),
        (3, 40, 6000, 60, "Fair", 0, 0),
        (4, 0, 0, 40, "Poor", 0, 0),
        (5, 100, 75000, 75, "Good", 0, 0),
        (7, 100, 0, 75, "Good", 0, 0),
        (BIG_ID, 10, 12003, 15, "Poor", 0, 0),
    ]
    assert_same_rows(
        collect_sorted_rows(
            market.enriched, "id", *measures, "total_review_count", "reviews_per_month"
        ),
        expected,
    )


def test_fact_listings_grade_ids(warehouse):
    rows = collect_sorted_rows(
        warehouse.read("fact_listings"), "listing_id", "grade_id"
    )
    assert [grade_id for _, grade_id in rows] == [1, 1, 2, 3, 2, 2, 4]


def test_neighbourhood_performance_view(warehouse):
    assert warehouse.read("vw_neighborhood_performance").collect() == [
        ("North", 3, 933, 73.3, 15600, 85.0, 3),
        ("South", 3, 2667, 16.7, 6001, 38.3, 0),
    ]


def test_top_investments_view(warehouse):
    actual = [
        (row.listing_id, row.projected_roi_percent)
        for row in warehouse.read("vw_top_investments").collect()
    ]
    assert actual == [(1, 69.0), (2, 49.3), (7, None), (3, 39.5)]


def test_market_summary_view(warehouse):
    assert [row.value for row in warehouse.read("vw_market_summary").collect()] == [
        "7",
        "1900",
        "52.9%",
        "63.6",
        "4",
    ]


def test_price_segments_view(warehouse):
    assert warehouse.read("vw_price_segments").collect() == [
        ("Premium (R2000-3500)", 2, 50.0, 57.5, 37500),
        ("Mid-Range (R1000-2000)", 1, 50.0, 80.0, 30000),
        ("Luxury (>R3500)", 1, 10.0, 15.0, 12003),
        ("Budget (<R1000)", 3, 70.0, 78.3, 7600),
    ]


def test_run_summary(market):
    assert [
        line
        for _, line in collect_sorted_rows(
            run_summary(market.scored, datetime(2025, 2, 3, 4, 5, 6, 7))
        )
    ] == [
        "ETL Pipeline completed on 2025-02-03 04:05:06",
        "Total listings processed: 7",
        "Average price: R1,900",
        "Average occupancy: 52.9%",
        "Average investment score: 63.6",
        "Top neighborhood: North",
    ]
