"""Test reports on two small synthetic markets against hand-calculated values.

The first market's listings, after deduplicating listing 1 and dropping listing 6 (no price):

    id  place  room     price  occupancy  revenue  score
    1   North  entire   1500   75         33750    30 + 40 + 20 + 10 = 100
    2   North  entire   3000   50         45000    10 + 30 + 15 + 5 = 60
    3   South  private  3000   100        90000    10 + 40 + 10 + 0 = 60
    4   none   private  0      0          0        10 + 5 + 5 + 0 = 20
"""

from concurrent.futures import ThreadPoolExecutor
from datetime import date, datetime

import pytest

from staylens.cli import discover_queries
from staylens.reports.rankings import strong_buy_shortlist
from staylens.reports.summary import sort_report
from tests.support.compare import assert_same_rows, collect_sorted_rows
from tests.support.markets import listing, nights, make_update, write_market

SUNDAY = date(2024, 12, 29)
MONDAY = date(2024, 12, 30)
TUESDAY = date(2024, 12, 31)
NEW_YEAR = date(2025, 1, 1)
NEXT_SUNDAY = date(2025, 1, 5)
DECEMBER = date(2024, 12, 1)
ROOM = {"room_type": "Private room"}
SOUTH = {"neighbourhood_cleansed": "South"}


def make_review(
    review_id, listing_id, reviewer_id, review_date, rating=None, comments=None
):
    optional_fields = {"review_scores_rating": rating, "comments": comments}
    return {
        "id": review_id,
        "listing_id": listing_id,
        "reviewer_id": reviewer_id,
        "date": review_date,
        **optional_fields,
    }


def make_calendar_update(day, available_flag, price):
    return make_update(day, *nights(1, available_flag, date(2024, 10, 20), price))


def october_timestamp(day):
    return datetime(2024, 10, day)


INITIAL_LOAD_TABLES = {
    "listings": [
        listing(1, "$1,500", host_id=7, review_scores_rating=4.8, availability_365=100),
        listing(2, "$3,000", host_id=8, review_scores_rating=4.5, availability_365=99),
        listing(
            3,
            "3000",
            host_id=8,
            review_scores_rating=4.0,
            availability_365=251,
            **ROOM,
            **SOUTH,
        ),
        listing(4, "$0", neighbourhood_cleansed=None, **ROOM),
        listing(1, "$9"),
        listing(6, " "),
    ],
    "calendar": [
        *nights(1, "fft", SUNDAY),
        *nights(1, "f", NEW_YEAR, price=None),
        *nights(2, "t      f", SUNDAY, "$400"),
        *nights(3, "f", MONDAY) * 2,
        {"listing_id": 99, "date": "soon", "available": "t"},
    ],
    "reviews": [
        make_review(1, 1, 50, "2023-03-31", 4.0, "good"),
        make_review(1, 1, 50, "2024-03-31", 1.0, "a later copy"),
        make_review(2, 1, 50, "2024-01-01", 5.0, "x"),
        make_review(3, 2, 51, "2024-01-25"),
        make_review(4, 99, 52, "2023-01-30", 3.0, ""),
    ],
    "neighbourhoods": [{"neighbourhood_name": "North", "area": "Coast"}],
    "holidays": [{"holiday_date": NEW_YEAR}] * 2,
}

INCREMENTAL_LOAD_TABLES = {
    "listings": [listing(1, "$1,000"), listing(2, "$1,000")],
    "calendar": nights(1, "t", date(2024, 10, 20)),
    "listing_updates": [
        make_update(9, listing(1, "$1,000")),
        make_update(9, listing(1, "$7")),
        make_update(3, listing(1, "1000.0")),
        make_update(5, listing(1, "$500")),
        make_update(6, {"id": 2}, delisted=True),
        make_update(6, listing(3, "$1,000")),
    ],
    "calendar_updates": [
        make_calendar_update(21, "f", "$1,000"),
        make_calendar_update(4, "t", "$800"),
        make_calendar_update(14, "t", None),
        make_calendar_update(5, "f", "$750"),
        make_update(6, *nights(2, "t")),
    ],
}

# Query name -> (row filter, columns to compare, expected rows). An empty column string selects all columns.
EXPECTED_INITIAL_LOAD = {
    "dim_date": (
        "date_id <= '2025-01-01'",
        "",
        [
            (SUNDAY, 2024, 4, 12, "December", 52, 29, "Sunday", True, False),
            (MONDAY, 2024, 4, 12, "December", 1, 30, "Monday", False, False),
            (TUESDAY, 2024, 4, 12, "December", 1, 31, "Tuesday", False, False),
            (NEW_YEAR, 2025, 1, 1, "January", 1, 1, "Wednesday", False, True),
        ],
    ),
    "listing_monthly_revenue": (
        "true",
        "",
        [
            (1, DECEMBER, 3, 2, 200, 100, 200),
            (1, NEW_YEAR, 1, 1, 1500, 1500, 1700),
            (2, DECEMBER, 1, 0, 0, None, 0),
            (2, NEW_YEAR, 1, 1, 400, 400, 400),
            (3, DECEMBER, 2, 2, 200, 100, 200),
        ],
    ),
    "project_fact_columns": (
        "true",
        "listing_id grade_id estimated_annual_revenue total_review_count",
        [(1, 1, 405_000, 2), (2, 2, 540_000, 1), (3, 2, 1_080_000, 0), (4, 4, 0, 0)],
    ),
    "etl_completion_report": (
        "true",
        "",
        [
            (
                6,
                9,
                5,
                4,
                4,
                4,
                1875,
                56.25,
                42187.5,
                60,
                0.75,
                1,
                2,
                0,
                1,
                date(2023, 1, 30),
                date(2024, 1, 25),
                12,
            )
        ],
    ),
    "top_neighbourhoods": (
        "true",
        "",
        [(1, "South", 90000, 3000, 100), (2, "North", 39375, 2250, 62.5)],
    ),
    "dashboard_kpis": ("true", "", [(4, 1875, 56.25, 1, 60, -10)]),
    "price_occupancy_grid": (
        "true",
        "",
        [(0, 0, 1), (1500, 70, 1), (3000, 50, 1), (3000, 100, 1)],
    ),
    "grade_distribution": (
        "true",
        "grade_id score_min score_max listings share_percent",
        [(1, 80, 100, 1, 25), (2, 60, 79, 2, 50), (3, 40, 59, 0, 0), (4, 0, 39, 1, 25)],
    ),
    "neighbourhood_vs_market": (
        "true",
        "",
        [
            ("North", 2, 39375, 62.5 * 360 / 365, -100 / 15, -100 / 6),
            ("South", 1, 90000, 100 * 360 / 365, 340 / 3, 100 / 3),
        ],
    ),
    "price_sweet_spot": ("true", "", [("below", 1, 0, 0), ("inside", 3, 75, 2)]),
    "property_type_comparison": (
        "true",
        "",
        [("Entire Home", 2, 39375, 0.875), ("Private Room", 2, 45000, 1)],
    ),
    "market_cube": (
        "NOT by_category AND NOT by_segment",
        "place_level area neighbourhood_name listings hosts high_potential avg_price",
        [
            ("area", None, None, 2, 1, 0, 1500),
            ("area", "Coast", None, 2, 2, 1, 2250),
            ("market", None, None, 4, 2, 1, 1875),
            ("neighbourhood", None, None, 1, 0, 0, 0),
            ("neighbourhood", None, "South", 1, 1, 0, 3000),
            ("neighbourhood", "Coast", "North", 2, 2, 1, 2250),
        ],
    ),
    "metric_correlations": (
        "metric_b = 'price' AND metric_a IN ('accommodates', 'investment_score')",
        "",
        [
            ("accommodates", "price", 4, None),
            ("investment_score", "price", 4, 60_000 / (3200 * 6_187_500) ** 0.5),
        ],
    ),
    "strong_buy_shortlist": ("true", "", [(1, "North", 100, 33750, 1, 1)]),
    "peer_benchmark": (
        "true",
        "",
        [
            (1, 2, 1500, 2250, 0, 75, 62.5, 1),
            (2, 2, 3000, 2250, 50, 50, 62.5, 2),
            (3, 1, 3000, 3000, 0, 100, 100, 1),
        ],
    ),
    "host_portfolios": (
        "true",
        "",
        [(7, 1, 1, 1, 2, 33750, 75, 20, 1), (8, 2, 2, 0, 1, 135_000, 75, 80, 2)],
    ),
    "seasonality": (
        "true",
        "",
        [(1, 2, 100, 2250, 100 / 3), (12, 6, 200 / 3, 1500, -100 / 9)],
    ),
    "weekend_holiday_premium": (
        "true",
        "",
        [
            ("North", "holiday", 1, 100, None, None),
            ("North", "weekday", 2, 50, 100, 1),
            ("North", "weekend", 3, 200 / 3, 300, 3),
            ("South", "weekday", 2, 100, 100, 1),
        ],
    ),
    "rolling_neighbourhood_occupancy": (
        "neighbourhood_name = 'North'",
        "date nights occupancy_rate occupancy_7d occupancy_30d",
        [
            (SUNDAY, 2, 50, 50, 50),
            (MONDAY, 1, 100, 200 / 3, 200 / 3),
            (TUESDAY, 1, 0, 50, 50),
            (NEW_YEAR, 1, 100, 60, 60),
            (NEXT_SUNDAY, 1, 100, 75, 200 / 3),
        ],
    ),
    "review_growth": (
        "true",
        "",
        [
            ("North", 2023, 1, 1, 1, 4, 4, 0, None),
            ("North", 2024, 1, 2, 2, 10, 5, 1, 2),
        ],
    ),
    "reviewer_cohorts": (
        "true",
        "",
        [
            (date(2023, 1, 1), 0, 2, 2, 100),
            (date(2023, 1, 1), 4, 1, 1, 50),
            (date(2024, 1, 1), 0, 1, 1, 100),
        ],
    ),
    "profile_raw_columns": (
        "column_name IN ('price', 'host_id')",
        "",
        [
            ("calendar", "price", 9, 2, 2, 0, 7),
            ("listings", "host_id", 6, 3, 2, None, None),
            ("listings", "price", 6, 0, 6, 1, 6),
        ],
    ),
    "cleaning_audit": ("true", "", [(6, 1, 1, 0, 3000, 4, 1, 4, 4, 1, 4, 4, 1)]),
    "calendar_coverage": (
        "true",
        "",
        [
            (1, 4, SUNDAY, NEW_YEAR, 0, 0, 0, 0, 1, 99),
            (2, 2, SUNDAY, NEXT_SUNDAY, 6, 6, 0, 0, 1, 98),
            (3, 1, MONDAY, MONDAY, 0, 0, 1, 0, 0, 251),
            (4, 0, None, None, 0, 0, 0, 0, 0, None),
        ],
    ),
}

EXPECTED_INCREMENTAL_LOAD = {
    "listing_history": (
        "true",
        "id version_no valid_from valid_to price delisted",
        [
            (1, 1, None, october_timestamp(5), 1000, False),
            (1, 2, october_timestamp(5), october_timestamp(9), 500, False),
            (1, 3, october_timestamp(9), None, 1000, False),
            (2, 1, None, october_timestamp(6), 1000, False),
            (2, 2, october_timestamp(6), None, None, True),
            (3, 1, october_timestamp(6), None, 1000, False),
        ],
    ),
    "nightly_price_as_of": ("true", "", [(1, 3, 3, 1, 1.1), (2, 1, 0, 0, None)]),
    "booking_pace": (
        "true",
        "lead_weeks pairs booked released booked_value",
        [(-1, 1, 1, 0, 0), (0, 1, 0, 1, 0), (2, 1, 1, 0, 800)],
    ),
    "grade_migration": (
        "true",
        "",
        [
            ("Absent", "Fair", 1, None, 0),
            ("Fair", "Absent", 1, 0, None),
            ("Fair", "Good", 1, 0, 30000),
        ],
    ),
}
EXPECTED = EXPECTED_INITIAL_LOAD | EXPECTED_INCREMENTAL_LOAD


@pytest.fixture(scope="module")
def results(spark, tmp_path_factory):
    initial_folder, incremental_folder = (
        write_market(tmp_path_factory.mktemp("market"), **tables)
        for tables in (INITIAL_LOAD_TABLES, INCREMENTAL_LOAD_TABLES)
    )

    def run_query(query):
        condition, columns, _ = EXPECTED[query]
        result_df = discover_queries()[query](
            spark,
            initial_folder if query in EXPECTED_INITIAL_LOAD else incremental_folder,
        )
        return collect_sorted_rows(result_df.filter(condition), *columns.split())

    with ThreadPoolExecutor(max_workers=6) as pool:
        yield {query: pool.submit(run_query, query) for query in EXPECTED}


@pytest.mark.parametrize("query", EXPECTED)
def test_report_matches_hand_calculated_values(results, query):
    assert_same_rows(results[query].result(), EXPECTED[query][2])


def test_shortlist_includes_all_ties_at_cutoff(spark):
    def get_shortlist_ranks(scores):
        scored_df = spark.createDataFrame(
            enumerate(scores), "id long, investment_score int"
        )
        scored_df = scored_df.selectExpr(
            "*", "'North' AS neighbourhood_cleansed", "0D AS estimated_monthly_revenue"
        )
        return [
            rank
            for (rank,) in collect_sorted_rows(
                strong_buy_shortlist(scored_df), "market_rank"
            )
        ]

    assert get_shortlist_ranks([100, 95, 90, 90, 90, *[50] * 15]) == [1, 2, 3, 3, 3]
    assert get_shortlist_ranks([100, 95, 90, 85, *[50] * 16]) == [1, 2, 3]


def test_sort_report_puts_nulls_first_and_breaks_ties_by_name(spark):
    report_df = spark.createDataFrame(
        [("d", 1), ("c", 5), ("a", None), ("b", 5), ("e", 9)], "name string, figure int"
    )
    assert [
        row.name for row in sort_report(report_df, "figure", "name").collect()
    ] == list("aebcd")


def test_neighbourhoods_are_repaired_by_name_spelling_or_position(spark, make_market):
    def make_listing(listing_id, name, metres_north):
        return listing(
            listing_id,
            neighbourhood_cleansed=name,
            latitude=10 + metres_north / 111_195,
            longitude=20.0,
        )

    with_neighbourhood = [
        make_listing(1, "North", 0),
        make_listing(2, " ÉCOLE ", 600),
        make_listing(3, "NORTH", 10),
        make_listing(4, "Ecole", 10),
        make_listing(5, "\tÉcole", 10),
    ]
    without_neighbourhood = [
        make_listing(6, None, 10),
        make_listing(7, "  ", 1590),
        make_listing(8, "", 1610),
        listing(9, neighbourhood_cleansed=None),
    ]
    neighbourhoods = [
        {"neighbourhood_name": name, "area": name[0]}
        for name in ("North", "north", "École")
    ]
    folder = make_market(
        listings=with_neighbourhood + without_neighbourhood,
        neighbourhoods=neighbourhoods,
    ).folder
    actual = collect_sorted_rows(
        discover_queries()["repair_neighbourhoods"](spark, folder),
        "id",
        "area",
        "matched_by",
    )
    expected_matches = {
        1: ("N", "exact"),
        2: ("É", "spelling"),
        6: ("N", "position"),
        7: ("É", "position"),
    }
    assert actual == [
        (listing_id, *expected_matches.get(listing_id, (None, "none")))
        for listing_id in range(1, 10)
    ]
