"""Test the physical plan properties that the jobs rely on at scale."""

import re

import pytest

from staylens.cli import discover_queries
from staylens.plans.market import Market
from staylens.warehouse import views
from tests.support.compare import physical_plan

LARGE_QUERIES = [
    "clean_reviews",
    "enrich_listings",
    "vw_top_investments",
    "market_cube",
    "seasonality",
    "weekend_holiday_premium",
    "rolling_neighbourhood_occupancy",
    "calendar_coverage",
    "nightly_price_as_of",
    "review_growth",
]


@pytest.mark.parametrize("name", LARGE_QUERIES)
def test_plan_has_no_python_udfs_nested_loops_or_forced_broadcasts(
    crowded_spark, awkward_folder, name
):
    plan = physical_plan(discover_queries()[name](crowded_spark, awkward_folder))
    assert not re.search("Python|InArrow|InPandas|Cartesian|Broadcast", plan)


@pytest.mark.parametrize(
    ("name", "shuffles"),
    [
        ("clean_calendar", 0),
        ("occupancy_by_listing", 1),
        ("clean_listings", 1),
        ("nightly_price_as_of", 1),
    ],
)
def test_shuffle_counts(spark, awkward_folder, name, shuffles):
    assert (
        physical_plan(discover_queries()[name](spark, awkward_folder)).count("Exchange")
        == shuffles
    )


def test_score_join_reuses_partitioning_of_both_sides(crowded_spark, awkward_folder):
    assert (
        physical_plan(Market(crowded_spark, awkward_folder).scored).count("Exchange")
        == 2
    )


def test_partial_deduplication_runs_before_shuffle(spark, awkward_folder):
    before_shuffle = physical_plan(Market(spark, awkward_folder).reviews).split(
        "Exchange"
    )[1]
    assert re.search(r"WindowGroupLimit .* Partial", before_shuffle)


def test_market_summary_scans_each_table_once_with_column_pruning(
    spark, awkward_folder
):
    plan = physical_plan(views.vw_market_summary(Market(spark, awkward_folder).scored))
    assert [
        set(re.findall(r"(\w+)#", scan))
        for scan in re.findall(r"FileScan parquet \[(.*?)\]", plan)
    ] == [
        {"src_row", "id", "price", "review_scores_rating", "availability_365"},
        {"listing_id", "available"},
    ]


@pytest.mark.parametrize(
    "name",
    [
        "rolling_neighbourhood_occupancy",
        "approx_nightly_price_quantiles",
        "seasonality",
    ],
)
def test_calendar_is_aggregated_before_first_shuffle(
    crowded_spark, awkward_folder, written, name
):
    plans = map(
        physical_plan,
        [discover_queries()[name](crowded_spark, awkward_folder), *written],
    )
    stages = [
        stage
        for plan in plans
        for stage in plan.split("Exchange")
        if "FileScan parquet [listing_id#" in stage
    ]
    assert len(stages) == 1 and "HashAggregate(keys=[listing_id" in stages[0]


@pytest.mark.parametrize(
    ("name", "columns", "scans"),
    [
        ("clean_reviews", "src_row id reviewer_id", 1),
        (
            "clean_reviews",
            "src_row id listing_id date reviewer_id reviewer_name comments review_scores_rating",
            1,
        ),
        (
            "etl_completion_report",
            "src_row id price review_scores_rating availability_365",
            1,
        ),
        ("run_etl", "listing_id date available price", 1),
        ("build_warehouse", "neighbourhood_cleansed", 1),
    ],
)
def test_scan_counts(crowded_spark, awkward_folder, written, name, columns, scans):
    plans = "".join(
        map(
            physical_plan,
            [discover_queries()[name](crowded_spark, awkward_folder), *written],
        )
    )
    scanned_columns = [
        re.findall(r"(\w+)#", scan)
        for scan in re.findall(r"FileScan parquet \S* ?\[(.*?)\]", plans)
    ]
    assert scanned_columns.count(columns.split()) == scans
