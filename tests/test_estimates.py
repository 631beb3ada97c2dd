"""Tests that sketch and sample estimates stay within their error bounds."""

import math

import numpy as np
import pytest

from staylens.plans.market import Market
from staylens.reports import dashboard, estimates, queries
from tests.support.compare import collect_sorted_rows, run_sql


@pytest.fixture(params=["sample_folder", "awkward_folder", "empty_folder"])
def folder(request):
    return request.getfixturevalue(request.param)


def group_by_key(rows):
    groups = {}
    for *key, value in rows:
        groups.setdefault(tuple(key), []).append(value)
    return groups


def assert_rank_within(estimate, values, quantile, rank_error):
    low = math.floor((quantile - rank_error) * len(values))
    high = math.ceil((quantile + rank_error) * len(values))
    assert (
        sorted(values)[max(low, 1) - 1]
        <= estimate
        <= sorted(values)[min(high, len(values)) - 1]
    )


def test_approx_distinct_reviewers_is_accurate_and_deterministic_for_large_groups(
    spark,
):
    neighbourhoods = spark.range(2).selectExpr(
        "id AS listing_id", "string(id) AS neighbourhood_name"
    )
    columns = (
        "id % 2 AS listing_id",
        "id div 4 AS reviewer_id",
        "DATE '2024-01-01' AS date",
        "2024 AS review_year",
    )
    runs = [
        collect_sorted_rows(
            estimates.approx_distinct_reviewers(
                neighbourhoods,
                spark.range(400_000, numPartitions=n).selectExpr(*columns),
            )
        )
        for n in (1, 7)
    ]
    assert runs[0] == runs[1]
    assert [estimate for *_, estimate in runs[0]] == pytest.approx(
        [100_000] * 6, rel=0.03
    )


def test_dominant_review_sources(spark, folder):
    reviews = Market(spark, folder).raw("reviews").toArrow()
    expected = []
    for source_type in ("listing", "reviewer"):
        ids, counts = np.unique(
            reviews[f"{source_type}_id"].drop_null(), return_counts=True
        )
        expected += [
            (source_type, key, n, counts.sum())
            for key, n in zip(ids, counts)
            if 500 * n >= counts.sum()
        ]
    assert (
        collect_sorted_rows(queries.approx_dominant_review_sources(spark, folder))
        == expected
    )


def test_scatter_sample(spark, folder):
    listings = collect_sorted_rows(
        run_sql(folder, "graded_listings"), "id", "grade_id", "price", "occupancy_rate"
    )
    sample = collect_sorted_rows(queries.scatter_sample(spark, folder))
    assert sample == collect_sorted_rows(
        dashboard.scatter_sample(Market(spark, folder).scored.repartition(3))
    )
    assert {row[:4] for row in sample} <= set(listings)
    for (grade,), stratum in group_by_key(
        (row[1], row[2:]) for row in listings if row[0] is not None
    ).items():
        sampled_rows = np.array([row[2:] for row in sample if row[1] == grade])
        assert len(sampled_rows) == min(len(stratum), 100)
        assert sampled_rows[:, 2].sum() == pytest.approx(len(stratum))
        assert (
            abs(sampled_rows[:, :2].mean(axis=0) - np.mean(stratum, axis=0))
            <= 0.4 * np.std(stratum, axis=0)
        ).all()
