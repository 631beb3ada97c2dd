"""Tests for PageRank and price multipliers against known values and dense reference solutions."""

import numpy as np
import pytest

from staylens.models import multipliers, queries, reputation
from tests.support.compare import collect_sorted_rows

LISTING_SCHEMA = (
    "neighbourhood_cleansed string, room_type string, accommodates int, price double"
)


def encode_categories(values):
    return np.unique(values, return_inverse=True)


def test_pagerank_is_one_for_single_listing_reviewer_pair(spark):
    reviews = spark.createDataFrame(
        [(1, 1), (1, 1)], "listing_id long, reviewer_id long"
    )
    assert collect_sorted_rows(reputation.compute_listing_pagerank(reviews)) == [
        (1, 1, pytest.approx(1))
    ]


@pytest.mark.parametrize(
    ("sizes", "homes_each"),
    [(5, 200), (700, 5000)],
    ids=["few home types", "1400 home types"],
)
def test_multipliers_match_proportional_fitting_per_connected_component(
    spark, sizes, homes_each
):
    rng = np.random.default_rng(4)
    rows = [("lone", "Tent", 1, 70.0)]
    expected = {"lone": 1}
    for room_type in ("Flat", "Villa"):
        neighbourhood, size = (
            rng.integers(0, 5, homes_each),
            np.arange(homes_each) % sizes,
        )
        prices = rng.lognormal(5 + 0.4 * neighbourhood + 1.5 * size / sizes, 0.3)
        rows += [
            (f"{room_type} {n}", room_type, int(s), float(price))
            for n, s, price in zip(neighbourhood, size, prices)
        ]
        factors = np.ones(5)
        for _ in range(500):
            base_prices = np.bincount(size, prices) / np.bincount(
                size, factors[neighbourhood]
            )
            factors = np.bincount(neighbourhood, prices) / np.bincount(
                neighbourhood, base_prices[size]
            )
        expected |= {
            f"{room_type} {n}": value / factors[neighbourhood].mean()
            for n, value in enumerate(factors)
        }
    invalid_rows = [
        ("lone", "Flat", 1, 0.0),
        ("lone", None, 1, 5.0),
        ("lone", "Flat", None, 5.0),
        (None, "Flat", 1, 5.0),
    ]
    actual = multipliers.fit_neighbourhood_price_multipliers(
        spark.createDataFrame(rows + invalid_rows, LISTING_SCHEMA)
    )
    assert dict(
        collect_sorted_rows(actual, "neighbourhood_name", "price_multiplier")
    ) == pytest.approx(expected, rel=1e-4)


def test_multipliers_are_recovered_along_a_weakly_linked_chain(spark):
    factors = 1.1 ** np.arange(30)
    rows = [
        (f"{neighbourhood:02}", "Flat", size, float(factor * (100 + size)))
        for neighbourhood, factor in enumerate(factors)
        for size in [neighbourhood] * 20 + [neighbourhood + 1]
    ]
    actual = collect_sorted_rows(
        multipliers.fit_neighbourhood_price_multipliers(
            spark.createDataFrame(rows, LISTING_SCHEMA)
        )
    )
    assert [multiplier for *_, multiplier in actual] == pytest.approx(
        factors / factors.mean(), rel=1e-4
    )
