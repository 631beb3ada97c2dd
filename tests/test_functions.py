"""Boundary value tests for column expressions."""

import math
from datetime import date

import pyarrow as pa
import pytest
from pyspark.sql.functions import col, expr, lit, split

from staylens import rules
from staylens.functions import geo, parsing, rounding, scoring
from staylens.functions.bands import assign_band, assign_band_sql
from staylens.functions.quoting import identifier, literal
from staylens.functions.zorder import z_order


@pytest.fixture
def check(any_spark):
    """Return a helper asserting that a column function maps each dictionary key to its value."""

    def assert_mapping(column_fn, expected):
        input_df = any_spark.createDataFrame(pa.table({"value": list(expected)}))
        assert (
            dict(
                zip(
                    expected,
                    (
                        row[0]
                        for row in input_df.select(column_fn(col("value"))).collect()
                    ),
                )
            )
            == expected
        )

    return assert_mapping


def test_parse_money(check):
    valid = {
        "$1,200.50": 1200.5,
        "1e3": 1000,
        "-5": -5,
        " \t$950.00\r\n": 950,
        "+$.5": 0.5,
        "1.": 1,
        "1,$2": 12,
    }
    invalid = [
        "R12",
        "12d",
        "1f",
        "nan",
        "inf",
        "Infinity",
        "",
        "$",
        ".",
        "1.2.3",
        "1_000",
        "$1 250",
        "0x1p3",
        "١٢",
    ]
    check(
        parsing.parse_money,
        valid | dict.fromkeys([*invalid, "1e999", "9" * 400, "\x0112", "\xa012", None]),
    )


def test_parse_date(check):
    valid = {
        "2024-02-29": date(2024, 2, 29),
        "0001-01-01": date.min,
        "9999-12-31": date.max,
    }
    invalid = [
        "2025-02-29",
        "2024-13-01",
        "0000-01-01",
        "2024-1-05",
        " 2024-01-05",
        "2024-01-05\n",
        "2024-01-05T00",
    ]
    check(
        parsing.parse_date,
        valid | dict.fromkeys([*invalid, "31/12/2024", "2024", "", None]),
    )


def test_parse_date_with_custom_format(check):
    check(
        lambda text: parsing.parse_date(text, "dd/MM/yyyy"),
        {"31/12/2024": date(2024, 12, 31), "soon": None},
    )


def test_integer_parsing_rejects_non_digits_and_overflow(check):
    valid = {" +7 ": 7, "-2147483648": -(2**31), "000000000000000000000012": 12}
    check(
        lambda text: parsing.parse_as(text, "int"),
        valid | dict.fromkeys(["2147483648", "7.0", "1e2", "two", ""]),
    )


def test_availability_flag_requires_exact_t(check):
    check(
        parsing.availability_flag,
        {"t": True} | dict.fromkeys(["f", "T", "true", "t ", "", None], False),
    )


def test_review_length_counts_code_points(check):
    check(
        parsing.review_length,
        {"ok😀": 3, "e\N{COMBINING ACUTE ACCENT}": 2, "": 0, " a ": 3},
    )


@pytest.mark.parametrize(
    ("scale", "expected"),
    [
        (
            rules.PRICE_POINTS,
            {
                499: 10,
                500: 20,
                799: 20,
                800: 30,
                2500: 30,
                2501: 10,
                4000: 10,
                4001: 5,
                None: 10,
            },
        ),
        (
            rules.OCCUPANCY_POINTS,
            {39.9: 5, 40: 15, 49.9: 15, 50: 30, 69.9: 30, 70: 40, None: 5},
        ),
        (
            rules.RATING_POINTS,
            {3.99: 5, 4.0: 10, 4.49: 10, 4.5: 15, 4.79: 15, 4.8: 20, None: 5},
        ),
        (rules.AVAILABILITY_POINTS, {-1: 5, 99: 5, 100: 10, 250: 10, 251: 0, None: 0}),
    ],
)
def test_assign_band_as_column_and_sql_expression(check, scale, expected):
    check(lambda value: assign_band(value, scale), expected)
    check(lambda _: expr(assign_band_sql("value", scale)), expected)


def test_categories_and_grades_differ_at_boundaries(check):
    check(
        scoring.investment_category,
        {0: None, 40: "Poor", 45: "Fair", 60: "Fair", 80: "Good", 85: "Excellent"},
    )
    check(scoring.grade_id, {35: 4, 40: 3, 55: 3, 60: 2, 75: 2, 80: 1, None: 4})


def test_price_segments(check):
    expected = {
        999.99: "Budget",
        1000: "Mid-Range",
        2000: "Mid-Range",
        2000.01: "Premium",
        3500: "Premium",
    }
    check(
        lambda price: split(scoring.price_segment(price), " ")[0],
        expected | {3500.01: "Luxury"},
    )


def test_room_categories(check):
    expected = {
        "Private room in ENTIRE house": "Entire Home",
        "a\nprivate, shared": "Private Room",
        None: None,
    }
    check(
        scoring.room_category,
        expected | {"Bunk (SHARED)": "Shared Room", "ſhared": "Other", "": "Other"},
    )


def test_projected_roi_is_null_for_zero_price(check):
    check(
        lambda price: scoring.projected_roi(lit(365.0), price), {0.0: None, 12.0: 100}
    )


def test_rounding_modes(check):
    check(
        lambda number: rounding.round_half_even(number, 2),
        {0.125: 0.12, 0.375: 0.38, 1.015: 1.01},
    )
    check(
        lambda number: rounding.round_numeric(number, 2),
        {1.005: 1.01, -0.125: -0.13, 0.12499999999999: 0.13},
    )
    check(
        lambda number: rounding.format_metric(number, 0, "R"),
        {1234.5: "R1,234", 1235.5: "R1,236", None: None},
    )


def test_haversine_distance_wraps_across_antimeridian(spark):
    coordinates = map(lit, (0.0, 179.5, 0.0, -179.5))
    distance_m = (
        spark.range(1).select(geo.haversine_distance_m(*coordinates)).first()[0]
    )
    assert distance_m == pytest.approx(math.radians(1) * geo.EARTH_RADIUS_M)


def test_z_order_interleaves_bits(check):
    check(
        lambda rank: z_order(rank, lit(0b10)),
        {0b00: 0b1000, 0b01: 0b1001, 0b11: 0b1101},
    )


def test_quoted_literals_and_identifiers_round_trip_through_sql(spark):
    text = "it's a `b`.c \\n \\"
    assert spark.sql(
        f"SELECT {literal(text)} AS {identifier(text)}"
    ).first().asDict() == {text: text}
