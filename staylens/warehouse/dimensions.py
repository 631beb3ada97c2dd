"""Build and load the four dimensions. Loads insert new members and never change existing keys."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    date_format,
    dayofmonth,
    explode,
    isnotnull,
    lit,
    month,
    quarter,
    sequence,
    weekofyear,
    year,
)

from staylens import rules
from staylens.functions.dates import is_weekend
from staylens.functions.quoting import literal
from staylens.functions.scoring import room_category
from staylens.operators.keys import assign_surrogate_keys
from staylens.operators.skew import join_lookup
from staylens.sources.scratch import materialize, release
from staylens.warehouse.catalog import Warehouse


def extract_neighbourhoods(listings: DataFrame) -> DataFrame:
    """Return the distinct neighbourhoods. Case and whitespace variants are separate members."""
    return (
        listings.selectExpr("neighbourhood_cleansed AS neighbourhood_name")
        .dropna()
        .distinct()
    )


def extract_property_types(listings: DataFrame) -> DataFrame:
    """Return the distinct room types with their categories."""
    room_types = listings.select("room_type").dropna().distinct()
    return room_types.withColumn("category", room_category(col("room_type")))


def dim_investment_grade(spark: SparkSession) -> DataFrame:
    """Return the four investment grades with their score ranges and recommendations."""
    values_sql = ", ".join(
        f"({', '.join(map(literal, grade))})" for grade in rules.GRADES
    )
    return spark.sql(
        f"VALUES {values_sql} AS grades ({', '.join(rules.Grade._fields)})"
    )


def flag_holidays(df: DataFrame, holidays: DataFrame, date_col: str) -> DataFrame:
    """Add ``is_holiday`` based on ``date_col``. Holiday dates are deduplicated to avoid join fan-out."""
    flags = holidays.select(
        col("holiday_date").alias(date_col), lit(True).alias("is_holiday")
    ).distinct()
    return join_lookup(df, flags, [date_col], "left").withColumn(
        "is_holiday", isnotnull("is_holiday")
    )


def dim_date(calendar: DataFrame, holidays: DataFrame | None = None) -> DataFrame:
    """Build the date dimension with one row per day in the cleaned calendar's date range."""
    dates = calendar.agg(
        explode(sequence(F.min("date"), F.max("date"))).alias("date_id")
    ).select(
        "date_id",
        year("date_id").alias("year"),
        quarter("date_id").alias("quarter"),
        month("date_id").alias("month"),
        date_format("date_id", "MMMM").alias("month_name"),
        weekofyear("date_id").alias("week"),
        dayofmonth("date_id").alias("day_of_month"),
        date_format("date_id", "EEEE").alias("day_name"),
        is_weekend("date_id").alias("is_weekend"),
    )
    if holidays is None:
        return dates.withColumn("is_holiday", lit(False))
    return flag_holidays(dates, holidays, "date_id")


def load_dim_neighbourhood(warehouse: Warehouse, listings: DataFrame) -> DataFrame:
    """Insert new neighbourhoods into the dimension table and return it."""
    members = extract_neighbourhoods(listings)
    return _insert_new_members(
        warehouse,
        "dim_neighbourhood",
        members,
        "neighbourhood_name",
        "neighbourhood_id",
    )


def load_dim_property_type(warehouse: Warehouse, listings: DataFrame) -> DataFrame:
    """Insert new room types into the dimension table and return it."""
    members = extract_property_types(listings)
    return _insert_new_members(
        warehouse, "dim_property_type", members, "room_type", "property_type_id"
    )


def load_dim_investment_grade(warehouse: Warehouse) -> DataFrame:
    """Insert missing grades into the dimension table and return it."""
    existing = warehouse.read("dim_investment_grade")
    missing = (
        dim_investment_grade(warehouse.spark)
        .join(existing, "grade_id", "left_anti")
        .coalesce(1)
    )
    return (
        existing
        if missing.isEmpty()
        else warehouse.append("dim_investment_grade", missing)
    )


def load_dim_date(
    warehouse: Warehouse, calendar: DataFrame, holidays: DataFrame | None = None
) -> DataFrame:
    """Overwrite the date dimension table and return it."""
    return warehouse.replace("dim_date", dim_date(calendar, holidays))


def _insert_new_members(
    warehouse: Warehouse,
    table: str,
    members: DataFrame,
    natural_key: str,
    surrogate_key: str,
) -> DataFrame:
    dimension = warehouse.read(table)
    existing = dimension if dimension.inputFiles() else None
    new_members = materialize(
        members
        if existing is None
        else members.join(dimension, natural_key, "left_anti")
    )
    if existing is None or not new_members.isEmpty():
        dimension = warehouse.append(
            table,
            assign_surrogate_keys(new_members, natural_key, surrogate_key, existing),
        )
    release(new_members)
    return dimension
