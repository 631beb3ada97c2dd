"""Completeness and consistency metrics for the calendar data behind each listing's occupancy rate."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import bit_or, col, count, datediff, lag, when

from staylens.operators.day_sets import day_bitmask, explode_day_runs, day_word_index
from staylens.operators.rows import filter_not_null


def calendar_coverage(listings: DataFrame, calendar: DataFrame) -> DataFrame:
    """Report date gaps, duplicate rows and availability conflicts in the cleaned calendar per cleaned listing."""
    day_mask = day_bitmask("date")
    is_available = col("is_available")
    day_bitmaps = (
        filter_not_null(calendar, "listing_id")
        .groupBy(col("listing_id").alias("id"), day_word_index("date"))
        .agg(
            count("date").alias("dated_rows"),
            bit_or(when(is_available, day_mask).otherwise(0)).alias("free"),
            bit_or(when(~is_available, day_mask).otherwise(0)).alias("taken"),
        )
        .selectExpr("*", "free | taken AS present")
        .repartition("id")
    )
    previous_run_end = lag("last_day").over(
        Window.partitionBy("id").orderBy("first_day")
    )
    runs = explode_day_runs(day_bitmaps, "present").withColumn(
        "gap", datediff("first_day", previous_run_end) - 1
    )
    metric_exprs = {
        "nights": "sum(datediff(last_day, first_day) + 1)",
        "missing_nights": "sum(gap)",
        "longest_gap": "bigint(max(gap))",
        "surplus_rows": "sum(dated_rows - bit_count(present)) FILTER (WHERE opens_word)",
        "conflicting_nights": "sum(bit_count(free & taken)) FILTER (WHERE opens_word)",
        "free_nights": "sum(bit_count(free & ~taken)) FILTER (WHERE opens_word)",
    }
    coverage = runs.groupBy("id").agg(
        F.min("first_day").alias("first_night"),
        F.max("last_day").alias("last_night"),
        *(F.expr(f"{expr} AS {name}") for name, expr in metric_exprs.items()),
    )
    reported_availability = filter_not_null(listings, "id").select(
        "id", "availability_365"
    )
    nights_col, *other_metric_cols = metric_exprs
    return (
        reported_availability.join(coverage, "id", "left")
        .fillna(0, list(metric_exprs))
        .withColumn("availability_gap", F.expr("availability_365 - free_nights"))
        .select(
            "id",
            nights_col,
            "first_night",
            "last_night",
            *other_metric_cols,
            "availability_gap",
        )
    )
