"""Reports on the cleaned calendar, by far the largest table.

``places`` maps ``listing_id`` to ``neighbourhood_name``. Rows with a null date are dropped by filtering
on the count after aggregation, because filtering beforehand would parse every date twice.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_or,
    coalesce,
    col,
    count,
    datediff,
    expr,
    isnotnull,
    lag,
    lead,
    month,
    try_divide,
    unix_date,
    when,
)

from staylens.functions.dates import is_weekend
from staylens.functions.scoring import percent, percent_above
from staylens.operators.day_sets import day_bitmask, explode_day_runs, day_word_index
from staylens.operators.rows import with_totals
from staylens.plans.enrichment import count_occupied
from staylens.warehouse.dimensions import flag_holidays

_DAYS_PER_ROW = 16


def seasonality(listings: DataFrame, calendar: DataFrame) -> DataFrame:
    """Return occupancy and revenue at list price by month of year, with revenue uplift over the full-year mean."""
    monthly = (
        _count_nights(calendar, ["listing_id", month("date").alias("month")])
        .join(listings.selectExpr("id AS listing_id", "price"), "listing_id")
        .groupBy("month")
        .agg(*_sums("nights", "occupied"), expr("sum(occupied * price) AS revenue"))
    )
    revenue_per_night = col("revenue") / col("nights")
    return with_totals(monthly, all_year=F.sum("revenue") / F.sum("nights")).select(
        "month",
        "nights",
        percent("occupied", "nights").alias("occupancy_rate"),
        revenue_per_night.alias("revenue_per_night"),
        percent_above(revenue_per_night, "all_year").alias("uplift_percent"),
    )


def weekend_holiday_premium(
    places: DataFrame, calendar: DataFrame, holidays: DataFrame
) -> DataFrame:
    """Compare each neighbourhood's occupancy and nightly price on weekdays, weekends and holidays."""
    day_type = (
        when(col("is_holiday"), "holiday")
        .when(is_weekend("date"), "weekend")
        .when(isnotnull("date"), "weekday")
        .alias("day_type")
    )
    price_aggs = [F.sum("price").alias("price_sum"), count("price").alias("priced")]
    totals = (
        _count_nights(
            flag_holidays(calendar, holidays, "date"),
            ["listing_id", day_type],
            *price_aggs,
        )
        .join(places, "listing_id")
        .groupBy("neighbourhood_name", "day_type")
        .agg(*_sums("nights", "occupied", "price_sum", "priced"))
        .withColumn("avg_nightly_price", try_divide("price_sum", "priced"))
    )
    weekday_price_agg = expr("max(if(day_type = 'weekday', avg_nightly_price, NULL))")
    weekday_price = weekday_price_agg.over(Window.partitionBy("neighbourhood_name"))
    return totals.select(
        "neighbourhood_name",
        "day_type",
        "nights",
        percent("occupied", "nights").alias("occupancy_rate"),
        "avg_nightly_price",
        try_divide("avg_nightly_price", weekday_price).alias("price_ratio"),
    )


def rolling_neighbourhood_occupancy(
    places: DataFrame, calendar: DataFrame, window_sizes: tuple[int, ...] = (7, 30)
) -> DataFrame:
    """Return daily occupancy per neighbourhood, with a pooled rolling rate for each of ``window_sizes`` (in days)."""
    daily = _count_nights_by_neighbourhood_and_day(places, calendar)

    def rolling_occupancy(days: int) -> Column:
        window = (
            Window.partitionBy("neighbourhood_name")
            .orderBy("day_no")
            .rangeBetween(1 - days, 0)
        )
        return percent(F.sum("occupied").over(window), F.sum("nights").over(window))

    return daily.withColumn("day_no", unix_date("date")).select(
        "neighbourhood_name",
        "date",
        "nights",
        percent("occupied", "nights").alias("occupancy_rate"),
        *(rolling_occupancy(days).alias(f"occupancy_{days}d") for days in window_sizes),
    )


def occupied_stretches(calendar: DataFrame) -> DataFrame:
    """Return each listing's runs of consecutive occupied nights, with the gap since the previous run."""
    bitmaps = (
        calendar.filter("listing_id IS NOT NULL AND NOT is_available")
        .groupBy("listing_id", day_word_index("date"))
        .agg(bit_or(day_bitmask("date")).alias("occupied"))
    )
    listing_window = Window.partitionBy("listing_id").orderBy("first_day")
    unbounded_window = listing_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    runs = explode_day_runs(bitmaps, "occupied").select(
        "listing_id",
        "first_day",
        lag("last_day").over(listing_window).alias("previous_day"),
        F.max("last_day").over(unbounded_window).alias("final_day"),
    )
    # Gaps and islands: an island starts at a run not adjacent to the previous one and ends at the next island's previous_day.
    island_starts = runs.withColumn(
        "gap", datediff("first_day", "previous_day") - 1
    ).filter("NOT gap <=> 0")
    last_night = coalesce(lead("previous_day").over(listing_window), "final_day")
    return island_starts.withColumn("last_night", last_night).selectExpr(
        "listing_id",
        "first_day AS first_night",
        "last_night",
        "datediff(last_night, first_day) + 1 AS nights",
        "gap AS nights_since_previous",
    )


def _count_nights_by_neighbourhood_and_day(
    places: DataFrame, calendar: DataFrame
) -> DataFrame:
    """Count ``nights`` and ``occupied``, pre-aggregating by listing and date bucket before joining to ``places``."""
    with_offset = calendar.selectExpr(
        "listing_id",
        "is_available",
        "date",
        f"pmod(unix_date(date), {_DAYS_PER_ROW}) AS day",
    )
    conditions = {f"nights_{day}": f"day = {day}" for day in range(_DAYS_PER_ROW)}
    conditions |= {
        f"occupied_{day}": f"day = {day} AND NOT is_available"
        for day in range(_DAYS_PER_ROW)
    }
    stack_args = (
        f"first_day + {day}, nights_{day}, occupied_{day}"
        for day in range(_DAYS_PER_ROW)
    )
    return (
        with_offset.groupBy("listing_id", expr("date - day AS first_day"))
        .agg(
            *(
                expr(f"count_if({condition}) AS {name}")
                for name, condition in conditions.items()
            )
        )
        .join(places, "listing_id")
        .groupBy("neighbourhood_name", "first_day")
        .agg(*_sums(*conditions))
        .selectExpr(
            "neighbourhood_name",
            f"stack({_DAYS_PER_ROW}, {', '.join(stack_args)}) AS (date, nights, occupied)",
        )
        .filter("nights > 0")
    )


def _count_nights(
    calendar: DataFrame, keys: list[Column | str], *extra_aggs: Column
) -> DataFrame:
    """Count ``nights`` and ``occupied`` by ``keys``, which must put rows with a null date in separate groups."""
    counts = [count("date").alias("nights"), count_occupied().alias("occupied")]
    return calendar.groupBy(*keys).agg(*counts, *extra_aggs).filter("nights > 0")


def _sums(*columns: str) -> list[Column]:
    return [F.sum(name).alias(name) for name in columns]
