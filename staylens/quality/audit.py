"""Summary and row-level audits of the data that cleaning drops, fills or cannot parse correctly."""

from __future__ import annotations

import operator
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    concat_ws,
    count,
    count_if,
    explode,
    isnan,
    isnotnull,
    isnull,
    lit,
    split,
    struct,
    to_json,
    when,
)

from staylens import rules
from staylens.functions.parsing import parse_date, parse_money
from staylens.functions.quoting import identifier
from staylens.operators.rows import (
    dedup_keep_first,
    count_rows,
    cross_join_all,
    union_all,
)
from staylens.operators.skew import join_lookup
from staylens.plans.cleaning import deduplicate_listings, price_quantile
from staylens.schemas import LISTING_KEY, SOURCE_ROW
from staylens.session import run_concurrently
from staylens.sources.scratch import materialize

_FILL_COUNTS = {
    "ratings_filled": "review_scores_rating",
    "bedrooms_filled": "bedrooms",
    "bathrooms_filled": "bathrooms",
}


def cleaning_audit(listings: DataFrame, reviews: DataFrame) -> DataFrame:
    """Return a single-row summary of how many raw rows cleaning drops and how many values it fills."""
    deduped_listings = deduplicate_listings(listings)
    cap = lit(price_quantile(deduped_listings)).cast("double")
    within_cap = col("price") <= cap
    listing_metrics = deduped_listings.agg(
        count_if(isnull("price")).alias("missing_prices"),
        count_if(~within_cap).alias("above_cap"),
        cap.alias("price_cap"),
        count_if(within_cap).alias("listings_kept"),
        *(
            count_if(within_cap & (isnull(column) | isnan(column))).alias(metric)
            for metric, column in _FILL_COUNTS.items()
        ),
    )
    null_flags = reviews.selectExpr(
        "id",
        SOURCE_ROW,
        "reviewer_name IS NULL AS unnamed",
        "comments IS NULL AS silent",
    )
    review_metrics = dedup_keep_first(null_flags, ["id"], [SOURCE_ROW]).selectExpr(
        "count(*) AS reviews_kept",
        "count_if(unnamed) AS names_filled",
        "count_if(silent) AS comments_filled",
    )
    raw_counts = count_rows(raw_listings=listings, raw_reviews=reviews)
    return cross_join_all(raw_counts, listing_metrics, review_metrics).selectExpr(
        "raw_listings",
        "raw_listings - missing_prices - above_cap - listings_kept AS listing_duplicates",
        *listing_metrics.columns,
        "raw_reviews - reviews_kept AS review_duplicates",
        *review_metrics.columns,
    )


def find_invalid_rows(
    listings: DataFrame, calendar: DataFrame, reviews: DataFrame
) -> DataFrame:
    """Return one row per raw row and failed check, with the raw values as JSON.

    Duplicate ids and orphaned listing ids are found first, using only the id columns. These sets are
    usually small enough to broadcast, which avoids shuffling full rows.
    """
    referenced_ids = (
        union_all(df.select("listing_id") for df in (calendar, reviews))
        .dropna()
        .distinct()
    )
    orphan_ids = referenced_ids.join(
        listings.selectExpr("id AS listing_id").distinct(), "listing_id", "left_anti"
    )
    cap, orphan_ids, flagged_listings, flagged_reviews = run_concurrently(
        listings.sparkSession,
        lambda: price_quantile(deduplicate_listings(listings)),
        lambda: materialize(orphan_ids.withColumn("_unknown", lit(True))),
        lambda: _flag_duplicates(listings),
        lambda: _flag_duplicates(reviews),
    )
    price = parse_money(col("price"))
    is_duplicate = col("_repeated")
    id_checks = {"missing_id": isnull("id"), "repeated_id": is_duplicate}
    price_checks = {
        "no_price": ~is_duplicate & price.isNull(),
        "above_cap": ~is_duplicate & (price > lit(cap)),
    }
    listing_and_date_checks = {
        "missing_listing": isnull("listing_id"),
        "unknown_listing": col("_unknown"),
        "bad_date": parse_date(col("date")).isNull(),
    }
    calendar_checks = {
        "bad_flag": ~col("available")
        .isin(rules.AVAILABLE_FLAG, rules.UNAVAILABLE_FLAG)
        .eqNullSafe(True),
        "bad_price": isnotnull("price") & price.isNull(),
    }
    flagged_calendar = join_lookup(calendar, orphan_ids, ["listing_id"], "left")
    flagged_reviews = join_lookup(
        flagged_reviews, orphan_ids, ["listing_id"], "left", sample_from=reviews
    )
    return union_all(
        [
            _explode_violations(
                "listings", listings, flagged_listings, {**id_checks, **price_checks}
            ),
            _explode_violations(
                "calendar",
                calendar,
                flagged_calendar,
                {**listing_and_date_checks, **calendar_checks},
            ),
            _explode_violations(
                "reviews",
                reviews,
                flagged_reviews,
                {**id_checks, **listing_and_date_checks},
            ),
        ]
    )


def _flag_duplicates(raw: DataFrame) -> DataFrame:
    """Add ``_repeated``, which is true for all but the first row per id. Null ids are treated as equal."""
    keys = {"_no_id": isnull("id"), "_id": coalesce("id", lit(0))}
    keyed = raw.withColumns(keys)
    id_counts = keyed.groupBy(*keys).agg(
        F.min(SOURCE_ROW).alias("_first_row"), count("*").alias("_copies")
    )
    joined = join_lookup(
        keyed, materialize(id_counts.filter("_copies > 1")), list(keys), "left"
    )
    return joined.withColumn(
        "_repeated", (col(SOURCE_ROW) > col("_first_row")).eqNullSafe(True)
    )


def _explode_violations(
    dataset: str, raw: DataFrame, flagged: DataFrame, checks: dict[str, Column]
) -> DataFrame:
    reasons = concat_ws(
        ",", *(when(failed, reason) for reason, failed in checks.items())
    )
    return flagged.filter(reduce(operator.or_, checks.values())).select(
        lit(dataset).alias("dataset"),
        *([SOURCE_ROW] if SOURCE_ROW in raw.columns else []),
        col(LISTING_KEY[dataset]).alias("listing_id"),
        explode(split(reasons, ",")).alias("reason"),
        to_json(struct(*map(identifier, raw.columns))).alias("raw_values"),
    )
