"""Schemas of the raw extracts: column types and required columns."""

from __future__ import annotations

from pyspark.sql import DataFrame

# A row's position in its extract or feed. Deduplication keeps the earliest row for each id.
SOURCE_ROW = "src_row"
# True for rows whose source file had no id column. These rows are never deduplicated.
SOURCE_UNKEYED = "src_unkeyed"

COLUMN_TYPES = {
    "listings": {
        "id": "bigint",
        "name": "string",
        "host_id": "bigint",
        "neighbourhood_cleansed": "string",
        "room_type": "string",
        "latitude": "double",
        "longitude": "double",
        "accommodates": "int",
        "bedrooms": "double",
        "bathrooms": "double",
        "price": "string",
        "minimum_nights": "int",
        "maximum_nights": "int",
        "number_of_reviews": "int",
        "review_scores_rating": "double",
        "availability_365": "int",
        "description": "string",
    },
    "calendar": {
        "listing_id": "bigint",
        "date": "string",
        "available": "string",
        "price": "string",
    },
    "reviews": {
        "id": "bigint",
        "listing_id": "bigint",
        "date": "string",
        "reviewer_id": "bigint",
        "reviewer_name": "string",
        "comments": "string",
        "review_scores_rating": "double",
    },
}

DATASETS = tuple(COLUMN_TYPES)

REQUIRED_COLUMNS = {
    "listings": tuple(
        name for name in COLUMN_TYPES["listings"] if name != "description"
    ),
    "calendar": ("listing_id", "available"),
    "reviews": ("listing_id", "date"),
}

# The column that holds the listing id in each dataset.
LISTING_KEY = {"listings": "id", "calendar": "listing_id", "reviews": "listing_id"}

# Schemas of the streaming feeds. Updates include their feed position and scrape timestamp.
_SCRAPE_METADATA_TYPES = {SOURCE_ROW: "bigint", "scraped_at": "timestamp_ntz"}
FEED_TYPES = {
    "calendar": COLUMN_TYPES["calendar"],
    "reviews": {SOURCE_ROW: "bigint", **COLUMN_TYPES["reviews"]},
    "listing_updates": {
        **_SCRAPE_METADATA_TYPES,
        "delisted": "boolean",
        **COLUMN_TYPES["listings"],
    },
    "calendar_updates": {**_SCRAPE_METADATA_TYPES, **COLUMN_TYPES["calendar"]},
}


class MissingColumnsError(ValueError):
    """Raised when an extract is missing columns required downstream."""


def require_columns(**extracts: DataFrame) -> None:
    """Check the given datasets for required columns, raising a single error that lists any that are missing."""
    missing_cols = [
        f"{dataset}.{name}"
        for dataset, df in extracts.items()
        for name in REQUIRED_COLUMNS[dataset]
        if name not in df.columns
    ]
    if missing_cols:
        raise MissingColumnsError(
            f"Required columns are missing: {', '.join(missing_cols)}"
        )
