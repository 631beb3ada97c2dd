"""Builders for small market datasets in Parquet. All names, comments and corrupt values are synthetic."""

from __future__ import annotations

import csv
import io
import math
import random
from datetime import date, datetime, timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

from staylens.schemas import COLUMN_TYPES, FEED_TYPES

TABLE_TYPES = {
    "listings": {"src_row": "bigint", **COLUMN_TYPES["listings"]},
    **FEED_TYPES,
    "extract_files": {
        "file_id": "bigint",
        "file_name": "string",
        "dataset": "string",
        "content": "string",
    },
    "neighbourhoods": {"neighbourhood_name": "string", "area": "string"},
    "holidays": {"holiday_date": "date", "holiday_name": "string"},
    "price_trials": {
        "src_row": "bigint",
        "listing_id": "bigint",
        "date": "string",
        "lead_days": "int",
        "price_factor": "double",
        "booked": "boolean",
    },
}
_ARROW_TYPES = {
    "bigint": pa.int64(),
    "int": pa.int32(),
    "double": pa.float64(),
    "string": pa.string(),
    "boolean": pa.bool_(),
    "date": pa.date32(),
    "timestamp_ntz": pa.timestamp("us"),
}

BIG_ID = 1_000_000_000_000_000_009
EDGE_CASE_TEXTS = [
    None,
    "",
    " ",
    "  padded  ",
    "NA",
    "null",
    'say "hi", then go',
    '"',
    "two\nlines",
    "two\r\nlines",
    "bare\rreturn",
    "ends in return\r",
    "\n",
    "back\\slash\\",
    '\\"',
    "#first",
    "tab\there",
    "nul\x00byte",
    "灯台 😀 é",
    "long " * 2000,
]


def write_market(folder: Path, **tables: list[dict]) -> str:
    """Write all tables as Parquet, leaving omitted ones empty. ``src_row`` defaults to the row's 1-based position."""
    folder.mkdir(parents=True, exist_ok=True)
    for name, types in TABLE_TYPES.items():
        rows = [
            {"src_row": row_number, **row}
            for row_number, row in enumerate(tables.get(name, []), start=1)
        ]
        random.Random(0).shuffle(rows)
        schema = pa.schema(
            {column: _ARROW_TYPES[dtype] for column, dtype in types.items()}
        )
        pq.write_table(pa.Table.from_pylist(rows, schema), folder / f"{name}.parquet")
    return str(folder)


def listing(listing_id: int | None, price: str | None = "$1,000.00", **columns) -> dict:
    defaults = {
        "neighbourhood_cleansed": "North",
        "room_type": "Entire home/apt",
        "accommodates": 2,
    }
    return {"id": listing_id, "price": price, **defaults, **columns}


def nights(
    listing_id: int | None,
    flags: str,
    start: date = date(2025, 1, 1),
    price: str = "$100.00",
) -> list[dict]:
    """Build one calendar row per availability flag on consecutive days; ``?`` means null and a space skips the day."""
    return [
        {
            "listing_id": listing_id,
            "date": str(start + timedelta(offset)),
            "available": None if flag == "?" else flag,
            "price": price,
        }
        for offset, flag in enumerate(flags)
        if flag != " "
    ]


def make_update(day: int, row: dict, delisted: bool = False) -> dict:
    """Build an update from a listing or calendar row, scraped on the given day of October 2024."""
    return {"scraped_at": datetime(2024, 10, day), "delisted": delisted, **row}


def to_csv_text(
    header: list[str], rows: list[dict], line_terminator: str = "\n"
) -> str:
    buffer = io.StringIO()
    writer = csv.DictWriter(
        buffer, header, extrasaction="ignore", lineterminator=line_terminator
    )
    writer.writeheader()
    writer.writerows(rows)
    return buffer.getvalue()


def make_edge_case_tables(seed: int = 1) -> dict[str, list[dict]]:
    """Generate tables with ties, duplicates, nulls, invalid values and a hot key in about a third of the rows."""
    rng = random.Random(seed)
    ids = [*range(1, 90), -7, BIG_ID, BIG_ID + 1, 2**63 - 1, -(2**63), 2**31, -(2**31)]

    def maybe_corrupt(value, *edge_cases):
        return rng.choice(edge_cases) if rng.random() < 0.15 else value

    def make_listing_id():
        return maybe_corrupt(
            5 if rng.random() < 1 / 3 else rng.choice(ids), None, 900, 901
        )

    def make_price():
        valid = f"${rng.choice([499, 500, 800, 1000, 1200, 1500, 2000, 2500, 3000, 3500, 4000, 4001]):,}.00"
        return maybe_corrupt(
            valid,
            None,
            "",
            "nan",
            "12d",
            "1e999",
            "0x10",
            "1e3",
            "-5",
            "$0",
            " 950.5\t",
            "$90,000",
        )

    def make_date(start: date, n_days: int):
        valid = str(start + timedelta(rng.randrange(n_days)))
        return maybe_corrupt(
            valid,
            None,
            "",
            "2025-02-30",
            "2025-1-5",
            " 2025-01-05",
            "0000-01-01",
            "1969-12-31",
        )

    def make_listing():
        coordinates = (
            -33.9 + rng.randrange(12) * 3e-4,
            18.4 + rng.randrange(3) * rng.choice([4e-4, 9e-3]),
        )
        latitude, longitude = maybe_corrupt(
            coordinates,
            (0.0, 0.0),
            (91.0, 5.0),
            (None, 1.0),
            (math.nan, 1.0),
            (0.0, 180.0),
        )
        return {
            "id": make_listing_id(),
            "name": rng.choice(EDGE_CASE_TEXTS),
            "host_id": maybe_corrupt(rng.choice([1, 1, 2]), None, BIG_ID),
            "neighbourhood_cleansed": maybe_corrupt(
                rng.choice(["North", "North", "South"]), None, "", "north", "É\nnd"
            ),
            "room_type": maybe_corrupt(
                rng.choice(["Entire home/apt", "Private room"]), None, "SHARED", "Tent"
            ),
            "latitude": latitude,
            "longitude": longitude,
            "accommodates": maybe_corrupt(2, None, 0, 4, 2**31 - 1),
            "bedrooms": maybe_corrupt(1.0, None, math.nan, -0.0, 0.0),
            "bathrooms": maybe_corrupt(1.5, None, math.nan, math.inf),
            "price": make_price(),
            "minimum_nights": maybe_corrupt(2, None, -1),
            "maximum_nights": maybe_corrupt(30, None, 2**31 - 1),
            "number_of_reviews": maybe_corrupt(rng.randrange(50), None),
            "review_scores_rating": maybe_corrupt(
                rng.choice([3.9, 4.0, 4.5, 4.8, 5.0]), None, math.nan, 9.0
            ),
            "availability_365": maybe_corrupt(
                rng.choice([0, 99, 100, 250, 251]), None, -(2**31)
            ),
            "description": rng.choice(EDGE_CASE_TEXTS),
        }

    def make_calendar_row():
        available = maybe_corrupt(rng.choice("tf"), None, "T", "true", "t ")
        return {
            "listing_id": make_listing_id(),
            "date": make_date(date(2024, 12, 20), 25),
            "available": available,
            "price": make_price(),
        }

    def make_review():
        return {
            "id": maybe_corrupt(rng.randrange(400), None, 3),
            "listing_id": make_listing_id(),
            "date": make_date(date(2021, 11, 1), 900),
            "reviewer_id": maybe_corrupt(
                rng.choice([5, rng.randrange(80), rng.randrange(80)]), None, BIG_ID
            ),
            "reviewer_name": maybe_corrupt("Ana", None, ""),
            "comments": rng.choice(EDGE_CASE_TEXTS),
            "review_scores_rating": maybe_corrupt(
                float(rng.randint(1, 5)), None, math.nan, 0.0, 7.0
            ),
        }

    def make_scrape_metadata():
        return {
            "scraped_at": datetime(2024, 12, 10)
            + timedelta(hours=12 * rng.randrange(50))
        }

    def make_listing_update():
        delisted = rng.random() < 0.1
        return {
            **make_scrape_metadata(),
            "delisted": delisted,
            **({"id": make_listing_id()} if delisted else make_listing()),
        }

    def make_price_trial():
        factor = rng.choice([0.5, 1.0, 2.0])
        booked = maybe_corrupt(rng.random() < 0.8 / (1 + factor**3), None)
        return {
            **make_calendar_row(),
            "price_factor": maybe_corrupt(factor, None, math.nan, 0.0, -1.0, 125.0),
            "booked": booked,
        }

    def make_extracts(dataset: str, make_row) -> list[tuple[str, str | None]]:
        header = list(COLUMN_TYPES[dataset])
        reordered_csv = to_csv_text(
            header[::-1], [make_row() for _ in range(40)], "\r\n"
        )
        return [
            (dataset, to_csv_text(header, [make_row() for _ in range(40)])),
            (dataset, f"\N{BYTE ORDER MARK}{reordered_csv}\r\n7\r\n"),
            (
                dataset,
                to_csv_text([*header, "note.x"], [make_row() for _ in range(9)])
                + "," * 40,
            ),
            (dataset, to_csv_text(header[1:], [make_row() for _ in range(9)])),
            (dataset, to_csv_text(header, [])),
            (dataset, rng.choice([None, "", "\n\r\n"])),
        ]

    files = [
        *make_extracts("listings", make_listing),
        *make_extracts("calendar", make_calendar_row),
        *make_extracts("reviews", make_review),
    ]
    files += [(None, "a,b\n1,2\n"), ("photos", None)]
    new_listing = {
        **make_scrape_metadata(),
        "delisted": False,
        **listing(777, neighbourhood_cleansed="New", room_type="Boat"),
    }
    return {
        "listings": [make_listing() for _ in range(260)],
        "calendar": [make_calendar_row() for _ in range(2500)],
        "reviews": [make_review() for _ in range(600)],
        "listing_updates": [*(make_listing_update() for _ in range(200)), new_listing],
        "calendar_updates": [
            {**make_scrape_metadata(), **make_calendar_row()} for _ in range(900)
        ],
        "extract_files": [
            {
                "file_id": 7 * i - 20,
                "file_name": "extract.csv",
                "dataset": dataset,
                "content": content,
            }
            for i, (dataset, content) in enumerate(files)
        ],
        "neighbourhoods": [
            {"neighbourhood_name": "North", "area": "Coast"},
            {"neighbourhood_name": "South"},
        ],
        "holidays": [{"holiday_date": date(2024, 12, day)} for day in (25, 25, 28)],
        "price_trials": [make_price_trial() for _ in range(2000)],
    }
