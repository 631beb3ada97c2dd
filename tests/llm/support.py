"""Helpers for building small test corpora. All texts, insults and corrupt bytes are synthetic."""

from __future__ import annotations

import random

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

# Column names that the operators use internally, plus some that require quoting.
CONFLICTING_COLUMN_NAMES = [
    *(
        "row",
        "key",
        "content",
        "digest",
        "copy",
        "place",
        "group",
        "fingerprint",
        "window",
        "lot",
        "score",
        "kept",
    ),
    *(
        "token_ids",
        "p_toxic",
        "matches",
        "payload",
        "original",
        "_content",
        "_salt",
        "_sieve_hit",
        "a.b",
        "with space",
    ),
]
LONG_TEXT = " ".join(f"w{i * i % 1009}" for i in range(60_000))
EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n",
    "x",
    "1 2 3",
    "Nul\x00\x1c\xa0\x85x\x0by 灯台 😀 É ß İ",
    "y" * 300_000,
    LONG_TEXT,
]


def documents(spark: SparkSession, rows: list[tuple], *extra_columns: str) -> DataFrame:
    """Create a three-partition DataFrame of ``(doc_id, text)`` rows with optional extra string columns."""
    schema = pa.schema(
        {"doc_id": pa.int64(), **dict.fromkeys(["text", *extra_columns], pa.string())}
    )
    table = pa.Table.from_pylist([dict(zip(schema.names, row)) for row in rows], schema)
    return spark.createDataFrame(table).repartition(3)


def make_edge_case_rows(first_id: int = 1000) -> list[tuple]:
    """Return rows covering edge-case texts, a duplicate row, a duplicate id and null ids."""
    rows = list(enumerate(EDGE_CASE_TEXTS, first_id))
    return [
        *rows,
        rows[3],
        (first_id + 3, "same id, other text"),
        (None, "no id"),
        (None, None),
    ]


def with_conflicting_columns(df: DataFrame) -> DataFrame:
    return df.select("*", *(lit(name).alias(name) for name in CONFLICTING_COLUMN_NAMES))


def generate_random_text(
    rng: random.Random,
    num_words: int,
    syllables: str = "ta ko mi ren sul va no pe li dor",
) -> str:
    return " ".join(
        "".join(rng.choices(syllables.split(), k=rng.randint(2, 3)))
        for _ in range(num_words)
    )
