"""Tests for exact deduplication against reference implementations in Python and SQL."""

import re

import duckdb
import pytest

from staylens.llm import exact_copies, queries
from staylens.llm.exact_copies import drop_exact_duplicates, label_exact_duplicates
from staylens.operators.sieve import BLOOM_FILTER_WORDS_SETTING
from tests.llm.support import (
    LONG_TEXT,
    documents,
    make_edge_case_rows,
    with_conflicting_columns,
)
from tests.support.compare import physical_plan, collect_sorted_rows

ROWS = [
    *make_edge_case_rows(),
    *enumerate(
        [
            "same",
            "Same",
            "same ",
            "same",
            LONG_TEXT,
            LONG_TEXT[:-1] + "!",
            "é",
            "é",
            "ab",
            "ba",
        ]
    ),
    *((doc_id, "a third of all rows") for doc_id in range(100, 112)),
]


def get_ids_with_text(text):
    return [doc_id for doc_id, doc_text in ROWS if (doc_text or "") == (text or "")]


def get_canonical_id(text):
    return max(
        (doc_id for doc_id in get_ids_with_text(text) if doc_id is not None),
        default=None,
    )


@pytest.mark.parametrize(
    "sieve_words", ["1", "4096"], ids=["full sieve", "sparse sieve"]
)
def test_duplicate_groups_match_brute_force(crowded_spark, sieve_words):
    session = crowded_spark.newSession()
    session.conf.set(BLOOM_FILTER_WORDS_SETTING, sieve_words)
    actual = label_exact_duplicates(
        with_conflicting_columns(documents(session, ROWS))
    ).collect()
    expected = [
        (
            doc_id,
            get_canonical_id(text),
            len(get_ids_with_text(text)),
            doc_id == get_canonical_id(text),
        )
        for doc_id, text in ROWS
    ]
    assert sorted(map(tuple, actual), key=repr) == sorted(expected, key=repr)


def test_keeps_one_row_per_text_and_preserves_schema(any_spark):
    docs = with_conflicting_columns(documents(any_spark, ROWS))
    deduplicated = drop_exact_duplicates(docs)
    assert deduplicated.dtypes == docs.dtypes
    actual = [
        (doc_id, text or "")
        for doc_id, text in collect_sorted_rows(deduplicated, "doc_id", "text")
    ]
    assert sorted(actual, key=repr) == sorted(
        {(get_canonical_id(text), text or "") for _, text in ROWS}, key=repr
    )


def test_computes_full_hash_only_when_length_and_prefix_match(spark, monkeypatch):
    captured_dfs = []
    original_materialize = exact_copies.materialize
    monkeypatch.setattr(
        exact_copies,
        "materialize",
        lambda df: captured_dfs.append(original_materialize(df)) or captured_dfs[-1],
    )
    label_exact_duplicates(
        documents(spark, list(enumerate(["alone", "aaab", "aaac", "bbbb"]))),
        prefix_bytes=3,
    )
    hashed_df = next(df for df in captured_dfs if df.columns == ["row", "digest"])
    assert collect_sorted_rows(
        hashed_df.where("digest IS NOT NULL").select("row.doc_id")
    ) == [(1,), (2,)]


def test_handles_empty_input(spark):
    assert (
        label_exact_duplicates(documents(spark, [])).isEmpty()
        and drop_exact_duplicates(documents(spark, [])).isEmpty()
    )


def test_sample_matches_duckdb_and_uses_no_python_udfs(spark, sample_folder):
    groups = queries.exact_copy_groups(spark, sample_folder)
    with duckdb.connect() as connection:
        connection.read_parquet(f"{sample_folder}/documents.parquet").create_view(
            "documents"
        )
        assert collect_sorted_rows(groups) == collect_sorted_rows(
            connection.sql(queries.EXACT_COPY_GROUPS_SQL).to_arrow_table()
        )
    assert not re.search("Python|Arrow|Pandas", physical_plan(groups))
