"""Tests for benchmark contamination detection. All questions are synthetic."""

import re

import pytest

from staylens.llm import queries
from staylens.llm.contamination import drop_contaminated, label_contamination
from tests.llm.support import (
    LONG_TEXT,
    documents,
    make_edge_case_rows,
    with_conflicting_columns,
)
from tests.support.compare import collect_sorted_rows

QUESTION_TEMPLATE = "{0} walks {1} {2} to the market and then {3} {2} to the lake. How many {2} does {4} walk before {5} rests?"
QUESTION = QUESTION_TEMPLATE.format("Maria", 12, "miles", "3.5", "Maria", "she")
ARITHMETIC_QUESTION = "Compute 12 + 15 * 3 - 4 / 2 + 7 * 8 - 9 + 10 - 11"
SHORT_QUESTION = "Which river flows through the old town?"
BENCHMARK_ITEMS = [
    (1, QUESTION),
    (1, QUESTION),
    (2, ARITHMETIC_QUESTION),
    (None, SHORT_QUESTION),
    (4, None),
    (5, ""),
    (6, "too short"),
]

CONTAMINATED_CASES = {
    "verbatim": (f"Homework: {QUESTION} Thanks.", 0),
    "shouted": (QUESTION.upper().replace(" ", "!! "), 0),
    "other slots": (
        QUESTION_TEMPLATE.format("Tom", "1,200", "km", "seven", "Tom", "he"),
        8,
    ),
    "other numbers, lower case": (
        QUESTION_TEMPLATE.format("maria", 9, "miles", 4, "maria", "she").lower(),
        2,
    ),
    "across the cut of a long text": ("x " * 32_750 + QUESTION + " " + LONG_TEXT, 0),
    "figures only": (ARITHMETIC_QUESTION, 0),
    "short item": (f"Quiz. {SHORT_QUESTION}", 0),
}
CLEAN_CASES = {
    "inconsistent name": QUESTION_TEMPLATE.format("Tom", 5, "km", 6, "Anna", "he"),
    "other figures": "Scores 1 2 3 4 5 6 7 8 9 10 11 12 13 14",
    "a shared phrase": "We drove to the market and then home. It was too short.",
    "title case": "Every Word Here Starts With A Capital Letter And Is No Name At All In Any Way",
}


@pytest.fixture(scope="module")
def benchmark(crowded_spark):
    return with_conflicting_columns(
        crowded_spark.createDataFrame(BENCHMARK_ITEMS, "item_id long, text string")
    )


def test_flags_only_contaminated_documents(crowded_spark, benchmark):
    texts = [text for text, _ in CONTAMINATED_CASES.values()] + list(
        CLEAN_CASES.values()
    )
    actual = (
        label_contamination(documents(crowded_spark, list(enumerate(texts))), benchmark)
        .orderBy("doc_id")
        .collect()
    )
    expected = {
        name: (True, changed_slots)
        for name, (_, changed_slots) in CONTAMINATED_CASES.items()
    } | dict.fromkeys(CLEAN_CASES, (False, 0))
    assert {
        name: (row.contaminated, row.changed_slots)
        for name, row in zip(expected, actual)
    } == expected
    assert actual[0][2:6] == (1, 2, 24, 23) and actual[4][2:6] == (
        1,
        32_751,
        32_773,
        23,
    )


def test_drops_only_contaminated_rows_despite_duplicate_or_null_ids(
    crowded_spark, benchmark
):
    docs = with_conflicting_columns(
        documents(
            crowded_spark,
            [*make_edge_case_rows(), (1003, QUESTION), *[(None, QUESTION)] * 20],
        )
    )
    clean_docs = drop_contaminated(docs, benchmark)
    assert clean_docs.dtypes == docs.dtypes
    assert collect_sorted_rows(clean_docs, "doc_id", "text") == collect_sorted_rows(
        documents(crowded_spark, make_edge_case_rows())
    )


@pytest.mark.parametrize("ids", [(1, 2), (None, None)])
def test_checks_slots_per_item_when_items_share_a_template(crowded_spark, ids):
    template = (
        "{0} lent a bicycle to {1} for {3} days, so {2} had to walk {4} miles to work."
    )
    items = [
        template.format("Ann", "Bo", "Ann", 3, 5),
        template.format("Cy", "Di", "Di", 4, 6),
    ]
    benchmark_df = crowded_spark.createDataFrame(
        list(zip(ids, items)), "item_id long, text string"
    )
    texts = [
        template.format("Eve", "Flo", name, 7, 8) for name in ("Eve", "Flo", "Gus")
    ]
    actual = label_contamination(
        documents(crowded_spark, list(enumerate(texts))), benchmark_df
    )
    expected = [(0, True, ids[0], 18), (1, True, ids[1], 18), (2, False, None, 0)]
    assert (
        collect_sorted_rows(
            actual, "doc_id", "contaminated", "item_id", "matched_words"
        )
        == expected
    )


def test_handles_empty_benchmark_or_corpus(crowded_spark, benchmark):
    docs = documents(crowded_spark, [(1, QUESTION)])
    assert collect_sorted_rows(label_contamination(docs, benchmark.limit(0))) == [
        (1, False, None, None, None, 0, 0)
    ]
    assert label_contamination(docs.limit(0), benchmark).isEmpty()


def test_sample_matches_brute_force_search(spark, sample_folder):
    def read_normalised_texts(table, id_col):
        rows = collect_sorted_rows(
            queries.read_table(spark, sample_folder, table), id_col, "text"
        )
        return [
            (row_id, " ".join(re.findall(r"\w+", text.casefold())))
            for row_id, text in rows
        ]

    items = [item for _, item in read_normalised_texts("benchmark", "item_id")]
    expected = [
        (doc_id, any(item in text for item in items))
        for doc_id, text in read_normalised_texts("documents", "doc_id")
    ]
    assert (
        collect_sorted_rows(
            queries.benchmark_leaks(spark, sample_folder), "doc_id", "contaminated"
        )
        == expected
    )
