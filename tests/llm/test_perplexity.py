"""Tests for the Pitman-Yor model: sampling against exact distributions and scoring of held-out synthetic texts."""

import math
import random
import zlib
from collections import Counter

import numpy as np
import pytest
from pyspark.sql.functions import col

from staylens.llm import queries
from staylens.llm.bigram_grid import pack_arrays, unpack_arrays
from staylens.llm.perplexity import PitmanYor, score_texts
from staylens.llm.restaurants import (
    STRENGTH_GRID,
    sample_table_counts,
    log_stirling,
    strength_log_likelihood,
)
from tests.llm.support import documents, make_edge_case_rows, with_conflicting_columns
from tests.support.compare import assert_same_rows, collect_sorted_rows

BASE_COLUMNS = ("doc_id", "n_tokens", "n_known", "train_tokens", "base_score")


def reference_base_scores(rows, is_held_out):
    tokens = [
        (doc_id, [*(text or "").encode().lower().split(), None])
        for doc_id, text in rows
    ]
    counts = Counter(
        token for doc_id, words in tokens if not is_held_out(doc_id) for token in words
    )
    total = counts.total()
    scores = [
        (doc_id, len(words), sum(word in counts for word in words), total)
        + (
            math.fsum(
                math.log10((counts[word] + 1) / (total + len(counts) + 1))
                for word in words
            ),
        )
        for doc_id, words in tokens
    ]
    return sorted(scores, key=lambda row: (row[0] is not None, row[0] or 0, *row[1:]))


def test_stirling_numbers_match_hand_computed_values():
    # In the Chinese restaurant process, four customers split as 4, 3+1 (4 ways) or 2+2 (3), 2+1+1 (6), or 1+1+1+1.
    expected = [0.3 * 1.3 * 2.3, 4 * 0.3 * 1.3 + 3 * 0.3 * 0.3, 6 * 0.3, 1]
    assert np.exp(log_stirling(0.7, 4)[4, 1:]) == pytest.approx(expected)


@pytest.mark.parametrize("appeal", [0.01, 2, 60, 5000])
@pytest.mark.parametrize(
    ("customers", "distance"),
    [(2, 0.01), (9, 0.01), (128, 0.01), (129, 0.08), (1500, 0.08)],
)
def test_sampled_table_counts_follow_conditional_distribution(
    customers, distance, appeal
):
    log_weights = log_stirling(0.8, 1500)[customers, : customers + 1] + np.arange(
        customers + 1
    ) * math.log(appeal)
    exact_pmf = np.exp(log_weights - np.logaddexp.reduce(log_weights))
    samples = sample_table_counts(
        np.full(40_000, customers),
        np.full(40_000, float(appeal)),
        0.8,
        np.random.default_rng(1),
    )
    assert (
        np.abs(
            (
                np.bincount(samples, minlength=customers + 1) / len(samples) - exact_pmf
            ).cumsum()
        ).max()
        < distance
    )


def test_recovers_strength_parameter_from_simulated_data():
    rng = np.random.default_rng(2)
    table_counts = np.zeros(3000, int)
    for n_customers in range(50):
        table_counts += rng.random(3000) < (10 + 0.5 * table_counts) / (
            10 + n_customers
        )
    assert STRENGTH_GRID[
        strength_log_likelihood(np.full(3000, 50), table_counts, 0.5).argmax()
    ] == pytest.approx(10)


def test_packed_arrays_round_trip():
    arrays = [
        np.array(values, np.int64)
        for values in ([], [0], [255, 256], [2**62, 1], range(70_000))
    ]
    assert all(
        (actual == expected).all()
        for actual, expected in zip(
            unpack_arrays(pack_arrays(*arrays)), arrays, strict=True
        )
    )


def test_probabilities_are_consistent_and_depend_on_word_order(crowded_spark):
    rng, words = random.Random(3), list("abcdef")
    train_texts = [
        " ".join(words[rng.randrange(3) : rng.randint(3, 6)]) for _ in range(300)
    ]
    # An unknown word has no counts as a context, so the next token backs off to the parent distribution.
    endings = ["", *words, "?"]
    test_texts = [
        "f e d c b a",
        "a b c d e f",
        *endings,
        *(f"? {word}" for word in endings),
    ]
    rows = [*enumerate(test_texts), *((-1, text) for text in train_texts)]
    docs = documents(crowded_spark, rows).withColumn("held_out", col("doc_id") >= 0)
    scores = score_texts(
        docs, PitmanYor(burn_in=1, samples=1, block_tokens=300)
    ).filter("held_out")
    probs = {
        text: 10**score
        for text, (_, score) in zip(
            test_texts, collect_sorted_rows(scores, "doc_id", "score")
        )
    }
    assert probs["a b c d e f"] > 0.05 > 1e6 * probs["f e d c b a"]

    # A word that never starts a text gives the start context's backoff weight, the baseline for the other words.
    unknown_prob = probs["? ?"] / probs["?"]
    start_ratios = {word: probs[word] / probs[f"? {word}"] for word in words}
    assert (
        start_ratios["d"]
        == pytest.approx(start_ratios["f"])
        == pytest.approx(1 / unknown_prob)
    )
    assert start_ratios["a"] > 10 * start_ratios["d"]


def test_short_text_probabilities_sum_to_nearly_one(spark):
    texts = [""]
    for text in texts:
        texts += [f"{text} {word}" for word in "ab?"] if len(text) < 12 else []
    rows = [
        *enumerate(texts),
        *((-1, text) for text in ["", "", "", "a", "b", "a b"] * 30),
    ]
    docs = documents(spark, rows).withColumn("held_out", col("doc_id") >= 0)
    scores = score_texts(
        docs, PitmanYor(burn_in=0, samples=2, block_tokens=100)
    ).filter("held_out")
    assert 0.9999 < scores.selectExpr("sum(pow(10, score))").first()[0] <= 1


def test_edge_case_token_counts_are_exact_across_chunks_and_cells(spark):
    docs = with_conflicting_columns(documents(spark, make_edge_case_rows())).withColumn(
        "held_out", col("doc_id") == 1005
    )
    scores = score_texts(docs, PitmanYor(burn_in=0, samples=1, block_tokens=9000))
    assert_same_rows(
        collect_sorted_rows(scores, *BASE_COLUMNS),
        reference_base_scores(make_edge_case_rows(), lambda doc_id: doc_id == 1005),
    )
    assert scores.filter("NOT score BETWEEN -1e9 AND 0").isEmpty()


def test_skewed_bigram_is_scored_correctly_when_split(spark):
    rows = [(doc_id, "la " * 400 + f"w{doc_id}") for doc_id in range(50)]
    scores = score_texts(
        documents(spark, rows).selectExpr("*", "doc_id = 0 AS held_out"),
        PitmanYor(0.8, 0, 1, 0, 1000),
    )
    assert_same_rows(
        collect_sorted_rows(scores, *BASE_COLUMNS),
        reference_base_scores(rows, lambda doc_id: doc_id == 0),
    )
    assert scores.filter("perplexity > 1.2").isEmpty()


@pytest.mark.parametrize(
    ("rows", "expected"), [([], []), ([(1, "a b")], [(1, True, 3, 0, 0, 0, 0, 1)])]
)
def test_all_tokens_are_unknown_without_training_data(spark, rows, expected):
    scores = score_texts(
        documents(spark, rows).selectExpr("*", "true AS held_out"),
        PitmanYor(burn_in=0, samples=1),
    )
    assert_same_rows(collect_sorted_rows(scores), expected)


def test_sample_counts_are_exact_and_held_out_scores_beat_baseline(
    spark, sample_folder
):
    rows = collect_sorted_rows(
        queries.read_table(spark, sample_folder, "documents"), "doc_id", "text"
    )
    scores = queries.language_model_scores(spark, sample_folder)
    expected = reference_base_scores(
        rows, lambda doc_id: zlib.crc32(str(doc_id).encode()) % 7 == 2
    )
    assert_same_rows(collect_sorted_rows(scores, *BASE_COLUMNS), expected)
    assert (
        scores.filter("held_out").selectExpr("sum(score) > sum(base_score)").first()[0]
    )
