"""Tests for the toxicity classifier chain on held-out rows. The insults and threats are synthetic test data."""

import os
import random

import numpy as np
import pytest

from staylens.llm import queries, toxicity
from staylens.llm.logistic import fit_logistic, sigmoid
from staylens.llm.toxicity import (
    bag_of_words,
    drop_toxic,
    fit_chain,
    predict_out_of_fold,
    score_toxicity,
    train_classifier_chain,
)
from tests.llm.support import (
    LONG_TEXT,
    documents,
    make_edge_case_rows,
    generate_random_text,
    with_conflicting_columns,
)
from tests.support.compare import collect_sorted_rows

LABEL_SCHEMA = "doc_id long, toxic int"


@pytest.fixture(scope="module")
def labelled(spark):
    rng = random.Random(1)
    rows = [
        (doc_id, generate_random_text(rng, 30) + " nitwit" * (doc_id % 4 == 0))
        for doc_id in range(200)
    ]
    labels = [
        *((doc_id, int(doc_id % 4 == 0)) for doc_id in range(200)),
        (0, 0),
        (1000, None),
        (None, 1),
        (9999, 1),
    ]
    return with_conflicting_columns(
        documents(spark, rows + make_edge_case_rows())
    ), spark.createDataFrame(labels, LABEL_SCHEMA)


def test_held_out_sample_has_high_recall_and_low_false_positive_rate(spark):
    folder = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.1")
    docs, labels = (
        queries.read_table(spark, folder, name) for name in ("documents", "labels")
    )
    labels = labels.selectExpr("doc_id", "1 - quality AS spam", "toxic")
    chain = train_classifier_chain(
        docs, labels.where("doc_id % 4 > 0"), ["spam", "toxic"]
    )
    held_out = score_toxicity(
        docs.join(labels.where("doc_id % 4 = 0"), "doc_id"), chain, ["toxic"]
    ).toPandas()
    predicted_toxic = held_out.p_toxic >= queries.TOXICITY_THRESHOLD
    assert (
        predicted_toxic[held_out.toxic == 1].mean() > 0.9
        and predicted_toxic[held_out.toxic == 0].mean() < 0.01
    )


def test_logistic_regression_converges_to_optimum():
    rng = np.random.default_rng(2)
    features = rng.normal(size=(300, 8)) * (rng.random((300, 8)) < 0.4)
    penalties = rng.uniform(0.1, 2, 8)
    labels = (rng.random(300) < sigmoid(features @ rng.normal(size=8))).astype(float)
    weights = fit_logistic(
        *features.nonzero(), features[features != 0], labels, penalties
    )
    assert features.T @ (labels - sigmoid(features @ weights)) == pytest.approx(
        penalties * weights, abs=0.2
    )


def test_chaining_improves_sparsely_labelled_category():
    rng = random.Random(3)
    insults = [f"{letter}xq" for letter in "abcdefghijklmnopqrst"]
    has_insult = np.arange(1200) % 3 == 0
    bags = [
        bag_of_words(
            f"{generate_random_text(rng, 20)} {rng.choice(insults) * flag}".encode()
        )
        for flag in has_insult.tolist()
    ]
    sparse_labels = np.where(np.arange(1200) < 45, has_insult, np.nan)
    chained = fit_chain(
        bags,
        {"insult": has_insult.astype(float), "toxic": sparse_labels},
        np.arange(1200) % 4,
    )
    standalone = fit_chain(bags, {"toxic": sparse_labels}, np.arange(1200) % 4)
    text = f"{generate_random_text(rng, 20)} {insults[-1]}".encode()
    assert (
        chained.probabilities(text)[1] > 0.9 and standalone.probabilities(text)[0] < 0.5
    )


def test_out_of_fold_predictions_do_not_leak_labels():
    fold_ids = np.arange(300) % 3
    labels = (np.arange(300) % 6 == 0).astype(float)
    bags = [
        bag_of_words(b"plain text giveaway" if label else b"plain text here")
        for label in labels
    ]
    assert (
        predict_out_of_fold(bags, np.zeros((300, 0)), labels, fold_ids)[
            labels == 1
        ].max()
        < 0.1
    )


def test_drops_only_toxic_rows_regardless_of_insult_position(spark, labelled):
    chain = train_classifier_chain(*labelled, ["toxic"])
    toxic_rows = [
        (1, LONG_TEXT + " NITWIT!" * 20),
        (1003, "you nitwits"),
        (None, "nitwit"),
        (None, "nitwit"),
    ]
    docs = with_conflicting_columns(
        documents(spark, make_edge_case_rows() + toxic_rows)
    )
    filtered = drop_toxic(docs, chain, {"toxic": 0.5})
    assert filtered.dtypes == docs.dtypes and collect_sorted_rows(
        filtered, "doc_id", "text"
    ) == collect_sorted_rows(documents(spark, make_edge_case_rows()))
    assert (
        collect_sorted_rows(
            score_toxicity(docs.where("ifnull(text, '') = ''"), chain), "p_toxic"
        )
        == [(0.0,)] * 3
    )


@pytest.mark.parametrize("bounds", [{"max_rows": 40}, {"max_features": 1000}])
def test_training_sample_respects_size_limits(labelled, monkeypatch, bounds):
    monkeypatch.setattr(toxicity, "fit_chain", lambda bags, *_: bags)
    bags = train_classifier_chain(*labelled, ["toxic"], **bounds)
    sizes = {
        "max_rows": len(bags),
        "max_features": sum(len(bag.features) for bag in bags),
    }
    assert all(0.9 * bound <= sizes[name] <= bound for name, bound in bounds.items())


def test_toxicity_is_zero_without_labels(labelled):
    docs, labels = labelled
    chain = train_classifier_chain(docs, labels.limit(0), ["toxic"])
    assert set(collect_sorted_rows(score_toxicity(docs, chain), "p_toxic")) == {(0.0,)}
    assert score_toxicity(docs.limit(0), chain).isEmpty()
