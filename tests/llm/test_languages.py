"""Tests for language identification on held-out rows. The small training corpus uses synthetic languages."""

import random
import zlib

import pytest

from staylens.llm import queries
from staylens.llm.languages import (
    LanguageOptions,
    identify_languages,
    train_language_model,
)
from tests.llm.support import (
    documents,
    make_edge_case_rows,
    generate_random_text,
    with_conflicting_columns,
)
from tests.support.compare import collect_sorted_rows

# One language is written in two scripts.
LANGUAGE_SYLLABLES = [
    ("north", "ta ko mi ren sul"),
    ("south", "ba gue zo fi qua"),
    ("south", "ба ге зо фи ква"),
]


@pytest.fixture(scope="module")
def model(spark):
    rng = random.Random(1)
    rows = [
        (0, generate_random_text(rng, rng.randint(3, 80), syllables), lang)
        for lang, syllables in LANGUAGE_SYLLABLES * 60
    ]
    invalid_rows = [(1, None, "ghost"), (2, "12 34", "ghost"), (None, "takomi", None)]
    docs = with_conflicting_columns(documents(spark, rows + invalid_rows, "lang"))
    return train_language_model(docs, LanguageOptions(sample_per_language=50))


def test_identifies_language_of_held_out_sample_documents(spark, sample_folder):
    labels = dict(
        collect_sorted_rows(
            queries.read_table(spark, sample_folder, "documents"), "doc_id", "lang"
        )
    )
    predictions = queries.document_languages(spark, sample_folder).collect()
    assert sorted(row.doc_id for row in predictions) == sorted(labels) and all(
        0 <= row.score <= 1 for row in predictions
    )
    assert all(
        row.held_out == (zlib.crc32(str(row.doc_id).encode()) % 4 == 2)
        for row in predictions
    )
    is_correct = [
        row.lang_pred == labels[row.doc_id] and row.accepted
        for row in predictions
        if row.held_out
    ]
    assert sum(is_correct) >= 0.97 * len(is_correct)


def test_learns_separate_centroids_per_script(model):
    assert (
        set(model.languages) == {"north", "south"}
        and model.languages.count("south") > 1
    )
    for lang, syllables in LANGUAGE_SYLLABLES:
        nearest_lang, score, rejected = model.predict(
            generate_random_text(random.Random(2), 60, syllables).upper().encode()
        )
        assert (nearest_lang, rejected) == (lang, False) and score > 0.85


def test_rejects_unseen_languages(spark, model):
    docs = documents(
        spark,
        [(1, "The quick brown fox jumps over the lazy dog."), (2, "灯台の光が見える")],
    )
    assert (
        collect_sorted_rows(
            identify_languages(docs, model), "rejected", "accepted_lang"
        )
        == [(True, "und")] * 2
    )


def test_prediction_uses_full_text(model):
    rng = random.Random(3)
    text = (
        generate_random_text(rng, 20, LANGUAGE_SYLLABLES[0][1])
        + " 0" * 100_000
        + generate_random_text(rng, 5000, LANGUAGE_SYLLABLES[1][1])
    )
    assert model.predict(text.encode())[0] == "south"


def test_texts_without_letters_are_undetermined(spark, model):
    predictions = identify_languages(
        with_conflicting_columns(documents(spark, make_edge_case_rows())), model
    )
    assert predictions.count() == len(make_edge_case_rows())
    undetermined = collect_sorted_rows(
        predictions.filter("nearest_lang = 'und'"), "doc_id", "score"
    )
    assert undetermined == [(doc_id, 0) for doc_id in (None, 1000, 1001, 1002, 1004)]


def test_predicts_undetermined_without_training_data(spark):
    empty_model = train_language_model(documents(spark, [], "lang"))
    assert empty_model.predict(b"words") == ("und", 0.0, True)
    assert identify_languages(documents(spark, []), empty_model).isEmpty()
