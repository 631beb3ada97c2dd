"""Toxicity classification with a linear classifier chain (Read, Pfahringer, Holmes and Frank 2011).

Each category has a logistic regression over word features and the predicted probabilities of the
preceding categories. Training uses out-of-fold probabilities, from models not fitted on the row, so
each classifier learns how reliable the upstream classifiers are on unseen text.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_contains,
    broadcast,
    col,
    count,
    lit,
    size,
    xxhash64,
)

from staylens.llm.logistic import fit_logistic, sigmoid
from staylens.llm.tasks import map_texts
from staylens.llm.verdicts import document_key, drop_documents
from staylens.llm.words import find_in_sorted, hash_spans, stretches, find_word_spans
from staylens.sources.scratch import materialize, release

_STEM_LENGTH = 5
# Minimum likelihood-ratio statistic for selecting a feature: the chi-squared critical value at p = 0.001.
_CHI_SQUARED_THRESHOLD = 10.83
_WORD_PENALTY = 1.0
_CONTEXT_PENALTY = 0.1


class BagOfWords(NamedTuple):
    """The sorted hashes of a text's distinct words and word stems, with their counts."""

    features: np.ndarray
    counts: np.ndarray


@dataclass(frozen=True)
class CategoryClassifier:
    """Model for one category. ``context`` holds the intercept, text-length and upstream-probability weights."""

    features: np.ndarray
    weights: np.ndarray
    context: np.ndarray

    def probability(self, bag: BagOfWords, upstream_probs: Sequence[float]) -> float:
        found, positions = find_in_sorted(self.features, bag.features)
        margin = self.weights[positions] @ np.sqrt(
            bag.counts[found]
        ) + self.context @ _build_context_features(bag, upstream_probs)
        return float(sigmoid(margin)) if len(bag.features) else 0.0


@dataclass(frozen=True)
class ClassifierChain:
    """Fitted classifiers keyed by category, in prediction order."""

    links: dict[str, CategoryClassifier]

    def probabilities(self, content: bytes) -> tuple[float, ...]:
        bag, probs = bag_of_words(content), []
        for classifier in self.links.values():
            probs.append(classifier.probability(bag, probs))
        return tuple(probs)


def train_classifier_chain(
    docs: DataFrame,
    labels: DataFrame,
    categories: Sequence[str],
    num_folds: int = 3,
    max_rows: int = 20_000,
    max_features: int = 8_000_000,
) -> ClassifierChain:
    """Train a classifier chain on the binary ``categories`` columns of ``labels``, joined to ``docs`` on ``doc_id``.

    Training uses a deterministic sample of at most ``max_rows`` full texts, or fewer if their bags of
    words total more than ``max_features`` entries. A null label excludes the row for that category,
    and a null id excludes it entirely. Conflicting labels for an id resolve to 1. A category with no
    positive examples is never predicted.
    """
    label_array = array(
        *[F.max((col(name).cast("double") > 0).cast("double")) for name in categories]
    )
    doc_labels = (
        labels.groupBy("doc_id")
        .agg(label_array.alias("labels"))
        .join(docs.select("doc_id"), "doc_id", "left_semi")
    )
    sampled_labels = doc_labels.orderBy(xxhash64("doc_id")).limit(max_rows)
    texts = docs.select("doc_id", "text").join(broadcast(sampled_labels), "doc_id")
    text_hash = xxhash64("text").alias("lot")
    bags = materialize(
        map_texts(
            texts,
            bag_of_words,
            "features array<int>, counts array<int>",
            [text_hash, "labels"],
        )
    )

    # Duplicate texts share a hash (the "lot" column), so they cannot leak across folds.
    running_window = Window.partitionBy(lit(0)).orderBy("lot")
    within_limits = (F.sum(size("features")).over(running_window) <= max_features) & (
        count("*").over(running_window) <= max_rows
    )
    hash_cutoff = (
        bags.select("lot", within_limits.alias("fits"))
        .filter("fits")
        .agg(F.max("lot"))
        .first()[0]
    )
    sample = bags.filter(col("lot") <= lit(hash_cutoff)).toArrow()
    release(bags)

    examples = [
        BagOfWords(*(cell.values.to_numpy() for cell in row))
        for row in zip(sample["features"], sample["counts"])
    ]
    targets = np.array(sample["labels"].to_pylist(), float).reshape(-1, len(categories))
    return fit_chain(
        examples, dict(zip(categories, targets.T)), sample["lot"].to_numpy() % num_folds
    )


def fit_chain(
    bags: Sequence[BagOfWords], targets: dict[str, np.ndarray], fold_ids: np.ndarray
) -> ClassifierChain:
    """Fit the classifiers sequentially on an in-memory sample. A NaN target marks a missing label."""
    classifiers = {}
    upstream_probs = np.zeros((len(bags), 0))
    for category, labels in targets.items():
        classifiers[category] = _fit_category_classifier(bags, upstream_probs, labels)
        if len(classifiers) < len(targets):
            upstream_probs = np.column_stack(
                [
                    upstream_probs,
                    predict_out_of_fold(bags, upstream_probs, labels, fold_ids),
                ]
            )
    return ClassifierChain(classifiers)


def predict_out_of_fold(
    bags: Sequence[BagOfWords],
    upstream_probs: np.ndarray,
    labels: np.ndarray,
    fold_ids: np.ndarray,
) -> np.ndarray:
    """Predict each row's probability with a classifier fitted on the other folds."""
    probabilities = np.zeros(len(bags))
    for fold in np.unique(fold_ids):
        classifier = _fit_category_classifier(
            bags, upstream_probs, np.where(fold_ids == fold, np.nan, labels)
        )
        for row in np.flatnonzero(fold_ids == fold):
            probabilities[row] = classifier.probability(bags[row], upstream_probs[row])
    return probabilities


def score_toxicity(
    docs: DataFrame, chain: ClassifierChain, carry: Sequence[Column | str] = ("doc_id",)
) -> DataFrame:
    """Score each row's full text, returning the ``carry`` columns and a ``p_CATEGORY`` probability per category.

    Null text or text without words has probability 0. Ids do not affect scoring, so they may be duplicated or null.
    Other columns are ignored, and empty input returns no rows.
    """
    return map_texts(
        docs,
        chain.probabilities,
        ", ".join(f"`p_{name}` double" for name in chain.links),
        carry,
    )


def drop_toxic(
    docs: DataFrame, chain: ClassifierChain, thresholds: dict[str, float]
) -> DataFrame:
    """Drop documents that score at or above the threshold for any category in ``thresholds``.

    Duplicate rows are kept or dropped together. All columns are preserved regardless of name, and empty
    input returns no rows.
    """
    flags = array(
        *[col(f"`p_{name}`") >= threshold for name, threshold in thresholds.items()]
    )
    return drop_documents(
        docs,
        score_toxicity(docs, chain, [document_key()]).filter(
            array_contains(flags, True)
        ),
    )


def bag_of_words(content: bytes) -> BagOfWords:
    """Count hashed features for every word, plus prefix stems of longer words to cover their inflections."""
    hashes = [np.zeros(0, np.int32)]
    for code_points, char_classes in stretches(content):
        starts, ends = find_word_spans(code_points, char_classes)
        stem_starts = starts[ends - starts > _STEM_LENGTH]
        spans = np.concatenate([starts, stem_starts]), np.concatenate(
            [ends, stem_starts + _STEM_LENGTH]
        )
        hashes.append(hash_spans(code_points, *spans).astype(np.int32))
    features, counts = np.unique(np.concatenate(hashes), return_counts=True)
    return BagOfWords(features, counts.astype(np.int32))


def _build_context_features(
    bag: BagOfWords, upstream_probs: Sequence[float]
) -> list[float]:
    return [1.0, np.log1p(len(bag.features) / 100), *upstream_probs]


def _fit_category_classifier(
    bags: Sequence[BagOfWords], upstream_probs: np.ndarray, labels: np.ndarray
) -> CategoryClassifier:
    """Fit a logistic regression with weaker regularisation on more discriminative words (Wang and Manning 2012)."""
    context_dim = 2 + upstream_probs.shape[1]
    train_rows = [
        row
        for row, bag in enumerate(bags)
        if len(bag.features) and not np.isnan(labels[row])
    ]
    if not labels[train_rows].any():
        return CategoryClassifier(
            np.zeros(0, np.int32),
            np.zeros(0),
            np.array([-np.inf] + [0.0] * (context_dim - 1)),
        )
    features, log_ratios = _select_features(
        [bags[row] for row in train_rows], labels[train_rows]
    )
    columns, values = [], []
    for row in train_rows:
        found, positions = find_in_sorted(features, bags[row].features)
        columns.append(
            np.concatenate([np.arange(context_dim), context_dim + positions])
        )
        values.append(
            np.concatenate(
                [
                    _build_context_features(bags[row], upstream_probs[row]),
                    np.sqrt(bags[row].counts[found]),
                ]
            )
        )
    rows = np.arange(len(train_rows)).repeat(list(map(len, columns)))
    penalties = np.concatenate(
        [np.full(context_dim, _CONTEXT_PENALTY), _WORD_PENALTY / log_ratios**2]
    )
    weights = fit_logistic(
        rows,
        np.concatenate(columns),
        np.concatenate(values),
        labels[train_rows],
        penalties,
    )
    return CategoryClassifier(features, weights[context_dim:], weights[:context_dim])


def _select_features(
    bags: Sequence[BagOfWords], labels: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return statistically significant features at least twice as frequent in one class, and their log ratios."""
    if labels.all():
        return np.zeros(0, np.int32), np.zeros(0)
    counts_by_class = [
        np.unique(
            np.concatenate(
                [bags[row].features for row in np.flatnonzero(labels == label)]
            ),
            return_counts=True,
        )
        for label in (0, 1)
    ]
    features = np.union1d(counts_by_class[0][0], counts_by_class[1][0])
    observed = np.zeros((2, len(features)), np.float32)
    for label, (class_features, counts) in enumerate(counts_by_class):
        observed[label, features.searchsorted(class_features)] = counts
    class_shares = observed.sum(axis=1, keepdims=True) / observed.sum()
    g_statistic = 2 * (
        observed
        * np.log(np.maximum(observed, 1) / (class_shares * observed.sum(axis=0)))
    ).sum(axis=0)
    log_ratios = np.diff(np.log(observed / class_shares + 2), axis=0)[0]
    is_selected = (g_statistic >= _CHI_SQUARED_THRESHOLD) & (
        np.abs(log_ratios) >= np.log(2)
    )
    return features[is_selected], log_ratios[is_selected].astype(float)
