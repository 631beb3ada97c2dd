"""Language identification with a nearest-centroid classifier.

Each text is embedded as a unit vector of TF-IDF weights over hashed character n-grams. Each language has
several centroids, fitted by spherical k-means, to cover dissimilar scripts and styles. The centroid with
the highest cosine similarity determines the language. A text is rejected if its similarity is much lower
than is typical for that language's training texts of similar length.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from dataclasses import dataclass, replace
from functools import partial
from itertools import islice

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    approx_count_distinct,
    col,
    create_map,
    lit,
    pmod,
    posexplode,
    when,
    xxhash64,
)

from staylens.llm.tasks import (
    Rows,
    flat_map_texts,
    map_groups,
    map_rows,
    map_texts,
    text_bytes,
)
from staylens.llm.words import DIGIT, OTHER, stretches

UNDETERMINED = "und"

_HASH_MULTIPLIER = np.uint32(0x9E3779B1)
_LENGTH_BANDS = 40
_KMEANS_ITERATIONS = 12
# Centroids are sent to every task, so their number is capped. A column with more labels does not hold languages.
_MAX_LANGUAGES = 1000


@dataclass(frozen=True)
class LanguageOptions:
    """Model hyperparameters. Centroids are fitted on at most ``sample_per_language`` full texts per language.

    A text is rejected if its cosine similarity is below ``tolerance`` times the mean for its language and length.
    """

    longest_gram: int = 4
    hash_bits: int = 15
    centroids_per_language: int = 4
    sample_per_language: int = 600
    tolerance: float = 0.5

    def count_grams(self, content: bytes) -> np.ndarray:
        """Count the hashed character n-grams in a text's lowercased words, joined by single spaces."""
        counts = np.zeros(1 << self.hash_bits, np.intp)
        for code_points, char_classes in stretches(content):
            is_letter = np.concatenate(
                [[False], (char_classes != OTHER) & (char_classes != DIGIT), [False]]
            )
            normalized = np.full(len(is_letter), ord(" "), np.uint32)
            np.copyto(
                normalized[1:-1], code_points, casting="unsafe", where=is_letter[1:-1]
            )
            normalized = normalized[
                np.concatenate([[True], is_letter[1:] | is_letter[:-1]])
            ]
            ngram_hashes = [normalized * _HASH_MULTIPLIER]
            for length in range(1, self.longest_gram):
                ngram_hashes.append(
                    (ngram_hashes[-1][:-1] ^ normalized[length:]) * _HASH_MULTIPLIER
                )
            if len(normalized) > 1:
                np.add.at(
                    counts,
                    np.concatenate(ngram_hashes) >> np.uint32(32 - self.hash_bits),
                    1,
                )
        return counts


@dataclass(frozen=True)
class LanguageModel:
    """Unit ``centroids`` as columns, their languages, and each language's minimum cosine similarity by length band."""

    options: LanguageOptions
    idf: np.ndarray
    languages: tuple[str, ...]
    centroids: np.ndarray
    limits: dict[str, np.ndarray]

    def embed(self, content: bytes) -> tuple[np.ndarray, np.ndarray]:
        """Return the indices and values of a text's sparse, L2-normalized TF-IDF vector."""
        counts = self.options.count_grams(content)
        indices = (counts > 0).nonzero()[0]
        weights = (1 + np.log(counts[indices].astype(np.float32))) * self.idf[indices]
        return indices, weights / (np.linalg.norm(weights) or 1)

    def nearest(self, content: bytes) -> tuple[str, float, int] | None:
        """Return the nearest language, its similarity and the text's length band; None without letters or centroids."""
        if not self.languages or not any(
            map(str.isalpha, content.decode(errors="replace"))
        ):
            return None
        indices, weights = self.embed(content)
        similarities = weights @ self.centroids.take(indices, axis=0)
        return (
            self.languages[similarities.argmax()],
            min(float(similarities.max()), 1.0),
            len(indices).bit_length(),
        )

    def predict(self, content: bytes) -> tuple[str, float, bool]:
        """Return the nearest language, its cosine similarity, and whether the prediction is rejected."""
        if not (best_match := self.nearest(content)):
            return UNDETERMINED, 0.0, True
        language, similarity, band = best_match
        return (
            language,
            similarity,
            language in self.limits and bool(similarity < self.limits[language][band]),
        )


def train_language_model(
    docs: DataFrame, options: LanguageOptions = LanguageOptions()
) -> LanguageModel:
    """Train on ``text`` and ``lang``. Rows with a null ``lang`` or no letters are skipped; duplicates count each time.

    Document frequencies and rejection thresholds use all remaining rows; only the centroids use a sample.
    """
    train_docs = docs.filter(
        col("lang").isNotNull() & col("text").cast("string").rlike(r"\p{L}")
    )
    train_docs = train_docs.select(col("lang").cast("string"), "text")
    model = LanguageModel(
        options, _compute_idf_weights(train_docs, options), (), np.zeros((0, 0)), {}
    )

    sample_bucket = pmod(xxhash64("text"), _approx_distinct_texts(train_docs)).alias(
        "lot"
    )
    sample = train_docs.select("lang", sample_bucket, text_bytes().alias("content"))
    sample = sample.filter(col("lot") < options.sample_per_language).distinct()
    fit_centroids = partial(_fit_centroids, model=model)
    centroid_rows = map_groups(
        sample,
        ["lang"],
        fit_centroids,
        "lang string, centroid binary",
        ["lot", "content"],
    )
    centroid_rows = sorted(centroid_rows.collect())
    if not centroid_rows:
        return model
    centroids = np.column_stack(
        [np.frombuffer(row.centroid, np.float32) for row in centroid_rows]
    )
    model = replace(
        model, languages=tuple(row.lang for row in centroid_rows), centroids=centroids
    )
    return replace(model, limits=_compute_rejection_thresholds(train_docs, model))


def identify_languages(
    docs: DataFrame, model: LanguageModel, carry: Sequence[Column | str] = ("doc_id",)
) -> DataFrame:
    """Classify each full text, returning the ``carry`` columns and ``(nearest_lang, score, rejected, accepted_lang)``.

    ``score`` is the cosine similarity, from 0 to 1; ties go to the language that sorts first. ``accepted_lang``
    is ``und`` for a rejected text. A null text or one with no letters is rejected as ``und`` with score 0,
    as is every text if the model has no centroids. Ids do not affect the result and may be duplicated or null.
    Other columns are ignored, and empty input produces no rows.
    """
    predictions = map_texts(
        docs,
        model.predict,
        "nearest_lang string, score double, rejected boolean",
        carry,
    )
    return predictions.withColumn(
        "accepted_lang",
        when(col("rejected"), UNDETERMINED).otherwise(col("nearest_lang")),
    )


def _approx_distinct_texts(train_docs: DataFrame) -> Column:
    """Return a column with the approximate number of distinct texts in each row's language."""
    counts = (
        train_docs.groupBy("lang")
        .agg(approx_count_distinct("text"))
        .take(_MAX_LANGUAGES + 1)
    )
    if len(counts) > _MAX_LANGUAGES:
        raise ValueError(
            f"The lang column has more than {_MAX_LANGUAGES} different values"
        )
    return (
        create_map(*(lit(value) for row in counts for value in row))[col("lang")]
        if counts
        else lit(1)
    )


def _compute_idf_weights(train_docs: DataFrame, options: LanguageOptions) -> np.ndarray:
    """Compute smoothed IDF weights. The document count is tracked as an extra n-gram present in every text."""

    def count_doc_freqs(rows: Rows) -> Iterator[tuple]:
        doc_freqs = np.zeros((1 << options.hash_bits) + 1, np.int32)
        for row in rows:
            doc_freqs[:-1] += options.count_grams(row["content"]) > 0
            doc_freqs[-1] += 1
        yield (doc_freqs,)

    partial_counts = map_rows(
        train_docs.select(text_bytes().alias("content")),
        count_doc_freqs,
        "having array<int>",
    )
    totals = (
        partial_counts.select(posexplode("having"))
        .filter("col > 0")
        .groupBy("pos")
        .agg(F.sum("col"))
        .toArrow()
    )
    doc_freqs = np.bincount(
        totals[0].to_numpy(), totals[1].to_numpy(), (1 << options.hash_bits) + 1
    )
    return (1 + np.log((1 + doc_freqs[-1]) / (1 + doc_freqs[:-1]))).astype(np.float32)


def _fit_centroids(rows: Rows, model: LanguageModel) -> Iterator[tuple[str, bytes]]:
    """Run spherical k-means on one language's sample, using its random row order to initialize the clusters."""
    vectors = np.zeros((model.options.sample_per_language, len(model.idf)), np.float32)
    for count, row in enumerate(islice(rows, len(vectors)), 1):
        indices, weights = model.embed(row["content"])
        vectors[count - 1, indices] = weights
    vectors = vectors[:count]
    cluster_ids = np.arange(count) % model.options.centroids_per_language
    for _ in range(_KMEANS_ITERATIONS):
        centroids = (np.unique(cluster_ids)[:, None] == cluster_ids).astype(
            np.float32
        ) @ vectors
        centroids /= np.linalg.norm(centroids, axis=1, keepdims=True).clip(1e-9)
        cluster_ids = (vectors @ centroids.T).argmax(axis=1)
    for centroid in centroids:
        yield row["lang"], centroid.tobytes()


def _compute_rejection_thresholds(
    train_docs: DataFrame, model: LanguageModel
) -> dict[str, np.ndarray]:
    """Compute thresholds from each language's mean cosine similarity per length band, interpolating empty bands."""
    schema = "nearest string, cosine double, band int"
    predictions = flat_map_texts(
        train_docs,
        lambda content: filter(None, [model.nearest(content)]),
        schema,
        ["lang"],
    )
    band_means = sorted(
        predictions.filter("nearest = lang")
        .groupBy("lang", "band")
        .avg("cosine")
        .collect()
    )
    thresholds = {}
    for language in {row.lang for row in band_means}:
        bands, similarities = zip(
            (0, 0.0), *(row[1:] for row in band_means if row.lang == language)
        )
        thresholds[language] = model.options.tolerance * np.interp(
            np.arange(_LENGTH_BANDS), bands, similarities
        )
    return thresholds
