"""License detection using the Dice coefficient of word bigrams, implemented with built-in Spark functions only.

A license is usually a small part of a document, so each template is compared with the best-matching
passage of the text. Two sets can reach a Dice coefficient of ``t`` only if their intersection covers at
least ``t / (2 - t)`` of the template. This size bound is applied to the text, to its overlap with the
template and to each passage, and prunes nearly all candidates before a coefficient is computed.

The templates are embedded in the query plan as a literal, so the scan is a single pass with no shuffle.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_contains,
    array_distinct,
    array_intersect,
    array_max,
    array_remove,
    ceil,
    coalesce,
    col,
    exists,
    explode,
    flatten,
    floor,
    from_json,
    get,
    greatest,
    lit,
    lower,
    regexp_replace,
    replace,
    size,
    sort_array,
    split,
    struct,
    to_json,
    transform,
    when,
    xxhash64,
    zip_with,
)

from staylens.llm.license_templates import TEMPLATES

_COMPILED_TEMPLATES_SCHEMA = (
    "array<struct<license: string, bigrams: array<long>, reach: int>>"
)
# Maximum passage length relative to its template, leaving room for names and other insertions.
_WINDOW_SLACK_FACTOR = 1.1
_SPDX_TAG = "spdx-license-identifier:"
# Matches one license in an SPDX expression, its optional exception, and the following operator. Anchored to
# the tag or the previous match, so an "or" elsewhere in the text is not matched.
_SPDX_OPERAND_PATTERN = rf"((?:{_SPDX_TAG}|\G(?!\A))[\h(]*+[\w.+:-]++(?:\h++with\h++[\w.+:-]++)?)[\h)]++(?:or|and)(?=[\h(])"


def scan_licenses(
    docs: DataFrame,
    templates: Sequence[tuple[str, str]] = TEMPLATES,
    threshold: float = 0.9,
) -> DataFrame:
    """Match each row against ``(license, text)`` templates and return ``(doc_id, license, dice, matches)``.

    ``matches`` lists each template's best passage that meets ``threshold``, with the 1-based positions of
    its first and last word. When passages overlap, only the one with the highest evidence (Dice times the
    number of shared bigrams) is kept; ties go to the name that sorts last. ``license`` and ``dice`` come from
    the top match, or are null and 0 if there is none. Matching ignores case, punctuation and the
    "licence"/"license" spelling. Each row is processed independently and in full, so ids may be duplicated or
    null. Null text is treated as empty, other columns are ignored, and empty input returns no rows.

    Every license in an SPDX expression such as ``MIT OR Apache-2.0`` is detected: each ``OR`` and ``AND`` is
    replaced with the SPDX tag, and therefore counts as three words.
    """
    if not templates or not 0 < threshold <= 1:
        raise ValueError(
            "A scan needs templates, and a threshold above 0 and at most 1"
        )
    compiled, vocabulary = _compile_templates(docs.sparkSession, templates)
    min_overlap = threshold / (2 - threshold) - 1e-12

    def find_matches(bigrams: Column) -> Column:
        in_vocab = array_distinct(
            F.filter(bigrams, lambda bigram: bigram.isin(vocabulary))
        )
        candidates = _let(
            in_vocab,
            lambda in_vocab: F.filter(
                compiled,
                lambda t: _may_meet_threshold(t.bigrams, in_vocab, min_overlap),
            ),
        )
        best_matches = transform(
            candidates,
            lambda template: _find_best_passage(bigrams, template, min_overlap),
        )
        return _let(
            sort_array(
                F.filter(best_matches, lambda match: match.dice >= threshold), False
            ),
            _drop_overlapping_matches,
        )

    # Use a generator (explode) so the optimizer does not re-evaluate the scan for each derived column.
    matches_df = docs.select(
        "doc_id",
        explode(array(_let(_hash_bigrams(col("text")), find_matches))).alias("matches"),
    )
    top_match = get("matches", 0)
    dice = coalesce(top_match.dice, lit(0.0))
    return matches_df.select(
        "doc_id", top_match.license.alias("license"), dice.alias("dice"), "matches"
    )


def _hash_bigrams(text: Column) -> Column:
    """Normalise the text and return the hash of each word bigram."""
    normalised = replace(
        lower(coalesce(text.cast("string"), lit(""))), lit("licenc"), lit("licens")
    )

    def hash_word_pairs(words: Column) -> Column:
        count = greatest(size(words) - 1, lit(0))
        return zip_with(
            F.slice(words, 1, count),
            F.slice(words, 2, count),
            lambda left, right: xxhash64(left, right),
        )

    return _let(
        array_remove(
            split(_let(normalised, _expand_spdx_expression), r"[^\p{L}\p{N}]+"), ""
        ),
        hash_word_pairs,
    )


def _expand_spdx_expression(text: Column) -> Column:
    return when(
        text.contains(_SPDX_TAG),
        regexp_replace(text, _SPDX_OPERAND_PATTERN, f"$1 {_SPDX_TAG}"),
    ).otherwise(text)


def _compile_templates(
    spark: SparkSession, templates: Sequence[tuple[str, str]]
) -> tuple[Column, list[int]]:
    """Normalise the templates exactly like documents; return them as a literal column, plus their bigram vocabulary."""

    def build_template(name: Column, bigrams: Column) -> Column:
        window_size = floor(size(bigrams) * _WINDOW_SLACK_FACTOR)
        return struct(
            name.alias("license"),
            array_distinct(bigrams).alias("bigrams"),
            window_size.alias("reach"),
        )

    names, texts = (lit(list(values)) for values in zip(*templates))
    compiled = F.filter(
        zip_with(names, transform(texts, _hash_bigrams), build_template),
        lambda t: t.reach > 0,
    )
    row = (
        spark.range(1)
        .select(compiled.alias("all"))
        .select(to_json("all"), flatten("all.bigrams"))
        .first()
    )
    return from_json(lit(row[0]), _COMPILED_TEMPLATES_SCHEMA), sorted(set(row[1]))


def _may_meet_threshold(
    template_bigrams: Column, doc_bigrams: Column, min_overlap: float
) -> Column:
    min_shared = size(template_bigrams) * min_overlap
    return (size(doc_bigrams) >= min_shared) & (
        size(array_intersect(template_bigrams, doc_bigrams)) >= min_shared
    )


def _find_best_passage(bigrams: Column, template: Column, min_overlap: float) -> Column:
    """Return the passage most similar to the template, with null scores and positions if none qualifies.

    Each candidate runs from a matching bigram to the last match within a window of ``template.reach`` bigrams.
    """

    def score_passage(first: Column, last: Column) -> Column:
        passage = array_distinct(F.slice(bigrams, first, last - first + 1))
        n_shared = size(array_intersect(passage, template.bigrams))
        dice = 2 * n_shared / (size(passage) + size(template.bigrams))
        return struct(
            dice.alias("dice"),
            n_shared.alias("shared"),
            first.alias("first"),
            last.alias("last"),
        )

    def find_best_window(positions: Column) -> Column:
        def score_window(first: Column, index: Column) -> Column:
            in_window = F.filter(
                F.slice(positions, index + 1, template.reach),
                lambda pos: pos < first + template.reach,
            )
            min_end = get(
                positions,
                (index + ceil(size(template.bigrams) * min_overlap) - 1).cast("int"),
            )
            return when(
                min_end < first + template.reach,
                _let(array_max(in_window), lambda end: score_passage(first, end)),
            )

        return array_max(transform(positions, score_window))

    def build_match(best: Column) -> Column:
        return struct(
            (best.dice * best.shared).alias("evidence"),
            template.license.alias("license"),
            best.dice.alias("dice"),
            best["first"].alias("first_word"),
            (best["last"] + 1).alias("last_word"),
        )

    positions = transform(
        bigrams, lambda bigram, i: when(array_contains(template.bigrams, bigram), i + 1)
    )
    return _let(_let(array_compact(positions), find_best_window), build_match)


def _drop_overlapping_matches(ranked: Column) -> Column:
    def has_no_overlap(match: Column, index: Column) -> Column:
        higher_ranked = F.slice(ranked, 1, index)
        return ~exists(
            higher_ranked,
            lambda other: (other.first_word < match.last_word)
            & (match.first_word < other.last_word),
        )

    return F.filter(ranked, has_no_overlap)


def _let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Return ``body(value)``, evaluating ``value`` only once however often ``body`` references it."""
    return transform(array(value), body)[0]
