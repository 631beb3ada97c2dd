"""Topic discovery and sentiment analysis for review comments, without a predefined lexicon.

A word's sentiment (``tone``) is the mean rating of the reviews containing it minus the global mean. A
topic is a cluster of words that co-occur within sentences and include sentiment words. A sentence
mentions the topics of its words, and each mention's sentiment is the sum over that topic's words.

The vocabulary size is not capped: words, correlations and clusters are all stored as DataFrames.
"""

from __future__ import annotations

from pyspark.ml.feature import StopWordsRemover
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    avg,
    coalesce,
    col,
    count,
    desc,
    explode,
    greatest,
    least,
    lit,
    monotonically_increasing_id,
    posexplode,
    signum,
    split,
    sqrt,
    stddev_pop,
    struct,
    try_divide,
    when,
)

from staylens.functions.scoring import percent
from staylens.models.text import star_rating, with_words
from staylens.operators.components import connected_components
from staylens.operators.keys import assign_surrogate_keys
from staylens.operators.rows import top_n_per_key
from staylens.operators.skew import join_lookup
from staylens.rules import REVIEW_DEFAULTS
from staylens.session import run_concurrently
from staylens.sources.scratch import materialize, release

_SENTENCE_END_PATTERN = r"[.!?;\n。！？]+|<br\s*/?>"
# Minimum support: lower counts are unreliable even if they pass a significance test.
_MIN_OCCURRENCES = 5
# A word has sentiment if its mean rating differs from the global mean by this many stars and standard errors.
_MIN_SENTIMENT = 0.05
_MIN_Z_SCORE = 3
# Testing thousands of words yields false positives, so topics and correlations use a stricter threshold.
_STRONG_Z_SCORE = 5
# A topic needs several words, or a single word that shifts the rating by a full star.
_MIN_TOPIC_WORDS = 3
_STRONG_SENTIMENT = 1
# Co-occurrence window in content words, which keeps the number of pairs linear in sentence length.
_MAX_WORD_NEIGHBOURS = 8
# Minimum mean correlation between the words of two clusters for them to merge.
_MIN_CORRELATION = 0.02
# Defer a merge while the target cluster has a match that is over this many times more similar.
_SIMILARITY_RATIO = 1.5
_TOP_WORD_COUNT = 5


def summarize_review_topics(places: DataFrame, reviews: DataFrame) -> DataFrame:
    """Count mentions, praise and complaints per neighbourhood and topic, and compare them with the market.

    ``mention_lift`` is the topic's share of neighbourhood mentions divided by its share of market
    mentions. ``complaint_lift`` is the equivalent ratio for the topic's complaint rate.
    """
    commented = reviews.filter(col("comments") != REVIEW_DEFAULTS["comments"])
    comments = materialize(
        commented.select("listing_id", star_rating().alias("rating"), "comments")
    )
    tokenized = _with_content_words(
        comments.withColumn(
            "comments", explode(split("comments", _SENTENCE_END_PATTERN))
        )
    )
    sentences, sentiments = run_concurrently(
        reviews.sparkSession,
        lambda: materialize(
            tokenized.withColumn("sentence_id", monotonically_increasing_id())
        ),
        lambda: materialize(_compute_word_sentiment(_with_content_words(comments))),
    )
    lexicon = materialize(discover_topics(sentences, sentiments))
    return _compare_with_market(
        materialize(_count_mentions(sentences, places, lexicon)),
        _build_topic_labels(lexicon),
    )


def discover_topics(sentences: DataFrame, sentiments: DataFrame) -> DataFrame:
    """Return the rows of ``sentiments`` whose words belong to a topic, with their ``topic_id``."""
    clustered = sentiments.join(
        _cluster_words(
            sentiments.select("word"), _compute_word_correlations(sentences)
        ),
        "word",
    )
    significant = f"evidence >= {_STRONG_Z_SCORE}"
    is_topic = f"any({significant}) AND count(*) >= {_MIN_TOPIC_WORDS} OR any({significant} AND abs(tone) >= {_STRONG_SENTIMENT})"
    topics = materialize(
        clustered.groupBy("cluster")
        .agg(F.expr(is_topic).alias("is_topic"))
        .filter("is_topic")
    )
    topic_ids = assign_surrogate_keys(topics.select("cluster"), "cluster", "topic_id")
    return join_lookup(clustered, topic_ids, ["cluster"]).drop("cluster")


def _with_content_words(comments: DataFrame) -> DataFrame:
    remover = StopWordsRemover(
        inputCol="words", outputCol="content", caseSensitive=True
    )
    tokenized = remover.transform(with_words(comments, "comments"))
    return tokenized.select(
        "listing_id", "rating", array_distinct("content").alias("words")
    )


def _compute_word_sentiment(comments: DataFrame) -> DataFrame:
    """Compute each word's review count, sentiment in stars (``tone``, 0 unless significant) and z-score (``evidence``)."""
    mean, stddev = map(lit, comments.agg(avg("rating"), stddev_pop("rating")).first())
    sentiment = avg("rating") - mean
    num_rated = count("rating")
    meets_thresholds = (F.abs(sentiment) >= _MIN_SENTIMENT) & (
        num_rated >= _MIN_OCCURRENCES
    )
    z_score = when(
        meets_thresholds, try_divide(F.abs(sentiment) * sqrt(num_rated), stddev)
    ).otherwise(0.0)
    return (
        comments.select("rating", explode("words").alias("word"))
        .groupBy("word")
        .agg(
            count("*").alias("reviews"),
            when(z_score >= _MIN_Z_SCORE, sentiment).otherwise(0.0).alias("tone"),
            z_score.alias("evidence"),
        )
    )


def _compute_word_correlations(sentences: DataFrame) -> DataFrame:
    """Return ``(a, b, tie)`` for significantly co-occurring words, where ``tie`` is their correlation over sentences."""
    num_sentences = sentences.count()
    next_words = F.expr(f"slice(words, at + 2, {_MAX_WORD_NEIGHBOURS})")
    exploded = sentences.select("words", posexplode("words").alias("at", "word"))
    frequencies = materialize(
        exploded.groupBy("word").agg((count("*") / num_sentences).alias("share"))
    )
    pairs = exploded.select("word", explode(next_words).alias("other"))
    pairs = pairs.groupBy(
        least("word", "other").alias("a"), greatest("word", "other").alias("b")
    ).count()
    pairs = _join_pair_values(
        materialize(pairs.filter(col("count") >= _MIN_OCCURRENCES)), frequencies
    )
    correlation = f"try_divide(count / {num_sentences} - of_a * of_b, sqrt(of_a * (1 - of_a) * of_b * (1 - of_b))) AS tie"
    return pairs.selectExpr("a", "b", correlation).filter(
        col("tie") * num_sentences**0.5 >= _STRONG_Z_SCORE
    )


def _cluster_words(words: DataFrame, edges: DataFrame) -> DataFrame:
    """Return ``(word, cluster)`` using average linkage, iteratively merging each cluster with its best match."""
    members = materialize(words.withColumn("cluster", col("word")))
    edges = materialize(edges)
    while True:
        with_sizes = _join_pair_values(edges, members.groupBy("cluster").count())
        candidates = with_sizes.selectExpr(
            "stack(2, a, b, b, a) AS (one, other)", "tie / (of_a * of_b) AS likeness"
        )
        candidates = candidates.filter(col("likeness") >= _MIN_CORRELATION)
        nearest = (
            candidates.groupBy("one")
            .agg(F.max(struct("likeness", "other")).alias("best"))
            .select("one", "best.*")
        )
        merges = join_lookup(
            nearest, nearest.selectExpr("one AS other", "likeness AS rival"), ["other"]
        )
        merges = materialize(
            merges.filter(f"likeness * {_SIMILARITY_RATIO} >= rival").selectExpr(
                "one AS a", "other AS b"
            )
        )
        if merges.isEmpty():
            release(edges, merges)
            return members
        components = connected_components(merges)
        stale_tables = (members, edges, merges)
        remapped = join_lookup(
            members, components.toDF("cluster", "into"), ["cluster"], "left"
        )
        endpoints = [coalesce(f"of_{side}", side) for side in "ab"]
        grouped = _join_pair_values(edges, components).groupBy(
            least(*endpoints).alias("a"), greatest(*endpoints).alias("b")
        )
        members = materialize(
            remapped.select("word", coalesce("into", "cluster").alias("cluster"))
        )
        edges = materialize(grouped.agg(F.sum("tie").alias("tie")).filter("a <> b"))
        release(components, *stale_tables)


def _join_pair_values(pairs: DataFrame, lookup_df: DataFrame) -> DataFrame:
    """Look up ``a`` and ``b`` in a key-value table and add their values as ``of_a`` and ``of_b``."""
    joined = pairs
    for side in "ab":
        joined = join_lookup(
            joined,
            lookup_df.toDF(side, f"of_{side}"),
            [side],
            "left",
            sample_from=pairs,
        )
    return joined


def _count_mentions(
    sentences: DataFrame, places: DataFrame, lexicon: DataFrame
) -> DataFrame:
    """Count the sentences that mention each topic per neighbourhood, in total and by sentiment."""
    mentions = (
        join_lookup(sentences.withColumn("word", explode("words")), lexicon, ["word"])
        .groupBy("sentence_id", "listing_id", "rating", "topic_id")
        .agg(F.sum("tone").alias("tone"))
    )
    agg_exprs = {
        "mentions": "count(*)",
        "praise": "count_if(tone > 0)",
        "complaints": "count_if(tone < 0)",
        "stars": "sum(rating)",
        "rated": "count(rating)",
    }
    return (
        mentions.groupBy("listing_id", "topic_id")
        .agg(*(F.expr(expr).alias(name) for name, expr in agg_exprs.items()))
        .join(places, "listing_id")
        .groupBy("neighbourhood_name", "topic_id")
        .agg(*(F.sum(name).alias(name) for name in agg_exprs))
    )


def _build_topic_labels(lexicon: DataFrame) -> DataFrame:
    """Label each topic with its most frequent words (neutral if any) and list its top praise and complaint words."""

    def top_words_sql(condition: str) -> str:
        ranked = f"sort_array(collect_list(struct(-reviews, word)) FILTER (WHERE {condition}))"
        return f"array_join(slice({ranked}.word, 1, {_TOP_WORD_COUNT}), ', ')"

    top_words = top_n_per_key(
        lexicon,
        ["topic_id", signum("tone")],
        [desc("reviews"), "word"],
        _TOP_WORD_COUNT,
        "place",
    )
    return top_words.groupBy("topic_id").agg(
        F.expr(
            f"if(any(tone = 0), {top_words_sql('tone = 0')}, {top_words_sql('true')}) AS topic"
        ),
        F.expr(f"{top_words_sql('tone > 0')} AS praise_words"),
        F.expr(f"{top_words_sql('tone < 0')} AS complaint_words"),
    )


def _compare_with_market(mentions: DataFrame, labels: DataFrame) -> DataFrame:
    market_totals = mentions.groupBy("topic_id").agg(
        F.sum("mentions").alias("market_mentions"),
        F.sum("complaints").alias("market_complaints"),
    )
    neighbourhood_totals = mentions.groupBy("neighbourhood_name").agg(
        F.sum("mentions").alias("local_mentions")
    )
    joined = join_lookup(
        mentions, materialize(market_totals.join(labels, "topic_id")), ["topic_id"]
    )
    market_share = col("market_mentions") / mentions.agg(F.sum("mentions")).scalar()
    return joined.join(neighbourhood_totals, "neighbourhood_name").select(
        "neighbourhood_name",
        *labels.columns,
        "mentions",
        "praise",
        "complaints",
        percent("complaints", "mentions").alias("complaint_percent"),
        try_divide("stars", "rated").alias("avg_rating"),
        (col("mentions") / col("local_mentions") / market_share).alias("mention_lift"),
        F.expr(
            "try_divide(complaints / mentions, market_complaints / market_mentions) AS complaint_lift"
        ),
    )
