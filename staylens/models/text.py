"""Tokenisation and star rating prediction for review comments."""

from __future__ import annotations

from pyspark.ml.feature import IDF, CountVectorizer, Normalizer, RegexTokenizer
from pyspark.ml.regression import LinearRegression
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, expr, lit, when

from staylens import rules
from staylens.models.regression import clamp, is_held_out
from staylens.operators.rows import filter_not_null
from staylens.sources.scratch import materialize

# Scripts that are written without spaces are split into single characters.
_UNSPACED_SCRIPTS = r"\p{IsHan}\p{IsHiragana}\p{IsKatakana}\p{IsThai}"
_WORD_PATTERN = rf"[a-z]++(?![^\x00-\x7f])|(?=[^\x00-\x60])(?:[{_UNSPACED_SCRIPTS}]|[\p{{L}}\p{{M}}&&[^{_UNSPACED_SCRIPTS}]]++)"
# Regularisation strength in units of reviews, so it weakens as the training set grows. The penalty is mostly
# L1, which zeroes out noise words while barely shrinking rare but informative ones.
_PENALTY_REVIEWS = 1.0
_L1_RATIO = 0.95
_MAX_ITERATIONS = 30


def star_rating() -> Column:
    """Return the review's rating, or null if it is out of range."""
    rating = col("review_scores_rating")
    return when(rating.between(rules.MIN_STARS, rules.MAX_STARS), rating)


def with_words(df: DataFrame, text_col: str) -> DataFrame:
    """Tokenise the full text of ``text_col``, in any script, into a lower-case ``words`` column."""
    return RegexTokenizer(
        inputCol=text_col, outputCol="words", pattern=_WORD_PATTERN, gaps=False
    ).transform(df)


def predict_review_rating(reviews: DataFrame, hash_bits: int = 20) -> DataFrame:
    """Predict a rating for every cleaned review, training on the comments of rated reviews.

    Fits an elastic net on the TF-IDF of all words, with no frequency cutoff, hashed into ``2 ** hash_bits`` buckets.
    """
    keep_cols = ["id", "rating", "held_out"]
    split_df = filter_not_null(reviews, "id").withColumns(
        {"rating": star_rating(), "held_out": is_held_out("id")}
    )
    word_hashes = expr(
        f"transform(words, word -> string(pmod(hash(word), {1 << hash_bits}))) AS hashes"
    )
    hashed_df = materialize(
        with_words(split_df, "comments").select(*keep_cols, word_hashes)
    )
    train_df = hashed_df.filter("rating IS NOT NULL AND NOT held_out")
    num_examples, mean, has_words = train_df.selectExpr(
        "count(*)", "avg(rating)", "any(size(hashes) > 0)"
    ).first()
    if not has_words:
        return hashed_df.select(
            *keep_cols,
            lit(mean or (rules.MIN_STARS + rules.MAX_STARS) / 2).alias(
                "predicted_rating"
            ),
        )
    # The vocabulary can hold every hash value. Indexing only observed hashes keeps empty features out of the solver.
    vectorizer = CountVectorizer(
        inputCol="hashes", outputCol="counts", vocabSize=1 << hash_bits
    ).fit(train_df)
    idf_model = IDF(inputCol="counts", outputCol="weighted").fit(
        vectorizer.transform(train_df)
    )

    def with_features(df: DataFrame) -> DataFrame:
        normalizer = Normalizer(inputCol="weighted", outputCol="features")
        return normalizer.transform(idf_model.transform(vectorizer.transform(df)))

    reg_params = {
        "regParam": _PENALTY_REVIEWS / num_examples,
        "elasticNetParam": _L1_RATIO,
        "standardization": False,
    }
    estimator = LinearRegression(
        labelCol="rating",
        solver="l-bfgs",
        maxIter=_MAX_ITERATIONS,
        tol=1e-4,
        **reg_params,
    )
    prediction = clamp(col("prediction"), rules.MIN_STARS, rules.MAX_STARS).alias(
        "predicted_rating"
    )
    return (
        estimator.fit(with_features(train_df))
        .transform(with_features(hashed_df))
        .select(*keep_cols, prediction)
    )
