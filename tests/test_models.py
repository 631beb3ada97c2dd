"""Models are measured on held-out rows, and on made-up markets whose truth is known."""

import random
from datetime import date
from functools import partial
from itertools import product

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql.functions import col, when

from staylens.models import (
    bookings,
    demand,
    forecast,
    listings,
    pricing,
    queries,
    segments,
    text,
    topics,
)
from staylens.models.regression import is_held_out
from staylens.plans.market import Market
from staylens.session import run_concurrently
from tests.support.compare import assert_same_rows, collect_sorted_rows, run_sql
from tests.support.markets import listing, nights, make_update

# Each model's output, and the bounds that it must keep on any input.
OUTPUTS = {
    queries.listing_guest_rank: ("guest_rank", 0.15, 1e9),
    queries.bias_adjusted_ratings: ("adjusted_rating", 1, 5),
    queries.neighbourhood_price_multipliers: ("price_multiplier", 1e-9, 1e9),
    queries.predict_list_price: ("predicted_price", 1e-9, 1e9),
    queries.estimate_missing_occupancy: ("predicted_occupancy", 0, 100),
    queries.predict_high_potential: ("probability", 0, 1),
    queries.predict_booking_pickup: ("probability", 0, 1),
    queries.predict_review_rating: ("predicted_rating", 1, 5),
    queries.forecast_review_demand: ("forecast", 0, 1e9),
    queries.segment_listings: ("segment", 1, 6),
    queries.optimal_nightly_price: ("advised_price", 1e-9, 1e9),
    queries.review_topics: ("complaint_percent", 0, 100),
}


def split(result, label):
    """The labelled training and held-out rows."""
    rows = result.toPandas().dropna(subset=label)
    assert 0.1 < rows.held_out.mean() < 0.3
    return rows[~rows.held_out], rows[rows.held_out]


def compute_roc_auc(truth, probability):
    hits = truth.sum()
    return (probability.rank()[truth].sum() - hits * (hits + 1) / 2) / (
        hits * (~truth).sum()
    )


@pytest.fixture
def one_row_folder(make_market):
    review = {
        "id": 1,
        "listing_id": 1,
        "reviewer_id": 1,
        "date": "2024-01-01",
        "review_scores_rating": 5.0,
    }
    return make_market(
        listings=[listing(1, review_scores_rating=5.0, availability_365=9)],
        calendar=nights(1, "t"),
        reviews=[review],
        calendar_updates=[make_update(4, *nights(1, "f"))],
    ).folder


@pytest.mark.parametrize("folder", ["awkward_folder", "one_row_folder", "empty_folder"])
def test_outputs_stay_within_bounds_on_any_input(spark, folder, request):
    def check(path, query, column, low, high):
        rows = query(spark, path).toArrow().to_pylist()
        assert all(
            row.get("reason") or low <= row[column] <= high for row in rows
        ), query.__name__
        assert rows or folder == "empty_folder" or query is queries.review_topics

    path = request.getfixturevalue(folder)
    run_concurrently(
        spark,
        *(partial(check, path, query, *bounds) for query, bounds in OUTPUTS.items()),
    )


def test_list_price_beats_the_median(spark, sample_folder):
    train, test = split(queries.predict_list_price(spark, sample_folder), "price")
    error = np.log(test.predicted_price / test.price).abs().mean()
    assert error < 0.5 * np.log(train.price.median() / test.price).abs().mean()


def test_occupancy_beats_the_median(spark, sample_folder):
    train, test = split(
        queries.estimate_missing_occupancy(spark, sample_folder), "occupancy_rate"
    )
    error = (test.predicted_occupancy - test.occupancy_rate).abs().mean()
    assert (
        error < 0.7 * (train.occupancy_rate.median() - test.occupancy_rate).abs().mean()
    )


def test_high_potential_is_ranked_well(spark, sample_folder):
    _, test = split(
        queries.predict_high_potential(spark, sample_folder), "high_potential"
    )
    assert compute_roc_auc(test.high_potential, test.probability) > 0.7


def test_booking_pickup_is_ranked_well(spark, sample_folder):
    train, test = split(queries.predict_booking_pickup(spark, sample_folder), "taken")
    assert not set(train.listing_id) & set(test.listing_id)
    assert compute_roc_auc(test.taken, test.probability) > 0.65


def test_review_rating_beats_the_mean(spark, sample_folder):
    train, test = split(queries.predict_review_rating(spark, sample_folder), "rating")
    error = np.linalg.norm(test.predicted_rating - test.rating)
    assert error < 0.85 * np.linalg.norm(train.rating.mean() - test.rating)


def test_review_rating_reads_whole_comments_in_any_script_and_case(spark):
    padding = "and so on " * 3000
    taught = [
        ("lovely", 5.0),
        ("awful", 1.0),
        ("最高", 5.0),
        ("ужасно", 1.0),
        ("and so on", 3.0),
    ] * 20
    asked = [
        "lovely",
        "LOVELY",
        "最高です",
        "Ужасно",
        padding + "awful",
        padding + "lovely",
    ]
    rows = [
        (number, *row)
        for number, row in enumerate([*((comment, None) for comment in asked), *taught])
    ]
    reviews = spark.createDataFrame(
        rows, "id long, comments string, review_scores_rating double"
    )
    stars = [
        rating
        for _, rating in collect_sorted_rows(
            text.predict_review_rating(reviews), "id", "predicted_rating"
        )
    ]
    assert (
        stars[0] == stars[1] > 4.5
        and stars[2] > 4.5
        and stars[3] < 1.5
        and stars[4] < stars[5]
    )


@pytest.mark.parametrize(
    "model", ["list price", "occupancy", "potential", "pickup", "rating"]
)
def test_held_out_labels_never_reach_a_model(spark, sample_folder, model):
    market = Market(spark, sample_folder)

    def predictions(tampered):
        def with_label(rows, key, name, value=1):
            return rows.withColumn(
                name, when(is_held_out(key) & tampered, value).otherwise(col(name))
            )

        prices = with_label(market.untrimmed_listings, "id", "price")
        occupancy = with_label(market.occupancy, "listing_id", "occupancy_rate")
        readings = with_label(
            market.raw("calendar_updates"), "listing_id", "available", "f"
        )
        fits = {
            "list price": lambda: listings.predict_list_price(prices, market.price_cap),
            "occupancy": lambda: listings.estimate_missing_occupancy(
                market.listings, occupancy
            ),
            "potential": lambda: listings.predict_high_potential(
                with_label(market.scored, "id", "investment_score")
            ),
            "pickup": lambda: bookings.predict_booking_pickup(
                market.untrimmed_listings, market.calendar, readings
            ),
            "rating": lambda: text.predict_review_rating(
                with_label(market.reviews, "id", "review_scores_rating")
            ),
        }
        return collect_sorted_rows(
            fits[model]().drop(
                "price", "occupancy_rate", "high_potential", "taken", "rating"
            )
        )

    assert_same_rows(
        *run_concurrently(
            spark, partial(predictions, True), partial(predictions, False)
        )
    )


def test_the_backtest_knows_nothing_of_its_own_year(spark):
    places = spark.createDataFrame(
        [(1, "Old"), (2, "New")], "listing_id long, neighbourhood_name string"
    )
    days = [
        (1, date(year, month, 1))
        for year in (2022, 2023, 2024)
        for month in range(1, 13)
    ]
    reviews = spark.createDataFrame(
        days + [(2, date(2024, 6, 1))] * 500, "listing_id long, date date"
    )
    dated = reviews.selectExpr(
        "*", "year(date) AS review_year", "month(date) AS review_month"
    )
    backtest = forecast.forecast_review_demand(places, dated).where(
        "phase = 'backtest'"
    )
    assert_same_rows(
        collect_sorted_rows(backtest, "neighbourhood_name", "forecast"),
        [("New", 0)] * 12 + [("Old", 1)] * 12,
    )


def test_segments_are_tight_and_settled(spark, sample_folder):
    found = queries.segment_listings(spark, sample_folder).toArrow()
    rows = found.join(run_sql(sample_folder, "scored_listings"), "id").to_pandas()
    points, segment = (
        rows[list(segments.FEATURES)].to_numpy(float),
        rows.segment.to_numpy() - 1,
    )
    points = (points - points.mean(axis=0)) / points.std(axis=0)
    means = np.array([points[segment == number].mean(axis=0) for number in range(6)])
    distances = np.linalg.norm(points[:, None] - means, axis=2)
    assert rows.distance.to_numpy() == pytest.approx(
        distances[np.arange(len(rows)), segment]
    )
    assert (distances.argmin(axis=1) == segment).mean() >= 0.98
    assert (rows.distance**2).sum() <= 0.45 * (points**2).sum()


@pytest.mark.parametrize("distinct", [3, 6])
def test_each_distinct_point_gets_a_segment_while_there_are_enough(spark, distinct):
    prices = [1e6, *(100 + 1e-4 * number for number in range(distinct - 1))] * 5
    points = spark.createDataFrame(enumerate(prices), "id long, price double")
    scored = points.selectExpr(
        "*",
        "0.1D AS occupancy_rate",
        "4.7D AS review_scores_rating",
        "1 AS availability_365",
    )
    found = collect_sorted_rows(
        segments.segment_listings(scored), "segment", "distance"
    )
    assert len({segment for segment, _ in found}) == distinct
    assert max(distance for _, distance in found) < 1e-12


def test_planted_topics_are_found_with_their_tone_and_place(spark):
    draw, rows = random.Random(5), []
    themes = [
        (["bed", "sofa"], ["soft", "cosy"], ["lumpy", "hard"]),
        (["host", "porter"], ["kind"], ["rude"]),
    ]
    for number in range(3000):
        theme, listing_id = draw.randrange(2), number % 2
        things, praise, complaints = themes[theme]
        unhappy = draw.random() < (0.6 if theme == listing_id else 0.1)
        comment = f"The {draw.choice(things)} was {draw.choice(complaints if unhappy else praise)}. We came by train."
        rows.append((listing_id, comment, 2.0 if unhappy else 5.0))
    reviews = spark.createDataFrame(
        rows, "listing_id long, comments string, review_scores_rating double"
    )
    places = spark.createDataFrame(
        [(0, "Bad beds"), (1, "Bad hosts")],
        "listing_id long, neighbourhood_name string",
    )
    found = topics.summarize_review_topics(places, reviews).collect()
    words = [
        [
            set(row[name].split(", "))
            for name in ("topic", "praise_words", "complaint_words")
        ]
        for row in found
    ]
    assert len(found) == 4 and all(
        theme in [list(map(set, planted)) for planted in themes] for theme in words
    )
    worst = {
        row.neighbourhood_name: row.topic for row in found if row.complaint_lift > 1.5
    }
    assert "bed" in worst["Bad beds"] and "host" in worst["Bad hosts"]


def test_a_rare_complaint_among_thousands_of_words_is_rated_low_and_is_a_topic(spark):
    draw, rows = random.Random(7), []
    fillers = [
        "q" + "".join(letters) for letters in product("abcdefghijklmnopqr", repeat=3)
    ]
    for number in range(12_000):
        complains = number % 100 == 0
        comment = (
            ". ".join(" ".join(draw.choices(fillers, k=6)) for _ in range(12))
            + " bedbugs" * complains
        )
        rows.append(
            (
                number,
                1,
                comment,
                1.0 if complains else draw.choice([4.0, 5.0, 5.0, 5.0]),
            )
        )
    reviews = spark.createDataFrame(
        rows, "id long, listing_id long, comments string, review_scores_rating double"
    )
    stars = (
        text.predict_review_rating(reviews)
        .where("held_out")
        .groupBy(col("rating") == 1)
        .avg("predicted_rating")
    )
    assert dict(stars.collect())[True] < 2 and dict(stars.collect())[False] > 4.5
    places = spark.createDataFrame(
        [(1, "North")], "listing_id long, neighbourhood_name string"
    )
    assert collect_sorted_rows(
        topics.summarize_review_topics(places, reviews), "complaint_words", "complaints"
    ) == [("bedbugs", 120)]


def test_the_season_is_learned_from_the_whole_history():
    history = np.full(9 * 12 + 5, 100.0)
    flat = forecast.forecast_market_demand(history)
    history[0] = 5000
    assert (
        flat == pytest.approx(100)
        and forecast.forecast_market_demand(history).argmax() == 7
    )


def simulate_price_experiment(spark, steepness):
    """Homes listed at 1000, of which half the guests would pay 1.9 times that, and rooms where it is 0.8 times.

    Listings from 300 on made no offers, and listing 0 is free of charge.
    """
    alike = ["'North' AS neighbourhood_cleansed", "1D AS latitude", "1D AS longitude"]
    alike += [
        f"2 AS {name}"
        for name in ("accommodates", "bedrooms", "bathrooms", "review_scores_rating")
    ]
    kind = "if(id % 2 = 0, 'Entire home', 'Private room') AS room_type"
    homes = spark.range(320).selectExpr(
        "id", "if(id = 0, 0D, 1000D) AS price", kind, *alike
    )
    draw = np.random.default_rng(6)
    offers = np.arange(300 * 150)
    factors = draw.choice([0.5, 0.65, 0.8, 1, 1.25, 1.6, 2], len(offers))
    ids = offers % 300
    interest = 0.4 + ids % 5 / 10
    ceiling = np.where(ids % 2, 0.8, 1.9)
    booked = draw.random(len(offers)) < interest / (
        1 + (factors / ceiling) ** steepness
    )
    trials = {
        "listing_id": ids,
        "date": (offers // 300).astype(str),
        "price_factor": factors,
        "booked": booked,
    }
    return homes, spark.createDataFrame(pa.table(trials))


def test_price_advice_recovers_optima_far_from_the_list_price(spark):
    advice = (
        pricing.optimize_nightly_price(*simulate_price_experiment(spark, 4))
        .toPandas()
        .set_index("id")
        .sort_index()
    )
    assert advice.reason.dropna().to_dict() == {0: "no_price"} and len(advice) == 320
    advice = advice.drop(0)
    rooms = advice.index % 2 == 1
    # A listing's advice also follows its own 120 or so training offers, and with them their luck.
    of_optimum = advice.advised_price / np.where(rooms, 800, 1900) * 3**0.25
    assert (
        of_optimum.groupby(rooms).median().between(0.96, 1.04).all()
        and of_optimum.between(0.87, 1.13).all()
    )
    assert advice.next_price.to_numpy() == pytest.approx(np.where(rooms, 800, 1200))
    assert (
        advice.advice == np.where(rooms, "lower", "raise")
    ).all() and not advice.extrapolated.any()
    assert (advice.expected_revenue_per_offer > advice.current_revenue_per_offer).all()


@pytest.mark.parametrize(
    ("steepness", "reason"), [(0, "no_price_response"), (0.7, "no_maximum")]
)
def test_price_advice_says_why_there_is_none(spark, steepness, reason):
    advice = pricing.optimize_nightly_price(
        *simulate_price_experiment(spark, steepness)
    )
    assert set(collect_sorted_rows(advice, "reason", "advised_price")) == {
        ("no_price", None),
        (reason, None),
    }


def test_priors_are_weighed_for_blocks_of_listings_as_for_one_at_a_time():
    draw, listed = np.random.default_rng(3), []
    # Listings without offers, with many different factors, and with so many offers that likelihoods vanish.
    for factors, offers in [(0, 0), (150, 1), *[(7, 100_000)] * 4, *[(5, 12)] * 31]:
        tried = np.sort(draw.choice(np.arange(50, 201), factors, replace=False)) / 100
        taken = draw.binomial(offers, 0.6 / (1 + tried**4))
        listed.append(
            [
                {"factor": factor, "offers": offers, "taken": count}
                for factor, count in zip(tried, taken)
            ]
        )
    centres = draw.normal(0, 1, len(listed))
    values = (
        range(len(demand.STEEPNESS_GRID)),
        [-2, 0, 2],
        [0.7, 1],
        [0.03, 0.8],
        [0.1, 0.6],
        [0.06, 0.25],
    )
    grid = demand.PriorGrid(*map(np.array, values))

    def logs_and_weights(prior, outcomes, centre):
        total = np.zeros((len(demand.LOG_CEILING_GRID), len(demand.INTEREST_GRID)))
        for outcome in outcomes:
            odds = (
                outcome["factor"] / np.exp(demand.LOG_CEILING_GRID)
            ) ** demand.STEEPNESS_GRID[prior.steepness]
            chances = np.outer(1 / (1 + odds), demand.INTEREST_GRID)
            total += outcome["taken"] * np.log(chances) + (
                outcome["offers"] - outcome["taken"]
            ) * np.log1p(-chances)
        expected = prior.shift + prior.stretch * centre
        ceilings = demand.normal_weights(
            demand.LOG_CEILING_GRID, expected, prior.ceiling_spread
        )
        return total, np.outer(
            ceilings,
            demand.normal_weights(
                demand.INTEREST_GRID, prior.interest, prior.interest_spread
            ),
        )

    blocks = list(
        pricing._iter_outcome_batches(pa.array(listed), centres=pa.array(centres))
    )
    found = grid.log_evidence(blocks)
    assert (
        len(blocks) == 2
        and np.isfinite(found).all()
        and not grid.log_evidence([]).any()
    )
    by_steepness = [
        grid.prior(0)._replace(steepness=steepness) for steepness in grid.steepnesses
    ]
    peaks = [
        max(logs_and_weights(prior, outcomes, 0)[0].max() for prior in by_steepness)
        for outcomes in listed
    ]
    for choice in [found.argmax(), *range(0, len(found), 53)]:
        terms = (
            logs_and_weights(grid.prior(choice), *one) for one in zip(listed, centres)
        )
        each = [
            (np.exp(np.maximum(logs - peak, -200)) * weights).sum()
            for (logs, weights), peak in zip(terms, peaks)
        ]
        assert found[choice] == pytest.approx(np.log(each).sum(), rel=1e-9)


def test_price_advice_predicts_the_held_out_bookings_of_the_sample(
    spark, sample_folder
):
    advice = queries.optimal_nightly_price(spark, sample_folder).toPandas()
    assert sorted(advice.id) == [
        key
        for (key,) in collect_sorted_rows(
            run_sql(sample_folder, "clean_listings"), "id"
        )
        if key
    ]
    tried = advice[advice.held_out_offers > 0]
    at_one_rate = (
        tried.held_out_offers
        * tried.held_out_bookings.sum()
        / tried.held_out_offers.sum()
    )
    errors = [
        (guess - tried.held_out_bookings).abs().sum()
        for guess in (tried.predicted_bookings, at_one_rate)
    ]
    assert errors[0] < 0.7 * errors[1] and advice.extrapolated.dropna().mean() < 0.1
