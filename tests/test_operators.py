"""Test the generic operators against brute-force results, with and without hot-key handling."""

import os
import random
import re

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    count,
    lit,
    sort_array,
    spark_partition_id,
)

from staylens.operators import sieve, skew
from staylens.operators.bipartite import BipartiteSide, solve_bipartite
from staylens.operators.components import connected_components
from staylens.operators.keys import assign_surrogate_keys
from staylens.operators.ordered import OrderedGroups
from staylens.operators.quantiles import exact_quantile
from staylens.operators.skew import (
    HOT_KEY_SETTING,
    SaltedRows,
    hot_key_filter,
    join_lookup,
)
from staylens.operators.skyline import skyline
from staylens.reports.nights import occupied_stretches
from staylens.sources import scratch
from tests.support.compare import physical_plan, collect_sorted_rows
from tests.support.markets import nights


@pytest.fixture
def wide_spark(spark):
    """Return a session with 16 shuffle partitions, for measuring partition skew."""
    session = spark.newSession()
    session.conf.set("spark.sql.adaptive.enabled", "false")
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    session.conf.set("spark.sql.shuffle.partitions", "16")
    session.conf.set(HOT_KEY_SETTING, "200")
    return session


def make_skewed_df(spark, hot_key="7"):
    """Return 6000 rows where every other row's key is the SQL expression ``hot_key``."""
    return spark.range(6000, numPartitions=32).selectExpr(
        f"if(id % 2 = 0, {hot_key}, id % 500) AS key", "id"
    )


def get_max_partition_share(df):
    sizes = [
        size
        for _, size, _ in df.groupBy(spark_partition_id())
        .agg(count("*"), F.max("value"))
        .collect()
    ]
    return max(sizes) / sum(sizes)


@pytest.mark.parametrize(
    "values",
    [
        np.arange(1.0, 11),
        np.random.default_rng(1).normal(size=500) * 1e3,
        1000 + np.arange(3000) * 1e-9,
        np.array(
            [5.0] * 400 + [-1e300, 0.0, -0.0, 1e7, 1e8, 1e9, 1e100, 1e300, 1.7e308]
        ),
    ],
    ids=["ten", "signed", "all in one bucket", "huge"],
)
def test_quantiles_match_numpy(spark, values):
    df = spark.createDataFrame(
        pa.table({"x": [*values, None, float("nan"), float("inf")]})
    )
    for quantile in (0, 0.5, 0.99, 1):
        assert exact_quantile(df, "x", quantile) == pytest.approx(
            np.quantile(values, quantile), rel=1e-13
        )


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_lookup_join_matches_plain_join(wide_spark, how):
    df = make_skewed_df(wide_spark).union(make_skewed_df(wide_spark, "NULL"))
    lookup_df = wide_spark.range(0, 600, 7).selectExpr("int(id) AS key", "-id AS value")
    assert collect_sorted_rows(
        join_lookup(df, lookup_df, ["key"], how)
    ) == collect_sorted_rows(df.join(lookup_df, "key", how))


@pytest.mark.parametrize("hot", ["7", "NULL"])
def test_lookup_join_distributes_identical_rows_across_partitions(wide_spark, hot):
    df = make_skewed_df(wide_spark, hot).drop("id")
    lookup_df = wide_spark.range(500).selectExpr("id AS key", "id AS value")
    assert get_max_partition_share(df.join(lookup_df, "key", "left")) > 0.5
    assert get_max_partition_share(join_lookup(df, lookup_df, ["key"], "left")) < 0.15


def test_salted_rows_join_without_extra_shuffle(crowded_spark):
    lookup_df = crowded_spark.range(500).selectExpr("id AS key", "id AS value")
    with SaltedRows(make_skewed_df(crowded_spark), ["key"]) as salted_rows:
        joined_df = salted_rows.join(lookup_df)
        assert not re.search(
            r"Exchange|Sort \[", physical_plan(joined_df).split("InMemoryTableScan")[0]
        )
        assert joined_df.count() == 6000


def test_evenly_distributed_keys_are_not_hot(wide_spark):
    assert hot_key_filter(make_skewed_df(wide_spark, "id"), ["key"]) is None


def test_running_aggregates_match_window_functions_without_skew(wide_spark):
    df = make_skewed_df(wide_spark).selectExpr(
        "*", "nullif(id % 3, 0) AS day", "if(id % 5 = 0, NULL, hash(id)) AS x"
    )
    groups = OrderedGroups(df, ["key"], ["day", "id"])
    window = Window.partitionBy("key").orderBy("day", "id")
    actual_df = groups.earlier(
        groups.later(df, least=(F.min, col("x"))), value=(F.sum, col("x"))
    )
    expected_df = df.select(
        "*",
        F.min("x").over(window.rowsBetween(1, Window.unboundedFollowing)),
        F.sum("x").over(window.rowsBetween(Window.unboundedPreceding, -1)),
    )
    assert collect_sorted_rows(actual_df) == collect_sorted_rows(expected_df)
    assert get_max_partition_share(actual_df) < 0.15


def test_surrogate_keys_are_dense_stable_and_independent_of_partitioning(spark):
    names_df = spark.range(700).selectExpr("string(id) AS name")
    initial_df = assign_surrogate_keys(names_df.filter("name < '5'"), "name", "key")
    assert collect_sorted_rows(initial_df) == collect_sorted_rows(
        assign_surrogate_keys(
            names_df.repartition(5).filter("name < '5'"), "name", "key"
        )
    )
    all_rows = collect_sorted_rows(
        initial_df.union(
            assign_surrogate_keys(names_df, "name", "key", existing=initial_df)
        )
    )
    assert [key for key, _ in all_rows] == list(range(1, 701))
    assert len({name for _, name in all_rows}) == 700


def test_connected_components_of_chain_star_and_pair_graphs(spark):
    chain = random.Random(1).sample(range(200), 200)
    edges = [
        *zip(chain, chain[1:]),
        *((500, leaf) for leaf in range(501, 550)),
        (-1, -2),
        (-2, -1),
        (9999, 9999),
    ]
    components_df = connected_components(spark.createDataFrame(edges, "a long, b long"))
    members = (
        components_df.groupBy("component")
        .agg(sort_array(collect_list("node")))
        .collect()
    )
    assert sorted(nodes for _, nodes in members) == [
        [-2, -1],
        list(range(200)),
        list(range(500, 550)),
    ]


@pytest.mark.parametrize(
    "on_a_plane", [False, True], ids=["ties", "nearly all unbeaten"]
)
def test_skyline_matches_brute_force(any_spark, on_a_plane):
    rng = random.Random(2)
    rows = []
    for row_id in range(300):
        x, y, z = (rng.randrange(25 if on_a_plane else 9) for _ in range(3))
        rows.append(
            (
                row_id,
                row_id % 2,
                x,
                y,
                z % 2 - x - y if on_a_plane else z - x // 2 - y // 2,
            )
        )

    def dominates(a, b):
        return (
            a[1] == b[1]
            and a[2:] != b[2:]
            and all(p >= q for p, q in zip(a[2:], b[2:]))
        )

    df = any_spark.createDataFrame(rows, "id long, team long, x long, y long, z long")
    expected = [row for row in rows if not any(dominates(other, row) for other in rows)]
    assert collect_sorted_rows(skyline(df, ["team"], ("x", "y", "z"))) == expected


def test_occupied_stretches_span_bitmap_word_boundaries(make_market):
    calendar = nights(1, "f" * 200 + "t" + "f" * 62 + "  " + "ft" * 2) + nights(
        1, "t" * 30
    )
    stretches_df = occupied_stretches(make_market(calendar=calendar).calendar)
    lengths = [
        row[1:]
        for row in collect_sorted_rows(
            stretches_df, "first_night", "nights", "nights_since_previous"
        )
    ]
    assert lengths == [(200, None), (62, 1), (1, 2), (1, 1)]


@pytest.mark.parametrize("words", [1, 2**21], ids=["full sieve", "sparse sieve"])
def test_bloom_filter_joins_are_exact(crowded_spark, words):
    session = crowded_spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    session.conf.set(sieve.BLOOM_FILTER_WORDS_SETTING, str(words))
    df = session.range(5000).selectExpr("nullif(id, 7) AS key")
    keys_df = session.range(0, 6000, 7).selectExpr("int(nullif(id, 7)) AS key")
    candidates_df, _ = sieve.KeyBloomFilter(keys_df).split(df, "key")
    assert candidates_df.count() == (5000 if words == 1 else 715)
    assert collect_sorted_rows(
        sieve.rows_among(df, keys_df, ["key"])
    ) == collect_sorted_rows(df.filter("key % 7 = 0"))
    assert collect_sorted_rows(
        sieve.rows_outside(df, keys_df, ["key"])
    ) == collect_sorted_rows(df.filter("NOT key % 7 <=> 0"))


@pytest.mark.parametrize(
    ("join", "kept"), [(sieve.rows_among, 500), (sieve.rows_outside, 1000)]
)
def test_join_sizes_bloom_filter_and_samples_unfiltered_rows(
    crowded_spark, written, monkeypatch, join, kept
):
    sampled_plans = []
    monkeypatch.setattr(
        skew, "hot_key_filter", lambda df, _: sampled_plans.append(physical_plan(df))
    )
    keys_df = crowded_spark.range(2_400_000).selectExpr("3 * id AS id")
    assert join(crowded_spark.range(1500), keys_df, ["id"]).count() == kept
    assert len(written) == 1 and written[0].count() <= 300_000
    assert sampled_plans and not any("Broadcast" in plan for plan in sampled_plans)


def test_iterative_operators_use_bounded_number_of_scratch_tables(
    spark, tmp_path, monkeypatch
):
    folder_counts = []
    original_folder_cls = scratch.TemporaryFolder
    monkeypatch.setattr(scratch, "_scratch_root", lambda _: tmp_path.as_uri())
    monkeypatch.setattr(
        scratch,
        "TemporaryFolder",
        lambda *args: folder_counts.append(len(os.listdir(tmp_path)))
        or original_folder_cls(*args),
    )
    chain_df = spark.range(200).selectExpr("id AS a", "id + 1 AS b")
    scratch.release(connected_components(chain_df))
    bipartite_edges_df = chain_df.selectExpr(
        "a div 2 AS one", "b div 2 AS other", "1D AS weight"
    )
    sides = (
        BipartiteSide(key, lit(2.5), F.max(key).cast("double"))
        for key in ("one", "other")
    )
    scratch.release(solve_bipartite(bipartite_edges_df, *sides, allowance=0.1))
    assert (
        len(folder_counts) > 15 and max(folder_counts) <= 3 and not os.listdir(tmp_path)
    )
