"""Tests for geospatial operators against brute-force pairwise results on edge case coordinates."""

from collections import Counter

import numpy as np
import pyarrow as pa
import pytest

from staylens.functions.geo import EARTH_RADIUS_M
from staylens.geo import anchors, neighbours
from staylens.geo.clusters import cluster_by_distance, cluster_by_density
from staylens.geo.neighbours import find_nearest_neighbours
from tests.support.compare import assert_same_rows, collect_sorted_rows

DEGREES_PER_METRE = np.degrees(1 / EARTH_RADIUS_M)


def make_edge_case_positions():
    """Return (latitude, longitude) rows covering sparse, dense, duplicate, polar and antimeridian points."""
    rng = np.random.default_rng(3)
    positions = np.vstack(
        [
            (10, 20) + rng.normal(0, 900 * DEGREES_PER_METRE, (150, 2)),
            (10, 20) + rng.normal(0, 0.5 * DEGREES_PER_METRE, (120, 2)),
            np.tile((10.001, 20.001), (60, 1)),
            np.column_stack(
                [
                    90 - rng.uniform(0, 600 * DEGREES_PER_METRE, 30),
                    rng.uniform(-180, 180, 30),
                ]
            ),
            np.column_stack(
                [
                    rng.normal(0, 200 * DEGREES_PER_METRE, 30),
                    rng.normal(0, 200 * DEGREES_PER_METRE, 30) % 360 - 180,
                ]
            ),
            [(90, 0), (90, 77), (-45, 100)],
        ]
    )
    return rng.permutation(positions)


def make_points_df(spark, positions):
    columns = {
        "id": np.arange(len(positions)),
        "latitude": positions[:, 0],
        "longitude": positions[:, 1],
    }
    return spark.createDataFrame(pa.table(columns)).selectExpr("*", "id % 2 AS kind")


def compute_pairwise_distances(positions):
    lat, lon = np.radians(positions).T
    lat_term = np.sin((lat[:, None] - lat) / 2) ** 2
    lon_term = (
        np.outer(np.cos(lat), np.cos(lat)) * np.sin((lon[:, None] - lon) / 2) ** 2
    )
    return 2 * EARTH_RADIUS_M * np.arcsin(np.sqrt(lat_term + lon_term))


def label_connected_components(adjacency):
    labels = np.arange(len(adjacency))
    for _ in labels:
        labels = np.where(adjacency, labels, labels[:, None]).min(axis=1)
    return labels


def test_nearest_neighbours(any_spark):
    positions = make_edge_case_positions()
    expected = []
    for point_id, distances in enumerate(compute_pairwise_distances(positions)):
        eligible = [
            (round(d, 3), other_id, d)
            for other_id, d in enumerate(distances)
            if other_id != point_id and other_id % 2 == point_id % 2
        ]
        nearest = enumerate(sorted(eligible)[:5], start=1)
        expected += [
            (point_id, rank, other_id, d)
            for rank, (_, other_id, d) in nearest
            if d <= 1000
        ]
    actual = find_nearest_neighbours(
        make_points_df(any_spark, positions), ["kind"], 5, 1000
    )
    actual = collect_sorted_rows(
        actual.selectExpr("id", "position", "neighbour.id AS other", "distance_m")
    )
    assert [row[:3] for row in actual] == [row[:3] for row in expected]
    assert [row[3] for row in actual] == pytest.approx(
        [row[3] for row in expected], abs=1e-7
    )


@pytest.fixture
def candidates(monkeypatch):
    """Record the number of candidate pairs generated by each neighbour search."""
    counts = []
    original_candidate_pairs = neighbours._candidate_pairs

    def record_pair_count(*args):
        pairs = original_candidate_pairs(*args)
        counts.append(pairs.count())
        return pairs

    monkeypatch.setattr(neighbours, "_candidate_pairs", record_pair_count)
    return counts


def test_dense_cluster_yields_few_candidates_per_point(spark, candidates):
    dense_cluster = (10, 20) + np.random.default_rng(7).normal(
        0, 20 * DEGREES_PER_METRE, (10_000, 2)
    )
    positions = np.vstack([dense_cluster, np.tile((10.0, 20.0), (5000, 1))])
    assert find_nearest_neighbours(
        make_points_df(spark, positions), [], 5, 1000
    ).count() == 5 * len(positions)
    assert sum(candidates) < 20 * len(positions)


def test_millimetre_scale_search_is_exact_and_scales_linearly(spark, candidates):
    positions = (10, 20) + np.random.default_rng(8).uniform(-1e-8, 1e-8, (20_000, 2))
    distances_mm = np.floor(
        compute_pairwise_distances(positions[:5000]) * 1000 + 0.5
    ) + 1e9 * np.eye(5000)
    expected = distances_mm.argsort(axis=1, kind="stable")[:, :5].ravel().tolist()
    actual = find_nearest_neighbours(
        make_points_df(spark, positions[:5000]), [], 5, 1000
    )
    assert [
        other_id
        for *_, other_id in collect_sorted_rows(
            actual.selectExpr("id", "position", "neighbour.id AS other")
        )
    ] == expected
    find_nearest_neighbours(make_points_df(spark, positions), [], 5, 1000)
    assert candidates[0] < 400 * 5000 and candidates[1] < 4.5 * candidates[0]


def test_nearest_anchors(any_spark):
    jittered = (10, 20.002) + np.random.default_rng(9).uniform(-2e-8, 2e-8, (300, 2))
    positions = np.vstack([make_edge_case_positions(), jittered])
    distances = compute_pairwise_distances(positions)[::2, 1::2]
    nearest = np.floor(distances * 1000 + 0.5).argmin(axis=1)
    expected = {
        (*position, 2 * anchor_idx + 1)
        for position, anchor_idx, row in zip(positions[::2], nearest, distances)
        if row[anchor_idx] <= 1000
    }
    points = make_points_df(any_spark, positions)
    actual = anchors.find_nearest_anchors(
        points.filter("kind = 0"), points.filter("kind = 1"), 1000
    )
    assert sorted(collect_sorted_rows(actual)) == sorted(expected)


def test_distance_clusters_match_connected_components(crowded_spark):
    positions = make_edge_case_positions()
    kinds = np.arange(len(positions)) % 2
    labels = label_connected_components(
        (compute_pairwise_distances(positions) <= 200) & (kinds[:, None] == kinds)
    )
    expected = [
        (point_id, label, (labels == label).sum())
        for point_id, label in enumerate(labels)
    ]
    actual = cluster_by_distance(
        make_points_df(crowded_spark, positions), ["kind"], 200
    )
    assert collect_sorted_rows(actual, "id", "group_id", "group_size") == expected


@pytest.mark.parametrize(("gap_m", "groups"), [(49.99, 1), (50.01, 2)])
def test_dense_clusters_merge_only_when_closest_pair_is_within_radius(
    spark, gap_m, groups
):
    offsets_m = np.linspace(0, 10, 2000)
    lat_offsets = np.concatenate([-offsets_m, gap_m + offsets_m]) * DEGREES_PER_METRE
    actual = cluster_by_distance(
        make_points_df(
            spark, np.column_stack([40 + lat_offsets, np.full(len(lat_offsets), 30.0)])
        ),
        [],
        50,
    )
    assert actual.select("group_id").distinct().count() == groups


def test_density_clusters(spark):
    positions = make_edge_case_positions()
    adjacency = compute_pairwise_distances(positions) <= 300
    is_core = adjacency.sum(axis=1) >= 5
    labels = label_connected_components(adjacency & is_core & is_core[:, None])
    clusters = [
        min(labels[is_neighbour & is_core], default=None) for is_neighbour in adjacency
    ]
    sizes = Counter(clusters)
    expected = [
        (
            (point_id, "isolated", None, None)
            if cluster is None
            else (
                point_id,
                "core" if is_core[point_id] else "border",
                cluster,
                sizes[cluster],
            )
        )
        for point_id, cluster in enumerate(clusters)
    ]
    assert {role for _, role, _, _ in expected} == {"core", "border", "isolated"}
    assert_same_rows(
        collect_sorted_rows(
            cluster_by_density(make_points_df(spark, positions), 300, 5)
        ),
        expected,
    )
