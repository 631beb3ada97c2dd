"""Tests for SimHash fingerprints and clustering against reference and all-pairs implementations."""

import random
import re

import numpy as np
import pyarrow as pa
import pytest
import xxhash

from staylens.llm import near_copies, queries
from staylens.llm.bit_slices import find_component_roots
from staylens.llm.near_copies import (
    SimHash,
    drop_near_duplicates,
    label_near_duplicates,
    cluster_fingerprints,
)
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    documents,
    make_edge_case_rows,
    generate_random_text,
    with_conflicting_columns,
)
from tests.support.compare import collect_sorted_rows


def reference_simhash(text, shingle_size=4):
    words = re.findall(
        r"[^\x20\x09-\x0d]+",
        re.sub("[A-Z]", lambda match: match[0].lower(), text or ""),
    )
    shingles = [
        words[i : i + shingle_size]
        for i in range(max(len(words) - shingle_size + 1, bool(words)))
    ]
    hashes = np.array(
        [
            xxhash.xxh64(" ".join(shingle).encode(), 42).intdigest()
            for shingle in shingles
        ],
        np.uint64,
    )
    return sum(
        1 << bit for bit in range(64) if 2 * (hashes >> bit & 1).sum() > len(hashes)
    )


def reference_cluster_roots(fingerprints, radius, cells=None):
    adjacency = np.bitwise_count(fingerprints[:, None] ^ fingerprints) <= radius
    adjacency &= True if cells is None else cells[:, None] == cells
    roots = np.arange(len(fingerprints))
    while (
        (new_roots := np.where(adjacency, roots, len(roots)).min(axis=1)) != roots
    ).any():
        roots = new_roots
    return roots


def generate_similar_fingerprints(count, seed, max_flips=6):
    """Generate ten random fingerprints, then derive the rest by flipping up to ``max_flips`` bits of earlier ones."""
    rng = random.Random(seed)
    fingerprints = [rng.getrandbits(64) for _ in range(10)]
    while len(fingerprints) < count:
        fingerprints.append(
            rng.choice(fingerprints)
            ^ sum(1 << bit for bit in rng.sample(range(64), rng.randint(0, max_flips)))
        )
    return np.array(fingerprints, np.uint64)


@pytest.mark.parametrize("length", [1, 4])
@pytest.mark.parametrize(
    "text",
    [
        *EDGE_CASE_TEXTS[1:],
        "A b\x0bC\x0cd",
        "a b c d e",
        "É\xa0x\x1cy",
        "a" + " " * 200_000 + "b",
    ],
    ids=len,
)
def test_fingerprints_match_reference(text, length):
    assert SimHash(length).fingerprint(text.encode()) % 2**64 == reference_simhash(
        text, length
    )


@pytest.mark.parametrize("radius", [0, 1, 3, 4, 7, 8])
def test_bit_sliced_clustering_matches_brute_force_within_cells(radius):
    fingerprints = generate_similar_fingerprints(2000, radius, radius + 3)
    cells = np.repeat(np.arange(6), [1, 63, 64, 65, 2, 1805])
    assert (
        find_component_roots(fingerprints, cells, radius)
        == reference_cluster_roots(fingerprints, radius, cells)
    ).all()


def test_splitting_skewed_buckets_preserves_clusters(crowded_spark):
    fingerprints = np.unique(generate_similar_fingerprints(900, 1))
    fingerprints_df = crowded_spark.createDataFrame(
        pa.table({"fingerprint": fingerprints.view(np.int64)})
    )
    simhash = SimHash(cell_size=16)
    assert (
        near_copies._assign_cells(fingerprints_df, simhash)
        .groupBy("cell")
        .count()
        .filter("count > 32")
        .isEmpty()
    )
    cluster_ids = dict(cluster_fingerprints(fingerprints_df, simhash).collect())
    labels = [
        cluster_ids.get(fingerprint, fingerprint)
        for fingerprint in fingerprints.view(np.int64).tolist()
    ]
    assert [labels.index(label) for label in labels] == reference_cluster_roots(
        fingerprints, 4
    ).tolist()


@pytest.mark.parametrize(("corpus", "tables"), [(10**6, 5), (10**9, 15), (10**11, 35)])
def test_similar_fingerprints_share_a_bucket_at_any_corpus_size(corpus, tables):
    masks = near_copies._build_bucket_masks(corpus, SimHash())
    rng = random.Random(2)
    differences = (
        sum(1 << bit for bit in rng.sample(range(64), 4)) for _ in range(5000)
    )
    assert len(masks) == tables and all(
        any(not mask & bits for mask in masks) for bits in differences
    )


def test_labels_and_deduplicates_edge_case_rows(spark):
    text = generate_random_text(random.Random(3), 3000)
    docs = with_conflicting_columns(
        documents(
            spark,
            [
                *make_edge_case_rows(),
                (7, text),
                (5, text.upper() + " more"),
                (None, text),
            ],
        )
    )
    expected = [
        (None, None),
        (None, 5),
        (None, 1000),
        (5, 5),
        (7, 5),
        (1000, 1000),
        (1001, 1000),
        (1002, 1000),
    ]
    expected += [
        (doc_id, doc_id) for doc_id in (1003, 1003, 1003, 1004, 1005, 1006, 1007)
    ]
    assert (
        collect_sorted_rows(label_near_duplicates(docs), "doc_id", "component_id")
        == expected
    )
    deduplicated = drop_near_duplicates(docs)
    assert deduplicated.dtypes == docs.dtypes
    assert [doc_id for (doc_id,) in collect_sorted_rows(deduplicated, "doc_id")] == [
        None,
        5,
        1000,
        1003,
        1003,
        1004,
        1005,
        1006,
        1007,
    ]


def test_empty_input_yields_empty_output(spark):
    assert label_near_duplicates(documents(spark, [])).isEmpty()


def test_sample_clusters_match_brute_force(spark, sample_folder):
    ids, texts = zip(
        *collect_sorted_rows(
            queries.read_table(spark, sample_folder, "documents"), "doc_id", "text"
        )
    )
    fingerprints = np.array([reference_simhash(text) for text in texts], np.uint64)
    roots = reference_cluster_roots(fingerprints, 4)
    expected = [
        (doc_id, f"{fingerprint:016x}", ids[root])
        for doc_id, fingerprint, root in zip(ids, fingerprints, roots)
    ]
    assert (
        collect_sorted_rows(queries.near_copy_groups(spark, sample_folder)) == expected
    )
