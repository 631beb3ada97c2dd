"""Tests for the corpus pipeline on a synthetic corpus with a test case for each stage."""

import random

import pytest

import corpus_pipeline
from staylens.llm.pieces import decode_ids
from staylens.sources.scratch import materialize
from tests.llm.support import (
    documents,
    make_edge_case_rows,
    generate_random_text,
    with_conflicting_columns,
)
from tests.support.compare import collect_sorted_rows


def write_corpus(spark, folder, docs, labels, benchmark_items):
    with_conflicting_columns(documents(spark, docs)).write.parquet(
        f"{folder}/documents.parquet"
    )
    spark.createDataFrame(labels, "doc_id long, quality int, toxic int").write.parquet(
        f"{folder}/labels.parquet"
    )
    spark.createDataFrame(benchmark_items, "item_id long, text string").write.parquet(
        f"{folder}/benchmark.parquet"
    )
    return str(folder)


@pytest.fixture(scope="module")
def corpus(spark, tmp_path_factory):
    rng = random.Random(1)
    benchmark_text = generate_random_text(rng, 20)
    long_text = generate_random_text(rng, 3000)
    docs = [
        (doc_id, generate_random_text(rng, 40) + " nitwit" * (doc_id < 20))
        for doc_id in range(100)
    ]
    docs += [(100, f"{generate_random_text(rng, 40)} nitwit"), (101, docs[50][1])]
    docs += [
        (102, long_text),
        (103, f"{long_text} more"),
        (104, f"See {benchmark_text}"),
    ]
    labels = [
        (doc_id, None if doc_id == 30 else 1, int(doc_id < 20)) for doc_id in range(100)
    ]
    return write_corpus(
        spark,
        tmp_path_factory.mktemp("corpus"),
        docs + make_edge_case_rows(),
        labels,
        [(1, benchmark_text)],
    )


def test_each_stage_drops_only_expected_documents(spark, corpus):
    docs = spark.read.parquet(f"{corpus}/documents.parquet")
    dropped_ids_by_stage = {}
    for name, stage in corpus_pipeline.STAGES[:-1]:
        filtered = materialize(stage(spark, docs, corpus))
        assert filtered.dtypes == docs.dtypes
        dropped = docs.select("doc_id").exceptAll(filtered.select("doc_id"))
        docs, dropped_ids_by_stage[name] = filtered, [
            doc_id for (doc_id,) in collect_sorted_rows(dropped)
        ]
    assert dropped_ids_by_stage == {
        "toxicity": [*range(20), 100],
        "exact_dedup": [None, 50, 1000, 1003],
        "simhash_near_dedup": [103, 1002],
        "benchmark_decontamination": [104],
    }
    assert collect_sorted_rows(
        decode_ids(corpus_pipeline.run(spark, corpus))
    ) == collect_sorted_rows(docs, "doc_id", "text")


def test_empty_corpus_yields_empty_output(spark, tmp_path):
    assert corpus_pipeline.run(
        spark, write_corpus(spark, tmp_path, [], [], [])
    ).isEmpty()
