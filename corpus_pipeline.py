"""Corpus preprocessing pipeline: toxicity filtering, deduplication, decontamination and tokenization.

Each stage takes the Spark session, the previous stage's output and the corpus directory. All stages
except tokenization preserve the input columns, regardless of column names or null values. Text is never
truncated. Null text is treated as empty, so null and blank documents are deduplicated to a single row,
as are fully duplicated rows. Non-null ids take precedence over null ids. Empty input yields empty output.
"""

from __future__ import annotations

import argparse

from pyspark.sql import DataFrame, SparkSession

from staylens.llm.contamination import drop_contaminated
from staylens.llm.exact_copies import drop_exact_duplicates
from staylens.llm.near_copies import SimHash, drop_near_duplicates
from staylens.llm.pieces import encode_texts
from staylens.llm.queries import (
    TOXICITY_THRESHOLD,
    train_corpus_classifier_chain,
    read_table,
    token_digests,
)
from staylens.llm.toxicity import drop_toxic
from staylens.session import build_session
from staylens.sources.scratch import materialize, release


def remove_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Filter out toxic documents using a classifier trained on the corpus's labelled documents."""
    return drop_toxic(
        docs,
        train_corpus_classifier_chain(spark, sf_dir),
        {"toxic": TOXICITY_THRESHOLD},
    )


def remove_exact_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate documents by text, keeping the row with the largest id."""
    return drop_exact_duplicates(docs)


def remove_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove near-duplicates using SimHash, keeping the row with the smallest id in each cluster."""
    return drop_near_duplicates(docs, SimHash(shingle_words=4, radius=4))


def remove_benchmark_leaks(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents that contain a benchmark item, including variants with different numbers, names or units."""
    return drop_contaminated(docs, read_table(spark, sf_dir, "benchmark"))


def tokenize(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return each document's token ids, token count, and digests of the ids and the decoded text."""
    return encode_texts(docs, decode=True).select(
        "doc_id", *token_digests(), "token_ids"
    )


STAGES = [
    ("toxicity", remove_toxic),
    ("exact_dedup", remove_exact_copies),
    ("simhash_near_dedup", remove_near_copies),
    ("benchmark_decontamination", remove_benchmark_leaks),
    ("sentencepiece", tokenize),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages in order, materializing each result as Parquet in scratch space for the next stage."""
    docs = read_table(spark, sf_dir, "documents")
    previous_outputs = []
    for _, stage in STAGES:
        docs = materialize(stage(spark, docs, sf_dir))
        release(*previous_outputs)
        previous_outputs = [docs]
    return docs


if __name__ == "__main__":
    parser = argparse.ArgumentParser(description=__doc__.splitlines()[0])
    parser.add_argument(
        "--corpus",
        required=True,
        help="folder of documents, labels and benchmark, as NAME.parquet",
    )
    parser.add_argument(
        "--output",
        required=True,
        help="new folder to write the token ids to, as Parquet",
    )
    options = parser.parse_args()
    run(build_session(), options.corpus).write.parquet(options.output)
