"""Corpus-level queries for each operator. Each query takes a Spark session and the data directory."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    array_join,
    array_sort,
    coalesce,
    col,
    concat_ws,
    crc32,
    length,
    lower,
    lpad,
    sha1,
    sha2,
    size,
)

from staylens.llm.contamination import label_contamination
from staylens.llm.exact_copies import label_exact_duplicates
from staylens.llm.languages import identify_languages, train_language_model
from staylens.llm.licenses import scan_licenses
from staylens.llm.main_text import extract_main_text
from staylens.llm.near_copies import label_near_duplicates
from staylens.llm.perplexity import score_texts
from staylens.llm.pieces import encode_texts
from staylens.llm.tasks import text_bytes
from staylens.llm.toxicity import (
    ClassifierChain,
    score_toxicity,
    train_classifier_chain,
)
from staylens.llm.warc import Archive
from staylens.sources.scratch import create_scratch_folder

# Below 0.5 to favour recall: training on a toxic document does more harm than dropping a clean one.
TOXICITY_THRESHOLD = 0.3

EXACT_COPY_GROUPS_SQL = """
SELECT doc_id, max(doc_id) OVER same AS keep_id, count(*) OVER same AS group_size,
       doc_id = max(doc_id) OVER same AS kept, sha256(coalesce(text, '')) AS text_sha256
FROM documents
WINDOW same AS (PARTITION BY coalesce(text, ''))
"""

ARCHIVED_PAGES_SQL = """
WITH payloads AS (
    SELECT page_id, strlen(coalesce(html, '')) AS payload_bytes, sha1(coalesce(html, '')) AS payload_digest,
           max(page_id) OVER (PARTITION BY coalesce(html, '')) AS largest
    FROM pages
)
SELECT page_id, payload_bytes, payload_digest,
       CASE WHEN payload_bytes >= 1000 AND page_id < largest THEN 'revisit' ELSE 'response' END AS record_type,
       CASE WHEN payload_bytes >= 1000 AND page_id < largest THEN largest END AS refers_to
FROM payloads
"""


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a corpus table from Parquet."""
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def train_corpus_classifier_chain(
    spark: SparkSession, data_dir: str
) -> ClassifierChain:
    """Train a classifier chain on the corpus labels to predict spam (quality 0), then toxicity."""
    labels = read_table(spark, data_dir, "labels").selectExpr(
        "doc_id", "int(quality) = 0 AS spam", "toxic"
    )
    return train_classifier_chain(
        read_table(spark, data_dir, "documents"), labels, ["spam", "toxic"]
    )


def token_digests() -> list[Column]:
    """Return columns for the token count and the SHA-256 digests of the token ids and decoded text."""
    return [
        size("token_ids").cast("long").alias("n_tokens"),
        sha2(concat_ws(",", col("token_ids").cast("array<string>")), 256).alias(
            "ids_sha256"
        ),
        sha2("decoded", 256).alias("decoded_sha256"),
    ]


def exact_copy_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Label each document with the canonical document of its exact-duplicate group."""
    digest = sha2(text_bytes(), 256).alias("text_sha256")
    return label_exact_duplicates(
        read_table(spark, data_dir, "documents"), carry=[digest]
    )


def page_main_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the main text of each page."""
    return extract_main_text(read_table(spark, data_dir, "pages")).withColumn(
        "n_chars", length("text").cast("long")
    )


def near_copy_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Label each document with its SimHash and the first document of its near-duplicate group."""
    groups = label_near_duplicates(read_table(spark, data_dir, "documents"))
    return groups.withColumn("fingerprint", lower(lpad(F.hex("fingerprint"), 16, "0")))


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's toxicity and spam probabilities, and whether it is flagged as toxic."""
    scores = score_toxicity(
        read_table(spark, data_dir, "documents"),
        train_corpus_classifier_chain(spark, data_dir),
    )
    return scores.select(
        "doc_id",
        (col("p_toxic") >= TOXICITY_THRESHOLD).alias("toxic"),
        "p_toxic",
        "p_spam",
    )


def archived_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all pages to a WARC archive in scratch space and read them back."""
    archive = Archive(spark, create_scratch_folder(spark, "warc"))
    archive.write(read_table(spark, data_dir, "pages"))
    return archive.read(archive.index()).select(
        "page_id",
        coalesce(length("payload"), "payload_bytes").alias("payload_bytes"),
        coalesce(sha1("payload"), "payload_digest").alias("payload_digest"),
        "record_type",
        "refers_to",
    )


def document_licenses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's best-matching license and all licenses detected in it."""
    names = array_join(array_sort(array_distinct("matches.license")), ",").alias(
        "licenses"
    )
    return scan_licenses(read_table(spark, data_dir, "documents")).select(
        "doc_id", "license", "dice", names
    )


def token_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's token count and the digests of its token ids and decoded text."""
    return encode_texts(read_table(spark, data_dir, "documents"), decode=True).select(
        "doc_id", *token_digests()
    )


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language with a model trained on three quarters of the corpus."""
    docs = read_table(spark, data_dir, "documents").select(
        "doc_id", "text", "lang", _is_held_out(one_in=4)
    )
    preds = identify_languages(
        docs,
        train_language_model(docs.filter("NOT held_out")),
        carry=["doc_id", "held_out"],
    )
    return preds.selectExpr(
        "doc_id",
        "held_out",
        "nearest_lang AS lang_pred",
        "score",
        "NOT rejected AS accepted",
    )


def language_model_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's likelihood under a language model trained on six sevenths of the corpus."""
    return score_texts(
        read_table(spark, data_dir, "documents").select(
            "doc_id", "text", _is_held_out(one_in=7)
        )
    )


def benchmark_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag and locate benchmark contamination in each document."""
    return label_contamination(
        read_table(spark, data_dir, "documents"),
        read_table(spark, data_dir, "benchmark"),
    )


def _is_held_out(one_in: int) -> Column:
    return (
        (crc32(col("doc_id").cast("string")) % one_in).eqNullSafe(2).alias("held_out")
    )
