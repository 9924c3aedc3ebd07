"""Prepare training batches from raw documents: filter, deduplicate, decontaminate, redact and pack.

Every stage takes the Spark session, the previous stage's output, and the data directory for auxiliary tables.
Texts are processed without truncation, and empty input produces empty output. All stages except the last pass
extra columns through unchanged, regardless of their names.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from emberwatch.llm.corpus import read_table, read_texts, materialize, get_trusted_ids
from emberwatch.llm.decontamination import drop_contaminated
from emberwatch.llm.jobs import read_tokenizer
from emberwatch.llm.packing import pack_batches
from emberwatch.llm.quality_rules import fit_log_ratios, filter_by_quality
from emberwatch.llm.secret_scan import learn_dictionary, redact_secrets
from emberwatch.llm.simhash import SimHashConfig, drop_near_duplicates
from emberwatch.llm.token_counts import count_tokens
from emberwatch.workspace import release


def filter_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep documents that pass the quality rules, using the trusted ones as the target distribution.

    Null and empty texts fail the minimum word count. Duplicate rows and rows with a null id are evaluated individually.
    """
    return filter_by_quality(
        docs, fit_log_ratios(docs, get_trusted_ids(read_table(spark, sf_dir, "labels")))
    )


def deduplicate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the document with the smallest id (nulls last) in each near-duplicate cluster.

    Duplicate rows are reduced to one. Null and empty texts form a single cluster.
    """
    return drop_near_duplicates(docs, SimHashConfig(shingle_words=3, radius=3))


def decontaminate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents containing a benchmark item. Null and empty texts are kept; duplicates get the same result."""
    return drop_contaminated(docs, read_table(spark, sf_dir, "benchmark"))


def scrub_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Redact secrets in all documents. Null texts, empty texts and duplicate rows are preserved."""
    return redact_secrets(docs, dictionary=learn_dictionary(docs))


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Assign each document's sequences to batches and slots. Null and empty texts produce no sequences."""
    return pack_batches(count_tokens(docs, read_tokenizer()))


STAGES = [
    ("quality_rules", filter_quality),
    ("simhash_near_dedup", deduplicate),
    ("benchmark_decontamination", decontaminate),
    ("secret_scans", scrub_secrets),
    ("packing", pack),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply the stages to ``documents``, materializing each result as Parquet in the shared directory.

    A stage's output is released once the next is written, so at most two copies of the corpus are stored at a time.
    """
    docs = read_texts(spark, sf_dir)
    for _, apply_stage in STAGES:
        previous_docs = docs
        docs = materialize(apply_stage(spark, docs, sf_dir))
        release(previous_docs)
    return docs
