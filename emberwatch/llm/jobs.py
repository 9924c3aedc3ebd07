"""Jobs that run each corpus operator with its production settings on the full tables in a data directory.

The tables are ``documents`` (``doc_id``, ``text``), ``labels`` (``doc_id``, ``quality``, ``toxic``), ``benchmark``
(``item_id``, ``text``), ``pages`` (``page_id``, ``url``, ``html``), ``embeddings`` (``vec_id``, ``embedding``,
``label``) and ``conversations`` (``conv_id``, ``turn``, ``role``, ``text``).
"""

from __future__ import annotations

import os
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr

from emberwatch.llm.conversations import repair_conversations
from emberwatch.llm.corpus import read_table, read_texts, materialize, get_trusted_ids
from emberwatch.llm.cross_entropy import score_documents, train_language_models
from emberwatch.llm.decontamination import find_leaks
from emberwatch.llm.hard_negatives import mine_hard_negatives
from emberwatch.llm.packing import pack_batches
from emberwatch.llm.passages import find_repeated_passages
from emberwatch.llm.piece_encoding import decode_documents, encode_documents
from emberwatch.llm.piece_model import PieceModel
from emberwatch.llm.quality_rules import fit_log_ratios, evaluate_quality
from emberwatch.llm.secret_scan import (
    FIXED_PATTERNS,
    SECRET_KINDS,
    find_secrets,
    learn_dictionary,
)
from emberwatch.llm.simhash import find_near_duplicate_groups
from emberwatch.llm.token_counts import count_tokens
from emberwatch.llm.warc import read_archives, write_archives
from emberwatch.llm.weak_labels import classify_quality, fit_label_model, train_scorer
from emberwatch.workspace import output_folder

TOKENIZER_FILE = "word_bpe_49k.json"
PIECE_MODEL_FILE = "piece_bpe_32k.model"

# DuckDB SQL equivalent of ``warc_round_trip``. Every five hex digits of a digest map to four base32 digits.
WARC_ROUND_TRIP_SQL = """
WITH payloads AS (
    SELECT page_id, coalesce(html, '') AS payload, max(page_id) OVER (PARTITION BY coalesce(html, '')) AS original
    FROM pages
)
SELECT page_id,
       strlen(payload) AS payload_bytes,
       array_to_string([
           'ABCDEFGHIJKLMNOPQRSTUVWXYZ234567'[
               1 + ((('0x' || substr(sha1(payload), 1 + 5 * (i // 4), 5))::BIGINT >> (15 - 5 * (i % 4))) & 31)]
           FOR i IN range(32)], '') AS payload_digest,
       CASE WHEN page_id IS NOT DISTINCT FROM original THEN 'response' ELSE 'revisit' END AS record_type,
       CASE WHEN page_id IS DISTINCT FROM original THEN original END AS refers_to
FROM payloads
"""


def read_tokenizer(path: str | None = None) -> str:
    """Return the contents of a tokenizer file, defaulting to ``TOKENIZER_FILE`` in ``$TOKENIZER_DIR``."""
    return Path(path or f"{os.environ['TOKENIZER_DIR']}/{TOKENIZER_FILE}").read_text(
        encoding="utf-8"
    )


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's counts and quality rule verdict, using trusted documents as the target distribution."""
    docs = read_texts(spark, data_dir)
    return evaluate_quality(
        docs,
        fit_log_ratios(docs, get_trusted_ids(read_table(spark, data_dir, "labels"))),
    )


def warc_round_trip(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write all pages to WARC archives, read back and verify them, and return each page's record metadata."""
    archives = write_archives(
        read_texts(spark, data_dir, "pages"), output_folder(spark, output_dir)
    )
    records = read_archives(archives, payloads=False)
    return records.select(
        "page_id", "payload_bytes", "payload_digest", "record_type", "refers_to"
    )


def simhash_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's SimHash fingerprint and the minimum id in its connected component of near duplicates."""
    return find_near_duplicate_groups(read_texts(spark, data_dir))


def weak_label_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's quality with a classifier trained only on heuristic weak labels."""
    docs = read_texts(spark, data_dir)
    return classify_quality(docs, train_scorer(docs, fit_label_model(docs)))


def cross_entropy_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document by the cross-entropy difference between models of the trusted subset and the full corpus."""
    docs = read_texts(spark, data_dir)
    return score_documents(
        docs,
        train_language_models(
            docs, get_trusted_ids(read_table(spark, data_dir, "labels"))
        ),
    )


def length_bucket_batches(
    spark: SparkSession, data_dir: str, tokenizer_path: str | None = None
) -> DataFrame:
    """Assign each document's sequences to training batches and slots."""
    return pack_batches(
        count_tokens(read_texts(spark, data_dir), read_tokenizer(tokenizer_path))
    )


def secret_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's secrets as ``kind:start:end``, with counts and a digest of the fixed-pattern matches.

    Fixed-pattern spans cover the full match, so an ``assign`` span starts at the variable name. ``guess_costs`` holds
    the offsets, estimated guess count and matched patterns of each value found in a credential context.
    """

    def format_spans_sql(spans_sql: str) -> str:
        entry_sql = f"struct(span.match_start, array_position(array{SECRET_KINDS}, span.kind), span.end, span.kind)"
        sorted_sql = f"sort_array(transform({spans_sql}, span -> {entry_sql}))"
        return f"array_join(transform({sorted_sql}, span -> concat_ws(':', span.kind, span.match_start, span.end)), ',')"

    docs = read_texts(spark, data_dir)
    fixed_spans_sql = f"filter(spans, span -> span.kind IN {tuple(FIXED_PATTERNS)})"
    cost_sql = (
        "struct(span.kind, span.start, span.end, span.log10_guesses, span.patterns)"
    )
    return find_secrets(docs, dictionary=learn_dictionary(docs)).selectExpr(
        "doc_id",
        *(
            f"bigint(size(filter(spans, span -> span.kind = '{kind}'))) AS n_{kind}"
            for kind in FIXED_PATTERNS
        ),
        f"sha2({format_spans_sql(fixed_spans_sql)}, 256) AS base_sha256",
        f"{format_spans_sql('spans')} AS spans",
        f"transform(filter(spans, span -> span.log10_guesses IS NOT NULL), span -> {cost_sql}) AS guess_costs",
    )


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's passages of 50+ words that duplicate an earlier document, and its deduplicated text."""
    return find_repeated_passages(read_texts(spark, data_dir))


def benchmark_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check each document for benchmark contamination and report the matching items and their positions."""
    return find_leaks(
        read_texts(spark, data_dir), read_table(spark, data_dir, "benchmark")
    )


def document_token_counts(
    spark: SparkSession,
    data_dir: str,
    tokenizer_path: str | None = None,
    limit: int = 2048,
) -> DataFrame:
    """Return each document's byte and token counts, and whether it exceeds a context length of ``limit`` tokens."""
    counts = count_tokens(read_texts(spark, data_dir), read_tokenizer(tokenizer_path))
    return counts.withColumn("over_limit", expr(f"n_tokens > {limit}"))


def piece_round_trip(
    spark: SparkSession, data_dir: str, model_path: str | None = None
) -> DataFrame:
    """Encode each document with an EOS token and decode it; return the token count and digests of the ids and text.

    The model defaults to ``PIECE_MODEL_FILE`` in ``$TOKENIZER_DIR``.
    """
    model = PieceModel(
        model_path or f"{os.environ['TOKENIZER_DIR']}/{PIECE_MODEL_FILE}"
    )
    return materialize(
        decode_documents(
            encode_documents(read_texts(spark, data_dir), model), model
        ).selectExpr(
            "doc_id",
            "bigint(size(ids)) AS n_tokens",
            "sha2(array_join(CAST(ids AS ARRAY<STRING>), ' '), 256) AS ids_sha256",
            "sha2(text, 256) AS decoded_sha256",
        )
    )


def training_triples(
    spark: SparkSession, data_dir: str, anchor_every: int = 50
) -> DataFrame:
    """Mine positives and hard negatives from all embeddings for anchors whose id is a multiple of ``anchor_every``."""
    embeddings = read_table(spark, data_dir, "embeddings")
    return mine_hard_negatives(
        embeddings, embeddings.filter(f"vec_id % {anchor_every} = 0")
    )


def repaired_turns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all conversation turns after the minimum-cost edits that make user and assistant roles alternate."""
    return repair_conversations(read_table(spark, data_dir, "conversations")).turns()
