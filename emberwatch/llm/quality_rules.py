"""Quality filters: heuristics for short or repetitive text, then a likelihood ratio against trusted documents.

The ratio compares two multinomials over hashed token unigrams and bigrams (Xie et al., "Data Selection for Language
Models via Importance Resampling", 2023). Only built-in Spark functions are used. Scoring is a projection, and
fitting shuffles one row per bucket per task.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import expr

from emberwatch.llm.corpus import TEXT, TOKENS, WORDS, let, mark_trusted, pack_row
from emberwatch.workspace import stage

# Fixed-point scale for log ratios, which makes sums independent of summation order.
UNITS_PER_NAT = 10_000
REPEAT_WINDOW = 5
# Twice a prime, so that bigrams of identical tokens are also distributed across all buckets.
PAIR_MULTIPLIER = 2 * 1_000_003


@dataclass(frozen=True)
class QualityRules:
    """Thresholds on word count, repetition and mean log ratio that a document must meet to be kept.

    The default ``min_log_ratio`` is slightly below zero, the score of trusted-like documents in a clean corpus.
    """

    min_words: int = 10
    max_repeat_percent: int = 20
    min_log_ratio: float = -0.15


def fit_log_ratios(
    docs: DataFrame,
    trusted_ids: DataFrame,
    n_buckets: int = 2**14,
    smoothing: float = 5.0,
) -> list[int]:
    """Return the log ratio of each bucket's probability in the ``trusted_ids`` documents to that in all of ``docs``.

    ``smoothing`` is added to both a bucket's trusted count and the count expected from the raw corpus, so sparse
    buckets get a ratio near one. With no trusted text, all log ratios are zero. Duplicate rows are each counted.
    """
    current_bucket, prev_bucket = (
        _unigram(token, n_buckets) for token in ("token", "get(tokens, place - 1)")
    )
    ngram_buckets = f"IF(place >= 0, {current_bucket}, NULL), IF(place > 0, {_bigram_bucket(prev_bucket, current_bucket, n_buckets)}, NULL)"
    # Explode to one row per token to stay in whole-stage codegen, which higher-order array functions do not support.
    counts = stage(
        mark_trusted(docs, trusted_ids)
        .selectExpr("is_trusted", f"{TOKENS} AS tokens")
        .selectExpr("*", "posexplode_outer(tokens) AS (place, token)")
        .selectExpr("is_trusted", f"explode(array({ngram_buckets})) AS bucket")
        .filter("bucket IS NOT NULL")
        .groupBy("bucket")
        .agg(expr("count_if(is_trusted) AS target"), expr("count(*) AS raw"))
    )
    trusted_fraction = counts.selectExpr("coalesce(sum(target) / sum(raw), 0)").first()[
        0
    ]
    log_ratio = (
        f"ln((target + {smoothing}D) / (raw * {trusted_fraction}D + {smoothing}D))"
    )
    ratios_by_bucket = dict(
        counts.selectExpr(
            "bucket", f"int(round({UNITS_PER_NAT} * {log_ratio}))"
        ).collect()
    )
    return [ratios_by_bucket.get(bucket, 0) for bucket in range(n_buckets)]


def evaluate_quality(
    docs: DataFrame, log_ratios: list[int], rules: QualityRules = QualityRules()
) -> DataFrame:
    """Return quality metrics for every row, including those with null or duplicate ids. Null text is treated as empty.

    Columns: ``doc_id``; ``n_words``; ``word_chars``; ``n_symbols``; ``n_dup_lines``, non-blank lines that duplicate an
    earlier line; ``n_repeat_words``, words inside a five-word window that occurs more than once; ``base_failed``,
    too short or too repetitive; ``kept``; and ``log_ratio``, in nats per n-gram, or zero if there are no n-grams.
    The ratio threshold is inclusive. Texts are never truncated, and empty input returns an empty DataFrame.
    """
    return _apply_quality_rules(docs, expr("doc_id"), log_ratios, rules)


def filter_by_quality(
    docs: DataFrame, log_ratios: list[int], rules: QualityRules = QualityRules()
) -> DataFrame:
    """Return the rows of ``docs`` that pass ``evaluate_quality``, preserving all columns."""
    return (
        _apply_quality_rules(docs, pack_row(), log_ratios, rules)
        .filter("kept")
        .select("row.*")
    )


def _apply_quality_rules(
    docs: DataFrame, passthrough_col: Column, log_ratios: list[int], rules: QualityRules
) -> DataFrame:
    lines = r"filter(split(text, '\n'), line -> line RLIKE '\\S')"
    metrics_struct = rf"""named_struct(
        'n_words', bigint(size(words)),
        'word_chars', bigint(length(concat_ws('', words))),
        'n_symbols', bigint(regexp_count(text, '[#*$%&|<>]')),
        'n_dup_lines', {let("lines", lines, "bigint(size(lines) - size(array_distinct(lines)))")},
        'n_repeat_words', {_count_repeated_words()},
        'log_ratio', {_mean_log_ratio(log_ratios)})"""
    base_failed = f"(n_words < {rules.min_words} OR 100 * n_repeat_words > {rules.max_repeat_percent} * n_words)"
    # A generator evaluates the metrics once; filter pushdown would inline a plain projection at every reference.
    metrics = docs.select(passthrough_col, expr(TEXT)).selectExpr(
        "*", f"inline(array({let('words', WORDS, metrics_struct)}))"
    )
    return metrics.selectExpr(
        "* EXCEPT (text, log_ratio)",
        f"{base_failed} AS base_failed",
        f"NOT {base_failed} AND log_ratio >= {rules.min_log_ratio}D AS kept",
        "log_ratio",
    )


def _unigram(token: str, n_buckets: int) -> str:
    """Build SQL for a token's hash bucket. Case-sensitive, because all-caps text signals low quality."""
    return f"pmod(hash({token}), {n_buckets})"


def _bigram_bucket(first_bucket: str, second_bucket: str, n_buckets: int) -> str:
    return f"int(({first_bucket} * {PAIR_MULTIPLIER}L + {second_bucket}) % {n_buckets})"


def _mean_log_ratio(log_ratios: list[int]) -> str:
    ratio_lookup = (
        f"CAST(split('{','.join(map(str, log_ratios))}', ',') AS ARRAY<BIGINT>)"
    )
    n_buckets = len(log_ratios)
    unigrams = f"transform({TOKENS}, token -> {_unigram('token', n_buckets)})"
    bigrams = f"transform(slice(unigrams, 2, size(unigrams)), (own, i) -> {_bigram_bucket('unigrams[i]', 'own', n_buckets)})"
    total = f"aggregate(unigrams || {bigrams}, 0L, (total, bucket) -> total + {ratio_lookup}[bucket])"
    return let(
        "unigrams",
        unigrams,
        f"{total} / {UNITS_PER_NAT} / greatest(2 * size(unigrams) - 1, 1)",
    )


def _count_repeated_words() -> str:
    """Build SQL counting the ``words`` in repeated windows. Only windows with matching hashes are compared by text."""
    last_words = f"slice(words, {REPEAT_WINDOW}, size(words))"
    window_words = ", ".join(
        [*(f"words[i + {offset}]" for offset in range(REPEAT_WINDOW - 1)), "word"]
    )
    hashes = f"transform({last_words}, (word, i) -> xxhash64({window_words}))"
    # Pack the position into the low 32 bits so the sort runs on integers instead of structs.
    packed_hashes = (
        "sort_array(transform(hashes, (value, i) -> shiftleft(value, 32) | i))"
    )
    has_duplicate_hash = " OR ".join(
        f"shiftright(tag ^ get(tags, i + {step}), 32) = 0" for step in (1, -1)
    )
    candidate_starts = let(
        "tags",
        packed_hashes,
        f"transform(filter(tags, (tag, i) -> {has_duplicate_hash}), tag -> int(tag & {2**31 - 1}))",
    )
    window_struct = f"struct(concat_ws(' ', slice(words, start + 1, {REPEAT_WINDOW})) AS run, start AS start)"
    sorted_windows = (
        f"sort_array(transform({candidate_starts}, start -> {window_struct}))"
    )
    duplicate_starts = "filter(runs, (one, i) -> one.run = get(runs, i - 1).run OR one.run = get(runs, i + 1).run).start"
    newly_covered = f"transform(starts, (start, i) -> least(start - get(starts, i - 1), {REPEAT_WINDOW}))"
    n_covered = let(
        "starts",
        f"sort_array({duplicate_starts})",
        f"aggregate({newly_covered}, 0L, (total, n) -> total + n)",
    )
    all_distinct = "size(array_distinct(hashes)) = size(hashes)"
    return let(
        "hashes",
        hashes,
        f"IF({all_distinct}, 0L, {let('runs', sorted_windows, n_covered)})",
    )
