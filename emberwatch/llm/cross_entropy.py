"""Score documents by cross-entropy difference (Moore and Lewis, 2010).

Two bigram models with the same vocabulary and smoothing are trained together: the target on trusted documents,
the background on all. With interpolated absolute discounting, the log probability of ``word`` after ``context`` is

    log back-off weight(context) + log unigram probability(word) + gain(context, word)

where the gain is zero unless the bigram's count exceeds the discount. The gains table grows with the corpus, so it
stays sharded. Only frequent bigrams are broadcast, which keeps hot keys from skewing the shard lookups.
The vocabulary is handled the same way: frequent words are broadcast and rare words are joined. A Bloom filter of the
rare words lets each task resolve nearly all unknown words locally.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from emberwatch.llm.batches import (
    Columns,
    lengths_to_offsets,
    map_slices,
    ranges,
    share,
)
from emberwatch.llm.corpus import DOC_ID, TEXT, mark_trusted, materialize
from emberwatch.llm.hash_filter import BloomFilter
from emberwatch.llm.shards import KeyValueTable, HashPartitioner
from emberwatch.llm.words import PUNCTUATION_SEPARATED, hash_words
from emberwatch.operators.joins import LookupTable
from emberwatch.workspace import release, stage

MODELS = ("target", "background")
# Word ids: the document boundary token, the unknown token, then the frequent words.
BOUNDARY, UNKNOWN, FIRST_WORD = 0, 1, 2
# All other words, and bigrams containing them, are identified by their hash with the sign bit set.
SIGN_BIT = -(2**63)
HAS_RARE_WORD = "least(context, word) < 0"
# Log probabilities are fixed-point integers at this scale, so sums do not depend on summation order.
UNITS_PER_BIT = 10_000

# Tuning parameters: they affect the execution plan but never the scores.
COUNTING_SLICE_BYTES = 4 * 2**20
MAX_FILTER_BYTES = 32 * 2**20


@dataclass(frozen=True)
class Vocabulary:
    """Frequent words and a Bloom filter of rare words. A bigram of frequent words has id ``context * size + word``."""

    hashes: pd.Index
    rare: BloomFilter

    @property
    def size(self) -> int:
        return FIRST_WORD + len(self.hashes)

    @property
    def bigram_sql(self) -> str:
        return f"IF({HAS_RARE_WORD}, xxhash64(context, word) | {SIGN_BIT}L, context * {self.size} + word) AS bigram"

    def bigrams(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return flattened context ids, word ids and each text's bigram count (one per token, plus one for its end)."""
        words = hash_words(texts, PUNCTUATION_SEPARATED)
        hashes = words.hashes.view(np.int64)
        word_ids = self.hashes.get_indexer(hashes) + FIRST_WORD
        rare_candidates = hashes[word_ids < FIRST_WORD] | SIGN_BIT
        word_ids[word_ids < FIRST_WORD] = np.where(
            self.rare.may_hold(rare_candidates), rare_candidates, UNKNOWN
        )
        word_ids = np.insert(word_ids, words.bounds, BOUNDARY)
        return word_ids[:-1], word_ids[1:], np.diff(words.bounds) + 1

    def numbered(self, context: np.ndarray, word: np.ndarray) -> np.ndarray:
        """Return each bigram's id, or -1 if either word still needs a rare-word lookup."""
        return np.where((context | word) < 0, -1, context * self.size + word)


@dataclass(frozen=True)
class BroadcastModels:
    """The parameters of both models that are broadcast to every task. Arrays have one row per entry in ``MODELS``."""

    vocabulary: Vocabulary
    log_back_off: np.ndarray
    log_unigram: np.ndarray
    frequent_gains: KeyValueTable


@dataclass(frozen=True)
class LanguageModels:
    """The trained target and background models.

    The gains tables also store each rare word's adjustment relative to the unknown token, keyed by the word's hash.
    """

    shared: BroadcastModels
    rare_words: DataFrame
    rare_gains: DataFrame


def train_language_models(
    docs: DataFrame,
    trusted_ids: DataFrame,
    broadcast_word_share: float = 1e-6,
    discount: float = 3.0,
    broadcast_share: float = 1e-6,
) -> LanguageModels:
    """Train the target model on the documents in ``trusted_ids`` and the background model on all of ``docs``.

    Tokens are lowercased words and runs of punctuation. The vocabulary contains tokens that occur at least twice in
    the target; all others map to one unknown token. At most 1 / ``broadcast_word_share`` words and
    2 / ``broadcast_share`` gains are broadcast; neither setting affects the scores.

    A bigram's first ``discount`` occurrences are reserved for back-off. The scored documents are also the training
    data, so this stops a model from memorizing bigrams found only in one document and a few copies of it. Duplicate
    rows are each counted. With no trusted text, the vocabulary is empty and the target model is uniform.
    """
    if min(discount, broadcast_word_share, broadcast_share) <= 0:
        raise ValueError("The discount and both shares must be above 0.")
    texts = mark_trusted(docs, trusted_ids)
    vocabulary, rare_words = _build_vocabulary(
        texts.where("is_trusted").select("text"), broadcast_word_share
    )
    indexed_counts, hashed_counts = _count_bigrams(
        texts, vocabulary, HashPartitioner.enough_for(docs)
    )
    decode_exprs = (
        f"bigram DIV {vocabulary.size} AS context",
        f"bigram % {vocabulary.size} AS word",
    )
    decoded_counts = indexed_counts.selectExpr(*decode_exprs, *MODELS)
    resolved = decoded_counts.union(_resolve_unknown_words(hashed_counts, rare_words))
    has_unknown = f"{UNKNOWN} IN (context, word)"
    unknown_counts = _sum_counts(resolved.where(has_unknown), "context", "word")
    counts = resolved.where(f"NOT {has_unknown}").union(unknown_counts)

    # Each word occurs as a context as often as it is predicted, so the context totals are also the unigram counts.
    contexts = _context_totals(counts, discount)
    n_tokens = np.array(
        contexts.selectExpr(*(f"coalesce(sum({model}), 0)" for model in MODELS)).first()
    )
    smoothed_totals = n_tokens + vocabulary.size + rare_words.count()
    totals, reserved = _collect_frequent_totals(contexts, vocabulary.size)
    unigram = (totals + 1) / smoothed_totals[:, None]
    back_off = np.where(totals > 0, reserved / np.maximum(totals, 1), 1)
    rare_stats = contexts.where("context < 0").selectExpr(
        "context AS rare_word",
        "background AS n",
        *(f"{model}_reserved" for model in MODELS),
        *(f"{model}_reserved / {model} AS {model}_back_off" for model in MODELS),
        *(
            f"({model} + 1) / {total}D AS {model}_unigram"
            for model, total in zip(MODELS, smoothed_totals)
        ),
    )

    above_discount = counts.where(f"background > {discount}").selectExpr(
        "*", vocabulary.bigram_sql
    )
    unknown_terms = (_to_log_units(back_off) + _to_log_units(unigram))[:, UNKNOWN]
    gains = materialize(
        _compute_gains(above_discount, rare_stats, reserved, unigram, discount).union(
            _rare_word_terms(rare_stats, unknown_terms)
        )
    )
    release(indexed_counts, hashed_counts, unknown_counts, contexts)
    is_frequent = f"n >= {broadcast_share * n_tokens[1]}D"
    frequent_gains = np.stack(
        [
            column.to_numpy()
            for column in gains.where(is_frequent).drop("n").toArrow().columns
        ]
    )
    broadcast_models = BroadcastModels(
        vocabulary,
        _to_log_units(back_off),
        _to_log_units(unigram),
        KeyValueTable.of(frequent_gains),
    )
    return LanguageModels(
        broadcast_models, rare_words, gains.where(f"NOT {is_frequent}").drop("n")
    )


def score_documents(docs: DataFrame, models: LanguageModels) -> DataFrame:
    """Return ``doc_id``, ``n_tokens``, ``target_entropy``, ``background_entropy`` and ``entropy_difference``.

    Entropies are in bits per token, including one end-of-document token. A lower difference means the document is
    closer to the target. Null text is treated as empty and has only the end token; long texts are not truncated.
    Rows with the same id, including null, are scored together as one document. Empty input produces an empty result.
    """
    models_bc = share(docs.sparkSession, models.shared)

    def compute_local_terms(batch: pa.RecordBatch) -> Iterator[Columns]:
        local_models: BroadcastModels = models_bc.value
        context, word, n_tokens = local_models.vocabulary.bigrams(batch["text"])
        bigram_ids = local_models.vocabulary.numbered(context, word)
        # Score infrequent words as unknown for now, and emit their bigrams for a later lookup.
        context_ids, word_ids = (
            np.where(ids < 0, UNKNOWN, ids) for ids in (context, word)
        )
        terms = local_models.log_back_off.take(
            context_ids, axis=1
        ) + local_models.log_unigram.take(word_ids, axis=1)
        sums = np.add.reduceat(
            terms + local_models.frequent_gains.values_of(bigram_ids),
            lengths_to_offsets(n_tokens)[:-1],
            axis=1,
        )
        null_words = dict.fromkeys(["context", "word"], pa.nulls(len(batch)))
        yield {
            "doc_id": batch["doc_id"],
            "n_tokens": n_tokens,
            **dict(zip(MODELS, sums)),
            **null_words,
        }

        row_indices = ranges(n_tokens, n_tokens)[0]
        needs_lookup = bigram_ids < 0
        words = {"context": context[needs_lookup], "word": word[needs_lookup]}
        null_sums = dict.fromkeys(
            ["n_tokens", *MODELS], pa.nulls(np.count_nonzero(needs_lookup))
        )
        yield {
            "doc_id": batch["doc_id"].take(row_indices[needs_lookup]),
            **words,
            **null_sums,
        }

    def extract_rare_bigrams(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        local_models: BroadcastModels = models_bc.value
        context, word, n_tokens = local_models.vocabulary.bigrams(texts)
        bigram_ids = local_models.vocabulary.numbered(context, word)
        is_rare = (bigram_ids >= 0) & ~local_models.frequent_gains.has(bigram_ids)
        return bigram_ids[is_rare], np.add.reduceat(
            is_rare, lengths_to_offsets(n_tokens)[:-1], dtype=np.int64
        )

    def flatten_keys(key_lists: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        return key_lists.flatten().to_numpy(), key_lists.value_lengths().to_numpy()

    # Look up indexed and hashed bigrams sequentially, so that only one shuffle is on disk at a time.
    texts = docs.selectExpr(DOC_ID, TEXT)
    frequent_gains = models.shared.frequent_gains
    rare_gains = models.rare_gains
    partitioner = HashPartitioner.enough_for(docs, rare_gains.count())
    indexed_sums = partitioner.sum_by_document(
        texts, extract_rare_bigrams, frequent_gains, rare_gains.where("bigram >= 0")
    )
    schema = "doc_id BIGINT, n_tokens BIGINT, target BIGINT, background BIGINT, context BIGINT, word BIGINT"
    local_terms = materialize(map_slices(texts, compute_local_terms, schema))
    lookup_keys = (
        _resolve_unknown_words(
            local_terms.where("word IS NOT NULL").select("doc_id", "context", "word"),
            models.rare_words,
        )
        .selectExpr("doc_id", "word", models.shared.vocabulary.bigram_sql)
        .selectExpr(
            "doc_id", "IF(word < 0, array(bigram, word), array(bigram)) AS keys"
        )
    )
    hashed_sums = partitioner.sum_by_document(
        lookup_keys, flatten_keys, frequent_gains, rare_gains.where("bigram < 0")
    )

    entropies = (
        expr(f"-sum({model}) / {UNITS_PER_BIT} / sum(n_tokens) AS {model}_entropy")
        for model in MODELS
    )
    scores = materialize(
        local_terms.where("word IS NULL")
        .unionByName(indexed_sums.union(hashed_sums), allowMissingColumns=True)
        .groupBy("doc_id")
        .agg(expr("sum(n_tokens) AS n_tokens"), *entropies)
        .withColumn("entropy_difference", expr("target_entropy - background_entropy"))
    )
    release(indexed_sums, hashed_sums, local_terms)
    return scores


def _resolve_unknown_words(bigrams: DataFrame, rare_words: DataFrame) -> DataFrame:
    """Replace Bloom filter false positives with ``UNKNOWN``.

    Candidates are taken from ``word`` only, since every context is also the word of some bigram.
    """
    candidates = bigrams.where("word < 0").selectExpr("word AS rare_word").distinct()
    false_positives = LookupTable(
        materialize(
            candidates.join(rare_words, "rare_word", "left_anti").selectExpr(
                "*", "true AS is_stranger"
            )
        )
    )
    for column in ("context", "word"):
        flagged = _join_rare_words(bigrams, column, false_positives)
        bigrams = flagged.withColumn(
            column, expr(f"IF(is_stranger, {UNKNOWN}, {column})")
        ).drop("is_stranger")
    return bigrams


def _join_rare_words(bigrams: DataFrame, column: str, lookup: LookupTable) -> DataFrame:
    """Left join ``lookup`` on ``column``. To avoid skew, frequent words get a salted join key that never matches."""
    salted_key = f"shiftrightunsigned(xxhash64({', '.join(bigrams.columns)}), 1)"
    keyed = bigrams.selectExpr(
        "*", f"IF({column} < 0, {column}, {salted_key}) AS rare_word"
    )
    return lookup.join_to(keyed, ["rare_word"], "left", spread_by=bigrams.columns).drop(
        "rare_word"
    )


def _rare_word_terms(rare_stats: DataFrame, unknown_terms: np.ndarray) -> DataFrame:
    """Compute each rare word's log probability adjustment relative to the unknown token.

    The adjustment covers one use as the predicted word and one as the context.
    """
    log_units_sql = f"bigint(rint({UNITS_PER_BIT} * log2({{}}_{{}})))".format
    terms = (
        f"{log_units_sql(model, 'back_off')} + {log_units_sql(model, 'unigram')} - ({unknown_term}) AS {model}"
        for model, unknown_term in zip(MODELS, unknown_terms)
    )
    return rare_stats.selectExpr("rare_word AS bigram", "n", *terms)


def _build_vocabulary(
    texts: DataFrame, broadcast_word_share: float
) -> tuple[Vocabulary, DataFrame]:
    """Split words that occur at least twice into a ``Vocabulary`` of frequent words and a DataFrame of rare words."""

    def count_words(batch: pa.RecordBatch) -> Iterator[Columns]:
        words, counts = np.unique(
            hash_words(batch["text"], PUNCTUATION_SEPARATED).hashes, return_counts=True
        )
        yield {"word": words.view(np.int64), "n": counts}

    partial_counts = map_slices(
        texts, count_words, "word BIGINT, n BIGINT", slice_bytes=COUNTING_SLICE_BYTES
    )
    counts = materialize(partial_counts.groupBy("word").agg(expr("sum(n) AS n")))
    total = counts.selectExpr("coalesce(sum(n), 0)").first()[0]
    known_words = counts.where("n >= 2")
    is_frequent = f"n >= {broadcast_word_share * total}D"
    frequent_words = known_words.where(is_frequent).select("word").toArrow()
    rare_words = stage(
        known_words.where(f"NOT {is_frequent}").selectExpr(
            f"word | {SIGN_BIT}L AS rare_word"
        )
    )
    release(counts)
    frequent_index = pd.Index(np.sort(frequent_words["word"].to_numpy()))
    return (
        Vocabulary(
            frequent_index, BloomFilter.of(rare_words, "rare_word", MAX_FILTER_BYTES)
        ),
        rare_words,
    )


def _count_bigrams(
    texts: DataFrame, vocabulary: Vocabulary, partitioner: HashPartitioner
) -> tuple[DataFrame, DataFrame]:
    """Count bigrams without a rare word, then those with one, so that only one shuffle is on disk at a time."""
    vocabulary_bc = share(texts.sparkSession, vocabulary)

    def extract_bigrams(batch: pa.RecordBatch) -> tuple[np.ndarray, ...]:
        context, word, n_tokens = vocabulary_bc.value.bigrams(batch["text"])
        is_trusted = np.repeat(
            batch["is_trusted"].cast(pa.int64()).to_numpy(), n_tokens
        )
        return context, word, vocabulary_bc.value.numbered(context, word), is_trusted

    def extract_indexed_bigrams(batch: pa.RecordBatch) -> np.ndarray:
        *_, bigram_ids, is_trusted = extract_bigrams(batch)
        indices = np.flatnonzero(bigram_ids >= 0)
        return np.stack(
            [bigram_ids[indices], is_trusted[indices], np.ones_like(indices)]
        )

    def extract_hashed_bigrams(batch: pa.RecordBatch) -> np.ndarray:
        context, word, bigram_ids, is_trusted = extract_bigrams(batch)
        indices = np.flatnonzero(bigram_ids < 0)
        return np.stack(
            [
                context[indices],
                word[indices],
                is_trusted[indices],
                np.ones_like(indices),
            ]
        )

    return (
        partitioner.count_by_key(texts, extract_indexed_bigrams, ["bigram"], MODELS),
        partitioner.count_by_key(
            texts, extract_hashed_bigrams, ["context", "word"], MODELS
        ),
    )


def _sum_counts(rows: DataFrame, *key: str) -> DataFrame:
    return materialize(
        rows.groupBy(*key).agg(*(expr(f"sum({model}) AS {model}") for model in MODELS))
    )


def _context_totals(counts: DataFrame, discount: float) -> DataFrame:
    """Compute each context's total count and the discounted count reserved for back-off, per model."""
    totals = (expr(f"sum({model}) AS {model}") for model in MODELS)
    reserved = (
        expr(f"sum(least({model}, {discount}D)) AS {model}_reserved")
        for model in MODELS
    )
    return materialize(counts.groupBy("context").agg(*totals, *reserved))


def _collect_frequent_totals(contexts: DataFrame, size: int) -> np.ndarray:
    word_ids, *columns = contexts.where("context >= 0").toArrow().columns
    totals = np.zeros((len(columns), size))
    totals[:, word_ids.to_numpy()] = [column.to_numpy() for column in columns]
    return totals.reshape(2, len(MODELS), size)


def _compute_gains(
    counts: DataFrame,
    rare_stats: DataFrame,
    reserved: np.ndarray,
    unigram: np.ndarray,
    discount: float,
) -> DataFrame:
    stats_bc = counts.sparkSession.sparkContext.broadcast(
        {"reserved": reserved, "unigram": unigram}
    )
    stat_by_column = {"context": "reserved", "word": "unigram"}

    def get_stats(batch: pa.RecordBatch, column: str) -> np.ndarray:
        word_ids = batch[column].to_numpy()
        stat = stat_by_column[column]
        rare_values = [
            batch[f"{model}_{stat}"].to_numpy(zero_copy_only=False) for model in MODELS
        ]
        return np.where(
            word_ids < 0, rare_values, stats_bc.value[stat][:, np.maximum(word_ids, 0)]
        )

    def compute_batch_gains(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            discounted = np.maximum(
                np.stack([batch[model].to_numpy() for model in MODELS]) - discount, 0
            )
            back_off_mass = get_stats(batch, "context") * get_stats(batch, "word")
            # An unseen context has no back-off mass, so skip the division and leave its gain at zero.
            gains = _to_log_units(
                1
                + np.divide(
                    discounted,
                    back_off_mass,
                    out=np.zeros_like(back_off_mass),
                    where=discounted > 0,
                )
            )
            yield pa.record_batch(
                {
                    "bigram": batch["bigram"],
                    "n": batch["background"],
                    **dict(zip(MODELS, gains)),
                }
            )

    with_rare = counts.where(HAS_RARE_WORD)
    for column, stat in stat_by_column.items():
        lookup = LookupTable(
            rare_stats.select("rare_word", *(f"{model}_{stat}" for model in MODELS))
        )
        with_rare = _join_rare_words(with_rare, column, lookup)
    counts = counts.where(f"NOT {HAS_RARE_WORD}").unionByName(
        with_rare, allowMissingColumns=True
    )
    return counts.mapInArrow(
        compute_batch_gains, "bigram BIGINT, n BIGINT, target BIGINT, background BIGINT"
    )


def _to_log_units(values: np.ndarray) -> np.ndarray:
    return np.rint(UNITS_PER_BIT * np.log2(values)).astype(np.int64)
