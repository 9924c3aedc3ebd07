"""Benchmark decontamination: detect benchmark items in documents to keep test data out of the training set.

A document window leaks an item of the same length if their exact weighted Jaccard similarity meets a threshold. Every
window gets a SimHash fingerprint, and multi-index hashing over the item fingerprints (Norouzi, Punjani and Fleet, 2012)
returns all candidates within a Hamming radius for exact verification. Each document is checked in the task that reads
it, so no text is shuffled regardless of how many documents are contaminated.

A few similar windows fall outside any practical radius. Exhaustive search has no false negatives: it looks up each
item's rarest shingles instead, and serves as the baseline for measuring the recall of the SimHash search.
"""

from __future__ import annotations

import logging
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass
from functools import reduce
from itertools import accumulate, pairwise
from math import acos, comb, pi

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import arrow_udf, coalesce, expr
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import ArrayType, StructField, StructType

from emberwatch.llm.batches import (
    SLICE_BYTES,
    lengths_to_offsets,
    ranges,
    share,
    slice_by_size,
)
from emberwatch.llm.corpus import TEXT, materialize, pack_row
from emberwatch.llm.fingerprints import bitwise_majority, sliding_majorities
from emberwatch.llm.words import (
    PUNCTUATION_DROPPED,
    HashSequences,
    hash_words,
    hash_shingles,
)
from emberwatch.operators.joins import LookupTable
from emberwatch.workspace import release, stage

logger = logging.getLogger(__name__)

N_BLOCKS, BLOCK_VALUES = 4, 2**16
BLOCK_BITS = np.array([1, 2, 4, 8], np.uint8)
# Windows are fingerprinted in batches small enough for their bit counts to stay in the CPU cache.
WINDOW_BATCH_SIZE = 2**15
WINDOW_SCHEMA = "start_word BIGINT, end_word BIGINT, similarity DOUBLE"
# Maximum size of a ``HammingIndex`` entry: a key, its posting list offset and one posting.
# A ``RareShingleIndex`` entry is twice as large and covers at least two bytes of text.
ENTRY_BYTES = 12


def min_hamming_radius(similarity: float, recall: float = 0.9) -> int:
    """Return the smallest Hamming radius that achieves ``recall`` for pairs with the given Jaccard similarity.

    Each bit of two fingerprints differs with probability equal to the angle between their shingle sets divided by pi.
    """
    flip_prob = acos(2 * similarity / (1 + similarity)) / pi
    cdf = accumulate(
        comb(64, bits) * flip_prob**bits * (1 - flip_prob) ** (64 - bits)
        for bits in range(64)
    )
    return sum(prob < recall for prob in cdf)


@dataclass(frozen=True)
class LeakSearchConfig:
    """Leak search settings. A window leaks an item if their similarity is at least ``min_similarity``.

    A window is verified if its fingerprint is within ``radius`` bits of the item's; ``exhaustive`` ignores fingerprints.
    The default radius gives 90% recall for windows exactly at ``min_similarity`` and higher recall for more similar
    ones; for 0.8 it is 13. A benchmark whose index would exceed about ``index_bytes`` takes multiple passes.
    """

    shingle_words: int = 5
    radius: int | None = None
    min_similarity: float = 0.8
    index_bytes: int = 64 * 2**20
    exhaustive: bool = False

    def __post_init__(self) -> None:
        if (
            min(self.shingle_words, self.index_bytes, (self.radius or 0) + 1) < 1
            or not 0 < self.min_similarity <= 1
        ):
            raise ValueError(
                f"A search needs a word, an index, a radius from 0 and a similarity in (0, 1]: {self}"
            )
        if self.radius is None:
            object.__setattr__(self, "radius", min_hamming_radius(self.min_similarity))

    def shingles(self, texts: pa.Array) -> HashSequences:
        """Hash shingles of alphanumeric tokens, so that matching ignores case, punctuation and whitespace."""
        normalized = pc.replace_substring_regex(texts, r"[^\pL\pN\pM\x09-\x7e]", " ")
        return hash_shingles(
            hash_words(normalized, PUNCTUATION_DROPPED), self.shingle_words
        )

    def block_errors(self) -> list[np.ndarray]:
        """Return the bit-flip masks that each block's index tolerates.

        Exceeding the tolerance of every block takes ``radius + 1`` differing bits, so nothing closer is missed.
        """
        n_flips = np.bitwise_count(np.arange(BLOCK_VALUES)).astype(int)
        return [
            np.flatnonzero(n_flips <= (self.radius - block) // N_BLOCKS)
            for block in range(N_BLOCKS)
        ]


class HammingIndex:
    """Finds all indexed fingerprints within the Hamming radius of a query by looking up its four 16-bit blocks."""

    def __init__(self, fingerprints: np.ndarray, search: LeakSearchConfig):
        self.fingerprints = fingerprints
        self.radius = search.radius
        # A key combines a block number with a value within that block's tolerance of an indexed fingerprint.
        by_block = zip(range(N_BLOCKS), _blocks(fingerprints).T, search.block_errors())
        keys = np.hstack(
            [
                block * BLOCK_VALUES + (values[:, None] ^ masks)
                for block, values, masks in by_block
            ]
        )
        self.owners = (np.argsort(keys, axis=None) // keys.shape[1]).astype(np.int32)
        keys, n_postings = np.unique(keys, return_counts=True)
        self.first_owner = lengths_to_offsets(n_postings).astype(np.int32)
        # Store the keys as a bitmap with cumulative popcounts per word, so a key's rank needs no search.
        is_key = np.bincount(keys, minlength=N_BLOCKS * BLOCK_VALUES) > 0
        self.key_bits = np.packbits(is_key, bitorder="little").view(np.uint64)
        self.keys_before = lengths_to_offsets(np.bitwise_count(self.key_bits)).astype(
            np.int32
        )
        # Map each value to a bitmask of the blocks in which it is a key. This small prefilter rejects nearly all queries.
        self.blocks_with = np.zeros(BLOCK_VALUES, np.uint8)
        np.bitwise_or.at(
            self.blocks_with, keys % BLOCK_VALUES, BLOCK_BITS[keys // BLOCK_VALUES]
        )

    def near(self, queries: np.ndarray) -> set[tuple[int, int]]:
        """Return the (query index, fingerprint index) pairs within the radius."""
        blocks = _blocks(queries)
        flags = self.blocks_with.take(blocks.ravel(), mode="wrap")
        hits = flags.view(np.uint32) & BLOCK_BITS.view(np.uint32)[0]
        hit_queries = np.flatnonzero(hits != 0)
        hit_blocks = np.flatnonzero(hits.take(hit_queries).view(np.uint8) != 0)
        query = hit_queries.take(hit_blocks // N_BLOCKS)
        block = hit_blocks & (N_BLOCKS - 1)
        key = block * BLOCK_VALUES + blocks.take(query * N_BLOCKS + block)
        n_from_key = np.bitwise_count(
            self.key_bits.take(key >> 6) >> (key & 63).view(np.uint64)
        )
        key_rank = self.keys_before.take((key >> 6) + 1) - n_from_key
        starts = self.first_owner.take(key_rank)
        hit, posting = ranges(starts, self.first_owner.take(key_rank + 1) - starts)
        query = query.take(hit)
        candidate = self.owners.take(posting)
        matches = np.flatnonzero(
            np.bitwise_count(queries.take(query) ^ self.fingerprints.take(candidate))
            <= self.radius
        )
        return set(zip(query[matches].tolist(), candidate[matches].tolist()))


class RareShingleIndex:
    """Inverted index that uses prefix filtering to find every window that could reach ``min_similarity`` with an item.

    Each item is indexed by enough of its rarest shingles that the total weight of the rest is too low for a match.
    """

    def __init__(self, items: HashSequences, min_similarity: float):
        self.items = items
        self.min_similarity = min_similarity
        item = items.text_of(np.arange(len(items.hashes)))
        _, shingle, frequencies = np.unique(
            items.hashes, return_inverse=True, return_counts=True
        )
        order = np.lexsort((-items.n_bytes, frequencies[shingle], item))
        cum_weights = lengths_to_offsets(items.n_bytes[order])
        self.weights = np.diff(cum_weights[items.bounds])
        prefix = order[
            (cum_weights[items.bounds[item + 1]] - cum_weights[:-1])
            / self.weights[item]
            >= min_similarity
        ]
        keys, n_postings = np.unique(items.hashes[prefix], return_counts=True)
        self.keys = pd.Index(keys)
        self.first_owner = lengths_to_offsets(n_postings)
        self.owners = item[prefix[np.argsort(items.hashes[prefix])]]

    def candidates(
        self, shingles: HashSequences
    ) -> Iterator[tuple[int, int, int, int]]:
        """Yield (row, item, start, end) for each candidate window. A text shorter than an item is a single window."""
        keys = self.keys.get_indexer(shingles.hashes)
        hits = np.flatnonzero(keys >= 0)
        rows, starts = np.unique(shingles.text_of(hits), return_index=True)
        for row, (start, end) in zip(rows.tolist(), pairwise([*starts, len(hits)])):
            hit_spans = {}
            for hit in hits[start:end].tolist():
                for item in self.owners[
                    slice(*self.first_owner[keys[hit] : keys[hit] + 2])
                ].tolist():
                    hit_spans.setdefault(item, [hit, hit])[1] = hit
            for item, (first_hit, last_hit) in hit_spans.items():
                yield from self._around(shingles, row, item, first_hit, last_hit)

    def _around(
        self,
        shingles: HashSequences,
        row: int,
        item: int,
        first_hit: int,
        last_hit: int,
    ) -> Iterator[tuple]:
        item_hashes = self.items.hashes[slice(*self.items.bounds[item : item + 2])]
        weight = self.weights[item]
        low, high = shingles.bounds[row : row + 2].tolist()
        width = min(len(item_hashes), high - low)
        low, high = max(low, first_hit - width + 1), min(high, last_hit + width)
        n_bytes = shingles.n_bytes[low:high]
        cum_total = lengths_to_offsets(n_bytes)
        cum_matched = lengths_to_offsets(
            n_bytes * np.isin(shingles.hashes[low:high], item_hashes)
        )
        # This is an upper bound, since every repetition of a shingle in the window is counted.
        overlap = np.minimum(cum_matched[width:] - cum_matched[:-width], weight)
        is_candidate = (
            overlap / (cum_total[width:] - cum_total[:-width] + weight - overlap)
            >= self.min_similarity
        )
        return (
            (row, item, start, start + width)
            for start in (low + np.flatnonzero(is_candidate)).tolist()
        )


class BenchmarkIndex:
    """Deduplicated item texts and their ids, indexed by fingerprint or, for exhaustive search, by rare shingles."""

    def __init__(self, items: pa.Table, search: LeakSearchConfig):
        self.search = search
        by_text = items.group_by("text").aggregate([("item_id", "list")])
        self.item_ids = by_text["item_id_list"].to_pylist()
        self.items = search.shingles(by_text["text"].combine_chunks())
        if search.exhaustive:
            self.by_shingle = RareShingleIndex(self.items, search.min_similarity)
            return
        self.by_width = {}
        widths = np.diff(self.items.bounds)
        for width in np.unique(widths[widths > 0]).tolist():
            item_indices = np.flatnonzero(widths == width)
            fingerprints = [
                bitwise_majority(self.items.hashes[start : start + width])
                for start in self.items.bounds[item_indices]
            ]
            self.by_width[width] = item_indices, HammingIndex(
                np.array(fingerprints, np.uint64), search
            )

    def leaks_in(self, texts: pa.Array) -> list[list[tuple]]:
        """Return the item id and ``WINDOW_SCHEMA`` fields of every leak in each text."""
        leaks = [[] for _ in range(len(texts))]
        for (row, item), (similarity, start, end) in self._best_matches(texts).items():
            leaks[row] += [
                (item_id, start, end, similarity) for item_id in self.item_ids[item]
            ]
        return leaks

    def _best_matches(
        self, texts: pa.Array
    ) -> dict[tuple[int, int], tuple[float, int, int]]:
        """Map (row, item) to the best window's (similarity, start word, end word). Ties go to the earliest window."""
        shingles, best = self.search.shingles(texts), {}
        find_candidates = (
            self.by_shingle.candidates
            if self.search.exhaustive
            else self._around_near_fingerprints
        )
        for row, item, start, end in sorted(find_candidates(shingles)):
            similarity = self._similarity(shingles, item, start, end)
            if (
                similarity >= self.search.min_similarity
                and similarity > best.get((row, item), (-1,))[0]
            ):
                row_offset = shingles.bounds[row]
                best[row, item] = (
                    similarity,
                    start - row_offset,
                    end - row_offset + self.search.shingle_words - 1,
                )
        return best

    def _similarity(
        self, shingles: HashSequences, item: int, start: int, end: int
    ) -> float:
        item_weights = _shingle_weights(self.items, *self.items.bounds[item : item + 2])
        return _weighted_jaccard(_shingle_weights(shingles, start, end), item_weights)

    def _around_near_fingerprints(
        self, shingles: HashSequences
    ) -> set[tuple[int, int, int, int]]:
        """Return windows within the radius, excluding chance collisions, plus nearby windows that may score higher."""
        windows = set()
        threshold = self.search.min_similarity
        for row, item, start, end in self._within_radius(shingles):
            if self._similarity(shingles, item, start, end) >= threshold / 2:
                max_shift, (low, high) = (
                    int((end - start) * (1 - threshold)),
                    shingles.bounds[row : row + 2],
                )
                shifts = range(
                    max(-max_shift, low - start), min(max_shift, high - end) + 1
                )
                windows.update(
                    (row, item, start + shift, end + shift) for shift in shifts
                )
        return windows

    def _within_radius(
        self, shingles: HashSequences
    ) -> Iterator[tuple[int, int, int, int]]:
        if not self.by_width:
            return
        for offset in range(0, len(shingles.hashes), WINDOW_BATCH_SIZE):
            batch = shingles.hashes[
                offset : offset + WINDOW_BATCH_SIZE + max(self.by_width) - 1
            ]
            for width, fingerprints in sliding_majorities(batch, self.by_width):
                item_indices, index = self.by_width[width]
                for window, match_idx in index.near(fingerprints[:WINDOW_BATCH_SIZE]):
                    start = offset + window
                    row = shingles.text_of(start)
                    if start + width <= shingles.bounds[row + 1]:
                        yield row, item_indices[match_idx], start, start + width

        # Treat a text shorter than an item as a single window.
        starts = shingles.bounds[:-1]
        lengths = np.diff(shingles.bounds)
        short_rows = np.flatnonzero((lengths > 0) & (lengths < max(self.by_width)))
        text_fingerprints = np.array(
            [
                bitwise_majority(shingles.hashes[starts[row] :][: lengths[row]])
                for row in short_rows
            ],
            np.uint64,
        )
        for width, (item_indices, index) in self.by_width.items():
            for query_idx, match_idx in index.near(text_fingerprints):
                row = short_rows[query_idx]
                if lengths[row] < width:
                    yield row, item_indices[match_idx], starts[row], starts[
                        row
                    ] + lengths[row]


def find_leaks(
    docs: DataFrame, benchmark: DataFrame, search: LeakSearchConfig = LeakSearchConfig()
) -> DataFrame:
    """Return ``doc_id``, ``contaminated``, ``n_items`` and ``leaks`` for every row of ``docs``.

    ``leaks`` lists each ``benchmark`` item (``item_id``, ``text``) found in the document, with its ``item_id`` and best
    window: ``start_word``, ``end_word`` (zero-based, end-exclusive) and ``similarity``. Shingles are weighted by length
    times count, so long words contribute more than function words.

    Ties go to the earliest window. Texts are never truncated. Texts and items that are null or shorter than a shingle
    match nothing; such items are reported in the log and by ``find_unsearchable_items``. Rows with null or duplicate
    ids are checked independently. Duplicate items are listed once, while items with the same text but different ids are
    listed separately. Empty input gives an empty result, and an empty benchmark flags no documents.
    """
    return _with_leaks(docs, expr("doc_id"), benchmark, search).selectExpr(
        "doc_id",
        "size(leaks) > 0 AS contaminated",
        "bigint(size(leaks)) AS n_items",
        "sort_array(leaks) AS leaks",
    )


def drop_contaminated(
    docs: DataFrame, benchmark: DataFrame, search: LeakSearchConfig = LeakSearchConfig()
) -> DataFrame:
    """Drop the rows that ``find_leaks`` flags as contaminated, preserving all columns."""
    return (
        _with_leaks(docs, pack_row(), benchmark, search)
        .where("size(leaks) = 0")
        .select("row.*")
    )


def find_unsearchable_items(
    benchmark: DataFrame, search: LeakSearchConfig = LeakSearchConfig()
) -> DataFrame:
    """Return items with fewer words than a shingle, which match by chance too often to count as leaks."""
    n_words = r"regexp_count(text, '[\\p{L}\\p{N}\\p{M}]++')"
    return benchmark.selectExpr("item_id", TEXT).where(
        f"{n_words} < {search.shingle_words}"
    )


def _with_leaks(
    docs: DataFrame,
    passthrough_col: Column,
    benchmark: DataFrame,
    search: LeakSearchConfig,
) -> DataFrame:
    """Return ``passthrough_col``, ``text`` and ``leaks`` for every row.

    A task holds at most one index, so a large benchmark requires one scan per shard. Only the hits are materialized.
    """
    if n_unsearchable := find_unsearchable_items(benchmark, search).count():
        logger.warning(
            "%d benchmark items have under %d words and are not searched.",
            n_unsearchable,
            search.shingle_words,
        )
    id_field = StructField("item_id", benchmark.schema["item_id"].dataType)
    leaks_type = ArrayType(StructType([id_field, *StructType.fromDDL(WINDOW_SCHEMA)]))
    df = docs.select(passthrough_col, expr(TEXT))
    shards = _shard_benchmark(benchmark, search)
    hit_dfs = []
    for shard in shards:
        broadcast_index = share(
            docs.sparkSession, BenchmarkIndex(shard.toArrow(), search)
        )
        leaks_df = df.withColumn("leaks", _detect_leaks(broadcast_index, leaks_type))
        if len(shards) == 1:
            return leaks_df
        hit_dfs.append(
            materialize(
                leaks_df.selectExpr(
                    "xxhash64(text) AS content", "explode(leaks) AS leak"
                )
            )
        )
        broadcast_index.destroy()

    leak_lookup = LookupTable(
        materialize(
            reduce(DataFrame.union, hit_dfs)
            .groupBy("content")
            .agg(expr("collect_set(leak) AS leaks"))
        )
    )
    release(*hit_dfs)
    keyed_df = df.selectExpr("*", "xxhash64(text) AS content")
    joined_df = leak_lookup.join_to(
        keyed_df, ["content"], "left", spread_by=[f"string({df.columns[0]})"]
    )
    return joined_df.withColumn(
        "leaks", coalesce("leaks", expr("array()").cast(leaks_type))
    )


def _shard_benchmark(benchmark: DataFrame, search: LeakSearchConfig) -> list[DataFrame]:
    """Deduplicate the items and hash-partition them into shards whose indexes are small enough to broadcast."""
    items_df = stage(benchmark.selectExpr("item_id", TEXT).distinct())
    n_entries = (
        "octet_length(text)"
        if search.exhaustive
        else sum(map(len, search.block_errors()))
    )
    item_bytes = f"{ENTRY_BYTES}L * {n_entries}"
    total_bytes = items_df.selectExpr(
        f"coalesce(sum({item_bytes} + 8L * octet_length(text)), 0)"
    ).first()[0]
    n_shards = total_bytes // search.index_bytes + 1
    return [
        items_df.where(f"pmod(xxhash64(item_id, text), {n_shards}) = {shard_id}")
        for shard_id in range(n_shards)
    ]


def _detect_leaks(broadcast_index: Broadcast, leaks_type: ArrayType) -> Column:
    arrow_type = to_arrow_type(leaks_type)

    @arrow_udf(leaks_type)
    def leaks_udf(texts: pa.Array) -> pa.Array:
        chunks = slice_by_size(pc.binary_length(texts).to_numpy(), SLICE_BYTES)
        return pa.array(
            [
                leaks
                for chunk in chunks
                for leaks in broadcast_index.value.leaks_in(texts[chunk])
            ],
            arrow_type,
        )

    return leaks_udf("text")


def _blocks(fingerprints: np.ndarray) -> np.ndarray:
    return fingerprints.view(np.uint16).reshape(-1, N_BLOCKS)


def _shingle_weights(shingles: HashSequences, start: int, end: int) -> Counter[int]:
    weights: Counter[int] = Counter()
    for shingle, n_bytes in zip(
        shingles.hashes[start:end].tolist(), shingles.n_bytes[start:end].tolist()
    ):
        weights[shingle] += n_bytes
    return weights


def _weighted_jaccard(a: Counter[int], b: Counter[int]) -> float:
    overlap = sum(min(a[shingle], b[shingle]) for shingle in a.keys() & b.keys())
    return overlap / (a.total() + b.total() - overlap)
