"""Split skewed signatures with additional MinHashes, then join the intervals that match on a full LSH band.

A signature is skewed when its MinHashes come from text common to many documents. The additional hash functions
therefore favour rare shingles and skip those unique to one document. Windows that differ only in such shingles form one
content group. Each window that could still extend coverage is compared with every group that shares a signature with it.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import TYPE_CHECKING

import numpy as np
import pyarrow as pa
from numpy.lib.stride_tricks import sliding_window_view
from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from emberwatch.llm.batches import (
    Columns,
    lengths_to_offsets,
    map_slices,
    pack_binary,
    ranges,
    unpack_binary,
)
from emberwatch.llm.compact_windows import band_signatures
from emberwatch.llm.corpus import materialize
from emberwatch.llm.words import GOLDEN_RATIO_64, HashSequences, mix64
from emberwatch.operators.joins import LookupTable
from emberwatch.workspace import release

if TYPE_CHECKING:
    from emberwatch.llm.passages import PassageSearchConfig

# ``variant`` is a hash of the text that distinguishes rows with the same id.
DOCUMENT_KEY = ["doc_id", "variant"]
SPAN_KEY = [*DOCUMENT_KEY, "start_word"]
CONTENT_KEY = ["signature", "content"]
# A window covers ``n_passages`` passages from offset ``first`` in its span. Across those passages, ``size`` is the
# minimum distinct shingle count, ``n_shared`` the maximum shared with other documents, and ``n_wanted`` the maximum
# overlap possible for a match that extends coverage.
WINDOWS_SCHEMA = """signature BIGINT, content BIGINT, doc_id BIGINT, variant INT, start_word BIGINT, first INT,
    n_passages INT, pivot INT, size INT, n_shared INT, n_wanted INT"""

# These sizes only affect the execution plan, not which text is removed.
PASSAGES_PER_SPAN = 1024
SLICE_WORDS = 2**15


def find_additional_matches(
    texts: DataFrame,
    candidates: DataFrame,
    known_matches: DataFrame,
    search: PassageSearchConfig,
) -> DataFrame:
    """Match passages against earlier documents, skipping matches that cover no words beyond ``known_matches``.

    ``candidates`` lists the passages to search in each document as runs of ``n_passages`` starting at ``first``.
    Passages inside a known ``is_verbatim`` match are excluded, since the identical earlier passage represents them.
    """
    passage_spans = _build_passage_spans(texts, candidates, known_matches, search)
    windows = _split_windows(passage_spans, search)
    probe_windows = windows.filter("n_wanted > 0")
    pairs, *intermediates = candidate_pairs(windows, passage_spans, search)
    schema = "signature BIGINT, content BIGINT, start BIGINT, end BIGINT, source_doc_id BIGINT, similarity DOUBLE"
    earliest_source_sql = "min_by(struct(source_doc_id, similarity), struct(source_doc_id, -similarity)) AS source"
    verified = map_slices(
        pairs,
        lambda batch: _verify_pairs(batch, search),
        schema,
        "shingles",
        SLICE_WORDS,
    )
    matched_spans = materialize(
        verified.groupBy(*CONTENT_KEY, "start", "end").agg(expr(earliest_source_sql))
    )
    offset_columns = (
        f"start_word + first + {bound} AS {bound}_word" for bound in ("start", "end")
    )
    matches = materialize(
        LookupTable(matched_spans)
        .join_to(probe_windows, CONTENT_KEY, spread_by=DOCUMENT_KEY)
        .filter("source.source_doc_id < doc_id")
        .selectExpr(*DOCUMENT_KEY, *offset_columns, "source.*")
    )
    release(passage_spans, windows, matched_spans, *intermediates)
    return matches


def candidate_pairs(
    windows: DataFrame, stretches: DataFrame, search: PassageSearchConfig
) -> tuple[DataFrame, ...]:
    """Return the pairs of content groups to verify, followed by the materialized DataFrames they depend on.

    Each group is represented by its latest window on the probe side of the join and its earliest on the source side.
    Shingles are fetched only for those windows.
    """

    def may_match_sql(n_common: str, size_sum: str) -> str:
        return f"{n_common} / greatest({size_sum} - {n_common}, 1) >= {search.min_similarity}D"

    def with_shingles(df: DataFrame) -> DataFrame:
        slice_sql = f"slice(shingles, first + 1, n_passages + {search.width - 1})"
        return materialize(
            df.join(stretches.drop("is_known"), SPAN_KEY).withColumn(
                "shingles", expr(slice_sql)
            )
        )

    def deduplicate(df: DataFrame, agg_func: str) -> DataFrame:
        window_sql = f"{agg_func}(struct({', '.join(SPAN_KEY)}, first, n_passages, pivot, size, n_shared)) AS window"
        grouped = df.groupBy(CONTENT_KEY).agg(
            expr(window_sql), expr("max(n_wanted) AS n_wanted")
        )
        return grouped.select(*CONTENT_KEY, "window.*", "n_wanted")

    probe_windows = windows.filter("n_wanted > 0")
    probe_bounds = materialize(
        probe_windows.groupBy("signature").agg(
            expr("max(n_wanted) AS most"), expr("min(size) AS least")
        )
    )
    source_windows = LookupTable(probe_bounds).join_to(
        windows, ["signature"], spread_by=SPAN_KEY
    )
    sources = with_shingles(
        deduplicate(
            source_windows.filter(
                may_match_sql("least(most, n_shared)", "least + size")
            ),
            "min",
        )
    )
    probes = with_shingles(deduplicate(probe_windows, "max"))
    release(probe_bounds)

    source_columns = (
        f"{name} AS source_{name}"
        for name in ("doc_id", "pivot", "size", "n_shared", "shingles")
    )
    pairs = (
        probes.join(
            sources.selectExpr("signature", *source_columns).hint("merge"), "signature"
        )
        .filter(
            f"source_doc_id < doc_id AND {may_match_sql('least(n_wanted, source_n_shared)', 'size + source_size')}"
        )
        .selectExpr(
            *CONTENT_KEY,
            "source_pivot - pivot AS shift",
            "shingles",
            "source_doc_id",
            "source_shingles",
        )
    )
    return pairs, probes, sources


def jaccard_similarities(
    probe: np.ndarray, other: np.ndarray, search: PassageSearchConfig
) -> tuple[np.ndarray, ...]:
    """Return row-wise Jaccard similarity and, for matches, counts of unshared leading and trailing ``probe`` shingles.

    Rows guaranteed to be below ``min_similarity`` may be reported as 0.
    """

    def build_sketch(rows: np.ndarray) -> np.ndarray:
        return np.bitwise_or.reduce(
            np.uint64(1) << (rows.astype(np.uint8) & 63), axis=1
        )

    def count_distinct(rows: np.ndarray) -> np.ndarray:
        return 1 + np.count_nonzero(np.diff(np.sort(rows)), axis=1)

    similarity = np.ones(len(probe))
    n_leading = np.zeros(len(probe), np.int64)
    n_trailing = np.zeros(len(probe), np.int64)
    unequal = np.flatnonzero((probe != other).any(axis=1))
    # Each differing bit between two sketches implies at least one shingle present on only one side.
    hamming = np.bitwise_count(
        build_sketch(probe[unequal]) ^ build_sketch(other[unequal])
    ).astype(np.int64)
    similarity[unequal] = 0
    unequal = unequal[
        (2 * search.width - hamming) / (2 * search.width + hamming)
        >= search.min_similarity
    ]
    union_size = count_distinct(np.hstack([probe[unequal], other[unequal]]))
    similarity[unequal] = (
        count_distinct(probe[unequal]) + count_distinct(other[unequal]) - union_size
    ) / union_size

    near_duplicates = unequal[similarity[unequal] >= search.min_similarity]
    for n_unshared, shingles in ((n_leading, probe), (n_trailing, probe[:, ::-1])):
        to_trim = near_duplicates
        while len(to_trim):
            to_trim = to_trim[
                (other[to_trim] != shingles[to_trim, n_unshared[to_trim], None]).all(
                    axis=1
                )
            ]
            n_unshared[to_trim] += 1
    return similarity, n_leading, n_trailing


def content_hashes(passages: np.ndarray) -> np.ndarray:
    """Return an order-sensitive hash of each row of shingles."""
    return (
        mix64(
            passages + np.arange(passages.shape[1], dtype=np.uint64) * GOLDEN_RATIO_64
        )
        .sum(axis=1)
        .view(np.int64)
    )


def _build_passage_spans(
    texts: DataFrame,
    candidates: DataFrame,
    known_matches: DataFrame,
    search: PassageSearchConfig,
) -> DataFrame:
    """Build spans of consecutive passages, with their ``shingles`` and an ``is_known`` mask of known duplicate words."""

    def split_into_spans(batch: pa.RecordBatch) -> Iterator[Columns]:
        shingles = search.shingles(batch["text"])
        word_bounds = shingles.bounds + np.arange(len(batch) + 1) * (
            search.shingle_words - 1
        )
        starts = np.flatnonzero(
            _coverage_mask(batch["wanted"], shingles.bounds)
            & ~_coverage_mask(batch["equal"], shingles.bounds)
        )
        row = shingles.text_of(starts)
        position = starts - shingles.bounds[row]
        span_offsets = np.flatnonzero(
            (np.diff(starts, prepend=-2) > 1) | (position % PASSAGES_PER_SPAN == 0)
        )
        row, position, n_extra = (
            row[span_offsets],
            position[span_offsets],
            np.diff(span_offsets, append=len(starts)) - 1,
        )
        hashes = shingles.hashes[
            ranges(starts[span_offsets], n_extra + search.width)[1]
        ].view(np.int64)
        _, word_indices = ranges(
            word_bounds[row] + position, n_extra + search.min_words
        )
        yield {
            **{name: batch[name].take(row) for name in DOCUMENT_KEY},
            "start_word": position,
            "shingles": pa.ListArray.from_arrays(
                lengths_to_offsets(n_extra + search.width), hashes
            ),
            "is_known": pack_binary(
                _coverage_mask(batch["known"], word_bounds)[word_indices],
                lengths_to_offsets(n_extra + search.min_words),
            ),
        }

    n_words_sql = "end_word - start_word"
    known_spans = known_matches.selectExpr(
        *DOCUMENT_KEY,
        f"struct(start_word, {n_words_sql} AS n_words) AS known",
        f"IF(is_verbatim, struct(start_word, {n_words_sql} - {search.min_words - 1} AS n_passages), NULL) AS equal",
    )
    doc_spans = materialize(
        candidates.selectExpr(*DOCUMENT_KEY, "struct(first, n_passages) AS wanted")
        .unionByName(known_spans, allowMissingColumns=True)
        .groupBy(DOCUMENT_KEY)
        .agg(
            *(
                expr(f"collect_list({name}) AS {name}")
                for name in ("wanted", "known", "equal")
            )
        )
        .filter("size(wanted) > 0")
    )
    candidate_docs = LookupTable(doc_spans.select(DOCUMENT_KEY)).join_to(
        texts, DOCUMENT_KEY, "left_semi", spread_by=DOCUMENT_KEY
    )
    schema = "doc_id BIGINT, variant INT, start_word BIGINT, shingles ARRAY<BIGINT>, is_known BINARY"
    passage_spans = materialize(
        map_slices(
            candidate_docs.join(doc_spans.hint("merge"), DOCUMENT_KEY).dropDuplicates(
                DOCUMENT_KEY
            ),
            split_into_spans,
            schema,
        )
    )
    release(doc_spans)
    return passage_spans


def _coverage_mask(spans: pa.Array, bounds: np.ndarray) -> np.ndarray:
    """Return a mask over the flattened rows, marking positions covered by one of their row's (start, length) spans."""
    start, length = (np.asarray(field) for field in spans.flatten().flatten())
    start = start + np.repeat(bounds[:-1], spans.value_lengths())
    start_counts, end_counts = (
        np.bincount(offsets, minlength=bounds[-1] + 1)
        for offsets in (start, start + length)
    )
    return np.cumsum(start_counts - end_counts) > 0


def _split_windows(stretches: DataFrame, search: PassageSearchConfig) -> DataFrame:
    """Build ``WINDOWS_SCHEMA`` rows with the additional hash functions, keeping those with enough overlap to match."""
    shingle_positions = stretches.selectExpr(
        *SPAN_KEY, "posexplode(shingles) AS (place, shingle)"
    )
    shared_shingles = materialize(
        shingle_positions.groupBy("shingle")
        .agg(
            expr("count(*) AS n"),
            expr("min(doc_id) AS first_id"),
            expr("max(doc_id) AS last_id"),
        )
        .filter("first_id < last_id")
        .drop("last_id")
    )
    counts = (
        LookupTable(shared_shingles)
        .join_to(shingle_positions, ["shingle"], spread_by=SPAN_KEY)
        .groupBy(SPAN_KEY)
        .agg(
            expr(
                "collect_list(struct(place, n, first_id < doc_id AS is_earlier)) AS counts"
            )
        )
    )
    with_counts = stretches.join(counts.hint("merge"), SPAN_KEY)
    windows = materialize(
        map_slices(
            with_counts,
            lambda batch: _sign(batch, search),
            WINDOWS_SCHEMA,
            "is_known",
            SLICE_WORDS,
        )
    )
    release(shared_shingles)
    return windows


def _sign(batch: pa.RecordBatch, search: PassageSearchConfig) -> Iterator[Columns]:
    hashes = batch["shingles"].flatten().to_numpy().view(np.uint64)
    bounds = lengths_to_offsets(batch["shingles"].value_lengths().to_numpy())
    position, *shingle_stats = (
        np.asarray(field) for field in batch["counts"].flatten().flatten()
    )
    counts, is_earlier = stats_by_position = np.zeros((2, len(hashes)), np.int64)
    stats_by_position[
        :, position + np.repeat(bounds[:-1], batch["counts"].value_lengths())
    ] = shingle_stats

    # The low bits of a shingle's code flag whether it occurs in another document (bit 1) and in an earlier one (bit 0).
    shingle_codes = (
        4 * np.unique(hashes, return_inverse=True)[1] + 2 * (counts > 0) + is_earlier
    ).astype(np.int32)
    row, start = ranges(bounds[:-1], np.diff(bounds) - search.width + 1)
    sorted_codes = np.sort(sliding_window_view(shingle_codes, search.width)[start])
    is_first = np.diff(sorted_codes, prepend=np.int32(-1)) > 0
    size, n_shared, n_seen = is_first.sum(axis=1), *(
        (is_first & (sorted_codes & bit > 0)).sum(axis=1) for bit in (2, 1)
    )
    can_match = n_shared / size >= search.min_similarity
    is_probe = (n_seen / size >= search.min_similarity) & _may_extend_coverage(
        batch, is_earlier, row, start, search
    )

    shared_hashes = np.where(counts > 0, hashes, 0)
    content_hash = np.zeros(len(start), np.int64)
    content_hash[can_match] = content_hashes(
        sliding_window_view(shared_hashes, search.width)[start[can_match]]
    )
    content_hash = mix64((content_hash + size).view(np.uint64)).view(np.int64)
    tokens = HashSequences(shared_hashes, bounds, counts)
    frequencies = np.where(counts > 0, counts, np.inf)
    for signatures, windows in band_signatures(
        tokens, search.width, *search.further_bands, frequencies
    ):
        window_offsets = np.searchsorted(start, windows.first)
        columns = {
            "signature": signatures,
            "content": np.add.reduceat(content_hash, window_offsets)
            + windows.pivot
            - windows.first,
            **{name: batch[name].to_numpy()[row[window_offsets]] for name in SPAN_KEY},
            "first": windows.first - bounds[row[window_offsets]],
            "n_passages": windows.last - windows.first + 1,
            "pivot": windows.pivot - windows.first,
            "size": np.minimum.reduceat(size, window_offsets),
            "n_shared": np.maximum.reduceat(n_shared * can_match, window_offsets),
            "n_wanted": np.maximum.reduceat(n_seen * is_probe, window_offsets),
        }
        yield {
            name: values[columns["n_shared"] > 0] for name, values in columns.items()
        }


def _may_extend_coverage(
    batch: pa.RecordBatch,
    is_earlier: np.ndarray,
    row: np.ndarray,
    start: np.ndarray,
    search: PassageSearchConfig,
) -> np.ndarray:
    """Flag passages with a word not yet marked as a duplicate between their first and last previously seen shingles."""
    is_known, _ = unpack_binary(batch["is_known"], bool)
    seen = sliding_window_view(is_earlier > 0, search.width)[start]
    first_word = start + row * (search.shingle_words - 1)
    cumulative_uncovered = lengths_to_offsets(~is_known)
    end = first_word + search.min_words - seen[:, ::-1].argmax(axis=1)
    return (
        cumulative_uncovered[end]
        > cumulative_uncovered[first_word + seen.argmax(axis=1)]
    )


def _verify_pairs(
    pairs: pa.RecordBatch, search: PassageSearchConfig
) -> Iterator[Columns]:
    """Yield the word span each probe shares with its source, as offsets from the start of the probe window."""
    (probe, probe_bounds), (source, source_bounds) = (
        (
            pairs[name].flatten().to_numpy().astype(np.uint32),
            lengths_to_offsets(pairs[name].value_lengths().to_numpy()),
        )
        for name in ("shingles", "source_shingles")
    )
    pair, offset = ranges(
        np.zeros(len(pairs), np.int64), np.diff(probe_bounds) - search.width + 1
    )
    source_offset = np.clip(
        offset + pairs["shift"].to_numpy()[pair],
        0,
        np.diff(source_bounds)[pair] - search.width,
    )
    similarity, n_leading, n_trailing = jaccard_similarities(
        sliding_window_view(probe, search.width)[probe_bounds[pair] + offset],
        sliding_window_view(source, search.width)[source_bounds[pair] + source_offset],
        search,
    )
    # All matches for a pair contain its pivot, so they merge into one contiguous span.
    if len(matches := np.flatnonzero(similarity >= search.min_similarity)):
        matched_pairs, group_offsets = np.unique(pair[matches], return_index=True)
        yield {
            **{
                name: pairs[name].take(matched_pairs)
                for name in [*CONTENT_KEY, "source_doc_id"]
            },
            "start": np.minimum.reduceat((offset + n_leading)[matches], group_offsets),
            "end": np.maximum.reduceat(
                (offset + search.min_words - n_trailing)[matches], group_offsets
            ),
            "similarity": np.maximum.reduceat(similarity[matches], group_offsets),
        }
