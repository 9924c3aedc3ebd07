"""Remove passages that are exact or near duplicates of a passage in an earlier document.

1. Among documents with identical text, only the first is searched. Compact windows assign each of its passages of
   ``min_words`` words one signature per MinHash band.
2. Each window is linked to the earliest and the latest preceding window with the same signature. This caps it at two
   links regardless of bucket size: one to the passage's origin and one that tracks edits across successive copies.
3. Each passage in a linked window is verified against its source passages by exact Jaccard similarity of shingles.
   Only fixed-size tiles of the two texts are shuffled, so long or frequently quoted documents do not cause skew.
4. Passages that do not exactly match their earliest source are regrouped by a hash of their full content.
5. Buckets too large for the links to cover every pair are split by additional MinHash bands, and all passages that
   still collide are joined.

Exact duplicates are never missed. A near duplicate is found if it shares a signature with its source. With the
defaults, recall is 98% for an isolated passage at the threshold, about 96% if its bucket has to be split, and higher
for longer or more similar passages.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from numpy.lib.stride_tricks import sliding_window_view
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import expr

from emberwatch.llm.batches import (
    Columns,
    lengths_to_offsets,
    map_slices,
    pack_binary,
    ranges,
    unpack_binary,
)
from emberwatch.llm.corpus import (
    DOC_ID,
    TEXT,
    WORDS,
    let,
    materialize,
    pack_row,
    replace_text,
)
from emberwatch.llm.passage_join import (
    DOCUMENT_KEY,
    content_hashes,
    find_additional_matches,
    jaccard_similarities,
)
from emberwatch.llm.shared_windows import find_shared_windows
from emberwatch.llm.words import (
    PUNCTUATION_ATTACHED,
    HashSequences,
    hash_words,
    hash_shingles,
)
from emberwatch.operators.joins import LookupTable
from emberwatch.operators.timeline import MergeableAggregate, with_preceding_totals
from emberwatch.workspace import release, stage

TILE_KEY = [*DOCUMENT_KEY, "tile"]
SOURCE_TILE_KEY = [f"source_{name}" for name in TILE_KEY]
OCCURRENCE_STRUCT = "struct(doc_id, variant, pivot)"
# Up to this many occurrences of a signature, the earliest and latest links cover every pair.
FULLY_LINKED_OCCURRENCES = 3

# Tuning parameters: these affect the execution plan, never the results.
MAX_OCCURRENCES_PER_TASK = 1024
TILE_SHINGLES = 256
COMPARISON_SLICE_BYTES = 2**17


@dataclass(frozen=True)
class PassageSearchConfig:
    """Passages of ``min_words`` words match if their shingle sets reach a Jaccard similarity of ``min_similarity``.

    ``further_bands`` is the count and size of the additional bands used to split large signature buckets.
    """

    min_words: int = 50
    shingle_words: int = 5
    min_similarity: float = 0.8
    n_bands: int = 4
    band_size: int = 2
    further_bands: tuple[int, int] = (10, 5)

    def __post_init__(self) -> None:
        sizes = (
            self.shingle_words,
            self.width,
            self.n_bands,
            self.band_size,
            *self.further_bands,
        )
        if min(sizes) < 1 or not 0 < self.min_similarity <= 1:
            raise ValueError(
                f"A passage needs a shingle, a hash function and a similarity above 0, up to 1: {self}"
            )

    @property
    def width(self) -> int:
        """Number of shingles in a passage."""
        return self.min_words - self.shingle_words + 1

    def shingles(self, texts: pa.Array) -> HashSequences:
        return hash_shingles(
            hash_words(texts, PUNCTUATION_ATTACHED), self.shingle_words
        )

    def tile_start(self, tile: np.ndarray) -> np.ndarray:
        """Return each tile's start offset. Tiles are padded on both sides to cover every passage with a pivot in them."""
        return np.maximum(tile * TILE_SHINGLES - self.width + 1, 0)


def find_repeated_passages(
    docs: DataFrame, config: PassageSearchConfig = PassageSearchConfig()
) -> DataFrame:
    """Return the passages each row duplicates from documents with smaller ids, and its text with them removed.

    Columns: ``doc_id``; ``n_passages``; ``n_removed_words``; ``source_doc_ids``; ``passages``, each with ``start_word``
    and ``end_word`` (zero-based, end exclusive), its earliest ``source_doc_id`` and its highest ``similarity``; and
    ``text``. Words are whitespace-delimited and case-insensitive. Matches are trimmed to the shingles both sides
    share, merged if overlapping or adjacent, and reported if they still span at least ``min_words`` words.

    The first document containing a passage keeps it. Null and short texts are unchanged. Rows with a null id are
    neither deduplicated nor used as sources, and rows with the same id are not duplicates of each other. Texts are
    never truncated, and empty input returns an empty DataFrame.
    """
    return _with_passages(docs, expr(DOC_ID), config).selectExpr(
        "row AS doc_id",
        "bigint(size(passages)) AS n_passages",
        "aggregate(passages, 0L, (total, one) -> total + one.end_word - one.start_word) AS n_removed_words",
        "sort_array(array_distinct(passages.source_doc_id)) AS source_doc_ids",
        "passages",
        f"IF(has_text, coalesce({_text_without_passages()}, text), NULL) AS text",
    )


def remove_repeated_passages(
    docs: DataFrame, config: PassageSearchConfig = PassageSearchConfig()
) -> DataFrame:
    """Return all rows and columns with the text from ``find_repeated_passages``, updating ``n_chars`` if present."""
    return replace_text(
        _with_passages(docs, pack_row(), config), expr(_text_without_passages())
    )


def _with_passages(
    docs: DataFrame, passthrough_col: Column, config: PassageSearchConfig
) -> DataFrame:
    rows = docs.select(
        passthrough_col.alias("row"),
        *map(expr, [DOC_ID, TEXT, "text IS NOT NULL AS has_text"]),
    )
    rows = _with_original_id(
        rows.selectExpr("*", "hash(text) AS variant", "xxhash64(text) AS content")
    )
    texts = rows.filter("doc_id <= coalesce(original, doc_id)").select(
        *DOCUMENT_KEY, "text"
    )
    candidates, partially_linked = _generate_candidates(texts, config)
    comparisons = _compare_candidates(candidates, texts, config)
    matches = _resolve_matches(comparisons)
    release(candidates, comparisons)
    additional_matches = find_additional_matches(
        texts,
        partially_linked,
        matches.selectExpr("*", "similarity = 1 AS is_verbatim"),
        config,
    )
    passages = LookupTable(
        materialize(
            _aggregate_passages(
                matches.unionByName(additional_matches), config.min_words
            )
        )
    )
    release(partially_linked, matches, additional_matches)

    full_text_passage = "struct(0L AS start_word, n_words AS end_word, original AS source_doc_id, 1D AS similarity)"
    duplicate_doc_passages = let(
        "n_words",
        f"bigint(size({WORDS}))",
        f"IF(n_words >= {config.min_words}, array({full_text_passage}), NULL)",
    )
    joined = passages.join_to(rows, DOCUMENT_KEY, "left", spread_by=DOCUMENT_KEY)
    return joined.withColumn(
        "passages",
        expr(
            f"coalesce(IF(doc_id > original, {duplicate_doc_passages}, passages), array())"
        ),
    )


def _with_original_id(rows: DataFrame) -> DataFrame:
    """Add ``original``, the smallest id with identical text, for texts shared by multiple ids."""
    text_key = ["content", "variant"]
    id_ranges = rows.groupBy(text_key).agg(
        expr("min(doc_id) AS original"), expr("max(doc_id) AS last_id")
    )
    originals = LookupTable(
        stage(id_ranges.filter("original < last_id").drop("last_id"))
    )
    joined = originals.join_to(rows, text_key, "left", spread_by=["doc_id"])
    # The result is read three times; avoid shuffling the texts on each read.
    return joined if originals.is_small else materialize(joined)


def _generate_candidates(
    texts: DataFrame, config: PassageSearchConfig
) -> tuple[DataFrame, DataFrame]:
    """Return candidate tile pairs with the ``links`` between their windows.

    Each link is a mixed-radix integer encoding the window's extent, both pivots' offsets within their tiles, and a
    flag for the main link, which points to the signature's earliest occurrence in the first band. The second
    DataFrame holds the windows of signatures whose occurrences are not all linked pairwise.
    """
    windows, signature_counts = find_shared_windows(texts, config)
    packed_pivots = (
        f"pivot % {TILE_SHINGLES} * {TILE_SHINGLES} + source.pivot % {TILE_SHINGLES}"
    )
    candidates = materialize(
        _with_prior_occurrences(windows, signature_counts)
        .selectExpr(
            "*",
            "stack(2, earliest, signature % 2 = 0, nullif(latest, earliest), false) AS (source, is_main)",
        )
        .filter(f"doc_id > source.doc_id OR is_main AND {OCCURRENCE_STRUCT} != source")
        .selectExpr(
            *DOCUMENT_KEY,
            f"pivot DIV {TILE_SHINGLES} AS tile",
            *(f"source.{name} AS source_{name}" for name in DOCUMENT_KEY),
            f"source.pivot DIV {TILE_SHINGLES} AS source_tile",
            f"(extent * {TILE_SHINGLES**2} + {packed_pivots}) * 2 + int(is_main) AS link",
        )
        # A tile pair has a bounded number of links spread across all tasks, so map-side aggregation would not help.
        .repartition(*TILE_KEY, *SOURCE_TILE_KEY)
        .groupBy(*TILE_KEY, *SOURCE_TILE_KEY)
        .agg(expr("collect_set(link) AS links"))
    )
    span_exprs = (
        f"pivot - extent DIV {config.width} AS first",
        f"extent % {config.width} + 1 AS n_passages",
    )
    frequent_signatures = LookupTable(
        signature_counts.filter(f"n > {FULLY_LINKED_OCCURRENCES}").select("signature")
    )
    frequent_windows = frequent_signatures.join_to(
        windows, ["signature"], "left_semi", spread_by=[*DOCUMENT_KEY, "pivot"]
    )
    partially_linked = materialize(
        frequent_windows.selectExpr(*DOCUMENT_KEY, *span_exprs)
    )
    release(windows, signature_counts)
    return candidates, partially_linked


def _with_prior_occurrences(
    windows: DataFrame, signature_counts: DataFrame
) -> DataFrame:
    """Add the ``earliest`` and ``latest`` preceding occurrences of each window's signature.

    ``signature_counts`` holds the counts of shared signatures. Skewed ones are sorted in slices, never in one task.
    """
    hot_signatures = LookupTable(
        signature_counts.filter(f"n > {MAX_OCCURRENCES_PER_TASK}").select("signature")
    )
    order_cols = [*DOCUMENT_KEY, "pivot"]
    unskewed, skewed = (
        hot_signatures.join_to(windows, ["signature"], how, spread_by=order_cols)
        for how in ("left_anti", "left_semi")
    )

    over_preceding = f"""OVER (PARTITION BY signature ORDER BY {", ".join(order_cols)}
                       ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)"""
    linked = unskewed.selectExpr(
        "*",
        f"first({OCCURRENCE_STRUCT}) {over_preceding} AS earliest",
        f"last({OCCURRENCE_STRUCT}) {over_preceding} AS latest",
    )
    if hot_signatures.is_empty:
        return linked
    aggregates = {
        "earliest": MergeableAggregate("min", OCCURRENCE_STRUCT),
        "latest": MergeableAggregate("max", OCCURRENCE_STRUCT),
    }
    return linked.unionByName(
        with_preceding_totals(
            materialize(skewed.distinct()),
            ["signature"],
            [*order_cols, "extent"],
            aggregates,
        )
    )


def _compare_candidates(
    candidates: DataFrame, texts: DataFrame, config: PassageSearchConfig
) -> DataFrame:
    """Return verified spans, plus passages whose main link is not an exact match, keyed by ``content`` hash."""
    explode_tile_keys = f"inline(array(struct({', '.join(TILE_KEY)}), struct({', '.join(f'source_{name} AS {name}' for name in TILE_KEY)})))"
    required_tiles = LookupTable(
        stage(
            candidates.selectExpr(explode_tile_keys)
            .groupBy(DOCUMENT_KEY)
            .agg(expr("collect_set(tile) AS tiles"))
        )
    )

    def extract_tiles(batch: pa.RecordBatch) -> Iterator[Columns]:
        shingles = config.shingles(batch["text"])
        tile = batch["tiles"].flatten().to_numpy()
        row_idx = np.repeat(np.arange(len(batch)), batch["tiles"].value_lengths())
        start = config.tile_start(tile)
        end = np.minimum(
            (tile + 1) * TILE_SHINGLES + config.width - 1,
            np.diff(shingles.bounds)[row_idx],
        )
        lengths = np.maximum(end - start, 0)
        _, positions = ranges(shingles.bounds[row_idx] + start, lengths)
        # Each comparison involves about a hundred shingles, so 32-bit hashes are enough to distinguish them.
        packed_shingles = pack_binary(
            shingles.hashes[positions].astype(np.uint32), lengths_to_offsets(lengths)
        )
        yield {
            **{name: batch[name].take(row_idx) for name in DOCUMENT_KEY},
            "tile": tile,
            "shingles": packed_shingles,
        }

    candidate_docs = required_tiles.join_to(
        texts, DOCUMENT_KEY, spread_by=DOCUMENT_KEY
    ).dropDuplicates(DOCUMENT_KEY)
    tiles = materialize(
        map_slices(
            candidate_docs,
            extract_tiles,
            "doc_id BIGINT, variant INT, tile BIGINT, shingles BINARY",
        )
    )
    pairs = candidates.join(
        tiles.toDF(*SOURCE_TILE_KEY, "source_shingles"), SOURCE_TILE_KEY
    ).join(tiles, TILE_KEY)
    schema = """doc_id BIGINT, variant INT, start_word BIGINT, end_word BIGINT, source_doc_id BIGINT,
        similarity DOUBLE, content BIGINT"""
    verified = map_slices(
        pairs,
        lambda batch: _verify_pairs(batch, config),
        schema,
        "shingles",
        COMPARISON_SLICE_BYTES,
    )
    comparisons = materialize(verified)
    release(tiles)
    return comparisons


def _verify_pairs(
    pairs: pa.RecordBatch, config: PassageSearchConfig
) -> Iterator[Columns]:
    target_shingles, target_bounds = unpack_binary(pairs["shingles"], np.uint32)
    source_shingles, source_bounds = unpack_binary(pairs["source_shingles"], np.uint32)
    # Base offsets that convert document positions to indices into the flattened arrays.
    target_base = target_bounds[:-1] - config.tile_start(pairs["tile"].to_numpy())
    source_base = source_bounds[:-1] - config.tile_start(
        pairs["source_tile"].to_numpy()
    )

    pair_idx, start, shift, main_idx = _expand_links(pairs, config.width)
    source_pos = np.clip(
        source_base[pair_idx] + start + shift,
        source_bounds[pair_idx],
        source_bounds[pair_idx + 1] - config.width,
    )
    comparison_keys, inverse_idx = np.unique(
        (target_base[pair_idx] + start) * len(source_shingles) + source_pos,
        return_inverse=True,
    )
    target_pos, source_pos = np.divmod(comparison_keys, len(source_shingles))
    passages = sliding_window_view(target_shingles, config.width)[target_pos]
    similarity, left_trim, right_trim = jaccard_similarities(
        passages, sliding_window_view(source_shingles, config.width)[source_pos], config
    )

    def build_columns(
        starts: np.ndarray, ends: np.ndarray, **extra_cols: np.ndarray
    ) -> Columns:
        row_idx = np.searchsorted(target_bounds, starts, "right") - 1
        span_cols = {
            "start_word": starts - target_base[row_idx],
            "end_word": ends - target_base[row_idx] + config.shingle_words - 1,
        }
        return {
            **{
                name: pairs[name].take(row_idx)
                for name in [*DOCUMENT_KEY, "source_doc_id"]
            },
            **span_cols,
            **extra_cols,
        }

    # Merge exact matches only at consecutive positions, so every passage in a merged run has an exact match.
    if len(exact_pos := _deduplicate_sorted(target_pos[similarity == 1])):
        run_starts = np.flatnonzero(
            (np.diff(exact_pos, prepend=-2) > 1) | np.isin(exact_pos, target_bounds)
        )
        ends = np.maximum.reduceat(exact_pos, run_starts) + config.width
        yield build_columns(
            exact_pos[run_starts],
            ends,
            similarity=np.ones(len(run_starts)),
            content=pa.nulls(len(run_starts)),
        )

    is_near_match = (similarity >= config.min_similarity) & (similarity < 1)
    if is_near_match.any():
        match_idx = np.flatnonzero(is_near_match)[
            np.argsort((target_pos + left_trim)[is_near_match])
        ]
        starts, ends = (target_pos + left_trim)[match_idx], np.maximum.accumulate(
            (target_pos + config.width - right_trim)[match_idx]
        )
        run_starts = np.flatnonzero(np.append(True, starts[1:] >= ends[:-1]))
        max_similarity = np.maximum.reduceat(similarity[match_idx], run_starts)
        yield build_columns(
            starts[run_starts],
            np.maximum.reduceat(ends, run_starts),
            similarity=max_similarity,
            content=pa.nulls(len(run_starts)),
        )

    # Include near matches: one may be too short to report after trimming, yet exactly duplicate another passage.
    unmatched_idx = np.flatnonzero(
        (np.bincount(inverse_idx[main_idx], minlength=len(target_pos)) > 0)
        & (similarity < 1)
    )
    hashes = content_hashes(passages[unmatched_idx])
    yield build_columns(
        target_pos[unmatched_idx],
        target_pos[unmatched_idx] + config.width,
        similarity=np.ones(len(unmatched_idx)),
        content=hashes,
    )


def _expand_links(pairs: pa.RecordBatch, width: int) -> tuple[np.ndarray, ...]:
    """Return each linked passage's tile pair index, start and shift to its source, plus the main-link passage indices.

    Most links are duplicated across bands, so links with the same shift are merged before being expanded.
    """
    links = pairs["links"]
    link_dims = (width, width, TILE_SHINGLES, TILE_SHINGLES, 2)
    pivot_distance, n_extra_passages, pivot_offset, source_pivot_offset, is_main = (
        np.unravel_index(links.flatten().to_numpy(), link_dims)
    )
    pair_idx = np.repeat(np.arange(len(pairs)), links.value_lengths())
    pivot = pairs["tile"].to_numpy()[pair_idx] * TILE_SHINGLES + pivot_offset
    shift = (
        pairs["source_tile"].to_numpy()[pair_idx] * TILE_SHINGLES
        + source_pivot_offset
        - pivot
    )

    # Map all windows onto a single axis, with a disjoint range for each (tile pair, shift).
    global_start = (
        (pair_idx * 2 * TILE_SHINGLES + source_pivot_offset - pivot_offset)
        * (TILE_SHINGLES + width)
        + pivot_offset
        - pivot_distance
    )
    windows = np.stack(
        [
            global_start,
            n_extra_passages + 1,
            pair_idx,
            pivot - pivot_distance,
            shift,
            is_main,
        ]
    )
    global_start, size, pair_idx, window_start, shift, is_main = windows.take(
        np.argsort(global_start), axis=1
    )
    prev_max_end = np.append(
        global_start[:1], np.maximum.accumulate(global_start + size)[:-1]
    )
    overlap = np.maximum(prev_max_end - global_start, 0)
    n_new = np.maximum(size - overlap, 0)
    window_idx, start = ranges(window_start + overlap, n_new)
    _, main_idx = ranges(lengths_to_offsets(n_new)[:-1] - overlap, size * is_main)
    return pair_idx[window_idx], start, shift[window_idx], main_idx


def _deduplicate_sorted(sorted_values: np.ndarray) -> np.ndarray:
    return sorted_values[np.diff(sorted_values, prepend=-1) > 0]


def _resolve_matches(comparisons: DataFrame) -> DataFrame:
    """Return verified spans, plus unmatched passages that exactly duplicate an earlier unmatched passage.

    Identical passages share a main link, so either they all match through it or they are all grouped here.
    """
    unmatched = comparisons.filter("content IS NOT NULL").drop("source_doc_id")
    id_ranges = unmatched.groupBy("content").agg(
        expr("min(doc_id) AS source_doc_id"), expr("max(doc_id) AS last_id")
    )
    sources = LookupTable(
        materialize(id_ranges.filter("source_doc_id < last_id").drop("last_id"))
    )
    combined = comparisons.filter("content IS NULL").unionByName(
        sources.join_to(unmatched, ["content"], spread_by=DOCUMENT_KEY)
    )
    matches = materialize(combined.filter("source_doc_id < doc_id").drop("content"))
    release(sources.table)
    return matches


def _merge_overlapping_matches(matches: DataFrame) -> DataFrame:
    """Merge overlapping or adjacent matches within each document."""
    window_spec = (
        f"PARTITION BY {', '.join(DOCUMENT_KEY)} ORDER BY start_word, end_word"
    )
    prev_max_end = f"max(end_word) OVER ({window_spec} ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)"
    passage_struct = """struct(min(start_word) AS start_word, max(end_word) AS end_word,
        min(source_doc_id) AS source_doc_id, max(similarity) AS similarity)"""
    return (
        matches.selectExpr("*", f"start_word > {prev_max_end} AS opens")
        .selectExpr("*", f"count_if(opens) OVER ({window_spec}) AS number")
        .groupBy(*DOCUMENT_KEY, "number")
        .agg(expr(f"{passage_struct} AS passage"))
        .select(*DOCUMENT_KEY, "passage.*")
    )


def _aggregate_passages(matches: DataFrame, min_words: int) -> DataFrame:
    """Collect each document's merged matches of at least ``min_words`` words into a sorted ``passages`` array."""
    return (
        _merge_overlapping_matches(matches)
        .filter(f"end_word - start_word >= {min_words}")
        .groupBy(DOCUMENT_KEY)
        .agg(
            expr(
                "sort_array(collect_list(struct(start_word, end_word, source_doc_id, similarity))) AS passages"
            )
        )
    )


def _text_without_passages() -> str:
    """Build SQL that removes ``passages`` and their trailing whitespace from ``text``; null if there are none."""
    retained_segments = """zip_with(array_prepend(passages.end_word, 0L), array_append(passages.start_word, bigint(size(words))),
        (start, end) -> concat_ws('', slice(words, int(start + 1), int(end - start))))"""
    words_with_whitespace = r"regexp_extract_all(text, '\\s*+\\S++\\s*+', 0)"
    return f"""IF(size(passages) > 0, {let("words", words_with_whitespace, f"concat_ws('', {retained_segments})")}, NULL)"""
