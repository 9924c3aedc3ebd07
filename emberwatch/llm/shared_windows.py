"""Find the compact windows whose signature occurs in multiple texts.

Most signatures occur once, so windows are stored and counted as packed arrays, and only those that pass a Bloom filter
of the shared signatures are expanded into rows. Each slice of texts is pre-aggregated before the shuffle, so a
signature that occurs in most documents is shuffled only once per slice.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import TYPE_CHECKING, NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from emberwatch.llm.batches import (
    Columns,
    lengths_to_offsets,
    map_slices,
    pack_binary,
    share,
    unpack_binary,
)
from emberwatch.llm.compact_windows import band_signatures
from emberwatch.llm.corpus import materialize
from emberwatch.llm.hash_filter import BloomFilter
from emberwatch.llm.passage_join import DOCUMENT_KEY
from emberwatch.workspace import release

if TYPE_CHECKING:
    from emberwatch.llm.passages import PassageSearchConfig

# ``extent`` packs two values: ``width`` * (shingles from the first passage to the pivot) + (passages after the first).
WINDOWS_SCHEMA = (
    "signature BIGINT, doc_id BIGINT, variant INT, pivot BIGINT, extent BIGINT"
)
PACKED_COUNT_DTYPES = {"signature": np.int64, "n": np.int32, "is_shared": bool}

# These sizes affect only the execution plan, never the results.
SIGNATURE_SLICE_BYTES = 2**21
COUNTING_SLICE_BYTES = 2**22
WINDOWS_PER_BUCKET = 2**18
MAX_FILTER_BYTES = 64 * 2**20


class SignatureCounts(NamedTuple):
    """Signatures, their window counts, and whether each occurs in multiple texts."""

    signature: np.ndarray
    n: np.ndarray
    is_shared: np.ndarray

    def merged(self, source_ids: np.ndarray) -> SignatureCounts:
        """Aggregate to one entry per signature, sorted. Different ``source_ids`` indicate different texts."""
        order = np.argsort(self.signature)
        signature, n, is_shared, source_ids = (
            values[order] for values in (*self, source_ids)
        )
        is_duplicate = np.diff(signature, prepend=~signature[:1]) == 0
        is_shared |= is_duplicate & (source_ids != np.roll(source_ids, 1))
        starts = np.flatnonzero(~is_duplicate)
        return SignatureCounts(
            signature[starts],
            np.add.reduceat(n, starts),
            np.logical_or.reduceat(is_shared, starts),
        )


def find_shared_windows(
    texts: DataFrame, config: PassageSearchConfig
) -> tuple[DataFrame, DataFrame]:
    """Return the windows with a shared signature, and each shared ``signature`` with its window count ``n``.

    The windows follow ``WINDOWS_SCHEMA`` and may include a few Bloom filter false positives.
    """
    extent_type = np.min_scalar_type(config.width**2)

    def compute_signatures(batch: pa.RecordBatch) -> Iterator[Columns]:
        shingles = config.shingles(batch["text"])
        for signatures, windows in band_signatures(
            shingles, config.width, config.n_bands, config.band_size
        ):
            offsets = np.searchsorted(windows.first, shingles.bounds)
            extents = (
                (windows.pivot - windows.first) * config.width
                + windows.last
                - windows.first
            )
            yield {
                **{name: batch[name] for name in DOCUMENT_KEY},
                "n_windows": np.diff(offsets),
                "signatures": pack_binary(signatures, offsets),
                "extents": pack_binary(extents.astype(extent_type), offsets),
            }

    def filter_windows(batch: pa.RecordBatch) -> Iterator[Columns]:
        signatures, offsets = unpack_binary(batch["signatures"], np.int64)
        extents = unpack_binary(batch["extents"], extent_type)[0].astype(np.int64)
        candidates = np.flatnonzero(bloom_broadcast.value.may_hold(signatures))
        row_indices = np.searchsorted(offsets, candidates, "right") - 1
        # A text's windows are contiguous, so their start positions can be derived from their sizes.
        starts = lengths_to_offsets(extents % config.width + 1)
        yield {
            "signature": signatures[candidates],
            **{name: batch[name].take(row_indices) for name in DOCUMENT_KEY},
            "pivot": starts[candidates]
            - starts[offsets[row_indices]]
            + extents[candidates] // config.width,
            "extent": extents[candidates],
        }

    schema = "doc_id BIGINT, variant INT, n_windows BIGINT, signatures BINARY, extents BINARY"
    packed = materialize(
        map_slices(texts, compute_signatures, schema, slice_bytes=SIGNATURE_SLICE_BYTES)
    )
    counts = _find_shared_signatures(packed)
    bloom_broadcast = share(
        texts.sparkSession, BloomFilter.of(counts, "signature", MAX_FILTER_BYTES)
    )
    windows = materialize(
        map_slices(packed, filter_windows, WINDOWS_SCHEMA, "signatures")
    )
    release(packed)
    bloom_broadcast.destroy()
    return windows, counts


def _find_shared_signatures(packed: DataFrame) -> DataFrame:
    """Count the windows per shared signature, bucketing by enough leading bits to keep each bucket small."""
    n_windows = packed.selectExpr("coalesce(sum(n_windows), 0)").first()[0]
    shift = 64 - max((n_windows // WINDOWS_PER_BUCKET).bit_length(), 1)

    def aggregate_slice(batch: pa.RecordBatch) -> Iterator[Columns]:
        signatures, offsets = unpack_binary(batch["signatures"], np.int64)
        row_indices = np.repeat(np.arange(len(batch)), np.diff(offsets))
        counts = SignatureCounts(
            signatures, np.ones_like(signatures), np.zeros_like(signatures, bool)
        ).merged(row_indices)
        buckets, starts = np.unique(counts.signature >> shift, return_index=True)
        bucket_offsets = np.append(starts, len(counts.signature))
        arrays = {
            name: pack_binary(getattr(counts, name).astype(dtype), bucket_offsets)
            for name, dtype in PACKED_COUNT_DTYPES.items()
        }
        yield {"bucket": buckets, **arrays}

    def aggregate_bucket(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = SignatureCounts(
            np.empty(0, np.int64), np.empty(0, np.int64), np.empty(0, bool)
        )
        for batch in batches:
            batch_counts = (
                unpack_binary(batch[name], dtype)[0]
                for name, dtype in PACKED_COUNT_DTYPES.items()
            )
            combined = SignatureCounts(*map(np.append, total, batch_counts))
            total = combined.merged(np.arange(len(combined.n)))
        yield pa.record_batch(
            {
                "signature": total.signature[total.is_shared],
                "n": total.n[total.is_shared],
            }
        )

    schema = "bucket BIGINT, signature BINARY, n BINARY, is_shared BINARY"
    partial_counts = map_slices(
        packed.select("signatures"),
        aggregate_slice,
        schema,
        "signatures",
        COUNTING_SLICE_BYTES,
    )
    return materialize(
        partial_counts.groupBy("bucket").applyInArrow(
            aggregate_bucket, "signature BIGINT, n BIGINT"
        )
    )
