"""SimHash fingerprints (Charikar, 2002): a bit is set if it is set in more than half of a text's shingle hashes."""

from __future__ import annotations

from collections.abc import Collection, Iterator
from itertools import repeat

import numpy as np
import pyarrow as pa
from xxhash import xxh64_intdigest

SEED = 42


def compute_simhashes(texts: pa.Array, shingle_words: int) -> np.ndarray:
    """Compute each text's SimHash from the XXH64 hashes of its space-joined, ASCII-lowercased shingles.

    A text with fewer than ``shingle_words`` words is a single shingle. A text with no words has fingerprint zero.
    """
    fingerprints = np.zeros(len(texts), np.uint64)
    for row, text in enumerate(texts.cast(pa.large_binary())):
        if words := text.as_py().lower().split():
            shingles = zip(
                *(words[offset:] for offset in range(min(shingle_words, len(words))))
            )
            hashes = np.fromiter(
                map(xxh64_intdigest, map(b" ".join, shingles), repeat(SEED)), np.uint64
            )
            fingerprints[row] = bitwise_majority(hashes)
    return fingerprints


def bitwise_majority(hashes: np.ndarray) -> np.uint64:
    """Return a mask of the bits set in more than half of the hashes."""
    bit_counts = (
        np.unpackbits(hashes.view(np.uint8))
        .reshape(-1, 64)
        .sum(axis=0, dtype=np.uint32)
    )
    return np.packbits(bit_counts > len(hashes) // 2).view(np.uint64)[0]


def sliding_majorities(
    hashes: np.ndarray, widths: Collection[int]
) -> Iterator[tuple[int, np.ndarray]]:
    """Yield each width that fits the input, in ascending order, with the ``bitwise_majority`` of every sliding window.

    A window's 64 bit counts are stored as bit planes, where plane ``k`` holds bit ``k`` of each count. Extending all
    windows by one hash is then a ripple-carry addition that takes a few array operations, regardless of the width.
    """
    planes, scratch = [], np.empty((2, len(hashes)), np.uint64)
    for width in range(1, min(max(widths), len(hashes)) + 1):
        carry = hashes[width - 1 :]
        planes = [plane[: len(carry)] for plane in planes]
        if width.bit_length() > len(planes):
            planes.append(np.zeros_like(carry))
        for bit, plane in enumerate(planes[:-1]):
            carry_out = np.bitwise_and(plane, carry, out=scratch[bit % 2, : len(carry)])
            plane ^= carry
            carry = carry_out
        planes[-1] ^= carry
        if width in widths:
            yield width, _count_at_least_mask(planes, width // 2 + 1)


def _count_at_least_mask(planes: list[np.ndarray], min_count: int) -> np.ndarray:
    """Return a mask of the bits whose count is at least ``min_count``, comparing from its lowest set bit upwards."""
    lowest_bit = (min_count & -min_count).bit_length() - 1
    mask = planes[lowest_bit]
    result = np.empty_like(planes[0])
    for bit in range(lowest_bit + 1, len(planes)):
        mask = (np.bitwise_and if min_count >> bit & 1 else np.bitwise_or)(
            mask, planes[bit], out=result
        )
    return result if mask is result else mask.copy()
