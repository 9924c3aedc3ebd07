"""Vectorized 64-bit hashing of the words and word shingles in a batch of texts."""

from __future__ import annotations

import string
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from emberwatch.llm.batches import lengths_to_offsets, ranges, unpack_binary

# The increment and the two multipliers of the SplitMix64 generator.
GOLDEN_RATIO_64 = np.uint64(0x9E3779B97F4A7C15)
MULTIPLIERS = np.uint64(0xBF58476D1CE4E5B9), np.uint64(0x94D049BB133111EB)
LOW_BYTE_MASKS = np.array([2 ** (8 * count) - 1 for count in range(9)], np.uint64)


def _build_byte_classes(punctuation_class: int) -> np.ndarray:
    classes = np.ones(256, np.uint8)
    classes[list(string.punctuation.encode())] = punctuation_class
    classes[list(string.whitespace.encode())] = 0
    return classes


# A word is a run of bytes of the same class. Class 0 marks delimiters.
PUNCTUATION_DROPPED = _build_byte_classes(0)
PUNCTUATION_ATTACHED = _build_byte_classes(1)
PUNCTUATION_SEPARATED = _build_byte_classes(2)


class HashSequences(NamedTuple):
    """Flattened hashes for a batch of texts. The hashes of text ``i`` are ``hashes[bounds[i] : bounds[i + 1]]``."""

    hashes: np.ndarray
    bounds: np.ndarray
    n_bytes: np.ndarray

    def text_of(self, positions: np.ndarray) -> np.ndarray:
        return np.searchsorted(self.bounds, positions, "right") - 1


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finalizer, a bijection on uint64 in which every output bit depends on every input bit."""
    values = (values ^ (values >> 30)) * MULTIPLIERS[0]
    values = (values ^ (values >> 27)) * MULTIPLIERS[1]
    return values ^ (values >> 31)


def hash_words(texts: pa.Array, byte_classes: np.ndarray) -> HashSequences:
    """Hash the lowercased words of each text. Texts must not be null."""
    data, text_bounds = unpack_binary(pc.utf8_lower(texts))
    classes = byte_classes.take(data)
    is_boundary = np.empty(len(data) + 1, bool)
    is_boundary[1:-1] = classes[1:] != classes[:-1]
    is_boundary[text_bounds] = True
    boundaries = np.flatnonzero(is_boundary)
    word_runs = np.flatnonzero(classes[boundaries[:-1]])
    starts = boundaries[word_runs]
    n_bytes = boundaries[word_runs + 1] - boundaries[word_runs]

    # A word's hash is the sum of the hashes of its 8-byte blocks, each mixed with its position in the word.
    uint64_view = np.ndarray(
        len(data), "<u8", np.append(data, np.zeros(8, np.uint8)), strides=(1,)
    )
    n_blocks = (n_bytes + 7) >> 3
    word_idx, block_idx = ranges(np.zeros_like(n_blocks), n_blocks)
    blocks = (
        uint64_view[starts[word_idx] + 8 * block_idx]
        & LOW_BYTE_MASKS[np.minimum(n_bytes[word_idx] - 8 * block_idx, 8)]
    )
    prefix_sums = np.cumsum(
        mix64(blocks + (block_idx + 1).view(np.uint64) * GOLDEN_RATIO_64)
    )[np.cumsum(n_blocks) - 1]
    return HashSequences(
        np.diff(prefix_sums, prepend=np.uint64(0)),
        np.searchsorted(starts, text_bounds),
        n_bytes,
    )


def hash_shingles(words: HashSequences, size: int) -> HashSequences:
    """Hash every shingle of ``size`` consecutive words within each text. Shorter texts produce no shingles."""
    n_windows = max(len(words.hashes) - size + 1, 0)
    hashes = np.zeros(n_windows, np.uint64)
    n_bytes = np.zeros(n_windows, np.int64)
    for offset in range(size):
        hashes *= GOLDEN_RATIO_64
        hashes += words.hashes[offset : offset + n_windows]
        n_bytes += words.n_bytes[offset : offset + n_windows]
    counts = np.maximum(np.diff(words.bounds) - size + 1, 0)
    _, valid_starts = ranges(words.bounds[:-1], counts)
    return HashSequences(
        mix64(hashes[valid_starts]), lengths_to_offsets(counts), n_bytes[valid_starts]
    )
