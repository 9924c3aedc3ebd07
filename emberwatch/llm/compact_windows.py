"""MinHash signatures for all passages of a text, using a few signatures per passage length instead of one per word.

In the Cartesian tree of a hash sequence, the root is the minimum and its subtrees cover the ranges to its left and
right. A passage that contains a node and lies within that node's range has the node as its MinHash, so each node
defines a compact window: an interval of passages that share one MinHash (Peng, Wang and Deng,
"Near-Duplicate Sequence Search at Scale", SIGMOD 2023).
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np

from emberwatch.llm.batches import lengths_to_offsets, ranges
from emberwatch.llm.words import GOLDEN_RATIO_64, HashSequences, mix64

# A token's hash and position are packed into one integer, so taking the minimum also gives its position.
POSITION_MASK = np.uint64(2**32 - 1)


class CompactWindows(NamedTuple):
    """Passage intervals. Passages starting from ``first`` through ``last`` have their MinHash at ``pivot``."""

    first: np.ndarray
    last: np.ndarray
    pivot: np.ndarray


class CartesianForest:
    """Cartesian trees for a slice of texts, supporting any number of hash functions.

    With ``frequencies``, a token's probability of being the MinHash is inversely proportional to its frequency.
    """

    def __init__(
        self, tokens: HashSequences, width: int, frequencies: np.ndarray | None = None
    ):
        self.width, self.frequencies = width, frequencies
        self.bounds = tokens.bounds
        self.hashes = tokens.hashes & ~POSITION_MASK
        self.positions = np.arange(len(tokens.hashes), dtype=np.uint64)
        self.by_token = np.sort(self.hashes | self.positions)
        sorted_positions = (self.by_token & POSITION_MASK).view(np.int64)
        duplicate_idx = np.flatnonzero(
            self.by_token[1:] ^ self.by_token[:-1] <= POSITION_MASK
        )
        self.next_equal = np.full(len(sorted_positions), len(sorted_positions))
        self.next_equal[sorted_positions[duplicate_idx]] = sorted_positions[
            duplicate_idx + 1
        ]

    def ranks(self, hash_idx: int) -> np.ndarray:
        """Return the token hashes under one hash function, with ties broken by the leftmost position."""
        multiplier, offset = mix64(
            np.array([2 * hash_idx + 1, 2 * hash_idx + 2], np.uint64) * GOLDEN_RATIO_64
        )
        ranks = self.hashes * (multiplier | np.uint64(1)) + (offset & ~POSITION_MASK)
        if self.frequencies is not None:
            # Weighted sampling with exponential variates. Positive floats sort in the same order as their bit patterns.
            exp_samples = -np.log(((ranks >> 32) + 0.5) / 2**32) * self.frequencies
            ranks = (
                exp_samples.astype(np.float32).view(np.uint32).astype(np.uint64) << 32
            )
        return ranks | self.positions

    def windows(self, hash_idx: int) -> CompactWindows:
        """Return the sorted compact windows for passages of ``width`` tokens. Each passage belongs to exactly one.

        All trees are built together, level by level, stopping at ranges shorter than a passage. If a range's minimum
        token occurs several times, the whole chain of nodes is added at once, so repetitive text cannot create deep trees.
        """
        ranks = np.append(self.ranks(hash_idx), np.uint64(0))
        left = self.bounds[:-1]
        right = self.bounds[1:]
        nodes = [np.empty((3, 0), np.int64)]
        while len(active_idx := np.flatnonzero(right - left >= self.width)):
            left, right = left[active_idx], right[active_idx]
            min_ranks = np.minimum.reduceat(
                ranks[: right[-1] + 1], _interleave(left, right)
            )[::2]
            pivot = (min_ranks & POSITION_MASK).view(np.int64)
            chain_end = right
            if len(tied_idx := np.flatnonzero(self.next_equal[pivot] < right)):
                left, pivot, right, chain_end = self._chains(
                    left, pivot, right, tied_idx
                )
            nodes.append(np.stack([left, pivot, right]))
            left = _interleave(left, pivot + 1)
            right = _interleave(pivot, chain_end)
        left, pivot, right = np.concatenate(nodes, axis=1)
        first = np.maximum(left, pivot - self.width + 1)
        last = np.minimum(pivot, right - self.width)
        nonempty_idx = np.flatnonzero(first <= last)
        order = np.sort(first[nonempty_idx] << 32 | nonempty_idx) & int(POSITION_MASK)
        return CompactWindows(first[order], last[order], pivot[order])

    def _chains(
        self,
        left: np.ndarray,
        pivot: np.ndarray,
        right: np.ndarray,
        tied_idx: np.ndarray,
    ) -> tuple[np.ndarray, ...]:
        """Expand each tied node into a chain of equal tokens. Return all nodes and the end of each right subtree."""
        token_hashes = self.hashes[pivot[tied_idx]]
        start, end = (
            np.searchsorted(
                self.by_token, token_hashes | bound[tied_idx].view(np.uint64)
            )
            for bound in (pivot, right)
        )
        n_nodes = np.ones(len(pivot), np.int64)
        n_nodes[tied_idx] = end - start
        chain_ids, token_idx = ranges(start + 1, n_nodes[tied_idx] - 1)
        insert_idx = (lengths_to_offsets(n_nodes)[tied_idx] - start)[
            chain_ids
        ] + token_idx
        left, pivot, right = (
            np.repeat(bound, n_nodes) for bound in (left, pivot, right)
        )
        pivot[insert_idx] = self.by_token[token_idx] & POSITION_MASK
        chain_end = right.copy()
        left[insert_idx] = chain_end[insert_idx - 1] = pivot[insert_idx - 1] + 1
        return left, pivot, right, chain_end


def band_signatures(
    tokens: HashSequences,
    width: int,
    n_bands: int,
    band_size: int,
    frequencies: np.ndarray | None = None,
) -> Iterator[tuple[np.ndarray, CompactWindows]]:
    """For each LSH band, yield the signatures and intervals of passages that share all of the band's MinHashes.

    The intervals are the intersections of the hash functions' compact windows. ``pivot`` comes from the band's first
    hash function. Signatures are even for the first band and odd for all others.
    """
    forest = CartesianForest(tokens, width, frequencies)
    for band in range(n_bands):
        windows_by_hash = [
            forest.windows(band * band_size + hash_idx) for hash_idx in range(band_size)
        ]
        merged = np.concatenate(
            [
                windows.first * band_size + hash_idx
                for hash_idx, windows in enumerate(windows_by_hash)
            ]
        )
        merged.sort()
        starts = merged // band_size
        hash_ids, ends = merged - starts * band_size, np.flatnonzero(
            np.diff(starts, append=-1) != 0
        )
        first, window_indices = starts[ends], [
            np.cumsum(hash_ids == hash_idx)[ends] - 1 for hash_idx in range(band_size)
        ]
        last = np.min(
            [
                windows.last[idx]
                for windows, idx in zip(windows_by_hash, window_indices)
            ],
            axis=0,
        )
        pivots = [
            windows.pivot[idx] for windows, idx in zip(windows_by_hash, window_indices)
        ]

        signatures = np.full(len(first), band, np.uint64)
        for pivot in pivots:
            signatures = mix64(signatures + tokens.hashes[pivot])
        yield (signatures << 1 | np.uint64(band > 0)).view(np.int64), CompactWindows(
            first, last, pivots[0]
        )


def _interleave(even: np.ndarray, odd: np.ndarray) -> np.ndarray:
    interleaved = np.empty(2 * len(even), even.dtype)
    interleaved[::2], interleaved[1::2] = even, odd
    return interleaved
