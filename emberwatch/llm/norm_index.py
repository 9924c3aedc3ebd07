"""Inner product threshold search using the L2AP norm bounds (Anastasiu and Karypis, ICDE 2014).

A query's trailing dimensions contribute at most their norm times the maximum row norm. While that bound is below the
query's threshold, they cannot produce a match on their own and are not indexed. Each row accumulates a partial score
over the indexed dimensions, and is fully scored only if adding the product of the suffix norms reaches the threshold.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa

from emberwatch.llm.batches import ranges

# Bounds are relaxed by this fraction of the maximum possible score to allow for floating-point error.
ROUNDING_ALLOWANCE = 1e-9
# Chunk sizes that keep the working arrays in the CPU cache. They do not affect results.
QUERIES_AT_ONCE = 128
VALUES_AT_ONCE = 2**18


class Postings(NamedTuple):
    """A block of queries indexed on the same leading dimensions. Row ``d`` of ``weights`` holds dimension ``d``."""

    queries: np.ndarray
    weights: np.ndarray
    remaining_norms: np.ndarray


class NormIndex:
    """An inverted index over integer query vectors with per-query thresholds, for rows of norm at most ``max_norm``."""

    def __init__(self, queries: np.ndarray, thresholds: np.ndarray, max_norm: float):
        # Sort dimensions by descending sum of squares, so the unindexed suffix holds those that contribute least.
        self.order = np.argsort(
            -np.square(queries, dtype=float).sum(axis=0), kind="stable"
        )
        self.queries = queries[:, self.order]
        self.thresholds = thresholds
        query_norms = suffix_norms(self.queries)
        self.floors = thresholds - ROUNDING_ALLOWANCE * query_norms[:, 0] * max_norm
        n_indexed = (query_norms[:, :-1] * max_norm >= self.floors[:, None]).sum(axis=1)
        self.postings = [
            Postings(
                query_ids,
                self.queries[query_ids, :n_dims].T.astype(float),
                query_norms[query_ids, n_dims],
            )
            for n_dims in np.unique(n_indexed)
            for group in [np.flatnonzero(n_indexed == n_dims)]
            for query_ids in np.split(
                group, range(QUERIES_AT_ONCE, len(group), QUERIES_AT_ONCE)
            )
        ]

    def matches(
        self, rows: np.ndarray
    ) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
        """Yield the row index, query index and exact score wherever a score meets its threshold and fits in 64 bits."""
        rows = rows[:, self.order]
        values = rows.astype(float)
        row_norms = suffix_norms(rows)
        for query_ids, weights, query_norms in self.postings:
            n_dims = len(weights)
            partial_scores = values[:, :n_dims] @ weights
            upper_bounds = np.outer(row_norms[:, n_dims], query_norms)
            upper_bounds += partial_scores
            candidates = np.flatnonzero(upper_bounds >= self.floors[query_ids])
            chunk_size = VALUES_AT_ONCE // max(rows.shape[1] - n_dims, 1) + 1
            for pairs in np.split(
                candidates, range(chunk_size, len(candidates), chunk_size)
            ):
                row, column = np.divmod(pairs, len(query_ids))
                query = query_ids[column]
                scores = partial_scores[row, column] + _row_products(
                    values[row, n_dims:], self.queries[query, n_dims:]
                )
                may_match = (scores >= self.floors[query]) & (np.abs(scores) < 2.0**63)
                yield from self._confirmed(rows, row[may_match], query[may_match])

    def _confirmed(
        self, rows: np.ndarray, row_ids: np.ndarray, query_ids: np.ndarray
    ) -> Iterator[tuple]:
        chunk_size = VALUES_AT_ONCE // max(rows.shape[1], 1) + 1
        for start in range(0, len(row_ids), chunk_size):
            chunk_rows = row_ids[start : start + chunk_size]
            chunk_queries = query_ids[start : start + chunk_size]
            scores = _row_products(rows[chunk_rows], self.queries[chunk_queries])
            meets_threshold = scores >= self.thresholds[chunk_queries]
            yield chunk_rows[meets_threshold], chunk_queries[meets_threshold], scores[
                meets_threshold
            ]


def suffix_norms(vectors: np.ndarray) -> np.ndarray:
    """Return a matrix whose column ``d`` is each vector's norm from dimension ``d`` onward. The last column is zero."""
    squares = np.pad(np.square(vectors, dtype=float), [(0, 0), (0, 1)])
    return np.sqrt(np.cumsum(squares[:, ::-1], axis=1)[:, ::-1])


def as_matrix(vectors: pa.ListArray, width: int) -> np.ndarray:
    """Convert integer lists to matrix rows, truncated or zero-padded to ``width``."""
    lengths = vectors.value_lengths().to_numpy()
    if (lengths == width).all():
        return vectors.flatten().to_numpy().reshape(len(vectors), width)
    row, column = ranges(np.zeros_like(lengths), lengths)
    matrix = np.zeros((len(vectors), width), np.int64)
    in_bounds = column < width
    matrix[row[in_bounds], column[in_bounds]] = vectors.flatten().to_numpy()[in_bounds]
    return matrix


def _row_products(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    return np.einsum("ij,ij->i", a, b)
