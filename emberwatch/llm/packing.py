"""Pack training batches with minimal padding: choose optimal length buckets, then batch each under a token budget."""

from __future__ import annotations

from collections.abc import Iterable, Mapping

import numpy as np
from pyspark.sql import DataFrame

from emberwatch.llm.batches import lengths_to_offsets
from emberwatch.operators.numbering import number_rows
from emberwatch.workspace import stage


def find_optimal_boundaries(histogram: Mapping[int, int], n_buckets: int) -> list[int]:
    """Return up to ``n_buckets`` ascending bucket boundaries that minimize padding for a sequence length histogram.

    Each sequence is padded to the smallest boundary that fits it, so only observed lengths need to be considered.
    Dynamic programming finds the minimum cost of covering the ``end`` shortest lengths with each number of buckets.
    Ties are broken by choosing the lower boundaries.
    """
    lengths = sorted(histogram)
    cumulative_counts = lengths_to_offsets([histogram[length] for length in lengths])
    n_buckets = min(n_buckets, len(lengths))
    cost = np.full((n_buckets + 1, len(lengths) + 1), 2**62)
    cost[0, 0] = 0
    best_split = np.zeros_like(cost)
    for end, length in enumerate(lengths, start=1):
        candidate_costs = cost[:-1, :end] + length * (
            cumulative_counts[end] - cumulative_counts[:end]
        )
        cost[1:, end], best_split[1:, end] = candidate_costs.min(
            axis=1
        ), candidate_costs.argmin(axis=1)

    boundaries, end = [], len(lengths)
    for buckets_left in range(n_buckets, 0, -1):
        boundaries.append(lengths[end - 1])
        end = best_split[buckets_left, end]
    return boundaries[::-1]


def pack_batches(
    lengths: DataFrame,
    max_length: int = 2048,
    n_buckets: int = 16,
    token_budget: int = 65_536,
    seed: int = 0,
) -> DataFrame:
    """Assign all tokens of each document (``doc_id``, ``n_tokens``) to batches, returning one row per sequence.

    Documents longer than ``max_length`` are split into multiple sequences, never truncated. Output columns: ``doc_id``;
    ``piece`` (zero-based); ``token_start`` and ``n_tokens`` (the span in the document); ``bucket_length``; ``padding``;
    ``batch_id`` (consecutive from 0); and ``slot`` (the position in the batch). A padded batch has at most
    ``token_budget`` tokens, and only the last batch in a bucket may be partial. Empty input produces empty output.

    Sequences in each bucket are shuffled deterministically by ``seed``, regardless of input partitioning. Rows with
    null or duplicate ids are packed normally. A document with a null, zero or negative length gets one unbatched row.
    """
    if not 0 < max_length <= token_budget or n_buckets < 1:
        raise ValueError(
            "The token budget must hold the longest sequence, and there must be a bucket."
        )
    documents = stage(
        lengths.selectExpr("doc_id", "greatest(bigint(n_tokens), 0L) AS total")
    )
    sequences = documents.selectExpr(
        "*", f"explode(sequence(0L, greatest(total - 1, 0L) DIV {max_length})) AS piece"
    ).selectExpr(
        "doc_id",
        "piece",
        f"least(total - piece * {max_length}, {max_length}L) AS n_tokens",
    )
    non_empty = sequences.filter("n_tokens > 0")

    # Safe to collect: the histogram has at most ``max_length`` rows.
    histogram = dict(non_empty.groupBy("n_tokens").count().collect())
    boundaries = np.array(find_optimal_boundaries(histogram, n_buckets) or [max_length])
    bucket_sizes = np.zeros(len(boundaries), np.int64)
    np.add.at(
        bucket_sizes,
        np.searchsorted(boundaries, list(histogram)),
        np.fromiter(histogram.values(), np.int64),
    )
    batch_sizes = token_budget // boundaries
    batch_offsets = lengths_to_offsets(-(-bucket_sizes // batch_sizes))

    # Number the sequences with a range-partitioned sort, so even a heavily skewed bucket is spread across many tasks.
    bucketed = non_empty.selectExpr(
        "*",
        f"size(filter({_array_literal(boundaries)}, boundary -> boundary < n_tokens)) AS bucket",
        f"xxhash64(doc_id, piece, {seed}) AS draw",
        "monotonically_increasing_id() AS copy",
    )
    numbered = number_rows(
        bucketed,
        ["bucket", "draw", "doc_id", "piece", "n_tokens", "copy"],
        "number",
        first=0,
    )
    rank_sql = f"(number - {_array_literal(lengths_to_offsets(bucket_sizes))}[bucket])"
    batch_size_sql = f"{_array_literal(batch_sizes)}[bucket]"
    sequence_columns = [
        "doc_id",
        "piece",
        f"piece * {max_length} AS token_start",
        "n_tokens",
    ]
    batched = numbered.selectExpr(
        *sequence_columns,
        f"{_array_literal(boundaries)}[bucket] AS bucket_length",
        f"{_array_literal(boundaries)}[bucket] - n_tokens AS padding",
        f"{_array_literal(batch_offsets)}[bucket] + {rank_sql} DIV {batch_size_sql} AS batch_id",
        f"{rank_sql} % {batch_size_sql} AS slot",
    )
    return batched.unionByName(
        sequences.filter("n_tokens = 0").selectExpr(*sequence_columns),
        allowMissingColumns=True,
    )


def _array_literal(values: Iterable[int]) -> str:
    return f"array({', '.join(f'{value}L' for value in values)})"
