"""Test bucket boundaries against an exhaustive search and check the invariants of packed batches."""

from __future__ import annotations

from collections import Counter, defaultdict
from itertools import combinations
from random import Random

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from emberwatch.llm.packing import find_optimal_boundaries, pack_batches
from tests.llm.support import to_sorted_tuples
from tests.support import make_df, values

LENGTHS_SCHEMA = "doc_id BIGINT, n_tokens BIGINT"


def padding(histogram: dict[int, int], boundaries) -> int:
    return sum(
        count * min(b - length for b in boundaries if b >= length)
        for length, count in histogram.items()
    )


@settings(deadline=None, database=None)
@given(
    st.dictionaries(
        st.integers(1, 2048), st.integers(1, 10**11), min_size=1, max_size=9
    ),
    st.integers(1, 5),
)
def test_optimal_boundaries_minimize_padding(histogram, n_buckets):
    boundaries = find_optimal_boundaries(histogram, n_buckets)
    candidates = (
        [*lower, max(histogram)]
        for count in range(n_buckets)
        for lower in combinations(histogram, count)
    )
    assert len(boundaries) <= n_buckets and boundaries == sorted(set(boundaries))
    assert padding(histogram, boundaries) == min(
        padding(histogram, candidate) for candidate in candidates
    )


def test_packs_every_token_exactly_once_within_token_budget(
    spark, spark_without_broadcasts
):
    random = Random(4)
    rows = [(n, random.choice([7, random.randrange(1, 300)])) for n in range(900)]
    rows += [
        (900, 100),
        (901, 101),
        (902, 25_000),
        (903, 5),
        (903, 5),
        (None, 9),
        (904, 0),
        (905, None),
        (906, -1),
    ]
    lengths = make_df(spark, LENGTHS_SCHEMA, rows).selectExpr(
        "*", "1 AS piece", "2 AS total"
    )
    packed = pack_batches(lengths, 100, 4, 450).collect()

    expected_chunks = [
        (n, k // 100, k, min(size - k, 100))
        for n, size in rows
        for k in range(0, size or 0, 100)
    ]
    assert to_sorted_tuples(
        row[:4] for row in packed if row.batch_id is not None
    ) == to_sorted_tuples(expected_chunks)
    assert {row.doc_id for row in packed if row.batch_id is None} == {904, 905, 906}
    histogram = Counter(size for *_, size in expected_chunks)
    assert sum(row.padding or 0 for row in packed) == padding(
        histogram, find_optimal_boundaries(histogram, 4)
    )

    batches = defaultdict(list)
    partial_batch_counts = Counter()
    for row in filter(lambda row: row.n_tokens, packed):
        batches[row.batch_id].append(row)
    assert sorted(batches) == list(range(len(batches)))
    for batch in batches.values():
        (length,) = {row.bucket_length for row in batch}
        assert length * len(batch) <= 450 and sorted(row.slot for row in batch) == list(
            range(len(batch))
        )
        partial_batch_counts[length] += length * (len(batch) + 1) <= 450
    assert max(partial_batch_counts.values()) <= 1

    repartitioned_df = make_df(
        spark_without_broadcasts, LENGTHS_SCHEMA, rows[::-1]
    ).repartition(5)
    assert to_sorted_tuples(
        pack_batches(repartitioned_df, 100, 4, 450)
    ) == to_sorted_tuples(packed)


def test_skewed_bucket_is_spread_across_partitions(spark_without_broadcasts):
    packed = pack_batches(
        spark_without_broadcasts.range(80_000).selectExpr(
            "7 AS doc_id", "50 AS n_tokens"
        )
    )
    assert (
        max(
            values(
                packed.selectExpr("spark_partition_id() AS task")
                .groupBy("task")
                .count(),
                "count",
            )
        )
        < 20_000
    )


def test_rejects_token_budget_below_max_length(spark):
    with pytest.raises(ValueError, match="budget"):
        pack_batches(
            make_df(spark, LENGTHS_SCHEMA, []), max_length=100, token_budget=99
        )
