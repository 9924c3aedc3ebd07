"""Tests for sharded counts and lookups, using Python dictionaries as the reference."""

from __future__ import annotations

from collections import Counter
from random import Random

import numpy as np
import pytest

from emberwatch.llm import shards
from emberwatch.llm.shards import KeyValueTable, HashPartitioner
from tests.support import make_df, values

INT64_BOUNDARY_VALUES = [-(2**63), -1, 0, 2**63 - 1]


@pytest.fixture(autouse=True)
def small_steps(monkeypatch):
    """Lower the size limits so that every task processes many batches and runs several partial aggregations."""
    monkeypatch.setattr(shards, "BATCH_ROWS", 3)
    monkeypatch.setattr(shards, "KEYS_PER_SHARD", 20)


@pytest.mark.parametrize(("n_rows", "n_shards"), [(0, 2), (90, 1), (90, 13)])
def test_count_by_composite_key_matches_counter(spark, n_rows, n_shards):
    def extract_pair_counts(batch):
        numbers = np.array(
            [int(word) for text in batch["text"].to_pylist() for word in text.split()],
            np.int64,
        )
        return np.stack([numbers[::2], numbers[1::2], np.ones_like(numbers[::2])])

    rng = Random(1)
    key_pool = [*INT64_BOUNDARY_VALUES, *range(5), *[7] * 12]
    rows = [
        [tuple(rng.choices(key_pool, k=2)) for _ in range(n % 9)] for n in range(n_rows)
    ]
    texts_df = make_df(
        spark,
        "text STRING",
        [(" ".join(f"{a} {b}" for a, b in pairs),) for pairs in rows],
    )
    counts_df = HashPartitioner(n_shards).count_by_key(
        texts_df, extract_pair_counts, ["a", "b"], ["n"]
    )
    expected = Counter(pair for pairs in rows for pair in pairs)
    assert sorted(values(counts_df, "a", "b", "n")) == sorted(
        (*pair, n) for pair, n in expected.items()
    )


@pytest.mark.parametrize(
    ("n_rows", "n_rare", "n_shards"),
    [(0, 40, 2), (90, 0, 2), (90, 40, 1), (90, 40, 13)],
)
def test_sum_by_document_matches_dict_lookup(spark, n_rows, n_rare, n_shards):
    def extract_keys(key_lists):
        return key_lists.flatten().to_numpy(), key_lists.value_lengths().to_numpy()

    rng = Random(2)
    keys = [*INT64_BOUNDARY_VALUES, *range(1, 60)]
    frequent_lookup = {100: 5, 101: -3}
    rare_lookup = {key: rng.randrange(1, 999) for key in keys[:n_rare]}
    rows = [
        (n % 40 or None, rng.choices([*keys, *[100, 101] * 20], k=n % 11))
        for n in range(n_rows)
    ]
    sums_df = HashPartitioner(n_shards).sum_by_document(
        make_df(spark, "doc_id BIGINT, keys ARRAY<BIGINT>", rows),
        extract_keys,
        KeyValueTable.of(np.array(list(frequent_lookup.items())).T),
        make_df(spark, "key BIGINT, worth BIGINT", list(rare_lookup.items())),
    )
    expected = Counter()
    for doc_id, doc_keys in rows:
        expected[doc_id] += sum(
            (frequent_lookup | rare_lookup).get(key, 0) for key in doc_keys
        )
    assert Counter(dict(sums_df.collect())) == expected


def test_shard_count_scales_with_text_bytes_and_table_size(spark, monkeypatch):
    monkeypatch.setattr(shards, "TEXT_BYTES_PER_SHARD", 10)
    docs = make_df(spark, "text STRING", [("é" * 5000,), (None,)])
    assert HashPartitioner.enough_for(docs).count == 1000
    assert HashPartitioner.enough_for(docs, n_table_keys=40_000).count == 2000
    assert (
        HashPartitioner.enough_for(docs.limit(0)).count
        == spark.sparkContext.defaultParallelism
    )
