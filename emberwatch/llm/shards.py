"""Aggregations and lookups over roughly one key per token, shuffled as blocks of keys instead of one row per key.

Each input slice produces one row per shard, holding an array of its keys for that shard. The number of shards grows
with the input, so a task keeps only a bounded number of distinct keys in memory and streams everything else.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass
from functools import reduce

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from emberwatch.llm.batches import (
    Columns,
    lengths_to_offsets,
    map_slices,
    ranges,
    share,
)
from emberwatch.llm.corpus import materialize
from emberwatch.llm.words import mix64
from emberwatch.session import session_defaults

# These sizes affect only the execution plan, never the results.
TEXT_BYTES_PER_SHARD = 16 * 2**20
KEYS_PER_SHARD = 2**21
SLICE_BYTES = 4 * 2**20
BATCH_ROWS = 2**17


@dataclass(frozen=True)
class KeyValueTable:
    """In-memory lookup of integers by key. ``values`` has one row per value column, ending in a 0 for missing keys."""

    keys: pd.Index
    values: np.ndarray

    @classmethod
    def of(cls, columns: np.ndarray) -> KeyValueTable:
        return cls(pd.Index(columns[0]), np.pad(columns[1:], ((0, 0), (0, 1))))

    def has(self, keys: np.ndarray) -> np.ndarray:
        return self.keys.get_indexer(keys) >= 0

    def values_of(self, keys: np.ndarray) -> np.ndarray:
        return self.values.take(self.keys.get_indexer(keys), axis=1)


@dataclass(frozen=True)
class HashPartitioner:
    """Partitions keys into shards by hash, with one task per shard."""

    count: int

    @classmethod
    def enough_for(cls, docs: DataFrame, n_table_keys: int = 0) -> HashPartitioner:
        """Size a partitioner for the texts in ``docs`` and their lookup table, with at least one shard per core."""
        n_bytes = docs.selectExpr(
            "coalesce(sum(octet_length(string(text))), 0)"
        ).first()[0]
        cores = docs.sparkSession.sparkContext.defaultParallelism
        return cls(
            max(n_bytes // TEXT_BYTES_PER_SHARD, n_table_keys // KEYS_PER_SHARD, cores)
        )

    def count_by_key(
        self,
        texts: DataFrame,
        extract_counts: Callable[[pa.RecordBatch], np.ndarray],
        key: Sequence[str],
        count_columns: Sequence[str],
    ) -> DataFrame:
        """Return a materialized DataFrame with the sums of ``count_columns`` for each ``key``.

        ``extract_counts`` maps a slice of texts to an array with one row per key column and count column. The array is
        pre-aggregated before the shuffle, so even a hot key is emitted only once per slice.
        """
        names = [*key, *count_columns]

        def build_blocks(batch: pa.RecordBatch) -> Iterator[Columns]:
            sums = _sum_by_key(extract_counts(batch), len(key))
            order, shards, offsets = self._deal(_combine_key_columns(sums[: len(key)]))
            yield {
                "shard": shards,
                **{
                    name: _to_list_array(column[order], offsets)
                    for name, column in zip(names, sums)
                },
            }

        def aggregate_shard(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            sums, pending = np.zeros((len(names), 0), np.int64), []
            for batch in batches:
                pending.append(_flatten_blocks(batch, names))
                if sum(part.shape[1] for part in pending) > KEYS_PER_SHARD:
                    sums, pending = (
                        _sum_by_key(np.hstack([sums, *pending]), len(key)),
                        [],
                    )
            yield from pa.table(
                list(_sum_by_key(np.hstack([sums, *pending]), len(key))), names
            ).to_batches(BATCH_ROWS)

        array_fields = [
            *(f"{name} ARRAY<BIGINT>" for name in key),
            *(f"{name} ARRAY<INT>" for name in count_columns),
        ]
        blocks = map_slices(
            texts,
            build_blocks,
            ", ".join(["shard INT", *array_fields]),
            slice_bytes=SLICE_BYTES,
        )
        return _materialize_large_batches(
            blocks.repartitionById(self.count, "shard").mapInArrow(
                aggregate_shard, _build_schema(names, "BIGINT")
            )
        )

    def sum_by_document(
        self,
        rows: DataFrame,
        extract_keys: Callable[[pa.Array], tuple[np.ndarray, np.ndarray]],
        frequent: KeyValueTable,
        rare: DataFrame,
    ) -> DataFrame:
        """Sum the values of each ``doc_id``'s keys into a materialized DataFrame. All-zero rows may be omitted.

        ``rows`` has ``doc_id`` and one text or array column. For a slice of that column, ``extract_keys`` returns the
        flattened keys and the key count per row. A key's values come from ``frequent`` or from the value columns of
        ``rare``, and default to 0. Frequent keys are broadcast, so they are salted across shards to avoid skew.
        """
        (_, source), (key, *names), frequent_broadcast = (
            rows.columns,
            rare.columns,
            share(rows.sparkSession, frequent),
        )

        def build_lookup_blocks(batch: pa.RecordBatch) -> Iterator[Columns]:
            columns = {
                "keys": batch["keys"].flatten(),
                **{name: batch[name] for name in names},
            }
            order, shards, offsets = self._deal(columns["keys"].to_numpy())
            yield {
                "shard": shards,
                **{
                    name: _to_list_array(column.take(order), offsets)
                    for name, column in columns.items()
                },
            }

        def build_probe_blocks(batch: pa.RecordBatch) -> Iterator[Columns]:
            keys, n_keys = extract_keys(batch[source])
            order, shards, offsets = self._deal(
                keys
                + frequent_broadcast.value.has(keys)
                * (np.arange(len(keys)) + keys.sum())
            )
            row_indices = ranges(n_keys, n_keys)[0][order]
            is_run_start = np.diff(row_indices, prepend=-1) != 0
            is_run_start[offsets[:-1]] = True
            run_starts = np.flatnonzero(is_run_start)
            run_offsets = np.searchsorted(run_starts, offsets)
            yield {
                "shard": shards,
                "keys": _to_list_array(keys[order], offsets),
                "doc_ids": _to_list_array(
                    batch["doc_id"].take(row_indices[run_starts]), run_offsets
                ),
                "n_keys": _to_list_array(
                    np.diff(run_starts, append=len(keys)), run_offsets
                ),
            }

        def probe_shard(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            entries, shard_table = [], None
            for batch in batches:
                n_entries = batch["n_keys"].null_count
                if shard_table is None:
                    entries.append(_flatten_blocks(batch[:n_entries], ["keys", *names]))
                if probes := batch[n_entries:]:
                    shard_table = shard_table or KeyValueTable.of(np.hstack(entries))
                    keys, n_keys = (
                        probes[name].flatten().to_numpy() for name in ("keys", "n_keys")
                    )
                    values = shard_table.values_of(
                        keys
                    ) + frequent_broadcast.value.values_of(keys)
                    sums = np.add.reduceat(
                        values, lengths_to_offsets(n_keys)[:-1], axis=1
                    )
                    partial_sums = pa.record_batch(
                        [probes["doc_ids"].flatten(), *sums], ["doc_id", *names]
                    )
                    yield partial_sums.filter(sums.any(axis=0))

        block_schema = "shard INT, keys ARRAY<BIGINT>"
        rare_entries = rare.selectExpr(f"array({key}) AS keys", *names)
        lookup_blocks = map_slices(
            rare_entries,
            build_lookup_blocks,
            f"{block_schema}, {_build_schema(names, 'ARRAY<BIGINT>')}",
            "keys",
        )
        probe_blocks = map_slices(
            rows,
            build_probe_blocks,
            f"{block_schema}, doc_ids ARRAY<BIGINT>, n_keys ARRAY<INT>",
            source,
        )
        return _materialize_large_batches(
            lookup_blocks.unionByName(probe_blocks, allowMissingColumns=True)
            .repartitionById(self.count, "shard")
            .sortWithinPartitions(expr("n_keys IS NOT NULL"))
            .mapInArrow(probe_shard, _build_schema(["doc_id", *names], "BIGINT"))
            .groupBy("doc_id")
            .agg(*(expr(f"sum({name}) AS {name}") for name in names))
        )

    def _deal(self, keys: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return the indices that stably sort keys by shard, the non-empty shards, and their offsets in that order."""
        shards = (mix64(keys.view(np.uint64)) % self.count).astype(
            np.min_scalar_type(self.count)
        )
        sizes = np.bincount(shards)
        nonempty_shards = np.flatnonzero(sizes)
        return (
            np.argsort(shards, kind="stable"),
            nonempty_shards,
            lengths_to_offsets(sizes[nonempty_shards]),
        )


def _combine_key_columns(key_columns: np.ndarray) -> np.ndarray:
    """Return a single-column key unchanged, or a 64-bit hash of a composite key."""
    return reduce(
        lambda acc, column: mix64(acc.view(np.uint64)).view(np.int64) + column,
        key_columns,
    )


def _sum_by_key(columns: np.ndarray, n_key_columns: int) -> np.ndarray:
    order = np.argsort(_combine_key_columns(columns[:n_key_columns]))
    keys, counts = np.split(columns.take(order, axis=1), [n_key_columns])
    is_first = np.ones(len(order), bool)
    is_first[1:] = (keys[:, 1:] != keys[:, :-1]).any(axis=0)
    group_starts = np.flatnonzero(is_first)
    return np.vstack(
        [keys.take(group_starts, axis=1), np.add.reduceat(counts, group_starts, axis=1)]
    )


def _to_list_array(items: np.ndarray | pa.Array, offsets: np.ndarray) -> pa.Array:
    return pa.ListArray.from_arrays(offsets.astype(np.int32), items)


def _flatten_blocks(blocks: pa.RecordBatch, names: Sequence[str]) -> np.ndarray:
    return np.stack([blocks[name].flatten().to_numpy() for name in names])


def _build_schema(names: Sequence[str], data_type: str) -> str:
    return ", ".join(f"{name} {data_type}" for name in names)


def _materialize_large_batches(rows: DataFrame) -> DataFrame:
    """Materialize ``rows`` with larger Arrow batches than Spark's default, so that each block holds more keys."""
    with session_defaults(
        rows.sparkSession,
        {"spark.sql.execution.arrow.maxRecordsPerBatch": str(BATCH_ROWS)},
    ):
        return materialize(rows)
