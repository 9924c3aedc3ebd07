"""Incremental window aggregates that accept arbitrarily late data without using streaming state.

Spark's state store would either retain every window indefinitely or drop late rows at a watermark. These aggregates
are stored in a date-partitioned table instead, and each batch reads and rewrites only the affected partitions.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from emberwatch.streaming.outputs import UpsertTable
from emberwatch.streaming.runner import LiveJob, start_job
from emberwatch.workspace import release, stage


class Measure(NamedTuple):
    """SQL expressions to aggregate rows and merge partial results. In ``merged``, ``{}`` is the column placeholder."""

    of_rows: str
    merged: str


ROW_COUNT = Measure("count(*)", "sum({})")
# Safe to collect: the set of distinct ports per IP address is inherently small.
PORT_SET = Measure("collect_set(port)", "array_distinct(flatten(collect_list({})))")


def start_window_totals(
    stream: DataFrame,
    key: Sequence[str],
    measures: Mapping[str, Measure],
    folder: str,
    write_updates: Callable[[DataFrame, int], None],
    read_results: Callable[[], DataFrame],
    interval: str | None = None,
) -> LiveJob:
    """Aggregate ``measures`` by ``key`` and pass the totals updated by each batch to ``write_updates``.

    ``key`` must include ``window_start``.
    """

    def aggregate(df: DataFrame) -> DataFrame:
        agg_exprs = (
            expr(f"{measure.of_rows} AS {name}") for name, measure in measures.items()
        )
        return df.groupBy(*key).agg(*agg_exprs)

    totals = UpsertTable(
        stream.sparkSession,
        f"{folder}/totals",
        aggregate(stream).schema.toNullable().toDDL(),
        key,
    )

    def write_batch(batch_df: DataFrame, batch_id: int) -> None:
        # Totals are committed last, so a batch retried before that commit merges into the same previous totals.
        if totals.has(batch_id):
            return
        updates_df = partial_df = stage(aggregate(batch_df))
        if not totals.is_empty():
            merge_exprs = (
                expr(f"{measure.merged.format(name)} AS {name}")
                for name, measure in measures.items()
            )
            updates_df = stage(
                partial_df.unionByName(totals.read_keys_of(partial_df))
                .groupBy(*key)
                .agg(*merge_exprs)
            )
        write_updates(updates_df, batch_id)
        totals.upsert(updates_df, batch_id)
        release(partial_df, updates_df)

    return start_job(stream, folder, write_batch, read_results, interval, cache=False)
