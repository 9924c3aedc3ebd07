"""Skew-resistant running aggregates, time-range aggregates and sessionization per key.

A window partitioned by IP address or account would sort all rows of a hot key in a single task. These
operators pre-aggregate, then split each key's remaining rows into slices that are processed in parallel.
Key comparisons are null-safe.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from emberwatch.functions.times import (
    MICROS_PER_MINUTE,
    MICROS_PER_SECOND,
    floor_div,
    to_micros,
)
from emberwatch.operators.joins import LookupTable
from emberwatch.operators.numbering import with_sort_position
from emberwatch.workspace import checkpoint

# Maximum number of rows per slice when computing a key's running aggregates.
SLICE_ROWS = 2**14

# Time bucket sizes for pre-aggregating events, in microseconds, coarsest first.
TIME_STEPS = (
    60 * MICROS_PER_MINUTE,
    5 * MICROS_PER_MINUTE,
    MICROS_PER_MINUTE,
    MICROS_PER_SECOND,
    1,
)


class MergeableAggregate(NamedTuple):
    """An aggregate whose partial results can be merged with the same function: sum, min or max."""

    function: str
    value: str


def with_preceding_totals(
    df: DataFrame,
    key: Sequence[str],
    order_by: Sequence[str],
    aggregates: Mapping[str, MergeableAggregate],
    ascending: bool = True,
) -> DataFrame:
    """Add ``aggregates`` over the preceding rows with the same key, or null if there are none.

    ``order_by`` must be unique within a key. Rows are range-sorted and split into fixed-size slices regardless
    of time skew. When a key continues into another slice, a carry-over row holds its aggregates so far.
    """
    sliced = with_sort_position(df, [*key, *order_by], ascending).selectExpr(
        "*",
        f"_place DIV {SLICE_ROWS} AS _slice",
        *(f"{agg.value} AS _{name}" for name, agg in aggregates.items()),
    )
    agg_exprs = {name: f"{agg.function}(_{name})" for name, agg in aggregates.items()}
    key_sql = ", ".join(key)
    preceding_frame = "ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING"

    slice_window = f"OVER (PARTITION BY {key_sql} ORDER BY _slice {preceding_frame})"
    carry_over_rows = (
        sliced.groupBy("_slice", *key)
        .agg(*(expr(f"{agg_expr} AS _{name}") for name, agg_expr in agg_exprs.items()))
        .selectExpr(
            "_slice",
            *key,
            *(
                f"{agg_expr} {slice_window} AS _{name}"
                for name, agg_expr in agg_exprs.items()
            ),
        )
        .filter(" OR ".join(f"_{name} IS NOT NULL" for name in aggregates))
    )
    row_window = f"OVER (PARTITION BY _slice, {key_sql} ORDER BY _place NULLS FIRST {preceding_frame})"
    return (
        sliced.unionByName(carry_over_rows, allowMissingColumns=True)
        .selectExpr(
            "*",
            *(
                f"{agg_expr} {row_window} AS {name}"
                for name, agg_expr in agg_exprs.items()
            ),
        )
        .filter("_place IS NOT NULL")
        .selectExpr(*df.columns, *aggregates)
    )


def count_by_timestamp(
    events: DataFrame, key: Sequence[str], **conditions: str
) -> DataFrame:
    """Count the events matching each condition, grouped by key and ``ts``."""
    return events.groupBy(*key, "ts").agg(
        *(
            expr(f"count_if({condition}) AS {name}")
            for name, condition in conditions.items()
        )
    )


def with_trailing_count(
    counts: DataFrame,
    key: Sequence[str],
    count_col: str,
    min_lag: int,
    max_lag: int,
    asked: str = "true",
) -> DataFrame:
    """For rows matching ``asked``, count same-key events ``min_lag`` to ``max_lag`` microseconds earlier, inclusive.

    ``trailing_count`` is the sum of ``count_col`` in that range, and ``trailing_last_ts`` is the latest timestamp
    in it with a nonzero count. The sum is the difference between the running totals at the two boundaries, so
    neither the cost per row nor the task size grows with event density.
    """
    boundaries_expr = f"stack(2, 1, {to_micros('ts')} - {min_lag}, -1, {to_micros('ts')} - {max_lag + 1}) AS (_sign, _at)"
    boundaries = counts.filter(asked).selectExpr("*", boundaries_expr)
    # Events have a null _sign, so they sort before boundaries with the same timestamp.
    events = counts.filter(f"{count_col} > 0").selectExpr(
        *key, "ts", f"{to_micros('ts')} AS _at", f"{count_col} AS _events"
    )
    running_aggs = {
        "so_far": MergeableAggregate("sum", "_events"),
        "latest": MergeableAggregate("max", "IF(_events > 0, ts, NULL)"),
    }
    return (
        with_preceding_totals(
            boundaries.unionByName(events, allowMissingColumns=True),
            key,
            ["_at", "_sign"],
            running_aggs,
        )
        .filter("_sign IS NOT NULL")
        .groupBy(*counts.columns)
        .agg(
            expr("coalesce(sum(_sign * so_far), 0) AS trailing_count"),
            expr("max(latest) AS latest"),
        )
        .selectExpr(
            *counts.columns,
            "trailing_count",
            "IF(trailing_count > 0, latest, NULL) AS trailing_last_ts",
        )
    )


def with_sums_between(
    intervals: DataFrame,
    events: DataFrame,
    key: Sequence[str],
    start: str,
    end: str,
    sums: Mapping[str, str],
) -> DataFrame:
    """Add integer ``sums`` to each interval, over same-key events from ``start`` (inclusive) to ``end`` (exclusive).

    Each sum is the running total at the interval's end minus that at its start, so intervals may overlap and no
    range join is needed. Before the shuffle, events are pre-aggregated into the coarsest time buckets that align
    with their key's interval boundaries. ``intervals`` must not contain duplicate rows.
    """
    boundaries_expr = f"stack(2, -1, {to_micros(start)}, 1, {to_micros(f'greatest({start}, {end})')}) AS (_sign, _at)"
    boundaries = checkpoint(intervals.selectExpr("*", boundaries_expr))
    period_expr = f"{floor_div('_at', TIME_STEPS[0])} AS _period"
    bucket_size_cases = " ".join(
        f"WHEN _at % {size} = 0 THEN {size}" for size in TIME_STEPS
    )
    bucket_sizes = LookupTable(
        checkpoint(
            boundaries.groupBy(*key, expr(period_expr)).agg(
                expr(f"min(CASE {bucket_size_cases} END) AS _step")
            )
        )
    )

    matched_events = LookupTable(bucket_sizes.table.select(*key).distinct()).join_to(
        events, key, "left_semi", spread_by=["ts"]
    )
    timestamped_events = (
        matched_events.filter("ts IS NOT NULL")
        .selectExpr("*", f"{to_micros('ts')} AS _at")
        .selectExpr("*", period_expr)
    )
    bucket_sums = (
        bucket_sizes.join_to(
            timestamped_events, [*key, "_period"], "left", spread_by=["ts"]
        )
        .groupBy(
            *key, expr(f"_at - pmod(_at, coalesce(_step, {TIME_STEPS[0]})) AS _at")
        )
        .agg(
            *(
                expr(f"sum(CAST({value} AS BIGINT)) AS {name}_now")
                for name, value in sums.items()
            )
        )
    )
    # Boundaries have a lower _sign, so they sort before events with the same timestamp.
    timeline = boundaries.unionByName(
        bucket_sums.selectExpr("*", "2 AS _sign"), allowMissingColumns=True
    )
    running_aggs = {name: MergeableAggregate("sum", f"{name}_now") for name in sums}
    return (
        with_preceding_totals(
            timeline, key, ["_at", "_sign", *intervals.columns], running_aggs
        )
        .filter("_sign < 2")
        .groupBy(*intervals.columns)
        .agg(*(expr(f"coalesce(sum(_sign * {name}), 0) AS {name}") for name in sums))
    )


def sessions(
    df: DataFrame,
    key: Sequence[str],
    max_gap: int,
    aggregates: Mapping[str, MergeableAggregate],
    kinds: str | None = None,
) -> DataFrame:
    """Sessionize rows by key, starting a new session after a gap of more than ``max_gap`` microseconds.

    Returns one row per session with ``first_ts``, ``last_ts``, the ``aggregates`` and, if ``kinds`` names a
    categorical column, its sorted distinct values as ``kinds``. Rows in the same ``max_gap``-wide time bucket
    always share a session, so buckets are aggregated before the shuffle and only the buckets are sorted.
    """
    time_bucket = expr(f"{floor_div(to_micros('ts'), max_gap)} AS _cell")
    partial_aggs = {"first_ts": "min(ts)", "last_ts": "max(ts)"}
    final_aggs = {"first_ts": "min(first_ts)", "last_ts": "max(last_ts)"}
    for name, agg in aggregates.items():
        partial_aggs[name], final_aggs[name] = (
            f"{agg.function}({agg.value})",
            f"{agg.function}({name})",
        )
    if kinds:
        partial_aggs["kinds"] = f"collect_set({kinds})"
        final_aggs["kinds"] = (
            "sort_array(array_distinct(flatten(collect_set(sort_array(kinds)))))"
        )

    key_window = f"OVER (PARTITION BY {', '.join(key)} ORDER BY _cell)"
    return (
        df.groupBy(*key, time_bucket)
        .agg(
            *(expr(f"{agg_expr} AS {name}") for name, agg_expr in partial_aggs.items())
        )
        .selectExpr(
            "*",
            f"{to_micros('first_ts')} - lag({to_micros('last_ts')}) {key_window} AS _gap",
        )
        .selectExpr("*", f"count_if(_gap > {max_gap}) {key_window} AS _session")
        .groupBy(*key, "_session")
        .agg(*(expr(f"{agg_expr} AS {name}") for name, agg_expr in final_aggs.items()))
        .drop("_session")
    )
