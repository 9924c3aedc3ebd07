"""Time-window deduplication: keep a row only if it is at least one window after the last kept row for its key.

Each decision depends on the previous one. Rows are first counted per key, and small keys are processed
sequentially. An alert storm can skew most rows onto one key, so hot keys use an exact parallel algorithm:

1. A row is a candidate only if it arrived before every row of its key with a later timestamp. For candidates,
   arrival order matches event-time order, so the remaining steps only need event time.
2. A range sort finds each candidate's successor: the first candidate at least one window later.
3. The first candidate is kept, as is any that follows a gap of at least one window. Successors of kept rows
   are marked by pointer jumping, with an iteration count logarithmic in the length of the longest burst.

No step collects a hot key's rows into a single task or array, however dense their timestamps are.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from emberwatch.functions.times import MICROS_PER_SECOND, to_micros
from emberwatch.operators.joins import LookupTable
from emberwatch.operators.timeline import MergeableAggregate, with_preceding_totals
from emberwatch.workspace import checkpoint, stage

# Keys with more rows than this are treated as hot keys.
MAX_FOLDED_ROWS = 4096


def deduplicate_within_window(
    rows: DataFrame,
    key: Sequence[str],
    arrival_cols: Sequence[str],
    window_seconds: float,
    already_kept: DataFrame | None = None,
) -> DataFrame:
    """Deduplicate rows per key within a time window, processing them in ``arrival_cols`` order.

    A row is dropped if its ``ts`` is before the last kept ``ts`` for its key plus the window. Late-arriving older
    rows are therefore dropped too, and dropped rows never extend the window. ``arrival_cols`` must be non-null
    and uniquely identify a row. ``already_kept`` holds the keys and timestamps kept by previous runs.
    """
    if window_seconds < 0:
        raise ValueError(
            f"The de-duplication window cannot be negative, as {window_seconds} is."
        )
    window_micros = round(window_seconds * MICROS_PER_SECOND)

    all_rows = rows
    if already_kept is not None:
        # Rows from previous runs have null arrival columns, so they sort before all new rows.
        last_kept = already_kept.groupBy(*key).agg(expr("max(ts) AS ts"))
        all_rows = rows.unionByName(last_kept, allowMissingColumns=True)
    key_struct = f"struct({', '.join(key)}) AS key"
    keyed_rows = all_rows.selectExpr(
        key_struct,
        f"struct({', '.join(arrival_cols)}) AS arrival",
        f"{to_micros('ts')} AS at",
    )

    hot_keys = LookupTable(
        checkpoint(
            rows.groupBy(*key)
            .count()
            .filter(f"count > {MAX_FOLDED_ROWS}")
            .selectExpr(key_struct)
        )
    )
    if hot_keys.is_empty:
        deduplicated = _deduplicate_sequentially(keyed_rows, window_micros)
    else:
        regular_rows, hot_rows = (
            hot_keys.join_to(keyed_rows, ["key"], how, spread_by=["arrival"])
            for how in ("left_anti", "left_semi")
        )
        deduplicated = _deduplicate_sequentially(regular_rows, window_micros).union(
            _deduplicate_hot_keys(hot_rows, window_micros).select("arrival")
        )
    return rows.join(
        deduplicated.select("arrival.*"), list(arrival_cols), "left_semi"
    ).selectExpr(*rows.columns)


def _deduplicate_sequentially(keyed_rows: DataFrame, window_micros: int) -> DataFrame:
    """Scan each key's rows in arrival order and return the ``arrival`` of those to keep."""
    kept_indices_expr = f"""aggregate(sequence(0, size(steps) - 1), CAST(array() AS ARRAY<INT>), (taken, place) ->
        IF(steps[place].at < steps[try_element_at(taken, -1)].at + {window_micros},
           taken, array_append(taken, place)))"""
    grouped = keyed_rows.groupBy("key").agg(
        expr("sort_array(collect_list(struct(arrival, at))) AS steps")
    )
    return grouped.selectExpr(
        f"explode(transform({kept_indices_expr}, place -> steps[place].arrival)) AS arrival"
    )


def _deduplicate_hot_keys(keyed_rows: DataFrame, window_micros: int) -> DataFrame:
    if window_micros == 0:
        return _find_candidates(keyed_rows)
    candidates = checkpoint(
        _find_candidates(
            keyed_rows.groupBy("at", "key").agg(expr("min(arrival) AS arrival"))
        )
    )
    return candidates.join(
        _resolve_by_pointer_jumping(_chains(candidates, window_micros)),
        ["at", "key"],
        "left_semi",
    )


def _find_candidates(keyed_rows: DataFrame) -> DataFrame:
    """Return rows that arrived before every row with the same key and a later timestamp."""
    min_arrival_agg = {"rival": MergeableAggregate("min", "arrival")}
    with_min_arrival = with_preceding_totals(
        keyed_rows, ["key"], ["at", "arrival"], min_arrival_agg, ascending=False
    )
    return with_min_arrival.filter("rival IS NULL OR arrival < rival").drop("rival")


def _chains(candidates: DataFrame, window_micros: int) -> DataFrame:
    """Build successor chains of timestamps (``at``), where ``kept`` marks a head and ``jump`` is the next node.

    Chain heads are always kept and need no incoming pointer, so gaps of a full window split the chains.
    """
    # Emit each row at its own timestamp and one window later. The later copy comes first in descending order.
    timeline = candidates.selectExpr(
        "key",
        "at",
        f"stack(2, at, true, at + {window_micros}, false) AS (time, is_row)",
    )
    next_time_agg = {"later": MergeableAggregate("min", "IF(is_row, at, NULL)")}
    links = checkpoint(
        with_preceding_totals(
            timeline, ["key"], ["time", "is_row"], next_time_agg, ascending=False
        )
        .groupBy("at", "key")
        .agg(
            expr("max(later) FILTER (WHERE NOT is_row) AS successor"),
            expr("min(later) AS next"),
        )
    )
    first_candidates = links.groupBy("key").agg(
        expr("min(at) AS at"), expr("true AS kept")
    )
    successors = links.filter("successor IS NOT NULL").selectExpr(
        "key", "successor AS at", "successor = next AS kept"
    )
    reachable = (
        first_candidates.union(successors)
        .groupBy("at", "key")
        .agg(expr("any(kept) AS kept"))
    )
    return links.selectExpr("at", "key", "nullif(successor, next) AS jump").join(
        reachable, ["at", "key"]
    )


def _resolve_by_pointer_jumping(chains: DataFrame) -> DataFrame:
    """Return the timestamps to keep. Each pass marks kept rows' targets, prunes orphans and doubles the jumps."""
    resolved = []
    while not (chains := stage(chains)).filter("kept AND jump IS NOT NULL").isEmpty():
        resolved.append(chains.filter("kept AND jump IS NULL"))
        active = chains.filter("jump IS NOT NULL")
        targets = active.groupBy(expr("jump AS at"), "key").agg(
            expr("any(kept) AS reached")
        )
        next_hops = active.selectExpr("at AS jump", "key", "jump AS doubled")
        chains = (
            active.join(next_hops, ["jump", "key"], "left")
            .selectExpr("at", "key", "doubled AS jump", "kept")
            .unionByName(chains.filter("jump IS NULL AND NOT kept"))
            .join(targets, ["at", "key"], "left")
            .filter("kept OR reached IS NOT NULL")
            .selectExpr("at", "key", "jump", "kept OR reached AS kept")
        )
    return reduce(DataFrame.unionByName, resolved, chains.filter("kept")).select(
        "at", "key"
    )
