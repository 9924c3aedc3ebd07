"""Match historical events against the threat list, both as of their arrival and as of now.

Most events have no duplicates and come from addresses that no feed ever listed. Two Bloom filters let those skip
the shuffle. The rest are unioned into a timeline with their address's listing changes, which avoids joining each
event to the full history and spreads a hot address across many tasks.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from emberwatch.operators.bloom import BloomFilter
from emberwatch.operators.timeline import MergeableAggregate, with_preceding_totals
from emberwatch.session import run_concurrently
from emberwatch.workspace import stage

LISTED_NOW = "(outcome IN ('known', 'missed'))"


def get_listing_changes(entries: DataFrame) -> DataFrame:
    """Return each listing or delisting of a ``source_ip``, with its ``changed_at`` time and new ``is_listed`` state.

    An address is listed as long as at least one feed lists it.
    """
    feed_states = entries.groupBy(
        expr("indicator AS source_ip"), "feed", expr("updated_at AS changed_at")
    ).agg(expr("int(NOT max_by(withdrawn, entry_id)) AS lists"))
    aggregates = {"previous": MergeableAggregate("max", "struct(changed_at, lists)")}
    feed_count_deltas = (
        with_preceding_totals(
            feed_states, ["source_ip", "feed"], ["changed_at"], aggregates
        )
        .groupBy("source_ip", "changed_at")
        .agg(expr("sum(lists - coalesce(previous.lists, 0)) AS step"))
        .filter("step != 0")
    )
    return (
        with_preceding_totals(
            feed_count_deltas,
            ["source_ip"],
            ["changed_at"],
            {"feeds": MergeableAggregate("sum", "step")},
        )
        .filter("coalesce(feeds, 0) IN (0, -step)")
        .selectExpr("source_ip", "changed_at", "step > 0 AS is_listed")
    )


def with_hunt_outcomes(events: DataFrame, entries: DataFrame) -> DataFrame:
    """Deduplicate events and add ``outcome`` and, for missed events, the address's next listing time as ``listed_at``.

    The outcome is ``known`` if the address was listed on arrival and is listed now, ``missed`` if only now,
    ``cleared`` if only on arrival, and ``unlisted`` otherwise. Addresses must match exactly, and a null address is
    never listed.
    """
    changes, duplicate_filter = run_concurrently(
        events.sparkSession,
        lambda: stage(get_listing_changes(entries)),
        lambda: BloomFilter(
            stage(
                events.groupBy("event_id")
                .count()
                .filter("count > 1")
                .select("event_id")
            )
        ),
    )
    current_states = stage(
        changes.groupBy("source_ip").agg(
            expr("max_by(is_listed, changed_at) AS was_listed")
        )
    )
    flagged = BloomFilter(current_states.select("source_ip")).mark(
        duplicate_filter.mark(events, "may_repeat"), "may_be_listed"
    )
    candidates = (
        flagged.filter("may_repeat OR may_be_listed").select(events.columns).distinct()
    )
    unlisted = flagged.filter("NOT (may_repeat OR may_be_listed)").selectExpr(
        *events.columns, "'unlisted' AS outcome"
    )

    # Each change row holds the state before that change, and the current-state row holds the state after the last one.
    # In descending order, an event sorts before a change with the same timestamp.
    interval_ends = changes.selectExpr(
        "source_ip", "changed_at AS received_at", "NOT is_listed AS was_listed"
    )
    interval_ends = interval_ends.unionByName(current_states, allowMissingColumns=True)
    timeline = candidates.unionByName(
        interval_ends, allowMissingColumns=True
    ).selectExpr("*", "received_at IS NULL AS is_present")
    interval_end_expr = (
        "IF(was_listed IS NULL, NULL, struct(is_present, received_at, was_listed))"
    )
    aggregates = {
        "next": MergeableAggregate("min", interval_end_expr),
        "now": MergeableAggregate("max", interval_end_expr),
    }
    outcome = """CASE WHEN now.was_listed THEN IF(next.was_listed, 'known', 'missed')
                      WHEN next.was_listed THEN 'cleared' ELSE 'unlisted' END"""
    classified = (
        with_preceding_totals(
            timeline,
            ["source_ip"],
            ["is_present", "received_at", "event_id"],
            aggregates,
            ascending=False,
        )
        .filter("was_listed IS NULL")
        .selectExpr("*", f"{outcome} AS outcome")
        .selectExpr(
            *events.columns,
            "outcome",
            "IF(outcome = 'missed', next.received_at, NULL) AS listed_at",
        )
    )
    return stage(classified).unionByName(unlisted, allowMissingColumns=True)
