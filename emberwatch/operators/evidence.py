"""Alert evidence: the log lines that triggered an alert, and other activity from its IP address around that time."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from emberwatch.functions.events import FAILED_LOGIN
from emberwatch.functions.times import (
    MICROS_PER_MINUTE,
    floor_div,
    floor_time,
    to_micros,
)
from emberwatch.operators.joins import LookupTable
from emberwatch.operators.timeline import MergeableAggregate, with_preceding_totals
from emberwatch.workspace import stage

# For each type of alert, the window that an event counts towards; null if it does not count.
TRIGGER_WINDOWS = {
    "brute_force_login": f"IF({FAILED_LOGIN}, {floor_time('ts', 5)}, NULL)",
    "port_scan": floor_time("ts", 60),
}
ALERT_KEY = ("alert_no", "alert_type", "source_ip")


def gather_evidence(
    alerts: DataFrame, events: DataFrame, context_minutes: int = 60
) -> DataFrame:
    """Return the ``line_id``, ``role`` and arrival-order ``position`` of each alert's events.

    Triggers are the events that the rule counted. Context is every other event from the same IP, on any source, that
    arrived within ``context_minutes`` of the first trigger. Events are joined only to alerts in the same time
    bucket, and an alert's events are numbered in slices, so a flood from one IP does not cause data skew.
    """
    stack_args = ", ".join(
        f"'{alert_type}', {window}" for alert_type, window in TRIGGER_WINDOWS.items()
    )
    windowed_events = events.selectExpr(
        "* EXCEPT (ts)",
        f"stack({len(TRIGGER_WINDOWS)}, {stack_args}) AS (alert_type, ts)",
    )
    join_keys = ["source_name", "source_ip", "alert_type", "ts"]
    joined = LookupTable(alerts.select("alert_no", *join_keys)).join_to(
        windowed_events, join_keys, spread_by=["line_id"]
    )
    triggers = stage(
        joined.selectExpr(*ALERT_KEY, "line_id", "received_at", "true AS is_trigger")
    )

    context_micros = context_minutes * MICROS_PER_MINUTE
    received_micros = to_micros("received_at")
    anchors = triggers.groupBy(*ALERT_KEY).agg(
        expr(f"min({received_micros}) AS anchor")
    )
    buckets = f"sequence({floor_div(f'(anchor - {context_micros})', context_micros + 1)}, {floor_div(f'(anchor + {context_micros})', context_micros + 1)})"
    bucketed_events = events.withColumn(
        "cell", expr(floor_div(received_micros, context_micros + 1))
    )
    context_events = (
        LookupTable(stage(anchors.selectExpr("*", f"explode({buckets}) AS cell")))
        .join_to(bucketed_events, ["source_ip", "cell"], spread_by=["line_id"])
        .filter(f"abs({received_micros} - anchor) <= {context_micros}")
        .selectExpr(*ALERT_KEY, "line_id", "received_at", "false")
    )
    evidence = (
        triggers.union(context_events)
        .groupBy(*ALERT_KEY, "line_id", "received_at")
        .agg(expr("IF(any(is_trigger), 'trigger', 'context') AS role"))
    )
    numbered = with_preceding_totals(
        evidence,
        ["alert_no"],
        ["received_at", "line_id"],
        {"earlier": MergeableAggregate("sum", "1L")},
    )
    return numbered.selectExpr(
        *ALERT_KEY, "line_id", "role", "coalesce(earlier, 0) + 1 AS position"
    )
