"""Incident response outputs: tickets that group related alerts, and temporary address blocks."""

from __future__ import annotations

from pyspark.sql import DataFrame

from emberwatch.functions.alerts import SEVERITIES, alert_severity, severity_rank
from emberwatch.functions.events import SUCCESSFUL_LOGIN, HAS_TIMESTAMP_AND_IP
from emberwatch.functions.text import map_lookup
from emberwatch.functions.times import MICROS_PER_HOUR, MICROS_PER_MINUTE
from emberwatch.operators.timeline import (
    MergeableAggregate,
    sessions,
    with_sums_between,
)


def tickets(alerts: DataFrame, max_gap_minutes: int = 60) -> DataFrame:
    """Sessionize each address's alerts by ``max_gap_minutes`` into tickets, each with its highest alert severity."""
    aggregates = {
        "first_alert_no": MergeableAggregate("min", "alert_no"),
        "alert_count": MergeableAggregate("sum", "1"),
        "top_rank": MergeableAggregate("max", severity_rank("severity")),
    }
    severity = map_lookup(
        "top_rank", dict(enumerate(SEVERITIES, start=1)), default=SEVERITIES[0]
    )
    alert_sessions = sessions(
        alerts.filter(HAS_TIMESTAMP_AND_IP),
        ["source_ip"],
        max_gap_minutes * MICROS_PER_MINUTE,
        aggregates,
        kinds="alert_type",
    )
    return alert_sessions.selectExpr(
        "source_ip",
        "first_ts AS opened_at",
        "last_ts AS last_alert_at",
        "first_alert_no",
        "alert_count",
        f"{severity} AS severity",
        "kinds AS alert_types",
    )


def build_address_blocks(submissions: DataFrame, block_hours: int = 24) -> DataFrame:
    """Block each critical submission's address for ``block_hours``, merging overlapping or adjacent intervals."""
    critical = submissions.filter(
        f"{alert_severity('severity')} = 'CRITICAL' AND {HAS_TIMESTAMP_AND_IP}"
    )
    return sessions(
        critical,
        ["source_ip"],
        block_hours * MICROS_PER_HOUR,
        {"alert_count": MergeableAggregate("sum", "1")},
    ).selectExpr(
        "source_ip",
        "first_ts AS block_start",
        f"last_ts + INTERVAL '{block_hours}' HOUR AS block_end",
        "alert_count",
    )


def with_blocked_traffic(blocks: DataFrame, events: DataFrame) -> DataFrame:
    """Add the counts of events and successful logins that each block would have stopped."""
    sum_exprs = {"stopped_events": "1", "stopped_logins": SUCCESSFUL_LOGIN}
    return with_sums_between(
        blocks, events, ["source_ip"], "block_start", "block_end", sum_exprs
    )
