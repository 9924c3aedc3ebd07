"""Threshold rules over events.

A rule is a function from events to findings. A finding has ``source_name``, ``window_start``, ``alert_type``
and ``severity``, usually a ``source_ip`` and a ``description``, and any supporting metrics. Rules fire
strictly above their threshold, and evaluate each source and tumbling window independently.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass, field, replace
from types import MappingProxyType
from typing import Any

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from emberwatch.functions.events import (
    CLIENT_ERROR,
    FAILED_LOGIN,
    SERVER_ERROR,
    WEB_PROBE,
)
from emberwatch.functions.text import quote
from emberwatch.operators.joins import LookupTable
from emberwatch.operators.series import SERIES_KEY, count_by_address, with_window_start
from emberwatch.sources.tables import empty_table
from emberwatch.workspace import checkpoint

FINDING_SCHEMA = """source_name STRING, alert_type STRING, window_start TIMESTAMP_NTZ, source_ip STRING,
    severity STRING, event_count BIGINT, threshold BIGINT, unique_ports BIGINT, total_connections BIGINT,
    description STRING"""


def brute_force_severity(count_expr: str, threshold: int) -> str:
    """Build a SQL expression that is CRITICAL above twice the threshold and HIGH otherwise."""
    return f"IF({count_expr} > {2 * threshold}, 'CRITICAL', 'HIGH')"


def brute_force(
    events: DataFrame,
    threshold: int = 10,
    window_minutes: int = 5,
    severity: str | None = None,
) -> DataFrame:
    """Detect addresses with too many failed logins. If ``severity`` is not set, it is derived from the count."""
    description = f"Detected %d failed logins from %s in {window_minutes} min"
    return (
        count_by_address(events.filter(FAILED_LOGIN), window_minutes)
        .filter(f"event_count > {threshold}")
        .selectExpr(
            *SERIES_KEY,
            "'brute_force_login' AS alert_type",
            f"{quote(severity) if severity else brute_force_severity('event_count', threshold)} AS severity",
            "event_count",
            f"bigint({threshold}) AS threshold",
            f"printf('{description}', event_count, source_ip) AS description",
        )
    )


def port_profiles(events: DataFrame, window_minutes: int = 60) -> DataFrame:
    """Return the exact distinct port count and the event count per source, window and address."""
    profiles = count_by_address(
        events, window_minutes, unique_ports="count(DISTINCT port)"
    )
    return profiles.selectExpr(
        *SERIES_KEY, "unique_ports", "event_count AS total_connections"
    )


def find_port_scan_profiles(
    events: DataFrame,
    threshold: int,
    window_minutes: int,
    port_count_expr: str = "count(DISTINCT port)",
) -> DataFrame:
    """Return the ``port_profiles`` above the threshold, counting ports with the aggregate ``port_count_expr``.

    Most events have no port, so they are filtered out for detection and counted only for the few flagged windows.
    """
    port_counts = count_by_address(
        events.filter("port IS NOT NULL"), window_minutes, unique_ports=port_count_expr
    )
    scans = LookupTable(
        checkpoint(
            port_counts.filter(f"unique_ports > {threshold}").drop("event_count")
        )
    )
    connections = scans.join_to(
        with_window_start(events, window_minutes), SERIES_KEY, spread_by=["ts"]
    )
    return connections.groupBy(*SERIES_KEY, "unique_ports").agg(
        expr("count(*) AS total_connections")
    )


def port_scan(
    events: DataFrame,
    threshold: int = 50,
    window_minutes: int = 60,
    severity: str = "HIGH",
) -> DataFrame:
    """Detect addresses with too many distinct ports, regardless of the event action."""
    description = "Potential port scan: %d unique ports from %s"
    return find_port_scan_profiles(events, threshold, window_minutes).selectExpr(
        *SERIES_KEY,
        *_label_exprs("port_scan", severity),
        "unique_ports",
        "total_connections",
        f"printf('{description}', unique_ports, source_ip) AS description",
    )


def http_errors(
    events: DataFrame,
    threshold: int = 50,
    window_minutes: int = 5,
    severity: str = "WARNING",
) -> DataFrame:
    """Detect windows in which a source returns too many HTTP client or server errors, across all addresses."""
    return (
        with_window_start(events.filter("status IS NOT NULL"), window_minutes)
        .groupBy("source_name", "window_start")
        .agg(
            expr(f"count_if({CLIENT_ERROR}) + count_if({SERVER_ERROR}) AS error_count"),
            expr(f"count_if({CLIENT_ERROR}) AS client_errors"),
            expr(f"count_if({SERVER_ERROR}) AS server_errors"),
            expr("count(*) AS request_count"),
        )
        .filter(f"error_count > {threshold}")
        .selectExpr(
            "*",
            *_label_exprs("http_error_spike", severity),
            f"printf('%d of %d requests failed in {window_minutes} min', error_count, request_count) AS description",
        )
    )


def reconnaissance(
    events: DataFrame,
    threshold: int = 50,
    window_minutes: int = 5,
    severity: str = "WARNING",
) -> DataFrame:
    """Detect addresses that trigger a burst of Forbidden and Not Found responses."""
    probes = count_by_address(
        events.filter(WEB_PROBE),
        window_minutes,
        forbidden_count="count_if(status = 403)",
        distinct_paths="count(DISTINCT path)",
        first_ts="min(ts)",
        last_ts="max(ts)",
    ).withColumnRenamed("event_count", "probe_count")
    return probes.filter(f"probe_count > {threshold}").selectExpr(
        "*",
        *_label_exprs("reconnaissance", severity),
        "printf('%s probed %d paths with %d requests', source_ip, distinct_paths, probe_count) AS description",
    )


def address_surge(
    events: DataFrame,
    threshold: int = 100,
    window_minutes: int = 60,
    severity: str = "WARNING",
) -> DataFrame:
    """Detect windows in which a source sees too many distinct addresses; ``new_ips`` counts those new to it."""
    first_window = "min(window_start) OVER (PARTITION BY source_name, source_ip)"
    return (
        count_by_address(events, window_minutes)
        .selectExpr("*", f"window_start = {first_window} AS is_new")
        .groupBy("source_name", "window_start")
        .agg(
            expr("count(*) AS unique_ips"),
            expr("count_if(is_new) AS new_ips"),
            expr("sum(event_count) AS event_count"),
        )
        .filter(f"unique_ips > {threshold}")
        .selectExpr(
            "*",
            *_label_exprs("address_surge", severity),
            f"printf('%d addresses in {window_minutes} min, %d of them new', unique_ips, new_ips) AS description",
        )
    )


def hot_endpoint(
    events: DataFrame,
    threshold: int = 100,
    window_minutes: int = 5,
    severity: str = "WARNING",
) -> DataFrame:
    """Detect endpoints (paths without the query string) that receive too many requests."""
    return (
        with_window_start(events.filter("path IS NOT NULL"), window_minutes)
        .groupBy(
            "source_name",
            "window_start",
            expr("substring_index(path, '?', 1) AS endpoint"),
        )
        .agg(
            expr("count(*) AS call_count"),
            expr("count(DISTINCT source_ip) AS unique_ips"),
        )
        .filter(f"call_count > {threshold}")
        .selectExpr(
            "*",
            *_label_exprs("hot_endpoint", severity),
            f"printf('%s was called %d times in {window_minutes} min', endpoint, call_count) AS description",
        )
    )


@dataclass(frozen=True)
class Rule:
    """A rule function, the event columns it reads besides source and time, and the settings to call it with."""

    find: Callable[..., DataFrame]
    reads: Sequence[str]
    settings: Mapping[str, Any] = field(default_factory=dict)

    def configured(self, **settings: Any) -> Rule:
        return replace(self, settings={**self.settings, **settings})


# Registry of rules that a configuration can select by name, followed by the defaults.
RULES: Mapping[str, Rule] = MappingProxyType(
    {
        "brute_force": Rule(brute_force, reads=("source_ip", "action")),
        "port_scan": Rule(port_scan, reads=("source_ip", "port")),
        "http_errors": Rule(http_errors, reads=("status",)),
        "reconnaissance": Rule(reconnaissance, reads=("source_ip", "status", "path")),
        "address_surge": Rule(address_surge, reads=("source_ip",)),
        "hot_endpoint": Rule(hot_endpoint, reads=("source_ip", "path")),
    }
)
DEFAULT_RULE_NAMES = ("brute_force", "port_scan")
DEFAULT_RULES = tuple(RULES[name] for name in DEFAULT_RULE_NAMES)


def get_required_columns(rules: Sequence[Rule]) -> list[str]:
    """Return the event columns required by the given rules."""
    return list(
        dict.fromkeys(
            ["source_name", "ts", *(name for rule in rules for name in rule.reads)]
        )
    )


def run_rules(events: DataFrame, rules: Sequence[Rule] = DEFAULT_RULES) -> DataFrame:
    """Run the rules and union their findings, adding each rule's list index as ``rule_order``.

    Each rule scans the events separately. A rule is skipped if any column it reads is missing.
    """
    findings = empty_table(events.sparkSession, f"{FINDING_SCHEMA}, rule_order INT")
    for rule_order, rule in enumerate(rules):
        if set(rule.reads) <= set(events.columns):
            rule_findings = rule.find(events, **rule.settings).selectExpr(
                "*", f"{rule_order} AS rule_order"
            )
            findings = findings.unionByName(rule_findings, allowMissingColumns=True)
    return findings


def _label_exprs(alert_type: str, severity: str) -> tuple[str, str]:
    return f"{quote(alert_type)} AS alert_type", f"{quote(severity)} AS severity"
