"""Threshold rules configured as rows of a table, each with its own source, threshold, window and severity."""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from emberwatch.functions.events import FAILED_LOGIN, HTTP_ERROR
from emberwatch.functions.text import quote
from emberwatch.functions.times import floor_time
from emberwatch.operators.joins import LookupTable
from emberwatch.operators.series import with_window_start


class RuleKind(NamedTuple):
    """A rule type's event filter (``watches``), grouping key (``subject``) and default settings."""

    watches: str
    subject: str
    threshold: int
    window_minutes: int
    severity: str
    counts_ports: bool = False


RULE_KINDS = {
    "brute_force": RuleKind(FAILED_LOGIN, "source_ip", 10, 5, "CRITICAL"),
    "port_scan": RuleKind(
        "port IS NOT NULL", "source_ip", 50, 60, "HIGH", counts_ports=True
    ),
    "http_errors": RuleKind(HTTP_ERROR, "'*'", 50, 5, "WARNING"),
}


def validate_rule_settings(settings: DataFrame) -> DataFrame:
    """Add a ``problem`` column with the reason each setting cannot run, or null if it can."""
    return settings.selectExpr(
        "*",
        f"""CASE WHEN NOT enabled THEN 'disabled'
                 WHEN rule_name NOT IN ({", ".join(map(quote, RULE_KINDS))}) THEN 'unknown_rule'
                 WHEN threshold < 0 THEN 'negative_threshold'
                 WHEN window_minutes < 1 THEN 'window_too_short' END AS problem""",
    )


def run_rule_settings(events: DataFrame, settings: DataFrame) -> DataFrame:
    """Evaluate all valid, enabled settings in a single scan of the events.

    Events are pre-aggregated by minute, the granularity of all windows. Only those counts are joined
    to the source-specific and global settings.
    """
    observation_structs = ", ".join(
        f"named_struct('rule_name', '{name}', 'subject', IF({kind.watches}, {kind.subject}, NULL), "
        f"'port', IF({kind.counts_ports}, port, NULL))"
        for name, kind in RULE_KINDS.items()
    )
    minute_counts = (
        with_window_start(events, 1, "minute")
        .selectExpr("source_name", "minute", f"inline(array({observation_structs}))")
        .filter("subject IS NOT NULL")
        .groupBy("rule_name", "source_name", "minute", "subject", "port")
        .agg(expr("count(*) AS events"))
        .selectExpr(
            "*",
            f"explode(array({_scope_join_key('source_name')}, {_scope_join_key('NULL')})) AS scope",
        )
    )
    active_settings = (
        validate_rule_settings(settings)
        .filter("problem IS NULL")
        .selectExpr(
            "setting_id",
            "rule_name",
            f"{_scope_join_key('source_name')} AS scope",
            *map(_setting_or_default, ("threshold", "window_minutes", "severity")),
        )
    )
    window_start = expr(f"{floor_time('minute', 'window_minutes')} AS window_start")
    return (
        LookupTable(active_settings)
        .join_to(minute_counts, ["rule_name", "scope"], spread_by=["minute", "subject"])
        .groupBy(
            "setting_id",
            "source_name",
            window_start,
            "subject",
            "rule_name",
            "threshold",
            "severity",
        )
        .agg(expr("coalesce(nullif(count(DISTINCT port), 0), sum(events)) AS observed"))
        .filter("observed > threshold")
        .selectExpr("* EXCEPT (threshold, severity)", "threshold", "severity")
    )


def _scope_join_key(source_name: str) -> str:
    """Build the join key for one source, or for all sources if null. A prefix keeps the two from colliding."""
    return f"coalesce(concat('only ', {source_name}), 'all')"


def _setting_or_default(setting: str) -> str:
    defaults = " ".join(
        f"WHEN '{name}' THEN {getattr(kind, setting)!r}"
        for name, kind in RULE_KINDS.items()
    )
    return f"coalesce({setting}, CASE rule_name {defaults} END) AS {setting}"
