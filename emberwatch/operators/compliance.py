"""Monthly evidence for security audits.

Each control returns rows with ``period_start``, ``control``, ``subject``, the number of items ``checked`` and
the number of ``exceptions`` among them.
"""

from __future__ import annotations

from datetime import date
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from emberwatch.functions.events import FAILED_LOGIN, SUCCESSFUL_LOGIN
from emberwatch.functions.text import map_lookup, quote
from emberwatch.functions.times import date_literal
from emberwatch.operators.alerts import filter_by_min_severity
from emberwatch.operators.series import count_by_address
from emberwatch.workspace import checkpoint

# Requirement text for each control.
REQUIREMENTS = {
    "login_attribution": "Every successful login names its account, address and time.",
    "shared_accounts": "Nobody logs in directly with a shared administrator account.",
    "guessing_limited": "No address fails more than ten logins on a source in five minutes.",
    "alert_review": "Every warning and critical alert has an analyst's verdict.",
    "log_coverage": "Every enabled source delivers events on each day on which the collector runs.",
    "source_inventory": "Every source that delivers events is in the configuration.",
    "retention": "Nothing is held beyond its retention period.",
}
SHARED_ACCOUNTS = ("root", "admin", "administrator")


def evaluate_login_controls(events: DataFrame) -> DataFrame:
    """Evaluate the login controls per source, deduplicating redelivered events."""
    attempts = (
        events.filter(f"{SUCCESSFUL_LOGIN} OR {FAILED_LOGIN}")
        .select(
            "event_id",
            "source_name",
            "received_at",
            "ts",
            "source_ip",
            "user_name",
            "action",
        )
        .distinct()
    )
    exception_predicates = {
        "login_attribution": "user_name IS NULL OR source_ip IS NULL OR ts IS NULL",
        "shared_accounts": f"lower(user_name) IN {SHARED_ACCOUNTS}",
    }
    failure_counts = count_by_address(attempts.filter(FAILED_LOGIN))
    return _evaluate_controls(
        attempts.filter(SUCCESSFUL_LOGIN),
        "received_at",
        "source_name",
        exception_predicates,
    ).unionByName(
        _evaluate_controls(
            failure_counts,
            "window_start",
            "source_name",
            {"guessing_limited": "event_count > 10"},
        )
    )


def evaluate_review_control(alerts: DataFrame) -> DataFrame:
    """Check that alerts at or above WARNING have an analyst verdict, per severity."""
    return _evaluate_controls(
        filter_by_min_severity(alerts, "WARNING"),
        "ts",
        "severity",
        {"alert_review": "verdict IS NULL"},
    )


def evaluate_retention_control(
    df: DataFrame, dataset: str, date_column: str, cutoff_date: date
) -> DataFrame:
    """Check a dataset for rows dated before its retention cutoff."""
    return _evaluate_controls(
        df,
        date_column,
        quote(dataset),
        {"retention": f"date({date_column}) < {date_literal(cutoff_date)}"},
    )


def evaluate_coverage_controls(events: DataFrame, sources: DataFrame) -> DataFrame:
    """Count the days on which enabled sources delivered no events, and on which unconfigured sources delivered any."""
    delivered = checkpoint(
        events.selectExpr(
            "source_name", "date(received_at) AS day", "true AS heard"
        ).distinct()
    )
    collector_days = delivered.selectExpr("collect_set(day)").first()[0]
    days_array = (
        f"CAST(array({', '.join(map(date_literal, collector_days))}) AS ARRAY<DATE>)"
    )
    expected = sources.filter("enabled IS NOT FALSE").selectExpr(
        "source_name", f"explode({days_array}) AS day"
    )
    coverage = expected.join(delivered, ["source_name", "day"], "left")
    inventory = delivered.join(sources, "source_name", "left")
    return _evaluate_controls(
        coverage, "day", "source_name", {"log_coverage": "heard IS NULL"}
    ).unionByName(
        _evaluate_controls(
            inventory,
            "day",
            "source_name",
            {"source_inventory": "source_order IS NULL"},
        )
    )


def build_evidence_report(*controls: DataFrame) -> DataFrame:
    """Union the control results and add each row's ``status`` and ``requirement`` text."""
    return reduce(DataFrame.unionByName, controls).selectExpr(
        "*",
        "IF(exceptions = 0, 'met', 'exceptions') AS status",
        f"{map_lookup('control', REQUIREMENTS, default='')} AS requirement",
    )


def _evaluate_controls(
    df: DataFrame, date_column: str, subject: str, exception_predicates: dict[str, str]
) -> DataFrame:
    stack_args = ", ".join(
        f"'{control}', {predicate}"
        for control, predicate in exception_predicates.items()
    )
    return (
        df.selectExpr(
            f"trunc(date({date_column}), 'MONTH') AS period_start",
            f"{subject} AS subject",
            f"stack({len(exception_predicates)}, {stack_args}) AS (control, is_exception)",
        )
        .groupBy("period_start", "control", "subject")
        .agg(expr("count(*) AS checked"), expr("count_if(is_exception) AS exceptions"))
    )
