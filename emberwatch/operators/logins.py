"""Detect account attacks that fixed windows miss, and build the login audit trail."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from emberwatch.functions.events import (
    CLIENT_KEY,
    FAILED_LOGIN,
    SUCCESSFUL_LOGIN,
    HAS_TIMESTAMP_AND_IP,
)
from emberwatch.functions.times import MICROS_PER_SECOND
from emberwatch.operators.joins import LookupTable
from emberwatch.operators.series import with_window_start
from emberwatch.operators.timeline import (
    MergeableAggregate,
    count_by_timestamp,
    sessions,
    with_preceding_totals,
    with_trailing_count,
)
from emberwatch.workspace import checkpoint


def detect_sliding_window_attacks(
    events: DataFrame, threshold: int = 10, window_seconds: int = 300
) -> DataFrame:
    """Detect brute-force attacks with a sliding window ending at each failure, so no window boundary can split them.

    A failure is "hot" if its window contains more than ``threshold`` failures. Hot failures less than one window
    apart are grouped into a single attack.
    """
    max_gap_micros = window_seconds * MICROS_PER_SECOND - 1
    counts = count_by_timestamp(
        events.filter(f"{FAILED_LOGIN} AND {HAS_TIMESTAMP_AND_IP}"),
        CLIENT_KEY,
        failures="true",
    )
    over_threshold = with_trailing_count(
        counts, CLIENT_KEY, "failures", 0, max_gap_micros
    ).filter(f"trailing_count > {threshold}")
    aggregates = {
        "hot_failures": MergeableAggregate("sum", "failures"),
        "peak_count": MergeableAggregate("max", "trailing_count"),
    }
    attacks = sessions(over_threshold, CLIENT_KEY, max_gap_micros, aggregates)
    return attacks.withColumnsRenamed(
        {"first_ts": "first_hot_ts", "last_ts": "last_hot_ts"}
    )


def find_successes_after_failures(
    events: DataFrame, threshold: int = 10, window_seconds: int = 300
) -> DataFrame:
    """Return successful logins whose IP address had more than ``threshold`` failures in the preceding window."""
    attempts = events.filter(
        f"({FAILED_LOGIN} OR {SUCCESSFUL_LOGIN}) AND {HAS_TIMESTAMP_AND_IP}"
    )
    counts = count_by_timestamp(
        attempts, CLIENT_KEY, failures=FAILED_LOGIN, successes=SUCCESSFUL_LOGIN
    )
    over_threshold = (
        with_trailing_count(
            counts,
            CLIENT_KEY,
            "failures",
            1,
            window_seconds * MICROS_PER_SECOND,
            asked="successes > 0",
        )
        .filter(f"trailing_count > {threshold}")
        .selectExpr(
            *CLIENT_KEY,
            "ts",
            "trailing_count AS failed_logins",
            "trailing_last_ts AS last_failure_ts",
        )
    )
    return (
        LookupTable(checkpoint(over_threshold))
        .join_to(
            events.filter(SUCCESSFUL_LOGIN), [*CLIENT_KEY, "ts"], spread_by=["event_id"]
        )
        .selectExpr(
            "event_id",
            *CLIENT_KEY,
            "user_name",
            "hostname",
            "ts",
            "failed_logins",
            "last_failure_ts",
        )
        .distinct()
    )


def find_failures_after_probes(
    events: DataFrame, is_probe: str, window_seconds: int = 3600
) -> DataFrame:
    """Return failures whose IP address sent a probe in the window up to and including the failure's timestamp.

    ``events`` must contain only probes and failures.
    """
    counts = count_by_timestamp(
        events, ["source_ip"], probes=is_probe, failures=f"NOT {is_probe}"
    )
    preceding_probes = (
        with_trailing_count(
            counts,
            ["source_ip"],
            "probes",
            0,
            window_seconds * MICROS_PER_SECOND,
            asked="failures > 0",
        )
        .filter("trailing_count > 0")
        .selectExpr(
            "source_ip",
            "ts",
            "trailing_count AS probe_count",
            "trailing_last_ts AS last_probe_ts",
        )
    )
    failures = events.filter(f"NOT {is_probe}")
    return LookupTable(checkpoint(preceding_probes)).join_to(
        failures, ["source_ip", "ts"], spread_by=["event_id"]
    )


def detect_password_spraying(
    events: DataFrame, threshold: int = 10, window_minutes: int = 60
) -> DataFrame:
    """Return IPs with failed logins on more than ``threshold`` distinct accounts in a window, across all sources."""
    return (
        with_window_start(
            events.filter(
                f"{FAILED_LOGIN} AND {HAS_TIMESTAMP_AND_IP} AND user_name IS NOT NULL"
            ),
            window_minutes,
        )
        .groupBy("window_start", "source_ip")
        .agg(
            expr("count(DISTINCT user_name) AS account_count"),
            expr("count(*) AS failed_logins"),
            expr("count(DISTINCT source_name) AS source_count"),
        )
        .filter(f"account_count > {threshold}")
    )


def build_audit_trail(events: DataFrame) -> DataFrame:
    """Return each successful login with the account's previous login, failures since, and whether the IP is new.

    Each account's events are ordered by timestamp, then by ID. Redelivered events are deduplicated.
    """
    login_columns = (
        "event_id",
        "user_name",
        "ts",
        "source_name",
        "hostname",
        "source_ip",
    )
    attempts = (
        events.filter(
            f"({FAILED_LOGIN} OR {SUCCESSFUL_LOGIN}) AND ts IS NOT NULL AND user_name IS NOT NULL"
        )
        .selectExpr(*login_columns, f"{FAILED_LOGIN} AS failed")
        .distinct()
    )
    failure_aggregates = {"failures": MergeableAggregate("sum", "IF(failed, 1, NULL)")}
    logins = checkpoint(
        with_preceding_totals(
            attempts, ["user_name"], ["ts", "event_id"], failure_aggregates
        ).filter("NOT failed")
    )

    first_logins_per_ip = (
        logins.filter("source_ip IS NOT NULL")
        .groupBy("user_name", "source_ip")
        .agg(expr("min(struct(ts, event_id)).event_id AS event_id"))
        .selectExpr("event_id", "true AS first_visit")
    )
    login_aggregates = {
        "previous_login_ts": MergeableAggregate("max", "ts"),
        "previous_failures": MergeableAggregate("max", "failures"),
    }
    return (
        with_preceding_totals(
            logins, ["user_name"], ["ts", "event_id"], login_aggregates
        )
        .join(first_logins_per_ip, "event_id", "left")
        .selectExpr(
            *login_columns,
            "previous_login_ts",
            "coalesce(failures, 0) - coalesce(previous_failures, 0) AS failures_since",
            "IF(source_ip IS NULL, NULL, first_visit IS NOT NULL) AS new_address",
        )
    )
