"""Jobs that detect known attack patterns in structured events."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from emberwatch.operators import logins, rules
from emberwatch.operators.attack_graphs import find_campaigns
from emberwatch.operators.rule_table import validate_rule_settings, run_rule_settings
from emberwatch.operators.traffic import find_cross_family_suspects
from emberwatch.sources.store import publish
from emberwatch.sources.tables import read_table
from emberwatch.workspace import output_folder

# Metadata columns that a rule adds to its metrics so they can be raised as an alert.
ALERT_LABELS = ("alert_type", "severity", "description")


def brute_force_logins(
    spark: SparkSession, data_dir: str, threshold: int = 10, window_minutes: int = 5
) -> DataFrame:
    """Return IP addresses whose failed login count in a window exceeds the threshold."""
    return rules.brute_force(_events(spark, data_dir), threshold, window_minutes)


def port_scans(
    spark: SparkSession, data_dir: str, threshold: int = 50, window_minutes: int = 60
) -> DataFrame:
    """Return IP addresses whose distinct port count in a window exceeds the threshold."""
    return rules.port_scan(_events(spark, data_dir), threshold, window_minutes)


def port_profiles(
    spark: SparkSession, data_dir: str, window_minutes: int = 60
) -> DataFrame:
    """Count distinct ports and connections per IP address with port data, for tuning the scan threshold."""
    return rules.port_profiles(_events(spark, data_dir), window_minutes).filter(
        "unique_ports > 0"
    )


def http_error_spikes(
    spark: SparkSession, data_dir: str, threshold: int = 50, window_minutes: int = 5
) -> DataFrame:
    """Return windows in which a web source's HTTP errors spike, which may indicate an attack or an outage."""
    return rules.http_errors(
        _events(spark, data_dir), threshold, window_minutes
    ).selectExpr(
        "source_name",
        "window_start",
        "severity",
        "error_count",
        "client_errors",
        "server_errors",
        "request_count",
    )


def reconnaissance_spikes(
    spark: SparkSession, data_dir: str, threshold: int = 50, window_minutes: int = 5
) -> DataFrame:
    """Return IP addresses that probe a web source for forbidden or nonexistent paths."""
    return rules.reconnaissance(
        _events(spark, data_dir), threshold, window_minutes
    ).drop(*ALERT_LABELS)


def unique_ip_surges(
    spark: SparkSession, data_dir: str, threshold: int = 100, window_minutes: int = 60
) -> DataFrame:
    """Return windows in which a source's distinct IP count surges, with the number of IPs new to that source."""
    return rules.address_surge(
        _events(spark, data_dir), threshold, window_minutes
    ).drop(*ALERT_LABELS)


def hot_endpoints(
    spark: SparkSession, data_dir: str, threshold: int = 100, window_minutes: int = 5
) -> DataFrame:
    """Return endpoints with high request volume and their distinct IP counts."""
    return rules.hot_endpoint(_events(spark, data_dir), threshold, window_minutes).drop(
        *ALERT_LABELS
    )


def configured_rules(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Run the rules in ``rule_settings`` and return their findings. Invalid rows are stored with the reason."""
    settings = read_table(spark, data_dir, "rule_settings")
    invalid_settings = validate_rule_settings(settings).filter("problem IS NOT NULL")
    publish(invalid_settings, f"{output_folder(spark, output_dir)}/unusable_settings")
    return run_rule_settings(_events(spark, data_dir), settings)


def sliding_brute_force(
    spark: SparkSession, data_dir: str, threshold: int = 10, window_seconds: int = 300
) -> DataFrame:
    """Detect brute-force logins with a sliding window, catching bursts that span tumbling window boundaries."""
    return logins.detect_sliding_window_attacks(
        _events(spark, data_dir), threshold, window_seconds
    )


def password_spraying(
    spark: SparkSession, data_dir: str, threshold: int = 10, window_minutes: int = 60
) -> DataFrame:
    """Return IP addresses that try many distinct accounts, counted across all sources."""
    return logins.detect_password_spraying(
        _events(spark, data_dir), threshold, window_minutes
    )


def login_after_failures(
    spark: SparkSession, data_dir: str, threshold: int = 10, window_seconds: int = 300
) -> DataFrame:
    """Detect likely account compromises: successful logins right after repeated failures from the same IP address."""
    return logins.find_successes_after_failures(
        _events(spark, data_dir), threshold, window_seconds
    )


def cross_source_correlation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return IP addresses with suspicious activity in more than one log family on the same day."""
    return find_cross_family_suspects(_events(spark, data_dir))


def attack_campaigns(
    spark: SparkSession, data_dir: str, window_minutes: int = 60
) -> DataFrame:
    """Group IP addresses into campaigns by the accounts they jointly target."""
    return find_campaigns(_events(spark, data_dir), window_minutes)


def _events(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "security_events")
