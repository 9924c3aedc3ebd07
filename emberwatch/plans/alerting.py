"""Jobs that create alerts from submissions and support alert analysis and incident response."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from emberwatch.functions.alerts import alert_id
from emberwatch.operators import alerts, response
from emberwatch.operators.alerts import DEDUP_WINDOW_SECONDS
from emberwatch.session import run_concurrently
from emberwatch.sources.store import publish
from emberwatch.sources.tables import read_table
from emberwatch.workspace import output_folder


def alert_intake(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    window_seconds: float = DEDUP_WINDOW_SECONDS,
) -> DataFrame:
    """Deduplicate submitted findings, write them as numbered alerts and quarantine incomplete submissions."""
    output_path = output_folder(spark, output_dir)
    submissions = read_table(spark, data_dir, "incoming_alerts")

    def publish_alerts() -> DataFrame:
        deduplicated = alerts.raise_alerts(
            alerts.submissions_to_alerts(submissions), window_seconds=window_seconds
        )
        return publish(deduplicated, f"{output_path}/alerts")

    published_alerts, _ = run_concurrently(
        spark,
        publish_alerts,
        lambda: publish(
            alerts.get_rejected_submissions(submissions), f"{output_path}/quarantine"
        ),
    )
    return published_alerts.selectExpr(
        f"{alert_id()} AS alert_id", "* EXCEPT (alert_no, received_at)"
    )


def alert_storm_audit(
    spark: SparkSession, data_dir: str, window_seconds: float = DEDUP_WINDOW_SECONDS
) -> DataFrame:
    """Report whether deduplication keeps each submission and, if not, which alert suppresses it."""
    return alerts.audit_deduplication(
        read_table(spark, data_dir, "incoming_alerts"), window_seconds
    )


def alert_statistics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count stored alerts overall, by severity and by type."""
    return alerts.count_alerts(read_table(spark, data_dir, "alert_history"))


def previous_incidents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Enrich each alert with its IP's incident history to identify repeat offenders."""
    history = read_table(spark, data_dir, "alert_history").select(
        "alert_no", "source_ip", "ts", "alert_type"
    )
    return alerts.with_previous_incidents(history).drop("alert_type")


def false_positive_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the monthly false positive rate for each alert type."""
    return alerts.compute_monthly_false_positive_rates(
        read_table(spark, data_dir, "alert_history")
    )


def incident_tickets(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    min_severity: str = "WARNING",
    max_gap_minutes: int = 60,
) -> DataFrame:
    """Bundle each address's related alerts into one stored ticket."""
    filtered_alerts = alerts.filter_by_min_severity(
        read_table(spark, data_dir, "alert_history"), min_severity
    )
    return publish(
        response.tickets(filtered_alerts, max_gap_minutes),
        f"{output_folder(spark, output_dir)}/tickets",
    )


def address_block_list(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    block_hours: int = 24,
) -> DataFrame:
    """Write temporary blocks for IPs with critical alerts, including the traffic they would have blocked."""
    blocks = response.build_address_blocks(
        read_table(spark, data_dir, "incoming_alerts"), block_hours
    )
    blocks_with_traffic = response.with_blocked_traffic(
        blocks, read_table(spark, data_dir, "security_events")
    )
    return publish(
        blocks_with_traffic, f"{output_folder(spark, output_dir)}/block_list"
    )
