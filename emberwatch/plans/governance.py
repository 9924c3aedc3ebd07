"""Audit jobs: the login audit trail, data retention, and monthly compliance evidence."""

from __future__ import annotations

from datetime import date, timedelta
from functools import partial, reduce
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession

from emberwatch.config import RetentionSettings
from emberwatch.functions.times import date_literal
from emberwatch.operators import compliance
from emberwatch.operators.logins import build_audit_trail
from emberwatch.session import run_concurrently
from emberwatch.sources.retention import DailyPartitionedCopy
from emberwatch.sources.store import publish
from emberwatch.sources.tables import read_table
from emberwatch.workspace import checkpoint, output_folder

DEFAULT_RUN_DATE = date(2024, 3, 11)


class RetentionPolicy(NamedTuple):
    """A dataset's source table, timestamp column, and earliest date to retain."""

    table: str
    dated_by: str
    keep_from: date


def build_retention_policies(
    run_date: date, retention: RetentionSettings
) -> dict[str, RetentionPolicy]:
    return {
        "raw_logs": RetentionPolicy(
            "log_lines", "received_at", run_date - timedelta(retention.raw_logs_days)
        ),
        "alerts": RetentionPolicy(
            "alert_history", "ts", run_date - timedelta(retention.alerts_days)
        ),
        "reports": RetentionPolicy(
            "report_archive", "created_at", run_date - timedelta(retention.reports_days)
        ),
    }


def login_audit_trail(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write every successful login with the previous login, the failures since then, and whether the IP is new."""
    trail = build_audit_trail(read_table(spark, data_dir, "security_events"))
    return publish(trail, f"{output_folder(spark, output_dir)}/login_audit")


def retention_purge(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    run_date: date = DEFAULT_RUN_DATE,
    retention: RetentionSettings = RetentionSettings(),
) -> DataFrame:
    """Copy raw lines, alerts and reports into daily partitions, purge expired ones, and return row counts per day.

    The input tables are not modified. Rerunning on the same folder appends new rows to the existing copies and hides
    expired partitions from all readers, but never deletes folders written by an earlier run. Both counts reflect
    rows on disk, so such a partition is reported as expired with its rows still present until its owner deletes it.
    """
    folder = output_folder(spark, output_dir)

    def purge_dataset(dataset: str, policy: RetentionPolicy) -> DataFrame:
        table_copy = DailyPartitionedCopy(
            read_table(spark, data_dir, policy.table),
            policy.dated_by,
            f"{folder}/{dataset}",
        )
        counts_before = checkpoint(
            table_copy.rows_on_disk().withColumnRenamed("count", "rows_before")
        )
        table_copy.purge(policy.keep_from)
        return counts_before.join(table_copy.rows_on_disk(), "day", "left").selectExpr(
            f"'{dataset}' AS dataset",
            "day",
            "rows_before",
            "coalesce(count, 0) AS rows_after",
            f"day < {date_literal(policy.keep_from)} AS expired",
        )

    purge_tasks = [
        partial(purge_dataset, *item)
        for item in build_retention_policies(run_date, retention).items()
    ]
    return reduce(DataFrame.union, run_concurrently(spark, *purge_tasks))


def compliance_reports(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    run_date: date = DEFAULT_RUN_DATE,
    retention: RetentionSettings = RetentionSettings(),
) -> DataFrame:
    """Write monthly compliance evidence for logins, alert review, log coverage and retention."""
    events = read_table(spark, data_dir, "security_events")
    policies = build_retention_policies(run_date, retention)
    retention_controls = [
        compliance.evaluate_retention_control(
            read_table(spark, data_dir, table), dataset, timestamp_col, cutoff_date
        )
        for dataset, (table, timestamp_col, cutoff_date) in policies.items()
        if dataset in ("alerts", "reports")
    ]
    report = compliance.build_evidence_report(
        compliance.evaluate_login_controls(events),
        compliance.evaluate_review_control(
            read_table(spark, data_dir, "alert_history")
        ),
        compliance.evaluate_coverage_controls(
            events, read_table(spark, data_dir, "log_sources")
        ),
        *retention_controls,
    )
    return publish(
        report,
        f"{output_folder(spark, output_dir)}/compliance",
        partition_by="period_start",
    )
