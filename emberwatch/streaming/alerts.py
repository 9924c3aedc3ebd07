"""Streaming alerts: rule-based alerting on raw log lines and deduplication of alert submissions."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr

from emberwatch.functions.events import FAILED_LOGIN
from emberwatch.functions.times import floor_time
from emberwatch.operators.alerts import (
    DEDUP_KEY,
    DEDUP_WINDOW_SECONDS,
    SUBMISSION_ORDER,
    submissions_to_alerts,
)
from emberwatch.operators.joins import LookupTable
from emberwatch.operators.series import SERIES_KEY
from emberwatch.operators.suppression import deduplicate_within_window
from emberwatch.sources.clocks import utc_time_strategy
from emberwatch.sources.formats import BUILT_IN_FORMATS, Formats
from emberwatch.sources.parsing import select_events, parse_lines
from emberwatch.sources.store import Table, get_partition_value
from emberwatch.sources.tables import read_lines, read_table
from emberwatch.streaming.outputs import AppendOnlyTable, UpsertTable, batch_label
from emberwatch.streaming.runner import LiveJob, replay_in_order, start_job
from emberwatch.streaming.totals import PORT_SET, ROW_COUNT, start_window_totals
from emberwatch.workspace import output_folder, release, stage

RULE_ALERT_KEY = (*DEDUP_KEY, "ts")
RULE_ALERT_SCHEMA = """alert_type STRING, source_ip STRING, ts TIMESTAMP_NTZ, severity STRING,
    source_name STRING, observed BIGINT, source_order BIGINT"""


def start_rule_alerts(
    lines: DataFrame,
    sources: DataFrame,
    folder: str,
    failed_login_threshold: int = 10,
    unique_ports_threshold: int = 50,
    formats: Formats = BUILT_IN_FORMATS,
    every: str | None = None,
) -> LiveJob:
    """Start a job that upserts brute-force and port-scan alerts from a stream of raw log lines.

    Both rules share one parsing pass and one aggregation. When several sources report the same alert type, IP and
    window, the source listed first in the configuration takes precedence, regardless of arrival order.
    """
    windows_expr = f"""stack(2,
        'brute_force_login', IF({FAILED_LOGIN}, {floor_time("ts", 5)}, NULL), int(NULL),
        'port_scan', IF(port IS NOT NULL, {floor_time("ts", 60)}, NULL), port)"""
    observations = (
        select_events(parse_lines(lines, sources, formats, utc_time_strategy()))
        .selectExpr(
            "source_name",
            "source_ip",
            f"{windows_expr} AS (alert_type, window_start, port)",
        )
        .filter("window_start IS NOT NULL")
    )
    alerts = UpsertTable(
        lines.sparkSession,
        f"{folder}/alerts",
        RULE_ALERT_SCHEMA,
        RULE_ALERT_KEY,
        dated_by="ts",
    )
    source_order_lookup = LookupTable(sources.select("source_name", "source_order"))

    def upsert_alerts(totals: DataFrame, batch_id: int) -> None:
        findings = totals.selectExpr(
            *DEDUP_KEY,
            "source_name",
            "window_start AS ts",
            "IF(alert_type = 'port_scan', size(ports), n) AS observed",
        ).filter(
            f"observed > IF(alert_type = 'port_scan', {unique_ports_threshold}, {failed_login_threshold})"
        )
        updates = source_order_lookup.join_to(
            findings, ["source_name"], spread_by=["ts"]
        )
        # Counts increase monotonically, so a source's highest count is also its latest.
        deduplicated = (
            updates.unionByName(alerts.read_keys_of(updates).drop("severity"))
            .groupBy(*RULE_ALERT_KEY)
            .agg(
                expr(
                    "min_by(struct(source_name, observed, source_order), struct(source_order, -observed)) AS kept"
                )
            )
        )
        alerts.upsert(
            deduplicated.selectExpr(
                *RULE_ALERT_KEY, "'CRITICAL' AS severity", "kept.*"
            ),
            batch_id,
        )

    def read_results() -> DataFrame:
        return alerts.read().drop("source_order")

    group_key = ["alert_type", *SERIES_KEY]
    aggregations = {"ports": PORT_SET, "n": ROW_COUNT}
    return start_window_totals(
        observations,
        group_key,
        aggregations,
        folder,
        upsert_alerts,
        read_results,
        every,
    )


class AlertDeduplicator:
    """Deduplicate alerts across micro-batches using a state table of the last retained timestamp per key and day.

    Unlike per-key streaming state, the table lets a skewed key be spread across many tasks. Each batch reads only the
    date partitions that could suppress one of its rows, and rewrites only those in which it retains an alert.
    """

    def __init__(self, spark: SparkSession, folder: str, window_seconds: float):
        schema = "alert_type STRING, source_ip STRING, ts TIMESTAMP_NTZ, day DATE"
        self._last_kept = Table(
            spark, f"{folder}/last_kept", schema, "day", key=[*DEDUP_KEY, "day"]
        )
        self._window_seconds = window_seconds

    def take(
        self,
        batch: DataFrame,
        batch_id: int,
        write_alerts: Callable[[DataFrame], object],
    ) -> None:
        """Deduplicate and write a batch. State is updated last so that a retried batch retains the same rows."""
        if self._last_kept.has(batch_label(batch_id)):
            return
        cutoff_expr = (
            f"string(date(min(ts) - make_dt_interval(0, 0, 0, {self._window_seconds})))"
        )
        cutoff = batch.selectExpr(cutoff_expr).first()[0]
        state = self._last_kept.rows_in(
            [
                day
                for day in self._last_kept.entry().folders
                if get_partition_value(day) >= cutoff
            ]
        )
        unsuppressed = deduplicate_within_window(
            batch, DEDUP_KEY, SUBMISSION_ORDER, self._window_seconds, state
        )
        write_alerts(
            deduplicated := stage(unsuppressed.dropDuplicates(list(SUBMISSION_ORDER)))
        )
        state_updates = deduplicated.groupBy(*DEDUP_KEY, expr("date(ts) AS day")).agg(
            expr("max(ts) AS ts")
        )
        self._last_kept.upsert(state_updates, batch_label(batch_id))
        release(deduplicated)


def start_alert_dedup(
    submissions: DataFrame,
    folder: str,
    window_seconds: float = DEDUP_WINDOW_SECONDS,
    every: str | None = None,
) -> LiveJob:
    """Append deduplicated submissions, partitioned by ``alert_date``. The stream must be in arrival order."""
    candidates = submissions_to_alerts(submissions).selectExpr(
        "*", "date(ts) AS alert_date"
    )
    alerts = AppendOnlyTable.shaped_like(candidates, f"{folder}/alerts", "alert_date")
    deduplicator = AlertDeduplicator(submissions.sparkSession, folder, window_seconds)

    def write_batch(batch: DataFrame, batch_id: int) -> None:
        deduplicator.take(batch, batch_id, lambda df: alerts.append(df, batch_id))

    return start_job(candidates, folder, write_batch, alerts.read, every)


def stream_engine_alerts(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Run the end-to-end streaming pipeline over the log lines and return the deduplicated rule alerts."""
    lines = read_lines(spark, data_dir, streaming=True)
    sources = read_table(spark, data_dir, "log_sources")
    return start_rule_alerts(lines, sources, output_folder(spark, output_dir)).finish()


def stream_alert_dedup(
    spark: SparkSession, data_dir: str, output_dir: str | None = None, loads: int = 2
) -> DataFrame:
    """Replay the alert submissions as a stream and return those that remain after deduplication."""
    folder = output_folder(spark, output_dir)
    submissions = read_table(spark, data_dir, "incoming_alerts")
    alerts = replay_in_order(
        submissions,
        "submission_id",
        folder,
        lambda df: start_alert_dedup(df, folder),
        loads,
    )
    return alerts.select("submission_id", *DEDUP_KEY, "ts", "severity")
