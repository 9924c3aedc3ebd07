"""Detect error spikes and hot endpoints, emitting each finding once as a final result when its window closes.

Open windows are held in Spark's streaming state, with partial aggregation before the shuffle. A watermark finalizes and
evicts them. It follows the collector's clock, so clock skew on a sender cannot close a window early.
"""

from __future__ import annotations

from dataclasses import dataclass, replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr, window

from emberwatch.functions.events import HTTP_ERROR
from emberwatch.functions.times import from_micros, to_micros
from emberwatch.sources.tables import read_table
from emberwatch.streaming.runner import LiveJob, replay_in_order, start_appending
from emberwatch.workspace import output_folder


@dataclass(frozen=True)
class WindowRules:
    """Detection settings. On-time timestamps range from ``late_minutes`` before arrival to ``ahead_minutes`` after."""

    error_threshold: int = 50
    endpoint_threshold: int = 100
    window_minutes: int = 5
    late_minutes: int = 60
    ahead_minutes: int = 5

    def __post_init__(self) -> None:
        limits = (
            self.error_threshold,
            self.endpoint_threshold,
            self.late_minutes,
            self.ahead_minutes,
        )
        if self.window_minutes < 1 or min(limits) < 0:
            raise ValueError(
                f"A window lasts at least one minute, and no limit is negative: {self}"
            )

    @property
    def latest_time(self) -> str:
        return f"received_at + INTERVAL '{self.ahead_minutes}' MINUTE"

    @property
    def on_time(self) -> str:
        return f"(ts BETWEEN received_at - INTERVAL '{self.late_minutes}' MINUTE AND {self.latest_time})"


def detect_in_closed_windows(
    events: DataFrame, rules: WindowRules = WindowRules()
) -> DataFrame:
    """Return a stream of findings from an event stream, which must be in arrival order.

    Each on-time event also emits a heartbeat (``tick``) row with the maximum event time allowed for its arrival time.
    Only heartbeats advance the watermark, so it passes a window's end exactly when no more on-time events can arrive.
    """
    observations_expr = f"""stack(3,
        IF({HTTP_ERROR}, 'http_error_spike', NULL), source_name, '*', ts,
        IF(path IS NOT NULL, 'hot_endpoint', NULL), source_name, substring_index(path, '?', 1), ts,
        'tick', '', '', {rules.latest_time})"""
    threshold_expr = f"""CASE alert_type WHEN 'http_error_spike' THEN {rules.error_threshold}
                                    WHEN 'hot_endpoint' THEN {rules.endpoint_threshold} END"""
    window_start_expr = f"{from_micros('unix_micros(window.start)')} AS window_start"
    return (
        events.filter(rules.on_time)
        .selectExpr(f"{observations_expr} AS (alert_type, source_name, subject, time)")
        .filter("alert_type IS NOT NULL")
        .withColumn("time", expr(f"timestamp_micros({to_micros('time')})"))
        .withWatermark("time", f"{rules.late_minutes + rules.ahead_minutes} minutes")
        .groupBy(
            "alert_type",
            "source_name",
            window("time", f"{rules.window_minutes} minutes"),
            "subject",
        )
        .agg(expr("count(*) AS observed"))
        .filter(f"observed > {threshold_expr}")
        .selectExpr(
            "alert_type", "source_name", window_start_expr, "subject", "observed"
        )
    )


def start_closed_windows(
    events: DataFrame,
    folder: str,
    rules: WindowRules = WindowRules(),
    every: str | None = None,
) -> LiveJob:
    """Append final findings to ``findings``, and events outside the allowed time range to ``set_aside``.

    Events without a timestamp are skipped. The stream must be in arrival order across micro-batches; violations
    show up as ``numRowsDroppedByWatermark`` in the query progress.
    """
    out_of_range = events.filter(f"NOT {rules.on_time}").selectExpr(
        "*", "date(received_at) AS received_date"
    )
    quarantine_job = start_appending(
        out_of_range, folder, "set_aside", every, partition_by=["received_date"]
    )
    detection_job = start_appending(
        detect_in_closed_windows(events, rules), folder, "findings", every
    )
    return replace(detection_job, companions=[quarantine_job.query])


def stream_closed_windows(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    rules: WindowRules = WindowRules(),
    loads: int = 2,
) -> DataFrame:
    """Replay the events as a stream and return the error spikes and hot endpoints from closed windows."""
    folder = output_folder(spark, output_dir)
    events = read_table(spark, data_dir, "security_events")
    return replay_in_order(
        events,
        "event_id",
        folder,
        lambda df: start_closed_windows(df, folder, rules),
        loads,
    )
