"""Streaming attack detection. Findings are written as soon as they exceed a threshold and updated by later batches."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr

from emberwatch.functions.events import FAILED_LOGIN, HAS_TIMESTAMP_AND_IP, WEB_PROBE
from emberwatch.functions.times import floor_time
from emberwatch.operators.joins import LookupTable
from emberwatch.operators.logins import find_failures_after_probes
from emberwatch.operators.reputation import threat_list
from emberwatch.operators.rules import brute_force_severity
from emberwatch.operators.series import SERIES_KEY, with_window_start
from emberwatch.operators.tallies import (
    TALLY_INPUT_COLUMNS,
    nth_failure_arrival_expr,
    merge_tallies,
    tally_table,
)
from emberwatch.sources.tables import read_table, stream_table
from emberwatch.streaming.outputs import AppendOnlyTable, UpsertTable, batch_label
from emberwatch.streaming.runner import LiveJob, start_job
from emberwatch.streaming.totals import PORT_SET, ROW_COUNT, start_window_totals
from emberwatch.workspace import checkpoint, output_folder

SCAN_SCHEMA = """source_name STRING, window_start TIMESTAMP_NTZ, source_ip STRING, unique_ports BIGINT,
    total_connections BIGINT"""
CORRELATION_SCHEMA = """event_id BIGINT, source_name STRING, source_ip STRING, user_name STRING, ts TIMESTAMP_NTZ,
    probe_count BIGINT, last_probe_ts TIMESTAMP_NTZ"""


def start_brute_force(
    events: DataFrame, folder: str, threshold: int = 10, every: str | None = None
) -> LiveJob:
    """Raise a finding when failed logins exceed ``threshold``, and escalate it above twice the threshold."""
    tallies = tally_table(events.sparkSession, f"{folder}/tallies")

    def build_findings(failure_counts: DataFrame) -> DataFrame:
        return failure_counts.filter(f"event_count > {threshold}").selectExpr(
            *SERIES_KEY,
            "event_count",
            f"{brute_force_severity('event_count', threshold)} AS severity",
            f"{nth_failure_arrival_expr(threshold + 1)} AS raised_at",
            f"{nth_failure_arrival_expr(2 * threshold + 1)} AS escalated_at",
        )

    schema = build_findings(tallies.empty()).schema.toNullable().toDDL()
    findings = UpsertTable(
        events.sparkSession, f"{folder}/findings", schema, SERIES_KEY
    )

    def write_batch(failures: DataFrame, batch_id: int) -> None:
        # Commit the tallies last so that a retry of an incomplete batch merges into the same prior state.
        if not tallies.has(batch_label(batch_id)):
            merged = checkpoint(
                merge_tallies(tallies, failures, failures_kept=2 * threshold + 1)
            )
            findings.upsert(build_findings(merged), batch_id)
            tallies.upsert(merged, batch_label(batch_id))

    failures = events.filter(f"{FAILED_LOGIN} AND {HAS_TIMESTAMP_AND_IP}").select(
        *TALLY_INPUT_COLUMNS
    )
    return start_job(failures, folder, write_batch, findings.read, every)


def start_port_scans(
    events: DataFrame, folder: str, threshold: int = 50, every: str | None = None
) -> LiveJob:
    """Track the exact distinct port count per IP and hour, and report counts above ``threshold``."""
    findings = UpsertTable(
        events.sparkSession, f"{folder}/findings", SCAN_SCHEMA, SERIES_KEY
    )

    def upsert_scans(totals: DataFrame, batch_id: int) -> None:
        port_counts = totals.selectExpr(
            *SERIES_KEY, "bigint(size(ports)) AS unique_ports", "total_connections"
        )
        findings.upsert(port_counts.filter(f"unique_ports > {threshold}"), batch_id)

    connections = with_window_start(events.filter(HAS_TIMESTAMP_AND_IP), 60).select(
        *SERIES_KEY, "port"
    )
    aggregations = {"ports": PORT_SET, "total_connections": ROW_COUNT}
    return start_window_totals(
        connections,
        SERIES_KEY,
        aggregations,
        folder,
        upsert_scans,
        findings.read,
        every,
    )


def start_threat_matches(
    events: DataFrame, reputation: DataFrame, folder: str, every: str | None = None
) -> LiveJob:
    """Append deduplicated events from IPs on the threat list, enriched with their reputation as of job start."""
    event_cols = ("event_id", "source_name", "ts", "source_ip")
    joined = threat_list(reputation).join_to(
        events, ["source_ip"], spread_by=["event_id"]
    )
    enriched = joined.selectExpr(
        *event_cols, "listing_feeds", "max_score", "date(received_at) AS received_date"
    )
    matches = AppendOnlyTable.shaped_like(
        enriched, f"{folder}/matches", "received_date"
    )
    return start_job(
        enriched,
        folder,
        lambda batch, batch_id: matches.append(
            matches.new_among(batch, ["event_id"], batch_id), batch_id
        ),
        lambda: matches.read().drop("received_date"),
        every,
    )


def start_probe_then_login(
    probes: DataFrame, failures: DataFrame, folder: str, every: str | None = None
) -> LiveJob:
    """Correlate failed logins with web probes from the same IP in the preceding hour.

    A stream-stream join would emit every pair and could not handle arbitrarily late probes. Instead, both streams
    are stored in a date-partitioned evidence table, and each batch recomputes only the IPs and hours it affects.
    """
    event_cols = ("event_id", "source_name", "source_ip", "user_name", "ts")
    unioned = probes.selectExpr(*event_cols, "true AS is_probe").union(
        failures.selectExpr(*event_cols, "false")
    )
    events = unioned.filter(HAS_TIMESTAMP_AND_IP).selectExpr(
        "*", f"{floor_time('ts', 60)} AS hour", "date(ts) AS day"
    )
    evidence = AppendOnlyTable.shaped_like(events, f"{folder}/evidence", "day")
    correlations = UpsertTable(
        events.sparkSession,
        f"{folder}/correlations",
        CORRELATION_SCHEMA,
        ["event_id"],
        "ts",
    )

    def write_batch(batch: DataFrame, batch_id: int) -> None:
        evidence.append(
            evidence.new_among(batch, ["event_id", "is_probe"], batch_id), batch_id
        )
        # Every event affects its own hour, and probes also affect the next. Recomputing needs a one-hour lookback.
        ip_hours = checkpoint(
            batch.selectExpr(
                "source_ip", "hour", "explode(sequence(-1, int(is_probe))) AS step"
            )
            .groupBy("source_ip", expr("hour + INTERVAL '1' HOUR * step AS hour"))
            .agg(expr("max(step) >= 0 AS affected"))
        )
        candidates = evidence.read(days_of=ip_hours.selectExpr("date(hour) AS day"))
        matched_events = LookupTable(ip_hours).join_to(
            candidates, ["source_ip", "hour"], spread_by=["event_id"]
        )
        updates = find_failures_after_probes(matched_events, "is_probe").filter(
            "affected"
        )
        correlations.upsert(
            updates.select(*event_cols, "probe_count", "last_probe_ts"), batch_id
        )

    return start_job(events, folder, write_batch, correlations.read, every)


def stream_brute_force(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Return brute-force findings from the event stream, with the arrival times that raised and escalated them."""
    events = stream_table(spark, data_dir, "security_events")
    return start_brute_force(events, output_folder(spark, output_dir)).finish()


def stream_port_scans(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Return the port scans detected in the event stream."""
    events = stream_table(spark, data_dir, "security_events")
    return start_port_scans(events, output_folder(spark, output_dir)).finish()


def stream_threat_matches(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Return the streamed events whose source IP is on the threat list."""
    events = stream_table(spark, data_dir, "security_events")
    reputation = read_table(spark, data_dir, "ip_reputation")
    return start_threat_matches(
        events, reputation, output_folder(spark, output_dir)
    ).finish()


def stream_probe_then_login(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Correlate the probe and login streams and return failed logins from IPs that recently probed a web server."""
    probes, failures = (
        stream_table(spark, data_dir, "security_events").filter(predicate)
        for predicate in (WEB_PROBE, FAILED_LOGIN)
    )
    return start_probe_then_login(
        probes, failures, output_folder(spark, output_dir)
    ).finish()
