"""Investigation jobs that extract alert evidence and exposed services from raw log lines."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from emberwatch.functions.alerts import alert_id
from emberwatch.functions.text import quote
from emberwatch.operators.alerts import build_run_alerts
from emberwatch.operators.evidence import gather_evidence
from emberwatch.operators.exposure import (
    detect_destination_scans,
    find_exposed_services,
)
from emberwatch.operators.joins import LookupTable
from emberwatch.operators.rules import DEFAULT_RULES, get_required_columns, run_rules
from emberwatch.plans.ingestion import parse_custom_firewall
from emberwatch.sources.parsing import select_events, read_parsed_lines
from emberwatch.sources.store import Table, publish
from emberwatch.sources.tables import read_table
from emberwatch.workspace import checkpoint, output_folder, stage


def alert_evidence(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    context_minutes: int = 60,
) -> DataFrame:
    """Write the raw lines that triggered each default-rule alert, plus the IP's other lines in the context window."""
    parsed = select_events(read_parsed_lines(spark, data_dir))
    events = stage(
        parsed.select("line_id", "received_at", *get_required_columns(DEFAULT_RULES))
    )
    alerts = build_run_alerts(
        stage(run_rules(events)), read_table(spark, data_dir, "log_sources")
    )
    # Join the raw text last, and only for the lines selected as evidence.
    evidence = LookupTable(stage(gather_evidence(alerts, events, context_minutes)))
    evidence_lines = evidence.join_to(
        read_table(spark, data_dir, "log_lines"), ["line_id"], spread_by=["line_id"]
    )
    columns = "line_id alert_type source_ip role position source_name received_at line".split()
    sorted_evidence = checkpoint(
        evidence_lines.selectExpr(f"{alert_id()} AS alert_id", *columns)
    ).orderBy("alert_id", "position")
    return publish(sorted_evidence, f"{output_folder(spark, output_dir)}/evidence")


def find_evidence(spark: SparkSession, output_dir: str, alert: str) -> DataFrame:
    """Look up the evidence for an alert ID. The table is sorted, so Parquet statistics prune nearly all of it."""
    return (
        Table(spark, f"{output_dir}/evidence")
        .read()
        .filter(f"alert_id = {quote(alert)}")
    )


def service_exposure_run(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    threshold: int = 50,
) -> DataFrame:
    """Parse the firewall logs, then write the detected port scans and every allowed service with its clients."""
    folder = output_folder(spark, output_dir)
    parsed = parse_custom_firewall(spark, data_dir).filter("port IS NOT NULL")
    connections = stage(parsed.select("ts", "source_ip", "target_ip", "action", "port"))
    scans = publish(detect_destination_scans(connections, threshold), f"{folder}/scans")
    services = find_exposed_services(
        connections, scans, read_table(spark, data_dir, "host_inventory")
    )
    return publish(services, f"{folder}/services")
