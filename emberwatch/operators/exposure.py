"""Service exposure: which services the firewalls allow, and which of them scanners have reached."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from emberwatch.operators.joins import LookupTable
from emberwatch.operators.series import with_window_start
from emberwatch.workspace import stage

SCAN_KEY = ("source_ip", "window_start")


def detect_destination_scans(
    connections: DataFrame, threshold: int = 50, window_minutes: int = 60
) -> DataFrame:
    """Find IPs and windows with more than ``threshold`` distinct destination ports, on any target, allowed or not."""
    return (
        with_window_start(connections, window_minutes)
        .groupBy(*SCAN_KEY)
        .agg(
            expr("count(DISTINCT port) AS unique_ports"),
            expr("count_if(action = 'allow') AS allowed_connections"),
        )
        .filter(f"unique_ports > {threshold}")
    )


def find_exposed_services(
    connections: DataFrame,
    scans: DataFrame,
    inventory: DataFrame,
    window_minutes: int = 60,
) -> DataFrame:
    """Aggregate allowed connections per target IP and port, with client and scanner counts and the owning teams."""
    allowed = with_window_start(
        connections.filter("action = 'allow' AND target_ip IS NOT NULL"), window_minutes
    )
    services = (
        LookupTable(scans.selectExpr(*SCAN_KEY, "true AS in_scan"))
        .join_to(allowed, SCAN_KEY, "left", spread_by=["ts", "target_ip", "port"])
        .groupBy("target_ip", "port", "source_ip")
        .agg(
            expr("count(*) AS allowed"),
            expr("count(in_scan) AS scanning"),
            expr("min(IF(in_scan, ts, NULL)) AS ts"),
        )
        .groupBy("target_ip", "port")
        .agg(
            expr("sum(allowed) AS allowed_connections"),
            expr("count(*) AS client_count"),
            expr("sum(scanning) AS scan_connections"),
            expr("count_if(scanning > 0) AS scanner_count"),
            expr("min(ts) AS first_scanned_at"),
        )
    )
    owners = inventory.groupBy(expr("host_ip AS target_ip")).agg(
        expr("sort_array(collect_set(team)) AS teams")
    )
    services_with_owners = LookupTable(stage(owners)).join_to(
        services, ["target_ip"], "left", spread_by=["port"]
    )
    return services_with_owners.withColumn("teams", expr("coalesce(teams, array())"))
