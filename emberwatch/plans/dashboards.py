"""Jobs that summarise traffic for dashboards and investigations."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from emberwatch.operators import traffic
from emberwatch.plans.anomalies import zscore_anomalies
from emberwatch.sources.store import publish
from emberwatch.sources.tables import read_table
from emberwatch.workspace import output_folder


def address_profiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one summary row per client IP address as a starting point for investigations."""
    return traffic.profile_addresses(read_table(spark, data_dir, "security_events"))


def top_talkers(spark: SparkSession, data_dir: str, top: int = 10) -> DataFrame:
    """Return the most active IP addresses per source and day, with their share of the source's traffic."""
    return traffic.get_top_addresses(
        read_table(spark, data_dir, "security_events"), top
    )


def traffic_rollup(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write five-minute, hourly and daily aggregates so dashboards do not need to scan the events."""
    rollup = traffic.roll_up(read_table(spark, data_dir, "security_events"))
    return publish(
        rollup, f"{output_folder(spark, output_dir)}/rollup", partition_by="grain"
    )


def traffic_trends(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the week-over-week traffic trend for each source."""
    return traffic.compute_weekly_trends(read_table(spark, data_dir, "security_events"))


def anomaly_timeline(
    spark: SparkSession, data_dir: str, threshold: float = 3.0
) -> DataFrame:
    """Build a gap-filled hourly time series per source, with anomalies flagged, for charting."""
    return traffic.build_hourly_timeline(zscore_anomalies(spark, data_dir, threshold))


def source_health(
    spark: SparkSession, data_dir: str, late_seconds: int = 300
) -> DataFrame:
    """Report log delivery health per source and day: gaps, latency, redelivered events and missing fields."""
    return traffic.compute_delivery_health(
        read_table(spark, data_dir, "security_events"), late_seconds
    )
