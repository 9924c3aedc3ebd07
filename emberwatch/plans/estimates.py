"""Approximate aggregation jobs that trade a small, bounded error for fixed memory usage."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from emberwatch.operators import sketches
from emberwatch.plans.anomalies import counts_by_source_ip
from emberwatch.sources.store import publish
from emberwatch.sources.tables import read_table
from emberwatch.workspace import output_folder


def approx_unique_ips(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write daily sketches and use them to estimate distinct IPs per source for each day and trailing week."""
    daily_sketches = sketches.build_daily_address_sketches(
        read_table(spark, data_dir, "security_events")
    )
    return sketches.estimate_addresses(
        publish(daily_sketches, f"{output_folder(spark, output_dir)}/address_sketches")
    )


def approx_port_scans(
    spark: SparkSession, data_dir: str, threshold: int = 50
) -> DataFrame:
    """Screen for port scans using a small sketch per IP address instead of its full set of ports."""
    return sketches.estimate_port_scans(
        read_table(spark, data_dir, "security_events"), threshold
    )


def approx_iqr_fences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each source's IQR fences from approximate quantiles."""
    return sketches.estimate_fences(counts_by_source_ip(spark, data_dir))


def approx_heavy_hitters(
    spark: SparkSession,
    data_dir: str,
    fields: Sequence[str] = ("source_ip", "user_name", "path"),
    min_share: float = 0.01,
) -> DataFrame:
    """Find the most frequent IP addresses, accounts and paths without keeping a count for every distinct value."""
    return sketches.find_heavy_hitters(
        read_table(spark, data_dir, "security_events"), fields, min_share
    )
