"""Approximate aggregations using fixed-size mergeable sketches, for when exact ones need too much memory or shuffle."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from emberwatch.functions.events import HAS_TIMESTAMP_AND_IP
from emberwatch.operators.rules import find_port_scan_profiles
from emberwatch.operators.statistical import LOWER_FENCE, OUTSIDE_FENCES, UPPER_FENCE

# HyperLogLog sketches have 2**bits registers, giving standard errors of 0.8% and 2.3% respectively. Low
# cardinalities, including those near the port-scan threshold, are counted almost exactly.
ADDRESS_SKETCH_BITS = 14
PORT_SKETCH_BITS = 11

# The relative rank error of an approximate quantile is at most 1 / QUANTILE_ACCURACY.
QUANTILE_ACCURACY = 1000

# Tracking this many values keeps the frequent-items sketch's count error below 0.1% of all rows.
TRACKED_VALUES = 4096


def build_daily_address_sketches(events: DataFrame) -> DataFrame:
    """Return the event count and a mergeable HyperLogLog sketch of ``addresses`` per source and day."""
    # Hash the addresses first because the sketch ignores empty strings.
    sketch = f"hll_sketch_agg(xxhash64(source_ip), {ADDRESS_SKETCH_BITS})"
    return (
        events.filter(HAS_TIMESTAMP_AND_IP)
        .groupBy("source_name", expr("date(ts) AS day"))
        .agg(expr("count(*) AS event_count"), expr(f"{sketch} AS addresses"))
    )


def estimate_addresses(sketches: DataFrame) -> DataFrame:
    """Estimate daily and trailing seven-day distinct address counts using only the daily sketches."""
    over_week = "OVER (PARTITION BY source_name ORDER BY unix_date(day) RANGE BETWEEN 6 PRECEDING AND CURRENT ROW)"
    return sketches.selectExpr(
        "source_name",
        "day",
        "event_count",
        "hll_sketch_estimate(addresses) AS day_ips",
        f"hll_sketch_estimate(hll_union_agg(addresses) {over_week}) AS week_ips",
    )


def estimate_port_scans(
    events: DataFrame, threshold: int = 50, window_minutes: int = 60
) -> DataFrame:
    """Return addresses whose approximate distinct port count in a window exceeds the threshold."""
    port_count_expr = f"hll_sketch_estimate(hll_sketch_agg(port, {PORT_SKETCH_BITS}))"
    return find_port_scan_profiles(events, threshold, window_minutes, port_count_expr)


def estimate_fences(series: DataFrame) -> DataFrame:
    """Return each source's approximate quantiles, the resulting IQR fences, and the exact number of outlier windows."""
    quantiles = f"approx_percentile(event_count, array(0.25, 0.5, 0.75, 0.99), {QUANTILE_ACCURACY})"
    estimates = series.groupBy("source_name").agg(expr(f"{quantiles} AS quartiles"))
    frequencies = series.groupBy("source_name", "event_count").agg(
        expr("count(*) AS windows")
    )
    return (
        frequencies.join(estimates, "source_name")
        .groupBy("source_name", "quartiles")
        .agg(
            expr("sum(windows) AS window_count"),
            expr(f"sum(IF({OUTSIDE_FENCES}, windows, 0)) AS anomaly_count"),
        )
        .selectExpr(
            "source_name",
            "window_count",
            *(
                f"quartiles[{index}] AS {name}"
                for index, name in enumerate(("q25", "median", "q75", "q99"))
            ),
            f"{LOWER_FENCE} AS lower_bound",
            f"{UPPER_FENCE} AS upper_bound",
            "anomaly_count",
        )
    )


def find_heavy_hitters(
    events: DataFrame, fields: Sequence[str], min_share: float = 0.01
) -> DataFrame:
    """Find the values that account for at least ``min_share`` of a field's non-null rows, in a single pass.

    The cutoff is 10% below ``min_share`` so that sketch error cannot cause false negatives.
    """
    if not 0.01 <= min_share <= 1:
        raise ValueError(f"The sketch resolves shares from 0.01 to 1, not {min_share}.")
    cutoff = 0.9 * min_share
    top_k = int(2 / cutoff)
    stack_args = ", ".join(f"'{name}', CAST({name} AS STRING)" for name in fields)
    return (
        events.selectExpr(f"stack({len(fields)}, {stack_args}) AS (field, value)")
        .filter("value IS NOT NULL")
        .groupBy("field")
        .agg(
            expr(f"approx_top_k(value, {top_k}, {TRACKED_VALUES}) AS top"),
            expr("count(*) AS total_count"),
        )
        .selectExpr("field", "inline(top) AS (value, estimated_count)", "total_count")
        .filter(f"estimated_count >= {cutoff}D * total_count")
    )
