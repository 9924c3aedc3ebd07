"""Statistical detectors that compare each count in a series with the distribution of counts for its source.

Per-source statistics are partially aggregated in each task. Exact quartiles are cheap because counts have low
cardinality: N events yield at most sqrt(2N) distinct counts, and only those and their frequencies are stored.
"""

from __future__ import annotations

import itertools
import math
from collections.abc import Sequence
from fractions import Fraction

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import expr
from pyspark.sql.pandas.types import from_arrow_schema

from emberwatch.functions.events import FAILED_LOGIN
from emberwatch.functions.moments import (
    exceeds_threshold,
    scaled_variance,
    square,
    z_score,
)
from emberwatch.functions.times import floor_time
from emberwatch.operators.joins import join_summary
from emberwatch.operators.series import SERIES_KEY, count_by_address, with_window_start
from emberwatch.workspace import checkpoint

METHODS = ("zscore", "iqr")

# IQR multiplier for the lower and upper outlier bounds (Tukey's fences).
FENCE_WIDTH = 1.5

MOMENTS = (
    "count(*) AS n",
    "sum(event_count) AS total",
    scaled_variance("count(*)", "sum(event_count)", f"sum({square('event_count')})")
    + " AS scatter",
)
QUARTILES = "percentile(event_count, array(0.25, 0.5, 0.75)) AS quartiles"
LOWER_FENCE = f"(quartiles[0] - {FENCE_WIDTH}D * (quartiles[2] - quartiles[0]))"
UPPER_FENCE = f"(quartiles[2] + {FENCE_WIDTH}D * (quartiles[2] - quartiles[0]))"
OUTSIDE_FENCES = f"(event_count NOT BETWEEN {LOWER_FENCE} AND {UPPER_FENCE})"

CLIPPED_BASELINE_SCHEMA = pa.schema(
    {
        "source_name": pa.string(),
        "rounds": pa.int32(),
        "kept_windows": pa.int64(),
        "removed_windows": pa.int64(),
        "mean": pa.float64(),
        "std": pa.float64(),
        "max_kept": pa.int64(),
    }
)


def check_method(method: str) -> None:
    if method not in METHODS:
        raise ValueError(
            f"Unknown method {method!r}; choose from {', '.join(METHODS)}."
        )


def detect_anomalies(
    series: DataFrame, method: str = "zscore", threshold: float = 3.0
) -> DataFrame:
    """Flag anomalous counts using ``method``. The threshold applies only to z-scores."""
    check_method(method)
    return (
        flag_by_zscore(series, threshold) if method == "zscore" else flag_by_iqr(series)
    )


def describe_series(series: DataFrame) -> DataFrame:
    """Return the window count, mean, sample standard deviation, min, max and exact quartiles per source."""
    min_max_exprs = ("min(event_count) AS min_count", "max(event_count) AS max_count")
    return _aggregate_by_source(series, *MOMENTS, QUARTILES, *min_max_exprs).selectExpr(
        "source_name",
        "n AS window_count",
        "total / n AS mean",
        "sqrt(scatter / n / nullif(n - 1, 0)) AS std",
        "min_count",
        "max_count",
        "quartiles[0] AS q25",
        "quartiles[1] AS median",
        "quartiles[2] AS q75",
        "quartiles[2] - quartiles[0] AS iqr",
    )


def compute_baselines(series: DataFrame) -> DataFrame:
    """Compute the exact per-source sums needed for z-scores."""
    return _aggregate_by_source(series, *MOMENTS)


def flag_by_zscore(
    series: DataFrame, threshold: float = 3.0, baseline: DataFrame | None = None
) -> DataFrame:
    """Add ``z_score`` and ``is_anomaly``, using a stored ``baseline`` or one computed from the series."""
    z_score_expr = z_score("event_count")
    if baseline is None:
        joined = _with_source_summary(series, compute_baselines(series))
    else:
        joined = _with_source_summary(series, baseline, how="left")
    return joined.selectExpr(
        *series.columns,
        f"{z_score_expr} AS z_score",
        f"{exceeds_threshold(z_score_expr, threshold)} AS is_anomaly",
    )


def flag_by_iqr(series: DataFrame) -> DataFrame:
    """Add per-source IQR bounds and ``is_anomaly``, which is true for counts strictly outside them."""
    return _with_source_summary(
        series, _aggregate_by_source(series, QUARTILES)
    ).selectExpr(
        *series.columns,
        f"{LOWER_FENCE} AS lower_bound",
        f"{UPPER_FENCE} AS upper_bound",
        f"{OUTSIDE_FENCES} AS is_anomaly",
    )


def build_anomaly_findings(flagged: DataFrame) -> DataFrame:
    """Build one WARNING finding per source and anomalous window, using the count of the lowest flagged IP.

    Findings have no IP address, so deduplication would keep only this one; ``suppressed`` counts the rest.
    """
    return (
        flagged.where("is_anomaly")
        .groupBy("source_name", "window_start")
        .agg(
            expr("'statistical_anomaly' AS alert_type"),
            expr("'WARNING' AS severity"),
            expr("min_by(event_count, source_ip) AS event_count"),
            expr("count(*) - 1 AS suppressed"),
        )
    )


def count_detector_votes(
    events: DataFrame,
    window_minutes: int = 5,
    zscore_threshold: float = 3.0,
    failed_login_threshold: int = 10,
) -> DataFrame:
    """Return rows flagged by the z-score, IQR or brute-force detector, with the number of votes for each."""
    series = checkpoint(
        count_by_address(
            events, window_minutes, failed_logins=f"count_if({FAILED_LOGIN})"
        )
    )
    return (
        _with_source_summary(series, _aggregate_by_source(series, *MOMENTS, QUARTILES))
        .selectExpr(
            *SERIES_KEY,
            "event_count",
            f"{exceeds_threshold(z_score('event_count'), zscore_threshold)} AS by_zscore",
            f"{OUTSIDE_FENCES} AS by_iqr",
            f"failed_logins > {failed_login_threshold} AS by_rule",
        )
        .selectExpr("*", "int(by_zscore) + int(by_iqr) + int(by_rule) AS votes")
        .where("votes > 0")
    )


def sweep_thresholds(
    events: DataFrame,
    window_lengths: Sequence[int] = (5, 60),
    thresholds: Sequence[float] = (2, 3, 4, 5),
) -> DataFrame:
    """Count z-score anomalies for each source, window length (in minutes) and threshold."""
    series_window = "OVER (PARTITION BY source_name, window_minutes)"
    frequencies = (
        count_by_address(events, math.gcd(*window_lengths))
        .selectExpr(
            "*",
            f"explode(array({', '.join(map(str, window_lengths))})) AS window_minutes",
        )
        .groupBy(
            "source_name",
            "window_minutes",
            "source_ip",
            expr(floor_time("window_start", "window_minutes")),
        )
        .agg(expr("sum(event_count) AS event_count"))
        .groupBy("source_name", "window_minutes", "event_count")
        .agg(expr("count(*) AS windows"))
        .selectExpr(
            "*",
            f"sum(windows) {series_window} AS n",
            f"sum(windows * event_count) {series_window} AS total",
            f"sum(windows * {square('event_count')}) {series_window} AS squares",
        )
    )
    anomaly_condition = exceeds_threshold(
        z_score("event_count", scatter=scaled_variance("n", "total", "squares")),
        "threshold",
    )
    return (
        frequencies.selectExpr(
            "*", f"explode(array({', '.join(map(str, thresholds))})) AS threshold"
        )
        .groupBy("source_name", "window_minutes", "threshold")
        .agg(
            expr("sum(windows) AS window_count"),
            expr(f"sum(IF({anomaly_condition}, windows, 0)) AS anomaly_count"),
        )
        .selectExpr("*", "anomaly_count / window_count AS anomaly_share")
    )


def flag_against_same_hour(events: DataFrame, threshold: float = 3.0) -> DataFrame:
    """Score each source's hourly count against the same weekday and hour in all other weeks."""
    seasonal_window = (
        "OVER (PARTITION BY source_name, weekday(hour_start), hour(hour_start))"
    )
    z_score_expr = z_score(
        "event_count", scatter=scaled_variance("n", "total", "squares")
    )
    return (
        with_window_start(events, 60, "hour_start")
        .groupBy("source_name", "hour_start")
        .agg(expr("count(*) AS event_count"))
        .selectExpr(
            "*",
            f"count(*) {seasonal_window} - 1 AS n",
            f"sum(event_count) {seasonal_window} - event_count AS total",
            f"sum({square('event_count')}) {seasonal_window} - {square('event_count')} AS squares",
        )
        .selectExpr(
            "source_name",
            "hour_start",
            "event_count",
            "n AS peer_count",
            "total / nullif(n, 0) AS peer_mean",
            f"{z_score_expr} AS z_score",
            f"{exceeds_threshold(z_score_expr, threshold)} AS is_anomaly",
        )
    )


def clip_baselines(series: DataFrame, threshold: float = 3.0) -> DataFrame:
    """Compute per-source baselines by sigma clipping, iteratively removing z-score outliers until none remain.

    Spark first reduces the series to a frequency table, so the iterations need no extra passes over the data.
    """

    def sigma_clip(group_key: tuple[pa.Scalar], frequencies: pa.Table) -> pa.Table:
        histogram = list(
            zip(
                frequencies["event_count"].to_pylist(),
                frequencies["windows"].to_pylist(),
            )
        )
        total_windows = sum(freq for _, freq in histogram)
        for iteration in itertools.count():
            n, total, sum_squares = (
                sum(freq * count**power for count, freq in histogram)
                for power in range(3)
            )
            scaled_var = n * sum_squares - total**2
            limit = Fraction(str(threshold)) ** 2 * n * scaled_var
            inliers = [
                (count, freq)
                for count, freq in histogram
                if (n * count - total) ** 2 * (n - 1) <= limit
            ]
            if len(inliers) in (0, len(histogram)):
                break
            histogram = inliers
        baseline = {
            "source_name": group_key[0].as_py(),
            "rounds": iteration,
            "kept_windows": n,
            "removed_windows": total_windows - n,
            "mean": total / n,
            "std": math.sqrt(scaled_var / n / (n - 1)) if n > 1 else None,
            "max_kept": max(count for count, _ in histogram),
        }
        return pa.Table.from_pylist([baseline], CLIPPED_BASELINE_SCHEMA)

    return (
        series.groupBy("source_name", "event_count")
        .agg(expr("count(*) AS windows"))
        .groupBy("source_name")
        .applyInArrow(sigma_clip, from_arrow_schema(CLIPPED_BASELINE_SCHEMA))
    )


def _aggregate_by_source(series: DataFrame, *aggregates: str) -> DataFrame:
    return series.groupBy("source_name").agg(*map(expr, aggregates))


def _with_source_summary(
    series: DataFrame, summary: DataFrame, how: str = "inner"
) -> DataFrame:
    """Join a per-source summary. An inner join lets a series and its own summary share one scan and shuffle."""
    return join_summary(series, summary, ["source_name"], how, spread_by=series.columns)
