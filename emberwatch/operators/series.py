"""Time series of event counts per source and tumbling window, with rolling statistics per address.

Windows are aligned to the Unix epoch and start-inclusive. Empty windows are omitted, not zero-filled.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from emberwatch.functions.times import MICROS_PER_MINUTE, to_micros

SERIES_KEY = ("source_name", "window_start", "source_ip")
SERIES_SCHEMA = "source_name STRING, window_start TIMESTAMP_NTZ, source_ip STRING, event_count BIGINT"

# Each address has at most one row per window, so partition size is bounded by the time range.
ADDRESS_HISTORY_WINDOW = (
    f"PARTITION BY source_name, source_ip ORDER BY {to_micros('window_start')}"
)


def with_window_start(
    events: DataFrame, window_minutes: int, output_column: str = "window_start"
) -> DataFrame:
    """Add the start of each event's tumbling window, dropping events with a null timestamp."""
    if window_minutes < 1:
        raise ValueError(f"A window lasts at least one minute, not {window_minutes}.")
    start_expr = f"window(CAST(ts AS TIMESTAMP_NTZ), '{window_minutes} minutes').start"
    return events.selectExpr("*", f"{start_expr} AS {output_column}")


def count_by(
    events: DataFrame, column: str, window_minutes: int = 5, **measures: str
) -> DataFrame:
    """Compute ``event_count`` and any extra aggregates per source, window and non-null value of ``column``."""
    aggregates = {"event_count": "count(*)", **measures}
    return (
        with_window_start(events.filter(f"{column} IS NOT NULL"), window_minutes)
        .groupBy("source_name", "window_start", column)
        .agg(
            *(expr(f"{aggregate} AS {name}") for name, aggregate in aggregates.items())
        )
    )


def count_by_address(
    events: DataFrame, window_minutes: int = 5, **measures: str
) -> DataFrame:
    """Count events per source, window and client address. This series is the input to the anomaly detectors."""
    return count_by(events, "source_ip", window_minutes, **measures)


def with_rolling_hour(series: DataFrame, window_minutes: int = 5) -> DataFrame:
    """Add each address's trailing-hour statistics and the change in count from the immediately preceding window."""
    window_micros = window_minutes * MICROS_PER_MINUTE
    over_hour = f"OVER ({ADDRESS_HISTORY_WINDOW} RANGE BETWEEN {60 * MICROS_PER_MINUTE - 1} PRECEDING AND CURRENT ROW)"
    over_previous = f"OVER ({ADDRESS_HISTORY_WINDOW} RANGE BETWEEN {window_micros} PRECEDING AND {window_micros} PRECEDING)"
    return series.selectExpr(
        "*",
        f"count(*) {over_hour} AS hour_windows",
        f"sum(event_count) {over_hour} AS hour_events",
        f"avg(event_count) {over_hour} AS rolling_mean",
        f"event_count - sum(event_count) {over_previous} AS count_change",
    )


def detect_address_surges(
    series: DataFrame, factor: float = 4, min_history: int = 5
) -> DataFrame:
    """Detect counts of at least ``factor`` times the address's historical mean.

    The address must have at least ``min_history`` earlier windows.
    """
    over_history = f"OVER ({ADDRESS_HISTORY_WINDOW} ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)"
    return (
        series.selectExpr(
            "*",
            f"count(*) {over_history} AS earlier_windows",
            f"sum(event_count) {over_history} AS past",
        )
        .filter(
            f"earlier_windows >= {min_history} AND event_count * earlier_windows >= {factor} * past"
        )
        .selectExpr(
            *SERIES_KEY,
            "'unusual_traffic_pattern' AS alert_type",
            "'WARNING' AS severity",
            "event_count",
            "earlier_windows",
            "past / earlier_windows AS baseline",
            "100D * (event_count * earlier_windows - past) / past AS deviation_percent",
        )
    )
