"""Forecast next week's hourly event counts as each source's weekly level times an hour-of-week seasonal profile."""

from __future__ import annotations

from collections import defaultdict
from datetime import datetime, timedelta
from statistics import fmean

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from emberwatch.functions.times import (
    MICROS_PER_HOUR,
    floor_div,
    to_micros,
    timestamp_literal,
)
from emberwatch.operators.joins import LookupTable
from emberwatch.workspace import checkpoint

WEEK_HOURS = 168

# Fraction of a source's weekly trend that is expected to continue.
TREND_DAMPING = 0.7

# No trend is fitted for a source whose weight is concentrated almost entirely in one week.
MIN_WEEK_VARIANCE = 0.1

# Events needed in an hour of the week before a source's own seasonality outweighs the global profile.
SEASONALITY_PRIOR = 100


def forecast_week(
    events: DataFrame, week_start: datetime, half_life_weeks: float = 8
) -> DataFrame:
    """Return ``predicted`` and ``actual`` counts for the 168 hours from ``week_start``, per previously seen source.

    Individual hours are too noisy to extrapolate, so seasonality is estimated across all sources, by hour and
    by weekday or weekend. Each source is shrunk towards that profile, less so the higher its volume. The full
    history is used, with weekly weights that halve every ``half_life_weeks``.
    """
    hour_offset = floor_div(
        f"({to_micros('ts')} - {to_micros(timestamp_literal(week_start))})",
        MICROS_PER_HOUR,
    )
    hourly_counts = checkpoint(
        events.filter("ts IS NOT NULL")
        .groupBy("source_name", expr(f"{hour_offset} AS hour_no"))
        .agg(expr("count(*) AS events"))
        .selectExpr(
            "*",
            f"{floor_div('hour_no', WEEK_HOURS)} AS week",
            f"pmod(hour_no, {WEEK_HOURS}) AS slot",
        )
    )
    # The epsilon keeps the weights of very old weeks from underflowing to zero.
    history = hourly_counts.filter("week < 0").selectExpr(
        "*", f"pow(2, week / {half_life_weeks}) + 1e-300 AS recency"
    )
    weighted_counts = history.groupBy("source_name", "slot").agg(
        expr("sum(events * recency) AS seen")
    )
    actual_counts = hourly_counts.filter("week = 0").selectExpr(
        "source_name", "slot", "events AS actual"
    )

    hour_start = f"{timestamp_literal(week_start)} + INTERVAL '1' HOUR * slot"
    global_share = f"array({', '.join(f'{share}D' for share in _compute_global_seasonality(history, week_start))})[slot]"
    source_factor = f"(coalesce(seen, 0) + {SEASONALITY_PRIOR}) / (total * {global_share} + {SEASONALITY_PRIOR})"
    return (
        _forecast_weekly_levels(history)
        .selectExpr("*", f"explode(sequence(0L, {WEEK_HOURS - 1})) AS slot")
        .join(weighted_counts, ["source_name", "slot"], "left")
        .join(actual_counts, ["source_name", "slot"], "left")
        .selectExpr(
            "source_name",
            f"{hour_start} AS hour_start",
            f"round(level * {global_share} * {source_factor}, 6) AS predicted",
            "coalesce(actual, 0) AS actual",
        )
    )


def _forecast_weekly_levels(history: DataFrame) -> DataFrame:
    """Forecast each source's weekly count with a damped, weighted least-squares trend from its first week onward.

    Weeks are also weighted by their event count across all sources, so the empty decades between a reset clock and
    real traffic are not mistaken for growth from zero. The number of weeks is small regardless of event volume.
    """
    week_weights = (
        history.groupBy("week").agg(expr("sum(events) * first(recency)")).collect()
    )
    week_rows, moments = [], (0.0, 0.0, 0.0)
    for week, weight in sorted(week_weights, reverse=True):
        moments = tuple(
            total + weight * week**power for power, total in enumerate(moments)
        )
        week_rows.append((week, weight, moments))
    schema = (
        "week BIGINT, weight DOUBLE, onward STRUCT<n: DOUBLE, x: DOUBLE, xx: DOUBLE>"
    )
    week_lookup = LookupTable(history.sparkSession.createDataFrame(week_rows, schema))

    variance = "(xx / n - pow(x / n, 2))"
    slope = f"IF({variance} > {MIN_WEEK_VARIANCE}, (xy / n - x / n * y / n) / {variance}, 0)"
    return (
        week_lookup.join_to(history, ["week"], spread_by=["source_name"])
        .groupBy("source_name")
        .agg(
            expr("min_by(onward, week) AS onward"),
            expr("sum(events * recency) AS total"),
            expr("sum(events * weight) AS y"),
            expr("sum(events * weight * week) AS xy"),
        )
        .select("*", "onward.*")
        .selectExpr(
            "source_name",
            "total",
            f"greatest((y - {TREND_DAMPING}D * {slope} * x) / n, 0) AS level",
        )
    )


def _compute_global_seasonality(
    history: DataFrame, week_start: datetime
) -> list[float]:
    """Return the share of weekly events in each of the week's 168 hours, across all sources."""
    counts_by_slot = dict(
        history.groupBy("slot").agg(expr("sum(events * recency)")).collect()
    )
    hour_starts = [week_start + timedelta(hours=slot) for slot in range(WEEK_HOURS)]
    buckets = [(start.weekday() > 4, start.hour) for start in hour_starts]
    counts_by_bucket = defaultdict(list)
    for slot, bucket in enumerate(buckets):
        counts_by_bucket[bucket].append(counts_by_slot.get(slot, 0))
    return [
        fmean(counts_by_bucket[bucket]) / (sum(counts_by_slot.values()) or 1)
        for bucket in buckets
    ]
