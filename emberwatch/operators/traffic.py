"""Event traffic aggregations for dashboards, investigations and pipeline health monitoring."""

from __future__ import annotations

from math import ceil

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from emberwatch.functions.events import (
    FAILED_LOGIN,
    HTTP_ERROR,
    SUCCESSFUL_LOGIN,
    HAS_TIMESTAMP_AND_IP,
    WEB_PROBE,
)
from emberwatch.functions.times import (
    MICROS_PER_SECOND,
    floor_div,
    floor_time,
    to_micros,
)
from emberwatch.operators.series import with_window_start

# Time grains of the dashboard rollup in minutes; each is a multiple of the first.
GRAINS = {"5min": 5, "hour": 60, "day": 1440}
# A rollup task holds up to nine groups per event, which takes over a kilobyte of memory per event.
ROLLUP_EVENTS_PER_TASK = 250_000


def profile_addresses(events: DataFrame) -> DataFrame:
    """Build one profile per client IP across all sources, including events with no timestamp."""
    events_with_ip = events.filter("source_ip IS NOT NULL")
    metrics = {
        "failed_logins": f"count_if({FAILED_LOGIN})",
        "successful_logins": f"count_if({SUCCESSFUL_LOGIN})",
        "http_errors": f"count_if({HTTP_ERROR})",
        "bytes_sent": "coalesce(sum(bytes_sent), 0)",
    }
    # Multiple distinct counts expand their input rows, so pre-aggregate to the combinations they need.
    profiles = (
        events_with_ip.groupBy(
            "source_ip", expr("date(ts) AS day"), "source_name", "user_name"
        )
        .agg(
            expr("count(*) AS events"),
            expr("min(ts) AS first_seen"),
            expr("max(ts) AS last_seen"),
            *(expr(f"{agg_expr} AS {name}") for name, agg_expr in metrics.items()),
        )
        .groupBy("source_ip")
        .agg(
            expr("sum(events) AS event_count"),
            expr("min(first_seen) AS first_seen"),
            expr("max(last_seen) AS last_seen"),
            expr("count(DISTINCT day) AS active_days"),
            expr("count(DISTINCT source_name) AS source_count"),
            expr("count(DISTINCT user_name) AS account_count"),
            *(expr(f"sum({name}) AS {name}") for name in metrics),
        )
    )
    top_paths = (
        events_with_ip.filter("path IS NOT NULL")
        .groupBy("source_ip", "path")
        .agg(expr("count(*) AS calls"))
        .groupBy("source_ip")
        .agg(expr("min(struct(-calls, path)).path AS top_path"))
    )
    return profiles.join(top_paths, "source_ip", "left")


def get_top_addresses(events: DataFrame, top_n: int = 10) -> DataFrame:
    """Return the ``top_n`` IPs per source and day, with their share of that group's events that have an IP."""
    counts = (
        events.filter(HAS_TIMESTAMP_AND_IP)
        .groupBy("source_name", expr("date(ts) AS day"), "source_ip")
        .agg(expr("count(*) AS event_count"))
    )
    # Aggregate totals separately from the ranking so Spark can apply the top-N limit in each task.
    totals = counts.groupBy("source_name", "day").agg(expr("sum(event_count) AS total"))
    row_number_expr = "row_number() OVER (PARTITION BY source_name, day ORDER BY event_count DESC, source_ip)"
    return (
        counts.selectExpr("*", f"{row_number_expr} AS position")
        .filter(f"position <= {top_n}")
        .join(totals, ["source_name", "day"])
        .selectExpr(
            "source_name",
            "day",
            "position",
            "source_ip",
            "event_count",
            "event_count / total AS share",
        )
    )


def roll_up(events: DataFrame) -> DataFrame:
    """Compute totals and exact distinct IP counts at each time grain, per source, per log family and overall.

    No grain exceeds a day, so after repartitioning by day and IP, rows can be expanded into all nine grouping sets
    and deduplicated locally without shuffling the expanded rows. Adaptive query execution would size partitions
    by their compressed bytes before expansion, so the partition count is derived from the event count instead.
    """
    num_partitions = max(
        events.sparkSession.sparkContext.defaultParallelism,
        ceil(events.count() / ROLLUP_EVENTS_PER_TASK),
    )
    sum_exprs = [
        expr(f"sum({name}) AS {name}")
        for name in ("event_count", "failed_logins", "http_errors")
    ]
    periods = ", ".join(
        f"'{grain}', {floor_time('window_start', minutes)}"
        for grain, minutes in GRAINS.items()
    )
    return (
        with_window_start(events, min(GRAINS.values()))
        .groupBy("window_start", "source_name", "log_type", "source_ip")
        .agg(
            expr("count(*) AS event_count"),
            expr(f"count_if({FAILED_LOGIN}) AS failed_logins"),
            expr(f"count_if({HTTP_ERROR}) AS http_errors"),
        )
        .selectExpr("*", "date(window_start) AS day")
        .repartition(num_partitions, "day", "source_ip")
        .selectExpr("*", f"stack({len(GRAINS)}, {periods}) AS (grain, period_start)")
        .selectExpr(
            "*",
            "stack(3, 'source', source_name, 'family', log_type, 'total', 'all') AS (scope, name)",
        )
        .groupBy("day", "source_ip", "grain", "scope", "name", "period_start")
        .agg(*sum_exprs)
        .groupBy("grain", "scope", "name", "period_start")
        .agg(*sum_exprs, expr("count(source_ip) AS unique_ips"))
    )


def compute_weekly_trends(events: DataFrame) -> DataFrame:
    """Compute the trailing seven-day mean, least-squares slope and week-over-week ratio per source and day."""

    def trailing_window(start_days_ago: int, end_days_ago: int) -> str:
        return f"""OVER (PARTITION BY source_name ORDER BY day_no
                         RANGE BETWEEN {start_days_ago} PRECEDING AND {end_days_ago} PRECEDING)"""

    current_week = trailing_window(6, 0)
    previous_week = trailing_window(13, 7)
    # Day offsets from the middle of the window run from -3 to 3, so their sum of squares is 28.
    slope_expr = f"(sum(event_count * day_no) {current_week} - (day_no - 3) * sum(event_count) {current_week}) / 28"
    return (
        events.filter("ts IS NOT NULL")
        .groupBy("source_name", expr("date(ts) AS day"))
        .agg(expr("count(*) AS event_count"))
        .selectExpr("*", "unix_date(day) AS day_no")
        .selectExpr(
            "source_name",
            "day",
            "event_count",
            f"sum(event_count) {current_week} / 7 AS week_mean",
            f"{slope_expr} AS week_slope",
            f"sum(event_count) {current_week} / sum(event_count) {previous_week} AS week_ratio",
        )
    )


def build_hourly_timeline(scored_series: DataFrame) -> DataFrame:
    """Aggregate a z-scored series by hour, filling in all 24 hours of each day on which a source has data."""
    return (
        scored_series.groupBy(
            "source_name",
            expr("date(window_start) AS day"),
            expr("hour(window_start) AS hour"),
        )
        .agg(
            expr(
                """struct(sum(event_count) AS events, count_if(is_anomaly) AS anomalies,
                           max(z_score) AS max_z_score) AS seen"""
            )
        )
        .groupBy("source_name", "day")
        .agg(expr("map_from_entries(collect_list(struct(hour, seen))) AS hours"))
        .selectExpr("*", "explode(sequence(0, 23)) AS hour")
        .selectExpr(
            "source_name",
            "CAST(day AS TIMESTAMP_NTZ) + INTERVAL '1' HOUR * hour AS hour_start",
            "coalesce(hours[hour].events, 0) AS hour_events",
            "coalesce(hours[hour].anomalies, 0) AS anomaly_count",
            "hours[hour].max_z_score AS max_z_score",
        )
    )


def find_cross_family_suspects(events: DataFrame) -> DataFrame:
    """Find IPs with failed logins or web probes in more than one log family on the same day."""
    return (
        events.filter(f"({FAILED_LOGIN} OR {WEB_PROBE}) AND {HAS_TIMESTAMP_AND_IP}")
        .groupBy(expr("date(ts) AS day"), "source_ip", "log_type", "source_name")
        .agg(
            expr(f"count_if({FAILED_LOGIN}) AS failed_logins"),
            expr(f"count_if({WEB_PROBE}) AS web_probes"),
            expr("min(ts) AS first_ts"),
            expr("max(ts) AS last_ts"),
        )
        .groupBy("day", "source_ip")
        .agg(
            expr("sort_array(collect_set(log_type)) AS log_types"),
            expr("bigint(size(collect_set(source_name))) AS source_count"),
            expr("sum(failed_logins) AS failed_logins"),
            expr("sum(web_probes) AS web_probes"),
            expr("min(first_ts) AS first_ts"),
            expr("max(last_ts) AS last_ts"),
        )
        .filter("size(log_types) > 1")
    )


def compute_delivery_health(events: DataFrame, late_seconds: int = 300) -> DataFrame:
    """Report redelivered, incomplete, late and future-dated events and the longest gap per source and arrival date.

    Gaps within one clock second round down to 0, so only the first and last arrival of each second are needed.
    This limits the sort to 86,400 rows per source and day, regardless of event volume.
    """
    metrics = {
        "event_count": "count(*)",
        "redelivered": "sum(copies - 1)",
        "incomplete": "count_if(is_incomplete)",
        "late": f"count_if(received_at - ts > INTERVAL '{late_seconds}' SECOND)",
        "clock_ahead": "count_if(ts > received_at)",
    }
    arrival_micros = to_micros("received_at")
    per_second_stats = (
        events.groupBy(
            "event_id",
            "source_name",
            "received_at",
            "ts",
            expr(f"NOT {HAS_TIMESTAMP_AND_IP} AS is_incomplete"),
        )
        .agg(expr("count(*) AS copies"))
        .groupBy(
            "source_name",
            expr("date(received_at) AS day"),
            expr(floor_div(arrival_micros, MICROS_PER_SECOND)),
        )
        .agg(
            expr(f"min({arrival_micros}) AS first_at"),
            expr(f"max({arrival_micros}) AS last_at"),
            *(expr(f"{agg_expr} AS {name}") for name, agg_expr in metrics.items()),
        )
    )
    gap_within_day = (
        "first_at - lag(last_at) OVER (PARTITION BY source_name, day ORDER BY first_at)"
    )
    gap_before_day = (
        "first_at - lag(last_at) OVER (PARTITION BY source_name ORDER BY day)"
    )
    return (
        per_second_stats.selectExpr(
            "*", f"greatest({gap_within_day}, IF(event_count > 1, 0, NULL)) AS gap"
        )
        .groupBy("source_name", "day")
        .agg(
            expr("min(first_at) AS first_at"),
            expr("max(last_at) AS last_at"),
            expr("max(gap) AS gap"),
            *(expr(f"sum({name}) AS {name}") for name in metrics),
        )
        .selectExpr(
            "source_name",
            "day",
            *metrics,
            f"greatest(gap, {gap_before_day}) DIV {MICROS_PER_SECOND} AS longest_gap_seconds",
        )
    )
