"""Incremental window counts that also track the arrival times of each window's first failed logins.

Tallies have a fixed size and merge exactly, so the result is independent of batch boundaries and input order.
They are stored in a table partitioned by date, so an event updates its window no matter how late it arrives.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr

from emberwatch.functions.events import FAILED_LOGIN, HAS_TIMESTAMP_AND_IP
from emberwatch.operators.series import (
    SERIES_KEY,
    SERIES_SCHEMA,
    count_by_address,
    with_window_start,
)
from emberwatch.sources.store import Table
from emberwatch.workspace import checkpoint

TALLY_INPUT_COLUMNS = ("source_name", "ts", "source_ip", "action", "received_at")
TALLY_SCHEMA = f"""{SERIES_SCHEMA}, failed_logins BIGINT, last_received_at TIMESTAMP_NTZ,
    first_failures ARRAY<TIMESTAMP_NTZ>, window_date DATE"""


def tally_table(spark: SparkSession, path: str) -> Table:
    return Table(spark, path, TALLY_SCHEMA, partition_by="window_date", key=SERIES_KEY)


def nth_failure_arrival_expr(n: int) -> str:
    """Return SQL for the arrival time of a window's nth failed login (1-based), null if there are fewer."""
    return f"get(first_failures, {n - 1})"


def merge_tallies(table: Table, events: DataFrame, failures_kept: int) -> DataFrame:
    """Merge a batch of events with the stored tallies and return the rows to upsert. Reads the batch twice."""
    counts = count_by_address(
        events,
        failed_logins=f"count_if({FAILED_LOGIN})",
        last_received_at="max(received_at)",
    )
    # Spark applies the limit in each task before the shuffle, so a burst of failures is not sent to one task.
    row_number_expr = (
        f"row_number() OVER (PARTITION BY {', '.join(SERIES_KEY)} ORDER BY received_at)"
    )
    first_failures = (
        with_window_start(
            events.filter(f"{FAILED_LOGIN} AND {HAS_TIMESTAMP_AND_IP}"), 5
        )
        .selectExpr("*", f"{row_number_expr} AS place")
        .filter(f"place <= {failures_kept}")
        .groupBy(*SERIES_KEY)
        .agg(expr("collect_list(received_at) AS first_failures"))
    )
    batch_tallies = checkpoint(
        counts.join(first_failures, list(SERIES_KEY), "left").selectExpr(
            "*", "date(window_start) AS window_date"
        )
    )
    return (
        batch_tallies.unionByName(table.read_keys_of(batch_tallies))
        .groupBy(*SERIES_KEY, "window_date")
        .agg(
            expr("sum(event_count) AS event_count"),
            expr("sum(failed_logins) AS failed_logins"),
            expr("max(last_received_at) AS last_received_at"),
            expr(
                f"slice(sort_array(flatten(collect_list(first_failures))), 1, {failures_kept}) AS first_failures"
            ),
        )
    )
