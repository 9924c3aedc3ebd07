"""Incrementally loaded stores, and the jobs that populate them from the input tables.

Every merge is idempotent and commits its changes in one atomic write, so an interrupted load
is safe to retry.
"""

from __future__ import annotations

from datetime import datetime
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr
from pyspark.sql.types import StructType

from emberwatch.functions.times import timestamp_literal
from emberwatch.operators import alerts
from emberwatch.operators.reputation import get_latest_entries
from emberwatch.operators.series import SERIES_KEY
from emberwatch.operators.tallies import (
    TALLY_INPUT_COLUMNS,
    nth_failure_arrival_expr,
    merge_tallies,
    tally_table,
)
from emberwatch.session import run_concurrently
from emberwatch.sources.compaction import compact
from emberwatch.sources.loads import (
    append_arrivals,
    split_into_loads,
    get_load_end_times,
)
from emberwatch.sources.parsing import select_events, parse_lines
from emberwatch.sources.store import Table
from emberwatch.sources.tables import SCHEMAS, read_lines, read_table, table_path
from emberwatch.workspace import output_folder, stage


class EventStore:
    """Stores structured events, partitioned by date and deduplicated across deliveries."""

    def __init__(self, spark: SparkSession, folder: str):
        schema = SCHEMAS["security_events"]
        self.columns = {
            column.name: column.dataType.simpleString()
            for column in StructType.fromDDL(schema)
        }
        self.events = Table(
            spark,
            f"{folder}/events",
            f"{schema}, event_date DATE",
            partition_by="event_date",
        )
        self.quarantine = Table(spark, f"{folder}/quarantine", schema)

    def merge(self, load: DataFrame) -> None:
        """Insert new events, deduplicating only against affected partitions. Quarantine events with no timestamp."""
        if missing := self.columns.items() - set(load.dtypes):
            raise ValueError(
                f"The load does not fit the event schema; it lacks {sorted(missing)}."
            )
        if not load.filter("event_id IS NULL").isEmpty():
            raise ValueError("The load holds events without an event_id.")
        load = load.selectExpr(*self.columns)
        dated_events = load.filter("ts IS NOT NULL").selectExpr(
            "*", "date(ts) AS event_date"
        )
        run_concurrently(
            load.sparkSession,
            lambda: self.events.insert_new(dated_events, ["event_id"]),
            lambda: self.quarantine.insert_new(load.filter("ts IS NULL"), ["event_id"]),
        )


class AlertStore:
    """Stores numbered alerts. Deduplication and numbering resume from ``latest``, each key's max timestamp and number.

    ``latest`` is derived from the alerts and refreshed at the start of every merge, so a failure between the two
    writes loses no data. Parquet statistics let the refresh skip all but the new alerts.
    """

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        window_seconds: float = alerts.DEDUP_WINDOW_SECONDS,
    ):
        self.alerts = Table(
            spark,
            f"{folder}/alerts",
            f"{SCHEMAS['alert_history']}, submission_id BIGINT",
        )
        self.quarantine = Table(
            spark,
            f"{folder}/quarantine",
            f"{SCHEMAS['incoming_alerts']}, reason STRING",
        )
        self.latest = Table.shaped_like(
            self._latest_of(self.alerts.empty()), f"{folder}/latest"
        )
        self.window_seconds = window_seconds

    def adopt(self, history: DataFrame) -> None:
        """Seed the store with previously numbered alerts. Does nothing if the store is already initialized."""
        if not self.alerts.entry().number:
            self.alerts.append(history)

    def merge(self, submissions: DataFrame) -> None:
        """Append the submissions that are not suppressed as duplicates of a stored or earlier alert."""

        def append_deduplicated_alerts() -> None:
            candidates = alerts.submissions_to_alerts(submissions)
            if self.window_seconds == 0:
                # With a positive window, a reprocessed submission is already suppressed by its own stored alert.
                candidates = candidates.join(
                    self.alerts.read().select("submission_id"),
                    "submission_id",
                    "left_anti",
                )
            deduped = alerts.raise_alerts(
                candidates,
                window_seconds=self.window_seconds,
                stored=self._caught_up_latest(),
            )
            self.alerts.append(deduped.drop("received_at"))

        rejected = alerts.get_rejected_submissions(submissions)
        run_concurrently(
            self.alerts.spark,
            append_deduplicated_alerts,
            lambda: self.quarantine.insert_new(rejected, ["submission_id"]),
        )

    def _caught_up_latest(self) -> DataFrame:
        high_water_mark = self.latest.read().selectExpr("max(alert_no)").first()[0]
        new_alerts = self.alerts.read().filter(
            "true" if high_water_mark is None else f"alert_no > {high_water_mark}"
        )
        self.latest.replace(
            self._latest_of(self.latest.read().unionByName(self._latest_of(new_alerts)))
        )
        return self.latest.read()

    @staticmethod
    def _latest_of(df: DataFrame) -> DataFrame:
        return df.groupBy(*alerts.DEDUP_KEY).agg(
            expr("max(ts) AS ts"), expr("max(alert_no) AS alert_no")
        )


class ThreatListStore:
    """Stores the latest entry per feed and indicator. Withdrawals remain as tombstones to block stale updates."""

    def __init__(self, spark: SparkSession, folder: str):
        self.entries = Table(spark, f"{folder}/threat_list", SCHEMAS["ip_reputation"])

    def upsert(self, load: DataFrame) -> None:
        """Upsert the entries that are newer than the stored ones, rewriting the table."""
        self.entries.replace(get_latest_entries(self.entries.read().unionByName(load)))

    def listed(self) -> DataFrame:
        return self.entries.read().filter("NOT withdrawn").drop("withdrawn")


class WindowCountStore:
    """Maintains window counts incrementally over a growing table of raw lines, parsing each line once."""

    def __init__(
        self, spark: SparkSession, folder: str, failed_login_threshold: int = 10
    ):
        self.tallies = tally_table(spark, f"{folder}/window_counts")
        self.threshold = failed_login_threshold

    def consume(self, lines: DataFrame, sources: DataFrame, end_time: datetime) -> None:
        """Count lines received since the last load through ``end_time`` (inclusive). All must already be present."""

        def aggregate_load(load: DataFrame) -> DataFrame:
            events = stage(
                select_events(parse_lines(load, sources)).select(*TALLY_INPUT_COLUMNS)
            )
            return merge_tallies(self.tallies, events, failures_kept=self.threshold + 1)

        append_arrivals(self.tallies, lines, "line_id", end_time, aggregate_load)

    def counts(self) -> DataFrame:
        """Return the counts with ``alerted_at``, the arrival time of the failed login that exceeded the threshold."""
        return self.tallies.read().selectExpr(
            *SERIES_KEY,
            "event_count",
            "failed_logins",
            "last_received_at",
            f"{nth_failure_arrival_expr(self.threshold + 1)} AS alerted_at",
        )


def event_store_merge(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    first_load_before: datetime = datetime(2024, 2, 19),
    second_load_from: datetime = datetime(2024, 2, 12),
) -> DataFrame:
    """Merge the structured events into an event store in two overlapping loads, and return the stored events."""
    # Infer the schema from the files so that the store validates the schema that was actually delivered.
    events = spark.read.parquet(table_path(data_dir, "security_events"))
    store = EventStore(spark, output_folder(spark, output_dir))
    store.merge(events.filter(f"received_at < {timestamp_literal(first_load_before)}"))
    store.merge(events.filter(f"received_at >= {timestamp_literal(second_load_from)}"))
    return store.events.read().selectExpr(
        "event_id", "event_date", "* EXCEPT (event_id, event_date)"
    )


def event_store_compaction(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    loads: int = 8,
    file_bytes: int = 128 * 2**20,
) -> DataFrame:
    """Load events incrementally into a date-partitioned archive, compact it, and return per-partition statistics.

    Duplicates are kept, and rows with no timestamp go to ``quarantine``. Compaction runs before and after the last
    load, and ``compactions`` records each partition's file count and size before and after each run.
    """
    folder = output_folder(spark, output_dir)
    events = read_table(spark, data_dir, "security_events")
    dated_events = events.filter("ts IS NOT NULL").selectExpr(
        "*", "date(ts) AS event_date"
    )
    undated_events = events.filter("ts IS NULL")
    archive = Table.shaped_like(
        dated_events, f"{folder}/events", partition_by="event_date"
    )
    quarantine = Table.shaped_like(undated_events, f"{folder}/quarantine")
    stats_schema = "event_date STRING, files_before BIGINT, bytes_before BIGINT, file_count BIGINT, stored_bytes BIGINT"

    def compact_and_record_stats() -> DataFrame:
        rows = [
            (day, *before, *after)
            for day, (before, after) in compact(archive, file_bytes).items()
        ]
        stats = (
            spark.createDataFrame(rows, stats_schema)
            .coalesce(1)
            .withColumn("event_date", expr("date(event_date)"))
        )
        stats = stage(
            stats.selectExpr("*", f"{archive.entry().number} AS archive_version")
        )
        Table.shaped_like(stats, f"{folder}/compactions").append(stats)
        return stats

    end_times = get_load_end_times(events, "received_at", loads)
    for end_time in end_times:
        if end_time == end_times[-1]:
            compact_and_record_stats()
        writes = ((archive, dated_events), (quarantine, undated_events))
        run_concurrently(
            spark,
            *(
                partial(append_arrivals, table, df, "event_id", end_time)
                for table, df in writes
            ),
        )
    stats = compact_and_record_stats().select(
        "event_date", "file_count", "stored_bytes"
    )
    count_exprs = ("count(*) AS row_count", "count(DISTINCT event_id) AS event_count")
    ts_exprs = ("min(ts) AS first_ts", "max(ts) AS last_ts")
    return (
        archive.read()
        .groupBy("event_date")
        .agg(*map(expr, count_exprs + ts_exprs))
        .join(stats, "event_date")
    )


def alert_store_merge(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Merge new submissions into a store seeded with the alert history, and return the stored alerts."""
    store = AlertStore(spark, output_folder(spark, output_dir))
    store.adopt(read_table(spark, data_dir, "alert_history"))
    store.merge(read_table(spark, data_dir, "incoming_alerts"))
    return store.alerts.read().selectExpr(
        *"alert_no submission_id alert_type severity ts source_ip verdict".split()
    )


def reputation_feed_upsert(
    spark: SparkSession, data_dir: str, output_dir: str | None = None, loads: int = 2
) -> DataFrame:
    """Incrementally upsert the feeds' change log into the stored threat list, and return the active entries."""
    store = ThreatListStore(spark, output_folder(spark, output_dir))
    for load in split_into_loads(
        read_table(spark, data_dir, "ip_reputation"), "updated_at", loads
    ):
        store.upsert(load)
    return store.listed().select(
        "feed", "indicator", "entry_id", "category", "score", "updated_at"
    )


def incremental_detection_run(
    spark: SparkSession, data_dir: str, output_dir: str | None = None, loads: int = 2
) -> DataFrame:
    """Incrementally update the stored window counts from the raw lines, as a scheduled job would, and return them."""
    lines = read_lines(spark, data_dir)
    sources = read_table(spark, data_dir, "log_sources")
    store = WindowCountStore(spark, output_folder(spark, output_dir))
    for end_time in get_load_end_times(lines, "received_at", loads):
        store.consume(lines, sources, end_time)
    return store.counts()
