"""Exactly-once streaming ingestion of log lines and files into a date-partitioned event table and a quarantine."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr

from emberwatch.session import run_concurrently
from emberwatch.sources.clocks import utc_time_strategy
from emberwatch.sources.files import split_into_numbered_lines
from emberwatch.sources.formats import BUILT_IN_FORMATS, Formats
from emberwatch.sources.parsing import select_events, parse_lines, select_rejects
from emberwatch.sources.tables import read_lines, read_table
from emberwatch.streaming.outputs import AppendOnlyTable
from emberwatch.streaming.runner import LiveJob, start_job
from emberwatch.workspace import output_folder

BATCH_COUNTS_SCHEMA = "batch_id BIGINT, lines BIGINT, events BIGINT, rejects BIGINT"
FILE_COUNTS_SCHEMA = "file_id BIGINT, events BIGINT, rejected BIGINT, skipped BOOLEAN"


class ParsedTables:
    """Output tables for parsed lines: events, quarantined lines and per-batch row counts."""

    def __init__(self, parsed_df: DataFrame, folder: str):
        self.events = AppendOnlyTable.shaped_like(
            self._dated_events(parsed_df), f"{folder}/events", "event_date"
        )
        self.quarantine = AppendOnlyTable.shaped_like(
            select_rejects(parsed_df), f"{folder}/quarantine"
        )
        self.counts = AppendOnlyTable(
            parsed_df.sparkSession, f"{folder}/batch_counts", BATCH_COUNTS_SCHEMA
        )

    def append(self, parsed_df: DataFrame, batch_id: int) -> None:
        spark = parsed_df.sparkSession
        # A code-based parser may emit multiple events per line.
        line_count_sql = (
            "count_if(event_no = 1)" if "event_no" in parsed_df.columns else "count(*)"
        )
        events, rejects = run_concurrently(
            spark,
            lambda: self.events.append(
                self._dated_events(parsed_df), batch_id, lines=line_count_sql
            ),
            lambda: self.quarantine.append(select_rejects(parsed_df), batch_id),
        )
        counts = {
            "lines": events["lines"] + rejects["rows"],
            "events": events["rows"],
            "rejects": rejects["rows"],
        }
        self.counts.append(
            spark.sql(
                f"SELECT {', '.join(f'{n}L AS {name}' for name, n in counts.items())}"
            ),
            batch_id,
        )

    def read(self) -> DataFrame:
        """Return the union of events and quarantined lines. ``reason`` is null for events."""
        return self.events.read().unionByName(
            self.quarantine.read(), allowMissingColumns=True
        )

    @staticmethod
    def _dated_events(parsed_df: DataFrame) -> DataFrame:
        return select_events(parsed_df).selectExpr("*", "date(ts) AS event_date")


def start_log_ingest(
    lines: DataFrame,
    sources: DataFrame,
    folder: str,
    formats: Formats = BUILT_IN_FORMATS,
    interval: str | None = None,
) -> LiveJob:
    """Start parsing a stream of log lines, normalizing timestamps to UTC. Late lines are never dropped."""
    parsed_df = parse_lines(lines, sources, formats, utc_time_strategy())
    tables = ParsedTables(parsed_df, folder)
    return start_job(parsed_df, folder, tables.append, tables.read, interval)


def loaded_files(spark: SparkSession, folder: str) -> AppendOnlyTable:
    """Return the file ingestion audit table, which holds event and reject counts per file."""
    return AppendOnlyTable(spark, f"{folder}/loaded_files", FILE_COUNTS_SCHEMA)


def start_file_ingest(
    files: DataFrame,
    sources: DataFrame,
    folder: str,
    formats: Formats = BUILT_IN_FORMATS,
    interval: str | None = None,
) -> LiveJob:
    """Start parsing whole files as they arrive, keeping timestamps as logged. The job's results are the events."""
    lines = split_into_numbered_lines(files).select(
        "file_id", "line_no", "source_name", "line"
    )
    parsed_df = parse_lines(lines, sources, formats)
    tables = ParsedTables(parsed_df, folder)
    audit_table = loaded_files(files.sparkSession, folder)

    def write_batch(batch_df: DataFrame, batch_id: int) -> None:
        file_counts = batch_df.groupBy("file_id").agg(
            expr("count_if(reason IS NULL) AS events"),
            expr("count(reason) AS rejected"),
            expr(
                "count_if(reason IN ('unknown_source', 'inactive_source', 'unknown_type')) > 0 AS skipped"
            ),
        )
        writes = lambda: tables.append(batch_df, batch_id), lambda: audit_table.append(
            file_counts, batch_id
        )
        run_concurrently(batch_df.sparkSession, *writes)

    return start_job(parsed_df, folder, write_batch, tables.events.read, interval)


def stream_log_ingest(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Ingest the log line stream and return each line's ``outcome``: ``event`` or its rejection reason."""
    lines = read_lines(spark, data_dir, streaming=True)
    sources = read_table(spark, data_dir, "log_sources")
    ingested_df = start_log_ingest(
        lines, sources, output_folder(spark, output_dir)
    ).finish()
    return ingested_df.selectExpr(
        "line_id",
        "source_name",
        "coalesce(reason, 'event') AS outcome",
        "log_type",
        "ts AS utc_ts",
        *"source_ip user_name action status".split(),
    )
