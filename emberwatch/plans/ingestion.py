"""Jobs that parse raw lines and files into typed events."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from emberwatch.functions.times import MICROS_PER_SECOND, floor_div, to_micros
from emberwatch.session import run_concurrently
from emberwatch.sources.arrivals import FileTracker
from emberwatch.sources.clocks import utc_time_strategy
from emberwatch.sources.files import (
    land_files,
    split_into_numbered_lines,
    stream_landed_files,
)
from emberwatch.sources.firewall import FIREWALL
from emberwatch.sources.folded_ssh import FOLDED_SSH
from emberwatch.sources.formats import BUILT_IN_FORMATS, Formats, with_format
from emberwatch.sources.line_parsers import LineParser
from emberwatch.sources.parsing import (
    select_events,
    filter_lines_by_type,
    parse_as,
    read_parsed_lines,
    select_rejects,
    route_sources,
)
from emberwatch.sources.store import publish
from emberwatch.sources.tables import read_lines, read_table
from emberwatch.streaming.ingest import loaded_files, start_file_ingest
from emberwatch.workspace import output_folder, release, stage


def parse_apache_access(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse requests from web access logs in common or combined format. Time zone offsets are ignored."""
    columns = "log_type ts source_ip user_name method path status bytes_sent"
    return _read_events_of_type(spark, data_dir, "apache", columns)


def parse_ssh_auth(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse failed and accepted logins from SSH logs. The timestamps have no year, so it defaults to 1900."""
    columns = "log_type ts hostname user_name source_ip port action auth_type"
    return _read_events_of_type(spark, data_dir, "ssh", columns)


def parse_windows_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse exported Windows logs and map each event code to an action."""
    columns = "log_type ts event_code description source_ip user_name action"
    return _read_events_of_type(spark, data_dir, "windows", columns)


def parse_custom_firewall(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse connections from key=value firewall logs, registering the format like any user-defined one."""
    columns = "ts source_ip target_ip action protocol port"
    return _read_events_of_type(
        spark, data_dir, "firewall", columns, with_format("firewall", FIREWALL)
    )


def user_parser_run(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    log_type: str = "ssh",
    parser: LineParser = FOLDED_SSH,
) -> DataFrame:
    """Parse sources of one log type with a custom parser and return the events and rejection reasons.

    Events are written partitioned by date. Lines that produce no events, other than blanks and comments, go to
    ``quarantine`` with their text, the rejection reason and any error raised by the parser.
    """
    folder = output_folder(spark, output_dir)
    sources = read_table(spark, data_dir, "log_sources")
    lines = filter_lines_by_type(read_lines(spark, data_dir), sources, log_type).select(
        "line_id", "source_name", "line"
    )
    parsed = parse_as(lines, "own", with_format("own", parser))
    parsed = stage(
        parsed.filter("reason IS NULL OR reason NOT IN ('blank', 'comment')")
    )
    events, rejects = run_concurrently(
        spark,
        lambda: publish(
            select_events(parsed).selectExpr("*", "date(ts) AS event_date"),
            f"{folder}/events",
            "event_date",
        ),
        lambda: publish(select_rejects(parsed), f"{folder}/quarantine"),
    )
    release(parsed)
    return events.unionByName(rejects, allowMissingColumns=True).selectExpr(
        *"line_id event_no source_name".split(),
        "coalesce(reason, 'event') AS outcome",
        *"ts hostname user_name source_ip port action auth_type".split(),
        *parser.columns,
    )


def normalize_log_lines(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Parse all active sources into one event table partitioned by event date, and record the skipped sources."""
    folder = output_folder(spark, output_dir)
    skipped = route_sources(read_table(spark, data_dir, "log_sources")).filter(
        "problem IS NOT NULL"
    )
    events = select_events(read_parsed_lines(spark, data_dir)).drop("received_at")
    stored_events, _ = run_concurrently(
        spark,
        lambda: publish(
            events.selectExpr("*", "date(ts) AS event_date"),
            f"{folder}/events",
            "event_date",
        ),
        lambda: publish(
            skipped.select("source_name", "log_type", "problem"),
            f"{folder}/skipped_sources",
        ),
    )
    return stored_events.drop("event_date")


def parse_quarantine(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Quarantine every line that produces no event, with the reason, so nothing is dropped silently."""
    rejects = select_rejects(read_parsed_lines(spark, data_dir)).select(
        "line_id", "source_name", "reason", "line"
    )
    return publish(rejects, f"{output_folder(spark, output_dir)}/quarantine")


def resolve_event_times(spark: SparkSession, data_dir: str) -> DataFrame:
    """Convert event times to UTC, inferring missing years and applying offsets, and compute the ingestion delay."""
    delay = floor_div(
        f"({to_micros('received_at')} - {to_micros('ts')})", MICROS_PER_SECOND
    )
    return select_events(
        read_parsed_lines(spark, data_dir, utc_time_strategy())
    ).selectExpr(
        "line_id",
        "source_name",
        "log_type",
        "ts AS utc_ts",
        f"{delay} AS delay_seconds",
    )


def scan_log_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split the collected files into clean, numbered lines, handling mixed line endings and invalid bytes."""
    files = read_table(spark, data_dir, "log_files").select(
        "file_id", "source_name", "content"
    )
    return split_into_numbered_lines(files).select(
        "file_id", "line_no", "source_name", "line"
    )


def ingest_log_files(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Unpack the collected files into a folder per source and load each once into a date-partitioned event table.

    Rejected lines go to ``quarantine``. ``file_notes`` records whether each file was loaded, was missing,
    had no entries, or came from a skipped source.
    """
    folder = output_folder(spark, output_dir)
    files, sources = (
        read_table(spark, data_dir, name) for name in ("log_files", "log_sources")
    )
    land_files(files, f"{folder}/landing")
    tracker = FileTracker(spark, {f"{folder}/landing": ""}, folder)
    tracker.note_new()
    events = start_file_ingest(stream_landed_files(tracker), sources, folder).finish()

    # Hint a sort-merge join: loaded_files has one row per file but compresses so well that Spark would broadcast it.
    file_statuses = (
        files.selectExpr(
            "file_id", "source_name", "file_name", "content IS NULL AS missing"
        )
        .join(loaded_files(spark, folder).read().hint("merge"), "file_id", "left")
        .selectExpr(
            "file_id",
            "source_name",
            "file_name",
            """CASE WHEN missing THEN 'missing' WHEN skipped THEN 'skipped'
                    WHEN events > 0 THEN 'loaded' ELSE 'no_entries' END AS status""",
            "coalesce(events, 0) AS events",
            "coalesce(rejected, 0) AS rejected",
        )
    )
    publish(file_statuses, f"{folder}/file_notes")
    return events.drop("event_date")


def _read_events_of_type(
    spark: SparkSession,
    data_dir: str,
    log_type: str,
    columns: str,
    formats: Formats = BUILT_IN_FORMATS,
) -> DataFrame:
    lines = read_lines(spark, data_dir)
    sources = read_table(spark, data_dir, "log_sources")
    parsed = parse_as(filter_lines_by_type(lines, sources, log_type), log_type, formats)
    return select_events(parsed).selectExpr("line_id", "source_name", *columns.split())
