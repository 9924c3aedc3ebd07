"""Reprocess quarantined lines with more lenient parsers."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from emberwatch.session import run_concurrently
from emberwatch.sources.formats import Formats, LeniencyOptions
from emberwatch.sources.parsing import EVENT_COLUMNS, select_events, parse_lines
from emberwatch.sources.store import Table
from emberwatch.sources.tables import read_lines, read_table
from emberwatch.workspace import output_folder, stage

# ``old_reason`` is the original quarantine reason, or null if the line was never quarantined.
LINE_COLUMNS = "line_id BIGINT, source_name STRING, old_reason STRING"
FIRST_PARSE = "first-parse"

DEFAULT_LENIENCY_OPTIONS = LeniencyOptions(
    allow_ipv6=True,
    allow_user_prefix=True,
    allow_unquoted=True,
    commas_in_unquoted=False,
)


class LineStore:
    """Stores each parsed line in either the ``events`` or the ``quarantine`` table."""

    def __init__(self, spark: SparkSession, folder: str):
        event_ddl = ", ".join(
            f"{name} {data_type}" for name, data_type in EVENT_COLUMNS.items()
        )
        self.events = Table(
            spark,
            f"{folder}/events",
            f"{LINE_COLUMNS}, {event_ddl}, event_date DATE",
            "event_date",
        )
        self.quarantine = Table(
            spark, f"{folder}/quarantine", f"{LINE_COLUMNS}, reason STRING, line STRING"
        )

    def fill(self, lines: DataFrame, sources: DataFrame) -> None:
        """Run the initial load with the standard formats. Does nothing if it has already completed."""
        if not (self.events.has(FIRST_PARSE) and self.quarantine.has(FIRST_PARSE)):
            parsed = stage(
                parse_lines(lines, sources).selectExpr("*", "reason AS old_reason")
            )
            run_concurrently(
                lines.sparkSession,
                lambda: self.events.append(self._events_of(parsed), FIRST_PARSE),
                lambda: self.quarantine.append(self._rejects_of(parsed), FIRST_PARSE),
            )

    def replay(self, sources: DataFrame, formats: Formats) -> None:
        """Reparse lines quarantined as ``no_match`` and move the recovered ones to ``events``.

        Only new events are inserted, and they are written before being removed from quarantine, so a replay
        interrupted between the two writes is safe to retry.
        """
        quarantined = self.quarantine.read()
        parsed = stage(
            parse_lines(
                quarantined.filter("reason = 'no_match'").drop("reason"),
                sources,
                formats,
            )
        )
        if not parsed.filter("reason IS DISTINCT FROM 'no_match'").isEmpty():
            self.events.insert_new(self._events_of(parsed), ["line_id"])
            self.quarantine.replace(
                quarantined.filter("reason != 'no_match'").union(
                    self._rejects_of(parsed)
                )
            )

    def outcomes(self) -> DataFrame:
        """Return the outcome of every line ever quarantined, with event columns for recovered lines."""
        line_columns = ("line_id", "source_name", "old_reason")
        recovered = self.events.read().filter("old_reason IS NOT NULL")
        return recovered.selectExpr(
            *line_columns, "'recovered' AS outcome", *EVENT_COLUMNS
        ).unionByName(
            self.quarantine.read().selectExpr(*line_columns, "reason AS outcome"),
            allowMissingColumns=True,
        )

    def _events_of(self, parsed: DataFrame) -> DataFrame:
        return (
            select_events(parsed)
            .selectExpr("*", "date(ts) AS event_date")
            .select(self.events.empty().columns)
        )

    def _rejects_of(self, parsed: DataFrame) -> DataFrame:
        return parsed.filter("reason IS NOT NULL").select(
            self.quarantine.empty().columns
        )


def quarantine_replay(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    leniency: LeniencyOptions = DEFAULT_LENIENCY_OPTIONS,
) -> DataFrame:
    """Load the lines, replay the quarantine with lenient formats, and return each quarantined line's outcome."""
    store = LineStore(spark, output_folder(spark, output_dir))
    sources = read_table(spark, data_dir, "log_sources")
    store.fill(read_lines(spark, data_dir), sources)
    store.replay(sources, leniency.applied_to())
    return store.outcomes()
