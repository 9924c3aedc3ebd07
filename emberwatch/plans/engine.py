"""End-to-end pipeline that reads log sources and writes anomalies, deduplicated alerts, reports and run metrics.

All sources are parsed in one scan and written once, partitioned by log type. The three detectors then run
concurrently, reading only the columns and partitions they need. Metrics are collected as each stage is written.
Rerunning with the same output folder replaces every output.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr, lit

from emberwatch.config import Config, ConfigLike, load_config
from emberwatch.functions.alerts import alert_id
from emberwatch.operators.alerts import build_run_alerts
from emberwatch.operators.metrics import SourceCounts
from emberwatch.operators.rules import run_rules
from emberwatch.operators.series import SERIES_SCHEMA, count_by_address
from emberwatch.operators.statistical import build_anomaly_findings
from emberwatch.plans.detection import store_forest_scores, store_statistical_scores
from emberwatch.session import run_concurrently, meanwhile, session_defaults
from emberwatch.sources.clocks import local_time_strategy
from emberwatch.sources.files import SMALL_FILE_SETTINGS
from emberwatch.sources.filesystem import exists
from emberwatch.sources.log_files import inspect_files, read_log_lines
from emberwatch.sources.parsing import (
    select_events,
    parse_lines,
    select_rejects,
    route_sources,
)
from emberwatch.sources.report_files import Report, write_reports
from emberwatch.sources.store import publish
from emberwatch.sources.tables import empty_table, read_lines, read_table
from emberwatch.workspace import checkpoint, output_folder, stage

FOREST_WINDOW_MINUTES = 5
COUNTERS = "lines_received events_parsed statistical_anomalies ml_anomalies rule_findings alerts_kept".split()


@dataclass(frozen=True)
class RunResult:
    """The stored outputs of a pipeline run. A disabled detector's table is empty."""

    events: DataFrame
    quarantine: DataFrame
    statistical: DataFrame
    ml: DataFrame
    findings: DataFrame
    alerts: DataFrame
    reports: dict[str, Report]
    metrics: DataFrame


def run_on_files(
    spark: SparkSession, config: ConfigLike = None, output_dir: str | None = None
) -> RunResult:
    """Run the pipeline on the configured log files. Missing, misconfigured or corrupt ones do not block the rest.

    Files from skipped sources are never opened. Files that cannot be fully read are recorded with their error in
    ``unreadable_files``, and all their lines are excluded. The metrics also include ``file_count`` and
    ``unreadable_files``.
    """
    config, folder = load_config(config), output_folder(spark, output_dir)
    existing_sources = [
        source
        for source in config.sources
        if source.path and exists(spark, source.path)
    ]
    active_sources = set(existing_sources) & set(config.active_sources())
    files = inspect_files(
        spark, {source.name: source.path for source in active_sources}
    )
    publish(
        files.filter("error IS NOT NULL").select("source_name", "file", "error"),
        f"{folder}/unreadable_files",
    )

    counts = files.groupBy("source_name").agg(
        expr("count(*) AS file_count"), expr("count(error) AS unreadable_files")
    )
    sources = (
        config.source_table(spark)
        .join(counts, "source_name", "left")
        .fillna(0, counts.columns[1:])
    )
    skipped_names = [
        source.name for source in existing_sources if source not in active_sources
    ]
    sources = stage(
        sources.withColumn(
            "found", (sources.file_count > 0) | sources.source_name.isin(skipped_names)
        )
    )
    with session_defaults(spark, SMALL_FILE_SETTINGS):
        return run_on_lines(read_log_lines(files), sources, config, folder)


def run_on_tables(
    spark: SparkSession,
    data_dir: str,
    config: ConfigLike = None,
    output_dir: str | None = None,
) -> RunResult:
    """Run the pipeline on the collector's ``log_lines`` table for the sources in ``log_sources``."""
    lines = read_lines(spark, data_dir)
    sources = read_table(spark, data_dir, "log_sources")
    return run_on_lines(
        lines, sources, load_config(config), output_folder(spark, output_dir)
    )


def run_on_lines(
    lines: DataFrame, sources: DataFrame, config: Config, folder: str
) -> RunResult:
    """Run the pipeline on the given lines and sources."""
    spark = lines.sparkSession
    counts = SourceCounts(sources)
    parsed = parse_lines(
        lines, sources, config.formats, local_time_strategy(config.default_year)
    )
    is_first_row_of_line = "event_no <= 1" if "event_no" in parsed.columns else "true"
    is_received_line = (
        f"reason IS DISTINCT FROM 'unknown_source' AND {is_first_row_of_line}"
    )
    observer = counts.counting(
        lines_received=is_received_line, events_parsed="reason IS NULL"
    )
    parsed = publish(
        parsed,
        f"{folder}/parsed",
        partition_by="log_type",
        gather=False,
        watch=observer,
    )
    events = select_events(parsed)
    alerting = config.alerting

    with meanwhile(
        spark, lambda: _run_anomaly_stage(events, config, folder, counts)
    ) as scores_future:
        findings = run_rules(events, config.rules)
        if config.statistical and config.statistical.raise_alerts:
            anomaly_findings = build_anomaly_findings(
                scores_future.result()[0]
            ).withColumn("rule_order", lit(len(config.rules)))
            findings = findings.unionByName(anomaly_findings, allowMissingColumns=True)
        findings = publish(
            findings, f"{folder}/findings", watch=counts.counting(rule_findings="true")
        )
        alerts = build_run_alerts(findings, sources, alerting.dedup_window_seconds)
        alerts = publish(
            alerts, f"{folder}/alerts", watch=counts.counting(alerts_kept="true")
        )

        report_args = (
            alerting.report_place(folder),
            alerting.output_formats,
            alerting.min_severity_to_report,
        )
        with meanwhile(
            spark, lambda: write_reports(alerts, *report_args, typed=True)
        ) as reports_future:
            statistical, ml = scores_future.result()
            metrics = _build_source_metrics(
                route_sources(sources, config.formats), counts.table(COUNTERS)
            )
            metrics = publish(metrics, f"{folder}/metrics")
    return RunResult(
        events,
        select_rejects(parsed),
        statistical,
        ml,
        findings,
        alerts,
        reports_future.result(),
        metrics,
    )


def engine_run(
    spark: SparkSession,
    data_dir: str,
    config: ConfigLike = None,
    output_dir: str | None = None,
) -> DataFrame:
    """Run the full pipeline and return the deduplicated alerts."""
    return run_on_tables(spark, data_dir, config, output_dir).alerts.selectExpr(
        f"{alert_id()} AS alert_id",
        *"alert_type severity ts source_name source_ip".split(),
        *"event_count threshold unique_ports total_connections description".split(),
    )


def engine_run_metrics(
    spark: SparkSession,
    data_dir: str,
    config: ConfigLike = None,
    output_dir: str | None = None,
) -> DataFrame:
    """Run the full pipeline and return each configured source's status and per-stage row counts."""
    return run_on_tables(spark, data_dir, config, output_dir).metrics


def _run_anomaly_stage(
    events: DataFrame, config: Config, folder: str, counts: SourceCounts
) -> list[DataFrame]:
    """Write and return statistical and isolation forest scores, sharing one series if the window sizes match."""
    spark = events.sparkSession
    statistical = config.statistical
    forest = config.forest
    window_sizes = {
        statistical and statistical.window_minutes,
        forest and FOREST_WINDOW_MINUTES,
    }
    measures = forest.measures if forest else {}
    series = {
        minutes: checkpoint(count_by_address(events, minutes, **measures))
        for minutes in window_sizes
        if minutes
    }

    def write_empty_scores(name: str) -> DataFrame:
        """Publish an empty table so stale scores from earlier runs are not mistaken for current results."""
        return publish(
            empty_table(spark, f"{SERIES_SCHEMA}, is_anomaly BOOLEAN"),
            f"{folder}/{name}",
        )

    def run_statistical_detector() -> DataFrame:
        if statistical is None:
            return write_empty_scores("statistical")
        count_series = series[statistical.window_minutes].drop(*measures)
        return store_statistical_scores(
            count_series,
            statistical,
            folder,
            counts.counting(statistical_anomalies="is_anomaly"),
        )

    def run_forest_detector() -> DataFrame:
        if forest is None:
            return write_empty_scores("ml")
        observer = counts.counting(ml_anomalies="is_anomaly")
        return store_forest_scores(
            series[FOREST_WINDOW_MINUTES], forest, folder, observer
        )

    return run_concurrently(spark, run_statistical_detector, run_forest_detector)


def _build_source_metrics(sources: DataFrame, counts: DataFrame) -> DataFrame:
    """Return the status and counters for each source."""
    counter_names = COUNTERS
    found_expr = "lines_received IS NOT NULL"
    error_status_expr = "NULL"
    if "file_count" in sources.columns:
        found_expr, counter_names = "found", [
            "file_count",
            "unreadable_files",
            *counter_names,
        ]
        error_status_expr = "CASE WHEN unreadable_files = file_count THEN 'failed' WHEN unreadable_files > 0 THEN 'partial' END"
    return sources.join(counts, "source_name", "left").selectExpr(
        "source_name",
        f"""CASE WHEN problem IN ('disabled', 'incomplete') THEN problem
                 WHEN NOT ({found_expr}) THEN 'not_found'
                 ELSE coalesce(problem, {error_status_expr}, IF(events_parsed > 0, 'ok', 'no_entries')) END AS status""",
        *(f"coalesce({name}, 0) AS {name}" for name in counter_names),
    )
