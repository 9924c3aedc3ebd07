"""Jobs that run one of the three detectors on its own, from raw lines to stored results."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession

from emberwatch.config import StatisticalSettings
from emberwatch.operators.feature_forest import flag_by_feature_forest
from emberwatch.operators.forest import (
    BEHAVIOUR_MEASURES,
    ForestParams,
    ForestSettings,
    flag_by_forest,
    with_features,
)
from emberwatch.operators.rules import (
    DEFAULT_RULES,
    RULES,
    Rule,
    get_required_columns,
    run_rules,
)
from emberwatch.operators.series import SERIES_KEY, count_by_address
from emberwatch.operators.statistical import detect_anomalies
from emberwatch.sources.formats import BUILT_IN_FORMATS
from emberwatch.sources.parsing import select_events, parse_lines, read_parsed_lines
from emberwatch.sources.store import Watch, publish
from emberwatch.sources.tables import read_lines, read_table
from emberwatch.workspace import checkpoint, output_folder, stage


def store_statistical_scores(
    series: DataFrame, settings: StatisticalSettings, folder: str, watch: Watch = None
) -> DataFrame:
    """Score a series by z-score or IQR fences and write it partitioned by source."""
    return _store_per_source(
        detect_anomalies(series, settings.method, settings.zscore_threshold),
        f"{folder}/statistical",
        watch,
    )


def store_forest_scores(
    series: DataFrame, settings: ForestSettings, folder: str, watch: Watch = None
) -> DataFrame:
    """Score a series with one isolation forest per source and write it partitioned by source."""
    if settings.measures:
        scored = flag_by_feature_forest(with_features(series), SERIES_KEY, settings)
    else:
        scored = flag_by_forest(series, settings)
    return _store_per_source(scored.drop("cutoff"), f"{folder}/ml", watch)


def run_rules_on_lines(
    lines: DataFrame, sources: DataFrame, rules: Sequence[Rule] = DEFAULT_RULES
) -> DataFrame:
    """Parse the lines once, select only the required columns, and run the rules."""
    formats = BUILT_IN_FORMATS
    if {rule.find for rule in rules} <= {rule.find for rule in DEFAULT_RULES}:
        # The default rules need an action or port column, so skip parsing formats that have neither.
        formats = {
            name: fmt
            for name, fmt in formats.items()
            if {"action", "port"} & fmt.columns.keys()
        }
    events = select_events(parse_lines(lines, sources, formats))
    return run_rules(
        stage(
            events.select(
                [name for name in get_required_columns(rules) if name in events.columns]
            )
        ),
        rules,
    )


def statistical_detection_run(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    method: str = "zscore",
    threshold: float = 3.0,
    window_minutes: int = 5,
) -> DataFrame:
    """Parse all active sources and score each IP address's window counts against the source-wide baseline."""
    settings = StatisticalSettings(method, threshold, window_minutes)
    series = _build_series_from_lines(spark, data_dir, window_minutes)
    return store_statistical_scores(series, settings, output_folder(spark, output_dir))


def ml_detection_run(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    contamination: float = 0.05,
) -> DataFrame:
    """Parse all active sources and detect anomalies using event count, hour and weekday as features."""
    settings = ForestSettings(contamination=contamination)
    return store_forest_scores(
        _build_series_from_lines(spark, data_dir),
        settings,
        output_folder(spark, output_dir),
    )


def behaviour_anomaly_run(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    forest: ForestParams = ForestParams(("event_count", *BEHAVIOUR_MEASURES)),
    measures: Mapping[str, str] = BEHAVIOUR_MEASURES,
) -> DataFrame:
    """Detect IP addresses with anomalous volume, failures or distinct counts, using one isolation forest per source.

    ``measures`` are SQL aggregates over an IP address's events in each five-minute window. Any numeric measure can
    be used as a feature, as can ``event_count``.
    """
    series = count_by_address(
        read_table(spark, data_dir, "security_events"), **measures
    )
    forest.check_columns(series)
    scored = flag_by_feature_forest(stage(series), SERIES_KEY, forest).drop(
        "cutoff", "ml_prediction"
    )
    return _store_per_source(scored, f"{output_folder(spark, output_dir)}/behaviour")


def rule_detection_run(
    spark: SparkSession,
    data_dir: str,
    failed_login_threshold: int = 10,
    more_rules: Sequence[Rule] = (),
) -> DataFrame:
    """Parse all active sources once and return findings for brute-force logins, port scans and ``more_rules``."""
    rules = [
        RULES["brute_force"].configured(threshold=failed_login_threshold),
        RULES["port_scan"],
        *more_rules,
    ]
    lines = read_lines(spark, data_dir)
    sources = read_table(spark, data_dir, "log_sources")
    return run_rules_on_lines(lines, sources, rules).drop("rule_order")


def _build_series_from_lines(
    spark: SparkSession, data_dir: str, window_minutes: int = 5
) -> DataFrame:
    return checkpoint(
        count_by_address(
            select_events(read_parsed_lines(spark, data_dir)), window_minutes
        )
    )


def _store_per_source(scored: DataFrame, path: str, watch: Watch = None) -> DataFrame:
    # An empty partition value is read back as null, so restore empty source names.
    return publish(scored, path, partition_by="source_name", watch=watch).fillna(
        {"source_name": ""}
    )
