"""Jobs that build time series from structured events and detect anomalies in them."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from emberwatch.operators import statistical
from emberwatch.operators.forest import (
    ForestSettings,
    flag_by_forest,
    with_scaled_features,
)
from emberwatch.operators.series import (
    SERIES_KEY,
    count_by,
    count_by_address,
    detect_address_surges,
    with_rolling_hour,
)
from emberwatch.sources.tables import read_table
from emberwatch.workspace import checkpoint


def counts_by_source_ip(
    spark: SparkSession, data_dir: str, window_minutes: int = 5
) -> DataFrame:
    """Build the base time series of event counts per source, window and client IP."""
    return count_by_address(
        read_table(spark, data_dir, "security_events"), window_minutes
    )


def counts_by_action(
    spark: SparkSession, data_dir: str, window_minutes: int = 5
) -> DataFrame:
    """Count events per source, window and action to track failed and successful logins over time."""
    return count_by(
        read_table(spark, data_dir, "security_events"), "action", window_minutes
    )


def series_statistics(
    spark: SparkSession, data_dir: str, window_minutes: int = 5
) -> DataFrame:
    """Compute the mean, standard deviation, min, max and exact quartiles of each source's counts."""
    return statistical.describe_series(
        counts_by_source_ip(spark, data_dir, window_minutes)
    )


def iqr_anomalies(
    spark: SparkSession, data_dir: str, window_minutes: int = 5
) -> DataFrame:
    """Check each count against its source's IQR bounds, which are robust to large spikes."""
    return statistical.flag_by_iqr(counts_by_source_ip(spark, data_dir, window_minutes))


def zscore_anomalies(
    spark: SparkSession, data_dir: str, threshold: float = 3.0, window_minutes: int = 5
) -> DataFrame:
    """Compute each count's z-score relative to its source and flag anomalies."""
    return statistical.flag_by_zscore(
        counts_by_source_ip(spark, data_dir, window_minutes), threshold
    )


def statistical_alert_run(
    spark: SparkSession, data_dir: str, threshold: float = 3.0
) -> DataFrame:
    """Return one warning per source and window with z-score anomalies, regardless of how many IPs are flagged."""
    findings = statistical.build_anomaly_findings(
        zscore_anomalies(spark, data_dir, threshold)
    )
    return findings.withColumnRenamed("window_start", "ts")


def ml_feature_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the isolation forest features for each count, both raw and standardized per source."""
    return with_scaled_features(counts_by_source_ip(spark, data_dir))


def forest_chosen_features(
    spark: SparkSession,
    data_dir: str,
    features: Sequence[str] = ("event_count", "hour_of_day"),
    contamination: float = 0.1,
) -> DataFrame:
    """Isolation-forest scores from the caller's own choice of features and expected anomaly share."""
    settings = ForestSettings(features, contamination)
    flagged = flag_by_forest(checkpoint(counts_by_source_ip(spark, data_dir)), settings)
    return flagged.select(*SERIES_KEY, "event_count", "anomaly_score", "is_anomaly")


def rolling_averages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each IP's one-hour rolling average and the change in count from the previous window."""
    return with_rolling_hour(counts_by_source_ip(spark, data_dir))


def unusual_traffic_per_address(
    spark: SparkSession, data_dir: str, factor: float = 4, min_history: int = 5
) -> DataFrame:
    """Return warnings for IPs whose traffic surges to a multiple of their historical baseline."""
    return detect_address_surges(
        counts_by_source_ip(spark, data_dir), factor, min_history
    )


def seasonal_anomalies(
    spark: SparkSession, data_dir: str, threshold: float = 3.0
) -> DataFrame:
    """Score each hour against the same hour and weekday in other weeks, so recurring peaks are not flagged."""
    return statistical.flag_against_same_hour(
        read_table(spark, data_dir, "security_events"), threshold
    )


def detector_agreement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the z-score, IQR and brute-force detectors. Agreement increases confidence in a finding."""
    return statistical.count_detector_votes(
        read_table(spark, data_dir, "security_events")
    )


def zscore_threshold_sweep(
    spark: SparkSession,
    data_dir: str,
    window_lengths: Sequence[int] = (5, 60),
    thresholds: Sequence[float] = (2, 3, 4, 5),
) -> DataFrame:
    """Count anomalies for each window length and threshold to help tune the z-score detector."""
    events = read_table(spark, data_dir, "security_events")
    return statistical.sweep_thresholds(events, window_lengths, thresholds)


def clipped_baselines(
    spark: SparkSession, data_dir: str, threshold: float = 3.0
) -> DataFrame:
    """Compute sigma-clipped baselines per source so that attack traffic does not inflate them."""
    return statistical.clip_baselines(counts_by_source_ip(spark, data_dir), threshold)
