"""Jobs that train and evaluate models using a time-based train/test split."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from emberwatch.functions.events import SUCCESSFUL_LOGIN
from emberwatch.functions.times import timestamp_literal
from emberwatch.operators.attack_classifier import (
    classify_attacks,
    build_incident_features,
    compute_precision_recall,
    train_attack_classifier,
)
from emberwatch.operators.backtest import backtest_brute_force
from emberwatch.operators.forecast import forecast_week
from emberwatch.operators.triage import train_triage_model, triage
from emberwatch.session import run_concurrently
from emberwatch.sources.models import save_model
from emberwatch.sources.store import publish
from emberwatch.sources.tables import read_table
from emberwatch.workspace import checkpoint, output_folder


def attack_type_classifier(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    split: datetime = datetime(2024, 2, 19),
) -> DataFrame:
    """Train a classifier on labelled incidents that start before ``split`` and predict attack types for the rest.

    The ``model`` is saved, and its precision and recall per attack type are written to ``evaluation``.
    """
    folder = output_folder(spark, output_dir)
    incidents, events = (
        read_table(spark, data_dir, name)
        for name in ("incident_labels", "security_events")
    )
    features = checkpoint(build_incident_features(incidents, events))
    model = train_attack_classifier(
        features.filter(f"start_ts < {timestamp_literal(split)}")
    )
    predictions = classify_attacks(
        features.filter(f"start_ts >= {timestamp_literal(split)}"), model
    )
    run_concurrently(
        spark,
        lambda: save_model(spark, model, f"{folder}/model"),
        lambda: publish(compute_precision_recall(predictions), f"{folder}/evaluation"),
    )
    return predictions


def alert_triage_model(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    split: datetime = datetime(2023, 12, 1),
) -> DataFrame:
    """Train a model on alert verdicts before ``split`` to predict true positives, save it, and score later alerts."""
    history = read_table(spark, data_dir, "alert_history")
    model = train_triage_model(history.filter(f"ts < {timestamp_literal(split)}"))
    save_model(spark, model, f"{output_folder(spark, output_dir)}/model")
    scored = triage(history.filter(f"ts >= {timestamp_literal(split)}"), model)
    return scored.select("alert_no", "verdict", "probability")


def login_volume_forecast(
    spark: SparkSession, data_dir: str, week_start: datetime = datetime(2024, 3, 4)
) -> DataFrame:
    """Forecast a week of hourly successful logins per source from earlier data, alongside the actual counts."""
    logins = read_table(spark, data_dir, "security_events").filter(SUCCESSFUL_LOGIN)
    forecast = forecast_week(logins, week_start)
    return forecast.withColumnsRenamed(
        {"predicted": "predicted_logins", "actual": "actual_logins"}
    )


def brute_force_backtest(
    spark: SparkSession, data_dir: str, thresholds: tuple[int, ...] = (5, 10, 20, 40)
) -> DataFrame:
    """Backtest the brute-force rule against labels to compare false negatives and false positives per threshold."""
    events, incidents = (
        read_table(spark, data_dir, name)
        for name in ("security_events", "incident_labels")
    )
    return backtest_brute_force(events, incidents, thresholds)
