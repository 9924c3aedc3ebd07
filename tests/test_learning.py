"""Tests that evaluate the models on held-out data."""

from __future__ import annotations

from collections import Counter
from datetime import datetime, timedelta
from statistics import fmean

import numpy as np
import pytest

from emberwatch.operators.triage import triage
from emberwatch.plans.learning import (
    alert_triage_model,
    attack_type_classifier,
    login_volume_forecast,
)
from emberwatch.sources.models import load_model
from emberwatch.sources.store import Table
from emberwatch.sources.tables import read_table
from tests.support import (
    at,
    make_event_rows,
    collect_records,
    run_sql,
    read_stored_rows,
    values,
    write_tables,
)

LABEL_SPLIT = datetime(2024, 2, 19)
FORECAST_WEEK = datetime(2024, 3, 4)


def test_classifier_predicts_attack_types_of_held_out_incidents(
    spark, large_data, tmp_path
):
    predictions = collect_records(
        attack_type_classifier(spark, large_data, str(tmp_path))
    )
    incidents = read_stored_rows(large_data, "incident_labels")
    train_counts = Counter(
        row["attack_type"]
        for row in incidents
        if row["attack_type"] and row["start_ts"] < LABEL_SPLIT
    )
    assert len(predictions) == sum(row["start_ts"] >= LABEL_SPLIT for row in incidents)
    assert all(
        row["predicted_type"] in train_counts and 0 <= row["confidence"] <= 1
        for row in predictions
    )

    labelled = [row for row in predictions if row["attack_type"]]
    accuracy = fmean(row["predicted_type"] == row["attack_type"] for row in labelled)
    assert (
        accuracy
        > fmean(
            row["attack_type"] == max(train_counts, key=train_counts.get)
            for row in labelled
        )
        + 0.3
    )
    recalls = {
        label: fmean(
            row["predicted_type"] == label
            for row in labelled
            if row["attack_type"] == label
        )
        for label in train_counts
    }
    assert fmean(recalls.values()) >= 0.7
    evaluation_df = Table(spark, f"{tmp_path}/evaluation").read()
    assert dict(values(evaluation_df, "attack_type", "recall")) == pytest.approx(
        recalls
    )
    assert load_model(spark, f"{tmp_path}/model") is not None


def area_under_curve(scores: list[float], is_positive: list[bool]) -> float:
    positive_scores = np.array(scores)[is_positive]
    negative_scores = np.array(scores)[~np.array(is_positive)]
    return (np.sign(positive_scores[:, None] - negative_scores).mean() + 1) / 2


def test_triage_model_outperforms_alert_type_baseline(spark, large_data, tmp_path):
    scored_df = alert_triage_model(spark, large_data, str(tmp_path))
    probabilities = dict(values(scored_df, "alert_no", "probability"))
    labelled = run_sql(
        large_data,
        """SELECT alert_no, verdict = 'true_positive' AS is_real,
                  avg(is_real::INTEGER) FILTER (ts < '2023-12-01') OVER (PARTITION BY alert_type) AS type_share
           FROM alert_history WHERE verdict IS NOT NULL QUALIFY ts >= '2023-12-01'""",
    )
    is_positive = [row["is_real"] for row in labelled]
    model_auc = area_under_curve(
        [probabilities[row["alert_no"]] for row in labelled], is_positive
    )
    assert (
        model_auc
        > area_under_curve([row["type_share"] for row in labelled], is_positive) + 0.01
    )

    holdout_df = read_table(spark, large_data, "alert_history").filter(
        "ts >= TIMESTAMP_NTZ '2023-12-01 00:00:00'"
    )
    assert (
        dict(
            values(
                triage(holdout_df, load_model(spark, f"{tmp_path}/model")),
                "alert_no",
                "probability",
            )
        )
        == probabilities
    )


@pytest.mark.parametrize(
    ("job", "table", "label", "time", "split"),
    [
        (
            attack_type_classifier,
            "incident_labels",
            "attack_type",
            "start_ts",
            LABEL_SPLIT,
        ),
        (alert_triage_model, "alert_history", "verdict", "ts", datetime(2023, 12, 1)),
    ],
)
def test_predictions_are_independent_of_held_out_labels_and_data_layout(
    spark,
    spark_without_broadcasts,
    awkward_data,
    tmp_path,
    job,
    table,
    label,
    time,
    split,
):
    masked_rows = [
        row | {label: None} if row[time] >= split else row
        for row in reversed(read_stored_rows(awkward_data, table))
    ]
    masked_dir = write_tables(
        tmp_path,
        security_events=read_stored_rows(awkward_data, "security_events"),
        **{table: masked_rows},
    )
    original_df = job(spark, awkward_data).drop(label)
    masked_df = job(spark_without_broadcasts, masked_dir).drop(label)
    assert values(original_df, *original_df.columns) == values(
        masked_df, *masked_df.columns
    )


def test_models_handle_empty_and_single_class_training_sets(spark, tmp_path):
    incidents = [
        (1, "gate", "a", at(0), at(60), "ddos"),
        (2, "gate", "a", at(days=-99), at(days=-98), "benign"),
    ]
    alert = {"alert_type": "scan", "severity": "INFO", "verdict": "false_positive"}
    alerts = [
        {**alert, "alert_no": 1, "ts": at(0)},
        {**alert, "alert_no": 2, "ts": at(days=-200)},
    ]

    no_training_dir = write_tables(
        tmp_path / "none", incident_labels=incidents[:1], alert_history=alerts[:1]
    )
    assert values(
        attack_type_classifier(spark, no_training_dir), "predicted_type", "confidence"
    ) == [(None, None)]
    assert values(alert_triage_model(spark, no_training_dir), "probability") == [0.5]

    single_class_dir = write_tables(
        tmp_path / "one", incident_labels=incidents, alert_history=alerts
    )
    assert values(
        attack_type_classifier(spark, single_class_dir), "predicted_type"
    ) == ["benign"]
    assert (
        0 <= values(alert_triage_model(spark, single_class_dir), "probability")[0] < 0.5
    )


def test_forecast_outperforms_previous_week_and_monthly_mean_baselines(
    spark, large_data
):
    logins = run_sql(
        large_data,
        """SELECT source_name, date_trunc('hour', ts) FROM security_events
           WHERE action IN ('accepted_login', 'successful_login') AND ts IS NOT NULL""",
    )
    hourly_counts = Counter(tuple(login.values()) for login in logins)
    monthly_counts = Counter(
        source
        for source, hour in hourly_counts.elements()
        if 0 < (FORECAST_WEEK - hour) / timedelta(28) <= 1
    )
    rows = [
        tuple(row.values())
        for row in collect_records(login_volume_forecast(spark, large_data))
    ]
    assert len(rows) == 168 * len(
        {source for source, hour in hourly_counts if hour < FORECAST_WEEK}
    )
    assert all(
        predicted >= 0 and actual == hourly_counts[source, hour]
        for source, hour, predicted, actual in rows
    )

    mse = fmean((predicted - actual) ** 2 for _, _, predicted, actual in rows)
    assert mse < fmean(
        (hourly_counts[source, hour - timedelta(7)] - actual) ** 2
        for source, hour, _, actual in rows
    )
    assert mse < fmean(
        (monthly_counts[source] / (28 * 24) - actual) ** 2
        for source, _, _, actual in rows
    )


def test_forecast_trend_uses_old_logins_but_ignores_clock_resets(spark, tmp_path):
    def make_logins(source, days_back):
        timestamps = (
            FORECAST_WEEK - timedelta(days=days, hours=15) for days in days_back
        )
        return [
            {"source_name": source, "action": "accepted_login", "ts": ts}
            for ts in timestamps
        ]

    daily_logins = [
        make_logins(source, range(84)) for source in ("plain", "once_busier", "reset")
    ]
    events = make_event_rows(
        *daily_logins,
        make_logins("once_busier", range(70, 84)),
        make_logins("reset", [19_785]),
    )
    forecast_df = login_volume_forecast(
        spark, write_tables(tmp_path, security_events=events)
    )
    weekly_totals = dict(
        forecast_df.groupBy("source_name").sum("predicted_logins").collect()
    )
    assert weekly_totals["plain"] == pytest.approx(7, abs=0.01) and weekly_totals[
        "reset"
    ] == pytest.approx(7, abs=0.01)
    assert weekly_totals["once_busier"] < 6.8


def test_forecast_continues_daily_seasonality_and_ignores_future_events(
    spark, tmp_path
):
    def make_logins(source, timestamps):
        return [
            {"source_name": source, "action": "accepted_login", "ts": ts}
            for ts in timestamps
        ]

    events = make_event_rows(
        make_logins(
            "steady",
            [FORECAST_WEEK - timedelta(days=n, hours=15) for n in range(21)] * 2,
        ),
        make_logins("retired", [datetime(1969, 12, 31)]),
        make_logins("steady", [FORECAST_WEEK] * 50),
        make_logins("new", [FORECAST_WEEK]),
    )
    forecast_df = login_volume_forecast(
        spark, write_tables(tmp_path, security_events=events)
    )
    assert Counter(values(forecast_df, "source_name")) == {
        "steady": 168,
        "retired": 168,
    }
    nonzero_df = forecast_df.filter("predicted_logins > 0")
    assert (
        values(
            nonzero_df, "source_name", "hour(hour_start)", "round(predicted_logins, 9)"
        )
        == [("steady", 9, 2.0)] * 7
    )
