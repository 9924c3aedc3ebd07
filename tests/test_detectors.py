"""Tests for the statistical, ML and rule-based detectors on inputs with known results."""

from __future__ import annotations

from collections import defaultdict
from datetime import datetime
from statistics import fmean, stdev

import numpy as np
import pytest

from emberwatch.expected import load_expected_sql
from emberwatch.operators import forest, rules
from emberwatch.operators.forest import ForestSettings, flag_by_forest
from emberwatch.operators.isolation_trees import (
    compute_anomaly_scores,
    expected_path_length,
    grow_trees,
)
from emberwatch.operators.series import SERIES_KEY, SERIES_SCHEMA, count_by_address
from emberwatch.operators.statistical import clip_baselines, detect_anomalies
from emberwatch.plans.anomalies import counts_by_source_ip, forest_chosen_features
from emberwatch.plans.detection import (
    ml_detection_run,
    rule_detection_run,
    statistical_detection_run,
)
from emberwatch.streaming.scoring import stream_forest_scoring
from tests.support import (
    Record,
    assert_same_rows,
    at,
    make_event_rows,
    make_df,
    collect_records,
    run_sql,
    values,
)

COUNT_COLUMNS = (*SERIES_KEY, "event_count")


def make_series_df(spark, **counts_by_source):
    rows = [
        (source, at(300 * n), "10.0.0.1", count)
        for source, counts in counts_by_source.items()
        for n, count in enumerate(counts)
    ]
    return make_df(spark, SERIES_SCHEMA, rows)


def group_by_source(rows: list[Record]) -> dict[str, list[Record]]:
    groups = defaultdict(list)
    for row in rows:
        groups[row["source_name"]].append(row)
    return groups


def test_spike_in_small_sample_requires_lower_zscore_threshold(spark):
    spike_df = make_series_df(spark, web=[5] * 8 + [50])
    assert values(
        detect_anomalies(spike_df, threshold=2).filter("is_anomaly"),
        "round(z_score, 3)",
    ) == [2.667]
    assert detect_anomalies(spike_df, threshold=3).filter("is_anomaly").isEmpty()
    assert values(
        detect_anomalies(spike_df, "iqr").filter("is_anomaly"),
        "event_count",
        "lower_bound",
        "upper_bound",
    ) == [(50, 5, 5)]


def test_single_row_constant_series_and_zscore_at_threshold_are_not_flagged(spark):
    scored_df = detect_anomalies(
        make_series_df(spark, single=[9], equal=[4, 4, 4], edge=[1] + [8] * 17 + [15])
    )
    assert scored_df.filter("is_anomaly").isEmpty()
    max_scores_df = (
        scored_df.groupBy("source_name").max("z_score").toDF("source_name", "z")
    )
    assert values(max_scores_df, "source_name", "z") == [
        ("edge", 3.0),
        ("equal", 0.0),
        ("single", None),
    ]


def test_large_counts_do_not_overflow(spark):
    series_df = make_series_df(spark, web=[1] * 20 + [4 * 10**11])
    assert values(detect_anomalies(series_df).filter("is_anomaly"), "event_count") == [
        4 * 10**11
    ]
    assert values(clip_baselines(series_df), "rounds", "max_kept") == [(1, 1)]


def test_rejects_invalid_settings(spark, empty_data):
    with pytest.raises(ValueError, match="Unknown method"):
        statistical_detection_run(spark, empty_data, method="median")
    with pytest.raises(ValueError, match="Unknown features"):
        forest_chosen_features(
            spark, empty_data, features=["event_count", "moon_phase"]
        )
    with pytest.raises(ValueError, match="anomaly share"):
        ml_detection_run(spark, empty_data, contamination=0)
    with pytest.raises(ValueError, match="at least one minute"):
        counts_by_source_ip(spark, empty_data, window_minutes=0)


def test_windows_of_any_length_align_to_unix_epoch(spark):
    timestamps = [
        "1969-12-31 23:52:59",
        "1969-12-31 23:53:00",
        "1970-01-01 00:06:59.999999",
        "1970-01-01 00:07:00",
    ]
    events_df = make_df(
        spark,
        "source_name STRING, source_ip STRING, ts STRING",
        [("s", "a", ts) for ts in timestamps],
    )
    assert values(count_by_address(events_df, 7), "minute(window_start)") == [
        0,
        7,
        46,
        53,
    ]


def test_brute_force_severity_depends_on_failures_per_window(spark):
    def make_failed_logins(source_ip, count, step=1):
        return [
            {"source_ip": source_ip, "action": "failed_login", "ts": at(n * step)}
            for n in range(count)
        ]

    bursts = [
        make_failed_logins(f"10.0.0.{count}", count) for count in (10, 11, 20, 21)
    ]
    events_df = make_df(
        spark,
        "security_events",
        make_event_rows(*bursts, make_failed_logins("10.0.9.9", 12, step=60)),
    )
    severities = values(rules.brute_force(events_df), "event_count", "severity")
    assert severities == [(11, "HIGH"), (20, "HIGH"), (21, "CRITICAL")]
    long_window_df = rules.brute_force(
        events_df, threshold=11, window_minutes=15, severity="INFO"
    )
    assert values(long_window_df, "description", "severity")[0] == (
        "Detected 12 failed logins from 10.0.9.9 in 15 min",
        "INFO",
    )


def test_port_scan_requires_more_than_fifty_distinct_ports(spark):
    def make_scan_events(source_ip, port_count):
        return [
            {"source_ip": source_ip, "port": port, "ts": at(0)}
            for port in [*range(port_count), 1, None]
        ]

    events_df = make_df(
        spark,
        "security_events",
        make_event_rows(make_scan_events("a", 50), make_scan_events("b", 51)),
    )
    assert values(
        rules.port_scan(events_df), "source_ip", "unique_ports", "total_connections"
    ) == [("b", 51, 53)]


def test_rules_return_no_findings_when_required_columns_are_missing(spark):
    events_df = make_df(
        spark,
        "source_name STRING, source_ip STRING, ts TIMESTAMP_NTZ",
        [("web", "a", at(0))] * 60,
    )
    assert rules.run_rules(events_df).isEmpty()


def test_custom_rule_runs_alongside_built_in_rules(spark, awkward_data):
    def detect_put_requests(events_df):
        put_counts_df = count_by_address(events_df.filter("method = 'PUT'"))
        return put_counts_df.selectExpr(
            "*", "'put' AS alert_type", "'INFO' AS severity"
        )

    findings_df = rule_detection_run(
        spark,
        awkward_data,
        more_rules=[rules.Rule(detect_put_requests, ("source_ip", "method"))],
    )
    assert set(values(findings_df, "alert_type")) == {
        "brute_force_login",
        "port_scan",
        "put",
    }


def reference_path_length(sample, point, rng, depth=0):
    """Return the path length of `point` in one random isolation tree, splitting only the branch it follows."""
    varying_features = np.flatnonzero(np.ptp(sample, axis=0))
    if depth == 6 or not len(varying_features):
        return depth + expected_path_length(len(sample))
    feature = rng.choice(varying_features)
    split = rng.uniform(sample[:, feature].min(), sample[:, feature].max())
    return reference_path_length(
        sample[(sample[:, feature] > split) == (point[feature] > split)],
        point,
        rng,
        depth + 1,
    )


def test_isolation_tree_scores_match_reference_implementation():
    rng = np.random.default_rng(3)
    training_data = np.column_stack(
        [rng.geometric(0.4, 500), rng.integers(24, size=500), np.ones(500)]
    )
    points = np.array([[1, 12, 1], [4, 0, 1], [40, 23, 1]])
    mean_path_lengths = [
        fmean(
            reference_path_length(
                rng.choice(training_data, 64, replace=False), point, rng
            )
            for _ in range(2000)
        )
        for point in points
    ]
    scores = compute_anomaly_scores(
        grow_trees(
            *np.unique(training_data, axis=0, return_counts=True), 2000, 64, seed=42
        ),
        2000,
        64,
        points,
    )
    assert scores == pytest.approx(
        2 ** -(np.array(mean_path_lengths) / expected_path_length(64)), abs=0.01
    )
    assert scores[0] < scores[1] < scores[2]


@pytest.mark.parametrize("rows", [10**3, 10**6, 10**12])
def test_tree_sampling_is_uniform_at_any_row_count(rows):
    # A tree can split only if its sample contains the rare vector, which makes up 0.1% of rows.
    trees = grow_trees(
        np.array([[0.0], [1.0]]),
        np.array([rows - rows // 1000, rows // 1000]),
        4000,
        64,
        seed=1,
    )
    assert np.isfinite(trees.cut[:4000]).mean() == pytest.approx(
        1 - 0.999**64, abs=0.012
    )


def test_injected_spike_ranks_first_and_small_sources_have_no_anomalies(spark):
    series_df = make_series_df(
        spark,
        web=[3 + n % 4 for n in range(200)] + [90],
        single=[7],
        pair=[1, 500],
        equal=[2] * 9,
    )
    scored_df = flag_by_forest(series_df)
    assert scored_df.orderBy("anomaly_score").tail(1)[0].event_count == 90
    assert set(
        values(scored_df.filter("is_anomaly"), "source_name", "ml_prediction")
    ) == {("web", -1)}


def test_scores_are_independent_of_partitioning_and_other_sources(
    spark, spark_without_broadcasts, monkeypatch
):
    counts = [1 + n * n % 37 for n in range(3000)]
    settings = ForestSettings(tree_count=10, sample_size=64)
    baseline = values(
        flag_by_forest(make_series_df(spark, web=counts), settings),
        "window_start",
        "anomaly_score",
    )
    monkeypatch.setattr(forest, "VECTORS_PER_TASK", 100)
    series_df = make_series_df(spark, web=counts)
    sharded_df = forest.flag_by_trained_forests(
        series_df, forest.train_forests(series_df, settings)
    )
    assert values(sharded_df, "window_start", "anomaly_score") == baseline
    multi_source_df = flag_by_forest(
        make_series_df(spark_without_broadcasts, web=counts, other=[9, 1]).repartition(
            5
        ),
        settings,
    )
    assert (
        values(
            multi_source_df.filter("source_name = 'web'"),
            "window_start",
            "anomaly_score",
        )
        == baseline
    )


def assert_forest_properties(
    rows: list[Record], get_features, contamination: float
) -> None:
    for source_rows in group_by_source(rows).values():
        scores = [row["anomaly_score"] for row in source_rows]
        assert all(0 < score <= 1 for score in scores)
        assert len(
            {(get_features(row), row["anomaly_score"]) for row in source_rows}
        ) == len(set(map(get_features, source_rows)))
        cutoff = np.percentile(scores, 100 * (1 - contamination))
        assert all(
            row["is_anomaly"] == (row["anomaly_score"] > cutoff) for row in source_rows
        )
        counts = [row["event_count"] for row in source_rows]
        if (
            len(source_rows) >= 500
            and (is_spike := np.array(counts) > fmean(counts) + 3 * stdev(counts)).any()
        ):
            assert (
                np.array(scores)[is_spike].mean() > np.array(scores)[~is_spike].mean()
            )


def select_count_columns(rows: list[Record]) -> list[Record]:
    return [{name: row[name] for name in COUNT_COLUMNS} for row in rows]


def test_ml_detection_on_raw_log_lines(spark, large_data):
    rows = collect_records(ml_detection_run(spark, large_data))
    assert_same_rows(
        select_count_columns(rows),
        select_count_columns(
            run_sql(large_data, load_expected_sql("statistical_detection_run"))
        ),
    )
    assert_forest_properties(
        rows,
        lambda row: (row["event_count"], row["hour_of_day"], row["day_of_week"]),
        0.05,
    )
    for row in rows:
        assert (row["hour_of_day"], row["day_of_week"]) == (
            row["window_start"].hour,
            row["window_start"].weekday(),
        )
        assert row["ml_prediction"] == (-1 if row["is_anomaly"] else 1)


@pytest.mark.parametrize("data", ["large_data", "awkward_data"])
def test_forests_with_selected_features(spark, request, data):
    data_dir = request.getfixturevalue(data)
    rows = collect_records(forest_chosen_features(spark, data_dir))
    assert_same_rows(
        select_count_columns(rows),
        run_sql(data_dir, load_expected_sql("counts_by_source_ip")),
    )
    assert_forest_properties(
        rows, lambda row: (row["event_count"], row["window_start"].hour), 0.1
    )


@pytest.mark.parametrize("data", ["large_data", "awkward_data"])
def test_saved_forests_score_windows_after_training_period(spark, request, data):
    data_dir = request.getfixturevalue(data)
    counts = run_sql(data_dir, load_expected_sql("counts_by_source_ip"))
    training_by_source = group_by_source(
        [row for row in counts if row["window_start"] < datetime(2024, 2, 19)]
    )
    rows = collect_records(stream_forest_scoring(spark, data_dir))
    assert_same_rows(
        select_count_columns(rows),
        [row for row in counts if row["window_start"] >= datetime(2024, 2, 19)],
    )
    for name, source_rows in group_by_source(rows).items():
        if len(training_by_source[name]) < 2:
            assert {
                (row["anomaly_score"], row["cutoff"], row["is_anomaly"])
                for row in source_rows
            } == {(None, None, False)}
            continue
        assert len({row["cutoff"] for row in source_rows}) == 1
        assert all(
            row["is_anomaly"] == (row["anomaly_score"] > row["cutoff"])
            for row in source_rows
        )
        training_max = max(row["event_count"] for row in training_by_source[name])
        scores_above_max = [
            row["anomaly_score"]
            for row in source_rows
            if row["event_count"] > training_max
        ]
        if len(training_by_source[name]) >= 500 and scores_above_max:
            assert fmean(scores_above_max) > fmean(
                row["anomaly_score"]
                for row in source_rows
                if row["event_count"] <= training_max
            )
