"""Tests for isolation forests with user-selected features."""

from __future__ import annotations

from collections import defaultdict
from statistics import fmean

import numpy as np
import pytest

from emberwatch.operators import feature_forest
from emberwatch.operators.feature_forest import (
    flag_by_feature_forest,
    sample_points_per_tree,
)
from emberwatch.operators.forest import ForestParams
from emberwatch.plans.detection import behaviour_anomaly_run
from emberwatch.plans.engine import run_on_tables
from tests.support import assert_same_rows, collect_records, run_sql, values

FEATURES_SQL = """
SELECT source_name, time_bucket(INTERVAL 5 MINUTE, ts) AS window_start, source_ip, count(*) AS event_count,
       sum(coalesce(bytes_sent, 0))::BIGINT AS total_bytes,
       count(*) FILTER (status BETWEEN 400 AND 599 OR action = 'failed_login') / count(*) AS failure_share,
       count(DISTINCT path) AS path_count, count(DISTINCT user_name) AS account_count
FROM security_events WHERE ts IS NOT NULL AND source_ip IS NOT NULL GROUP BY ALL
"""


@pytest.mark.parametrize("data", ["large_data", "awkward_data"])
def test_features_and_cutoffs_match_reference_and_large_transfers_score_higher(
    spark, request, data
):
    data_dir = request.getfixturevalue(data)
    rows_by_source = defaultdict(list)
    scored_df = behaviour_anomaly_run(spark, data_dir)
    assert_same_rows(
        collect_records(scored_df.drop("anomaly_score", "is_anomaly")),
        run_sql(data_dir, FEATURES_SQL),
    )
    for (
        source,
        _,
        _,
        count,
        total_bytes,
        *other_features,
        score,
        is_anomaly,
    ) in scored_df.collect():
        rows_by_source[source].append(
            ((count, *other_features), total_bytes, score, is_anomaly)
        )

    for rows in rows_by_source.values():
        peer_keys, sizes, scores, flags = zip(*rows)
        assert 0 < min(scores) <= max(scores) <= 1 and len(
            set(zip(peer_keys, sizes))
        ) == len({row[:3] for row in rows})
        assert list(flags) == (np.array(scores) > np.percentile(scores, 95)).tolist()
        is_large = np.array(sizes) > np.percentile(sizes, 99)
        peer_scores = defaultdict(list)
        for key, score in zip(
            (peer_keys[n] for n in np.flatnonzero(~is_large)),
            np.array(scores)[~is_large],
        ):
            peer_scores[key].append(score)
        score_deltas = [
            scores[n] - fmean(peer_scores[peer_keys[n]])
            for n in np.flatnonzero(is_large)
            if peer_keys[n] in peer_scores
        ]
        assert len(rows) < 500 or not score_deltas or fmean(score_deltas) > 0


def test_outlier_in_distinct_rows_ranks_first_regardless_of_partitioning(
    spark, spark_without_broadcasts, monkeypatch
):
    def collect_scores(session, num_partitions: int) -> list[tuple]:
        df = session.range(0, 6000, 1, num_partitions).selectExpr(
            "'web' AS source_name",
            "id",
            "IF(id = 77, 9e9, 1000 + pmod(hash(id), 5000) + id / 1e4) AS bytes_sent",
            "CASE id WHEN 1 THEN NULL WHEN 2 THEN double('NaN') ELSE pmod(hash(id, 1), 100) / 100 END AS share",
        )
        scored_df = flag_by_feature_forest(
            df, ["id"], ForestParams(["bytes_sent", "share"], contamination=0.1)
        )
        return values(scored_df, "anomaly_score", "id", "is_anomaly")

    baseline = collect_scores(spark, 1)
    assert (
        baseline[-1][1] == 77
        and 590 <= sum(is_anomaly for *_, is_anomaly in baseline) <= 600
    )
    monkeypatch.setattr(feature_forest, "ROWS_PER_SHARD", 500)
    assert collect_scores(spark_without_broadcasts, 7) == baseline


@pytest.mark.parametrize("n_rows", [10, 700, 200_000])
def test_tree_samples_are_full_size_and_unbiased(spark, n_rows):
    columns = (
        "'web' AS source_name",
        f"{n_rows} AS _rows",
        "array(double(id)) AS _point",
        "xxhash64(id) AS _hash",
    )
    samples = values(
        sample_points_per_tree(
            spark.range(n_rows).selectExpr(*columns), ForestParams()
        ),
        "tree",
        "_point[0]",
    )
    assert len(set(samples)) == len(samples) == 100 * min(n_rows, 256)
    assert fmean(value for _, value in samples) == pytest.approx(
        (n_rows - 1) / 2, rel=0.02
    )


@pytest.mark.parametrize("feature", ["moon_phase", "source_ip", "window_start"])
def test_rejects_unknown_and_non_numeric_features(spark, empty_data, feature):
    with pytest.raises(ValueError, match="Unknown features"):
        behaviour_anomaly_run(
            spark, empty_data, forest=ForestParams(["event_count", feature])
        )


def test_run_uses_behaviour_features_and_metrics_match_row_counts(spark, awkward_data):
    run = run_on_tables(
        spark,
        awkward_data,
        {"detection": {"ml": {"features": ["hour_of_day", "total_bytes"]}}},
    )
    assert (
        "total_bytes" in run.ml.columns and "total_bytes" not in run.statistical.columns
    )
    dfs_by_metric = {
        "events_parsed": run.events,
        "statistical_anomalies": run.statistical.filter("is_anomaly"),
        "ml_anomalies": run.ml.filter("is_anomaly"),
        "rule_findings": run.findings,
        "alerts_kept": run.alerts,
    }
    for metric, df in dfs_by_metric.items():
        expected_counts = values(
            df.groupBy("source_name").count(), "source_name", "count"
        )
        assert (
            expected_counts
            and values(run.metrics.filter(f"{metric} > 0"), "source_name", metric)
            == expected_counts
        )
