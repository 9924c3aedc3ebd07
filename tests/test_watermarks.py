"""Windows and alert storms close exactly once, at the expected watermark boundary, even across restarts."""

from __future__ import annotations

import pytest

from emberwatch.expected import load_expected_sql
from emberwatch.sources.tables import stream_table
from emberwatch.streaming.closed_windows import (
    WindowRules,
    start_closed_windows,
    stream_closed_windows,
)
from emberwatch.streaming.storms import start_storm_endings
from tests.support import (
    FileFeed,
    assert_same_rows,
    at,
    make_event_rows,
    uncommit_last_batch,
    collect_records,
    run_sql,
    stop_before_writing,
    values,
)

ONE_MICROSECOND = 1e-6


def test_window_closes_on_first_on_time_event_after_grace_period_across_restarts(
    spark, tmp_path
):
    feed = FileFeed(tmp_path, "security_events")
    rules = WindowRules(error_threshold=2, endpoint_threshold=1)
    events_df = stream_table(spark, feed.data_dir, "security_events")

    def process_events(*rows: dict) -> list[tuple]:
        feed.deliver(make_event_rows(rows))
        findings_df = start_closed_windows(events_df, feed.output, rules).finish()
        return values(findings_df, "alert_type", "window_start", "subject", "observed")

    error = {"status": 500, "path": "/a?x", "source_ip": None}
    before_cutoff = at(65 * 60 - ONE_MICROSECOND)
    assert (
        process_events(
            {**error, "ts": at(0)},
            {**error, "ts": at(1), "path": "/a"},
            {**error, "ts": None},
        )
        == []
    )
    within_skew_limit = {
        "ts": at(70 * 60 - ONE_MICROSECOND),
        "received_at": before_cutoff,
    }
    beyond_skew_limit = {"ts": at(days=9), "received_at": before_cutoff}
    assert process_events(within_skew_limit, beyond_skew_limit) == []
    on_time = {
        **error,
        "ts": at(300 - ONE_MICROSECOND),
        "received_at": before_cutoff,
        "path": None,
    }
    too_late = {**error, "ts": at(300 - ONE_MICROSECOND), "received_at": at(minutes=65)}
    assert process_events(on_time, too_late) == []

    expected = [("hot_endpoint", at(0), "/a", 2), ("http_error_spike", at(0), "*", 3)]
    assert (
        process_events(
            {
                "ts": at(minutes=30),
                "received_at": at(minutes=65),
                "source_name": "other",
            }
        )
        == expected
    )
    uncommit_last_batch(f"{feed.output}/findings_progress")
    assert process_events() == expected
    assert values(spark.read.parquet(f"{feed.output}/set_aside"), "ts") == [
        too_late["ts"],
        beyond_skew_limit["ts"],
    ]


def test_state_size_stays_bounded(spark, tmp_path):
    feed = FileFeed(tmp_path, "security_events")
    rules = WindowRules(0, 0, window_minutes=7, late_minutes=10)
    job = start_closed_windows(
        stream_table(spark, feed.data_dir, "security_events"),
        feed.output,
        rules,
        "0 seconds",
    )
    try:
        state_row_counts = []
        for day in range(3):
            feed.deliver(
                make_event_rows(
                    {"ts": at(days=day), "path": f"/{n}"} for n in range(50)
                )
            )
            assert job.catch_up().count() == 50 * day
            state_row_counts.append(
                job.query.lastProgress.stateOperators[0].numRowsTotal
            )
    finally:
        job.stop()
    assert state_row_counts == [51] * 3


def test_findings_are_independent_of_batching(spark, sample_data):
    findings_df = stream_closed_windows(spark, sample_data, loads=3)
    assert_same_rows(
        collect_records(findings_df),
        run_sql(sample_data, load_expected_sql("stream_closed_windows")),
    )


def test_alert_storm_ends_once_on_any_arrival_strictly_after_quiet_period(
    spark, tmp_path
):
    feed = FileFeed(tmp_path, "incoming_alerts")
    submissions_df = stream_table(spark, feed.data_dir, "incoming_alerts")
    ids = iter(range(100))

    def process_alerts(*alerts: tuple) -> list[tuple]:
        rows = [
            (next(ids), alert_type, at(event_time), at(arrival_time))
            for alert_type, event_time, arrival_time in alerts
        ]
        feed.deliver(
            [
                dict(zip(("submission_id", "alert_type", "ts", "received_at"), row))
                for row in rows
            ]
        )
        ended_storms_df = start_storm_endings(
            submissions_df, feed.output, quiet_seconds=60
        ).finish()
        return values(
            ended_storms_df,
            "first_submission_id",
            "started_at",
            "ended_at",
            "alert_count",
            "suppressed",
        )

    assert (
        process_alerts(
            ("storm", 0, 0),
            ("lone", 0, 0),
            ("storm", 10, 60 - ONE_MICROSECOND),
            ("lone", 900, 60),
        )
        == []
    )
    with stop_before_writing("last_kept"):
        process_alerts(("storm", 300, 120 - 2 * ONE_MICROSECOND))
    assert (
        process_alerts(
            ("other", 0, 180 - 2 * ONE_MICROSECOND), (None, 0, 180 - ONE_MICROSECOND)
        )
        == []
    )

    expected = [(0, at(0), at(180 - 2 * ONE_MICROSECOND), 3, 1)]
    assert process_alerts(("third", 0, 180 - ONE_MICROSECOND)) == expected
    uncommit_last_batch(f"{feed.output}/endings_progress")
    stale_alerts = ("storm", 0, 9000), ("storm", 599, 9000), ("other", 0, 9061)
    assert process_alerts(*stale_alerts) == [*expected, (8, at(9000), at(9060), 2, 2)]


def test_rejects_invalid_settings(spark, empty_data, tmp_path):
    with pytest.raises(ValueError, match="at least one minute"):
        WindowRules(window_minutes=0)
    with pytest.raises(ValueError, match="quiet period"):
        start_storm_endings(
            stream_table(spark, empty_data, "incoming_alerts"),
            str(tmp_path),
            quiet_seconds=0,
        )
