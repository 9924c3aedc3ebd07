"""Streaming jobs produce the same results regardless of batch boundaries, arrival order and restarts."""

from __future__ import annotations

from random import Random

import pytest

from emberwatch.catalog import discover_jobs
from emberwatch.expected import load_expected_sql
from emberwatch.plans.stores import incremental_detection_run
from emberwatch.sources import store
from emberwatch.sources.filesystem import exists
from emberwatch.sources.store import read_folders
from emberwatch.sources.tables import SCHEMAS, stream_table
from emberwatch.streaming.alerts import start_alert_dedup, stream_alert_dedup
from emberwatch.streaming.attacks import start_brute_force, start_port_scans
from emberwatch.streaming.runner import start_job
from emberwatch.streaming.scoring import stream_window_counts
from tests.support import (
    FileFeed,
    assert_same_rows,
    at,
    make_event_rows,
    collect_records,
    run_sql,
    read_stored_rows,
    values,
    write_tables,
)


@pytest.mark.parametrize(
    ("name", "table", "last_table"),
    [
        ("stream_log_ingest", "log_lines", "quarantine"),
        ("stream_engine_alerts", "log_lines", "alerts"),
        ("stream_window_counts", "security_events", "counted"),
        ("stream_brute_force", "security_events", "tallies"),
        ("stream_port_scans", "security_events", "findings"),
        ("stream_port_scans", "security_events", "totals"),
        ("stream_threat_matches", "security_events", "matches"),
        ("stream_probe_then_login", "security_events", "correlations"),
    ],
)
def test_results_are_independent_of_order_batching_and_restarts(
    spark, awkward_data, tmp_path, name, table, last_table
):
    feed = FileFeed(tmp_path, table, awkward_data)
    rows = read_stored_rows(awkward_data, table)
    Random(4).shuffle(rows)
    result_df = feed.run_with_stops(
        rows,
        lambda: discover_jobs()[name](spark, feed.data_dir, feed.output),
        last_table,
    )
    assert_same_rows(
        collect_records(result_df), run_sql(awkward_data, load_expected_sql(name))
    )


@pytest.mark.parametrize("name", ["stream_baseline_scoring", "stream_forest_scoring"])
def test_scores_are_independent_of_batching_and_restarts(
    spark, awkward_data, tmp_path, name
):
    feed = FileFeed(tmp_path, "security_events")
    job = discover_jobs()[name]
    feed.deliver(run_sql(awkward_data, "FROM security_events WHERE ts < '2024-02-19'"))
    new_rows = run_sql(awkward_data, "FROM security_events WHERE ts >= '2024-02-19'")
    result_df = feed.run_with_stops(
        new_rows, lambda: job(spark, feed.data_dir, feed.output), "scores"
    )
    assert_same_rows(
        collect_records(result_df), collect_records(job(spark, awkward_data))
    )


def test_alert_dedup_state_survives_restarts(spark, awkward_data, tmp_path):
    feed = FileFeed(tmp_path, "incoming_alerts")
    rows = run_sql(
        awkward_data, "FROM incoming_alerts ORDER BY received_at, submission_id"
    )
    submissions_df = stream_table(spark, feed.data_dir, "incoming_alerts")
    deduped_df = feed.run_with_stops(
        rows, lambda: start_alert_dedup(submissions_df, feed.output).finish(), "alerts"
    )
    expected = run_sql(awkward_data, load_expected_sql("stream_alert_dedup"))
    assert_same_rows(collect_records(deduped_df.select(*expected[0])), expected)


def test_replay_processes_rows_appended_since_last_run(spark, awkward_data, tmp_path):
    feed = FileFeed(tmp_path, "incoming_alerts")
    for op in ("<=", ">"):
        feed.deliver(
            run_sql(
                awkward_data,
                f"FROM incoming_alerts WHERE received_at {op} '2024-03-10 03:00:00'",
            )
        )
        deduped_df = stream_alert_dedup(spark, feed.data_dir, feed.output)
    assert_same_rows(
        collect_records(deduped_df),
        run_sql(awkward_data, load_expected_sql("stream_alert_dedup")),
    )


def test_redelivered_events_are_counted_or_quarantined_once_regardless_of_delay(
    spark, awkward_data, tmp_path
):
    feed = FileFeed(tmp_path, "security_events")
    rows = read_stored_rows(awkward_data, "security_events")
    counts_df = feed.run_with_stops(
        rows * 2,
        lambda: stream_window_counts(spark, feed.data_dir, feed.output),
        "set_aside",
    )
    expected = run_sql(awkward_data, load_expected_sql("stream_window_counts"))
    assert_same_rows(collect_records(counts_df), expected)
    assert spark.read.parquet(f"{feed.output}/set_aside").count() == sum(
        row["set_aside"] for row in expected
    )


def test_running_job_raises_then_escalates_finding(spark, tmp_path):
    feed = FileFeed(tmp_path, "security_events")
    failures = make_event_rows(
        {"action": "failed_login", "ts": at(n)} for n in range(21)
    )
    events_df = stream_table(spark, feed.data_dir, "security_events")
    job = start_brute_force(events_df, feed.output, every="200 milliseconds")
    try:
        snapshots = []
        for batch in (failures[:10], failures[10:11], failures[11:]):
            feed.deliver(batch)
            job.query.processAllAvailable()
            snapshots.append(
                values(
                    job.results(),
                    "event_count",
                    "severity",
                    "raised_at",
                    "escalated_at",
                )
            )
    finally:
        job.query.stop()
    assert snapshots == [
        [],
        [(11, "HIGH", at(10), None)],
        [(21, "CRITICAL", at(10), at(20))],
    ]


def test_batch_reads_and_rewrites_only_its_day_partition_even_for_late_data(
    spark, tmp_path, monkeypatch
):
    feed = FileFeed(tmp_path, "security_events")
    folder_counts = []
    for batch_index in range(10):
        feed.deliver(
            make_event_rows([{"ts": at(days=batch_index // 5), "port": batch_index}])
        )
    feed.deliver(make_event_rows([{"ts": at(0), "port": 100}]))

    def read_and_count(spark, reader, folders):
        folder_counts.append(len(folders))
        return read_folders(spark, reader, folders)

    monkeypatch.setattr(store, "read_folders", read_and_count)
    reader = spark.readStream.schema(SCHEMAS["security_events"]).option(
        "maxFilesPerTrigger", 1
    )
    job = start_port_scans(
        reader.parquet(f"{feed.data_dir}/security_events.parquet"),
        feed.output,
        threshold=0,
    )
    job.query.awaitTermination()
    assert (
        max(folder_counts) == 1
        and len(list(tmp_path.glob("out/totals/_versions/*/day=*"))) == 11
    )
    assert values(job.results(), "window_start", "unique_ports") == [
        (at(0), 6),
        (at(days=1), 5),
    ]
    assert (
        job.query.lastProgress.batchId > 10
        and not job.query.lastProgress.stateOperators
    )


def test_new_lines_at_high_water_mark_are_processed_exactly_once(spark, tmp_path):
    # The log lines are synthetic.
    template = "Jan  9 08:15:{:02d} edge sshd[81]: Failed password for root from 10.0.0.9 port 22 ssh2"
    lines = [(n, "gate", at(0), template.format(n)) for n in range(12)]
    feed = FileFeed(
        tmp_path,
        "log_lines",
        write_tables(
            tmp_path / "fixed", log_sources=[("gate", 1, "ssh", "/log", True)]
        ),
    )
    snapshots = []
    for batch in (lines[2:], lines[:2], []):
        feed.deliver(batch)
        snapshots += values(
            incremental_detection_run(spark, feed.data_dir, feed.output),
            "event_count",
            "alerted_at",
        )
    assert snapshots == [(10, None), (12, at(0)), (12, at(0))]


def test_new_submissions_at_high_water_mark_are_processed_exactly_once(spark, tmp_path):
    feed = FileFeed(tmp_path, "incoming_alerts")
    snapshots = []
    for ids in ([1], [2, 3], []):
        feed.deliver(
            [
                {
                    "submission_id": n,
                    "alert_type": "t",
                    "ts": at(200 * n),
                    "received_at": at(900),
                }
                for n in ids
            ]
        )
        snapshots.append(
            values(
                stream_alert_dedup(spark, feed.data_dir, feed.output), "submission_id"
            )
        )
    assert snapshots == [[1], [1, 3], [1, 3]]


def test_batch_exploded_from_one_split_is_repartitioned_and_cleaned_up(spark, tmp_path):
    session = spark.newSession()
    partition_sizes = []
    staged_files = []
    session.conf.set("spark.sql.files.maxPartitionBytes", "1m")
    session.conf.set("parquet.block.size", 2**18)
    session.range(0, 1, 1, 1).write.parquet(f"{tmp_path}/feed")
    source_df = session.readStream.schema("id BIGINT").parquet(f"{tmp_path}/feed")
    lines_df = source_df.selectExpr("explode(sequence(id, 79999)) AS n").selectExpr(
        "sha2(string(n), 512) AS line"
    )

    def write_batch(df, _):
        partition_sizes.extend(
            values(
                df.selectExpr("spark_partition_id() AS part").groupBy("part").count(),
                "count",
            )
        )
        staged_files.extend(df.inputFiles())

    start_job(lines_df, f"{tmp_path}/out", write_batch, lambda: lines_df).finish()
    assert sum(partition_sizes) == 80_000 and max(partition_sizes) < 20_000
    assert not any(exists(session, file) for file in staged_files)
