"""Tests for stored tables: overwrites, incremental merges, recovery from interrupted writes, and retention."""

from __future__ import annotations

import re
from datetime import date, datetime
from pathlib import Path
from types import SimpleNamespace

import pytest

from emberwatch.catalog import discover_jobs
from emberwatch.config import RetentionSettings
from emberwatch.expected import load_expected_sql
from emberwatch.operators import suppression
from emberwatch.plans.governance import retention_purge
from emberwatch.plans.stores import (
    AlertStore,
    EventStore,
    ThreatListStore,
    WindowCountStore,
    alert_store_merge,
    event_store_compaction,
)
from emberwatch.sources.compaction import compact
from emberwatch.sources.loads import (
    append_arrivals,
    get_high_watermark,
    split_into_loads,
)
from emberwatch.sources.retention import DailyPartitionedCopy, list_expired_partitions
from emberwatch.sources.store import Table, publish
from emberwatch.sources.tables import read_table
from emberwatch.sources.versions import list_current_folders, list_superseded_folders
from emberwatch.workspace import new_folder, shared_folder
from tests.support import (
    assert_same_rows,
    at,
    make_df,
    collect_records,
    run_sql,
    stop_before_writing,
    values,
    write_tables,
)

PAIRS_SCHEMA = "name STRING, amount INT"


def test_failed_write_preserves_previous_version(spark, tmp_path):
    (tmp_path / "bystander.txt").write_text("stays")
    publish(spark.range(3), str(tmp_path))
    with pytest.raises(Exception, match="disk full"):
        publish(
            spark.range(9).selectExpr("IF(id < 8, id, raise_error('disk full')) AS id"),
            str(tmp_path),
        )
    assert values(Table(spark, str(tmp_path)).read(), "id") == [0, 1, 2]
    assert values(publish(spark.range(5, 7), str(tmp_path)), "id") == [5, 6]
    assert (tmp_path / "bystander.txt").read_text() == "stays"


def test_upsert_replaces_rows_by_key_and_is_idempotent_per_label(spark, tmp_path):
    table = Table(spark, str(tmp_path), PAIRS_SCHEMA, key=["name"])
    assert table.read().isEmpty()
    table.upsert(make_df(spark, PAIRS_SCHEMA, [("a", 1), (None, 1)]), "one")
    table.upsert(make_df(spark, PAIRS_SCHEMA, [("b", 2), (None, 2)]), "two")
    compact(table)
    table.upsert(make_df(spark, PAIRS_SCHEMA, [("b", 3)]), "two")
    assert values(table.read(), "name", "amount") == [(None, 2), ("a", 1), ("b", 2)]
    (folder,) = list_current_folders(spark, str(tmp_path))
    assert spark.read.parquet(folder).count() == 3


def test_read_prunes_to_batch_partitions(spark, tmp_path):
    table = Table(spark, str(tmp_path), PAIRS_SCHEMA, partition_by="name")
    table.append(make_df(spark, PAIRS_SCHEMA, [("a", 1), ("b", 2), (None, 3)]))
    assert values(
        table.read(partitions_of=make_df(spark, PAIRS_SCHEMA, [("b", 0), (None, 0)])),
        "amount",
    ) == [2, 3]


def test_scratch_space_uses_checkpoint_dir_and_requires_it_on_clusters(spark):
    assert new_folder(spark, "trial").startswith(spark.conf.get("spark.checkpoint.dir"))
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        shared_folder(SimpleNamespace(sparkContext=context, conf={}))


def test_interrupted_event_merge_can_be_retried(spark, awkward_data, tmp_path):
    events_df = read_table(spark, awkward_data, "security_events")
    store = EventStore(spark, str(tmp_path))
    with stop_before_writing("events"):
        store.merge(events_df)
    for _ in range(2):
        store.merge(events_df)
        assert values(store.events.read(), "event_id") == values(
            events_df.distinct().filter("ts IS NOT NULL"), "event_id"
        )
        assert values(store.quarantine.read(), "event_id") == values(
            events_df.distinct().filter("ts IS NULL"), "event_id"
        )


def test_merge_rejects_schema_mismatch_and_missing_event_id(
    spark, empty_data, tmp_path
):
    events_df = read_table(spark, empty_data, "security_events")
    with pytest.raises(ValueError, match="port"):
        EventStore(spark, str(tmp_path)).merge(
            events_df.withColumn("port", events_df.port.cast("string"))
        )
    with pytest.raises(ValueError, match="without an event_id"):
        EventStore(spark, str(tmp_path)).merge(
            make_df(spark, "security_events", [{"ts": at(0)}])
        )


def test_alert_numbers_stay_unique_and_contiguous_across_batches_and_retries(
    spark, awkward_data, tmp_path
):
    store = AlertStore(spark, str(tmp_path))
    store.adopt(read_table(spark, awkward_data, "alert_history"))
    submissions_df = read_table(spark, awkward_data, "incoming_alerts")
    store.merge(
        submissions_df.filter("received_at < TIMESTAMP_NTZ '2024-03-10 03:00:00'")
    )
    with stop_before_writing("alerts"):
        store.merge(submissions_df)
    expected = run_sql(awkward_data, load_expected_sql("alert_store_merge"))
    for _ in range(2):
        assert_same_rows(
            collect_records(alert_store_merge(spark, awkward_data, str(tmp_path))),
            expected,
        )
    assert (
        store.quarantine.read().count()
        == submissions_df.filter("ts IS NULL OR alert_type IS NULL").count()
    )
    assert set(
        values(
            store.alerts.read().filter("submission_id IS NOT NULL"), "context[0].name"
        )
    ) == {"description"}


def test_threat_list_is_independent_of_batch_order(spark, sample_data, tmp_path):
    store = ThreatListStore(spark, str(tmp_path))
    oldest_df, middle_df, newest_df = split_into_loads(
        read_table(spark, sample_data, "ip_reputation"), "updated_at", 3
    )
    for batch_df in (newest_df, oldest_df, middle_df, oldest_df):
        store.upsert(batch_df)
    expected = run_sql(sample_data, load_expected_sql("reputation_feed_upsert"))
    assert_same_rows(collect_records(store.listed().select(*expected[0])), expected)


def test_window_counts_are_independent_of_batch_boundaries_and_interruptions(
    spark, awkward_data, tmp_path
):
    lines_df, sources_df = (
        read_table(spark, awkward_data, name) for name in ("log_lines", "log_sources")
    )
    for batch_end in (
        at(minutes=112),
        at(minutes=177),
        at(minutes=112),
        datetime(2030, 1, 1),
    ):
        store = WindowCountStore(spark, str(tmp_path))
        if batch_end == at(minutes=177):
            with stop_before_writing("window_counts"):
                store.consume(lines_df, sources_df, batch_end)
            assert get_high_watermark(store.tallies) == at(minutes=112)
        store.consume(lines_df, sources_df, batch_end)
    assert_same_rows(
        collect_records(store.counts()),
        run_sql(awkward_data, load_expected_sql("incremental_detection_run")),
    )


def test_compaction_preserves_high_watermark(spark, tmp_path):
    df = make_df(
        spark, "n INT, received_at TIMESTAMP_NTZ", [(n, at(n + 0.5)) for n in range(5)]
    )
    table = Table.shaped_like(df, str(tmp_path))
    append_arrivals(table, df, "n", at(2.5))
    compact(table)
    assert get_high_watermark(table) == at(2.5)
    append_arrivals(table, df, "n", at(9))
    assert values(table.read(), "n") == list(range(5))


def test_lists_expired_partitions_without_deleting_them(spark, tmp_path):
    stored_df = publish(
        make_df(spark, "n INT, day DATE", [(n, date(2024, 3, n)) for n in (1, 2)]),
        str(tmp_path),
        "day",
    )
    expired_partitions = list_expired_partitions(
        spark, str(tmp_path), keep_from=date(2024, 3, 2)
    )
    assert [Path(folder).name for folder in expired_partitions] == ["day=2024-03-01"]
    assert values(stored_df, "n") == [1, 2]


def test_purge_deletes_only_expired_partitions_of_its_own_copy(spark, tmp_path):
    unrelated_partition = (
        tmp_path / "copy-of-someone-else" / "version=1" / "day=2000-01-01"
    )
    unrelated_partition.mkdir(parents=True)
    copy = DailyPartitionedCopy(
        make_df(spark, "ts TIMESTAMP_NTZ", [(at(days=-n),) for n in range(4)]),
        "ts",
        str(tmp_path),
    )
    original_mtimes = {
        file: file.stat().st_mtime_ns for file in tmp_path.glob("*/*/day=2024-03-10/*")
    }

    assert copy.purge(date(2024, 3, 8)) == 1
    assert copy.purge(date(2024, 3, 9)) == 1
    assert copy.purge(date(2024, 3, 9)) == 0
    assert values(copy.read(), "day") == [date(2024, 3, 9), date(2024, 3, 10)]
    assert original_mtimes and all(
        file.stat().st_mtime_ns == mtime for file, mtime in original_mtimes.items()
    )
    assert unrelated_partition.exists()


def test_subsequent_purges_reuse_copy_and_report_on_disk_row_counts(spark, tmp_path):
    history = [
        {"alert_no": n, "alert_type": "t", "severity": "INFO", "ts": at(days=-n)}
        for n in range(3)
    ]
    data_dir = write_tables(tmp_path / "data", alert_history=history)
    output_dir = tmp_path / "out"

    def run_purge(day_of_march: int) -> list[tuple]:
        report_df = retention_purge(
            spark,
            data_dir,
            str(output_dir),
            date(2024, 3, day_of_march),
            RetentionSettings(0, 0, 0),
        )
        return values(report_df, "day(day)", "rows_before", "rows_after", "expired")

    assert run_purge(9) == [(8, 1, 0, True), (9, 1, 1, False), (10, 1, 1, False)]
    assert run_purge(9) == [(9, 1, 1, False), (10, 1, 1, False)]
    assert run_purge(10) == [(9, 1, 1, True), (10, 1, 1, False)]
    assert sorted(folder.name for folder in output_dir.rglob("day=*")) == [
        "day=2024-03-09",
        "day=2024-03-10",
    ]
    assert values(Table(spark, f"{output_dir}/alerts").read(), "day(day)") == [10]
    (expired_partition,) = list_expired_partitions(
        spark, f"{output_dir}/alerts", date(2024, 3, 10)
    )
    assert expired_partition.endswith("day=2024-03-09")


def test_reused_copy_ingests_new_rows_without_restoring_purged_partitions(
    spark, tmp_path
):
    initial_rows = [(at(days=-n),) for n in range(3)]
    DailyPartitionedCopy(
        make_df(spark, "ts TIMESTAMP_NTZ", initial_rows), "ts", str(tmp_path)
    ).purge(date(2024, 3, 9))
    for _ in range(2):
        copy = DailyPartitionedCopy(
            make_df(
                spark, "ts TIMESTAMP_NTZ", [*initial_rows, (at(0),), (at(days=1),)]
            ),
            "ts",
            str(tmp_path),
        )
        assert values(copy.rows_on_disk(), "day(day)", "count") == [
            (9, 1),
            (10, 2),
            (11, 1),
        ]


def test_upsert_rewrites_only_affected_partitions_and_tracks_superseded_folders(
    spark, tmp_path
):
    schema = "day INT, name INT, amount INT"
    table = Table(spark, str(tmp_path), schema, partition_by="day", key=["day", "name"])
    for batch in (
        [(1, 0, 0), (2, 0, 0), (2, 1, 0)],
        [(2, 0, 1)],
        [(2, 0, 2), (3, 0, 2)],
    ):
        table.upsert(make_df(spark, schema, batch))
    assert values(table.read(), "day", "name", "amount") == [
        (1, 0, 0),
        (2, 0, 2),
        (2, 1, 0),
        (3, 0, 2),
    ]

    def shorten_paths(folders: list[str]) -> list[str]:
        return [re.sub(r".*version=0*(\d+)\.\w+", r"\1", folder) for folder in folders]

    assert shorten_paths(list_current_folders(spark, str(tmp_path))) == [
        "1/day=1",
        "3/day=2",
        "3/day=3",
    ]
    assert shorten_paths(list_superseded_folders(spark, str(tmp_path))) == [
        "1/day=2",
        "2",
    ]


def test_compaction_rewrites_only_fragmented_partitions_and_can_be_retried(
    spark, tmp_path
):
    table = Table(
        spark, f"{tmp_path}/events", "n BIGINT, day STRING", partition_by="day"
    )
    table.append(spark.range(5).selectExpr("id AS n", "'tidy' AS day"))
    for batch_id in range(7):
        table.append(
            spark.range(3000).selectExpr(
                f"xxhash64(id, {batch_id}) AS n", "IF(id < 3, 'small', 'large') AS day"
            )
        )
    rows_before = values(table.read(), "n", "day")
    snapshot_df = table.read()
    with stop_before_writing("events"):
        compact(table, file_bytes=100_000)
    file_counts = {
        day: (old.file_count, new.file_count)
        for day, (old, new) in compact(table, file_bytes=100_000).items()
    }
    assert file_counts == {"tidy": (1, 1), "small": (7, 1), "large": (7, 2)}
    assert (
        values(table.read(), "n", "day")
        == values(snapshot_df, "n", "day")
        == rows_before
    )

    entry = table.entry()
    compact(table, file_bytes=100_000)
    assert table.entry() == entry and "version=0000000001" in entry.folders[0]


def test_compacted_archive_keeps_all_rows_in_one_file_per_day(
    spark, awkward_data, tmp_path
):
    expected_sql = """SELECT ts::DATE AS event_date, count(*) AS row_count, count(DISTINCT event_id) AS event_count,
        min(ts) AS first_ts, max(ts) AS last_ts, 1 AS file_count FROM security_events WHERE ts IS NOT NULL GROUP BY 1"""
    for _ in range(2):
        report_df = event_store_compaction(spark, awkward_data, str(tmp_path))
        assert_same_rows(
            collect_records(report_df.filter("stored_bytes > 0").drop("stored_bytes")),
            run_sql(awkward_data, expected_sql),
        )
    null_ts_df = read_table(spark, awkward_data, "security_events").filter("ts IS NULL")
    assert values(Table(spark, f"{tmp_path}/quarantine").read(), "event_id") == values(
        null_ts_df, "event_id"
    )
    assert not Table(spark, f"{tmp_path}/compactions").read().isEmpty()


def test_purge_uses_configured_run_date_and_retention_and_preserves_input(
    spark, awkward_data
):
    paths_before = sorted(Path(awkward_data).rglob("*"))
    report_df = retention_purge(
        spark,
        awkward_data,
        run_date=date(2024, 3, 10),
        retention=RetentionSettings(alerts_days=0),
    )
    assert values(report_df.filter("dataset = 'alerts' AND rows_after > 0"), "day") == [
        date(2024, 3, 10)
    ]
    assert sorted(Path(awkward_data).rglob("*")) == paths_before


@pytest.mark.parametrize(
    "name", ["alert_intake", "alert_storm_audit", "alert_store_merge", "engine_run"]
)
def test_hot_key_handling_produces_same_alerts(spark, awkward_data, monkeypatch, name):
    monkeypatch.setattr(suppression, "MAX_FOLDED_ROWS", 3)
    assert_same_rows(
        collect_records(discover_jobs()[name](spark, awkward_data)),
        run_sql(awkward_data, load_expected_sql(name)),
    )
