"""Tests for batch and streaming ingestion of log files. All log lines and corrupt files are synthetic."""

from __future__ import annotations

import bz2
import gzip
import os
import time
import zlib
from pathlib import Path

import duckdb
import pyarrow as pa
import pytest
from pyspark.errors import AnalysisException

from emberwatch.plans.engine import run_on_files
from emberwatch.sources.archives import reach
from emberwatch.sources.log_files import (
    find_spark_read_errors,
    inspect_files,
    lines_of_piece,
    read_log_lines,
)
from emberwatch.streaming import folders
from emberwatch.streaming.folders import start_log_folders, unreadable_files
from tests.support import (
    bytes_sent_to_driver,
    uncommit_last_batch,
    stop_before_writing,
    values,
)

BOM = "\N{BOM}".encode()


def make_login_lines(*ports: int, end: str = "\n") -> bytes:
    template = "Jan {} 08:15:02 edge sshd[81]: Failed password for root from 10.0.0.9 port {} ssh2"
    return "".join(template.format(1 + port % 2, port) + end for port in ports).encode()


def write_backdated_file(path: Path, content: bytes) -> None:
    """Write a file atomically with an old modification time."""
    path.parent.mkdir(parents=True, exist_ok=True)
    (staging_path := path.with_name(f".{path.name}")).write_bytes(content)
    os.utime(staging_path, (86_400, 86_400))
    staging_path.rename(path)


def make_ssh_config(**paths: object) -> dict:
    return {
        "log_sources": {
            name: {"type": "ssh", "path": str(path)} for name, path in paths.items()
        }
    }


def test_running_stream_discovers_new_folders_and_splits_large_files(spark, tmp_path):
    session = spark.newSession()
    log_dir = tmp_path / "a, 50% b+é"
    session.conf.set("spark.sql.files.maxPartitionBytes", "64k")
    config = make_ssh_config(
        all=log_dir,
        rotated=f"{log_dir}/*/auth.{{log,old}}*",
        absent=tmp_path / "absent",
    )
    config["log_sources"]["off"] = {
        "type": "ssh",
        "path": str(log_dir),
        "enabled": False,
    }
    job = start_log_folders(
        session, config, f"{tmp_path}/out", every="200 milliseconds"
    )
    try:
        assert job.catch_up().isEmpty()
        write_backdated_file(
            log_dir / "large.log", BOM + make_login_lines(*range(1000, 4000))
        )
        assert values(job.catch_up(), "port") == list(range(1001, 4000))
        staging_dir = tmp_path / "prepared"
        write_backdated_file(
            staging_dir / "auth.log.1.gz",
            gzip.compress(
                make_login_lines(1, end="\r")
                + b"\xff"
                + make_login_lines(2, end="\r\n")
            ),
        )
        write_backdated_file(staging_dir / "deeper" / "other", make_login_lines(3, 3))
        write_backdated_file(staging_dir / "empty", b"")
        staging_dir.rename(log_dir / "2024-01")
        actual = values(job.catch_up().filter("port < 1000"), "source_name", "port")
    finally:
        job.stop()
    assert actual == [
        ("all", 1),
        ("all", 2),
        ("all", 3),
        ("all", 3),
        ("rotated", 1),
        ("rotated", 2),
    ]


def test_file_count_has_little_effect_on_bytes_sent_to_driver(spark, tmp_path):
    def measure_driver_bytes(file_count: int) -> int:
        log_dir = tmp_path / f"logs{file_count}"
        output_dir = f"{tmp_path}/out{file_count}"
        for n in range(file_count):
            write_backdated_file(
                log_dir / str(n % 40) / f"{n}.log", make_login_lines(n)
            )
        driver_bytes = bytes_sent_to_driver(
            spark,
            lambda: start_log_folders(
                spark, make_ssh_config(one=log_dir), output_dir
            ).finish(),
        )
        assert values(spark.read.parquet(f"{output_dir}/events"), "port") == list(
            range(file_count)
        )
        return driver_bytes

    assert measure_driver_bytes(4200) - measure_driver_bytes(200) < 4000 * 100


def test_file_splits_of_any_size_yield_each_line_once(tmp_path):
    write_backdated_file(
        tmp_path / "a.log",
        content := BOM + b"one\r\n\r\ntwo\rthree is longer\n\n\xff\r\r\nlast",
    )
    for split_size in range(1, len(content) + 1):
        offsets = range(0, len(content), split_size)
        splits = (
            {"file": f"file:{tmp_path}/a.log", "start": start, "end": end}
            for start, end in zip(offsets, [*offsets[1:], None])
        )
        assert [
            line["value"] for split in splits for line in lines_of_piece(split)
        ] == content.splitlines()


def test_running_stream_polls_for_new_files_and_reads_them_in_splits(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(folders, "PIECE_BYTES", 1000)
    for ignored_name in (".draft.log", "_index.log", "other.txt"):
        write_backdated_file(tmp_path / "logs" / ignored_name, make_login_lines(999))
    job = start_log_folders(
        spark,
        make_ssh_config(one=f"{tmp_path}/logs/*.log"),
        f"{tmp_path}/out",
        every="1 second",
    )
    try:
        write_backdated_file(tmp_path / "logs" / "a.log", make_login_lines(*range(100)))
        deadline = time.monotonic() + 300
        while (
            not (tmp_path / "out" / "batch_counts").exists()
            and time.monotonic() < deadline
        ):
            time.sleep(0.2)
        assert values(job.results(), "port") == list(range(100))
    finally:
        job.stop()
    assert values(
        spark.read.parquet(f"{tmp_path}/out/arrivals/run-*"), "start"
    ) == list(range(0, 9000, 1000))


def test_restart_with_new_source_loses_no_lines_and_counts_reconcile_in_duckdb(
    spark, tmp_path
):
    output_dir = f"{tmp_path}/out"
    initial_config = make_ssh_config(one=tmp_path / "one")
    write_backdated_file(
        tmp_path / "one" / "1.log", make_login_lines(1, 2) + b"# a comment\nnoise\n"
    )
    with stop_before_writing("quarantine"):
        start_log_folders(spark, initial_config, output_dir).finish()
    write_backdated_file(tmp_path / "two" / "2.log", make_login_lines(3))
    updated_config = make_ssh_config(one=tmp_path / "one", two=tmp_path / "two")
    start_log_folders(spark, updated_config, output_dir).finish()
    uncommit_last_batch(f"{output_dir}/progress")
    assert values(
        start_log_folders(spark, updated_config, output_dir).finish(), "port"
    ) == [1, 2, 3]

    def query_duckdb(table: str, columns: str) -> list[tuple]:
        with duckdb.connect() as connection:
            parquet_scan = f"read_parquet('{output_dir}/{table}/**/*.parquet', hive_partitioning = true)"
            return connection.sql(
                f"SELECT {columns} FROM {parquet_scan} GROUP BY ALL ORDER BY ALL"
            ).fetchall()

    assert query_duckdb(
        "batch_counts", "batch_id, sum(lines), sum(events), sum(rejects)"
    ) == [(0, 4, 2, 2), (1, 1, 1, 0)]
    assert query_duckdb("events", "batch_id, day(event_date), count(*)") == [
        (0, 1, 1),
        (0, 2, 1),
        (1, 2, 1),
    ]
    assert query_duckdb("quarantine", "file[-5:], reason, count(*)") == [
        ("1.log", "comment", 1),
        ("1.log", "no_match", 1),
    ]
    assert spark.read.parquet(f"{output_dir}/events").count() == 3


def test_corrupt_archives_are_recorded_once_and_streaming_matches_batch(
    spark, tmp_path
):
    log_dir = tmp_path / "a 50%+b"
    output_dir = f"{tmp_path}/out"
    detection = dict.fromkeys(["statistical", "ml", "rules"], {"enabled": False})
    config = {
        **make_ssh_config(one=log_dir),
        "detection": detection,
        "alerting": {"output_formats": []},
    }
    large_archive = gzip.compress(make_login_lines(*range(1000, 30_000)))
    write_backdated_file(log_dir / "cut.gz", large_archive[: len(large_archive) // 2])
    assert start_log_folders(spark, config, output_dir).finish().isEmpty()

    write_backdated_file(log_dir / "plain.log", make_login_lines(1))
    write_backdated_file(
        log_dir / "old" / "marked.bz2",
        bz2.compress(BOM + make_login_lines(2, 3, end="\r")),
    )
    write_backdated_file(log_dir / "CAPITALS.GZ", gzip.compress(make_login_lines(4)))
    write_backdated_file(log_dir / "never_packed.deflate", make_login_lines(5))
    with stop_before_writing("quarantine"):
        start_log_folders(spark, config, output_dir).finish()
    events_df = start_log_folders(spark, config, output_dir).finish()
    unreadable_df = unreadable_files(spark, output_dir).read()

    assert values(events_df, "port") == [1, 3, 4]
    assert values(
        unreadable_df.filter("error != ''"), "substring_index(file, '/', -1)"
    ) == ["cut.gz", "never_packed.deflate"]
    counts_df = spark.read.parquet(f"{output_dir}/batch_counts")
    assert values(counts_df, "batch_id", "lines", "events", "rejects") == [
        (0, 0, 0, 0),
        (1, 4, 3, 1),
    ]
    batch_run = run_on_files(spark, config, f"{tmp_path}/at_once")
    assert (
        events_df.select(batch_run.events.columns).orderBy("port").collect()
        == batch_run.events.orderBy("port").collect()
    )
    assert values(batch_run.metrics, "unreadable_files") == [2]


def test_archives_on_spark_only_filesystem_are_streamed_once(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(folders, "reach", lambda _: None)
    write_backdated_file(tmp_path / "logs" / "a.gz", gzip.compress(make_login_lines(1)))
    events_df = start_log_folders(
        spark, make_ssh_config(one=tmp_path / "logs"), f"{tmp_path}/out"
    ).finish()
    assert values(events_df, "port") == [1]


def test_corrupt_files_on_spark_only_filesystem_do_not_abort_streaming_or_batch(
    spark, tmp_path
):
    spark._jsc.hadoopConfiguration().set(
        "fs.viewfs.mounttable.vault.link./logs", (log_dir := tmp_path / "logs").as_uri()
    )
    session = spark.newSession()
    output_dir = f"{tmp_path}/out"
    viewfs_uri = "viewfs://vault/logs"
    assert reach(viewfs_uri) is None
    detection = dict.fromkeys(["statistical", "ml", "rules"], {"enabled": False})
    sources = make_ssh_config(mixed=f"{viewfs_uri}/mixed", lost=f"{viewfs_uri}/lost")
    config = {**sources, "detection": detection, "alerting": {"output_formats": []}}
    write_backdated_file(log_dir / "mixed" / "plain.log", make_login_lines(1))
    assert values(start_log_folders(session, config, output_dir).finish(), "port") == [
        1
    ]

    large_archive = gzip.compress(make_login_lines(*range(1000, 30_000)))
    write_backdated_file(
        log_dir / "mixed" / "old" / "whole [1].gz",
        gzip.compress(make_login_lines(2, 3)),
    )
    write_backdated_file(
        log_dir / "mixed" / "cut 50%+é.gz", large_archive[: len(large_archive) // 2]
    )
    write_backdated_file(log_dir / "mixed" / "never_packed.gz", make_login_lines(4))
    write_backdated_file(
        log_dir / "lost" / "cut.deflate", zlib.compress(make_login_lines(5, 6))[:-9]
    )
    with stop_before_writing("quarantine"):
        start_log_folders(session, config, output_dir).finish()
    events_df = start_log_folders(session, config, output_dir).finish()
    unreadable_df = unreadable_files(session, output_dir).read()
    assert values(events_df, "port") == [1, 2, 3]
    assert values(
        unreadable_df.filter("error LIKE '%Exception: %'"),
        "source_name",
        "substring_index(file, '/', -1)",
    ) == [
        ("lost", "cut.deflate"),
        ("mixed", "cut 50%+é.gz"),
        ("mixed", "never_packed.gz"),
    ]

    batch_run = run_on_files(session, config, f"{tmp_path}/at_once")
    assert values(batch_run.events, "port") == [1, 2, 3]
    outcomes = values(
        batch_run.metrics, "source_name", "status", "file_count", "unreadable_files"
    )
    assert outcomes == [("lost", "failed", 1, 1), ("mixed", "partial", 4, 2)]


def test_errors_other_than_corruption_are_raised(spark, tmp_path):
    with pytest.raises(AnalysisException, match="PATH_NOT_FOUND"):
        find_spark_read_errors(spark, [f"file:{tmp_path}/absent.gz"])


def test_rejects_config_without_active_sources(spark, tmp_path):
    with pytest.raises(ValueError, match="no active source"):
        start_log_folders(spark, {}, str(tmp_path))


def test_reads_intact_files_and_reports_truncated_files_for_every_codec(
    spark, tmp_path
):
    lines = [f"line {n}" for n in range(60_000)]
    text = "\n".join(lines).encode()
    log_dir = tmp_path / "logs"
    compressed = {
        "gz": gzip.compress(text[:9]) + gzip.compress(text[9:]),
        "gzip": gzip.compress(text),
    }
    compressed |= {
        "bz2": bz2.compress(text),
        "deflate": zlib.compress(text),
        "zst": pa.compress(text, "zstd", True),
    }
    for codec in ("snappy", "lz4"):
        lines_df = spark.range(0, len(lines), 1, 1).selectExpr("concat('line ', id)")
        lines_df.write.text(f"{tmp_path}/{codec}", compression=codec)
        compressed[codec] = next(tmp_path.glob(f"{codec}/part-*")).read_bytes()
    for suffix, content in compressed.items():
        write_backdated_file(log_dir / suffix / f"whole.{suffix}", content)
        write_backdated_file(
            log_dir / suffix / f"cut.{suffix}", content[: len(content) // 2]
        )

    files_df = inspect_files(
        spark, {suffix: f"{log_dir}/{suffix}" for suffix in compressed}
    )
    corrupt_files = values(
        files_df.filter("error IS NOT NULL"), "substring_index(file, '/', -1)"
    )
    assert corrupt_files == sorted(f"cut.{suffix}" for suffix in compressed)
    counts_df = read_log_lines(files_df).groupBy("source_name").count()
    assert dict(values(counts_df, "source_name", "count")) == dict.fromkeys(
        compressed, len(lines)
    )


def test_reads_nested_and_underscore_prefixed_files_and_reports_incomplete_files(
    spark, tmp_path
):
    readable_files = {
        "2024/01/a.log": b"a",
        "_b.log": BOM + b"b\r\n\xffc\rd\n",
        "_old/e.gz": gzip.compress(b"e"),
    }
    for name, content in {
        **readable_files,
        ".f.log.tmp": b"f",
        "g.log._COPYING_": b"g",
        "_cut.gz": b"\x1f\x8b",
    }.items():
        write_backdated_file(tmp_path / "logs" / name, content)
    write_backdated_file(tmp_path / "_auth.log", b"h\n")
    files_df = inspect_files(
        spark, {"folder": f"{tmp_path}/logs", "named": f"{tmp_path}/_auth.log"}
    )
    skipped_files = values(
        files_df.filter("error IS NOT NULL"), "substring_index(file, '/', -1)"
    )
    assert skipped_files == [".f.log.tmp", "_cut.gz", "g.log._COPYING_"]
    expected = [*(("folder", line) for line in [*"acde", "\N{BOM}b"]), ("named", "h")]
    assert values(read_log_lines(files_df), "source_name", "line") == expected
