"""Tests that new files are discovered on executors and ingested exactly once. All test data is synthetic."""

from __future__ import annotations

import pytest

from emberwatch.plans.ingestion import ingest_log_files
from emberwatch.sources.arrivals import FileTracker
from tests.support import at, bytes_sent_to_driver, write_tables

LINE = b"Jan  9 08:15:02 edge sshd[81]: Failed password for root from 10.0.0.9 port 22 ssh2"


def test_driver_result_size_does_not_scale_with_file_count(spark, tmp_path):
    def measure_driver_bytes(file_count: int) -> int:
        sources = [(f"gate{n}", n, "ssh", "/log", True) for n in range(40)]
        files = [
            (n, f"gate{n % 40}", "auth.log", at(0), LINE) for n in range(file_count)
        ]
        data_dir = write_tables(
            tmp_path / str(file_count), log_sources=sources, log_files=files
        )
        driver_bytes = bytes_sent_to_driver(
            spark, lambda: ingest_log_files(spark, data_dir, f"{data_dir}/out")
        )
        assert spark.read.parquet(f"{data_dir}/out/events").count() == file_count
        return driver_bytes

    assert measure_driver_bytes(4200) - measure_driver_bytes(200) < 4000 * 100


def test_rejects_checkpoint_without_file_tracking_state(spark, tmp_path):
    (tmp_path / "progress" / "offsets").mkdir(parents=True)
    (tmp_path / "progress" / "offsets" / "0").touch()
    with pytest.raises(ValueError, match="count twice"):
        FileTracker(spark, {f"{tmp_path}/landing": ""}, str(tmp_path))
