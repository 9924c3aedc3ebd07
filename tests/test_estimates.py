"""Tests that approximate aggregations match the exact results within their error bounds."""

from __future__ import annotations

from collections import Counter, defaultdict
from datetime import timedelta

import pytest

from emberwatch.expected import load_expected_sql
from emberwatch.plans import estimates
from emberwatch.sources.store import Table
from tests.support import (
    at,
    make_event_rows,
    collect_records,
    run_sql,
    read_stored_rows,
    values,
    write_tables,
)


@pytest.fixture(scope="module")
def crowded_data(spark, tmp_path_factory) -> str:
    """Write a dataset whose IP, path and port cardinalities far exceed what the sketches can count exactly."""
    high_cardinality_events = [
        {
            "ts": at(days=n % 3 * 4),
            "source_ip": f"crowd-{n}",
            "path": "/common" if n % 100 == 0 else f"/{n}",
        }
        for n in range(60_000)
    ]
    scan_events = [
        {"ts": at(0), "source_ip": f"scanner-{port_count}", "port": 7 * port}
        for port_count in (*range(40, 65), 500, 9000)
        for port in range(port_count)
    ]
    return write_tables(
        tmp_path_factory.mktemp("crowded"),
        security_events=make_event_rows(high_cardinality_events, scan_events),
    )


@pytest.fixture(params=["sample_data", "awkward_data", "crowded_data"])
def data_dir(request) -> str:
    return request.getfixturevalue(request.param)


def test_approx_daily_and_weekly_unique_ips_are_within_tolerance(
    spark, data_dir, tmp_path
):
    ips_by_source_day = defaultdict(list)
    for event in read_stored_rows(data_dir, "security_events"):
        if event["ts"] and event["source_ip"] is not None:
            ips_by_source_day[event["source_name"], event["ts"].date()].append(
                event["source_ip"]
            )
    rows = collect_records(estimates.approx_unique_ips(spark, data_dir, str(tmp_path)))
    assert len(rows) == len(ips_by_source_day)
    for source, day, event_count, daily_estimate, weekly_estimate in map(
        dict.values, rows
    ):
        weekly_ips = {
            ip
            for days_ago in range(7)
            for ip in ips_by_source_day[source, day - timedelta(days_ago)]
        }
        assert event_count == len(ips_by_source_day[source, day])
        assert daily_estimate == pytest.approx(
            len(set(ips_by_source_day[source, day])), rel=0.05, abs=2
        )
        assert weekly_estimate == pytest.approx(len(weekly_ips), rel=0.05, abs=2)
    assert (
        max(
            values(
                Table(spark, f"{tmp_path}/address_sketches").read(), "length(addresses)"
            )
        )
        < 17_000
    )


def test_approx_port_scans_near_and_far_above_threshold(spark, data_dir):
    scans_by_key = {
        tuple(row.values())[:3]: row
        for row in collect_records(estimates.approx_port_scans(spark, data_dir))
    }
    assert scans_by_key
    for exact in run_sql(data_dir, load_expected_sql("port_profiles")):
        if estimate := scans_by_key.pop(tuple(exact.values())[:3], None):
            assert exact["unique_ports"] > 44 and estimate["unique_ports"] > 50
            assert estimate["unique_ports"] == pytest.approx(
                exact["unique_ports"], rel=0.15
            )
            assert estimate["total_connections"] == exact["total_connections"]
        else:
            assert exact["unique_ports"] < 60
    assert not scans_by_key


def test_iqr_fences_from_approx_quantiles(spark, data_dir):
    counts_by_source = defaultdict(list)
    for row in run_sql(data_dir, load_expected_sql("counts_by_source_ip")):
        counts_by_source[row["source_name"]].append(row["event_count"])
    rows = collect_records(estimates.approx_iqr_fences(spark, data_dir))
    assert len(rows) == len(counts_by_source)
    for row in rows:
        counts = counts_by_source[row["source_name"]]
        assert row["window_count"] == len(counts)
        for column, quantile in (
            ("q25", 0.25),
            ("median", 0.5),
            ("q75", 0.75),
            ("q99", 0.99),
        ):
            assert row[column] in counts
            assert (
                sum(count < row[column] for count in counts)
                <= (quantile + 0.005) * len(counts) + 1
            )
            assert (
                sum(count <= row[column] for count in counts)
                >= (quantile - 0.005) * len(counts) - 1
            )
        margin = 1.5 * (row["q75"] - row["q25"])
        assert (row["lower_bound"], row["upper_bound"]) == (
            row["q25"] - margin,
            row["q75"] + margin,
        )
        assert row["anomaly_count"] == sum(
            not row["lower_bound"] <= count <= row["upper_bound"] for count in counts
        )


def test_approx_heavy_hitters_are_within_tolerance(spark, data_dir):
    events = read_stored_rows(data_dir, "security_events")
    rows = collect_records(estimates.approx_heavy_hitters(spark, data_dir))
    assert rows
    for field in ("source_ip", "user_name", "path"):
        counts = Counter(event[field] for event in events if event[field] is not None)
        total, heavy_hitters = counts.total(), {
            row["value"]: row for row in rows if row["field"] == field
        }
        assert {
            value for value, count in counts.items() if count >= 0.01 * total
        } <= set(heavy_hitters)
        for value, row in heavy_hitters.items():
            assert row["total_count"] == total and counts[value] >= 0.008 * total
            assert abs(row["estimated_count"] - counts[value]) <= 0.002 * total
