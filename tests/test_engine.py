"""Tests for end-to-end engine runs, configuration and the CLI. All log lines are synthetic."""

from __future__ import annotations

import gzip
import json
from collections import Counter
from pathlib import Path

import pytest

from emberwatch.__main__ import main
from emberwatch.config import Config, load_config
from emberwatch.expected import load_expected_sql
from emberwatch.plans.detection import ml_detection_run
from emberwatch.plans.engine import engine_run_metrics, run_on_files
from emberwatch.sources.store import Table
from tests.support import collect_records, run_sql, values

EXAMPLE_CONFIG = Path(__file__).parents[1] / "examples" / "emberwatch.yaml"


def failures(minute: int, count: int, address: str = "10.0.0.9") -> str:
    template = "Jan  9 08:{minute}:{n:02d} edge sshd[81]: Failed password for root from {address} port {port} ssh2\n"
    return "".join(
        template.format(minute=minute, n=n, address=address, port=40000 + n)
        for n in range(count)
    )


@pytest.fixture
def log_sources(tmp_path) -> dict:
    logs = {
        "second": failures(20, 12) + failures(30, 55),
        "first": failures(15, 11)
        + failures(30, 11)
        + failures(35, 25)
        + failures(15, 11, "10.0.0.10"),
        "web": '10.0.0.9 - - [09/Jan/2024:08:15:02 +0100] "GET / HTTP/1.1" 500 1\n'
        * 51,
        "noise": "# nothing here\nnor here\n",
        "empty": "",
    }
    for name, text in logs.items():
        (tmp_path / f"{name}.log").write_text(text)
    return {
        **{
            name: {
                "type": "apache" if name == "web" else "SSH",
                "path": f"{tmp_path}/{name}.log",
            }
            for name in logs
        },
        "missing": {"type": "ssh", "path": f"{tmp_path}/missing.log"},
        "exotic": {"type": "syslog", "path": f"{tmp_path}/first.log"},
        "off": {"type": "ssh", "path": f"{tmp_path}/first.log", "enabled": False},
        "pathless": {"type": "ssh"},
    }


def test_run_on_files_processes_sources_in_config_order(spark, log_sources, tmp_path):
    run = run_on_files(spark, {"log_sources": log_sources}, f"{tmp_path}/out")
    assert values(
        run.alerts, "alert_no", "source_name", "alert_type", "source_ip", "minute(ts)"
    ) == [
        (1, "second", "brute_force_login", "10.0.0.9", 20),
        (2, "second", "brute_force_login", "10.0.0.9", 30),
        (3, "second", "port_scan", "10.0.0.9", 0),
        (4, "first", "brute_force_login", "10.0.0.10", 15),
        (5, "first", "brute_force_login", "10.0.0.9", 35),
    ]
    assert dict(values(run.metrics, "source_name", "status")) == {
        **dict.fromkeys(["second", "first", "web"], "ok"),
        **dict.fromkeys(["noise", "empty"], "no_entries"),
        "missing": "not_found",
        "exotic": "unknown_type",
        "off": "disabled",
        "pathless": "incomplete",
    }
    assert values(run.quarantine.filter("source_name = 'noise'"), "reason") == [
        "comment",
        "no_match",
    ]
    assert list(run.reports) == ["text", "json", "csv"]
    assert json.loads(values(run.reports["json"].read(), "document")[2]) == {
        "alert_id": "ALERT_000003",
        "alert_type": "port_scan",
        "severity": "CRITICAL",
        "timestamp": "1900-01-09T08:00:00",
        "details": {
            "source_ip": "10.0.0.9",
            "unique_ports": 55,
            "total_connections": 67,
        },
        "context": {
            "description": "Potential port scan: 55 unique ports from 10.0.0.9"
        },
    }


def test_rerun_with_detectors_disabled_overwrites_all_results(
    spark, log_sources, tmp_path
):
    output_dir = f"{tmp_path}/out"
    tuned_config = {
        "statistical": {
            "zscore_threshold": 1,
            "window_minutes": 10,
            "raise_alerts": True,
        },
        "rules": {
            "brute_force": {"failed_login_threshold": 30},
            "port_scan": {"enabled": False},
            "http_errors": {},
        },
    }
    run = run_on_files(
        spark, {"log_sources": log_sources, "detection": tuned_config}, output_dir
    )
    assert values(run.alerts, "alert_type", "severity") == [
        ("brute_force_login", "CRITICAL"),
        ("http_error_spike", "WARNING"),
        ("statistical_anomaly", "WARNING"),
    ]
    assert not run.ml.isEmpty()

    disabled_config = dict.fromkeys(["statistical", "ml", "rules"], {"enabled": False})
    run = run_on_files(
        spark, {"log_sources": log_sources, "detection": disabled_config}, output_dir
    )
    assert all(
        Table(spark, f"{output_dir}/{name}").read().isEmpty()
        for name in ("statistical", "ml", "alerts")
    )
    assert all(report.listed_alerts().isEmpty() for report in run.reports.values())
    assert sum(values(run.metrics, "events_parsed")) == 67 + 58 + 51


def test_truncated_gzip_is_reported_and_readable_files_still_raise_alerts(
    spark, tmp_path
):
    compressed = gzip.compress(failures(40, 59).encode())
    for name in ("partial", "failed", "exotic"):
        (tmp_path / name).mkdir()
        (tmp_path / name / "old.log.gz").write_bytes(compressed[:-20])
    (tmp_path / "partial" / "new.log.gz").write_bytes(
        gzip.compress(failures(20, 11).encode())
    )
    (tmp_path / "bare").mkdir()
    log_types = {"partial": "ssh", "failed": "ssh", "exotic": "syslog", "bare": "ssh"}
    sources = {
        name: {"type": log_type, "path": f"{tmp_path}/{name}"}
        for name, log_type in log_types.items()
    }
    alerting = {"destinations": {"file": "daily/alerts.json"}}

    run = run_on_files(
        spark, {"log_sources": sources, "alerting": alerting}, f"{tmp_path}/out"
    )
    assert values(
        run.metrics,
        *"source_name status file_count unreadable_files events_parsed alerts_kept".split(),
    ) == [
        ("bare", "not_found", 0, 0, 0, 0),
        ("exotic", "unknown_type", 0, 0, 0, 0),
        ("failed", "failed", 1, 1, 0, 0),
        ("partial", "partial", 2, 1, 11, 1),
    ]
    unreadable_df = Table(spark, f"{tmp_path}/out/unreadable_files").read()
    assert values(
        unreadable_df, "source_name", "right(file, 10)", "left(error, 8)"
    ) == [
        ("failed", "old.log.gz", "EOFError"),
        ("partial", "old.log.gz", "EOFError"),
    ]
    assert (tmp_path / "out/daily/alerts/_index/0000000001.json").exists()


def test_findings_without_ip_are_deduplicated_per_source_and_endpoint(spark, tmp_path):
    template = '10.0.0.9 - - [09/Jan/2024:{}:15:02 +0100] "GET /{} HTTP/1.1" 500 1\n'
    for name, hours in (("a", [20]), ("b", [10, 12, 14])):
        (tmp_path / name).write_text(
            "".join(template.format(hour, page) * 26 for hour in hours for page in "xy")
        )
    sources = {name: {"type": "apache", "path": f"{tmp_path}/{name}"} for name in "ab"}
    detection = {
        "ml": {"enabled": False},
        "rules": {"http_errors": {}, "hot_endpoint": {"threshold": 25}},
    }
    run = run_on_files(
        spark, {"log_sources": sources, "detection": detection}, f"{tmp_path}/out"
    )
    spikes_df = run.alerts.filter("alert_type = 'http_error_spike'")
    assert values(spikes_df, "source_name", "hour(ts)") == [
        ("a", 20),
        ("b", 10),
        ("b", 12),
        ("b", 14),
    ]
    assert run.alerts.filter("alert_type = 'hot_endpoint'").count() == 8


def test_run_without_config_returns_empty_results(spark):
    run = run_on_files(spark)
    assert run.alerts.isEmpty() and run.metrics.isEmpty()


@pytest.mark.parametrize("data", ["sample_data", "awkward_data"])
def test_metrics_match_individual_job_results(spark, request, data):
    data_dir = request.getfixturevalue(data)

    def count_by_source(query: str, condition: str = "true") -> Counter:
        return Counter(
            row["source_name"]
            for row in run_sql(data_dir, f"FROM ({query}) WHERE {condition}")
        )

    expected = {
        "lines_received": count_by_source("FROM log_lines"),
        "events_parsed": count_by_source(load_expected_sql("normalize_log_lines")),
        "statistical_anomalies": count_by_source(
            load_expected_sql("statistical_detection_run"), "is_anomaly"
        ),
        "ml_anomalies": Counter(
            values(
                ml_detection_run(spark, data_dir).filter("is_anomaly"), "source_name"
            )
        ),
        "rule_findings": count_by_source(load_expected_sql("rule_detection_run")),
        "alerts_kept": count_by_source(load_expected_sql("engine_run")),
    }
    metrics = collect_records(engine_run_metrics(spark, data_dir))
    assert Counter(row["source_name"] for row in metrics) == count_by_source(
        "FROM log_sources"
    )
    for row in metrics:
        assert all(
            row[name] == counts[row["source_name"]] for name, counts in expected.items()
        ), row
        assert (row["status"] == "ok") == (row["events_parsed"] > 0)
    statuses = {row["status"] for row in metrics}
    assert statuses == {
        "ok",
        "disabled",
        "incomplete",
        "not_found",
        "unknown_type",
        "no_entries",
    }


def test_missing_empty_or_partial_config_uses_defaults(tmp_path):
    (tmp_path / "empty.yaml").write_text("# nothing\n")
    (tmp_path / "partial.json").write_text(
        '{"detection": {"ml": null}, "alerting": {"destinations": {}}}'
    )
    for config_source in (
        None,
        {},
        tmp_path / "missing.yaml",
        tmp_path / "empty.yaml",
        f"{tmp_path}/partial.json",
    ):
        assert load_config(config_source) == Config()


def test_example_config_matches_defaults():
    example = load_config(EXAMPLE_CONFIG)
    default = Config()
    for name in ("statistical", "forest", "retention", "default_year"):
        assert getattr(example, name) == getattr(default, name)
    assert [rule.find for rule in example.rules] == [
        rule.find for rule in default.rules
    ]


@pytest.mark.parametrize(
    "mistake",
    [
        {"detection": {"statistical": {"method": "median"}}},
        {"detection": {"ml": {"features": ["weather"]}}},
        {"detection": {"rules": {"geo_velocity": {}}}},
        {"detection": {"rules": {"port_scan": {"treshold": 3}}}},
        {"detection": {"rules": {"brute_force": {"failed_login_window": 0}}}},
        {"alerting": {"min_severity_to_report": "HIGH"}},
        {"alerting": {"output_formats": ["pdf"]}},
        {"retention": {"alerts_days": -1}},
    ],
)
def test_rejects_invalid_config(mistake):
    with pytest.raises(ValueError):
        load_config(mistake)


def test_cli_runs_engine_and_individual_jobs(
    spark, log_sources, awkward_data, tmp_path, capsys
):
    main(
        [
            "run",
            "--log",
            "ssh",
            log_sources["first"]["path"],
            "--output",
            f"{tmp_path}/run",
        ]
    )
    assert Table(spark, f"{tmp_path}/run/alerts").read().count() == 4
    override_args = [
        "--set",
        "run_date=2024-03-10",
        "--set",
        'retention={"alerts_days": 0}',
    ]
    main(
        [
            "job",
            "retention_purge",
            "--data",
            awkward_data,
            "--output",
            f"{tmp_path}/job",
            *override_args,
        ]
    )
    assert (
        Table(spark, f"{tmp_path}/job/result")
        .read()
        .filter("dataset = 'alerts' AND NOT expired")
        .count()
        == 1
    )
    main(["jobs"])
    assert "incident_tickets: Bundle each address's" in capsys.readouterr().out
