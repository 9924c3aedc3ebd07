"""Tests for signature matching, attack graphs, rule settings and compliance reports. All input is synthetic."""

from __future__ import annotations

import re
from contextlib import suppress
from datetime import date

import pytest

from emberwatch.operators import raw_text, signatures
from emberwatch.plans.attacks import configured_rules
from emberwatch.plans.governance import compliance_reports
from emberwatch.plans.hunting import (
    find_address,
    raw_log_address_index,
    signature_matches,
)
from emberwatch.plans.threats import compromised_host_spread
from emberwatch.sources.store import Table
from emberwatch.sources.tables import read_table
from tests.support import (
    assert_same_rows,
    at,
    make_event_rows,
    make_df,
    collect_records,
    read_stored_rows,
    values,
    write_tables,
)


def reference_matches(data_dir: str) -> list[dict]:
    matches, lines = [], [
        line
        for line in read_stored_rows(data_dir, "log_lines")
        if line["line"] is not None
    ]
    for signature in read_stored_rows(data_dir, "signatures"):
        if signature["pattern"] and signature["enabled"] is not False:
            with suppress(re.error):
                search = re.compile(
                    signature["pattern"], re.IGNORECASE | re.ASCII
                ).search
                matches += [signature | line for line in lines if search(line["line"])]
    columns = ("line_id", "signature_id", "alert_type", "source_name", "received_at")
    return [{column: match[column] for column in columns} for match in matches]


@pytest.mark.parametrize("data", ["sample_data", "awkward_data"])
def test_signature_matches_agree_with_python_regex(spark, request, data):
    data_dir = request.getfixturevalue(data)
    assert_same_rows(
        collect_records(signature_matches(spark, data_dir)), reference_matches(data_dir)
    )


def test_matches_signatures_in_batches_and_stores_invalid_ones(
    spark, awkward_data, monkeypatch, tmp_path
):
    monkeypatch.setattr(signatures, "SIGNATURES_PER_SCREEN", 2)
    monkeypatch.setattr(signatures, "SIGNATURES_PER_PASS", 3)
    assert_same_rows(
        collect_records(signature_matches(spark, awkward_data, str(tmp_path))),
        reference_matches(awkward_data),
    )
    assert values(
        Table(spark, f"{tmp_path}/unusable_signatures").read(),
        "signature_id",
        "left(problem, 8)",
    ) == [
        (6, "Unclosed"),
        (7, "The patt"),
        (8, "The patt"),
    ]


def collect_matches(
    spark, patterns: list[str], lines: list[str]
) -> list[tuple[int, int]]:
    signatures_df = make_df(
        spark,
        "signatures",
        [(n, "made_up", pattern, True) for n, pattern in enumerate(patterns)],
    )
    matches_df, invalid_df = signatures.match_signatures(
        make_df(spark, "n INT, line STRING", enumerate(lines)), signatures_df
    )
    assert invalid_df.isEmpty()
    return values(matches_df, "signature_id", "n")


def test_searches_more_than_100k_signatures(spark):
    assert collect_matches(
        spark, [f"<{n}>" for n in range(100_002)], ["<7> <100001>"]
    ) == [(7, 0), (100_001, 0)]


def test_adversarial_lines_do_not_hang_or_crash_matching(spark):
    lines = ["a" * 50_000 + "!", "UNION" + " " * 50_000 + "SELECT", "a" * 50_000 + "é"]
    assert collect_matches(spark, ["(a+)+$", "union(%20| )+select"], lines) == [(1, 1)]


def test_backtracking_timeout_affects_only_the_offending_line(
    spark, monkeypatch, tmp_path
):
    monkeypatch.setattr(signatures, "SECONDS_PER_ATTEMPT", 0.5)
    patterns = [r"(\.\./|%2e){1001,}", r"^(a|aa)+\1(?=b)c?$", r"[\p{Lo}x]{2}\x{21}"]
    lines = ["../" * 40_000, "a" * 80 + "b!", "深夜!", None]
    tables = {
        "signatures": [
            (n, "made_up", pattern, True) for n, pattern in enumerate(patterns)
        ]
    }
    tables["log_lines"] = [(n, "web", at(0), line) for n, line in enumerate(lines)]
    matches_df = signature_matches(
        spark, write_tables(tmp_path / "data", **tables), str(tmp_path)
    )
    assert values(matches_df, "signature_id", "line_id") == [(0, 0), (2, 2)]
    undecided_df = Table(spark, f"{tmp_path}/undecided_lines").read()
    assert values(undecided_df, "signature_id", "line_id", "left(problem, 7)") == [
        (1, 1, "Timeout")
    ]


def test_supports_common_regex_syntax_with_ascii_only_case_folding(spark):
    patterns = ["A{1024,}", r"(\w)\1x", "sel(?=ect)", "é", "select", "k"]
    patterns += ["[à-ü]", r"\xC9", "^[^a-z]$", r"[\x00-\xff]{7}"]
    lines = [
        "a" * 2000,
        "A" * 1023,
        "ooX",
        "SELECT",
        "ſelect",
        "É",
        "é",
        "\N{KELVIN SIGN}",
        "😀",
    ]
    assert collect_matches(spark, patterns, lines) == [
        (signature_id, n)
        for signature_id, pattern in enumerate(patterns)
        for n, line in enumerate(lines)
        if re.search(pattern, line, re.IGNORECASE | re.ASCII)
    ]


def test_find_address_returns_matching_index_rows(spark, awkward_data, tmp_path):
    expected = collect_records(
        raw_log_address_index(spark, awkward_data, str(tmp_path)).filter(
            "address = '10.0.2.2'"
        )
    )
    assert expected
    assert_same_rows(
        collect_records(find_address(spark, str(tmp_path), "10.0.2.2")), expected
    )


def test_indexes_only_complete_valid_addresses(spark):
    line = "10.1.2.3:80 ..10.1.2.3. 10.1.2.3.4 999.1.2.3 01.2.3.4 v0.0.0.0x 1.2.3 5.6.7.8..9"
    mentions_df = raw_text.extract_address_mentions(
        make_df(spark, "line STRING", [(line,), (None,)])
    )
    assert values(mentions_df, "address", "mentions") == [
        ("0.0.0.0", 1),
        ("10.1.2.3", 2),
    ]


def test_sanitize_is_idempotent(spark, awkward_data):
    sanitized_df = raw_text.sanitize(read_table(spark, awkward_data, "log_lines"))
    assert sum(values(sanitized_df, "unsafe_count")) > 0
    assert (
        raw_text.sanitize(sanitized_df.selectExpr("safe_line AS line"))
        .filter("NOT safe_line <=> line")
        .isEmpty()
    )


def test_unusable_rule_settings_are_stored_with_the_reason(
    spark, awkward_data, tmp_path
):
    configured_rules(spark, awkward_data, str(tmp_path))
    assert values(
        Table(spark, f"{tmp_path}/unusable_settings").read(), "setting_id", "problem"
    ) == [
        (6, "window_too_short"),
        (7, "negative_threshold"),
        (8, "disabled"),
        (9, "unknown_rule"),
    ]


@pytest.mark.parametrize("batch_rows", [10_000, 6])
def test_compromise_propagates_along_long_login_chain_in_time_order(
    spark, tmp_path, batch_rows
):
    spark = spark.newSession()
    spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", batch_rows)

    def make_login(source_ip, host, seconds):
        return {
            "action": "accepted_login",
            "source_ip": source_ip,
            "hostname": host,
            "ts": at(seconds),
        }

    chained_logins = [make_login(f"ip{n}", f"host{n + 1}", n + 1) for n in range(25)]
    direct_logins = [make_login("bad", "host0", 0), make_login("bad", "host9", 99)]
    early_logins = [make_login("ip3", "same_time", 3), make_login("ip3", "before", 2)]
    data_dir = write_tables(
        tmp_path,
        security_events=make_event_rows(chained_logins, direct_logins, early_logins),
        host_inventory=[(f"host{n}", f"ip{n}", "ops") for n in range(25)],
        ip_reputation=[(1, "north", "bad", None, None, at(0), False)],
    )
    exposed_hosts = values(
        compromised_host_spread(spark, data_dir),
        "exposed_at",
        "hostname",
        "direct",
        "team",
    )
    assert exposed_hosts == [
        (at(n), f"host{n}", n == 0, "ops" if n < 25 else None) for n in range(26)
    ]


def test_compliance_evidence_counts_checks_and_exceptions(spark, tmp_path):
    events = make_event_rows(
        [
            {"action": "accepted_login", "user_name": name, "ts": at(0)}
            for name in ("ann", "Root", None)
        ],
        [
            {"action": "failed_login", "ts": at(seconds)}
            for seconds in [0] * 11 + [300] * 10
        ],
        [{"source_name": "stranger", "ts": at(days=-1)}],
    )
    alerts = [
        ("CRITICAL", at(0), None),
        ("CRITICAL", at(0), "true_positive"),
        ("INFO", at(days=-100), None),
    ]
    data_dir = write_tables(
        tmp_path,
        security_events=events + events[-2:],
        log_sources=[
            ("gate", 1, "ssh", "p", True),
            ("mute", 2, "ssh", "p", None),
            ("off", 3, "ssh", "p", False),
        ],
        alert_history=[
            (n, "scan", severity, ts, None, None, None, verdict)
            for n, (severity, ts, verdict) in enumerate(alerts)
        ],
        report_archive=[
            (1, at(days=-364), "csv", "p", 1),
            (2, at(days=-365), "csv", "p", 1),
        ],
    )
    report_df = compliance_reports(spark, data_dir)
    march = date(2024, 3, 1)
    assert values(
        report_df, "control", "subject", "period_start", "checked", "exceptions"
    ) == [
        ("alert_review", "CRITICAL", march, 2, 1),
        ("guessing_limited", "gate", march, 2, 1),
        ("log_coverage", "gate", march, 2, 1),
        ("log_coverage", "mute", march, 2, 2),
        ("login_attribution", "gate", march, 3, 1),
        ("retention", "alerts", date(2023, 12, 1), 1, 1),
        ("retention", "alerts", march, 2, 0),
        ("retention", "reports", date(2023, 3, 1), 2, 1),
        ("shared_accounts", "gate", march, 3, 1),
        ("source_inventory", "gate", march, 1, 0),
        ("source_inventory", "stranger", march, 1, 1),
    ]
    assert report_df.filter(
        "(status = 'met') != (exceptions = 0) OR requirement = ''"
    ).isEmpty()
