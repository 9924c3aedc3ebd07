"""Tests for replaying quarantined lines with more lenient formats. All log lines are synthetic."""

from __future__ import annotations

from emberwatch.expected import load_expected_sql
from emberwatch.plans.replay import LineStore, quarantine_replay
from emberwatch.sources.formats import LeniencyOptions
from tests.support import (
    assert_same_rows,
    at,
    collect_records,
    run_sql,
    stop_before_writing,
    values,
    write_tables,
)

LINES = [
    (
        "ssh",
        "Jan  9 08:15:02 edge sshd[81]: Failed password for root from 10.0.0.9 port 22 ssh2",
    ),
    (
        "ssh",
        "Jan  9 08:15:02 edge sshd[81]: Failed password for user root from 2001:DB8::1 port 22 ssh2",
    ),
    (
        "ssh",
        "Feb 30 08:15:02 edge sshd[81]: Failed password for user root from 10.0.0.9 port 22 ssh2",
    ),
    (
        "apache",
        '::ffff:10.0.0.9 - - [09/Jan/2024:08:15:02 +0100] "GET / HTTP/1.1" 200 1',
    ),
    ("windows", "2024-01-09 08:15:02,4625,Refused,10.0.0.9,admin"),
    ("windows", '2024-01-09 08:15:02,4625,"Refused,10.0.0.9,admin'),
    ("windows", "2024-01-09 08:15:02,4625,Refused, sorry,10.0.0.9,admin"),
    ("windows", "# a comment"),
]


def test_interrupted_replay_resumes_and_is_idempotent(spark, tmp_path):
    sources = [
        (name, n, name, "/log", True)
        for n, name in enumerate(("ssh", "apache", "windows"))
    ]
    lines = [(n, source, at(0), line) for n, (source, line) in enumerate(LINES)]
    data_dir = write_tables(tmp_path / "data", log_lines=lines, log_sources=sources)
    output_dir = f"{tmp_path}/out"

    unquoted_replay_df = quarantine_replay(
        spark,
        data_dir,
        output_dir,
        LeniencyOptions(allow_unquoted=True, commas_in_unquoted=False),
    )
    assert values(unquoted_replay_df.filter("outcome = 'recovered'"), "line_id") == [4]
    with stop_before_writing("quarantine"):
        quarantine_replay(spark, data_dir, output_dir)

    store, states = LineStore(spark, output_dir), []
    for _ in range(2):
        assert values(
            quarantine_replay(spark, data_dir, output_dir),
            "line_id",
            "old_reason",
            "outcome",
            "source_ip",
        ) == [
            (1, "no_match", "recovered", "2001:DB8::1"),
            (2, "no_match", "bad_timestamp", None),
            (3, "no_match", "recovered", "::ffff:10.0.0.9"),
            (4, "no_match", "recovered", "10.0.0.9"),
            (5, "no_match", "no_match", None),
            (6, "no_match", "no_match", None),
            (7, "comment", "comment", None),
        ]
        states.append((store.events.entry(), store.quarantine.entry()))
    assert states[0] == states[1]
    assert values(store.events.read(), "line_id") == [0, 1, 3, 4]


def test_replay_returns_one_outcome_per_quarantined_line(spark, sample_data):
    outcomes_df = quarantine_replay(spark, sample_data)
    quarantine_sql = f"SELECT line_id, reason AS old_reason FROM ({load_expected_sql('parse_quarantine')})"
    assert_same_rows(
        collect_records(outcomes_df.select("line_id", "old_reason")),
        run_sql(sample_data, quarantine_sql),
    )
    assert not outcomes_df.filter("outcome = 'recovered'").isEmpty()
