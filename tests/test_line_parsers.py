"""Tests for custom Python line parsers. All log lines, including the malformed ones, are synthetic."""

from __future__ import annotations

import json
import sys
from datetime import datetime

import pytest

from emberwatch.config import load_config
from emberwatch.expected import load_expected_sql
from emberwatch.plans.engine import run_on_files
from emberwatch.plans.ingestion import user_parser_run
from emberwatch.sources.formats import with_format
from emberwatch.sources.line_parsers import LineParser
from emberwatch.sources.parsing import parse_as
from emberwatch.sources.store import Table
from emberwatch.streaming.folders import start_log_folders
from tests.support import (
    assert_same_rows,
    at,
    make_df,
    collect_records,
    run_sql,
    values,
    write_tables,
)

FAILED_LOGIN_MESSAGE = "Failed password for root from 10.0.0.9 port 22 ssh2"


@pytest.mark.parametrize("data", ["sample_data", "awkward_data"])
def test_custom_parser_matches_built_in_format_for_non_repeated_messages(
    spark, request, data
):
    data_dir = request.getfixturevalue(data)
    repeat_line_ids = {
        row["line_id"]
        for row in run_sql(
            data_dir, "FROM log_lines WHERE line LIKE '%said % times: [%'"
        )
    }
    events_df = (
        user_parser_run(spark, data_dir)
        .filter("outcome = 'event'")
        .drop("event_no", "outcome")
    )
    expected = run_sql(
        data_dir,
        f"SELECT * EXCLUDE (log_type) FROM ({load_expected_sql('parse_ssh_auth')})",
    )
    assert_same_rows(
        [
            event
            for event in collect_records(events_df)
            if event["line_id"] not in repeat_line_ids
        ],
        expected,
    )


def test_expands_repeated_messages_and_quarantines_parser_errors(spark, tmp_path):
    expected_by_message = {
        f"said 3 times: [  {FAILED_LOGIN_MESSAGE}]\N{EM SPACE}": ("event", 3),
        f"said 9999 times: [ {FAILED_LOGIN_MESSAGE}]": ("event", 9999),
        FAILED_LOGIN_MESSAGE.replace("22", "9" * 5000): ("event", 1),
        f"said 03 times: [ {FAILED_LOGIN_MESSAGE}]": ("no_match", 0),
        f"said 10000 times: [ {FAILED_LOGIN_MESSAGE}]": ("no_match", 0),
        f"said 2 times: [ {FAILED_LOGIN_MESSAGE}] and more": ("no_match", 0),
        f"said 2 times: [ said 2 times: [ {FAILED_LOGIN_MESSAGE}]]": ("no_match", 0),
    }
    lines = [
        f"Jan  9 08:15:02 edge sshd[81]: {message}" for message in expected_by_message
    ]
    lines += [
        f"Feb 29 08:15:02 edge sshd[81]: said 2 times: [ {FAILED_LOGIN_MESSAGE}]",
        None,
        " ",
        " # a comment",
    ]
    tables = {"log_lines": [(n, "gate", at(0), line) for n, line in enumerate(lines)]}
    data_dir = write_tables(
        tmp_path / "data", log_sources=[("gate", 1, "SSH", None, False)], **tables
    )

    result_df = user_parser_run(spark, data_dir, str(tmp_path))
    outcomes = values(
        result_df.groupBy("line_id", "outcome").max("event_no").toDF("n", "o", "last"),
        "n",
        "o",
        "last",
    )
    assert [row[1:] for row in outcomes] == [
        *expected_by_message.values(),
        ("parser_error", 0),
    ]
    assert (
        result_df.select("line_id", "event_no").distinct().count()
        == result_df.count()
        == 3 + 9999 + 6
    )
    (error_row,) = (
        Table(spark, f"{tmp_path}/quarantine")
        .read()
        .filter("error IS NOT NULL")
        .collect()
    )
    assert error_row.line == lines[7] and error_row.error.startswith("ValueError: day")


def test_exception_or_schema_mismatch_rejects_only_the_offending_line(spark):
    def parse(line: str):
        yield {"zone": "first"}
        yield sys.exit("giving up") if line == "exit" else json.loads(line)

    lines = [
        '{"port": 1}',
        "exit",
        "{",
        '{"port": "x"}',
        '{"port": 9999999999}',
        '{"prot": 1}',
        "[1]",
        '{"port": 2}',
    ]
    formats = with_format("json", LineParser("json", parse, {"zone": "STRING"}))
    parsed_df = parse_as(
        make_df(spark, "n INT, line STRING", enumerate(lines)).coalesce(1),
        "json",
        formats,
    )
    assert values(parsed_df, "n", "event_no", "reason", "zone", "port") == [
        *[(0, 1, None, "first", None), (0, 2, None, None, 1)],
        *((n, 0, "parser_error", None, None) for n in range(1, 7)),
        *[(7, 1, None, "first", None), (7, 2, None, None, 2)],
    ]


def test_custom_parser_runs_alongside_built_in_formats_in_batch_and_streaming(
    spark, tmp_path
):
    def parse(line: str) -> list[dict]:
        return [
            {
                "ts": datetime(2024, 1, 9),
                "source_ip": "10.0.0.7",
                "action": "failed_login",
            }
        ] * int(line)

    (tmp_path / "tally").write_text("12\nmany\n")
    (tmp_path / "ssh").write_text(
        f"Jan  9 08:15:02 edge sshd[81]: {FAILED_LOGIN_MESSAGE}\nnoise\n"
    )
    sources = {
        name: {"type": name, "path": f"{tmp_path}/{name}"} for name in ("ssh", "tally")
    }
    settings = {
        "log_sources": sources,
        "detection": dict.fromkeys(["ml", "statistical"], {"enabled": False}),
    }
    config = load_config(
        settings, formats=with_format("tally", LineParser("tally", parse))
    )

    batch_run = run_on_files(spark, config, f"{tmp_path}/run")
    counts = values(
        batch_run.metrics,
        "source_name",
        "lines_received",
        "events_parsed",
        "alerts_kept",
    )
    assert counts == [("ssh", 2, 1, 0), ("tally", 2, 12, 1)]
    assert start_log_folders(spark, config, f"{tmp_path}/live").finish().count() == 13
    assert values(
        spark.read.parquet(f"{tmp_path}/live/batch_counts"),
        "lines",
        "events",
        "rejects",
    ) == [(4, 13, 2)]
