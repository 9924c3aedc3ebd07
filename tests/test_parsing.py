"""Tests for parsing log lines and files against known results. All inputs, including malformed ones, are synthetic."""

from __future__ import annotations

import bz2
import gzip
import re
from datetime import datetime
from random import Random

import pytest

from emberwatch.config import load_config
from emberwatch.expected import load_expected_sql
from emberwatch.functions.text import decode_utf8, quote
from emberwatch.plans.ingestion import (
    ingest_log_files,
    normalize_log_lines,
    scan_log_files,
)
from emberwatch.sources.clocks import utc_time_strategy, local_time_strategy
from emberwatch.sources.firewall import FIREWALL
from emberwatch.sources.formats import (
    BUILT_IN_FORMATS,
    LogFormat,
    make_regex_extractor,
    get_format,
    with_format,
)
from emberwatch.sources.log_files import inspect_files, read_log_lines
from emberwatch.sources.parsing import parse_as, parse_lines
from emberwatch.sources.store import Table
from tests.support import (
    Record,
    assert_same_rows,
    make_df,
    collect_records,
    run_sql,
    read_stored_rows,
    values,
    write_tables,
)

WEB_LINE_TEMPLATE = '10.1.2.3 - {user} [{time}] "{request}" {status} {size}'
SSH = "{time} edge sshd[81]: {what} from 10.1.2.3 port {port} ssh2"


def web(
    user="-",
    time="09/Jan/2024:08:15:02 +0100",
    request="GET /basket HTTP/1.1",
    status="200",
    size="512",
):
    return WEB_LINE_TEMPLATE.format(
        user=user, time=time, request=request, status=status, size=size
    )


def ssh(time="Jan  9 08:15:02", what="Failed password for ann", port="40120"):
    return SSH.format(time=time, what=what, port=port)


EVENT_TIME = datetime(2024, 1, 9, 8, 15, 2)
PARSE_CASES = {
    "apache": [
        (
            web(),
            dict(
                log_type="apache_access",
                source_ip="10.1.2.3",
                user_name=None,
                ts=EVENT_TIME,
                action=None,
            ),
        ),
        (web(), dict(method="GET", path="/basket", status=200, bytes_sent=512)),
        (
            web(user="žofie") + ' "http://shop.test/" "Agent/1"',
            dict(user_name="žofie", bytes_sent=512),
        ),
        (web(request="", size="-"), dict(method="UNKNOWN", path="/", bytes_sent=0)),
        (web(request=" POST\xa0"), dict(method="POST", path="/")),
        (
            web(status="9" * 10, size="9" * 19),
            dict(reason=None, status=None, bytes_sent=None),
        ),
        (web(time=" 9/jAN/2024:8:15:2"), dict(ts=EVENT_TIME)),
        (web(time="10/Mar/2024:02:30:00"), dict(ts=datetime(2024, 3, 10, 2, 30))),
        (
            web(time="30/Feb/2024:08:15:02"),
            dict(reason="bad_timestamp", source_ip=None),
        ),
        (web(time="09/Foo/2024:08:15:02"), dict(reason="bad_timestamp")),
        (web(time="09/Jan/2024:08:15:60"), dict(reason="bad_timestamp")),
        (web(time="09/Jan/0000:08:15:02"), dict(reason="bad_timestamp")),
        (web(time="09/Jan/2024:08:15:02+0100"), dict(reason="bad_timestamp")),
        (web(time=" "), dict(reason="bad_timestamp")),
        ("x" + web(), dict(reason="no_match")),
        ("\t # " + web(), dict(reason="comment")),
        ("\xa0\t\x1c", dict(reason="blank")),
        (None, dict(reason="blank")),
    ],
    "ssh": [
        (
            ssh(),
            dict(
                log_type="ssh_auth",
                ts=EVENT_TIME.replace(year=1900),
                hostname="edge",
                port=40120,
            ),
        ),
        (ssh(), dict(user_name="ann", action="failed_login", auth_type=None)),
        (ssh(what="Failed password for invalid user bob"), dict(user_name="bob")),
        (
            ssh(what="Accepted publickey for ann"),
            dict(action="accepted_login", auth_type="publickey"),
        ),
        (
            ssh(what="Failed password for x from 6.6.6.6 port 1"),
            dict(source_ip="6.6.6.6", port=1),
        ),
        (ssh(what="Failed password for user ann"), dict(reason="no_match")),
        (ssh(what="failed password for ann"), dict(reason="no_match")),
        (ssh(port="9" * 10), dict(reason=None, port=None)),
        (ssh(time="Feb 29 08:15:02"), dict(reason="bad_timestamp")),
        (ssh(time="January 9 08:15:02"), dict(reason="bad_timestamp")),
        (ssh(time="Jan 9 08:15"), dict(reason="bad_timestamp")),
    ],
    "windows": [
        (
            '2024-01-09 08:15:02,4625,"No, refused",10.1.2.3,ann',
            dict(ts=EVENT_TIME, description="No, refused"),
        ),
        (
            '2024-1-9 8:15:2,04624,"In",10.1.2.3,ann,"x" y',
            dict(action="successful_login", user_name='ann,"x"'),
        ),
        (
            '2024-01-09 08:15:02,1102,"Cleared",10.1.2.3,ann',
            dict(event_code=1102, action="unknown"),
        ),
        (
            '2024-01-09 08:15:02,99999999999,"Huge",10.1.2.3,ann',
            dict(event_code=None, action="unknown"),
        ),
        ("2024-01-09 08:15:02,4625,Unquoted,10.1.2.3,ann", dict(reason="no_match")),
        ('2024-13-09 08:15:02,4625,"No",10.1.2.3,ann', dict(reason="bad_timestamp")),
    ],
    "firewall": [
        (
            "2024-01-09T08:15:02 dpt=22 src=a src=b dst=c=d",
            dict(ts=EVENT_TIME, source_ip="b", target_ip="c=d", port=22),
        ),
        (
            "2024-01-09T08:15:02 src=a action= dpt=-1 Proto=x",
            dict(action=None, port=None, protocol=None),
        ),
        ("2024-01-09T08:15:02 src=a src=", dict(reason="no_match")),
        ("2024-01-09T8:15:02 src=a", dict(reason="bad_timestamp")),
    ],
}


@pytest.mark.parametrize("log_type", PARSE_CASES)
def test_parses_lines_into_expected_fields(spark, log_type):
    cases = PARSE_CASES[log_type]
    lines_df = make_df(
        spark, "n INT, line STRING", [(n, line) for n, (line, _) in enumerate(cases)]
    )
    parsed_rows = collect_records(
        parse_as(lines_df, log_type.upper(), with_format("firewall", FIREWALL)).orderBy(
            "n"
        )
    )
    for row, (line, expected) in zip(parsed_rows, cases, strict=True):
        assert {name: row[name] for name in expected} == expected, line


def test_utc_strategy_infers_year_from_arrival_time_and_applies_offset(spark):
    cases = [
        (
            "gate",
            ssh(time="Dec 31 23:59:59"),
            datetime(2024, 1, 1),
            datetime(2023, 12, 31, 23, 59, 59),
        ),
        (
            "gate",
            ssh(time="Jan  1 00:00:01"),
            datetime(2023, 12, 31),
            datetime(2024, 1, 1, 0, 0, 1),
        ),
        (
            "gate",
            ssh(time="Jan  1 00:00:00"),
            datetime(2024, 7, 2),
            datetime(2024, 1, 1),
        ),
        (
            "gate",
            ssh(time="Feb 29 08:00:00"),
            datetime(2025, 3, 1),
            datetime(2024, 2, 29, 8),
        ),
        ("gate", ssh(time="Feb 29 08:00:00"), datetime(2026, 3, 1), None),
        (
            "web",
            web(time="01/Jan/2024:00:10:00 +0130"),
            EVENT_TIME,
            datetime(2023, 12, 31, 22, 40),
        ),
        (
            "web",
            web(time="01/Jan/2024:00:10:00 -0045"),
            EVENT_TIME,
            datetime(2024, 1, 1, 0, 55),
        ),
        (
            "web",
            web(time="01/Jan/2024:00:10:00 CET"),
            EVENT_TIME,
            datetime(2024, 1, 1, 0, 10),
        ),
    ]
    lines_df = make_df(
        spark,
        "log_lines",
        [(n, case[0], case[2], case[1]) for n, case in enumerate(cases)],
    )
    sources_df = make_df(
        spark,
        "log_sources",
        [("gate", 1, "ssh", "p", True), ("web", 2, "apache", "p", True)],
    )
    timestamps = values(
        parse_lines(lines_df, sources_df, clock=utc_time_strategy()), "line_id", "ts"
    )
    assert timestamps == [(n, case[3]) for n, case in enumerate(cases)]


def test_default_year_is_configurable(spark):
    lines_df = make_df(spark, "line STRING", [(ssh(time="Feb 29 08:00:00"),)])
    assert values(parse_as(lines_df, "ssh", clock=local_time_strategy(2024)), "ts") == [
        datetime(2024, 2, 29, 8)
    ]


def test_unquoted_windows_descriptions_can_be_allowed(spark):
    descriptions = ("Bad name, or password", '"Bad name, or password"')
    lines_df = make_df(
        spark,
        "line STRING",
        [(f"2024-01-09 08:15:02,4625,{text},10.1.2.3,ann",) for text in descriptions],
    )
    parsed_df = parse_as(
        lines_df, "windows", load_config({"parsing": {"allow_unquoted": True}}).formats
    )
    assert (
        values(parsed_df, "description", "user_name")
        == [("Bad name, or password", "ann")] * 2
    )


def test_custom_format_is_parsed_alongside_built_in_formats(spark):
    vpn_format = LogFormat(
        log_type="vpn_session",
        fields=("time", "ip", "minutes"),
        cut=make_regex_extractor(
            r"(?<time>\S+) vpn (?<ip>\S+) (?<minutes>[0-9]+)", separator=" "
        ),
        time_layout=r"(?<day>\d\d)\.(?<month>\d\d)\.(?<year>\d{4})-(?<clock>\d\d:\d\d:\d\d)",
        columns={"action": "'accepted_login'", "minutes": "try_cast({minutes} AS INT)"},
    )
    lines_df = make_df(
        spark,
        "source_name STRING, line STRING",
        [("a", "09.01.2024-08:15:02 vpn ::1 7"), ("b", web())],
    )
    sources_df = make_df(
        spark,
        "log_sources",
        [("a", 1, "VPN", "p", True), ("b", 2, "apache", "p", True)],
    )
    parsed_df = parse_lines(lines_df, sources_df, with_format("vpn", vpn_format))
    events = values(parsed_df, "log_type", "ts", "minutes")
    assert events == [
        ("apache_access", EVENT_TIME, None),
        ("vpn_session", EVENT_TIME, 7),
    ]
    assert "vpn" not in BUILT_IN_FORMATS


def test_rejects_unknown_and_duplicate_log_types():
    with pytest.raises(ValueError, match="Unknown log type"):
        get_format("syslog")
    with pytest.raises(ValueError, match="already registered"):
        with_format("SSH", FIREWALL)


def test_decode_utf8_drops_invalid_bytes_like_python(spark):
    rng = Random(1)
    fragments = [
        bytes([n])
        for n in b"~01a\x00\x80\x9f\xa0\xbd\xbf\xc0\xc2\xe0\xed\xef\xf0\xf4\xf5\x90\xff"
    ]
    fragments += [b"\xef\xbf\xbd", "😀".encode()]
    samples = [
        b"".join(rng.choices(fragments, k=rng.randrange(9))) for _ in range(20_000)
    ]
    decoded = values(
        make_df(spark, "n INT, content BINARY", enumerate(samples)),
        "n",
        decode_utf8("content"),
    )
    assert [text for _, text in decoded] == [
        sample.decode(errors="ignore") for sample in samples
    ]


def test_quote_round_trips_special_characters(spark):
    texts = [
        "it's",
        "back\\slash\\",
        "${env:HOME}",
        "\\%\\_",
        "line\nbreak\x00",
        "😀 --",
        "\\" + "u0041",
    ]
    assert list(spark.range(1).selectExpr(*map(quote, texts)).first()) == texts


def test_reads_mixed_line_endings_and_gzip_files(spark, tmp_path):
    (tmp_path / "plain.log").write_bytes(b"a\r\nb\xff\rc\nd")
    (tmp_path / "rotated.1.gz").write_bytes(gzip.compress(b"e\n"))
    lines_df = read_log_lines(
        inspect_files(
            spark, {"one": f"{tmp_path}/plain.log", "two": f"{tmp_path}/*.gz"}
        )
    )
    assert values(lines_df, "source_name", "line") == [
        *(("one", line) for line in "abcd"),
        ("two", "e"),
    ]


def test_skips_corrupt_files_and_reads_files_with_special_names_or_bom(spark, tmp_path):
    # Simulate truncated and corrupt archives.
    compressed = gzip.compress(b"".join(b"lost %d\n" % n for n in range(50_000)))
    files = {
        "cut.gz": compressed[: len(compressed) // 2],
        "garbled.gz": compressed[:-6] + b"??????",
        "plain text.gz": b"not packed\n",
        "cut.bz2": bz2.compress(b"lost\n")[:-5],
        "50% [a,b] {c}.log": b"a\n",
        "marked.log": b"\xef\xbb\xbfb\nc",
        "marked.bz2": bz2.compress(b"\xef\xbb\xbfd\n"),
        "empty.log": b"",
    }
    for name, content in files.items():
        (tmp_path / name).write_bytes(content)
    inspected_df = inspect_files(spark, {"one": str(tmp_path)})
    assert (
        inspected_df.count() == 8
        and inspected_df.filter("error IS NOT NULL").count() == 4
    )
    assert values(read_log_lines(inspected_df), "line") == [
        "a",
        "c",
        "\N{BOM}b",
        "\N{BOM}d",
    ]


def reference_lines(data_dir: str) -> list[Record]:
    return [
        {
            "file_id": file["file_id"],
            "line_no": line_no,
            "source_name": file["source_name"],
            "line": line.strip(),
        }
        for file in read_stored_rows(data_dir, "log_files")
        for line_no, line in enumerate(
            re.split("\r\n|\r|\n", (file["content"] or b"").decode(errors="ignore")), 1
        )
        if line.strip()[:1] not in ("", "#")
    ]


@pytest.mark.parametrize("data", ["sample_data", "awkward_data"])
def test_splits_files_into_numbered_lines(spark, request, data):
    data_dir = request.getfixturevalue(data)
    assert_same_rows(
        collect_records(scan_log_files(spark, data_dir)), reference_lines(data_dir)
    )


@pytest.mark.parametrize("data", ["sample_data", "awkward_data"])
def test_file_ingestion_matches_line_parsing_and_is_idempotent(
    spark, request, data, tmp_path
):
    data_dir = request.getfixturevalue(data)
    output_dir = f"{tmp_path}/out put"
    lines = reference_lines(data_dir)
    line_rows = [{"line_id": n, **line} for n, line in enumerate(lines)]
    tables_dir = write_tables(
        tmp_path / "lines",
        log_lines=line_rows,
        log_sources=read_stored_rows(data_dir, "log_sources"),
    )
    expected = []
    for event in run_sql(tables_dir, load_expected_sql("normalize_log_lines")):
        line = lines[event.pop("line_id")]
        expected.append(
            {"file_id": line["file_id"], "line_no": line["line_no"], **event}
        )

    ingest_log_files(spark, data_dir, output_dir)
    assert_same_rows(
        collect_records(ingest_log_files(spark, data_dir, output_dir)), expected
    )
    assert spark.read.parquet(f"{output_dir}/quarantine").count() == len(lines) - len(
        expected
    )

    files = read_stored_rows(data_dir, "log_files")
    file_status_df = Table(spark, f"{output_dir}/file_notes").read()
    assert file_status_df.count() == len(files)
    assert values(file_status_df.filter("status = 'loaded'"), "file_id") == sorted(
        {event["file_id"] for event in expected}
    )
    missing_file_ids = sorted(
        file["file_id"] for file in files if file["content"] is None
    )
    assert (
        values(file_status_df.filter("status = 'missing'"), "file_id")
        == missing_file_ids
    )


def test_partitions_events_by_date_and_records_skipped_sources(
    spark, awkward_data, tmp_path
):
    normalize_log_lines(spark, awkward_data, str(tmp_path))
    assert list(tmp_path.glob("events/_versions/*/event_date=2024-03-10/*.parquet"))
    skipped = values(
        Table(spark, f"{tmp_path}/skipped_sources").read(), "source_name", "problem"
    )
    assert dict(skipped) == dict(
        wall="unknown_type", off="disabled", nowhere="incomplete", untyped="incomplete"
    )
