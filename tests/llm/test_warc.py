"""Tests for WARC archives, using exact round trips and a standard gzip reader. Pages and corruption are synthetic."""

from __future__ import annotations

import gzip
import hashlib
import tracemalloc
from pathlib import Path
from random import Random

import duckdb
import pytest

from emberwatch.llm.jobs import WARC_ROUND_TRIP_SQL, warc_round_trip
from emberwatch.llm.warc import list_archives, read_archives, write_archives
from emberwatch.llm.warc_records import (
    CorruptArchiveError,
    encode_record,
    labelled_digest,
    read_records,
)
from tests.llm.support import to_sorted_tuples
from tests.support import make_arrow_table, make_df, values

PAGES_SCHEMA = "page_id BIGINT, url STRING, html STRING"
EDGE_CASE_PAGES = [
    (1, "http://a.test/", "<p>same</p>"),
    (7, "http://b.test/é ?\r\nWARC-Type: forged", "<p>same</p>"),
    (None, None, "<p>same</p>"),
    (2, "", None),
    (3, "http://c.test/", ""),
    (
        4,
        "http://d.test/",
        "\r\n\r\nWARC/1.1\r\nContent-Length: 0\r\n\r\n\x1f\x8b\x00 😀",
    ),
    (5, "http://e.test/", "twice"),
    (5, "http://e.test/", "twice"),
    (None, "http://f.test/", "alone"),
    (-(2**63), "http://g.test/", Random(1).randbytes(2_000_000).hex()),
]
RESULT_COLUMNS = (
    "page_id",
    "payload_bytes",
    "payload_digest",
    "record_type",
    "refers_to",
)


def run_reference_sql(pages) -> list[tuple]:
    with duckdb.connect() as connection:
        connection.register("pages", pages)
        return to_sorted_tuples(connection.sql(WARC_ROUND_TRIP_SQL).fetchall())


@pytest.mark.parametrize("session", ["spark", "spark_without_broadcasts"])
def test_edge_case_pages_round_trip_losslessly(request, session, tmp_path):
    pages_df = make_df(
        request.getfixturevalue(session), PAGES_SCHEMA, EDGE_CASE_PAGES
    ).selectExpr("*", "1 AS payload", "2 AS original")
    records_df = read_archives(write_archives(pages_df, f"{tmp_path}/100% odd"))
    assert to_sorted_tuples(records_df.select(*RESULT_COLUMNS)) == run_reference_sql(
        make_arrow_table(PAGES_SCHEMA, EDGE_CASE_PAGES)
    )

    rows = records_df.collect()
    payloads_by_digest = {
        row.payload_digest: row.payload for row in rows if row.record_type == "response"
    }
    restored_pages = [
        (row.page_id, payloads_by_digest[row.payload_digest].decode()) for row in rows
    ]
    assert to_sorted_tuples(restored_pages) == to_sorted_tuples(
        (page_id, html or "") for page_id, _, html in EDGE_CASE_PAGES
    )
    assert "http://b.test/é%20?%0D%0AWARC-Type:%20forged" in {row.url for row in rows}


def test_round_trip_job_matches_reference_sql(spark, sample_data):
    pages = spark.read.parquet(f"{sample_data}/pages.parquet").toArrow()
    assert to_sorted_tuples(warc_round_trip(spark, sample_data)) == run_reference_sql(
        pages
    )


def test_record_offsets_point_to_gzip_members_and_archives_roll_over_at_size_limit(
    spark, tmp_path
):
    pages_df = make_df(
        spark,
        PAGES_SCHEMA,
        [(n, "http://a.test/", "tiny" if n % 2 else "long enough") for n in range(30)],
    )
    archives_df = write_archives(
        pages_df.coalesce(1), str(tmp_path), min_revisit_bytes=5, archive_bytes=2000
    )
    assert archives_df.count() > 3 and sum(values(archives_df, "n_records")) == 30
    records_df = read_archives(list_archives(spark, str(tmp_path)))
    assert values(records_df.filter("record_type = 'revisit'"), "page_id") == list(
        range(0, 28, 2)
    )
    for path, offset, page_id in values(records_df, "path", "offset", "page_id"):
        header = gzip.decompress(
            Path(path.removeprefix("file:")).read_bytes()[offset:]
        ).partition(b"\r\n\r\n")[0]
        assert (
            header.startswith(b"WARC/1.1\r\n")
            and b"\r\nPage-ID: %d\r\n" % page_id in header
        )


@pytest.mark.parametrize("chunk_bytes", [1, 7, 10**6])
def test_parsed_records_are_independent_of_chunk_boundaries(chunk_bytes):
    blocks = [b"", b"\r\n\r\n", b"a" * 300_000, Random(2).randbytes(3000)]
    archive = b"".join(
        encode_record({"WARC-Type": "resource"}, block, 6) for block in blocks
    )
    chunks = (
        archive[start : start + chunk_bytes]
        for start in range(0, len(archive), chunk_bytes)
    )
    assert [record.block for record in read_records(chunks)] == blocks


def test_peak_memory_is_bounded_by_record_size():
    gzip_member = encode_record({}, b"a" * 1_000_000, 6)
    tracemalloc.start()
    assert (
        sum(len(record.block) for record in read_records([gzip_member * 100]))
        == 100_000_000
    )
    _, peak_bytes = tracemalloc.get_traced_memory()
    tracemalloc.stop()
    assert peak_bytes < 8_000_000


def test_reads_records_from_third_party_writers():
    digest = hashlib.sha256(b"hi").hexdigest().encode()
    header = (
        b"WARC/1.0\r\ncontent-length:2\r\nNote: a\r\n b\r\nWARC-Block-Digest: SHA-256:"
        + digest
    )
    (record,) = read_records([gzip.compress(header + b"\r\n\r\nhi\r\n\r\n")])
    assert (record.payload, record.headers["note"]) == (b"hi", "a b")


VALID_RECORD = encode_record(
    {"WARC-Payload-Digest": labelled_digest(b"hello")}, b"hello", 6
)


@pytest.mark.parametrize(
    "damaged",
    [
        VALID_RECORD[:-3],
        VALID_RECORD[:-8] + bytes(8),
        b"no gzip at all",
        gzip.compress(b"HTTP/1.1 200 OK\r\n\r\n"),
        gzip.compress(gzip.decompress(VALID_RECORD) * 2),
        gzip.compress(gzip.decompress(VALID_RECORD).replace(b"hello", b"jello")),
        gzip.compress(
            gzip.decompress(VALID_RECORD).replace(b"Length: 5", b"Length: 4")
        ),
        gzip.compress(
            gzip.decompress(VALID_RECORD).replace(b"Length: 5", b"Length: 6")
        ),
        encode_record({"WARC-Payload-Digest": labelled_digest(b"other")}, b"hello", 6),
    ],
    ids=[
        "cut",
        "checksum",
        "plain",
        "other_format",
        "two_in_one",
        "altered",
        "too_short",
        "too_long",
        "payload",
    ],
)
def test_corrupt_record_raises_with_byte_offset(damaged):
    with pytest.raises(CorruptArchiveError, match=f"byte {len(VALID_RECORD)}"):
        list(read_records([VALID_RECORD, damaged]))


def test_corrupt_archive_raises_in_strict_mode_and_is_reported_otherwise(
    spark, tmp_path
):
    (tmp_path / "cut.warc.gz").write_bytes(VALID_RECORD + VALID_RECORD[:-3])
    archives_df = list_archives(spark, str(tmp_path))
    records_df = read_archives(archives_df, strict=False)
    assert values(records_df, "payload_bytes", "problem IS NULL") == [
        (None, False),
        (5, True),
    ]
    with pytest.raises(Exception, match="cut.warc.gz"):
        read_archives(archives_df).collect()
