"""Read and write web pages as WARC archives. Tasks stream the files, so no archive has to fit in memory."""

from __future__ import annotations

import re
import uuid
from collections.abc import Iterable, Iterator
from functools import partial
from itertools import chain, count
from urllib.parse import quote

import pyarrow as pa
from pyarrow.fs import FileSystem
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from emberwatch.llm.warc_records import (
    CorruptArchiveError,
    WarcRecord,
    encode_record,
    labelled_digest,
    read_records,
)
from emberwatch.operators.joins import LookupTable
from emberwatch.sources.filesystem import get_fs_and_path
from emberwatch.workspace import stage

ARCHIVES_SCHEMA = "path STRING, n_records BIGINT, n_bytes BIGINT"
RECORDS_SCHEMA = """path STRING, offset BIGINT, record_id STRING, record_type STRING, url STRING, page_id BIGINT,
    refers_to BIGINT, payload_digest STRING, payload_bytes BIGINT, payload BINARY, problem STRING"""

HTTP_HEADER_TEMPLATE = "HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {}\r\n\r\n"
REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
NO_URL = "about:blank"

READ_BYTES = 2**14
BATCH_BYTES = 8 * 2**20
BYTES_PER_READ_TASK = 128 * 2**20


def write_archives(
    pages_df: DataFrame,
    output_dir: str,
    captured_at: str = "1970-01-01T00:00:00Z",
    min_revisit_bytes: int = 0,
    archive_bytes: int = 2**30,
    compression_level: int = 3,
) -> DataFrame:
    """Write one record per page (``page_id``, ``url``, ``html``) to a new subdirectory of ``output_dir``.

    Returns a manifest of the archives (``path``, ``n_records``, ``n_bytes``), which is empty for empty input. It is
    stored alongside them as ``_manifest`` and is the source of truth: it excludes orphaned files from failed or
    duplicate task attempts.

    Payloads of at least ``min_revisit_bytes`` are deduplicated: the page with the largest id is written as a response
    record and the rest as revisit records. Rows tied for that id are all responses, and null ids sort lowest. Null HTML
    becomes an empty payload and a null URL ``about:blank``. Spaces and control characters in URLs are percent-encoded.
    """
    spark = pages_df.sparkSession
    filesystem, fs_path = get_fs_and_path(
        spark, f"{output_dir}/crawl-{uuid.uuid4().hex}"
    )
    filesystem.mkdirs(fs_path)
    crawl_dir = filesystem.makeQualified(fs_path).toString()

    def write_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        task = TaskContext.get()
        rows = (row for batch in batches for row in batch.to_pylist())
        members = (
            encode_record(*_page_to_record(row, captured_at), compression_level)
            for row in rows
        )
        for file_index, first_member in zip(count(), members):
            path = f"{crawl_dir}/{task.partitionId():05}-{task.taskAttemptId()}-{file_index:05}.warc.gz"
            yield pa.RecordBatch.from_pylist(
                [_write_archive(path, chain([first_member], members), archive_bytes)]
            )

    _with_original_id(pages_df, min_revisit_bytes).mapInArrow(
        write_partition, ARCHIVES_SCHEMA
    ).write.parquet(f"{crawl_dir}/_manifest")
    return spark.read.schema(ARCHIVES_SCHEMA).parquet(f"{crawl_dir}/_manifest")


def list_archives(spark: SparkSession, input_dir: str) -> DataFrame:
    """List the ``.warc.gz`` files (``path``, ``n_bytes``) under a directory that has no manifest."""
    files_df = spark.read.format("binaryFile").load(
        input_dir, pathGlobFilter="*.warc.gz", recursiveFileLookup=True
    )
    return files_df.selectExpr("path", "length AS n_bytes")


def read_archives(
    archives_df: DataFrame, payloads: bool = True, strict: bool = True
) -> DataFrame:
    """Read and verify all records in the given archives (``path``, ``n_bytes``), returning ``RECORDS_SCHEMA`` rows.

    ``payload_digest`` and ``payload_bytes`` describe the full payload, even for revisit records. ``payload`` is null
    for revisit records, and for all records if ``payloads`` is False. A corrupt archive fails the job if ``strict``;
    otherwise the records before the corruption are returned, plus one row with the error message in ``problem``.
    """
    schema = StructType.fromDDL(RECORDS_SCHEMA)
    arrow_schema = to_arrow_schema(schema)

    def read_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows, buffered_bytes = [], 0
        for path in (path for batch in batches for path in batch["path"].to_pylist()):
            for row in _read_archive_rows(path, payloads, strict):
                rows.append(row)
                buffered_bytes += 1024 + len(row.get("payload") or b"")
                if buffered_bytes >= BATCH_BYTES:
                    yield pa.RecordBatch.from_pylist(rows, arrow_schema)
                    rows, buffered_bytes = [], 0
        yield pa.RecordBatch.from_pylist(rows, arrow_schema)

    n_files, n_bytes = archives_df.selectExpr(
        "count(*)", "coalesce(sum(n_bytes), 0)"
    ).first()
    target_partitions = max(
        archives_df.sparkSession.sparkContext.defaultParallelism,
        n_bytes // BYTES_PER_READ_TASK,
    )
    return (
        archives_df.select("path")
        .repartitionByRange(max(min(target_partitions, n_files), 1), "path")
        .mapInArrow(read_partition, schema)
    )


def _with_original_id(pages_df: DataFrame, min_revisit_bytes: int) -> DataFrame:
    """Normalize pages and add ``original``, the largest page id in each group of duplicate payloads."""
    payloads_df = pages_df.selectExpr(
        "bigint(page_id) AS page_id",
        f"make_valid_utf8(coalesce(string(url), '{NO_URL}')) AS url",
        "binary(coalesce(string(html), '')) AS payload",
    ).withColumn("content", expr("unhex(sha2(payload, 256))"))
    duplicates_df = (
        payloads_df.where(f"length(payload) >= {min_revisit_bytes}")
        .groupBy("content")
        .agg(expr("max(page_id) AS original"), expr("count(*) AS copies"))
        .where("copies > 1")
    )
    originals_lookup = LookupTable(stage(duplicates_df.select("content", "original")))
    return originals_lookup.join_to(
        payloads_df, ["content"], "left", spread_by=["page_id", "url"]
    ).drop("content")


def _page_to_record(page: dict, captured_at: str) -> tuple[dict, bytes]:
    payload = page["payload"]
    digest = labelled_digest(page["payload"])
    is_revisit = page["original"] not in (None, page["page_id"])
    headers = {
        "WARC-Type": "revisit" if is_revisit else "response",
        "WARC-Record-ID": _record_id(page["page_id"], digest, captured_at),
        "WARC-Date": captured_at,
        "WARC-Target-URI": re.sub(
            r"[\x00-\x20\x7f]", lambda match: quote(match[0]), page["url"]
        ),
        "WARC-Payload-Digest": digest,
        "Content-Type": "application/http; msgtype=response",
        "Page-ID": page["page_id"],
    }
    if is_revisit:
        headers["WARC-Profile"] = REVISIT_PROFILE
        headers["WARC-Refers-To"] = _record_id(page["original"], digest, captured_at)
        headers["Refers-To-Page-ID"] = page["original"]
    return headers, HTTP_HEADER_TEMPLATE.format(len(payload)).encode() + (
        b"" if is_revisit else payload
    )


def _record_id(page_id: int | None, digest: str, captured_at: str) -> str:
    return (
        f"<{uuid.uuid5(uuid.NAMESPACE_URL, f'{page_id} {digest} {captured_at}').urn}>"
    )


def _write_archive(path: str, members: Iterable[bytes], archive_bytes: int) -> dict:
    """Write gzip members until the archive reaches ``archive_bytes``, leaving the rest unconsumed."""
    filesystem, fs_path = _resolve_filesystem(path)
    n_records = n_bytes = 0
    with filesystem.open_output_stream(
        fs_path, compression=None, buffer_size=2**20
    ) as archive:
        for member in members:
            n_records, n_bytes = n_records + 1, n_bytes + archive.write(member)
            if n_bytes >= archive_bytes:
                break
    return {"path": path, "n_records": n_records, "n_bytes": n_bytes}


def _read_archive_rows(path: str, payloads: bool, strict: bool) -> Iterator[dict]:
    filesystem, fs_path = _resolve_filesystem(path)
    try:
        with filesystem.open_input_stream(
            fs_path, compression=None, buffer_size=2**20
        ) as archive:
            for record in read_records(iter(partial(archive.read, READ_BYTES), b"")):
                yield {"path": path, **_record_to_row(record, payloads)}
    except CorruptArchiveError as error:
        if strict:
            raise CorruptArchiveError(f"{path}, {error}") from error
        yield {"path": path, "problem": str(error)}


def _record_to_row(record: WarcRecord, payloads: bool) -> dict:
    get_header = record.headers.get
    if get_header("warc-type") == "revisit":
        length_match = re.search(rb"(?im)^content-length: *(\d+)", record.block)
        payload = None
        payload_bytes = length_match and _parse_bigint(length_match[1].decode())
    else:
        payload = record.payload
        payload_bytes = len(payload)
    return {
        "offset": record.offset,
        "record_id": get_header("warc-record-id"),
        "record_type": get_header("warc-type"),
        "url": get_header("warc-target-uri"),
        "page_id": _parse_bigint(get_header("page-id", "")),
        "refers_to": _parse_bigint(get_header("refers-to-page-id", "")),
        "payload_digest": get_header("warc-payload-digest", "").partition(":")[2]
        or None,
        "payload_bytes": payload_bytes,
        "payload": payload if payloads else None,
    }


def _parse_bigint(text: str) -> int | None:
    return (
        int(text)
        if re.fullmatch(r"-?[0-9]{1,19}", text) and -(2**63) <= int(text) < 2**63
        else None
    )


def _resolve_filesystem(path: str) -> tuple[FileSystem, str]:
    """Resolve a Hadoop path to an Arrow filesystem and path. Hadoop paths are unescaped and use s3a/s3n for S3."""
    return FileSystem.from_uri(quote(re.sub(r"^s3[an]:", "s3:", path), safe="/:@"))
