"""Split collected log files into lines, and write the files to a landing folder."""

from __future__ import annotations

import sys
from collections.abc import Iterator
from urllib.parse import quote as url_quote

import pyarrow as pa
from pyarrow.fs import FileSystem
from pyspark import cloudpickle
from pyspark.sql import DataFrame

from emberwatch.functions.text import decode_utf8, strip
from emberwatch.sources.archives import reach
from emberwatch.sources.arrivals import FileTracker
from emberwatch.sources.filesystem import get_fs_and_path

# Pickle this module by value so that executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

BINARY_FILE_SCHEMA = (
    "path STRING, modificationTime TIMESTAMP, length BIGINT, content BINARY"
)
CONTENT_SCHEMA = pa.schema({"path": pa.string(), "content": pa.binary()})

# Rotated logs are often tiny, so a task should read hundreds of them rather than Spark's usual 32.
SMALL_FILE_SETTINGS = {"spark.sql.files.openCostInBytes": "256k"}


def split_into_numbered_lines(files: DataFrame) -> DataFrame:
    """Split each file's ``content`` into stripped lines, dropping blank lines and comments.

    Lines end at LF, CRLF or CR. ``line_no`` is 1-based and also counts the dropped lines.
    """
    passthrough_columns = [name for name in files.columns if name != "content"]
    text = f"replace(replace({decode_utf8('content')}, '\\r\\n', '\\n'), '\\r', '\\n')"
    return (
        files.selectExpr(
            *passthrough_columns, f"posexplode(split({text}, '\\n')) AS (_place, _line)"
        )
        .selectExpr(
            *passthrough_columns,
            "_place + 1L AS line_no",
            f"explode(array({strip('_line')})) AS line",
        )
        .filter("line != '' AND NOT startswith(line, '#')")
    )


def source_folder(landing_dir: str, source_name: str) -> str:
    """Return the landing folder for a source."""
    return f"{landing_dir}/source={url_quote(source_name, safe='')}"


def land_files(
    files: DataFrame, landing_dir: str, file_name_expr: str = "concat(file_id, '.log')"
) -> None:
    """Write collected files to their ``source_folder`` from the executors. ``file_name_expr`` is a SQL expression.

    Each file is written atomically, and task retries are idempotent. Files with null content are skipped.
    """
    filesystem, hadoop_path = get_fs_and_path(files.sparkSession, landing_dir)
    filesystem.mkdirs(hadoop_path)
    landing_uri = (
        filesystem.makeQualified(hadoop_path)
        .toUri()
        .toString()
        .replace("s3a://", "s3://", 1)
    )

    def write_files(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        target_fs, root = FileSystem.from_uri(landing_uri)
        for batch in batches:
            for file in batch.to_pylist():
                folder, _, name = (
                    f"{source_folder(root, file['source_name'])}/{file['name']}".rpartition(
                        "/"
                    )
                )
                target_fs.create_dir(folder)
                with target_fs.open_output_stream(
                    staging_path := f"{folder}/.{name}", compression=None
                ) as stream:
                    stream.write(file["content"])
                target_fs.move(staging_path, f"{folder}/{name}")
            yield batch.select(["file_id"])

    to_write = files.filter("content IS NOT NULL").selectExpr(
        "file_id", "source_name", "content", f"{file_name_expr} AS name"
    )
    to_write.mapInArrow(write_files, "file_id BIGINT").write.format("noop").mode(
        "append"
    ).save()


def stream_landed_files(tracker: FileTracker) -> DataFrame:
    """Stream each tracked file in a landing folder once, as ``file_id``, ``source_name`` and ``content``."""

    def read_whole_file(split: dict) -> Iterator[dict]:
        filesystem, path = reach(split["file"])
        with filesystem.open_input_file(path) as stream:
            yield {"path": split["file"], "content": stream.read()}

    return tracker.stream(read_whole_file, CONTENT_SCHEMA, at_once=1).selectExpr(
        "try_cast(regexp_extract(path, '([^/]*)[.]log$') AS BIGINT) AS file_id",
        "url_decode(regexp_extract(path, '/source=([^/]*)/[^/]*$')) AS source_name",
        "content",
    )
