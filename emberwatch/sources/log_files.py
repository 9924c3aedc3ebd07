"""Read log files from configured sources, recording bad or skipped files instead of failing the run.

Spark either fails on a truncated archive or silently returns the lines before the corruption, and it ignores files
whose names start with an underscore. Executors therefore list and validate every file first; only valid ones are read.
"""

from __future__ import annotations

import re
import sys
from codecs import BOM_UTF8
from collections.abc import Callable, Iterable, Iterator, Mapping, Sequence
from functools import partial
from itertools import chain, islice
from urllib.parse import unquote

import pyarrow as pa
import pyarrow.compute as pc
from py4j.protocol import Py4JJavaError
from pyarrow.fs import FileSelector, FileType
from pyspark import cloudpickle
from pyspark.errors import PySparkException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import from_arrow_schema

from emberwatch.functions.text import decode_utf8, quote
from emberwatch.operators.joins import LookupTable
from emberwatch.session import run_concurrently
from emberwatch.sources.archives import (
    READ_ERRORS,
    READ_CHUNK_BYTES,
    read_decompressed,
    is_archive,
    reach,
)
from emberwatch.sources.filesystem import list_matching_paths
from emberwatch.sources.store import read_folders
from emberwatch.sources.tables import empty_table
from emberwatch.workspace import stage

# Pickle this module by value so that executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

FILES_SCHEMA = pa.schema(
    dict.fromkeys(["source_name", "path", "file", "error"], pa.string())
    | dict.fromkeys(["is_hidden", "has_mark"], pa.bool_())
)
RAW_LINES_SCHEMA = pa.schema({"source_name": pa.string(), "value": pa.binary()})
UNPACKED_LINES_SCHEMA = pa.schema(
    {"file": pa.string(), "value": pa.binary(), "error": pa.string()}
)

# The file path of a line from Spark's text reader, normalized to match Hadoop's file listing.
FILE_PATH_EXPR = """replace(IF(contains(_metadata.file_path, '%'), url_decode(replace(_metadata.file_path, '+', '%2B')),
    _metadata.file_path), ':///', ':/')"""
TEXT_COLUMNS = (
    f"{FILE_PATH_EXPR} AS file",
    f"{decode_utf8('value')} AS line",
    "_metadata.file_block_start = 0 AS opens_file",
)

# Files that Spark ignores; the subset that are not logs or are still being written; and Hadoop checksum files.
HIDDEN_FILE_PATTERN = re.compile(r"/[_.]|\._COPYING_$")
INCOMPLETE_FILE_PATTERN = re.compile(r"/\.|/_temporary/|\._COPYING_$")
CHECKSUM_FILE_PATTERN = re.compile(r"/\.[^/]*\.crc$")

# Extract the failed file and the underlying causes from a Spark error message.
FAILED_FILE_PATTERN = re.compile(
    r"\[FAILED_READ_FILE[\w.]*\] Encountered error while reading file (\S+)\.\s"
)
ERROR_CAUSE_PATTERN = re.compile(r"^Caused by: (?:[\w$]+\.)*(.*)", re.MULTILINE)
MAX_CONCURRENT_READ_CHECKS = 16


def inspect_files(spark: SparkSession, paths: Mapping[str, str]) -> DataFrame:
    """List each ``file`` under the source paths or globs, with its ``source_name`` and an ``error`` if it is excluded.

    Directories are listed recursively. Archives are fully decompressed in small chunks; for uncompressed files, only
    the start is read. Dotfiles and partially copied files inside a directory are recorded as skipped. Storage that
    only Spark can access is listed by Spark and validated with ``find_spark_read_errors``.
    """
    matches = [
        {"source_name": name, "path": path, "file": match, "error": error}
        for name, path in paths.items()
        for match, error in _resolve_path(spark, path).items()
    ]
    files_df = flat_map_files(
        spark.createDataFrame(pa.Table.from_pylist(matches, FILES_SCHEMA)),
        _walk_files,
        FILES_SCHEMA,
    )
    return stage(
        flat_map_files(
            files_df,
            lambda row: [row if row["error"] else row | _inspect_file(row["file"])],
            FILES_SCHEMA,
        )
    )


def read_log_lines(files_df: DataFrame) -> DataFrame:
    """Read the files that passed inspection into ``source_name`` and ``line`` columns.

    Large files are split across tasks and compressed files are decompressed. Undecodable bytes are dropped. A
    byte-order mark (BOM) is kept as part of the first line, consistent with collected files.
    """
    spark = files_df.sparkSession
    readable_filter = "error IS NULL AND NOT is_hidden"
    paths, excluded_files, any_bom, any_hidden = files_df.selectExpr(
        f"collect_set(path) FILTER (WHERE {readable_filter})",
        "collect_set(file) FILTER (WHERE error IS NOT NULL)",
        "any(has_mark)",
        "any(error IS NULL AND is_hidden)",
    ).first()

    lines_df = empty_table(spark, "source_name STRING, line STRING")
    if paths:
        text_df = read_folders(
            spark, spark.read.format("text").option("recursiveFileLookup", True), paths
        )
        # Spark applies file path filters before opening files, so excluded files are never read.
        valid_df = text_df.where(
            f"{FILE_PATH_EXPR} NOT IN ({', '.join(map(quote, ['', *excluded_files]))})"
        ).selectExpr(*TEXT_COLUMNS)
        source_lookup = LookupTable(
            files_df.where(readable_filter).select("file", "source_name")
        )
        joined_df = source_lookup.join_to(
            restore_bom(valid_df) if any_bom else valid_df, ["file"], spread_by=["line"]
        )
        lines_df = joined_df.select(lines_df.columns)
    if any_hidden:
        raw_df = flat_map_files(
            files_df.where("error IS NULL AND is_hidden"),
            _read_file_lines,
            RAW_LINES_SCHEMA,
        )
        lines_df = lines_df.union(
            raw_df.selectExpr("source_name", decode_utf8("value"))
        )
    return lines_df


def read_text_files(spark: SparkSession, files: Sequence[str]) -> DataFrame:
    """Read exactly these files with Spark's text reader, escaping any glob characters in their paths."""
    return read_folders(
        spark,
        spark.read.format("text"),
        [re.sub(r"[][{}*?\\]", r"\\\g<0>", file) for file in files],
    )


def find_spark_read_errors(spark: SparkSession, files: Sequence[str]) -> dict[str, str]:
    """Return the error for each file that Spark's text reader fails on, for storage that tasks cannot open directly.

    One job scans all files and discards the data. If it fails on a file, the remaining files are retried in two
    halves, so read cost grows only logarithmically with the number of corrupt files. Any other failure is re-raised.
    Truncation goes undetected if a Spark codec treats it as a normal EOF; the gzip and deflate codecs never do.
    """

    def find_first_error(group: Sequence[str]) -> dict[str, str]:
        try:
            read_text_files(spark, group).count()
        except (Py4JJavaError, PySparkException) as error:
            match = FAILED_FILE_PATTERN.search(message := str(error))
            if not match or (file := _normalize_uri(match[1])) not in group:
                raise
            return {
                file: [
                    "Spark could not read it",
                    *ERROR_CAUSE_PATTERN.findall(message),
                ][-1]
            }
        return {}

    errors, pending = {}, [files] if files else []
    while pending:
        groups, pending = (
            pending[:MAX_CONCURRENT_READ_CHECKS],
            pending[MAX_CONCURRENT_READ_CHECKS:],
        )
        for group, file_errors in zip(
            groups,
            run_concurrently(
                spark, *(partial(find_first_error, group) for group in groups)
            ),
        ):
            if file_errors:
                errors |= file_errors
                remaining_files = [file for file in group if file not in file_errors]
                pending += filter(None, [remaining_files[::2], remaining_files[1::2]])
    return errors


def lines_of_piece(piece: dict) -> Iterator[dict]:
    """Yield ``UNPACKED_LINES_SCHEMA`` rows for a split: bytes ``start`` to ``end`` of a ``file`` this task can open.

    A split of an uncompressed file contains the lines that begin in ``(start, end]``; the first split also contains
    the first line. An archive is a single split and is fully validated before any line is yielded. A corrupt archive
    yields a single row with its error.
    """
    file_row = {"file": piece["file"]}
    if is_archive(piece["file"]):
        inspected_row = file_row | _inspect_file(piece["file"])
        yield from (
            [inspected_row] if "error" in inspected_row else _read_file_lines(file_row)
        )
        return
    filesystem, path = reach(piece["file"])
    with filesystem.open_input_file(path) as stream:
        stream.seek(offset := piece["start"])
        for line in _split_lines(iter(partial(stream.read, READ_CHUNK_BYTES), b"")):
            if piece["end"] is not None and offset > piece["end"]:
                return
            if offset == 0 or offset > piece["start"]:
                yield file_row | {"value": line.rstrip(b"\r\n")}
            offset += len(line)


def restore_bom(lines_df: DataFrame) -> DataFrame:
    """Restore the BOM stripped by Spark's reader, in a batch or streaming DataFrame with ``TEXT_COLUMNS``."""

    def prepend_bom(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen_files: set[str] = set()
        for batch in batches:
            lines = batch["line"]
            first_split_files = pc.if_else(batch["opens_file"], batch["file"], None)
            for file in (
                set(first_split_files.drop_null().unique().to_pylist()) - seen_files
            ):
                seen_files.add(file)
                if _has_bom(file):
                    first_index = pc.index(first_split_files, file).as_py()
                    line_with_bom = pa.array(
                        [BOM_UTF8.decode() + lines[first_index].as_py()], lines.type
                    )
                    lines = pa.concat_arrays(
                        [lines[:first_index], line_with_bom, lines[first_index + 1 :]]
                    )
            yield batch.set_column(batch.schema.get_field_index("line"), "line", lines)

    return lines_df.mapInArrow(prepend_bom, lines_df.schema.toNullable()).drop(
        "opens_file"
    )


def flat_map_files(
    files_df: DataFrame,
    map_fn: Callable[[dict], Iterable[dict]],
    schema: pa.Schema,
    batch_size: int = 10_000,
) -> DataFrame:
    """Flat-map ``map_fn`` over the files. Batch input is repartitioned across cores; streams are already distributed."""

    def map_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = (
            row
            for batch in batches
            for file in batch.to_pylist()
            for row in map_fn(file)
        )
        while batch_rows := list(islice(rows, batch_size)):
            yield pa.RecordBatch.from_pylist(batch_rows, schema)

    partitioned_df = (
        files_df
        if files_df.isStreaming
        else files_df.repartition(
            files_df.sparkSession.sparkContext.defaultParallelism, "file"
        )
    )
    return partitioned_df.mapInArrow(map_batches, from_arrow_schema(schema))


def _resolve_path(spark: SparkSession, path: str) -> dict[str, str | None]:
    """Expand a path or glob. On storage that only Spark can access, return all its files with any read errors."""
    matches = list_matching_paths(spark, path)
    if matches and not reach(matches[0]):
        files = list(
            map(
                _normalize_uri,
                spark.read.option("recursiveFileLookup", True).text(path).inputFiles(),
            )
        )
        return dict.fromkeys(files) | find_spark_read_errors(spark, files)
    return dict.fromkeys(matches)


def _normalize_uri(uri: str) -> str:
    return unquote(uri).replace(":///", ":/")


def _walk_files(named: dict) -> Iterator[dict]:
    if not (fs_and_path := reach(named["file"])):
        yield named | {"is_hidden": False}
        return
    filesystem, root = fs_and_path
    pending = [filesystem.get_file_info(root)]
    while pending:
        file_info = pending.pop()
        rel_path = file_info.path.removeprefix(root)
        row = named | {
            "file": named["file"] + rel_path,
            "is_hidden": bool(
                HIDDEN_FILE_PATTERN.search(rel_path or f"/{file_info.base_name}")
            ),
        }
        if CHECKSUM_FILE_PATTERN.search(rel_path):
            continue
        if INCOMPLETE_FILE_PATTERN.search(rel_path):
            yield row | {"error": "Skipped: hidden, or still being written"}
        elif file_info.type != FileType.Directory:
            yield row
        else:
            try:
                pending += filesystem.get_file_info(FileSelector(file_info.path))
            except READ_ERRORS as error:
                yield row | _make_error_row(error)


def _inspect_file(file: str) -> dict:
    try:
        if is_archive(file) and (fs_and_path := reach(file)):
            sum(map(len, read_decompressed(*fs_and_path)))
        return {"has_mark": _has_bom(file)}
    except READ_ERRORS as error:
        return _make_error_row(error)


def _make_error_row(error: Exception) -> dict:
    return {"error": f"{type(error).__name__}: {error}"}


def _has_bom(file: str) -> bool:
    fs_and_path = reach(file)
    return (
        bool(fs_and_path)
        and bytes(
            islice(chain.from_iterable(read_decompressed(*fs_and_path, step=512)), 3)
        )
        == BOM_UTF8
    )


def _read_file_lines(file: dict) -> Iterator[dict]:
    """Read a file line by line within a single task."""
    return (
        file | {"value": line.rstrip(b"\r\n")}
        for line in _split_lines(read_decompressed(*reach(file["file"])))
    )


def _split_lines(chunks: Iterable[bytes]) -> Iterator[bytes]:
    """Yield lines with their line endings. Each chunk's last line is buffered, as it may continue in the next chunk."""
    buffer = []
    for chunk in chain(filter(None, chunks), [b""]):
        lines = b"".join([*buffer, chunk]).splitlines(keepends=True)
        buffer = [lines.pop()] if chunk else []
        yield from lines
