"""Monitor the configured log folders and parse new text files into events."""

from __future__ import annotations

import re
from collections import defaultdict
from collections.abc import Sequence
from functools import reduce

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from emberwatch.config import ConfigLike, LogSource, load_config
from emberwatch.functions.text import decode_utf8
from emberwatch.operators.joins import LookupTable
from emberwatch.session import run_concurrently, session_defaults
from emberwatch.sources.archives import DECOMPRESSORS, reach, split_store
from emberwatch.sources.arrivals import FileTracker
from emberwatch.sources.clocks import local_time_strategy
from emberwatch.sources.files import SMALL_FILE_SETTINGS
from emberwatch.sources.filesystem import qualify_path
from emberwatch.sources.log_files import (
    FILE_PATH_EXPR,
    TEXT_COLUMNS,
    UNPACKED_LINES_SCHEMA,
    find_spark_read_errors,
    lines_of_piece,
    read_text_files,
    restore_bom,
)
from emberwatch.sources.parsing import parse_lines
from emberwatch.sources.tables import create_file_stream_reader
from emberwatch.streaming.ingest import ParsedTables
from emberwatch.streaming.outputs import AppendOnlyTable
from emberwatch.streaming.polling import start_polling
from emberwatch.streaming.runner import LiveJob, start_job

# Regex equivalents of glob metacharacters.
GLOB_TO_REGEX = {"*": "[^/]*", "?": "[^/]", "{": "(?:", ",": "|", "}": ")"}
COMMA_OUTSIDE_BRACES = r",(?![^{]*\})"

# Case-insensitive match on archive file extensions, as a glob and as a SQL predicate.
ARCHIVE_GLOB = (
    "*{"
    + re.sub(
        "[a-z]",
        lambda match: f"[{match[0]}{match[0].upper()}]",
        ",".join(DECOMPRESSORS),
    )
    + "}"
)
IS_ARCHIVE = " OR ".join(
    f"endswith(lower(_metadata.file_name), '{suffix}')" for suffix in DECOMPRESSORS
)

BINARY_FILE_SCHEMA = (
    "path STRING, modificationTime TIMESTAMP, length BIGINT, content BINARY"
)
UNOPENED = "Not opened yet"

# Split size for uncompressed files, so that multiple tasks can read a large file in parallel.
PIECE_BYTES = 8 * 2**20


def get_log_arrivals(
    spark: SparkSession, sources: Sequence[LogSource], folder: str
) -> FileTracker | None:
    """Return a file tracker for the source paths that tasks can access directly, or ``None`` if there are none."""
    paths = (qualify_path(spark, source.path) for source in sources)
    patterns = {
        path: _parse_path_glob(path)["pattern"]
        for path in paths
        if _is_reachable_from_tasks(split_store(path)[0])
    }
    return FileTracker(spark, patterns, folder, PIECE_BYTES) if patterns else None


def stream_log_lines(
    spark: SparkSession, sources: Sequence[LogSource], arrivals: FileTracker | None
) -> DataFrame:
    """Stream ``source_name``, ``file`` and ``line`` from files under the source paths, regardless of depth or age.

    A path may be a glob and need not exist yet. Large uncompressed files are split across tasks, and archives are
    decompressed. A corrupt archive yields no lines, only one row with ``read_error`` set; that column is otherwise
    null. All paths on a file system are monitored together, so sources can be added between runs, and lines are
    matched to sources by file path prefix. Files are read once the tracker from ``get_log_arrivals`` has recorded
    them. Stores accessible only through Spark are listed by the driver instead, and each archive there yields one
    placeholder row with the error ``UNOPENED``; pass each batch's placeholders to ``open_archives``.
    """
    paths = {source.name: qualify_path(spark, source.path) for source in sources}
    globs_by_store = defaultdict(list)
    for store, path in map(split_store, sorted(set(paths.values()))):
        globs_by_store[store].append(
            re.sub(rf"\\|{COMMA_OUTSIDE_BRACES}", r"\\\g<0>", path.lstrip("/"))
        )
    streams = [
        _stream_lines_from_store(spark, store, globs)
        for store, globs in globs_by_store.items()
        if not _is_reachable_from_tasks(store)
    ]
    if arrivals:
        raw_lines = arrivals.stream(lines_of_piece, UNPACKED_LINES_SCHEMA)
        streams.append(
            raw_lines.selectExpr(
                "file", f"{decode_utf8('value')} AS line", "error AS read_error"
            )
        )
    lines = reduce(DataFrame.unionByName, streams)

    routes = [
        {"source_name": name, **_parse_path_glob(path)} for name, path in paths.items()
    ]
    depths = {route["opening"].count("/") + 1 for route in routes}
    prefix_exprs = ", ".join(
        f"substring_index(file, '/', {depth})" for depth in sorted(depths)
    )
    lines_with_prefix = lines.selectExpr(
        "*", f"explode(array_distinct(array({prefix_exprs}))) AS opening"
    )
    source_lookup = LookupTable(spark.createDataFrame(pa.Table.from_pylist(routes)))
    joined = source_lookup.join_to(lines_with_prefix, ["opening"], spread_by=["line"])
    return joined.filter("pattern = '' OR file RLIKE pattern").select(
        "source_name", "file", "line", "read_error"
    )


def open_archives(placeholders: DataFrame) -> DataFrame:
    """Replace each ``UNOPENED`` placeholder in a batch with the archive's lines, or with a single error row.

    Only the batch's archive paths and source names are collected to the driver, which has just listed those files.
    """
    spark = placeholders.sparkSession
    file_sources = placeholders.select("source_name", "file").toArrow()
    files = sorted(set(file_sources["file"].to_pylist()))
    errors = find_spark_read_errors(spark, files)
    error_data = {
        "file": list(errors),
        "line": [None] * len(errors),
        "read_error": list(errors.values()),
    }
    rows = spark.createDataFrame(
        pa.table(error_data, pa.schema(dict.fromkeys(error_data, pa.string())))
    )
    if valid_files := [file for file in files if file not in errors]:
        rows = rows.unionByName(
            read_text_files(spark, valid_files).selectExpr(*TEXT_COLUMNS),
            allowMissingColumns=True,
        )
    joined = LookupTable(spark.createDataFrame(file_sources)).join_to(
        rows, ["file"], spread_by=["line"]
    )
    return joined.select("source_name", "file", "line", "read_error")


def unreadable_files(spark: SparkSession, folder: str) -> AppendOnlyTable:
    """Return the table of archives the job writing to ``folder`` could not fully read, one row per file and source."""
    return AppendOnlyTable(
        spark,
        f"{folder}/unreadable_files",
        "source_name STRING, file STRING, error STRING",
    )


def start_log_folders(
    spark: SparkSession, config: ConfigLike, folder: str, every: str | None = None
) -> LiveJob:
    """Parse each line in the active sources' files exactly once. The results are the events, each with its ``file``.

    ``events`` (partitioned by event date), ``quarantine``, ``batch_counts`` and ``unreadable_files`` are plain Parquet
    folders. Files are read only once, so they must appear atomically: write to a dot-prefixed name, then rename. A
    corrupt archive is recorded and all its lines are skipped, so a valid copy can be delivered later under a new name.
    """
    config = load_config(config)
    if not (sources := config.active_sources()):
        raise ValueError("The configuration has no active source to watch.")
    time_strategy = local_time_strategy(config.default_year)
    all_reachable = all(
        _is_reachable_from_tasks(split_store(qualify_path(spark, source.path))[0])
        for source in sources
    )

    def parse(lines: DataFrame) -> DataFrame:
        return parse_lines(
            lines,
            config.source_table(lines.sparkSession),
            config.formats,
            time_strategy,
        )

    file_tracker = get_log_arrivals(spark, sources, folder)
    parsed = parse(stream_log_lines(spark, sources, file_tracker))
    tables = ParsedTables(parsed.drop("read_error"), folder)
    error_table = unreadable_files(spark, folder)

    def write_batch(batch: DataFrame, batch_id: int) -> None:
        if not all_reachable:
            is_unopened = batch.read_error.eqNullSafe(UNOPENED)
            batch = batch.filter(~is_unopened).unionByName(
                parse(open_archives(batch.filter(is_unopened)))
            )
        lines = batch.filter("read_error IS NULL").drop("read_error")
        errors = batch.filter("read_error IS NOT NULL").selectExpr(
            "source_name", "file", "read_error AS error"
        )
        run_concurrently(
            batch.sparkSession,
            lambda: tables.append(lines, batch_id),
            lambda: error_table.append(errors, batch_id),
        )

    def start() -> LiveJob:
        with session_defaults(spark, {} if all_reachable else SMALL_FILE_SETTINGS):
            return start_job(parsed, folder, write_batch, tables.events.read, every)

    return (
        start_polling(spark, file_tracker.note_new, start, every)
        if file_tracker
        else start()
    )


def _stream_lines_from_store(
    spark: SparkSession, store: str, paths: Sequence[str]
) -> DataFrame:
    """Stream uncompressed files as lines and archives as paths, since Spark's text reader fails on corrupt archives."""
    glob = f"{store}/{{{','.join(paths)}}}"
    text = create_file_stream_reader(spark, "value STRING").load(
        glob, "text", recursiveFileLookup=True
    )
    uncompressed_lines = restore_bom(
        text.filter(f"NOT ({IS_ARCHIVE})").selectExpr(*TEXT_COLUMNS)
    )
    reader = create_file_stream_reader(spark, BINARY_FILE_SCHEMA).options(
        recursiveFileLookup=True, pathGlobFilter=ARCHIVE_GLOB
    )
    archives = reader.load(glob, "binaryFile").selectExpr(
        f"{FILE_PATH_EXPR} AS file", f"'{UNOPENED}' AS read_error"
    )
    return uncompressed_lines.unionByName(archives, allowMissingColumns=True)


def _is_reachable_from_tasks(store: str) -> bool:
    return reach(f"{store}/") is not None


def _parse_path_glob(path: str) -> dict[str, str]:
    """Return a path's literal directory prefix and a regex for the files under it (empty if the path is not a glob)."""

    def translate_token(token: re.Match) -> str:
        if token["choice"]:
            return token[0].replace("[!", "[^", 1)
        return (
            re.escape(token["literal"][-1])
            if token["literal"]
            else GLOB_TO_REGEX.get(token[0], re.escape(token[0]))
        )

    prefix = re.sub(r"/[^/]*[*?[{\\].*", "", path)
    pattern = re.sub(
        rf"(?P<literal>\\.|{COMMA_OUTSIDE_BRACES})|(?P<choice>\[.+?\])|.",
        translate_token,
        path,
    )
    return {
        "opening": prefix,
        "pattern": "" if prefix == path else rf"\A{pattern}(/|\z)",
    }
