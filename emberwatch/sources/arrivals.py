"""Stream any number of landed files, each once, without listing them on the driver.

Spark's file source fetches the status of every file to the driver each time it polls for new ones. Here the executors
list the folders and record new files in Parquet manifests. The stream reads the manifests and its tasks open the files.
"""

from __future__ import annotations

import re
import sys
from collections.abc import Callable, Iterable, Iterator, Mapping
from contextlib import suppress
from math import ceil
from threading import Lock

import pyarrow as pa
from pyarrow.fs import FileSelector, FileType
from pyspark import cloudpickle
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr

from emberwatch.sources.archives import DECOMPRESSORS, reach
from emberwatch.sources.filesystem import exists, get_fs_and_path, list_matching_paths
from emberwatch.sources.log_files import flat_map_files
from emberwatch.sources.store import read_folders
from emberwatch.sources.tables import (
    DEFAULT_MAX_FILE_AGE,
    MAX_FILE_AGE_SETTING,
    STREAM_BYTES_PER_CORE,
)
from emberwatch.sources.versions import numbered_run
from emberwatch.workspace import release, stage

# Pickle this module by value so that executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

# ``size`` is null for folders.
LISTING_SCHEMA = pa.schema(
    {"file": pa.string(), "size": pa.int64(), "pattern": pa.string()}
)
# ``end`` is null for the last split of a file.
SPLIT_SCHEMA = "file STRING, start BIGINT, end BIGINT"

# Target input size per manifest. Each split counts an extra ``HEAD_BYTES`` for the cost of opening its file.
MANIFEST_BYTES = 32 * 2**20
HEAD_BYTES = 16 * 2**10

# File names that Spark's built-in readers ignore.
HIDDEN_FILE_PATTERN = re.compile(r"\A\.|\A_[^=]*\Z|\._COPYING_\Z")


class FileTracker:
    """Tracks input files on executor-accessible storage for the job that writes to ``folder``.

    ``paths`` maps each file, folder or glob to a regular expression that its files must match. Only globs need one.
    If ``piece_bytes`` is set, uncompressed files are divided into splits of that size, which can be read in parallel.
    """

    def __init__(
        self,
        spark: SparkSession,
        paths: Mapping[str, str],
        folder: str,
        piece_bytes: int | None = None,
    ):
        self.spark = spark
        self.paths = paths
        self.piece_bytes = piece_bytes
        self._manifests = f"{folder}/arrivals"
        self._looking = Lock()
        if exists(spark, f"{folder}/progress/offsets/[0-9]*") and not exists(
            spark, self._manifests
        ):
            raise ValueError(
                f"{folder} has progress but no arrivals, so files would count twice. Use a new folder."
            )
        filesystem, hadoop_path = get_fs_and_path(spark, self._manifests)
        filesystem.mkdirs(hadoop_path)

    def note_new(self) -> None:
        """Atomically record all landed files that are not yet in a manifest."""
        with self._looking:
            splits = stage(self._pieces_of(self._new_files()))
            try:
                num_splits, cost_bytes = splits.selectExpr(
                    "count(*)", f"sum(size + {HEAD_BYTES})"
                ).first()
                if num_splits:
                    num_manifests = max(
                        min(num_splits, self.spark.sparkContext.defaultParallelism),
                        ceil(cost_bytes / MANIFEST_BYTES),
                    )
                    with numbered_run(self.spark, self._manifests) as staging_dir:
                        splits.drop("size").repartition(
                            num_manifests, "file", "start"
                        ).write.parquet(staging_dir)
            finally:
                release(splits)

    def stream(
        self,
        read_fn: Callable[[dict], Iterable[dict]],
        schema: pa.Schema,
        at_once: int = 10_000,
    ) -> DataFrame:
        """Stream the rows that ``read_fn`` yields for each recorded split (``SPLIT_SCHEMA``), ``at_once`` per batch."""
        ignore_missing_files = (
            self.spark.conf.get("spark.sql.files.ignoreMissingFiles").lower() == "true"
        )

        def read_split(split: dict) -> Iterator[dict]:
            with suppress(FileNotFoundError) if ignore_missing_files else suppress():
                yield from read_fn(split)

        reader = self.spark.readStream.schema(SPLIT_SCHEMA).options(
            recursiveFileLookup=True,
            maxFilesPerTrigger=STREAM_BYTES_PER_CORE
            // MANIFEST_BYTES
            * self.spark.sparkContext.defaultParallelism,
            maxFileAge=self.spark.conf.get(MAX_FILE_AGE_SETTING, DEFAULT_MAX_FILE_AGE),
        )
        return flat_map_files(
            reader.parquet(self._manifests), read_split, schema, at_once
        )

    def _new_files(self) -> DataFrame:
        roots = [
            {"file": root, "pattern": pattern}
            for path, pattern in self.paths.items()
            for root in list_matching_paths(self.spark, _strip_trailing_glob(path))
        ]
        entries = flat_map_files(
            self.spark.createDataFrame(pa.Table.from_pylist(roots, LISTING_SCHEMA)),
            _list_entries,
            LISTING_SCHEMA,
        )
        listed_files = flat_map_files(
            entries.filter("file RLIKE pattern"),
            _list_files_recursively,
            LISTING_SCHEMA,
        )
        reader = (
            self.spark.read.format("parquet")
            .schema(SPLIT_SCHEMA)
            .option("recursiveFileLookup", True)
        )
        recorded_splits = read_folders(self.spark, reader, [self._manifests])
        # Use an aggregation rather than a join so that Spark never broadcasts the recorded file names.
        grouped = listed_files.unionByName(
            recorded_splits, allowMissingColumns=True
        ).groupBy("file")
        return grouped.agg(
            expr("max(size) AS size"), expr("count(start) AS noted")
        ).filter("noted = 0")

    def _pieces_of(self, files: DataFrame) -> DataFrame:
        is_archive = " OR ".join(
            f"endswith(lower(file), '{suffix}')" for suffix in DECOMPRESSORS
        )
        split_size = (
            f"greatest(IF({is_archive}, size, {self.piece_bytes or 'size'}), 1)"
        )
        splits = files.selectExpr(
            "file",
            "size",
            f"explode(sequence(0L, greatest(size - 1, 0), {split_size})) AS start",
        )
        end_offset = f"IF(start + {split_size} < size, start + {split_size}, NULL)"
        return splits.selectExpr(
            "file",
            "start",
            f"{end_offset} AS end",
            f"least({split_size}, size - start) AS size",
        )


def _strip_trailing_glob(path: str) -> str:
    """Strip a trailing glob such as ``*.log``. It can match any number of files, so executors expand it instead."""
    folder, _, name = path.rpartition("/")
    return (
        f"{folder}/"
        if re.search(r"[*?[{]", name) and name.count("{") == name.count("}")
        else path
    )


def _list_entries(place: dict) -> Iterator[dict]:
    """Yield the direct children of a folder, or the file itself, skipping hidden entries."""
    if not (resolved := reach(place["file"])):
        raise OSError(f"This executor cannot reach {place['file']}.")
    filesystem, path = resolved
    if (file_info := filesystem.get_file_info(path)).type == FileType.Directory:
        children = filesystem.get_file_info(FileSelector(path, allow_not_found=True))
        entries = (
            (f"{place['file'].rstrip('/')}/{entry.base_name}", entry)
            for entry in children
        )
    else:
        entries = [(place["file"], file_info)]
    for file, entry in entries:
        if entry.type in (
            FileType.File,
            FileType.Directory,
        ) and not HIDDEN_FILE_PATTERN.search(entry.base_name):
            yield place | {"file": file, "size": entry.size if entry.is_file else None}


def _list_files_recursively(place: dict) -> Iterator[dict]:
    if place["size"] is not None:
        yield place
    else:
        for entry in _list_entries(place):
            yield from _list_files_recursively(entry)
