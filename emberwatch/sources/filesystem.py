"""Helpers for folders and small files on any Hadoop file system configured for the session."""

from __future__ import annotations

import uuid
from contextlib import closing

from py4j.java_gateway import JavaObject
from pyspark.sql import SparkSession


def get_fs_and_path(spark: SparkSession, path: str) -> tuple[JavaObject, JavaObject]:
    """Return the Hadoop ``FileSystem`` and ``Path`` objects for ``path``."""
    hadoop_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def qualify_path(spark: SparkSession, path: str) -> str:
    """Return the fully qualified form of a path or glob, as it appears in Hadoop listings."""
    filesystem, hadoop_path = get_fs_and_path(spark, path)
    return filesystem.makeQualified(hadoop_path).toString()


def list_matching_paths(spark: SparkSession, pattern: str) -> list[str]:
    """Return the files and folders that match a path or glob, in sorted order."""
    filesystem, hadoop_path = get_fs_and_path(spark, pattern)
    return sorted(
        status.getPath().toString()
        for status in filesystem.globStatus(hadoop_path) or []
    )


def get_last_matching_path(spark: SparkSession, pattern: str) -> str | None:
    """Return the last path from ``list_matching_paths``, or None, without fetching the others from the JVM."""
    filesystem, hadoop_path = get_fs_and_path(spark, pattern)
    statuses = filesystem.globStatus(hadoop_path)
    return statuses[len(statuses) - 1].getPath().toString() if statuses else None


def exists(spark: SparkSession, pattern: str) -> bool:
    """Return whether any file or folder matches a path or glob."""
    filesystem, hadoop_path = get_fs_and_path(spark, pattern)
    return bool(filesystem.globStatus(hadoop_path))


def move(spark: SparkSession, source_path: str, target_path: str) -> None:
    """Move a file or folder to ``target_path``. An existing target is never overwritten."""
    (filesystem, target), (_, source) = get_fs_and_path(
        spark, target_path
    ), get_fs_and_path(spark, source_path)
    filesystem.mkdirs(target.getParent())
    if filesystem.exists(target) or not filesystem.rename(source, target):
        raise FileExistsError(target_path)


def write_text(spark: SparkSession, path: str, text: str) -> None:
    """Atomically create a small text file. An existing file is never overwritten."""
    folder, _, name = path.rpartition("/")
    filesystem, hadoop_path = get_fs_and_path(
        spark, staging_path := f"{folder}/.{name}.{uuid.uuid4().hex}"
    )
    with closing(filesystem.create(hadoop_path, False)) as stream:
        stream.write(text.encode())
    move(spark, staging_path, path)


def read_text(spark: SparkSession, path: str) -> str:
    """Return the contents of a small text file."""
    filesystem, hadoop_path = get_fs_and_path(spark, path)
    with closing(filesystem.open(hadoop_path)) as stream:
        return stream.readAllBytes().decode()
