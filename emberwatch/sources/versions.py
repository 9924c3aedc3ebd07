"""Atomic commits for versioned outputs, without deleting or overwriting files.

Data is written to a new folder under ``<output>/_versions``, which direct reads of the output ignore. It becomes
visible once the version pointer references it. The pointer is the latest JSON file in ``<output>/_index`` and lists
all current ``folders``, relative to the output. Concurrent writers to the same output are not supported.
"""

from __future__ import annotations

import json
import uuid
from collections.abc import Iterator, Sequence
from contextlib import contextmanager
from typing import NamedTuple

from pyspark.sql import SparkSession

from emberwatch.sources.filesystem import (
    get_last_matching_path,
    list_matching_paths,
    move,
    read_text,
    write_text,
)


class VersionPointer(NamedTuple):
    """Metadata for one version. ``label`` records writer progress; ``number`` is 0 before the first commit."""

    number: int = 0
    folders: Sequence[str] = ()
    label: str | None = None
    columns: str | None = None


def read_current_pointer(spark: SparkSession, path: str) -> VersionPointer:
    pointer_path = get_last_matching_path(spark, f"{path}/_index/[0-9]*.json")
    return (
        VersionPointer(**json.loads(read_text(spark, pointer_path)))
        if pointer_path
        else VersionPointer()
    )


def commit_pointer(
    spark: SparkSession, path: str, current: VersionPointer, **changes: object
) -> None:
    """Apply ``changes`` to the ``current`` pointer and commit the result as the next version."""
    pointer = current._replace(number=current.number + 1, **changes)
    write_text(
        spark,
        f"{path}/_index/{pointer.number:010d}.json",
        json.dumps(pointer._asdict(), indent=1),
    )


def new_version_folder(current: VersionPointer) -> str:
    """Return a relative folder path for the next version, unique to this write attempt."""
    return f"_versions/version={current.number + 1:010d}.{uuid.uuid4().hex[:8]}"


def list_current_folders(spark: SparkSession, path: str) -> list[str]:
    """List the folders in an output's current version."""
    return [f"{path}/{folder}" for folder in read_current_pointer(spark, path).folders]


def list_superseded_folders(spark: SparkSession, path: str) -> list[str]:
    """List an output's superseded or uncommitted folders. Their owner can safely delete them between runs."""
    current_folders = set(read_current_pointer(spark, path).folders)
    active_versions = {"/".join(folder.split("/")[:2]) for folder in current_folders}

    def list_dir(parent: str) -> list[str]:
        return [
            f"{parent}/{child.rpartition('/')[2]}"
            for child in list_matching_paths(spark, f"{path}/{parent}/[!_.]*")
        ]

    versions = [v for v in list_dir("_versions") if v not in current_folders]
    candidates = (
        folder
        for v in versions
        for folder in (list_dir(v) if v in active_versions else [v])
    )
    return [
        f"{path}/{folder}" for folder in candidates if folder not in current_folders
    ]


@contextmanager
def numbered_run(spark: SparkSession, folder: str) -> Iterator[str]:
    """Yield a staging folder and, on success, rename it to the next ``run-NNNNNN`` so it can be read directly."""
    staging_folder = f"{folder}/_drafts/{uuid.uuid4().hex}"
    yield staging_folder
    latest_run = find_latest_run(spark, folder)
    move(
        spark,
        staging_folder,
        f"{folder}/run-{int(latest_run.rpartition('-')[2]) + 1 if latest_run else 1:06d}",
    )


def find_latest_run(spark: SparkSession, folder: str) -> str | None:
    """Return the path of the latest completed ``numbered_run`` in ``folder``, if any."""
    return get_last_matching_path(spark, f"{folder}/run-{'[0-9]' * 6}")
