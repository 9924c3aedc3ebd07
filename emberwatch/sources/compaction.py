"""Compact the small files that repeated appends leave in a table."""

from __future__ import annotations

from dataclasses import replace
from math import ceil
from typing import NamedTuple

from pyspark.sql.functions import expr

from emberwatch.functions.text import map_lookup
from emberwatch.sources.files import BINARY_FILE_SCHEMA
from emberwatch.sources.store import Table, get_partition_value, read_folders
from emberwatch.sources.versions import list_current_folders


class PartitionStats(NamedTuple):
    file_count: int
    stored_bytes: int


def get_partition_stats(table: Table) -> dict[str, PartitionStats]:
    """Return the count and total size of the active data files in each partition."""
    if not (folders := list_current_folders(table.spark, table.path)):
        return {}
    schema = BINARY_FILE_SCHEMA + (
        f", {table.partition_by} STRING" if table.partition_by else ""
    )
    reader = (
        table.spark.read.format("binaryFile")
        .schema(schema)
        .option("basePath", f"{table.path}/_versions")
    )
    grouped = read_folders(table.spark, reader, folders).groupBy(
        expr(table.partition_text)
    )
    return {
        row[0]: PartitionStats(*row[1:])
        for row in grouped.agg(expr("count(*)"), expr("sum(length)")).collect()
    }


def compact(
    table: Table, file_bytes: int = 128 * 2**20
) -> dict[str, tuple[PartitionStats, PartitionStats]]:
    """Rewrite only the partitions that have too many files for their size.

    Returns each partition's stats before and after. A partition under half of ``file_bytes`` ends up as one file.
    """
    initial_stats = current_stats = get_partition_stats(table)
    while target_file_counts := {
        partition: ceil(stored_bytes / file_bytes)
        for partition, (file_count, stored_bytes) in current_stats.items()
        if file_count > ceil(2 * stored_bytes / file_bytes)
    }:
        folders = [
            folder
            for folder in table.entry().folders
            if get_partition_value(folder) in target_file_counts
        ]
        multi_file_counts = {
            partition: str(count)
            for partition, count in target_file_counts.items()
            if count > 1
        }
        file_count_expr = (
            map_lookup(table.partition_text, multi_file_counts, default="1")
            if multi_file_counts
            else "1"
        )
        df = table.rows_in(folders).selectExpr(
            "*", f"pmod(hash(*), int({file_count_expr})) AS _file"
        )
        repartitioned = df.repartition(expr(table.partition_text), "_file").drop(
            "_file"
        )
        replace(table, gather=False).write(repartitioned, replacing=folders)
        current_stats = get_partition_stats(table)
    return {
        partition: (initial_stats[partition], current_stats[partition])
        for partition in current_stats
    }
