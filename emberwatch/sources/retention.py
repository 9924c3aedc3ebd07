"""Dataset copies partitioned by day, so that expired partitions can be dropped without rewriting the others."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from emberwatch.functions.text import quote
from emberwatch.sources.filesystem import get_fs_and_path, list_matching_paths
from emberwatch.sources.store import Table, get_partition_value, read_folders
from emberwatch.sources.versions import commit_pointer


def list_expired_partitions(
    spark: SparkSession, path: str, keep_from: date
) -> list[str]:
    """List partition directories dated before ``keep_from`` in any day-partitioned output. Nothing is deleted."""
    partitions = list_matching_paths(spark, f"{path}/_versions/version=*/*=????-??-??")
    return [
        partition
        for partition in partitions
        if partition.rpartition("=")[2] < keep_from.isoformat()
    ]


class DailyPartitionedCopy:
    """A single copy of a dataset at ``path``, partitioned by ``day``. Later runs append only new rows.

    Only directories written by this instance are ever deleted, so a misconfigured purge cannot delete other data.
    """

    def __init__(self, rows: DataFrame, dated_by: str, path: str):
        dated_df = rows.selectExpr("*", f"date({dated_by}) AS day")
        self.spark, self.path = rows.sparkSession, path
        self._table = Table.shaped_like(dated_df, path, partition_by="day")
        previous_entry = self._table.entry()
        self._table.append(
            self._not_yet_copied(dated_df, previous_entry.label)
            if previous_entry.number
            else dated_df
        )
        self._written = set(self._table.entry().folders) - set(previous_entry.folders)

    def _not_yet_copied(
        self, dated_df: DataFrame, purged_before: str | None
    ) -> DataFrame:
        """Return the new rows. Only partitions whose row counts differ are compared; purged days are not restored."""
        retained_df = (
            dated_df.filter(f"(day < DATE '{purged_before}') IS NOT TRUE")
            if purged_before
            else dated_df
        )
        changed_days_df = (
            retained_df.groupBy("day")
            .count()
            .subtract(self.read().groupBy("day").count())
        )
        day_literals = ", ".join(
            [
                "NULL",
                *(
                    quote(day)
                    for (day,) in changed_days_df.selectExpr(
                        self._table.partition_text
                    ).collect()
                ),
            ]
        )
        is_changed = f"{self._table.partition_text} IN ({day_literals})"
        return retained_df.filter(is_changed).exceptAll(self.read().filter(is_changed))

    def read(self) -> DataFrame:
        return self._table.read()

    def rows_on_disk(self) -> DataFrame:
        """Return the row ``count`` on disk for each ``day``, including rows no longer visible to readers."""
        reader = (
            self.spark.read.format("parquet")
            .schema("day DATE")
            .option("basePath", f"{self.path}/_versions")
        )
        version_paths = list_matching_paths(
            self.spark, f"{self.path}/_versions/version=*"
        )
        return read_folders(self.spark, reader, version_paths).groupBy("day").count()

    def purge(self, keep_from: date) -> int:
        """Atomically drop the partitions dated before ``keep_from`` and return the number dropped.

        Their directories are deleted only if this run wrote them. Directories from earlier runs are left for the
        storage owner to delete; use ``list_expired_partitions`` to find them.
        """
        entry = self._table.entry()
        expired = {
            partition
            for partition in entry.folders
            if "" < get_partition_value(partition) < keep_from.isoformat()
        }
        if expired:
            retained = sorted(set(entry.folders) - expired)
            commit_pointer(
                self.spark,
                self.path,
                entry,
                folders=retained,
                label=max(keep_from.isoformat(), entry.label or ""),
            )
        for partition in expired & self._written:
            filesystem, partition_path = get_fs_and_path(
                self.spark, f"{self.path}/{partition}"
            )
            if not filesystem.delete(partition_path, True):
                raise OSError(
                    f"The expired folder {self.path}/{partition} could not be removed."
                )
        return len(expired)
