"""Idempotent output tables for streaming jobs. Replaying a micro-batch after a restart has no effect."""

from __future__ import annotations

import uuid
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql.functions import expr
from pyspark.sql.types import StructType

from emberwatch.sources import store
from emberwatch.sources.filesystem import (
    exists,
    get_fs_and_path,
    list_matching_paths,
    move,
)
from emberwatch.sources.tables import empty_table


@dataclass(frozen=True)
class AppendOnlyTable:
    """An append-only table in plain Parquet, partitioned as ``<day column>=<day>/batch_id=<n>`` for any tool to read.

    Each batch is written to a staging directory, then its partitions are moved into place unless they already exist.
    """

    spark: SparkSession
    path: str
    schema: str
    day_column: str | None = None

    @classmethod
    def shaped_like(
        cls, df: DataFrame, path: str, day_column: str | None = None
    ) -> AppendOnlyTable:
        return cls(df.sparkSession, path, df.schema.toNullable().toDDL(), day_column)

    def append(
        self, df: DataFrame, batch_id: int, **extra_metrics: str
    ) -> dict[str, int]:
        """Append a batch and return its ``rows`` count and any ``extra_metrics``, observed during the write."""
        parent, _, name = self.path.rpartition("/")
        staging_root = f"{parent}/_drafts/{name}"
        attempt_id = uuid.uuid4().hex
        observation = Observation()
        output_df = df.hint("rebalance", self.day_column) if self.day_column else df
        metrics = (
            expr(f"{agg_sql} AS {name}")
            for name, agg_sql in {"rows": "count(*)", **extra_metrics}.items()
        )
        store.write_version(
            output_df.observe(observation, *metrics),
            staging_root,
            attempt_id,
            self.day_column,
        )

        staging_dir = f"{staging_root}/{attempt_id}"
        day_dirs = [
            f"/{day_dir.rpartition('/')[2]}"
            for day_dir in list_matching_paths(self.spark, f"{staging_dir}/*=*")
        ]
        for day_dir in day_dirs if self.day_column else [""]:
            if not exists(
                self.spark, target_dir := f"{self.path}{day_dir}/batch_id={batch_id}"
            ):
                move(self.spark, staging_dir + day_dir, target_dir)
        filesystem, hadoop_path = get_fs_and_path(self.spark, staging_dir)
        filesystem.delete(hadoop_path, True)
        return observation.get

    def read(
        self, days_of: DataFrame | None = None, before: int | None = None
    ) -> DataFrame:
        """Read the table, optionally limited to the date partitions in ``days_of`` and batch IDs below ``before``."""
        folders = [self.path]
        if days_of is not None and exists(self.spark, self.path):
            days = days_of.selectExpr(
                f"coalesce(string({self.day_column}), '{store.NULL_PARTITION}')"
            ).distinct()
            folders = [
                f"{self.path}/{self.day_column}={day}" for (day,) in days.collect()
            ]
        if not (
            folders := [folder for folder in folders if exists(self.spark, folder)]
        ):
            return empty_table(self.spark, self.schema)
        columns = StructType.fromDDL(self.schema).names
        read_schema = (
            self.schema if "batch_id" in columns else f"{self.schema}, batch_id BIGINT"
        )
        reader = (
            self.spark.read.format("parquet")
            .schema(read_schema)
            .option("basePath", self.path)
        )
        df = store.read_folders(self.spark, reader, folders)
        return df.filter(
            "true" if before is None else f"batch_id < {before}"
        ).selectExpr(*columns)

    def new_among(
        self, df: DataFrame, dedup_key: Sequence[str], batch_id: int
    ) -> DataFrame:
        """Deduplicate ``df`` and drop keys written by earlier batches. Rows sharing a key must be exact duplicates."""
        return df.distinct().join(
            self.read(df, before=batch_id).select(*dedup_key),
            list(dedup_key),
            "left_anti",
        )


class UpsertTable:
    """A keyed table partitioned by the date of ``dated_by``. An upsert rewrites only the affected partitions."""

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: str,
        key: Sequence[str],
        dated_by: str = "window_start",
    ):
        self._table = store.Table(spark, path, f"{schema}, day DATE", "day", key)
        self._day = f"date({dated_by}) AS day"

    def has(self, batch_id: int) -> bool:
        """Return whether ``batch_id`` is the most recently committed batch."""
        return self._table.has(batch_label(batch_id))

    def is_empty(self) -> bool:
        return not self._table.entry().folders

    def upsert(self, df: DataFrame, batch_id: int) -> None:
        self._table.upsert(df.selectExpr("*", self._day), batch_label(batch_id))

    def read(self) -> DataFrame:
        return self._table.read().drop("day")

    def read_keys_of(self, updates_df: DataFrame) -> DataFrame:
        return self._table.read_keys_of(updates_df.selectExpr("*", self._day)).drop(
            "day"
        )


def batch_label(batch_id: int) -> str:
    return f"batch-{batch_id}"
