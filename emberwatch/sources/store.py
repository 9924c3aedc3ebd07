"""Crash-safe Parquet tables: each write goes to a new version folder and is then committed via the version pointer."""

from __future__ import annotations

from collections.abc import Callable, Collection, Mapping, Sequence
from dataclasses import dataclass, field
from urllib.parse import unquote

from pyspark.sql import DataFrame, DataFrameReader, SparkSession
from pyspark.sql.functions import expr
from pyspark.sql.types import StructType

from emberwatch.session import session_defaults
from emberwatch.sources.filesystem import list_matching_paths
from emberwatch.sources.tables import empty_table
from emberwatch.sources.versions import (
    VersionPointer,
    commit_pointer,
    read_current_pointer,
    new_version_folder,
)
from emberwatch.workspace import release, stage

# Optional hook applied just before a write, e.g. to collect row counts.
Watch = Callable[[DataFrame], DataFrame] | None

NULL_PARTITION = "__HIVE_DEFAULT_PARTITION__"

# File open overhead dominates small writes to many partitions, so limit AQE coalescing to keep them parallel.
PARTITIONED_WRITE_SETTINGS = {
    "spark.sql.adaptive.coalescePartitions.minPartitionSize": "4k"
}


def write_version(
    rows: DataFrame,
    path: str,
    folder: str,
    partition_by: str | None = None,
    **options: object,
) -> None:
    """Write ``rows`` to a new version ``folder`` under ``path``. ``options`` are passed to the Spark writer."""
    with session_defaults(
        rows.sparkSession, PARTITIONED_WRITE_SETTINGS if partition_by else {}
    ):
        rows.write.format("parquet").save(
            f"{path}/{folder}", partitionBy=partition_by, **options
        )


def listing_settings(spark: SparkSession) -> dict[str, str]:
    """Return Spark settings that run partition discovery with one task per core instead of one per folder."""
    num_cores = spark.sparkContext.defaultParallelism
    return {"spark.sql.sources.parallelPartitionDiscovery.parallelism": str(num_cores)}


def read_folders(
    spark: SparkSession, reader: DataFrameReader, folders: Sequence[str]
) -> DataFrame:
    """Load partitioned folders with a preconfigured reader."""
    with session_defaults(spark, listing_settings(spark)):
        return reader.load(list(folders))


def get_partition_value(folder: str) -> str:
    """Return the partition value of a version pointer's folder, or an empty string if null or unpartitioned."""
    value = unquote("".join(folder.split("/")[2:]).partition("=")[2])
    return "" if value == NULL_PARTITION else value


@dataclass(frozen=True)
class Table:
    """A versioned Parquet table, optionally partitioned by one column.

    Providing ``schema`` allows reads before the first write. ``key`` lists the key columns for ``upsert``.
    ``gather`` rebalances by the partition column to reduce small files; tables with a few large partitions can skip it.
    ``options`` are passed to Spark's Parquet writer.
    """

    spark: SparkSession
    path: str
    schema: str | None = None
    partition_by: str | None = None
    key: Sequence[str] = ()
    gather: bool = True
    options: Mapping[str, object] = field(default_factory=dict, compare=False)

    @classmethod
    def shaped_like(
        cls,
        rows: DataFrame,
        path: str,
        partition_by: str | None = None,
        key: Sequence[str] = (),
        gather: bool = True,
    ) -> Table:
        """Return a table at ``path`` with the schema of a batch or streaming DataFrame."""
        return cls(
            rows.sparkSession,
            path,
            rows.schema.toNullable().toDDL(),
            partition_by,
            key,
            gather,
        )

    @property
    def partition_text(self) -> str:
        """SQL expression for a row's partition value, in the format returned by ``get_partition_value``."""
        return f"coalesce(string({self.partition_by or 'NULL'}), '')"

    def entry(self) -> VersionPointer:
        """Return the current version pointer. Its number is 0 before the first write."""
        return read_current_pointer(self.spark, self.path)

    def has(self, label: str) -> bool:
        """Return whether the latest labelled write used ``label``."""
        return self.entry().label == label

    def read(self, partitions_of: DataFrame | None = None) -> DataFrame:
        """Read the current version. If ``partitions_of`` is given, prune to its partitions before listing files."""
        return self.rows_in(self._folders(partitions_of))

    def read_keys_of(self, updates: DataFrame) -> DataFrame:
        """Read the current rows whose key appears in ``updates``."""
        return self._by_key(self.read(partitions_of=updates), updates, "left_semi")

    def empty(self) -> DataFrame:
        """Return an empty DataFrame with the table's schema."""
        return self.rows_in([])

    def rows_in(self, folders: Sequence[str]) -> DataFrame:
        """Read a subset of the folders listed in the version pointer."""
        if not (schema := self.schema or self.entry().columns):
            raise FileNotFoundError(f"Nothing has been written to {self.path}.")
        if not folders:
            return empty_table(self.spark, schema)
        read_schema = StructType.fromDDL(f"{schema}, version STRING")
        reader = (
            self.spark.read.format("parquet")
            .schema(read_schema)
            .option("basePath", f"{self.path}/_versions")
        )
        rows = read_folders(
            self.spark, reader, [f"{self.path}/{folder}" for folder in folders]
        )
        return rows.selectExpr(*read_schema.names[:-1])

    def write(
        self,
        rows: DataFrame,
        replacing: Collection[str] = (),
        label: str | None = None,
        watch: Watch = None,
    ) -> None:
        """Write ``rows`` to new folders, then commit a pointer that adds them and drops those in ``replacing``."""
        pointer = self.entry()
        new_folders = [version := new_version_folder(pointer)]
        # The rebalance hint still splits skewed partitions.
        output_df = (
            rows.hint("rebalance", self.partition_by)
            if self.partition_by and self.gather
            else rows
        )
        write_version(
            watch(output_df) if watch else output_df,
            self.path,
            version,
            self.partition_by,
            **self.options,
        )
        if self.partition_by:
            partitions = list_matching_paths(self.spark, f"{self.path}/{version}/*=*")
            new_folders = [
                f"{version}/{partition.rpartition('/')[2]}" for partition in partitions
            ]
        folders = sorted({*pointer.folders, *new_folders} - set(replacing))
        schema = self.schema or rows.schema.toNullable().toDDL()
        commit_pointer(
            self.spark,
            self.path,
            pointer,
            folders=folders,
            label=label or pointer.label,
            columns=schema,
        )

    def replace(
        self, rows: DataFrame, label: str | None = None, watch: Watch = None
    ) -> None:
        self.write(rows, self.entry().folders, label, watch)

    def append(self, rows: DataFrame, label: str | None = None) -> None:
        """Append rows. Repeating the latest ``label`` is a no-op, which makes retries idempotent."""
        if label is None or not self.has(label):
            self.write(rows, label=label)

    def insert_new(self, rows: DataFrame, key_columns: Sequence[str]) -> None:
        """Deduplicate ``rows`` and insert those with new keys. Rows that share a key must be exact duplicates."""
        existing_keys = self.read(partitions_of=rows).select(*key_columns)
        self.append(rows.distinct().join(existing_keys, list(key_columns), "left_anti"))

    def upsert(self, rows: DataFrame, label: str | None = None) -> None:
        """Upsert ``rows`` by key, rewriting only the affected partitions."""
        if not self.entry().folders:
            self.append(rows, label)
        elif label is None or not self.has(label):
            folders = self._folders(updates := stage(rows))
            self.write(
                self._by_key(self.rows_in(folders), updates, "left_anti").unionByName(
                    updates
                ),
                folders,
                label,
            )
            release(updates)

    def _by_key(self, stored: DataFrame, updates: DataFrame, how: str) -> DataFrame:
        join_keys = updates.selectExpr(*(f"{name} AS _{name}" for name in self.key))
        return stored.join(
            join_keys,
            expr(" AND ".join(f"{name} <=> _{name}" for name in self.key)),
            how,
        )

    def _folders(self, partitions_of: DataFrame | None) -> Sequence[str]:
        folders = self.entry().folders
        if not (folders and self.partition_by) or partitions_of is None:
            return folders
        partition_values = {
            row[0]
            for row in partitions_of.selectExpr(self.partition_text)
            .distinct()
            .collect()
        }
        return [
            folder
            for folder in folders
            if get_partition_value(folder) in partition_values
        ]


def publish(
    rows: DataFrame,
    path: str,
    partition_by: str | None = None,
    gather: bool = True,
    watch: Watch = None,
) -> DataFrame:
    """Replace the contents of the Parquet table at ``path`` with ``rows`` and read them back."""
    table = Table.shaped_like(rows, path, partition_by, gather=gather)
    table.replace(rows, watch=watch)
    return table.read()


def publish_once(
    spark: SparkSession, make_rows: Callable[[], DataFrame], path: str
) -> DataFrame:
    """Read the table at ``path``, computing and publishing it first if it has no committed version."""
    table = Table(spark, path)
    return table.read() if table.entry().number else publish(make_rows(), path)
