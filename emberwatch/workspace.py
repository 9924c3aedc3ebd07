"""Materialize intermediate results in shared cluster storage so they survive executor loss."""

from __future__ import annotations

import tempfile
import uuid
from weakref import WeakKeyDictionary

from pyspark.sql import DataFrame, SparkSession

from emberwatch.sources.filesystem import get_fs_and_path

_staged_folders: WeakKeyDictionary[DataFrame, str] = WeakKeyDictionary()


def shared_folder(spark: SparkSession) -> str:
    """The folder named by ``spark.checkpoint.dir``. Only a local session may leave that unset."""
    sc = spark.sparkContext
    current_checkpoint_dir = sc.getCheckpointDir()
    folder = spark.conf.get("spark.checkpoint.dir", None) or current_checkpoint_dir
    if folder is None:
        if not sc.master.startswith("local"):
            raise RuntimeError(
                "Set spark.checkpoint.dir to a folder that all executors can reach."
            )
        folder = tempfile.mkdtemp(prefix="emberwatch-")
    if current_checkpoint_dir is None:
        sc.setCheckpointDir(folder)
    return folder.rstrip("/")


def new_folder(spark: SparkSession, prefix: str) -> str:
    """Return a unique path under the shared directory."""
    return f"{shared_folder(spark)}/emberwatch/{prefix}-{uuid.uuid4().hex}"


def output_folder(spark: SparkSession, output_dir: str | None) -> str:
    """Return ``output_dir`` if provided, otherwise a new unique output path."""
    return output_dir.rstrip("/") if output_dir else new_folder(spark, "output")


def checkpoint(df: DataFrame) -> DataFrame:
    """Eagerly checkpoint ``df`` for reuse by multiple consumers that each read most of its columns."""
    shared_folder(df.sparkSession)
    return df.checkpoint()


def stage(df: DataFrame) -> DataFrame:
    """Materialize ``df`` like ``checkpoint``, but as Parquet for column pruning, pushdown and accurate size estimates."""
    folder = new_folder(df.sparkSession, "stage")
    df.write.parquet(folder)
    staged_df = df.sparkSession.read.schema(df.schema).parquet(folder)
    _staged_folders[staged_df] = folder
    return staged_df


def release(*dfs: DataFrame) -> None:
    """Delete the staging directories of DataFrames that will not be read again. Unstaged DataFrames are ignored."""
    for df in dfs:
        if folder := _staged_folders.pop(df, None):
            filesystem, hadoop_path = get_fs_and_path(df.sparkSession, folder)
            filesystem.delete(hadoop_path, True)
