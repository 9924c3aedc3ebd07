"""Save and load trained MLlib models. Each save supersedes the previous model for all readers."""

from __future__ import annotations

import uuid

from pyspark.ml import PipelineModel
from pyspark.sql import SparkSession

from emberwatch.sources.store import Table


def save_model(spark: SparkSession, model: PipelineModel | None, path: str) -> None:
    """Save the model to a new directory, then update the current-model pointer. Passing None clears the pointer."""
    name = f"model-{uuid.uuid4().hex}"
    if model is not None:
        model.save(f"{path}/{name}")
    _get_pointer_table(spark, path).replace(
        spark.range(0, int(model is not None), 1, 1).selectExpr(f"'{name}' AS name")
    )


def load_model(spark: SparkSession, path: str) -> PipelineModel | None:
    """Load the latest model saved under ``path``, or return None if there is none."""
    pointer = _get_pointer_table(spark, path).read().first()
    return PipelineModel.load(f"{path}/{pointer.name}") if pointer else None


def _get_pointer_table(spark: SparkSession, path: str) -> Table:
    return Table(spark, f"{path}/current", "name STRING")
