"""Shared training utilities for the supervised models."""

from __future__ import annotations

from pyspark.ml import Estimator, Model
from pyspark.sql import DataFrame

from emberwatch.workspace import checkpoint, new_folder

TRAINING_ROWS_PER_TASK = 50_000


def order_deterministically(df: DataFrame, id_column: str) -> DataFrame | None:
    """Partition and sort by ``id_column`` so that training is reproducible. Return None if ``df`` is empty."""
    row_count = df.count()
    if row_count == 0:
        return None
    return checkpoint(
        df.repartition(
            row_count // TRAINING_ROWS_PER_TASK + 2, id_column
        ).sortWithinPartitions(id_column)
    )


def fit_without_summary(estimator: Estimator, training_df: DataFrame) -> Model:
    """Fit a model, then save and reload it to drop its training summary.

    The summary references the session, which Spark 4.1 cannot serialise once any of its jobs has observed metrics.
    """
    model = estimator.fit(training_df)
    model_path = new_folder(training_df.sparkSession, "model")
    model.save(model_path)
    return type(model).load(model_path)
