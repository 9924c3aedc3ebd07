"""Split a stored table into incremental loads to replay it in its original arrival order."""

from __future__ import annotations

import uuid
from collections.abc import Callable
from datetime import datetime

from pyspark.sql import DataFrame

from emberwatch.functions.times import timestamp_literal
from emberwatch.sources.store import Table

# A load's label encodes its high watermark, so a single write commits both the rows and the progress.
# The label has a random suffix and also names the directory holding the IDs of rows received exactly at the watermark.
PROGRESS_LABEL = "up-to-%Y%m%dT%H%M%S-%f"


def get_load_end_times(
    rows: DataFrame, time_column: str, num_loads: int
) -> list[datetime]:
    """Return the inclusive end times of equal intervals spanning a time column, or an empty list for empty input."""
    if num_loads < 1:
        raise ValueError(f"There must be at least one load, not {num_loads}.")
    min_time, max_time = rows.selectExpr(
        f"min({time_column})", f"max({time_column})"
    ).first()
    if min_time is None:
        return []
    return sorted(
        {
            min_time + (max_time - min_time) * i // num_loads
            for i in range(1, num_loads + 1)
        }
    )


def split_into_loads(
    rows: DataFrame, time_column: str, num_loads: int
) -> list[DataFrame]:
    """Split the rows into equal time intervals and return one DataFrame per interval, oldest first."""
    end_literals = [
        timestamp_literal(end)
        for end in get_load_end_times(rows, time_column, num_loads)
    ]
    start_filters = ["true", *(f"{time_column} > {end}" for end in end_literals)]
    return [
        rows.filter(f"{start} AND {time_column} <= {end}")
        for start, end in zip(start_filters, end_literals)
    ]


def get_high_watermark(table: Table) -> datetime | None:
    """Return the arrival time up to which ``append_arrivals`` has loaded the table."""
    label = table.entry().label
    return _parse_label_time(label) if label else None


def append_arrivals(
    table: Table,
    rows: DataFrame,
    id_column: str,
    up_to: datetime,
    convert: Callable[[DataFrame], DataFrame] = lambda df: df,
) -> None:
    """Apply ``convert`` to the rows received since the table's last load, through ``up_to``, and write the result.

    Late rows can still arrive with a timestamp equal to the previous high watermark, so each load rereads that
    timestamp and excludes the IDs that were already loaded.
    """
    load_df = rows.filter(f"received_at <= {timestamp_literal(up_to)}")
    if last_label := table.entry().label:
        watermark = _parse_label_time(last_label)
        if watermark > up_to:
            return
        seen_ids_df = table.spark.read.schema(rows.select(id_column).schema).parquet(
            f"{table.path}/_last_ids/{last_label}"
        )
        late_df = rows.filter(f"received_at = {timestamp_literal(watermark)}").join(
            seen_ids_df, id_column, "left_anti"
        )
        if watermark == up_to and late_df.isEmpty():
            return
        load_df = load_df.filter(
            f"received_at > {timestamp_literal(watermark)}"
        ).unionByName(late_df)

    label = f"{up_to.strftime(PROGRESS_LABEL)}-{uuid.uuid4().hex[:8]}"
    last_ids_df = rows.filter(f"received_at = {timestamp_literal(up_to)}").select(
        id_column
    )
    last_ids_df.write.parquet(f"{table.path}/_last_ids/{label}")
    (table.upsert if table.key else table.append)(convert(load_df), label)


def _parse_label_time(label: str) -> datetime:
    return datetime.strptime(label.rpartition("-")[0], PROGRESS_LABEL)
