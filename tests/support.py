"""Helpers for building test inputs and comparing results."""

from __future__ import annotations

import math
from collections.abc import Callable, Iterable, Iterator, Mapping, Sequence
from contextlib import contextmanager
from datetime import datetime, timedelta
from pathlib import Path
from typing import Any

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from emberwatch.sources import store
from emberwatch.sources.tables import SCHEMAS

Record = dict[str, Any]

# Midnight before the daylight saving gap in the test session's time zone.
START = datetime(2024, 3, 10)


def at(seconds: float = 0, **kwargs: float) -> datetime:
    return START + timedelta(seconds=seconds, **kwargs)


def make_arrow_table(
    schema: str, rows: Iterable[Mapping[str, Any] | Sequence[Any]]
) -> pa.Table:
    """Build an Arrow table from tuples or mappings (which may omit columns), given DDL or an input table name."""
    arrow_schema = to_arrow_schema(StructType.fromDDL(SCHEMAS.get(schema, schema)))
    records = [
        (
            row
            if isinstance(row, Mapping)
            else dict(zip(arrow_schema.names, row, strict=True))
        )
        for row in rows
    ]
    return pa.Table.from_pylist(records, arrow_schema)


def make_df(
    spark: SparkSession, schema: str, rows: Iterable[Mapping[str, Any] | Sequence[Any]]
) -> DataFrame:
    return spark.createDataFrame(
        make_arrow_table(schema, rows), SCHEMAS.get(schema, schema)
    )


def make_event_rows(*groups: Iterable[Record]) -> list[Record]:
    """Build event rows with sequential IDs, a default source and IP, and `received_at` defaulting to event time."""
    defaults = {"source_name": "gate", "log_type": "ssh_auth", "source_ip": "10.0.0.1"}
    rows = [row for group in groups for row in group]
    return [
        {"event_id": n, "received_at": row.get("ts") or START, **defaults, **row}
        for n, row in enumerate(rows)
    ]


def write_tables(folder: Path, **tables: Sequence[Record | Sequence[Any]]) -> str:
    """Write each input table as three Parquet files and return the directory. Omitted tables are written empty."""
    for name in SCHEMAS:
        (folder / f"{name}.parquet").mkdir(parents=True)
        for part in range(3):
            arrow_table = make_arrow_table(name, tables.get(name, [])[part::3])
            pq.write_table(
                arrow_table, folder / f"{name}.parquet" / f"part-{part}.parquet"
            )
    return str(folder)


def read_stored_rows(data_dir: str, table_name: str) -> list[Record]:
    return pq.read_table(f"{data_dir}/{table_name}.parquet").to_pylist()


def run_sql(data_dir: str, query: str) -> list[Record]:
    """Run a DuckDB query against the input tables in `data_dir` and return its rows."""
    with duckdb.connect() as connection:
        for name in SCHEMAS:
            path = Path(data_dir, f"{name}.parquet")
            files = path / "*.parquet" if path.is_dir() else path
            connection.execute(
                f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{files}')"
            )
        result = connection.sql(query)
        return [dict(zip(result.columns, row)) for row in result.fetchall()]


def collect_records(df: DataFrame) -> list[Record]:
    return [row.asDict(recursive=True) for row in df.collect()]


def values(df: DataFrame, *columns: str) -> list[Any]:
    """Collect sorted values: scalars for one column, tuples for multiple columns."""
    aliases = [f"value_{i}" for i in range(len(columns))]
    rows = df.selectExpr(*columns).toDF(*aliases).orderBy(*aliases).collect()
    return [row[0] if len(columns) == 1 else tuple(row) for row in rows]


def assert_same_rows(actual: Sequence[Record], expected: Sequence[Record]) -> None:
    """Assert that columns and values match, ignoring row order and comparing floats with a 1e-9 tolerance."""
    assert len(actual) == len(
        expected
    ), f"{len(actual)} rows instead of {len(expected)}"
    for row, expected_row in zip(
        sorted(actual, key=_sort_key), sorted(expected, key=_sort_key)
    ):
        assert list(row) == list(
            expected_row
        ), f"columns {list(row)} instead of {list(expected_row)}"
        assert all(
            _values_match(row[name], expected_row[name]) for name in row
        ), f"{row} != {expected_row}"


def bytes_sent_to_driver(spark: SparkSession, action: Callable[[], object]) -> int:
    """Return the total size in bytes of the task results produced while `action` runs in a local session."""
    metric_sources = (
        spark.sparkContext._jsc.sc().env().metricsSystem().getSourcesByName("executor")
    )
    result_size = metric_sources.head().metricRegistry().counter("resultSize")
    bytes_before = result_size.getCount()
    action()
    return result_size.getCount() - bytes_before


@contextmanager
def stop_before_writing(table_name: str) -> Iterator[None]:
    """Simulate an application crash just before `table_name` is written, and assert that the block raises."""
    write_version = store.write_version

    def write_or_fail(df, path, *args, **kwargs):
        if path.endswith(f"/{table_name}"):
            raise InterruptedError("stopped on purpose")
        return write_version(df, path, *args, **kwargs)

    with pytest.MonkeyPatch.context() as patch, pytest.raises(
        Exception, match="stopped on purpose"
    ):
        patch.setattr(store, "write_version", write_or_fail)
        yield


class FileFeed:
    """Simulate a file source by appending files to one input table, with an output directory for the job under test."""

    def __init__(self, folder: Path, table: str, seed_dir: str | None = None):
        seed_tables = {
            name: read_stored_rows(seed_dir, name)
            for name in SCHEMAS
            if seed_dir and name != table
        }
        self.table = table
        self.data_dir = write_tables(folder / "data", **seed_tables)
        self.output = f"{folder}/out"

    def deliver(self, rows: list[Record]) -> None:
        folder = Path(self.data_dir, f"{self.table}.parquet")
        pq.write_table(make_arrow_table(self.table, rows), folder / "_arriving")
        (folder / "_arriving").rename(
            folder / f"more-{len(list(folder.iterdir()))}.parquet"
        )

    def run_with_stops(
        self, rows: list[Record], run_job: Callable[[], DataFrame], last_table: str
    ) -> DataFrame:
        """Process rows in three batches, simulating crashes during the second and before the third is committed."""
        batch_size = len(rows) // 3
        self.deliver(rows[:batch_size])
        run_job()
        self.deliver(rows[batch_size : 2 * batch_size])
        with stop_before_writing(last_table):
            run_job()
        self.deliver(rows[2 * batch_size :])
        run_job()
        uncommit_last_batch(f"{self.output}/progress")
        return run_job()


def uncommit_last_batch(checkpoint_dir: str) -> None:
    """Delete the latest checkpoint commit so the stream replays that batch, as if it crashed before committing."""
    commits_dir = Path(checkpoint_dir, "commits")
    last_batch_id = max(int(commit.name) for commit in commits_dir.glob("[0-9]*"))
    for commit_file in [
        *commits_dir.glob(f"{last_batch_id}*"),
        *commits_dir.glob(f".{last_batch_id}.*"),
    ]:
        commit_file.unlink()


def _sort_key(row: Record) -> str:
    return repr([None if isinstance(value, float) else value for value in row.values()])


def _values_match(actual: Any, expected: Any) -> bool:
    if isinstance(actual, float) and isinstance(expected, float):
        return math.isclose(actual, expected, rel_tol=1e-9, abs_tol=1e-9)
    return type(actual) is type(expected) and actual == expected
