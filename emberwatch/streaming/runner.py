"""Helpers for starting and resuming streaming jobs and replaying data through them."""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass
from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from emberwatch.session import session_defaults
from emberwatch.sources.loads import append_arrivals, get_load_end_times
from emberwatch.sources.store import Table, listing_settings
from emberwatch.workspace import release, stage

STREAM_SETTINGS = {
    # Merge sessions within each partition before the shuffle, so an alert storm does not overload a single task.
    "spark.sql.streaming.sessionWindow.merge.sessions.in.local.partition": "true",
}


@dataclass(frozen=True)
class LiveJob:
    """A running streaming query, a reader for its current output, and any upstream or concurrent queries."""

    query: StreamingQuery
    results: Callable[[], DataFrame]
    companions: Sequence[StreamingQuery] = ()

    def finish(self) -> DataFrame:
        """Wait for all queries to terminate and return the results. If one fails, stop the others."""
        try:
            active_queries = [*self.companions, self.query]
            while active_queries:
                active_queries = [
                    query
                    for query in active_queries
                    if not query.awaitTermination(timeout=1)
                ]
        finally:
            self.stop()
        return self.results()

    def catch_up(self) -> DataFrame:
        """Wait until all available input is processed and return the results. The job keeps running."""
        for query in (*self.companions, self.query):
            # The first call may rely on a file listing that began before the latest files arrived; the second cannot.
            query.processAllAvailable()
            query.processAllAvailable()
        return self.results()

    def stop(self) -> None:
        for query in (*self.companions, self.query):
            query.stop()


def start_job(
    stream: DataFrame,
    folder: str,
    write_batch: Callable[[DataFrame, int], object],
    read_results: Callable[[], DataFrame],
    interval: str | None = None,
    cache: bool = True,
) -> LiveJob:
    """Start a query that passes each micro-batch and its ID to ``write_batch``.

    The query triggers every ``interval`` or, if that is unset, processes the available input and stops. A batch
    replayed after a restart has the same ID and rows as before.

    With ``cache``, each batch is materialized once and skipped if empty. It is staged as Parquet to bound the split
    size, whereas Spark's cache would give a single task all the rows that one input split expands into.
    """

    def on_batch(batch_df: DataFrame, batch_id: int) -> None:
        df = stage(batch_df) if cache else batch_df
        try:
            if not cache or not df.isEmpty():
                write_batch(df, batch_id)
        finally:
            release(df)

    return LiveJob(
        _start(
            stream,
            stream.writeStream.foreachBatch(on_batch),
            f"{folder}/progress",
            interval,
        ),
        read_results,
    )


def start_appending(
    stream: DataFrame,
    folder: str,
    name: str,
    interval: str | None = None,
    partition_by: Sequence[str] = (),
) -> LiveJob:
    """Append a stream to the Parquet table ``name`` using Spark's exactly-once file sink."""
    path = f"{folder}/{name}"
    reader = stream.sparkSession.read.schema(stream.schema)
    writer = (
        stream.writeStream.format("parquet")
        .partitionBy(*partition_by)
        .option("path", path)
    )
    return LiveJob(
        _start(stream, writer, f"{folder}/{name}_progress", interval),
        lambda: reader.parquet(path),
    )


def replay_in_order(
    df: DataFrame,
    id_column: str,
    folder: str,
    job_factory: Callable[[DataFrame], LiveJob],
    num_loads: int,
) -> DataFrame:
    """Replay stored rows through a job that requires ``received_at`` order, and return its results.

    A table's files are unordered, so the rows are appended to an inbox table one time range at a time,
    and the job is resumed after each load.
    """
    inbox = Table(df.sparkSession, f"{folder}/inbox")
    reader = df.sparkSession.readStream.schema(df.schema).option(
        "recursiveFileLookup", True
    )
    for end_time in get_load_end_times(df, "received_at", num_loads) or [
        datetime(1970, 1, 1)
    ]:
        append_arrivals(inbox, df, id_column, end_time)
        versions = ",".join(
            version_dir.rpartition("/")[2] for version_dir in inbox.entry().folders
        )
        result_df = job_factory(
            reader.parquet(f"{inbox.path}/_versions/{{{versions}}}")
        ).finish()
    return result_df


def _start(
    stream: DataFrame,
    writer: DataStreamWriter,
    checkpoint_dir: str,
    interval: str | None,
) -> StreamingQuery:
    spark = stream.sparkSession
    writer = (
        writer.trigger(processingTime=interval)
        if interval
        else writer.trigger(availableNow=True)
    )
    with session_defaults(spark, {**STREAM_SETTINGS, **listing_settings(spark)}):
        return writer.option("checkpointLocation", checkpoint_dir).start()
