"""Streaming jobs whose sources must be polled before new input is visible to the stream."""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from emberwatch.streaming.runner import LiveJob
from emberwatch.workspace import new_folder


@dataclass(frozen=True, kw_only=True)
class PollingJob(LiveJob):
    """A job whose first companion query is a timer that calls ``poll`` repeatedly and therefore never catches up."""

    poll: Callable[[], None]

    def catch_up(self) -> DataFrame:
        timer_query, *other_queries = self.companions
        if error := timer_query.exception():
            raise error
        self.poll()
        return LiveJob(self.query, self.results, other_queries).catch_up()


def start_polling(
    spark: SparkSession,
    poll: Callable[[], None],
    job_factory: Callable[[], LiveJob],
    interval: str | None = None,
) -> LiveJob:
    """Poll once and start the job. If ``interval`` is set, keep polling in the background until the job is stopped."""
    poll()
    job = job_factory()
    if not interval:
        return job
    rate_stream = (
        spark.readStream.format("rate-micro-batch").option("rowsPerBatch", 1).load()
    )
    writer = rate_stream.writeStream.foreachBatch(lambda *_: poll()).trigger(
        processingTime=interval
    )
    timer_query = writer.option(
        "checkpointLocation", new_folder(spark, "timer")
    ).start()
    return PollingJob(job.query, job.results, [timer_query, *job.companions], poll=poll)
