"""Notify responders when an alert storm ends.

One query flags each submission as kept or suppressed. A second tracks open storms as Spark session windows, which the
watermark closes. Any arrival advances the watermark, so a storm can close without another alert of the same type and
IP address. Neither query sends all of a storm's rows to a single task.
"""

from __future__ import annotations

from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr, session_window

from emberwatch.functions.times import MICROS_PER_SECOND, from_micros, to_micros
from emberwatch.operators.alerts import (
    COMPLETE_SUBMISSION,
    DEDUP_KEY,
    DEDUP_WINDOW_SECONDS,
    SUBMISSION_ORDER,
)
from emberwatch.sources.tables import read_table
from emberwatch.streaming.alerts import AlertDeduplicator
from emberwatch.streaming.outputs import AppendOnlyTable
from emberwatch.streaming.runner import (
    LiveJob,
    replay_in_order,
    start_appending,
    start_job,
)
from emberwatch.workspace import output_folder

QUIET_SECONDS = 300


def detect_ended_storms(
    flagged_stream: DataFrame, quiet_seconds: float = QUIET_SECONDS
) -> DataFrame:
    """Return a stream of end-of-storm notifications. Input must be in arrival order and flagged with ``is_kept``.

    A storm is a session of two or more submissions with the same type and IP address, separated by gaps shorter than
    ``quiet_seconds``. It is emitted once any submission arrives strictly after the storm's trailing quiet period.
    """
    gap_micros = round(quiet_seconds * MICROS_PER_SECOND)
    if gap_micros < 2:
        raise ValueError(
            f"The quiet period must be longer than {quiet_seconds} seconds."
        )
    # Watermarks have millisecond precision, so scale each microsecond to a millisecond. Spark merges rows exactly one
    # gap apart and closes a session that ends exactly at the watermark; the two offsets make both bounds exclusive.
    return (
        flagged_stream.selectExpr(
            "*", f"timestamp_millis({to_micros('received_at')}) AS stretched"
        )
        .withWatermark("stretched", "2 milliseconds")
        .groupBy(
            *DEDUP_KEY, session_window("stretched", f"{gap_micros - 1} milliseconds")
        )
        .agg(
            expr(f"min(struct({', '.join(SUBMISSION_ORDER)})) AS first"),
            expr(f"max({to_micros('received_at')}) AS last"),
            expr("count(*) AS alert_count"),
            expr("count_if(NOT is_kept) AS suppressed"),
        )
        .filter("alert_count > 1")
        .selectExpr(
            "first.submission_id AS first_submission_id",
            *DEDUP_KEY,
            "first.received_at AS started_at",
            f"{from_micros(f'last + {gap_micros}')} AS ended_at",
            "alert_count",
            "suppressed",
        )
    )


def start_storm_endings(
    submissions: DataFrame,
    folder: str,
    quiet_seconds: float = QUIET_SECONDS,
    window_seconds: float = DEDUP_WINDOW_SECONDS,
    interval: str | None = None,
) -> LiveJob:
    """Append a notification to ``endings`` for each storm that ends. The input stream must be in arrival order.

    Submissions missing a type or timestamp are ignored. ``window_seconds`` is the deduplication window.
    """
    spark = submissions.sparkSession
    valid_df = submissions.filter(COMPLETE_SUBMISSION).select(
        *SUBMISSION_ORDER, *DEDUP_KEY, "ts"
    )
    flagged = AppendOnlyTable.shaped_like(
        valid_df.selectExpr("*", "true AS is_kept"), f"{folder}/judged"
    )
    stream = (
        spark.readStream.schema(flagged.schema)
        .option("recursiveFileLookup", True)
        .parquet(f"{flagged.path}/*")
    )
    endings = detect_ended_storms(stream, quiet_seconds)
    deduplicator = AlertDeduplicator(spark, folder, window_seconds)

    def flag_duplicates(batch_df: DataFrame, batch_id: int) -> None:
        def write_flags(deduplicated_df: DataFrame) -> None:
            flags_df = deduplicated_df.selectExpr(*SUBMISSION_ORDER, "true AS is_kept")
            flagged.append(
                batch_df.join(flags_df, list(SUBMISSION_ORDER), "left").fillna(False),
                batch_id,
            )

        deduplicator.take(batch_df, batch_id, write_flags)

    dedup_job = start_job(valid_df, folder, flag_duplicates, flagged.read, interval)
    if not interval:
        dedup_job.query.awaitTermination()
    return replace(
        start_appending(endings, folder, "endings", interval),
        companions=[dedup_job.query],
    )


def stream_storm_endings(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    quiet_seconds: float = QUIET_SECONDS,
    num_loads: int = 2,
) -> DataFrame:
    """Replay the submissions as a stream and return the time range and alert counts of each storm that ends."""
    folder = output_folder(spark, output_dir)
    submissions = read_table(spark, data_dir, "incoming_alerts")
    replay_df = submissions.select(*SUBMISSION_ORDER, *DEDUP_KEY, "ts")

    def start_detection(stream: DataFrame) -> LiveJob:
        return start_storm_endings(stream, folder, quiet_seconds)

    return replay_in_order(
        replay_df, "submission_id", folder, start_detection, num_loads
    )
