"""Streaming window counts and anomaly scoring against baselines and models fitted on historical events."""

from __future__ import annotations

from collections.abc import Callable, Sequence
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr
from pyspark.sql.types import StructType

from emberwatch.functions.events import HAS_TIMESTAMP_AND_IP
from emberwatch.functions.times import timestamp_literal
from emberwatch.operators.forest import (
    FEATURES,
    ForestSettings,
    flag_by_trained_forests,
    train_forests,
)
from emberwatch.operators.series import (
    SERIES_KEY,
    SERIES_SCHEMA,
    count_by_address,
    with_window_start,
)
from emberwatch.operators.statistical import compute_baselines, flag_by_zscore
from emberwatch.session import run_concurrently
from emberwatch.sources.store import publish_once
from emberwatch.sources.tables import read_table, stream_table
from emberwatch.streaming.outputs import AppendOnlyTable, UpsertTable
from emberwatch.streaming.runner import LiveJob, start_job
from emberwatch.streaming.totals import ROW_COUNT, start_window_totals
from emberwatch.workspace import checkpoint, output_folder

ON_TIME_CONDITION = (
    "(ts BETWEEN received_at - INTERVAL '1' HOUR AND received_at + INTERVAL '5' MINUTE)"
)
DEFAULT_LIVE_FROM = datetime(2024, 2, 19)


def start_window_counts(
    events: DataFrame, folder: str, interval: str | None = None
) -> LiveJob:
    """Deduplicate an at-least-once event stream and count events per window and IP address.

    Events more than an hour late or more than five minutes in the future are counted separately and stored in
    ``set_aside``. Each batch increments the counts in its own date partitions, so there is no watermark to drop late
    events. Processed event IDs are partitioned by arrival date, and each batch reads only the matching partitions.
    """
    spark = events.sparkSession
    stream = events.filter(HAS_TIMESTAMP_AND_IP).selectExpr(
        "*", "date(received_at) AS received_date"
    )
    seen_ids = AppendOnlyTable(
        spark,
        f"{folder}/counted",
        "event_id BIGINT, received_date DATE",
        "received_date",
    )
    totals = UpsertTable(
        spark,
        f"{folder}/window_counts",
        f"{SERIES_SCHEMA}, set_aside BIGINT",
        SERIES_KEY,
    )
    quarantine = AppendOnlyTable.shaped_like(
        stream, f"{folder}/set_aside", "received_date"
    )

    def write_batch(batch_df: DataFrame, batch_id: int) -> None:
        projected_df = batch_df.selectExpr(
            "event_id",
            "received_date",
            "source_name",
            "ts",
            "source_ip",
            f"{ON_TIME_CONDITION} AS on_time",
        )
        new_events = checkpoint(
            seen_ids.new_among(projected_df, ["event_id"], batch_id)
        )
        counts = count_by_address(
            new_events,
            event_count="count_if(on_time)",
            set_aside="count_if(NOT on_time)",
        )
        sum_exprs = (
            expr(f"sum({name}) AS {name}") for name in ("event_count", "set_aside")
        )
        updates_df = (
            counts.unionByName(totals.read_keys_of(counts))
            .groupBy(*SERIES_KEY)
            .agg(*sum_exprs)
        )
        quarantine_df = (
            batch_df.filter(f"NOT {ON_TIME_CONDITION}")
            .distinct()
            .join(new_events.filter("NOT on_time"), "event_id", "left_semi")
        )
        run_concurrently(
            spark,
            lambda: totals.upsert(updates_df, batch_id),
            lambda: quarantine.append(quarantine_df, batch_id),
            lambda: seen_ids.append(
                new_events.select("event_id", "received_date"), batch_id
            ),
        )

    return start_job(stream, folder, write_batch, totals.read, interval, cache=False)


def start_baseline_scoring(
    events: DataFrame,
    baseline: DataFrame,
    folder: str,
    threshold: float = 3.0,
    interval: str | None = None,
) -> LiveJob:
    """Start computing z-scores for streaming window counts against a static baseline from ``compute_baselines``."""
    schema = "z_score DOUBLE, is_anomaly BOOLEAN"
    return _start_scoring(
        events,
        lambda counts: flag_by_zscore(counts, threshold, baseline),
        schema,
        folder,
        interval,
    )


def start_forest_scoring(
    events: DataFrame,
    forests: DataFrame,
    folder: str,
    features: Sequence[str] = FEATURES,
    interval: str | None = None,
) -> LiveJob:
    """Start scoring streaming window counts with pretrained forests. The stream never updates the models."""
    schema = "anomaly_score DOUBLE, cutoff DOUBLE, is_anomaly BOOLEAN"
    return _start_scoring(
        events,
        lambda df: flag_by_trained_forests(df, forests, features),
        schema,
        folder,
        interval,
    )


def stream_window_counts(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Process the event stream and return window counts of on-time and quarantined (``set_aside``) events."""
    events = stream_table(spark, data_dir, "security_events")
    return start_window_counts(events, output_folder(spark, output_dir)).finish()


def stream_baseline_scoring(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    live_from: datetime = DEFAULT_LIVE_FROM,
) -> DataFrame:
    """Save per-source baselines computed from events before ``live_from``, then score the stream from that time on."""
    folder = output_folder(spark, output_dir)
    historical_counts, live_events = _load_history_and_live_events(
        spark, data_dir, live_from
    )
    baseline = publish_once(
        spark, lambda: compute_baselines(historical_counts), f"{folder}/baselines"
    )
    return start_baseline_scoring(live_events, baseline, folder).finish()


def stream_forest_scoring(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    live_from: datetime = DEFAULT_LIVE_FROM,
    settings: ForestSettings = ForestSettings(),
) -> DataFrame:
    """Save forests trained on events before ``live_from``, then score the stream with the reloaded models."""
    folder = output_folder(spark, output_dir)
    historical_counts, live_events = _load_history_and_live_events(
        spark, data_dir, live_from
    )
    forests = publish_once(
        spark, lambda: train_forests(historical_counts, settings), f"{folder}/forests"
    )
    return start_forest_scoring(
        live_events, forests, folder, settings.features
    ).finish()


def _load_history_and_live_events(
    spark: SparkSession, data_dir: str, live_from: datetime
) -> tuple[DataFrame, DataFrame]:
    historical_events = read_table(spark, data_dir, "security_events").filter(
        f"ts < {timestamp_literal(live_from)}"
    )
    live_events = stream_table(spark, data_dir, "security_events").filter(
        f"ts >= {timestamp_literal(live_from)}"
    )
    return count_by_address(historical_events), live_events


def _start_scoring(
    events: DataFrame,
    score_fn: Callable[[DataFrame], DataFrame],
    score_schema: str,
    folder: str,
    interval: str | None,
) -> LiveJob:
    """Start a job that rescores each window count whenever it changes."""
    windowed_df = with_window_start(events.filter(HAS_TIMESTAMP_AND_IP), 5).select(
        *SERIES_KEY
    )
    schema = f"{SERIES_SCHEMA}, {score_schema}"
    scores = UpsertTable(events.sparkSession, f"{folder}/scores", schema, SERIES_KEY)
    output_columns = StructType.fromDDL(schema).names

    def write_scores(counts: DataFrame, batch_id: int) -> None:
        scores.upsert(score_fn(counts).select(*output_columns), batch_id)

    measures = {"event_count": ROW_COUNT}
    return start_window_totals(
        windowed_df, SERIES_KEY, measures, folder, write_scores, scores.read, interval
    )
