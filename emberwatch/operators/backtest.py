"""Backtesting of a detection rule against analyst labels, for threshold tuning."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame

from emberwatch.functions.events import CLIENT_KEY, FAILED_LOGIN
from emberwatch.functions.times import floor_time
from emberwatch.operators.series import count_by_address
from emberwatch.operators.timeline import with_sums_between


def backtest_brute_force(
    events: DataFrame,
    incidents: DataFrame,
    thresholds: Sequence[int] = (5, 10, 20, 40),
    window_minutes: int = 5,
) -> DataFrame:
    """Compute the brute-force rule's confusion matrix, precision and recall on labelled incidents, per threshold.

    An incident is flagged if any window that overlaps it is above the threshold.
    """
    failure_counts = count_by_address(
        events.filter(FAILED_LOGIN), window_minutes
    ).withColumnRenamed("window_start", "ts")
    labelled = incidents.filter("attack_type IS NOT NULL").selectExpr(
        "incident_id",
        *CLIENT_KEY,
        f"{floor_time('start_ts', window_minutes)} AS first_window",
        "end_ts",
        "attack_type = 'brute_force' AS positive",
    )
    predicates = {
        f"above_{threshold}": f"event_count > {threshold}" for threshold in thresholds
    }
    evaluated = with_sums_between(
        labelled,
        failure_counts.filter(f"event_count > {min(thresholds)}"),
        CLIENT_KEY,
        "first_window",
        "end_ts",
        predicates,
    )
    confusion_matrices = ", ".join(
        f"""struct({threshold} AS threshold,
                   count_if(positive AND above_{threshold} > 0) AS true_positives,
                   count_if(NOT positive AND above_{threshold} > 0) AS false_positives,
                   count_if(positive AND above_{threshold} = 0) AS false_negatives,
                   count_if(NOT positive AND above_{threshold} = 0) AS true_negatives)"""
        for threshold in thresholds
    )
    return evaluated.selectExpr(f"inline(array({confusion_matrices}))").selectExpr(
        "*",
        "try_divide(true_positives, true_positives + false_positives) AS precision",
        "try_divide(true_positives, true_positives + false_negatives) AS recall",
    )
