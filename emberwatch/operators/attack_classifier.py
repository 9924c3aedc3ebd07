"""Attack type classification, trained on incidents labelled by analysts."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import RandomForestClassifier
from pyspark.ml.feature import StringIndexer
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from emberwatch.functions.events import (
    CLIENT_KEY,
    FAILED_LOGIN,
    SERVER_ERROR,
    SUCCESSFUL_LOGIN,
    WEB_PROBE,
)
from emberwatch.functions.text import quote
from emberwatch.operators.learning import fit_without_summary, order_deterministically
from emberwatch.operators.timeline import with_sums_between
from emberwatch.session import run_concurrently

SEED = 42

INJECTION = quote(r"(?i)'|%27|--|;|\b(?:union|select|sleep)\b")

# Signals summed over an incident's time range, for its own IP address and for its whole log source.
CLIENT_SIGNALS = {
    "failures": FAILED_LOGIN,
    "successes": SUCCESSFUL_LOGIN,
    "password_logins": "auth_type = 'password'",
    "privileged_logins": "user_name RLIKE '(?i)^(?:root|admin)'",
    "host_changes": "action IN ('process_creation', 'service_installed')",
    "with_port": "port IS NOT NULL",
    "with_account": "user_name IS NOT NULL",
    "requests": "path IS NOT NULL",
    "probes": WEB_PROBE,
    "server_errors": SERVER_ERROR,
    "injections": f"path RLIKE {INJECTION}",
    "path_length": "length(path)",
    "size_digits": "length(string(bytes_sent))",
}
SOURCE_SIGNALS = {"source_failures": FAILED_LOGIN, "source_server_errors": SERVER_ERROR}

# Signals summed for the IP address, across all sources, over the 30 days before the incident.
HISTORY_SIGNALS = {"past_failures": FAILED_LOGIN, "past_successes": SUCCESSFUL_LOGIN}


def build_incident_features(incidents: DataFrame, events: DataFrame) -> DataFrame:
    """Add a ``signals`` feature array covering client and source activity during each incident, and the IP's history.

    Source-level features are needed because a distributed flood shows in aggregate traffic, not in any single IP.
    History features distinguish a regular user's mistyped password from password guessing by an unknown client.
    """
    time_ranges = incidents.selectExpr(
        "incident_id",
        *CLIENT_KEY,
        "start_ts",
        "end_ts",
        "start_ts - INTERVAL '30' DAY AS since",
    )

    def sum_signals(
        key: Sequence[str], start_column: str, end_column: str, signals: dict[str, str]
    ) -> DataFrame:
        return with_sums_between(
            time_ranges, events, key, start_column, end_column, signals
        ).select("incident_id", *signals)

    client_sums, source_sums, history_sums = run_concurrently(
        incidents.sparkSession,
        lambda: sum_signals(
            CLIENT_KEY, "start_ts", "end_ts", {"events": "1", **CLIENT_SIGNALS}
        ),
        lambda: sum_signals(
            ["source_name"],
            "start_ts",
            "end_ts",
            {"source_events": "1", **SOURCE_SIGNALS},
        ),
        lambda: sum_signals(
            ["source_ip"], "since", "start_ts", {"past_events": "1", **HISTORY_SIGNALS}
        ),
    )
    duration_minutes = "greatest((end_ts - start_ts) DIV INTERVAL '1' MINUTE, 1)"
    feature_exprs = [
        "double(events)",
        duration_minutes,
        "hour(start_ts)",
        f"events / {duration_minutes}",
        f"(source_events - events) / {duration_minutes}",
        *(f"{name} / greatest(events, 1)" for name in CLIENT_SIGNALS),
        *(f"{name} / greatest(source_events, 1)" for name in SOURCE_SIGNALS),
        "past_events",
        *(f"{name} / greatest(past_events, 1)" for name in HISTORY_SIGNALS),
    ]
    enriched = (
        incidents.join(client_sums, "incident_id")
        .join(source_sums, "incident_id")
        .join(history_sums, "incident_id")
    )
    return enriched.selectExpr(
        *incidents.columns, f"array({', '.join(feature_exprs)}) AS signals"
    )


def train_attack_classifier(incident_features: DataFrame) -> PipelineModel | None:
    """Train a random forest on the labelled incidents, or return None if there are none."""
    training = order_deterministically(
        incident_features.filter("attack_type IS NOT NULL"), "incident_id"
    )
    if training is None:
        return None
    stages = [
        StringIndexer(
            inputCol="attack_type", outputCol="label", stringOrderType="alphabetAsc"
        ),
        RandomForestClassifier(
            numTrees=40, maxDepth=8, minInstancesPerNode=2, seed=SEED
        ),
    ]
    return fit_without_summary(
        Pipeline(stages=stages),
        training.withColumn("features", array_to_vector(expr("signals"))),
    )


def classify_attacks(
    incident_features: DataFrame, model: PipelineModel | None
) -> DataFrame:
    """Return each incident's ``predicted_type`` and ``confidence``; both are null if ``model`` is None."""
    # Without a label column the model skips its indexer, which would fail on unseen labels.
    unlabelled = incident_features.withColumnRenamed("attack_type", "known_type")
    if model is None:
        predicted = "string(NULL)"
        confidence = "double(NULL)"
    else:
        scored = model.transform(
            unlabelled.withColumn("features", array_to_vector(expr("signals")))
        )
        unlabelled = scored.withColumn("chances", vector_to_array(expr("probability")))
        predicted = (
            f"array({', '.join(map(quote, model.stages[0].labels))})[int(prediction)]"
        )
        confidence = "round(array_max(chances), 9)"
    return unlabelled.selectExpr(
        "incident_id",
        "known_type AS attack_type",
        f"{predicted} AS predicted_type",
        f"{confidence} AS confidence",
    )


def compute_precision_recall(predictions: DataFrame) -> DataFrame:
    """Compute precision and recall per attack type over the labelled incidents."""
    return (
        predictions.filter("attack_type IS NOT NULL")
        .selectExpr(
            "attack_type = predicted_type AS hit",
            "stack(2, attack_type, true, predicted_type, false) AS (attack_type, is_label)",
        )
        .filter("attack_type IS NOT NULL")
        .groupBy("attack_type")
        .agg(
            expr("count_if(is_label) AS labelled"),
            expr("count_if(NOT is_label) AS predicted"),
            expr("count_if(is_label AND hit) AS correct"),
        )
        .selectExpr(
            "*",
            "try_divide(correct, predicted) AS precision",
            "try_divide(correct, labelled) AS recall",
        )
    )
