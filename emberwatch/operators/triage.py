"""Rank alerts by true-positive probability using a model trained on analyst verdicts."""

from __future__ import annotations

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import HashingTF
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from emberwatch.functions.alerts import filter_named_entries
from emberwatch.operators.learning import fit_without_summary, order_deterministically


def with_triage_tokens(alerts: DataFrame) -> DataFrame:
    """Add feature ``tokens`` for type, severity, time, network and details/context entries (integers log2-binned)."""
    log_bin_expr = "IF(item.value RLIKE '^[0-9]{1,18}$', string(int(log2(1 + try_cast(item.value AS DOUBLE)))), NULL)"
    entries_expr = (
        f"concat({filter_named_entries('details')}, {filter_named_entries('context')})"
    )
    tokens_expr = f"""array_compact(concat(
        array(concat('type=', alert_type),
              concat('severity=', severity),
              concat('time=', hour(ts) DIV 3),
              concat('weekend=', weekday(ts) > 4),
              concat('anonymous=', source_ip IS NULL),
              concat('network=', substring_index(source_ip, '.', 2))),
        transform({entries_expr}, item -> concat(item.name, '=', coalesce({log_bin_expr}, item.value))),
        transform({entries_expr}, item -> concat(alert_type, ':', item.name, '=', {log_bin_expr}))))"""
    return alerts.selectExpr("*", f"{tokens_expr} AS tokens")


def train_triage_model(alerts: DataFrame) -> PipelineModel | None:
    """Train a logistic regression model on labelled alerts, or return None if there are none."""
    reviewed_alerts = with_triage_tokens(
        alerts.filter("verdict IN ('true_positive', 'false_positive')")
    )
    labelled = reviewed_alerts.selectExpr(
        "alert_no", "tokens", "double(verdict = 'true_positive') AS label"
    )
    training_data = order_deterministically(labelled, "alert_no")
    if training_data is None:
        return None
    stages = [
        HashingTF(
            inputCol="tokens", outputCol="features", numFeatures=2**14, binary=True
        ),
        # Disable standardization so that regularization keeps the weights of rare tokens close to zero.
        LogisticRegression(
            family="binomial",
            regParam=0.002,
            standardization=False,
            maxIter=30,
            tol=1e-4,
        ),
    ]
    return fit_without_summary(Pipeline(stages=stages), training_data)


def triage(alerts: DataFrame, model: PipelineModel | None) -> DataFrame:
    """Add the ``probability`` that each alert is a true positive, defaulting to 0.5 without a model."""
    if model is None:
        return alerts.selectExpr("*", "0.5D AS probability")
    scored = model.transform(with_triage_tokens(alerts)).withColumn(
        "chances", vector_to_array(expr("probability"))
    )
    return scored.selectExpr(*alerts.columns, "round(chances[1], 6) AS probability")
