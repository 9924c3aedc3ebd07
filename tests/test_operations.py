"""Operational tests for job output persistence, executor loss and shared Spark sessions."""

from __future__ import annotations

import subprocess
import sys

import pytest
from pyspark import cloudpickle
from pyspark.sql import Observation
from pyspark.sql.functions import expr

from emberwatch.catalog import discover_jobs
from emberwatch.expected import load_expected_sql
from emberwatch.operators.isolation_trees import fit_forest, score_vectors
from emberwatch.session import run_concurrently, session_defaults
from emberwatch.sources.store import Table
from tests.support import assert_same_rows, collect_records, run_sql, values


@pytest.mark.parametrize(
    ("name", "table"),
    [
        ("alert_intake", "alerts"),
        ("incident_tickets", "tickets"),
        ("address_block_list", "block_list"),
        ("parse_quarantine", "quarantine"),
        ("statistical_detection_run", "statistical"),
        ("traffic_rollup", "rollup"),
        ("login_audit_trail", "login_audit"),
    ],
)
def test_job_writes_its_result_and_rerun_overwrites_it(
    spark, awkward_data, empty_data, tmp_path, name, table
):
    output_table = Table(spark, f"{tmp_path}/{table}")
    assert (
        discover_jobs()[name](spark, awkward_data, str(tmp_path)).count()
        == output_table.read().count()
        > 0
    )
    discover_jobs()[name](spark, empty_data, str(tmp_path))
    assert output_table.read().isEmpty()


def test_incomplete_submissions_are_quarantined_with_the_reason(
    spark, awkward_data, tmp_path
):
    discover_jobs()["alert_intake"](spark, awkward_data, str(tmp_path))
    expected_sql = """SELECT submission_id, if(alert_type IS NULL, 'missing_type', 'missing_time') AS reason
                  FROM incoming_alerts WHERE alert_type IS NULL OR ts IS NULL"""
    quarantined_df = (
        Table(spark, f"{tmp_path}/quarantine").read().select("submission_id", "reason")
    )
    assert_same_rows(
        collect_records(quarantined_df), run_sql(awkward_data, expected_sql)
    )


@pytest.mark.parametrize(
    "name", ["previous_incidents", "attack_campaigns", "zscore_anomalies"]
)
def test_results_survive_the_loss_of_all_shuffle_output(
    spark_without_broadcasts, awkward_data, name
):
    result_df = discover_jobs()[name](spark_without_broadcasts, awkward_data)
    result_df.collect()
    # Unregister the shuffle map outputs, as the scheduler does when an executor is lost.
    spark_env = spark_without_broadcasts.sparkContext._jsc.sc().env()
    spark_env.mapOutputTracker().removeOutputsOnExecutor(spark_env.executorId())
    assert_same_rows(
        collect_records(result_df), run_sql(awkward_data, load_expected_sql(name))
    )


def test_task_code_unpickles_without_the_package_installed():
    unpickle_script = "import pickle, sys; sys.modules['emberwatch'] = None; pickle.load(sys.stdin.buffer)"
    subprocess.run(
        [sys.executable, "-c", unpickle_script],
        input=cloudpickle.dumps([fit_forest, score_vectors]),
        check=True,
    )


def test_session_defaults_respect_explicit_config_and_revert_on_exit(spark):
    configured_key = "spark.sql.shuffle.partitions"
    unset_key = "spark.sql.files.openCostInBytes"
    with session_defaults(spark, {configured_key: "3", unset_key: "1k"}):
        assert (spark.conf.get(configured_key), spark.conf.get(unset_key)) == (
            "8",
            "1k",
        )
    assert (spark.conf.get(configured_key), spark.conf.get(unset_key, None)) == (
        "8",
        None,
    )


def test_run_concurrently_preserves_result_order_and_propagates_errors(spark):
    assert run_concurrently(
        spark, lambda: values(spark.range(2), "id"), spark.range(5).count
    ) == [[0, 1], 5]
    with pytest.raises(ZeroDivisionError):
        run_concurrently(spark, spark.range(5).count, lambda: 1 / 0)


def test_model_scoring_works_in_session_with_observed_metrics(spark, sample_data):
    spark.range(1).observe(Observation(), expr("count(*) AS n")).collect()
    assert values(
        discover_jobs()["alert_triage_model"](spark, sample_data), "probability"
    )
