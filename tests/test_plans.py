"""Tests for physical plans: pruning, scan reuse, and avoiding operators that do not scale."""

from __future__ import annotations

import re

import pytest
from pyspark.sql import DataFrame

from emberwatch.catalog import discover_jobs
from emberwatch.operators.traffic import roll_up
from emberwatch.plans.stores import EventStore
from emberwatch.sources.clocks import utc_time_strategy
from emberwatch.sources.parsing import select_events, parse_lines
from emberwatch.sources.store import publish
from emberwatch.sources.tables import read_table


@pytest.fixture
def plan_of(spark, capsys):
    """Yield a function that executes a DataFrame and returns its final adaptive (AQE) physical plan."""

    def get_executed_plan(df: DataFrame) -> str:
        df.collect()
        capsys.readouterr()
        df.explain()
        return capsys.readouterr().out.split("== Initial Plan ==")[0]

    spark.conf.set("spark.sql.maxMetadataStringLength", "2000")
    yield get_executed_plan
    spark.conf.unset("spark.sql.maxMetadataStringLength")


@pytest.mark.parametrize("clock", [None, utc_time_strategy()])
def test_parsing_uses_codegen_and_evaluates_each_regex_once_without_shuffle(
    spark, awkward_data, plan_of, clock
):
    lines_df, sources_df = (
        read_table(spark, awkward_data, name) for name in ("log_lines", "log_sources")
    )
    plan = plan_of(
        select_events(parse_lines(lines_df, sources_df, clock=clock)).filter(
            "status > 400 OR port > 1"
        )
    )
    assert "hashpartitioning" not in plan and "Python" not in plan
    assert not re.search(
        r"- (Project|Filter|Generate)", plan
    ), "every step should be in whole-stage code"
    # Each of the three formats has one regex for the line and one for its timestamp.
    assert plan.count("regexp_replace(") == 6


@pytest.mark.parametrize("clock", [None, utc_time_strategy()])
def test_parser_codegen_stays_below_jit_method_size_limit(
    spark, awkward_data, capsys, clock
):
    session = spark.newSession()
    session.conf.set("spark.sql.adaptive.enabled", "false")
    lines_df, sources_df = (
        read_table(session, awkward_data, name) for name in ("log_lines", "log_sources")
    )
    parsed_df = parse_lines(lines_df, sources_df, clock=clock)
    for df in (parsed_df, select_events(parsed_df)):
        df.explain("codegen")
    assert (
        max(map(int, re.findall(r"maxMethodCodeSize:(\d+)", capsys.readouterr().out)))
        < 8000
    )


def test_rule_uses_predicate_pushdown_and_column_pruning(spark, awkward_data, plan_of):
    plan = plan_of(discover_jobs()["brute_force_logins"](spark, awkward_data))
    assert "EqualTo(action,failed_login)" in plan
    assert (
        "ReadSchema: struct<source_name:string,ts:timestamp_ntz,source_ip:string,action:string>"
        in plan
    )
    assert plan.count("Exchange") == 1 and "partial_count" in plan


@pytest.mark.parametrize(
    "name",
    [
        "zscore_anomalies",
        "iqr_anomalies",
        "ml_feature_table",
        "statistical_alert_run",
        "anomaly_timeline",
        "zscore_threshold_sweep",
        "approx_iqr_fences",
        "top_talkers",
        "configured_rules",
    ],
)
def test_counts_and_summary_share_single_events_scan(
    spark, awkward_data, plan_of, name
):
    plan = plan_of(discover_jobs()[name](spark, awkward_data))
    assert len(re.findall(r"FileScan.*security_events", plan)) == 1
    assert not re.search("Cartesian|NestedLoop|SinglePartition", plan)


@pytest.mark.parametrize("name", ["top_talkers"])
def test_top_n_applies_partial_limit_before_shuffle(spark, awkward_data, plan_of, name):
    assert re.search(
        r"WindowGroupLimit.*Partial",
        plan_of(discover_jobs()[name](spark, awkward_data)),
    )


def test_merge_prunes_partitions_to_batch_dates(spark, awkward_data, tmp_path):
    store = EventStore(spark, str(tmp_path))
    store.merge(read_table(spark, awkward_data, "security_events"))
    files = store.events.read(
        partitions_of=spark.sql("SELECT DATE '2024-02-29' AS event_date")
    ).inputFiles()
    assert files and all("event_date=2024-02-29" in file for file in files)


@pytest.mark.parametrize(
    "name",
    [
        "zscore_anomalies",
        "iqr_anomalies",
        "ml_feature_table",
        "anomaly_timeline",
        "detector_agreement",
    ],
)
def test_series_summary_join_uses_broadcast_without_salting(
    spark, awkward_data, plan_of, name
):
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    plan = plan_of(discover_jobs()[name](session, awkward_data))
    assert "_salt" not in plan and "BroadcastHashJoin" in plan


def test_skewed_partition_is_written_by_multiple_tasks(spark, tmp_path):
    session = spark.newSession()
    session.conf.set("spark.sql.adaptive.advisoryPartitionSizeInBytes", "256k")
    skewed_df = session.range(0, 300_000, 1, 8).selectExpr(
        "xxhash64(id) AS n", "IF(id % 100 = 0, id % 7 + 1, 0) AS day"
    )
    assert publish(skewed_df, str(tmp_path), partition_by="day").count() == 300_000
    assert len(list(tmp_path.glob("*/*/day=0/*.parquet"))) >= 4


@pytest.mark.parametrize("count", [10**8, 10**9])
def test_rollup_partition_count_scales_with_event_count(spark, capsys, count):
    string_exprs = (
        f"string(id) AS {name}"
        for name in ("source_name", "log_type", "source_ip", "action")
    )
    ts_expr = "CAST(timestamp_seconds(id) AS TIMESTAMP_NTZ) AS ts"
    roll_up(
        spark.range(count).selectExpr(ts_expr, "200 AS status", *string_exprs)
    ).explain()
    (num_partitions,) = re.findall(
        r"hashpartitioning\(day.*, (\d+)\), REPARTITION_BY_NUM", capsys.readouterr().out
    )
    assert count / int(num_partitions) <= 250_000
