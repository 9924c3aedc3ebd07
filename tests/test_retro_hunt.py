"""Tests for matching past events to point-in-time and current threat lists, and the shuffle-reducing Bloom filter."""

from __future__ import annotations

import pytest

from emberwatch.operators.bloom import BloomFilter
from emberwatch.operators.reputation import get_listed_indicators
from emberwatch.operators.retro_hunt import with_hunt_outcomes
from emberwatch.plans.threats import threat_retro_hunt
from emberwatch.sources.tables import read_table
from tests.support import (
    assert_same_rows,
    at,
    make_event_rows,
    make_df,
    collect_records,
    values,
)


def test_outcomes_at_listing_and_withdrawal_boundaries(spark):
    history = {
        "back": [("x", 10, False), ("x", 20, True), ("x", 30, False)],
        "gone": [("x", 10, False), ("y", 15, False), ("x", 20, True), ("y", 25, True)],
        "handed on": [("x", 10, False), ("x", 20, True), ("y", 20, False)],
        "undone": [("x", 10, False), ("x", 10, True)],
    }
    changes = [
        (ip, *change) for ip, ip_changes in history.items() for change in ip_changes
    ]
    entries = [
        (n, feed, ip, None, 1, at(time), withdrawn)
        for n, (ip, feed, time, withdrawn) in enumerate(changes)
    ]
    cases = [
        *[
            ("back", 9, "missed", at(10)),
            ("back", 10, "known", None),
            ("back", 20, "missed", at(30)),
        ],
        *[
            ("back", 99, "known", None),
            ("gone", 9, "unlisted", None),
            ("gone", 20, "cleared", None),
        ],
        *[
            ("gone", 25, "unlisted", None),
            ("handed on", 20, "known", None),
            ("undone", 10, "unlisted", None),
        ],
        *[(None, 10, "unlisted", None), ("BACK", 10, "unlisted", None)],
    ]
    events = make_event_rows(
        {"source_ip": ip, "received_at": at(time)} for ip, time, *_ in cases
    )
    input_dfs = make_df(spark, "security_events", events + events[::3]), make_df(
        spark, "ip_reputation", entries * 2
    )
    outcomes_df = with_hunt_outcomes(*input_dfs)
    assert values(outcomes_df, "event_id", "outcome", "listed_at") == [
        (n, *case[2:]) for n, case in enumerate(cases)
    ]
    plan = outcomes_df._jdf.queryExecution().executedPlan().toString()
    assert "_bloom_words" in plan and "partitioning" not in plan


def test_each_run_writes_parquet_tables_matching_semi_and_anti_joins(
    spark, sample_data, empty_data, tmp_path
):
    for data_dir in (empty_data, sample_data):
        threat_retro_hunt(spark, data_dir, str(tmp_path))
    events_df = read_table(spark, sample_data, "security_events").distinct()
    listed_df = get_listed_indicators(
        read_table(spark, sample_data, "ip_reputation")
    ).selectExpr("indicator AS source_ip")
    for name, join_type in (("listed", "left_semi"), ("unlisted", "left_anti")):
        assert spark.read.parquet(f"{tmp_path}/run-000001/{name}").isEmpty()
        output_df = spark.read.parquet(f"{tmp_path}/run-000002/{name}").select(
            events_df.columns
        )
        assert_same_rows(
            collect_records(output_df),
            collect_records(
                events_df.join(listed_df, "source_ip", join_type).select(
                    events_df.columns
                )
            ),
        )


@pytest.mark.parametrize(("max_bytes", "most_strangers"), [(2**20, 0.01), (2**13, 0.6)])
def test_bloom_filter_matches_all_members_within_false_positive_and_size_limits(
    spark, max_bytes, most_strangers
):
    bloom_filter = BloomFilter(spark.range(20_000), max_bytes)
    matched_df = bloom_filter.mark(
        spark.range(120_000).selectExpr("int(id) AS id"), "passes"
    ).filter("passes")
    assert (
        matched_df.filter("id < 20000").count() == 20_000
        and matched_df.count() < 20_000 + most_strangers * 100_000
    )
    assert (
        8 * bloom_filter.table.selectExpr("sum(size(_bloom_words))").first()[0]
        <= max_bytes
    )
