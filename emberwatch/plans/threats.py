"""Jobs that match events and alerts against the threat feeds."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession

from emberwatch.operators.attack_graphs import find_exposed_hosts
from emberwatch.operators.reputation import (
    match_networks,
    threat_list,
    with_point_in_time_reputation,
)
from emberwatch.operators.retro_hunt import LISTED_NOW, with_hunt_outcomes
from emberwatch.session import run_concurrently
from emberwatch.sources.tables import read_table
from emberwatch.sources.versions import find_latest_run, numbered_run
from emberwatch.workspace import output_folder


def reputation_enrichment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Enrich each submitted alert with the reputation of its source IP as of the alert's timestamp."""
    alerts = read_table(spark, data_dir, "incoming_alerts").select(
        "submission_id", "source_ip", "ts"
    )
    return with_point_in_time_reputation(
        alerts, read_table(spark, data_dir, "ip_reputation"), "submission_id"
    )


def threat_list_matches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the events whose source IP is on the current threat list."""
    events, entries = (
        read_table(spark, data_dir, name)
        for name in ("security_events", "ip_reputation")
    )
    matches = threat_list(entries).join_to(
        events, ["source_ip"], "left_semi", spread_by=["event_id"]
    )
    return matches.selectExpr(
        *"event_id source_name log_type ts source_ip user_name action path".split()
    )


def threat_retro_hunt(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Split all events by the current threat list, and flag those whose source IP was listed only after they arrived.

    Each run writes the plain Parquet tables ``listed`` and ``unlisted`` to a new ``run-NNNNNN`` folder.
    """
    folder = output_folder(spark, output_dir)
    classified = with_hunt_outcomes(
        *(
            read_table(spark, data_dir, name)
            for name in ("security_events", "ip_reputation")
        )
    )
    outputs = {
        "listed": classified.filter(LISTED_NOW),
        "unlisted": classified.filter(f"NOT {LISTED_NOW}"),
    }
    with numbered_run(spark, folder) as staging_dir:
        run_concurrently(
            spark,
            *(
                partial(df.write.parquet, f"{staging_dir}/{name}")
                for name, df in outputs.items()
            ),
        )
    result = spark.read.schema(classified.schema).parquet(
        *(f"{find_latest_run(spark, folder)}/{name}" for name in outputs)
    )
    return result.select(
        *"event_id source_name source_ip user_name action ts received_at outcome listed_at".split()
    )


def threat_network_matches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each observed IP that falls within a listed network, with its longest-prefix match."""
    events, entries = (
        read_table(spark, data_dir, name)
        for name in ("security_events", "ip_reputation")
    )
    return match_networks(events, entries)


def compromised_host_spread(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the hosts to isolate: those reached from listed IPs through chains of logins."""
    tables = ("security_events", "ip_reputation", "host_inventory")
    return find_exposed_hosts(*(read_table(spark, data_dir, name) for name in tables))
