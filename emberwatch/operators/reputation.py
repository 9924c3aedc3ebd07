"""Current and point-in-time IP reputation, derived from the threat intelligence feeds' change log.

A feed lists an indicator as long as its latest entry for it, ordered by time and then ID, is not a withdrawal.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from emberwatch.functions.addresses import (
    ipv4_to_int,
    is_ipv4_address,
    is_ipv4_network,
    network_prefix,
)
from emberwatch.functions.events import HAS_TIMESTAMP_AND_IP
from emberwatch.operators.joins import LookupTable
from emberwatch.operators.timeline import MergeableAggregate, with_preceding_totals
from emberwatch.workspace import checkpoint

# A feed entry packed into a struct that sorts by recency.
REVISION = "struct(updated_at, entry_id, category, score, withdrawn)"


def get_latest_entries(entries: DataFrame) -> DataFrame:
    """Return the latest entry for each feed and indicator, including withdrawals."""
    latest = entries.groupBy("feed", "indicator").agg(
        expr(f"max({REVISION}) AS revision")
    )
    return latest.select("feed", "indicator", "revision.*")


def get_listed_indicators(entries: DataFrame) -> DataFrame:
    """Return the currently listed indicators with their ``listing_feeds`` count and ``max_score``."""
    return (
        get_latest_entries(entries)
        .filter("NOT withdrawn")
        .groupBy("indicator")
        .agg(expr("count(*) AS listing_feeds"), expr("max(score) AS max_score"))
    )


def threat_list(entries: DataFrame) -> LookupTable:
    """Return ``get_listed_indicators`` as a lookup table keyed on ``source_ip``. Networks are not expanded."""
    return LookupTable(
        checkpoint(
            get_listed_indicators(entries).withColumnRenamed("indicator", "source_ip")
        )
    )


def with_point_in_time_reputation(
    df: DataFrame, entries: DataFrame, id_column: str
) -> DataFrame:
    """Add the number of feeds listing each row's address as of its ``ts``, and the highest-scoring listing.

    Each row gets one as-of lookup per feed with any entry for its address. Lookups and entries are unioned into a
    timeline, which avoids joining rows to individual revisions. ``id_column`` must uniquely identify each row.
    """
    revisions = entries.selectExpr(
        "indicator AS source_ip", "feed", "updated_at AS ts", f"{REVISION} AS revision"
    ).distinct()
    lookups = LookupTable(
        checkpoint(revisions.select("source_ip", "feed").distinct())
    ).join_to(
        df.filter(HAS_TIMESTAMP_AND_IP).select(id_column, "source_ip", "ts"),
        ["source_ip"],
        spread_by=[id_column],
    )
    # Revisions have a null row ID, so they sort before lookups with the same timestamp.
    timeline = lookups.unionByName(revisions, allowMissingColumns=True)
    aggregates = {"in_force": MergeableAggregate("max", "revision")}
    reputations = (
        with_preceding_totals(
            timeline, ["source_ip", "feed"], ["ts", id_column, "revision"], aggregates
        )
        .filter(f"{id_column} IS NOT NULL AND NOT in_force.withdrawn")
        .groupBy(id_column)
        .agg(
            expr("count(*) AS feeds"),
            expr(
                "max(struct(in_force.score, in_force.entry_id, feed, in_force.category)) AS gravest"
            ),
        )
    )
    return df.join(reputations, id_column, "left").selectExpr(
        *df.columns,
        "coalesce(feeds, 0) AS listing_feeds",
        "gravest.feed",
        "gravest.category",
        "gravest.score",
    )


def match_networks(events: DataFrame, entries: DataFrame) -> DataFrame:
    """Return each observed IPv4 address in a listed network, with its longest-prefix match as ``indicator``.

    The containment check runs as an equi-join: each distinct address is looked up once per prefix length in use,
    of which there are at most 33.
    """
    base_address = ipv4_to_int("substring_index(indicator, '/', 1)")
    networks = checkpoint(
        get_listed_indicators(entries.filter(is_ipv4_network("indicator")))
        .selectExpr(
            "indicator",
            "int(split_part(concat(indicator, '/32'), '/', 2)) AS prefix_length",
        )
        .groupBy(
            "prefix_length",
            expr(f"{network_prefix(base_address, 'prefix_length')} AS network"),
        )
        .agg(expr("min(indicator) AS indicator"), expr("count(*) AS spellings"))
    )
    prefix_lengths = ", ".join(
        map(str, networks.selectExpr("collect_set(prefix_length)").first()[0] or [32])
    )
    candidates = (
        events.groupBy("source_ip")
        .agg(expr("count(*) AS event_count"))
        .filter(is_ipv4_address("source_ip"))
        .selectExpr("*", f"{ipv4_to_int('source_ip')} AS number")
        .selectExpr("*", f"explode(array({prefix_lengths})) AS prefix_length")
        .selectExpr("*", f"{network_prefix('number', 'prefix_length')} AS network")
    )
    return (
        LookupTable(networks)
        .join_to(candidates, ["prefix_length", "network"], spread_by=["source_ip"])
        .groupBy("source_ip")
        .agg(
            expr("max_by(indicator, prefix_length) AS indicator"),
            expr("max(prefix_length) AS prefix_length"),
            expr("sum(spellings) AS matching_indicators"),
            expr("max(event_count) AS event_count"),
        )
    )
