"""Graph analysis of attacks: coordinated campaigns and lateral movement between hosts."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from emberwatch.functions.events import (
    FAILED_LOGIN,
    SUCCESSFUL_LOGIN,
    HAS_TIMESTAMP_AND_IP,
)
from emberwatch.operators.components import connected_components
from emberwatch.operators.joins import LookupTable
from emberwatch.operators.reputation import get_listed_indicators
from emberwatch.operators.series import with_window_start
from emberwatch.workspace import checkpoint, release, stage

TARGET_KEY = ("hostname", "user_name", "window_start")


def find_campaigns(events: DataFrame, window_minutes: int = 60) -> DataFrame:
    """Group IP addresses linked, directly or transitively, by failed logins on the same account, host and window.

    A campaign is identified by its lowest address. Each target's attackers are linked to the lowest address
    among them rather than pairwise, so the edge count is linear in the number of attackers.
    """
    failures = events.filter(
        f"{FAILED_LOGIN} AND {HAS_TIMESTAMP_AND_IP} AND hostname IS NOT NULL AND user_name IS NOT NULL"
    )
    failure_counts = checkpoint(
        with_window_start(failures, window_minutes)
        .groupBy(*TARGET_KEY, "source_ip")
        .agg(expr("count(*) AS failures"))
    )
    hubs = failure_counts.groupBy(*TARGET_KEY).agg(
        expr("min(source_ip) AS hub"), expr("count(*) AS attackers")
    )
    edges = LookupTable(checkpoint(hubs.filter("attackers > 1"))).join_to(
        failure_counts, TARGET_KEY, spread_by=["source_ip"]
    )

    components = connected_components(edges.selectExpr("source_ip AS a", "hub AS b"))
    campaigns = components.groupBy("component").agg(
        expr("min(vertex) AS campaign"), expr("count(*) AS campaign_size")
    )
    return (
        LookupTable(checkpoint(campaigns))
        .join_to(components, ["component"], spread_by=["vertex"])
        .selectExpr("vertex AS source_ip", "campaign", "campaign_size")
        .join(
            failure_counts.groupBy("source_ip").agg(
                expr("sum(failures) AS failed_logins")
            ),
            "source_ip",
        )
    )


def find_exposed_hosts(
    events: DataFrame, reputation: DataFrame, inventory: DataFrame
) -> DataFrame:
    """Find hosts reached from blocklisted IPs through time-ordered login chains, with their first exposure time.

    A login is tainted if it comes from a blocklisted IP, or from the IP of a host that received a
    tainted login strictly earlier.
    """
    logins = events.filter(
        f"{SUCCESSFUL_LOGIN} AND {HAS_TIMESTAMP_AND_IP} AND hostname IS NOT NULL"
    )
    origins = (
        get_listed_indicators(reputation)
        .selectExpr("indicator AS source_ip", "true AS direct")
        .union(inventory.selectExpr("host_ip", "false"))
        .groupBy("source_ip")
        .agg(expr("any(direct) AS direct"))
    )
    # Only logins from a blocklisted IP or from a known host can ever be tainted.
    candidate_logins = LookupTable(checkpoint(origins)).join_to(
        logins.select("event_id", "ts", "source_ip", "hostname"),
        ["source_ip"],
        spread_by=["event_id"],
    )
    hops = stage(
        LookupTable(inventory).join_to(
            candidate_logins, ["hostname"], "left", spread_by=["event_id"]
        )
    )

    return (
        LookupTable(_find_tainted_addresses(hops))
        .join_to(hops, ["source_ip"], "left", spread_by=["event_id"])
        .filter("direct OR ts > since")
        .groupBy("hostname", "team")
        .agg(expr("min(struct(ts, event_id, direct)) AS entry"))
        .selectExpr(
            "hostname",
            "entry.ts AS exposed_at",
            "entry.event_id AS entry_event_id",
            "entry.direct",
            "team",
        )
    )


def _find_tainted_addresses(hops: DataFrame) -> DataFrame:
    """Return each tainted host IP with its earliest taint time as ``since``.

    Host-to-host logins are staged in time order, so a login chain tends to fall in one batch, where a single task
    can traverse it. Iterations only propagate taint times across batches, and each prunes the logins that are too late
    to lower their host's taint time. The loop ends when no taint time improves.
    """
    host_logins = hops.filter("host_ip IS NOT NULL")
    lateral_edges = (
        host_logins.filter("NOT direct")
        .select("source_ip", "host_ip", "ts")
        .orderBy("ts", "source_ip", "host_ip")
    )
    taint_times = host_logins.filter("direct").selectExpr(
        "host_ip AS source_ip", "ts AS since"
    )
    while True:
        tainted = LookupTable(
            checkpoint(
                taint_times.groupBy("source_ip").agg(expr("min(since) AS since"))
            )
        )
        reversed_edges = lateral_edges.selectExpr(
            "host_ip AS source_ip", "source_ip AS origin", "ts"
        )
        active_edges = tainted.join_to(
            reversed_edges, ["source_ip"], "left", spread_by=["ts"]
        ).filter("since IS NULL OR ts < since")
        previous_edges = lateral_edges
        lateral_edges = stage(
            active_edges.selectExpr("origin AS source_ip", "source_ip AS host_ip", "ts")
        )
        release(previous_edges)
        edges_with_taint = tainted.join_to(
            lateral_edges, ["source_ip"], "left", spread_by=["ts"]
        )
        sorted_edges = (
            edges_with_taint
            if tainted.is_small
            else edges_with_taint.orderBy("ts", "source_ip", "host_ip")
        )
        updates = stage(_propagate_taint_within_batches(sorted_edges))
        if updates.isEmpty():
            return tainted.table
        taint_times = tainted.table.union(updates)


def _propagate_taint_within_batches(logins: DataFrame) -> DataFrame:
    """Return the hosts tainted within each batch and when, given each login's origin taint time in ``since``."""

    def propagate(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sentinel_ts = np.iinfo(np.int64).max
        for batch in batches:
            encoded_ips = pa.concat_arrays(
                [batch["source_ip"], batch["host_ip"]]
            ).dictionary_encode()
            src, dst = encoded_ips.indices.to_numpy().reshape(2, -1)
            ts, src_taint_ts = (
                batch[name].cast(pa.int64()).fill_null(sentinel_ts).to_numpy()
                for name in ("ts", "since")
            )
            taint_ts = np.full(len(encoded_ips.dictionary), sentinel_ts)
            while (
                update_mask := (ts > np.minimum(src_taint_ts, taint_ts[src]))
                & (ts < taint_ts[dst])
            ).any():
                np.minimum.at(taint_ts, dst[update_mask], ts[update_mask])
            result = pa.record_batch(
                {
                    "source_ip": encoded_ips.dictionary,
                    "since": pa.array(taint_ts, pa.timestamp("us")),
                }
            )
            yield result.filter(taint_ts < sentinel_ts)

    return logins.mapInArrow(propagate, "source_ip STRING, since TIMESTAMP_NTZ")
