"""Connected components by randomised contraction (Bögeholz, Brand and Todor, ICDE 2020)."""

from __future__ import annotations

import sys
from collections.abc import Iterator
from itertools import count
from math import ceil

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from emberwatch.operators.joins import LookupTable
from emberwatch.workspace import release, stage

# Pickle this module by value so executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

EDGES_PER_TASK = 250_000


def connected_components(edges: DataFrame) -> DataFrame:
    """Return ``vertex`` and ``component`` for every endpoint of the edges ``a``-``b``, ignoring self-loops.

    Each iteration merges every vertex into the lowest-hash vertex among itself and its neighbours. The graph
    shrinks by a constant factor each time, so even a long path needs only a logarithmic number of iterations.
    Tasks first contract their edges locally, and partitions are coalesced as the graph shrinks, which saves most
    iterations. ``component`` is an arbitrary vertex of the component.
    """
    contractions, to_release = [], []
    for seed in count():
        distinct_edges = stage(
            edges.filter("a != b")
            .selectExpr("least(a, b) AS a", "greatest(a, b) AS b")
            .distinct()
        )
        release(*to_release)
        if not (n_edges := distinct_edges.count()):
            break
        edges = stage(
            _contract_to_stars(
                distinct_edges.coalesce(ceil(n_edges / EDGES_PER_TASK)), seed
            )
        )
        leaders = LookupTable(stage(_leaders(edges, seed)))
        to_release = [distinct_edges, edges]
        contractions.append(leaders)
        # Replace one endpoint with its leader and reverse the edge; two rounds cover both endpoints.
        for _ in range(2):
            reversed_edges = edges.selectExpr("a AS vertex", "b AS a")
            edges = leaders.join_to(
                reversed_edges, ["vertex"], spread_by=["a"]
            ).selectExpr("a", "component AS b")

    if not contractions:
        return distinct_edges.toDF("vertex", "component")
    # Resolve the contractions from the last and smallest graph back to the first.
    resolved = contractions.pop()
    for contraction in reversed(contractions):
        members = contraction.table.selectExpr(
            "vertex AS member", "component AS vertex"
        )
        joined = resolved.join_to(members, ["vertex"], "left", spread_by=["member"])
        labelled = joined.selectExpr(
            "member AS vertex", "coalesce(component, vertex) AS component"
        )
        resolved = LookupTable(stage(labelled))
    return resolved.table


def find_min_reachable_vertices(
    a: np.ndarray, b: np.ndarray, n_vertices: int
) -> np.ndarray:
    """Return the lowest vertex reachable from each of the vertices 0 to ``n_vertices`` - 1 via one task's edges."""
    root = np.arange(n_vertices)
    while (root[a] != root[b]).any():
        np.minimum.at(root, np.maximum(root[a], root[b]), np.minimum(root[a], root[b]))
        while (root != root[root]).any():
            root = root[root]
    return root


def _contract_to_stars(edges: DataFrame, seed: int) -> DataFrame:
    """Contract each batch of edges so that every vertex links to the lowest-hash vertex reachable in that batch."""

    def contract_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in _coalesce_batches(batches, EDGES_PER_TASK):
            endpoints = pa.concat_arrays([batch["a"], batch["b"]]).dictionary_encode()
            hashes = np.empty(len(endpoints.dictionary), np.int64)
            hashes[endpoints.indices] = np.concatenate(
                [batch["hash_a"], batch["hash_b"]]
            )
            hash_order = np.argsort(hashes)
            a, b = np.argsort(hash_order)[endpoints.indices].reshape(2, -1)
            root = find_min_reachable_vertices(a, b, len(hash_order))
            vertices = endpoints.dictionary.take(hash_order)
            yield pa.record_batch({"a": vertices, "b": vertices.take(root)}).filter(
                root != np.arange(len(root))
            )

    hashed = edges.selectExpr(
        "*", f"xxhash64(a, {seed}) AS hash_a", f"xxhash64(b, {seed}) AS hash_b"
    )
    return hashed.mapInArrow(contract_batches, edges.schema)


def _coalesce_batches(
    batches: Iterator[pa.RecordBatch], min_rows: int
) -> Iterator[pa.RecordBatch]:
    buffer = []
    for batch in batches:
        buffer.append(batch)
        if sum(map(len, buffer)) >= min_rows:
            yield pa.concat_batches(buffer)
            buffer = []
    if buffer:
        yield pa.concat_batches(buffer)


def _leaders(edges: DataFrame, seed: int) -> DataFrame:
    lower_hash_endpoint = f"IF(xxhash64(a, {seed}) <= xxhash64(b, {seed}), a, b)"
    return (
        edges.selectExpr(
            "explode(array(a, b)) AS vertex", f"{lower_hash_endpoint} AS candidate"
        )
        .groupBy("vertex")
        .agg(expr(f"min_by(candidate, xxhash64(candidate, {seed})) AS component"))
    )
