"""Detect near-duplicate documents using SimHash fingerprints and BK-trees.

Texts are read once and never shuffled. Fingerprints are deduplicated before the search, so exact duplicates add no
search cost. The distinct fingerprints are split into small shards such that any two within the radius share a
shard. Each shard is indexed as a BK-tree, and every fingerprint is queried against the trees of its shards.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import arrow_udf, broadcast, expr

from emberwatch.llm.batches import (
    Columns,
    lengths_to_offsets,
    map_slices,
    pack_binary,
    unpack_binary,
)
from emberwatch.llm.bk_trees import MAX_NODES, NODE_DTYPE, build_trees, search_trees
from emberwatch.llm.corpus import (
    DOC_ID,
    ROW_KEY,
    ROW_KEY_COLUMNS,
    TEXT,
    with_row_key,
    materialize,
)
from emberwatch.llm.fingerprints import compute_simhashes
from emberwatch.operators.components import (
    connected_components,
    find_min_reachable_vertices,
)
from emberwatch.operators.joins import LookupTable
from emberwatch.workspace import stage

# A shard holds the fingerprints for which ``fingerprint & mask`` equals ``bits``.
SHARD_KEY = ["mask", "bits"]


@dataclass(frozen=True)
class SimHashConfig:
    """Documents match if their fingerprints differ in at most ``radius`` bits. ``tree_size`` affects only the plan."""

    shingle_words: int = 3
    radius: int = 3
    tree_size: int = 256

    def __post_init__(self) -> None:
        if (
            self.shingle_words < 1
            or self.radius < 0
            or not 2**self.radius <= self.tree_size <= MAX_NODES
        ):
            raise ValueError(
                f"Shingles need a word, and trees from 2**radius to {MAX_NODES} nodes: {self}"
            )


def find_near_duplicate_groups(
    docs: DataFrame, config: SimHashConfig = SimHashConfig()
) -> DataFrame:
    """Return each row's ``doc_id``, hex ``fingerprint`` and ``component_id`` (the smallest id in its component).

    Null and blank texts have fingerprint zero and match like any other. Rows with duplicate ids are compared by
    their own texts. Rows with null ids match too; ``component_id`` is null only if every id in the group is null.
    Texts are never truncated, and empty input returns no rows.
    """
    fingerprints = _compute_fingerprints(docs, config)
    grouped = _build_component_lookup(fingerprints, config).join_to(
        fingerprints, ["fingerprint"], "left", spread_by=list(ROW_KEY)
    )
    return grouped.selectExpr(
        "doc_id",
        "lower(lpad(hex(fingerprint), 16, '0')) AS fingerprint",
        "coalesce(first_id, doc_id) AS component_id",
    )


def drop_near_duplicates(
    docs: DataFrame, config: SimHashConfig = SimHashConfig()
) -> DataFrame:
    """Keep exactly one row per group, with all its columns: the row with the smallest id, nulls last.

    Ties are broken by a hash of the text and then of the whole row, so one copy of identical rows is kept.
    """
    fingerprints = _compute_fingerprints(docs, config)
    candidates = stage(
        _build_component_lookup(fingerprints, config)
        .join_to(fingerprints, ["fingerprint"], spread_by=list(ROW_KEY))
        .groupBy(
            "component",
            expr("struct(doc_id IS NULL AS is_unnamed, key_id, key_hash) AS rival"),
        )
        .agg(expr("count(*) AS copies"))
    )
    representatives = candidates.groupBy("component").agg(
        expr("min(rival) AS rival"), expr("true AS wins")
    )
    duplicates = candidates.join(
        representatives, ["component", "rival"], "left"
    ).filter("wins IS NULL OR copies > 1")
    duplicate_keys = stage(duplicates.select("rival.key_id", "rival.key_hash", "wins"))

    rows, key = with_row_key(docs), list(ROW_KEY)
    deduplicated = (
        LookupTable(duplicate_keys.select(key))
        .join_to(rows, key, "left_anti", spread_by=key)
        .select("row")
    )
    tied_keys = LookupTable(duplicate_keys.filter("wins").select(key))
    if not tied_keys.is_empty:
        tied_rows = tied_keys.join_to(rows, key, "left_semi", spread_by=key)
        deduplicated = deduplicated.union(
            tied_rows.groupBy(key)
            .agg(expr("min_by(row, xxhash64(string(row))) AS row"))
            .select("row")
        )
    return deduplicated.select("row.*")


def find_near_duplicate_edges(
    fingerprints: DataFrame, config: SimHashConfig = SimHashConfig()
) -> DataFrame:
    """Return edges ``a``-``b`` that connect distinct ``fingerprint`` values as all pairs within the radius would.

    The trees are broadcast if their measured size allows. Otherwise, trees and probes are sort-merge joined by shard.
    Either way, each tree is sent to Python once, together with all its probes.
    """
    members = _shard_fingerprints(fingerprints, config)
    shards = stage(
        members.groupBy(SHARD_KEY).agg(
            expr("sort_array(collect_list(fingerprint)) AS members")
        )
    )
    trees = LookupTable(
        stage(
            shards.mapInArrow(
                _build_tree_batches, "mask BIGINT, bits BIGINT, tree BINARY"
            )
        )
    )
    shards_with_trees = shards.join(
        broadcast(trees.table) if trees.is_small else trees.table.hint("merge"),
        SHARD_KEY,
    )

    def find_edges(batch: pa.RecordBatch) -> Iterator[Columns]:
        probes = batch["members"].flatten().to_numpy().view(np.uint64)
        tree_indices = np.repeat(
            np.arange(len(batch)), batch["members"].value_lengths()
        )
        pairs = np.hstack(
            list(
                search_trees(
                    *unpack_binary(batch["tree"], NODE_DTYPE),
                    probes,
                    tree_indices,
                    config.radius,
                )
            )
        )
        # Emit a star graph for each local connected component instead of all its pairs.
        vertices, endpoints = np.unique(pairs.view(np.int64), return_inverse=True)
        yield {
            "a": vertices,
            "b": vertices[
                find_min_reachable_vertices(*endpoints.reshape(2, -1), len(vertices))
            ],
        }

    return map_slices(
        shards_with_trees.select("members", "tree"),
        find_edges,
        "a BIGINT, b BIGINT",
        sized_by="tree",
    )


def _compute_fingerprints(docs: DataFrame, config: SimHashConfig) -> DataFrame:
    @arrow_udf("bigint")
    def fingerprint(texts: pa.Array) -> pa.Array:
        return pa.array(compute_simhashes(texts, config.shingle_words).view(np.int64))

    texts = docs.selectExpr(DOC_ID, *ROW_KEY_COLUMNS, TEXT)
    return materialize(
        texts.select("doc_id", *ROW_KEY, fingerprint("text").alias("fingerprint"))
    )


def _build_component_lookup(
    fingerprints: DataFrame, config: SimHashConfig
) -> LookupTable:
    """Map each ``fingerprint`` in a multi-row group to its ``component`` and the group's smallest id, ``first_id``."""
    distinct_fingerprints = stage(
        fingerprints.groupBy("fingerprint").agg(
            expr("min(doc_id) AS doc_id"), expr("count(*) AS copies")
        )
    )
    components = connected_components(
        find_near_duplicate_edges(distinct_fingerprints.select("fingerprint"), config)
    )
    members = stage(
        distinct_fingerprints.join(
            components.withColumnRenamed("vertex", "fingerprint"), "fingerprint", "left"
        )
        .filter("copies > 1 OR component IS NOT NULL")
        .selectExpr(
            "fingerprint", "doc_id", "coalesce(component, fingerprint) AS component"
        )
    )
    min_ids = LookupTable(
        stage(members.groupBy("component").agg(expr("min(doc_id) AS first_id")))
    )
    return LookupTable(
        stage(
            min_ids.join_to(
                members.drop("doc_id"), ["component"], spread_by=["fingerprint"]
            )
        )
    )


def _shard_fingerprints(fingerprints: DataFrame, config: SimHashConfig) -> DataFrame:
    """Assign distinct fingerprints to shards of size 2 to ``tree_size``, so every pair within the radius shares one.

    A shard's unmasked bits are split into ``radius + 1`` blocks, so such a pair agrees on at least one block. Oversized
    shards are split again in the same way, which is guaranteed to terminate once few unmasked bits remain.
    """
    n_blocks = config.radius + 1
    unmasked_bits = "filter(transform(sequence(0, 63), place -> shiftleft(1L, place)), bit -> mask & bit = 0)"
    block_bits = f"filter(open_bits, (bit, i) -> i % {n_blocks} = block)"
    child_masks = f"transform(sequence(0, {n_blocks - 1}), block -> aggregate({block_bits}, mask, (sum, bit) -> sum | bit))"

    spark = fingerprints.sparkSession
    oversized = fingerprints.selectExpr("fingerprint", "0L AS mask")
    masks = spark.sql("SELECT 0L AS mask")
    completed = []
    while True:
        splits = masks.selectExpr("mask", f"{unmasked_bits} AS open_bits").selectExpr(
            "mask", f"explode({child_masks}) AS cut"
        )
        sharded = LookupTable(splits).join_to(
            oversized, ["mask"], spread_by=["fingerprint"]
        )
        sharded = sharded.selectExpr(
            "fingerprint", "cut AS mask", "fingerprint & cut AS bits"
        )
        with_sizes = stage(
            sharded.join(
                sharded.groupBy(SHARD_KEY)
                .agg(expr("count(*) AS size"))
                .filter("size > 1"),
                SHARD_KEY,
            )
        )
        completed.append(with_sizes.filter(f"size <= {config.tree_size}").drop("size"))
        oversized = with_sizes.filter(f"size > {config.tree_size}")
        if oversized.isEmpty():
            return reduce(DataFrame.union, completed)
        masks = stage(oversized.select("mask").distinct())


def _build_tree_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        offsets = lengths_to_offsets(batch["members"].value_lengths().to_numpy())
        nodes = build_trees(
            batch["members"].flatten().to_numpy().view(np.uint64), offsets
        )
        yield batch.select(SHARD_KEY).append_column("tree", pack_binary(nodes, offsets))
