"""Tests for SimHash near-duplicate grouping, using brute-force pairwise comparison as the reference."""

from __future__ import annotations

import re
from random import Random

import numpy as np
import pytest
from xxhash import xxh64_intdigest

from emberwatch.llm.bk_trees import build_trees, search_trees
from emberwatch.llm.fingerprints import bitwise_majority, sliding_majorities
from emberwatch.llm.simhash import (
    SimHashConfig,
    drop_near_duplicates,
    find_near_duplicate_groups,
    find_near_duplicate_edges,
)
from tests.llm.support import (
    assert_columns_preserved,
    to_sorted_tuples,
    documents,
    generate_words,
    make_edge_case_rows,
)
from tests.support import make_df, values


def reference_fingerprint(text: str | None) -> int:
    words = re.findall(
        r"[^ \t-\r]+", re.sub("[A-Z]", lambda match: match[0].lower(), text or "")
    )
    shingles = (
        [" ".join(words[start : start + 3]) for start in range(max(len(words) - 2, 1))]
        if words
        else []
    )
    hashes = [xxh64_intdigest(shingle.encode(), 42) for shingle in shingles]
    return sum(
        1 << bit
        for bit in range(64)
        if 2 * sum(value >> bit & 1 for value in hashes) > len(hashes)
    )


def find_connected_components(nodes, edges) -> set[frozenset]:
    components = {node: frozenset([node]) for node in nodes}
    for a, b in edges:
        if b not in components[a]:
            components |= dict.fromkeys(
                components[a] | components[b], components[a] | components[b]
            )
    return set(components.values())


def find_near_pairs(fingerprints, radius: int) -> set[tuple[int, int]]:
    return {
        (a, b)
        for a in fingerprints
        for b in fingerprints
        if 0 < ((a ^ b) % 2**64).bit_count() <= radius
    }


def make_clustered_fingerprints(seed: int, count: int) -> list[int]:
    """Generate fingerprints by random walks that flip a few bits per step, producing chains, dense clusters and near misses."""
    rng, fingerprints = Random(seed), [0, 2**64 - 1]
    while len(fingerprints) < count:
        flip_mask = sum(1 << bit for bit in rng.sample(range(64), rng.randint(1, 5)))
        fingerprints.append(
            rng.choice([rng.getrandbits(64), *rng.choices(fingerprints, k=9)])
            ^ flip_mask
        )
    return sorted(set(fingerprints))


def make_near_duplicate_rows() -> list[tuple]:
    rng, texts = Random(5), []
    for _ in range(8):
        words = generate_words(rng, 600)
        for _ in range(8):
            words[rng.randrange(600)] = "edited"
            texts.append(rng.choice(["  ", "\n"]).join(words).upper())
    rng.shuffle(texts)
    return [*enumerate(texts), (None, texts[0]), *make_edge_case_rows()]


@pytest.mark.parametrize("session", ["spark", "spark_without_broadcasts"])
def test_groups_match_connected_components_and_dedup_keeps_one_row_per_group(
    request, session
):
    rows = make_near_duplicate_rows()
    docs = documents(request.getfixturevalue(session), rows)
    fingerprints = [reference_fingerprint(text) for _, text in rows]
    groups, component_ids = (
        find_connected_components(fingerprints, find_near_pairs(fingerprints, 3)),
        {},
    )
    for group in groups:
        doc_ids = [
            doc_id
            for (doc_id, _), value in zip(rows, fingerprints)
            if value in group and doc_id is not None
        ]
        component_ids |= dict.fromkeys(group, min(doc_ids, default=None))
    assert max(map(len, groups)) > 3
    expected = [
        (doc_id, f"{value:016x}", component_ids[value])
        for (doc_id, _), value in zip(rows, fingerprints)
    ]
    assert to_sorted_tuples(find_near_duplicate_groups(docs)) == to_sorted_tuples(
        expected
    )

    deduplicated_df = drop_near_duplicates(docs)
    assert to_sorted_tuples(deduplicated_df.select("doc_id")) == to_sorted_tuples(
        (component_ids[min(group)],) for group in groups
    )
    assert_columns_preserved(deduplicated_df, docs)


@pytest.mark.parametrize(
    "settings",
    [
        SimHashConfig(tree_size=16),
        SimHashConfig(radius=1, tree_size=4),
        SimHashConfig(radius=0),
    ],
)
def test_splitting_oversized_shards_preserves_connected_components(spark, settings):
    fingerprints = (
        np.array(make_clustered_fingerprints(1, 400), np.uint64).view(np.int64).tolist()
    )
    edges_df = find_near_duplicate_edges(
        make_df(spark, "fingerprint BIGINT", [(value,) for value in fingerprints]),
        settings,
    )
    assert find_connected_components(
        fingerprints, edges_df.collect()
    ) == find_connected_components(
        fingerprints, find_near_pairs(fingerprints, settings.radius)
    )


@pytest.mark.parametrize("radius", [1, 3, 9])
def test_bk_tree_edges_are_keyed_by_distance_and_search_finds_all_neighbors(radius):
    fingerprints = make_clustered_fingerprints(2, 200)
    probes = np.array(fingerprints, np.uint64)
    tree = build_trees(probes, np.array([0, len(fingerprints)]))
    parent_fingerprints = tree["fingerprint"][tree["parent"]]
    assert (
        np.bitwise_count(tree["fingerprint"] ^ parent_fingerprints) == tree["distance"]
    ).all()
    assert len(set(zip(tree["parent"], tree["distance"]))) == len(fingerprints)

    matches = search_trees(
        tree,
        np.array([0, len(fingerprints)]),
        probes,
        np.zeros(len(fingerprints), int),
        radius,
    )
    assert {
        pair for a, b in matches for pair in zip(a.tolist(), b.tolist())
    } == find_near_pairs(fingerprints, radius)


def test_sliding_fingerprints_match_per_window_computation():
    hashes = np.random.default_rng(1).integers(2**64, size=140, dtype=np.uint64)
    widths = {*range(1, 35), 64, 128, 141}
    actual = {
        width: fingerprints.tolist()
        for width, fingerprints in sliding_majorities(hashes, widths)
    }
    assert actual == {
        w: [bitwise_majority(hashes[n : n + w]) for n in range(141 - w)]
        for w in widths - {141}
    }


def test_grouping_handles_skew_from_heavily_duplicated_document(
    spark_without_broadcasts,
):
    docs = spark_without_broadcasts.range(30_000).selectExpr(
        "id AS doc_id", "IF(id % 3 = 1, 'hot', hex(id)) AS text"
    )
    group_sizes_df = find_near_duplicate_groups(docs).groupBy("component_id").count()
    assert values(group_sizes_df.filter("count > 1"), "component_id", "count") == [
        (1, 10_000)
    ]
