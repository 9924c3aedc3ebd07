"""Test hard negative mining against a brute-force reference that scores every row for every anchor."""

from __future__ import annotations

from math import floor, inf, nan

import numpy as np
import pytest

from emberwatch.llm import hard_negatives
from emberwatch.llm.hard_negatives import MiningConfig, mine_hard_negatives
from emberwatch.llm.norm_index import NormIndex
from tests.llm.support import EMBEDDINGS_SCHEMA, to_sorted_tuples
from tests.support import make_df


def reference_triples(
    rows: list[tuple], anchors: set[int], config: MiningConfig
) -> list[tuple]:
    quantized = {
        n: ([floor(config.scale * x) for x in vector], label)
        for n, vector, label in rows
    }
    triples = []
    for anchor in anchors & quantized.keys():
        anchor_vector, anchor_label = quantized[anchor]
        ranked = sorted(
            (-sum(a * b for a, b in zip(anchor_vector, vector)), n, label)
            for n, (vector, label) in quantized.items()
        )
        positives = [
            (n, -score)
            for score, n, label in ranked
            if label == anchor_label and n != anchor
        ]
        for positive, positive_score in positives[: config.n_positives]:
            score_range = range(
                config.min_percent * positive_score,
                config.max_percent * positive_score + 1,
            )
            negatives = [
                (n, -score)
                for score, n, label in ranked
                if label != anchor_label and -100 * score in score_range
            ]
            for rank, (negative, score) in enumerate(
                negatives[: config.n_negatives], start=1
            ):
                triples.append(
                    (anchor, positive, rank, negative, positive_score, score)
                )
    return triples


def collect_hard_negatives(
    spark, rows: list[tuple], anchors: set[int], config: MiningConfig = MiningConfig()
) -> list[tuple]:
    conflicting_columns = (
        f"'mine' AS {name}"
        for name in ("vector", "norm", "row", "score", "rank", "anchor_id")
    )
    embeddings = (
        make_df(spark, EMBEDDINGS_SCHEMA, rows)
        .repartition(3)
        .selectExpr("*", *conflicting_columns)
    )
    anchors_df = make_df(
        spark, "vec_id BIGINT", [(n,) for n in [None, *anchors, *anchors]]
    )
    return to_sorted_tuples(mine_hard_negatives(embeddings, anchors_df, config))


@pytest.mark.parametrize("density", [1, 0.1])
def test_norm_index_prunes_dimensions_without_missing_matches(density):
    random = np.random.default_rng(1)
    queries, rows = (
        random.integers(-9, 10, (n, 40)) * (random.random((n, 40)) < density)
        for n in (300, 500)
    )
    scores = rows @ queries.T
    thresholds = np.sort(scores, axis=0)[-random.integers(1, 200, 300), np.arange(300)]
    index = NormIndex(queries, thresholds, np.linalg.norm(rows, axis=1).max())
    actual = sorted(match for batch in index.matches(rows) for match in zip(*batch))
    assert actual == [
        (row, query, scores[row, query])
        for row, query in np.argwhere(scores >= thresholds)
    ]
    assert sum(postings.weights.size for postings in index.postings) < queries.size


@pytest.mark.parametrize(
    ("session", "mining"),
    [
        ("spark", MiningConfig()),
        ("spark_without_broadcasts", MiningConfig(2, 40, 10, 100, 4, 8_000)),
    ],
)
def test_triples_match_brute_force_with_heavily_duplicated_vector(
    request, monkeypatch, session, mining
):
    monkeypatch.setattr(hard_negatives, "UNSORTED_HITS", 50)
    vectors = np.random.default_rng(2).normal(size=(900, 12)).tolist()
    rows = [(n, vectors[n if n % 3 else 0], n % 7) for n in range(900)]
    anchors = set(range(0, 950, 20))
    expected = reference_triples(rows, anchors, mining)
    assert expected and collect_hard_negatives(
        request.getfixturevalue(session), rows, anchors, mining
    ) == to_sorted_tuples(expected)


def test_handles_score_range_bounds_zero_scores_and_invalid_rows(spark):
    valid_rows = [
        *[
            (0, [1.0], 1),
            (1, [100.0], 1),
            (2, [96.0], 2),
            (3, [95.0], 2),
            (4, [50.0, 7.0], 2),
            (5, [49.0], 2),
        ],
        *[
            (6, [], 1),
            (7, [0.0, 3.0], 2),
            (8, [-4.0], 1),
            (9, [-3.0], 2),
            (10, [0.0], 3),
        ],
        *[
            (-11, [2.0**31 + 1, 1.0], 4),
            (12, [2.0**31 + 1, 2.0], 4),
            (13, [2.0**30 + 9, 1.0], 5),
        ],
    ]
    invalid_rows = [
        (20, None, 2),
        (21, [80.0], None),
        (None, [80.0], 2),
        (1, [100.0], 1),
        (1, [200.0], 1),
    ]
    invalid_rows += [
        (22 + n, [80.0, value], 2)
        for n, value in enumerate([None, nan, inf, -inf, 1e300])
    ]
    anchors = {0, 6, 10, -11, 20, 22}
    config = MiningConfig(scale=1)
    actual = collect_hard_negatives(spark, valid_rows + invalid_rows, anchors, config)
    assert actual == to_sorted_tuples(reference_triples(valid_rows, anchors, config))
    assert [row[1:4] for row in actual if row[0] == 0] == [
        (1, 1, 3),
        (1, 2, 4),
        (6, 1, 7),
        (6, 2, 10),
    ]


def test_rejects_min_percent_above_max_percent():
    with pytest.raises(ValueError, match="percentages"):
        MiningConfig(min_percent=95, max_percent=50)
