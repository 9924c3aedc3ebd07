"""Isolation trees (Liu, Ting and Zhou, ICDM 2008): vectorised training and scoring that runs on the executors."""

from __future__ import annotations

import sys
from collections.abc import Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle

# Ship this module with the task closure, so executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

# One row per source's forest: its feature scaling parameters, its cutoff, and the ``Trees`` arrays.
FOREST_SCHEMA = pa.schema(
    {
        "source_name": pa.string(),
        "features": pa.list_(pa.string()),
        "center": pa.list_(pa.float64()),
        "scale": pa.list_(pa.float64()),
        "tree_count": pa.int32(),
        "sample_size": pa.int32(),
        "cutoff": pa.float64(),
        "feature": pa.list_(pa.int8()),
        "cut": pa.list_(pa.float64()),
        "child": pa.list_(pa.int32()),
        "path_length": pa.list_(pa.float64()),
    }
)

# A forest trained on pre-sampled rows. Split thresholds scale with their feature, so no standardisation is needed.
SAMPLED_FOREST_SCHEMA = pa.schema(
    [
        *map(
            FOREST_SCHEMA.field,
            ["source_name", "tree_count", "sample_size", "cut", "child", "path_length"],
        ),
        ("feature", pa.list_(pa.int32())),
        ("ranges", pa.list_(pa.float64())),
    ]
)

# Scoring holds one node index per tree and point, so points are batched to bound memory use.
SCORING_BATCH_SIZE = 10_000


class Trees(NamedTuple):
    """The nodes of all trees in a forest as parallel arrays, with the roots first.

    An internal node routes a point to ``child``, or to ``child + 1`` if its ``feature`` value exceeds
    ``cut``. A leaf is its own child, has an infinite ``cut`` and stores the ``path_length`` of its points.
    """

    feature: np.ndarray
    cut: np.ndarray
    child: np.ndarray
    path_length: np.ndarray


def expected_path_length(point_count: np.ndarray | int) -> np.ndarray:
    """Return the mean number of random splits needed to isolate one of ``point_count`` points."""
    n = np.maximum(point_count, 2.0)
    return np.where(
        point_count > 2,
        2 * (np.log(n - 1) + np.euler_gamma) - 2 * (n - 1) / n,
        point_count - 1.0,
    )


def grow_trees(
    vectors: np.ndarray,
    weights: np.ndarray,
    tree_count: int,
    sample_size: int,
    seed: int,
) -> Trees:
    """Grow each tree from an independent sample of the rows that the weighted vectors represent."""
    rng = np.random.default_rng(seed)
    cumulative_weights = np.cumsum(weights)
    row_indices = [
        rng.choice(cumulative_weights[-1], sample_size, replace=False)
        for _ in range(tree_count)
    ]
    points = vectors[
        np.searchsorted(cumulative_weights, np.concatenate(row_indices), "right")
    ]
    return grow_trees_from_samples(points, np.full(tree_count, sample_size), rng)[0]


def grow_trees_from_samples(
    points: np.ndarray, sizes: np.ndarray, rng: np.random.Generator
) -> tuple[Trees, np.ndarray]:
    """Grow all trees at once, level by level, from their concatenated samples.

    Also returns the bounds of the range that each node's split threshold was drawn from.
    """
    max_depth = int(np.ceil(np.log2(sizes.max())))
    levels = []
    ranges = []
    node_offset = 0
    while len(sizes):
        # Points are kept sorted by their current node.
        starts = np.cumsum(sizes) - sizes
        nodes = np.arange(len(sizes))
        depth = len(levels)
        low = np.minimum.reduceat(points, starts)
        high = np.maximum.reduceat(points, starts)
        feature = np.argmax((high > low) * (1 + rng.random(low.shape)), axis=1)
        low = low[nodes, feature]
        high = high[nodes, feature]
        is_internal = (high > low) & (depth < max_depth)
        threshold = np.where(
            is_internal,
            np.minimum(rng.uniform(low, high), np.nextafter(high, low)),
            np.inf,
        )
        left_child = 2 * (np.cumsum(is_internal) - 1)
        child = node_offset + np.where(is_internal, len(sizes) + left_child, nodes)
        levels.append(
            Trees(feature, threshold, child, depth + expected_path_length(sizes))
        )
        ranges.append(np.where(is_internal, [low, high], [[-np.inf], [np.inf]]))

        node_ids = np.repeat(nodes, sizes)
        points = points[is_internal[node_ids]]
        node_ids = node_ids[is_internal[node_ids]]
        child_ids = left_child[node_ids] + (
            points[np.arange(len(points)), feature[node_ids]] > threshold[node_ids]
        )
        node_offset += len(sizes)
        points = points[np.argsort(child_ids, kind="stable")]
        sizes = np.bincount(child_ids)
    return Trees(*map(np.concatenate, zip(*levels))), np.hstack(ranges)


def compute_anomaly_scores(
    trees: Trees,
    tree_count: int,
    sample_size: int,
    points: np.ndarray,
    ranges: np.ndarray | None = None,
) -> np.ndarray:
    """Return a score in (0, 1] for each point. Shorter isolation paths give higher scores.

    A tree cannot distinguish a point far outside its sample from one at the boundary. Given ``ranges``, each split
    isolates such a point with the probability that its threshold would have fallen in the gap, had the point been
    in the sample.
    """
    if sample_size < 2:
        return np.full(len(points), 0.5)
    if len(points) > SCORING_BATCH_SIZE:
        halves = np.array_split(points, 2)
        return np.concatenate(
            [
                compute_anomaly_scores(trees, tree_count, sample_size, half, ranges)
                for half in halves
            ]
        )
    node_ids = np.tile(np.arange(tree_count), (len(points), 1))
    survival_prob = 1.0
    early_exit_length = 0.0
    for depth in range(1, int(np.ceil(np.log2(sample_size))) + 1):
        values = np.take_along_axis(points, trees.feature[node_ids], axis=1)
        if ranges is not None:
            low = ranges[0][node_ids]
            high = ranges[1][node_ids]
            gap = np.abs(values - np.clip(values, low, high))
            isolation_prob = survival_prob * gap / (gap + (high - low))
            survival_prob = survival_prob - isolation_prob
            early_exit_length = early_exit_length + depth * isolation_prob
        node_ids = trees.child[node_ids] + (values > trees.cut[node_ids])
    path_lengths = early_exit_length + survival_prob * trees.path_length[node_ids]
    return 2 ** -(path_lengths.mean(axis=1) / expected_path_length(sample_size))


def fit_forest(
    vectors: pa.Table,
    features: Sequence[str],
    contamination: float,
    tree_count: int,
    sample_size: int,
    seed: int,
) -> tuple[pa.Table, pa.Table]:
    """Fit a forest to one source's distinct feature vectors and their ``weight``; return it and the scored vectors."""
    vectors = vectors.sort_by([(name, "ascending") for name in features])
    raw_points = np.column_stack([vectors[name] for name in features])
    weights = vectors["weight"].to_numpy()
    center = raw_points[0] + np.average(
        raw_points - raw_points[0], axis=0, weights=weights
    )
    stddev = np.sqrt(np.average((raw_points - center) ** 2, axis=0, weights=weights))
    forest = {
        "source_name": vectors["source_name"][0].as_py(),
        "features": features,
        "center": center,
        "scale": np.where(stddev > 0, stddev, 1),
        "tree_count": tree_count,
        "sample_size": min(sample_size, weights.sum()),
    }
    points = _standardise(vectors, forest)
    trees = grow_trees(points, weights, tree_count, forest["sample_size"], seed)
    scores = compute_anomaly_scores(trees, tree_count, forest["sample_size"], points)
    forest["cutoff"] = _weighted_quantile(scores, weights, 1 - contamination)
    return pa.Table.from_pylist(
        [forest | trees._asdict()], FOREST_SCHEMA
    ), _append_scores(vectors, scores, forest["cutoff"])


def score_vectors(vectors: pa.Table, forest: pa.Table) -> pa.Table:
    """Append ``anomaly_score`` and the forest's ``cutoff`` to the vectors. Both are null if there is no forest."""
    if not len(forest):
        return _append_scores(vectors, [None] * len(vectors), None)
    trees = Trees(*(forest[name][0].values.to_numpy() for name in Trees._fields))
    metadata = forest.drop_columns(list(Trees._fields)).to_pylist()[0]
    scores = compute_anomaly_scores(
        trees,
        metadata["tree_count"],
        metadata["sample_size"],
        _standardise(vectors, metadata),
    )
    return _append_scores(vectors, scores, metadata["cutoff"])


def fit_forest_from_samples(samples: pa.Table, seed: int) -> pa.Table:
    """Fit a forest to one source's sampled rows, each holding a ``_point`` assigned to one ``tree``."""
    samples = samples.sort_by("tree")
    _, sizes = np.unique(samples["tree"], return_counts=True)
    trees, ranges = grow_trees_from_samples(
        _to_point_matrix(samples), sizes, np.random.default_rng(seed)
    )
    metadata = {
        "source_name": samples["source_name"][0].as_py(),
        "tree_count": len(sizes),
        "sample_size": sizes.max(),
    }
    return pa.Table.from_pylist(
        [metadata | trees._asdict() | {"ranges": ranges.ravel()}], SAMPLED_FOREST_SCHEMA
    )


def score_points(rows: pa.Table, forest: pa.Table) -> pa.Table:
    """Replace the ``_point`` column with ``anomaly_score``. Duplicate points are scored only once."""
    scores = np.empty(0)
    if len(rows):
        trees = Trees(*(forest[name][0].values.to_numpy() for name in Trees._fields))
        points, inverse = np.unique(_to_point_matrix(rows), axis=0, return_inverse=True)
        sizes = forest["tree_count"][0].as_py(), forest["sample_size"][0].as_py()
        scores = compute_anomaly_scores(
            trees, *sizes, points, forest["ranges"][0].values.to_numpy().reshape(2, -1)
        )[inverse]
    return rows.drop_columns("_point").append_column("anomaly_score", pa.array(scores))


def _to_point_matrix(rows: pa.Table) -> np.ndarray:
    return rows["_point"].combine_chunks().flatten().to_numpy().reshape(len(rows), -1)


def _append_scores(
    vectors: pa.Table, scores: Sequence[float | None], cutoff: float | None
) -> pa.Table:
    scored = vectors.append_column("anomaly_score", pa.array(scores, pa.float64()))
    return scored.append_column(
        "cutoff", pa.repeat(pa.scalar(cutoff, pa.float64()), len(vectors))
    )


def _weighted_quantile(
    values: np.ndarray, weights: np.ndarray, quantile: float
) -> float:
    """Return the linearly interpolated quantile of ``values``, treating ``weights`` as frequencies."""
    order = np.argsort(values)
    rank = quantile * (weights.sum() - 1)
    lower, upper = values[order][
        np.searchsorted(
            np.cumsum(weights[order]), [np.floor(rank), np.ceil(rank)], "right"
        )
    ]
    return lower + (upper - lower) * (rank % 1)


def _standardise(vectors: pa.Table, forest: dict) -> np.ndarray:
    return (
        np.column_stack([vectors[name] for name in forest["features"]])
        - forest["center"]
    ) / forest["scale"]
