"""Isolation forests over arbitrary numeric columns. Rows may all be distinct, and no task loads a whole source.

Each tree samples the rows with the lowest hashes, so a source's forest is trained on a bounded number of rows
regardless of the source's size. Rows are scored in shards, with the forest replicated to each shard, and the cutoff is
an exact quantile computed with a range-partitioned sort.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr
from pyspark.sql.pandas.types import from_arrow_schema

from emberwatch.operators.forest import ForestParams
from emberwatch.operators.isolation_trees import (
    SAMPLED_FOREST_SCHEMA,
    fit_forest_from_samples,
    score_points,
)
from emberwatch.operators.joins import LookupTable
from emberwatch.operators.timeline import MergeableAggregate, with_preceding_totals
from emberwatch.workspace import release, stage

# These sizes affect only the execution plan, never the scores.
ROWS_PER_SHARD = 20_000
SHARDS_PER_TASK = 50

# Features are clipped to this magnitude so that the difference between any two values is finite.
MAX_FEATURE_VALUE = "1e300D"


def flag_by_feature_forest(
    rows: DataFrame, id_columns: Sequence[str], forest: ForestParams
) -> DataFrame:
    """Fit a forest per source and score its rows. ``rows`` is scanned three times and is keyed by ``id_columns``.

    Adds ``anomaly_score``, the source's ``cutoff``, ``ml_prediction`` (-1 for an anomaly, else 1) and ``is_anomaly``,
    which is true strictly above the cutoff. Null and NaN features are treated as 0. Scores depend only on
    the rows and the seed, not on partitioning or row order.
    """
    forest.check_columns(rows)
    imputed = (f"nanvl(coalesce(double(`{name}`), 0D), 0D)" for name in forest.features)
    clipped = ", ".join(
        f"least(greatest({value}, -{MAX_FEATURE_VALUE}), {MAX_FEATURE_VALUE})"
        for value in imputed
    )
    row_counts = LookupTable(
        stage(rows.groupBy("source_name").agg(expr("count(*) AS _rows")))
    )
    points = row_counts.join_to(rows, ["source_name"], spread_by=id_columns).selectExpr(
        "*",
        f"array({clipped}) AS _point",
        f"xxhash64({forest.seed}L, {', '.join(id_columns)}) AS _hash",
    )
    forests = stage(_fit_forests(sample_points_per_tree(points, forest), forest))
    scored = stage(
        _score_with_forests(points, forests, row_counts.table).select(
            *rows.columns, "anomaly_score"
        )
    )
    cutoffs = LookupTable(
        stage(_compute_cutoffs(scored, row_counts, 1 - forest.contamination))
    )
    release(forests, row_counts.table)
    return cutoffs.join_to(scored, ["source_name"], spread_by=id_columns).select(
        *scored.columns,
        "cutoff",
        expr("IF(anomaly_score > cutoff, -1, 1) AS ml_prediction"),
        expr("anomaly_score > cutoff AS is_anomaly"),
    )


def sample_points_per_tree(points: DataFrame, forest: ForestParams) -> DataFrame:
    """Sample points uniformly without replacement for each source and ``tree``.

    Each row is assigned to just enough trees to give every tree ample candidates; in a large source that is one tree.
    Spark applies the limit in every task before the shuffle.
    """
    trees_per_row = f"int(least({forest.tree_count}, ceil({forest.tree_count * (2 * forest.sample_size + 100)} / _rows)))"
    sample_rank = (
        "row_number() OVER (PARTITION BY source_name, tree ORDER BY draw, _point)"
    )
    return (
        points.selectExpr(
            "source_name",
            "_point",
            "_hash",
            f"explode(sequence(1, {trees_per_row})) AS turn",
        )
        .selectExpr(
            "*",
            f"(pmod(_hash, {forest.tree_count}) + turn) % {forest.tree_count} AS tree",
        )
        .selectExpr("source_name", "tree", "xxhash64(_hash, tree) AS draw", "_point")
        .selectExpr("source_name", "tree", "_point", f"{sample_rank} AS place")
        .where(f"place <= {forest.sample_size}")
    )


def _fit_forests(samples: DataFrame, forest: ForestParams) -> DataFrame:
    by_source = samples.repartition(
        samples.sparkSession.sparkContext.defaultParallelism, "source_name"
    )
    seed = forest.seed
    schema = from_arrow_schema(SAMPLED_FOREST_SCHEMA)
    return by_source.groupBy("source_name").applyInArrow(
        lambda group: fit_forest_from_samples(group, seed), schema
    )


def _score_with_forests(
    points: DataFrame, forests: DataFrame, row_counts: DataFrame
) -> DataFrame:
    n_shards = f"(_rows DIV {ROWS_PER_SHARD} + 1)"
    total_shards = row_counts.selectExpr(f"coalesce(sum({n_shards}), 0)").first()[0]
    n_partitions = max(
        points.sparkSession.sparkContext.defaultParallelism,
        total_shards // SHARDS_PER_TASK,
    )
    shards = points.selectExpr("*", f"pmod(_hash, {n_shards}) AS _shard")
    replicated_forests = forests.join(row_counts, "source_name").selectExpr(
        *forests.columns, f"explode(sequence(0L, {n_shards} - 1)) AS _shard"
    )
    left, right = (
        df.repartition(n_partitions, "source_name", "_shard")
        for df in (shards, replicated_forests)
    )
    cogrouped = left.groupBy("source_name", "_shard").cogroup(
        right.groupBy("source_name", "_shard")
    )
    return cogrouped.applyInArrow(
        score_points,
        shards.drop("_point").schema.toNullable().add("anomaly_score", "double"),
    )


def _compute_cutoffs(
    scored: DataFrame, row_counts: LookupTable, quantile: float
) -> DataFrame:
    """Compute the given quantile of each source's anomaly scores, using linear interpolation."""
    frequencies = scored.groupBy("source_name", "anomaly_score").agg(
        expr("count(*) AS n")
    )
    ranked = with_preceding_totals(
        frequencies,
        ["source_name"],
        ["anomaly_score"],
        {"lower": MergeableAggregate("sum", "n")},
    )
    return (
        row_counts.join_to(ranked, ["source_name"], spread_by=["anomaly_score"])
        .selectExpr(
            "*", f"{quantile}D * (_rows - 1) AS place", "coalesce(lower, 0) AS first"
        )
        .where("first <= ceil(place) AND floor(place) < first + n")
        .groupBy("source_name", "place")
        .agg(expr("min(anomaly_score) AS below"), expr("max(anomaly_score) AS above"))
        .selectExpr(
            "source_name", "below + (above - below) * (place - floor(place)) AS cutoff"
        )
    )
