"""ML anomaly detection: one isolation forest per source, trained on features of its window counts.

The features are small integers, so a source with N events has at most about 18 * sqrt(N) distinct feature
vectors. Spark aggregates the series into those vectors and their weights. Every tree samples from all the rows they
represent, each distinct vector is scored once, and the scores are joined back. Forests are stored as table rows and
are never broadcast.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import asdict, dataclass
from functools import partial
from types import MappingProxyType

import pyarrow as pa
from pyspark.sql import DataFrame, GroupedData
from pyspark.sql.functions import expr
from pyspark.sql.pandas.types import from_arrow_schema
from pyspark.sql.types import NumericType

from emberwatch.functions.events import FAILED_LOGIN, HTTP_ERROR
from emberwatch.functions.moments import scaled_variance, square, standard_scale
from emberwatch.operators.isolation_trees import (
    FOREST_SCHEMA,
    fit_forest,
    score_vectors,
)
from emberwatch.operators.joins import LookupTable, join_summary
from emberwatch.workspace import checkpoint

# Features available for training, and the names of their standardised columns.
FEATURES = ("event_count", "hour_of_day", "day_of_week")
SCALED_NAMES = {
    "event_count": "scaled_count",
    "hour_of_day": "scaled_hour",
    "day_of_week": "scaled_day",
}

# Additional features, aggregated per IP address and window. A sum that overflows 64 bits is null.
BEHAVIOUR_MEASURES = MappingProxyType(
    {
        "total_bytes": "try_sum(coalesce(bytes_sent, 0))",
        "failure_share": f"count_if({HTTP_ERROR} OR {FAILED_LOGIN}) / count(*)",
        "path_count": "count(DISTINCT path)",
        "account_count": "count(DISTINCT user_name)",
    }
)

VECTORS_PER_TASK = 20_000


@dataclass(frozen=True)
class ForestParams:
    """Isolation forest hyperparameters.

    ``contamination`` is the expected fraction of anomalies; ``sample_size`` is the maximum number of rows per tree.
    """

    features: Sequence[str] = FEATURES
    contamination: float = 0.05
    tree_count: int = 100
    sample_size: int = 256
    seed: int = 42

    def __post_init__(self) -> None:
        object.__setattr__(self, "features", tuple(dict.fromkeys(self.features)))
        if not 0 < self.contamination <= 0.5:
            raise ValueError(
                f"The anomaly share lies above 0 and at most at 0.5, unlike {self.contamination}."
            )
        if self.tree_count < 1 or self.sample_size < 1:
            raise ValueError("A forest needs at least one tree and one row for it.")

    def check_columns(self, rows: DataFrame) -> None:
        """Raise ``ValueError`` if any feature is not a numeric column of ``rows``."""
        self._check_features(
            [
                field.name
                for field in rows.schema
                if isinstance(field.dataType, NumericType)
            ]
        )

    def _check_features(self, allowed: Sequence[str]) -> None:
        if not self.features or not set(self.features) <= set(allowed):
            raise ValueError(
                f"Unknown features {list(self.features)}; choose from {', '.join(allowed)}."
            )


@dataclass(frozen=True)
class ForestSettings(ForestParams):
    """Forest hyperparameters restricted to the features supported in configuration."""

    def __post_init__(self) -> None:
        super().__post_init__()
        self._check_features([*FEATURES, *BEHAVIOUR_MEASURES])

    @property
    def measures(self) -> dict[str, str]:
        """Aggregates the series needs for these features. If non-empty, use ``flag_by_feature_forest``."""
        return {
            name: BEHAVIOUR_MEASURES[name]
            for name in self.features
            if name in BEHAVIOUR_MEASURES
        }


def with_features(series: DataFrame) -> DataFrame:
    """Add the window's ``hour_of_day`` and ``day_of_week`` (Monday is 0)."""
    return series.selectExpr(
        "*", "hour(window_start) AS hour_of_day", "weekday(window_start) AS day_of_week"
    )


def with_scaled_features(series: DataFrame) -> DataFrame:
    """Add all features, both raw and standardised per source."""
    features_df = with_features(series)
    scaling_stats = features_df.groupBy("source_name").agg(
        *map(expr, _scaling_exprs(FEATURES))
    )
    scaled_exprs = [
        f"({name} - center[{i}]) / scale[{i}] AS {SCALED_NAMES[name]}"
        for i, name in enumerate(FEATURES)
    ]
    joined_df = join_summary(
        features_df, scaling_stats, ["source_name"], spread_by=series.columns
    )
    return joined_df.selectExpr(*features_df.columns, *scaled_exprs)


def flag_by_forest(
    series: DataFrame, settings: ForestSettings = ForestSettings()
) -> DataFrame:
    """Fit a forest per source and score that source's rows. The series is read twice.

    Adds the features, ``anomaly_score``, the source's ``cutoff``, ``ml_prediction`` (-1 for an anomaly, else
    1) and ``is_anomaly``, which is true when the score is strictly above the cutoff.
    """
    vectors = _count_distinct_vectors(series, settings.features)
    fit = partial(fit_forest, **asdict(settings))
    scores = _repartition_and_group(vectors, "source_name").applyInArrow(
        lambda group: fit(group)[1], _scored_schema(vectors)
    )
    return _flag_anomalies(series, scores, settings.features)


def train_forests(
    series: DataFrame, settings: ForestSettings = ForestSettings()
) -> DataFrame:
    """Return a table of forests and their ``cutoff``, one per source with at least two rows in the series."""
    fit = partial(fit_forest, **asdict(settings))
    empty_forest = FOREST_SCHEMA.empty_table()

    def train(vectors: pa.Table) -> pa.Table:
        return (
            fit(vectors)[0] if vectors["weight"].to_numpy().sum() > 1 else empty_forest
        )

    by_source = _repartition_and_group(
        _count_distinct_vectors(series, settings.features), "source_name"
    )
    return by_source.applyInArrow(train, from_arrow_schema(FOREST_SCHEMA))


def flag_by_trained_forests(
    series: DataFrame, forests: DataFrame, features: Sequence[str] = FEATURES
) -> DataFrame:
    """Like ``flag_by_forest``, using the output of ``train_forests``. Sources without a forest get null scores."""
    shard_expr = f"row_number() OVER (PARTITION BY source_name ORDER BY {', '.join(features)}) DIV {VECTORS_PER_TASK}"
    vectors = checkpoint(
        _count_distinct_vectors(series, features).selectExpr(
            "*", f"{shard_expr} AS shard"
        )
    )
    shards = vectors.selectExpr("source_name", "shard AS for_shard").distinct()
    scores = (
        _repartition_and_group(vectors, "source_name", "shard")
        .cogroup(
            _repartition_and_group(
                forests.join(shards.hint("merge"), "source_name"),
                "source_name",
                "for_shard",
            )
        )
        .applyInArrow(score_vectors, _scored_schema(vectors))
    )
    return _flag_anomalies(series, scores, features)


def _count_distinct_vectors(series: DataFrame, features: Sequence[str]) -> DataFrame:
    """Return each source's distinct feature vectors, with their row count as ``weight``."""
    ForestParams(features).check_columns(with_features(series).select(*FEATURES))
    return (
        with_features(series)
        .groupBy("source_name", *features)
        .agg(expr("count(*) AS weight"))
    )


def _scored_schema(vectors: DataFrame) -> str:
    return f"{vectors.schema.toNullable().toDDL()}, anomaly_score DOUBLE, cutoff DOUBLE"


def _scaling_exprs(features: Sequence[str]) -> tuple[str, str]:
    """Return SQL expressions for the ``center`` and ``scale`` arrays used to standardise the features."""
    centers = (f"sum({name}) / count(*)" for name in features)
    scaled_variances = (
        scaled_variance("count(*)", f"sum({name})", f"sum({square(name)})")
        for name in features
    )
    scales = (standard_scale("count(*)", variance) for variance in scaled_variances)
    return (
        f"array({', '.join(centers)}) AS center",
        f"array({', '.join(scales)}) AS scale",
    )


def _repartition_and_group(rows: DataFrame, *key: str) -> GroupedData:
    """Group by ``key`` with a fixed partition count, or AQE would coalesce the small, CPU-heavy groups into one task."""
    return rows.repartition(
        rows.sparkSession.sparkContext.defaultParallelism, *key
    ).groupBy(*key)


def _flag_anomalies(
    series: DataFrame, scores: DataFrame, features: Sequence[str]
) -> DataFrame:
    features_df = with_features(series)
    join_keys = ["source_name", *features]
    score_lookup = LookupTable(
        checkpoint(scores.select(*join_keys, "anomaly_score", "cutoff"))
    )
    return score_lookup.join_to(
        features_df, join_keys, spread_by=series.columns
    ).selectExpr(
        *features_df.columns,
        "anomaly_score",
        "cutoff",
        "IF(anomaly_score > cutoff, -1, 1) AS ml_prediction",
        "coalesce(anomaly_score > cutoff, false) AS is_anomaly",
    )
